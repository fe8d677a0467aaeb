"""License scan: known phrases, and an exact containment join with notices.

Notices and texts are compared as sets of word pairs, so words in another order
or context do not count. The join finds every stretch of a text, up to a quarter
longer than the notice, that holds at least ``containment`` of its pairs. Pairs
are ordered by how often the whole corpus has them. A stretch that reaches the
threshold must hold one of the notice's rarest pairs (all but the ``need - 1``
most frequent, ``need`` being the pairs required). One index of all notices'
pairs finds these places, texts too short for a notice are passed over, and what
remains is counted exactly. Where notices overlap, the closest one counts (of
equally close ones, the longest), so a license is not taken for a similar one.

Words are runs of digits, letters and non-ASCII characters, without case; so
notices may be wrapped over lines. Null texts have no words. Repeated rows are
scanned like any other.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.words import NON_ALNUM, Words, find_words, small_batches, windows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Phrases that name a license, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
_PROGRAM = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General "
            "Public License")
_CREATIVE = "This work is licensed under a Creative Commons Attribution{0} {1} License"
#: Opening statements of common license notices, with their labels.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "apache",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license": "boost",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
    "for any damages arising from the use of this software": "zlib",
    _PROGRAM.format(""): "gpl",
    _PROGRAM.format("Lesser "): "lgpl",
    _PROGRAM.format("Affero "): "agpl",
    "This work is licensed under the GNU General Public License, version 3": "gpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License": "epl",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "has waived all copyright and related or neighboring rights to this work": "cc0",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    **{_CREATIVE.format(terms, version): f"cc-by{short}"
       for version in ("4.0 International", "3.0 Unported")
       for terms, short in (("", ""), ("-NonCommercial", "-nc"), ("-NoDerivatives", "-nd"), ("-ShareAlike", "-sa"),
                            ("-NonCommercial-ShareAlike", "-nc-sa"), ("-NonCommercial-NoDerivatives", "-nc-nd"))},
}
#: Words in a unit of comparison.
PAIR = 2


def _hashes(text: str) -> np.ndarray:
    return find_words(pa.array([text]), NON_ALNUM, fold_case=True).hashes


def _pairs(text: str) -> np.ndarray:
    return np.unique(find_words(pa.array([text]), NON_ALNUM, fold_case=True).windows(PAIR)[1])


def pair_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often the corpus has each word pair of a sorted array of hashes."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in small_batches(batches):
            found = find_words(batch.column("text"), NON_ALNUM, fold_case=True).windows(PAIR)[1]
            at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
            counts += np.bincount(at[vocabulary[at] == found], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(counts)], ["pair", "n"])

    out = np.zeros(len(vocabulary), dtype=np.int64)
    for row in docs.select("text").mapInArrow(partial, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out


def _phrase_places(words: Words, phrases: Mapping[str, str]) -> pd.DataFrame:
    found = []
    for phrase, label in phrases.items():
        wanted = _hashes(phrase)
        start, runs = words.windows(len(wanted))
        _, key = windows(wanted, np.array([0, len(wanted)]), len(wanted))
        found.append(pd.DataFrame({"word": start[runs == key[0]], "label": label}))
    return pd.concat(found)


class NoticeIndex:
    """All notices under their word pairs, which are numbered in the order of
    ``vocabulary``."""

    def __init__(self, notices: Mapping[str, str], vocabulary: np.ndarray, frequency: np.ndarray, containment: float):
        self.vocabulary, self.labels = vocabulary, list(notices.values())
        self.member = np.zeros((len(notices), len(vocabulary)), dtype=bool)
        self.rare = np.zeros_like(self.member)
        self.size, self.need, self.reach = [], [], []
        for k, notice in enumerate(notices):
            pairs = np.searchsorted(vocabulary, _pairs(notice))
            need = int(np.ceil(containment * len(pairs) - 1e-9))
            self.member[k, pairs] = True
            self.rare[k, pairs[np.argsort(frequency[pairs], kind="stable")][:len(pairs) - need + 1]] = True
            self.size.append(len(pairs))
            self.need.append(need)
            self.reach.append(-(-5 * len(pairs) // 4))

    def find(self, words: Words) -> pd.DataFrame:
        """First word, label and share of the notices found in the texts."""
        start, runs = words.windows(PAIR)
        pair = np.minimum(np.searchsorted(self.vocabulary, runs), len(self.vocabulary) - 1)
        hit = np.flatnonzero(self.vocabulary[pair] == runs)
        start, pair = start[hit], pair[hit]
        text = np.searchsorted(words.bounds, start, "right") - 1
        telling = np.flatnonzero(self.rare.any(axis=0)[pair])
        found = []
        for t in np.unique(text[telling]):
            mine = slice(*np.searchsorted(text, [t, t + 1]))
            at, which = start[mine], pair[mine]
            length = words.bounds[t + 1] - words.bounds[t]
            places = []
            for k in np.flatnonzero(self.rare[:, np.unique(which)].any(axis=1)):
                if length > self.need[k]:
                    inside = self.member[k, which]
                    places += [(-shared / self.size[k], -self.size[k], first, last, self.labels[k])
                               for shared, first, last in _stretches(at[inside], which[inside], self.need[k], self.reach[k])]
            taken: list[tuple[int, int]] = []
            for share, _, first, last, label in sorted(places):
                if all(last < a or first > b for a, b in taken):
                    taken.append((first, last))
                    found.append((first, label, -share))
        return pd.DataFrame(found, columns=["word", "label", "share"]).astype({"word": np.int64, "share": float})


def _stretches(at: np.ndarray, which: np.ndarray, need: int, reach: int) -> Iterator[tuple[int, int, int]]:
    """Stretches of at most ``reach`` pairs with at least ``need`` different ones:
    how many, and their first and last place. Of overlapping ones the fullest
    remains, and of these the first."""
    counts: dict[int, int] = {}
    low, best = 0, None
    for high, (place, pair) in enumerate(zip(at.tolist(), which.tolist(), strict=True)):
        counts[pair] = counts.get(pair, 0) + 1
        while at[low] <= place - reach or counts[which[low]] > 1:
            counts[which[low]] -= 1
            if not counts[which[low]]:
                del counts[which[low]]
            low += 1
        if best and at[low] > best[2]:
            yield best
            best = None
        if len(counts) >= need and (best is None or len(counts) > best[0]):
            best = len(counts), int(at[low]), place
    if best:
        yield best


def scan_licenses(docs: DataFrame, *, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
                  containment: float = 0.8) -> DataFrame:
    """Per document: ``n_words``; number, first and last word of the phrases
    found and their labels; all ``labels``; the highest share of a notice found
    (``score``, 1 for a phrase); and in ``notices`` where each one starts."""
    vocabulary = np.unique(np.concatenate([_pairs(n) for n in notices]))
    index = NoticeIndex(notices, vocabulary, pair_counts(docs, vocabulary), containment)

    def joined(labels: pd.Series) -> str:
        return ",".join(sorted(set(labels)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = find_words(batch.column("text"), NON_ALNUM, fold_case=True)
            size = batch.num_rows
            base, near = _phrase_places(words, phrases), index.find(words)
            for part in (base, near):
                part["text"] = np.searchsorted(words.bounds, part["word"], "right") - 1
                part["word"] -= words.bounds[part["text"]]
            out = pd.DataFrame({"n_words": np.diff(words.bounds), "n_base": np.bincount(base["text"], minlength=size)})
            places = base.groupby("text")["word"]
            out["first_word"], out["last_word"] = places.min().astype("Int64"), places.max().astype("Int64")
            out["base_labels"] = base.groupby("text")["label"].agg(joined)
            out["labels"] = pd.concat([base, near]).groupby("text")["label"].agg(joined)
            out["score"] = near.groupby("text")["share"].max()
            out.loc[out["n_base"] > 0, "score"] = 1.0
            out["notices"] = pd.Series({t: list(zip(g["word"], g["label"], g["share"], strict=True))
                                        for t, g in near.groupby("text")}, dtype=object)
            out = out.fillna({"base_labels": "", "labels": "", "score": 0.0})
            lists = [x if isinstance(x, list) else [] for x in out.pop("notices")]
            columns = [pa.array(out[c], from_pandas=True) for c in out.columns]
            found = pa.array([[{"word": w, "label": b, "share": s} for w, b, s in x] for x in lists], pa.list_(
                pa.struct([("word", pa.int64()), ("label", pa.string()), ("share", pa.float64())])))
            schema = ["doc_id", *out.columns, "notices"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *columns, found], schema)

    return docs.select("doc_id", "text").mapInArrow(rows, (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, notices array<struct<word: long, label: string, share: double>>"))

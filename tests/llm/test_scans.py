"""Host rules and license scans against plain Python counts."""

import random
import re

from tests.llm.texts import ODD, WHITE, frame, random_texts
from tillstar.llm.host_rules import apply_host_rules
from tillstar.llm.licenses import PHRASES, scan_licenses


def measures(text):
    text = text or ""
    words = re.findall(WHITE, text)
    lines = [x for x in text.split("\n") if re.search(WHITE, x)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = {}
    for r in runs:
        seen[r] = seen.get(r, 0) + 1
    covered = {i + k for i, r in enumerate(runs) if seen[r] > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), failed)


def test_measures_equal_plain_counts(spark):
    texts = ODD + random_texts(60, 1)
    got = {r.doc_id: r for r in apply_host_rules(frame(spark, texts), max_rate=1.0).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measures(text)
        assert r.kept == (not r.base_failed)


def test_bad_hosts_lose_all_documents_and_small_ones_are_spared(spark):
    good = " ".join(f"word{i}" for i in range(50))
    rows = [(i, good if i % 10 else "bad", "good.test") for i in range(200)]
    rows += [(1000 + i, good if i % 10 == 0 else "bad", "bad.test") for i in range(200)]
    rows += [(2000, "bad", "tiny.test"), (2001, good, "tiny.test"), (3000, good, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in apply_host_rules(docs).where("kept").collect()}
    assert {d for d in kept if d < 1000} == {i for i in range(200) if i % 10}
    assert not {d for d in kept if 1000 <= d < 2000}
    assert {2001, 3000} <= kept
    assert apply_host_rules(docs.limit(0)).count() == 0


def phrase_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in found]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_equal_plain_search(spark):
    texts = ODD + random_texts(60, 2, phrases=["GNU General Public License", "cc-by", "MIT license", "Apache", "license"])
    for r in scan_licenses(frame(spark, texts)).collect():
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == phrase_places(texts[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
    assert scan_licenses(frame(spark, ODD).limit(0)).count() == 0


def test_notices_need_enough_of_their_word_pairs_close_together(spark):
    notice = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    texts = [f"Intro.\n\n{notice.upper()} here", notice.replace("binary", "x"),
             notice.replace(" forms,", " forms " + "and so on " * 9), "binary forms"]
    got = {r.doc_id: r for r in scan_licenses(frame(spark, texts)).collect()}
    assert [got[i].labels for i in range(4)] == ["bsd", "bsd", "", ""]
    assert got[0].score == 1.0 and 0.8 <= got[1].score < 1 and got[0].notices[0].word == 1


def test_notices_wrapped_over_lines(spark):
    bsd = ("/*\n * Redistribution and use in source and binary forms, with or without\n"
           " * modification, are permitted provided that the following conditions\n * are met:\n */")
    gpl = ("# This program is free software: you can redistribute it and/or modify\r\n"
           "# it under the terms of the GNU General Public License as published by\r\n# the Free Software Foundation")
    got = {r.doc_id: r for r in scan_licenses(frame(spark, [bsd, gpl])).collect()}
    assert got[0].labels == "bsd" and got[0].score == 1.0
    assert got[1].labels == "gpl" and (0, "gpl", 1.0) in [tuple(n) for n in got[1].notices]


def test_similar_licenses_are_told_apart(spark):
    cases = {
        "Licensed under the Eclipse Public License, Version 2.0": "",
        "This work is licensed under the Mozilla Public License, version 3": "",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.": "cc-by-nc-nd",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "This guide is free. The software of the city was released to the public. This public domain is unencumbered, "
        "and the guide is into parks.": "",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License. "
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
    }
    got = {r.doc_id: r.labels for r in scan_licenses(frame(spark, list(cases))).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_notices_equal_plain_search(spark):
    notices = {"a b c d e f g h": "one", "c d e f x": "two", "w1 w2 w3 w1 w2": "three"}
    rng = random.Random(7)
    texts = [" ".join(rng.choice("abcdefghx") if rng.random() < 0.1 else "abcdefghx"[(i + k) % 9] for i in range(rng.randrange(30)))
             for k in range(300)] + ["w1 w2 w3 w1 w2 w3 w1", "w1 w2 w1 w2"]

    def expected(text):
        words = text.split()
        pairs = list(zip(words, words[1:]))
        for notice, label in notices.items():
            known = set(zip(notice.split(), notice.split()[1:]))
            reach = -(-5 * len(known) // 4)
            if any(len(known & set(pairs[i:i + reach])) >= 0.8 * len(known) for i in range(len(pairs))):
                yield label

    for r in scan_licenses(frame(spark, texts), phrases={"zzz": "z"}, notices=notices).collect():
        want, labels = set(expected(texts[r.doc_id])), set(filter(None, r.labels.split(",")))
        assert labels <= want and bool(labels) == bool(want), texts[r.doc_id]

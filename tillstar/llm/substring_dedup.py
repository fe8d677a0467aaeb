"""Removal of repeated substrings with sharded full-text indexes.

A word goes if it lies in ``length`` consecutive words that also occur earlier:
in a document with a smaller ``doc_id``, or further ahead in the same one.
Occurrences are judged on the input, not on what is left.

Texts are cut where their anchors change (see ``anchors``); pieces whose anchor
occurs again go to the shard of that anchor, so equal passages always meet in
one shard and every other text stays where it is. An anchor that very many
texts have would fill a shard alone: its pieces are cut into single passages,
which go to the shard of their own words. Which anchors these are is estimated
from a sample of the documents; it decides only where passages meet. Equal
pieces are reduced to their earliest one before and after they travel. Each shard indexes its pieces
and streams them through backward search, which gives for every passage the
range of its occurrences, and so its earliest one. Only these first occurrences
are sent back to their documents.

Null texts have no words and become empty. Rows without a ``doc_id`` stay whole
and make no other text a repetition. Rows that repeat a ``doc_id`` with the
same text are one document.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.anchors import passage_anchors, passages_at, shared_anchors
from tillstar.llm.fm_index import WordIndex
from tillstar.llm.words import Words, find_words, small_batches
from tillstar.session import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words of a shard's pieces that are indexed together, and that a task holds
#: before it sends pieces.
SHARD_WORDS = 1_000_000
#: One in so many documents is looked at for common anchors, which occur there so often.
SAMPLED = 64
COMMON = 32
#: Most common anchors that are told apart from others, whatever the corpus has.
MOST_COMMON = 1 << 20
_PIECE = "key long, doc_id long, at long, words binary"


def _earliest(pieces: pd.DataFrame) -> pd.DataFrame:
    return pieces.sort_values(["doc_id", "at"]).drop_duplicates(["key", "words"])


def _common_anchors(docs: DataFrame, length: int, spread: int) -> np.ndarray:
    """Hashes of the anchors that very many places of the corpus have: no more
    than ``MOST_COMMON``, so any other has at most that share of all anchors."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            _, at, found = passage_anchors(find_words(batch.column("text")), length, spread)
            yield pa.RecordBatch.from_arrays([pa.array(found[np.unique(at, return_index=True)[1]])], ["key"])

    counts = stage(docs.where(F.expr(f"pmod(xxhash64(doc_id), {SAMPLED}) = 0")).select("text").mapInArrow(keys, "key long")
                   .groupBy("key").count().where(F.col("count") >= COMMON), "common-anchors")
    # Counts by powers of two tell from which one on the anchors are few enough.
    level, total = 64, 0
    for row in (counts.groupBy(F.floor(F.log2("count")).alias("level")).agg(F.count("*").alias("n"))
                .orderBy(F.desc("level")).collect()):
        total += row["n"]
        if total > MOST_COMMON:
            break
        level = row["level"]
    return np.array([r["key"] for r in counts.where(F.log2("count") >= level).select("key").collect()], dtype=np.int64)


def _pieces(batches: Iterator[pa.RecordBatch], length: int, spread: int,
            common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Runs of passages around one anchor that occurs again, and single passages
    around a common one."""
    held, count = [], 0
    for batch in small_batches(b.filter(b.column("anchors").is_valid()) for b in batches):
        words, start, anchor, keys = passages_at(batch, length, spread)
        new = np.ones(len(start), dtype=bool)
        single = np.isin(keys, common)
        new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1) | single[1:]
        if single.any():
            at, runs = words.windows(length)
            keys = np.where(single, runs[np.searchsorted(at, start)].view(np.int64), keys)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(start)) - 1
        owner = words.owner()[start[first]]
        raw = words.hashes.tobytes()
        held.append(_earliest(pd.DataFrame({
            "key": keys[first], "doc_id": batch.column("doc_id").to_numpy()[owner],
            "at": start[first] - words.bounds[owner],
            "words": [raw[8 * a:8 * (b + length)] for a, b in zip(start[first], start[last], strict=True)]})))
        count += sum(map(len, held[-1]["words"])) // 8
        if count > SHARD_WORDS:
            yield pa.RecordBatch.from_pandas(_earliest(pd.concat(held)), preserve_index=False)
            held, count = [], 0
    if count:
        yield pa.RecordBatch.from_pandas(_earliest(pd.concat(held)), preserve_index=False)


def _first_occurrences(batches: Iterator[pa.RecordBatch], length: int, spread: int) -> Iterator[pa.RecordBatch]:
    """Indexes the pieces of a shard, a bounded number of whole anchors at a
    time, and yields for each piece which of its passages occur first there: its
    start word followed by ``spread`` bits."""
    parts = [b.to_pandas() for b in batches if b.num_rows]
    if not parts:
        return
    pieces = _earliest(pd.concat(parts)).sort_values("key", kind="stable")
    size = pieces["words"].str.len().to_numpy() // 8
    key = pieces["key"].to_numpy()
    shard = (np.cumsum(size) // SHARD_WORDS)[np.searchsorted(key, key)]
    for _, part in pieces.groupby(shard):
        size = part["words"].str.len().to_numpy() // 8
        hashes = np.frombuffer(b"".join(part["words"]), np.uint64)
        numbers = np.unique(hashes, return_inverse=True)[1] + 1
        ends = np.cumsum(size + 1)
        text = np.zeros(ends[-1], dtype=np.int64)
        inside = np.ones(len(text), dtype=bool)
        inside[ends - 1] = False
        text[inside] = numbers
        index = WordIndex(text, int(size.max()) + 1)

        piece = np.repeat(np.arange(len(part)), size + 1)
        offset = np.arange(len(text)) - (ends - size - 1)[piece]
        doc = np.unique(part["doc_id"].to_numpy(), return_inverse=True)[1]
        place = (doc[piece] << 40) + part["at"].to_numpy()[piece] + offset
        start = np.flatnonzero(offset + length <= size[piece])
        low, high = index.find(start, length)
        ranges, which = np.unique(low, return_index=True)
        bounds = np.column_stack([ranges, high[which]]).ravel()
        earliest = np.minimum.reduceat(np.append(place[index.suffixes], np.iinfo(np.int64).max), bounds)[::2]
        first = start[place[start] == earliest[np.searchsorted(ranges, low)]]
        bits = np.bincount(piece[first], weights=2.0 ** offset[first], minlength=len(part)).astype(np.int64)
        found = bits > 0
        yield pa.RecordBatch.from_arrays([
            pa.array(part["doc_id"].to_numpy()[found]),
            pa.array((part["at"].to_numpy()[found] << spread) + bits[found])], ["doc_id", "first"])


def _kept_text(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    size = (words.end - words.begin)[kept]
    ends = np.cumsum(size + 1)
    out = np.full(int(ends[-1]) if len(ends) else 0, 0x20, dtype=np.uint8)
    inside = np.ones(len(out), dtype=bool)
    inside[ends - 1] = False
    source = np.repeat(words.begin[kept] - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())
    out[inside] = words.data[source]
    bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(kept)])[words.bounds]]
    raw = out.tobytes()
    return pa.array([raw[a:max(a, b - 1)].decode("utf-8") for a, b in zip(bounds[:-1], bounds[1:], strict=True)],
                    pa.string())


def remove_repeated_substrings(docs: DataFrame, *, length: int = 20, spread: int = 12) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept
    words joined by one space."""
    texts = docs.select("doc_id", "text")
    named = texts.where("doc_id IS NOT NULL")
    anchors = shared_anchors(named, length, spread)
    # Joined alike in both places, so that one shuffle of the texts serves both.
    near = named.join(anchors, "doc_id", "left")
    common = _common_anchors(named, length, spread)
    first = (near.mapInArrow(lambda b: _pieces(b, length, spread, common), _PIECE).repartition("key")
             .mapInArrow(lambda b: _first_occurrences(b, length, spread), "doc_id long, first long")
             .groupBy("doc_id").agg(F.collect_list("first").alias("first")))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, start, _, _ = passages_at(batch, length, spread)
            lists = batch.column("first")
            packed = lists.flatten().to_numpy()
            base = np.repeat(words.bounds[:-1], np.diff(lists.offsets.to_numpy())) + (packed >> spread)
            originals = [base[(packed >> k) & 1 == 1] + k for k in range(spread)]
            again = start[~np.isin(start, np.concatenate(originals))]
            covered = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            np.add.at(covered, again, 1)
            np.add.at(covered, again + length, -1)
            kept = np.cumsum(covered[:-1]) == 0
            total = np.concatenate([[0], np.cumsum(~kept)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.bounds)), pa.array(np.diff(total[words.bounds])),
                 _kept_text(words, kept)], ["doc_id", "n_words", "n_removed", "text"])

    none = F.array().cast("array<long>")
    return (near.join(first, "doc_id", "left")
            .unionByName(texts.where("doc_id IS NULL"), allowMissingColumns=True)
            .select("doc_id", "text", F.coalesce("anchors", none).alias("anchors"), F.coalesce("first", none).alias("first"))
            .mapInArrow(cleaned, "doc_id long, n_words long, n_removed long, text string"))

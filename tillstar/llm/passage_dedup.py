"""Repeated passages by hashes of word windows.

The runs of words at content-selected anchors are compared by their hashes,
which shows the anchors that lie in repeated text. Every passage of ``length``
words around such an anchor is then compared in the same way. Passages that
occur again are joined into spans.

The result is exact up to hash collisions: a word is in a span if and only if it lies in ``length``
consecutive words that occur at least twice in the corpus. Texts with fewer
words, null texts and rows without a ``doc_id`` have no spans. Rows that repeat
a ``doc_id`` with the same text are one document.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.anchors import passages_at, shared_anchors
from tillstar.llm.meeting import rows_that_meet
from tillstar.llm.words import windows

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def repeated_passages(docs: DataFrame, *, length: int = 50, spread: int = 20) -> DataFrame:
    """One row per repeated span: ``doc_id``, ``start`` and ``end`` (words from
    0, end exclusive)."""
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    near = texts.join(shared_anchors(texts, length, spread), "doc_id")

    def extended(batch: pa.RecordBatch) -> np.ndarray:
        words, start, _, _ = passages_at(batch, length, spread)
        at, keys = windows(words.hashes, words.bounds, length)
        keys = keys[np.searchsorted(at, start)].view(np.int64)
        owner = words.owner()[start]
        return np.column_stack([keys, batch.column("doc_id").to_numpy()[owner], start - words.bounds[owner]])

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("places")
            at = lists.flatten().to_numpy()
            owner = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            order = np.lexsort((at, owner))
            at, owner = at[order], owner[order]
            new = np.ones(len(at), dtype=bool)
            new[1:] = (owner[1:] != owner[:-1]) | (at[1:] > at[:-1] + length)
            last = np.append(np.flatnonzero(new)[1:], len(at)) - 1
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner[new])), pa.array(at[new]),
                                              pa.array(at[last] + length)], ["doc_id", "start", "end"])

    found = rows_that_meet(near, extended, ["key", "doc_id", "at"])
    return (found.groupBy("doc_id").agg(F.collect_set("at").alias("places"))
            .mapInArrow(spans, "doc_id long, start long, end long"))

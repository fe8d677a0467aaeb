"""Places where texts of a corpus can hold the same passage.

Every passage of ``length`` words contains the same anchor wherever it occurs:
of the runs of words that start in its first ``spread`` words, the one with the
smallest hash. So only anchors need comparing, about two for every ``spread``
words, and only passages around anchors that occur again can be repeated.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.meeting import rows_that_meet
from tillstar.llm.words import Words, find_words
from tillstar.session import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def passage_anchors(words: Words, length: int, spread: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start word of every passage of ``length`` words, the start word of its
    anchor and the anchor's hash."""
    start, keys = words.windows(length - spread + 1)
    if len(start) < spread:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = np.lib.stride_tricks.sliding_window_view(keys, spread).argmin(axis=1)
    whole = start[spread - 1:] - start[:len(low)] == spread - 1
    owner = words.owner()
    whole &= owner[start[spread - 1:]] == owner[start[:len(low)]]
    at = (np.arange(len(low)) + low)[whole]
    return start[:len(low)][whole], start[at], keys[at].view(np.int64)


def shared_anchors(docs: DataFrame, length: int, spread: int) -> DataFrame:
    """Per document with anchors that occur again in the corpus (or in the
    document itself), their start words: ``doc_id``, ``anchors``."""
    def rows(batch: pa.RecordBatch) -> np.ndarray:
        words = find_words(batch.column("text"))
        _, at, keys = passage_anchors(words, length, spread)
        at, first = np.unique(at, return_index=True)
        owner = words.owner()[at]
        return np.column_stack([keys[first], batch.column("doc_id").to_numpy()[owner], at - words.bounds[owner]])

    return stage(rows_that_meet(docs, rows, ["key", "doc_id", "at"]).groupBy("doc_id")
                 .agg(F.collect_set("at").alias("anchors")), "anchors")


def passages_at(batch: pa.RecordBatch, length: int, spread: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a batch with columns ``text`` and ``anchors``, and the passages
    around those anchors: start word, anchor and its hash."""
    words = find_words(batch.column("text"))
    start, at, keys = passage_anchors(words, length, spread)
    anchors = batch.column("anchors")
    wanted = np.repeat(words.bounds[:-1], np.diff(anchors.offsets.to_numpy())) + anchors.flatten().to_numpy()
    chosen = np.isin(at, wanted)
    return words, start[chosen], at[chosen], keys[chosen]

import tracemalloc

import numpy as np
import pyarrow as pa

from tillstar.llm import meeting


def _postings(count):
    rng = np.random.default_rng(1)
    return rng.integers(0, count // 2, (count, 4))


def test_gathered_rows_are_sorted_in_little_memory():
    """An executor runs several such tasks beside its own heap."""
    held = [_postings(meeting.ROWS_IN_MEMORY)]
    tracemalloc.start()
    try:
        batch = meeting._combined(held, ["spread", "key", "id", "n", "pos", "met"])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert batch.num_rows == meeting.ROWS_IN_MEMORY
    assert peak < 16 << 20


def test_rows_meet_across_gathered_pieces(spark):
    """More rows than a task gathers at once: equal keys still find each other."""
    count = meeting.ROWS_IN_MEMORY // 2 + 10

    def rows_of(batch: pa.RecordBatch) -> np.ndarray:
        # Each text shares its first key with all others and has the rest for itself.
        parts = []
        for text in batch.column("text").to_pylist():
            keys = np.arange(count) + int(text) * count + 1
            keys[0] = 0
            parts.append(np.column_stack([keys, np.full(count, int(text))]))
        return np.concatenate(parts)

    docs = spark.createDataFrame([(str(i),) for i in range(5)], "text string").coalesce(1)
    met = meeting.rows_that_meet(docs, rows_of, ["key", "id"]).distinct().collect()
    assert sorted((r["key"], r["id"]) for r in met) == [(0, i) for i in range(5)]


def test_rows_from_all_tasks_are_compared_where_they_can_spill(spark):
    """However many rows come to one place, no task holds them all in Python."""
    docs = spark.createDataFrame([("1",), ("2",), ("2",)], "text string").repartition(3)

    def rows_of(batch: pa.RecordBatch) -> np.ndarray:
        return np.array([[key, int(text)] for text in batch.column("text").to_pylist() for key in (0, int(text))])

    met = meeting.rows_that_meet(docs, rows_of, ["key", "id"])
    assert {(r["key"], r["id"]) for r in met.collect()} == {(0, 1), (0, 2)}
    assert met._jdf.queryExecution().analyzed().toString().count("MapInArrow") == 1

"""Finding rows that share a key with another row, whatever the keys' skew."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.words import mix, small_batches

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows that a task gathers before it sorts them. Sorting and sending takes several
#: times their size, in Python and once more in the executor that receives them.
ROWS_IN_MEMORY = 1 << 16


def _starts(keys: np.ndarray) -> np.ndarray:
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    return new


def _distinct(rows: np.ndarray) -> np.ndarray:
    """Rows sorted by key and without repetitions."""
    rows = rows[np.lexsort(rows.T[::-1])]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]).any(axis=1)
    return rows[new]


def _combined(held: list[np.ndarray], fields: list[str]) -> pa.RecordBatch:
    """The distinct gathered rows, where each goes and whether it has met another.
    ``held`` is emptied, so its arrays do not outlive their copy."""
    rows = np.concatenate(held)
    held.clear()
    rows = _distinct(rows)
    first = _starts(rows[:, 0])
    met = ~first
    met[:-1] |= ~first[1:]
    spread = np.where(first, rows[:, 0], mix(rows.view(np.uint64).sum(axis=1, dtype=np.uint64)).view(np.int64))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (spread, *rows.T, met.astype(np.int64))], fields)


def rows_that_meet(docs: DataFrame, rows_of: Callable[[pa.RecordBatch], np.ndarray], names: list[str]) -> DataFrame:
    """Rows whose first column, the key, two or more different ones have. A row
    may come more than once.

    ``rows_of`` turns a batch of ``docs`` (with a column ``text``) into an array
    of whole numbers with the columns ``names``. Keys are sorted and compared
    with their neighbours, first within the rows that a task gathers. Of each key
    these send one row to the place where they are compared with others; the
    key's other rows are known to meet and are spread evenly. So no key sends
    more rows to one place than there are such gatherings, however common it is.
    Spark sorts the rows of a place, on disk if need be.
    """
    fields = ["spread", *names, "met"]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in small_batches(batches):
            held.append(rows_of(batch))
            count += len(held[-1])
            if count > ROWS_IN_MEMORY:
                yield _combined(held, fields)
                count = 0
        if count:
            yield _combined(held, fields)

    schema = ", ".join(f"{c} long" for c in fields)
    place, others = Window.partitionBy("spread", names[0]), F.struct(*names[1:])
    return (docs.mapInArrow(emit, schema)
            .withColumn("several", F.min(others).over(place) != F.max(others).over(place))
            .where("met = 1 OR several").select(*names))

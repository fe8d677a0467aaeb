"""Mixing sources to target weights by temperature.

A source's weight is its share of all words, raised to an exponent and
normalised: 1 keeps the corpus as it is, 0 gives every source the same weight.
The exponent is found by bisection as the one that meets a target entropy, or
as the smallest at which no source is repeated more than ``max_repeats`` times.

The weights are realised as passes over the sources. In every pass a source's
documents come in a new pseudo-random permutation; the last pass is cut where
the source's word budget is used up. ``place`` puts all copies in one order, in
which every stretch holds the sources at their weights, and ``block`` divides
that order into equal blocks.

Documents without words are never drawn. A null source is a source of its own.
Rows that repeat a ``doc_id`` are drawn together.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillstar.llm.words import find_words, small_batches
from tillstar.session import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Places in a permutation; the cut of a pass is found in two steps of the root.
PLACES = 1 << 20
_STEP = 1 << 10
_POINTS = 15


@F.arrow_udf(LongType())
def count_words(texts: pa.Array) -> pa.Array:
    """Number of words in each text."""
    whole = pa.RecordBatch.from_arrays([texts], ["text"])
    parts = [np.diff(find_words(b.column("text")).bounds) for b in small_batches(iter([whole]))]
    return pa.array(np.concatenate(parts).astype(np.int64) if parts else np.zeros(0, np.int64))


def find_exponent(shares: DataFrame, *, budget: float = 1.0, max_repeats: float | None = None,
                  entropy: float | None = None) -> tuple[float, float]:
    """The exponent for the column ``share`` and the sum that normalises the
    weights. ``entropy`` is in nats; ``budget`` is in corpora."""
    low, high = 0.0, 1.0
    for _ in range(5):
        tried = [low + (high - low) * k / (_POINTS + 1) for k in range(_POINTS + 2)]
        sums = shares.agg(*(f(F.pow("share", F.lit(a))).alias(f"{n}{k}") for k, a in enumerate(tried) for n, f in (
            ("z", F.sum), ("h", lambda p: F.sum(p * F.log("share"))), ("r", lambda p: F.max(p / F.col("share"))))))
        row = sums.first()
        if row["z0"] is None:
            return 1.0, 1.0

        def too_flat(k: int) -> bool:
            total = row[f"z{k}"]
            if entropy is not None:
                return np.log(total) - tried[k] * row[f"h{k}"] / total > entropy
            return budget * row[f"r{k}"] / total > max_repeats

        k = next((k for k in range(len(tried)) if not too_flat(k)), len(tried) - 1)
        if k == 0:
            return tried[0], row["z0"]
        low, high = tried[k - 1], tried[k]
        found = high, row[f"z{k}"]
    return found


def _place(turn: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", turn), F.lit(PLACES))


def _cuts(counted: DataFrame, quotas: DataFrame) -> DataFrame:
    """Per source the place at which its last pass ends: the words before it
    stay within the rest of the budget. Sums over ranges of places find it, so
    no source is ever sorted as a whole."""
    rows = counted.join(quotas, F.col("source").eqNullSafe(F.col("q_source"))).select(
        F.col("q_source"), "passes", "rest", "n_words", _place(F.col("passes")).alias("place"))
    cut = None
    for step in (_STEP, 1):
        at = F.floor(F.col("place") / step) * step
        inside = rows if cut is None else rows.join(
            cut.select(F.col("q_source").alias("c_source"), "low", "used"),
            F.col("q_source").eqNullSafe(F.col("c_source")) & F.expr(f"place >= low AND place < low + {_STEP}"))
        used = F.lit(0) if cut is None else F.col("used")
        sums = inside.groupBy("q_source", "rest", used.alias("before"), at.alias("at")).agg(F.sum("n_words").alias("w"))
        running = F.sum("w").over(Window.partitionBy("q_source").orderBy("at")) + F.col("before")
        sums = sums.withColumn("until", running)
        over = F.col("until") > F.col("rest")
        cut = stage(sums.groupBy("q_source").agg(
            F.coalesce(F.min(F.when(over, F.col("at"))), F.max("at") + step).alias("low"),
            F.coalesce(F.max(F.when(~over, F.col("until"))), F.min("before")).alias("used")), "cuts")
    return cut.select(F.col("q_source").alias("c_source"), F.col("low").alias("cut"))


def mix_sources(docs: DataFrame, *, budget: float = 1.0, max_repeats: float = 4.0, entropy: float | None = None,
                blocks: int = 1024) -> DataFrame:
    """``docs`` once for every time they are drawn, with ``pass`` (from 0),
    ``place`` (0 to 1) and ``block``.

    ``budget`` is the number of words to draw, as a multiple of the corpus.
    Columns of ``docs`` with those names are replaced.
    """
    counted = stage(docs.select("doc_id", "source", count_words("text").alias("n_words")).where("n_words > 0"), "words")
    totals = stage(counted.groupBy("source").agg(F.sum("n_words").alias("words")), "sources")
    corpus = totals.agg(F.sum("words")).first()[0] or 1
    shares = totals.withColumn("share", F.col("words") / corpus)
    exponent, total = find_exponent(shares, budget=budget, max_repeats=max_repeats, entropy=entropy)
    # Rounded, as a source drawn 0.9999999999999998 times would lose its last document.
    repeats = F.round(budget * F.pow("share", F.lit(exponent)) / F.lit(total) / F.col("share"), 9)
    quotas = shares.select(F.col("source").alias("q_source"), repeats.alias("repeats"),
                           F.floor(repeats).alias("passes"),
                           ((repeats - F.floor(repeats)) * F.col("words")).alias("rest"))
    quotas = stage(quotas, "quotas")
    # Written tables have a known size: Spark broadcasts them while they are small.
    cuts = stage(quotas.join(_cuts(counted, quotas), F.col("q_source").eqNullSafe(F.col("c_source")))
                 .drop("c_source"), "quotas")
    turns = F.filter(F.sequence(F.lit(0).cast("long"), F.col("passes")),
                     lambda t: (t < F.col("passes")) | (_place(F.col("passes")) < F.col("cut")))
    place = (F.col("pass") + _place(F.col("pass")) / PLACES) / F.greatest("repeats", F.lit(1e-9))
    kept = [c for c in docs.columns if c not in ("pass", "place", "block")]
    return (docs.select(*kept).where(count_words("text") > 0)
            .join(cuts, F.col("source").eqNullSafe(F.col("q_source")))
            .withColumn("pass", F.explode(turns))
            .withColumn("place", F.least(place, F.lit(1.0)))
            .withColumn("block", F.least(F.floor(F.col("place") * blocks), F.lit(blocks - 1)).cast("int"))
            .select(*kept, "pass", "place", "block"))

"""Deduplication, mandatory-field and business-rule validation, and the
data-quality counts of a Silver run.

The steps tag rows instead of splitting them: one ``error_reason`` column
(null for accepted rows) carries the first reason a row is rejected, so a
run evaluates its input once and every row ends with exactly one outcome.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.cleansing import UNKNOWN_CUSTOMER
from tillstar.functions.rules import RULES, first_failing_rule
from tillstar.session import stage

DUPLICATE = "duplicate_transaction"
MANDATORY_NULL = "mandatory_null"
ACCEPTED = "accepted"


def _unique(names: Sequence[str]) -> list[str]:
    seen: list[str] = []
    for n in names:
        if n not in seen:
            seen.append(n)
    return seen


def flag_latest(rows: DataFrame, key: str = "transaction_id",
                ts: str = "transaction_ts",
                tiebreak: Sequence[str] = ("source_file", "line_no"),
                identity: Sequence[str] = ("source_file", "line_no"),
                versions: DataFrame | None = None) -> DataFrame:
    """Adds ``_latest``: true for the one row kept per ``key``.

    ``versions`` may hold the same rows in another partitioning, from which the
    kept ones are then found.

    The kept row has the latest ``ts`` (nulls last), then the greatest
    ``tiebreak`` values. All null keys form one group. The winner per key
    is found with a max aggregate (partially aggregated before the shuffle,
    so a hot key or the null group never lands whole in one task) and is
    joined back on the row ``identity``, which is unique and spreads evenly.
    """
    winners = _winners(rows if versions is None else versions, key, ts, tiebreak, identity)
    return _flag(rows, winners, identity)


def _winners(versions: DataFrame, key: str, ts: str, tiebreak: Sequence[str], identity: Sequence[str]) -> DataFrame:
    """Per ``key`` the ``identity`` of the row kept, and how many ``_versions`` there are."""
    fields = _unique(list(tiebreak) + list(identity))
    order = F.struct(F.col(ts).isNotNull().alias("_has_ts"), F.col(ts).alias("_ts"),
                     *[F.col(c) for c in fields])
    return (versions.groupBy(key).agg(F.max(order).alias("_best"), F.count(F.lit(1)).alias("_versions"))
            .select(key, *[F.col(f"_best.{c}").alias(c) for c in identity if c != key], "_versions"))


def _flag(rows: DataFrame, winners: DataFrame, identity: Sequence[str]) -> DataFrame:
    return (rows.join(winners.select(*identity, F.lit(True).alias("_latest")), list(identity), "left")
            .withColumn("_latest", F.coalesce("_latest", F.lit(False))))


#: Bits of the filter for keys with several versions (8 MB), and of one bitmap.
_FILTER_BITS, _BITMAP_BITS = 1 << 26, 1 << 15


def flag_latest_in_place(rows: DataFrame, key: str = "transaction_id", ts: str = "transaction_ts",
                         tiebreak: Sequence[str] = ("source_file", "line_no"),
                         identity: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """``flag_latest`` for large tables: most rows stay where they lie.

    A row that is the only version of its key is the latest. A filter of fixed
    size knows every key with several versions, and a few others by chance. Only
    rows that it picks travel to be compared with the winners.
    """
    winners = stage(_winners(rows, key, ts, tiebreak, identity), "winners")
    place = F.pmod(F.xxhash64(key), F.lit(_FILTER_BITS))
    bits = (winners.where("_versions > 1").select(place.alias("_place"))
            .groupBy(F.expr(f"_place div {_BITMAP_BITS}").alias("_bitmap"))
            .agg(F.bitmap_construct_agg(F.col("_place") % _BITMAP_BITS).alias("_bits")))
    bits = F.broadcast(stage(bits, "filter"))
    byte = F.conv(F.hex(F.expr(f"substring(_bits, int(_place % {_BITMAP_BITS} div 8) + 1, 1)")), 16, 10).cast("int")
    picked = F.coalesce(F.getbit(byte, (F.col("_place") % 8).cast("int")) == 1, F.lit(False))
    for c in (key, *identity):
        picked = picked | F.col(c).isNull()

    def pick(table: DataFrame) -> DataFrame:
        placed = table.withColumn("_place", place)
        return (placed.join(bits, F.expr(f"_place div {_BITMAP_BITS}") == F.col("_bitmap"), "left")
                .withColumn("_picked", picked).drop("_place", "_bitmap", "_bits"))

    marked = pick(rows)
    alone = marked.where(~F.col("_picked")).drop("_picked").withColumn("_latest", F.lit(True))
    compared = _flag(marked.where("_picked").drop("_picked"), pick(winners).where("_picked"), identity)
    return alone.unionByName(compared)


def mandatory_missing(columns: Sequence[str] = ("transaction_id", "customer_id")) -> Column:
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return cond


def tag_rejects(flagged: DataFrame, rules=RULES,
                mandatory: Sequence[str] = ("transaction_id", "customer_id")) -> DataFrame:
    """Adds ``error_reason`` in pipeline order: superseded versions first,
    then missing mandatory fields, then the first failing business rule."""
    reason = (F.when(~F.col("_latest"), F.lit(DUPLICATE))
              .when(mandatory_missing(mandatory), F.lit(MANDATORY_NULL))
              .otherwise(first_failing_rule(rules)))
    return flagged.withColumn("error_reason", reason)


def dedup_keep_latest(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("_latest"))


def duplicate_rejects(flagged: DataFrame) -> DataFrame:
    return (flagged.where(~F.col("_latest"))
            .withColumn("error_reason", F.lit(DUPLICATE)))


def rejects(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("error_reason").isNotNull())


def accepted(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("error_reason").isNull())


def rule_reject_counts(tagged: DataFrame, rules=RULES) -> DataFrame:
    """Rows charged to each business rule that fired: (error_reason, rejected)."""
    names = [r[0] for r in rules]
    return (tagged.where(F.col("error_reason").isin(*names))
            .groupBy("error_reason").agg(F.count(F.lit(1)).alias("rejected")))


def reconciliation(tagged: DataFrame) -> DataFrame:
    """Every input row under exactly one outcome: (outcome, row_count)."""
    outcome = F.coalesce(F.col("error_reason"), F.lit(ACCEPTED))
    return tagged.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("row_count"))


def outcomes_by_source(tagged: DataFrame, source: str = "source_file") -> DataFrame:
    """Rows per source file and outcome: (source_file, outcome, row_count).
    Traces rejects back to the files, and so the senders, they came from."""
    outcome = F.coalesce(F.col("error_reason"), F.lit(ACCEPTED))
    return tagged.groupBy(F.col(source).alias("source_file"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("row_count"))


def distinct_by_key(rows: DataFrame, key: str = "transaction_id") -> DataFrame:
    """One arbitrary row per key (all null keys form one group)."""
    return rows.dropDuplicates([key])


# Metric name and the condition it counts, over the deduplicated rows ...
DEDUPED_METRICS = (
    ("rows_total", lambda: F.lit(True)),
    ("invalid_ratings_count", lambda: ~F.col("ratings").between(1, 5)),
    ("invalid_age_count", lambda: ~F.col("age").between(10, 100)),
    ("negative_amount_count", lambda: F.col("amount") < 0),
    ("mapped_gender_count", lambda: F.col("gender") == "Unknown"),
    ("mapped_income_count", lambda: F.col("income") == "Medium"),
    ("mapped_payment_count", lambda: F.col("payment_method") == "Other"),
)
# ... and over the final Silver rows.
FINAL_METRICS = (
    ("rows_final", lambda: F.lit(True)),
    ("null_customer_count", lambda: F.col("customer_id") == UNKNOWN_CUSTOMER),
    ("null_amount_count", lambda: F.col("amount").isNull()),
)


def _count_metrics(df: DataFrame, metrics) -> DataFrame:
    wide = df.agg(*[F.count_if(cond()).cast("long").alias(name) for name, cond in metrics])
    return wide.unpivot([], [name for name, _ in metrics], "metric_name", "metric_value")


def dq_metrics(deduped: DataFrame, final: DataFrame) -> DataFrame:
    """The ten data-quality counts as (metric_name, metric_value) rows:
    one aggregate pass over the deduplicated rows, one over the final rows."""
    return _count_metrics(deduped, DEDUPED_METRICS).unionByName(
        _count_metrics(final, FINAL_METRICS))

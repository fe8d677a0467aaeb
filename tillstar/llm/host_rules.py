"""Quality rules per host, in SQL functions only.

Every document is measured and judged by plain text rules. The failures are
added up by host (the ``source`` column), and each host's failure rate is
shrunk towards the corpus by a beta prior estimated from all hosts, so a host
with three bad pages out of three is not condemned like one with three
thousand. Hosts whose shrunk rate passes ``max_rate`` lose all their documents;
other hosts lose only documents that fail the two base rules.

Null texts have no words and fail. Documents without a source belong to no host
and are judged alone. Repeated rows count as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.session import stage

SYMBOLS = "#*$%&|<>"
WINDOW = 8
_WHITE = " \t\n\x0b\x0c\r"


def _let(value: str, name: str, body: str) -> str:
    """``body`` with ``value`` computed once and bound to ``name``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _repeated_words() -> Column:
    """Words inside runs of ``WINDOW`` words that the text holds at least twice."""
    run = ", ".join(f"h[i + {k}]" for k in range(WINDOW))
    runs = f"transform(sequence(0, size(h) - {WINDOW}), i -> xxhash64({run}))"
    # Sorted by hash, equal runs are neighbours; their places then cover the words.
    paired = _let("sort_array(transform(r, (x, i) -> struct(x AS run, i AS at)))", "s",
                  "transform(filter(transform(s, (x, i) -> struct(x.at AS at, "
                  "(i > 0 AND get(s, i - 1).run = x.run) OR coalesce(get(s, i + 1).run = x.run, false) AS twice)), "
                  "x -> x.twice), x -> x.at)")
    covered = _let(f"sort_array({paired})", "p",
                   f"aggregate(transform(p, (x, i) -> least({WINDOW}, coalesce(get(p, i + 1) - x, {WINDOW}))), 0, "
                   "(a, b) -> a + b)")
    counted = _let(runs, "r", f"CASE WHEN size(array_distinct(r)) = size(r) THEN 0 ELSE {covered} END")
    return F.expr(_let("transform(words, w -> xxhash64(w))", "h",
                       f"CASE WHEN size(h) <= {WINDOW} THEN 0 ELSE {counted} END"))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and what the rules look at, as counts."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.translate(x, _WHITE, "")) > 0)
    return (docs.select("doc_id", "source", text.alias("text"),
                        F.filter(F.split(text, r"[\x20\x09-\x0D]+", -1), lambda w: w != "").alias("words"),
                        F.transform(lines, lambda x: F.xxhash64(x)).alias("lines"))
            .select("doc_id", "source", F.size("words").cast("long").alias("n_words"),
                    F.length(F.translate("text", _WHITE, "")).cast("long").alias("word_chars"),
                    (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    _repeated_words().cast("long").alias("n_repeat_words")))


def judge_hosts(measured: DataFrame, *, max_rate: float = 0.5) -> DataFrame:
    """Per host its documents, how many fail a rule, the shrunk ``rate`` and
    whether the host fails."""
    fails = F.expr("base_failed OR 10 * n_symbols > word_chars OR word_chars > 20 * n_words OR 2 * n_dup_lines > n_words")
    hosts = stage(measured.where("source IS NOT NULL").groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum(fails.cast("long")).alias("n_failed")), "hosts")
    share = F.col("n_failed") / F.col("n_docs")
    seen = hosts.agg((F.sum("n_failed") / F.sum("n_docs")).alias("mean"), F.var_pop(share).alias("spread"),
                     F.avg(1 / F.col("n_docs")).alias("noise")).first()
    mean = seen["mean"] or 0.0
    # What the rates differ by beyond chance sets the strength of the prior.
    spread = max((seen["spread"] or 0.0) - mean * (1 - mean) * (seen["noise"] or 0.0), 1e-6)
    strength = max(mean * (1 - mean) / spread - 1, 1.0)
    rate = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return hosts.withColumn("rate", rate).withColumn("host_failed", F.col("rate") > max_rate)


def apply_host_rules(docs: DataFrame, *, min_words: int = 20, max_repeated: int = 30,
                     max_rate: float = 0.5) -> DataFrame:
    """Per document its measures, ``base_failed`` (fewer than ``min_words``
    words, or more than ``max_repeated`` percent of them repeated), its host's
    shrunk failure rate, and ``kept``."""
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    measured = stage(measure(docs).withColumn("base_failed", failed), "measures")
    hosts = stage(judge_hosts(measured, max_rate=max_rate).select("source", "rate", "host_failed"), "verdicts")
    return (measured.join(hosts, "source", "left").withColumnRenamed("rate", "host_rate")
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False)))
            .drop("host_failed"))

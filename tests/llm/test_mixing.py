"""Source weights and how the drawn documents realise them."""

import math

import pytest
from pyspark.sql import functions as F

from tillstar.llm.mixing import find_exponent, mix_sources


@pytest.fixture
def docs(spark):
    rows = [(i, "big", "a b c d") for i in range(3000)] + [(5000 + i, "small", "a b") for i in range(600)]
    rows += [(9000 + i, None, "a b c d e") for i in range(200)] + [(1, "big", None), (2, "empty", "")]
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def weights(mix):
    rows = mix.groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("w")).collect()
    total = sum(r.w for r in rows)
    return {r.source: r.w / total for r in rows}, total


def test_repeats_stay_within_the_limit(docs):
    mix = mix_sources(docs, max_repeats=3.0).cache()
    share, total = weights(mix)
    assert total == pytest.approx(14200, rel=0.01)
    most = {s: share[s] * total / words for s, words in (("big", 12000), ("small", 1200), (None, 1000))}
    assert max(most.values()) == pytest.approx(3.0, rel=0.02) and most["big"] < 1
    copies = mix.groupBy("source", "doc_id").count().groupBy("source").agg(F.max("count") - F.min("count")).collect()
    assert all(r[1] <= 1 for r in copies) and mix.where("place < 0 OR place > 1").isEmpty()
    early, _ = weights(mix.where("place < 0.5"))
    assert all(early[s] == pytest.approx(share[s], abs=0.03) for s in share)


def test_without_repeats_every_document_comes_once(spark):
    rows = [(100 * s + i, f"s{s}", "a b c") for s in range(1, 12) for i in range(s * s)]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), max_repeats=1.0)
    assert sorted(r.doc_id for r in mix.select("doc_id").collect()) == [r[0] for r in rows]


def test_exponent_meets_the_entropy(spark):
    shares = spark.createDataFrame([(0.7,), (0.2,), (0.1,)], "share double")
    exponent, total = find_exponent(shares, entropy=1.0)
    p = [x ** exponent / total for x in (0.7, 0.2, 0.1)]
    assert sum(p) == pytest.approx(1) and -sum(x * math.log(x) for x in p) == pytest.approx(1.0, abs=1e-3)


def test_empty_table(docs):
    assert mix_sources(docs.limit(0)).count() == 0


def test_clashing_columns_and_repeated_rows(spark):
    rows = [(i // 2, "a", "one two", "x", -1, 7) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, pass string, place int, block int")
    mix = mix_sources(docs, max_repeats=1.0)
    assert mix.columns == ["doc_id", "source", "text", "pass", "place", "block"]
    assert sorted(r.doc_id for r in mix.collect()) == [r[0] for r in rows]
    assert mix.where("pass <> 0 OR place < 0 OR place > 1 OR block < 0").isEmpty()

"""The quality classifier on held-out documents. All texts are made up."""

import random

import numpy as np

from tillstar.llm.quality import fit_quality, isotonic, score_quality


def documents(count, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        words = ["".join(rng.choice("aeinorst") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(20, 90))]
        good = i % 4 != 0
        rows.append((i, " ".join(words) + "." if good else " | ".join(words) if i % 8 else "!! ".join(words).upper(), int(good)))
    return rows


def test_held_out_accuracy(spark):
    rows = documents(600, 1)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 400] + [(None, 1), (5, None)],
                                   "doc_id long, quality int")
    scored = score_quality(docs, fit_quality(docs, labels)).collect()
    right = [(r.score >= 0.7) == bool(rows[r.doc_id][2]) for r in scored if r.doc_id >= 400]
    assert len(right) == 200 and np.mean(right) > 0.95
    assert all(0 <= r.score <= 1 for r in scored)


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (2, "x" * 100000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    assert {r.score for r in score_quality(docs, fit_quality(docs, labels.limit(0))).collect()} == {0.5}
    assert {r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()} == {1.0}
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), labels)).count() == 0


def test_isotonic_pools_violations():
    knots, levels = isotonic([0, 1, 2, 3], [0.0, 0.6, 0.4, 1.0], [1, 1, 1, 1])
    assert np.allclose(np.interp([0, 1, 2, 3], knots, levels), [0, 0.5, 0.5, 1])

"""The shingle join against a comparison of all pairs."""

import random
import re

import pytest

from tillstar.llm.shingle_join import shingle_groups, small_set_boundary, subset_count


def shingles(text, length=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def expected(docs, percent=85):
    sets = {d: shingles(t) for d, t in docs}
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {d: (len(sets[d]), root(d)) for d in sets}


@pytest.mark.parametrize("words", [(1, 30), (60, 200)])
def test_equals_all_pairs(spark, words):
    rng = random.Random(words[1])
    vocabulary = ["w%d" % i for i in range(300)] + ["É", "x"]
    passage = " ".join(rng.choice(vocabulary) for _ in range(25))
    docs = []
    for family in range(12):
        text = [rng.choice(vocabulary) for _ in range(rng.randrange(*words))]
        for _ in range(12):
            copy = list(text)
            for _ in range(rng.randrange(0, 1 + len(copy) // 20)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            if rng.random() < 0.2:
                copy.append(passage)
            docs.append((len(docs), rng.choice([" ", "\n"]).join(copy)))
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_groups(frame).collect()}
    assert got == expected(docs)


def test_small_sets_of_one_size_need_their_own_overlap(spark):
    """Sets of seven that share six do not link (6 of 8), though a set of six
    would link with both."""
    middle = "a b c d e f g h i"
    docs = [(i, " ".join(f"{x}{i}" for x in middle.split())) for i in range(5)]
    docs += [(10, f"x {middle}"), (11, f"{middle} y"), (12, f"{middle} z")]
    for rows in (docs, [*docs, (13, middle)]):
        got = {r.doc_id: (r.n_shingles, r.component_id)
               for r in shingle_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert got == expected(rows)


def test_odd_rows(spark):
    rows = [(3, "A b c"), (1, "a B c"), (2, "a b"), (4, None), (5, " "), (6, ""), (None, "a b c"), (3, "A b c")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.n_shingles, r.component_id) for r in shingle_groups(frame).collect()))
    assert got == [(0, 1, None), (1, 1, 1), (2, 1, 2), (3, 1, 1), (3, 1, 1), (4, 0, 4), (5, 0, 5), (6, 0, 6)]
    assert shingle_groups(frame.limit(0)).count() == 0


def test_boundary_follows_the_sizes():
    assert subset_count(5, 85) == 1
    assert small_set_boundary({6: 5, 300: 100}, 85) == 7
    assert small_set_boundary({20: 5}, 85) == 0

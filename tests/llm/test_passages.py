"""Repeated passages against a plain count of all passages."""

import re
from collections import Counter

from tests.llm.texts import ODD, WHITE, frame, random_texts
from tillstar.llm import substring_dedup
from tillstar.llm.anchors import shared_anchors
from tillstar.llm.passage_dedup import repeated_passages
from tillstar.llm.substring_dedup import remove_repeated_substrings


def test_spans_equal_plain_count(spark):
    texts = ODD + random_texts(80, 3)
    words = [re.findall(WHITE, t or "") for t in texts]
    count = Counter(tuple(w[i:i + 15]) for w in words for i in range(len(w) - 14))
    want = {(d, i + k) for d, w in enumerate(words) for i in range(len(w) - 14) if count[tuple(w[i:i + 15])] > 1
            for k in range(15)}
    rows = repeated_passages(frame(spark, texts).repartition(4), length=15, spread=6).collect()
    got = [(r.doc_id, i) for r in rows for i in range(r.start, r.end)]
    assert want and len(got) == len(set(got)) and set(got) == want
    assert repeated_passages(frame(spark, texts).limit(0)).count() == 0


def test_repeated_substrings_equal_plain_search(spark):
    texts = ODD + random_texts(80, 6)
    words = [re.findall(WHITE, t or "") for t in texts]
    seen, want = set(), {}
    for d, w in enumerate(words):
        gone = set()
        for i in range(len(w) - 19):
            run = tuple(w[i:i + 20])
            if run in seen:
                gone |= set(range(i, i + 20))
            seen.add(run)
        want[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    docs = frame(spark, texts)
    rows = remove_repeated_substrings(docs.union(docs.limit(0)).repartition(4)).collect()
    assert any(n for _, n, _ in want.values())
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows} == want
    nameless = docs.selectExpr("cast(NULL AS long) AS doc_id", "text")
    assert remove_repeated_substrings(nameless).where("n_removed > 0").count() == 0
    assert remove_repeated_substrings(docs.limit(0)).count() == 0


def test_common_passage_in_different_surroundings(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SAMPLED", 1)
    shared = [f"s{i}" for i in range(25)]
    own = [[f"d{d}x{i}" for i in range(24)] for d in range(100)]
    docs = frame(spark, [" ".join(w[:12] + shared + w[12:]) for w in own])
    rows = {r.doc_id: r.text for r in remove_repeated_substrings(docs).collect()}
    assert rows == {d: " ".join(w[:12] + (shared if d == 0 else []) + w[12:]) for d, w in enumerate(own)}

    near = docs.join(shared_anchors(docs, 20, 12), "doc_id").select("doc_id", "text", "anchors").toArrow()
    common = substring_dedup._common_anchors(docs, 20, 12)
    sent = [b.to_pandas() for b in substring_dedup._pieces(iter(near.combine_chunks().to_batches()), 20, 12, common)]
    assert sent and max(x.groupby("key").size().max() for x in sent) < substring_dedup.COMMON


def test_only_so_many_anchors_count_as_common(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SAMPLED", 1)
    monkeypatch.setattr(substring_dedup, "COMMON", 2)
    often, seldom = (" ".join(f"{c}{i}" for i in range(40)) for c in "os")
    docs = frame(spark, [often] * 20 + [seldom] * 3)
    every = substring_dedup._common_anchors(docs, 20, 12)
    of_often = substring_dedup._common_anchors(docs.where("doc_id < 20"), 20, 12)
    monkeypatch.setattr(substring_dedup, "MOST_COMMON", len(every) - 1)
    assert set(substring_dedup._common_anchors(docs, 20, 12)) == set(of_often) < set(every)

"""The ready-made plans against plain Python, over a small folder of tables. All
texts, addresses and vectors are made up."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest

from tests.llm.test_privacy import expected as private_spans
from tests.llm.test_scans import measures, phrase_places
from tests.llm.texts import ODD, WHITE, frame, random_texts
from tillstar.llm import plans
from tillstar.llm.byte_tokens import ByteTokenizer, read_ranks

MARKS = ["a.b@c.test", "1.2.3.4", "4111 1111 1111 1111", "+1 (555) 010-9999", "MIT license"]


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    return ODD + random_texts(60, 9, phrases=MARKS) + ["one text that comes twice " * 5] * 2


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    frame(spark, texts).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(len(texts))], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    rng = np.random.RandomState(1)
    vectors = [(i, rng.normal(size=64).tolist()) for i in range(150)] + [(150, None), (151, [float("nan")] * 64), (152, [None] * 64)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path


def rows(plan, spark, folder):
    return {r.doc_id: r for r in plan(spark, folder).collect()}


def test_quality_scores(spark, folder, texts):
    got = rows(plans.quality_scores, spark, folder)
    assert len(got) == len(texts)
    for r in got.values():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)


def test_private_data(spark, folder, texts):
    got = rows(plans.private_data, spark, folder)
    assert len(got) == len(texts) and any(r.n_email and r.n_card for r in got.values())
    for i, r in got.items():
        spans = private_spans(texts[i])
        written = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(
            sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone"))
        assert r.base_sha256 == sha(",".join(written)) and r.spans.split(",")[:len(written)] == (written or r.spans.split(",")[:0])


def test_near_copy_groups(spark, folder, texts):
    def shingles(text):
        words = re.findall(WHITE, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for k, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[k] = min(group[i], group[k])
    got = rows(plans.near_copy_groups, spark, folder)
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_scans(spark, folder, texts):
    found = rows(plans.license_scan, spark, folder)
    hosts = rows(plans.host_quality, spark, folder)
    for i, text in enumerate(texts):
        r, h = found[i], hosts[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == phrase_places(text)
        assert (h.n_words, h.word_chars, h.n_symbols, h.n_dup_lines, h.n_repeat_words, h.base_failed) == measures(text)
        assert not (h.kept and h.base_failed)


def test_without_repeated_substrings(spark, folder, texts):
    seen = set()
    got = rows(plans.without_repeated_substrings, spark, folder)
    for i, text in enumerate(texts):
        words, gone = re.findall(WHITE, text or ""), set()
        for at in range(len(words) - 19):
            run = tuple(words[at:at + 20])
            if run in seen:
                gone |= set(range(at, at + 20))
            seen.add(run)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (
            len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone)))


def test_byte_tokens_round_trip(spark, folder, texts):
    plain = ByteTokenizer(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))).pieces
    for i, r in rows(plans.byte_tokens_round_trip, spark, folder).items():
        ids = plain.encode_ordinary(texts[i] or "")
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), sha(np.array(ids, dtype="<u4").tobytes()), sha(texts[i] or ""))


def test_embeddings(spark, folder):
    white = plans.whitened_embeddings(spark, folder).collect()
    assert len(white) == 150 * 8 and {r.component for r in white} == set(range(1, 9)) and {r.n for r in white} == {150}
    assert len({r.identity_error for r in white}) == 1 and white[0].identity_error < 1e-9
    shares = [next(r.explained for r in white if r.component == k) for k in range(1, 9)]
    assert shares == sorted(shares, reverse=True) and sum(shares) < 1
    assert sum(r.whitened for r in white if r.component == 1) == pytest.approx(0, abs=1e-6)
    groups = plans.embedding_clusters(spark, folder).collect()
    assert len(groups) == 150 and {r.inertia for r in groups} == {sum(r.distance for r in groups)}
    assert all(r.cluster_inertia == sum(o.distance for o in groups if o.cluster == r.cluster) for r in groups)
    assert len({(r.cluster, r.centroid_sha256) for r in groups}) == len({r.cluster for r in groups})

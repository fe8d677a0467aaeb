"""Byte-level BPE against the whole-text encoder. All texts are made up."""

import os
import random

import numpy as np
import pytest

from tests.llm.texts import ODD, frame, random_texts
from tillstar.llm.byte_tokens import ByteTokenizer, decode_tokens, encode_texts, read_ranks

SIGNS = ["a", "b", "'", " ", "\n", "\t", "s", "re", "don't", "1", "23", "é", "漢字", "　", "\x1c", "\x85", "!", "--",
         " the", "ing", "  ", "\r\n", "😀", "​", "́"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("part", [1, 7, 64])
def test_joined_parts_equal_the_whole_text(ranks, part):
    tokenizer, rng = ByteTokenizer(ranks, part), random.Random(part)
    for i in range(1500):
        text = "".join(rng.choice(SIGNS if i % 3 else SIGNS[:6]) for _ in range(rng.randrange(150)))
        ids = tokenizer.encode(text)
        assert ids == tokenizer.pieces.encode_ordinary(text)
        assert tokenizer.decode(np.array(ids, dtype="<u4")) == text.encode()


def test_long_runs(ranks):
    tokenizer = ByteTokenizer(ranks)
    for text in ("x" + " " * 5000 + "y", "\n" * 3000, "a" * 5000, " " * 2048 + "\n'", "1\n" * 3000):
        assert tokenizer.encode(text) == tokenizer.pieces.encode_ordinary(text)
    beyond = " " * 300_000 + "word"  # more than the pattern can look ahead over
    ids = tokenizer.encode(beyond)
    assert tokenizer.decode(np.array(ids, dtype="<u4")) == beyond.encode()
    assert ids[-1:] == tokenizer.pieces.encode_ordinary(" word")


def test_tables_with_odd_texts_and_repeated_rows(spark, ranks):
    texts = ODD + random_texts(40, 3) + ["same", "same"]
    plain = ByteTokenizer(ranks).pieces
    docs = frame(spark, texts).withColumnRenamed("lang", "token_ids")
    rows = decode_tokens(encode_texts(docs, ranks), ranks).collect()
    assert len(rows) == len(texts) and "source" in rows[0]
    for r in rows:
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert ids == plain.encode_ordinary(texts[r.doc_id] or "") and r.n_tokens == len(ids)
        assert r.decoded == (texts[r.doc_id] or "").encode()
    assert encode_texts(docs.limit(0), ranks).count() == 0

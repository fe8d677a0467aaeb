"""Byte-level BPE: texts to token ids and back.

A text is halved until its parts are short. The parts are encoded, and two
neighbours are joined by encoding the stretch around their border again. That
stretch grows on both sides until it meets a place where white space follows a
word. Every word piece ends there, whatever lies beyond, so the tokens outside
the stretch cannot change. The joined tokens are those of the whole text.
Decoding halves the ids and concatenates the bytes of the halves.

Only short stretches are ever encoded, apart from long runs without white
space. A null text counts as an empty one and has no tokens; repeated rows are
encoded each for itself.
"""

from __future__ import annotations

import base64
import re
import sys
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillstar.llm.words import small_batches

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Word pieces, which are encoded separately: contractions, words, numbers,
#: other signs (each with a space before it) and white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters in a part that is encoded at once, and ids decoded at once.
PART = 1024
#: White space as the pattern of pieces understands it.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_FIRST_BREAK = re.compile(f"[^{_WHITE}](?=[{_WHITE}])")
_LAST_BREAK = re.compile(f".*[^{_WHITE}](?=[{_WHITE}])", re.DOTALL)
#: A run of white space too long for the pattern's look-ahead.
_LONG_GAP = re.compile(f"[{_WHITE}]{{{PART},}}")


class ByteTokenizer:
    """Encodes and decodes with the ranks of one vocabulary file."""

    def __init__(self, ranks: bytes, part: int = PART):
        pairs = map(bytes.split, ranks.splitlines())
        known = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.part = part
        self.size = {rank: len(token) for token, rank in known.items()}
        self.pieces = tiktoken.Encoding("pieces", pat_str=PIECES, mergeable_ranks=known, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=known, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, low: int, high: int) -> list[int]:
        if high - low <= self.part:
            return self._direct(text[low:high])
        middle = (low + high) // 2
        return self._join(text, low, middle, high, self._encode(text, low, middle), self._encode(text, middle, high))

    def _join(self, text: str, low: int, middle: int, high: int, left: list[int], right: list[int]) -> list[int]:
        width, start = 32, None
        while start is None:
            reach = max(low, middle - width)
            found = _LAST_BREAK.match(text, reach, middle)
            start = found.end() if found else low if reach == low else None
            width *= 4
        found = _FIRST_BREAK.search(text, middle, high)
        end = found.end() if found else high
        kept = len(left) - self._covering(reversed(left), text[start:middle])
        return left[:kept] + self._direct(text[start:end]) + right[self._covering(right, text[middle:end]):]

    def _covering(self, ids, text: str) -> int:
        """How many of the first ``ids`` make up the text."""
        missing, count = len(text.encode()), 0
        while missing:
            missing -= self.size[next(ids) if isinstance(ids, Iterator) else ids[count]]
            count += 1
        return count

    def _direct(self, text: str) -> list[int]:
        """The text's tokens, found at once. Of a long gap, all but the last
        character is one piece if a word follows, else all of it."""
        ids, at = [], 0
        for gap in _LONG_GAP.finditer(text) if len(text) >= PART else ():
            end = gap.end() - (gap.end() < len(text))
            ids += self.pieces.encode_ordinary(text[at:gap.start()]) + self.whole.encode_ordinary(text[gap.start():end])
            at = end
        return ids + self.pieces.encode_ordinary(text[at:])

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.part:
            return self.pieces.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def read_ranks(path: str) -> bytes:
    """The vocabulary file: a token in base64 and its rank on each line."""
    return Path(path).read_bytes()


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each row's ``text`` as unsigned
    32-bit little-endian integers, and ``n_tokens``. Columns of these names are
    replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kept = docs.select(*(c for c in docs.columns if c not in ("n_tokens", "token_ids")))
    schema = T.StructType([*kept.schema.fields, T.StructField("n_tokens", T.LongType()),
                           T.StructField("token_ids", T.BinaryType())])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(shared.value)
        for batch in small_batches(batches):
            ids = [np.array(tokenizer.encode(t.as_py() or ""), dtype="<u4") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([len(i) for i in ids], pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary())],
                names=schema.names)

    return kept.mapInArrow(encoded, schema)


def decode_tokens(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that each row's ``token_ids``
    stand for (null without ids). A column of this name is replaced."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    kept = encoded.select(*(c for c in encoded.columns if c != "decoded"))
    schema = T.StructType([*kept.schema.fields, T.StructField("decoded", T.BinaryType())])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(shared.value)
        for batch in batches:
            texts = [None if not i.is_valid else tokenizer.decode(np.frombuffer(i.as_py(), "<u4"))
                     for i in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=schema.names)

    return kept.mapInArrow(decoded, schema)

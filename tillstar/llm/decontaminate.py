"""Benchmark decontamination by template canonicalisation.

Numbers, names and units become typed placeholders, so a benchmark item that
was re-parameterised (other numbers, other names) still matches its original.
Template windows of documents and items are joined on their hashes. Matches
that lie at one offset must fill the slots consistently: one original value
always becomes the same new value. An item counts as leaked when consistent
windows cover at least ``coverage`` of its words.

Words are runs of letters and digits, compared without case. A number is a word
of digits; a unit is a known unit right after a number; a name is a capitalised
word. Capitals say little about the first word of a sentence and nothing in a
text in upper case, so each text is read in several ways: word for word, with
numbers and units as slots, and with names as slots too, once only inside
sentences and once also at their start. A match in any reading counts. Words
that an item has only at the start of sentences need not be filled consistently.

Windows of mostly placeholders say nothing and are left out, and items shorter
than ``window`` words never match. In a text without reliable capitals, new names
are not recognised, only the text between them.
Null texts have no words. Repeated documents or items are matched like any other.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.words import NON_ALNUM, Words, byte_set, find_words, mix, small_batches, windows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNITS = ("mm", "cm", "m", "km", "inches", "feet", "miles", "g", "kg", "pounds", "ml", "l", "liters", "seconds",
         "minutes", "hours", "days", "weeks", "months", "years", "cents", "dollars", "euros", "percent")
#: Bits of the fixed-size filter that spares windows no item can hold the join.
FILTER_BITS = 1 << 24
_DIGITS, _CAPITALS, _STOPS = byte_set((0x30, 0x39)), byte_set((0x41, 0x5A)), byte_set(
    (0x0A, 0x0A), (0x21, 0x21), (0x2E, 0x2E), (0x3A, 0x3A), (0x3F, 0x3F))
_NUMBER, _NAME, _UNIT = np.uint64(1), np.uint64(2), np.uint64(3)
#: Marks the value of a slot that may be no name, only a capital at the start of a sentence.
_LOOSE = np.uint64(2)


def _count(members: np.ndarray, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    at = np.flatnonzero(members[data])
    return np.searchsorted(at, end) - np.searchsorted(at, begin)


def _names(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Capitalised words inside sentences, and those that open one."""
    opening = _count(_STOPS, words.data, np.concatenate([[0], words.end])[:-1], words.begin) > 0
    starts = words.bounds[:-1]
    opening[starts[starts < len(opening)]] = True
    capital = _CAPITALS[words.data[words.begin]]
    return capital & ~opening, capital & opening


def template(words: Words, names: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each word's hash or placeholder, and which words are slots. Names are
    those inside sentences if none are given."""
    number = _count(_DIGITS, words.data, words.begin, words.end) == words.end - words.begin
    name = _names(words)[0] if names is None else names
    unit = np.isin(words.hashes, find_words(pa.array(UNITS), NON_ALNUM).hashes)
    unit[1:] &= number[:-1]
    starts = words.bounds[:-1]
    unit[starts[starts < len(unit)]] = False
    out = words.hashes.copy()
    out[name], out[unit], out[number] = _NAME, _UNIT, _NUMBER
    return out, number | name | unit


def _windows(words: Words, window: int, bits: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each window with enough literal words, in every reading: start word,
    hash and the values in its slots (0 for literal words). ``bits`` tells which
    hashes are of use."""
    inside, opening = _names(words)
    nothing = np.zeros(len(inside), dtype=bool)
    in_text = words.hashes ^ mix(words.owner().astype(np.uint64))
    loose = opening & ~np.isin(in_text, in_text[inside])
    values = (words.hashes & ~_LOOSE | np.uint64(1) | np.where(loose, _LOOSE, np.uint64(0))).view(np.int64)
    found = []
    for canonical, slot in ((words.hashes, nothing), template(words, nothing), template(words, inside),
                            template(words, inside | opening)):
        start, keys = windows(canonical, words.bounds, window)
        slots = np.concatenate([[0], np.cumsum(slot)])
        wanted = 2 * (slots[start + window] - slots[start]) <= window
        keys = keys.view(np.int64)
        if bits is not None:
            at = keys & (FILTER_BITS - 1)
            wanted &= (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
        start, keys = start[wanted], keys[wanted]
        found.append((start, keys, np.where(slot, values, 0)[start[:, None] + np.arange(window)]))
    start, keys, filled = (np.concatenate(x) for x in zip(*found, strict=True))
    # Readings that agree on a window give it once.
    once = np.unique(np.column_stack([start, keys]), axis=0, return_index=True)[1]
    return start[once], keys[once], filled[once]


def _window_rows(table: DataFrame, key: str, window: int, bits: np.ndarray | None = None) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = find_words(batch.column("text"), NON_ALNUM, fold_case=True)
            start, keys, filled = _windows(words, window, bits)
            owner = words.owner()[start]
            lists = pa.ListArray.from_arrays(np.arange(len(start) + 1, dtype=np.int32) * window, pa.array(filled.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).cast(pa.int64()).take(pa.array(owner)), pa.array(keys),
                 pa.array(start - words.bounds[owner]), pa.array(np.diff(words.bounds)[owner]), lists],
                [key, "window", "at", "words", "slots"])

    return table.select(key, "text").mapInArrow(
        rows, f"{key} long, window long, at long, words long, slots array<long>")


def _filter_bits(items: DataFrame) -> np.ndarray:
    """A bitmap, of fixed size, of the window hashes that items hold."""
    slot = F.col("window").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1  # Spark numbers its bitmaps from 1
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in (items.groupBy(F.bitmap_bucket_number(slot).alias("part"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()):
        start = (row["part"] - 1) * len(row["bits"])
        bits[start:start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return bits


def leaked_items(docs: DataFrame, benchmark: DataFrame, *, window: int = 8, coverage: float = 0.5) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, the share
    of the item's words found (``covered``) and how many of its slots hold
    other values than in the item (``n_changed``)."""
    items = _window_rows(benchmark, "item_id", window)
    found = _window_rows(docs, "doc_id", window, _filter_bits(items))
    original = items.select("item_id", "window", F.col("at").alias("item_at"), F.col("words").alias("item_words"),
                            F.col("slots").alias("item_slots"))
    loose = int(_LOOSE)
    fills = F.filter(F.zip_with("item_slots", "slots", lambda old, new: F.struct(
        old.bitwiseAND(~loose).alias("old"), new.bitwiseAND(~loose).alias("new"),
        (old.bitwiseAND(loose) != 0).alias("loose"))), lambda x: x["old"] != 0)
    aligned = (found.join(original, "window").withColumn("fills", fills)
               .groupBy("doc_id", "item_id", "item_words", (F.col("at") - F.col("item_at")).alias("offset"))
               .agg(F.collect_set("item_at").alias("places"),
                    F.array_distinct(F.flatten(F.collect_set("fills"))).alias("fills")))
    strict = F.filter("fills", lambda x: ~x["loose"])
    consistent = F.size(strict) == F.size(F.array_distinct(F.transform(strict, lambda x: x["old"])))
    changed = F.size(F.filter("fills", lambda x: x["old"] != x["new"]))
    places = F.array_sort(F.array_distinct(F.flatten(F.collect_list("places"))))
    covered = F.aggregate("places", F.struct(F.lit(0).cast("long").alias("sum"), F.lit(0).cast("long").alias("end")),
                          lambda s, p: F.struct((s["sum"] + p + window - F.greatest(s["end"], p)).alias("sum"),
                                                (p + window).alias("end")), lambda s: s["sum"])
    return (aligned.where(consistent).groupBy("doc_id", "item_id", "item_words")
            .agg(places.alias("places"), F.max(changed).alias("n_changed"))
            .select("doc_id", "item_id", (covered / F.col("item_words")).alias("covered"), "n_changed")
            .where(F.col("covered") >= coverage))

"""N-gram Jaccard join: groups of documents whose word shingles overlap.

Two documents link when the Jaccard similarity of their shingle sets is at
least ``percent`` / 100. The join is exact and size-aware:

* Small sets enumerate their subsets of the size that a partner of a given
  size must share. Equal subsets of sets with such sizes are links; no members
  are left to compare.
* Large sets are listed in an inverted index under the few rarest shingles of
  which any partner must hold one. Listed pairs pass a position bound and a
  bitmap bound on their overlap, and then an exact count.

The size at which one changes to the other is the cheaper one for the sizes
found in the corpus.

Documents with equal sets are one node. In every list, the sets are first
compared with the one nearest to the list's centre; only pairs that are still in
different groups afterwards are compared with each other. So a family of many
near copies costs a comparison per copy, and no link between groups is lost.

Null and empty texts have no shingles and link with nothing, as do rows without
a ``doc_id`` (their group is null). Rows that repeat a ``doc_id`` are one node
if their texts are equal, otherwise nodes that share a name.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.components import smallest_reachable
from tillstar.llm.meeting import rows_that_meet
from tillstar.llm.words import find_words, mix, small_batches, windows
from tillstar.session import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Counters of the shingle frequency sketch, in blocks that are added up apart.
SKETCH_SLOTS = 1 << 20
SKETCH_BLOCK = 1 << 12
#: Largest size for which subsets are considered.
SMALL_SET_LIMIT = 24


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and their bounds. A text
    with fewer words has its whole word sequence as its only shingle."""
    words = find_words(texts, fold_case=True)
    owner, count = words.owner(), np.diff(words.bounds)
    start, values = words.windows(length)
    values, owners = [values], [owner[start]]
    for few in range(1, length):
        short = np.flatnonzero(count == few)
        at = words.bounds[short]
        picked = words.hashes[at[:, None] + np.arange(few)].ravel()
        values.append(windows(picked, np.arange(len(short) + 1) * few, few)[1] ^ np.uint64(few))
        owners.append(short)
    value, text = np.concatenate(values), np.concatenate(owners)
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def set_ids(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set, from all its members."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(mix(values ^ np.uint64(0x5BD1E995)), out=sums[1:])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def needed_overlap(a, b, percent: int):
    """The smallest intersection with which sets of these sizes link."""
    return -(-percent * (a + b) // (100 + percent))


def partner_sizes(size: int, percent: int) -> range:
    return range(-(-size * percent // 100), size * 100 // percent + 1)


def subset_count(size: int, percent: int) -> int:
    return sum(comb(size, needed_overlap(size, m, percent)) for m in partner_sizes(size, percent))


def small_set_boundary(sizes: dict[int, int], percent: int) -> int:
    """The largest size whose sets enumerate subsets: the one with the lowest
    total of subsets and index entries (each large set also pays for reading
    its members once to verify them)."""
    def cost(limit: int) -> int:
        total = 0
        for size, count in sizes.items():
            if size <= limit:
                total += count * subset_count(size, percent)
            if size * 100 // percent > limit:
                total += count * (size - -(-size * percent // 100) + 1 + size)
        return total

    return min(range(SMALL_SET_LIMIT + 1), key=cost)


def bitmaps(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """A hashed bitmap of each set with about four bits a member."""
    out = []
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        bits = np.zeros(1 << max(6, int(4 * (high - low) - 1).bit_length()) if high > low else 64, dtype=np.uint8)
        bits[(values[low:high] >> np.uint64(20)) & np.uint64(len(bits) - 1)] = 1
        out.append(np.packbits(bits, bitorder="little").tobytes())
    return out


def overlap_bound(a: bytes, size_a: int, b: bytes, size_b: int) -> int:
    """No more members than this are in both sets: a member whose bit the
    other bitmap lacks is not in the other set."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    width = min(len(x), len(y))
    x, y = (np.bitwise_or.reduce(v.reshape(-1, width), axis=0) for v in (x, y))
    return min(size_a - int(np.bitwise_count(x & ~y).sum()), size_b - int(np.bitwise_count(y & ~x).sum()))


def _describe(docs: DataFrame, length: int) -> DataFrame:
    """Per document: set size, set id and bitmap; and from each task the
    blocks of its frequency sketch."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(SKETCH_SLOTS, dtype=np.int64)
        schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("set_id", pa.int64()),
                            ("bitmap", pa.binary()), ("block", pa.int32()), ("counts", pa.binary())])
        for batch in small_batches(batches):
            values, bounds = shingle_sets(batch.column("text"), length)
            sketch += np.bincount((values & np.uint64(SKETCH_SLOTS - 1)).astype(np.int64), minlength=SKETCH_SLOTS)
            none = pa.nulls(batch.num_rows)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(bounds).astype(np.int64)),
                pa.array(set_ids(values, bounds)), pa.array(bitmaps(values, bounds), pa.binary()),
                none.cast(pa.int32()), none.cast(pa.binary())], schema=schema)
        blocks = sketch.reshape(-1, SKETCH_BLOCK).astype(np.float32)
        none = pa.nulls(len(blocks))
        yield pa.RecordBatch.from_arrays([
            none.cast(pa.int64()), none.cast(pa.int64()), none.cast(pa.int64()), none.cast(pa.binary()),
            pa.array(np.arange(len(blocks), dtype=np.int32)), pa.array([b.tobytes() for b in blocks])], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, n long, set_id long, bitmap binary, block int, counts binary")


def _frequencies(described: DataFrame) -> np.ndarray:
    """The corpus-wide frequency sketch (of fixed size)."""
    def added(part: pa.Table) -> pa.Table:
        total = np.zeros(SKETCH_BLOCK)
        for counts in part.column("counts"):
            total += np.frombuffer(counts.as_py(), np.float32)
        return pa.table({"block": part.column("block")[:1], "counts": [total.astype(np.float32).tobytes()]})

    sketch = np.zeros((SKETCH_SLOTS // SKETCH_BLOCK, SKETCH_BLOCK), dtype=np.float32)
    for row in (described.where("block IS NOT NULL").select("block", "counts")
                .groupBy("block").applyInArrow(added, "block int, counts binary").collect()):
        sketch[row["block"]] = np.frombuffer(row["counts"], np.float32)
    return sketch.ravel()


class _Postings:
    """Keys under which the sets of one task can meet others."""

    def __init__(self, percent: int, boundary: int, frequencies: Broadcast):
        self.percent, self.boundary, self.frequencies = percent, boundary, frequencies

    def of(self, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Rows of key, set id, set size and position; for a subset, its size
        below zero stands in for the position."""
        size, ids = np.diff(bounds), set_ids(values, bounds)
        return np.concatenate([self._rare(values, bounds, size, ids), *self._subsets(values, bounds, size, ids)])

    def _rare(self, values, bounds, size, ids):
        owner = np.repeat(np.arange(len(size)), size)
        listed = (size * 100 // self.percent > self.boundary)[owner]
        values, owner = values[listed], owner[listed]
        order = np.lexsort((values, self.frequencies.value[values & np.uint64(SKETCH_SLOTS - 1)], owner))
        values, owner = values[order], owner[order]
        position = np.arange(len(owner)) - np.searchsorted(owner, np.arange(len(size)))[owner]
        prefix = size - -(-size * self.percent // 100) + 1
        kept = position < prefix[owner]
        return np.column_stack([values.view(np.int64)[kept], ids[owner[kept]], size[owner[kept]], position[kept]])

    def _subsets(self, values, bounds, size, ids):
        for n in np.unique(size[(size > 0) & (size <= self.boundary)]).tolist():
            mine = np.flatnonzero(size == n)
            members = mix(values[bounds[mine][:, None] + np.arange(n)])
            for m in partner_sizes(n, self.percent):
                if m > self.boundary:
                    continue
                shared = needed_overlap(n, m, self.percent)
                chosen = np.array(list(combinations(range(n), shared)))
                keys = mix(members[:, chosen].sum(axis=2, dtype=np.uint64) + np.uint64(min(n, m) * 1000 + max(n, m)))
                each = keys.shape[1]
                yield np.column_stack([keys.view(np.int64).ravel(), np.repeat(ids[mine], each),
                                       np.full(keys.size, n), np.full(keys.size, -shared)])


def _could_link(percent: int):
    """Size and position bound for a pair of postings ``l`` and ``r``."""
    return F.expr(f"least(l.n - l.pos, r.n - r.pos) * {100 + percent} >= {percent} * (l.n + r.n) "
                  f"AND least(l.n, r.n) * 100 >= greatest(l.n, r.n) * {percent}")


def _verified(pairs: DataFrame, described: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Those of the distinct pairs (``a``, ``b``) of set ids that link."""
    maps = described.select("set_id", "n", "bitmap", "doc_id")

    @F.arrow_udf("boolean")
    def passes(x: pa.Array, n: pa.Array, y: pa.Array, m: pa.Array) -> pa.Array:
        return pa.array([overlap_bound(p.as_py(), s.as_py(), q.as_py(), t.as_py())
                         >= needed_overlap(s.as_py(), t.as_py(), percent)
                         for p, s, q, t in zip(x, n, y, m, strict=True)], pa.bool_())

    sides = [maps.select(*(F.col(c).alias(f"{s}_{c}") for c in maps.columns)) for s in "ab"]
    near = stage(pairs.join(sides[0], F.col("a") == F.col("a_set_id")).join(sides[1], F.col("b") == F.col("b_set_id"))
                 .where(passes("a_bitmap", "a_n", "b_bitmap", "b_n"))
                 .select("a", "b", "a_n", "b_n", "a_doc_id", "b_doc_id"), "pairs")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values, bounds = shingle_sets(batch.column("text"), length)
            lists = pa.LargeListArray.from_arrays(pa.array(bounds.astype(np.int64)), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(set_ids(values, bounds)), lists.cast(pa.list_(pa.int64()))], ["id", "members"])

    wanted = near.select(F.col("a_doc_id").alias("doc_id")).union(near.select("b_doc_id")).distinct()
    sets = (docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
            .mapInArrow(members, "id long, members array<long>").dropDuplicates(["id"]))
    sets = stage(sets, "sets")
    both = (near.join(sets.select(F.col("id").alias("a"), F.col("members").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("members").alias("y")), "b"))
    return both.where(F.size(F.array_intersect("x", "y")) * (100 + percent) >= percent * (F.col("a_n") + F.col("b_n"))) \
        .select("a", "b")


def shingle_groups(docs: DataFrame, *, length: int = 4, percent: int = 85) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` that links lead to (its own without links)."""
    spark: SparkSession = docs.sparkSession
    described = stage(_describe(docs, length), "shingles")
    rows = described.where("block IS NULL")
    sizes = {r["n"]: r["count"] for r in rows.where(f"n BETWEEN 1 AND {2 * SMALL_SET_LIMIT}").groupBy("n").count().collect()}
    frequencies = spark.sparkContext.broadcast(_frequencies(described))
    nodes = stage(rows.where("n > 0 AND doc_id IS NOT NULL").groupBy("set_id")
                  .agg(F.min(F.struct("doc_id", "n", "bitmap")).alias("r")).select("set_id", "r.*"), "nodes")
    keys = _Postings(percent, small_set_boundary(sizes, percent), frequencies)
    named = docs.where("doc_id IS NOT NULL")
    shared = stage(rows_that_meet(named.select("text"), lambda b: keys.of(*shingle_sets(b.column("text"), length)),
                                  ["key", "id", "n", "pos"]).distinct(), "postings")
    # Nearest to a list's centre is the set with the fewest rarer shingles. Of the
    # sets with one subset, the smallest links with all that any of them links with.
    hubs = shared.groupBy("key").agg(F.min(F.struct("pos", "n", "id")).alias("hub")).select("key", "hub.*")
    met = shared.alias("l").join(hubs.alias("r"), "key").where("l.id <> r.id")
    exact = met.where(f"l.pos < 0 AND -l.pos * {100 + percent} >= {percent} * (l.n + r.n)").select(F.col("l.id").alias("a"), F.col("r.id").alias("b"))
    central = (met.where("l.pos >= 0").where(_could_link(percent)).groupBy("l.id")
               .agg(F.min(F.struct("r.pos", "r.id")).alias("hub")).select(F.col("id").alias("a"), F.col("hub.id").alias("b")))
    links = stage(exact.union(_verified(central, nodes, named, length, percent)).distinct(), "links")

    groups = smallest_reachable(links, "a", "b")
    grouped = (shared.where("pos >= 0").join(groups, F.col("id") == F.col("node"), "left")
               .select("key", "id", "n", "pos", F.coalesce("component", "id").alias("component")))
    rest = (grouped.alias("l").join(grouped.alias("r"), (F.col("l.key") == F.col("r.key"))
                                    & F.expr("l.id < r.id AND l.component <> r.component") & _could_link(percent))
            .select(F.col("l.id").alias("a"), F.col("r.id").alias("b")).distinct())
    links = links.union(_verified(rest, nodes, named, length, percent))

    by_doc = nodes.select("set_id", F.col("doc_id").alias("first_doc"))
    edges = (links.join(by_doc.toDF("a", "x"), "a").join(by_doc.toDF("b", "y"), "b").select("x", "y"))
    groups = smallest_reachable(edges, "x", "y")
    named_groups = by_doc.join(groups, F.col("first_doc") == F.col("node"), "left").select(
        "set_id", F.coalesce("component", "first_doc").alias("component_id"))
    return (rows.select("doc_id", "n", F.when(F.expr("n > 0 AND doc_id IS NOT NULL"), F.col("set_id")).alias("set_id"))
            .join(named_groups, "set_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))

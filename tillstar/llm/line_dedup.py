"""Line deduplication by a segment-partition edit join, in SQL functions only.

A line is a copy when an earlier line of the corpus equals it or lies within
``max_edits`` edits, an edit being one word that is changed, added or left out.
"Earlier" is the order of first occurrence: smaller ``doc_id``, then smaller
line number. Copies are judged on the input, not on what is left after other
removals.

For comparison every word becomes a single character, chosen by its hash, so
edits of words are edits of such short texts. Near copies are found without
comparing all lines: every distinct line is cut into ``max_edits + 1`` segments,
so a line within that many edits holds at least one of them unchanged, and close
to its old place. Lines meet on equal segments of lines of suitable length and
are verified by a banded edit distance. The join keeps a line at its first
match, so a family of many variants never yields all its pairs.

Lines of white space alone are never copies, and lines of fewer than
``min_words`` words only of equal lines: in a short line one word may make all
the difference. Null texts stay null. Rows without a ``doc_id`` have no place in
the order: they stay as they are and make no other line a copy. Rows that repeat
a ``doc_id`` share its places: what is removed from one is removed from all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_BREAK = "\n"


def _symbols(line: str) -> Column:
    """The line with one character for each word. Their codes end before those
    that only have a meaning in pairs."""
    return F.expr(
        f"decode(unhex(array_join(transform(filter(split({line}, '\\\\s+'), w -> w <> ''), "
        "w -> lpad(hex(32 + pmod(xxhash64(w), 53248)), 4, '0')), '')), 'UTF-16BE')")


def _segments(size: Column, max_edits: int) -> list[tuple[Column, Column]]:
    """Start (from 1) and length of each segment of a line of ``size``
    words: even cuts, the last ones longer by one where needed."""
    parts = max_edits + 1
    short = F.floor(size / parts)
    longer = size % parts
    out = []
    for k in range(parts):
        extra = F.greatest(F.lit(0), longer - (parts - k))
        out.append(((short * k + extra + 1).cast("int"),
                    (short + (F.lit(parts - k) <= longer).cast("int")).cast("int")))
    return out


def _places(max_edits: int) -> list[tuple[int, int, int]]:
    """How a line's keys are cut: by how many words the line is taken to be
    ``shorter``, the segment's number and how far it has moved."""
    places = []
    for shorter in range(max_edits + 1):
        for k in range(max_edits + 1):
            # A segment has moved by no more than the edits on either side of
            # it allow: k of them on its left, the others on its right.
            low = max(-k, shorter - (max_edits - k))
            high = min(k, shorter + (max_edits - k))
            places += [(shorter, k, move) for move in range(low, high + 1)]
    return places


def _keys(line: Column, max_edits: int) -> Column:
    """Keys under which near copies meet: hashes of a segment's number, the
    length of the line it is cut from, and its text. A line has its own segments
    and those that an equally long or shorter line could share with it, at all
    places where they can lie."""
    length, keys = F.length(line), []
    for shorter, k, move in _places(max_edits):
        start, width = _segments(length - shorter, max_edits)[k]
        keys.append(F.xxhash64(F.lit(k), length - shorter, F.substring(line, start + move, width)))
    return F.array(*keys)


def _earlier(a: str, b: str) -> Column:
    """Whether the line named ``a`` first occurs before the one named ``b``."""
    return F.expr(f"{a}.doc_id < {b}.doc_id OR {a}.doc_id = {b}.doc_id AND {a}.line_no < {b}.line_no")


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that is not blank, with its document and number (from 0)."""
    return (docs.select("doc_id", F.posexplode(F.split("text", LINE_BREAK, -1)).alias("line_no", "line"))
            .where("doc_id IS NOT NULL").where(F.col("line").rlike(r"\S")))


def _near_copies(docs: DataFrame, first: DataFrame, max_edits: int) -> DataFrame:
    """Distinct lines, by ``doc_id`` and ``line_no`` of their first occurrence,
    that are near copies of an earlier line."""
    own = [n for n, (shorter, _, move) in enumerate(_places(max_edits)) if shorter == move == 0]
    keyed = first.select("doc_id", "line_no", F.posexplode("keys").alias("place", "key")).select(
        "doc_id", "line_no", "key", F.col("place").isin(own).alias("own"))
    meets = F.expr("(l.own OR r.own) AND (l.doc_id <> r.doc_id OR l.line_no <> r.line_no)")
    # Most lines meet no other; only the rest fetch their text.
    met = (keyed.alias("l").join(keyed.alias("r"), (F.col("l.key") == F.col("r.key")) & meets, "left_semi")
           .groupBy("doc_id").agg(F.collect_set(F.struct("line_no", "key", "own")).alias("met")))
    # Joined by document alone, as the result is, so both share one shuffle of the texts.
    texts = (docs.join(met, "doc_id")
             .select("doc_id", F.explode(F.expr(
                 "transform(array(split(text, '\\n', -1)), l -> transform(met, m -> "
                 "struct(m.line_no, m.key, m.own, l[m.line_no] AS line)))[0]")).alias("k"))
             .select("doc_id", "k.line_no", "k.key", "k.own", _symbols("k.line").alias("line")))
    close = F.levenshtein(F.col("l.line"), F.col("r.line"), max_edits) >= 0
    return (texts.alias("l").join(
        texts.alias("r"), (F.col("l.key") == F.col("r.key")) & F.expr("l.own OR r.own") & _earlier("r", "l") & close,
        "left_semi").select("doc_id", "line_no").distinct())


def copied_lines(docs: DataFrame, *, max_edits: int = 1, min_words: int = 10) -> DataFrame:
    """For each document with copied lines, their numbers: ``copied`` holds
    all, ``near`` those of which only near copies come earlier."""
    lines = _lines(docs).select(
        "doc_id", "line_no", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"), _symbols("line").alias("s"))
    lines = lines.select("doc_id", "line_no", "a", "b",
                         F.when(F.length("s") >= min_words, _keys(F.col("s"), max_edits)).alias("keys"))
    first = (lines.groupBy("a", "b").agg(F.min(F.struct("doc_id", "line_no", "keys")).alias("first"))
             .select("a", "b", "first.*"))
    near = _near_copies(docs, first, max_edits).withColumn("near", F.lit(True))
    verdicts = (first.drop("keys").join(near, ["doc_id", "line_no"], "left")
                .select("a", "b", F.col("doc_id").alias("first_doc"), F.col("line_no").alias("first_line"), "near"))
    is_first = F.expr("doc_id = first_doc AND line_no = first_line")
    return (lines.drop("keys").join(verdicts, ["a", "b"]).where(F.col("near") | ~is_first)
            .groupBy("doc_id").agg(F.collect_set("line_no").alias("copied"),
                                   F.collect_set(F.when(is_first, F.col("line_no"))).alias("near")))


def dedup_lines(docs: DataFrame, *, max_edits: int = 1, min_words: int = 10) -> DataFrame:
    """``docs`` with copied lines taken out of ``text``, and the columns
    ``n_lines`` (before), ``n_copied`` and ``n_near`` (taken out)."""
    named = docs.where("doc_id IS NOT NULL")
    copies = copied_lines(named.select("doc_id", "text"), max_edits=max_edits, min_words=min_words).select(
        F.col("doc_id").alias("_copy_doc"), F.col("copied").alias("_copied"), F.col("near").alias("_near"))
    joined = named.join(copies, F.col("doc_id") == F.col("_copy_doc"), "left")
    return (joined.unionByName(docs.where("doc_id IS NULL"), allowMissingColumns=True)
            .withColumn("n_lines", F.coalesce(F.size(F.split("text", LINE_BREAK, -1)), F.lit(0)))
            .withColumn("n_copied", F.coalesce(F.size("_copied"), F.lit(0)))
            .withColumn("n_near", F.coalesce(F.size("_near"), F.lit(0)))
            .withColumn("text", F.when(F.col("_copied").isNull(), F.col("text")).otherwise(
                F.expr("array_join(transform(array(struct(split(text, '\\n', -1) AS l, "
                       "array_except(sequence(0, n_lines - 1), _copied) AS k)), "
                       "s -> transform(s.k, i -> s.l[i]))[0], '\\n')")))
            .drop("_copy_doc", "_copied", "_near"))

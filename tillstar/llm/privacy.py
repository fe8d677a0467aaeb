"""Personal data and the words that give it away, in SQL functions only.

Emails, IP addresses, card numbers and phone numbers are found by pattern and
checked (octets, Luhn sums, digit counts). These are the protected entities.
Words of the same document may reveal an entity even when it is masked. How
strongly one does is estimated from the whole corpus: of all documents with the
word, the share that hold that entity. Where this posterior passes
``generalise_at``, the word is replaced by its kind everywhere in documents with
the entity, from ``remove_at`` on it is taken out. The entity must have stood in
``min_contexts`` different surroundings in documents with the word; copies of one
passage are one surrounding.

Null texts are empty. Rows without a ``doc_id`` get pattern matches only. Rows
that repeat a ``doc_id`` share the words that reveal their entities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import stage

KINDS = ("email", "ip", "card", "phone")
# Possessive groups and the checks before a first character only keep the
# search linear; they don't change what matches.
_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_DIGITS = "regexp_replace({0}, '[^0-9]', '')"
_LUHN = ("aggregate(sequence(1, length({0})), 0, (a, i) -> a + CASE WHEN i % 2 = 1 THEN int(substring(reverse({0}), i, 1)) "
         "ELSE int(substring('0246813579', 1 + int(substring(reverse({0}), i, 1)), 1)) END) % 10 = 0")
_VALID = {
    "email": "true",
    "ip": "forall(split(x.value, '[.]'), p -> length(ltrim('0', p)) <= 3 "
          "AND coalesce(try_cast(ltrim('0', p) AS int), 0) <= 255)",
    "card": f"CASE WHEN length({_DIGITS.format('x.value')}) BETWEEN 16 AND 19 THEN "
            f"{_LUHN.format(_DIGITS.format('x.value'))} ELSE false END",
    "phone": f"length({_DIGITS.format('x.value')}) BETWEEN 8 AND 15",
}
_EDGES = ".,;:!?()[]\"''"
_WORD = r"[^\x20\x09-\x0D]+"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


#: Matches whose places are added up at once. Arrays only grow by copying, so
#: the work for a text of many matches stays in proportion if they grow in groups.
_GROUP = 64


def _matches(text: str, pattern: str) -> str:
    """All matches with their places (from 0, in characters): the pieces
    between matches and the matches take turns, so lengths add up to places,
    within groups of neighbouring matches first."""
    p = _quoted(pattern)
    match = "struct<`start`: int, `end`: int, value: string>"
    group = ("aggregate(g, struct(cast(array() AS array<" + match + ">) AS found, 0 AS at), "
             "(s, z) -> struct(concat(s.found, array(struct("
             "s.at + length(z.gap) AS `start`, s.at + length(z.gap) + length(z.value) AS `end`, z.value AS value))) AS found, "
             "s.at + length(z.gap) + length(z.value) AS at))")
    pairs = (f"filter(zip_with(split({text}, {p}, -1), regexp_extract_all({text}, {p}, 0), "
             "(gap, value) -> struct(gap, value)), z -> z.value IS NOT NULL)")
    groups = (f"flatten(transform(array({pairs}), z -> CASE WHEN size(z) = 0 THEN array() ELSE transform("
              f"sequence(0, int((size(z) - 1) / {_GROUP})), i -> slice(z, i * {_GROUP} + 1, {_GROUP})) END))")
    placed = (f"aggregate(transform({groups}, g -> {group}), "
              f"struct(cast(array() AS array<array<{match}>>) AS found, 0 AS at), "
              "(s, g) -> struct(concat(s.found, array(transform(g.found, x -> struct("
              "s.at + x.`start` AS `start`, s.at + x.`end` AS `end`, x.value AS value)))) AS found, s.at + g.at AS at), "
              "s -> flatten(s.found))")
    return placed


def _term(word: str) -> str:
    """What a word is compared by: lower case, without punctuation around it."""
    return f"xxhash64(lower(trim(BOTH {_quoted(_EDGES)} FROM {word})))"


def _terms(text: str) -> str:
    """The different terms of a text; the empty one may be among them."""
    return f"array_distinct(transform(split({text}, '[\\\\x20\\\\x09-\\\\x0D]+'), w -> {_term('w')}))"


def _near(reach: int) -> str:
    """Words that lie whole within ``reach`` characters of the entity ``x``."""
    def side(low: str, high: str) -> str:
        found = _matches(f"substring(text, {low} + 1, {high} - {low})", _WORD)
        return (f"transform(filter({found}, w -> (w.`start` > 0 OR {low} = 0 OR {low} = x.`end`) "
                f"AND (w.`end` < {high} - {low} OR {high} = length(text) OR {high} = x.`start`)), "
                f"w -> struct({low} + w.`start` AS `start`, {low} + w.`end` AS `end`, {_term('w.value')} AS term))")

    before, after = f"greatest(0, x.`start` - {reach})", f"least(length(text), x.`end` + {reach})"
    return f"concat({side(before, 'x.`start`')}, {side('x.`end`', after)})"


#: The text with blanks in place of its entities, so that other words keep their places.
_REST = ("aggregate(array_sort(transform(entities, x -> struct(x.`start` AS `start`, x.`end` AS `end`))), "
         "struct('' AS done, 0 AS at), (s, x) -> CASE WHEN x.`end` <= s.at THEN s ELSE struct(concat(s.done, "
         "substring(text, s.at + 1, greatest(0, x.`start` - s.at)), repeat(' ', x.`end` - greatest(s.at, x.`start`))) AS done, "
         "x.`end` AS at) END, s -> concat(s.done, substring(text, s.at + 1)))")


def find_entities(docs: DataFrame, *, reach: int = 60) -> DataFrame:
    """Per row ``doc_id``, its ``entities`` (kind, place, a hash of the value,
    and the words nearby) and, if it has any, the ``rest`` of its text."""
    found = []
    for kind in KINDS:
        valid = f"filter({_matches('text', _PATTERNS[kind])}, x -> {_VALID[kind]})"
        found.append(f"transform({valid}, x -> struct('{kind}' AS kind, x.`start` AS `start`, x.`end` AS `end`, "
                     f"xxhash64('{kind}', lower(x.value)) AS entity, {_near(reach)} AS near))")
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .select("doc_id", "text", F.expr(f"concat({', '.join(found)})").alias("entities"))
            .select("doc_id", "entities", F.when((F.size("entities") > 0) & F.col("doc_id").isNotNull(),
                                                 F.expr(_REST)).alias("rest")))


def revealing_words(docs: DataFrame, found: DataFrame, *, generalise_at: float = 0.5,
                    min_contexts: int = 3) -> DataFrame:
    """Pairs of ``entity`` and ``term`` whose ``posterior`` passes the lower
    threshold."""
    held = (found.where("rest IS NOT NULL").select("doc_id", F.explode("entities").alias("e"))
            .select("doc_id", "e.entity", F.expr("e.near.term").alias("near")))
    # Most entities stand in too few places to tell anything.
    telling = (held.groupBy("entity").agg(F.count_distinct(F.xxhash64("near")).alias("n"))
               .where(F.col("n") >= min_contexts).select("entity"))
    by_doc = (held.join(telling, "entity").groupBy("doc_id", "entity").agg(F.collect_set("near").alias("places"))
              .groupBy("doc_id").agg(F.collect_list(F.struct("entity", "places")).alias("held")))
    terms = F.expr(_terms("rest"))
    pairs = (found.where("rest IS NOT NULL").select("doc_id", "rest").join(by_doc, "doc_id")
             .select("doc_id", "held", terms.alias("terms"))
             .groupBy("doc_id").agg(F.first("held").alias("held"), F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
             .select("terms", F.explode("held").alias("h")).select("h.*", F.explode("terms").alias("term")))
    # Copies of a passage mostly share the smallest hash around the entity. Each
    # bitmap counts few contexts well; the fullest one is right but for collisions in all.
    context = F.transform("places", lambda near: F.array_min(F.array_remove(near, F.col("term"))))
    seen = pairs.select("entity", "term", F.filter(context, lambda c: c.isNotNull()).alias("contexts"))
    bits = [F.expr(f"bit_or(aggregate(contexts, 0L, (b, c) -> b | shiftleft(1L, int(pmod(xxhash64(c, {k}), 64)))))")
            for k in range(4)]
    together = (seen.groupBy("entity", "term").agg(F.count("*").alias("together"), F.greatest(
        *(F.bit_count(b) for b in bits)).alias("contexts")).where(F.col("contexts") >= min_contexts))
    everywhere = docs.select(F.explode(F.expr(_terms("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_docs"))
    return (together.join(everywhere, "term").withColumn("posterior", F.col("together") / F.col("n_docs"))
            .where((F.col("posterior") >= generalise_at) & (F.col("term") != F.expr(_term("''")))))


def find_private_spans(docs: DataFrame, *, generalise_at: float = 0.5, remove_at: float = 0.8,
                       min_contexts: int = 3) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``spans`` (kind, start, end). Kinds
    are those of ``KINDS``, then ``generalise`` and ``remove`` for words."""
    found = stage(find_entities(docs), "entities")
    revealing = stage(revealing_words(docs, found, generalise_at=generalise_at, min_contexts=min_contexts)
                      .select("entity", "term", "posterior"), "revealing")
    by_entity = revealing.groupBy("entity").agg(F.collect_list(F.struct("term", "posterior")).alias("terms"))
    by_doc = (found.where("rest IS NOT NULL").select("doc_id", F.explode("entities.entity").alias("entity")).distinct()
              .join(by_entity, "entity").groupBy("doc_id").agg(F.flatten(F.collect_list("terms")).alias("terms")))
    # Most revealing terms of an entity are missing from a given text.
    present = F.expr(f"transform(array(array_intersect(transform(terms, t -> t.term), {_terms('rest')})), "
                     "p -> filter(terms, t -> array_contains(p, t.term)))[0]")
    words = F.expr(
        f"transform(filter(transform({_matches('rest', _WORD)}, w -> struct(w.`start` AS `start`, w.`end` AS `end`, "
        f"array_max(transform(filter(terms, t -> t.term = {_term('w.value')}), t -> t.posterior)) AS posterior)), "
        f"w -> w.posterior IS NOT NULL), w -> struct(CASE WHEN w.posterior >= {remove_at} THEN 'remove' "
        "ELSE 'generalise' END AS kind, w.`start` AS `start`, w.`end` AS `end`))")
    spans = ("concat(transform(entities, x -> struct(x.kind AS kind, x.`start` AS `start`, x.`end` AS `end`)), "
             "coalesce(array_sort(words), array()))")
    return (found.join(by_doc, "doc_id", "left").withColumn("terms", present)
            .withColumn("words", F.when(F.size("terms") > 0, words))
            .select("doc_id", F.expr(spans).alias("spans")))


def mask_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with every span of ``text`` replaced by its kind in brackets, or
    taken out for the kind ``remove``. Of overlapping spans the first counts."""
    masked = ("aggregate(array_sort(transform(_spans, x -> struct(x.`start` AS `start`, x.`end` AS `end`, x.kind AS kind))), "
              "struct('' AS done, 0 AS at), (s, x) -> CASE WHEN x.`start` < s.at THEN s ELSE struct(concat(s.done, "
              "substring(text, s.at + 1, x.`start` - s.at), CASE x.kind WHEN 'remove' THEN '' WHEN 'generalise' THEN '[word]' "
              "ELSE concat('[', x.kind, ']') END) AS done, x.`end` AS at) END, s -> concat(s.done, substring(text, s.at + 1)))")
    by_doc = spans.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).select(
        F.col("doc_id").alias("_doc"), F.col("spans").alias("_spans"))
    return (docs.join(by_doc, F.col("doc_id") == F.col("_doc"), "left")
            .withColumn("text", F.when(F.size("_spans") > 0, F.expr(masked)).otherwise(F.col("text")))
            .drop("_doc", "_spans"))

"""Line deduplication against a brute-force comparison of all lines."""

import random

import pytest

from tillstar.llm.line_dedup import dedup_lines


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(docs, max_edits, min_words):
    seen, out = [], {}
    for doc_id, text in sorted(docs):
        kept = []
        for line in text.split("\n"):
            copy = line.strip() and any(line == s or min(len(line.split()), len(s.split())) >= min_words
                                        and edits(line.split(), s.split()) <= max_edits for s in seen)
            if line.strip():
                seen.append(line)
            if not copy:
                kept.append(line)
        out[doc_id] = "\n".join(kept)
    return out


def changed(rng, line, count):
    words = line.split(" ")
    for _ in range(count):
        at = rng.randrange(len(words) + 1)
        words = rng.choice([[*words[:at], "x", *words[at:]], words[:at] + words[at + 1:], [*words[:at], "é y", *words[at + 1:]]])
    return " ".join(words)


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_equals_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    base = [" ".join(rng.choice(["a", "bb", "ccé", "d", ""]) for _ in range(rng.randrange(1, 25))) for _ in range(12)] + ["", "  "]
    docs = [(d, "\n".join(changed(rng, rng.choice(base), rng.randrange(0, 5)) for _ in range(6))) for d in range(40)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: r.text for r in dedup_lines(frame, max_edits=max_edits, min_words=5).collect()}
    assert got == expected(docs, max_edits, 5)


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, "same line here\nown", "x", 5), (2, "same line here", "y", 6), (2, "same line here", "y", 6),
            (None, "same line here", "z", 7), (3, None, None, None), (4, "", "w", 8)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, line string, n_lines long")
    got = dedup_lines(frame)
    assert got.columns == ["doc_id", "text", "line", "n_lines", "n_copied", "n_near"]
    assert sorted((r.doc_id or 0, r.text, r.line) for r in got.collect() if r.text is not None) == [
        (0, "same line here", "z"), (1, "same line here\nown", "x"), (2, "", "y"), (2, "", "y"), (4, "", "w")]
    assert dedup_lines(frame.limit(0)).count() == 0


def test_another_word_or_number_in_a_long_line(spark):
    line = "the store on main street opens at 9 and closes at 18 on all days"
    texts = [line, line.replace("18", "20"), line.replace("store", "library"), line.replace("store", "big library"),
             "open from 9 to 18", "open from 9 to 20"]
    rows = dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_near for r in rows} == {0: 0, 1: 1, 2: 1, 3: 1, 4: 0, 5: 0}

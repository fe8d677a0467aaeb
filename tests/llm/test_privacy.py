"""Personal data search against Python's patterns. All data is made up."""

import random
import re

from tests.llm.texts import ODD, frame
from tillstar.llm.privacy import KINDS, find_private_spans, mask_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind != "phone" or 8 <= len(digits) <= 15


def expected(text):
    return [(k, m.start(), m.end()) for k in KINDS for m in re.finditer(PATTERNS[k], text or "") if valid(k, m[0])]


def test_equals_patterns(spark):
    rng = random.Random(4)
    parts = ["a.b@c.de", "x@y", "@", "_q@", "b@c.d_e@f.gh", "1.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1", "001.02.3.0255",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "4111111111111111", "12", " ", "+1 (555) 010-9999", "+", "+4",
             "+12 34", "é", "\n", ".", "-", "5", "00000000000000000000", "text"]
    texts = ODD + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 25))) for _ in range(400)]
    texts += ["7" * 50000, "1 " * 30000, "a" * 50000 + "@", "1." * 30000]
    for r in find_private_spans(frame(spark, texts)).collect():
        got = [tuple(s) for s in r.spans if s.kind in KINDS]
        assert got == expected(texts[r.doc_id]), texts[r.doc_id][:200]
    assert find_private_spans(frame(spark, ODD).limit(0)).count() == 0


def test_revealing_words_are_masked(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join(f"w{rng.randrange(2000)}" for _ in range(n))
    texts = [f"{prose(9)} Quillon, write to quill@example.test {prose(9)}" for _ in range(8)]
    texts += [f"{prose(20)} write" for _ in range(60)]
    texts += [f"copied passage with Zarbo near zarbo@example.test and more {'x' * i}" for i in range(1)] * 9
    docs = frame(spark, texts)
    masked = {r.doc_id: r.text for r in mask_spans(docs, find_private_spans(docs)).collect()}
    for i in range(8):
        assert "Quillon" not in masked[i] and "[email]" in masked[i] and "write" in masked[i]
    assert all(masked[i] == texts[i] for i in range(8, 68))
    assert masked[68] == texts[68].replace("zarbo@example.test", "[email]")


def test_revealing_words_far_from_the_entity(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    texts = [f"Quillon here. {prose(30)} quill@example.test {prose(30)} Yours, Quillon" for _ in range(8)]
    texts += [f"{prose(30)} yours, here" for _ in range(60)]
    docs = frame(spark, texts)
    masked = {r.doc_id: r.text for r in mask_spans(docs, find_private_spans(docs)).collect()}
    assert all("Quillon" not in masked[i] and "[email]" in masked[i] and "Yours" in masked[i] for i in range(8))
    assert all(masked[i] == texts[i] for i in range(8, 68))

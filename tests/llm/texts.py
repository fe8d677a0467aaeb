"""Made-up documents for tests: odd ones and random prose with repetitions."""

import random

WHITE = r"[^\x20\x09-\x0D]+"

ODD = [None, "", " ", "\n\n", "one", "é ü x\ty", "A" * 3000, "same line here\nsame line here\n\nsame line here",
       "a b c d e f g h " * 5, "# * $ <x> | %&"]


def random_texts(count, seed, vocabulary=40, phrases=()):
    rng = random.Random(seed)
    words = ["w%d" % i for i in range(vocabulary)] + ["É", "x.", "#1", *phrases]
    passages = [" ".join(rng.choice(words) for _ in range(rng.randrange(10, 70))) for _ in range(6)]
    out = []
    for _ in range(count):
        parts = [rng.choice(passages) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randrange(60))]
        out.append("".join(p + rng.choice([" ", "  ", "\n", "\t"]) for p in parts))
    return out


def frame(spark, texts, source="host"):
    rows = [(i, t, "en", f"{source}{i % 3}", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

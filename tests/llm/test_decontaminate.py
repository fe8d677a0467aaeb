"""Benchmark items in documents, also with other numbers and names."""

import random

import pyarrow as pa

from tillstar.llm.decontaminate import leaked_items, template
from tillstar.llm.words import NON_ALNUM, find_words

ITEM = ("Every morning Nora carries 12 kg of apples to the market and sells each box there for 3 dollars, "
        "so how much does Nora earn when 12 kg fill 4 boxes?")


def found(spark, texts, item=ITEM):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (None, "")], "item_id long, text string")
    return {r.doc_id: (r.item_id, r.n_changed) for r in leaked_items(docs, items).collect()}


def test_copies_and_changed_parameters(spark):
    other = ITEM.replace("Nora", "Ivan").replace("12", "35").replace(" 3 ", " 5 ")
    mixed = ITEM.replace("12", "35", 1).replace("Nora", "Ivan", 1)
    got = found(spark, [f"Intro text. {ITEM} More text.", ITEM.upper(), f"A. {other}", mixed, None, "",
                        "An unrelated text about a market where apples are sold in boxes for 3 dollars.", ITEM[:60]])
    assert got[0] == (7, 0) and got[1] == (7, 0) and got[2] == (7, 3)
    # One original name and number stand for two new ones: not the same question.
    assert set(got) <= {0, 1, 2}
    assert not found(spark, [])


def test_names_that_open_sentences(spark):
    item = ("Tom has 5 apples and 2 pears. Ann has 3 more apples than Tom. Ben has twice as many apples as Ann. "
            "How many apples do they have together?")
    other = item
    for old, new in (("Tom", "Ivan"), ("Ann", "Mia"), ("Ben", "Leo"), ("5", "8"), ("2", "4"), ("3", "6")):
        other = other.replace(old, new)
    got = found(spark, [other, item.upper().replace("5", "8"), item.replace("Tom", "Ivan", 1)], item)
    assert got == {0: (7, 6), 1: (7, 1)}


def test_a_unit_needs_a_number_in_its_own_text():
    words = find_words(pa.array(["walk 3 days", "it took 3", "days went by"]), NON_ALNUM, fold_case=True)
    assert template(words)[1].tolist() == [False, True, True, False, False, True, False, False, False]


def test_unknown_items_match_nothing(spark):
    assert not found(spark, [ITEM], item="12 13 14 15 16 17 18 19 20 21 22 23")


def test_every_item_in_its_documents_and_repeated_rows(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join(rng.choice(["river", "stone", "walks", "over", "green", "and", "quiet", "seven", "lamps", "under"])
                               + str(rng.randrange(500)) for _ in range(n))
    items = [prose(rng.randrange(8, 40)) for _ in range(60)]
    texts = [f"{prose(30)} {items[i % 60]} {prose(20)}" if i % 3 else prose(60) for i in range(150)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(1, texts[1])] * 2 + [(None, texts[2])], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(1, items[1])], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in leaked_items(docs, benchmark).collect()}
    assert got == {(i, k) for i, t in enumerate(texts) for k, item in enumerate(items) if item in t} | {(None, 2)}

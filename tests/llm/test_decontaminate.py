"""Benchmark passages in documents that the test builds."""

import random

import numpy as np

from sightings.llm import decontaminate

rng = random.Random(8)
WORDS = [f"word{i}" for i in range(3000)]


def sentence(n):
    return " ".join(rng.choices(WORDS, k=n))


ITEMS = [(i, sentence(n)) for i, n in enumerate([14, 20, 37, 59, 60, 3, 5])] + [(7, None), (8, " ,"), (9, "the the the the the the")]


def test_finds_exact_and_near_copies_and_nothing_else(spark):
    changed = ITEMS[3][1].split()
    changed[0] = "other"
    cut = " ".join(ITEMS[4][1].split()[:30])
    texts = {
        0: sentence(300),
        1: f"{sentence(100)} {ITEMS[0][1].upper()}! {sentence(100)}",
        2: f"{sentence(5)} {' '.join(changed)}",
        3: f"{sentence(50)} {cut} {sentence(50)}",
        4: f"{ITEMS[1][1]}, {ITEMS[2][1]} {sentence(30_000)} {ITEMS[5][1]} {ITEMS[1][1]}",
        5: None,
        6: "",
        7: ITEMS[6][1],
        8: "the " * 40,
    }
    documents = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = decontaminate.contaminated(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 3), (4, 1), (4, 2), (4, 5), (7, 6), (8, 9)}
    assert {r.first_word for r in found if r.doc_id == 1} == {100}
    assert decontaminate.contaminated(documents, benchmark.limit(0)).count() == 0


def test_shortened_item_that_stands_alone():
    words = ITEMS[3][1].split()
    benchmark = decontaminate.Benchmark(tuple(ITEMS))
    (found,) = benchmark.passages(" ".join(words[:-5]))
    assert (found["item_id"], found["first_word"], found["last_word"]) == (3, 0, len(words) - 6)
    assert found["similarity"] == (len(words) - 9) / (len(words) - 4)
    assert benchmark.passages(" ".join(words[: len(words) * 3 // 4])) == []
    assert benchmark.passages(" ".join(ITEMS[5][1].split()[:2])) == []


def test_index_finds_every_print_within_the_radius():
    values = np.random.default_rng(2).integers(0, 2**63, 400).astype(np.uint64)
    near = values[:50] ^ np.uint64(0b10110101 << 20)
    query, item = decontaminate.HammingIndex(values).within(near)
    distance = np.bitwise_count(near[:, None] ^ values)
    assert sorted(zip(query.tolist(), item.tolist())) == [tuple(p) for p in np.argwhere(distance <= decontaminate.RADIUS).tolist()]


def test_items_without_an_id_count_as_one(spark):
    first, second, third = (" ".join(f"{c}{i}" for i in range(12)) for c in "abc")
    benchmark = spark.createDataFrame([(None, first), (None, second), (5, third)], "item_id long, text string")
    documents = spark.createDataFrame([(1, f"{first} x {second} y {third}"), (2, third)], "doc_id long, text string")
    found = decontaminate.contaminated(documents, benchmark).select("doc_id", "item_id", "similarity").collect()
    assert sorted(map(tuple, found), key=repr) == [(1, 5, 1.0), (1, None, 1.0), (2, 5, 1.0)]

"""Lexical ranking against the score of every document, computed one by one."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from sightings.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item].update(terms(text))
    for item, wanted in asked.items():
        scores = []
        for doc, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // total
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if t in c)
            if score > 0:
                scores.append((-score, doc is not None, doc or 0))
        for rank, (score, known, doc) in enumerate(sorted(scores)[:k], 1):
            yield item, rank, doc if known else None, -score


def found(spark, docs, items, k, **options):
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string")
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id string, text string, rank int")
    return sorted((tuple(r) for r in lexical_search.rank_documents(frame, asked, k, **options).collect()), key=repr)


@pytest.mark.parametrize("max_terms", [1000, 3], ids=["asked terms only", "all terms"])
def test_equals_scoring_every_document(spark, max_terms):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["Straße", "ÄRGER", "東京", "x1"]
    draw = lambda n: " ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(64)], k=n))
    docs = [(i, draw(rng.randint(1, 60))) for i in range(500)]
    docs += [(1000 + i, docs[7][1]) for i in range(80)]  # many equal scores
    docs += [(2000, None), (2001, ""), (2002, "-- \x00 !"), (2003, draw(5000)), (None, docs[9][1]), (3, docs[9][1])]
    items = [(f"i{i}", draw(12)) for i in range(30)] + [("copy", docs[7][1]), ("W", "W1, w1;W2_w3"), ("none", "absent")]
    items += [("null", None), (None, "w5 w6"), (None, "w7"), ("twice", "w9"), ("twice", "w9")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    try:
        got = found(spark, docs, items, 20, max_terms=max_terms)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == sorted(plain(docs, items, 20), key=repr)


def test_empty_tables(spark):
    assert found(spark, [], [("a", "b")], 5) == []
    assert found(spark, [(1, "b")], [], 5) == []
    assert found(spark, [(1, "b")], [("a", "b")], 5) == sorted(plain([(1, "b")], [("a", "b")], 5))

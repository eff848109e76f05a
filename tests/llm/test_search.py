import math
import random
import re
from collections import Counter

import numpy as np

from cinestat.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(docs, items, n=20):
    """Every document scored for every item, term by term."""
    counts = [(doc, Counter(TERM.findall((text or "").translate(LOWER)))) for doc, text in docs]
    counts = [(doc, c) for doc, c in counts if c]
    total, df = sum(c.total() for _, c in counts), Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        terms, scored = TERM.findall((text or "").translate(LOWER)), []
        for doc, c in counts:
            m = 75 + 25 * c.total() * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms if c[t])
            scored += [(-score, doc)] if score > 0 else []
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:n], 1)]
    return sorted(found)


def ranked(spark, docs, items):
    found = search.rank(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    return sorted(map(tuple, found.collect()))


def test_treap_finds_the_largest_sums():
    chance = np.random.default_rng(1)
    for rows, columns in ((1, 1), (5, 90), (300, 40), (64, 700)):
        grid = chance.integers(1, 9, (rows, columns)) * (chance.random((rows, columns)) < 0.3)
        grid[0, 0] = 1
        treap = search.Treap(*np.nonzero(grid), grid[np.nonzero(grid)])
        for _ in range(20):
            wanted, times = chance.integers(0, rows, 6), chance.integers(1, 4, 6)
            sums = times @ grid[wanted]
            expected = sorted((-s, c) for c, s in enumerate(sums) if s > 0)[:10]
            found = treap.top(wanted, times, 10)
            assert [(-s, c) for c, s in zip(*found)] == expected


def test_ranks_equal_a_plain_search(spark, monkeypatch):
    chance = random.Random(3)
    words = [f"w{int(chance.paretovariate(0.7))}" for _ in range(3000)]
    docs = [(i, " ".join(chance.choices(words, k=chance.randrange(60)))) for i in range(400)]
    docs += [(1000 + i, docs[i % 3][1].upper()) for i in range(40)]  # ties
    items = [(i, ", ".join(chance.choices(words, k=chance.randrange(1, 30)))) for i in range(30)] + [(99, docs[0][1])]
    expected = plain(docs, items)
    assert len(expected) > 500
    assert ranked(spark, docs, items) == expected
    monkeypatch.setattr(search, "DOCS_PER_SHARD", 50)
    monkeypatch.setattr(search, "ITEMS_PER_BLOCK", 7)
    monkeypatch.setattr(search, "MOST_BROADCAST_TERMS", 10)
    assert ranked(spark, docs, items) == expected


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "?!"), (4, "Film  film 東京"), (5, "a film"), (None, "film rare"), (6, "x " * 5000 + "Élan")]
    items = [(1, "FILM 東京 東京"), (2, None), (3, ""), (4, "unknown"), (5, "élan Élan x"), (None, "film")]
    expected = plain([d for d in docs if d[0] is not None], [i for i in items if i[0] is not None])
    assert {r[0] for r in expected} == {1, 5}
    assert ranked(spark, docs, items) == expected
    assert ranked(spark, docs, items + items[:1]) == expected  # an item listed twice is one
    assert ranked(spark, docs, []) == ranked(spark, [], items) == []
    split = [(1, "FILM"), (1, "東京 東京"), *items[1:]]  # rows of one id are one item
    assert ranked(spark, docs, split) == expected
    twice = {r[:3] for r in ranked(spark, docs + docs[3:5], items)}
    assert {(1, 1, 4), (1, 2, 5)} <= twice and len(twice) == 3


def test_other_columns_are_ignored(spark):
    docs = spark.createDataFrame([(1, "a b", 5, "x"), (2, "c", 6, "y")], "doc_id int, text string, id int, term string")
    items = spark.createDataFrame([(7, "b", 1, 1)], "item_id int, text string, id int, shard int")
    assert [r[:3] for r in search.rank(docs, items).collect()] == [(7, 1, 1)]

import random
import re

import pytest

from cinestat.llm import substrings


def plain(rows, window):
    """Every window of every text, looked up among all windows of earlier documents."""
    first = {}
    for doc, text in rows:
        split = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        for i in range(len(split) - window + 1):
            if doc is not None:
                key = tuple(split[i : i + window])
                first[key] = min(doc, first.get(key, doc))
    found = []
    for doc, text in rows:
        split, gone = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for i in range(len(split) - window + 1):
            if doc is not None and first[tuple(split[i : i + window])] < doc:
                gone |= set(range(i, i + window))
        found.append((doc, " ".join(w for i, w in enumerate(split) if i not in gone), len(split), len(gone)))
    return sorted(found, key=str)


def cut(spark, rows, window):
    return sorted(map(tuple, substrings.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string"), window).collect()), key=str)


def test_covers_hold_every_distance():
    for period, places in substrings.COVERS.items():
        assert {(a - b) % period for a in places for b in places} == set(range(period))


@pytest.mark.parametrize("window", [1, 4, 12, 50])
def test_repeats_equal_a_plain_search(spark, monkeypatch, window):
    chance = random.Random(window)
    words = [chance.choice("abcdefgh") + str(chance.randrange(300)) for _ in range(400)]
    passages = [[chance.choice(words) for _ in range(chance.randrange(window, 3 * window + 5))] for _ in range(12)]
    rows = []
    for doc in range(150):
        text = []
        for _ in range(chance.randrange(6)):
            passage = list(chance.choice(passages))
            if chance.random() < 0.4:  # a near copy
                passage[chance.randrange(len(passage))] = "changed"
            cut_at = chance.randrange(len(passage)) if chance.random() < 0.3 else 0
            text += passage[cut_at:] + [chance.choice(words) for _ in range(chance.randrange(20))]
        rows.append((doc * 7 % 151, " ".join(text)))
    rows += [(500 + i, rows[3][1]) for i in range(30)]
    expected = plain(rows, window)
    assert sum(r[3] for r in expected) > 1000
    assert cut(spark, rows, window) == expected
    monkeypatch.setattr(substrings, "MOST_BROADCAST_IDS", 0)
    assert cut(spark, rows, window) == expected


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, passage), (5, f"A\u00a0b \n{passage}\t\tend"), (5, passage), (5, passage.upper()),
            (None, passage), (6, "w1 " * 5000 + passage), (7, "w1 " * 40), (8, passage[:-1])]
    assert cut(spark, rows, 10) == plain(rows, 10)
    assert cut(spark, [], 10) == []


def test_other_columns_are_ignored(spark):
    rows = spark.createDataFrame([(1, "a b c", 1, "x"), (2, "a b c d", 2, "y")], "doc_id int, text string, text_key int, anchors string")
    assert sorted(map(tuple, substrings.drop_repeats(rows, 3).collect())) == [(1, "a b c", 3, 0), (2, "d", 4, 3)]

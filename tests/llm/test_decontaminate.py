import random

import pytest
from pyspark.sql import Row

from cinestat.llm import decontaminate
from cinestat.llm.decontaminate import Automaton, find_overlap, remove_overlap, split_words
from cinestat.llm.words import ALPHANUMERIC, words


def windows_by_hand(text, items, window):
    found, hit, names = split_words(text), set(), set()
    for name, item in items:
        item = split_words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1):
            for j in range(len(found) - size + 1):
                if size and found[j : j + size] == item[i : i + size]:
                    hit |= set(range(j, j + size))
                    names.add(name)
    return hit, names


def test_automaton_finds_every_window():
    rng = random.Random(1)
    text = lambda most: b" ".join(rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, most)))
    for _ in range(400):
        items = [(str(i), text(9)) for i in range(rng.randint(0, 4))]
        docs, window = [text(25) for _ in range(3)], rng.randint(1, 6)
        automaton = Automaton(items, window)
        suspects = set(automaton.suspects(words(docs, ALPHANUMERIC)).tolist())
        for i, doc in enumerate(docs):
            hit, names = automaton.hits(split_words(doc))
            assert (set(hit.nonzero()[0].tolist()), names) == windows_by_hand(doc, items, window)
            assert i in suspects or not names


ITEM = "one two three four five six seven eight nine ten eleven"


@pytest.fixture()
def tables(spark):
    items = [("a", ITEM), ("b", "Größe, short"), ("c", None), ("d", ""), ("a", ITEM), (None, "nameless thing")]
    texts = [None, "", "x " * 30 + "ONE two-three four five six seven eight nine TEN. " + "y " * 30, "one two three four", "größe short", "GRÖSSE short",
             ITEM, "a nameless  thing" + " z" * 9, "w " * 700_000 + ITEM]
    docs = [Row(doc_id=i, text=t, n_words="clash", n_chars=len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(docs), spark.createDataFrame(items, "item_id string, text string")


@pytest.mark.parametrize("automaton_words", [1_000_000, 1])
def test_overlap_of_odd_rows(tables, monkeypatch, automaton_words):
    monkeypatch.setattr(decontaminate, "AUTOMATON_WORDS", automaton_words)
    found = {r.doc_id: (r.n_words, r.hit_spans, r["items"]) for r in find_overlap(*tables).collect()}
    assert found == {
        0: (0, [], []), 1: (0, [], []), 2: (70, [30, 40], ["a"]), 3: (4, [], []), 4: (2, [0, 2], ["b"]), 5: (2, [], []),
        6: (11, [0, 11], ["a"]), 7: (12, [1, 3], []), 8: (700_011, [700_000, 700_011], ["a"])}


@pytest.mark.parametrize("automaton_words", [1_000_000, 1])
def test_removal_cuts_passages_and_keeps_clean_text(tables, monkeypatch, automaton_words):
    monkeypatch.setattr(decontaminate, "AUTOMATON_WORDS", automaton_words)
    docs, items = tables
    clean = remove_overlap(docs, items)
    assert clean.columns == docs.columns
    found = {r.doc_id: r for r in clean.collect()}
    assert set(found) == {0, 1, 2, 3, 5, 7, 8}
    assert found[2].text == "x " * 30 + ". " + "y " * 30 and found[2].n_chars == len(found[2].text)
    assert found[0].text is None and found[5].text == "GRÖSSE short" and found[5].n_words == "clash"
    assert found[8].text == "w " * 700_000


@pytest.mark.parametrize("automaton_words", [1_000_000, 1])
def test_removal_judges_all_items_together(spark, monkeypatch, automaton_words):
    monkeypatch.setattr(decontaminate, "AUTOMATON_WORDS", automaton_words)
    run = lambda first, after: " ".join(f"w{i}" for i in range(first, after))
    items = [("a", run(0, 12)), ("b", run(6, 18)), ("c", run(50, 62)), ("d", "left right")]
    texts = [
        "x " * 30 + run(0, 18) + " y" * 30,  # passages of two items that overlap
        "x " * 8 + run(0, 12) + " y " + run(50, 62) + " z" * 7,  # 30 percent from each of two items
        "x " * 30 + "left " + run(0, 12) + " right" + " y" * 30,  # the cut joins words that an item has in a row
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in remove_overlap(docs, spark.createDataFrame(items, "item_id string, text string")).collect()}
    assert found == {0: "x " * 30 + " y" * 30, 2: "x " * 30 + "left  right" + " y" * 30}


def test_empty_tables(tables):
    docs, items = tables
    assert find_overlap(docs.limit(0), items).count() == 0
    assert find_overlap(docs, items.limit(0)).where("size(items) > 0").count() == 0

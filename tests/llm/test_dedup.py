import random

import numpy as np
from pyspark.sql import Row

import corpus_pipeline
from cinestat.llm.components import components
from cinestat.llm.dedup import _beside_texts, keep_one_each, near_duplicates, signatures, text_sets


def groups_by_hand(texts, percent=85):
    sets = {}
    for i, text in texts.items():
        found = "".join(c.lower() if c < "\x80" else c for c in text or "").replace("\n", " ").split(" ")
        found = [w for w in found if w]
        sets[i] = {tuple(found[j : j + 5]) for j in range(max(1, len(found) - 4))} if found else set()
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if group[a] < group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[b], changed = group[a], True
    return {i: (len(sets[i]), group[i]) for i in texts}


def some_texts():
    rng = random.Random(5)
    word = lambda: rng.choice(["the", "of"]) if rng.random() < 0.3 else f"w{rng.randrange(400)}"
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 5, 60, 200]))]
        for _ in range(rng.randint(1, 12)):
            texts.append(" ".join(base))
            if len(base) > 20:  # each copy changes a little more, so that ends of a chain differ widely
                base[rng.randrange(len(base))] = word()
    rng.shuffle(texts)
    odd = [None, "", " \n ", "A b c", "a B\nc", "a b c d e", "É a b", "é a b", "x" * 3_000_000 + " y", "a\x00b", "ab"]
    return dict(enumerate(odd + texts))


def test_groups_equal_brute_force(spark):
    texts = some_texts()
    docs = spark.createDataFrame([Row(doc_id=i, text=t, component_id="clash") for i, t in texts.items()])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs.repartition(3)).collect()}
    assert found == groups_by_hand(texts)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(3, "a b c"), (3, "a b c"), (None, "a b c"), (5, "a b c"), (7, None)], "doc_id long, text string")
    assert sorted(near_duplicates(docs).collect(), key=str) == sorted([(3, 1, 3), (3, 1, 3), (None, 1, None), (5, 1, 3), (7, 0, 7)], key=str)
    assert sorted(r.doc_id or 0 for r in keep_one_each(docs).collect()) == [0, 3, 3, 7]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_corpus_drops_copies_that_share_four_fifths(spark):
    base = [f"w{i}" for i in range(100)]
    near, apart = base.copy(), base.copy()
    near[50] = near[96] = "new"  # 87 of 105 word runs are shared
    apart[30] = apart[50] = apart[70] = "other"  # 81 of 111
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate([base, near, apart])], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [0, 2]


def test_signatures_estimate_similarity():
    words = [b"w%d" % i for i in range(700)]
    a, b = (signatures(text_sets([b" ".join(x)]), 250)[0] for x in (words[:600], words[100:]))
    assert abs(np.mean(a == b) - 496 / 696) < 0.08
    tiny = signatures(text_sets([b"only one shingle here"]), 250)[0]
    assert len(set(tiny.tolist())) == 250 and tiny.max() < np.iinfo(np.uint64).max


def test_components_of_a_long_chain(spark):
    nodes = list(range(60))
    random.Random(2).shuffle(nodes)
    links = list(zip(nodes[:-1], nodes[1:])) + [(100, 101), (102, 101), (103, 103)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(found) == [(i, 0) for i in range(60)] + [(100, 100), (101, 100), (102, 100)]


def test_few_ids_are_sent_to_the_texts(spark):
    assert "broadcast" in _beside_texts(spark.range(3))._jdf.queryExecution().analyzed().toString()

"""The queries over a tables folder, digests and flags included, against plain Python on the smallest tables."""

import base64
import hashlib
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from cinestat.llm import queries
from cinestat.llm.bpe import SPLIT
from cinestat.llm.dedup import near_duplicates
from tests.conftest import data_dir
from tests.llm.test_search import plain as plain_ranking
from tests.llm.test_substrings import plain as plain_repeats

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark):
    folder = data_dir("sf0.001")
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*columns).collect()]
    return folder, read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"), read("embeddings", "vec_id", "embedding")


def rows(query, spark, folder):
    return {r[0]: tuple(r[1:]) for r in query(spark, folder).collect()}


def test_benchmark_overlap(spark, tables):
    folder, docs, items, _ = tables
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    windows = {}
    for item, text in items:
        found = split(text)
        size = min(10, len(found))
        for i in range(len(found) - size + 1 if size else 0):
            windows.setdefault(tuple(found[i : i + size]), set()).add(str(item))
    expected = {}
    for doc, text in docs:
        found, hit, names = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if (known := windows.get(tuple(found[i : i + size]))) is not None:
                    hit, names = hit | set(range(i, i + size)), names | known
        expected[doc] = (len(found), len(hit), len(names), sha(",".join(sorted(names))), bool(hit))
    assert any(e[-1] for e in expected.values()) and rows(queries.benchmark_overlap, spark, folder) == expected


def test_near_duplicate_groups(spark, tables):
    folder, docs, _, _ = tables
    sets, group = {}, {}
    for doc, text in docs:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc] = {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
        group[doc] = doc
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {doc: low if g == high else g for doc, g in group.items()}
    expected = {doc: (len(sets[doc]), group[doc], group[doc] == doc) for doc in sets}
    assert rows(queries.near_duplicate_groups, spark, folder) == expected


def test_judged_documents(spark, tables):
    folder, docs, _, _ = tables
    for query, folds, held in ((queries.toxic_documents, 4, 2), (queries.good_documents, 5, 0)):
        found = query(spark, folder).collect()
        assert {r.doc_id for r in found} == {doc for doc, _ in docs}
        for row in found:
            assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == held)
            assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)


def test_token_round_trip(spark, tables):
    folder, docs, _, _ = tables
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, queries.ranks().splitlines())}
    other = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    expected = {}
    for doc, text in docs:
        ids = other.encode_ordinary(text or "")
        expected[doc] = (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(text or ""))
    assert rows(queries.token_round_trip, spark, folder) == expected


def test_repeated_passages_and_ranked_documents(spark, tables):
    folder, docs, items, _ = tables
    expected = {doc: (n, gone, sha(kept)) for doc, kept, n, gone in plain_repeats(docs, 50)}
    assert rows(queries.repeated_passages, spark, folder) == expected
    found = sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in queries.ranked_documents(spark, folder).collect())
    assert found == plain_ranking(docs, items)


def test_nearest_vectors(spark, tables):
    folder, _, _, vectors = tables
    fit = {i: np.array(v, float) for i, v in vectors if v is not None and None not in v and np.isfinite(v).all() and any(v)}
    expected = {}
    for query in (i for i in fit if i % 100 == 0):
        near = sorted((float(np.sqrt(((fit[query] - v) ** 2).sum())), i) for i, v in fit.items() if i != query)[:10]
        expected |= {(query, rank): (i, pytest.approx(d)) for rank, (d, i) in enumerate(near, 1)}
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in queries.nearest_vectors(spark, folder).collect()} == expected


def test_page_texts_and_personal_data(spark, tables):
    folder, docs, _, _ = tables
    assert all(r.n_chars == len(r.text) for r in queries.page_texts(spark, folder).collect())
    texts = dict(docs)
    for row in queries.personal_data(spark, folder).collect():
        spans = [s.split(":") for s in row.spans.split(",") if s]
        assert row.n_email + row.n_ip + row.n_card + row.n_phone <= len(spans)
        assert all("@" in texts[row.doc_id][int(a) : int(b)] or kind != "email" or " at " in texts[row.doc_id] for kind, a, b in spans)


def test_the_pipeline_keeps_clean_text_and_drops_the_rest(spark, tables):
    folder, docs, _, _ = tables
    made = [name for name, _ in corpus_pipeline.STAGES]
    assert made == ["toxicity", "near duplicates", "benchmark passages", "secrets", "tokens"]
    found = corpus_pipeline.run(spark, folder).select("doc_id", "text", "tokens").collect()
    assert 0.5 * len(docs) < len(found) <= len(docs) and len({r.doc_id for r in found}) == len(found)
    kept = spark.createDataFrame([(r.doc_id, r.text) for r in found], "doc_id long, text string")
    assert near_duplicates(kept, 90).where("doc_id <> component_id").count() == 0
    unchanged = sum(dict(docs)[r.doc_id] == r.text for r in found)
    assert unchanged > 0.8 * len(found)
    assert all((len(r.tokens) > 0) == bool(r.text) for r in found)


"""Both classifiers on small made-up texts, with rows held out of training."""

import random

from cinestat.llm import quality, toxicity
from cinestat.llm.training import labelled

ODD = [(900, None), (901, ""), (902, "!"), (903, "word " * 600_000), (None, "no id")]


def made_up(rng, words, sentences):
    return ". ".join(" ".join(rng.choice(words) for _ in range(9)) for _ in range(sentences)) + "."


def test_offending_sentences_from_document_labels(spark):
    # "glorp" and "zind" stand for insults; the texts are made up for the test.
    rng, docs, labels = random.Random(1), [], []
    words = [a + b for a in ("ka", "lo", "mi", "ter", "san", "vu") for b in ("ra", "ne", "sto", "li", "bu", "go", "den")]
    for i in range(400):
        parts, toxic = made_up(rng, words, 8).split(". "), i % 4 == 0
        if toxic:
            parts[rng.randrange(8)] += " " + rng.choice(["Glorp", "glorping", "zindest"]) + " ka"
        docs.append((i, ". ".join(parts)))
        if i < 300:
            labels.append((i, int(toxic)))
    docs = spark.createDataFrame(docs + ODD, "doc_id long, text string")
    labels = spark.createDataFrame(labels + [(None, 1), (5, None), (7, 0)], "doc_id long, toxic int")
    model = toxicity.fit(labelled(docs, labels, "toxic"))
    found = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert len(found) == 405
    kept = toxicity.keep_harmless(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.score < 0.3}
    wrong = [i for i in range(300, 400) if (found[i].score >= 0.3) != (i % 4 == 0)]
    assert len(wrong) <= 2
    blamed = [s for i in range(300, 400, 4) for s in found[i].offending]
    assert len(blamed) >= 20 and sum("glorp" in s or "zind" in s for s in blamed) >= 0.9 * len(blamed)
    assert found[900].score == found[901].score == 0 and 0 <= found[903].score <= 1
    nothing = toxicity.fit(labelled(docs, labels.limit(0), "toxic"))
    assert {r.score for r in toxicity.score(docs, nothing).collect()} == {0.0}
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_quality_from_text_statistics(spark):
    rng, words = random.Random(2), ["some", "ordinary", "words", "make", "a", "readable", "text", "with", "many", "different", "terms", "inside"]
    words += [f"{a}{b}" for a in ("con", "per", "sub", "tra") for b in ("duct", "form", "mit", "verse", "sist")]
    docs = []
    for i in range(300):
        text = made_up(rng, words, rng.randint(2, 12))
        if i % 5 == 0:
            text = rng.choice([text.upper().replace(" ", "!! "), text.replace(" ", "$$$ "), " ".join([rng.choice(words)] * 90)])
        docs.append((i, text))
    docs = spark.createDataFrame(docs + ODD, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(200)], "doc_id long, quality int")
    model = quality.fit(labelled(docs, labels, "quality"))
    found = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert len(found) == 305 and all(0 <= x <= 1 for x in found.values())
    assert sum((found[i] >= 0.3) != (i % 5 > 0) for i in range(200, 300)) <= 3
    one_kind = quality.fit(labelled(docs, labels.where("quality = 1"), "quality"))
    assert {r.score for r in quality.score(docs, one_kind).collect()} == {1.0}
    assert quality.score(docs.limit(0), model).count() == 0

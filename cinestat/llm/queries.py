"""The operators applied to the tables of a folder: functions of (spark, tables_dir).

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html), ``embeddings`` (vec_id,
embedding) and ``conversations`` (conv_id, turn, role, text). Each query covers its whole table.
Results hold counts and SHA-256 digests in place of long texts, so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm import bpe, decontaminate, dedup, html, neighbours, pii, quality, search, secrets, substrings, toxicity
from cinestat.llm.training import fold, labelled
from cinestat.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside passages shared with benchmark items, and those items."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_overlap(docs, _table(spark, tables_dir, "benchmark"))
    hit = decontaminate.hit_words()
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.sort_array("items")), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the size of its word set, its group of near copies, and whether it stays."""
    groups = dedup.near_duplicates(_table(spark, tables_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _judged(scores: DataFrame, folds: int, held_out: int) -> DataFrame:
    return scores.select(
        "doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), *[c for c in scores.columns if c not in ("doc_id", "score")])


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how likely it is toxic, with its offending sentences. One fold of four is held out of training."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(fold("doc_id", 4) != 2)
    return _judged(toxicity.score(docs, toxicity.fit(labelled(docs, labels, "toxic"))), 4, 2)


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how likely it is of good quality. One fold of five is held out of training."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    return _judged(quality.score(docs, quality.fit(labelled(docs, labels, "quality"))), 5, 0)


#: Rank file of the vocabulary for many languages, in the folder that TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def ranks(tokenizer_dir: str | None = None) -> bytes:
    """The rank file's content, from the given folder or the one that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and digests of the token ids and of the text decoded from them."""
    table = ranks(tokenizer_dir)
    encoded = bpe.encode(_table(spark, tables_dir, "documents").select("doc_id", "text"), table).drop("text")
    decoded = bpe.decode(encoded, table)
    return decoded.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every string that might be a credential, with its document, how likely it is one, and a digest of it."""
    found = secrets.scan(_table(spark, tables_dir, "documents"), secrets.fit(secrets.published_formats(spark)))
    return found.select("doc_id", F.length("value").alias("n_chars"), F.sha2("value", 256).alias("value_sha256"), "probability", "is_secret")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: the main text of its HTML, without menus, adverts and the like."""
    return html.extract(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many strict finds of each kind, a digest of them, and all spans."""
    found = pii.find_personal_data(_table(spark, tables_dir, "documents")).withColumn("base", F.filter("spans", lambda s: s["base"]))
    counts = [F.expr(f"size(filter(base, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by Euclidean distance."""
    rows = _table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.nearest(rows, F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those in passages of 50 or more that an earlier document has, and a digest of the rest."""
    found = substrings.drop_repeats(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best, by the terms they share."""
    return search.rank(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))

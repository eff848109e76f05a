"""A search index over film synopses, written once and searched without reading the catalogue again.

Chinese text has no spaces, so every two adjacent Han characters are a term; elsewhere terms are runs of
letters and digits. The index has three tables: each term's occurrences in documents, each term's number
of documents, and the totals. Occurrences are sorted by term. A search with few terms therefore reads
only the parts of the files that hold them. Common terms are spread over several files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.operators.ranking import top_per_group
from cinestat.sources.tables import written

_HAN = r"\x{4E00}-\x{9FFF}"
#: Up to this many search terms are looked up by value; more are joined.
MOST_LOOKED_UP = 2000


def search_terms(text: str) -> Column:
    """The terms of a text, repeats kept; none for NULL."""
    pairs = F.regexp_extract_all(text, F.lit(f"(?=([{_HAN}]{{2}}))"), F.lit(1))
    runs = F.regexp_extract_all(text, F.lit(rf"[\p{{L}}\p{{Nd}}&&[^{_HAN}]]+"), F.lit(0))
    return F.concat(pairs, F.transform(runs, F.lower))


def _counted(terms: str) -> Column:
    """Each distinct term of a sorted array, and how often it has it (times). So a document is counted where it is read."""
    ends = F.filter(F.sequence(F.lit(1), F.size(terms)), lambda i: (i == F.size(terms)) | (F.get(terms, i) != F.get(terms, i - 1)))
    ends = F.when(F.size(terms) > 0, ends)
    before = F.concat(F.array(F.lit(0)), ends)
    return F.filter(F.zip_with(ends, before, lambda end, last: F.struct(F.get(terms, end - 1).alias("term"), (end - last).cast("long").alias("times"))), lambda t: t["term"].isNotNull())


def build_index(films: DataFrame, path: str) -> None:
    """Write the index of the distinct (movie_id, summary) documents to a new folder."""
    docs = (films.where("summary IS NOT NULL").select("movie_id", "summary").distinct()
            .select("movie_id", F.xxhash64("summary").alias("version"), F.sort_array(search_terms("summary")).alias("terms")).withColumn("length", F.size("terms")))
    postings = docs.select("movie_id", "version", "length", F.inline(_counted("terms")))
    by_term = postings.repartitionByRange("term", "movie_id").sortWithinPartitions("term", "movie_id")
    postings = written(by_term, f"{path}/postings")
    written(postings.groupBy("term").agg(F.count(F.lit(1)).alias("docs")).sort("term"), f"{path}/terms")
    written(docs.agg(F.count(F.lit(1)).alias("all_docs"), F.avg("length").alias("mean_length")), f"{path}/totals")


def search(spark: SparkSession, index: str, texts: DataFrame, k: int = 10) -> DataFrame:
    """Per search_text of ``texts``, the ``k`` documents with the highest BM25 score, ties by movie_id.

    Repeated words and case in a search text change nothing. Texts without a match have no rows.
    """
    wanted = texts.where("search_text IS NOT NULL").select("search_text").distinct()
    wanted = wanted.select("search_text", F.explode(F.array_distinct(search_terms("search_text"))).alias("term"))
    postings, terms = spark.read.parquet(f"{index}/postings"), spark.read.parquet(f"{index}/terms")
    few = [row.term for row in wanted.select("term").distinct().limit(MOST_LOOKED_UP + 1).collect()]
    if len(few) <= MOST_LOOKED_UP:
        postings, terms = (table.where(F.col("term").isin(few)) for table in (postings, terms))
    totals = spark.read.parquet(f"{index}/totals").first()
    rarity = F.ln(1 + (totals.all_docs - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    fit = 2.2 * F.col("times") / (F.col("times") + 0.3 + 0.9 * F.col("length") / F.lit(totals.mean_length))
    hits = (postings.join(wanted.join(terms, "term"), "term").groupBy("search_text", "movie_id", "version")
            .agg(F.round(F.sum(rarity * fit), 6).alias("score")).where("score > 0"))
    ranked = top_per_group(hits, ["search_text"], [F.desc("score"), F.asc("movie_id")], k, rank_name="hit_rank")
    return ranked.select("search_text", "hit_rank", "movie_id", "score")

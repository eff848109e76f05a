"""Whitespace-token statistics of free text.

Tokens follow ``str.split()``: runs of the 29 Unicode whitespace characters
separate them, case and punctuation are kept and NULL text has none. Counting
is a grouped count with map-side combine. The approximate heavy hitters run a
Misra-Gries summary per task and merge the summaries, so only a bounded number
of candidates per task crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.functions.text import split_on, tokens
from cinestat.operators.ranking import top_per_group, top_n


def explode_tokens(df: DataFrame, column: str = "summary", out: str = "word") -> DataFrame:
    """One row per whitespace token of ``column``."""
    return df.select(F.explode(tokens(column)).alias(out))


def word_counts(df: DataFrame, column: str = "summary") -> DataFrame:
    """One row per distinct token with its number of occurrences."""
    return explode_tokens(df, column).groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def top_words(df: DataFrame, column: str = "summary", n: int = 10) -> DataFrame:
    """The ``n`` most frequent tokens, ties by token (code point order)."""
    return top_n(word_counts(df, column), [F.desc("word_count"), F.asc("word")], n)


def top_words_per_tag(df: DataFrame, text: str = "summary", tags: str = "genres",
                      delimiter: str = "/", k: int = 5) -> DataFrame:
    """Per tag, the ``k`` most frequent tokens of the texts of its rows.

    Every tag occurrence of a row contributes all tokens of the row's text.
    Token counts are first combined per distinct tag string, then multiplied
    out to single tags, so the text is tokenised and shuffled once per row, not
    once per tag occurrence.
    """
    per_combo = (df.filter(F.col(tags).isNotNull())
                 .select(tags, F.explode(tokens(text)).alias("word"))
                 .groupBy(tags, "word").agg(F.count(F.lit(1)).alias("_n")))
    per_tag = (per_combo.select(F.explode(split_on(tags, delimiter)).alias("genre_single"), "word", "_n")
               .groupBy("genre_single", "word").agg(F.sum("_n").alias("word_count")))
    ranked = top_per_group(per_tag, ["genre_single"], [F.desc("word_count"), F.asc("word")],
                           k=k, rank_name="word_rank")
    return ranked.select("genre_single", "word", "word_count", "word_rank")


def heavy_hitters(df: DataFrame, column: str = "summary", capacity: int = 2000) -> DataFrame:
    """Approximate counts of the most frequent whitespace tokens of ``column``.

    Each task splits its texts with ``str.split()`` (the token rule itself)
    and keeps a Misra-Gries summary of at most ``capacity`` counters; the
    summaries are added up per token in one shuffle of at most ``capacity``
    rows per task. An estimate is never above the true count and at most
    N/(capacity+1) below it, N being the number of tokens, so any token more
    frequent than that is kept.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Self-contained, so Python workers need nothing beyond pandas.
        from collections import Counter

        def misra_gries(counts: Counter) -> Counter:
            # Keep the `capacity` largest counters, each lowered by the next
            # largest count (never below zero): an undercount of at most
            # total/(capacity+1), and still a candidate list when counts tie.
            if len(counts) <= capacity:
                return counts
            top = counts.most_common(capacity + 1)
            cut = top[-1][1]
            return Counter({word: n - cut for word, n in top[:capacity]})

        counts: Counter = Counter()
        for batch in batches:
            for text in batch[column]:
                if text is not None:
                    counts.update(text.split())
            if len(counts) > 8 * capacity:
                counts = misra_gries(counts)
        counts = misra_gries(counts)
        if counts:
            yield pd.DataFrame({"word": list(counts.keys()), "_n": list(counts.values())}).astype({"_n": "int64"})

    summaries = df.select(column).mapInPandas(summarise, "word string, _n long")
    return summaries.groupBy("word").agg(F.sum("_n").alias("word_count"))


def approx_top_words(df: DataFrame, column: str = "summary", n: int = 10,
                     capacity: int = 2000) -> DataFrame:
    """``n`` frequent tokens with estimated counts, from mergeable summaries."""
    return top_n(heavy_hitters(df, column, capacity), [F.desc("word_count"), F.asc("word")], n)


HAN_CHARACTER = r"[\x{4E00}-\x{9FFF}]"


def approx_distinct_words(df: DataFrame, column: str = "summary", lg_k: int = 16) -> DataFrame:
    """Estimated distinct tokens per script ('han' or 'other') and overall ('all').

    One HyperLogLog sketch (Apache DataSketches, 2^lg_k buckets, about 0.4%
    relative standard error at the default) per script in a single grouped
    aggregate; the two sketches are then merged for the total, so the tokens
    are read once. Scripts split the tokens, so the merged sketch counts every
    token once.
    """
    script = F.when(F.col("word").rlike(HAN_CHARACTER), F.lit("han")).otherwise(F.lit("other"))
    per_script = (explode_tokens(df, column).withColumn("script", script)
                  .groupBy("script").agg(F.hll_sketch_agg("word", lg_k).alias("_sketch")))
    combined = per_script.agg(F.collect_list(F.struct("script", "_sketch")).alias("_parts"),
                              F.hll_union_agg("_sketch").alias("_all"))
    everything = F.concat("_parts", F.array(F.struct(F.lit("all").alias("script"), F.col("_all").alias("_sketch"))))
    return (combined.select(F.inline(everything))
            .select("script", F.hll_sketch_estimate("_sketch").alias("distinct_words")))


def keywords_per_tag(df: DataFrame, exclude: str, text: str = "summary", tags: str = "genres", k: int = 10) -> DataFrame:
    """Per tag, the ``k`` pairs of adjacent Han characters that set its texts apart from all others.

    A pair's weight is the share of the tag's rows that hold it less the share of all rows. Within a
    tag, that difference grows with (rows of tag and pair) x (all rows) - (rows of pair) x (rows of
    tag), a whole number, which orders the pairs exactly. Rows are first counted per distinct tag
    string and pair, so texts are never copied for each of their tags.
    """
    pairs = F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?=({HAN_CHARACTER}{{2}}))"), F.lit(1)))
    row_tags = F.array_except(F.array_distinct(F.split(tags, "/")), F.array(F.lit(""), F.lit(exclude)))
    per_string = df.select(tags, F.explode(pairs).alias("term")).groupBy(tags, "term").agg(F.count(F.lit(1)).alias("_n"))
    per_tag = (per_string.select(F.explode(row_tags).alias("genre_single"), "term", "_n")
               .groupBy("genre_single", "term").agg(F.sum("_n").alias("_both")))
    with_term = per_string.groupBy("term").agg(F.sum("_n").alias("_term"))
    with_tag = (df.groupBy(tags).agg(F.count(F.lit(1)).alias("_n")).select(F.explode(row_tags).alias("genre_single"), "_n")
                .groupBy("genre_single").agg(F.sum("_n").alias("_tag")))
    joined = per_tag.join(with_term, "term").join(with_tag, "genre_single").withColumn("_all", df.agg(F.count(F.lit(1))).scalar())
    whole = lambda name: F.col(name).cast("decimal(19,0)")
    weighed = joined.withColumn("_gain", whole("_both") * whole("_all") - whole("_term") * whole("_tag")).filter(F.col("_gain") > 0)
    ranked = top_per_group(weighed, ["genre_single"], [F.desc("_gain"), F.asc("term")], k=k, rank_name="keyword_rank")
    return ranked.select("genre_single", "keyword_rank", "term", (F.col("_both") / F.col("_tag")).alias("tag_share"),
                         (F.col("_term") / F.col("_all")).alias("all_share"))

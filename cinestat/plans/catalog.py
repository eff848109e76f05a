"""Batch queries over the film catalogue (``films``).

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in plain SQL over a view named
``films``; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.operators import cleaning, people, profiling, ranking, search, tags, trends, words
from cinestat.operators.cleaning import UNKNOWN_GENRE
from cinestat.session import new_work_dir
from cinestat.sources.tables import FILM_COLUMNS, NUMERIC_FIELDS, read_films

TOP_RATED_MIN_VOTES = 10000
TOP_PER_TAG_MIN_VOTES = 5000
TREND_SINCE = 1990


def cleaned_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue after the three cleaning rules (drop unscored, modal year, unknown genre)."""
    return cleaning.clean(read_films(spark, tables_dir))


# Q1 -------------------------------------------------------------------------

def tag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre tag of the cleaned catalogue: occurrences and rounded mean score, unknown hidden."""
    return tags.tag_stats(cleaned_films(spark, tables_dir), exclude=[UNKNOWN_GENRE])


def tag_stats_with_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q1 keeping the unknown tag."""
    return tags.tag_stats(cleaned_films(spark, tables_dir))


def tag_stats_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q1 on uncleaned rows: unscored rows count but are not averaged; untagged rows vanish."""
    return tags.tag_stats(read_films(spark, tables_dir))


def tag_stats_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q1 counting only scored occurrences, unknown kept, mean not rounded."""
    films = cleaning.fill_constant(read_films(spark, tables_dir), {"genres": UNKNOWN_GENRE})
    return tags.tag_stats(films, scored_only=True, digits=None)


def tag_stats_head(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    """The first rows of Q1 as a report displays them."""
    return tag_stats(spark, tables_dir).limit(n)


def explode_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per genre tag occurrence of each raw catalogue row."""
    films = read_films(spark, tables_dir).select("movie_id", "title", "rating_score", "rating_count", "genres")
    return tags.explode_tags(films).drop("genres")


def region_tag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q1 over production regions (' / ' separated) of the cleaned catalogue."""
    return tags.tag_stats(cleaned_films(spark, tables_dir), column="regions", delimiter=" / ", out="region")


# Q2, Q3, Q4 and relatives --------------------------------------------------------

def _rank_order():
    return [F.desc("rating_score"), F.asc("movie_id"), F.desc("rating_count")]


def best_films(cleaned: DataFrame, n: int = 10) -> DataFrame:
    """The best-scored of the cleaned films with more than 10,000 votes."""
    return ranking.top_n(cleaned, _rank_order(), n, where=F.col("rating_count") > TOP_RATED_MIN_VOTES,
                         columns=["title", "rating_score", "year", "rating_count", "genres"])


def best_films_per_tag(cleaned: DataFrame, k: int = 3) -> DataFrame:
    """Per genre tag, the best-scored of the cleaned films with more than 5,000 votes, by tag and rank."""
    films = cleaned.select("movie_id", "title", "rating_score", "rating_count", "year", "genres")
    tagged = tags.explode_tags(films.filter(F.col("rating_count") > TOP_PER_TAG_MIN_VOTES))
    ranked = ranking.top_per_group(tagged, ["genre_single"], _rank_order(), k, rank_name="rank_in_genre")
    return (ranked.select("genre_single", "title", "rating_score", "year", "rank_in_genre")
            .orderBy("genre_single", "rank_in_genre"))


def analysis_results(cleaned: DataFrame) -> dict[str, DataFrame]:
    """Q1 to Q4 over a cleaned catalogue, each as its own lazy DataFrame."""
    return {
        "tag_stats": tags.tag_stats(cleaned, exclude=[UNKNOWN_GENRE]),
        "top_rated": best_films(cleaned),
        "year_trend": trends.period_trend(cleaned, "year", TREND_SINCE),
        "top_per_tag": best_films_per_tag(cleaned),
    }


def top_rated(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The best-scored cleaned films with more than 10,000 votes."""
    return best_films(cleaned_films(spark, tables_dir), n)


def year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release year from 1990: films and rounded mean score."""
    return trends.period_trend(cleaned_films(spark, tables_dir), "year", TREND_SINCE)


def top_per_tag(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Within each genre tag, the best-scored films with more than 5,000 votes."""
    return best_films_per_tag(cleaned_films(spark, tables_dir), k)


def top_rated_per_year(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per release year, the best-scored films with more than 5,000 votes."""
    films = cleaned_films(spark, tables_dir)
    ranked = ranking.top_per_group(films, ["year"], _rank_order(), k,
                                   where=F.col("rating_count") > TOP_PER_TAG_MIN_VOTES,
                                   rank_name="rank_in_year")
    return ranked.select("year", "rank_in_year", "movie_id", "title", "rating_score")


def tag_year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre tag and year from 1990: occurrences and rounded mean score."""
    return tags.tag_trend(cleaned_films(spark, tables_dir), "year", TREND_SINCE)


def numeric_summary_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre tag: count, mean, sample stddev, min and max of the score."""
    return tags.tag_score_summary(cleaned_films(spark, tables_dir))


def tag_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many cleaned rows carry each pair of different genre tags."""
    return tags.tag_pairs(cleaned_films(spark, tables_dir))


# Cleaning and profiling ----------------------------------------------------------

def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rows of the raw catalogue, repeated rows included."""
    return profiling.row_count(read_films(spark, tables_dir))


def drop_missing_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw catalogue rows whose score is neither NULL nor NaN."""
    return cleaning.drop_missing(read_films(spark, tables_dir), ["rating_score"])


def fill_year_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue row, missing years replaced by the modal year (ties to the smallest)."""
    return cleaning.fill_mode(read_films(spark, tables_dir), "year")


def fill_genre_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue row, missing genres replaced by the unknown label."""
    return cleaning.fill_constant(read_films(spark, tables_dir), {"genres": UNKNOWN_GENRE})


def value_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per release year, the missing year included."""
    return cleaning.value_frequencies(read_films(spark, tables_dir), "year", "year_count")


def column_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The modal year among scored rows, the value cleaning fills in."""
    scored = cleaning.drop_missing(read_films(spark, tables_dir), ["rating_score"])
    return cleaning.column_mode(scored, "year", "year_count")


def clean_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after cleaning and how many cleaning removed."""
    return cleaning.clean_audit(read_films(spark, tables_dir))


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the raw catalogue: type, missing values and their share."""
    return profiling.missing_profile(read_films(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each numeric column of the cleaned catalogue."""
    return profiling.numeric_summary(cleaned_films(spark, tables_dir), NUMERIC_FIELDS)


def preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first rows by movie_id (then vote count, NULLs first), six displayed columns."""
    films = read_films(spark, tables_dir)
    return profiling.preview(films, ["movie_id", "title", "year", "rating_score", "rating_count", "genres"],
                             [F.asc("movie_id"), F.asc_nulls_first("rating_count")], n)


def duplicate_film_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film ids on two or more rows, with the row count and the number of distinct versions."""
    return profiling.duplicate_keys(read_films(spark, tables_dir).select(*FILM_COLUMNS), "movie_id")


def film_consolidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per film: of its repeated records, the latest crawled, seen by its vote count."""
    return cleaning.consolidate(read_films(spark, tables_dir))


def people_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directors and actors with their number of films and how central they are to the catalogue."""
    return people.people_rank(people.film_people(read_films(spark, tables_dir)))


# Text ------------------------------------------------------------------------------

def synopsis_search(spark: SparkSession, tables_dir: str, texts: DataFrame | None = None, work_dir: str | None = None) -> DataFrame:
    """The ten synopses that fit each search text best; without ``texts``, the titles of the best films are searched.

    The index is written to ``work_dir``, from where ``operators.search.search`` can use it again.
    """
    index = f"{work_dir or new_work_dir(spark, 'synopsis-index')}/index"
    search.build_index(read_films(spark, tables_dir), index)
    if texts is None:
        texts = top_rated(spark, tables_dir).select(F.col("title").alias("search_text"))
    return search.search(spark, index, texts)


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every whitespace token of the summaries."""
    return words.word_counts(read_films(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The most frequent summary tokens, ties by token."""
    return words.top_words(read_films(spark, tables_dir), n=n)


def top_words_per_tag(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per genre tag of the cleaned catalogue, its most frequent summary tokens."""
    return words.top_words_per_tag(cleaned_films(spark, tables_dir), k=k)


def genre_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per genre tag of the cleaned catalogue, the Chinese two-character terms that set its summaries apart."""
    return words.keywords_per_tag(cleaned_films(spark, tables_dir), UNKNOWN_GENRE, k=k)


def approx_top_words(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Frequent summary tokens with estimated counts, from per-task Misra-Gries summaries."""
    return words.approx_top_words(read_films(spark, tables_dir), n=n)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct summary tokens per script (han, other) and overall."""
    return words.approx_distinct_words(read_films(spark, tables_dir))


def approx_median_rating_by_tag(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the score per genre tag."""
    tagged = tags.explode_tags(cleaned_films(spark, tables_dir).select("genres", "rating_score"))
    q = F.percentile_approx("rating_score", [0.5, 0.9], accuracy)
    return (tagged.groupBy("genre_single")
            .agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q"))
            .select("genre_single", "pairs", F.col("_q")[0].alias("median_score"),
                    F.col("_q")[1].alias("p90_score")))


# Learned fills ---------------------------------------------------------------------

def rating_score_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted scores for unscored films and held-out test films."""
    from cinestat.operators import models

    return models.score_model(read_films(spark, tables_dir))


def genre_tagger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted first genre tag for untagged films and held-out test films."""
    from cinestat.operators import models

    return models.genre_tagger(read_films(spark, tables_dir))


# Expected results as SQL (DuckDB dialect) over a view ``films`` ------------------------------

_CLEANED = """
WITH kept AS (
  SELECT * FROM films WHERE rating_score IS NOT NULL AND NOT isnan(rating_score)
), modal AS (
  SELECT year FROM kept WHERE year IS NOT NULL
  GROUP BY year ORDER BY count(*) DESC, year ASC LIMIT 1
), cleaned AS (
  SELECT movie_id, title, coalesce(kept.year, (SELECT year FROM modal)) AS year, rating_score,
         rating_count, coalesce(genres, '未知') AS genres, summary, directors, actors, regions,
         duration_min
  FROM kept
)"""

# Half-up mean to two places in exact integer arithmetic on micro-units.
_ROUNDED_MEAN = """CAST((2 * sum(CAST(round(s * 1000000) AS HUGEINT)) + count(s) * 10000)
       // nullif(2 * count(s) * 10000, 0) AS DOUBLE) / 100"""



def _exact_mean_sql(c: str) -> str:
    """Mean of a column with at most six decimals, as one correctly rounded division."""
    return (f"CAST(sum(CAST(round({c} * 1000000) AS HUGEINT)) AS DOUBLE)"
            f" / CAST(nullif(count({c}), 0) * 1000000 AS DOUBLE)")


_TAGGED = """, tagged AS (
  SELECT t.*, t.rating_score AS s, unnest(string_split(genres, '/')) AS tag FROM cleaned t
)"""

TAG_STATS_SQL = _CLEANED + _TAGGED + f"""
SELECT tag AS genre_list, count(*) AS movie_count,
       {_ROUNDED_MEAN} AS avg_rating
FROM tagged WHERE tag <> '未知' GROUP BY tag ORDER BY movie_count DESC, genre_list
"""

TAG_STATS_WITH_UNKNOWN_SQL = _CLEANED + _TAGGED + f"""
SELECT tag AS genre_list, count(*) AS movie_count,
       {_ROUNDED_MEAN} AS avg_rating
FROM tagged GROUP BY tag ORDER BY movie_count DESC, genre_list
"""

TAG_STATS_HEAD_SQL = TAG_STATS_SQL + " LIMIT 15"

TAG_STATS_RAW_SQL = f"""
WITH tagged AS (
  SELECT CASE WHEN isnan(rating_score) THEN NULL ELSE rating_score END AS s,
         unnest(string_split(genres, '/')) AS tag
  FROM films
)
SELECT tag AS genre_list, count(*) AS movie_count, {_ROUNDED_MEAN} AS avg_rating
FROM tagged GROUP BY tag ORDER BY movie_count DESC, genre_list
"""

TAG_STATS_SCORED_SQL = f"""
WITH tagged AS (
  SELECT CASE WHEN isnan(rating_score) THEN NULL ELSE rating_score END AS s,
         unnest(string_split(coalesce(genres, '未知'), '/')) AS tag
  FROM films
)
SELECT tag AS genre_list, count(s) AS movie_count, {_exact_mean_sql("s")} AS avg_rating
FROM tagged GROUP BY tag ORDER BY movie_count DESC, genre_list
"""

REGION_TAG_STATS_SQL = _CLEANED + f"""
, tagged AS (SELECT rating_score AS s, unnest(string_split(regions, ' / ')) AS region FROM cleaned)
SELECT region, count(*) AS movie_count, {_ROUNDED_MEAN} AS avg_rating
FROM tagged GROUP BY region ORDER BY movie_count DESC, region
"""

TOP_RATED_SQL = _CLEANED + """
SELECT title, rating_score, year, rating_count, genres FROM cleaned
WHERE rating_count > 10000
ORDER BY rating_score DESC, movie_id ASC, rating_count DESC LIMIT 10
"""

YEAR_TREND_SQL = _CLEANED + f"""
, y AS (SELECT year, rating_score AS s FROM cleaned WHERE year >= 1990)
SELECT year, count(*) AS movie_count, {_ROUNDED_MEAN} AS avg_rating
FROM y GROUP BY year ORDER BY year
"""

TOP_PER_TAG_SQL = _CLEANED + _TAGGED + """
, ranked AS (
  SELECT tag AS genre_single, title, rating_score, year,
         CAST(row_number() OVER (PARTITION BY tag ORDER BY rating_score DESC, movie_id ASC,
                                 rating_count DESC) AS INTEGER) AS rank_in_genre
  FROM tagged WHERE rating_count > 5000
)
SELECT * FROM ranked WHERE rank_in_genre <= 3 ORDER BY genre_single, rank_in_genre
"""

TOP_RATED_PER_YEAR_SQL = _CLEANED + """
, ranked AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY rating_score DESC, movie_id ASC,
                                       rating_count DESC) AS INTEGER) AS rank_in_year,
         movie_id, title, rating_score
  FROM cleaned WHERE rating_count > 5000
)
SELECT * FROM ranked WHERE rank_in_year <= 3
"""

TAG_YEAR_TREND_SQL = _CLEANED + f"""
, tagged AS (SELECT year, rating_score AS s, unnest(string_split(genres, '/')) AS genre_single
             FROM cleaned WHERE year >= 1990)
SELECT genre_single, year, count(*) AS movie_count, {_ROUNDED_MEAN} AS avg_rating
FROM tagged GROUP BY genre_single, year
"""

NUMERIC_SUMMARY_BY_TAG_SQL = _CLEANED + _TAGGED + f"""
SELECT tag AS genre_single, count(rating_score) AS score_count,
       {_exact_mean_sql("rating_score")} AS score_mean,
       stddev_samp(rating_score) AS score_stddev, min(rating_score) AS score_min,
       max(rating_score) AS score_max
FROM tagged GROUP BY tag
"""

TAG_PAIRS_SQL = _CLEANED + """
, row_tags AS (
  SELECT row_number() OVER () AS rid,
         list_distinct(list_filter(string_split(genres, '/'), lambda x: x <> '')) AS tags
  FROM cleaned
), exploded AS (SELECT DISTINCT rid, unnest(tags) AS tag FROM row_tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS rows
FROM exploded a JOIN exploded b ON a.rid = b.rid AND a.tag < b.tag
GROUP BY a.tag, b.tag
"""

ROW_COUNT_SQL = "SELECT count(*) AS rows FROM films"

DROP_MISSING_SCORE_SQL = "SELECT * FROM films WHERE rating_score IS NOT NULL AND NOT isnan(rating_score)"

FILL_YEAR_MODE_SQL = """
WITH modal AS (SELECT year FROM films WHERE year IS NOT NULL
               GROUP BY year ORDER BY count(*) DESC, year LIMIT 1)
SELECT movie_id, title, coalesce(films.year, (SELECT year FROM modal)) AS year, rating_score,
       rating_count, genres, summary, directors, actors, regions, duration_min
FROM films
"""

FILL_GENRE_UNKNOWN_SQL = """
SELECT movie_id, title, year, rating_score, rating_count, coalesce(genres, '未知') AS genres,
       summary, directors, actors, regions, duration_min
FROM films
"""

VALUE_FREQUENCIES_SQL = "SELECT year, count(*) AS year_count FROM films GROUP BY year"

COLUMN_MODE_SQL = """
WITH kept AS (SELECT year FROM films WHERE rating_score IS NOT NULL AND NOT isnan(rating_score)),
top AS (SELECT year, count(*) AS year_count FROM kept WHERE year IS NOT NULL
        GROUP BY year ORDER BY year_count DESC, year LIMIT 1)
SELECT max(year) AS year, max(year_count) AS year_count FROM top
"""

CLEAN_AUDIT_SQL = """
SELECT count(*) AS rows_before,
       count(*) FILTER (WHERE rating_score IS NOT NULL AND NOT isnan(rating_score)) AS rows_after,
       count(*) FILTER (WHERE rating_score IS NULL OR isnan(rating_score)) AS rows_removed
FROM films
"""

MISSING_PROFILE_SQL = """
WITH n AS (SELECT count(*) AS total,
  count(*) FILTER (WHERE movie_id IS NULL) AS movie_id,
  count(*) FILTER (WHERE title IS NULL) AS title,
  count(*) FILTER (WHERE year IS NULL) AS year,
  count(*) FILTER (WHERE rating_score IS NULL OR isnan(rating_score)) AS rating_score,
  count(*) FILTER (WHERE rating_count IS NULL) AS rating_count,
  count(*) FILTER (WHERE genres IS NULL) AS genres,
  count(*) FILTER (WHERE summary IS NULL) AS summary,
  count(*) FILTER (WHERE directors IS NULL) AS directors,
  count(*) FILTER (WHERE actors IS NULL) AS actors,
  count(*) FILTER (WHERE regions IS NULL) AS regions,
  count(*) FILTER (WHERE duration_min IS NULL) AS duration_min
  FROM films)
SELECT column_name, data_type, missing_count,
       CASE WHEN total = 0 THEN NULL ELSE missing_count / total END AS missing_ratio
FROM (
  SELECT 1 AS pos, 'movie_id' AS column_name, 'bigint' AS data_type, movie_id AS missing_count, total FROM n
  UNION ALL SELECT 2, 'title', 'string', title, total FROM n
  UNION ALL SELECT 3, 'year', 'int', year, total FROM n
  UNION ALL SELECT 4, 'rating_score', 'double', rating_score, total FROM n
  UNION ALL SELECT 5, 'rating_count', 'bigint', rating_count, total FROM n
  UNION ALL SELECT 6, 'genres', 'string', genres, total FROM n
  UNION ALL SELECT 7, 'summary', 'string', summary, total FROM n
  UNION ALL SELECT 8, 'directors', 'string', directors, total FROM n
  UNION ALL SELECT 9, 'actors', 'string', actors, total FROM n
  UNION ALL SELECT 10, 'regions', 'string', regions, total FROM n
  UNION ALL SELECT 11, 'duration_min', 'int', duration_min, total FROM n
) ORDER BY pos
"""

NUMERIC_SUMMARY_SQL = _CLEANED + "\nSELECT column_name, count, mean, stddev, min, max FROM (\n" + "\nUNION ALL\n".join(
    f"""  SELECT {i} AS pos, '{name}' AS column_name, count({name}) AS count,
         {_exact_mean_sql(name)} AS mean, stddev_samp({name}) AS stddev,
         CAST(min({name}) AS DOUBLE) AS min, CAST(max({name}) AS DOUBLE) AS max FROM cleaned"""
    for i, name in enumerate(NUMERIC_FIELDS)
) + "\n) ORDER BY pos"

PREVIEW_SQL = """
SELECT movie_id, title, year, rating_score, rating_count, genres FROM films
ORDER BY movie_id ASC, rating_count ASC NULLS FIRST LIMIT 5
"""

DUPLICATE_FILM_IDS_SQL = """
WITH versions AS (
  SELECT movie_id, count(*) AS n FROM films
  GROUP BY movie_id, title, year, rating_score, rating_count, genres, summary, directors, actors,
           regions, duration_min
)
SELECT movie_id, sum(n) AS copies, count(*) AS versions FROM versions
GROUP BY movie_id HAVING sum(n) > 1
"""

_TOKENS = r"""
WITH toks AS (
  SELECT unnest(regexp_split_to_array(summary,
    '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word
  FROM films
)"""

WORD_COUNTS_SQL = _TOKENS + """
SELECT word, count(*) AS word_count FROM toks WHERE word <> '' GROUP BY word
"""

TOP_WORDS_SQL = WORD_COUNTS_SQL + " ORDER BY word_count DESC, word LIMIT 10"

EXPLODE_TAGS_SQL = """
SELECT movie_id, title, rating_score, rating_count, unnest(string_split(genres, '/')) AS genre_single
FROM films
"""

TOP_WORDS_PER_TAG_SQL = _CLEANED + r"""
, pairs AS (SELECT unnest(string_split(genres, '/')) AS genre_single, summary FROM cleaned)
, toks AS (
  SELECT genre_single, unnest(regexp_split_to_array(summary,
    '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word
  FROM pairs
)
, counts AS (SELECT genre_single, word, count(*) AS word_count FROM toks WHERE word <> '' GROUP BY 1, 2)
, ranked AS (
  SELECT genre_single, word, word_count,
         CAST(row_number() OVER (PARTITION BY genre_single ORDER BY word_count DESC, word) AS INTEGER) AS word_rank
  FROM counts
)
SELECT * FROM ranked WHERE word_rank <= 5
"""

GENRE_KEYWORDS_SQL = _CLEANED + """
, numbered AS (
  SELECT row_number() OVER () AS rid,
         list_filter(list_distinct(string_split(genres, '/')), lambda t: t <> '' AND t <> '未知') AS row_tags,
         list_distinct(list_filter(list_transform(range(1, length(coalesce(summary, ''))), lambda i: substring(summary, i, 2)),
                                   lambda p: regexp_full_match(p, '[\\x{4E00}-\\x{9FFF}]{2}'))) AS terms
  FROM cleaned
), sizes AS (SELECT tag, count(*) AS tag_rows FROM (SELECT unnest(row_tags) AS tag FROM numbered) GROUP BY tag
), everywhere AS (SELECT term, count(*) AS term_rows FROM (SELECT unnest(terms) AS term FROM numbered) GROUP BY term
), tagged AS (SELECT unnest(row_tags) AS tag, terms FROM numbered
), pairs AS (SELECT tag, term, count(*) AS both_rows FROM (SELECT tag, unnest(terms) AS term FROM tagged) GROUP BY tag, term
), gains AS (
  SELECT *, both_rows * all_rows - term_rows * tag_rows AS gain
  FROM pairs JOIN sizes USING (tag) JOIN everywhere USING (term), (SELECT count(*) AS all_rows FROM cleaned)
)
SELECT tag AS genre_single, CAST(row_number() OVER (PARTITION BY tag ORDER BY gain DESC, term) AS INTEGER) AS keyword_rank,
       term, both_rows / tag_rows AS tag_share, term_rows / all_rows AS all_share
FROM gains WHERE gain > 0 QUALIFY keyword_rank <= 10
"""


def _sql_terms(text: str) -> str:
    """A text's terms: the Han pairs, then the other runs in lower case, which Han characters separate."""
    return (f"list_concat(list_filter([substr({text}, i, 2) FOR i IN range(1, length({text}))], lambda t: regexp_full_match(t, '[一-鿿]{{2}}')), "
            f"[lower(t) FOR t IN regexp_extract_all(regexp_replace({text}, '[一-鿿]', ' ', 'g'), '[\\p{{L}}\\p{{Nd}}]+')])")


SYNOPSIS_SEARCH_SQL = f"""
WITH docs AS (SELECT *, row_number() OVER () AS doc FROM (SELECT DISTINCT movie_id, summary FROM films WHERE summary IS NOT NULL)),
terms AS (SELECT doc, movie_id, {_sql_terms('summary')} AS terms FROM docs),
postings AS (SELECT doc, movie_id, len(terms) AS len, unnest(terms) AS term FROM terms),
counts AS (SELECT doc, movie_id, len, term, count(*) AS f FROM postings GROUP BY ALL),
dfs AS (SELECT term, count(*) AS n FROM counts GROUP BY term),
texts AS (SELECT DISTINCT title AS search_text FROM ({TOP_RATED_SQL}) WHERE title IS NOT NULL),
wanted AS (SELECT DISTINCT search_text, unnest({_sql_terms('search_text')}) AS term FROM texts),
scored AS (
  SELECT search_text, movie_id, doc,
         round(sum(ln(1 + ((SELECT count(*) FROM docs) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len / (SELECT avg(len(terms)) FROM terms))), 6) AS score
  FROM wanted JOIN dfs USING (term) JOIN counts USING (term) GROUP BY search_text, movie_id, doc
)
SELECT search_text, CAST(row_number() OVER (PARTITION BY search_text ORDER BY score DESC, movie_id) AS INTEGER) AS hit_rank, movie_id, score
FROM scored WHERE score > 0 QUALIFY hit_rank <= 10
"""

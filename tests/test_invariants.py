"""Laws that hold whatever the data: partitioning does not change results, audits add up."""

import pytest
from pyspark.sql import functions as F

from cinestat.operators import cleaning, profiling, tags, visits, words
from cinestat.operators.cleaning import UNKNOWN_GENRE
from cinestat.operators.crawl import type_crawl_rows
from cinestat.plans import jobs
from cinestat.plans.crawl import merge_crawl_into_catalogue
from cinestat.plans.jobs import result_table
from cinestat.plans.visits import archive_days, load_into_archive
from cinestat.session import new_work_dir
from cinestat.sources.csvfiles import write_csv
from cinestat.sources.tables import read_crawl_rows, read_films, read_visits
from tests.conftest import data_dir
from tests.oracle import rows_of


def _rows(df):
    # Means are exact decimals; a sample stddev sums doubles, so compare at nine places.
    return rows_of(df.collect(), 9)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def films(spark, request):
    return read_films(spark, data_dir(request.param))


def test_repartitioning_changes_nothing(films):
    shuffled = films.repartition(7, "title")
    for op in [lambda d: tags.tag_stats(cleaning.clean(d), exclude=[UNKNOWN_GENRE]),
               lambda d: profiling.numeric_summary(cleaning.clean(d)),
               lambda d: tags.tag_score_summary(cleaning.clean(d)),
               lambda d: words.top_words_per_tag(cleaning.clean(d))]:
        assert _rows(op(films)) == _rows(op(shuffled))


def test_audit_adds_up(films):
    audit = cleaning.clean_audit(films).first()
    assert audit.rows_before == films.count()
    assert audit.rows_after == cleaning.clean(films).count()
    assert audit.rows_before == audit.rows_after + audit.rows_removed


def test_value_frequencies_sum_to_row_count(films):
    freq = cleaning.value_frequencies(films, "year", "n")
    assert freq.agg(F.sum("n")).first()[0] == films.count()


def test_word_counts_sum_to_token_count(films):
    total = words.explode_tokens(films).count()
    assert words.word_counts(films).agg(F.sum("word_count")).first()[0] == total


def test_dedup_keeps_one_row_per_request(spark):
    log = read_visits(spark, data_dir("odd"))
    unique = visits.dedup_requests(log)
    assert unique.count() == log.select("visit_id").distinct().count()


def test_upsert_into_the_folder_it_reads(spark):
    folder, out = data_dir("sf0.001"), new_work_dir(spark, "upsert")
    typed = type_crawl_rows(read_crawl_rows(spark, folder))
    first = merge_crawl_into_catalogue(read_films(spark, folder), typed, out)
    again = merge_crawl_into_catalogue(result_table(spark, out, "films"), typed, out)
    assert first.count() == again.count() and first.exceptAll(again).count() == 0
    assert result_table(spark, out, "films").inputFiles() == again.inputFiles()


def test_rerun_jobs_leave_one_set_of_results(spark):
    folder, out = data_dir("sf0.001"), new_work_dir(spark, "rerun")
    first = {r.result: r.rows_written for r in jobs.catalog_report(spark, folder, out).collect()}
    again = {r.result: r.rows_written for r in jobs.catalog_report(spark, folder, out).collect()}
    assert first == again and len(first) == 7
    for name, rows in again.items():
        assert result_table(spark, out, name).count() == rows
    top = [(r.genre_single, r.rank_in_genre) for r in result_table(spark, out, "top_per_tag").collect()]
    assert top == sorted(top)


def test_archive_is_the_same_day_by_day_and_after_repeated_loads(spark):
    log, out = read_visits(spark, data_dir("odd")), new_work_dir(spark, "archive")
    day = F.to_date("received_at")
    days = sorted(r[0] for r in log.select(day).distinct().collect())
    for some in (days[-3:], days[:-4], days[:2], days[-4:]):  # out of order, and some days twice
        archive = load_into_archive(log.where(day.isin(some)), out)
    assert archive.count() == archive.select("visit_id").distinct().count() == log.select("visit_id").distinct().count()
    at_once = load_into_archive(log, new_work_dir(spark, "archive"))
    assert _rows(archive_days(archive)) == _rows(archive_days(at_once))
    files = set(archive.inputFiles())
    again = load_into_archive(log, out)
    assert again.count() == archive.count() and files <= set(again.inputFiles())


def test_consolidated_films_are_whole_rows_with_the_most_votes(spark):
    films = read_films(spark, data_dir("odd"))
    single = cleaning.consolidate(films)
    most = films.groupBy("movie_id").agg(F.max("rating_count").alias("rating_count"))
    assert single.columns == films.columns and single.count() == most.count()
    assert single.exceptAll(films.distinct()).count() == 0
    assert single.select("movie_id", "rating_count").exceptAll(most).count() == 0
    assert cleaning.consolidate(single.union(single)).exceptAll(single).count() == 0


def test_result_of_a_folder_without_runs_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        result_table(spark, new_work_dir(spark, "no-runs"), "films")


def test_jobs_read_a_catalogue_csv(spark):
    folder = data_dir("sf0.001")
    path = new_work_dir(spark, "catalogue") + "/films.csv"
    write_csv(read_films(spark, folder), path)
    assert jobs.catalog_report(spark, path).collect() == jobs.catalog_report(spark, folder).collect()

"""Sketches, iterative rankings and learnt links against plain computations over the same rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cinestat.operators import drift, linkage, people
from cinestat.plans import catalog, crawl, visits
from cinestat.session import new_work_dir
from cinestat.sources.tables import read_crawl_rows, read_films
from tests.conftest import data_dir
from tests.oracle import duck


def test_latency_levels_have_the_smallest_total(spark):
    medians = duck(data_dir("sf0.01")).execute("""
        SELECT pod, date_trunc('hour', ts) AS hour, ln(quantile_disc(latency_ms, 0.5)) AS level
        FROM (SELECT DISTINCT visit_id, pod, ts, latency_ms FROM visits WHERE isfinite(latency_ms) AND latency_ms > 0) GROUP BY ALL ORDER BY hour""").df()
    expected = []
    for pod, hours in medians.groupby("pod"):
        y, n = hours["level"].to_numpy(), len(hours)
        sums, squares = np.append(0, np.cumsum(y)), np.append(0, np.cumsum(y**2))
        best, start = np.zeros(n + 1), np.zeros(n + 1, int)
        for end in range(1, n + 1):
            at = np.arange(end)
            costs = best[at] + squares[end] - squares[at] - (sums[end] - sums[at]) ** 2 / (end - at) + 3
            best[end], start[end] = costs.min(), costs.argmin()
        cuts = [n]
        while cuts[0]:
            cuts.insert(0, start[cuts[0]])
        means = [np.exp(y[a:b].mean()) for a, b in zip(cuts, cuts[1:])]
        expected += [(pod, hours["hour"].iloc[cut].to_pydatetime(), a, b) for cut, a, b in zip(cuts[1:], means, means[1:])]
    found = sorted(map(tuple, visits.latency_shifts(spark, data_dir("sf0.01")).collect()))
    assert len(expected) > 10 and [r[:2] for r in found] == [r[:2] for r in expected]
    assert np.allclose([r[2:] for r in found], [r[2:] for r in expected])


def test_retention_is_close_to_the_exact_sets(spark):
    days = duck(data_dir("sf0.01")).execute("SELECT CAST(ts AS DATE), list(DISTINCT client) FROM visits WHERE client IS NOT NULL GROUP BY 1").fetchall()
    clients = {day: set(seen) for day, seen in days}
    found = {(r.first_day, r.later_day): r for r in visits.client_retention(spark, data_dir("sf0.01")).collect()}
    assert found.keys() == {(a, b) for a in clients for b in clients if a < b}
    for (a, b), row in found.items():
        assert abs(row.first_clients - len(clients[a])) <= 0.05 * len(clients[a])
        assert abs(row.returning - len(clients[a] & clients[b])) <= 0.05 * len(clients[a] | clients[b])


def _distance(a, b):
    points = np.union1d(a, b)
    share = lambda values: np.searchsorted(np.sort(values), points, side="right") / len(values)
    return np.abs(share(a) - share(b)).max()


def test_drift_is_close_to_the_exact_distance(spark):
    found = {(r.batch_id, r.column_name): r for r in crawl.crawl_value_drift(spark, data_dir("sf0.1")).collect()}
    typed = crawl.crawl_typed_load(spark, data_dir("sf0.1")).select("batch_id", *crawl.DRIFT_COLUMNS).toPandas()
    drops = {drop: rows for drop, rows in typed.groupby("batch_id")}
    assert len(found) == 4 * len(drops) > 100
    for name in crawl.DRIFT_COLUMNS:
        before = None
        for drop in sorted(drops):
            values, row = drops[drop][name].dropna().to_numpy(), found[drop, name]
            assert row.value_count == len(values)
            if before is None or not len(values) or not len(before):
                assert row.drift is None
            else:
                assert row.drift == pytest.approx(_distance(before, values), abs=0.05)
            before = values


def test_new_drops_leave_old_drift_as_it_was(spark):
    raw = read_crawl_rows(spark, data_dir("sf0.01"))
    late = raw.agg(F.max("batch_id")).first()[0]
    folder = new_work_dir(spark, "drops")
    first = drift.value_drift(crawl.add_drop_summaries(raw.where(F.col("batch_id") < late), folder)).collect()
    both = drift.value_drift(crawl.add_drop_summaries(raw.where(F.col("batch_id") == late), folder)).collect()
    assert sorted(map(str, first)) == sorted(str(r) for r in both if r.batch_id < late) and len(both) == len(first) + 4


def _exact_ranks(pairs):
    films, names = (sorted({p[i] for p in pairs}) for i in (0, 1))
    seat = np.zeros((len(names), len(films)))
    for film, name in set(pairs):
        seat[names.index(name), films.index(film)] = 1
    follow = (seat / seat.sum(axis=0)) @ (seat / seat.sum(axis=1)[:, None]).T
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - 0.85 * follow, np.full(len(names), 0.15 / len(names)))))


def test_people_rank_solves_its_equations(spark):
    chance = np.random.default_rng(4)
    pairs = [(int(f), f"p{int(p)}") for f, p in zip(chance.integers(0, 60, 400), chance.zipf(1.6, 400) % 90)]
    table = spark.createDataFrame(sorted(set(pairs)), "movie_id long, person string")
    found, expected = {r.person: r.centrality for r in people.people_rank(table).collect()}, _exact_ranks(pairs)
    assert found.keys() == expected.keys() and sum(found.values()) == pytest.approx(1)
    assert all(found[p] == pytest.approx(expected[p], rel=0.002) for p in expected)
    alone = spark.createDataFrame([(i, f"p{i}") for i in range(5)], "movie_id long, person string")
    assert all(r.centrality == pytest.approx(0.2) for r in people.people_rank(alone).collect())
    assert people.people_rank(table.limit(0)).count() == 0


def test_people_with_one_film_share_its_value(spark):
    pairs = [(f, p) for f in range(4) for p in (f"a{f}", f"b{f}", "both" if f < 2 else f"c{f}")]
    found = {r.person: r.centrality for r in people.people_rank(spark.createDataFrame(pairs, "movie_id long, person string")).collect()}
    expected = _exact_ranks(pairs)
    assert found["a0"] == found["b0"] and all(found[p] == pytest.approx(expected[p], rel=0.002) for p in expected)


def test_people_of_a_film_come_from_all_its_rows(spark):
    rows = [(1, "Ann / Bo", "Bo/ Cy "), (1, "Ann", None), (2, None, ""), (3, "ann/　Di", "/")]
    films = spark.createDataFrame(rows, "movie_id long, directors string, actors string")
    assert sorted(map(tuple, people.film_people(films).collect())) == [(1, "Ann"), (1, "Bo"), (1, "Cy"), (3, "Di"), (3, "ann")]
    assert catalog.people_rank(spark, data_dir("sf0.001")).agg(F.sum("centrality")).first()[0] == pytest.approx(1)


def _records(n):
    """Made-up people; every fourth has a second record under a negative id, without its town and with another year."""
    chance = np.random.default_rng(5)
    rows = [(i, f"name{chance.integers(0, 2 * n)}", f"street{chance.integers(0, n)}", f"town{chance.integers(0, 4)}", int(chance.integers(1950, 2000)), "same") for i in range(1, n + 1)]
    return rows + [(-i, name, street, None, year + 1, same) for i, name, street, _, year, same in rows if i % 4 == 0]


@pytest.mark.parametrize("most", [50, 2])
def test_second_records_are_found(spark, monkeypatch, most):
    monkeypatch.setattr(linkage, "MOST_IN_BLOCK", most)
    rows = _records(800)
    table = spark.createDataFrame([*rows, (9000, *rows[0][1:]), (9001, *rows[0][1:])], "id long, name string, street string, town string, year int, same string")
    fields = dict.fromkeys(("name", "street", "town", "year", "same"), lambda a, b: a == b)
    found = {tuple(r) for r in linkage.same_records(table, fields, ["name", "street", "same"]).collect()}
    assert {(1, 9000), (1, 9001)} <= found  # equal records
    right = {(-i, i) for i in range(4, 801, 4)}
    assert len(found & right) >= 0.95 * len(right) and len(found - right) <= 0.05 * len(right) + 2


def test_linking_odd_tables(spark):
    table = spark.createDataFrame([(1, None, None), (2, None, "x"), (3, "x", None)], "id long, name string, street string")
    fields = dict.fromkeys(("name", "street"), lambda a, b: a == b)
    assert linkage.same_records(table, fields, ["name", "street"]).count() == 0
    assert linkage.same_records(table.limit(0), fields, ["name", "street"]).count() == 0


def test_case_and_repeats_in_a_search_text_change_nothing(spark):
    from cinestat.operators.search import search

    work = new_work_dir(spark, "search")
    texts = spark.createDataFrame([("time Time TIME",), ("time",), (None,), ("?",), ("zzqqzz",)], "search_text string")
    found = catalog.synopsis_search(spark, data_dir("sf0.01"), texts, work).toPandas()
    one, other = (found[found.search_text == text].drop(columns="search_text").reset_index(drop=True) for text in ("time", "time Time TIME"))
    pd.testing.assert_frame_equal(one, other)
    assert set(found.search_text) <= {"time", "time Time TIME"}
    title = read_films(spark, data_dir("sf0.01")).where("length(title) > 3").select(F.col("title").alias("search_text")).limit(1)
    assert search(spark, f"{work}/index", title).count() <= 10  # the index is used again


def test_terms_are_counted_within_their_document(spark):
    from cinestat.operators import search

    docs = spark.createDataFrame([(1, ["a", "a", "b"]), (2, []), (3, ["c"]), (4, None)], "id long, terms array<string>")
    assert sorted(map(tuple, docs.select("id", F.inline(search._counted("terms"))).collect())) == [(1, "a", 2), (1, "b", 1), (3, "c", 1)]

"""The people of the film catalogue, ranked by the people they share films with.

Centrality is the chance of finding a wanderer at a person. The wanderer picks one of the person's films
at random, then one of its people, again and again; with probability 0.15 it starts anew at anyone.

The equations are solved by Chebyshev iteration. Steps between people are symmetric once weighted by
their numbers of films, so all eigenvalues lie between 0 and 0.85. For such equations the iteration
more than halves the error in each round, where plain repetition takes 15% off.

Most people have one film only. Their equation holds nothing but that film's sum, so it is put into the
film's equation, and rounds move only the people with several films. The range of the eigenvalues stays
within the same bounds. Each round's result is written, so lost executors cost one round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.functions.text import split_on, strip_ws
from cinestat.session import new_work_dir
from cinestat.sources.tables import written

FOLLOW = 0.85


def film_people(films: DataFrame, columns: tuple[str, ...] = ("directors", "actors"), delimiter: str = "/") -> DataFrame:
    """Each film's distinct people (movie_id, person), over all rows of the film."""
    names = F.explode(F.concat(*[F.coalesce(split_on(c, delimiter), F.array().cast("array<string>")) for c in columns]))
    return films.select("movie_id", names.alias("person")).withColumn("person", strip_ws("person")).where("person <> ''").distinct()


def people_rank(people: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Per person of (movie_id, person): the number of films, and the centrality, which adds up to 1.

    ``tolerance`` bounds the relative error of each value. Rounds grow with its logarithm and that of
    the number of people: about 15 for ten thousand people, 25 for a hundred million.
    """
    work = new_work_dir(people.sparkSession, "people-rank")
    people = written(people, f"{work}/people")
    counts = written(people.groupBy("person").agg(F.count(F.lit(1)).alias("films")), f"{work}/counts")
    n = max(counts.count(), 1)
    anew = (1 - FOLLOW) / n
    listed = written(people.join(counts, "person"), f"{work}/listed")
    casts = listed.groupBy("movie_id").agg(F.count(F.lit(1)).alias("cast"), F.count_if(F.col("films") == 1).alias("alone"))
    # A film's share is what it gives each of its people: (alone * anew + the others' part) / room.
    casts = written(casts.select("movie_id", (F.col("alone") * anew).alias("base"), (F.col("cast") - FOLLOW * F.col("alone")).alias("room")), f"{work}/casts")
    edges = written(listed.where("films > 1").join(casts, "movie_id"), f"{work}/edges")
    start = F.lit(1 / n)
    ranks = written(counts.where("films > 1").select("person", "films", start.alias("now"), start.alias("before")), f"{work}/0")

    spread = FOLLOW / (2 - FOLLOW)  # half the width of the eigenvalues' range, on the scale of its distance from 1
    halving = spread / (1 + math.sqrt(1 - spread**2))
    weight = 1.0
    for i in range(1, 2 + math.ceil(math.log(4 * math.sqrt(n) / tolerance) / -math.log(halving))):
        from_film = (edges.join(ranks.select("person", "now"), "person").groupBy("movie_id", "base", "room").agg(F.sum(F.col("now") / F.col("films")).alias("part"))
                     .select("movie_id", ((F.col("base") + F.col("part")) / F.col("room")).alias("share")))
        reached = edges.select("movie_id", "person").join(from_film, "movie_id").groupBy("person").agg(F.sum("share").alias("reached"))
        step = (FOLLOW * F.col("reached") + anew - F.col("now")) * (2 / (2 - FOLLOW))
        moved = F.col("before") + weight * (step + F.col("now") - F.col("before"))
        ranks = written(ranks.join(reached, "person").select("person", "films", moved.alias("now"), F.col("now").alias("before")), f"{work}/{i}")
        weight = 1 / (1 - spread**2 / 2) if i == 1 else 1 / (1 - spread**2 * weight / 4)
    parts = edges.join(ranks.select("person", "now"), "person").groupBy("movie_id").agg(F.sum(F.col("now") / F.col("films")).alias("part"))
    share = (F.col("base") + F.coalesce("part", F.lit(0.0))) / F.col("room")
    single = listed.where("films = 1").join(casts.join(parts, "movie_id", "left"), "movie_id").select("person", "films", (anew + FOLLOW * share).alias("now"))
    found = written(ranks.select("person", "films", "now").union(single), f"{work}/found")
    total = found.agg(F.sum("now")).first()[0]  # 1, but for the error that the tolerance allows
    return found.select("person", "films", (F.col("now") / F.lit(total)).alias("centrality"))

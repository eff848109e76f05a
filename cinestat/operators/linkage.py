"""Records that describe the same thing under different ids, found without labelled examples.

1. Blocking: only records that agree on a telling field are compared. Where more than ``MOST_IN_BLOCK``
   share a value, they must also agree on a further field, and so on. So no block grows without limit,
   and common values alone make no pairs.
2. How often each field agrees by chance is measured on random pairs of records.
3. How often it agrees for records of one thing, and how many such pairs there are, is learnt from the
   compared pairs by expectation maximisation (the model of Fellegi and Sunter). It needs only the count
   of each pattern of agreement, at most 3 to the number of fields.
4. A pair's evidence adds up over the fields; a missing value is no evidence either way.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat.functions.text import strip_ws
from cinestat.session import new_work_dir
from cinestat.sources.tables import written

MOST_IN_BLOCK = 50
RANDOM_PARTNERS = 8

Compare = Callable[[Column, Column], Column]


def _blocks(records: DataFrame, keys: list[str], fields: list[str], path: str) -> DataFrame:
    """Pairs (a, b) of ids, a < b, that share a block."""
    order = [*keys, *(f for f in fields if f not in keys)]
    values = F.array(*[F.when(F.col(f).isNotNull(), F.xxhash64(F.lit(f), f)) for f in order])
    open_rows = (records.select("id", values.alias("values"), F.posexplode(values).alias("last", "block")).where(f"block IS NOT NULL AND last < {len(keys)}"))
    pairs = []
    for depth in range(len(order)):
        open_rows = written(open_rows, f"{path}/{depth}")
        sizes = written(open_rows.groupBy("block").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), f"{path}/{depth}-sizes")
        small = open_rows.join(sizes.where(F.col("size") <= MOST_IN_BLOCK), "block")
        pairs.append(small.select("block", F.col("id").alias("a")).join(small.select("block", F.col("id").alias("b")), "block").where("a < b").select("a", "b"))
        large = open_rows.join(sizes.where(F.col("size") > MOST_IN_BLOCK), "block")
        if large.isEmpty():
            break
        further = large.select("id", "values", "last", "block", F.posexplode("values").alias("next", "value")).where("next > last AND value IS NOT NULL")
        open_rows = further.select("id", "values", F.col("next").alias("last"), F.xxhash64("block", "value").alias("block"))
    return reduce(DataFrame.union, pairs).distinct()


def _agreement(pairs: DataFrame, fields: dict[str, Compare]) -> DataFrame:
    """For pairs of records (structs x and y), whether each field agrees; null if either lacks it."""
    return pairs.select(*[c for c in pairs.columns if c not in ("x", "y")], *[agree(F.col(f"x.{f}"), F.col(f"y.{f}")).alias(f) for f, agree in fields.items()])


def learn_weights(chance: dict[str, float], patterns: list[tuple[dict[str, bool | None], int]], all_pairs: float, rounds: int = 50) -> tuple[float, dict[str, tuple[float, float]]]:
    """The log odds that any pair is one thing, and each field's evidence if it agrees and if it differs.

    ``chance`` has each field's share of agreement in random pairs; ``patterns`` the compared pairs.
    """
    same = dict.fromkeys(chance, 0.9)
    prior = min(0.5, max(sum(n for _, n in patterns), 1) / 2 / max(all_pairs, 1))
    for _ in range(rounds + 1):
        weights = {f: (math.log(same[f] / chance[f]), math.log((1 - same[f]) / (1 - chance[f]))) for f in chance}
        odds = math.log(prior / (1 - prior))
        evidence = [odds + sum(weights[f][not agrees] for f, agrees in pattern.items() if agrees is not None) for pattern, _ in patterns]
        matched = [n / (1 + math.exp(-max(-500, e))) for e, (_, n) in zip(evidence, patterns)]
        for f in chance:
            known = sum(m for m, (p, _) in zip(matched, patterns) if p[f] is not None)
            same[f] = (sum(m for m, (p, _) in zip(matched, patterns) if p[f]) + 0.9) / (known + 1)
        prior = min(0.5, max(sum(matched), 0.5) / max(all_pairs, 1))
    return odds, weights


def same_records(records: DataFrame, fields: dict[str, Compare], keys: list[str], odds: float = 0.0) -> DataFrame:
    """Pairs of ids (id_a < id_b) that probably describe one thing.

    ``records`` has a unique id and the columns of ``fields``, each with a function that says whether
    two values agree. ``keys`` are the telling ones. Pairs count from the given log odds on. Records
    that are equal in all fields are each paired with the one that has the smallest id.
    """
    work = new_work_dir(records.sparkSession, "linkage")
    # Null fields leave no trace in a hash, so whether they are null counts too.
    content = [*fields, *(F.col(f).isNull() for f in fields)]
    records = written(records.select("id", *fields, F.xxhash64(*content).alias("_key1"), F.xxhash64(F.lit(1), *content).alias("_key2")), f"{work}/records")
    first = written(records.groupBy("_key1", "_key2").agg(F.min("id").alias("id_a")), f"{work}/first")
    copies = records.join(first, ["_key1", "_key2"]).where("id > id_a").select("id_a", F.col("id").alias("id_b"))
    records = records.join(first.select(F.col("id_a").alias("id")), "id", "left_semi")
    n = records.count()

    record = F.struct(*fields)
    shuffled = Window.partitionBy(F.pmod(F.xxhash64("id"), F.lit(max(1, n // 2000)))).orderBy(F.xxhash64("id", F.lit(1)))
    partners = F.array(*[F.lead(record, i).over(shuffled) for i in range(1, RANDOM_PARTNERS + 1)])
    random = records.select(record.alias("x"), partners.alias("_partners")).select("x", F.explode("_partners").alias("y"))
    random = _agreement(random.where("y IS NOT NULL"), fields)
    seen = random.agg(*[F.count_if(f).alias(f) for f in fields], *[F.count(f).alias(f"{f}_known") for f in fields]).first()
    chance = {f: (seen[f] + 0.5) / (seen[f"{f}_known"] + 1) for f in fields}

    pairs = _blocks(records, keys, list(fields), f"{work}/blocks")
    with_records = pairs.join(records.select(F.col("id").alias("a"), record.alias("x")), "a").join(records.select(F.col("id").alias("b"), record.alias("y")), "b")
    compared = written(_agreement(with_records, fields), f"{work}/compared")
    patterns = [({f: row[f] for f in fields}, row["n"]) for row in compared.groupBy(*fields).agg(F.count(F.lit(1)).alias("n")).collect()]
    base, weights = learn_weights(chance, patterns, n * (n - 1) / 2)
    evidence = reduce(add, [F.when(F.col(f), yes).when(~F.col(f), no).otherwise(0.0) for f, (yes, no) in weights.items()])
    return compared.where(evidence + base > odds).select(F.col("a").alias("id_a"), F.col("b").alias("id_b")).union(copies)


def same_films(listings: DataFrame) -> DataFrame:
    """Pairs of catalogue listings (id_a < id_b) that are probably one film, whatever their ids.

    Titles are compared without case; years may be one apart, and vote counts up to twice as high.
    """
    text = lambda c: F.nullif(F.lower(strip_ws(c)), F.lit("")).alias(c)
    equal = lambda a, b: a == b
    films = listings.select(F.col("movie_id").alias("id"), *map(text, ("title", "directors", "actors", "genres", "regions")), "year", "duration_min", "rating_count",
                            F.nanvl("rating_score", F.lit(None).cast("double")).alias("rating_score"))
    fields = dict.fromkeys(("title", "directors", "actors", "genres", "regions", "duration_min", "rating_score"), equal) | {
        "year": lambda a, b: F.abs(a - b) <= 1, "rating_count": lambda a, b: F.greatest(a, b) <= 2 * F.least(a, b) + 1}
    return same_records(films, fields, ["directors", "actors", "title"])

"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest(pairs: DataFrame) -> DataFrame:
    """For each u, the smallest v it is paired with."""
    return pairs.groupBy("u").agg(F.min("v").alias("root")).checkpoint()


def components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach: (node, component).

    ``links`` has pairs (a, b). This is union-find done on whole tables. Each round first hooks all
    larger neighbours of a node to the smallest one around it, then does the same among its smaller
    neighbours, which halves paths. Links become stars around each component's smallest node after
    a number of rounds that grows with the logarithm of the longest path. Rounds keep at most as
    many links as before, and only pairs of ids move. Their results are checkpointed, so a
    lost executor repeats one round at most.
    """
    forward = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = forward.where("u <> v").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        near = both.join(_smallest(both), "u").where("v > u")
        hooked = near.select(F.col("v").alias("u"), F.least("u", "root").alias("v")).distinct().checkpoint()
        roots = _smallest(hooked)
        rest = hooked.join(roots, "u").where("v <> root").select(F.col("v").alias("u"), F.col("root").alias("v"))
        edges = rest.union(roots.select("u", F.col("root").alias("v"))).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select("component", "component").distinct())

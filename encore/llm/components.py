"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns ``a`` and ``b``; either order and repeats are
    fine, and links with a null end are ignored.  Returns ``node`` and
    ``component`` for every node that has a link to another node.

    Every round links all larger neighbours of a node, then all smaller ones,
    to the smallest node known nearby.  Chains shorten geometrically, and the
    links end as stars around the smallest node of each component.  A round is
    joins and minima only, so a node with very many links is split like any
    skewed join key.
    """
    edges = saved(_downward(links.where("a is not null and b is not null"), "a", "b"), "links")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        nearest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("nearest"))
        large = _downward(both.join(nearest, "high").where("low > high"), "low", "nearest")
        smallest = large.groupBy("high").agg(F.min("low").alias("smallest"))
        small = large.join(smallest, "high")
        edges = saved(_downward(small, "low", "smallest").unionByName(_downward(small, "high", "smallest"))
                      .distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _downward(links: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct links from the larger to the smaller end, without loops."""
    return (links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
            .where("high > low").distinct())


def _state(edges: DataFrame) -> tuple:
    """Number of links and a checksum, which stay equal once the links do."""
    digest = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), digest).first())

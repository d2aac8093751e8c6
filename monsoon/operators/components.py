"""Connected components of a graph given as edges, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.session import checkpoint_root


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of ``edges``, the component named by its smallest node.

    Alternates two steps until nothing changes: each node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. That takes about log(diameter) rounds, and each
    step only aggregates and joins, so a node with very many neighbours is no obstacle. Edges are
    kept in the shared checkpoint folder between rounds. Edges with a null end and loops are ignored.
    """
    checkpoint_root(edges.sparkSession)
    u, v = F.col("u"), F.col("v")
    ends = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).isNotNull() & F.col(b).isNotNull())
    current = ends.toDF("u", "v", "whole").where("whole AND u != v").select("u", "v").distinct().checkpoint()
    state = _state(current)
    while True:
        both = current.unionAll(current.select(v.alias("u"), u.alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.where(v > u).join(lowest, "u").select(v.alias("u"), F.col("low").alias("v"))
        large = large.distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where("v != low").select(v.alias("u"), F.col("low").alias("v"))
        current = small.unionAll(lowest.toDF("u", "v")).distinct().checkpoint()
        before, state = state, _state(current)
        if state == before:
            break
    return current.select(u.alias("node"), v.alias("component")).unionAll(
        current.select(v.alias("node"), v.alias("component")).distinct()
    )


def _state(edges: DataFrame) -> tuple:
    """Two edge lists with equal count and sum of hashes are taken as equal."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())

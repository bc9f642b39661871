"""Distributed connected components for graphs too large for a single machine."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmurlake.llm.corpus import materialize
from murmurlake.sources.storage import Saved


def connected_components(input_edges: DataFrame) -> Saved:
    """Given edges (`a`, `b`), label each `node` with its smallest reachable node as `component`.

    The smallest node of each component has no row in the result.

    In each iteration, every node selects its smallest neighbour as its parent. The edge to the
    parent is redirected to the grandparent, and other edges are redirected to their endpoints'
    parents. The edge count never grows, and path lengths halve each iteration until only stars
    remain (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019).
    Both sides of each join are materialized, so adaptive query execution can split the skewed
    partitions caused by high-degree nodes.
    """
    edges = materialize(_orient_edges(input_edges, F.col("a"), F.col("b"), F.lit(True)))
    while True:
        with edges:
            parents = materialize(
                edges.frame.groupBy("high").agg(F.min("low").alias("high_parent"))
            )
            joined = edges.frame.join(parents.frame, "high").join(
                parents.frame.toDF("low", "low_parent"), "low", "left"
            )
            is_parent_edge = F.col("low") == F.col("high_parent")
            src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("high_parent"))
            is_changed = ~is_parent_edge | F.col("low_parent").isNotNull()
            updated_edges = _orient_edges(
                joined, src, F.coalesce("low_parent", "low"), is_changed
            )
            edges = materialize(updated_edges, moves=F.count_if("moved"))
        if not edges.measures["moves"]:
            edges.folder.discard()
            return replace(parents, frame=parents.frame.toDF("node", "component"))
        parents.folder.discard()


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, is_changed: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return edges.select(*endpoints, is_changed.alias("moved")).filter("high > low")

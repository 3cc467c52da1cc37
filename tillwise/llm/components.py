"""Compute the connected components of a graph of any size using only joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.workspace import Workspace


def connected_components(pairs_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return (``id``, ``component``) for each connected vertex except its component's minimum.

    ``pairs_df`` is a two-column edge list. Each iteration points every vertex at its minimum
    neighbour, moves its other edges there, and applies pointer jumping (Liu and Tarjan, 2019).
    The edge count never grows, and a path of length n converges in about log(n) iterations.
    """
    edges_df = workspace.store(_orient_edges(pairs_df.toDF("one", "other")).distinct())
    while True:
        with Workspace() as temp_workspace:
            # Materializing forces a separate shuffle per join, so Spark can split the skewed
            # partitions of high-degree vertices.
            parents_df = temp_workspace.store(
                edges_df.groupBy("high").agg(F.min("low").alias("least"))
            )
            relabelled_df = workspace.store(_relabel_edges(edges_df, parents_df))
        edges_df = relabelled_df.drop("moved")
        if relabelled_df.filter("moved").isEmpty():
            return edges_df.toDF("id", "component")


def _relabel_edges(edges_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    is_parent_edge = F.col("low") == F.col("above")
    relabelled_df = (
        edges_df.join(parents_df.toDF("high", "above"), "high")
        .join(parents_df.toDF("low", "below"), "low", "left")
        .select(
            F.when(is_parent_edge, F.col("high"))
            .otherwise(F.col("above"))
            .alias("one"),
            F.coalesce("below", "low").alias("other"),
            (~is_parent_edge | F.col("below").isNotNull()).alias("moved"),
        )
    )
    return (
        _orient_edges(relabelled_df)
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = {"high": F.greatest("one", "other"), "low": F.least("one", "other")}
    return edges_df.filter("one != other").withColumns(endpoints).drop("one", "other")

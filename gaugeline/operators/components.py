"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from gaugeline.operators.relational import join_summaries
from gaugeline.session import materialise
from gaugeline.sources.folders import scratch_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    ``edges`` must have two columns. The number of iterations is logarithmic in the length of the
    longest path. Adjacency lists are never collected, and each iteration deletes the previous
    iteration's scratch table.
    """
    endpoint_cols = edges.columns
    # Orient every edge from its larger node to its smaller node.
    edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = edges.filter(col("node") != col("root")).distinct()
    with ExitStack() as previous_iteration:
        while True:
            with ExitStack() as current_iteration:
                edges = current_iteration.enter_context(
                    scratch_tables(edges.sparkSession)
                )(edges)
                previous_iteration.close()
                previous_iteration.push(current_iteration.pop_all())
            if _is_star_forest(edges):
                return materialise(edges, "components")
            edges = _small_star(_large_star(edges))


def _min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(key)).agg(F.min("root").alias("_least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's minimum neighbour, if that is smaller than the target."""
    joined_df = join_summaries(edges, _min_neighbours(edges, "root"), ("root",))
    return joined_df.select("node", coalesce("_least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the minimum among them."""
    return (
        join_summaries(edges, _min_neighbours(edges, "node"), ("node",))
        .select(explode(array("node", "root")).alias("_member"), "_least")
        .toDF("node", "root")
        .filter(col("node") != col("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has a total degree of 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "name"))
    degrees = endpoints.groupBy("name").agg(
        count("*").alias("edges"), F.min("end").alias("end")
    )
    return degrees.filter((col("end") == 0) & (col("edges") > 1)).isEmpty()

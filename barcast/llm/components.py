"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.frames import join_aggregates
from barcast.workspace import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in the graph with edges ``(a, b)``.

    A component's root is its minimum node. No step collects a node's neighbours or increases the
    edge count, so the cost of a giant component stays proportional to its size. Each iteration is
    materialized to shared storage, where it survives executor loss.
    """
    edges_df = materialize(_canonicalize_edges(pairs_df), "components")
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)), "components")
    return edges_df


def _canonicalize_edges(pairs_df: DataFrame) -> DataFrame:
    edges_df = pairs_df.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    return edges_df.filter(F.col("node") != F.col("root")).distinct()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined_df = join_aggregates(
        edges_df, _min_neighbours(edges_df).toDF("root", "least"), "root", "left"
    )
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = join_aggregates(edges_df, _min_neighbours(edges_df), "node")
    return _canonicalize_edges(
        joined_df.select(source.alias("a"), F.col("least").alias("b"))
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots or is both a child and a root."""
    roles_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, has_root, is_root)"
    )
    counts_df = roles_df.groupBy("id").agg(
        (F.sum("has_root") + F.max("is_root")).alias("ties")
    )
    return counts_df.agg(F.count_if(F.col("ties") > 1)).first()[0] == 0

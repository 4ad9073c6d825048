"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mastwatch.llm.corpus import stored
from mastwatch.operators.frames import aggregate_by
from mastwatch.operators.joins import join_dimension


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``root``, the smallest reachable id, for a two-column edge list.

    Roots themselves get no row. Each step is a per-node minimum and a join, so no task collects a
    whole component. Each step's result is written to storage, so it survives executor loss.
    """
    edges_df = pairs_df.toDF("a", "b").filter("a != b")
    edges_df = stored(
        edges_df.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = stored(_large_star(_small_star(edges_df)).distinct())
    return edges_df


def with_component(
    df: DataFrame, components_df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add the component root of ``key`` as ``output_col``. Needs ``doc_id``; handles skewed keys."""
    roots_df = components_df.selectExpr(f"node AS {key}", "root")
    joined_df = join_dimension(df, roots_df, [key], "left", spread_by="doc_id")
    return joined_df.selectExpr(*df.columns, f"coalesce(root, {key}) AS {output_col}")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (id, points)"
    )
    degrees_df = aggregate_by(
        endpoints_df, ["id"], degree="count(*)", points="bool_or(points)"
    )
    return degrees_df.filter("points AND degree > 1").count() == 0


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    joined_df = edges_df.join(
        aggregate_by(edges_df, ["node"], lowest="min(root)"), "node"
    )
    return stored(
        joined_df.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest parent, if the target has one."""
    min_parents_df = aggregate_by(
        edges_df, ["node"], lowest="min(root)"
    ).withColumnRenamed("node", "root")
    joined_df = join_dimension(
        edges_df, min_parents_df, ["root"], "left", spread_by="node"
    )
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root")

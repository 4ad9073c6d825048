"""Join helpers that handle skewed keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.operators.cell_sizes import has_small_cells
from mastwatch.operators.frames import estimate_size_bytes
from mastwatch.session import stage_to_parquet

MAX_SALTS = 32
MAX_LISTED_GROUPS = 10_000
_PREFILTER_BUCKETS = 2**16


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: list[str],
    how: str = "inner",
    spread_by: str = "event_ts",
) -> DataFrame:
    """Join potentially skewed ``facts`` to a dimension with few rows per join key.

    A small dimension is broadcast. A large one is replicated once per salt, and facts are salted by
    a hash of ``spread_by`` to distribute hot keys across tasks, which adaptive query execution may
    split further. The salt count is capped so the replicated dimension is not much larger than the
    facts. Small cells need no salting, and are not reshuffled if already partitioned by cell.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), on, how)
    if on == ["cell_id"] and has_small_cells(facts):
        return facts.join(dimension.hint("shuffle_hash"), on, how)
    num_salts = MAX_SALTS
    if not facts.isStreaming:
        num_salts = min(
            num_salts,
            estimate_size_bytes(facts) // max(estimate_size_bytes(dimension), 1) + 1,
        )
    salted_facts = facts.withColumn(
        "_salt", F.expr(f"int(pmod(xxhash64({spread_by}), {num_salts}))")
    )
    replicated_dimension = dimension.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {num_salts - 1}))")
    )
    return salted_facts.join(replicated_dimension, [*on, "_salt"], how).drop("_salt")


def join_sparse_dimension(
    facts: DataFrame, dimension: DataFrame, on: list[str], spread_by: str
) -> DataFrame:
    """Left join a dimension that matches few facts, shuffling only the candidate matches.

    If ``dimension`` cannot be broadcast, a bounded set of hash buckets prefilters the facts passed
    to :func:`join_dimension`.
    """
    if fits_broadcast(dimension):
        return join_dimension(facts, dimension, on, "left")
    bucket_expr = f"pmod(hash({', '.join(on)}), {_PREFILTER_BUCKETS})"
    (dimension_buckets,) = dimension.selectExpr(f"collect_set({bucket_expr})").first()
    may_match = f"{bucket_expr} IN ({', '.join(map(str, [-1, *dimension_buckets]))})"
    joined = join_dimension(facts.filter(may_match), dimension, on, "left", spread_by)
    return union_by_name(joined, facts.filter(f"NOT {may_match}"))


def join_facts(
    left: DataFrame, right: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join two measurement-level fact tables, forcing a sort-merge join.

    Their keys compress so well that Spark would otherwise broadcast millions of rows based on
    file size.
    """
    return left.join(right.hint("merge"), on, how)


def flag_known_keys(
    facts: DataFrame,
    dimension: DataFrame,
    on: list[str],
    flag_column: str,
    spread_by: str = "event_ts",
) -> DataFrame:
    """Add ``flag_column``, true if the join key is in ``dimension``, whose keys must be unique."""
    joined = join_dimension(
        facts,
        dimension.selectExpr(*on, f"true AS {flag_column}"),
        on,
        "left",
        spread_by,
    )
    return joined.withColumn(flag_column, F.expr(f"{flag_column} IS NOT NULL"))


def find_skewed_keys(df: DataFrame, keys: list[str], max_rows: int) -> DataFrame | None:
    """Return the keys with more than ``max_rows`` rows, or ``None`` if there are none."""
    skewed_keys = df.groupBy(*keys).count().filter(f"count > {max_rows}").select(*keys)
    collected = skewed_keys.limit(MAX_LISTED_GROUPS + 1).toArrow()
    if collected.num_rows > MAX_LISTED_GROUPS:
        return stage_to_parquet(skewed_keys)
    return (
        df.sparkSession.createDataFrame(collected, skewed_keys.schema)
        if collected.num_rows
        else None
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row containing all their columns."""
    combined = union_by_name(*summaries)
    return combined.selectExpr(*(f"max({name}) AS {name}" for name in combined.columns))

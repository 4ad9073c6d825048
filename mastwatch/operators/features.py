"""Anomaly detection features: capacity utilization, baseline z-scores and lag deltas per cell."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from mastwatch.functions.numbers import finite_or_default
from mastwatch.functions.rules import UTILIZATION
from mastwatch.operators import timeline
from mastwatch.operators.cell_sizes import apply_with_skew_split, has_small_cells
from mastwatch.operators.frames import extend, with_columns_no_pushdown, aggregate_by
from mastwatch.operators.incidents import exclude_incident_rows, with_incident_flag
from mastwatch.operators.joins import (
    fits_broadcast,
    join_dimension,
    join_sparse_dimension,
    union_by_name,
)
from mastwatch.operators.matching import (
    conditional_asof_join,
    conditional_asof_join_small_cells,
)
from mastwatch.operators.topology import with_capacity
from mastwatch.schemas import MEASUREMENT_KEY, METRICS
from mastwatch.session import stage_to_parquet

READING_COLUMNS = [*MEASUREMENT_KEY, *METRICS, "network_status"]
LAG_COLUMNS = {"prev_latency": "latency_ms", "prev_throughput": "throughput_mbps"}

# Model inputs. Order matters because the trees reference features by index.
BASELINE_METRICS = (
    "latency_ms",
    "packet_loss_pct",
    "throughput_mbps",
    "active_users",
    "signal_strength_dbm",
    "cpu_usage_pct",
    "memory_usage_pct",
)
FEATURES = (
    *BASELINE_METRICS,
    "utilization",
    *(f"z_{metric}" for metric in BASELINE_METRICS),
    "d_latency_ms",
    "d_throughput_mbps",
)


def _baseline_aggregates(over_clause: str = "", suffix: str = "") -> dict[str, str]:
    """Build mean and std expressions, detecting constants by min = max to avoid rounding error."""
    return {
        f"{stat}_{metric}": f"IF(min({column}){over_clause} = max({column}){over_clause}, {if_constant}, {otherwise})"
        for metric in BASELINE_METRICS
        for column in [metric + suffix]
        for stat, if_constant, otherwise in (
            ("mean", f"min({column}){over_clause}", f"avg({column}){over_clause}"),
            ("std", "1D", f"stddev_pop({column}){over_clause}"),
        )
    }


def baseline_windows(suffix: str = "") -> dict[str, str]:
    """Build baseline window expressions for small cells over the ``<metric><suffix>`` columns."""
    return _baseline_aggregates(" OVER (PARTITION BY cell_id)", suffix)


BASELINE_AGGREGATES = _baseline_aggregates()

_LOAD_FEATURES = {
    "utilization": UTILIZATION,
    "d_latency_ms": finite_or_default("latency_ms - prev_latency", "0D"),
    "d_throughput_mbps": finite_or_default("throughput_mbps - prev_throughput", "0D"),
}


def get_known_cell_readings(measurements: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the readings of known cells, joined with cell capacity."""
    return with_capacity(measurements.select(*READING_COLUMNS), cells)


def sequenced_rows(measurements: DataFrame, cells: DataFrame) -> DataFrame:
    """Return known-cell readings with the cell's previous latency and throughput, however old."""

    def add_lag_columns(df: DataFrame, cells: DataFrame) -> DataFrame:
        # Join after the window step, which may scan its input twice.
        lagged = timeline.with_previous(df.select(*READING_COLUMNS), **LAG_COLUMNS)
        return with_capacity(lagged, cells).select(
            *READING_COLUMNS, "max_capacity_users", *LAG_COLUMNS
        )

    return apply_with_skew_split(add_lag_columns, measurements, cells)


def with_predecessors_on_arrival(arrivals: DataFrame, reports: DataFrame) -> DataFrame:
    """Add the timestamp and metrics of the cell's previous report as of each row's processing time.

    The lookup is point-in-time correct: a late row matches its event-time predecessor and does not
    affect rows processed before it. ``reports`` must contain every candidate predecessor,
    including those in ``arrivals``; flagging the latter with ``is_arrival`` avoids shuffling them
    twice.
    """
    asof_keys = {"at": "unix_micros(event_ts)", "level": "unix_micros(processed_ts)"}
    payload_columns = ["event_ts", "latency_ms", "throughput_mbps"]
    payload_expr = f"struct({', '.join(payload_columns)})"
    if has_small_cells(reports):
        if "is_arrival" in reports.columns:
            reports = reports.filter("is_arrival IS NOT TRUE")
        other_reports = reports.selectExpr(
            "cell_id", "processed_ts", *payload_columns, "false AS asks"
        )
        combined = union_by_name(
            extend(arrivals, asks="true"), other_reports
        ).repartition("cell_id")
        matched = conditional_asof_join_small_cells(
            extend(combined, **asof_keys, offer=payload_expr)
        )
    else:
        candidates = extend(reports, **asof_keys, offer=payload_expr).select(
            "cell_id", *asof_keys, "offer"
        )
        matched = conditional_asof_join(extend(arrivals, **asof_keys), candidates)
    return matched.selectExpr(
        *arrivals.columns,
        "offer.event_ts AS prev_event_ts",
        "offer.latency_ms AS prev_latency",
        "offer.throughput_mbps AS prev_throughput",
    )


def training_rows(
    measurements: DataFrame, cells: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Exclude incident rows, then add lag columns so that deltas only compare normal rows."""

    def build_normal_rows(
        df: DataFrame, cells: DataFrame, incidents: DataFrame
    ) -> DataFrame:
        return sequenced_rows(exclude_incident_rows(df, incidents), cells)

    return apply_with_skew_split(build_normal_rows, measurements, cells, incidents)


def training_set(
    measurements: DataFrame, cells: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Return :func:`training_rows` with baseline columns, populated where ``has_baseline`` is true.

    Baselines for small cells are computed while the data is already partitioned by cell. Storing
    them on each row takes little space and avoids a later shuffle join.
    """

    def build_with_baselines(df: DataFrame, *dimensions: DataFrame) -> DataFrame:
        normal_rows = training_rows(df, *dimensions)
        if has_small_cells(normal_rows):
            return extend(normal_rows, has_baseline="true", **baseline_windows())
        null_baselines = dict.fromkeys(BASELINE_AGGREGATES, "double(NULL)")
        return extend(normal_rows, has_baseline="false", **null_baselines)

    return apply_with_skew_split(build_with_baselines, measurements, cells, incidents)


def cell_baselines(df: DataFrame) -> DataFrame:
    """Compute each metric's mean and population standard deviation (1 if constant) per cell."""
    return aggregate_by(df, ["cell_id"], samples="count(*)", **BASELINE_AGGREGATES)


def compute_normal_baselines(
    measurements: DataFrame, cells: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Compute baselines for known cells from measurements outside incidents."""
    baselines = cell_baselines(exclude_incident_rows(measurements, incidents))
    return baselines.join(cells, "cell_id", "left_semi")


def compute_network_baseline(df: DataFrame) -> dict[str, float]:
    """Compute the :func:`cell_baselines` statistics over all rows, for cells without a baseline."""
    return aggregate_by(df, samples="count(*)", **BASELINE_AGGREGATES).first().asDict()


def compute_known_cells_baseline(
    measurements: DataFrame, cells: DataFrame
) -> dict[str, float]:
    """Apply :func:`compute_network_baseline` to the measurements of known cells.

    If ``cells`` is too large to broadcast, only the distinct cell IDs are anti-joined against it,
    and only the unknown IDs are joined back to the measurements.
    """
    if fits_broadcast(cells):
        return compute_network_baseline(get_known_cell_readings(measurements, cells))
    keyed_rows = measurements.filter("cell_id IS NOT NULL")
    unknown_cells = (
        keyed_rows.select("cell_id").distinct().join(cells, "cell_id", "left_anti")
    )
    unknown_cells = stage_to_parquet(extend(unknown_cells, is_stranger="true"))
    flagged = join_sparse_dimension(
        keyed_rows, unknown_cells, ["cell_id"], spread_by="event_ts"
    )
    return compute_network_baseline(flagged.filter("is_stranger IS NULL"))


def compute_baselines_with_fallback(
    measurements: DataFrame, cells: DataFrame, incidents: DataFrame
) -> tuple[DataFrame, dict[str, float]]:
    """Compute the per-cell baselines and the network fallback in a single scan.

    Equivalent to :func:`compute_normal_baselines` and :func:`compute_network_baseline` over known
    cells. Network variance is the within-group plus between-group variance, with rows grouped by
    cell and incident flag.
    """
    agg_funcs = ("count", "min", "max", "var_pop")
    partial_aggs = {
        f"{func}_{metric}": f"{func}({metric})"
        for metric in BASELINE_METRICS
        for func in agg_funcs
    }
    flagged = with_incident_flag(measurements, incidents)
    baseline_aggs = {"samples": "count(*)", **BASELINE_AGGREGATES}
    group_stats = aggregate_by(
        flagged, ["cell_id", "in_incident"], **baseline_aggs, **partial_aggs
    )
    group_stats = stage_to_parquet(group_stats.join(cells, "cell_id", "left_semi"))

    def build_weighted_mean(metric: str, value_expr: str, if_constant: str) -> str:
        weighted_mean = (
            f"try_divide(sum(count_{metric} * ({value_expr})), sum(count_{metric}))"
        )
        return (
            f"IF(min(min_{metric}) = max(max_{metric}), {if_constant}, {weighted_mean})"
        )

    mean_aggs = {
        f"mean_{m}": build_weighted_mean(m, f"mean_{m}", f"min(min_{m})")
        for m in BASELINE_METRICS
    }
    network_stats = (
        aggregate_by(group_stats, samples="nvl(sum(samples), 0)", **mean_aggs)
        .first()
        .asDict()
    )

    def build_stddev(metric: str) -> str:
        network_mean = network_stats[f"mean_{metric}"] or 0.0
        squared_deviation = f"pow(mean_{metric} - double('{network_mean!r}'), 2)"
        return f"sqrt({build_weighted_mean(metric, f'var_pop_{metric} + {squared_deviation}', '1D')})"

    network_stats |= (
        aggregate_by(
            group_stats, **{f"std_{m}": build_stddev(m) for m in BASELINE_METRICS}
        )
        .first()
        .asDict()
    )
    return (
        group_stats.filter("NOT in_incident").select("cell_id", *baseline_aggs),
        network_stats,
    )


def compute_network_baselines_by_scope(
    df: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Return one baseline row per metric and scope: 'all' or 'training' (outside incidents)."""
    scoped = extend(
        with_incident_flag(df, incidents),
        scope="explode(IF(in_incident, array('all'), array('all', 'training')))",
    )
    stack_args = ", ".join(
        f"'{metric}', samples, mean_{metric}, std_{metric}"
        for metric in BASELINE_METRICS
    )
    return aggregate_by(
        scoped, ["scope"], samples="count(*)", **BASELINE_AGGREGATES
    ).selectExpr(
        "scope",
        f"stack({len(BASELINE_METRICS)}, {stack_args}) AS (metric, samples, mean_value, std_value)",
    )


def with_load_features(lagged: DataFrame) -> DataFrame:
    """Add ``utilization`` and the deltas from the previous row (0 if there is none)."""
    return extend(lagged, **_LOAD_FEATURES)


def with_features(
    lagged: DataFrame, baselines: DataFrame, fallback: Mapping[str, float | None]
) -> DataFrame:
    """Add a ``features`` struct of model inputs, replacing null and non-finite values with 0.

    ``fallback`` comes from :func:`compute_network_baseline` and fills in missing baselines.
    """
    joined = join_dimension(
        lagged, baselines.select("cell_id", *BASELINE_AGGREGATES), ["cell_id"], "left"
    )
    return _assemble_features(joined, fallback).select(*lagged.columns, "features")


def build_training_features(
    training_df: DataFrame, baselines: DataFrame, fallback: Mapping[str, float | None]
) -> DataFrame:
    """Like :func:`with_features` for a staged :func:`training_set`, joining only missing baselines."""
    without_baseline = training_df.filter("NOT has_baseline").drop(*BASELINE_AGGREGATES)
    featurized = _assemble_features(training_df.filter("has_baseline"), fallback).drop(
        *BASELINE_AGGREGATES
    )
    if without_baseline.isEmpty():
        return featurized
    needed_baselines = stage_to_parquet(
        baselines.join(
            without_baseline.select("cell_id").distinct(), "cell_id", "left_semi"
        )
    )
    return featurized.unionByName(
        with_features(without_baseline, needed_baselines, fallback)
    )


def _assemble_features(
    df: DataFrame, fallback: Mapping[str, float | None]
) -> DataFrame:
    def apply_fallback(column: str) -> str:
        default = fallback[column]
        return (
            column if default is None else f"coalesce({column}, double('{default!r}'))"
        )

    z_score_fields = ", ".join(
        f"try_divide({metric} - {apply_fallback(f'mean_{metric}')}, {apply_fallback(f'std_{metric}')}) AS {metric}"
        for metric in BASELINE_METRICS
    )
    feature_exprs = {
        **_LOAD_FEATURES,
        **{
            metric: finite_or_default(f"double({metric})", "0D")
            for metric in BASELINE_METRICS
        },
        **{
            f"z_{metric}": finite_or_default(f"_z.{metric}", "0D")
            for metric in BASELINE_METRICS
        },
    }
    feature_fields = ", ".join(f"{feature_exprs[name]} AS {name}" for name in FEATURES)
    # Use two steps: inlining everything in a join's generated loop exceeds the JIT size limit.
    standardized = with_columns_no_pushdown(df, _z=f"struct({z_score_fields})")
    return standardized.selectExpr(*df.columns, f"struct({feature_fields}) AS features")

"""Training data, baselines and features for the anomaly model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastwatch.operators import detection, features
from mastwatch.operators.cell_sizes import apply_with_skew_split
from mastwatch.plans.defaults import OLD_VERSION
from mastwatch.schemas import MEASUREMENT_KEY
from mastwatch.sources.replay import ReplayPace, run_replays
from mastwatch.sources.warehouse import Source, open_warehouse
from mastwatch.streaming.detection import start_load_features

_LABELLED_HISTORY_TABLES = ("cell_metrics", "cells", "incidents")


def training_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return non-incident measurements with cell capacity and the previous non-incident values."""
    return features.training_rows(
        *open_warehouse(spark, source).read_all(*_LABELLED_HISTORY_TABLES)
    )


def cell_baselines(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each metric's mean and standard deviation per cell, excluding incidents."""
    return features.compute_normal_baselines(
        *open_warehouse(spark, source).read_all(*_LABELLED_HISTORY_TABLES)
    )


def global_baseline(spark: SparkSession, source: Source) -> DataFrame:
    """Compute network-wide metric means and standard deviations, for cells without a baseline."""
    measurements, cells, incidents = open_warehouse(spark, source).read_all(
        *_LABELLED_HISTORY_TABLES
    )
    return features.compute_network_baselines_by_scope(
        features.get_known_cell_readings(measurements, cells), incidents
    )


def feature_frame(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the model's 17 features for every measurement from a known cell."""
    measurements, cells, incidents = open_warehouse(spark, source).read_all(
        *_LABELLED_HISTORY_TABLES
    )
    baselines, fallback = features.compute_baselines_with_fallback(
        measurements, cells, incidents
    )

    def add_features(
        df: DataFrame, cells: DataFrame, baselines: DataFrame
    ) -> DataFrame:
        return features.with_features(
            features.sequenced_rows(df, cells), baselines, fallback
        )

    features_df = apply_with_skew_split(add_features, measurements, cells, baselines)
    return features_df.select(*MEASUREMENT_KEY, "features.*")


def unscored_backlog(
    spark: SparkSession,
    source: Source,
    version: str = OLD_VERSION,
    batch_rows: int = detection.SCORING_BATCH_ROWS,
) -> DataFrame:
    """Return measurements not yet scored by ``version``, with lagged values, batched by age."""
    warehouse = open_warehouse(spark, source)
    sequenced = features.sequenced_rows(*warehouse.read_all("cell_metrics", "cells"))
    backlog = detection.filter_unscored(
        sequenced, warehouse.read("anomaly_scores"), version
    ).select(
        *MEASUREMENT_KEY,
        "latency_ms",
        "throughput_mbps",
        "max_capacity_users",
        "prev_latency",
        "prev_throughput",
    )
    batched = detection.with_batch_number(backlog, batch_rows)
    return batched.select(
        *MEASUREMENT_KEY, "batch_no", *backlog.drop(*MEASUREMENT_KEY).columns
    )


def stream_load_features(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: ReplayPace = ReplayPace(),
) -> DataFrame:
    """Replay measurements in arrival order and return utilization and deltas as of arrival."""
    warehouse = open_warehouse(spark, source, out_dir)
    sandbox = warehouse.sandbox("replayed_features", shared=["cells"])
    replay = warehouse.replay("cell_metrics", "load_features", pace)
    run_replays(start_load_features(replay.stream(), sandbox), replay)
    return sandbox.read("load_features")

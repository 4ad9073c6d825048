"""Streaming feature computation and anomaly scoring for measurements."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mastwatch.operators import detection, features
from mastwatch.operators.detection import Model
from mastwatch.operators.frames import extend
from mastwatch.operators.joins import join_facts
from mastwatch.operators.topology import with_capacity
from mastwatch.schemas import MEASUREMENT_KEY
from mastwatch.sources.spans import TimeRange
from mastwatch.sources.warehouse import Warehouse
from mastwatch.streaming import runner
from mastwatch.streaming.predecessors import PredecessorStore
from mastwatch.streaming.runner import ZERO_INTERVAL, Trigger

# Callback that takes the predecessor store, the micro-batch and its idempotency token.
_Emit = Callable[[PredecessorStore, DataFrame, str], object]


def start_load_features(
    measurements: DataFrame | None,
    warehouse: Warehouse,
    trigger: Trigger = ZERO_INTERVAL,
) -> StreamingQuery:
    """Append each measurement's utilisation and change since its predecessor to ``load_features``.

    If ``measurements`` is None, stream from the warehouse's ``cell_metrics`` table.
    """

    def compute_features(readings: DataFrame, cells: DataFrame) -> DataFrame:
        return features.with_load_features(with_capacity(readings, cells))

    def emit(predecessors: PredecessorStore, batch: DataFrame, token: str) -> None:
        features_df = predecessors.sequence(
            batch, compute_features, warehouse.read("cells")
        )
        warehouse["load_features"].append(features_df, token)

    return _start_with_predecessors(
        measurements, warehouse, "load_features", emit, trigger
    )


def start_scoring(
    measurements: DataFrame | None,
    warehouse: Warehouse,
    model: Model,
    trigger: Trigger = ZERO_INTERVAL,
) -> StreamingQuery:
    """Score measurements not yet scored by this model version and append to ``anomaly_scores``.

    Cells without a baseline use the model's fallback, so a score never depends on the other rows
    in the batch. If ``measurements`` is None, stream from the warehouse's ``cell_metrics``
    table.
    """
    scores_table = warehouse["anomaly_scores"]

    def emit(predecessors: PredecessorStore, batch: DataFrame, token: str) -> None:
        existing_scores = detection.filter_by_version(
            scores_table.read(TimeRange.of_cells(batch)), model.version
        )
        # Compare keys first, so full rows are shuffled only if some are already scored.
        if (
            existing_scores.isEmpty()
            or join_facts(
                existing_scores, batch, MEASUREMENT_KEY, "left_semi"
            ).isEmpty()
        ):
            existing_scores = existing_scores.limit(0)

        def score_readings(
            readings: DataFrame, cells: DataFrame, baselines: DataFrame
        ) -> DataFrame:
            unscored = detection.filter_unscored(
                with_capacity(readings, cells), existing_scores, model.version
            )
            return detection.score(unscored, replace(model, baselines=baselines))

        scored = predecessors.sequence(
            batch, score_readings, warehouse.read("cells"), model.baselines
        )
        scores_table.append(extend(scored, detected_ts="processed_ts"), token)

    return _start_with_predecessors(
        measurements, warehouse, f"scoring_{model.version}", emit, trigger
    )


def _start_with_predecessors(
    measurements: DataFrame | None,
    warehouse: Warehouse,
    name: str,
    emit: _Emit,
    trigger: Trigger,
) -> StreamingQuery:
    metrics_table = warehouse["cell_metrics"]
    predecessors = PredecessorStore(
        metrics_table, warehouse.sandbox(name)["last_reports"]
    )

    def process_batch(batch: DataFrame, token: str, files: Sequence[str] = ()) -> None:
        # Emit before updating the store: once a batch is recorded, all of its rows count as late.
        emit(replace(predecessors, batch_files=files), batch, token)
        predecessors.remember(batch, token)

    def append_and_process(batch: DataFrame, token: str) -> None:
        process_batch(metrics_table.append(batch, token), token)

    def read_and_process(batch: DataFrame, token: str) -> None:
        files = sorted(row.file for row in batch.distinct().collect())
        process_batch(metrics_table.read_files(files), token, files)

    if measurements is not None:
        return runner.start(measurements, warehouse, name, append_and_process, trigger)
    predecessors.catch_up()
    return runner.start(
        metrics_table.stream_files(), warehouse, name, read_and_process, trigger
    )

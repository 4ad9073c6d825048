"""Tests for streaming queries that read from the warehouse's measurements table."""

from __future__ import annotations

from mastwatch.operators import features
from mastwatch.sources.warehouse import Warehouse
from mastwatch.streaming.detection import start_load_features
from mastwatch.streaming.runner import AVAILABLE_NOW
from tests.support import at, cell, populate_tables, make_df, make_measurement, pairs


def test_history_lookup_does_not_reread_the_current_batch(spark, tmp_path, monkeypatch):
    def make_row(event_second: int, processed_second: int) -> dict:
        return make_measurement(
            at(event_second),
            latency_ms=float(event_second**2),
            processed_ts=at(processed_second),
        )

    source_dir = tmp_path / "100% of a+b"
    row_counts = []
    source_df = make_df(spark, "cell_metrics", [make_row(1, 1), make_row(2, 2)])
    source_df.write.parquet(f"{source_dir}/cell_metrics.parquet")
    warehouse = Warehouse(spark, str(tmp_path / "a warehouse"), str(source_dir))
    populate_tables(
        warehouse, cells=[cell("C1")], cell_metrics=[make_row(4, 4), make_row(5, 5)]
    )

    def record_row_count(
        batch, measurements, original=features.with_predecessors_on_arrival
    ):
        row_counts.append(measurements.count())
        return original(batch, measurements)

    monkeypatch.setattr(features, "with_predecessors_on_arrival", record_row_count)
    start_load_features(None, warehouse, AVAILABLE_NOW).awaitTermination()
    populate_tables(warehouse, cell_metrics=[make_row(3, 9)])
    start_load_features(None, warehouse, AVAILABLE_NOW).awaitTermination()
    latency_deltas = pairs(warehouse.read("load_features"), "event_ts", "d_latency_ms")
    assert latency_deltas == {at(1): 0, at(2): 3, at(3): 5, at(4): 12, at(5): 9}
    assert row_counts == [4 + 1, 5 + 1]

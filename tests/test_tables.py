"""Tests for tables, the warehouse and stream replay."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from mastwatch.folders import Folder
from mastwatch.functions import times
from mastwatch.sources import messages, spans, tables
from mastwatch.sources.replay import ReplayPace, run_replays
from mastwatch.sources.spans import TimeRange
from mastwatch.sources.warehouse import Warehouse
from mastwatch.streaming import runner
from tests.support import (
    NOW,
    make_alert,
    at,
    populate_tables,
    make_df,
    make_measurement,
    message,
    pairs,
    rows,
    site,
)


def regions(table) -> dict:
    return pairs(table.read(), "site_id", "region")


def test_append_is_idempotent_per_token(spark, warehouse):
    table = warehouse["metric_messages"]
    batch = [message(0, "a"), message(0, "a")]
    for _ in range(2):
        assert (
            table.append(make_df(spark, "metric_messages", batch), "batch-1").count()
            == 2
        )
    table.append(make_df(spark, "metric_messages", batch), "batch-2")
    assert table.read().count() == 4
    assert table.read_before("batch-2").count() == 2


def test_failed_write_is_not_committed(spark, warehouse):
    sites_df = make_df(spark, "sites", [site("S1"), site("S2")]).repartition(2)
    failing_expr = "IF(site_id = 'S2', raise_error('disk full'), region) AS region"
    with pytest.raises((PySparkException, Py4JJavaError)):
        warehouse["sites"].upsert(
            sites_df.selectExpr("* EXCEPT (region)", failing_expr), "load"
        )
    assert warehouse["sites"].is_new()
    warehouse["sites"].upsert(sites_df, "load")
    assert warehouse.read("sites").count() == 2


def test_insert_absent_preserves_existing_rows(spark, warehouse):
    populate_tables(warehouse, cell_metrics=[make_measurement(latency_ms=1.0)])
    incoming_df = make_df(
        spark,
        "cell_metrics",
        [make_measurement(ts, latency_ms=2.0) for ts in (NOW, at(1))],
    )
    inserted_df = warehouse["cell_metrics"].insert_absent(
        incoming_df, span=TimeRange.of(incoming_df, "event_ts")
    )
    assert pairs(inserted_df, "event_ts", "latency_ms") == {at(1): 2.0}
    assert pairs(warehouse.read("cell_metrics"), "event_ts", "latency_ms") == {
        NOW: 1.0,
        at(1): 2.0,
    }
    with pytest.raises(ValueError, match="cannot be replaced"):
        warehouse["cell_metrics"].upsert(incoming_df)


def test_upsert_replaces_rows_by_key_without_modifying_source(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 3)
    source = tmp_path / "source"
    make_df(spark, "sites", [site("S1"), site("S2")]).write.parquet(
        str(source / "sites.parquet")
    )
    source_files = set(source.rglob("*"))
    table = Warehouse(spark, str(tmp_path / "copy"), str(source))["sites"]
    snapshot_df = table.read()
    for name in "abcde":
        table.upsert(make_df(spark, "sites", [site("S2", region=name), site(name)]))
        assert regions(table)["S2"] == name
    assert regions(table) == {
        "S1": "North",
        "S2": "e",
        **dict.fromkeys("abcde", "North"),
    }
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    assert pairs(snapshot_df, "site_id", "region") == {"S1": "North", "S2": "North"}
    assert set(source.rglob("*")) == source_files


def test_compaction_preserves_rows_without_duplicating_stream_output(spark, warehouse):
    for hours in (0, 24, 48):
        populate_tables(
            warehouse,
            cell_metrics=[make_measurement(at(s, hours=hours)) for s in range(4)],
        )
    table = warehouse["cell_metrics"]
    streamed_rows = []
    table.compact()
    runner.start(
        table.stream(),
        warehouse,
        "tap",
        lambda batch_df, token: streamed_rows.extend(rows(batch_df)),
        runner.AVAILABLE_NOW,
    ).awaitTermination()
    assert table.read().count() == len(streamed_rows) == 12


def test_time_range_prunes_day_partitions(spark, warehouse):
    populate_tables(
        warehouse,
        cell_metrics=[
            make_measurement(at(s, hours=h)) for h in (0, 24, 48) for s in (0, 1)
        ],
    )
    for file in Path(warehouse.root.path).glob(
        "cell_metrics/*/*/day=2025-06-04/*.parquet"
    ):
        # Deliberately corrupt this partition so the read fails unless it is pruned.
        file.write_bytes(b"not parquet")
    batch_df = make_df(
        spark, "cell_metrics", [make_measurement(at(hours=h)) for h in (0, 48)]
    )
    time_range = TimeRange.of(batch_df, "event_ts")
    assert warehouse.read("cell_metrics", time_range).count() == 3
    assert warehouse.read("cell_metrics", time_range.widened(times.HOUR)).count() == 4
    assert warehouse.read("cell_metrics", TimeRange.since(at(1, hours=48))).count() == 1
    empty_range = TimeRange.of(make_df(spark, "cell_metrics", []), "event_ts")
    assert warehouse.read("cell_metrics", empty_range).isEmpty()


def test_columns_added_later_read_as_null(spark, tmp_path):
    old_schema_df = make_df(spark, "alerts", [make_alert("A1")]).drop(
        "evidence", "sink"
    )
    old_schema_df.write.parquet(str(tmp_path / "alerts.parquet"))
    alerts_df = Warehouse(spark, source=str(tmp_path)).read("alerts")
    assert pairs(alerts_df, "alert_id", "evidence", "sink") == {"A1": (None, None)}


def test_missing_source_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, source=str(tmp_path / "nowhere"))


def test_warehouse_persists_source_path(spark, tmp_path):
    root = str(tmp_path / "copy")
    source = tmp_path / "source"
    make_df(spark, "sites", [site()]).write.parquet(str(source / "sites.parquet"))
    Warehouse(spark, root, str(source))
    assert regions(Warehouse(spark, root)["sites"]) == {"S1": "North"}
    with pytest.raises(ValueError, match="is a copy of"):
        Warehouse(spark, root, str(tmp_path))


def test_write_repartitions_by_day_on_large_cluster(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "MAX_WRITERS_PER_DAY", 0)
    metrics_df = make_df(
        spark, "cell_metrics", [make_measurement(at(hours=h)) for h in range(48)]
    )
    written_df = warehouse["cell_metrics"].append(metrics_df.repartition(6))
    assert (written_df.count(), len(written_df.inputFiles())) == (48, 3)


def test_replay_batches_are_ordered_bounded_and_do_not_split_timestamps(
    spark, warehouse
):
    measurements = [
        make_measurement(at(i), processed_ts=at(i * 37 % 200)) for i in range(1_000)
    ]
    populate_tables(warehouse, cell_metrics=measurements)
    replay = warehouse.replay("cell_metrics", "tap", ReplayPace(max_batch_rows=200))
    batches = []

    def collect_timestamps(batch_df, token):
        batches.append([row["processed_ts"] for row in rows(batch_df)])

    run_replays(
        runner.start(replay.stream(), warehouse, "tap", collect_timestamps), replay
    )
    assert sum(map(len, batches)) == 1_000 and max(map(len, batches)) <= 225
    assert all(
        max(earlier) < min(later) for earlier, later in zip(batches, batches[1:])
    )


def test_kafka_record_conversion_round_trips(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    record = {
        "key": b"C1",
        "value": b"{}",
        "partition": 2,
        "offset": 9,
        "timestamp": NOW,
    }
    messages_df = messages.from_kafka_records(make_df(spark, schema, [record]))
    assert messages_df.dtypes == make_df(spark, "metric_messages", []).dtypes
    assert rows(messages_df) == [{**message(9, b"{}", partition=2), "msg_key": b"C1"}]
    assert rows(messages.to_kafka_records(messages_df)) == [
        {"key": b"C1", "value": b"{}"}
    ]


def test_topic_offsets_are_parsed_from_query_progress(spark):
    source_progress = {
        "endOffset": {"t": {"0": 4}},
        "latestOffset": {"t": {"0": 9, "1": 2}},
    }
    offsets_df = messages.get_topic_offsets(
        spark, json.dumps({"sources": [source_progress]})
    )
    assert offsets_df.collect() == [(0, 4, 9), (1, 0, 2)]
    assert messages.get_topic_offsets(spark, None).isEmpty()


@pytest.mark.parametrize("listed, others", [(100, []), (2, [("C2", 0)])])
def test_late_row_adds_only_its_cell_hour_to_scan(
    spark, warehouse, monkeypatch, listed, others
):
    def make_measurements(keys) -> list[dict]:
        return [
            make_measurement(at(hours=-age), cell_id=c, active_users=age)
            for c, age in keys
        ]

    monkeypatch.setattr(spans, "MAX_CELL_HOURS", listed)
    populate_tables(
        warehouse,
        cell_metrics=make_measurements(
            (c, age) for c in ("C1", "C2") for age in range(8)
        ),
    )
    batch_keys = [("C1", 0), ("C2", 6)]
    time_range = TimeRange.of_cells(
        make_df(spark, "cell_metrics", make_measurements(batch_keys))
    )
    result_df = warehouse.read("cell_metrics", time_range)
    assert sorted(result_df.select("cell_id", "active_users").collect()) == sorted(
        [*batch_keys, *others]
    )


def test_full_commit_page_listings_are_cached(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "PAGE_COMMITS", 2)
    for offset in range(7):
        populate_tables(warehouse, metric_messages=[message(offset, "x")])
        assert warehouse["metric_messages"].row_count() == offset + 1
    listed_folders, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_folders.append(folder) or original_names(folder),
    )
    assert (warehouse.read("metric_messages").count(), len(listed_folders)) == (7, 1)
    assert Warehouse(spark, warehouse.root.path).read("metric_messages").count() == 7

"""Test incremental runs, recovery from partial writes, idle streams and service failures."""

from __future__ import annotations

import time
from datetime import timedelta

import pytest

from mastwatch.jobs import detection, rollups
from mastwatch.operators import features, validation
from mastwatch.operators.quality import log_extent
from mastwatch.plans.analytics.rollups import refresh_rollups_after_ingest
from mastwatch.settings import ModelSettings
from mastwatch.sources.warehouse import Warehouse
from mastwatch.streaming.predecessors import PredecessorStore
from mastwatch.streaming.runner import AVAILABLE_NOW
from mastwatch.streaming.services import LiveServices, TriggerIntervals
from tests.support import (
    at,
    cell,
    make_event,
    populate_tables,
    make_df,
    make_measurement,
    message,
    pairs,
    rows,
    site,
)

TINY_MODEL = ModelSettings(trees=5, sample_rows=16, min_rows=16, contamination=0.001)


@pytest.fixture
def network(warehouse) -> Warehouse:
    populate_tables(warehouse, sites=[site()], cells=[cell()])
    return warehouse


def healthy_history() -> list[dict]:
    return [
        make_measurement(at(10 * n, hours=-2), latency_ms=20.0 + n % 7)
        for n in range(40)
    ]


def wait_for(condition, timeout_seconds: float = 300):
    deadline = time.monotonic() + timeout_seconds
    while not (result := condition()):
        assert time.monotonic() < deadline
        time.sleep(0.5)
    return result


def test_rollup_refresh_recovers_from_failure_between_writes(
    spark, network, monkeypatch
):
    log = [message(n, make_event(at(n), latency_ms=10.0 * n)) for n in (1, 2, 3)]
    populate_tables(
        network, cell_metrics=[make_measurement(latency_ms=40.0)], metric_messages=log
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(rollups, "refresh_hourly", lambda *args: 1 / 0)
        refresh_rollups_after_ingest(spark, network)
    columns = ("cell_id", "sample_count", "p95_latency_ms", "rows_added", "change")
    recovered = refresh_rollups_after_ingest(spark, network)
    assert pairs(recovered, *columns) == {"C1": (4, pytest.approx(38.5), 3, "updated")}
    assert refresh_rollups_after_ingest(spark, network).isEmpty()


@pytest.mark.parametrize("days", [1, 10])
def test_rows_read_per_batch_are_independent_of_history_length(
    network, days, monkeypatch
):
    history = [make_measurement(at(minutes=-10 * n)) for n in range(144 * days)]
    history += [make_measurement(at(hours=-h), cell_id="quiet") for h in (1, 900)]
    populate_tables(network, cell_metrics=history)
    predecessors = PredecessorStore(network["cell_metrics"], network["last_reports"])
    predecessors.catch_up()
    batch = [
        make_measurement(at(5)),
        make_measurement(at(1, hours=-6), processed_ts=at(5)),
    ]
    batch += [make_measurement(at(hours=-3), cell_id="quiet", processed_ts=at(5))]
    appended = network["cell_metrics"].append(
        make_df(network.spark, "cell_metrics", batch)
    )

    def spy_predecessors(
        new_rows, candidates, match=features.with_predecessors_on_arrival
    ):
        assert candidates.count() == 3 + 2 + 13 + 2
        return match(new_rows, candidates)

    monkeypatch.setattr(features, "with_predecessors_on_arrival", spy_predecessors)
    assert pairs(predecessors.sequence(appended), "event_ts", "prev_event_ts") == {
        at(5): at(0),
        at(1, hours=-6): at(hours=-6),
        at(hours=-3): at(hours=-900),
    }


def test_incremental_scoring_windows_only_new_rows_and_predecessors(
    network, monkeypatch
):
    populate_tables(network, cell_metrics=healthy_history())
    model = detection.load_or_train(network, TINY_MODEL)
    assert detection.score_backlog(network, [model], at()).count() == 40
    windowed = []

    def spy_sequenced_rows(measurements, cells, sequence=features.sequenced_rows):
        windowed.append(
            pairs(sequence(measurements, cells), "event_ts", "prev_latency")
        )
        return sequence(measurements, cells)

    monkeypatch.setattr(features, "sequenced_rows", spy_sequenced_rows)
    assert detection.score_backlog(network, [model], at()).isEmpty() and not windowed
    populate_tables(network, cell_metrics=[make_measurement()])
    assert detection.score_backlog(network, [model], at()).count() == 1
    assert windowed == [{at(390, hours=-2): None, at(): 24.0}]


def test_rejected_messages_keep_raw_bytes_regardless_of_topology_size(
    spark, network, either_join
):
    log = [
        message(0, make_event()),
        message(1, make_event(cell_id="C9")),
        message(2, make_event(site_id="S9")),
    ]
    validated = validation.validate(
        make_df(spark, "metric_messages", log), *network.read_all("cells", "sites")
    )
    assert pairs(validated, "msg_value", "error_reason") == {
        log[0]["msg_value"]: None,
        log[1]["msg_value"]: "unknown cell_id: C9",
        log[2]["msg_value"]: "unknown site_id: S9",
    }


def test_outage_alert_is_raised_despite_idle_stream_and_rollup_failure(
    network, monkeypatch
):
    populate_tables(network, cell_metrics=healthy_history())
    populate_tables(
        network,
        metric_messages=[message(0, make_event(at(1), network_status="DOWN"), at(2))],
    )
    log = network["metric_messages"]
    services = LiveServices(
        log.stream(),
        network,
        at(),
        TINY_MODEL,
        TriggerIntervals(*[timedelta(milliseconds=500)] * 4),
        clock=lambda: at(minutes=1),
        log_extent=lambda: log_extent(log.read()),
    )
    with services:
        with monkeypatch.context() as patch:
            patch.setattr(
                "mastwatch.streaming.analytics.refresh_daily", lambda *args: 1 / 0
            )
            assert services.start() == []
            wait_for(lambda: services.queries["rollups"].exception())
        (alert,) = wait_for(
            lambda: rows(network.read("alerts").filter("sink IS NOT NULL"))
        )
        assert (alert["severity"], alert["ticket_number"]) == ("CRITICAL", "INC0000001")
        assert [query.isActive for query in services.queries.values()] == [
            True,
            True,
            False,
            True,
        ]
        services.keep_running()
        services.drain()
    assert sum(row["sample_count"] for row in rows(network.read("hourly_cells"))) == 41
    assert [row["consumer_lag"] for row in rows(network.read("quality_snapshots"))] == [
        0
    ]

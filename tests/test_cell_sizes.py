"""Test that small cells are shuffled only once and produce the same results as skewed cells."""

from __future__ import annotations

import random
import re
from contextlib import redirect_stdout
from dataclasses import replace
from io import StringIO

import pytest

from mastwatch.jobs import detection as jobs
from mastwatch.operators import cell_sizes, detection, evaluation, features, matching
from mastwatch.plans import end_to_end
from mastwatch.plans.detection.models import retrain_and_compare
from mastwatch.settings import ModelSettings
from mastwatch.sources import replay
from mastwatch.sources.tables import Table
from mastwatch.streaming.detection import start_scoring
from mastwatch.streaming.runner import AVAILABLE_NOW
from tests import support
from tests.support import (
    assert_rows_equal,
    at,
    cell,
    populate_tables,
    make_df,
    make_incident,
    make_measurement,
    rows,
    setting,
)

TINY_MODEL = ModelSettings(trees=5, sample_rows=16, min_rows=16)


def out_of_order_measurements() -> list[dict]:
    rng = random.Random(1)
    return [
        make_measurement(
            at(-60 * n),
            cell_id=cell_id,
            latency_ms=rng.uniform(1, 99),
            processed_ts=processed_ts,
        )
        for cell_id, size in {"C1": 150, "C2": 60, "C3": 1}.items()
        for n in range(size)
        for processed_ts in [at(rng.randrange(40))]
    ]


def count_measurement_shuffles(df) -> int:
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return len(re.findall(r"\) Exchange\nInput .*\bnetwork_status#", plan.getvalue()))


@pytest.fixture
def network(spark, warehouse):
    """Yield a populated warehouse with automatic broadcast joins disabled to simulate a large network."""
    populate_tables(
        warehouse,
        sites=[support.site()],
        cells=[cell("C1"), cell("C2"), cell("C3")],
        cell_metrics=out_of_order_measurements(),
        incidents=[
            make_incident(cell_id, at(-600), at(-300), cell_id=cell_id)
            for cell_id in ("C1", "C2")
        ],
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield warehouse


@pytest.fixture
def score_shuffles(monkeypatch) -> list[int]:
    """Record how many times the plan for each score write shuffles full measurement rows."""
    counts = []

    def spy_append(table, df, token=None, append=Table.append):
        if "model_version" in table.spec.columns:
            with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
                counts.append(
                    count_measurement_shuffles(df.select(*table.spec.columns))
                )
        return append(table, df, token)

    monkeypatch.setattr(Table, "append", spy_append)
    return counts


@pytest.mark.parametrize("max_rows", [200, 1_000])
def test_predecessors_on_arrival_match_brute_force(spark, monkeypatch, max_rows):
    monkeypatch.setattr(cell_sizes, "MAX_CELL_ROWS", max_rows)
    monkeypatch.setattr(matching, "ARRAY_BLOCK_ROWS", 4)
    data = out_of_order_measurements()
    data += data[::2]

    def build_expected_row(row: dict) -> dict:
        arrived_rows = (
            other for other in data if other["processed_ts"] <= row["processed_ts"]
        )
        cell_timestamps = (
            other["event_ts"]
            for other in arrived_rows
            if other["cell_id"] == row["cell_id"]
        )
        prev_event_ts = max(
            (ts for ts in cell_timestamps if ts < row["event_ts"]), default=None
        )
        return {
            "cell_id": row["cell_id"],
            "event_ts": row["event_ts"],
            "prev_event_ts": prev_event_ts,
        }

    actual = cell_sizes.apply_with_skew_split(
        lambda df: features.with_predecessors_on_arrival(df, df),
        make_df(spark, "cell_metrics", data),
    )
    assert_rows_equal(
        actual.select("cell_id", "event_ts", "prev_event_ts"),
        list(map(build_expected_row, data)),
    )


def test_training_is_independent_of_skew_thresholds(network, monkeypatch):
    history = network.read_all("cell_metrics", "cells", "incidents")
    assert count_measurement_shuffles(features.training_set(*history)) == 1
    expected = rows(jobs.train(network, TINY_MODEL)[1])
    monkeypatch.setattr(cell_sizes, "MAX_CELL_ROWS", 100)
    assert_rows_equal(jobs.train(network, TINY_MODEL)[1], expected)
    monkeypatch.setattr(cell_sizes, "MAX_CROWDED_CELLS", 0)
    assert_rows_equal(jobs.train(network, TINY_MODEL)[1], expected)


def test_streaming_scoring_shuffles_each_batch_once(network, score_shuffles):
    model = jobs.load_or_train(network, TINY_MODEL)
    start_scoring(None, network, model, AVAILABLE_NOW).awaitTermination()
    assert score_shuffles == [1]
    assert network.read("anomaly_scores").count() == 211


def test_original_and_loaded_models_are_compared_with_one_shuffle(network):
    model = jobs.load_or_train(network, TINY_MODEL)
    models = {"original": model, "loaded": network.models.load(model.version)}
    scored = cell_sizes.apply_with_skew_split(
        lambda *tables: detection.with_model_scores(
            features.training_rows(*tables), models
        ),
        *network.read_all("cell_metrics", "cells", "incidents"),
    )
    assert count_measurement_shuffles(scored) == 1
    assert scored.filter("original = loaded").count() == 211 - 12


def test_end_to_end_report_uses_only_ingested_hours(
    spark, network, tmp_path, monkeypatch
):
    populate_tables(
        network,
        metric_messages=[
            support.message(0, support.make_event(at(hours=2)), at(hours=2))
        ],
    )
    source = str(tmp_path / "source")
    join_input_counts = []
    for name in ("sites", "cells", "cell_metrics", "metric_messages"):
        network.read(name).write.parquet(f"{source}/{name}.parquet")

    def spy_join_facts(scores, *args, join=end_to_end.join_facts):
        join_input_counts.append(scores.count())
        return join(scores, *args)

    monkeypatch.setattr(end_to_end, "join_facts", spy_join_facts)
    assert (
        end_to_end.messages_to_tickets(spark, source, settings=TINY_MODEL).count() == 1
    )
    assert join_input_counts == [1]


def test_backlog_scoring_shuffles_once(network, score_shuffles):
    model = jobs.load_or_train(network, TINY_MODEL)
    assert jobs.score_backlog(network, [model], at()).count() == 211
    assert score_shuffles == [1]


def test_backlog_scoring_shares_one_shuffle_across_models(network, score_shuffles):
    model = jobs.load_or_train(network, TINY_MODEL)
    other_model = replace(network.models.load(model.version), version="other")
    assert jobs.score_backlog(network, [model, other_model], at()).count() == 2 * 211
    assert score_shuffles == [1]


def test_retrained_models_reuse_training_shuffle_for_scoring(
    spark, network, score_shuffles
):
    report = retrain_and_compare(
        spark, network, settings=TINY_MODEL, early_end=at(-3_600)
    )
    assert [row["samples"] for row in rows(report)] == [211, 211]
    assert score_shuffles == [0]


def test_retrained_model_scores_match_independent_training(spark, network, monkeypatch):
    populate_tables(
        network, cell_metrics=[make_measurement(cell_id="unknown", latency_ms=900.0)]
    )
    cutoffs = {"full": None, "early": at(-120)}
    history = network.read_all("cell_metrics", "cells")
    with monkeypatch.context() as patch:
        patch.setattr(cell_sizes, "MAX_CELL_ROWS", 100)
        retrain_and_compare(
            spark, network, settings=TINY_MODEL, early_end=cutoffs["early"]
        )
    network_baseline = features.compute_network_baseline(
        features.get_known_cell_readings(*history)
    )
    assert features.compute_known_cells_baseline(*history) == pytest.approx(
        network_baseline
    )
    score_columns = ["cell_id", "event_ts", "anomaly_score", "is_anomaly"]
    for name, cutoff in cutoffs.items():
        reference_model = jobs.train(network, TINY_MODEL, cutoff)[0]
        expected = detection.score(
            features.sequenced_rows(*history), reference_model, network_baseline
        )
        actual = detection.filter_by_version(
            network.read("anomaly_scores"), f"{reference_model.version}_{name}"
        )
        assert_rows_equal(
            actual.select(*score_columns), expected.select(*score_columns)
        )


def test_confusion_matrix_handles_small_and_skewed_cells(
    spark, either_join, monkeypatch
):
    monkeypatch.setattr(cell_sizes, "MAX_CELL_ROWS", 40)
    scores = [
        support.score(
            at(n), cell_id=cell_id, model_version=version, is_anomaly=n % step == 0
        )
        for version, step in (("v1", 2), ("v2", 5))
        for cell_id, size in (("C1", 30), ("C2", 10), (None, 1))
        for n in range(size)
    ]
    spans = [(at(2), at(5)), (at(3), at(4)), (at(9), None)]
    labels = [
        make_incident("I", *span, cell_id=cell_id)
        for cell_id in ("C1", "C2", "C3")
        for span in spans
    ]
    report = evaluation.compute_confusion_matrix(
        make_df(spark, "anomaly_scores", scores), make_df(spark, "incidents", labels)
    )
    outcome_columns = [
        "true_positives",
        "false_positives",
        "true_negatives",
        "false_negatives",
    ]
    expected = {"v1": (14, 7, 4, 16), "v2": (6, 3, 8, 24)}
    assert support.pairs(report, "model_version", *outcome_columns) == expected


def test_large_segments_are_replayed_in_order_without_range_shuffle(
    spark, network, monkeypatch
):
    monkeypatch.setattr(replay, "MIN_SCANNED_ROWS", 10)
    metrics = network.read("cell_metrics")
    monkeypatch.setattr(type(metrics), "repartitionByRange", None)
    replay_source = network.replay(
        "cell_metrics", "reader", replay.ReplayPace(pauses=[at(5)])
    )
    assert replay_source.segments_left() == 4
    batches = []
    writer = replay_source.stream().writeStream.foreachBatch(
        lambda batch, _: batches.append(rows(batch))
    )
    replay.run_replays(
        writer.option("checkpointLocation", (network.root / "reader").path).start(),
        replay_source,
    )
    arrival_times = [[row["processed_ts"] for row in batch] for batch in batches]
    assert max(arrival_times[0]) < at(5) <= min(arrival_times[1])
    assert all(
        max(earlier) < min(later)
        for earlier, later in zip(arrival_times, arrival_times[1:])
    )
    assert_rows_equal([row for batch in batches for row in batch], metrics)

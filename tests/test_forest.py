"""Tests for the isolation forest and the anomaly model on synthetic data."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from mastwatch.jobs import detection as jobs
from mastwatch.operators import features, forest
from mastwatch.operators.detection import NotEnoughTrainingRows
from mastwatch.operators.forest import average_path_length
from mastwatch.settings import ModelSettings
from mastwatch.sources.models import ModelUnavailable
from tests.support import (
    NOW,
    at,
    cell,
    populate_tables,
    make_df,
    make_incident,
    make_measurement,
    pairs,
    rows,
)

POINTS_SCHEMA = "cell_id string, event_ts timestamp, features struct<x: double, y: double, flat: double>"
SMALL_MODEL_SETTINGS = ModelSettings(trees=20, sample_rows=64, min_rows=64)


def points(spark, matrix):
    feature_rows = [dict(zip(["x", "y", "flat"], row)) for row in matrix]
    data = [
        {"cell_id": "C1", "event_ts": at(i), "features": f}
        for i, f in enumerate(feature_rows)
    ]
    return make_df(spark, POINTS_SCHEMA, data)


def compute_raw_scores(spark, matrix, nodes) -> np.ndarray:
    scores_by_ts = pairs(
        forest.with_raw_score(points(spark, matrix), nodes), "event_ts", "raw_score"
    )
    return np.array([scores_by_ts[at(i)] for i in range(len(matrix))])


def score_by_tree_traversal(nodes: pa.Table, matrix) -> list[float]:
    """Compute raw scores by traversing every tree for each row."""
    trees = {}
    for node in nodes.to_pylist():
        trees.setdefault(node["tree_id"], {})[node["node_id"]] = node

    def compute_path_length(tree: dict, row) -> float:
        node = tree[1]
        while node["feature"] is not None:
            node = tree[
                2 * node["node_id"] + int(row[node["feature"]] > node["threshold"])
            ]
        return node["depth"] + average_path_length(node["size"])

    expected_length = average_path_length(trees[0][1]["size"])
    mean_lengths = [
        np.mean([compute_path_length(tree, row) for tree in trees.values()])
        for row in matrix
    ]
    return [-(2 ** (-mean / expected_length)) for mean in mean_lengths]


def compute_reference_scores(
    train_data: np.ndarray, test_data: np.ndarray, num_trees: int = 200
) -> np.ndarray:
    """Score rows with a recursive, independently seeded version of the Isolation Forest paper's algorithm."""
    rng = np.random.default_rng(99)

    def compute_path_lengths(sample, test_rows, depth):
        splittable_features = [
            j for j in range(sample.shape[1]) if len(set(sample[:, j])) > 1
        ]
        if depth == 8 or not splittable_features:
            return np.full(len(test_rows), depth + average_path_length(len(sample)))
        j = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, j].min(), sample[:, j].max())
        result = np.empty(len(test_rows))
        left = test_rows[:, j] < threshold
        result[left] = compute_path_lengths(
            sample[sample[:, j] < threshold], test_rows[left], depth + 1
        )
        result[~left] = compute_path_lengths(
            sample[sample[:, j] >= threshold], test_rows[~left], depth + 1
        )
        return result

    lengths = [
        compute_path_lengths(rng.permutation(train_data)[:256], test_data, 0)
        for _ in range(num_trees)
    ]
    return -np.exp2(-np.mean(lengths, axis=0) / average_path_length(256))


@pytest.fixture(scope="module")
def cloud() -> np.ndarray:
    rng = np.random.default_rng(0)
    return np.column_stack(
        [rng.normal(size=4_000), rng.poisson(3, 4_000), np.ones(4_000)]
    )


@pytest.fixture(scope="module")
def nodes(spark, cloud) -> pa.Table:
    return forest.grow_forest(points(spark, cloud[:3_000]), 3_000, ModelSettings())


@pytest.fixture
def history(warehouse):
    """Seed 150 normal measurements for each of two cells, plus an outage labelled as an incident."""
    rng = np.random.default_rng(1)
    normal_measurements = [
        make_measurement(
            at(-10 * i), cell_id=c, latency_ms=latency, throughput_mbps=throughput
        )
        for c in ("C1", "C2")
        for i, (latency, throughput) in enumerate(
            rng.normal([25, 150], 3, (150, 2)), start=1
        )
    ]
    populate_tables(
        warehouse,
        cells=[cell("C1"), cell("C2"), cell("C3")],
        cell_metrics=[
            *normal_measurements,
            make_measurement(NOW, network_status="DOWN"),
        ],
        incidents=[make_incident("I1", NOW, NOW)],
    )
    return warehouse


def test_average_path_length():
    assert [average_path_length(n) for n in (0, 1, 2)] == [0, 0, 1]
    assert average_path_length(256) == pytest.approx(10.2447709)


def test_trees_are_well_formed(spark, nodes):
    trees = rows(forest.describe_trees(spark.createDataFrame(nodes)))
    assert sorted(tree["tree_id"] for tree in trees) == list(range(200))
    for tree in trees:
        assert tree["sample_rows"] == 256 and tree["max_depth"] <= 8
        assert tree["node_count"] == 2 * tree["leaf_count"] - 1
    assert set(nodes["feature"].to_pylist()) == {0, 1, None}
    assert min(nodes["size"].to_pylist()) == 1


def test_scores_match_tree_traversal(spark, cloud, nodes):
    boundary_rows = [
        [split, split, 1.0]
        for split in nodes["threshold"].drop_null().to_pylist()[:100]
    ]
    matrix = np.vstack([cloud[:100], boundary_rows, [[1e300, -1e300, 0.0]]])
    assert compute_raw_scores(spark, matrix, nodes) == pytest.approx(
        score_by_tree_traversal(nodes, matrix), rel=1e-12
    )


def test_held_out_scores_match_reference_implementation(spark, cloud, nodes):
    held_out = np.vstack([cloud[3_000:], [[9.0, 40.0, 1.0]]])
    scores = compute_raw_scores(spark, held_out, nodes)
    assert (
        np.abs(scores - compute_reference_scores(cloud[:3_000], held_out)).mean()
        < 0.015
    )
    assert scores[-1] == scores.min() < -0.7


def test_forest_depends_on_seed_but_not_on_partitioning(spark, cloud, nodes):
    def sort_nodes(table: pa.Table) -> pa.Table:
        return table.sort_by([("tree_id", "ascending"), ("node_id", "ascending")])

    repartitioned = points(spark, cloud[:3_000]).repartition(3, "features")
    assert sort_nodes(
        forest.grow_forest(repartitioned, 3_000, ModelSettings())
    ) == sort_nodes(nodes)
    assert sort_nodes(
        forest.grow_forest(repartitioned, 3_000, ModelSettings(seed=1))
    ) != sort_nodes(nodes)


def test_identical_rows_produce_single_leaf_trees(spark):
    identical_rows = np.ones((100, 3))
    leaf_nodes = forest.grow_forest(
        points(spark, identical_rows), 100, SMALL_MODEL_SETTINGS
    )
    assert leaf_nodes.num_rows == SMALL_MODEL_SETTINGS.trees
    assert compute_raw_scores(spark, identical_rows[:2], leaf_nodes) == pytest.approx(
        [-0.5, -0.5]
    )


def test_rejects_forest_too_large_to_broadcast(spark, cloud):
    with pytest.raises(ValueError, match="at most"):
        forest.grow_forest(points(spark, cloud), 4_000, ModelSettings(trees=100_000))


def test_features_handle_constant_metrics_first_rows_and_unseen_cells(
    spark, either_join
):
    data = [
        make_measurement(at(i), latency_ms=0.1, throughput_mbps=10.0 * i)
        for i in (1, 3)
    ]
    data.append(
        make_measurement(
            at(5), cell_id="C2", throughput_mbps=50.0, latency_ms=float("nan")
        )
    )
    tables = (
        make_df(spark, "cell_metrics", [*data, make_measurement(cell_id="unknown")]),
        make_df(spark, "cells", [cell("C1", max_capacity_users=60), cell("C2")]),
    )
    training_df = features.get_known_cell_readings(*tables).filter("cell_id = 'C1'")
    features_df = features.with_features(
        features.sequenced_rows(*tables),
        features.cell_baselines(training_df),
        features.compute_network_baseline(training_df),
    ).select("event_ts", "features.*")
    columns = [
        "utilization",
        "latency_ms",
        "z_latency_ms",
        "z_throughput_mbps",
        "d_throughput_mbps",
    ]
    assert features_df.columns[1:] == list(features.FEATURES)
    assert pairs(features_df, "event_ts", *columns) == {
        at(1): (2.0, 0.1, 0.0, -1.0, 0.0),
        at(3): (2.0, 0.1, 0.0, 1.0, 20.0),
        at(5): (0.15, 0.0, 0.0, 3.0, 0.0),
    }


def test_training_requires_enough_normal_rows(history):
    with pytest.raises(
        NotEnoughTrainingRows, match="needs 301 normal rows but found 300"
    ):
        jobs.train(history, replace(SMALL_MODEL_SETTINGS, min_rows=301))
    with pytest.raises(ModelUnavailable):
        history.models.load(SMALL_MODEL_SETTINGS.version)


def test_saved_model_is_reused_unless_corrupted(history):
    model_dir = Path(history.root.path, "models", SMALL_MODEL_SETTINGS.version)
    trained = jobs.load_or_train(history, SMALL_MODEL_SETTINGS)
    loaded = jobs.load_or_train(history, SMALL_MODEL_SETTINGS)
    assert replace(loaded, baselines=None) == replace(trained, baselines=None)
    assert len(list(model_dir.iterdir())) == 1
    for file in model_dir.glob("*/trees/*.parquet"):
        # Corrupt the saved trees with arbitrary bytes.
        file.write_bytes(b"not parquet")
    assert jobs.load_or_train(history, SMALL_MODEL_SETTINGS).offset == trained.offset
    assert len(list(model_dir.iterdir())) == 2


def test_each_measurement_is_scored_once(history):
    model = jobs.load_or_train(history, SMALL_MODEL_SETTINGS)
    outages = jobs.score_backlog(history, [model], NOW).filter("forced")
    outage_scores = pairs(outages, "event_ts", "anomaly_score")
    assert outage_scores == {NOW: -0.25}
    assert jobs.score_backlog(history, [model], NOW).isEmpty()
    outlier = make_measurement(
        at(10), cell_id="C3", latency_ms=900.0, throughput_mbps=5.0
    )
    populate_tables(history, cell_metrics=[outlier])
    assert pairs(
        jobs.score_backlog(history, [model], NOW), "cell_id", "is_anomaly"
    ) == {"C3": True}
    assert history.read("anomaly_scores").count() == 302


def test_evaluation_raises_without_scores(history):
    with pytest.raises(jobs.NoScoresError, match="v9"):
        jobs.evaluate(history, ["v9"])

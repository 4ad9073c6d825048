from __future__ import annotations

from collections import defaultdict
from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from mastwatch.llm import neighbours, queries
from mastwatch.llm.hilbert import hilbert_keys

SCHEMA = "vec_id long, embedding array<double>"


def search(
    spark, rows: list[tuple], query_filter: str = "vec_id % 100 = 0"
) -> dict[int, list]:
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 rank", "2 score", "3 curve"
    )
    return collect_by_query(
        neighbours.find_nearest_neighbours(vectors, vectors.filter(query_filter))
    )


def collect_by_query(neighbours_df) -> dict[int, list]:
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(neighbours_df.collect()):
        neighbours_by_query[query_id].append((vec_id, score))
        assert rank == len(neighbours_by_query[query_id])
    return dict(neighbours_by_query)


def recall(neighbours_by_query: dict[int, list], vectors: np.ndarray) -> float:
    hits = 0
    for query_id, results in neighbours_by_query.items():
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = inf
        ids, scores = zip(*results)
        assert (
            list(scores)
            == sorted(scores)
            == pytest.approx(distances[list(ids)], abs=1e-12)
        )
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / (10 * len(neighbours_by_query))


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.indices([2**bits] * dimensions).reshape(dimensions, -1)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(keys)])).sum(axis=0) == 1).all()


def test_recall_on_stored_embeddings(spark, tables):
    table = pq.read_table(f"{tables}/embeddings.parquet").sort_by("vec_id")
    actual = collect_by_query(queries.embedding_neighbours(spark, tables))
    assert list(actual) == list(range(0, len(table), 100))
    assert recall(actual, np.array(table["embedding"].to_pylist())) >= 0.9


def test_recall_on_clustered_vectors_with_many_duplicates(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(60, 32))[rng.integers(60, size=9_000)]
    vectors += rng.normal(scale=0.2, size=vectors.shape)
    vectors[::3] = vectors[0]
    actual = search(spark, list(enumerate(vectors.tolist())), "vec_id % 10 = 0")
    assert len(actual) == 900 and recall(actual, vectors) >= 0.93
    assert actual[8_970] == [(n, 0.0) for n in range(0, 30, 3)]


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [(0, [1.0, 0.0]), (2, [1.0, 1.0]), (1, [1.0, -1.0]), (3, [4.0, 4.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [-inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        (None, [1.0, 0.0]),
        *((100 * n, vec) for n, vec in enumerate(invalid_vectors, 1)),
    ]
    assert search(spark, rows) == {0: [(1, 1.0), (2, 1.0), (3, 5.0)]}


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    assert search(spark, rows) == {}

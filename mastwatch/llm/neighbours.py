"""Approximate nearest neighbour search using shifted space-filling curves (Liao et al., 2001).

Vectors and queries are sorted together along several Hilbert curves with a range-partitioned sort.
A query's candidates are the rows in a window around it on each curve. Windows are searched in cells
of bounded size, and the results are merged and ranked by exact distance.

The required window size depends on the data, so it is estimated: brute-force search finds the true
neighbours of a sample of rows, and the smallest window that reaches the target recall is used.
Clustered vectors need narrow windows. Uniformly distributed high-dimensional vectors need windows
that together cover much of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.llm.batches import to_matrix, enumerate_groups, iter_key_groups
from mastwatch.llm.corpus import deduplicate_by_id, stored
from mastwatch.llm.hilbert import HilbertCurves
from mastwatch.operators.frames import extend, aggregate_by
from mastwatch.operators.joins import join_dimension
from mastwatch.operators.ranking import number_rows

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"
_DISTANCES_PER_BATCH = 2**20
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchSettings:
    """Settings for approximate nearest neighbour search.

    The search uses ``curves`` Hilbert curves, each with ``dimensions`` projected axes, fitted on
    ``sample_rows`` rows. Of those, ``probe_rows`` are used to estimate the search radius for the
    target ``recall``; the radius is at least ``min_reach`` rows. A task buffers at most
    ``cell_rows`` candidates at a time.
    """

    curves: int = 16
    dimensions: int = 12
    recall: float = 0.96
    sample_rows: int = 2_048
    probe_rows: int = 128
    min_reach: int = 64
    cell_rows: int = 8_192
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The output has
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact Euclidean distance in
    double precision. Ties are broken by the smaller id, and a query never matches its own id.

    A vector is dropped if it is null or all zeros, has a null or non-finite component, does not
    have the most common dimension, or has a null id. Rows are deduplicated by id.
    """
    vectors = _filter_valid_embeddings(vectors)
    queries = _filter_valid_embeddings(queries)
    (dim,) = vectors.selectExpr("mode(size(embedding), true)").first()
    if dim is None:
        return _rank_neighbours(
            vectors.sparkSession.createDataFrame([], _NEIGHBOUR_SCHEMA), k
        )
    # Among identical vectors, only the k + 1 smallest ids can appear in any query's top k.
    numbered = extend(
        vectors, copy="row_number() OVER (PARTITION BY embedding ORDER BY vec_id)"
    )
    points = extend(numbered.filter(f"copy <= {k + 1}").drop("copy"), is_query="false")
    points = points.unionByName(extend(queries, is_query="true"))
    points = stored(points.filter(f"size(embedding) = {dim}"))
    indexed = points.filter("NOT is_query")
    n_points = points.count()

    shuffled = indexed.orderBy(F.xxhash64("vec_id", F.lit(settings.seed)))
    sample = (
        shuffled.limit(settings.sample_rows).toArrow().combine_chunks().to_batches()[0]
    )
    curves = HilbertCurves.fit(
        to_matrix(sample["embedding"], dim),
        settings.curves,
        settings.dimensions,
        settings.seed,
    )
    positions = _compute_curve_positions(points, curves, n_points)
    ground_truth = _brute_force_search(indexed, sample.slice(0, settings.probe_rows), k)
    radius = max(
        _estimate_search_radius(positions, ground_truth, settings.recall),
        settings.min_reach,
        2 * k,
    )

    cell_size = min(radius // 2 + 1, settings.cell_rows)
    cell_range = f"greatest(place - {radius}, 0) DIV {cell_size}, (place + {radius}) DIV {cell_size}"
    cell_expr = (
        f"explode(if(is_query, sequence({cell_range}), array(place DIV {cell_size})))"
    )
    cell_points = extend(positions.join(points, ["vec_id", "is_query"]), cell=cell_expr)
    cell_points = cell_points.selectExpr(
        f"cell * {settings.curves} + curve AS cell", *points.columns
    )
    merged = aggregate_by(
        _search_cells(cell_points, k), ["query_id", "vec_id"], score="min(score)"
    )
    return _rank_neighbours(merged, k)


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    df = deduplicate_by_id(df, "embedding", key="vec_id")
    return df.filter(f"{is_finite} AND exists(embedding, x -> x != 0)")


def _compute_curve_positions(
    points: DataFrame, curves: HilbertCurves, n_points: int
) -> DataFrame:
    """Return each point's 0-based ``place`` on each ``curve``. Identical vectors are adjacent."""

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns("embedding")
            vectors = to_matrix(batch["embedding"], len(curves.centre))
            for curve, keys in enumerate(curves.keys(vectors)):
                with_curve = passthrough.append_column(
                    "curve", pa.repeat(curve, len(keys))
                )
                yield with_curve.append_column("key", pa.array(keys))

    keyed = extend(points, digest="xxhash64(embedding)").mapInArrow(
        add_keys, "vec_id long, is_query boolean, digest long, curve long, key long"
    )
    ranked = number_rows(
        stored(keyed), "place", "curve", "key", "digest", "is_query", "vec_id"
    )
    ranked = extend(ranked, place=f"(place - 1) % {n_points}")
    # Identical queries share the first one's position so they don't fill each other's windows.
    queries = ranked.filter("is_query")
    join_keys = ["curve", "digest"]
    first_positions = aggregate_by(queries, join_keys, place="min(place)")
    aligned_queries = join_dimension(
        queries.drop("place"), first_positions, join_keys, spread_by="vec_id"
    )
    return (
        ranked.filter("NOT is_query").unionByName(aligned_queries).drop("key", "digest")
    )


def _brute_force_search(
    indexed: DataFrame, probes: pa.RecordBatch, k: int
) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_k(probes, batch, k)

    return _rank_neighbours(indexed.mapInArrow(scan_partition, _NEIGHBOUR_SCHEMA), k)


def _estimate_search_radius(
    positions: DataFrame, ground_truth: DataFrame, recall: float
) -> int:
    """Return the ``recall`` quantile of the gap between true neighbours on their closest curve.

    ``ground_truth`` has at most ``probe_rows * k`` rows, which bounds the size of both broadcasts.
    """
    positions = positions.filter("NOT is_query")
    origins = positions.selectExpr("vec_id AS query_id", "curve", "place AS origin")
    pairs = origins.join(F.broadcast(stored(ground_truth)), "query_id")
    pairs = positions.join(F.broadcast(stored(pairs)), ["vec_id", "curve"])
    gaps = aggregate_by(pairs, ["query_id", "vec_id"], gap="min(abs(place - origin))")
    return gaps.selectExpr(f"nvl(ceil(percentile(gap, {recall})), 0)").first()[0]


def _search_cells(cell_points: DataFrame, k: int) -> DataFrame:
    """Find each query's top ``k`` per cell, buffering the candidates and streaming the queries."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates, current_cell = [], None
        for batch in batches:
            is_query = batch["is_query"].to_numpy(zero_copy_only=False)
            for group in iter_key_groups(
                batch, 2 * batch["cell"].to_numpy() + is_query
            ):
                if group["cell"][0].as_py() != current_cell:
                    candidates = []
                    current_cell = group["cell"][0].as_py()
                if not group["is_query"][0].as_py():
                    candidates.append(group)
                elif candidates:
                    yield from _find_top_k(group, pa.Table.from_batches(candidates), k)

    ordered = cell_points.repartition("cell").sortWithinPartitions("cell", "is_query")
    return ordered.mapInArrow(search_partition, _NEIGHBOUR_SCHEMA)


def _find_top_k(
    queries: pa.RecordBatch, candidates: pa.RecordBatch | pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``k`` nearest candidates for each query.

    A matrix product prefilters the candidates, with a margin for rounding error.
    """
    dim = len(candidates["embedding"][0])
    ids = candidates["vec_id"].to_numpy()
    vectors = to_matrix(candidates["embedding"], dim)
    squared_norms = np.square(vectors).sum(axis=1)
    chunk_size = max(_DISTANCES_PER_BATCH // len(ids), 1)
    kth = min(k, len(ids) - 1)
    for start in range(0, len(queries), chunk_size):
        chunk = queries.slice(start, chunk_size)
        query_ids = chunk["vec_id"].to_numpy()
        query_vectors = to_matrix(chunk["embedding"], dim)
        approx_scores = squared_norms - 2 * query_vectors @ vectors.T
        margin = _ROUNDING_TOLERANCE * (
            squared_norms + np.square(query_vectors).sum(axis=1, keepdims=True)
        )
        cutoff = np.partition(approx_scores + margin, kth, axis=1)[:, [kth]]
        query_idx, vec_idx = np.nonzero(
            (approx_scores - margin <= cutoff) & (query_ids[:, None] != ids)
        )
        scores = np.sqrt(
            np.square(query_vectors[query_idx] - vectors[vec_idx]).sum(axis=1)
        )
        order = np.lexsort((ids[vec_idx], scores, query_idx))
        top_k = order[enumerate_groups(np.bincount(query_idx))[1] < k]
        id_columns = {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": ids[vec_idx[top_k]],
        }
        yield pa.record_batch({**id_columns, "score": scores[top_k]})


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank"
    )
    return candidates.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )

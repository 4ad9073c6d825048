"""Isolation Forest (Liu, Ting and Zhou, ICDM 2008) with training and scoring on the executors.

Random splits isolate outliers in fewer steps than normal rows, so a short mean path length across
the trees indicates an anomaly.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.settings import ModelSettings

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The root is node 1 and the children of n are 2n and 2n + 1. Leaves have no feature or threshold.
NODE_SCHEMA = (
    "tree_id int, node_id int, depth int, feature int, threshold double, size int"
)
_NODE_FIELDS = [
    ("tree_id", "int32"),
    ("node_id", "int32"),
    ("depth", "int32"),
    ("feature", "int32"),
    ("threshold", "float64"),
    ("size", "int32"),
]

# Every executor holds the whole forest, whose size depends on the settings and not on the data.
MAX_NODES = 2**20

# Keep chunks small enough for their bitsets to fit in the CPU cache.
_SCORING_CHUNK_ROWS = 2_500


def average_path_length(size: int) -> float:
    """Return the expected number of additional splits needed to isolate one of ``size`` rows."""
    if size <= 2:
        return float(size == 2)
    return 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size


def grow_forest(df: DataFrame, row_count: int, settings: ModelSettings) -> pa.Table:
    """Train the forest on the ``features`` column and return its nodes.

    Rows are hashed by key into buckets (the ``hand`` column) of about twice the sample size, and
    each tree samples from one bucket. Only the buckets in use are shuffled. The result depends on
    the seed but not on the input partitioning.
    """
    sample_size = min(settings.sample_rows, row_count)
    if settings.trees * 2 ** (_depth_limit(sample_size) + 1) > MAX_NODES:
        raise ValueError(
            f"a forest may have at most {MAX_NODES} nodes; use fewer or smaller trees"
        )
    num_buckets = max(1, row_count // max(2 * sample_size, 256))
    num_used_buckets = min(num_buckets, settings.trees)
    bucketed = df.selectExpr(
        f"pmod(xxhash64(cell_id, event_ts, {settings.seed}), {num_buckets}) AS hand",
        "cell_id",
        "event_ts",
        "features",
    ).filter(f"hand < {num_used_buckets}")
    num_trees, seed = settings.trees, settings.seed

    def train_on_bucket(bucket: pa.Table) -> pa.Table:
        tree_ids = range(bucket["hand"][0].as_py(), num_trees, num_used_buckets)
        return _grow_trees(bucket, tree_ids, sample_size, seed)

    num_partitions = min(
        num_used_buckets, df.sparkSession.sparkContext.defaultParallelism
    )
    nodes = (
        bucketed.repartition(num_partitions, "hand")
        .groupBy("hand")
        .applyInArrow(train_on_bucket, NODE_SCHEMA)
    )
    return nodes.toArrow()


def with_raw_score(df: DataFrame, nodes: pa.Table) -> DataFrame:
    """Score each row's ``features``: near -1 for clear anomalies, -0.5 or above for normal rows."""
    scorer = _Scorer(nodes)

    @F.arrow_udf("double")
    def raw_score(features: pa.Array) -> pa.Array:
        chunks = np.array_split(
            _to_feature_matrix(features),
            math.ceil(len(features) / _SCORING_CHUNK_ROWS),
            1,
        )
        return pa.array(np.concatenate([scorer(chunk) for chunk in chunks]))

    return df.withColumn("raw_score", raw_score("features"))


def describe_trees(nodes: DataFrame) -> DataFrame:
    """Return the sample size, node count, leaf count and maximum depth of each tree."""
    return nodes.groupBy("tree_id").agg(
        F.expr("int(sum(size) FILTER (WHERE feature IS NULL)) AS sample_rows"),
        F.expr("int(count(*)) AS node_count"),
        F.expr("int(count_if(feature IS NULL)) AS leaf_count"),
        F.expr("max(depth) AS max_depth"),
    )


def _depth_limit(sample_size: int) -> int:
    return (sample_size - 1).bit_length()


def _to_feature_matrix(features: pa.StructArray) -> np.ndarray:
    """Convert a struct array to a matrix with one row per feature and one column per measurement."""
    return np.stack([np.asarray(column) for column in features.flatten()])


def _grow_trees(
    bucket: pa.Table, tree_ids: range, sample_size: int, seed: int
) -> pa.Table:
    sorted_rows = bucket.sort_by([("cell_id", "ascending"), ("event_ts", "ascending")])
    matrix = _to_feature_matrix(sorted_rows["features"].combine_chunks())
    nodes = []
    for tree_id in tree_ids:
        rng = np.random.default_rng([seed, tree_id])
        sample = matrix[:, rng.choice(bucket.num_rows, sample_size, replace=False)]
        nodes += [(tree_id, *node) for node in _grow_tree(sample, rng)]
    return pa.table(
        [list(column) for column in zip(*nodes)], schema=pa.schema(_NODE_FIELDS)
    )


def _grow_tree(sample: np.ndarray, rng: np.random.Generator) -> Iterator[tuple]:
    """Yield the nodes of one tree. Thresholds stay below the maximum value so no child is empty."""
    max_depth = _depth_limit(sample.shape[1])
    stack = [(1, 0, sample)]
    while stack:
        node_id, depth, node_samples = stack.pop()
        size = node_samples.shape[1]
        mins = node_samples.min(axis=1)
        maxs = node_samples.max(axis=1)
        splittable_features = np.flatnonzero(mins < maxs)
        if depth == max_depth or len(splittable_features) == 0:
            yield node_id, depth, None, None, size
            continue
        feature = int(splittable_features[rng.integers(len(splittable_features))])
        low, high = mins[feature], maxs[feature]
        fraction = rng.random()
        threshold = max(
            low, min(low * (1 - fraction) + high * fraction, np.nextafter(high, low))
        )
        yield node_id, depth, feature, float(threshold), size
        right_mask = node_samples[feature] > threshold
        stack.append((2 * node_id, depth + 1, node_samples[:, ~right_mask]))
        stack.append((2 * node_id + 1, depth + 1, node_samples[:, right_mask]))


class _Scorer:
    """Vectorized scorer that traverses all trees at once, tracking each node's rows in a bitset."""

    def __init__(self, nodes: pa.Table):
        sorted_nodes = nodes.sort_by(
            [(name, "ascending") for name in ("depth", "tree_id", "node_id")]
        )
        tree_id, node_id, depth, feature, threshold, size = (
            sorted_nodes[name].fill_null(-1).to_numpy() for name, _ in _NODE_FIELDS
        )
        splits = np.flatnonzero(feature >= 0)
        leaves = np.flatnonzero(feature < 0)
        max_depth = int(depth.max())

        # Index the split nodes and their thresholds by feature, in ascending threshold order.
        self._node_count, self._cuts = len(node_id), {}
        for feature_index in np.unique(feature[splits]):
            node_indices = np.flatnonzero(feature == feature_index)
            self._cuts[feature_index] = node_indices[
                np.argsort(threshold[node_indices])
            ], np.sort(threshold[node_indices])

        # For each level, store the split nodes, their parent branches, and tree IDs and offsets.
        self._levels = []
        node_keys = (tree_id.astype(np.int64) << 32) + node_id
        for level in range(max_depth):
            level_splits = splits[depth[splits] == level]
            parent_keys = (
                node_keys[self._levels[-1][0]] if level else node_keys[level_splits]
            )
            parents = np.searchsorted(
                parent_keys,
                node_keys[level_splits]
                - node_id[level_splits]
                + node_id[level_splits] // 2,
            )
            parent_branches = parents + len(parent_keys) * (node_id[level_splits] % 2)
            self._levels.append(
                (
                    level_splits,
                    parent_branches,
                    *np.unique(tree_id[level_splits], return_index=True),
                )
            )

        # Precompute normalized path lengths by tree and path code (one bit per level, 1 = right).
        avg_path_lengths = np.array(
            [average_path_length(num_rows) for num_rows in range(size.max() + 1)]
        )
        path_codes = (node_id << (max_depth - depth)) - 2**max_depth
        self._lengths = np.zeros((tree_id.max() + 1, 2**max_depth))
        self._lengths[tree_id[leaves], path_codes[leaves]] = (
            depth + avg_path_lengths[size]
        )[leaves]
        self._lengths /= max(avg_path_lengths[-1], 1.0)

    def __call__(self, matrix: np.ndarray) -> np.ndarray:
        num_rows, (num_trees, num_paths) = matrix.shape[1], self._lengths.shape
        left_masks = self._rows_going_left(matrix)
        path_codes = np.zeros((num_trees, num_rows), np.min_scalar_type(num_paths - 1))
        branch_rows = ~np.zeros((2 * num_trees, left_masks.shape[1]), np.uint64)
        for level_splits, parent_branches, tree_ids, tree_offsets in self._levels:
            node_rows = branch_rows[parent_branches]
            left_rows = node_rows & left_masks[level_splits]
            branch_rows = np.concatenate([left_rows, node_rows ^ left_rows])
            right_rows = np.bitwise_or.reduceat(
                branch_rows[len(level_splits) :], tree_offsets
            )
            path_codes += path_codes
            path_codes[tree_ids] += np.unpackbits(
                right_rows.view(np.uint8), 1, num_rows, "little"
            )
        total_length = sum(
            lengths.take(codes) for lengths, codes in zip(self._lengths, path_codes)
        )
        return -np.exp2(-total_length / num_trees)

    def _rows_going_left(self, matrix: np.ndarray) -> np.ndarray:
        """Return a bitset per split node of the rows at or below its threshold.

        Each feature's bitsets are built cumulatively in ascending threshold order.
        """
        word_index, bit_index = np.divmod(np.arange(matrix.shape[1]), 64)
        bit_masks = np.uint64(1) << bit_index.astype(np.uint64)
        num_words = word_index[-1] + 1
        left_masks = np.empty((self._node_count, num_words), np.uint64)
        for feature, (node_indices, thresholds) in self._cuts.items():
            bin_masks = np.zeros((len(node_indices) + 1) * num_words, np.uint64)
            np.add.at(
                bin_masks,
                np.searchsorted(thresholds, matrix[feature]) * num_words + word_index,
                bit_masks,
            )
            left_masks[node_indices] = np.cumsum(
                bin_masks.reshape(-1, num_words)[:-1], axis=0
            )
        return left_masks

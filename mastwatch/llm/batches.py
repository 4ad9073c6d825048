"""Vectorised text operations on Arrow batches: slicing, word splitting and hashing."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 3 * 2**20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping[str, Any]], schema: str
) -> DataFrame:
    """Apply ``func``, which returns arrays by column name, to a few megabytes of ``text`` at a time.

    A task's memory usage therefore depends on its longest text rather than its partition size.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                yield pa.RecordBatch.from_pydict(func(batch_slice), arrow_schema)

    return map_batches(df, process_partition, spark_schema)


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` and release unused worker memory when the task ends."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release freed memory to the operating system.

    Spark reuses its Python workers, and both Arrow and the C allocator retain freed memory. In a
    multi-stage job an executor would otherwise hold the sum of their peaks, even for idle workers.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_slices(
    batch: pa.RecordBatch, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive, evenly sized slices, each at most ``max_bytes`` of text plus one row."""
    end_offsets = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1)
    if len(end_offsets):
        num_slices = -(-end_offsets[-1] // max_bytes)
        yield from iter_key_groups(
            batch, (end_offsets - 1) * num_slices // end_offsets[-1]
        )


def iter_key_groups(
    batch: pa.RecordBatch, keys: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one slice of the batch for each run of consecutive equal ``keys``."""
    boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
    return (
        batch.slice(start, end - start)
        for start, end in pairwise(boundaries)
        if end > start
    )


class TokenizedTexts(NamedTuple):
    """Texts as dictionary-encoded words: text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word, computed once per distinct word."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return vocab_hashes[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. A null text has no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    offsets = word_lists.offsets.to_numpy()
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - empty_indices.searchsorted(offsets),
    )


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``values`` with a leading zero."""
    sums = np.cumsum(values)
    return np.concatenate([np.zeros(1, sums.dtype), sums])


def enumerate_groups(group_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group id and index within its group, given consecutive group sizes."""
    group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
    return group_ids, np.arange(len(group_ids)) - prefix_sums(group_sizes)[group_ids]


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects every output bit."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a signed 64-bit hash of the n-gram of ``width`` words at each index in ``starts``."""
    combined_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        combined_hashes *= GOLDEN_RATIO_64
        combined_hashes += word_hashes[offset:][starts]
    return mix_hash64(combined_hashes).view(np.int64)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert lists of ``width`` numbers to a float64 matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(-1, width)

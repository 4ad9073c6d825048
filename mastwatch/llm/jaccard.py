"""Exact Jaccard similarity self-join on word shingles, using signature trees.

A single tree over the whole corpus would prune nothing near its root, where every bit is set. Spark
therefore first partitions the documents into candidate groups (neighbourhoods), such that every
matching pair shares at least one, and splits those into tiles of bounded size. Each tile is
self-joined with a :class:`SignatureTree`.

Neighbourhoods come from prefix filtering (Chaudhuri et al., 2006): under any global shingle order,
two matching sets share a shingle in their prefixes. Each such shingle is keyed by the first
document that contains it, so near-duplicates are compared once or twice instead of once per
shingle. Frequent shingles sort last, which keeps boilerplate from grouping unrelated documents.

The only approximation is that shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from mastwatch.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    enumerate_groups,
    map_slices,
    release_memory,
    prefix_sums,
    split_words,
    window_hashes,
)
from mastwatch.llm.components import connected_components, with_component
from mastwatch.llm.corpus import deduplicate_by_id, stored
from mastwatch.llm.signature_tree import SignatureTree
from mastwatch.operators.frames import extend, aggregate_by
from mastwatch.operators.joins import join_facts, join_dimension

# A set of n shingles extends its minimum prefix by n // _SPARE_EVERY + _SPARE extra shingles.
_SPARE_EVERY, _SPARE = 16, 2


@dataclass(frozen=True)
class JoinSettings:
    """Similarity threshold and tuning options for the Jaccard join.

    Two documents match if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``percent`` percent.

    The other settings only affect performance. A tile holds two blocks, each of about
    ``block_documents`` documents or ``block_shingles`` shingles. At most ``max_frequent`` frequent
    shingles are broadcast.
    """

    width: int = 5
    percent: int = 75
    block_documents: int = 256
    block_shingles: int = 2**18
    max_frequent: int = 2**18

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing."""
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that one shorter than the shingle width still yields a single shingle.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    row, position = enumerate_groups(counts)
    hashes = window_hashes(
        padded, words.offsets[row] + row * (width - 1) + position, width
    )
    sorted_hashes = map(np.sort, np.split(hashes, prefix_sums(counts)[1:-1]))
    return [np.concatenate([h[:1], h[1:][h[1:] != h[:-1]]]) for h in sorted_hashes]


class JaccardJoin:
    """Jaccard self-join of a DataFrame with ``doc_id`` and ``text`` columns.

    A text shorter than the shingle width yields one shingle containing all its words. A null or
    blank text has no shingles and matches nothing. Rows with a null id are dropped, the rest are
    deduplicated by id, and other columns are ignored.
    """

    def __init__(self, docs: DataFrame, settings: JoinSettings = JoinSettings()):
        self.docs = deduplicate_by_id(docs, "text")
        self.settings = settings

    @cached_property
    def members(self) -> DataFrame:
        """Each document's ``doc_id``, ``n_shingles`` and ``representative``.

        The representative is the smallest id with an identical shingle set.
        """
        sets = self._profiles.select("doc_id", "n_shingles", "digest")
        groups = aggregate_by(sets, ["digest"], first="min(doc_id)", copies="count(*)")
        duplicates = stored(groups.where("copies > 1").drop("copies"))
        joined = join_dimension(
            sets, duplicates, ["digest"], "left", spread_by="doc_id"
        )
        representative = (
            "if(n_shingles = 0, doc_id, coalesce(first, doc_id)) AS representative"
        )
        return stored(joined.selectExpr("doc_id", "n_shingles", representative))

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives.

        Columns: ``doc_a`` < ``doc_b``, ``n_shared`` and ``n_union``. A cluster of distinct but
        similar texts yields a quadratic number of pairs; :meth:`classes` avoids enumerating them.
        """
        width = self.settings.width
        percent = self.settings.percent

        def find_pairs(tile: pa.Table) -> pa.Table:
            ids, sets = _read_tile(tile, width)
            sizes = np.array([len(s) for s in sets])
            matches = np.array(
                list(SignatureTree(sets, percent).links()), np.int64
            ).reshape(-1, 3)
            (a, b), n_shared = np.sort(matches[:, :2]).T, matches[:, 2].copy()
            n_union = sizes[a] + sizes[b] - n_shared
            return pa.table(
                dict(doc_a=ids[a], doc_b=ids[b], n_shared=n_shared, n_union=n_union)
            )

        tiles = _build_unresolved_pair_tiles(
            extend(self._neighbourhoods, settled="false")
        )
        schema = "doc_a long, doc_b long, n_shared long, n_union long"
        return self._join_tiles(tiles, find_pairs, schema).distinct()

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the component's smallest id.

        The first pass joins each block of a neighbourhood with one other block, which connects a
        large near-duplicate cluster in linear time. The second pass checks every pair that could
        still merge two components.
        """
        components = connected_components(
            self._connect(_build_tree_tiles(self._neighbourhoods))
        )
        large_groups = self._neighbourhoods.where("n_blocks > 2")
        if not large_groups.isEmpty():
            flagged = _mark_largest_component(
                with_component(large_groups, components, "doc_id", "component")
            )
            extra_edges = self._connect(_build_unresolved_pair_tiles(flagged))
            components = connected_components(components.union(extra_edges))
        labelled = with_component(
            self.members, components, "representative", "component_id"
        )
        return labelled.drop("representative")

    @cached_property
    def _profiles(self) -> DataFrame:
        """Each shingle set's size and digest, plus document counts for repeated shingles.

        A shingle repeated within a slice is reported on the first document there that contains it.
        """
        width = self.settings.width

        def profile_batch(batch: pa.RecordBatch) -> dict:
            batch = batch.sort_by("doc_id")
            sets = build_shingle_sets(batch["text"], width)
            sizes = np.array([len(s) for s in sets])
            shingles = np.concatenate(sets)
            ordered = np.sort(shingles)
            repeated, n_repeats = np.unique(
                ordered[1:][np.diff(ordered) == 0], return_counts=True
            )
            codes = pd.Index(repeated).get_indexer(shingles)
            repeated_idx = np.flatnonzero(codes >= 0)
            first_idx = repeated_idx[~pd.Index(codes[repeated_idx]).duplicated()]
            offsets = first_idx.searchsorted(prefix_sums(sizes))
            return {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "shingle": to_list_array(shingles[first_idx], offsets),
                "holders": to_list_array(n_repeats[codes[first_idx]] + 1, offsets),
            }

        schema = "doc_id long, n_shingles long, digest binary, shingle array<long>"
        return stored(
            map_slices(self.docs, profile_batch, f"{schema}, holders array<long>")
        )

    def _frequent_shingles(self) -> pd.DataFrame:
        """Return a lookup table of frequent shingles, indexed by ``shingle``.

        ``level`` is the log2 frequency bucket, starting at 1, and ``home`` is the neighbourhood key.
        """
        slice_counts = self._profiles.selectExpr(
            "doc_id", "inline(arrays_zip(shingle, holders))"
        )
        frequencies = stored(
            aggregate_by(
                slice_counts,
                ["shingle"],
                level="tinyint(log2(sum(holders)))",
                home="min(doc_id)",
            )
        )
        levels = sorted(frequencies.groupBy("level").count().collect(), reverse=True)
        totals = accumulate(size for _, size in levels)
        over_limit = [
            row.level
            for row, n in zip(levels, totals)
            if n > self.settings.max_frequent
        ]
        frequent = frequencies.where(f"level > {max(over_limit, default=0)}")
        return frequent.toArrow().to_pandas().set_index("shingle")

    def _postings(self) -> DataFrame:
        """Return a row per prefix shingle of each set. Only frequent shingles have a ``home``."""
        width = self.settings.width
        percent = self.settings.percent
        frequent_broadcast = self.docs.sparkSession.sparkContext.broadcast(
            self._frequent_shingles()
        )

        def build_postings(batch: pa.RecordBatch) -> dict:
            frequent = frequent_broadcast.value
            sets = build_shingle_sets(batch["text"], width)
            sizes = np.array([len(s) for s in sets])
            shingles = np.concatenate(sets)
            row, position = enumerate_groups(sizes)
            frequent_idx = frequent.index.get_indexer(shingles)
            levels = np.append(frequent["level"].to_numpy(), 0)[frequent_idx]
            prefix_len = (
                sizes * (100 - percent) // 100 + 1 + sizes // _SPARE_EVERY + _SPARE
            )
            prefix_idx = np.argsort(row * 64 + levels, kind="stable")[
                position < prefix_len[row]
            ]
            group_keys = np.append(frequent["home"].to_numpy(), 0)[
                frequent_idx[prefix_idx]
            ]
            return {
                "doc_id": batch["doc_id"].to_numpy()[row[prefix_idx]],
                "shingle": shingles[prefix_idx],
                "home": pa.array(group_keys, mask=frequent_idx[prefix_idx] < 0),
            }

        return map_slices(
            self.docs, build_postings, "shingle long, doc_id long, home long"
        )

    @cached_property
    def _neighbourhoods(self) -> DataFrame:
        """One row per neighbourhood (``home``) and representative, with its ``load`` in blocks."""
        # Salt frequent shingles to avoid skew. Their neighbourhood key is already known, so their
        # rows need not share a partition.
        postings = extend(self._postings(), salt="nvl2(home, doc_id, NULL)")
        window = "OVER (PARTITION BY shingle, salt)"
        key_expr = f"coalesce(home, if(count(*) {window} > 1, min(doc_id) {window}, NULL)) AS home"
        assigned = postings.selectExpr("doc_id", key_expr).where("home IS NOT NULL")
        memberships = aggregate_by(assigned, ["doc_id", "home"], n="count(*)")
        memberships = memberships.join(
            self.members.where("doc_id = representative"), "doc_id"
        )

        # Matching sets share more prefix shingles than the smaller set has extra ones. Each set can
        # therefore drop half that many, which prunes neighbourhoods it joined by chance overlap.
        overlap = f"((n_shingles * {self.settings.percent} + 99) DIV 100)"
        slack = f"least({overlap} - 1, {overlap} DIV {_SPARE_EVERY} + {_SPARE}) DIV 2"
        block_fractions = f"1 / {self.settings.block_documents}, n_shingles / {self.settings.block_shingles}"
        memberships = extend(
            memberships,
            stays=f"sum(n) OVER (PARTITION BY doc_id ORDER BY n, home) > {slack}",
            load=f"CAST(greatest({block_fractions}) AS decimal(18, 9))",
        )
        memberships = stored(
            memberships.where("stays").select("home", "doc_id", "load")
        )
        sizes = aggregate_by(
            memberships, ["home"], size="count(*)", n_blocks="bigint(ceil(sum(load)))"
        )
        sizes = stored(sizes.where("size > 1").drop("size"))
        return stored(join_dimension(memberships, sizes, ["home"], spread_by="doc_id"))

    @cached_property
    def _candidate_texts(self) -> DataFrame:
        texts = join_facts(self.docs, self._neighbourhoods, ["doc_id"], "left_semi")
        return stored(texts)

    def _join_tiles(
        self, tiles: DataFrame, join_fn: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``join_fn`` to each tile and its texts. Only large tiles need a memory release."""

        def process_tile(tile: pa.Table) -> pa.Table:
            result = join_fn(tile)
            if tile.nbytes > SLICE_BYTES // 8:
                release_memory()
            return result

        with_texts = join_facts(tiles, self._candidate_texts, ["doc_id"])
        return with_texts.groupBy("home", "tile").applyInArrow(process_tile, schema)

    def _connect(self, tiles: DataFrame) -> DataFrame:
        """Return node-to-root edges for the connected components within each tile."""
        width = self.settings.width
        percent = self.settings.percent

        def find_edges(tile: pa.Table) -> pa.Table:
            ids, sets = _read_tile(tile, width)
            roots = ids[SignatureTree(sets, percent).components()]
            return pa.table({"node": ids[roots != ids], "root": roots[roots != ids]})

        return self._join_tiles(tiles, find_edges, "node long, root long")


def _read_tile(tile: pa.Table, width: int) -> tuple[np.ndarray, list[np.ndarray]]:
    tile = tile.sort_by("doc_id")
    return tile["doc_id"].to_numpy(), build_shingle_sets(
        tile["text"].combine_chunks(), width
    )


def _build_tree_tiles(df: DataFrame) -> DataFrame:
    """Tile each neighbourhood so that tile ``t`` holds block ``t`` and its binary-heap parent."""
    df = extend(df, block="pmod(xxhash64(doc_id, home), n_blocks)")
    tiles_expr = (
        "filter(array(block, 2 * block + 1, 2 * block + 2), tile -> tile < n_blocks)"
    )
    return df.selectExpr("doc_id", "home", f"explode({tiles_expr}) AS tile")


def _mark_largest_component(df: DataFrame) -> DataFrame:
    """Flag each neighbourhood's largest ``component`` as ``settled``: it is already connected."""
    loads = aggregate_by(df, ["home", "component"], load="sum(load)")
    largest = aggregate_by(
        loads, ["home"], largest="max_by(component, struct(load, component))"
    )
    joined = join_dimension(df, stored(largest), ["home"], spread_by="doc_id")
    return stored(
        joined.selectExpr("home", "doc_id", "load", "component = largest AS settled")
    )


def _build_unresolved_pair_tiles(df: DataFrame) -> DataFrame:
    """Build tiles covering every pair of rows in a neighbourhood, unless both are ``settled``."""
    sizes = aggregate_by(
        df,
        ["home"],
        n_open="bigint(ceil(sum(if(settled, 0, load))))",
        n_settled="bigint(ceil(sum(if(settled, load, 0))))",
    )
    hash_expr = "xxhash64(doc_id, home)"
    df = extend(
        join_dimension(
            df, stored(sizes.where("n_open > 0")), ["home"], spread_by="doc_id"
        ),
        block=f"if(settled, n_open + pmod({hash_expr}, n_settled), pmod({hash_expr}, n_open))",
    )
    df = extend(
        df, other="explode(sequence(0, n_open - 1 + if(settled, 0, n_settled)))"
    )
    tile_expr = (
        "least(block, other) * (n_open + n_settled) + greatest(block, other) AS tile"
    )
    return df.where("block != other OR n_open + n_settled = 1").selectExpr(
        "doc_id", "home", tile_expr
    )

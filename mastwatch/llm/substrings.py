"""Substring deduplication using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences give every residue. So
wherever two identical passages start, both reach a covered position at the same offset within one
period (Burkhardt and Kärkkäinen, 2003). It is therefore enough to hash short anchors at the covered
positions: identical windows always contain an identical, aligned anchor.

Only anchors that occur more than once are expanded to the windows that contain them. Windows are
grouped by hash rather than compared pairwise, so the cost of a passage is linear in its occurrences.
Exact duplicates of an earlier document skip anchor extraction. Anchors and windows are compared by
64-bit hashes; nothing else is approximate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from mastwatch.llm.batches import (
    enumerate_groups,
    map_slices,
    split_words,
    window_hashes,
)
from mastwatch.llm.corpus import deduplicate_by_id, stored
from mastwatch.operators.frames import extend, aggregate_by
from mastwatch.operators.joins import join_dimension


@dataclass(frozen=True)
class DifferenceCover:
    """Anchor positions (``residues`` modulo ``period``) used to match passages of ``window`` words."""

    window: int = 20
    period: int = 13
    residues: tuple[int, ...] = (0, 1, 3, 9)

    def __post_init__(self) -> None:
        differences = {
            (a - b) % self.period for a in self.residues for b in self.residues
        }
        if len(differences) < self.period:
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )
        if self.period > self.window:
            raise ValueError("the period must not exceed the window")

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1


def remove_repeated_passages(
    docs: DataFrame, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Remove every window of words that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower position in the same document.
    Windows are matched against the original input. Returns ``doc_id``, the remaining ``text`` with
    its whitespace preserved, ``n_words``, ``n_removed`` and ``removed``, the ranges of removed word
    positions (zero-based, ``end`` exclusive).

    Null text stays null and counts as zero words; text shorter than a window is never changed. Rows
    with a null id are dropped, ids are deduplicated, and other columns are ignored.
    """
    docs = deduplicate_by_id(docs, "text")
    exact_duplicates = _find_exact_duplicates(docs)
    anchors = _extract_anchors(
        docs.join(exact_duplicates, "doc_id", "left_anti"), cover
    )
    anchors = _with_aggregate_by_hash(anchors, "n", "count(*)")
    repeated_anchors = _collect_positions_by_document(
        anchors.where("has_twin OR n > 1")
    )
    windows = _expand_anchors_to_windows(docs.join(repeated_anchors, "doc_id"), cover)
    windows = _with_aggregate_by_hash(windows, "first_doc", "min(doc_id)")
    repeated_windows = _collect_positions_by_document(
        windows.where("is_later OR doc_id > first_doc")
    )

    def deduplicate_batch(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        rows = [
            _remove_windows(text, positions.values, is_duplicate, cover.window)
            for text, positions, is_duplicate in zip(
                texts, batch["places"], batch["is_copy"].to_pylist()
            )
        ]
        columns = ("text", "n_words", "n_removed", "removed")
        return {"doc_id": batch["doc_id"], **dict(zip(columns, zip(*rows)))}

    schema = """doc_id long, text string, n_words long, n_removed long,
        removed array<struct<start: int, end: int>>"""
    marked_docs = docs.join(repeated_windows, "doc_id", "left").join(
        exact_duplicates, "doc_id", "left"
    )
    return map_slices(marked_docs, deduplicate_batch, schema)


def _find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find documents whose full text matches that of a document with a smaller id."""
    digests = stored(docs.selectExpr("doc_id", "unhex(md5(text)) AS digest"))
    groups = aggregate_by(digests, ["digest"], first_doc="min(doc_id)", n="count(*)")
    duplicates = join_dimension(
        digests, stored(groups.where("n > 1")), ["digest"], spread_by="doc_id"
    )
    return stored(
        duplicates.where("doc_id > first_doc").selectExpr("doc_id", "true AS is_copy")
    )


def _with_aggregate_by_hash(df: DataFrame, output_col: str, agg_expr: str) -> DataFrame:
    """Add a per-hash window aggregate over the first occurrences of the hash in each slice.

    Later occurrences are known duplicates and are salted by document id, so even a heavily skewed
    hash sends only one row per slice to its unsalted partition.
    """
    salted = extend(df, salt="if(is_later, doc_id, NULL)")
    return extend(salted, **{output_col: f"{agg_expr} OVER (PARTITION BY hash, salt)"})


def _sort_deterministically(docs: DataFrame) -> DataFrame:
    """Sort within partitions so a retried task produces the same slices for any input order.

    A row's shuffle partition depends on whether it is the first of its hash in the slice. If that
    changed after executor loss, the row could be routed to an already finished task and be lost.
    """
    return docs.sortWithinPartitions("doc_id")


def _collect_positions_by_document(df: DataFrame) -> DataFrame:
    return aggregate_by(df, ["doc_id"], places="collect_list(place)")


def _extract_anchors(docs: DataFrame, cover: DifferenceCover) -> DataFrame:
    """Hash the anchors at covered positions. ``has_twin`` marks duplicates within a slice."""
    is_covered = np.isin(np.arange(cover.period), np.mod(cover.residues, cover.period))

    def hash_anchors(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"])
        position_counts = np.where(
            words.counts >= cover.window, words.counts - cover.anchor_words + 1, 0
        )
        row_idx, positions = enumerate_groups(position_counts)
        mask = is_covered[positions % cover.period]
        row_idx = row_idx[mask]
        positions = positions[mask]
        hashes = window_hashes(
            words.hashes(), words.offsets[row_idx] + positions, cover.anchor_words
        )
        return {
            "doc_id": batch["doc_id"].to_numpy()[row_idx],
            "hash": hashes,
            "place": positions,
            "is_later": pd.Index(hashes).duplicated(),
            "has_twin": pd.Index(hashes).duplicated(keep=False),
        }

    schema = "doc_id long, hash long, place int, is_later boolean, has_twin boolean"
    return map_slices(_sort_deterministically(docs), hash_anchors, schema)


def _expand_anchors_to_windows(
    anchored: DataFrame, cover: DifferenceCover
) -> DataFrame:
    """Hash every window that contains an anchor, given the anchor start positions in ``places``."""

    def expand_anchors(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"])
        row_idx = enumerate_groups(batch["places"].value_lengths().to_numpy())[0]
        anchors = batch["places"].flatten().to_numpy()
        first_starts = words.offsets[row_idx] + np.maximum(
            anchors - cover.period + 1, 0
        )
        last_starts = words.offsets[row_idx] + np.minimum(
            anchors, words.counts[row_idx] - cover.window
        )
        size = len(words.codes) + 1
        deltas = np.bincount(first_starts, minlength=size) - np.bincount(
            last_starts + 1, minlength=size
        )
        starts = np.flatnonzero(np.cumsum(deltas))
        row_idx = words.offsets.searchsorted(starts, side="right") - 1
        hashes = window_hashes(words.hashes(), starts, cover.window)
        return {
            "doc_id": batch["doc_id"].to_numpy()[row_idx],
            "hash": hashes,
            "place": starts - words.offsets[row_idx],
            "is_later": pd.Index(hashes).duplicated(),
        }

    schema = "doc_id long, hash long, place int, is_later boolean"
    return map_slices(_sort_deterministically(anchored), expand_anchors, schema)


def _remove_windows(
    text: bytes | None,
    window_starts: pa.Array | None,
    is_duplicate: bool | None,
    window: int,
) -> tuple:
    """Remove the given windows and return ``(text, n_words, n_removed, removed_ranges)``."""
    if text is None:
        return None, 0, 0, []
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    if is_duplicate and len(word_starts) >= window:
        window_starts = pa.array(np.arange(len(word_starts) - window + 1))
    if window_starts is None:
        return text, len(word_starts), 0, []
    positions = np.sort(window_starts.to_numpy())
    gaps = np.diff(positions) > window
    starts = positions[np.append(True, gaps)]
    ends = positions[np.append(gaps, True)] + window
    byte_offsets = np.append(word_starts, len(text))
    retained_ranges = zip([0, *byte_offsets[ends]], [*byte_offsets[starts], len(text)])
    remaining_text = b"".join(text[start:end] for start, end in retained_ranges)
    removed_ranges = list(zip(starts.tolist(), ends.tolist()))
    return remaining_text, len(word_starts), int((ends - starts).sum()), removed_ranges

"""Scan text for secrets and link the parts of multipart credentials.

Some strings are identifiable as secrets on their own. Others, such as a short password, a
random-looking token, a username or a host, are common, and are only sensitive near the rest of a
credential. These weak candidates are interval-joined to their complementary parts within the same
document and scope, and are reported only if there is a match.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.llm.batches import map_slices
from mastwatch.llm.corpus import deduplicate_by_id, stored
from mastwatch.operators.frames import extend, aggregate_by


class Detector(NamedTuple):
    """Detects a credential part: the last group of ``pattern``, if ``shape`` matches at its start."""

    kind: str
    pattern: str
    shape: str = ""


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_SCHEME = r"\b[a-z][a-z0-9+]{1,15}://"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?"
_USER_KEYS = r"user(?:_?name)?|login|(?:client|account|app)_?s?id"

# Each pattern is matched left to right, without overlaps.
DETECTORS = (
    Detector(
        "assign",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)",
        ".{12}",
    ),
    Detector("access", r"AKIA[A-Z0-9]+", ".{18}"),
    Detector("hex", r"[0-9a-f]{16,}"),
    Detector(
        "password",
        rf"""(?i)(?:pass(?:word|wd|phrase)|pwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([^\x00-\x20"',;]+)""",
        r"(?![$<{*%]).{4}",
    ),
    Detector("password", rf"{_SCHEME}[\w.%-]+:([^\x00-\x20@/]+)@", r"(?![$<{*])"),
    Detector("opaque", r"[A-Za-z0-9+/_-]{24,}", r"(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"),
    Detector("user", rf"(?i)(?:{_USER_KEYS}){_ASSIGNMENT_OPERATOR}([\w.@-]{{2,}})"),
    Detector("user", rf"{_SCHEME}([\w.%-]+):[^\x00-\x20@/]+@"),
    Detector("endpoint", rf"{_SCHEME}(?:[^\x00-\x20@/]+@)?({_HOST})"),
    Detector(
        "endpoint",
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}(?:{_SCHEME})?({_HOST})",
    ),
)

# Kinds that are always reported.
STRONG_KINDS = ("assign", "access", "hex")

# Maps each weak kind to the kinds that confirm it as part of a credential when found nearby.
COMPLEMENTS = {
    "password": ("access", "user", "endpoint"),
    "opaque": ("access", "user"),
    "user": ("assign", "hex", "password", "opaque"),
    "endpoint": ("assign", "access", "password"),
}

# A scope ends at a blank line or before a section heading such as [profile].
_SCOPE_BREAK = r"\n[ \t\r]*(?=\n|\[[^\]\n]{1,80}\][ \t\r]*\n)"
_PART_COLUMNS = ("doc_id", "scope", "kind", "match_start", "start", "end")


def find_secrets(
    docs_df: DataFrame, *, max_distance: int = 200, with_keys: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``spans``: each finding's ``start``, ``end`` (exclusive) and ``kind``.

    Offsets are in code points. An ``assign`` span covers only the value, which suits redaction, or
    the whole match including its keyword if ``with_keys`` is set. A weak candidate needs a
    non-overlapping complement in its scope whose value is at most ``max_distance`` characters away.
    Spans are sorted by start, then by kind in ``DETECTORS`` order. A null or empty text has none.
    Rows with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    docs_df = deduplicate_by_id(docs_df, "text")
    schema = "doc_id long, scope int, kind string, match_start int, start int, end int"
    parts_df = stored(map_slices(docs_df, _find_parts, schema))
    strong_df = parts_df.filter(F.col("kind").isin(*STRONG_KINDS))
    if with_keys:
        strong_df = extend(strong_df, start="match_start")
    findings_df = strong_df.unionByName(
        _filter_linked_candidates(parts_df, max_distance)
    )
    kind_order = F.lit([*STRONG_KINDS, *COMPLEMENTS])
    ranked_df = findings_df.withColumn(
        "rank", F.array_position(kind_order, F.col("kind"))
    )
    sorted_spans_expr = "sort_array(collect_list(struct(start, rank, end, kind)))"
    span_expr = "named_struct('start', s.start, 'end', s.end, 'kind', s.kind)"
    spans_df = aggregate_by(
        ranked_df, ["doc_id"], spans=f"transform({sorted_spans_expr}, s -> {span_expr})"
    )
    return extend(
        docs_df.select("doc_id").join(spans_df, "doc_id", "left"),
        spans="nvl(spans, array())",
    )


def redact(
    docs_df: DataFrame, findings_df: DataFrame, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Return ``doc_id`` and ``text``, replacing :func:`find_secrets` spans with ``placeholder``."""

    def redact_text(text: str | None, spans: list[dict] | None) -> str | None:
        segments, cursor = [], 0
        for span in spans or ():
            if span["start"] >= cursor:
                segments += [text[cursor : span["start"]], placeholder]
            cursor = max(cursor, span["end"])
        return "".join([*segments, text[cursor:]]) if segments else text

    def redact_batch(batch: pa.RecordBatch) -> dict:
        texts = map(redact_text, batch["text"].to_pylist(), batch["spans"].to_pylist())
        return {"doc_id": batch["doc_id"], "text": list(texts)}

    joined_df = deduplicate_by_id(docs_df, "text").join(
        findings_df.select("doc_id", "spans"), "doc_id", "left"
    )
    return map_slices(joined_df, redact_batch, "doc_id long, text string")


def _filter_linked_candidates(parts_df: DataFrame, max_distance: int) -> DataFrame:
    """Return the weak candidates that have a complementary part nearby.

    The interval join is an equi-join on bins of about ``max_distance`` characters. A bin holds only
    a few parts, so it runs in linear time even for a file that contains only credentials.
    """
    bin_size = max_distance + 1
    complements_map = F.create_map(
        *(F.lit(x) for k, v in COMPLEMENTS.items() for x in (k, list(v)))
    )
    weak_df = parts_df.withColumn(
        "wanted", F.explode(F.try_element_at(complements_map, F.col("kind")))
    )
    weak_df = extend(
        weak_df, cell=f"explode(sequence(start DIV {bin_size}, end DIV {bin_size}))"
    )
    complements_df = parts_df.selectExpr(
        "doc_id",
        "scope",
        "kind AS wanted",
        "start AS other_start",
        "end AS other_end",
        f"explode(sequence((start - {max_distance}) DIV {bin_size}, (end + {max_distance}L) DIV {bin_size})) AS cell",
    )
    pairs_df = weak_df.join(complements_df, ["doc_id", "scope", "wanted", "cell"])
    linked_df = pairs_df.filter(
        f"greatest(other_start - end, start - other_end) BETWEEN 0 AND {max_distance}"
    )
    return linked_df.select(*_PART_COLUMNS).distinct()


def _find_parts(batch: pa.RecordBatch) -> dict:
    """Locate credential parts in a batch, prefiltering texts with Arrow's linear-time regex engine."""
    texts = batch["text"].fill_null("")
    match_mask = np.array(
        [pc.match_substring_regex(texts, detector.pattern) for detector in DETECTORS]
    )
    parts = [
        (batch["doc_id"][row].as_py(), *part)
        for row in np.flatnonzero(match_mask.any(axis=0))
        for part in _iter_text_parts(
            texts[row].as_py(), np.flatnonzero(match_mask[:, row])
        )
    ]
    return {
        name: [part[index] for part in parts]
        for index, name in enumerate(_PART_COLUMNS)
    }


def _iter_text_parts(
    text: str, detector_indices: np.ndarray
) -> Iterator[tuple[int, str, int, int, int]]:
    scope_boundaries = [match.end() for match in re.finditer(_SCOPE_BREAK, text)]
    seen_spans = set()
    for kind, pattern, value_pattern in (
        DETECTORS[index] for index in detector_indices
    ):
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = span = match.span(match.re.groups)
            if re.match(value_pattern, text[start:end]) and (
                kind in STRONG_KINDS or span not in seen_spans
            ):
                seen_spans.add(span)
                yield bisect_right(
                    scope_boundaries, start
                ), kind, match.start(), start, end

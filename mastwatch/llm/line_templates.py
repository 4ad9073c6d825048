"""Boilerplate line removal using a log-template tree.

As in log parsing (He et al., 2017), each line is routed through a fixed-depth tree, first by token
count and then by leading tokens. Tokens that look like values, such as numbers, email addresses and
URLs, are masked as wildcards up front. Lines in the same leaf share a template if enough of their
remaining tokens match.

A log parser finds these templates by scanning a leaf's lines sequentially, which is order-dependent
and requires the whole leaf in one task. Here the rest of each line is split into four fields, and
the line emits every candidate template that treats two of them as variable. Counting documents per
template is then an ordinary aggregation, regardless of leaf size. Templates are compared by a
64-bit hash.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mastwatch.llm.batches import (
    GOLDEN_RATIO_64,
    enumerate_groups,
    map_slices,
    prefix_sums,
    mix_hash64,
    split_words,
)
from mastwatch.llm.corpus import deduplicate_by_id, stored
from mastwatch.operators.frames import with_columns_no_pushdown, aggregate_by
from mastwatch.operators.joins import join_dimension

_FIELDS, _VARIABLE_FIELDS = 4, 2


@dataclass(frozen=True)
class TemplateTree:
    """Rules for extracting templates from lines.

    The first ``depth`` tokens select the leaf, and tokens that contain ``value_pattern`` are
    wildcards. A template must keep at least a ``similarity`` fraction of the line's tokens constant,
    and at least ``min_constants`` tokens if it has variable fields. A line with no such template
    only matches lines with identical tokens.
    """

    depth: int = 2
    similarity: float = 0.5
    min_constants: int = 5
    value_pattern: str = r"[0-9@]|://"

    def templates(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of line indices and template hashes, skipping blank lines."""
        words = split_words(lines)
        counts, starts = words.counts, words.offsets[:-1]
        is_value = pc.match_substring_regex(words.vocabulary, self.value_pattern)
        is_constant = ~is_value.to_numpy(zero_copy_only=False)[words.codes]
        positions = enumerate_groups(counts)[1].astype(np.uint64)
        token_hashes = mix_hash64(words.hashes() + positions * GOLDEN_RATIO_64)

        n_leading = np.minimum(counts, self.depth)
        offsets = (
            n_leading
            + (counts - n_leading) * np.arange(_FIELDS + 1)[:, None] // _FIELDS
        )
        boundaries = np.vstack([starts, starts + offsets])
        hashes = np.diff(prefix_sums(token_hashes * is_constant)[boundaries], axis=0)
        n_constants = np.diff(prefix_sums(is_constant)[boundaries], axis=0)
        leaf_hash = mix_hash64(counts) + hashes[0]

        n_required = np.maximum(self.similarity * counts, 1)
        fixed_fields = list(
            combinations(range(1, _FIELDS + 1), _FIELDS - _VARIABLE_FIELDS)
        )
        partial_hashes = leaf_hash + hashes[fixed_fields, :].sum(axis=1)
        n_retained = n_constants[0] + n_constants[fixed_fields, :].sum(axis=1)
        is_valid = n_retained >= np.maximum(n_required, self.min_constants)
        literal_hash = mix_hash64(counts) + np.diff(
            prefix_sums(token_hashes)[words.offsets]
        )
        full_hash = np.where(
            n_constants.sum(axis=0) >= n_required,
            leaf_hash + hashes[1:].sum(axis=0),
            literal_hash,
        )
        mask = np.vstack([is_valid, ~is_valid.any(axis=0) & (counts > 0)]).T
        return mask.nonzero()[0], np.vstack([partial_hashes, full_hash]).T[mask].view(
            np.int64
        )


def drop_template_lines(
    docs: DataFrame,
    *passthrough_cols: str,
    tree: TemplateTree = TemplateTree(),
    min_documents: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Remove the lines whose template occurs in at least ``min_documents`` documents.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_dropped`` and ``passthrough_cols``.
    With ``keep_first``, each template is kept in the document with the smallest id, so that a
    widely duplicated article is not removed entirely.

    Text is split on line feeds. Blank lines are kept, as are lines that repeat only within one
    document. A null text stays null and has no lines. Rows with a null id are dropped, the rest are
    deduplicated by id, and other columns are ignored.
    """
    docs = deduplicate_by_id(docs, "text", *passthrough_cols)
    candidates = stored(_generate_candidate_templates(docs, tree))
    doc_counts = aggregate_by(
        candidates.where("is_new"),
        ["template"],
        n_documents="count(*)",
        first_doc="min(doc_id)",
    )
    frequent = stored(
        doc_counts.where(f"n_documents >= {min_documents}").drop("n_documents")
    )
    matches = join_dimension(candidates, frequent, ["template"], spread_by="doc_id")
    if keep_first:
        matches = matches.where("doc_id > first_doc")
    flagged = docs.join(
        aggregate_by(matches, ["doc_id"], _dropped="collect_set(line)"),
        "doc_id",
        "left",
    )
    remaining = "transform(array_except(sequence(0, size(_lines) - 1), _dropped), i -> _lines[i])"
    return with_columns_no_pushdown(flagged, _lines=r"split(text, '\n')").selectExpr(
        "doc_id",
        rf"if(_dropped IS NULL, text, array_join({remaining}, '\n')) AS text",
        "bigint(coalesce(array_size(_lines), 0)) AS n_lines",
        "bigint(coalesce(array_size(_dropped), 0)) AS n_dropped",
        *passthrough_cols,
    )


def _generate_candidate_templates(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each line's templates. ``is_new`` flags a template's first row in each document."""

    def extract_templates(batch: pa.RecordBatch) -> dict:
        lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
        rows, line_numbers = enumerate_groups(lines.value_lengths().to_numpy())
        line_idx, templates = tree.templates(lines.flatten())
        candidates = {
            "doc_id": batch["doc_id"].to_numpy()[rows[line_idx]],
            "template": templates,
        }
        is_duplicate = pd.DataFrame(candidates).duplicated().to_numpy()
        return {**candidates, "line": line_numbers[line_idx], "is_new": ~is_duplicate}

    schema = "doc_id long, template long, line int, is_new boolean"
    return map_slices(docs.select("doc_id", "text"), extract_templates, schema)

"""Feature extraction for the quality classifier's two separate views: content and metadata."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mastwatch.llm.batches import (
    GOLDEN_RATIO_64,
    to_list_array,
    map_slices,
    split_words,
)
from mastwatch.llm.corpus import deduplicate_by_id
from mastwatch.operators.frames import with_columns_no_pushdown
from mastwatch.operators.ranking import earliest_per_key

# Non-ASCII bytes are classed as lowercase; any other unlisted byte is classed as a symbol.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".",
    ",;:",
    "!?",
    "\"'()[]-",
)
_N_CLASSES = len(_BYTE_CLASSES) + 1
_WORD_BUCKETS = 32
_TAG_BUCKETS = 64
CONTENT_WIDTH = _N_CLASSES**2 + _WORD_BUCKETS + 4

_METADATA_FEATURES = (
    "ln(1 + greatest(n_chars, 0))",
    "1 / sqrt(1 + greatest(n_chars, 0))",
    "ln(n_lines)",
    "ln(1 + greatest(n_chars, 0) / n_lines)",
    "nvl2(url, 1, 0)",
    "ln(1 + n_links)",
    "tanh(try_divide(n_chars, html_bytes))",
    r"try_divide(regexp_count(title, r'\p{Lu}'), length(title))",
    r"try_divide(regexp_count(title, r'[^\p{L}\p{N}\s.,]'), length(title))",
)
METADATA_WIDTH = len(_METADATA_FEATURES) + _TAG_BUCKETS


def build_document_views(docs: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, ``has_words`` and the ``content`` and ``metadata`` feature vectors.

    Content features cover the full text: character class bigrams, hashed words and repetition.
    Metadata features come from ``source``, ``lang``, ``n_chars``, the line count, and the host,
    title, links and markup of the document's first page by URL in ``pages`` (``doc_id``, ``url``,
    ``html``). Null or missing values default to zero. Rows with a null id are dropped, the rest are
    deduplicated by id, and other columns are ignored.
    """
    df = deduplicate_by_id(docs, "text", "source", "lang", "n_chars").selectExpr(
        "doc_id",
        "text",
        "string(source) source",
        "string(lang) lang",
        "double(n_chars) n_chars",
    )
    schema = """doc_id long, source string, lang string, n_chars double, n_lines long,
        has_words boolean, content array<float>"""
    if pages is None:
        pages = docs.sparkSession.createDataFrame(
            [], "doc_id long, url string, html string"
        )
    df = map_slices(df, _featurize_batch, schema).join(
        _extract_page_metadata(pages), "doc_id", "left"
    )

    host_tokens = r"regexp_extract_all(regexp_extract(nvl(lower(url), ''), '//([^/?#]*)'), r'\w+', 0)"
    tags = f"concat(array(concat('source ', source), concat('lang ', lang)), {host_tokens})"
    df = with_columns_no_pushdown(
        df, tags=f"transform({tags}, tag -> pmod(hash(tag), {_TAG_BUCKETS}))"
    )
    numeric_features = ", ".join(
        f"float(nvl({feature}, 0))" for feature in _METADATA_FEATURES
    )
    tag_features = f"transform(sequence(0, {_TAG_BUCKETS - 1}), n -> float(array_contains(tags, n)))"
    metadata = f"concat(array({numeric_features}), {tag_features}) AS metadata"
    return df.selectExpr("doc_id", "has_words", "content", metadata)


def _extract_page_metadata(pages: DataFrame) -> DataFrame:
    metadata = pages.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id",
        "url",
        "regexp_extract(html, '(?i)<title[^<>]*>([^<]*)') AS title",
        "regexp_count(html, '<[aA] ') AS n_links",
        "octet_length(html) AS html_bytes",
    )
    return earliest_per_key(metadata, ["doc_id"], metadata.columns[1:])


def _featurize_batch(batch: pa.RecordBatch) -> dict:
    byte_to_class = bytearray([_N_CLASSES - 1] * 128 + [0] * 128)
    for class_id, chars in enumerate(_BYTE_CLASSES):
        for byte in chars.encode():
            byte_to_class[byte] = class_id
    texts = batch["text"].fill_null("").cast(pa.binary()).to_pylist()
    words = split_words(batch["text"])
    features = [
        _compute_content_features((b" " + text + b" ").translate(byte_to_class), hashes)
        for text, hashes in zip(texts, np.split(words.hashes(), words.offsets[1:-1]))
    ]
    offsets = np.arange(len(texts) + 1) * CONTENT_WIDTH
    return {
        **{name: batch[name] for name in ("doc_id", "source", "lang", "n_chars")},
        "n_lines": [text.count(b"\n") + 1 for text in texts],
        "has_words": words.counts > 0,
        "content": to_list_array(np.concatenate(features, dtype=np.float32), offsets),
    }


def _compute_content_features(
    byte_classes: bytes, word_hashes: np.ndarray
) -> np.ndarray:
    """Return relative frequency features, square-root transformed to stabilise their variance."""
    codes = np.frombuffer(byte_classes, np.uint8)
    n_words = max(len(word_hashes), 1)
    bigram_counts = np.bincount(
        codes[:-1] * _N_CLASSES + codes[1:], minlength=_N_CLASSES**2
    )
    bucket_counts = np.bincount(
        (word_hashes % _WORD_BUCKETS).astype(np.intp), minlength=_WORD_BUCKETS
    )
    word_counts = np.unique(word_hashes, return_counts=True)[1]
    trigrams = np.sort(
        (word_hashes[:-2] * GOLDEN_RATIO_64 + word_hashes[1:-1]) * GOLDEN_RATIO_64
        + word_hashes[2:]
    )
    n_repeated_trigrams = np.count_nonzero(trigrams[1:] == trigrams[:-1])
    word_stats = np.array(
        [1, len(word_counts), word_counts.max(initial=0), n_repeated_trigrams]
    )
    return np.sqrt(
        np.concatenate(
            [
                bigram_counts / bigram_counts.sum(),
                bucket_counts / n_words,
                word_stats / n_words,
            ]
        )
    )

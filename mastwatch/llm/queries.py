"""Run the corpus operators with production settings on a folder of ``<table>.parquet`` files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mastwatch.llm import bpe, language, mixing, quality
from mastwatch.llm.corpus import read_documents, read_table, stored
from mastwatch.llm.credentials import STRONG_KINDS, find_secrets
from mastwatch.llm.jaccard import JaccardJoin
from mastwatch.llm.line_templates import drop_template_lines
from mastwatch.llm.neighbours import find_nearest_neighbours
from mastwatch.llm.quality_views import build_document_views
from mastwatch.llm.substrings import remove_repeated_passages

# Mixing weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)


def default_tokenizer() -> str:
    """Return the path of the word-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of both results."""
    docs = read_documents(spark, folder)
    return bpe.encode(
        docs, tokenizer or default_tokenizer(), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Resample sources to 150% of the corpus size (at most 2x each) and report per-source counts."""
    sizes = mixing.compute_document_sizes(read_documents(spark, folder))
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    )
    return mixing.count_sampled_words(
        sizes, targets, mixing.build_mix_plan(sizes, targets)
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_documents(spark, folder).selectExpr(
        "doc_id", "text", "lang", "crc32(string(doc_id)) % 4 = 2 AS held_out"
    )
    model = language.train(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model, ["doc_id", "held_out"])


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. Pages are joined on the id at the end of their URL path."""
    doc_id = (
        r"try_cast(regexp_extract(url, r'^[^?#]*/(\d+)(?:\.\w+|/)?(?:[?#]|$)') AS long)"
    )
    pages = read_table(spark, folder, "pages").selectExpr(
        f"{doc_id} AS doc_id", "url", "html"
    )
    views = stored(build_document_views(read_documents(spark, folder), pages))
    return quality.score(
        views, quality.train(views, read_table(spark, folder, "labels"))
    )


def template_free_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across the corpus from each document."""
    return drop_template_lines(read_documents(spark, folder))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return JaccardJoin(read_documents(spark, folder)).classes()


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Count and hash each document's ``STRONG_KINDS`` spans, and list them with any linked spans."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return find_secrets(read_documents(spark, folder), with_keys=True).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in STRONG_KINDS
        ),
        f"sha2({format_spans(f'filter(spans, s -> s.kind IN {STRONG_KINDS})')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def passage_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first, and hash the remaining text."""
    normalised_text = r"trim(regexp_replace(nvl(text, ''), r'\s{2,}|[\x09-\x0D]', ' '))"
    return remove_repeated_passages(read_documents(spark, folder)).selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalised_text}, 256) AS kept_sha256"
    )

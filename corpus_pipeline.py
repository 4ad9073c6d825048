"""Pipeline that turns raw documents into token ids for a deduplicated, weighted training mix.

Each stage takes a SparkSession, the previous stage's output, and the table directory. All stages
except the last return the ``documents`` schema; extra input columns are ignored. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastwatch.llm import bpe, language, mixing
from mastwatch.llm.corpus import DOCUMENT_COLUMNS, deduplicate_by_id, read_table, stored
from mastwatch.llm.jaccard import JaccardJoin
from mastwatch.llm.line_templates import drop_template_lines
from mastwatch.llm.queries import SOURCE_WEIGHTS, default_tokenizer
from mastwatch.operators.frames import extend, repartition_if_small
from mastwatch.operators.joins import join_facts

MIN_LANGUAGE_SCORE = 0.05
# Equivalent to a mean phrase length of 2.5 bytes; unknown languages match about 2 bytes by chance.
MIN_LANGUAGE_FIT = 0.6


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language and drop documents that match no trained language.

    A document is kept if it meets the score threshold or the fit threshold; the latter retains
    bilingual and short texts. Texts that are null or contain no letters are dropped, and the result
    is empty if no document is labelled. Duplicate rows and null ids get no special handling.
    """
    predictions_df = language.identify_languages(
        docs, language.train(docs), DOCUMENT_COLUMNS
    )
    identified_df = predictions_df.filter(
        f"score >= {MIN_LANGUAGE_SCORE} OR fit >= {MIN_LANGUAGE_FIT}"
    )
    return extend(identified_df, lang="lang_pred").select(*DOCUMENT_COLUMNS)


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines and drop documents that become blank as a result.

    Null and empty texts pass through unchanged. Drops null ids and deduplicates by id.
    """
    cleaned_df = drop_template_lines(docs, "lang", "source", "n_chars")
    filtered_df = cleaned_df.filter(r"n_dropped = 0 OR text RLIKE r'\S'")
    updated_df = extend(filtered_df, n_chars="if(n_dropped = 0, n_chars, length(text))")
    return updated_df.select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Texts without words never match and are kept. Drops null ids and deduplicates by id.
    """
    docs = deduplicate_by_id(docs, *DOCUMENT_COLUMNS[1:])
    duplicate_ids_df = (
        JaccardJoin(docs).classes().filter("doc_id != component_id").select("doc_id")
    )
    return join_facts(docs, duplicate_ids_df, ["doc_id"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting a document once per epoch that samples it.

    A null source forms its own group. Drops rows with no words or a null id and deduplicates by id.
    """
    sizes_df = mixing.compute_document_sizes(docs)
    targets_df = mixing.compute_source_targets(
        sizes_df, mixing.assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS)
    )
    mixed_df = mixing.build_mixed_documents(
        docs, mixing.build_mix_plan(sizes_df, targets_df), "source", "lang"
    )
    return extend(mixed_df, n_chars="bigint(length(text))").select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` and the SHA-256 hash of the decoded text.

    Duplicate rows are preserved. Null or empty text produces no tokens.
    """
    return bpe.encode(docs, default_tokenizer(), round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, repartition_if_small(docs, "doc_id"), sf_dir))
    return docs

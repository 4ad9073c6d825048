"""Corpus table readers, and constants and helpers shared by all corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastwatch.operators.frames import repartition_if_small
from mastwatch.session import stage_to_parquet

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A word is a run of characters other than ASCII whitespace. The pattern is a SQL literal.
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")


def stored(df: DataFrame) -> DataFrame:
    """Stage ``df`` to Parquet in shared storage and clean up its shuffle files.

    By default Spark keeps them until their plan is garbage collected, which may take half an hour.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage_to_parquet(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def deduplicate_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> DataFrame:
    """Return ``key``, cast to long, and ``columns``, with one row per non-null key.

    Among duplicates the greatest row is kept, so non-null values take precedence over nulls. Key
    uniqueness is checked first, to avoid shuffling the other columns when there are no duplicates.
    """
    df = df.select(F.col(key).cast("long"), *columns).filter(F.col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").count() == 0:
        return df
    return (
        df.groupBy(key).agg(F.max(F.struct(*columns)).alias("row")).select(key, "row.*")
    )

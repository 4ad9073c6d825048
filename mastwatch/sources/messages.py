"""Readers and writers for external message logs: message files and Kafka topics.

Messages use the ``schemas.MESSAGE`` schema regardless of transport. The Kafka functions require
Spark's Kafka connector on the classpath.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from mastwatch.schemas import OFFSET_RANGE, MESSAGE, to_ddl


def read_message_files(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read archived message files as a batch DataFrame."""
    return spark.read.schema(to_ddl(MESSAGE)).format(file_format).load(path)


def stream_message_files(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    max_batch_files: int = 1_000,
) -> DataFrame:
    """Stream message files as they arrive in ``path``, oldest first."""
    reader = spark.readStream.schema(to_ddl(MESSAGE)).format(file_format)
    return reader.option("maxFilesPerTrigger", max_batch_files).load(path)


def stream_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_batch_messages: int = 10_000_000,
) -> DataFrame:
    """Stream a Kafka topic from the earliest offsets."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": max_batch_messages,
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def get_topic_offsets(spark: SparkSession, progress_json: str | None) -> DataFrame:
    """Return each partition's offset range from a Kafka stream's last progress report.

    The low offset is the batch's end offset, so consumed messages do not count as lag.
    """
    source = json.loads(progress_json)["sources"][0] if progress_json else {}
    end_offsets, latest_offsets = (
        {
            int(partition): offset
            for topic_offsets in (source.get(field) or {}).values()
            for partition, offset in topic_offsets.items()
        }
        for field in ("endOffset", "latestOffset")
    )
    rows = [
        (partition, end_offsets.get(partition, 0), high)
        for partition, high in latest_offsets.items()
    ]
    return spark.createDataFrame(rows, to_ddl(OFFSET_RANGE))


def publish_to_topic(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish messages to a Kafka topic with at-least-once delivery."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.acks": "all",
        "topic": topic,
    }
    to_kafka_records(messages).write.format("kafka").options(**options).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "bigint(partition) AS msg_partition",
        "offset AS msg_offset",
        "timestamp AS ingest_ts",
        "key AS msg_key",
        "value AS msg_value",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    return messages.selectExpr("msg_key AS key", "msg_value AS value")

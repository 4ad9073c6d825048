from __future__ import annotations

import time
from pathlib import Path

import pytest

from mastwatch.llm.corpus import deduplicate_by_id, stored
from tests.llm.support import documents


def shuffle_files(spark) -> set[Path]:
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        file
        for root in disk_manager.localDirsString()
        for file in Path(root).glob("*/shuffle_*")
    }


def test_stored_cleans_up_shuffle_files(spark):
    before = shuffle_files(spark)
    counts = stored(
        spark.range(1_000).selectExpr("id % 10 AS digit").groupBy("digit").count()
    )
    assert sorted(counts.collect()) == [(digit, 100) for digit in range(10)]
    deadline = time.monotonic() + 10
    while shuffle_files(spark) - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert shuffle_files(spark) <= before


def test_failed_write_restores_spark_conf(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(conf_key)
    with pytest.raises(Exception, match="on purpose"):
        stored(spark.range(1).filter("isnull(raise_error('on purpose'))"))
    assert spark.conf.get(conf_key) == before


def test_deduplicate_keeps_max_row_per_id(spark):
    docs = documents(spark, [(1, None), (1, "a"), (1, "b"), (None, "c"), (2, None)])
    assert dict(deduplicate_by_id(docs, "text").collect()) == {1: "b", 2: None}

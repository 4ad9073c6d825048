from __future__ import annotations

import duckdb
import pytest

from mastwatch.llm import definitions, queries


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_classes, definitions.NEAR_DUPLICATE_CLASSES_SQL),
        (queries.passage_removals, definitions.PASSAGE_REMOVALS_SQL),
    ],
    ids=["near_duplicate_classes", "passage_removals"],
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tables}/documents.parquet").create_view("documents")
        assert sorted(query(spark, tables).collect()) == sorted(
            connection.execute(sql).fetchall()
        )

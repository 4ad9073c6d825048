"""Tests that every entry point with a SQL definition exactly matches that definition's output."""

from __future__ import annotations

import pyarrow as pa
import pytest

from mastwatch.plans import definitions
from mastwatch.plans.catalog import entry_points
from tests.support import assert_rows_equal, started_ahead

SQL_DEFINED_ENTRY_POINTS = [
    name for name in entry_points() if definitions.is_defined(name)
]


def signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


@pytest.fixture(scope="module")
def results(request, spark, tables):
    with started_ahead(
        request, lambda name: entry_points()[name](spark, tables).toArrow()
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", SQL_DEFINED_ENTRY_POINTS)
def test_query_matches_sql_definition(results, duck, name):
    actual = results[name].result()
    expected = pa.table(duck.sql(definitions.sql_for(name)))
    assert signature(actual) == signature(expected)
    assert expected.num_rows > 0
    assert_rows_equal(actual.to_pylist(), expected.to_pylist())

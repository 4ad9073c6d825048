"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mastwatch.plans import definitions
from mastwatch.schemas import TABLES, to_ddl

NOW = datetime(2025, 6, 3, 22, 30, tzinfo=timezone.utc)

HEALTHY_MEASUREMENT = {
    "site_id": "S1",
    "cell_id": "C1",
    "region": "North",
    "technology": "5G",
    "active_users": 120,
    "throughput_mbps": 150.5,
    "latency_ms": 25.25,
    "packet_loss_pct": 0.5,
    "signal_strength_dbm": -75.0,
    "cpu_usage_pct": 40.0,
    "memory_usage_pct": 45.0,
    "network_status": "UP",
}


def at(seconds: float = 0, minutes: float = 0, hours: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``NOW``."""
    return NOW + timedelta(seconds=seconds, minutes=minutes, hours=hours)


def site(site_id="S1", **overrides) -> dict:
    defaults = {
        "region": "North",
        "latitude": 1.0,
        "longitude": 2.0,
        "site_type": "urban",
    }
    return {"site_id": site_id, **defaults, **overrides}


def cell(cell_id="C1", **overrides) -> dict:
    defaults = {"technology": "5G", "band": "n78", "max_capacity_users": 800}
    return {
        "cell_id": cell_id,
        "site_id": "S1",
        **defaults,
        "is_repeat_offender": False,
        **overrides,
    }


def make_measurement(event_ts=NOW, **overrides) -> dict:
    metadata = {"event_ts": event_ts, "is_duplicate": False, "processed_ts": event_ts}
    return {**HEALTHY_MEASUREMENT, **metadata, **overrides}


def score(event_ts=NOW, **overrides) -> dict:
    defaults = {"anomaly_score": -0.1, "is_anomaly": True, "model_version": "v1"}
    return {
        "cell_id": "C1",
        "event_ts": event_ts,
        "detected_ts": event_ts,
        **defaults,
        **overrides,
    }


def make_incident(incident_id, start_ts, end_ts, **overrides) -> dict:
    defaults = {
        "cell_id": "C1",
        "incident_type": "OUTAGE",
        "severity": "HIGH",
        "created_ts": NOW,
    }
    return {
        "incident_id": incident_id,
        "start_ts": start_ts,
        "end_ts": end_ts,
        **defaults,
        **overrides,
    }


def make_alert(alert_id, **overrides) -> dict:
    defaults = {"cell_id": "C1", "event_ts": NOW, "severity": "HIGH", "created_ts": NOW}
    return {"alert_id": alert_id, **defaults, **overrides}


def ticket(sys_id, alert_id, **overrides) -> dict:
    defaults = {
        "ticket_number": f"N-{sys_id}",
        "payload": "{}",
        "sink": "mock",
        "created_ts": NOW,
    }
    return {"sys_id": sys_id, "alert_id": alert_id, **defaults, **overrides}


def make_event(timestamp=NOW, without=(), **overrides) -> dict:
    serialized_ts = (
        timestamp.isoformat() if isinstance(timestamp, datetime) else timestamp
    )
    fields = {"timestamp": serialized_ts, **HEALTHY_MEASUREMENT, **overrides}
    return {name: value for name, value in fields.items() if name not in without}


def message(offset: int, value, ingest_ts=NOW, partition=0) -> dict:
    """Build a message record, JSON-encoding ``value`` unless it is bytes or ``None``."""
    payload = (
        value
        if value is None or isinstance(value, bytes)
        else json.dumps(value).encode()
    )
    position = {"msg_partition": partition, "msg_offset": offset}
    return {**position, "ingest_ts": ingest_ts, "msg_value": payload}


def make_df(spark, schema: str, records: list[dict]) -> DataFrame:
    """Create a DataFrame. ``schema`` is a table name or DDL string; missing fields become null."""
    struct = StructType.fromDDL(
        to_ddl(TABLES[schema].columns) if schema in TABLES else schema
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def populate_tables(warehouse, **tables: list[dict]) -> None:
    for name, records in tables.items():
        warehouse[name].append(make_df(warehouse.spark, name, records).coalesce(2))


def rows(result: DataFrame) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return result.toArrow().to_pylist()


def pairs(result: DataFrame, key_col: str, *value_cols: str) -> dict:
    """Collect a mapping from ``key_col`` to ``value_cols``, asserting that keys are unique."""
    records = rows(result)
    values = map(itemgetter(*value_cols), records)
    mapping = dict(zip((row[key_col] for row in records), values))
    assert len(mapping) == len(records)
    return mapping


@contextmanager
def setting(spark, name: str, value: str):
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def started_ahead(request, run):
    """Submit ``run(name)`` for the requesting module's selected tests and yield futures by name.

    Small Spark jobs spend most of their time waiting, so running them concurrently is much faster.
    """
    selected = [item for item in request.session.items if item.module is request.module]
    names = [
        item.callspec.params["name"] for item in selected if "name" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(run, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection


def query(connection, sql: str) -> list[dict]:
    return pa.table(connection.sql(sql)).to_pylist()


def run_sql_definition(connection, name: str) -> list[dict]:
    """Run the library's named SQL definition in DuckDB and return its rows."""
    return query(connection, definitions.sql_for(name))


def assert_rows_equal(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows match, ignoring order and allowing for floating-point rounding error."""
    actual, expected = (
        sorted(
            rows(dataset) if isinstance(dataset, DataFrame) else dataset, key=_sort_key
        )
        for dataset in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_key = [
        (
            ""
            if value is None or isinstance(value, float)
            else repr(_normalize_value(value))
        )
        for value in values
    ]
    return non_float_key, [value for value in values if isinstance(value, float)]


def _normalize_value(value):
    if isinstance(value, dict):
        return [_normalize_value(value[name]) for name in sorted(value)]
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    return value - NOW if isinstance(value, datetime) else value


def _is_close(actual, expected) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _is_close(actual[k], expected[k]) for k in actual
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected

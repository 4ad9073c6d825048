"""Recording known incidents and reporting on them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mastwatch.jobs import network
from mastwatch.operators import incidents, kpis
from mastwatch.plans.defaults import AS_OF
from mastwatch.schemas import INCIDENT
from mastwatch.sources.warehouse import Source, open_warehouse


def record_incident_labels(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Apply the feed of start and end notices and return the updated incidents table."""
    warehouse = open_warehouse(spark, source, out_dir)
    network.record_incidents(warehouse, warehouse.read("incident_feed"))
    return warehouse.read("incidents").select(*INCIDENT, "created_ts")


def repeat_incidents(spark: SparkSession, source: Source, count: int = 15) -> DataFrame:
    """Return the most frequent (cell, incident type) pairs."""
    return kpis.repeat_incidents(open_warehouse(spark, source).read("incidents"), count)


def active_incident_board(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return active incidents with their location, age and the cell's last known state."""
    tables = open_warehouse(spark, source).read_all(
        "incidents", "cells", "sites", "cell_metrics"
    )
    return incidents.summarize_active_incidents(*tables, as_of)

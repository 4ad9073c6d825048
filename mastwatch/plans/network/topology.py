"""Loading and listing sites and cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastwatch.jobs import network
from mastwatch.operators import topology
from mastwatch.operators.joins import union_by_name
from mastwatch.plans.defaults import REGIONAL_5G_VIEW
from mastwatch.settings import DashboardView
from mastwatch.sources.warehouse import Source, open_warehouse


def load_topology(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Apply the topology feed and return all sites and cells after the update."""
    warehouse = open_warehouse(spark, source, out_dir)
    network.load_topology(warehouse, warehouse.read("topology_feed"))
    return union_by_name(
        warehouse.read("sites").selectExpr(
            "'site' AS entity", "site_id AS entity_id", "*"
        ),
        warehouse.read("cells").selectExpr(
            "'cell' AS entity", "cell_id AS entity_id", "*"
        ),
    ).drop("cell_id")


def rejected_topology_records(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Apply the topology feed and return the rejected records with their rejection reasons."""
    warehouse = open_warehouse(spark, source, out_dir)
    network.load_topology(warehouse, warehouse.read("topology_feed"))
    return warehouse.read("rejected_topology")


def site_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """List every site with its region, type and coordinates."""
    return topology.site_catalog(open_warehouse(spark, source).read("sites"))


def cell_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """List every cell with its site, region, radio settings and capacity."""
    return topology.cell_catalog(
        *open_warehouse(spark, source).read_all("cells", "sites")
    )


def filter_options(
    spark: SparkSession, source: Source, view: DashboardView = REGIONAL_5G_VIEW
) -> DataFrame:
    """Return the dashboard filter options for the view's selected regions and sites."""
    sites, cells = open_warehouse(spark, source).read_all("sites", "cells")
    return topology.filter_options(sites, cells, view.regions, view.site_ids)

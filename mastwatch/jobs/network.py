"""Load the network topology and incident feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mastwatch.operators import incidents, topology
from mastwatch.session import run_concurrently
from mastwatch.sources.tables import Table
from mastwatch.sources.warehouse import Warehouse


def load_topology(warehouse: Warehouse, feed_df: DataFrame) -> None:
    """Upsert the feed's sites and then its cells; quarantine invalid records with a reason."""
    site_records_df = topology.validate_site_records(feed_df)
    warehouse["sites"].upsert(topology.accepted_sites(site_records_df))
    cell_records_df = topology.validate_cell_records(feed_df, warehouse.read("sites"))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse["cells"].upsert(topology.accepted_cells(cell_records_df)),
        lambda: _quarantine_rejected(
            warehouse["rejected_topology"], site_records_df.unionByName(cell_records_df)
        ),
    )


def record_incidents(warehouse: Warehouse, feed_df: DataFrame) -> None:
    """Merge start and end notices into the incident table; quarantine invalid ones with a reason."""
    notices_df = incidents.validate_notices(feed_df, warehouse.read("cells"))
    merged_df = incidents.merge_notices(warehouse.read("incidents"), notices_df)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse["incidents"].replace(merged_df),
        lambda: _quarantine_rejected(warehouse["rejected_notices"], notices_df),
    )


def _quarantine_rejected(table: Table, validated_df: DataFrame) -> None:
    table.insert_absent(validated_df.filter("reason IS NOT NULL").distinct())

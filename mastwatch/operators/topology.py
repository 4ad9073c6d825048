"""Validate incoming site and cell records, and query the stored topology."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.functions.text import first_failed_constraint, is_in
from mastwatch.operators.frames import extend, aggregate_by
from mastwatch.operators.joins import join_dimension, flag_known_keys, union_by_name
from mastwatch.operators.ranking import latest_per_key, number_rows
from mastwatch.operators.slices import filter_by_values
from mastwatch.schemas import CELL, SITE, SITE_TYPES, TECHNOLOGIES

# Constraints that each record must satisfy, keyed by rejection reason.
_SITE_CONSTRAINTS = {
    "missing site_id": "site_id IS NOT NULL",
    "missing region": "region IS NOT NULL",
    "missing coordinates": "latitude IS NOT NULL AND longitude IS NOT NULL",
    "invalid site_type": is_in("site_type", SITE_TYPES),
}
_CELL_CONSTRAINTS = {
    "unknown entity": "entity = 'cell'",
    "missing cell_id": "cell_id IS NOT NULL",
    "missing band": "band IS NOT NULL",
    "invalid technology": is_in("technology", TECHNOLOGIES),
    "capacity must be above 0": "max_capacity_users > 0",
    "unknown site_id": "_site_known",
}


def validate_site_records(feed: DataFrame) -> DataFrame:
    """Validate the feed's site records, adding a rejection ``reason`` (null if valid)."""
    return extend(
        feed.filter("entity <=> 'site'"),
        reason=first_failed_constraint(_SITE_CONSTRAINTS),
    )


def validate_cell_records(feed: DataFrame, sites: DataFrame) -> DataFrame:
    """Validate all non-site records as cells, adding a rejection ``reason`` (null if valid)."""
    records = feed.filter("NOT entity <=> 'site'")
    flagged = flag_known_keys(
        records, sites, ["site_id"], "_site_known", spread_by="change_id"
    )
    return extend(flagged, reason=first_failed_constraint(_CELL_CONSTRAINTS)).drop(
        "_site_known"
    )


def accepted_sites(validated: DataFrame) -> DataFrame:
    """Return the latest valid record for each site."""
    accepted = validated.filter("reason IS NULL").select("change_id", *SITE)
    return latest_per_key(accepted, ["site_id"], ["change_id"]).select(*SITE)


def accepted_cells(validated: DataFrame) -> DataFrame:
    """Return the latest valid record for each cell, defaulting ``is_repeat_offender`` to false."""
    accepted = validated.filter("reason IS NULL").select("change_id", *CELL)
    latest = latest_per_key(accepted, ["cell_id"], ["change_id"]).select(*CELL)
    return latest.fillna({"is_repeat_offender": False})


def with_capacity(df: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``max_capacity_users`` from the cell dimension, dropping rows with an unknown cell."""
    return join_dimension(
        df, cells.select("cell_id", "max_capacity_users"), ["cell_id"]
    )


def site_catalog(sites: DataFrame) -> DataFrame:
    catalog = sites.select("site_id", "region", "site_type", "latitude", "longitude")
    return catalog.orderBy("site_id")


def cell_catalog(cells: DataFrame, sites: DataFrame) -> DataFrame:
    site_attributes = sites.select("site_id", "region", "site_type")
    catalog = join_dimension(
        cells, site_attributes, ["site_id"], spread_by="cell_id"
    ).select(
        "cell_id",
        "site_id",
        "region",
        "technology",
        "band",
        "max_capacity_users",
        "site_type",
        "is_repeat_offender",
    )
    return catalog.orderBy("cell_id")


def filter_options(
    sites: DataFrame,
    cells: DataFrame,
    regions: Sequence[str] | None = None,
    site_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Return the region, technology, site and cell filter options, numbered within each list.

    The filters cascade: regions restrict the sites, and sites restrict the cells.
    """
    available_sites = filter_by_values(sites, region=regions)
    selected_sites = filter_by_values(available_sites, site_id=site_ids).select(
        "site_id"
    )
    option_sources = {
        "region": sites.select("region").distinct(),
        "technology": cells.select("technology").distinct(),
        "site_id": available_sites,
        "cell_id": join_dimension(
            cells, selected_sites, ["site_id"], "left_semi", spread_by="cell_id"
        ),
    }
    options = union_by_name(
        *(
            df.selectExpr(f"'{name}' AS list_name", f"{name} AS option_value")
            for name, df in option_sources.items()
        )
    )
    numbered = number_rows(options, "overall", "list_name", "option_value")
    list_starts = aggregate_by(numbered, ["list_name"], start="min(overall)")
    return numbered.join(F.broadcast(list_starts), "list_name").selectExpr(
        "list_name", "option_value", "overall - start + 1 AS place"
    )

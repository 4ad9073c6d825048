"""Maintain incidents from a change feed and label the measurements that they cover.

An incident covers its cell from ``start_ts`` to ``end_ts`` inclusive; a null end means ongoing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.functions import times
from mastwatch.functions.text import first_failed_constraint, is_in
from mastwatch.operators.cell_sizes import apply_with_skew_split, has_small_cells
from mastwatch.operators.frames import extend, aggregate_by
from mastwatch.operators.joins import (
    fits_broadcast,
    join_dimension,
    flag_known_keys,
    union_by_name,
)
from mastwatch.operators.matching import conditional_asof_join
from mastwatch.operators.ranking import earliest_per_key, latest_per_key
from mastwatch.operators.timeline import with_running_aggregates
from mastwatch.schemas import INCIDENT, INCIDENT_TYPES, SEVERITIES
from mastwatch.session import stage_to_parquet

# Up to this many incidents per cell, checking each row against all of them is cheaper than sorting.
MAX_SCANNED_INCIDENTS = 256

END_MICROS = f"coalesce(unix_micros(end_ts), {times.MAX_EPOCH_MICROS}L)"

# Validation constraints for notices, keyed by rejection reason.
_START_CONSTRAINTS = {
    "missing incident_id": "incident_id IS NOT NULL",
    "missing start_ts": "start_ts IS NOT NULL",
    "unknown cell_id": "_cell_known",
    "invalid incident_type": is_in("incident_type", INCIDENT_TYPES),
    "invalid severity": is_in("severity", SEVERITIES),
}
_END_CONSTRAINTS = {
    "unknown change_kind": "change_kind = 'ended'",
    "missing incident_id": "incident_id IS NOT NULL",
    "missing end_ts": "end_ts IS NOT NULL",
}


def validate_notices(notices: DataFrame, cells: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each notice, or null if it is valid."""
    flagged = flag_known_keys(
        notices, cells, ["cell_id"], "_cell_known", spread_by="change_id"
    )
    start_reason = first_failed_constraint(_START_CONSTRAINTS)
    end_reason = first_failed_constraint(_END_CONSTRAINTS)
    validated = extend(
        flagged, reason=f"IF(change_kind = 'started', {start_reason}, {end_reason})"
    )
    return validated.drop("_cell_known")


def merge_notices(incidents: DataFrame, validated_notices: DataFrame) -> DataFrame:
    """Upsert accepted notices in ``change_id`` order and return all incidents.

    The first start notice for a new ID inserts the incident, and the last subsequent end notice
    closes it. Tracking ``last_change_id`` per incident makes replaying a feed idempotent.
    """
    accepted = validated_notices.filter("reason IS NULL")
    start_notices = accepted.filter("change_kind = 'started'").selectExpr(
        *INCIDENT, "sent_ts AS created_ts", "change_id AS last_change_id"
    )
    new_incidents = earliest_per_key(
        start_notices, ["incident_id"], ["last_change_id"]
    ).join(incidents, "incident_id", "left_anti")
    latest_end_notices = aggregate_by(
        accepted.filter("change_kind = 'ended'"),
        ["incident_id"],
        _end_ts="max_by(end_ts, change_id)",
        _end_id="max(change_id)",
    )
    should_close = "coalesce(_end_id > last_change_id, _end_id IS NOT NULL)"
    merged = extend(
        union_by_name(incidents, new_incidents).join(
            latest_end_notices, "incident_id", "left"
        ),
        end_ts=f"IF({should_close}, _end_ts, end_ts)",
        last_change_id=f"IF({should_close}, _end_id, last_change_id)",
    )
    return merged.drop("_end_ts", "_end_id")


def get_active_incidents(incidents: DataFrame, as_of: datetime) -> DataFrame:
    as_of_literal = times.timestamp_literal(as_of)
    return incidents.filter(
        f"start_ts <= {as_of_literal} AND (end_ts IS NULL OR end_ts >= {as_of_literal})"
    )


def with_incident_flag(df: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``in_incident``, true if any incident covers the row. Overlaps never duplicate rows.

    A small table with few incidents per cell is broadcast. Otherwise incidents and rows are unioned
    into one timeline, where a row is covered if it is at or before the running maximum end time.
    """
    intervals = _incident_intervals(incidents)
    if _within_scan_limit(intervals):
        return _flag_by_broadcast_join(df, intervals)
    return _flag_by_timeline(_build_timeline(df, intervals))


def incident_flags_by_kind(
    df: DataFrame, incidents: DataFrame, category_columns: list[str]
) -> DataFrame:
    """Like :func:`with_incident_flag`, but return only ``category_columns`` and the flag.

    The columns should have low cardinality. If the incidents cannot be broadcast, each small cell's
    rows are collected into one timestamp array per category to reduce shuffle size.
    """
    intervals = _incident_intervals(incidents)
    group_keys = ["cell_id", *category_columns]
    if _within_scan_limit(intervals):
        return _flag_by_broadcast_join(df, intervals).select(
            *category_columns, "in_incident"
        )

    def flag_rows(timeline: DataFrame) -> DataFrame:
        if not has_small_cells(timeline):
            return _flag_by_timeline(timeline).select(*group_keys, "in_incident")
        collected = aggregate_by(
            extend(timeline, _at="unix_micros(event_ts)"),
            group_keys,
            instants="collect_list(IF(_until IS NULL, _at, NULL))",
            spans="collect_list(IF(_until IS NULL, NULL, struct(_at, _until)))",
        )
        event_structs = (
            "transform(instants, at -> struct(at AS _at, bigint(NULL) AS _until))"
        )
        running_max_end = (
            f"max(_until) OVER (PARTITION BY {', '.join(group_keys)} ORDER BY _at)"
        )
        exploded = collected.selectExpr(
            *group_keys, f"inline(concat({event_structs}, spans))"
        )
        flagged = extend(
            exploded, in_incident=f"coalesce(_at <= {running_max_end}, false)"
        )
        return flagged.filter("_until IS NULL").select(*group_keys, "in_incident")

    category_intervals = intervals.crossJoin(
        F.broadcast(stage_to_parquet(df.select(*category_columns).distinct()))
    )
    timeline = _build_timeline(df.select(*group_keys, "event_ts"), category_intervals)
    null_cell_rows = flag_rows(timeline.filter("cell_id IS NULL"))
    return (
        apply_with_skew_split(flag_rows, timeline)
        .unionByName(null_cell_rows)
        .drop("cell_id")
    )


def _incident_intervals(incidents: DataFrame) -> DataFrame:
    return incidents.selectExpr(
        "cell_id", "unix_micros(start_ts) AS _from", f"{END_MICROS} AS _until"
    )


def _flag_by_broadcast_join(df: DataFrame, intervals: DataFrame) -> DataFrame:
    disjoint_intervals = _trim_overlaps(intervals).withColumnRenamed("cell_id", "_cell")
    join_condition = F.expr(
        "cell_id = _cell AND unix_micros(event_ts) BETWEEN _from AND _until"
    )
    joined = df.join(F.broadcast(disjoint_intervals), join_condition, "left")
    return extend(joined, in_incident="_cell IS NOT NULL").drop(
        *disjoint_intervals.columns
    )


def _build_timeline(df: DataFrame, intervals: DataFrame) -> DataFrame:
    """Union the rows with one start event per interval. Only start events have ``_until`` set."""
    start_events = extend(intervals, event_ts="timestamp_micros(_from)").drop("_from")
    return union_by_name(df, start_events).filter("event_ts IS NOT NULL")


def _flag_by_timeline(timeline: DataFrame) -> DataFrame:
    if has_small_cells(timeline):
        # Order by event_ts directly so that downstream windows can reuse the sort.
        cell_window = "PARTITION BY cell_id ORDER BY event_ts"
        with_max_end = extend(timeline, _reach=f"max(_until) OVER ({cell_window})")
    else:
        with_end = extend(timeline, _reach="_until")
        with_max_end = with_running_aggregates(
            with_end, "unix_micros(event_ts)", {"_reach": "max"}
        )
    flagged = extend(
        with_max_end, in_incident="coalesce(unix_micros(event_ts) <= _reach, false)"
    )
    return flagged.filter("_until IS NULL").drop("_until", "_reach")


def _within_scan_limit(intervals: DataFrame) -> bool:
    if not fits_broadcast(intervals):
        return False
    # A broadcastable table is small enough to count in one partition, which avoids a shuffle.
    counts_per_cell = intervals.coalesce(1).groupBy("cell_id").count()
    return counts_per_cell.filter(f"count > {MAX_SCANNED_INCIDENTS}").isEmpty()


def _trim_overlaps(intervals: DataFrame) -> DataFrame:
    """Trim each interval's overlap with earlier ones in the same cell. For small tables only."""
    preceding_window = "PARTITION BY cell_id ORDER BY _from ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    trimmed = extend(
        intervals.coalesce(1),
        _from=f"greatest(_from, max(_until) OVER ({preceding_window}) + 1)",
    )
    return trimmed.filter("_from <= _until")


def exclude_incident_rows(df: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return the rows not covered by any incident."""
    return (
        with_incident_flag(df, incidents).filter("NOT in_incident").drop("in_incident")
    )


def with_incident_type(df: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add the ``incident_type`` of the most recently started covering incident, or null if none.

    Ties are broken by the smallest ``incident_id``.
    """
    probe_rows = extend(
        df, at="unix_micros(event_ts) + 1", level="-unix_micros(event_ts)"
    )
    candidates = incidents.selectExpr(
        "cell_id",
        "unix_micros(start_ts) AS at",
        f"-{END_MICROS} AS level",
        "struct(incident_id, incident_type) AS offer",
    )
    return conditional_asof_join(probe_rows, candidates).select(
        *df.columns, "offer.incident_type"
    )


def summarize_active_incidents(
    incidents: DataFrame,
    cells: DataFrame,
    sites: DataFrame,
    measurements: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return active incidents with their site, region, minutes open and latest cell status."""
    as_of_literal = times.timestamp_literal(as_of)
    active_incidents = get_active_incidents(incidents, as_of)
    reports = join_dimension(
        measurements.filter(f"event_ts <= {as_of_literal}"),
        active_incidents.select("cell_id").distinct(),
        ["cell_id"],
        "left_semi",
    ).selectExpr(
        "cell_id", "event_ts AS last_event_ts", "network_status", "active_users"
    )
    enriched = active_incidents
    for join_key, dimension in (
        ("cell_id", latest_per_key(reports, ["cell_id"], ["last_event_ts"])),
        ("cell_id", cells.select("cell_id", "site_id")),
        ("site_id", sites.select("site_id", "region")),
    ):
        enriched = join_dimension(
            enriched, dimension, [join_key], "left", spread_by="incident_id"
        )
    return enriched.selectExpr(
        "incident_id",
        "cell_id",
        "incident_type",
        "severity",
        f"{times.seconds_between('start_ts', as_of_literal)} / 60 AS open_minutes",
        "site_id",
        "region",
        "last_event_ts",
        "network_status",
        "active_users",
    )

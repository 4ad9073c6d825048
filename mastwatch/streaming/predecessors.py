"""Predecessor lookup for a batch of measurements without a full history scan."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from mastwatch.functions import times
from mastwatch.operators import features
from mastwatch.operators.cell_sizes import apply_with_skew_split
from mastwatch.operators.frames import extend, aggregate_by
from mastwatch.operators.joins import fits_broadcast, join_dimension, union_by_name
from mastwatch.operators.rollups import with_hour
from mastwatch.schemas import HOURLY_KEY
from mastwatch.session import stage_to_parquet
from mastwatch.sources.spans import TimeRange
from mastwatch.sources.tables import Table

_REPORT_COLUMNS = ["event_ts", "processed_ts", "latency_ms", "throughput_mbps"]
_FIRST_LOOKBACK = 2 * times.duration_to_micros(times.HOUR)
_LOOKBACK_GROWTH = 16


@dataclass(frozen=True)
class PredecessorStore:
    """Tracks each cell's latest report and first event time, as one row per cell in ``newest``.

    The predecessor of any newer measurement is either that row or in the batch itself. Only late
    measurements need a lookup in the ``clean`` table, going back no further than necessary. That
    table's ``batch_files`` contain only rows from the current batch and are not read again.
    """

    clean: Table
    newest: Table
    batch_files: Sequence[str] = ()

    def catch_up(self) -> None:
        """Update the state from stored rows, so a backlog counts as late and can arrive in any order."""
        backlog, token = self.newest.unseen_rows_of(self.clean)
        self.remember(backlog, token)

    def sequence(
        self,
        batch: DataFrame,
        transform: Callable[..., DataFrame] | None = None,
        *dimensions: DataFrame,
    ) -> DataFrame:
        """Return the readings of a stored batch, each with its predecessor as of its arrival time.

        ``transform`` is applied to those rows and the per-cell ``dimensions`` within the same shuffle.
        """

        def attach_predecessors(
            reports: DataFrame, *dimensions: DataFrame
        ) -> DataFrame:
            arrivals = reports.filter("is_arrival").select(
                *features.READING_COLUMNS, "processed_ts"
            )
            readings = features.with_predecessors_on_arrival(arrivals, reports)
            return transform(readings, *dimensions) if transform else readings

        latest_reports = self.newest.read()
        history = self.clean.read_beside(
            self.batch_files, self._history_needed(batch, latest_reports)
        )
        reports = union_by_name(
            extend(batch, is_arrival="true"), latest_reports, history
        )
        return apply_with_skew_split(attach_predecessors, reports, *dimensions)

    def remember(self, batch: DataFrame, token: str) -> None:
        reports = union_by_name(
            extend(batch, first_ts="event_ts", is_new="true"), self.newest.read()
        )
        # Aggregate each column separately, since max_by on a struct would make Spark sort all rows.
        latest_aggs = {name: f"max_by({name}, event_ts)" for name in _REPORT_COLUMNS}
        cell_state = aggregate_by(
            reports,
            ["cell_id"],
            **latest_aggs,
            first_ts="min(first_ts)",
            is_new="any(is_new)",
        )
        self.newest.upsert(
            cell_state.filter("is_new").select("cell_id", "first_ts", *_REPORT_COLUMNS),
            token,
        )

    def _history_needed(self, batch: DataFrame, latest_reports: DataFrame) -> TimeRange:
        """Return the cell-hours of late rows, each extended back to an hour with an already processed report."""
        cell_bounds = latest_reports.selectExpr(
            "cell_id", "first_ts", "event_ts AS newest_ts"
        )
        min_aggs = {name: f"min({name})" for name in ("event_ts", "processed_ts")}
        batch_hours = aggregate_by(with_hour(batch), HOURLY_KEY, **min_aggs)
        late_cells = batch_hours.join(cell_bounds, "cell_id").filter(
            "event_ts <= newest_ts"
        )
        late_cells = stage_to_parquet(
            aggregate_by(
                late_cells,
                ["cell_id"],
                late_hours="collect_set(hour_ts)",
                first_ts="min(first_ts)",
                asked_ts="min(processed_ts)",
            )
        )
        late_range = TimeRange.of(
            late_cells.selectExpr("explode(late_hours) AS hour_ts"), "hour_ts"
        )
        if late_range.is_empty:
            return late_range
        range_end = late_range.widened(times.HOUR).last
        lookback = _FIRST_LOOKBACK
        while True:
            hours = self._hours_of(
                late_cells, TimeRange(late_range.first - lookback, range_end)
            )
            needs_more_history = f"""min(first_ts) < timestamp_micros({late_range.first - lookback}L)
                AND NOT any(closes AND hour_ts < first_late_hour)"""
            if (
                not aggregate_by(hours, ["cell_id"], is_open=needs_more_history)
                .filter("is_open")
                .count()
            ):
                break
            lookback *= _LOOKBACK_GROWTH
        later_hours_window = """OVER (PARTITION BY cell_id ORDER BY hour_ts DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
        next_boundary_is_late = (
            f"last(IF(is_late OR closes, is_late, NULL), true) {later_hours_window}"
        )
        hours = extend(hours, leads_to_late=next_boundary_is_late)
        return TimeRange.of_cells(hours.filter("is_late OR leads_to_late"), "hour_ts")

    def _hours_of(self, late_cells: DataFrame, time_range: TimeRange) -> DataFrame:
        """Return the stored hours in ``time_range`` for cells with late rows.

        ``closes`` marks hours that end the lookback: they had a report by the time the late rows arrived.
        """
        history = with_hour(self.clean.read(time_range))
        late_cell_ids = late_cells.select("cell_id")
        if fits_broadcast(late_cell_ids):
            history = join_dimension(history, late_cell_ids, ["cell_id"])
        hours = aggregate_by(history, HOURLY_KEY, stored_ts="min(processed_ts)").join(
            late_cells, "cell_id"
        )
        return stage_to_parquet(
            hours.selectExpr(
                *HOURLY_KEY,
                "first_ts",
                "array_min(late_hours) AS first_late_hour",
                "array_contains(late_hours, hour_ts) AS is_late",
                "stored_ts <= asked_ts AS closes",
            )
        )

"""The part of a dated table that a job needs, so that its read follows the size of its work."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.functions import times

# The most cell-hours that are listed and broadcast, and the most time ranges in one filter.
MAX_CELL_HOURS = 200_000
MAX_RANGES = 32

_HOUR = times.duration_to_micros(times.HOUR)


def hour_number(ts: str) -> str:
    return times.period_number(f"unix_micros({ts})", times.HOUR)


@dataclass(frozen=True, eq=False)
class TimeRange:
    """A range of epoch microseconds, ends included; optionally only some epoch ``hours`` of it.

    With ``cell_hours``, only those are needed of the hours before ``all_cells_from``, or of all
    hours if that is not set. A read may always return more than a span needs, but never less.
    """

    first: int
    last: int
    hours: tuple[int, ...] | None = None
    cell_hours: DataFrame | None = None
    all_cells_from: int | None = None

    @classmethod
    def between(cls, start: datetime, end: datetime) -> TimeRange:
        return cls(times.to_micros(start), times.to_micros(end))

    @classmethod
    def since(cls, start: datetime) -> TimeRange:
        return cls(times.to_micros(start), times.MAX_EPOCH_MICROS)

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> TimeRange:
        """The range and the hours that a timestamp column touches. This runs a small job."""
        return cls.of_each(rows, column)[0]

    @classmethod
    def of_each(cls, rows: DataFrame, *columns: str) -> list[TimeRange]:
        """The spans of several columns, from one job."""
        extent = (
            "struct(unix_micros(min({0})), unix_micros(max({0})), collect_set({1}))"
        )
        found = rows.selectExpr(
            *(extent.format(ts, hour_number(ts)) for ts in columns)
        ).first()
        return [
            cls(first or 0, last or 0, tuple(sorted(hours)))
            for first, last, hours in found
        ]

    @classmethod
    def of_cells(cls, rows: DataFrame, column: str = "event_ts") -> TimeRange:
        """The whole hours that each cell's rows touch.

        If there are too many to list, the oldest are listed: late rows touch few cells, whereas
        the newest hours are needed of most cells anyway.
        """
        touched = rows.selectExpr(
            "cell_id AS _cell", f"{hour_number(column)} AS _hour"
        ).distinct()
        listed = touched.orderBy("_hour").limit(MAX_CELL_HOURS).toArrow()
        hours = tuple(sorted(listed["_hour"].unique().to_pylist()))
        if not hours:
            return cls(0, 0, hours)
        cell_hours = rows.sparkSession.createDataFrame(listed, touched.schema)
        if listed.num_rows < MAX_CELL_HOURS:
            return cls(hours[0] * _HOUR, (hours[-1] + 1) * _HOUR - 1, hours, cell_hours)
        whole = cls.of(rows, column).widened(times.HOUR)
        return replace(whole, cell_hours=cell_hours, all_cells_from=hours[-1] * _HOUR)

    @property
    def is_empty(self) -> bool:
        return self.hours == () or self.last < self.first

    def widened(self, period: timedelta) -> TimeRange:
        """The span for all cells, grown to whole periods of one or more hours."""
        step = times.duration_to_micros(period)
        n = period // times.HOUR
        hours = self.hours and tuple(
            sorted({h - h % n + i for h in self.hours for i in range(n)})
        )
        return TimeRange(
            self.first // step * step, (self.last // step + 1) * step - 1, hours
        )

    def narrow(self, rows: DataFrame, ts: str) -> DataFrame:
        """The rows within the span, by filters that reach the scan and without a shuffle."""
        rows = rows.filter(" OR ".join(_within(ts, *ends) for ends in self._ranges()))
        if self.cell_hours is None:
            return rows
        is_listed = F.expr(f"cell_id = _cell AND {hour_number(ts)} = _hour")
        listed = rows.join(F.broadcast(self.cell_hours), is_listed, "left_semi")
        if self.all_cells_from is None:
            return listed
        is_recent = _within(ts, self.all_cells_from, times.MAX_EPOCH_MICROS)
        return listed.filter(f"NOT {is_recent}").unionByName(rows.filter(is_recent))

    def holds_day(self, date: str) -> str:
        if self.hours:
            days = sorted({hour // 24 for hour in self.hours})
            return f"unix_date({date}) IN ({', '.join(map(str, days))})"
        day = times.duration_to_micros(times.DAY)
        return f"unix_date({date}) BETWEEN {self.first // day} AND {self.last // day}"

    def _ranges(self) -> list[tuple[int, int]]:
        """The span without its longest gaps."""
        gaps = [(a + 1, b) for a, b in pairwise(self.hours or ()) if b > a + 1]
        gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1])
        starts = [self.first, *(end * _HOUR for _, end in gaps)]
        return list(zip(starts, [*(start * _HOUR - 1 for start, _ in gaps), self.last]))


def _within(ts: str, first: int, last: int) -> str:
    after = f">= timestamp_micros({first}L)"
    before = f"<= timestamp_micros({last}L)"
    return (
        f"({ts} {after})"
        if last >= times.MAX_EPOCH_MICROS
        else f"({ts} {after} AND {ts} {before})"
    )

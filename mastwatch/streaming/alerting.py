"""Streaming alert generation from anomaly scores."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mastwatch.functions import rules, times
from mastwatch.jobs.alerting import escalate_alerts
from mastwatch.operators import alerts, cooldowns
from mastwatch.operators.frames import extend, aggregate_by
from mastwatch.operators.joins import union_by_name
from mastwatch.operators.ranking import earliest_per_key
from mastwatch.schemas import MEASUREMENT_KEY
from mastwatch.session import checkpoint_reliably
from mastwatch.settings import AlertPolicy
from mastwatch.sources.endpoints import Service
from mastwatch.sources.spans import TimeRange
from mastwatch.sources.warehouse import Warehouse
from mastwatch.streaming import runner
from mastwatch.streaming.runner import ZERO_INTERVAL, Trigger


def _anomalies_with_context(
    scores: DataFrame, warehouse: Warehouse, time_range: TimeRange
) -> DataFrame:
    anomalies = scores.filter("is_anomaly").select(
        *MEASUREMENT_KEY, "anomaly_score", "model_version", "detected_ts"
    )
    return alerts.with_context(
        anomalies, warehouse.read("cell_metrics", time_range), warehouse.read("cells")
    )


@dataclass
class AlertEngine:
    """Polls for due anomalies, using a logical clock advanced by incoming scores and clock ticks.

    A poll is complete once a later score or tick has arrived. Anomalies awaiting a future poll are
    stored in ``waiting_anomalies`` and cooldowns come from the alert table, so both survive restarts.
    """

    warehouse: Warehouse
    policy: AlertPolicy = AlertPolicy()
    baselines: DataFrame | None = None
    desk: Service | None = None
    _last_alerts: tuple[int, DataFrame] | None = field(default=None, init=False)

    def start(
        self,
        scores: DataFrame,
        trigger: Trigger = ZERO_INTERVAL,
        since: datetime | None = None,
    ) -> StreamingQuery:
        """Start the alerting query on ``scores``. If ``since`` is set, no poll runs before that time."""
        if since:
            recent_scores = scores.filter(
                f"event_ts > {times.timestamp_literal(since - self.policy.lookback)}"
            )
            scores = extend(
                recent_scores,
                detected_ts=f"greatest(detected_ts, {times.timestamp_literal(since)})",
            )
        scores_and_ticks = union_by_name(scores, self.warehouse["alert_clock"].stream())
        return runner.start(
            scores_and_ticks, self.warehouse, "alert_polls", self._hold_polls, trigger
        )

    def advance(self, clock: datetime = datetime.max) -> None:
        """Run the polls due before ``clock`` (all by default). Call only after the stream has stopped."""
        empty_scores = self.warehouse.read("anomaly_scores").filter("false")
        # Until waiting_anomalies is rewritten, a retry reuses the token and finds the first attempt's alerts.
        table_version = self.warehouse["waiting_anomalies"].write_count()
        self._hold_polls(
            empty_scores, f"advance.{table_version}.{times.to_micros(clock)}", clock
        )

    def _hold_polls(
        self, scores: DataFrame, token: str, clock: datetime | None = None
    ) -> None:
        alerts_table = self.warehouse["alerts"]
        waiting_table = self.warehouse["waiting_anomalies"]
        backlog = waiting_table.read()
        # Every score advances the clock, but only anomalies need a measurement lookup.
        masked_scores = extend(scores, event_ts="IF(is_anomaly, event_ts, NULL)")
        event_range, detection_range = TimeRange.of_each(
            union_by_name(masked_scores, backlog), "event_ts", "detected_ts"
        )
        if event_range.is_empty:
            return
        anomalies = _anomalies_with_context(scores, self.warehouse, event_range).drop(
            "model_version"
        )
        unalerted = alerts.exclude_alerted(
            backlog.unionByName(anomalies), alerts_table.revisions(event_range)
        )
        pending = checkpoint_reliably(
            earliest_per_key(
                unalerted, MEASUREMENT_KEY, ["detected_ts", "anomaly_score"]
            )
        )

        first_poll = times.from_micros(detection_range.first)
        cells_in_cooldown = alerts.get_cells_in_cooldown(
            self._newest_alerts(), first_poll, self.policy.cooldown
        )
        assigned = checkpoint_reliably(
            cooldowns.assign_polls(pending, cells_in_cooldown, self.policy)
        )

        is_due = f"created_ts < {times.timestamp_literal(clock or times.from_micros(detection_range.last))}"
        is_first_attempt = not alerts_table.has_write(token)
        raised_alerts = alerts_table.append(
            alerts.build_alerts(assigned.filter(is_due), self.baselines), token
        )
        escalate_alerts(
            self.warehouse, raised_alerts, self.desk, are_new=is_first_attempt
        )
        waiting_table.replace(assigned.filter(f"NOT {is_due}"), token)

    def _newest_alerts(self) -> DataFrame:
        """Return each cell's latest alert time, reading incrementally after the first call."""
        alerts_table = self.warehouse["alerts"]
        write_count = alerts_table.write_count()
        if self._last_alerts:
            cached_write_count, cached_alerts = self._last_alerts
            alerts_df = union_by_name(
                cached_alerts, alerts_table.added(cached_write_count, write_count)
            )
        else:
            alerts_df = alerts_table.revisions()
        latest_alerts = checkpoint_reliably(
            aggregate_by(alerts_df, ["cell_id"], created_ts="max(created_ts)")
        )
        self._last_alerts = write_count, latest_alerts
        return latest_alerts


def advance_clock(warehouse: Warehouse, now: datetime) -> None:
    """Append a clock tick if anomalies are pending, so the alert engine polls without new scores."""
    if not warehouse.read("waiting_anomalies").isEmpty():
        tick = warehouse.spark.sql(
            f"SELECT {times.timestamp_literal(now)} AS detected_ts"
        )
        warehouse["alert_clock"].append(tick)


def start_strict_cooldown(
    scores: DataFrame,
    warehouse: Warehouse,
    cooldown: timedelta = AlertPolicy.cooldown,
    trigger: Trigger = ZERO_INTERVAL,
) -> StreamingQuery:
    """Append at most one alert per cell per ``cooldown`` period (event time) to ``spaced_alerts``.

    Each cell's last alert is stored in ``cell_cooldowns`` rather than in per-key streaming state,
    which would route all scores for a skewed cell through a single task.
    """
    cooldown_table = warehouse["cell_cooldowns"]

    def write_alerts(batch: DataFrame, token: str) -> None:
        anomalies = _anomalies_with_context(
            batch, warehouse, TimeRange.of(batch, "event_ts")
        ).selectExpr(
            *MEASUREMENT_KEY,
            "detected_ts",
            "model_version",
            "anomaly_score",
            f"{rules.severity()} AS severity",
        )
        throttled_alerts = cooldowns.apply_strict_cooldown(
            anomalies, cooldown_table.read(), cooldown
        )
        raised_alerts = warehouse["spaced_alerts"].append(throttled_alerts, token)
        cooldown_table.upsert(
            aggregate_by(
                raised_alerts,
                ["cell_id"],
                last_alert_ts="max(event_ts)",
                alerts_so_far="max(alert_no)",
            ),
            token,
        )

    return runner.start(
        scores.filter("is_anomaly"), warehouse, "strict_cooldown", write_alerts, trigger
    )

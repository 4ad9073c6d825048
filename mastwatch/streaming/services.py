"""Run the ingestion, scoring, rollup and alerting services concurrently on one warehouse."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mastwatch.jobs.detection import load_or_train
from mastwatch.jobs.quality import ReaderProgress
from mastwatch.operators.detection import NotEnoughTrainingRows
from mastwatch.settings import AgeLimits, AlertPolicy, ModelSettings
from mastwatch.sources.endpoints import Service
from mastwatch.sources.models import ModelUnavailable
from mastwatch.sources.warehouse import Warehouse
from mastwatch.streaming.alerting import AlertEngine, advance_clock
from mastwatch.streaming.analytics import start_rollup_refresh
from mastwatch.streaming.detection import start_scoring
from mastwatch.streaming.ingestion import start_ingestion

logger = logging.getLogger(__name__)

# Ordered from upstream to downstream.
SERVICES = ("ingestion", "scoring", "rollups", "alerting")


@dataclass(frozen=True)
class TriggerIntervals:
    """Processing-time trigger interval for each service."""

    ingestion: timedelta = timedelta(seconds=2)
    scoring: timedelta = timedelta(seconds=20)
    rollups: timedelta = timedelta(seconds=60)
    alerting: timedelta = timedelta(seconds=20)


def wall_clock() -> datetime:
    return datetime.now(timezone.utc)


@dataclass
class LiveServices:
    """Manages the four services, each a streaming query with its own checkpoint.

    Services communicate only through single-writer tables, so any of them can be stopped and
    restarted while the others run, in this application or in another. On first start they
    process the stored backlog, but no alert poll runs before ``since``.

    Attributes:
        clock: Time source that lets alerting poll when no scores arrive. If None, only scores advance time.
        log_extent: Returns the log's current offsets, which ingestion uses to record its consumer lag.
    """

    log: DataFrame
    warehouse: Warehouse
    since: datetime
    settings: ModelSettings = ModelSettings()
    periods: TriggerIntervals = TriggerIntervals()
    limits: AgeLimits = AgeLimits()
    policy: AlertPolicy = AlertPolicy()
    desk: Service | None = None
    clock: Callable[[], datetime] | None = wall_clock
    log_extent: Callable[[], DataFrame] | None = None
    queries: dict[str, StreamingQuery] = field(default_factory=dict, init=False)
    _ticker: threading.Thread | None = field(default=None, init=False)

    def start(self, *names: str) -> list[str]:
        """Start the named services (all by default) and return those still waiting for a model.

        Scoring loads the saved model or trains one, but a new network has too little training data.
        Alerting needs the saved model's baselines to explain alerts. Retry those two later.
        """
        running = {name for name, query in self.queries.items() if query.isActive}
        waiting = []
        for name in sorted(set(names or SERVICES) - running, key=SERVICES.index):
            try:
                self.queries[name] = self._start(name)
            except (NotEnoughTrainingRows, ModelUnavailable) as error:
                logger.info("%s has to wait: %s", name, error)
                waiting.append(name)
        return waiting

    def keep_running(self, *names: str) -> None:
        """Start any of the named services (all by default) that are not running.

        Failures are logged and retried on the next call; they never affect the other services.
        """
        for name in names or SERVICES:
            if name in self.queries and (error := self.queries[name].exception()):
                logger.error("%s failed and is started again: %s", name, error)
            try:
                self.start(name)
            except Exception:
                logger.exception("%s could not be started", name)

    def _start(self, name: str) -> StreamingQuery:
        warehouse = self.warehouse
        interval = getattr(self.periods, name)
        if name == "ingestion":
            progress = (
                ReaderProgress(warehouse, self.log_extent) if self.log_extent else None
            )
            return start_ingestion(
                self.log, warehouse, self.limits, interval, progress=progress
            )
        if name == "scoring":
            return start_scoring(
                None, warehouse, load_or_train(warehouse, self.settings), interval
            )
        if name == "rollups":
            return start_rollup_refresh(warehouse, interval)
        self._await_ticker()
        query = self.alert_engine().start(
            warehouse["anomaly_scores"].stream(), interval, self.since
        )
        if self.clock:
            self._ticker = threading.Thread(
                target=self._keep_time, args=(query,), daemon=True
            )
            self._ticker.start()
        return query

    def _keep_time(self, query: StreamingQuery) -> None:
        """Advance the alert clock once per trigger interval while the alerting query is active."""
        while query.isActive:
            try:
                if not query.awaitTermination(
                    max(self.periods.alerting.total_seconds(), 1)
                ):
                    advance_clock(self.warehouse, self.clock())
            except Exception:
                logger.exception("the alert clock missed a tick")

    def _await_ticker(self) -> None:
        if self._ticker:
            self._ticker.join()

    def alert_engine(self) -> AlertEngine:
        baselines = self.warehouse.models.load(self.settings.version).baselines
        return AlertEngine(self.warehouse, self.policy, baselines, self.desk)

    def stop(self, *names: str) -> None:
        """Stop the named services (all by default). An interrupted batch is reprocessed on restart."""
        for name in names or list(self.queries):
            self.queries.pop(name).stop()
            if name == "alerting":
                self._await_ticker()

    def drain(self) -> None:
        """Block until the running services have processed all available data."""
        for name in SERVICES:
            if name in self.queries:
                self.queries[name].processAllAvailable()

    def __enter__(self) -> LiveServices:
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()

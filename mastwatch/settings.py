"""Configurable limits and intervals, with their production defaults."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

REPORT_PERIOD = timedelta(seconds=10)
SNAPSHOT_PERIOD = timedelta(seconds=30)
HEALTH_WINDOW = timedelta(minutes=15)

MAX_BATCH_BYTES = 16 * 2**30

# Request timeouts for external services.
HELPDESK_TIMEOUT = timedelta(seconds=20)
LLM_TIMEOUT = timedelta(seconds=12)

DEFAULT_LIST_LIMIT = 50
MAX_LIST_LIMIT = 200


@dataclass(frozen=True)
class AgeLimits:
    """Inclusive bounds on how far event time may be ahead of or behind ingestion time."""

    max_ahead: timedelta = timedelta(minutes=5)
    max_age: timedelta = timedelta(hours=7)


@dataclass(frozen=True)
class AlertPolicy:
    """Alerting settings: anomaly lookback window, per-cell cooldown and polling interval."""

    lookback: timedelta = timedelta(minutes=45)
    cooldown: timedelta = timedelta(minutes=15)
    poll_period: timedelta = timedelta(seconds=20)


@dataclass(frozen=True)
class ModelSettings:
    """Training parameters. ``contamination`` is the fraction of normal rows the model flags."""

    version: str = "iforest_v1"
    trees: int = 200
    sample_rows: int = 256
    contamination: float = 0.02
    seed: int = 42
    min_rows: int = 40_000


@dataclass(frozen=True)
class DashboardView:
    """Dashboard filters: an inclusive time range and dimension values. ``None`` means no filter."""

    start: datetime
    end: datetime
    regions: Sequence[str] | None = None
    technologies: Sequence[str] | None = None
    site_ids: Sequence[str] | None = None
    cell_ids: Sequence[str] | None = None

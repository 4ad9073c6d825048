"""Default timestamps and dashboard views for entry points.

Queries never read the wall clock, so their results are reproducible.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta, timezone

from mastwatch.settings import ModelSettings, DashboardView

# Snapshot time of the stored tables, and end time of the message log that follows the snapshot.
AS_OF = datetime(2025, 6, 3, 22, 30, tzinfo=timezone.utc)
LOG_END = AS_OF + timedelta(hours=4)
DEAD_LETTER_REPLAY_TIME = LOG_END + timedelta(minutes=30)

NETWORK_VIEW = DashboardView(AS_OF - timedelta(hours=12), AS_OF)
REGIONAL_5G_VIEW = replace(
    NETWORK_VIEW, regions=("Arvenmoor", "Belquist Bay"), technologies=("5G",)
)
INGESTION_VIEW = DashboardView(LOG_END - timedelta(hours=3), LOG_END)

# Set the minimum training size to the per-tree sample size so that small networks get a model too.
MODEL = ModelSettings(min_rows=ModelSettings.sample_rows)
EARLY_TRAINING_END = datetime(2025, 6, 2, 22, 0, tzinfo=timezone.utc)

# The two model versions whose scores are already stored.
OLD_VERSION = "legacy_v1"
NEW_VERSION = "legacy_v2"

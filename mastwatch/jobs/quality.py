"""Record ingestion health: data quality snapshots and the reader's log offsets."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from mastwatch.functions import times
from mastwatch.operators import quality
from mastwatch.operators.frames import extend, aggregate_by
from mastwatch.operators.joins import union_by_name
from mastwatch.schemas import QUALITY_COUNTS
from mastwatch.settings import SNAPSHOT_PERIOD
from mastwatch.sources.warehouse import Warehouse


def write_snapshots(
    warehouse: Warehouse,
    period_counts_df: DataFrame,
    since: datetime,
    token: str,
    polls_table: str = "consumer_offsets",
    elapsed_seconds: float = 0.0,
) -> None:
    """Add per-period counts to the quality snapshots. No period may end before ``since``.

    Only the last snapshot and the last poll before ``since``, and any later ones, are used.
    """
    snapshots_table = warehouse["quality_snapshots"]
    failures_table = warehouse["write_failures"]
    revisions_df = snapshots_table.revisions()
    polls_df = warehouse.read(polls_table)
    latest_event_time = None
    if snapshots_table.is_new():
        latest_event_time = quality.latest_event_time(
            warehouse["cell_metrics"].read_before(token)
        )
    since_literal = times.timestamp_literal(since)
    history_df = union_by_name(
        revisions_df.filter(f"snapshot_ts < {since_literal}"),
        polls_df.filter(f"poll_ts < {since_literal}"),
    )
    last_snapshot_micros, last_poll_micros = history_df.selectExpr(
        *(
            f"unix_micros(coalesce(max({ts_col}), {since_literal}))"
            for ts_col in ("snapshot_ts", "poll_ts")
        )
    ).first()
    snapshots_df = quality.build_snapshots(
        period_counts_df,
        revisions_df.filter(
            f"snapshot_ts >= timestamp_micros({last_snapshot_micros}L)"
        ),
        quality.consumer_lag(
            polls_df.filter(f"poll_ts >= timestamp_micros({last_poll_micros}L)")
        ),
        latest_event_time,
        failed_writes=failures_table.row_count(),
        seconds_spent=elapsed_seconds,
    )
    snapshots_table.upsert(snapshots_df, token)


@dataclass(frozen=True)
class ReaderProgress:
    """Tracks committed offsets in ``reader_positions`` and consumer lag in ``reader_polls``.

    Attributes:
        extent: Returns the current ``low_offset`` and ``high_offset`` of each ``msg_partition``.
        polls_each_batch: Whether ingestion polls automatically after every batch.
    """

    warehouse: Warehouse
    extent: Callable[[], DataFrame]
    polls_each_batch: bool = True

    def commit(self, written_df: DataFrame, token: str) -> None:
        """Advance the committed offsets past messages whose writes have all succeeded."""
        positions_table = self.warehouse["reader_positions"]
        new_offsets_df = written_df.selectExpr(
            "msg_partition", "msg_offset + 1 AS committed_offset"
        )
        all_offsets_df = union_by_name(positions_table.read(), new_offsets_df)
        max_offsets_df = aggregate_by(
            all_offsets_df, ["msg_partition"], committed_offset="max(committed_offset)"
        )
        positions_table.replace(max_offsets_df, token)

    def poll(self, poll_ts: datetime, token: str) -> None:
        """Record each log partition's offset range and committed offset."""
        polls_table = self.warehouse["reader_polls"]
        offsets_df = self.extent().join(
            self.warehouse.read("reader_positions"), "msg_partition", "left"
        )
        poll_no = str(polls_table.write_count())
        polls_table.append(
            extend(
                offsets_df, poll_ts=times.timestamp_literal(poll_ts), poll_no=poll_no
            ),
            token,
        )

    def poll_with_snapshot(self, poll_ts: datetime, token: str) -> None:
        """Poll between batches, and write a snapshot with the lag even if no messages arrived."""
        self.poll(poll_ts, token)
        zero_counts_df = self.warehouse.spark.range(1, numPartitions=1).selectExpr(
            f"{times.ceil_to(times.timestamp_literal(poll_ts), SNAPSHOT_PERIOD)} AS snapshot_ts",
            "timestamp(NULL) AS newest_event_ts",
            *(f"0L AS {name}" for name in QUALITY_COUNTS),
        )
        write_snapshots(self.warehouse, zero_counts_df, poll_ts, token, "reader_polls")

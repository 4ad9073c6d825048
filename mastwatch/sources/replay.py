"""Replay a stored table as a stream, in arrival order."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mastwatch.folders import Folder
from mastwatch.functions import times
from mastwatch.operators.frames import extend
from mastwatch.schemas import to_ddl
from mastwatch.session import run_concurrently
from mastwatch.sources.tables import Table

_MIN_FILE_ROWS = 4_000
_SAMPLES_PER_SEGMENT = 2_000

# Maximum segment count and minimum segment size for using one scan per segment instead of a shuffle.
MAX_SCANS = 8
MIN_SCANNED_ROWS = 50_000


@dataclass(frozen=True)
class ReplayPace:
    """Micro-batch sizing for a replay. No batch crosses a timestamp in ``pauses``."""

    min_batches: int = 3
    max_batch_rows: int = 200_000_000
    pauses: Sequence[datetime] = ()


class Replay:
    """Splits a table into segments by arrival order and releases them one at a time.

    Files do not guarantee row order, so rows are first staged by segment in ``folder``; rows with
    equal sort keys share a segment. If the folder already holds a replay, it resumes with the
    unreleased segments, followed by any rows added to the table since they were staged.
    """

    def __init__(self, table: Table, folder: Folder, pace: ReplayPace = ReplayPace()):
        self._table, self._folder = table, folder
        self._waiting = folder / "waiting"
        self._released = folder / "released"
        staging_dirs = self._waiting.names()
        commit_count = table.write_count()
        origin_bytes = table.origin.size() if table.origin else 0
        unstaged_df = (
            self._missing_from(staging_dirs[-1], commit_count, origin_bytes)
            if staging_dirs
            else table.at(commit_count)
        )
        if unstaged_df is not None:
            write = partial(_write_segments, unstaged_df, table.spec.arrives_by, pace)
            self._waiting.publish(
                f"{len(staging_dirs):09d}-{commit_count}-{origin_bytes}", write
            )

    def stream(self) -> DataFrame:
        return self._reader(self._folder.spark.readStream).parquet(
            f"{self._released.path}/*"
        )

    def segments_left(self) -> int:
        return len(self._unreleased())

    def release_next(self, pauses_passed: float = math.inf) -> bool:
        """Release the next segment if at most ``pauses_passed`` pauses precede it; True if released."""
        for staging_dir, segment in self._unreleased()[:1]:
            if int(segment.removeprefix("segment=").partition("_")[0]) <= pauses_passed:
                (self._waiting / staging_dir / segment).move_to(
                    self._released / f"{staging_dir}-{segment}"
                )
                return True
        return False

    def _unreleased(self) -> list[tuple[str, str]]:
        staging_dirs = self._waiting.names()
        return [
            (staging_dir, name)
            for staging_dir in staging_dirs
            for name in (self._waiting / staging_dir).names()
        ]

    def _missing_from(
        self, staging_dir: str, commit_count: int, origin_bytes: int
    ) -> DataFrame | None:
        """Return any unstaged rows, using the commit count and origin size in the directory name."""
        _, staged_commits, staged_bytes = map(int, staging_dir.split("-"))
        if origin_bytes != staged_bytes:
            staged_df = self._reader(self._folder.spark.read).parquet(self._folder.path)
            return self._table.at(commit_count).exceptAll(staged_df)
        return (
            self._table.added(staged_commits, commit_count)
            if commit_count > staged_commits
            else None
        )

    def _reader(self, reader):
        return reader.schema(to_ddl(self._table.spec.columns)).option(
            "recursiveFileLookup", True
        )


def run_replays(query: StreamingQuery, *replays: Replay) -> None:
    """Feed ``query`` one segment per replay at a time, and stop it once all are exhausted."""
    try:
        query.processAllAvailable()
        while any([replay.release_next() for replay in replays]):
            query.processAllAvailable()
    finally:
        query.stop()


def _write_segments(
    rows: DataFrame, order: Sequence[str], pace: ReplayPace, path: str
) -> None:
    """Write each segment to its own partition directory.

    A few large segments are written with one filtered scan each to avoid a shuffle. When segments
    are small or numerous, a single shuffle is cheaper than repeated scans.
    """
    row_count = rows.count()
    num_segments = max(pace.min_batches, math.ceil(row_count / pace.max_batch_rows))
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    files_per_segment = max(
        1, min(parallelism, row_count // num_segments // _MIN_FILE_ROWS)
    )
    pause_count_expr = " + ".join(
        [
            "0",
            *(
                f"int({order[0]} >= {times.timestamp_literal(ts)})"
                for ts in pace.pauses
            ),
        ]
    )

    def add_segment_column(rows: DataFrame, index_expr: str) -> DataFrame:
        return extend(
            rows,
            segment=f"lpad({pause_count_expr}, 4, '0') || '_' || lpad({index_expr}, 9, '0')",
        )

    if (
        row_count // num_segments < MIN_SCANNED_ROWS
        or num_segments + len(pace.pauses) > MAX_SCANS
    ):
        partitioned_df = rows.repartitionByRange(
            num_segments * files_per_segment, *order
        )
        segmented_df = add_segment_column(
            partitioned_df, f"spark_partition_id() DIV {files_per_segment}"
        )
        segmented_df.write.partitionBy("segment").parquet(path)
        return
    segmented_df = add_segment_column(
        rows, _segment_number(rows, order, row_count, num_segments)
    )

    def write_segment(segment: str, segment_size: int) -> None:
        writer = segmented_df.filter(f"segment = '{segment}'").drop("segment").write
        writer = writer.option(
            "maxRecordsPerFile", math.ceil(segment_size / files_per_segment)
        )
        writer.parquet(f"{path}/segment={segment}")

    segment_sizes = segmented_df.groupBy("segment").count().collect()
    run_concurrently(
        rows.sparkSession, *(partial(write_segment, *row) for row in segment_sizes)
    )


def _segment_number(
    rows: DataFrame, order: Sequence[str], row_count: int, num_segments: int
) -> str:
    """Build a SQL expression for the segment index, using sampled quantiles of ``order``."""
    dtypes = dict(rows.dtypes)
    numeric_exprs = (
        f"unix_micros({name})" if dtypes[name] == "timestamp" else name
        for name in order
    )
    sort_key = (
        f"array({', '.join(f'nvl({expr}, {-(2**63)}L)' for expr in numeric_exprs)})"
    )
    fraction = min(1.0, num_segments * _SAMPLES_PER_SEGMENT / row_count)
    sample = sorted(
        rows.selectExpr(sort_key).sample(fraction, seed=0).toArrow()[0].to_pylist()
    )
    boundaries = (
        sample[len(sample) * i // num_segments] for i in range(1, num_segments)
    )
    literals = (", ".join(f"{value}L" for value in boundary) for boundary in boundaries)
    return " + ".join(
        ["0", *(f"int({sort_key} > array({boundary}))" for boundary in literals)]
    )

"""Parquet tables with idempotent writes and safe concurrent reads.

Each write adds one directory, ``commit=<serial>-<add|all>-<token>``, and files are never modified
or deleted. An ``add`` commit holds new or updated rows; an ``all`` commit is a full snapshot that
supersedes earlier commits. A write is skipped if its idempotency token is already committed, so
micro-batches are safe to retry. A table supports only one writer at a time.

Commits are grouped into numbered pages. A full page is immutable and its listing is cached, so the
cost of finding the latest commit does not grow with the number of commits.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastwatch.folders import Folder
from mastwatch.functions import times
from mastwatch.functions.text import is_in
from mastwatch.operators.joins import join_facts
from mastwatch.operators.ranking import latest_per_key
from mastwatch.schemas import TableSpec, to_ddl
from mastwatch.settings import MAX_BATCH_BYTES
from mastwatch.sources.spans import TimeRange

# An upsert compacts a table without day partitions once it has this many active commits.
COMPACT_AFTER = 24
PAGE_COMMITS = 64

_SEEN_PREFIX = "seen."
_FILE_PATH_COLUMN = "_metadata.file_path"

# Each task writes one file per day in its data. Above this parallelism, rows are first rebalanced
# by day into evenly sized partitions to avoid writing many small files.
MAX_WRITERS_PER_DAY = 64


def empty_frame(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    select_list = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {select_list} WHERE false")


def single_row(
    spark: SparkSession, columns: Mapping[str, str], values: Mapping[str, object]
) -> DataFrame:
    """Build one row from literals, avoiding the Python worker that ``createDataFrame`` starts."""
    select_list = ", ".join(
        f"CAST(:{name} AS {dtype}) AS {name}" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {select_list}", args=dict(values))


@dataclass(frozen=True)
class _Commit:
    serial: int
    kind: str
    token: str

    @classmethod
    def parse(cls, name: str) -> _Commit:
        serial, kind, token = name.removeprefix("commit=").split("-", 2)
        return cls(int(serial), kind, token)

    @property
    def name(self) -> str:
        return f"commit={self.serial:010d}-{self.kind}-{self.token}"

    @property
    def page(self) -> str:
        return _page_after(self.serial - 1)


def _page_after(serial: int) -> str:
    return f"page={serial // PAGE_COMMITS:08d}"


class Table:
    """A table stored in ``folder``, optionally initialized from the Parquet data at ``origin``.

    The table is a shallow clone: the origin is read in place and never modified.
    """

    def __init__(self, spec: TableSpec, folder: Folder, origin: Folder | None = None):
        self.spec = spec
        self.folder = folder
        self.origin = origin
        self.spark = folder.spark
        self._in_full_pages: list[_Commit] = []
        self._counted: tuple[int, int] | None = None

    def is_new(self) -> bool:
        """Return whether the table has no origin and no commits."""
        return self.origin is None and self.write_count() == 0

    def write_count(self) -> int:
        return len(self._commits())

    def has_write(self, token: str) -> bool:
        return any(commit.token == token for commit in self._commits())

    def row_count(self) -> int:
        """Return the row count, updating the cached count incrementally where possible."""
        commits = self._commits()
        counted_commits, count = self._counted or (0, None if self.origin else 0)
        new_commits = commits[counted_commits:]
        if (
            count is None
            or self.spec.revisable
            or any(commit.kind == "all" for commit in new_commits)
        ):
            count = self._read(commits, None).count()
        elif new_commits:
            count += self._scan(new_commits).count()
        self._counted = len(commits), count
        return count

    def read(self, span: TimeRange | None = None) -> DataFrame:
        """Read the current rows, optionally filtering a date-partitioned table to ``span``."""
        return self._read(self._commits(), span)

    def read_beside(
        self, files: Sequence[str], span: TimeRange | None = None
    ) -> DataFrame:
        """Read :meth:`revisions`, excluding the given ``files`` from :meth:`stream_files`."""
        return self._read(self._commits(), span, merge=False, skipped=files)

    def read_files(self, files: Sequence[str]) -> DataFrame:
        """Read the given ``files``, as reported by :meth:`stream_files`."""
        if not files:
            return empty_frame(self.spark, self.spec.columns)
        escaped_paths = (
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files
        )
        return self.spark.read.schema(to_ddl(self.spec.columns)).parquet(*escaped_paths)

    def revisions(self, span: TimeRange | None = None) -> DataFrame:
        """Read without merging upserts, which avoids a join but may include superseded rows."""
        return self._read(self._commits(), span, merge=False)

    def read_before(self, token: str) -> DataFrame:
        """Read the snapshot before the commit with ``token``, or the latest if there is none."""
        commits = self._commits()
        tokens = [commit.token for commit in commits]
        return self._read(
            commits[: tokens.index(token)] if token in tokens else commits, None
        )

    def at(self, commit_count: int) -> DataFrame:
        """Read the snapshot after the first ``commit_count`` commits."""
        return self._read(self._commits()[:commit_count], None)

    def added(self, after: int = 0, until: float = math.inf) -> DataFrame:
        """Read all appended or upserted rows, optionally limited to commits in (after, until]."""
        commits = (
            commit for commit in self._commits() if after < commit.serial <= until
        )
        return self._scan([commit for commit in commits if commit.kind == "add"])

    def split_at(self, prefix: str) -> tuple[DataFrame, DataFrame]:
        """Return the snapshot before the first token with ``prefix``, and the rows added since."""
        commits = self._commits()
        matching_indices = (
            commit.serial - 1 for commit in commits if commit.token.startswith(prefix)
        )
        split_index = next(matching_indices, len(commits))
        return self.at(split_index), self.added(split_index, len(commits))

    def unseen_rows_of(self, source: Table) -> tuple[DataFrame, str]:
        """Return the ``source`` rows this table has not ingested, and the token to write them with.

        The token encodes the source's commit count, so progress is committed atomically with data.
        """
        tokens = [
            commit.token
            for commit in self._commits()
            if commit.token.startswith(_SEEN_PREFIX)
        ]
        commit_count = source.write_count()
        df = (
            source.added(int(tokens[-1].split(".")[1]), commit_count)
            if tokens
            else source.at(commit_count)
        )
        return df, f"{_SEEN_PREFIX}{commit_count}.{uuid.uuid4().hex[:8]}"

    def stream(self, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Stream the origin's rows and all appended or upserted rows."""
        return self._stream("*", max_batch_bytes)

    def stream_files(self, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Like :meth:`stream`, but select only each row's ``file``. Batches contain whole files.

        Spark rescans every column and row of a micro-batch each time it is used. Loading the batch
        with :meth:`read_files` instead allows column pruning and predicate pushdown.
        """
        return self._stream(f"{_FILE_PATH_COLUMN} AS file", max_batch_bytes)

    def _stream(self, select_expr: str, max_batch_bytes: int) -> DataFrame:
        reader = self.spark.readStream.schema(to_ddl(self.spec.columns))
        reader = reader.option("recursiveFileLookup", True)
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        added_df = reader.parquet(f"{self.folder.path}/page=*/commit={'?' * 10}-add-*")
        added_df = added_df.selectExpr(select_expr)
        if self.origin is None:
            return added_df
        # A file stream requires a directory or a glob, and the origin may be a single file.
        parent, _, name = self.origin.path.rpartition("/")
        return (
            reader.parquet(f"{parent}/{{{name}}}")
            .selectExpr(select_expr)
            .unionByName(added_df)
        )

    def append(self, df: DataFrame, token: str | None = None) -> DataFrame:
        """Append ``df`` unless ``token`` is already committed, and read back the commit's rows."""
        return self._write(df, "add", token)

    def insert_absent(
        self, df: DataFrame, token: str | None = None, span: TimeRange | None = None
    ) -> DataFrame:
        """Insert rows whose key is not yet in the table. ``span``, if given, must cover ``df``."""
        existing_keys = self.read(span).select(*self.spec.key)
        return self.append(
            join_facts(df, existing_keys, self.spec.key, "left_anti"), token
        )

    def upsert(self, df: DataFrame, token: str | None = None) -> DataFrame:
        """Insert or update rows by key. ``df`` must have at most one row per key."""
        if not self.spec.revisable:
            raise ValueError(f"the rows of {self.folder.path} cannot be replaced")
        written_df = self.append(df, token)
        if (
            not self.spec.dated_by
            and len(_active_commits(self._commits())) >= COMPACT_AFTER
        ):
            self.compact()
        return written_df

    def replace(self, df: DataFrame, token: str | None = None) -> DataFrame:
        """Overwrite the table with ``df``."""
        return self._write(df, "all", token)

    def compact(self) -> DataFrame:
        """Compact into one commit of well-sized files, clustered by time if date-partitioned."""
        df = self.read()
        if self.spec.dated_by:
            return self.replace(
                df.repartitionByRange(self.spec.dated_by, F.hash(*df.columns))
            )
        return self.replace(df.hint("rebalance"))

    def _commits(self) -> list[_Commit]:
        commits = self._in_full_pages
        while True:
            names = (self.folder / _page_after(len(commits))).names()
            commits = [*commits, *map(_Commit.parse, names)]
            if len(names) < PAGE_COMMITS:
                return commits
            self._in_full_pages = commits

    def _read(
        self,
        commits: list[_Commit],
        span: TimeRange | None,
        merge: bool = True,
        skipped: Sequence[str] = (),
    ) -> DataFrame:
        if span and span.is_empty:
            return empty_frame(self.spark, self.spec.columns)
        commits = _active_commits(commits)
        if self.origin and not (commits and commits[0].kind == "all"):
            df = self.spark.read.schema(to_ddl(self.spec.columns)).parquet(
                self.origin.path
            )
            df = _exclude_files(df, skipped)
        else:
            df = self._scan(commits[:1], span, skipped=skipped)
            commits = commits[1:]
        if commits and merge and self.spec.revisable:
            key_cols = self.spec.key
            updates_df = self._scan(commits, span, keep_commit=True)
            latest_df = (
                latest_per_key(updates_df, key_cols, ["commit"])
                if len(commits) > 1
                else updates_df
            )
            unchanged_df = df.join(updates_df.select(*key_cols), key_cols, "left_anti")
            df = unchanged_df.unionByName(latest_df.drop("commit")).select(
                *self.spec.columns
            )
        elif commits:
            df = df.unionByName(self._scan(commits, span, skipped=skipped))
        return span.narrow(df, self.spec.dated_by) if span else df

    def _scan(
        self,
        commits: list[_Commit],
        span: TimeRange | None = None,
        keep_commit: bool = False,
        skipped: Sequence[str] = (),
    ) -> DataFrame:
        if not commits:
            return empty_frame(self.spark, self.spec.columns)
        partition_cols = {"page": "string", "commit": "string", "day": "date"}
        df = (
            self.spark.read.schema(to_ddl({**self.spec.columns, **partition_cols}))
            .option("basePath", self.folder.path)
            .parquet(
                *(
                    f"{self.folder.path}/{commit.page}/{commit.name}"
                    for commit in commits
                )
            )
        )
        df = _exclude_files(df, skipped)
        if span:
            df = df.filter(span.holds_day("day"))
        return df.drop("page", "day") if keep_commit else df.drop(*partition_cols)

    def _write(self, df: DataFrame, kind: str, token: str | None) -> DataFrame:
        commits = self._commits()
        commit = next((commit for commit in commits if commit.token == token), None)
        if commit is None:
            commit = _Commit(len(commits) + 1, kind, token or uuid.uuid4().hex[:8])
            (self.folder / commit.page).publish(commit.name, self._writer(df).parquet)
        return self._scan([commit])

    def _writer(self, df: DataFrame):
        missing_cols = set(self.spec.optional) - set(df.columns)
        cast_exprs = [
            f"CAST({'NULL' if name in missing_cols else name} AS {dtype}) AS {name}"
            for name, dtype in self.spec.columns.items()
        ]
        if not self.spec.dated_by:
            return df.selectExpr(*cast_exprs).write
        output_df = df.selectExpr(
            *cast_exprs, f"{times.utc_date(self.spec.dated_by)} AS day"
        )
        if self.spark.sparkContext.defaultParallelism > MAX_WRITERS_PER_DAY:
            output_df = output_df.hint("rebalance", "day")
        return output_df.sortWithinPartitions(
            "day", self.spec.dated_by
        ).write.partitionBy("day")


def _exclude_files(df: DataFrame, files: Sequence[str]) -> DataFrame:
    return df.filter(f"NOT ({is_in(_FILE_PATH_COLUMN, files)})") if files else df


def _active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the commits from the latest full snapshot onwards."""
    start = max(
        (i for i, commit in enumerate(commits) if commit.kind == "all"), default=0
    )
    return commits[start:]

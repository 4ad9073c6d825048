"""Storage for one network's tables, models, reports and stream checkpoints under a single root."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from mastwatch.folders import Folder
from mastwatch.schemas import TABLES
from mastwatch.session import shared_folder
from mastwatch.sources.models import ModelStore
from mastwatch.sources.replay import ReplayPace, Replay
from mastwatch.sources.spans import TimeRange
from mastwatch.sources.tables import Table

_SOURCE_MARKER = "_source"


class Warehouse:
    """Tables under ``root``, each initialized as a shallow clone of ``<source>/<table>.parquet``.

    ``source`` is read-only, and tables missing from it start empty. Its location is persisted in
    the root, so it only needs to be passed once. Without a ``root``, the warehouse uses a temporary
    directory under ``spark.checkpoint.dir`` that is deleted when the application ends.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, source: str | None = None
    ):
        self.spark = spark
        self.root = Folder(spark, root) if root else shared_folder(spark).scratch()
        saved_source = self.root.read_note(_SOURCE_MARKER) if root else None
        self.source = (
            Folder(spark, source or saved_source) if source or saved_source else None
        )
        if self.source and not self.source.exists():
            raise FileNotFoundError(f"no folder of tables at {self.source.path}")
        if saved_source and saved_source != self.source.uri:
            raise ValueError(f"{root} is a copy of {saved_source}, not of {source}")
        if root and source and not saved_source:
            self.root.write_note(_SOURCE_MARKER, self.source.uri)
        self.models = ModelStore(self.root / "models")
        self._tables: dict[str, Table] = {}

    def __getitem__(self, name: str) -> Table:
        if name not in self._tables:
            origin = self.source / f"{name}.parquet" if self.source else None
            if origin and not origin.exists():
                origin = None
            self._tables[name] = Table(TABLES[name], self.root / name, origin)
        return self._tables[name]

    def read(self, name: str, span: TimeRange | None = None) -> DataFrame:
        return self[name].read(span)

    def read_all(self, *names: str, span: TimeRange | None = None) -> list[DataFrame]:
        return [self.read(name, span) for name in names]

    def replay(
        self, name: str, consumer: str, pace: ReplayPace = ReplayPace()
    ) -> Replay:
        """Replay a table in arrival order for ``consumer``, resuming from its last position."""
        return Replay(self[name], self.root / "replays" / consumer / name, pace)

    def sandbox(self, name: str, shared: Iterable[str] = ()) -> Warehouse:
        """Return a nested warehouse that inherits only the ``shared`` tables from this one."""
        sandbox = Warehouse(self.spark, (self.root / "sandboxes" / name).path)
        sandbox._tables = {table: self[table] for table in shared}
        return sandbox

    def register_views(self, names: Iterable[str] = TABLES) -> None:
        """Register each table's current snapshot as a temporary view with the same name."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)


Source = str | Warehouse


def open_warehouse(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> Warehouse:
    """Return ``source`` if it is a warehouse, otherwise shallow-clone it into ``output_dir``."""
    if not isinstance(source, Warehouse):
        return Warehouse(spark, root=output_dir, source=source)
    if output_dir:
        raise ValueError("a warehouse is written in place and takes no output folder")
    return source

"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A directory path, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those Spark treats as hidden."""
        statuses = self._files.listStatus(self._location) if self.exists() else ()
        if not len(statuses):
            return []
        # Fetch all paths from the JVM in one Py4J call, formatted as "{parent/a,parent/b}".
        jvm = self.spark._jvm
        parent = statuses[0].getPath().getParent().toString().rstrip("/")
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
        entry_names = f",{listing[1:-1]}".split(f",{parent}/")[1:]
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._files.getContentSummary(self._location).getLength()

    def read_note(self, name: str) -> str | None:
        """Read a text file written by :meth:`write_note`, or return None if it does not exist."""
        file_path = self / name
        if not file_path.exists():
            return None
        with closing(self._files.open(file_path._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_note(self, name: str, text: str) -> None:
        """Atomically write a small text file in this directory. ``name`` must not already exist."""

        def write_text(path: str) -> None:
            with closing(
                self._files.create(Folder(self.spark, path)._location)
            ) as stream:
                stream.write(text.encode())

        self.publish(name, write_text)

    def scratch(self) -> Folder:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self / f"scratch-{uuid.uuid4().hex}"
        self._files.mkdirs(temp_dir._location)
        self._files.deleteOnExit(temp_dir._location)
        return temp_dir

    def move_to(self, target: Folder) -> None:
        """Rename this directory to ``target``, which must not exist."""
        self._files.mkdirs(target._location.getParent())
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def publish(self, name: str, write_fn: Callable[[str], object]) -> Folder:
        """Call ``write_fn`` on a hidden staging path, then atomically rename that path to ``name``.

        Readers never see partial output, even if the writer fails midway.
        """
        staging = self / f"_draft-{uuid.uuid4().hex}"
        target = self / name
        write_fn(staging.path)
        staging.move_to(target)
        return target

    def publish_next(self, write_fn: Callable[[str], object]) -> Folder:
        """Publish under the next version number, retaining earlier versions."""
        latest_version = max(
            (int(name) for name in self.names() if name.isdigit()), default=0
        )
        return self.publish(f"{latest_version + 1:08d}", write_fn)

    def newest_edition(self) -> Folder | None:
        """Return the latest version directory written by :meth:`publish_next`, if any."""
        versions = [name for name in self.names() if name.isdigit()]
        return self / versions[-1] if versions else None

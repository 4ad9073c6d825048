"""Versioned Parquet storage for trained detectors. Saving a version again adds a new revision."""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from mastwatch.folders import Folder
from mastwatch.operators.detection import Model
from mastwatch.operators.features import BASELINE_AGGREGATES
from mastwatch.operators.forest import NODE_SCHEMA
from mastwatch.schemas import to_ddl
from mastwatch.session import run_concurrently
from mastwatch.sources.tables import single_row

_BASELINE_STAT_COLUMNS = dict.fromkeys(BASELINE_AGGREGATES, "double")
_BASELINE_SCHEMA = {"cell_id": "string", "samples": "bigint", **_BASELINE_STAT_COLUMNS}
_SUMMARY_SCHEMA = {
    "version": "string",
    "score_offset": "double",
    "train_rows": "bigint",
    "baseline_cells": "bigint",
    "node_count": "bigint",
    **_BASELINE_STAT_COLUMNS,
}


class ModelUnavailable(LookupError):
    """Raised when a model version does not exist or its files are corrupt."""


class ModelStore:
    def __init__(self, folder: Folder):
        self._folder = folder
        self._spark = folder.spark

    def save(self, model: Model) -> Folder:
        """Atomically write the model's trees, baselines and summary."""
        summary = {
            "version": model.version,
            "score_offset": model.offset,
            "train_rows": model.train_rows,
            "baseline_cells": model.baseline_cells,
            "node_count": model.nodes.num_rows,
            **model.fallback,
        }
        trees_df = self._spark.createDataFrame(model.nodes, NODE_SCHEMA).coalesce(1)

        def write_artifacts(path: str) -> None:
            run_concurrently(
                self._spark,
                lambda: trees_df.write.parquet(f"{path}/trees"),
                lambda: model.baselines.write.parquet(f"{path}/baselines"),
                lambda: single_row(self._spark, _SUMMARY_SCHEMA, summary).write.parquet(
                    f"{path}/summary"
                ),
            )

        return self._editions(model.version).publish_next(write_artifacts)

    def load(self, version: str) -> Model:
        """Load the latest revision of ``version`` and validate it against its summary."""
        revision_folder = self._editions(version).newest_edition()
        if revision_folder is None:
            raise ModelUnavailable(f"no model {version} in {self._folder.path}")
        try:
            return self._read(revision_folder)
        except (PySparkException, Py4JJavaError) as error:
            raise ModelUnavailable(
                f"cannot read the model in {revision_folder.path}"
            ) from error

    def _read(self, revision_folder: Folder) -> Model:
        def read_artifact(name: str, schema: str):
            return self._spark.read.schema(schema).parquet(
                (revision_folder / name).path
            )

        baselines_df = read_artifact("baselines", to_ddl(_BASELINE_SCHEMA))
        summary, nodes, cell_count = run_concurrently(
            self._spark,
            read_artifact("summary", to_ddl(_SUMMARY_SCHEMA)).first,
            read_artifact("trees", NODE_SCHEMA).toArrow,
            baselines_df.count,
        )
        actual_counts = (nodes.num_rows, cell_count)
        if summary is None or actual_counts != (
            summary.node_count,
            summary.baseline_cells,
        ):
            raise ModelUnavailable(f"the model in {revision_folder.path} is incomplete")
        return Model(
            version=summary.version,
            nodes=nodes,
            offset=summary.score_offset,
            baselines=baselines_df,
            fallback={stat: summary[stat] for stat in _BASELINE_STAT_COLUMNS},
            train_rows=summary.train_rows,
            baseline_cells=cell_count,
        )

    def _editions(self, version: str) -> Folder:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", version):
            raise ValueError(f"{version!r} cannot name a model folder")
        return self._folder / version

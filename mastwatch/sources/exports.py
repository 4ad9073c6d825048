"""JSON Lines exports for external systems."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from mastwatch.folders import Folder
from mastwatch.functions.documents import serialize_json
from mastwatch.schemas import to_ddl


def to_json_records(df: DataFrame) -> DataFrame:
    """Serialize each row to a one-line JSON ``record`` with explicit nulls and ISO-8601 times."""
    return df.selectExpr(f"{serialize_json('struct(*)')} AS record")


def export_json(df: DataFrame, folder: Folder) -> Folder:
    """Write ``df`` as the next export version under ``folder`` and return its location."""
    return folder.publish_next(to_json_records(df).write.text)


def read_json(export_folder: Folder, columns: Mapping[str, str]) -> DataFrame:
    """Read each raw JSON ``record`` and its fields, parsed with ``columns`` as the schema."""
    raw_df = export_folder.spark.read.text(export_folder.path)
    parsed_df = raw_df.selectExpr(
        "value AS record", f"from_json(value, '{to_ddl(columns)}') AS members"
    )
    return parsed_df.select("record", "members.*")

"""CSV datasets for dashboards and spreadsheets."""

from __future__ import annotations

from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import TillhouseError
from tillhouse.files import Folder, literal_path
from tillhouse.scratch import new_scratch_path

_COLUMNS_FILE = "_columns"
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class ExportFolder:
    """Datasets stored as UTF-8 CSV with a header. Null is an unquoted empty field; an empty string is ``""``.

    Each dataset is a plain folder, ``<path>/<name>``, so any tool can read it. It is written to a temporary folder and
    renamed on completion. The previous version moves to ``<path>/_previous`` for a retention policy to clean up.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path or new_scratch_path(spark, "export"))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a dataset and read it back. Refuse to overwrite a folder that is not an export."""
        if self.folder.exists(name) and not self.folder.exists(
            f"{name}/{_COLUMNS_FILE}"
        ):
            raise TillhouseError(
                f"{self.folder.path}/{name} exists and is not an export"
            )
        temp_dir = f"_draft-{uuid4().hex}"
        try:
            df.write.options(**_CSV_OPTIONS).csv(f"{self.folder.path}/{temp_dir}")
            self.folder.create_text(f"{temp_dir}/{_COLUMNS_FILE}", df.schema.toDDL())
            self._swap_in(temp_dir, name)
        finally:
            self.folder.remove(temp_dir)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read a dataset using the schema it was exported with."""
        # Spark also reads "" as null unless nullValue is set to a string that never occurs in the data.
        reader = self.spark.read.options(
            **_CSV_OPTIONS, multiLine="true", nullValue=uuid4().hex
        )
        schema_ddl = self.folder.read_text(f"{name}/{_COLUMNS_FILE}")
        return reader.schema(schema_ddl).csv(literal_path(f"{self.folder.path}/{name}"))

    def _swap_in(self, temp_dir: str, name: str) -> None:
        backup_dir = f"_previous/{name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
        backed_up = self.folder.exists(name) and self.folder.move(name, backup_dir)
        try:
            if self.folder.exists(name) or not self.folder.move(temp_dir, name):
                raise TillhouseError(f"cannot replace {self.folder.path}/{name}")
        finally:
            if backed_up and not self.folder.exists(name):
                self.folder.move(backup_dir, name)

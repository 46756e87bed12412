"""Export CSV or JSON Lines files to a stable path for downstream tools."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nestmill.sources.filesystem import Files

_MARKER_FILE = "_EXPORT"
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Export:
    """An output folder that holds exactly one complete export.

    Each export is written to a sibling staging folder and then renamed into place. The previous export is
    archived under ``<folder>.retired`` for manual cleanup, and is restored if the swap fails.
    Writing to a folder that contains anything other than an export raises ``FileExistsError``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._files = Files(spark, folder)
        self.folder = self._files.root

    def write_csv(self, df: DataFrame) -> None:
        """Write CSV, with NULL as an empty field and an empty string as a pair of quotes.

        Reading the part files in name order preserves the DataFrame's sort order.
        """
        self._replace(df.write.options(**_CSV_OPTIONS).csv)

    def write_lines(self, lines_df: DataFrame) -> None:
        """Write a single-column DataFrame as UTF-8 lines. Values must not contain line feeds."""
        self._replace(lines_df.write.option("lineSep", "\n").text)

    def read_csv(self, schema: StructType | str) -> DataFrame:
        """Read the export with an explicit schema, failing on any malformed row."""
        # With the default nullValue (an empty string), a quoted empty field would also be read as NULL.
        options = {
            **_CSV_OPTIONS,
            "multiLine": True,
            "mode": "FAILFAST",
            "nullValue": uuid.uuid4().hex,
        }
        return self._spark.read.schema(schema).options(**options).csv(self.folder)

    def _replace(self, write_fn: Callable[[str], None]) -> None:
        files = self._files
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        if files.names(f"{self.folder}/*") and not files.exists(
            f"{self.folder}/{_MARKER_FILE}"
        ):
            raise FileExistsError(f"{self.folder} holds something other than an export")
        staging_path = f"{self.folder}.draft-{run_id}"
        archive_path = f"{self.folder}.retired/{run_id}"
        try:
            write_fn(staging_path)
            files.publish_text(f"{staging_path}/{_MARKER_FILE}", "")
            if files.exists(self.folder):
                files.rename(self.folder, archive_path)
            files.rename(staging_path, self.folder)
        finally:
            if files.exists(archive_path) and not files.exists(self.folder):
                files.rename(archive_path, self.folder)
            files.remove(staging_path)

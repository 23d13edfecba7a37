"""CSV exports for dashboards and end users, written so that every value round-trips unchanged."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daymark.sources.files import Folder

# RFC 4180: quotes are doubled, backslashes are literal, and whitespace is preserved.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

VERSIONS = ".versions"

_NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
_OUTPUT_FILE_PATTERN = re.compile(r"/(part-\d+-[^/]*\.csv|_SUCCESS)$")


class CsvExport:
    """A directory that contains only the latest export, readable by any CSV reader.

    Data is written to a staging directory under ``<path>.versions``, which is renamed into place
    only after the write completes. The previous export is archived under ``<path>.versions`` as
    ``old-*``; no file is ever deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def replace(self, df: DataFrame) -> str:
        """Replace the export with ``df`` and return its path. Raise if it has unrelated files."""
        if self._folder.is_file() or not all(
            map(_OUTPUT_FILE_PATTERN.search, self._folder.glob("*"))
        ):
            raise FileExistsError(f"{self.path} holds something other than an export")
        versions_dir = self.path + VERSIONS
        version_id = uuid.uuid4().hex
        staging, backup = (
            Folder(self.spark, f"{versions_dir}/{prefix}-{version_id}")
            for prefix in ("new", "old")
        )
        df.write.options(**DIALECT, **_NO_SUCCESS_MARKER_OPTIONS).csv(staging.path)
        if self._folder.exists():
            self._folder.rename(backup.path)
        try:
            staging.rename(self.path)
        finally:
            if not self._folder.exists() and backup.exists():
                backup.rename(self.path)
        return self.path

    def read(self, schema: StructType) -> DataFrame:
        """Read the latest export. A header that does not match ``schema`` is an error."""
        if not self._folder.has("*.csv"):
            raise FileNotFoundError(f"nothing was exported to {self.path}")
        reader = self.spark.read.schema(schema).options(**DIALECT)
        return reader.csv(
            self.path, multiLine=True, enforceSchema=False, mode="FAILFAST"
        )

"""CSV table store that preserves types and values on a round trip."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import sha2, when
from pyspark.sql.types import StructType

from trialveil.functions.text import named
from trialveil.sources.folder import FolderStore

# Multiline CSV files are not splittable, so cap the rows per file to keep reads parallel.
ROWS_PER_FILE = 1_000_000

# Quotes are escaped by doubling and whitespace is preserved. Null is written as an empty field
# and the empty string as "".
DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class CsvStore(FolderStore):
    """CSV tables under ``root``, optionally partitioned by the ``folder_per`` column.

    Each table directory is self-contained: it holds the schema file and a single export.
    """

    def __init__(self, spark: SparkSession, root: str, folder_per: str | None = None):
        super().__init__(spark, root)
        self._folder_per = folder_per

    def _save(self, df: DataFrame, folder: str) -> None:
        writer = df.write
        if self._folder_per is not None:
            # Partition paths cannot distinguish null from the empty string, so partition by a
            # derived column and keep the original in the data files.
            partition_col = f"{self._folder_per}_folder"
            output_df = df.withColumn(
                partition_col, _safe_partition_value(named(self._folder_per))
            )
            # Rebalance to avoid small files while still splitting skewed partitions.
            writer = output_df.hint("rebalance", partition_col).write.partitionBy(
                partition_col
            )
        writer.options(**DIALECT, maxRecordsPerFile=ROWS_PER_FILE).csv(
            self._files.url(folder)
        )

    def _load(self, schema: StructType, urls: Sequence[str]) -> DataFrame:
        # The parser substitutes the null marker for unquoted empty fields. Using a marker that
        # never occurs in the data means only those fields become null and "" stays an empty string.
        null_marker = uuid.uuid4().hex
        reader = self.spark.read.schema(schema).options(**DIALECT)
        return reader.csv(
            list(urls),
            nullValue=null_marker,
            multiLine=True,
            mode="FAILFAST",
            recursiveFileLookup=True,
        )


def _safe_partition_value(value: Column) -> Column:
    """Return the value as a string if it is path-safe on every file system, otherwise its hash."""
    text = value.cast("string")
    return when(text.rlike(r"\A[A-Za-z0-9_.-]{0,100}\z"), text).otherwise(
        sha2(text, 256)
    )

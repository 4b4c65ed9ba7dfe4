"""Staging CSV: written with a header and read back with a declared schema.

Both sides use RFC 4180 quoting (a quote inside a value is doubled), keep
surrounding white space, and read multi-line records, so JSON list text, commas,
apostrophes and embedded line breaks survive a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the folder at ``path`` with CSV files, one header row per file."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             multi_line: bool = True) -> DataFrame:
    """Read staging CSV. With a schema nothing is inferred; without one, types are inferred.

    Multi-line records make each file one read task, so parallelism comes from
    the number of files a parallel write produced.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)

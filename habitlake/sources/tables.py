"""Scans of the stored tables, as batches or as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from habitlake import schemas


def table_path(base_dir: str, name: str) -> str:
    """Where table ``name`` is stored below ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` below ``base_dir`` with its declared column order.

    The projection is lazy, so Catalyst prunes unused columns and pushes filters
    into the Parquet scan.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    schema = schemas.TABLES.get(name)
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of new files, with the declared schema.

    A table stored as a folder is watched for new files. A table stored as a
    single file is read from its folder through a file-name filter, since a file
    stream needs a folder to watch.
    """
    schema = schemas.TABLES[name]
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)

"""Batch and streaming readers for the input tables."""

import re

from pyspark.sql import DataFrame, SparkSession

from wattweave.schemas import TABLE_SCHEMAS
from wattweave.sources import files


def read_input(
    spark: SparkSession, table: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or directory using the declared schema of ``table``."""
    return spark.read.schema(TABLE_SCHEMAS[table]).format(file_format).load(path)


def stream_input(
    spark: SparkSession,
    table: str,
    path: str,
    file_format: str = "parquet",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read a directory or a single file as a stream, using the declared schema of ``table``."""
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = re.sub(r"[^/]+\Z", r"{\g<0>}", path)
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, the source skips files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").format(file_format).load(path)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return read_input(spark, table, table_path(data_dir, table))


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir`` as a stream."""
    return stream_input(spark, table, table_path(data_dir, table))

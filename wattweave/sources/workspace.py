"""Checkpoint and stage intermediate results on shared storage so that they survive executor loss."""

import io
import tempfile
import uuid
import zipfile
from functools import cache, reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct

from wattweave.sources import files

# Parquet v2 uses delta encoding, which suits increasing values such as timestamps and ``seq``.
COMPACT_PARQUET_OPTIONS = {"parquet.writer.version": "v2", "compression": "zstd"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wattweave-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame that several downstream steps reuse."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialise_together(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint several DataFrames in one job, so that shared shuffles run only once."""
    struct_dfs = [
        df.select(struct("*").alias(f"part_{index}")) for index, df in enumerate(dfs)
    ]
    combined_df = materialise(
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            struct_dfs,
        )
    )
    return [
        combined_df.filter(isnotnull(struct_col)).select(f"{struct_col}.*")
        for struct_col in combined_df.columns
    ]


def stage_as_table(df: DataFrame, **options: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that downstream joins are planned with its actual size.

    A checkpoint would keep the original plan's size estimate, which every self-join in a loop would square.
    """
    path = new_folder(df.sparkSession, "stage")
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it, so that tasks can import it on executors where it is not installed."""
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    path = f"{new_folder(spark, package_dir.name)}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)

"""Helpers for measuring job cost using stage metrics from Spark's status store."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, timestamp_seconds

from wattweave.schemas import Measurement


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of the stages run inside the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stage_metrics = []

    def iter_stages():
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        newest_first = (
            jvm_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while newest_first.hasNext():
            yield newest_first.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    yield stage_metrics
    for stage in iter_stages():
        if stage.stageId() <= last_stage_id:
            break
        stage_metrics.append(stage)


def count_shuffled_rows(stages: list) -> int:
    """Return the total number of shuffle records written by the stages."""
    return sum(stage.shuffleWriteRecords() for stage in stages)


def get_scan_stage_memory(stages: list, min_rows: int) -> list[int]:
    """Return the peak execution memory, in bytes, of each stage that scanned and shuffled at least ``min_rows``."""
    large_stages = (
        stage
        for stage in stages
        if min(stage.inputRecords(), stage.shuffleWriteRecords()) >= min_rows
    )
    return [stage.peakExecutionMemory() for stage in large_stages]


def generate_regular_readings(
    spark: SparkSession, measurement: Measurement, n_rows: int
) -> DataFrame:
    """Generate synthetic readings for four sites, each reporting once per minute."""
    minute = floor(col("id") / 4)
    key_cols = {
        "seq": col("id"),
        "site_id": col("id") % 4,
        "ts": timestamp_seconds(minute * 60),
    }
    value_cols = {"room": lit("balcony")} | dict.fromkeys(
        measurement.fields, minute / 8
    )
    return (
        spark.range(n_rows, numPartitions=2)
        .withColumns(key_cols | value_cols)
        .select(*measurement.columns)
    )

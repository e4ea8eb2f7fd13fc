"""Tests for query plan properties that affect performance on large or skewed data."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    count,
    lit,
    spark_partition_id,
    sqrt,
    timestamp_seconds,
)

from tests.helpers import utc_ts, list_part_files
from wattweave.cli import QUERIES
from wattweave.operators.points import merge_points
from wattweave.plans.power import derive_meter_power
from wattweave.schemas import METER
from wattweave.sources.inputs import read_table
from wattweave.sources.tables import LogTable


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    ("name", "n_scans"),
    [
        ("minute_balance", 2),
        ("counter_drops", 2),
        ("frozen_meter_runs", 1),
        ("appliance_runs", 1),
        ("export_episodes", 1),
        ("quarter_hour_energy", 1),
        ("period_import_totals", 1),
        ("chart_downsample", 1),
    ],
)
def test_plan_scans_each_input_once_and_avoids_unscalable_operators(
    spark, messy_dir, name, n_scans
):
    plan = get_final_plan(QUERIES[name](spark, messy_dir))
    assert plan.count("FileScan") == n_scans
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|EvalPython", plan)


def test_payload_is_parsed_once(spark, messy_dir):
    assert (
        get_final_plan(QUERIES["decode_plug_messages"](spark, messy_dir)).count(
            "from_json"
        )
        == 1
    )


def get_shuffle_row_counts(plan):
    """Return the number of rows written by each shuffle in an executed plan."""
    node_name = plan.nodeName()
    children = plan.children()
    if node_name == "AdaptiveSparkPlan" or node_name.endswith("QueryStage"):
        return get_shuffle_row_counts(
            plan.executedPlan() if node_name == "AdaptiveSparkPlan" else plan.plan()
        )
    node_counts = (
        [plan.metrics().apply("shuffleRecordsWritten").value()]
        if node_name == "Exchange"
        else []
    )
    return node_counts + [
        n_rows
        for i in range(children.size())
        for n_rows in get_shuffle_row_counts(children.apply(i))
    ]


@pytest.mark.parametrize(("name", "n_shuffles"), [("minute_balance", 4)])
def test_gap_filling_shuffles_inputs_only_to_merge_and_partition_by_day(
    spark, sample_dir, name, n_shuffles
):
    execution = QUERIES[name](spark, sample_dir)._jdf.queryExecution()
    execution.toRdd().count()
    shuffle_sizes = get_shuffle_row_counts(execution.executedPlan())
    assert sum(size > max(shuffle_sizes) / 10 for size in shuffle_sizes) == n_shuffles


def test_decoding_does_not_shuffle_payloads_when_input_has_enough_partitions(
    spark, messy_dir, tmp_path
):
    messages_df = read_table(spark, messy_dir, "messages")
    messages_df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        f"{tmp_path}/messages.parquet"
    )
    read_table(spark, messy_dir, "devices").write.parquet(f"{tmp_path}/devices.parquet")
    plan = get_final_plan(QUERIES["decode_meter_messages"](spark, str(tmp_path)))
    post_shuffle_plan, _ = re.split(r"\bExchange", plan)
    assert "payload" not in post_shuffle_plan


def test_predicate_pushdown_and_column_pruning(spark, messy_dir):
    plan = get_final_plan(QUERIES["daily_energy"](spark, messy_dir))
    assert "EqualTo(room,balcony)" in plan
    assert not any("watt" in line for line in plan.splitlines() if "FileScan" in line)


def test_daily_first_uses_hash_aggregate_without_sorting_readings(spark, messy_dir):
    scan_stage = get_final_plan(QUERIES["daily_first"](spark, messy_dir)).rsplit(
        "Exchange", 1
    )[1]
    assert "HashAggregate" in scan_stage and "Sort" not in scan_stage


def test_skewed_site_is_distributed_across_partitions(spark):
    epoch_seconds = col("id") * 10
    writes_df = spark.range(1_000_000).select(
        col("id").alias("seq"),
        lit(1).alias("site_id"),
        timestamp_seconds(epoch_seconds).alias("ts"),
        *[sqrt(epoch_seconds).alias(field) for field in METER.fields],
    )
    partition_counts_df = (
        derive_meter_power(merge_points(writes_df, METER))
        .groupBy(spark_partition_id())
        .agg(count("net_w"))
    )
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert (
        sum(partition_sizes) == 999_999
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_skewed_day_is_written_by_multiple_tasks(spark, tmp_path):
    skewed_df = spark.range(2_000_000, numPartitions=8).withColumn(
        "ts", lit(utc_ts("10:00"))
    )
    LogTable(spark, str(tmp_path), "id bigint, ts timestamp", "ts").append(skewed_df)
    file_row_counts = [
        pq.read_metadata(path).num_rows for path in list_part_files(tmp_path)
    ]
    assert (
        sum(file_row_counts) == 2_000_000
        and max(file_row_counts) <= sum(file_row_counts) / 2
    )

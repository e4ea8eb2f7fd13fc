"""Resource usage tests for chunked aggregation, which is used to import dumps."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, spark_partition_id, when

from tests.costs import recorded_stages, count_shuffled_rows, generate_regular_readings
from tests.helpers import collect_sorted
from wattweave.operators.chunks import aggregate_in_chunks


def test_chunked_aggregation_balances_tasks_and_combines_hot_key_before_shuffle(spark):
    df = spark.range(60_000).select(when(col("id") < 20_000, col("id")).alias("point"))
    df = df.withColumn("key", floor(col("point") / 100))
    with recorded_stages(spark) as stages:
        counts_df = aggregate_in_chunks(
            df,
            ["key"],
            lambda chunk_df: chunk_df.groupBy("key", "point").count(),
            rows_per_task=500,
        )
        partition_stats = collect_sorted(
            counts_df.groupBy(spark_partition_id()).agg(count("*"), F.sum("count"))
        )
    _, group_counts, row_counts = zip(*partition_stats, strict=True)
    assert (sum(group_counts), sum(row_counts)) == (20_001, 60_000)
    assert max(group_counts) < 1000 and count_shuffled_rows(stages) < 21_000

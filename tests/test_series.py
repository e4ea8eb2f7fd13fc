"""Tests that compare the chunked operators with plain window functions over the full series."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    equal_null,
    explode,
    expr,
    first,
    isnotnull,
    lag,
    last,
    lit,
    min_by,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tests.helpers import utc_ts, make_df, collect_sorted
from wattweave.operators import series as ops
from wattweave.operators.grid import split_spans_by_day, densify, resample
from wattweave.operators.runs import summarise_runs

SERIES = ops.SeriesSpec(["key"])


@pytest.fixture(scope="module")
def rows():
    """Random series of varying length, one with a null key, covering dense, sparse, all-null and missing days."""
    rng, records = random.Random(3), []
    for key in [None, *range(60)]:
        ts, null_ratio = utc_ts("1969-12-28 23:59:00"), rng.choice([0, 0.5, 0.95, 1])
        for _ in range(rng.choice([1, 2, 10, 80])):
            ts += timedelta(seconds=rng.choice([1, 60, 3600, 3600, 86_400, 300_000]))
            records.append(
                (
                    key,
                    ts,
                    *[
                        None if rng.random() < null_ratio else rng.randrange(3)
                        for _ in "ab"
                    ],
                )
            )
    return make_df("key int, ts timestamp, a bigint, b bigint", records)


@pytest.fixture(scope="module")
def whole():
    return Window.partitionBy("key").orderBy("ts")


def test_previous_row_matches_lag(rows, whole):
    chunked_df = ops.with_previous_row(rows, SERIES, ["a"])
    expected = collect_sorted(
        rows, "key", "ts", lag("ts").over(whole), lag("a").over(whole)
    )
    assert collect_sorted(chunked_df, "key", "ts", "prev_ts", "prev_a") == expected


def test_balanced_chunks_split_skewed_key(spark):
    skewed_df = spark.range(2_000_000).select(
        lit(1).alias("key"), xxhash64("id").alias("seq")
    )
    series = ops.SeriesSpec(["key"], "seq", "chunk")
    lagged_df = ops.with_previous_row(
        ops.with_balanced_chunks(skewed_df, series), series
    )
    chunks = collect_sorted(
        lagged_df.groupBy("chunk").agg(
            F.min("seq"), F.max("seq"), min_by("prev_seq", "seq")
        )
    )
    assert len(chunks) > 1
    assert [prev_seq for *_, prev_seq in chunks] == [
        None,
        *[max_seq for _, _, max_seq, _ in chunks[:-1]],
    ]


def test_nearest_values_in_both_directions(rows, whole):
    preceding_window = whole.rowsBetween(Window.unboundedPreceding, -1)
    following_window = whole.rowsBetween(1, Window.unboundedFollowing)
    expected_cols = [
        last("a", True).over(preceding_window),
        last(when(isnotnull("b"), col("ts")), True).over(preceding_window),
        first("b", True).over(following_window),
    ]
    chunked_df = ops.with_nearest_values(rows, SERIES, before=["a", "b"], after=["b"])
    assert collect_sorted(
        chunked_df, "key", "ts", "prev_a", "prev_b_at", "next_b"
    ) == collect_sorted(rows, "key", "ts", *expected_cols)


def test_backfill_and_forward_fill(rows, whole):
    backfilled = first("a", True).over(whole.rowsBetween(0, Window.unboundedFollowing))
    assert collect_sorted(
        ops.backfill(rows, SERIES, "a"), "key", "ts", "a"
    ) == collect_sorted(rows, "key", "ts", backfilled)
    forward_filled = last("a", True).over(whole)
    assert collect_sorted(
        ops.forward_fill(rows, SERIES, "a"), "key", "ts", "a"
    ) == collect_sorted(rows, "key", "ts", forward_filled)


@pytest.mark.parametrize("n_rows", [2, 9])
def test_rolling_mean_spans_sparse_days(rows, whole, n_rows):
    mean = ops.rolling_mean("a", SERIES, n_rows)
    chunked_df = ops.with_trailing_rows(
        rows, SERIES, n_rows - 1, lambda padded_df: padded_df.withColumn("mean", mean)
    )
    expected_col = avg("a").over(whole.rowsBetween(1 - n_rows, 0))
    assert collect_sorted(chunked_df, "key", "ts", "mean") == collect_sorted(
        rows, "key", "ts", expected_col
    )


def test_running_totals_and_row_numbers(rows, whole):
    expected_cols = [
        F.sum("a").over(whole),
        F.sum("a").over(Window.partitionBy("key")),
        row_number().over(whole),
    ]
    chunked_df = ops.with_row_numbers(
        ops.with_running_totals(rows, SERIES, ["a"]), SERIES, "row_no"
    )
    assert collect_sorted(
        chunked_df, "key", "ts", "running_a", "total_a", "row_no"
    ) == collect_sorted(rows, "key", "ts", *expected_cols)


@pytest.mark.parametrize("min_rows", [1, 3])
def test_runs_are_merged_across_day_boundaries(rows, min_rows):
    expected = []
    for (key, _), run_rows in groupby(
        collect_sorted(rows, "key", "ts", "a"), lambda row: (row[0], row[2])
    ):
        timestamps = [ts for _, ts, _ in run_rows]
        if len(timestamps) >= min_rows:
            expected.append((key, timestamps[0], len(timestamps), timestamps[-1]))
    lagged_df = ops.with_previous_row(rows, SERIES, ["a"])
    runs_df = summarise_runs(
        lagged_df,
        SERIES,
        equal_null("a", "prev_a"),
        {"end_ts": (F.max, "ts")},
        min_rows,
    )
    assert collect_sorted(runs_df) == expected


def test_densify_matches_left_join_with_full_grid(rows):
    hourly_df = resample(
        rows.dropna(subset="key"),
        ["key"],
        3600,
        "hour",
        avg("a").alias("a"),
        counters=["b"],
    )
    span = sequence(F.min("hour"), F.max("hour"), expr("interval 1 hour"))
    grid_df = (
        hourly_df.groupBy("key")
        .agg(span.alias("span"))
        .select("key", explode("span").alias("hour"))
    )
    assert collect_sorted(densify(hourly_df, ["key"], 3600, "hour")) == collect_sorted(
        grid_df.join(hourly_df, ["key", "hour"], "left")
    )


def test_slot_length_must_divide_day_evenly(rows):
    with pytest.raises(ValueError, match="fill a day"):
        split_spans_by_day(rows, 7)

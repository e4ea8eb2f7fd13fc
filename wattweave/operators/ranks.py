"""Exact order statistics for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    isnotnull,
    log1p,
    signum,
    when,
)

from wattweave.operators.series import SeriesSpec, with_running_totals

# Values are ranked within logarithmic buckets, each about 6 percent wide.
_BANDS_PER_LOG_UNIT = 16


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences of each non-null value per group, as the column ``n``."""
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("n"))
    )


def with_ranks(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add each value's highest rank (``running_n``) and the group size (``total_n``) to ``value_counts`` output."""
    bucket = floor(signum(value_col) * log1p(F.abs(value_col)) * _BANDS_PER_LOG_UNIT)
    return with_running_totals(
        counts.withColumn("_band", bucket), SeriesSpec(keys, value_col, "_band"), ["n"]
    ).drop("_band")


def ranked_percentile(value_col: str, percent: int) -> Column:
    """Aggregate ``with_ranks`` output to the nearest-rank percentile, at rank ``ceil(total_n * percent / 100)``."""
    return F.min(
        when(col("running_n") * 100 >= col("total_n") * percent, col(value_col))
    )


def ranked_median(value_col: str) -> Column:
    """Aggregate ``with_ranks`` output to the median, averaging the two middle values if the count is even."""
    upper_median = F.min(when(col("running_n") * 2 > col("total_n"), col(value_col)))
    return (ranked_percentile(value_col, 50) + upper_median) / 2


def small_group_percentile(value_col: str, percent: int) -> Column:
    """Aggregate to the same percentile as ``ranked_percentile``, for small groups bounded by a calendar period."""
    return expr(f"percentile_disc({percent / 100}) within group (order by {value_col})")

"""Window operations that never shuffle an entire series into a single task.

A series is split into chunks (UTC days by default), and each window runs within one chunk. Data needed
from other chunks, at any distance, is supplied as a few *overlap* rows: each chunk is reduced to its
boundary rows, only those are shuffled by series, and they are copied to the chunks that need them.
The results are identical to those of a plain window over the whole series.

Merged points have whole-second timestamps, so a chunk holds at most 86,400 of them regardless of write volume.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    first,
    isnotnull,
    lag,
    last,
    lit,
    row_number,
    spark_partition_id,
)

from wattweave.functions.timestamps import utc_date
from wattweave.sources.workspace import materialise

_OVERLAP_FLAG_COLUMN = "_borrowed"


@dataclass(frozen=True)
class SeriesSpec:
    """The key, order and chunk columns of a series.

    ``order`` must be unique and non-null within ``keys``, and ``chunk`` must be non-decreasing in ``order``.
    A missing chunk column defaults to the UTC date of ``order``. Operators keep that column in their output,
    because including it in a downstream grouping key avoids a shuffle.
    """

    keys: Sequence[str]
    order: str = "ts"
    chunk: str = "utc_day"

    @property
    def chunk_keys(self) -> list[str]:
        """The columns that identify one chunk."""
        return [*self.keys, self.chunk]

    @property
    def within_chunk(self) -> WindowSpec:
        """A window over the rows of one chunk, in ascending order."""
        return Window.partitionBy(*self.chunk_keys).orderBy(self.order)

    @property
    def backwards(self) -> WindowSpec:
        """A window over the rows of one chunk, in descending order."""
        return Window.partitionBy(*self.chunk_keys).orderBy(desc(self.order))

    @property
    def across_chunks(self) -> WindowSpec:
        """A window over the chunks of one series, for DataFrames with one row per chunk."""
        return Window.partitionBy(*self.keys).orderBy(self.chunk)

    def with_chunk(self, df: DataFrame) -> DataFrame:
        """Add the chunk column if it is missing."""
        return (
            df
            if self.chunk in df.columns
            else df.withColumn(self.chunk, utc_date(self.order))
        )

    def split(self, df: DataFrame) -> DataFrame:
        """Repartition by chunk. The boundary row aggregation and the windows both reuse this shuffle."""
        return self.with_chunk(df).repartition(*self.chunk_keys)


def with_balanced_chunks(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add a chunk column balanced by row count, for series with an unbounded number of rows per time interval.

    Range boundaries are sampled, so the result is checkpointed to ensure that all consumers see the same chunks.
    """
    partitioned_df = df.repartitionByRange(*series.keys, series.order)
    return materialise(partitioned_df.withColumn(series.chunk, spark_partition_id()))


def with_previous_row(
    df: DataFrame, series: SeriesSpec, columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``prev_<column>`` from the previous row, including nulls, for ``columns`` and the order column."""
    chunked_df = series.split(df)
    lag_cols = {
        f"prev_{name}": lag(name).over(series.within_chunk)
        for name in (series.order, *columns)
    }
    overlap_df = _find_boundary_rows(
        chunked_df, series, before=[series.order], after=[]
    )
    return _compute_with_overlap(
        chunked_df,
        overlap_df,
        series,
        lambda padded_df: padded_df.withColumns(lag_cols),
    )


def with_nearest_values(
    df: DataFrame,
    series: SeriesSpec,
    before: Sequence[str] = (),
    after: Sequence[str] = (),
) -> DataFrame:
    """Add the nearest non-null values from preceding or following rows, at any distance.

    Each column in ``before`` adds ``prev_<column>`` and that row's order value, ``prev_<column>_at``.
    Each column in ``after`` adds ``next_<column>`` and ``next_<column>_at``.
    """
    chunked_df = series.split(df)
    nearest_cols = {}
    for prefix, window_func, names in (
        ("prev", previous_value, before),
        ("next", next_value, after),
    ):
        for name in names:
            order_expr = f"nvl2({name}, {series.order}, null)"
            nearest_cols[f"{prefix}_{name}"] = window_func(name, series.within_chunk)
            nearest_cols[f"{prefix}_{name}_at"] = window_func(
                order_expr, series.within_chunk
            )
    overlap_df = _find_boundary_rows(chunked_df, series, before, after)
    return _compute_with_overlap(
        chunked_df,
        overlap_df,
        series,
        lambda padded_df: padded_df.withColumns(nearest_cols),
    )


def with_following_rows(
    df: DataFrame,
    series: SeriesSpec,
    columns: Sequence[str],
    compute: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``compute``, whose windows may look ahead as far as the next non-null value of each of ``columns``."""
    chunked_df = series.split(df)
    return _compute_with_overlap(
        chunked_df,
        _find_boundary_rows(chunked_df, series, before=[], after=columns),
        series,
        compute,
    )


def current_or_next_value(value: Column | str, series: SeriesSpec) -> Column:
    """Return the row's value or, if null, the next non-null value in its chunk. See ``with_following_rows``."""
    return last(value, ignorenulls=True).over(
        series.backwards.rowsBetween(Window.unboundedPreceding, 0)
    )


def backfill(df: DataFrame, series: SeriesSpec, *columns: str) -> DataFrame:
    """Replace each null in ``columns`` with the next non-null value in the series."""
    filled_cols = {name: current_or_next_value(name, series) for name in columns}
    return with_following_rows(
        df, series, columns, lambda padded_df: padded_df.withColumns(filled_cols)
    )


def forward_fill(df: DataFrame, series: SeriesSpec, *columns: str) -> DataFrame:
    """Replace each null in ``columns`` with the previous non-null value in the series."""
    filled_cols = {name: coalesce(name, f"prev_{name}") for name in columns}
    return (
        with_nearest_values(df, series, before=columns)
        .withColumns(filled_cols)
        .select(series.with_chunk(df).columns)
    )


def with_trailing_rows(
    df: DataFrame,
    series: SeriesSpec,
    lookback: int,
    compute: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``compute``, whose windows over ``series.within_chunk`` may look back ``lookback`` rows in total."""
    chunked_df = series.split(df)
    row_number_desc = row_number().over(series.backwards)
    tail_df = (
        chunked_df.withColumn("_from_end", row_number_desc)
        .filter(col("_from_end") <= lookback)
        .drop("_from_end")
    )
    lookahead_window = (
        Window.partitionBy(*series.keys).orderBy(series.order).rowsBetween(1, lookback)
    )
    overlap_df = (
        tail_df.withColumn(
            "_borrowers", collect_set(series.chunk).over(lookahead_window)
        )
        .withColumn(
            series.chunk, explode(array_remove("_borrowers", col(series.chunk)))
        )
        .drop("_borrowers")
    )
    return _compute_with_overlap(chunked_df, overlap_df, series, compute)


def rolling_mean(value: Column | str, series: SeriesSpec, n_rows: int) -> Column:
    """Average the non-null values of the current and previous ``n_rows - 1`` rows. Use within ``with_trailing_rows``."""
    return avg(value).over(series.within_chunk.rowsBetween(1 - n_rows, 0))


def with_running_totals(
    df: DataFrame, series: SeriesSpec, columns: Sequence[str]
) -> DataFrame:
    """Add the cumulative sum including the current row (``running_<column>``) and the series total (``total_<column>``)."""
    chunked_df = series.with_chunk(df)
    preceding_chunks = series.across_chunks.rowsBetween(Window.unboundedPreceding, -1)
    all_chunks = series.across_chunks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = chunked_df.groupBy(*series.chunk_keys).agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    # Offset rows have a null order value, so each sorts first in its chunk.
    chunk_offsets = subtotals.select(
        *series.chunk_keys,
        *[F.sum(name).over(all_chunks).alias(f"total_{name}") for name in columns],
        *[F.sum(name).over(preceding_chunks).alias(name) for name in columns],
    )
    running_window = series.within_chunk.rowsBetween(Window.unboundedPreceding, 0)
    sum_cols = {f"running_{name}": F.sum(name).over(running_window) for name in columns}
    sum_cols |= {
        f"total_{name}": first(f"total_{name}").over(running_window) for name in columns
    }
    padded_df = chunked_df.unionByName(chunk_offsets, allowMissingColumns=True)
    return padded_df.withColumns(sum_cols).filter(isnotnull(series.order))


def with_row_numbers(df: DataFrame, series: SeriesSpec, name: str) -> DataFrame:
    """Number the rows of each series, starting at 1."""
    numbered_df = with_running_totals(df.withColumn("one", lit(1)), series, ["one"])
    return numbered_df.withColumnRenamed("running_one", name).drop("one", "total_one")


def previous_value(expression: str, window: WindowSpec) -> Column:
    """Return the previous non-null value of a SQL expression in the window."""
    return last(expr(expression), ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def next_value(expression: str, window: WindowSpec) -> Column:
    """Return the next non-null value of a SQL expression in linear time; ``first`` over following rows is quadratic."""
    return expr(f"lead({expression}) ignore nulls").over(window)


def _find_boundary_rows(
    chunked_df: DataFrame,
    series: SeriesSpec,
    before: Sequence[str],
    after: Sequence[str],
) -> DataFrame:
    """For each chunk and column in ``before`` or ``after``, find the nearest row outside the chunk where it is non-null.

    Columns are aggregated individually rather than as a struct. This allows a hash aggregate and lets the
    optimiser prune the same columns here as in ``chunked_df``, which is required for shuffle reuse.
    """
    value_cols = [
        column for column in chunked_df.columns if column not in series.chunk_keys
    ]
    searches = [(previous_value, "max_by", name) for name in before] + [
        (next_value, "min_by", name) for name in after
    ]
    boundary_aggs = []
    nearest_values = {column: [] for column in value_cols}
    for index, (window_func, agg_name, name) in enumerate(searches):
        for column in value_cols:
            boundary_aggs.append(
                expr(
                    f"{agg_name}({column}, nvl2({name}, {series.order}, null)) as _{index}_{column}"
                )
            )
            # Wrap the value in an array so that null values are preserved, while chunks with no matching row are skipped.
            wrapped_expr = (
                f"nvl2(_{index}_{series.order}, array(_{index}_{column}), null)"
            )
            nearest_values[column].append(
                window_func(wrapped_expr, series.across_chunks)
            )
    search_results = {
        column: array(*values) for column, values in nearest_values.items()
    }
    return (
        chunked_df.groupBy(*series.chunk_keys)
        .agg(*boundary_aggs)
        .withColumns(search_results)
        .selectExpr("*", f"explode(sequence(0, {len(searches) - 1})) as _search")
        .selectExpr(
            *series.chunk_keys,
            *[f"{column}[_search][0] as {column}" for column in value_cols],
        )
        .filter(isnotnull(series.order))
    )


def _compute_with_overlap(
    chunked_df: DataFrame,
    overlap_df: DataFrame,
    series: SeriesSpec,
    compute: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``compute`` to the chunks padded with their overlap rows, then drop the overlap rows.

    A union of co-partitioned DataFrames preserves the partitioning, so only the overlap rows are shuffled.
    """
    flagged_overlap_df = series.split(overlap_df).withColumn(
        _OVERLAP_FLAG_COLUMN, lit(True)
    )
    padded_df = chunked_df.withColumn(_OVERLAP_FLAG_COLUMN, lit(False)).unionByName(
        flagged_overlap_df
    )
    return (
        compute(padded_df).filter(~col(_OVERLAP_FLAG_COLUMN)).drop(_OVERLAP_FLAG_COLUMN)
    )

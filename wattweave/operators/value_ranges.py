"""Iteratively update a value range per group until the set of in-range values converges.

Outlier clipping and two-level splitting both use this iteration. It runs on distinct value counts,
which are far fewer than the readings. A group that fits in one block iterates within a single row.
A larger group stays distributed across blocks, and each iteration runs as a Spark job.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from wattweave.operators.columns import with_columns_once
from wattweave.operators.ranks import value_counts
from wattweave.sources.workspace import materialise, stage_as_table

BLOCK_SIZE = 100_000

# Computes the next inclusive bounds from the summaries of the current in-range values and of all values.
# A summary is a struct of ``n``, ``total``, ``scatter`` (sum of squared deviations), ``low`` and ``high``.
NextBounds = Callable[[Column, Column], tuple[Column, Column]]


def converge_range(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    next_bounds: NextBounds,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Iterate each group's range to convergence, starting from all of its values.

    Returns the final in-range summary (``inside``), the summary of all values (``whole``) and the number of
    iterations that changed the in-range set (``n_moves``). To guarantee termination, that set must either only
    shrink, or only grow after the first iteration.
    """
    counts = value_counts(df, keys, value_col).withColumn("group", struct(*keys))
    block_counts = counts.groupBy("group").agg(
        ceil(count_if(col("n") > 0) / block_size).alias("n_blocks")
    )
    entry = _build_summary(
        col("n"), col(value_col) * col("n"), lit(0.0), col(value_col), col(value_col)
    )
    blocks = materialise(
        counts.join(block_counts, "group")
        .groupBy(
            "group", "n_blocks", pmod(F.hash(value_col), "n_blocks").alias("block")
        )
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    converged_df = _converge_in_row(blocks.filter(col("n_blocks") == 1), next_bounds)
    multi_block_df = blocks.filter(col("n_blocks") > 1)
    if not multi_block_df.isEmpty():
        converged_df = converged_df.unionByName(
            _converge_across_blocks(multi_block_df, next_bounds)
        )
    states = with_columns_once(converged_df, {"final": col("state")})
    return states.select("group.*", "whole", "final.inside", "final.n_moves")


def mean(summary: Column) -> Column:
    """Return the mean of a summary, clamped to its value range to guard against rounding error."""
    return greatest(
        summary.low, least(summary.high, try_divide(summary.total, summary.n))
    )


def population_stddev(summary: Column) -> Column:
    """Return the population standard deviation of a summary."""
    return sqrt(try_divide(summary.scatter, summary.n))


def _converge_in_row(blocks: DataFrame, next_bounds: NextBounds) -> DataFrame:
    def update_state(state: Column, _: Column) -> Column:
        new_state = _merge_summaries(
            _inside(state), lambda in_range: _next_state(state, in_range, next_bounds)
        )
        return when(state.settled, state).otherwise(new_state)

    # Every change adds or removes at least one entry, so one iteration per entry is enough to converge.
    final_state = aggregate("entries", _initial_state(next_bounds), update_state)
    return blocks.withColumn("whole", _merge_summaries(col("entries"))).select(
        "group", "whole", final_state.alias("state")
    )


def _converge_across_blocks(blocks: DataFrame, next_bounds: NextBounds) -> DataFrame:
    def summarise(df: DataFrame, entries: Column, name: str) -> DataFrame:
        return df.groupBy("group").agg(
            _merge_summaries(sort_array(collect_list(_merge_summaries(entries)))).alias(
                name
            )
        )

    state = col("state")
    states = stage_as_table(
        summarise(blocks, col("entries"), "whole").withColumn(
            "state", _initial_state(next_bounds)
        )
    )
    while not (unconverged_df := states.filter(~state.settled)).isEmpty():
        in_range_df = summarise(
            blocks.join(unconverged_df, "group"), _inside(state), "inside"
        )
        new_state = when(state.settled, state).otherwise(
            _next_state(state, col("inside"), next_bounds)
        )
        states = stage_as_table(
            states.join(in_range_df, "group", "left").select(
                "group", "whole", new_state.alias("state")
            )
        )
    return states


def _initial_state(next_bounds: NextBounds) -> Column:
    return _build_state(col("whole"), lit(0), lit(False), next_bounds)


def _next_state(state: Column, in_range: Column, next_bounds: NextBounds) -> Column:
    has_changed = in_range.n != state.inside.n
    return _build_state(
        in_range, state.n_moves + has_changed.cast("int"), ~has_changed, next_bounds
    )


def _build_state(
    in_range: Column, n_changes: Column, is_converged: Column, next_bounds: NextBounds
) -> Column:
    lower, upper = next_bounds(in_range, col("whole"))
    return _named_struct(
        inside=in_range,
        lower=lower,
        upper=upper,
        n_moves=n_changes,
        settled=is_converged,
    )


def _inside(state: Column) -> Column:
    return F.filter(
        "entries", lambda entry: entry.low.between(state.lower, state.upper)
    )


def _merge_summaries(
    summaries: Column, finish: Callable[[Column], Column] | None = None
) -> Column:
    """Merge an array of summaries with the Chan-Golub-LeVeque update, which is numerically stable under large outliers."""

    def merge_pair(left: Column, right: Column) -> Column:
        n = left.n + right.n
        mean_delta = try_divide(left.total, left.n) - try_divide(right.total, right.n)
        correction = coalesce(
            try_divide(F.pow(mean_delta, 2.0) * left.n * right.n, n), lit(0.0)
        )
        sum_sq_dev = left.scatter + right.scatter + correction
        low = least(left.low, right.low)
        high = greatest(left.high, right.high)
        return _build_summary(n, left.total + right.total, sum_sq_dev, low, high)

    zero = lit(0.0)
    null = lit(None).cast("double")
    return aggregate(
        summaries,
        _build_summary(zero.cast("bigint"), zero, zero, null, null),
        merge_pair,
        finish,
    )


def _build_summary(
    n: Column, total: Column, sum_sq_dev: Column, low: Column, high: Column
) -> Column:
    return _named_struct(low=low, high=high, n=n, total=total, scatter=sum_sq_dev)


def _named_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])

"""Find maximal runs of consecutive rows (gaps and islands) per chunk, then merge them across chunk boundaries."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, when

from wattweave.operators.series import SeriesSpec, forward_fill

# An aggregate function that can be reapplied to its partial results (sum, min, max), and its input column.
Measure = tuple[Callable[[Column | str], Column], Column | str]


def summarise_runs(
    df: DataFrame,
    series: SeriesSpec,
    continues_run: Column,
    measures: Mapping[str, Measure],
    min_rows: int = 1,
) -> DataFrame:
    """Return one row per run of at least ``min_rows`` rows, with its ``start_ts``, ``n_rows`` and ``measures``.

    ``continues_run`` is true if a row belongs to the same run as the previous row; null is treated as false.
    ``df`` usually comes from ``with_previous_row``, optionally with rows outside any run filtered out afterwards.
    """
    flagged_df = series.with_chunk(df).withColumn(
        "_starts", ~coalesce(continues_run, lit(False))
    )
    running_window = series.within_chunk.rowsBetween(Window.unboundedPreceding, 0)
    is_run_start = col("_starts")
    labelled_df = flagged_df.withColumns(
        {
            "_run": F.max(when(is_run_start, col(series.order))).over(running_window),
            "_alone": is_run_start
            & lead("_starts", default=False).over(series.within_chunk),
        }
    )
    if min_rows > 1:
        labelled_df = labelled_df.filter(~col("_alone"))

    measures = {"n_rows": (F.sum, lit(1)), **measures}
    partial_runs = labelled_df.groupBy(*series.chunk_keys, "_run").agg(
        F.min(series.order).alias("_piece"),
        # A new chunk column forces a separate shuffle of the few partial runs, so they are computed only once.
        F.min(series.chunk).alias("_piece_chunk"),
        *[agg_func(value).alias(name) for name, (agg_func, value) in measures.items()],
    )
    # A partial run with a null run id continues a run that started in an earlier chunk.
    filled_df = forward_fill(
        partial_runs, SeriesSpec(series.keys, "_piece", "_piece_chunk"), "_run"
    )
    runs = filled_df.groupBy(*series.keys, "_run").agg(
        F.min("_piece").alias("start_ts"),
        *[agg_func(name).alias(name) for name, (agg_func, _) in measures.items()],
    )
    return runs.filter(col("n_rows") >= min_rows).drop("_run")

"""Power derived from cumulative energy counters, which keep accumulating even when readings are lost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, try_divide

from wattweave.functions.energy import rate_to_watts
from wattweave.functions.numbers import round_half_even
from wattweave.functions.timestamps import SECONDS_PER_MINUTE, seconds_between
from wattweave.operators.grid import resample
from wattweave.operators.ranks import ranked_percentile, value_counts, with_ranks
from wattweave.operators.series import (
    SeriesSpec,
    rolling_mean,
    with_previous_row,
    with_trailing_rows,
)
from wattweave.schemas import METER, PLUG

# Plug counters have a resolution of 1 Wh, or 60 W over a minute. Averaging this many rows smooths the quantisation noise.
SMOOTHING_ROWS = 9


def counter_rate(counter: str) -> Column:
    """Return the rate in kWh per second since the previous row: null if either value is null, negative on a reset."""
    return try_divide(
        col(counter) - col(f"prev_{counter}"), seconds_between("prev_ts", "ts")
    )


def derive_meter_power(
    points: DataFrame, keys: Sequence[str] = METER.keys
) -> DataFrame:
    """Add ``interval_s``, ``import_w``, ``export_w`` and ``net_w`` to meter points, computed since the previous point."""
    import_rate = counter_rate("kwh_total_in")
    export_rate = counter_rate("kwh_total_out")
    return with_previous_row(points, SeriesSpec(keys), METER.counters).withColumns(
        {
            "interval_s": seconds_between("prev_ts", "ts"),
            "import_w": rate_to_watts(import_rate),
            "export_w": rate_to_watts(export_rate),
            "net_w": rate_to_watts(import_rate - export_rate),
        }
    )


def derive_plug_power(
    points: DataFrame, keys: Sequence[str] = PLUG.keys, n_rows: int = SMOOTHING_ROWS
) -> DataFrame:
    """Add ``counter_w`` and its trailing mean ``smoothed_w`` to plug points. The window is ``n_rows`` points, not minutes."""
    series = SeriesSpec(keys)
    lag_columns = {
        f"prev_{name}": lag(name).over(series.within_chunk)
        for name in ("ts", "kwh_total")
    }

    def add_power_columns(df: DataFrame) -> DataFrame:
        with_power = df.withColumns(lag_columns).withColumn(
            "counter_w", rate_to_watts(counter_rate("kwh_total"))
        )
        return with_power.withColumn(
            "smoothed_w", round_half_even(rolling_mean("counter_w", series, n_rows), 3)
        )

    return with_trailing_rows(points, series, n_rows, add_power_columns)


def compute_counter_power_error(points: DataFrame) -> DataFrame:
    """Summarise the absolute error between derived and measured power per site, over the minutes that have both."""
    abs_error = F.abs(avg("watt") - avg("net_w")).alias("error_w")
    minutes = resample(
        derive_meter_power(points),
        ["site_id", "utc_day"],
        SECONDS_PER_MINUTE,
        "minute_ts",
        abs_error,
    )
    ranked_errors = with_ranks(
        value_counts(minutes, ["site_id"], "error_w"), ["site_id"], "error_w"
    )
    return ranked_errors.groupBy("site_id").agg(
        F.sum("n").alias("n_minutes"),
        (F.sum(col("error_w") * col("n")) / F.sum("n")).alias("mean_error_w"),
        ranked_percentile("error_w", 50).alias("median_error_w"),
        ranked_percentile("error_w", 95).alias("p95_error_w"),
        F.max("error_w").alias("max_error_w"),
    )

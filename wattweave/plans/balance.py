"""Household energy balance: load, grid import, solar production and self-consumption."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    nvl2,
    struct,
    trunc,
    when,
)

from wattweave.functions.energy import (
    household_load_watts,
    self_consumption,
    sum_kwh,
    watt_minutes_to_kwh,
)
from wattweave.functions.numbers import clip_lower, round_half_even, safe_divide
from wattweave.functions.timestamps import (
    local_day,
    local_hour,
    seconds_between,
    utc_date,
)
from wattweave.operators.points import last_value
from wattweave.operators.series import (
    SeriesSpec,
    rolling_mean,
    with_nearest_values,
    with_trailing_rows,
)
from wattweave.plans.gaps import align_minutes
from wattweave.plans.power import SMOOTHING_ROWS
from wattweave.settings import LOCAL_TIME_ZONE


def minute_balance(meter_points: DataFrame, solar_points: DataFrame) -> DataFrame:
    """Compute load, grid import, and self-consumed solar power and energy per site and minute."""
    meter_w = col("meter_w")
    load_w = household_load_watts(meter_w, col("pv_w"))
    saving_w = self_consumption(load_w, "pv_w")
    return align_minutes(meter_points, solar_points).withColumns(
        {
            "load_w": load_w,
            "import_w": clip_lower(meter_w),
            "saving_w": saving_w,
            "kwh_saved": watt_minutes_to_kwh(saving_w),
        }
    )


def with_hourly_load(hourly_df: DataFrame) -> DataFrame:
    """Add ``load_w`` from ``meter_w`` and ``pv_w`` per site and ``hour_ts``. It is null only if ``meter_w`` is null.

    Missing solar readings are imputed with the site's mean for that hour of day in the same month, falling back
    to its all-time mean for that hour. ``pv_estimated`` flags the hours with a positive imputed value.
    """
    hour_keys = ["site_id", local_hour("hour_ts", "UTC")]
    partition_keys = [*hour_keys, trunc(utc_date("hour_ts"), "month")], hour_keys
    mean_pv_w = coalesce(
        *[avg("pv_w").over(Window.partitionBy(*keys)) for keys in partition_keys],
        lit(0.0),
    )
    load_w = household_load_watts(col("meter_w"), coalesce("pv_w", mean_pv_w))
    return hourly_df.withColumns(
        {"load_w": load_w, "pv_estimated": isnull("pv_w") & (mean_pv_w > 0)}
    )


def smoothed_balance(balance: DataFrame, n_rows: int = SMOOTHING_ROWS) -> DataFrame:
    """Smooth load and production with trailing means, so lag between solar plug and meter does not understate savings."""
    series = SeriesSpec(["site_id"], "minute_ts")
    rolling_means = {
        "load_w": clip_lower(
            rolling_mean(col("meter_w") + col("pv_w"), series, n_rows)
        ),
        "pv_w": rolling_mean("pv_w", series, n_rows),
    }
    power_df = balance.select(*series.chunk_keys, "minute_ts", "meter_w", "pv_w")
    smoothed_df = with_trailing_rows(
        power_df, series, n_rows - 1, lambda df: df.withColumns(rolling_means)
    )
    saving_w = self_consumption("load_w", "pv_w").alias("saving_w")
    return smoothed_df.select("site_id", "minute_ts", "load_w", "pv_w", saving_w)


def compute_daily_savings(balance: DataFrame, zone: str = LOCAL_TIME_ZONE) -> DataFrame:
    """Compute ``kwh_saved`` (rounded to one decimal) and ``kwh_import`` (unrounded) per site and local day."""
    return balance.groupBy(
        "site_id", local_day("minute_ts", zone).alias("local_day")
    ).agg(
        round_half_even(sum_kwh(col("saving_w")), 1).alias("kwh_saved"),
        sum_kwh(col("import_w")).alias("kwh_import"),
    )


def compute_total_import(savings: DataFrame) -> DataFrame:
    """Sum each site's grid import over all days from ``compute_daily_savings``, including the current partial day."""
    return savings.groupBy("site_id").agg(F.sum("kwh_import").alias("kwh_import"))


def weekly_self_sufficiency(
    balance: DataFrame, zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Compute self-consumed energy as a share of production and as a share of load, per site and week."""
    week_start = trunc(local_day("minute_ts", zone), "week").alias("week_start")
    weekly_df = (
        balance.dropna(subset=["meter_w", "pv_w"])
        .groupBy("site_id", week_start)
        .agg(
            count("*").alias("n_minutes"),
            sum_kwh(col("load_w")).alias("kwh_load"),
            sum_kwh(col("pv_w")).alias("kwh_pv"),
            sum_kwh(col("saving_w")).alias("kwh_saved"),
        )
    )
    return weekly_df.withColumns(
        {
            "self_consumption": safe_divide("kwh_saved", "kwh_pv"),
            "self_sufficiency": safe_divide("kwh_saved", "kwh_load"),
        }
    )


def savings_by_pv_size(
    balance: DataFrame, percents: Sequence[int] = (50, 100, 150, 200)
) -> DataFrame:
    """Simulate each site's production and savings with its PV system scaled to each of ``percents``, at the same load."""
    scenarios = []
    for percent in percents:
        scaled_pv_w = col("pv_w") * percent / 100
        scenarios.append(
            struct(
                lit(percent).alias("size_percent"),
                (F.sum(scaled_pv_w) / 60_000).alias("kwh_pv"),
                (F.sum(self_consumption("load_w", scaled_pv_w)) / 60_000).alias(
                    "kwh_saved"
                ),
            )
        )
    producing_df = balance.filter(isnotnull("load_w") & (col("pv_w") > 0))
    site_scenarios = producing_df.groupBy("site_id").agg(
        array(*scenarios).alias("scenarios")
    )
    return site_scenarios.select("site_id", inline("scenarios"))


def with_latest_pv(
    meter_writes: DataFrame, solar_writes: DataFrame, max_age_s: int = 300
) -> DataFrame:
    """Match each meter reading to the latest solar reading at most ``max_age_s`` old, and derive the load.

    Both inputs are unioned into one timeline, so this as-of join generates no candidate pairs.
    """
    writes = meter_writes.unionByName(solar_writes, allowMissingColumns=True)
    timeline = writes.groupBy("site_id", "ts").agg(
        last_value("watt", "seq").alias("meter_w"),
        last_value("watt_now", "seq").alias("solar_w"),
    )
    matched_df = with_nearest_values(
        timeline, SeriesSpec(["site_id"]), before=["solar_w"]
    ).filter(isnotnull("meter_w"))
    solar_ts = nvl2("solar_w", "ts", "prev_solar_w_at")
    is_recent = seconds_between(solar_ts, "ts") <= max_age_s
    pv_w = when(is_recent, coalesce("solar_w", "prev_solar_w"))
    return matched_df.select(
        "site_id",
        "ts",
        "meter_w",
        when(is_recent, solar_ts).alias("pv_ts"),
        pv_w.alias("pv_w"),
        household_load_watts(col("meter_w"), pv_w).alias("load_w"),
    )

"""Power usage analyses for individual households. ``minutes`` always refers to gap-filled meter minutes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    date_sub,
    desc,
    floor,
    get,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    size,
    sort_array,
    struct,
    trunc,
    unix_date,
    when,
)

from wattweave.functions.energy import sum_kwh, sum_watts
from wattweave.functions.numbers import clip_lower
from wattweave.functions.timestamps import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    SECONDS_PER_QUARTER_HOUR,
    floor_time,
    is_weekend,
    local_day,
    local_hour,
    seconds_between,
)
from wattweave.operators.grid import resample
from wattweave.operators.points import get_field_points
from wattweave.operators.ranks import (
    ranked_percentile,
    small_group_percentile,
    value_counts,
    with_ranks,
)
from wattweave.operators.runs import summarise_runs
from wattweave.operators.series import SeriesSpec, with_previous_row
from wattweave.schemas import METER, PLUG
from wattweave.settings import LOCAL_TIME_ZONE


def compute_meter_rollup(
    points: DataFrame, step: int, label: str, keys: Sequence[str] = METER.keys
) -> DataFrame:
    """Aggregate the point count, power statistics and closing counters per site and non-empty time bucket."""
    return resample(
        points,
        keys,
        step,
        label,
        count("*").alias("n_points"),
        avg("watt").alias("mean_w"),
        F.min("watt").alias("min_w"),
        F.max("watt").alias("max_w"),
        counters=METER.counters,
    )


def chart_downsample(
    meter_writes: DataFrame, step: int = SECONDS_PER_HOUR // 2
) -> DataFrame:
    """Keep the first, last, minimum and maximum point per site and time bucket, preserving the plotted line.

    Implements the M4 aggregation from Jugel et al., PVLDB 7(10), 2014.
    """

    def make_point(ts: Column, watt: Column) -> Column:
        return struct(ts.alias("ts"), watt.alias("watt"))

    bucket_keys = ["site_id", "slot_ts"]
    points = (
        get_field_points(meter_writes, METER, "watt")
        .withColumn("slot_ts", floor_time("ts", step))
        .repartition(*bucket_keys)
    )
    # Pre-aggregating to one row per power value removes ties, so neither aggregation needs a sort.
    power_levels = points.groupBy(*bucket_keys, "watt").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    m4_points = array(
        make_point(F.min("first_ts"), min_by("watt", "first_ts")),
        make_point(F.max("last_ts"), max_by("watt", "last_ts")),
        make_point(min_by("first_ts", "watt"), F.min("watt")),
        make_point(max_by("first_ts", "watt"), F.max("watt")),
    )
    return (
        power_levels.groupBy(*bucket_keys)
        .agg(array_distinct(m4_points).alias("chosen"))
        .select("site_id", inline("chosen"))
    )


def estimate_power_quantiles(
    meter_writes: DataFrame,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate power quantiles per site from mergeable sketches, with a rank error of about ``1 / accuracy``."""
    site_stats = (
        get_field_points(meter_writes, METER, "watt")
        .groupBy("site_id")
        .agg(
            count("*").alias("n_points"),
            percentile_approx(
                "watt", [percent / 100 for percent in percents], accuracy
            ).alias("watt"),
        )
        .withColumn("quantile_pct", lit(list(percents)))
    )
    quantiles = site_stats.select(
        "site_id", "n_points", inline(arrays_zip("quantile_pct", "watt"))
    )
    return quantiles.select("site_id", "quantile_pct", "n_points", "watt")


def hourly_load_profile(minutes: DataFrame, zone: str = LOCAL_TIME_ZONE) -> DataFrame:
    """Compute p10, median and p90 power per site and local hour, separately for weekdays and weekends."""
    time_cols = {
        "is_weekend": is_weekend(local_day("minute_ts", zone)),
        "local_hour": local_hour("minute_ts", zone),
    }
    keys = ["site_id", *time_cols]
    ranked = with_ranks(
        value_counts(minutes.withColumns(time_cols), keys, "watt"), keys, "watt"
    )
    return ranked.groupBy(*keys).agg(
        F.sum("n").alias("n_minutes"),
        ranked_percentile("watt", 10).alias("p10_w"),
        ranked_percentile("watt", 50).alias("median_w"),
        ranked_percentile("watt", 90).alias("p90_w"),
    )


def night_base_load(meter_writes: DataFrame, zone: str = LOCAL_TIME_ZONE) -> DataFrame:
    """Compare each site's median power from 01:00 to 05:00 with the median of the previous seven nights."""
    night_points = get_field_points(
        meter_writes.filter(local_hour("ts", zone).between(1, 4)), METER, "watt"
    )
    nightly_load = night_points.groupBy(
        "site_id", local_day("ts", zone).alias("local_day")
    ).agg(
        count("*").alias("n_points"), small_group_percentile("watt", 50).alias("base_w")
    )
    prior_week_window = (
        Window.partitionBy("site_id")
        .orderBy(unix_date("local_day"))
        .rangeBetween(-7, -1)
    )
    return (
        nightly_load.withColumn(
            "earlier", sort_array(collect_list("base_w").over(prior_week_window))
        )
        .withColumn(
            "usual_w", get("earlier", floor((size("earlier") - 1) / 2).cast("int"))
        )
        .withColumn("change_w", col("base_w") - col("usual_w"))
        .drop("earlier")
    )


def peak_demand(
    minutes: DataFrame, zone: str = LOCAL_TIME_ZONE, n_peaks: int = 3
) -> DataFrame:
    """Return the top ``n_peaks`` complete quarter hours by grid import per site and local month."""
    quarter_hours = (
        minutes.groupBy(
            "site_id",
            "utc_day",
            floor_time("minute_ts", SECONDS_PER_QUARTER_HOUR).alias("quarter_ts"),
        )
        .agg(
            count("watt").alias("n_minutes"),
            (sum_watts(clip_lower(col("watt"))) / 15).alias("demand_w"),
        )
        .filter(col("n_minutes") == 15)
        .withColumn("month_start", trunc(local_day("quarter_ts", zone), "month"))
    )
    demand_window = Window.partitionBy("site_id", "month_start").orderBy(
        desc("demand_w"), "quarter_ts"
    )
    peak_no = row_number().over(demand_window).alias("peak_no")
    ranked = quarter_hours.select(
        "site_id", "month_start", peak_no, "quarter_ts", "demand_w"
    )
    return ranked.filter(col("peak_no") <= n_peaks)


def storable_surplus(minutes: DataFrame, zone: str = LOCAL_TIME_ZONE) -> DataFrame:
    """Compute how much daytime export (06:00 to 18:00) a battery could have supplied the following night."""
    hour = local_hour("minute_ts", zone)
    watt = col("watt")
    is_daytime = hour.between(6, 17)
    day = date_sub(local_day("minute_ts", zone), (hour < 6).cast("int")).alias(
        "local_day"
    )
    return (
        minutes.filter(isnotnull("watt"))
        .groupBy("site_id", day)
        .agg(
            sum_kwh(when(is_daytime, clip_lower(-watt))).alias("kwh_day_export"),
            sum_kwh(when(~is_daytime, clip_lower(watt))).alias("kwh_night_import"),
            (bool_or(is_daytime) & bool_or(~is_daytime)).alias("has_both"),
        )
        .filter("has_both")
        .drop("has_both")
        .withColumn("kwh_storable", least("kwh_day_export", "kwh_night_import"))
    )


def export_episodes(minutes: DataFrame, min_minutes: int = 15) -> DataFrame:
    """Detect continuous export periods of at least ``min_minutes``, long enough to run an appliance."""
    series = SeriesSpec(METER.keys, "minute_ts")
    export_minutes = minutes.filter(col("watt") < 0).select(
        *series.chunk_keys, "minute_ts", "watt", "estimated"
    )
    episodes = summarise_runs(
        with_previous_row(export_minutes, series),
        series,
        seconds_between("prev_minute_ts", "minute_ts") == SECONDS_PER_MINUTE,
        {
            "n_estimated": (F.sum, col("estimated").cast("int")),
            "kwh_exported": (F.sum, F.abs("watt") / 60_000),
            "peak_export_w": (F.max, F.abs("watt")),
        },
        min_rows=min_minutes,
    )
    return episodes.withColumnRenamed("n_rows", "n_minutes")


def appliance_runs(
    plug_points: DataFrame, on_above_w: float = 10, max_gap_s: int = 600
) -> DataFrame:
    """Detect periods when an appliance is on, such as wash cycles, and summarise their power and energy."""
    series = SeriesSpec(PLUG.keys)
    readings = with_previous_row(
        plug_points.filter(isnotnull("watt_last")), series, ["watt_last"]
    )
    counter_reading = when(isnotnull("kwh_total"), struct("ts", "kwh_total"))
    runs = summarise_runs(
        readings.filter(col("watt_last") > on_above_w),
        series,
        (col("prev_watt_last") > on_above_w)
        & (seconds_between("prev_ts", "ts") <= max_gap_s),
        {
            "end_ts": (F.max, "ts"),
            "peak_w": (F.max, "watt_last"),
            "sum_w": (F.sum, "watt_last"),
            "opening": (F.min, counter_reading),
            "closing": (F.max, counter_reading),
        },
    )
    return runs.select(
        *PLUG.keys,
        "start_ts",
        "end_ts",
        col("n_rows").alias("n_points"),
        "peak_w",
        (col("sum_w") / col("n_rows")).alias("mean_w"),
        (col("closing.kwh_total") - col("opening.kwh_total")).alias("kwh_used"),
    )

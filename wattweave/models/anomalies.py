"""Detection of days with unusually high or low household energy consumption."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    percentile,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from wattweave.functions.timestamps import SECONDS_PER_HOUR, local_day, local_hour
from wattweave.models.plausibility import with_spike_flags
from wattweave.operators.grid import resample
from wattweave.operators.points import get_field_points
from wattweave.plans.balance import with_hourly_load
from wattweave.schemas import METER, SOLAR
from wattweave.settings import LOCAL_TIME_ZONE

# Relative and absolute lower bounds on the daily standard deviation, for households with very regular usage.
_MIN_SPREAD_SHARE = 0.1
_MIN_SPREAD_KWH = 0.1
# Scale factor from median absolute deviation (MAD) to standard deviation for normally distributed values.
_MAD_TO_DEVIATION = 1.4826


def compute_hourly_load(
    meter_writes_df: DataFrame, solar_writes_df: DataFrame
) -> DataFrame:
    """Return ``load_w``, ``pv_estimated`` and the excluded spike count ``n_spikes`` per site and hour with meter power data."""
    meter_df = get_field_points(meter_writes_df, METER, "watt").withColumn(
        "is_meter", lit(True)
    )
    solar_df = get_field_points(solar_writes_df, SOLAR, "watt_last").withColumn(
        "is_meter", lit(False)
    )
    is_meter, watt = col("is_meter"), col("watt")
    hourly_df = resample(
        with_spike_flags(meter_df.union(solar_df)),
        ["site_id"],
        SECONDS_PER_HOUR,
        "hour_ts",
        avg(when(is_meter, watt)).alias("meter_w"),
        avg(when(~is_meter, watt)).alias("pv_w"),
        count_if("is_spike").alias("n_spikes"),
        bool_or(is_meter).alias("has_meter"),
    )
    return (
        with_hourly_load(hourly_df)
        .filter("has_meter")
        .select("site_id", "hour_ts", "load_w", "pv_estimated", "n_spikes")
    )


def detect_anomalous_days(
    hourly_load_df: DataFrame,
    time_zone: str = LOCAL_TIME_ZONE,
    min_hours: int = 18,
    min_days: int = 4,
    max_score: float = 3.0,
    window_radius_days: int = 21,
) -> DataFrame:
    """Score each day in the output of ``compute_hourly_load`` against the household's own baseline.

    Consumption is seasonal, so the baseline uses a rolling window of ``window_radius_days`` on either side of a day.
    ``kwh_usual`` sums the site's median load over only the hours that have data, so a data outage is not mistaken
    for low usage, and adds the median daily residual over these medians. ``score`` is the robust z-score of the
    day's deviation from ``kwh_usual`` within that window. The ``verdict`` is ``high``, ``low`` or ``normal``,
    or ``learning`` while the site has too few days. ``strangest_hour`` is the local hour with the largest
    absolute deviation.

    Only days with at least ``min_hours`` of data contribute to the daily baseline. A day with fewer hours can still
    be ``high``, since more hours would not undo the excess; otherwise it is ``too_little_data``. ``n_hours``,
    ``n_pv_estimated`` and ``n_spikes`` describe the quality of the data behind each verdict.
    """

    def seasonal_window(*partition_cols: str) -> WindowSpec:
        date_window = Window.partitionBy("site_id", *partition_cols).orderBy(
            unix_date("local_day")
        )
        return date_window.rangeBetween(-window_radius_days, window_radius_days)

    def rolling_median(value: Column | str, *partition_cols: str) -> Column:
        return percentile(value, 0.5).over(seasonal_window(*partition_cols))

    local_time_cols = {
        "local_day": local_day("hour_ts", time_zone),
        "hour": local_hour("hour_ts", time_zone),
    }
    deviation_sort_key = struct(
        F.round(F.abs(col("load_w") - col("usual_w")), 6), "hour"
    )
    daily_df = (
        hourly_load_df.withColumns(local_time_cols)
        .withColumn("usual_w", rolling_median("load_w", "hour"))
        .groupBy("site_id", "local_day")
        .agg(
            count("load_w").alias("n_hours"),
            count_if("pv_estimated").alias("n_pv_estimated"),
            F.sum("n_spikes").alias("n_spikes"),
            (F.sum("load_w") / 1000).alias("kwh_load"),
            (F.sum(when(isnotnull("load_w"), col("usual_w"))) / 1000).alias(
                "kwh_usual"
            ),
            max_by("hour", deviation_sort_key).alias("strangest_hour"),
        )
    )
    residual = col("kwh_load") - col("kwh_usual")
    has_min_hours = col("n_hours") >= min_hours
    full_day_baseline = when(has_min_hours, col("kwh_usual"))
    robust_stddev = greatest(
        rolling_median(when(has_min_hours, F.abs(residual))) * _MAD_TO_DEVIATION,
        coalesce(full_day_baseline, rolling_median(full_day_baseline))
        * _MIN_SPREAD_SHARE,
        lit(_MIN_SPREAD_KWH),
    )
    score = col("score")
    verdict = (
        when(score > max_score, "high")
        .when(~has_min_hours, "too_little_data")
        .when(isnull(score), "learning")
        .when(score < -max_score, "low")
        .otherwise("normal")
    )
    return (
        daily_df.withColumn(
            "kwh_usual",
            col("kwh_usual")
            + zeroifnull(rolling_median(when(has_min_hours, residual))),
        )
        .withColumn(
            "score",
            when(
                count_if(has_min_hours).over(seasonal_window()) >= min_days,
                residual / robust_stddev,
            ),
        )
        .withColumn("verdict", verdict)
    )

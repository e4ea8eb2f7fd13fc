"""Device diagnostics from decoded messages, beyond the stored readings. All plans expect accepted, deduplicated messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    from_utc_timestamp,
    isnotnull,
    isnull,
    max_by,
    negative,
    posexplode,
    struct,
    unix_seconds,
    when,
)

from wattweave.functions.energy import minute_energy_to_watts
from wattweave.functions.timestamps import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    add_seconds,
    floor_time,
    local_day,
    seconds_between,
    utc_offset,
)
from wattweave.operators.ranks import ranked_percentile, value_counts, with_ranks
from wattweave.settings import LOCAL_TIME_ZONE
from wattweave.sources.workspace import materialise


def recover_plug_minutes(plug_messages: DataFrame) -> DataFrame:
    """Return the power for every complete minute in the messages' energy history.

    If several messages cover a minute, the closest in time is used. ``recovered`` flags minutes whose own message was lost.
    """
    history = plug_messages.select(
        "site_id", "room", "seq", "ts", posexplode("mwh_history").alias("age", "mwh")
    )
    minute_ts = add_seconds(
        floor_time("ts", SECONDS_PER_MINUTE), col("age") * -SECONDS_PER_MINUTE
    ).alias("minute_ts")
    return (
        history.filter(col("age") > 0)
        .groupBy("site_id", "room", minute_ts)
        .agg(
            minute_energy_to_watts(max_by("mwh", struct(negative("age"), "seq"))).alias(
                "watt"
            ),
            (F.min("age") > 1).alias("recovered"),
        )
    )


def resolve_repeated_hour(
    meter_messages: DataFrame, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Resolve readings in the ambiguous hour at the end of DST to the instant closer to their arrival time."""
    dst_shift_s = utc_offset("ts", time_zone) - utc_offset(
        add_seconds("ts", SECONDS_PER_DAY), time_zone
    )
    candidates = meter_messages.withColumn("second_ts", add_seconds("ts", dst_shift_s))
    is_same_local_time = from_utc_timestamp(
        "second_ts", time_zone
    ) == from_utc_timestamp("ts", time_zone)
    is_second_closer = seconds_between("ts", "received_at") > seconds_between(
        "received_at", "second_ts"
    )
    return candidates.filter(
        (col("second_ts") > col("ts")) & is_same_local_time
    ).select(
        "seq",
        "site_id",
        col("ts").alias("stored_ts"),
        when(is_second_closer, col("second_ts"))
        .otherwise(col("ts"))
        .alias("resolved_ts"),
        is_second_closer.alias("moved"),
        "kwh_total_in",
    )


def plug_temperature_daily(
    plug_messages: DataFrame, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Return each plug's peak temperature per local day, with the time and load at its first occurrence."""
    peak_sort_key = when(
        isnotnull("temperature_c"), struct("temperature_c", -unix_seconds("ts"), "seq")
    )
    return plug_messages.groupBy(
        "device", local_day("ts", time_zone).alias("local_day")
    ).agg(
        count("*").alias("n_messages"),
        count_if(isnull("temperature_c")).alias("n_missing"),
        F.max("temperature_c").alias("max_c"),
        max_by("ts", peak_sort_key).alias("max_ts"),
        max_by("watt_now", peak_sort_key).alias("watt_at_max"),
    )


def estimate_clock_offsets(
    messages: DataFrame, max_offset_s: int = 60, max_delay_s: int = 300
) -> DataFrame:
    """Summarise the lag between event time and arrival time for each device.

    The median lag estimates the clock offset; messages far above the median were delayed in transit.
    """
    messages_with_lag = messages.withColumn(
        "lag_s", unix_seconds("received_at") - unix_seconds("ts")
    )
    lag_counts = materialise(value_counts(messages_with_lag, ["device"], "lag_s"))
    ranked_lags = with_ranks(lag_counts, ["device"], "lag_s")
    medians = ranked_lags.groupBy("device").agg(
        ranked_percentile("lag_s", 50).alias("median")
    )
    is_late = col("lag_s") > col("median") + max_delay_s
    return (
        lag_counts.join(medians, "device")
        .groupBy("device")
        .agg(
            F.sum("n").alias("n_messages"),
            F.min("lag_s").alias("min_lag_s"),
            F.max("median").alias("median_lag_s"),
            F.max("lag_s").alias("max_lag_s"),
            (F.abs(F.max("median")) > max_offset_s).alias("clock_wrong"),
            F.sum(when(is_late, col("n")).otherwise(0)).alias("n_late"),
        )
    )

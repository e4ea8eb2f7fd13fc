"""Energy per day and per settlement interval, computed from the cumulative counters.

Plans that only need the first and last counter value of a period accept unmerged writes
and pre-aggregate them before any shuffle. Merged points are also valid input.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    nvl2,
    struct,
    when,
)

from wattweave.functions.energy import sum_kwh
from wattweave.functions.numbers import clip_lower, round_half_even, safe_divide
from wattweave.functions.timestamps import (
    SECONDS_PER_QUARTER_HOUR,
    add_seconds,
    floor_time,
    local_day,
    seconds_between,
)
from wattweave.operators.filters import filter_appliance_plugs, filter_solar_plugs
from wattweave.operators.grid import (
    outer_join_frames,
    split_spans_by_day,
    densify_days,
    drop_last_day,
    explode_slots,
    resample,
    next_day_value,
)
from wattweave.operators.points import (
    select_boundary_writes,
    first_written,
    last_written,
)
from wattweave.operators.series import (
    SeriesSpec,
    with_nearest_values,
    with_previous_row,
)
from wattweave.plans.gaps import meter_minutes
from wattweave.schemas import METER, PLUG, SOLAR
from wattweave.settings import SOLAR_ROOM, LOCAL_TIME_ZONE

SITE_DAY_KEYS = ("site_id", "local_day")
# Maps each meter counter to its output energy column.
_METER_ENERGY_COLUMNS = {"kwh_total_in": "kwh_in", "kwh_total_out": "kwh_out"}


def get_daily_opening_counters(
    writes: DataFrame,
    keys: Sequence[str],
    counters: Sequence[str],
    time_zone: str = LOCAL_TIME_ZONE,
) -> DataFrame:
    """Return each counter's earliest non-null value per series and local day with data."""
    day = local_day("ts", time_zone).alias("local_day")
    opening_aggs = [first_written(counter).alias(counter) for counter in counters]
    return (
        select_boundary_writes(writes, keys, counters, day)
        .groupBy(*keys, day)
        .agg(*opening_aggs)
    )


def compute_daily_increase(
    writes: DataFrame,
    keys: Sequence[str],
    counter_aliases: Mapping[str, str],
    time_zone: str = LOCAL_TIME_ZONE,
) -> DataFrame:
    """Return the next day's opening value minus the current day's for each counter, named per ``counter_aliases``.

    A day without readings makes the previous day null; its energy is never attributed to another day.
    """
    increases = [
        round_half_even(next_day_value(counter, keys) - col(counter), 3).alias(name)
        for counter, name in counter_aliases.items()
    ]
    return get_daily_opening_counters(
        writes, keys, list(counter_aliases), time_zone
    ).select(*keys, "local_day", *increases)


def compute_daily_production(
    solar_writes: DataFrame, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Return ``kwh_pv`` per site and local day with solar data."""
    return compute_daily_increase(
        solar_writes, SOLAR.keys, {"kwh_total": "kwh_pv"}, time_zone
    )


def daily_energy(
    meter_writes: DataFrame, solar_writes: DataFrame, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Return ``kwh_in``, ``kwh_out`` and ``kwh_pv`` for every day in the date range of a site's meter or solar series."""
    grid_energy = compute_daily_increase(
        meter_writes, METER.keys, _METER_ENERGY_COLUMNS, time_zone
    )
    solar_energy = compute_daily_production(solar_writes, time_zone)
    return outer_join_frames(
        SITE_DAY_KEYS,
        densify_days(grid_energy, METER.keys),
        densify_days(solar_energy, SOLAR.keys),
    )


def build_daily_report(daily_energy: DataFrame, daily_savings: DataFrame) -> DataFrame:
    """Join the results of ``daily_energy`` and ``compute_daily_savings`` for every day except each site's last."""
    site_days = densify_days(
        outer_join_frames(
            SITE_DAY_KEYS,
            daily_energy,
            daily_savings.select(*SITE_DAY_KEYS, "kwh_saved"),
        ),
        ["site_id"],
    )
    return drop_last_day(site_days, ["site_id"]).fillna({"kwh_saved": 0.0})


def counter_increase(counter: str) -> Column:
    """Return an aggregate over points for a counter's maximum minus its minimum."""
    return F.max(counter) - F.min(counter)


def period_import_totals(points: DataFrame) -> DataFrame:
    """Compute each site's total grid import in two ways: from gap-filled minutes and from the counter."""
    import_w = clip_lower(col("watt"))
    minutes = meter_minutes(
        points, lowest=F.min("kwh_total_in"), highest=F.max("kwh_total_in")
    )
    return minutes.groupBy("site_id").agg(
        sum_kwh(import_w).alias("kwh_from_power"),
        sum_kwh(when(col("estimated"), import_w)).alias("kwh_estimated"),
        (F.max("highest") - F.min("lowest")).alias("kwh_from_counter"),
    )


def quarter_hour_energy(meter_writes: DataFrame) -> DataFrame:
    """Compute import and export per quarter hour by linearly interpolating the counters between readings.

    Unlike gap-filled power, this conserves energy: the intervals sum to the counter's total change.
    """
    boundaries = _interpolate_boundary_counters(meter_writes)
    interval_endpoints = boundaries.withColumn(
        "closes", explode(array(lit(False), lit(True)))
    )
    is_interval_end = col("closes")
    quarter_ts = add_seconds(
        "boundary_ts", when(is_interval_end, -SECONDS_PER_QUARTER_HOUR).otherwise(0)
    ).alias("quarter_ts")
    delta_aggs = []
    for counter, name in _METER_ENERGY_COLUMNS.items():
        kwh = when(col("counter") == counter, col("kwh"))
        delta_aggs.append(
            (
                F.max(when(is_interval_end, kwh)) - F.max(when(~is_interval_end, kwh))
            ).alias(name)
        )
    return (
        interval_endpoints.groupBy("site_id", quarter_ts)
        .agg(*delta_aggs)
        .filter(isnotnull("kwh_in"))
    )


def first_and_last_counter_aggs(counter: str) -> list[Column]:
    """Return aggregates over writes for the timestamp and value of a counter's first and last reading."""
    reading_ts = nvl2(counter, "ts", lit(None))
    return [
        F.min(reading_ts).alias("first_ts"),
        first_written(counter).alias("first_kwh"),
        F.max(reading_ts).alias("last_ts"),
        last_written(counter).alias("last_kwh"),
    ]


def _interpolate_boundary_counters(meter_writes: DataFrame) -> DataFrame:
    """Interpolate each counter's ``kwh`` at every quarter-hour boundary between its first and last reading."""
    endpoint_aggs = [
        struct(lit(counter).alias("counter"), *first_and_last_counter_aggs(counter))
        for counter in METER.counters
    ]
    quarter_hours = resample(
        meter_writes,
        ["site_id"],
        SECONDS_PER_QUARTER_HOUR,
        "last_slot",
        array(*endpoint_aggs).alias("edges"),
    )
    non_empty_slots = quarter_hours.select(
        "site_id", "last_slot", inline("edges")
    ).filter(isnotnull("first_ts"))
    series = SeriesSpec(["site_id", "counter"], "first_ts")
    first_slot = coalesce(
        add_seconds(
            floor_time("prev_last_ts", SECONDS_PER_QUARTER_HOUR),
            SECONDS_PER_QUARTER_HOUR,
        ),
        when(col("first_ts") == col("last_slot"), col("last_slot")),
    )
    spans = with_previous_row(
        non_empty_slots, series, ["last_ts", "last_kwh"]
    ).withColumn("first_slot", first_slot)
    boundaries = explode_slots(
        series.split(split_spans_by_day(spans, SECONDS_PER_QUARTER_HOUR)),
        SECONDS_PER_QUARTER_HOUR,
        "boundary_ts",
    )

    start_kwh = col("prev_last_kwh")
    end_kwh = col("first_kwh")
    elapsed_fraction = seconds_between("prev_last_ts", "boundary_ts") / seconds_between(
        "prev_last_ts", "first_ts"
    )
    kwh = when(col("boundary_ts") == col("first_ts"), end_kwh).otherwise(
        start_kwh + (end_kwh - start_kwh) * elapsed_fraction
    )
    return boundaries.select("site_id", "counter", "boundary_ts", kwh.alias("kwh"))


def reset_safe_daily_energy(
    points: DataFrame, time_zone: str = LOCAL_TIME_ZONE, max_kw: float = 50
) -> DataFrame:
    """Sum counter deltas into daily import and export, rejecting any that are negative or imply power above ``max_kw``."""
    energy_sums, rejected_counts = [], []
    for counter, name in _METER_ENERGY_COLUMNS.items():
        delta = col(counter) - col(f"prev_{counter}")
        is_plausible = (delta >= 0) & (
            delta * 3600 <= seconds_between(f"prev_{counter}_at", "ts") * max_kw
        )
        energy_sums.append(F.sum(when(is_plausible, delta)).alias(name))
        rejected_counts.append(count_if(~is_plausible))
    points_with_prev = with_nearest_values(
        points, SeriesSpec(METER.keys), before=METER.counters
    )
    daily_totals = points_with_prev.groupBy(
        "site_id", local_day("ts", time_zone).alias("local_day")
    ).agg(*energy_sums, sum(rejected_counts).alias("n_refused"))
    return daily_totals.filter(
        isnotnull(coalesce("kwh_in", "kwh_out")) | (col("n_refused") > 0)
    )


def room_energy_shares(
    meter_writes: DataFrame,
    plug_writes: DataFrame,
    time_zone: str = LOCAL_TIME_ZONE,
    solar_room: str = SOLAR_ROOM,
) -> DataFrame:
    """Compute each room's daily energy and its share of household consumption from grid and solar."""
    grid_energy = compute_daily_increase(
        meter_writes, METER.keys, _METER_ENERGY_COLUMNS, time_zone
    )
    solar_energy = compute_daily_production(
        filter_solar_plugs(plug_writes, solar_room), time_zone
    ).withColumn("has_plug", lit(True))
    has_solar = F.max("has_plug").over(Window.partitionBy("site_id"))
    consumption_with_solar = round_half_even(
        col("kwh_in") - col("kwh_out") + col("kwh_pv"), 3
    )
    household_energy = outer_join_frames(
        SITE_DAY_KEYS, grid_energy, solar_energy
    ).select(
        *SITE_DAY_KEYS,
        when(has_solar, consumption_with_solar)
        .otherwise(col("kwh_in"))
        .alias("kwh_household"),
    )
    room_energy = compute_daily_increase(
        filter_appliance_plugs(plug_writes, solar_room),
        PLUG.keys,
        {"kwh_total": "kwh_room"},
        time_zone,
    )
    return (
        room_energy.filter(isnotnull("kwh_room"))
        .join(household_energy, list(SITE_DAY_KEYS), "left")
        .select(*PLUG.keys, "local_day", "kwh_room", "kwh_household")
        .withColumn("room_share", safe_divide("kwh_room", "kwh_household"))
    )

"""Disaggregation of household load into its components.

Each measured hour's load is allocated in priority order until none is left: first to plugs, then to
appliances detected in the meter readings, then to the always-on load and the household's daily routine.
Gaps are not filled, since imputed minutes would introduce spurious switching events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    format_string,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    median,
    percentile,
    rint,
    struct,
    trunc,
    when,
    zeroifnull,
)

from wattweave.functions.numbers import clip_lower, safe_divide
from wattweave.functions.timestamps import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    add_seconds,
    floor_time,
    local_day,
    local_hour,
    seconds_between,
)
from wattweave.models.appliances import (
    MINUTE_SERIES,
    detect_appliance_cycles,
    discover_appliances,
    power_bin,
    detect_power_steps,
)
from wattweave.models.plausibility import with_spike_flags
from wattweave.operators.grid import split_spans_by_day, explode_slots, resample
from wattweave.operators.points import get_field_points
from wattweave.operators.series import SeriesSpec, with_previous_row
from wattweave.plans.balance import with_hourly_load
from wattweave.schemas import Measurement
from wattweave.settings import SOLAR_ROOM, LOCAL_TIME_ZONE
from wattweave.sources.workspace import materialise, materialise_together

_POWER_MEASUREMENT = Measurement(
    "power", tags=("source", "room"), gauges=("watt",), counters=()
)
_SITE_HOUR_KEYS = ["site_id", "hour_ts"]
# A change between readings further apart than this is not treated as a single switching event.
_MAX_STEP_S = 11 * SECONDS_PER_MINUTE
# Quantile of a month's hourly residual load that defines the always-on level.
_QUIET_SHARE = 0.1
# An appliance cannot have run for a full hour if that hour's total load is below this fraction of its power.
_MIN_LOAD_SHARE = 0.5


def disaggregate(
    meter_writes: DataFrame,
    plug_writes: DataFrame,
    zone: str = LOCAL_TIME_ZONE,
    solar_room: str = SOLAR_ROOM,
) -> DataFrame:
    """Return the ``kwh`` and ``load_share`` of each load ``component`` per site; the components sum to the total load.

    ``kind`` is ``plug`` (the component is the room), ``appliance`` (detected, with its ``typical_w``
    and ``n_runs``), ``always_on``, ``routine`` (load recurring at the same time of day) or ``other``. The total covers
    every hour with a meter power reading. ``n_spikes`` counts the site's readings that were excluded as faulty.
    """
    readings = _combine_power_readings(meter_writes, plug_writes, solar_room)
    bin_mask = bit_or(_power_bin_mask(col("watt"))).alias("bits")
    hourly_aggs = (
        avg("watt").alias("watt"),
        bin_mask,
        count_if("is_spike").alias("n_spikes"),
    )
    steps, device_hours = materialise_together(
        detect_power_steps(_compute_residual_changes(readings)),
        resample(
            readings,
            [*_POWER_MEASUREMENT.keys, MINUTE_SERIES.chunk],
            SECONDS_PER_HOUR,
            "hour_ts",
            *hourly_aggs,
        ),
    )
    plug_hours = device_hours.filter(col("source") == "plug")
    loads = with_hourly_load(
        device_hours.groupBy(*_SITE_HOUR_KEYS).agg(
            _sum_source_power("meter"), _sum_source_power("pv")
        )
    )
    cycles = materialise(
        _filter_consistent_cycles(
            _exclude_plug_cycles(detect_appliance_cycles(steps), plug_hours), loads
        )
    )

    plug_demands = plug_hours.withColumns(
        {"kind": lit("plug"), "watt": clip_lower(col("watt"))}
    )
    demands = (
        plug_demands.select(
            *_SITE_HOUR_KEYS, "kind", "watt", col("room").alias("component")
        )
        .unionByName(_compute_hourly_appliance_power(cycles), allowMissingColumns=True)
        .unionByName(
            loads.select(*_SITE_HOUR_KEYS, lit("rest").alias("kind"), "load_w"),
            allowMissingColumns=True,
        )
        .withColumn("month", trunc(local_day("hour_ts", zone), "month"))
        .repartition("site_id", "month")
    )
    by_component = _split_residual_load(_allocate_load(demands), zone).groupBy(
        "site_id", "kind", "component", "typical_w", "n_runs"
    )
    spike_counts = device_hours.groupBy("site_id").agg(
        F.sum("n_spikes").alias("n_spikes")
    )
    energy = by_component.agg((F.sum("watt") / 1000).alias("kwh")).join(
        spike_counts, "site_id"
    )
    return energy.withColumn(
        "load_share",
        safe_divide("kwh", F.sum("kwh").over(Window.partitionBy("site_id"))),
    )


def _combine_power_readings(
    meter_writes: DataFrame, plug_writes: DataFrame, solar_room: str
) -> DataFrame:
    """Union all power readings, tagged by ``source`` (``meter``, ``pv`` or ``plug``) and partitioned by site and day."""
    source = when(col("room") == solar_room, "pv").otherwise("plug")
    plugs = plug_writes.withColumns({"source": source, "watt": col("watt_last")})
    writes = plugs.unionByName(
        meter_writes.withColumn("source", lit("meter")), allowMissingColumns=True
    )
    return SeriesSpec(["site_id"]).split(
        with_spike_flags(get_field_points(writes, _POWER_MEASUREMENT, "watt"))
    )


def _value_for_source(source: str, value: Column) -> Column:
    return when(col("source") == source, value)


def _sum_source_power(source: str) -> Column:
    return F.sum(_value_for_source(source, col("watt"))).alias(f"{source}_w")


def _compute_residual_changes(readings: DataFrame) -> DataFrame:
    """Add ``change_w`` per measured minute: the meter's change, net of plugs that reported in both minutes."""
    means = [
        avg(_value_for_source(source, col("watt"))).alias(f"{source}_w")
        for source in ("meter", "pv")
    ]
    plug_checksum = F.sum(_value_for_source("plug", F.hash("room"))).alias("reporters")
    minutes = resample(
        readings,
        MINUTE_SERIES.chunk_keys,
        SECONDS_PER_MINUTE,
        "minute_ts",
        *means,
        _sum_source_power("plug"),
        plug_checksum,
    )
    # Dropping the chunk column forces a separate shuffle, so the per-minute aggregation runs only once.
    measured = minutes.filter(isnotnull("meter_w")).drop(MINUTE_SERIES.chunk)

    def delta(name: str) -> Column:
        return col(name) - col(f"prev_{name}")

    explained = zeroifnull(when(delta("reporters") == 0, delta("plug_w"))) - zeroifnull(
        delta("pv_w")
    )
    is_within_max_gap = seconds_between("prev_minute_ts", "minute_ts") <= _MAX_STEP_S
    lagged = with_previous_row(
        measured, MINUTE_SERIES, ["meter_w", "pv_w", "plug_w", "reporters"]
    )
    return lagged.withColumn(
        "change_w",
        when(is_within_max_gap, rint((delta("meter_w") - explained) * 1024) / 1024),
    )


def _power_bin_mask(watts: Column) -> Column:
    """Return a bitmask of a power value's bin and the next two bins. Similar values have overlapping masks."""
    return call_function("shiftleft", lit(0b111).cast("bigint"), power_bin(watts) % 61)


def _exclude_plug_cycles(cycles: DataFrame, plug_hours: DataFrame) -> DataFrame:
    """Drop cycles for which a plug at the same site reported similar power in the hour of the cycle's midpoint."""
    plug_masks = plug_hours.groupBy(*_SITE_HOUR_KEYS).agg(bit_or("bits").alias("bits"))
    midpoint = add_seconds("on_ts", seconds_between("on_ts", "off_ts") / 2)
    joined = cycles.withColumn("hour_ts", floor_time(midpoint, SECONDS_PER_HOUR)).join(
        plug_masks, _SITE_HOUR_KEYS, "left"
    )
    shared_bits = zeroifnull(col("bits").bitwiseAND(_power_bin_mask(col("power_w"))))
    return joined.filter(shared_bits == 0).select(*cycles.columns)


def _filter_consistent_cycles(cycles: DataFrame, loads: DataFrame) -> DataFrame:
    """Drop cycles spanning a full hour whose load is too low for their power, which indicates two missed steps."""
    spans = cycles.withColumns(
        {
            "first_slot": floor_time("on_ts", SECONDS_PER_HOUR),
            "last_slot": floor_time("off_ts", SECONDS_PER_HOUR),
        }
    )
    hours = explode_slots(
        split_spans_by_day(spans, SECONDS_PER_HOUR), SECONDS_PER_HOUR, "hour_ts"
    ).join(loads, _SITE_HOUR_KEYS, "left")
    is_full_hour = (col("hour_ts") >= col("on_ts")) & (
        add_seconds("hour_ts", SECONDS_PER_HOUR) <= col("off_ts")
    )
    is_load_too_low = is_full_hour & (col("load_w") < col("power_w") * _MIN_LOAD_SHARE)
    violation_counts = hours.groupBy(*cycles.columns).agg(
        count_if(is_load_too_low).alias("n_against")
    )
    return violation_counts.filter(col("n_against") == 0).drop("n_against")


def _compute_hourly_appliance_power(cycles: DataFrame) -> DataFrame:
    """Return the mean ``watt`` that each cycle of a detected appliance contributes to each hour it overlaps."""
    appliances = discover_appliances(cycles).withColumn("bin", explode("bins"))
    matched = cycles.withColumn("bin", power_bin(col("power_w"))).join(
        appliances, ["site_id", "bin"]
    )
    spans = matched.withColumns(
        {
            "first_slot": floor_time("on_ts", SECONDS_PER_HOUR),
            "last_slot": floor_time("off_ts", SECONDS_PER_HOUR),
        }
    )
    overlap_s = seconds_between(
        greatest("on_ts", "hour_ts"),
        least("off_ts", add_seconds("hour_ts", SECONDS_PER_HOUR)),
    )
    return explode_slots(
        split_spans_by_day(spans, SECONDS_PER_HOUR), SECONDS_PER_HOUR, "hour_ts"
    ).select(
        *_SITE_HOUR_KEYS,
        lit("appliance").alias("kind"),
        format_string("about %d W", F.round("typical_w", -1).cast("bigint")).alias(
            "component"
        ),
        "typical_w",
        "n_runs",
        (col("power_w") * overlap_s / SECONDS_PER_HOUR).alias("watt"),
    )


def _allocate_load(demands: DataFrame) -> DataFrame:
    """Cap each hour's plug and appliance ``watt`` at the hourly load, and assign the remainder to the ``rest`` row."""
    hour_window = Window.partitionBy(*_SITE_HOUR_KEYS, "month")
    kind = col("kind")
    watt = col("watt")
    available = F.max("load_w").over(hour_window)
    allocations = []
    for demand_kind in ("plug", "appliance"):
        total_demand = zeroifnull(
            F.sum(when(kind == demand_kind, watt)).over(hour_window)
        )
        remaining = clip_lower(available - total_demand)
        allocations.append(
            when(
                kind == demand_kind,
                (available - remaining) * zeroifnull(safe_divide(watt, total_demand)),
            )
        )
        available = remaining
    return demands.withColumn("watt", coalesce(*allocations, available)).filter(
        isnotnull(watt)
    )


def _split_residual_load(allocations: DataFrame, zone: str) -> DataFrame:
    """Split each ``rest`` row into ``always_on``, ``routine`` and ``other``, using levels estimated per site and month."""
    watt = col("watt")
    is_residual = col("kind") == "rest"
    month_window = Window.partitionBy("site_id", "month")
    hour_of_day_window = Window.partitionBy(
        "site_id", "month", local_hour("hour_ts", zone)
    )
    # Unmetered solar panels can mask the entire load, so zero-load hours are excluded from the always-on estimate.
    always_on_w = least(
        watt,
        percentile(when(is_residual & (watt > 0), watt), _QUIET_SHARE).over(
            month_window
        ),
    )
    typical_w = greatest(
        always_on_w,
        least(watt, median(when(is_residual, watt)).over(hour_of_day_window)),
    )
    power_by_kind = {
        "always_on": always_on_w,
        "routine": typical_w - always_on_w,
        "other": watt - typical_w,
    }
    residual_structs = [
        struct(
            lit(name).alias("kind"), lit(name).alias("component"), power.alias("watt")
        )
        for name, power in power_by_kind.items()
    ]
    components = when(is_residual, array(*residual_structs)).otherwise(
        array(struct("kind", "component", "watt"))
    )
    return allocations.withColumn("parts", components).select(
        "site_id", "typical_w", "n_runs", inline("parts")
    )

"""Dense one-minute series, with power estimated from the counters where no reading has it.

A series runs from the minute of its first point to that of its last, so an outage that is still
going on is not filled. Only power is estimated; counters stay null in a minute without readings.

Until the last step a series travels as *spans*, ``first_slot`` to ``last_slot``: a minute with points
and the empty minutes before it, cut at UTC midnight. Spans stay in the task that holds their day's points, and
only the pieces of gaps that lie on earlier days are shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    min_by,
    when,
)

from wattweave.functions.numbers import round_half_even
from wattweave.functions.timestamps import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    add_seconds,
    floor_time,
)
from wattweave.operators.grid import split_spans_by_day, explode_slots, resample
from wattweave.operators.points import last_value
from wattweave.operators.series import SeriesSpec, next_value, current_or_next_value
from wattweave.plans.power import derive_meter_power, derive_plug_power
from wattweave.schemas import METER, PLUG, SOLAR, Measurement


def meter_minutes(
    points: DataFrame, keys: Sequence[str] = METER.keys, **extra: Column
) -> DataFrame:
    """Per meter and ``minute_ts``: ``watt``, the closing counters, and whether the power is ``estimated``.

    Each ``extra`` aggregate over a minute's points adds a column, which is null in an empty minute.
    """
    return _explode_spans_to_minutes(
        _build_meter_spans(points, keys, **extra),
        keys,
        "watt",
        [*METER.counters, *extra],
    )


def fill_plug_minutes(points: DataFrame, keys: Sequence[str] = PLUG.keys) -> DataFrame:
    """Per plug and ``minute_ts``: ``watt_last``, the closing counter, and whether the power is ``estimated``."""
    return _explode_spans_to_minutes(
        _build_plug_spans(points, keys), keys, "watt_last", PLUG.counters
    )


def compute_estimated_spans(
    points: DataFrame, keys: Sequence[str] = METER.keys
) -> DataFrame:
    """The estimated ``meter_minutes`` as spans of one ``watt``, ``first_slot`` to ``last_slot``, within a UTC day."""
    spans = _backfill_spans(_build_meter_spans(points, keys), keys)
    last_slot = add_seconds(
        "last_slot", when(isnotnull("measured"), -SECONDS_PER_MINUTE).otherwise(0)
    ).alias("last_slot")
    estimated = spans.select(
        *keys, "first_slot", last_slot, round_half_even(col("derived"), 1).alias("watt")
    )
    return estimated.filter(isnotnull("watt") & (col("first_slot") <= col("last_slot")))


def filter_gap_minutes(minutes: DataFrame, counter: str) -> DataFrame:
    """The minutes without a real reading. Earlier estimates have no counter, so they are among them."""
    return minutes.filter(isnull(counter))


def align_minutes(meter_points: DataFrame, solar_points: DataFrame) -> DataFrame:
    """``meter_w`` and ``pv_w`` in every minute that either gap-filled series of a site covers.

    This equals a full outer join of ``meter_minutes`` and ``plug_minutes``. But the spans of both go
    onto one timeline before their minutes are listed, so no dense row is ever shuffled or sorted.
    """
    sides = {
        "meter_w": _build_meter_spans(meter_points, METER.keys),
        "pv_w": _build_plug_spans(solar_points, SOLAR.keys),
    }
    series = SeriesSpec(["site_id"], "place")
    # Where two spans end in the same minute, a second's offset gives them an order.
    meter, solar = (
        spans.select(
            *series.chunk_keys,
            add_seconds("place", offset).alias("place"),
            col("derived").alias(name),
            col("measured").alias(f"{name}_measured"),
            col("first_slot").alias(f"{name}_from"),
        )
        for offset, (name, spans) in enumerate(sides.items())
    )

    # Each row lists the minutes since the row before, from the span of either side that ends next.
    covering = {"prev_place": lead("place").over(series.backwards)}
    powers = []
    for name in sides:
        measured, start = f"{name}_measured", f"{name}_from"
        covering |= {
            column: current_or_next_value(column, series)
            for column in (name, measured, start)
        }
        covering[f"{measured}_at"] = current_or_next_value(
            when(isnotnull(measured), col("place")), series
        )
        power = _measured_or_derived_power(
            _value_at_minute(
                floor_time(f"{measured}_at", SECONDS_PER_MINUTE), measured
            ),
            name,
        )
        powers.append(when(col(start) <= col("minute_ts"), power).alias(name))
    timeline = meter.unionByName(solar, allowMissingColumns=True).withColumns(covering)
    first_slot = greatest(
        _next_minute("prev_place"), least(*[f"{name}_from" for name in sides])
    )
    stretches = timeline.withColumns(
        {"first_slot": first_slot, "last_slot": floor_time("place", SECONDS_PER_MINUTE)}
    )
    minutes = explode_slots(
        stretches.filter("first_slot <= last_slot"), SECONDS_PER_MINUTE, "minute_ts"
    )
    return minutes.select(*series.chunk_keys, "minute_ts", *powers)


def _build_meter_spans(
    points: DataFrame, keys: Sequence[str], **extra: Column
) -> DataFrame:
    return _build_spans(
        derive_meter_power(points, keys),
        keys,
        "watt",
        "net_w",
        {**_closing_counter_aggs(METER), **extra},
    )


def _build_plug_spans(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _build_spans(
        derive_plug_power(points, keys),
        keys,
        "watt_last",
        "smoothed_w",
        _closing_counter_aggs(PLUG),
    )


def _closing_counter_aggs(measurement: Measurement) -> dict[str, Column]:
    return {counter: last_value(counter, "ts") for counter in measurement.counters}


def _build_spans(
    points: DataFrame,
    keys: Sequence[str],
    gauge: str,
    derived: str,
    kept: Mapping[str, Column],
) -> DataFrame:
    """Spans with the ``measured`` power and ``kept`` aggregates of their last minute, and their ``derived`` power.

    They are partitioned by series and ``utc_day``, and ordered by ``place``. Every day but the last ends with a piece
    of the gap that follows it. That may be empty, and brings the next derived power from however far ahead.
    """
    series = SeriesSpec(keys)
    of_minute = {"measured": avg(gauge), **kept}
    of_span = {"derived": avg(derived), "prev_ts": F.min("prev_ts")}
    aggregates = [
        aggregate.alias(name) for name, aggregate in (of_minute | of_span).items()
    ]
    occupied = resample(
        points, series.chunk_keys, SECONDS_PER_MINUTE, "place", *aggregates
    )
    midnight = floor_time("place", SECONDS_PER_DAY)
    own_start = greatest(least(_next_minute("prev_ts"), "place"), midnight)
    staying = occupied.withColumns({"first_slot": own_start, "last_slot": col("place")})

    # Each day's first minute is taken whole, so that both branches need the same columns and share their shuffle.
    openers = occupied.groupBy(*series.chunk_keys).agg(
        *[
            min_by(name, "place").alias(name)
            for name in ("place", "prev_ts", *of_minute)
        ],
        min_by("derived", when(isnotnull("derived"), col("place"))).alias("derived"),
    )
    gaps = openers.withColumn(
        "derived", coalesce("derived", next_value("derived", series.across_chunks))
    )
    bounds = {"first_slot": coalesce("prev_ts", "place"), "last_slot": col("place")}
    earlier = split_spans_by_day(gaps.withColumns(bounds), SECONDS_PER_MINUTE).filter(
        col("last_slot") < midnight
    )
    readings = {
        name: when(col("last_slot") == col("place"), col(name)) for name in of_minute
    }
    moved = {
        "first_slot": greatest("first_slot", _next_minute("prev_ts")),
        "place": add_seconds("last_slot", 30),
    }
    return staying.unionByName(
        series.split(earlier.withColumns(readings | moved))
    ).drop("prev_ts")


def _backfill_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The spans that have a minute, each with the first ``derived`` power from its own on."""
    return spans.withColumn(
        "derived", current_or_next_value("derived", SeriesSpec(keys, "place"))
    ).filter("first_slot <= last_slot")


def _explode_spans_to_minutes(
    spans: DataFrame, keys: Sequence[str], gauge: str, kept: Sequence[str]
) -> DataFrame:
    """The minutes of the spans. They are listed after the last shuffle, partitioned by series and ``utc_day``."""
    filled = _backfill_spans(spans, keys).withColumn("read_in", col("last_slot"))
    measured = _value_at_minute(col("read_in"), "measured")
    return explode_slots(filled, SECONDS_PER_MINUTE, "minute_ts").select(
        *keys,
        "utc_day",
        "minute_ts",
        _measured_or_derived_power(measured, "derived").alias(gauge),
        *[_value_at_minute(col("read_in"), name).alias(name) for name in kept],
        (isnull(measured) & isnotnull("derived")).alias("estimated"),
    )


def _measured_or_derived_power(measured: Column, derived: str) -> Column:
    """A minute's measured power, else the derived power of the first minute from it on that has one."""
    return round_half_even(coalesce(measured, derived), 1)


def _value_at_minute(minute: Column, column: str) -> Column:
    return when(col("minute_ts") == minute, col(column))


def _next_minute(time: str) -> Column:
    return add_seconds(floor_time(time, SECONDS_PER_MINUTE), SECONDS_PER_MINUTE)

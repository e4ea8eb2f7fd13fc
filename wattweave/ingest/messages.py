"""Routing broker messages by topic and decoding their payloads into typed readings."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    nvl2,
    size,
    to_json,
    transform,
    try_variant_get,
    when,
)

from wattweave.functions.energy import minute_energy_to_watts, wh_to_kwh
from wattweave.functions.numbers import PLAIN_DECIMAL_PATTERN, PLAIN_INTEGER_PATTERN
from wattweave.functions.payloads import (
    parse_json_number,
    extract_json_text,
    parse_json_object,
)
from wattweave.functions.timestamps import epoch_to_timestamp, parse_local_timestamp
from wattweave.functions.topics import extract_topic_device
from wattweave.operators.columns import ensure_min_partitions, with_columns_once
from wattweave.operators.joins import lookup_join
from wattweave.schemas import METER, PLUG, Measurement
from wattweave.settings import LOCAL_TIME_ZONE

# JSON keys and paths used by the device firmware.
METER_SENSOR = "Meter"
_METER_KEYS = {
    "watt": "Power_cur",
    "kwh_total_in": "Total_in",
    "kwh_total_out": "Total_out",
}
_PLUG_PATHS = {
    "_power": "$.apower",
    "_total_wh": "$.aenergy.total",
    "_epoch": "$.aenergy.minute_ts",
    "_celsius": "$.temperature.tC",
}


def decode_meter(
    messages: DataFrame, document: Column, zone: str, sensor: str = METER_SENSOR
) -> DataFrame:
    """Decode a meter payload: a local timestamp and three nullable numbers, at least one of them non-null.

    The values are nested under the ``sensor`` key, which depends on the meter reader's configuration.
    """
    extracted = messages.withColumns(
        {
            "_time": try_variant_get(document, "$.Time", "string"),
            **{
                f"_{field}": extract_json_text(document, f"$.{sensor}.{key}")
                for field, key in _METER_KEYS.items()
            },
        }
    )
    raw_cols = {field: col(f"_{field}") for field in _METER_KEYS}
    converted = extracted.withColumns(
        {field: parse_json_number(text) for field, text in raw_cols.items()}
    )
    has_valid_types = reduce(
        and_, (isnotnull(field) | (text == "null") for field, text in raw_cols.items())
    )
    is_valid = has_valid_types & isnotnull(coalesce(*METER.fields))
    return converted.withColumn(
        "_ts", when(is_valid, parse_local_timestamp(col("_time"), zone))
    )


def decode_plug(messages: DataFrame, document: Column, _zone: str) -> DataFrame:
    """Decode a plug payload into the stored fields plus ``mwh_history`` and ``temperature_c``.

    The history lists energy per minute, newest first. Its first entry is the current, incomplete
    minute, so the second entry is the last complete minute.
    """
    extracted = messages.withColumns(
        {
            "_entries": try_variant_get(
                document, "$.aenergy.by_minute", "array<variant>"
            ),
            **{
                name: extract_json_text(document, path)
                for name, path in _PLUG_PATHS.items()
            },
        }
    )
    entries = transform("_entries", lambda entry: to_json(entry))
    converted = extracted.withColumns(
        {
            "watt_now": parse_json_number(col("_power"), quoted=PLAIN_DECIMAL_PATTERN),
            "mwh_history": transform(
                entries,
                lambda text: parse_json_number(text, quoted=PLAIN_DECIMAL_PATTERN),
            ),
            "temperature_c": parse_json_number(col("_celsius")),
            "_total_wh": parse_json_number(col("_total_wh")),
            "_epoch": parse_json_number(col("_epoch"), quoted=PLAIN_INTEGER_PATTERN),
        }
    )
    has_valid_history = (size("mwh_history") >= 2) & forall("mwh_history", isnotnull)
    is_valid = isnotnull("watt_now") & isnotnull("_total_wh") & has_valid_history
    return converted.withColumns(
        {
            "watt_last": minute_energy_to_watts(get("mwh_history", 1)),
            "kwh_total": wh_to_kwh(col("_total_wh")),
            "_ts": when(is_valid, epoch_to_timestamp(col("_epoch"))),
        }
    )


@dataclass(frozen=True)
class Route:
    """Maps messages on ``topic``, where ``{device}`` matches one level, to readings of ``measurement``.

    The decoder receives the messages, the parsed payload and the device time zone. It adds its fields and
    ``_ts``, the reading's timestamp or null to reject the message. Other ``_``-prefixed columns are dropped.
    """

    measurement: Measurement
    topic: str
    decoder: Callable[[DataFrame, Column, str], DataFrame]


METER_ROUTE = Route(METER, "tele/{device}/SENSOR", decode_meter)
PLUG_ROUTE = Route(PLUG, "{device}/status/switch:0", decode_plug)
ROUTES = (METER_ROUTE, PLUG_ROUTE)


def build_default_routes(sensor: str = METER_SENSOR) -> tuple[Route, ...]:
    """Build the default ``ROUTES`` for meters that nest their values under the ``sensor`` key."""
    return (
        replace(METER_ROUTE, decoder=partial(decode_meter, sensor=sensor)),
        PLUG_ROUTE,
    )


def assign_routes(messages: DataFrame, routes: Sequence[Route] = ROUTES) -> DataFrame:
    """Add ``measurement`` and ``device`` from the first matching route. Both are null if no route matches."""
    device_cols = {
        route.measurement.name: extract_topic_device("topic", route.topic)
        for route in routes
    }
    measurement_cols = [
        when(isnotnull(device), name) for name, device in device_cols.items()
    ]
    return messages.withColumns(
        {
            "measurement": coalesce(*measurement_cols),
            "device": coalesce(*device_cols.values()),
        }
    )


def filter_routed_messages(
    messages: DataFrame, routes: Sequence[Route] = ROUTES
) -> DataFrame:
    """Return the messages that match a route, with their ``measurement`` and ``device``."""
    return assign_routes(messages, routes).filter(isnotnull("device"))


def with_parsed_payload(messages: DataFrame) -> DataFrame:
    """Add the parsed payload as ``document``. Also enables duplicate JSON keys for the session (last value wins)."""
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_columns_once(messages, {"document": parse_json_object(col("payload"))})


def enrich_with_devices(messages: DataFrame, devices: DataFrame) -> DataFrame:
    """Look up ``site_id`` and ``room`` for each message's ``device``. The site is null for unknown devices."""
    return lookup_join(messages, devices, "device", spread_by="seq")


def parse_messages(
    messages: DataFrame, zone: str = LOCAL_TIME_ZONE, routes: Sequence[Route] = ROUTES
) -> DataFrame:
    """Parse each message in a batch or stream into a timestamp and fields, or a rejection ``reason``.

    The reason is ``unrouted``, ``not_json_object`` or ``bad_field``. Each payload is parsed once,
    and malformed payloads never fail the job.
    """
    df = with_parsed_payload(assign_routes(messages, routes)).withColumn(
        "ts", lit(None).cast("timestamp")
    )
    for route in routes:
        route_document = when(
            col("measurement") == route.measurement.name, col("document")
        )
        df = route.decoder(df, route_document, zone).withColumn(
            "ts", coalesce("ts", "_ts")
        )

    reason = (
        when(isnull("measurement"), "unrouted")
        .when(isnull("document"), "not_json_object")
        .when(isnull("ts"), "bad_field")
    )
    added_cols = [
        name
        for name in df.columns
        if name not in (*messages.columns, "document") and name[0] != "_"
    ]
    output_cols = {"reason": reason, **{name: col(name) for name in added_cols}}
    return with_columns_once(df, output_cols).select(*messages.columns, *output_cols)


def decode_messages(
    messages: DataFrame,
    devices: DataFrame,
    zone: str = LOCAL_TIME_ZONE,
    routes: Sequence[Route] = ROUTES,
) -> DataFrame:
    """Run ``parse_messages`` and add site and room. ``unknown_device`` takes precedence over payload errors."""
    enriched = enrich_with_devices(parse_messages(messages, zone, routes), devices)
    is_unknown_device = isnotnull("device") & isnull("site_id")
    return enriched.withColumn(
        "reason", when(is_unknown_device, "unknown_device").otherwise(col("reason"))
    )


def decode_routed_messages(
    messages: DataFrame,
    devices: DataFrame,
    zone: str = LOCAL_TIME_ZONE,
    routes: Sequence[Route] = ROUTES,
) -> DataFrame:
    """Run ``decode_messages`` on a batch's routed messages. Duplicates are kept because the store tolerates them."""
    routed = filter_routed_messages(messages, routes).select(*messages.columns)
    return decode_messages(ensure_min_partitions(routed), devices, zone, routes)


def decode_and_deduplicate(
    messages: DataFrame,
    devices: DataFrame,
    zone: str = LOCAL_TIME_ZONE,
    routes: Sequence[Route] = ROUTES,
) -> DataFrame:
    """Run ``decode_routed_messages`` and deduplicate by ``seq``. Only rejected payloads are kept and shuffled."""
    decoded = decode_routed_messages(messages, devices, zone, routes)
    return decoded.withColumn(
        "payload", when(isnotnull("reason"), col("payload"))
    ).dropDuplicates(["seq"])


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that produced a valid reading."""
    return decoded.filter(isnull("reason"))


def refused(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that matched a route but were rejected."""
    return decoded.filter(col("reason") != "unrouted")


def to_measurement_writes(decoded: DataFrame, measurement: Measurement) -> DataFrame:
    """Return the accepted readings of one measurement, projected to its table schema."""
    readings = filter_accepted(decoded).filter(col("measurement") == measurement.name)
    return readings.select(*measurement.columns)


def project_for_storage(decoded: DataFrame) -> DataFrame:
    """Keep only what is persisted: the fields of accepted messages and the topic and payload of rejected ones."""
    raw_cols = {name: nvl2("reason", name, lit(None)) for name in ("topic", "payload")}
    return decoded.withColumns(raw_cols).drop("device", "mwh_history", "temperature_c")


def extract_live_power(messages: DataFrame, sensor: str = METER_SENSOR) -> DataFrame:
    """Extract each meter message's power, truncated to whole watts.

    Live displays do not need the device registry, the reading's timestamp or its counters.
    """
    parsed = with_parsed_payload(filter_routed_messages(messages, [METER_ROUTE]))
    watt = parse_json_number(
        extract_json_text("document", f"$.{sensor}.{_METER_KEYS['watt']}")
    ).try_cast("int")
    power_readings = with_columns_once(parsed, {"watt": watt}).filter(isnotnull("watt"))
    return power_readings.select("seq", "device", "received_at", "watt")

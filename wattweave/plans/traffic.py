"""Broker log analyses that need no decoded readings: senders, message rates and payload schemas."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    nvl2,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from wattweave.functions.payloads import mask_json_values, extract_key_paths
from wattweave.functions.timestamps import to_utc, timestamp_lit, seconds_between
from wattweave.functions.topics import (
    extract_topic_device,
    is_valid_filter,
    get_topic_level,
    split_topic,
)
from wattweave.ingest.messages import (
    METER_ROUTE,
    filter_routed_messages,
    with_parsed_payload,
)
from wattweave.operators.joins import lookup_join
from wattweave.operators.series import (
    SeriesSpec,
    with_balanced_chunks,
    with_nearest_values,
)

# Command topic that sets a meter's reporting interval; the payload is the interval in seconds.
_PERIOD_COMMAND_TOPIC = "cmnd/{device}/TelePeriod"


def summarise_topic_traffic(messages: DataFrame) -> DataFrame:
    """Return the distinct message count and the first and last arrival time per topic."""
    return messages.groupBy("topic").agg(
        count_distinct("seq").alias("n_messages"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def unknown_devices(messages: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the topics that carry readings from devices missing from the registry."""
    unregistered = lookup_join(
        filter_routed_messages(messages),
        devices.select("device"),
        "device",
        spread_by="seq",
        how="left_anti",
    )
    return filter_routed_messages(summarise_topic_traffic(unregistered)).select(
        "topic", "device", "n_messages", "first_seen", "last_seen"
    )


def silent_devices(
    messages: DataFrame,
    devices: DataFrame,
    run_time: datetime,
    max_silence: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return registered devices that were never seen, or not seen within ``max_silence`` before ``run_time``."""
    received = messages.filter(col("received_at") <= timestamp_lit(run_time))
    topic_last_seen = received.groupBy("topic").agg(
        F.max("received_at").alias("last_seen")
    )
    device_last_seen = (
        filter_routed_messages(topic_last_seen)
        .groupBy("device")
        .agg(F.max("last_seen").alias("last_seen"))
    )
    is_overdue = col("last_seen") < timestamp_lit(to_utc(run_time) - max_silence)
    return devices.join(device_last_seen, "device", "left").filter(
        isnull("last_seen") | is_overdue
    )


def find_heavy_hitter_topics(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the topics that account for at least ``min_share`` of all rows, including duplicates.

    With partial aggregation each task emits one count per topic, so exact counts cost no more than a sketch.
    """
    counts = messages.groupBy("topic").agg(count("*").alias("n_messages"))
    return counts.filter(
        col("n_messages") >= messages.agg(count("*")).scalar() * min_share
    )


def match_subscriptions(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Summarise the traffic that matches each subscription; a malformed filter matches nothing.

    To avoid testing every topic against every filter, filters are grouped by *shape*: their depth and
    wildcard positions. Each topic is masked once per shape and then equi-joined to the filters.
    """
    validated = subscriptions.withColumn("is_valid", is_valid_filter("topic_filter"))
    fixed_levels = array_remove(split_topic("topic_filter"), "#")
    filters = validated.filter("is_valid").withColumns(
        {
            "masked": fixed_levels,
            "depth": size(fixed_levels),
            "wildcards": transform(fixed_levels, lambda level: level == "+"),
            "open_ended": col("topic_filter").endswith("#"),
        }
    )
    shape_cols = ["depth", "wildcards", "open_ended"]
    levels = split_topic("topic")
    prefix_levels = F.slice(levels, 1, "depth")
    masked_levels = zip_with(
        prefix_levels,
        "wildcards",
        lambda level, is_wildcard: when(is_wildcard, "+").otherwise(level),
    )
    matches = (
        summarise_topic_traffic(messages)
        .withColumn("depth", explode(sequence(lit(0), size(levels))))
        .join(filters.select(*shape_cols).distinct(), "depth")
        .filter(col("open_ended") | (col("depth") == size(levels)))
        .withColumn("masked", masked_levels)
        .join(filters, [*shape_cols, "masked"])
        .filter(
            ~(
                col("topic").startswith("$")
                & get_topic_level("topic_filter", 0).isin("+", "#")
            )
        )
    )
    traffic = matches.groupBy("subscription_id").agg(
        F.sum("n_messages").alias("n_messages"),
        count("*").alias("n_topics"),
        F.max("last_seen").alias("last_seen"),
    )
    all_subscriptions = validated.select("subscription_id", "is_valid").join(
        traffic, "subscription_id", "left"
    )
    return all_subscriptions.fillna(0, subset=["n_messages", "n_topics"])


def build_payload_key_inventory(messages: DataFrame) -> DataFrame:
    """List every key path and JSON type in the routed payloads, with message and device counts.

    Masking the values reduces a device's payloads to a few distinct strings. Only these are parsed,
    and each is traversed once regardless of nesting depth.
    """
    masked_messages = (
        filter_routed_messages(messages)
        .withColumn("payload", mask_json_values(col("payload")))
        .drop("topic")
        .distinct()
    )
    payload_shapes = masked_messages.groupBy("measurement", "device", "payload").agg(
        count("*").alias("n_messages"), F.min("received_at").alias("first_seen")
    )
    exploded_paths = inline(extract_key_paths(col("document")))
    key_paths = with_parsed_payload(payload_shapes).select(
        "measurement", "device", "n_messages", "first_seen", exploded_paths
    )
    return key_paths.groupBy("measurement", "key_path", "json_type").agg(
        F.sum("n_messages").alias("n_messages"),
        count_distinct("device").alias("n_devices"),
        F.min("first_seen").alias("first_seen"),
    )


def cadence_compliance(messages: DataFrame, tolerance_s: int = 2) -> DataFrame:
    """For each reporting interval command, measure how well the readings up to the next command comply."""
    target_device = extract_topic_device("topic", _PERIOD_COMMAND_TOPIC)
    is_command = isnotnull(target_device) & col("payload").rlike(r"\A(?!0+\z)\d{1,4}\z")
    events = messages.select(
        "seq",
        "received_at",
        when(is_command, target_device)
        .otherwise(extract_topic_device("topic", METER_ROUTE.topic))
        .alias("device"),
        when(is_command, col("payload").try_cast("int")).alias("command"),
    )
    timeline = (
        events.filter(isnotnull("device"))
        .distinct()
        .select(
            "device",
            "command",
            when(isnull("command"), True).alias("reading"),
            struct("received_at", "seq").alias("place"),
        )
    )
    series = SeriesSpec(["device"], "place", "chunk")
    with_previous = with_nearest_values(
        with_balanced_chunks(timeline, series), series, before=["command", "reading"]
    )
    follows_reading = col("reading") & (col("prev_reading_at") > col("prev_command_at"))
    interval_s = seconds_between("prev_reading_at.received_at", "place.received_at")
    with_active_command = with_previous.select(
        nvl2("command", "place.seq", "prev_command_at.seq").alias("seq"),
        "device",
        coalesce("command", "prev_command").alias("period_s"),
        "reading",
        when(follows_reading, interval_s).alias("interval_s"),
    )
    return (
        with_active_command.filter(isnotnull("seq"))
        .groupBy("seq", "device", "period_s")
        .agg(
            count("reading").alias("n_readings"),
            count_if(F.abs(col("interval_s") - col("period_s")) <= tolerance_s).alias(
                "n_on_time"
            ),
            avg("interval_s").alias("mean_interval_s"),
        )
    )

"""Queries over the broker log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattweave.ingest import messages as routing
from wattweave.ingest.messages import METER_ROUTE, PLUG_ROUTE
from wattweave.operators import filters
from wattweave.plans import devices, traffic
from wattweave.queries.dataset import RUN_TIME, Dataset
from wattweave.sources.inputs import read_table


def filter_topics(
    spark: SparkSession,
    data_dir: str,
    topic_filters: Sequence[str] = ("tele/+/SENSOR", "+/status/switch:0"),
) -> DataFrame:
    """Return the distinct messages matching ``topic_filters``, which default to the collector's subscriptions."""
    return filters.filter_topics(
        read_table(spark, data_dir, "messages"), topic_filters
    ).distinct()


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each message's measurement, device, site and room, where known."""
    dataset = Dataset(spark, data_dir)
    routed = routing.assign_routes(
        dataset.table("messages").select("seq", "topic").distinct()
    )
    enriched = routing.enrich_with_devices(routed, dataset.table("devices"))
    return enriched.select("seq", "topic", "measurement", "device", "site_id", "room")


def unknown_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that send readings but are missing from the registry."""
    dataset = Dataset(spark, data_dir)
    return traffic.unknown_devices(dataset.table("messages"), dataset.table("devices"))


def silent_devices(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Find registered devices not seen in the last hour; gap repair cannot detect ongoing outages."""
    dataset = Dataset(spark, data_dir)
    return traffic.silent_devices(
        dataset.table("messages"), dataset.table("devices"), run_time
    )


def match_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the traffic that matches each exact or wildcard subscription."""
    dataset = Dataset(spark, data_dir)
    return traffic.match_subscriptions(
        dataset.table("messages"), dataset.table("subscriptions")
    )


def approx_heavy_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter topics that account for at least 1% of broker traffic."""
    return traffic.find_heavy_hitter_topics(read_table(spark, data_dir, "messages"))


def payload_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path and type that devices send, to detect schema drift from firmware changes."""
    return traffic.build_payload_key_inventory(read_table(spark, data_dir, "messages"))


def cadence_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether meters comply with their most recently configured reporting interval."""
    return traffic.cadence_compliance(read_table(spark, data_dir, "messages"))


def recover_plug_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute plug power, backfilling missing minutes from the history in later messages."""
    return devices.recover_plug_minutes(
        Dataset(spark, data_dir).accepted_messages(PLUG_ROUTE)
    )


def resolve_repeated_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disambiguate meter readings in the repeated hour at the end of DST using their arrival time."""
    return devices.resolve_repeated_hour(
        Dataset(spark, data_dir).accepted_messages(METER_ROUTE)
    )


def plug_temperature_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plug's daily peak temperature and its load at that time."""
    return devices.plug_temperature_daily(
        Dataset(spark, data_dir).accepted_messages(PLUG_ROUTE)
    )


def device_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate device clock offsets and count each device's late-arriving messages."""
    return devices.estimate_clock_offsets(Dataset(spark, data_dir).accepted_messages())

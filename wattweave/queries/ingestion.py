"""Queries that ingest readings into the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattweave.functions.topics import is_valid_filter
from wattweave.ingest.messages import (
    METER_ROUTE,
    PLUG_ROUTE,
    decode_routed_messages,
    refused,
    build_default_routes,
)
from wattweave.ingest.tagged_points import merge_fields, wide_points
from wattweave.jobs import imports
from wattweave.jobs.replay import get_message_outcomes, replay_log, retry_refused
from wattweave.queries.dataset import Dataset
from wattweave.schemas import METER, PLUG, Measurement
from wattweave.sources.inputs import read_table, table_path
from wattweave.sources.store import Store
from wattweave.sources.workspace import new_folder
from wattweave.streaming.collector import start_collector

_POINT_COLUMNS = ("measurement", *PLUG.keys, "ts", *METER.fields, *PLUG.fields)


def decode_meter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid meter messages into typed readings with UTC timestamps."""
    readings = Dataset(spark, data_dir).accepted_messages(METER_ROUTE)
    return readings.select("seq", "device", *METER.keys, "ts", *METER.fields)


def decode_plug_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid plug messages into typed readings with room, watts and kWh."""
    readings = Dataset(spark, data_dir).accepted_messages(PLUG_ROUTE)
    return readings.select("seq", "device", *PLUG.keys, "ts", *PLUG.fields)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected meter and plug messages with their rejection reason, and read them back."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, new_folder(spark, "store"))
    store.quarantine(
        refused(
            decode_routed_messages(dataset.table("messages"), dataset.table("devices"))
        )
    )
    return store.refused()


def ingest_telemetry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the broker log into an empty store and return its meter and plug points."""
    root = new_folder(spark, "store")
    messages_path = table_path(data_dir, "messages")
    devices_path = table_path(data_dir, "devices")
    start_collector(
        spark, messages_path, devices_path, root, f"{root}/progress"
    ).awaitTermination()
    return Store(spark, root).points().select(*_POINT_COLUMNS)


def replay_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the broker log into a copy of the meter and plug tables and return each replayed point's outcome."""
    root = Dataset(spark, data_dir).store().root
    outcomes = replay_log(
        spark, table_path(data_dir, "messages"), table_path(data_dir, "devices"), root
    )
    return outcomes.select(*_POINT_COLUMNS, "outcome")


def retry_quarantined_messages(
    spark: SparkSession,
    data_dir: str,
    wrong_sensor: str = "Gauge",
    subscriber: str = "collector",
) -> DataFrame:
    """Ingest with a wrong sensor name, retry quarantined messages with the correct one, and return each outcome."""
    subscriptions = read_table(spark, data_dir, "subscriptions").filter(
        col("subscriber") == subscriber
    )
    topic_filters = [
        row[0]
        for row in subscriptions.filter(is_valid_filter("topic_filter"))
        .select("topic_filter")
        .distinct()
        .collect()
    ]
    root = new_folder(spark, "store")
    devices_path = table_path(data_dir, "devices")
    paths = table_path(data_dir, "messages"), devices_path, root, f"{root}/progress"
    start_collector(
        spark,
        *paths,
        routes=build_default_routes(wrong_sensor),
        subscriptions=topic_filters,
    ).awaitTermination()
    return get_message_outcomes(
        Store(spark, root), retry_refused(spark, devices_path, root)
    )


def upload_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and upsert points with arbitrary tags and fields, and return the stored fields."""
    store = imports.upload_points(
        read_table(spark, data_dir, "point_writes"), new_folder(spark, "store")
    )
    return merge_fields(store.fields.writes())


def scan_measurement(
    spark: SparkSession, data_dir: str, measurement: Measurement = PLUG
) -> DataFrame:
    """Upload tagged points and read one measurement in wide format, with undeclared tags and fields in two maps."""
    store = imports.upload_points(
        read_table(spark, data_dir, "point_writes"), new_folder(spark, "store")
    )
    return wide_points(store.fields.writes(measurement.name), measurement)


def decode_meter_registers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw register readings into a meter table, scaled and rounded according to the register map."""
    dataset = Dataset(spark, data_dir)
    path = f"{new_folder(spark, 'store')}/meter"
    return imports.import_registers(
        dataset.table("register_readings"), dataset.table("register_map"), path
    ).drop("seq")


def import_tsv_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the TSV meter extracts submitted by sites, quarantining invalid lines."""
    return imports.import_extracts(
        read_table(spark, data_dir, "extract_files"), new_folder(spark, "extracts")
    )

"""Backfill of messages that the collector missed or rejected."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    equal_null,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from wattweave.functions.timestamps import SECONDS_PER_HOUR, floor_time, utc_date
from wattweave.ingest.messages import (
    ROUTES,
    Route,
    filter_accepted,
    to_measurement_writes,
    decode_routed_messages,
    project_for_storage,
    refused,
)
from wattweave.operators.joins import lookup_join
from wattweave.operators.points import last_value, union_measurements
from wattweave.schemas import Measurement
from wattweave.session import run_concurrently
from wattweave.settings import LOCAL_TIME_ZONE
from wattweave.sources.inputs import read_input
from wattweave.sources.point_table import PointTable
from wattweave.sources.store import Store
from wattweave.sources.tables import find_affected_days
from wattweave.sources.workspace import materialise


def replay_log(
    spark: SparkSession,
    messages_path: str,
    devices_path: str,
    store_root: str,
    zone: str = LOCAL_TIME_ZONE,
    routes: Sequence[Route] = ROUTES,
) -> DataFrame:
    """Upsert a message log, overriding stored values, and return each affected point with its ``outcome``.

    Only ``inserted`` and ``updated`` points are written. A second replay reports every point as ``unchanged``.
    """
    store = Store(spark, store_root)
    messages = read_input(spark, "messages", messages_path)
    devices = read_input(spark, "devices", devices_path)
    decoded = materialise(
        project_for_storage(decode_routed_messages(messages, devices, zone, routes))
    )
    store.quarantine(refused(decoded), job="replay")
    measurements = dict.fromkeys(route.measurement for route in routes)
    upserts = {
        measurement: partial(
            _upsert_measurement,
            store,
            measurement,
            to_measurement_writes(decoded, measurement),
        )
        for measurement in measurements
    }
    return union_measurements(
        dict(zip(upserts, run_concurrently(spark, *upserts.values()), strict=True))
    )


def retry_refused(
    spark: SparkSession,
    devices_path: str,
    store_root: str,
    zone: str = LOCAL_TIME_ZONE,
    routes: Sequence[Route] = ROUTES,
) -> DataFrame:
    """Ingest and return the quarantined messages that are valid under the current device registry and ``routes``.

    Messages keep their ``seq``, so the result is the same as if they had been accepted on arrival. They are
    released from quarantine only after the upsert, so an interruption between the two steps loses no data.
    """
    store = Store(spark, store_root)
    messages = (
        store.refused().drop("measurement").withColumnRenamed("reason", "old_reason")
    )
    decoded = decode_routed_messages(
        messages, read_input(spark, "devices", devices_path), zone, routes
    )
    changed = materialise(decoded.filter(~equal_null("reason", "old_reason")))
    store.upsert(
        {
            route.measurement: to_measurement_writes(changed, route.measurement)
            for route in routes
        },
        job="retry",
    )
    store.revise_reasons(changed, job="retry")
    return filter_accepted(changed)


def get_message_outcomes(store: Store, recovered: DataFrame) -> DataFrame:
    """Return each message's outcome and its point's current power, for a store populated only by ingestion.

    The ``outcome`` is ``accepted``, ``recovered`` (returned by a retry) or ``refused`` with a ``reason``.
    """
    point_key = struct("measurement", "site_id", "room", "ts").alias("point")
    writes = (
        union_measurements(store.writes())
        .select("seq", point_key, coalesce("watt", "watt_now").alias("power"))
        .distinct()
    )
    latest_power = materialise(
        writes.groupBy("point").agg(last_value("power", "seq").alias("stored_w"))
    )
    retried = recovered.select("seq", lit("recovered").alias("outcome"))
    stored = (
        writes.join(latest_power, "point")
        .join(retried, "seq", "left")
        .select("seq", "point.*", "outcome", "stored_w")
    )
    rejected = store.refused().select(
        "seq", "measurement", lit("refused").alias("outcome"), "reason"
    )
    return rejected.unionByName(
        stored.fillna({"outcome": "accepted"}), allowMissingColumns=True
    )


def _upsert_measurement(
    store: Store, measurement: Measurement, incoming: DataFrame
) -> DataFrame:
    table = store.table(measurement)
    fields = measurement.fields
    old_names = {field: f"old_{field}" for field in ("seq", *fields)}
    stored = _read_overlapping_writes(table, incoming).withColumnsRenamed(old_names)
    points = (
        incoming.unionByName(stored, allowMissingColumns=True)
        .groupBy(*measurement.keys, "ts")
        .agg(
            *[last_value(field, "seq").alias(field) for field in old_names],
            *[
                last_value(field, "old_seq").alias(field)
                for field in old_names.values()
            ],
        )
        .filter(isnotnull("seq"))
    )
    merged_cols = {field: coalesce(field, old_names[field]) for field in fields}
    is_unchanged = equal_null(
        array(*merged_cols.values()), array(*[old_names[field] for field in fields])
    )
    outcome = (
        when(isnull("old_seq"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    classified = points.withColumns(
        {**merged_cols, "outcome": outcome, "seq": greatest("seq", col("old_seq") + 1)}
    )
    # Materialise the outcomes before the upsert modifies the table they are computed from.
    outcomes = materialise(classified.select(*measurement.columns, "outcome"))
    store.upsert(
        {measurement: outcomes.filter(col("outcome") != "unchanged")}, job="replay"
    )
    return outcomes


def _read_overlapping_writes(table: PointTable, incoming: DataFrame) -> DataFrame:
    """Read the stored writes for the sites and hours present in ``incoming``."""
    hour = floor_time("ts", SECONDS_PER_HOUR).alias("hour_ts")
    affected_site_hours = materialise(incoming.select("site_id", hour).distinct())
    affected_days = find_affected_days(
        affected_site_hours, utc_date("hour_ts"), table.days()
    )
    stored = table.writes(lambda day: day in affected_days).select(
        *table.measurement.columns, hour
    )
    return lookup_join(
        stored,
        affected_site_hours,
        "site_id",
        "hour_ts",
        spread_by="seq",
        how="left_semi",
    )

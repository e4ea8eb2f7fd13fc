"""Queries for energy balances and the solar savings report."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wattweave.jobs.full_run import run_all, upload_and_report
from wattweave.jobs.report import ReportRequest, run_report
from wattweave.operators.grid import densify_days
from wattweave.operators.points import get_field_points
from wattweave.plans import balance, energy
from wattweave.queries.dataset import HISTORY_START, RUN_TIME, Dataset
from wattweave.schemas import METER, PLUG, SOLAR
from wattweave.sources.inputs import table_path
from wattweave.sources.workspace import new_folder


def pv_savings_report(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report each site's daily grid import, export, solar production and self-consumption over 30 days."""
    dataset = Dataset(spark, data_dir)
    request = ReportRequest(run_time, after=HISTORY_START)
    return run_report(
        dataset.writes(METER),
        dataset.writes(PLUG),
        new_folder(spark, "report"),
        request,
    ).days


def messages_to_savings_report(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the savings report end to end from the broker log, including ingestion and gap repair."""
    messages_path = table_path(data_dir, "messages")
    devices_path = table_path(data_dir, "devices")
    request = ReportRequest(run_time, after=HISTORY_START)
    return run_all(
        spark, messages_path, devices_path, new_folder(spark, "full-run"), request
    ).days


def backfill_uploads_and_report(
    spark: SparkSession,
    data_dir: str,
    after: datetime | None = datetime(2024, 9, 26, tzinfo=UTC),
    before: datetime | None = datetime(2024, 10, 29, tzinfo=UTC),
) -> DataFrame:
    """Merge uploaded points into a copy of the meter and plug tables, and report savings for the given period."""
    dataset = Dataset(spark, data_dir)
    request = ReportRequest(RUN_TIME, period=None, after=after, before=before)
    return upload_and_report(
        dataset.table("point_writes"),
        dataset.store().root,
        new_folder(spark, "report"),
        request,
    ).days


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the savings report over the full history as a single query plan, without writing to storage."""
    return energy.build_daily_report(
        daily_energy(spark, data_dir),
        balance.compute_daily_savings(Dataset(spark, data_dir).balance()),
    )


def daily_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum per-minute self-consumed and imported energy by site and day, filling days without data with 0."""
    savings = balance.compute_daily_savings(Dataset(spark, data_dir).balance())
    return densify_days(savings, ["site_id"]).fillna(
        0.0, subset=["kwh_saved", "kwh_import"]
    )


def daily_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's opening counter values per local day, as they would appear on a bill."""
    return energy.get_daily_opening_counters(
        Dataset(spark, data_dir).writes(METER), METER.keys, METER.counters
    )


def counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plug's energy counter increase over its full history, without correcting for resets."""
    counter_points = get_field_points(
        Dataset(spark, data_dir).writes(PLUG), PLUG, "kwh_total"
    )
    return counter_points.groupBy(*PLUG.keys).agg(
        energy.counter_increase("kwh_total").alias("kwh")
    )


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute import, export and production per site and local day from each day's opening counters."""
    dataset = Dataset(spark, data_dir)
    return energy.daily_energy(dataset.writes(METER), dataset.writes(SOLAR))


def reset_safe_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily import and export, robust to meter replacements and counter glitches."""
    return energy.reset_safe_daily_energy(Dataset(spark, data_dir).points(METER))


def period_import_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's total import from both power readings and the counter, for reconciliation."""
    return energy.period_import_totals(Dataset(spark, data_dir).points(METER))


def quarter_hour_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute import and export per 15-minute settlement interval, preserving energy totals across gaps."""
    return energy.quarter_hour_energy(Dataset(spark, data_dir).writes(METER))


def room_energy_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each household's daily consumption by room, for rooms that have a plug."""
    dataset = Dataset(spark, data_dir)
    return energy.room_energy_shares(dataset.writes(METER), dataset.writes(PLUG))


def minute_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute household load, grid import and self-consumed solar power per site and minute."""
    return Dataset(spark, data_dir).balance().drop("utc_day")


def smoothed_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minute balance from smoothed load and production to reduce the effect of meter-to-plug lag."""
    return balance.smoothed_balance(Dataset(spark, data_dir).balance())


def meter_with_latest_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute household load at the meter's native resolution using an as-of join to the latest solar reading."""
    dataset = Dataset(spark, data_dir)
    return balance.with_latest_pv(dataset.writes(METER), dataset.writes(SOLAR))


def weekly_self_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of production consumed on site and the share of load it covers, per site and week."""
    return balance.weekly_self_sufficiency(Dataset(spark, data_dir).balance())


def savings_by_pv_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each site's savings with its solar capacity scaled from 0.5x to 2x."""
    return balance.savings_by_pv_size(Dataset(spark, data_dir).balance())

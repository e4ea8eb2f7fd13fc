"""Tests for the streaming jobs with out-of-order and duplicate input, multiple micro-batches and a crash."""

import random
from dataclasses import replace
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, format_string, lit, timestamp_seconds

from tests.comparison import assert_tables_equal
from tests.helpers import utc_ts, make_df, collect_sorted, write_table, writes
from wattweave.operators.filters import filter_topics, filter_solar_plugs
from wattweave.operators.points import merge_points
from wattweave.plans.gaps import meter_minutes
from wattweave.schemas import METER
from wattweave.sources.inputs import stream_table
from wattweave.sources.tables import LogTable
from wattweave.streaming import gap_estimates, views


def rows_scanned(rows):
    rows.collect()
    scans = rows._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


@pytest.mark.parametrize("view", [views.MeterRollup, gap_estimates.GapEstimates])
def test_late_batch_scan_size_does_not_scale_with_site_count(
    spark, tmp_path, monkeypatch, view
):
    def make_readings_df(n_sites):
        site_id = col("id") % n_sites
        step = floor(col("id") / n_sites)
        timestamp_cols = dict.fromkeys(
            ("ts", "received_at"), timestamp_seconds(step * 120)
        )
        topic = format_string("tele/%d/SENSOR", site_id)
        value_cols = {
            "seq": col("id"),
            "site_id": site_id,
            "topic": topic,
        } | dict.fromkeys(METER.fields, step * 1.0)
        return spark.range(n_sites * 1440, numPartitions=1).withColumns(
            value_cols | timestamp_cols
        )

    def count_scanned_rows(n_sites):
        job = view(spark, f"{tmp_path}/{n_sites}")
        all_reads = []
        pruned_reads = []
        job.apply(job.select(make_readings_df(n_sites)), 0)

        def make_spy(read_fn, results):
            return lambda *args: results.append(read_fn(*args)) or results[-1]

        with monkeypatch.context() as patch:
            for name, results in {
                "read": all_reads,
                "read_around": pruned_reads,
                "read_keys_of": pruned_reads,
            }.items():
                patch.setattr(
                    LogTable, name, make_spy(getattr(LogTable, name), results)
                )
            late_df = (
                make_readings_df(n_sites)
                .filter("site_id = 7 and unix_seconds(ts) = 36000")
                .withColumn("seq", lit(10**12))
            )
            job.apply(job.select(late_df), 1)
        assert len(all_reads) == len(pruned_reads)
        return sum(map(rows_scanned, pruned_reads))

    assert count_scanned_rows(300) <= min(count_scanned_rows(30) + 2000, 10_000)


def test_running_job_processes_new_files_and_allows_concurrent_reads(spark, tmp_path):
    def write_input_file(seq, ts, kwh):
        write_table(
            tmp_path / "meter_readings.parquet/_arriving",
            "meter_readings",
            [(seq, 1, ts, None, kwh, None)],
        )
        (tmp_path / "meter_readings.parquet/_arriving").rename(
            tmp_path / f"meter_readings.parquet/{seq}.parquet"
        )

    write_input_file(1, utc_ts("08:00"), 10.0)
    write_input_file(2, utc_ts("09:00"), 10.5)
    job = views.DailyImport(spark, f"{tmp_path}/job")
    query = job.start(
        stream_table(spark, str(tmp_path), "meter_readings"),
        interval="200 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert collect_sorted(job.read(), "kwh_opening", "kwh_in", "is_closed") == [
            (10, 0.5, False)
        ]
        write_input_file(3, utc_ts("22:00"), 12.0)
        query.processAllAvailable()
        assert collect_sorted(job.read(), "kwh_opening", "kwh_in", "is_closed") == [
            (10, 2, True),
            (12, 0, False),
        ]
    finally:
        query.stop()


def test_correction_retracts_alert_spanning_midnight(spark, tmp_path):
    alerts = views.HighLoadAlerts(spark, str(tmp_path))
    timestamps = [utc_ts("23:50"), utc_ts("23:56"), utc_ts("2024-06-11 00:04")]
    alerts.apply(writes(METER, [(ts, 3000, None, None) for ts in timestamps]), 0)
    assert collect_sorted(alerts.read()) == [(1, utc_ts("23:50"), 3, 3000, 3000)]
    alerts.apply(writes(METER, [(timestamps[2], 0, None, None)], first_seq=9), 1)
    assert collect_sorted(alerts.read()) == []


def test_only_days_between_anchors_are_recomputed():
    is_anchor_by_day = {
        1: True,
        2: True,
        4: True,
        5: False,
        6: True,
        9: False,
        10: False,
        11: True,
        12: True,
    }
    index_df = make_df(
        "site_id bigint, day date, has_counters boolean, is_anchor boolean",
        [
            (site_id, date(2024, 6, day), True, is_anchor)
            for site_id in (1, 2)
            for day, is_anchor in is_anchor_by_day.items()
        ],
    )
    days_df = gap_estimates.find_days_to_recompute(
        index_df, writes(METER, [(utc_ts("2024-06-06 12:00"), 1, 1, 1)])
    )
    actual = collect_sorted(days_df, "site_id", F.day("day"), F.day("rewrite_from"))
    assert actual == [
        (1, 2, None),
        (1, 4, 3),
        (1, 5, 5),
        (1, 6, 6),
        (1, 9, 7),
        (1, 10, None),
        (1, 11, None),
    ]


def test_incremental_estimates_match_full_recompute_after_late_readings(
    spark, tmp_path
):
    rng, readings = random.Random(11), []

    def append_readings(site_id, day, n_rows, null_ratio):
        for _ in range(n_rows):
            ts = utc_ts("00:00") + timedelta(
                days=day, seconds=rng.randrange(0, 86_400, 7210)
            )
            fields = [
                None if rng.random() < null_ratio else float(rng.randrange(50))
                for _ in METER.fields
            ]
            readings.append((len(readings), site_id, ts, *fields))

    for site_id in range(30):
        for day in range(1, 13):
            append_readings(
                site_id, day, rng.choice([0, 1, 2, 4, 4]), rng.choice([0, 0, 0.5, 1])
            )
    n_initial = len(readings)
    for site_id in [*range(30), *range(15)]:
        append_readings(site_id, rng.randrange(14), 1, 0.3)

    job = gap_estimates.GapEstimates(spark, str(tmp_path))
    job.apply(make_df(METER.schema, readings[:n_initial]), 0)
    job.apply(make_df(METER.schema, readings[n_initial:]), 1)
    minutes_df = meter_minutes(merge_points(make_df(METER.schema, readings), METER))
    expected_df = minutes_df.filter("estimated").select("site_id", "minute_ts", "watt")
    assert_tables_equal(job.read().toArrow(), expected_df.toArrow())

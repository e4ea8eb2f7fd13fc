"""Tests for tables, snapshots and text formats."""

from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, timestamp_seconds

from tests.examples import METER_READINGS
from tests.helpers import (
    make_arrow_table,
    utc_ts,
    list_part_files,
    make_df,
    collect_sorted,
    writes,
)
from wattweave.functions.timestamps import add_seconds
from wattweave.jobs.exports import export_lines
from wattweave.schemas import METER, PLUG
from wattweave.session import run_concurrently
from wattweave.sources import workspace
from wattweave.sources.editions import SnapshotStore
from wattweave.sources.point_table import PointTable
from wattweave.sources.store import FieldTable
from wattweave.sources.tables import LogTable, UpsertTable

THREE_HOURS = timedelta(hours=3)


def write_something(path):
    Path(path).mkdir(parents=True)
    Path(path, "part-0").write_text("content")


def test_points_are_partitioned_by_day_and_reads_prune_partitions(spark, tmp_path):
    table = PointTable(spark, f"{tmp_path}/meter", METER)
    assert collect_sorted(table.points()) == []
    boundary_rows = [
        (utc_ts("0001-01-01 00:00"), 1, 1, 1),
        (utc_ts("9999-12-31 23:59:59"), 2, 2, 2),
    ]
    table.upsert(writes(METER, METER_READINGS + boundary_rows))
    partitions = [path.parent.name for path in list_part_files(tmp_path)]
    assert partitions == [
        "utc_day=0001-01-01",
        "utc_day=2024-06-10",
        "utc_day=9999-12-31",
    ]
    assert collect_sorted(table.points(), "ts", *METER.fields) == sorted(
        METER_READINGS + boundary_rows
    )
    recent_df = table.writes_since(utc_ts("10:03"))
    assert recent_df.count() == 4 and len(recent_df.inputFiles()) == 2


def test_read_around_prunes_partitions_and_pushes_down_filters(spark, tmp_path):
    schema = "key int, ts timestamp"
    log = LogTable(spark, str(tmp_path), schema, "ts", key="key")
    log.append(
        make_df(
            schema,
            [
                (key, utc_ts("00:00") + timedelta(hours=hour))
                for hour in range(96)
                for key in (1, 2)
            ],
        )
    )
    lookup_df = make_df(schema, [(1, utc_ts("23:00")), (2, utc_ts("2024-06-12 22:00"))])
    result_df = log.read_around(lookup_df, col("ts"), add_seconds("ts", 7200))
    assert [(key, ts.hour) for key, ts in collect_sorted(result_df)] == [
        (1, 23),
        (1, 0),
        (2, 22),
        (2, 23),
    ]
    assert len(result_df.inputFiles()) == 3
    assert (
        "PushedFilters: [Or("
        in result_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("n_minutes", [1, 10])
def test_reads_return_all_rows_when_keys_exceed_pushdown_limit(
    spark, tmp_path, n_minutes
):
    df = spark.range(6000).withColumn(
        "ts", timestamp_seconds(col("id") % n_minutes * 60)
    )
    log = LogTable(spark, str(tmp_path), "id bigint, ts timestamp", "ts", key="id")
    log.append(df)
    assert (
        log.read_around(df, col("ts"), add_seconds("ts", 60)).count()
        == log.read_keys_of(df).count()
        == 6000
    )


def test_compaction_replaces_only_its_input_files_and_only_on_success(spark, tmp_path):
    def make_batch(*numbers, day=10):
        return make_df(
            "n int, ts timestamp",
            [(number, utc_ts(f"2024-06-{day} 10:00")) for number in numbers],
        )

    log = LogTable(spark, str(tmp_path), "n int, ts timestamp", "ts")
    log.append(make_batch(1, 2, 3).union(make_batch(5, day=11)))
    with pytest.raises(Exception, match="stopped"):
        log.compact(lambda df: df.filter(raise_error("stopped").isNull()))
    assert log.read().count() == 4

    def filter_even_with_concurrent_append(df):
        log.append(make_batch(7))
        return df.filter("n % 2 = 0")

    log.compact(filter_even_with_concurrent_append)
    assert collect_sorted(log.read(), "n") == [(2,), (7,)]
    log.compact(lambda df: df)
    part_files = list_part_files(tmp_path)
    log.compact(lambda df: df)
    assert collect_sorted(log.read(), "n") == [(2,), (7,)]
    assert len(log.read().inputFiles()) == 1 and list_part_files(tmp_path) == part_files


def test_different_jobs_can_write_to_one_table_concurrently(spark, tmp_path):
    table = PointTable(spark, str(tmp_path), METER)

    def upsert_readings(job, site_id):
        for reading in METER_READINGS:
            table.upsert(
                spark.createDataFrame(
                    make_arrow_table(METER.schema, [(1, site_id, *reading)])
                ),
                job,
            )

    run_concurrently(
        spark,
        lambda: upsert_readings("ingest", 1),
        lambda: upsert_readings("repair", 2),
    )
    assert table.writes().count() == 10


def test_deleted_point_can_be_reinserted(spark, tmp_path):
    table = PointTable(spark, f"{tmp_path}/plug", PLUG)
    table.upsert(
        writes(
            PLUG,
            [(None, utc_ts("10:00"), 1, 1, None), ("office", utc_ts("10:00"), 2, 2, 2)],
        )
    )
    table.delete(table.points().filter("room is null"), job="clean-up")
    assert collect_sorted(table.points(), "room") == [("office",)]
    table.upsert(writes(PLUG, [(None, utc_ts("10:00"), None, None, 3)], first_seq=5))
    assert collect_sorted(table.points(), "room", *PLUG.fields) == [
        (None, None, None, 3),
        ("office", 2, 2, 2),
    ]


def test_revisions_update_and_delete_rows(spark, tmp_path):
    schema = "key int, ts timestamp, value double"
    ts = utc_ts("10:00")
    table = UpsertTable(spark, str(tmp_path), schema, ["key", "ts"], "ts")
    initial_rows = [(1, ts, 1), (2, ts, 2), (3, ts, 3)]
    revised_rows = [(1, ts, 1), (2, ts, None), (4, ts, 4)]
    table.upsert(make_df(schema, initial_rows), 0)
    table.replace(table.read(before=1), make_df(schema, revised_rows), 1)
    assert collect_sorted(table.read()) == revised_rows
    assert collect_sorted(table.read(before=1)) == initial_rows
    assert collect_sorted(table.log.read().filter("revision = 1"), "key") == [
        (2,),
        (3,),
        (4,),
    ]


def test_any_measurement_name_can_be_stored(spark, tmp_path):
    names = ["plug", "Plug", "../up", "作業室", "x" * 500, "007"]
    schema = (
        "seq bigint, site_id bigint, measurement string, tag_text string, ts timestamp"
    )
    schema += ", field_name string, field_value double"
    table = FieldTable(spark, str(tmp_path))
    table.append(
        make_df(
            schema,
            [
                (seq, 1, name, "", utc_ts("10:00"), "u", 1)
                for seq, name in enumerate(names)
            ],
        ),
        "upload",
    )
    assert collect_sorted(table.writes(), "seq", "measurement") == list(
        enumerate(names)
    )
    assert collect_sorted(table.writes("Plug"), "seq") == [(1,)]


def test_snapshot_is_reused_only_within_ttl_and_for_same_request(spark, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path))
    first = snapshots.fresh(write_something, utc_ts("10:00"), THREE_HOURS, "a")
    assert (
        snapshots.fresh(write_something, utc_ts("12:59:59"), THREE_HOURS, "a") == first
    )
    after_expiry = snapshots.fresh(write_something, utc_ts("13:00"), THREE_HOURS, "a")
    other_request = snapshots.fresh(write_something, utc_ts("13:00"), THREE_HOURS, "b")
    earlier_run = snapshots.fresh(write_something, utc_ts("12:00"), THREE_HOURS, "b")
    assert (
        len({first.path, after_expiry.path, other_request.path, earlier_run.path}) == 4
    )


def test_incomplete_and_corrupt_snapshots_are_ignored(spark, tmp_path):
    def write_then_fail(path):
        write_something(path)
        raise InterruptedError

    snapshots = SnapshotStore(spark, str(tmp_path))
    assert snapshots.latest() is None
    valid_snapshot = snapshots.publish(write_something)
    with pytest.raises(InterruptedError):
        snapshots.publish(write_then_fail)
    Path(snapshots.publish(write_something).path, "part-0").write_text("cut")
    assert snapshots.latest() == valid_snapshot


def test_export_lines_writes_no_files_without_points(tmp_path):
    export_lines(
        {METER: writes(METER, [(utc_ts("10:00"), None, None, None)])}, f"{tmp_path}/out"
    )
    assert list(tmp_path.iterdir()) == []


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        workspace.get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "/shared/"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(make_cluster_session({}))

"""Tests for the shared store: write precedence and the data that maintenance jobs preserve."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from tests.helpers import (
    utc_ts,
    list_part_files,
    make_df,
    collect_sorted,
    write_table,
    writes,
)
from wattweave import cli
from wattweave.jobs.maintenance import (
    compact_store,
    downsample_expired_readings,
    retract_stale_estimates,
)
from wattweave.schemas import METER
from wattweave.sources.store import Store

NOON = utc_ts("12:00")
# Synthetic payloads. Both are timestamped at second 00 of a minute missing from the example readings.
METER_PAYLOAD = '{"Time":"2024-06-10T12:01:00","Meter":{"Power_cur":777,"Total_in":10.01,"Total_out":5.0}}'
PLUG_PAYLOAD = '{"apower":5,"aenergy":{"total":9000,"by_minute":[0,1000,0],"minute_ts":1718013780}}'


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, f"{tmp_path}/store")


@pytest.fixture
def registry(tmp_path):
    return write_table(
        tmp_path / "devices.parquet",
        "devices",
        [("m", 1, None), ("p", 1, "balcony"), ("n", 2, None)],
    )


def get_point_at(table, time):
    return [
        row[1:]
        for row in collect_sorted(table.points(), "ts", *table.measurement.fields)
        if row[0] == utc_ts(time)
    ]


def make_point_writes_df(*points):
    rows = [
        (seq, 1, name, [*tags.items()], [*fields.items()], ts, NOON)
        for seq, name, tags, fields, ts in points
    ]
    return make_df("point_writes", rows)


def test_downsampling_is_idempotent_and_merges_late_readings(spark, store, tmp_path):
    recent_reading = (utc_ts("2024-06-11 00:00:10"), 7, 7, 7)
    old_readings = [
        (utc_ts("10:00:10"), 100, None, 1),
        (utc_ts("10:00:20"), 200, 5, 2),
        (utc_ts("10:00:30"), None, 6, 3),
    ]
    store.meter.upsert(
        writes(
            METER,
            [*old_readings, (utc_ts("23:59:59"), None, None, None), recent_reading],
        )
    )
    other_rows = [(1, utc_ts("23:59"), None, None, None, 1), (1, *recent_reading, 1)]

    def downsample(table):
        return collect_sorted(
            downsample_expired_readings(
                spark, table.path, utc_ts("2024-06-13 23:00"), timedelta(days=2)
            )
        )

    assert downsample(store.meter) == [(1, utc_ts("10:00"), 150, 5, 1, 3), *other_rows]
    part_files = list_part_files(store.root)
    assert (
        downsample(store.meter)[0][2] == 150
        and list_part_files(store.root) == part_files
    )
    assert sum("2024-06-11" in str(path) for path in part_files) == 1
    for table in (compact_store(store, f"{tmp_path}/compacted").meter, store.meter):
        table.upsert(writes(METER, [(utc_ts("10:00:15"), 600, 4, 9)]))
        assert downsample(table) == [(1, utc_ts("10:00"), 300, 4, 1, 4), *other_rows]


def test_cli_accepts_sensor_and_subscribe_options(spark, registry, tmp_path):
    payload = METER_PAYLOAD.replace("Meter", "Grid")
    messages = [
        (seq, f"tele/{device}/SENSOR", payload, NOON) for seq, device in enumerate("mn")
    ]
    input_args = [
        f"--messages={write_table(tmp_path / 'messages.parquet', 'messages', messages)}",
        f"--devices={registry}",
    ]

    def run_and_get_site_ids(store_name, *command):
        cli.main([*command, f"--store={tmp_path}/{store_name}"])
        return [
            site_id
            for site_id, _ in collect_sorted(
                Store(spark, f"{tmp_path}/{store_name}").meter.points(),
                "site_id",
                "watt",
            )
        ]

    assert run_and_get_site_ids(
        "a",
        "ingest",
        *input_args,
        f"--progress={tmp_path}/1",
        "--sensor=Grid",
        "--subscribe=+/n/#",
    ) == [2]
    assert run_and_get_site_ids("a", "replay", *input_args, "--sensor=Grid") == [1, 2]
    assert (
        run_and_get_site_ids("b", "ingest", *input_args, f"--progress={tmp_path}/2")
        == []
    )
    assert run_and_get_site_ids("b", "retry", input_args[1], "--sensor=Grid") == [1, 2]


@pytest.mark.parametrize(
    ("options", "days"),
    [
        (["--before=2020-01-04T12:00Z"], [1, 2]),
        (["--days=2.5", "--run-time=2020-01-06T12:00Z"], [4, 5]),
    ],
)
def test_report_covers_requested_period(store, tmp_path, capsys, options, days):
    store.meter.upsert(
        writes(
            METER, [(utc_ts(f"2020-01-0{day} 12:00"), 1, day, 0) for day in range(1, 7)]
        )
    )
    cli.main(["report", f"--store={store.root}", f"--output={tmp_path}/out", *options])
    text = "".join(
        path.read_text()
        for path in list_part_files(f"{capsys.readouterr().out.strip()}/days")
    )
    assert [line.split("\t")[1] for line in text.splitlines()[1:]] == [
        str(date(2020, 1, day)) for day in days
    ]

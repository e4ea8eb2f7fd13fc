"""Boundary cases for each query, with hand-computed results that both Spark and the reference SQL must match.

Timestamps are UTC and default to Monday, 10 June 2024, when local time is UTC+2. All payloads are synthetic.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from tests.comparison import run_sql
from tests.helpers import utc_ts, arrow_to_sorted_tuples, write_table
from wattweave.cli import QUERIES
from wattweave.queries.definitions import build_sql_definition
from wattweave.schemas import TABLE_SCHEMAS

MONDAY = date(2024, 6, 10)
NEXT_DAY = "2024-06-11 10:00"
METER_TOPIC = "tele/m/SENSOR"
PLUG_TOPIC = "p/status/switch:0"
DEVICES = [("devices", ("m", 1, None)), ("devices", ("p", 1, "kitchen"))]
CASES = {}


def register_case(name, rows, columns, expected):
    CASES[name] = rows, columns.split(), expected


def meter(time, watt=None, kwh_in=None, kwh_out=None, site=1):
    return "meter_readings", (site, utc_ts(time), watt, kwh_in, kwh_out)


def plug(time, watt=None, kwh=None, room="balcony", site=1):
    return "plug_readings", (site, room, utc_ts(time), watt, watt, kwh)


def make_minute_readings(start, watts, row_factory=meter):
    times = (
        f"{utc_ts(start) + timedelta(minutes=offset):%F %T}"
        for offset in range(len(watts))
    )
    return list(map(row_factory, times, watts))


def make_site(site_id, area, peak_w=1000.0):
    return "sites", (site_id, area, peak_w)


def make_message(time, topic, payload=None):
    return "messages", (topic, payload, utc_ts(time))


def make_meter_message(time, device_time):
    return make_message(
        time,
        METER_TOPIC,
        f'{{"Time":"{device_time}","Meter":{{"Power_cur":1,"Total_in":2,"Total_out":3}}}}',
    )


def make_plug_message(time, energy_by_minute=(0, 0), watt=0, celsius="null", lag_s=0):
    energy_json = f'{{"total":1,"by_minute":{list(energy_by_minute)},"minute_ts":{int(utc_ts(time).timestamp()) - lag_s}}}'
    return make_message(
        time,
        PLUG_TOPIC,
        f'{{"apower":{watt},"aenergy":{energy_json},"temperature":{{"tC":{celsius}}}}}',
    )


def make_point_write(name, tags, time, **fields):
    return "point_writes", (
        1,
        name,
        list(tags.items()),
        list(fields.items()),
        utc_ts(time),
        utc_ts("12:00"),
    )


register_case(
    "smoothed_balance",
    [
        *make_minute_readings("10:00", [-1000] + [100] * 9),
        *make_minute_readings("10:00", [10] * 10, plug),
    ],
    "load_w saving_w",
    [(0, 0)] * 9 + [(110, 10)],
)
register_case(
    "meter_with_latest_pv",
    [
        plug("10:00", 50),
        meter("09:59:59", 1),
        meter("10:00", -80),
        meter("10:05", 10),
        meter("10:05:01", 20),
    ],
    "meter_w pv_w load_w",
    [(-80, 50, 0), (1, None, None), (10, 50, 60), (20, None, None)],
)
register_case(
    "weekly_self_sufficiency",
    [
        *make_minute_readings("2024-06-09 21:59", [-600, 1200, 77]),
        *make_minute_readings("2024-06-09 21:59", [1800, 0], plug),
    ],
    "week_start n_minutes kwh_saved self_consumption self_sufficiency",
    [(date(2024, 6, 3), 1, 0.02, 2 / 3, 1), (MONDAY, 1, 0, None, 0)],
)
register_case(
    "savings_by_pv_size",
    [
        meter("10:00", 0),
        plug("10:00", 600),
        plug("10:01", 600),
        meter("10:00", 9, site=2),
        plug("10:00", 0, site=2),
    ],
    "size_percent kwh_pv kwh_saved",
    [(50, 0.005, 0.005), (100, 0.01, 0.01), (150, 0.015, 0.01), (200, 0.02, 0.01)],
)
register_case(
    "reset_safe_daily_energy",
    [
        meter(f"{hour:02}:00", None, kwh)
        for hour, kwh in [(0, 0), (1, 50), (2, 100.5), (3, 100.5), (4, 1), (22, 3)]
    ],
    "local_day kwh_in kwh_out n_refused",
    [(MONDAY, 50, None, 2), (date(2024, 6, 11), 2, None, 0)],
)
register_case(
    "period_import_totals",
    [
        meter("10:00", 600, 99, 0),
        meter("10:00", None, 1),
        meter("10:02", -600, 1.04, 0),
    ],
    "kwh_from_power kwh_estimated kwh_from_counter",
    [(0.03, 0.02, 0.04)],
)
register_case(
    "room_energy_shares",
    [
        meter("10:00", 0, 10, 0),
        meter(NEXT_DAY, 0, 20, 2),
        plug("10:00", 0, 0),
        plug(NEXT_DAY, 0, 4),
    ]
    + [
        plug("10:00", 0, 1, None),
        plug(NEXT_DAY, 0, 4, None),
        plug("2024-06-13 10:00", 0, 9, None),
    ]
    + [meter("10:00", 0, 5, site=2), meter(NEXT_DAY, 0, 5, site=2)]
    + [plug("10:00", 0, 2, "kitchen", site=2), plug(NEXT_DAY, 0, 1, "kitchen", site=2)],
    "room kwh_room kwh_household room_share",
    [(None, 3, 12, 0.25), ("kitchen", -1, 0, None)],
)
register_case(
    "counter_increase",
    [
        plug("10:00", 0, 99),
        plug("10:00", 0, 5),
        plug("10:01", 0, 1),
        plug("10:02", 0, 3),
    ]
    + [plug("10:00", 7, None, "hall")],
    "room kwh",
    [("balcony", 4)],
)
register_case(
    "meter_outages",
    [
        meter("10:00", 1, 1),
        meter("10:15", 1, 2),
        meter("10:20", 5),
        meter("10:21"),
        meter("10:30:01", 1, 1.5),
    ],
    "start_ts duration_s kwh_in n_filled",
    [(utc_ts("10:15"), 901, -0.5, 1)],
)
register_case(
    "counter_drops",
    make_minute_readings(
        "10:00", [5, 5, 0, None, 5, 4, 4.5, 1], lambda time, kwh: meter(time, 0, kwh)
    ),
    "ts kwh_before kwh_after drop_kind",
    [
        (utc_ts("10:02"), 5, 0, "glitch"),
        (utc_ts("10:05"), 5, 4, "reset"),
        (utc_ts("10:07"), 4.5, 1, "open"),
    ],
)
register_case(
    "frozen_meter_runs",
    [meter(time, -5, 1) for time in ("10:00", "10:01", "10:30")]
    + [meter("10:02", None, 2), meter("10:31", -5, 1, 0)]
    + [meter(time, 5, 1, site=2) for time in ("10:00", "10:01", "10:29:59")]
    + [meter(time, 5, 1, site=3) for time in ("10:00", "12:00")]
    + [meter(time, 0, 1, site=4) for time in ("10:00", "11:00", "12:00")],
    "site_id end_ts n_points watt",
    [(1, utc_ts("10:30"), 3, -5)],
)
register_case(
    "overwritten_values",
    [
        meter("10:00", 1, 5, 0.0),
        meter("10:00", 2, 5, -0.0),
        meter("10:00", 1),
        meter("10:00"),
    ],
    "field_name n_writes n_values oldest_value newest_value",
    [("watt", 3, 2, 1, 1)],
)
register_case(
    "area_outages",
    [make_site(site_id, "half") for site_id in range(1, 7)]
    + [make_site(site_id, "under half") for site_id in range(11, 18)]
    + [make_site(site_id, "only two") for site_id in (21, 22)]
    + [
        meter(time, 0, 1, site=site_id)
        for site_id in (1, 2, 3, 11, 12, 13, 21, 22)
        for time in ("10:00", "11:00")
    ]
    + [meter("10:30", 0, 1, site=3)]
    + [
        meter(f"{10 + quarter // 4}:{quarter % 4 * 15:02}", 0, 1, site=site_id)
        for site_id in (4, 5, 6, 14, 15, 16, 17)
        for quarter in range(5)
    ],
    "area start_ts end_ts peak_sites_out",
    [("half", utc_ts("10:00"), utc_ts("11:00"), 3)],
)
register_case(
    "chart_downsample",
    [
        *make_minute_readings("10:00", [5, 9, 9, 1, 1]),
        meter("10:29:58", 5),
        meter("10:29:59"),
        meter("10:30", 7),
    ],
    "ts watt",
    [
        (utc_ts("10:00"), 5),
        (utc_ts("10:01"), 9),
        (utc_ts("10:03"), 1),
        (utc_ts("10:29:58"), 5),
        (utc_ts("10:30"), 7),
    ],
)
register_case(
    "hourly_load_profile",
    make_minute_readings("2024-10-27 00:55", range(1, 11)),
    "is_weekend local_hour n_minutes p10_w median_w p90_w",
    [(True, 2, 10, 1, 5, 9)],
)
register_case(
    "night_base_load",
    [
        meter("2024-06-09 22:59:59", 1),
        meter("2024-06-09 23:00", 10),
        meter("02:59:59", 20),
        meter("03:00", 2),
    ]
    + [meter("2024-06-17 00:00", 30), meter("2024-06-18 00:00", 50)],
    "n_points base_w usual_w change_w",
    [(1, 30, 10, 20), (1, 50, 30, 20), (2, 10, None, None)],
)
register_case(
    "peak_demand",
    make_minute_readings(
        "10:00",
        [0.2] * 15 + [200] * 15 + [0.3] * 10 + [-500] * 5 + [0.2] * 15 + [900] * 14,
    ),
    "peak_no quarter_ts demand_w",
    [(1, utc_ts("10:15"), 200), (2, utc_ts("10:00"), 0.2), (3, utc_ts("10:30"), 0.2)],
)
register_case(
    "storable_surplus",
    [
        *make_minute_readings("03:59", [-60, -600]),
        *make_minute_readings("15:59", [-600, 600]),
        *make_minute_readings("2024-06-11 03:59", [300, 6000]),
    ],
    "local_day kwh_day_export kwh_night_import kwh_storable",
    [(MONDAY, 0.02, 0.015, 0.015)],
)
register_case(
    "export_episodes",
    make_minute_readings("23:50", [-60] * 15 + [0] + [-90] * 14),
    "start_ts n_minutes kwh_exported peak_export_w",
    [(utc_ts("23:50"), 15, 0.015, 60)],
)
register_case(
    "appliance_runs",
    [
        plug(*row, room=None)
        for row in [
            ("10:00", 10, 0),
            ("10:01", 20, 1),
            ("10:11", 40, 1.5),
            ("10:21:01", 11, None),
        ]
    ]
    + [plug("10:00", 500)],
    "start_ts n_points peak_w mean_w kwh_used",
    [(utc_ts("10:01"), 2, 40, 30, 0.5), (utc_ts("10:21:01"), 1, 11, 11, None)],
)
register_case(
    "area_net_load",
    [make_site(1, "north"), make_site(2, "north"), make_site(3, None)]
    + [
        meter("10:00", watt, site=site_id)
        for site_id, watt in enumerate([100, -30, 5, 6], 1)
    ],
    "area n_sites import_w export_w",
    [(None, 2, 11, 0), ("north", 2, 100, 30)],
)
register_case(
    "fleet_energy_rollup",
    [
        make_site(1, "north"),
        meter("2024-06-09 10:00", 0, 0),
        meter("10:00", 0, 5),
        meter(NEXT_DAY, 0, 4),
    ]
    + [meter("10:00", 0, 1, site=2), meter(NEXT_DAY, 0, 3, site=2)],
    "grain area week_start n_sites kwh_in",
    [
        ("area", None, None, 1, 2),
        ("area", "north", None, 1, 5),
        ("area_week", None, MONDAY, 1, 2),
    ]
    + [
        ("area_week", "north", date(2024, 6, 3), 1, 5),
        ("area_week", "north", MONDAY, 1, 0),
    ]
    + [
        ("fleet", None, None, 2, 7),
        ("week", None, date(2024, 6, 3), 1, 5),
        ("week", None, MONDAY, 2, 2),
    ],
)
register_case(
    "pv_yield_vs_peers",
    [make_site(site_id, "north") for site_id in range(4)]
    + [
        make_site(4, "north", 0.0),
        make_site(5, "north"),
        make_site(6, "south"),
        make_site(7, "south"),
    ]
    + [plug("10:00", 0, 0, site=site_id) for site_id in range(8)]
    + [
        plug(NEXT_DAY, 0, kwh, site=site_id)
        for site_id, kwh in enumerate([0, 2, 6, 7, 1, -1, 1, 1])
    ],
    "site_id area_median peer_ratio underperforming",
    [(0, 4, 0, True), (1, 4, 0.5, False), (2, 4, 1.5, False), (3, 4, 1.75, False)],
)
register_case(
    "unknown_devices",
    [
        *DEVICES,
        *[
            make_message("10:00", topic)
            for topic in (METER_TOPIC, "tele/M/SENSOR", "tele//SENSOR")
        ],
    ]
    + [
        make_message("11:00", "tele/M/SENSOR"),
        make_message("11:00", "tele/a/b/SENSOR"),
    ],
    "device n_messages last_seen",
    [("", 1, utc_ts("10:00")), ("M", 2, utc_ts("11:00"))],
)
register_case(
    "silent_devices",
    [
        *DEVICES,
        ("devices", ("never", 1, None)),
        make_message("2024-10-30 11:00", METER_TOPIC),
    ]
    + [
        make_message("2024-10-30 10:59:59", PLUG_TOPIC),
        make_message("2024-10-30 12:00:01", PLUG_TOPIC),
    ],
    "device last_seen",
    [("never", None), ("p", utc_ts("2024-10-30 10:59:59"))],
)
register_case(
    "approx_heavy_topics",
    [
        make_message("10:00", topic)
        for topic in ["flood"] * 981 + ["a"] * 11 + ["A"] * 8
    ],
    "topic n_messages",
    [("a", 11), ("flood", 981)],
)
register_case(
    "recover_plug_minutes",
    [
        *DEVICES,
        make_plug_message("10:02:10", [7, 1000, 2000]),
        make_plug_message("10:02:59", [7, 3000]),
    ]
    + [make_plug_message("10:03", [7, 4000, 5000])],
    "minute_ts watt recovered",
    [
        (utc_ts("10:00"), 120, True),
        (utc_ts("10:01"), 180, False),
        (utc_ts("10:02"), 240, False),
    ],
)
register_case(
    "resolve_repeated_hour",
    [
        *DEVICES,
        *[
            make_meter_message(f"2024-10-27 {time}", "2024-10-27T02:00:00")
            for time in ("00:30", "00:30:01")
        ],
    ]
    + [
        make_meter_message("2024-10-27 01:00", f"2024-{device_time}")
        for device_time in ("10-27T01:59:59", "10-27T03:00:00")
    ]
    + [make_meter_message("2024-03-31 01:30", "2024-03-31T02:30:00")],
    "resolved_ts moved",
    [(utc_ts("2024-10-27 00:00"), False), (utc_ts("2024-10-27 01:00"), True)],
)
register_case(
    "plug_temperature_daily",
    [
        *DEVICES,
        *[
            make_plug_message(time, watt=watt, celsius=40)
            for watt, time in enumerate(["10:00", "10:00", "11:00"])
        ],
    ]
    + [make_plug_message("12:00", celsius='"99"'), make_plug_message("22:00")],
    "local_day n_messages n_missing max_c watt_at_max",
    [(MONDAY, 4, 1, 40, 1), (date(2024, 6, 11), 1, 1, None, None)],
)
register_case(
    "device_clock_offsets",
    [
        *DEVICES,
        *[
            make_plug_message("10:00:00.900", lag_s=lag_s)
            for lag_s in (-5, 60, 360, 361)
        ],
    ]
    + [make_meter_message("10:00", "2024-06-10T12:01:01")],
    "device median_lag_s clock_wrong n_late",
    [("m", -61, True, 0), ("p", 60, False, 1)],
)
register_case(
    "union_points",
    [
        meter("10:00", 1, 2),
        meter("10:00", 3),
        meter("10:01"),
        plug("10:00", None, 4, None),
    ],
    "measurement room field_name field_value",
    [
        ("meter", None, "kwh_total_in", 2),
        ("meter", None, "watt", 3),
        ("plug", None, "kwh_total", 4),
    ],
)
register_case(
    "measurement_catalog",
    [
        make_point_write("plug", {"a": "1", "b": "2"}, "10:00:00.100", u=9.0),
        make_point_write("plug", {"b": "2", "a": "1"}, "10:00", u=1.0),
    ]
    + [
        make_point_write("plug", {}, "10:01", u=2.0, v=3.0, w=float("nan")),
        make_point_write("Plug", {}, "10:00", u=5.0),
    ],
    "measurement field_name n_series n_points fill_share max_value",
    [("Plug", "u", 1, 1, 1, 5), ("plug", "u", 2, 2, 1, 2), ("plug", "v", 1, 1, 0.5, 3)],
)
register_case(
    "scan_measurement",
    [
        make_point_write(
            "plug",
            {"room": "a,b", "via": "x y"},
            "10:00",
            **{"watt_now": 1.0, "supply, V": 230.0},
        )
    ]
    + [
        make_point_write("plug", {"via": "x y", "room": "a,b"}, "10:00", watt_now=2.0),
        make_point_write("meter", {}, "10:00", watt=3.0),
    ],
    "room watt_now other_tags other_fields",
    [("a,b", 2, [("via", "x y")], [("supply, V", 230)])],
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_case(name, data_dir):
        for table, schema in TABLE_SCHEMAS.items():
            rows = [
                row for target_table, row in CASES[name][0] if target_table == table
            ]
            table_rows = (
                [(seq, *row) for seq, row in enumerate(rows)]
                if schema.startswith("seq")
                else rows
            )
            write_table(data_dir / f"{table}.parquet", table, table_rows)
        return QUERIES[name](spark, str(data_dir)).toArrow(), run_sql(
            build_sql_definition(name), str(data_dir)
        )

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_spark_and_reference_sql_match_expected_rows(results, name):
    def round_floats(rows):
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    _, columns, expected = CASES[name]
    for table in results[name].result():
        assert round_floats(
            arrow_to_sorted_tuples(table.select(columns))
        ) == round_floats(expected)

"""Test gap filling, the energy balance and daily aggregates against hand-computed results."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from tests.examples import METER_READINGS, SOLAR_READINGS
from tests.helpers import utc_ts, collect_sorted, writes
from wattweave.plans import balance, energy, gaps, power, quality
from wattweave.schemas import METER, SOLAR


def collect_column(df, order_by, column):
    return [value for _, value in collect_sorted(df, order_by, column)]


def test_net_power_is_derived_from_consecutive_counter_readings():
    power_df = power.derive_meter_power(writes(METER, METER_READINGS))
    assert collect_column(power_df, "ts", "net_w") == pytest.approx(
        [None, 120, 600, 240, -300]
    )


def test_null_counter_yields_two_null_rates_and_reset_yields_negative_rate():
    counters = [1.0, None, 1.002, 1.003, 0.003]
    readings = [
        (utc_ts(f"10:0{minute}"), 0, kwh, 0) for minute, kwh in enumerate(counters)
    ]
    power_df = power.derive_meter_power(writes(METER, readings))
    assert collect_column(power_df, "ts", "import_w") == pytest.approx(
        [None, None, None, 60, -60_000]
    )


def test_meter_gaps_are_backfilled_with_mean_derived_power_of_next_minute():
    minutes_df = gaps.meter_minutes(writes(METER, METER_READINGS))
    assert collect_sorted(
        minutes_df, "minute_ts", "watt", "kwh_total_in", "estimated"
    ) == [
        (utc_ts("10:00"), 120, 10.001, False),
        (utc_ts("10:01"), 420, None, True),
        (utc_ts("10:02"), 420, None, True),
        (utc_ts("10:03"), 250, 10.028, False),
        (utc_ts("10:04"), -300, None, True),
        (utc_ts("10:05"), -280, 10.028, False),
    ]


def test_solar_gaps_are_filled_with_smoothed_counter_power():
    minutes_df = gaps.fill_plug_minutes(writes(SOLAR, SOLAR_READINGS), SOLAR.keys)
    assert collect_column(minutes_df, "minute_ts", "watt_last") == [
        50,
        70,
        110,
        160,
        160,
        310,
        290,
    ]


def test_multi_decade_gap_is_filled_completely():
    start = utc_ts("1970-01-01 00:00")
    end = utc_ts("1990-01-01 00:00")
    n_minutes = (end - start) // timedelta(minutes=1)
    minutes_df = gaps.meter_minutes(
        writes(METER, [(start, 60, 0, 0), (end, 60, n_minutes / 1000, 0)])
    )
    assert collect_sorted(minutes_df.groupBy("watt").count()) == [(60, n_minutes + 1)]


def test_balance_clips_load_and_counts_all_production_as_savings_without_meter_data():
    balance_df = balance.minute_balance(
        writes(METER, METER_READINGS), writes(SOLAR, SOLAR_READINGS)
    )
    assert [
        row[1:]
        for row in collect_sorted(
            balance_df, "minute_ts", "load_w", "import_w", "saving_w"
        )
    ] == [
        (170, 120, 50),
        (490, 420, 70),
        (530, 420, 110),
        (410, 250, 160),
        (0, 0, 0),
        (30, 0, 30),
        (None, None, 290),
    ]
    assert collect_sorted(
        balance.compute_total_import(balance.compute_daily_savings(balance_df))
    ) == [(1, pytest.approx(1210 / 60_000))]


def test_daily_report_nulls_day_before_missing_day_and_drops_last_day():
    meter_df = writes(
        METER,
        [
            (utc_ts("2024-06-09 22:00"), 60, None, None),
            (utc_ts("2024-06-09 22:01"), 60, 100.0, 50.0),
            (utc_ts("2024-06-10 21:59"), 60, 103.9, 51.5),
            (utc_ts("2024-06-10 22:00"), 60, 104.0, 51.5),
            (utc_ts("2024-06-12 22:00"), 60, 110.0, 54.0),
            (utc_ts("2024-06-13 22:00"), 60, 112.5, 54.25),
        ],
    )
    solar_df = writes(
        SOLAR,
        [
            (utc_ts("2024-06-09 22:00"), 0, 0, 20.0),
            (utc_ts("2024-06-10 22:00"), 0, 0, 22.4),
        ],
    )
    savings_df = balance.compute_daily_savings(
        balance.minute_balance(meter_df, solar_df)
    )
    report_df = energy.build_daily_report(
        energy.daily_energy(meter_df, solar_df), savings_df
    )
    assert collect_sorted(report_df) == [
        (1, date(2024, 6, 10), 4.0, 1.5, 2.4, 2.4),
        (1, date(2024, 6, 11), None, None, None, 0.0),
        (1, date(2024, 6, 12), None, None, None, 0.0),
        (1, date(2024, 6, 13), 2.5, 0.25, None, 0.0),
    ]


def test_day_length_accounts_for_dst_transitions():
    timestamps = [
        utc_ts("2024-03-31 12:00"),
        utc_ts("2024-10-27 00:30"),
        utc_ts("2024-10-27 01:30"),
    ]
    coverage_df = quality.compute_daily_coverage(
        writes(METER, [(ts, 0, 0, 0) for ts in timestamps]), writes(SOLAR, [])
    )
    assert collect_sorted(
        coverage_df.filter(col("day_minutes") != 1440),
        "local_day",
        "day_minutes",
        "meter_minutes",
    ) == [
        (date(2024, 3, 31), 1380, 1),
        (date(2024, 10, 27), 1500, 2),
    ]


def test_quarter_hours_conserve_energy_across_a_gap():
    readings = [
        (utc_ts("23:30"), 0, 1.0, None),
        (utc_ts("23:50"), 0, 3.0, 7.0),
        (utc_ts("2024-06-11 00:30"), 0, 3.4, 7.0),
    ]
    quarter_hours_df = energy.quarter_hour_energy(writes(METER, readings))
    assert collect_column(quarter_hours_df, "quarter_ts", "kwh_in") == pytest.approx(
        [1.5, 0.6, 0.15, 0.15]
    )
    assert collect_column(quarter_hours_df, "quarter_ts", "kwh_out") == [
        None,
        None,
        0,
        0,
    ]

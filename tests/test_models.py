"""Tests for estimators and models, using brute-force references or accuracy on held-out data."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    median,
    timestamp_seconds,
    unix_seconds,
)

from tests.comparison import assert_tables_equal, run_sql
from tests.helpers import utc_ts, make_df, collect_sorted, writes
from wattweave.models import (
    anomalies,
    appliances,
    disaggregation,
    forecasts,
    gap_filling,
    levels,
    rooms,
)
from wattweave.operators.value_ranges import BLOCK_SIZE
from wattweave.plans import catalog
from wattweave.queries import learning, storage, usage
from wattweave.queries.dataset import TRAINING_CUTOFF, Dataset
from wattweave.queries.definitions import build_sql_definition
from wattweave.schemas import METER, PLUG, SOLAR


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return Dataset(spark, sample_dir)


def load_reference_points(name, field, data_dir):
    return (
        run_sql(build_sql_definition(name), data_dir).to_pandas().dropna(subset=field)
    )


def compute_error_ratio(df, prediction_col, agg_func):
    scored_pdf = df.toPandas()
    assert len(scored_pdf) >= 100 and np.isfinite(scored_pdf[prediction_col]).all()
    return agg_func(abs(scored_pdf[prediction_col] - scored_pdf.actual_w)) / agg_func(
        abs(scored_pdf.baseline_w - scored_pdf.actual_w)
    )


def reference_clipped_stats(watts):
    inliers, n_iterations = np.array(watts), 0
    while (
        inliers.min() < inliers.max()
        and (is_outlier := abs(inliers - inliers.mean()) > 5 * inliers.std()).any()
    ):
        inliers = inliers[~is_outlier]
        n_iterations = n_iterations + 1
    return (
        len(watts),
        len(inliers),
        n_iterations,
        pytest.approx(inliers.mean()),
        inliers.min(),
        inliers.max(),
    )


def reference_two_means(watts):
    watts = np.array(watts)
    is_active = watts > (watts.min() + watts.max()) / 2
    while True:
        low = watts[~is_active].mean()
        high = watts[is_active].mean()
        if ((watts > (low + high) / 2) == is_active).all():
            return (
                *map(pytest.approx, (low, high, (low + high) / 2)),
                (~is_active).sum(),
                is_active.sum(),
            )
        is_active = watts > (low + high) / 2


def test_sigma_clipping_matches_reference_on_sample_meters(spark, sample_dir):
    watts_by_site = (
        load_reference_points("meter_points", "watt", sample_dir)
        .groupby("site_id")
        .watt
    )
    assert collect_sorted(learning.clip_power_outliers(spark, sample_dir)) == [
        (site_id, *reference_clipped_stats(watts)) for site_id, watts in watts_by_site
    ]


def test_power_states_match_reference_on_sample_plugs(spark, sample_dir):
    plug_groups = (
        load_reference_points("plug_points", "watt_last", sample_dir)
        .fillna({"room": "?"})
        .groupby(["site_id", "room"])
    )
    expected = [
        (*plug_key, *reference_two_means(watts))
        for plug_key, watts in plug_groups.watt_last
        if watts.nunique() > 1
    ]
    assert (
        collect_sorted(
            learning.plug_power_states(spark, sample_dir).fillna({"room": "?"})
        )
        == expected
    )


@pytest.mark.parametrize("block_size", [BLOCK_SIZE, 20])
def test_power_levels_are_independent_of_block_size(block_size):
    rng = random.Random(8)
    noise = [rng.gauss(100, 5) for _ in range(300)]
    series = [
        [0.1] * 7,
        [5.0],
        [0.0, 10.0, 20.0],
        [*noise, 1e15, -1e9, 5000.0],
        [*noise, *range(200, 900, 9)],
    ]
    rows = [
        (seq, site_id, utc_ts("00:00") + timedelta(seconds=seq), watt)
        for site_id, watts in enumerate(series)
        for seq, watt in enumerate([*watts, None])
    ]
    meter_df = make_df("seq bigint, site_id bigint, ts timestamp, watt double", rows)
    ranges_df = levels.compute_normal_power_range(meter_df, block_size=block_size)
    assert collect_sorted(ranges_df) == [
        (site_id, *reference_clipped_stats(watts))
        for site_id, watts in enumerate(series)
    ]

    plugs_df = meter_df.withColumns(
        {"room": lit(None).cast("string"), "watt_last": col("watt")}
    )
    expected = [
        (site_id, None, *reference_two_means(watts))
        for site_id, watts in enumerate(series)
        if len(set(watts)) > 1
    ]
    assert (
        collect_sorted(levels.estimate_plug_power_states(plugs_df, block_size))
        == expected
    )


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir"])
def test_approx_quantiles_have_rank_error_within_one_percent(request, spark, data):
    data_dir = request.getfixturevalue(data)
    watts_by_site = dict(
        list(
            load_reference_points("meter_points", "watt", data_dir)
            .groupby("site_id")
            .watt
        )
    )
    quantiles = collect_sorted(usage.approx_power_quantiles(spark, data_dir))
    assert len(quantiles) == 7 * len(watts_by_site)
    for site_id, percent, n_points, watt in quantiles:
        watts = watts_by_site[site_id]
        assert n_points == len(watts) and (watts == watt).any()
        assert (watts < watt).sum() <= math.ceil(n_points * (percent + 1) / 100)
        assert (watts <= watt).sum() >= n_points * (percent - 1) // 100


def test_active_series_count_is_exact_at_low_cardinality(spark, messy_dir):
    active_series = run_sql(
        """SELECT ts::DATE AS day, site_id::VARCHAR AS series FROM meter_readings
           UNION SELECT ts::DATE, (site_id, room)::VARCHAR FROM plug_readings""",
        messy_dir,
    ).to_pylist()

    def count_distinct_series(day, n_days):
        return len(
            {
                row["series"]
                for row in active_series
                if 0 <= (day - row["day"]).days < n_days
            }
        )

    expected = [
        (day, count_distinct_series(day, 1), count_distinct_series(day, 7))
        for day in sorted({row["day"] for row in active_series})
    ]
    assert collect_sorted(storage.approx_active_series(spark, messy_dir)) == expected


def test_active_series_count_is_within_tolerance_at_high_cardinality(spark):
    day = floor(col("id") / 100_000)
    writes_df = spark.range(300_000).withColumns(
        {"site_id": col("id") - day * 50_000, "ts": timestamp_seconds(day * 86_400)}
    )
    counts = [
        row[1:]
        for row in collect_sorted(
            catalog.estimate_active_series(
                catalog.build_daily_series_sketches({METER: writes_df})
            )
        )
    ]
    assert counts == [
        pytest.approx((100_000, weekly_count), rel=0.03)
        for weekly_count in (100_000, 150_000, 200_000)
    ]


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir"])
def fleet_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def shapes(fleet_dir):
    points_pdf = load_reference_points("meter_points", "watt", fleet_dir)
    hourly_means = points_pdf.pivot_table(
        "watt", "site_id", points_pdf.ts.dt.tz_convert("Europe/Berlin").dt.hour
    ).dropna()
    centred = hourly_means.sub(hourly_means.mean(axis=1), axis=0)
    return centred.div(np.linalg.norm(centred, axis=1), axis=0)


def test_similar_sites_are_ranked_by_correlation(spark, fleet_dir, shapes):
    expected = [
        (site_id, rank, peer_id, pytest.approx(score))
        for site_id, scores in (shapes @ shapes.T).items()
        for rank, (peer_id, score) in enumerate(
            scores.drop(site_id).nlargest(5).items(), 1
        )
    ]
    assert collect_sorted(learning.similar_load_sites(spark, fleet_dir)) == expected


def test_sites_are_assigned_to_nearest_centroid(spark, fleet_dir, shapes):
    clusters_pdf = (
        learning.cluster_load_profiles(spark, fleet_dir)
        .toPandas()
        .set_index("site_id")
        .sort_index()
    )
    centroids = shapes.groupby(clusters_pdf.cluster_id).mean()
    distances = pd.DataFrame(
        {
            cluster_id: np.linalg.norm(shapes - centroid, axis=1)
            for cluster_id, centroid in centroids.iterrows()
        }
    )
    assert len(centroids) == 4
    assert list(centroids.index) == [
        members.index.min() for _, members in clusters_pdf.groupby("cluster_id")
    ]
    assert list(distances.idxmin(axis=1)) == list(clusters_pdf.cluster_id)
    assert list(distances.min(axis=1)) == pytest.approx(
        list(clusters_pdf.centre_distance), abs=1e-9
    )


def test_forecast_beats_mean_baseline_without_data_leakage(sample):
    writes_df = sample.writes(METER)
    forecast_df = forecasts.forecast_hourly_power(writes_df, TRAINING_CUTOFF)
    assert compute_error_ratio(forecast_df, "forecast_w", np.mean) < 0.6

    perturbed_df = writes_df.withColumn(
        "watt", col("watt") + (col("ts") >= TRAINING_CUTOFF).cast("int") * 1000
    )
    columns = ("site_id", "hour_ts", "forecast_w")
    perturbed_forecast_df = forecasts.forecast_hourly_power(
        perturbed_df.repartition(5), TRAINING_CUTOFF
    )
    assert collect_sorted(perturbed_forecast_df, *columns) == collect_sorted(
        forecast_df, *columns
    )


def test_neighbour_pv_prediction_beats_historical_baseline_without_data_leakage(sample):
    writes_df = sample.writes(SOLAR)
    sites_df = sample.table("sites")
    predictions_df = forecasts.predict_pv_from_neighbours(
        writes_df, sites_df, TRAINING_CUTOFF
    )
    assert compute_error_ratio(predictions_df, "predicted_w", np.mean) < 0.4

    is_target_site = col("site_id") == predictions_df.first().site_id
    is_target_holdout = is_target_site & (col("ts") >= TRAINING_CUTOFF)
    perturbed_df = writes_df.withColumn(
        "watt_last", col("watt_last") + is_target_holdout.cast("int") * 777
    )
    perturbed_predictions_df = forecasts.predict_pv_from_neighbours(
        perturbed_df, sites_df, TRAINING_CUTOFF
    )
    columns = ("hour_ts", "predicted_w")
    assert collect_sorted(
        perturbed_predictions_df.where(is_target_site), *columns
    ) == collect_sorted(predictions_df.where(is_target_site), *columns)


def test_learned_fill_beats_counter_baseline_without_data_leakage(sample):
    points_df = sample.points(METER)
    predictions_df = gap_filling.evaluate_learned_fill(points_df, TRAINING_CUTOFF)
    assert compute_error_ratio(predictions_df, "predicted_w", np.median) < 0.5

    holdout_mask = (
        (col("ts") >= TRAINING_CUTOFF) & (unix_seconds("ts") % 3600).between(1200, 1799)
    ).cast("int")
    perturbed_df = points_df.withColumns(
        {field: col(field) + holdout_mask * 500 for field in METER.fields}
    )
    columns = ("site_id", "minute_ts", "baseline_w", "predicted_w")
    assert collect_sorted(
        gap_filling.evaluate_learned_fill(perturbed_df, TRAINING_CUTOFF), *columns
    ) == collect_sorted(predictions_df, *columns)


def assert_scored_rows(df, prediction_col, sql, data_dir):
    """Assert that all predictions are finite and the remaining columns match the result of the SQL query."""
    scored_table = df.toArrow()
    assert (
        scored_table.num_rows > 20
        and np.isfinite(scored_table[prediction_col].to_numpy()).all()
    )
    assert_tables_equal(
        scored_table.drop_columns(prediction_col), run_sql(sql, data_dir)
    )


def test_forecast_covers_every_hour_of_messy_data(spark, messy_dir):
    expected_sql = f"""
        WITH hours AS (
            SELECT site_id, date_trunc('hour', ts) AS hour_ts, avg(watt) AS actual_w
            FROM ({build_sql_definition("meter_points")}) WHERE watt IS NOT NULL GROUP BY ALL)
        SELECT later.*, avg(earlier.actual_w) AS baseline_w
        FROM hours later JOIN hours earlier USING (site_id)
        WHERE earlier.hour_ts < '{TRAINING_CUTOFF}' AND later.hour_ts >= '{TRAINING_CUTOFF}' GROUP BY ALL"""
    assert_scored_rows(
        learning.forecast_hourly_power(spark, messy_dir),
        "forecast_w",
        expected_sql,
        messy_dir,
    )


def test_pv_estimate_requires_known_capacity_and_neighbour(spark, messy_dir):
    expected_sql = f"""
        WITH hours AS (
            SELECT site_id, area, date_trunc('hour', ts) AS hour_ts, avg(watt_last) AS actual_w
            FROM ({build_sql_definition("plug_points")}) JOIN sites USING (site_id)
            WHERE room = 'balcony' AND watt_last IS NOT NULL AND isfinite(pv_peak_w) AND pv_peak_w > 0 GROUP BY ALL)
        SELECT site_id, later.hour_ts, later.actual_w, avg(earlier.actual_w) AS baseline_w
        FROM hours later JOIN hours earlier USING (site_id)
        WHERE earlier.hour_ts < '{TRAINING_CUTOFF}' AND later.hour_ts >= '{TRAINING_CUTOFF}'
            AND hour(earlier.hour_ts) = hour(later.hour_ts)
            AND (SELECT count(*) FROM hours WHERE area = later.area AND hour_ts = later.hour_ts) > 1
        GROUP BY ALL"""
    assert_scored_rows(
        learning.estimate_pv_from_neighbours(spark, messy_dir),
        "predicted_w",
        expected_sql,
        messy_dir,
    )


def test_classifies_plugs_with_unrecognised_room_labels(spark, messy_dir):
    classified_table = learning.classify_plug_rooms(spark, messy_dir).toArrow()
    expected_sql = f"""
        SELECT site_id, room, count(watt_last) AS n_points, room IS NOT DISTINCT FROM 'balcony' AS is_labelled,
            'balcony' AS predicted_room
        FROM ({build_sql_definition("plug_points")}) GROUP BY ALL HAVING n_points >= 100"""
    assert_tables_equal(classified_table, run_sql(expected_sql, messy_dir))


def test_room_classifier_generalises_across_sites(spark, sample_dir):
    labelled_pdf = (
        learning.classify_plug_rooms(spark, sample_dir).where("is_labelled").toPandas()
    )
    assert (
        len(labelled_pdf) >= 20
        and (labelled_pdf.predicted_room == labelled_pdf.room).mean() >= 0.85
    )


def test_room_classifier_excludes_same_site_labels_from_training():
    schema = "site_id bigint, room string, n_points bigint, features array<double>"
    plugs_df = make_df(
        schema,
        [
            (1, "garage", 100, [1.0]),
            (1, "office", 100, [9000.0]),
            (2, None, 100, [8000.0]),
        ],
    )
    assert collect_sorted(
        rooms.classify_rooms(plugs_df), "site_id", "is_labelled", "predicted_room"
    ) == [
        (1, True, None),
        (1, True, None),
        (2, False, "office"),
    ]


def test_anomaly_detection_flags_high_and_low_load_but_not_pv_or_outages():
    rng = random.Random(9)
    meter_rows = []
    solar_rows = []
    for day in range(14):
        for hour in range(24):
            load = {3: 2000, 7: 40}.get(day, 200 + 30 * hour) * rng.uniform(0.9, 1.1)
            production = 1500 if day == 5 and 8 <= hour <= 16 else 0
            ts = utc_ts("2024-06-01 00:30") + timedelta(days=day, hours=hour)
            if day != 9 or hour < 19:
                meter_rows.append((ts, load - production, None, None))
                solar_rows += [(ts, None, production, None)] if 6 <= hour <= 18 else []
    new_site_df = writes(METER, meter_rows[:24], site_id=2)
    meter_rows += [
        (utc_ts("2024-06-02 03:00"), 65_535, None, None),
        (utc_ts("2024-06-12 12:00"), -65_535, None, None),
    ]
    load = anomalies.compute_hourly_load(
        writes(METER, meter_rows).union(new_site_df), writes(SOLAR, solar_rows)
    )
    days_df = anomalies.detect_anomalous_days(load, "UTC")
    assert collect_sorted(days_df, count("*"), F.sum("n_spikes")) == [(15, 2)]
    assert collect_sorted(
        days_df.where("verdict != 'normal'"), "site_id", "local_day", "verdict"
    ) == [
        (1, date(2024, 6, 4), "high"),
        (1, date(2024, 6, 8), "low"),
        (2, date(2024, 6, 1), "learning"),
    ]


def test_anomaly_detection_accounts_for_seasonality():
    def seasonal_load_w(day):
        return 600.0 if day == 190 else 400 + 250 * math.cos(day / 365 * math.tau)

    hourly_rows = [
        (
            1,
            utc_ts("2023-01-01 00:00") + timedelta(hours=hour),
            seasonal_load_w(hour // 24),
        )
        for hour in range(365 * 24)
    ]
    meter_df = writes(METER, [(ts, load, None, None) for _, ts, load in hourly_rows])
    days_df = anomalies.detect_anomalous_days(
        anomalies.compute_hourly_load(meter_df, writes(SOLAR, [])), "UTC"
    )
    assert collect_sorted(
        days_df.where("verdict != 'normal'"), "local_day", "verdict"
    ) == [(date(2023, 7, 10), "high")]


def test_anomaly_detection_covers_all_days_after_solar_plug_stops_reporting():
    meter_rows, solar_rows = [], []
    for day in range(14):
        for hour in range({11: 3, 12: 4}.get(day, 24)):
            ts = utc_ts("2024-06-01 00:30") + timedelta(days=day, hours=hour)
            production = 600 * (6 <= hour <= 18)
            meter_rows.append(
                (ts, 300 + 2000 * (day in (9, 12)) - production, None, None)
            )
            solar_rows += [(ts, None, production, None)] if day < 3 else []
    days_df = anomalies.detect_anomalous_days(
        anomalies.compute_hourly_load(
            writes(METER, meter_rows), writes(SOLAR, solar_rows)
        ),
        "UTC",
    )
    assert collect_sorted(
        days_df.where("verdict != 'normal'"),
        F.day("local_day"),
        "verdict",
        "n_hours",
        "n_pv_estimated",
    ) == [
        (10, "high", 24, 13),
        (12, "too_little_data", 3, 0),
        (13, "high", 4, 0),
    ]
    assert days_df.count() == 14


def test_anomaly_days_and_disaggregated_load_reconcile_with_sample(spark, sample_dir):
    meter_pdf = load_reference_points("meter_points", "watt", sample_dir)
    site_days = set(
        zip(
            meter_pdf.site_id,
            meter_pdf.ts.dt.tz_convert("Europe/Berlin").dt.date,
            strict=True,
        )
    )
    assert collect_sorted(
        learning.unusual_consumption_days(spark, sample_dir), "site_id", "local_day"
    ) == sorted(site_days)

    def compute_hourly_mean(pdf, field):
        return (
            pdf[pdf[field].abs() < 30_000]
            .groupby(["site_id", pdf.ts.dt.floor("h")])[field]
            .mean()
        )

    solar_pdf = load_reference_points("plug_points", "watt_last", sample_dir).query(
        "room == 'balcony'"
    )
    hourly_pdf = pd.concat(
        [
            compute_hourly_mean(meter_pdf, "watt"),
            compute_hourly_mean(solar_pdf, "watt_last"),
        ],
        axis=1,
    ).reset_index()
    by_hour_and_month, by_hour = (
        hourly_pdf.groupby(["site_id", hourly_pdf.ts.dt.hour, *extra_keys]).watt_last
        for extra_keys in ([hourly_pdf.ts.dt.month], [])
    )
    production = (
        hourly_pdf.watt_last.fillna(by_hour_and_month.transform("mean"))
        .fillna(by_hour.transform("mean"))
        .fillna(0)
    )
    expected_kwh = (hourly_pdf.watt + production).clip(lower=0).groupby(
        hourly_pdf.site_id
    ).sum(min_count=1).dropna() / 1000
    totals_df = (
        learning.disaggregate_household_load(spark, sample_dir)
        .groupBy("site_id")
        .agg(F.sum("kwh"))
    )
    assert dict(collect_sorted(totals_df)) == pytest.approx(expected_kwh.to_dict())


def test_sustained_high_load_is_not_treated_as_spike():
    meter_rows = [
        (utc_ts("00:00") + timedelta(minutes=minute), 50_000, None, None)
        for minute in range(600)
    ]
    components_df = disaggregation.disaggregate(
        writes(METER, [*meter_rows, (utc_ts("01:00:30"), 9e6, None, None)]),
        writes(PLUG, []),
    )
    assert collect_sorted(components_df, F.sum("kwh"), F.max("n_spikes")) == [
        (pytest.approx(500), 1)
    ]


def test_detects_long_heater_run_overlapping_many_fridge_cycles():
    def simulate_power_w(minute):
        return 50 + 2000 * (5 <= minute % 2400 < 1805) + 100 * (10 <= minute % 30 < 20)

    meter_rows = [
        (
            utc_ts("00:00") + timedelta(minutes=minute),
            simulate_power_w(minute),
            None,
            None,
        )
        for minute in range(7200)
    ]
    appliances_df = disaggregation.disaggregate(
        writes(METER, meter_rows), writes(PLUG, [])
    ).where("kind = 'appliance'")
    expected = [("about 100 W", 240, 4), ("about 2000 W", 3, 180)]
    assert (
        collect_sorted(appliances_df, "component", "n_runs", F.round("kwh", 6))
        == expected
    )


def test_disaggregation_recovers_synthetic_appliances_and_sums_to_total():
    meter_rows, plug_rows, expected_kwh = [], [], np.zeros(4)
    for minute in range(2 * 1440):
        ts = utc_ts("00:00") + timedelta(minutes=minute)
        production = round(max(-400 * math.cos(minute / 1440 * math.tau), 0))
        component_watts = [
            80,
            2000 * (30 <= minute % 240 < 34),
            700 * (100 <= minute % 480 < 160),
            300 * (minute % 90 < 20),
        ]
        expected_kwh += np.array(component_watts) / 60_000
        meter_rows.append((ts, sum(component_watts) - production, None, None))
        plug_rows += [
            ("balcony", ts, None, production, None),
            (None, ts, None, component_watts[3], None),
        ]
    components_df = disaggregation.disaggregate(
        writes(METER, meter_rows), writes(PLUG, plug_rows)
    )
    assert collect_sorted(
        components_df, "kind", "component", "n_runs", "kwh", "load_share"
    ) == [
        (
            kind,
            component,
            n_runs,
            pytest.approx(kwh, abs=1e-9),
            pytest.approx(kwh / expected_kwh.sum(), abs=1e-9),
        )
        for kind, component, n_runs, kwh in [
            ("always_on", "always_on", None, expected_kwh[0]),
            ("appliance", "about 2000 W", 12, expected_kwh[1]),
            ("appliance", "about 700 W", 6, expected_kwh[2]),
            ("other", "other", None, 0),
            ("plug", None, None, expected_kwh[3]),
            ("routine", "routine", None, 0),
        ]
    ]


def test_detects_overlapping_cycles_across_midnight():
    times = [utc_ts("23:30") + timedelta(minutes=10 * i) for i in range(6)]
    steps = [
        (1, ts, step)
        for ts, step in zip(times, [100, 2000, -700, -102, -1900, -100], strict=True)
    ]
    cycles_df = appliances.detect_appliance_cycles(
        make_df("site_id bigint, start_ts timestamp, step_w double", steps)
    )
    assert collect_sorted(cycles_df) == [
        (1, times[0], times[3], 101),
        (1, times[1], times[4], 1950),
    ]


def test_disaggregation_recovers_held_out_plugs_from_meter_readings(sample):
    meter_df = sample.writes(METER)
    plugs_df = sample.writes(PLUG)
    is_held_out = coalesce(col("room").isin("kitchen", "cellar"), lit(False))
    on_power_df = (
        plugs_df.where(is_held_out & (col("watt_last") > 30))
        .groupBy(*PLUG.keys)
        .agg(median("watt_last"))
    )
    full_pdf, ablated_pdf = (
        disaggregation.disaggregate(meter_df, df).toPandas()
        for df in (plugs_df, plugs_df.where(~is_held_out))
    )

    recovery_ratios = [
        ablated_pdf.kwh[
            (ablated_pdf.site_id == site_id)
            & (ablated_pdf.typical_w / on_w).between(0.7, 1.3)
        ].sum()
        / full_pdf.kwh[
            (full_pdf.site_id == site_id) & (full_pdf.component == room)
        ].sum()
        for site_id, room, on_w in collect_sorted(on_power_df)
    ]
    assert (
        len(recovery_ratios) >= 3
        and min(recovery_ratios) > 0
        and 0.6 < np.median(recovery_ratios) < 1.3
    )
    assert list(ablated_pdf.groupby("site_id").kwh.sum()) == pytest.approx(
        list(full_pdf.groupby("site_id").kwh.sum())
    )


def test_noise_cycles_do_not_merge_adjacent_appliance_clusters():
    powers = [1000.0] * 20 + [1500.0] * 30 + [1100.0, 1220.0, 1350.0]
    cycles_df = make_df(
        "site_id bigint, power_w double", [(1, power) for power in powers]
    )
    actual = collect_sorted(appliances.discover_appliances(cycles_df), "typical_w")
    assert actual == [(pytest.approx(1000, abs=20),), (pytest.approx(1500, abs=20),)]

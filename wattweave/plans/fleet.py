"""Cross-site aggregates at area and fleet level."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    grouping_id,
    isnotnull,
    lit,
    stack,
    trunc,
    try_divide,
    when,
)

from wattweave.functions.energy import sum_watts
from wattweave.functions.numbers import clip_lower, is_finite
from wattweave.operators.joins import lookup_join
from wattweave.operators.ranks import ranked_median, value_counts, with_ranks
from wattweave.operators.runs import summarise_runs
from wattweave.operators.series import SeriesSpec, with_running_totals
from wattweave.plans.quality import detect_outages, filter_real_readings
from wattweave.sources.workspace import materialise


def filter_solar_plants(sites: DataFrame) -> DataFrame:
    """Return the sites with a known area and a finite, positive installed solar capacity."""
    return sites.filter(
        isnotnull("area") & is_finite("pv_peak_w") & (col("pv_peak_w") > 0)
    )


def area_net_load(minutes: DataFrame, sites: DataFrame) -> DataFrame:
    """Sum import and export power per area and minute. Sites without a known area are grouped under null."""
    watt = col("watt")
    site_areas = sites.select("site_id", "area")
    minutes_with_area = lookup_join(
        minutes.filter(isnotnull(watt)), site_areas, "site_id", spread_by="minute_ts"
    )
    return minutes_with_area.groupBy("area", "minute_ts").agg(
        count("*").alias("n_sites"),
        count_if("estimated").alias("n_estimated"),
        sum_watts(clip_lower(watt)).alias("import_w"),
        sum_watts(clip_lower(-watt)).alias("export_w"),
    )


def compute_energy_rollup(daily_energy: DataFrame, sites: DataFrame) -> DataFrame:
    """Aggregate energy by area and week, with all subtotals. Negative daily values from counter resets count as zero."""
    energy_columns = ("kwh_in", "kwh_out", "kwh_pv")
    site_weeks = daily_energy.groupBy(
        "site_id", trunc("local_day", "week").alias("week_start")
    ).agg(
        count("*").alias("n_site_days"),
        *[F.sum(greatest(name, lit(0.0))).alias(name) for name in energy_columns],
    )
    grain_labels = lit(["area_week", "area", "week", "fleet"])
    totals = (
        site_weeks.join(sites.select("site_id", "area"), "site_id", "left")
        .cube("area", "week_start")
        .agg(
            get(grain_labels, grouping_id().cast("int")).alias("grain"),
            count_distinct("site_id").alias("n_sites"),
            *[F.sum(name).alias(name) for name in ("n_site_days", *energy_columns)],
        )
    )
    return totals.select(
        "grain", "area", "week_start", "n_sites", "n_site_days", *energy_columns
    )


def compare_yield_to_peers(
    daily_production: DataFrame,
    sites: DataFrame,
    min_peers: int = 3,
    min_ratio: float = 0.5,
) -> DataFrame:
    """Compare each plant's daily yield per installed kilowatt with its area's median, which controls for weather."""
    peer_keys = ["area", "local_day"]
    kwh_per_kwp = (col("kwh_pv") * 1000 / col("pv_peak_w")).alias("kwh_per_kwp")
    valid_production = daily_production.filter(col("kwh_pv") >= 0).join(
        filter_solar_plants(sites), "site_id"
    )
    yields = materialise(
        valid_production.select("site_id", "local_day", "area", kwh_per_kwp)
    )
    medians = (
        with_ranks(
            value_counts(yields, peer_keys, "kwh_per_kwp"), peer_keys, "kwh_per_kwp"
        )
        .filter(col("total_n") >= min_peers)
        .groupBy(*peer_keys)
        .agg(ranked_median("kwh_per_kwp").alias("area_median"))
    )
    ratio = try_divide("kwh_per_kwp", "area_median")
    return yields.join(medians, peer_keys).select(
        *yields.columns,
        "area_median",
        ratio.alias("peer_ratio"),
        coalesce(ratio < min_ratio, lit(False)).alias("underperforming"),
    )


def area_outages(
    meter_writes: DataFrame,
    sites: DataFrame,
    min_sites: int = 3,
    min_share: float = 0.5,
) -> DataFrame:
    """Return the periods in which at least ``min_sites`` and ``min_share`` of an area's active meters were offline.

    Uses a sweep line instead of a self-join: each outage start or end changes a running count by one.
    """
    active_period_aggs = (F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"))
    active_periods = (
        filter_real_readings(meter_writes).groupBy("site_id").agg(*active_period_aggs)
    )
    count_deltas = (
        _intervals_to_events(active_periods, "active")
        .unionByName(
            _intervals_to_events(detect_outages(meter_writes), "out"),
            allowMissingColumns=True,
        )
        .join(sites.filter(isnotnull("area")), "site_id")
        .groupBy("area", "ts")
        .agg(F.sum("active").alias("active"), F.sum("out").alias("out"))
        .fillna(0)
    )
    series = SeriesSpec(["area"])
    running_counts = with_running_totals(
        materialise(count_deltas), series, ["active", "out"]
    )

    def meets_outage_threshold(n_out: Column, n_active: Column) -> Column:
        return (n_out >= min_sites) & (n_out >= n_active * min_share)

    running_out = col("running_out")
    running_active = col("running_active")
    is_down = meets_outage_threshold(running_out, running_active)
    was_down = meets_outage_threshold(
        running_out - col("out"), running_active - col("active")
    )
    # The event that ends an area outage is included as the last row of its run.
    run_aggs = {
        "end_ts": (F.max, "ts"),
        "peak_sites_out": (F.max, when(is_down, running_out)),
    }
    return summarise_runs(
        running_counts.filter(is_down | was_down), series, was_down, run_aggs
    ).drop("n_rows")


def _intervals_to_events(intervals: DataFrame, delta_col: str) -> DataFrame:
    """Convert each interval to a +1 event at its start and a -1 event at its end."""
    events = stack(lit(2), "start_ts", lit(1), "end_ts", lit(-1))
    return intervals.select("site_id", events.alias("ts", delta_col))

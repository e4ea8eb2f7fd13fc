"""Usage pattern queries for individual households and the whole fleet."""

from pyspark.sql import DataFrame, SparkSession

from wattweave.operators.filters import filter_appliance_plugs
from wattweave.plans import energy, fleet, usage
from wattweave.queries.dataset import Dataset
from wattweave.schemas import METER, PLUG, SOLAR


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each site's power curve for plotting, preserving peaks, troughs and edges."""
    return usage.chart_downsample(Dataset(spark, data_dir).writes(METER))


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's net power quantiles, for load-duration curves and grid connection sizing."""
    return usage.estimate_power_quantiles(Dataset(spark, data_dir).writes(METER))


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's typical net power by hour of day, separately for weekdays and weekends."""
    return usage.hourly_load_profile(Dataset(spark, data_dir).meter_minutes())


def night_base_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's nightly base load and compare it with the previous week."""
    return usage.night_base_load(Dataset(spark, data_dir).writes(METER))


def peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three quarter hours by grid import per site and month."""
    return usage.peak_demand(Dataset(spark, data_dir).meter_minutes())


def storable_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each day's export could have covered the following night's import, for battery sizing."""
    return usage.storable_surplus(Dataset(spark, data_dir).meter_minutes())


def export_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained periods of solar surplus that are suitable for load shifting."""
    return usage.export_episodes(Dataset(spark, data_dir).meter_minutes())


def appliance_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each appliance plug's runs, such as wash cycles, and summarise their power and energy."""
    return usage.appliance_runs(
        filter_appliance_plugs(Dataset(spark, data_dir).points(PLUG))
    )


def area_net_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gap-filled household power into import and export curves per area."""
    dataset = Dataset(spark, data_dir)
    return fleet.area_net_load(dataset.meter_minutes(), dataset.table("sites"))


def fleet_energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up import, export and production by area and week, with subtotals and a fleet-wide total."""
    dataset = Dataset(spark, data_dir)
    return fleet.compute_energy_rollup(
        energy.daily_energy(dataset.writes(METER), dataset.writes(SOLAR)),
        dataset.table("sites"),
    )


def pv_yield_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each solar plant's daily yield with its neighbours' to identify failing or shaded plants."""
    dataset = Dataset(spark, data_dir)
    return fleet.compare_yield_to_peers(
        energy.compute_daily_production(dataset.writes(SOLAR)), dataset.table("sites")
    )

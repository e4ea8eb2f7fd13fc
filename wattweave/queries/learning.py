"""Queries that train and apply a model on a single dataset."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattweave.models import (
    anomalies,
    disaggregation,
    forecasts,
    gap_filling,
    levels,
    profiles,
    rooms,
)
from wattweave.queries.dataset import TRAINING_CUTOFF, Dataset
from wattweave.schemas import METER, PLUG, SOLAR


def similar_load_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's five nearest neighbours by daily load profile."""
    return profiles.find_similar_sites(
        profiles.build_load_profiles(Dataset(spark, data_dir).writes(METER))
    )


def cluster_load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster households into four segments by daily load profile."""
    return profiles.cluster_sites(
        profiles.build_load_profiles(Dataset(spark, data_dir).writes(METER))
    )


def plug_power_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate standby and active power per plug instead of relying on a fixed global threshold."""
    return levels.estimate_plug_power_states(Dataset(spark, data_dir).writes(PLUG))


def clip_power_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's normal power range by iteratively removing outliers until none remain."""
    return levels.compute_normal_power_range(Dataset(spark, data_dir).writes(METER))


def forecast_hourly_power(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each site's hourly net power from ``cutoff`` onwards, alongside the actual values."""
    return forecasts.forecast_hourly_power(
        Dataset(spark, data_dir).writes(METER), cutoff
    )


def estimate_pv_from_neighbours(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each solar plant's hourly output from its neighbours, as a fallback for a failed plug."""
    dataset = Dataset(spark, data_dir)
    return forecasts.predict_pv_from_neighbours(
        dataset.writes(SOLAR), dataset.table("sites"), cutoff
    )


def learned_gap_fill(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Compare model-based and counter-based gap filling on held-out minutes."""
    return gap_filling.evaluate_learned_fill(
        Dataset(spark, data_dir).writes(METER), cutoff
    )


def classify_plug_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each plug's room from its power usage, to find unlabelled and mislabelled plugs."""
    return rooms.classify_rooms(
        rooms.extract_plug_features(Dataset(spark, data_dir).writes(PLUG))
    )


def unusual_consumption_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each household's days against its own baseline, flagging anomalies such as a heater left on or an absence."""
    dataset = Dataset(spark, data_dir)
    return anomalies.detect_anomalous_days(
        anomalies.compute_hourly_load(dataset.writes(METER), dataset.writes(SOLAR))
    )


def disaggregate_household_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disaggregate each household's consumption into plugs, detected appliances, standby and daily routine."""
    dataset = Dataset(spark, data_dir)
    return disaggregation.disaggregate(dataset.writes(METER), dataset.writes(PLUG))

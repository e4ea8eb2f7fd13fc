"""Similarity search and clustering of households by normalised daily load profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
)

from wattweave.functions.timestamps import local_hour
from wattweave.operators.kmeans import kmeans
from wattweave.operators.nearest import find_nearest_neighbours
from wattweave.operators.points import get_field_points
from wattweave.schemas import METER
from wattweave.settings import LOCAL_TIME_ZONE

_HOURS_PER_DAY = 24
# Relative tolerance for floating-point error between the hourly means of a constant load.
_FLAT_PROFILE_TOLERANCE = 1e-11


def build_load_profiles(
    meter_writes: DataFrame, zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Return each site's ``id`` and a mean-centred unit ``vector`` of its average power per local hour.

    Sites with a missing hour or a flat profile are omitted.
    """
    hourly_means = (
        get_field_points(meter_writes, METER, "watt")
        .groupBy("site_id", local_hour("ts", zone).alias("hour"))
        .agg(avg("watt").alias("watt"))
    )
    is_valid_profile = (count("*") == _HOURS_PER_DAY) & (
        F.max("watt") - F.min("watt") > F.max(F.abs("watt")) * _FLAT_PROFILE_TOLERANCE
    )
    sites = hourly_means.groupBy("site_id").agg(
        sort_array(collect_list(struct("hour", "watt"))).alias("hours"),
        avg("watt").alias("level"),
        sqrt(var_pop("watt") * _HOURS_PER_DAY).alias("length"),
        is_valid_profile.alias("has_shape"),
    )
    vector = transform(
        "hours",
        lambda hour: F.round(try_divide(hour.watt - col("level"), "length"), 13),
    )
    return sites.filter("has_shape").select(
        col("site_id").alias("id"), vector.alias("vector")
    )


def find_similar_sites(
    profiles: DataFrame, n_peers: int = 5, recall: float = 0.95
) -> DataFrame:
    """Return each site's nearest neighbours; ``match_score`` is the correlation of the two load profiles."""
    peers = find_nearest_neighbours(profiles, n_peers, recall).select(
        "id", "rank", "peer_id", "score"
    )
    return peers.toDF("site_id", "peer_no", "peer_id", "match_score")


def cluster_sites(profiles: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return each site's cluster, identified by its lowest site ID, and the site's distance from the centroid."""
    assignments = kmeans(profiles, n_clusters)
    cluster_ids = assignments.groupBy("cluster").agg(F.min("id").alias("cluster_id"))
    # Safe to broadcast: at most ``n_clusters`` rows.
    labelled = assignments.join(broadcast(cluster_ids), "cluster")
    return labelled.select("id", "cluster_id", "distance").toDF(
        "site_id", "cluster_id", "centre_distance"
    )

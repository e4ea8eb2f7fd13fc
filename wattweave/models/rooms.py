"""Classification of plugs by room, using only their power readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    max_by,
    nullifzero,
    posexplode,
    rint,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from wattweave.functions.timestamps import local_hour
from wattweave.operators.points import get_field_points
from wattweave.schemas import PLUG
from wattweave.settings import LOCAL_TIME_ZONE
from wattweave.sources.workspace import materialise

ROOMS = ("balcony", "kitchen", "laundry", "office", "living room", "garage", "cellar")

_ON_THRESHOLD_W = 10
# Features are stored as integer thousandths so that sums are exact. The prior standard deviation is 0.2.
_FEATURE_SCALE = 1000
_PRIOR_VARIANCE = (0.2 * _FEATURE_SCALE) ** 2
# The heavy tails of Student's t keep a single outlying feature from dominating the score.
_DEGREES_OF_FREEDOM = 3


def extract_plug_features(
    plug_writes: DataFrame, zone: str = LOCAL_TIME_ZONE, min_points: int = 100
) -> DataFrame:
    """Return power-level and usage-time ``features`` for each plug with at least ``min_points`` points."""
    watt = F.abs("watt_last")
    is_on = watt > _ON_THRESHOLD_W
    is_night = ~local_hour("ts", zone).between(6, 19)
    features = [
        log1p(F.min(watt)),
        log1p(F.max(watt)),
        log1p(avg(when(is_on, watt))),
        stddev_pop(when(is_on, log1p(watt))),
        avg(is_on.cast("int")),
        avg(when(is_on, is_night.cast("int"))),
    ]
    scaled = array(
        *[rint(zeroifnull(feature) * _FEATURE_SCALE) for feature in features]
    )
    by_plug = get_field_points(plug_writes, PLUG, "watt_last").groupBy(*PLUG.keys)
    return by_plug.agg(count("*").alias("n_points"), scaled.alias("features")).filter(
        col("n_points") >= min_points
    )


def classify_rooms(plugs: DataFrame, rooms: Sequence[str] = ROOMS) -> DataFrame:
    """Return a naive Bayes ``predicted_room`` for each plug from ``extract_plug_features``.

    The model consists only of sums per room and feature. Subtracting a site's own plugs from them gives a
    leave-one-site-out model, so an incorrect label cannot leak into its own prediction.
    """
    plugs = materialise(
        plugs.withColumn("is_labelled", coalesce(col("room").isin(*rooms), lit(False)))
    )
    plug_cols = [*PLUG.keys, "n_points", "is_labelled"]
    feature_values = plugs.select(
        *plug_cols, posexplode("features").alias("feature", "value")
    )
    examples = feature_values.filter("is_labelled").select(
        "site_id",
        col("room").alias("candidate"),
        "feature",
        col("value").alias("example"),
    )
    example = col("example")
    # One row per room and feature.
    class_stats = examples.groupBy("candidate", "feature").agg(
        count("*").alias("n"),
        F.sum(example).alias("total"),
        F.sum(example * example).alias("squares"),
    )
    candidates = (
        feature_values.withColumn("candidate", explode(lit(list(rooms))))
        .join(broadcast(class_stats), ["candidate", "feature"], "left")
        .join(examples, ["site_id", "candidate", "feature"], "left")
        .withColumns(
            {
                "n": nullifzero(col("n") - isnotnull(example).cast("int")),
                "total": col("total") - zeroifnull(example),
                "squares": col("squares") - zeroifnull(example * example),
            }
        )
    )
    scores = candidates.groupBy(*plug_cols, "candidate").agg(
        F.round(F.sum(_log_likelihood()), 9).alias("score")
    )
    best_candidate = max_by(
        "candidate", when(isnotnull("score"), struct("score", "candidate"))
    )
    return scores.groupBy(*plug_cols).agg(best_candidate.alias("predicted_room"))


def _log_likelihood() -> Column:
    """Return the Student's t log-likelihood of ``value`` given the class sums, up to a constant; null without examples."""
    n, total = col("n"), col("total")
    variance = (
        greatest(col("squares") - total * total / n, lit(0.0)) + _PRIOR_VARIANCE
    ) / n
    scaled_squared_error = (
        F.pow(col("value") - total / n, 2.0) / variance / _DEGREES_OF_FREEDOM
    )
    return (
        -(log(variance) + log1p(scaled_squared_error) * (_DEGREES_OF_FREEDOM + 1)) / 2
    )

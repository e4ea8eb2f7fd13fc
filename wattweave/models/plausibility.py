"""Spike detection that distinguishes faulty power readings from legitimately high ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile_approx, when

from wattweave.operators.joins import lookup_join
from wattweave.sources.workspace import materialise

# Power that any household can plausibly draw: three phases at 16 A.
SPIKE_FLOOR_W = 11_000
SPIKE_FACTOR = 5


def with_spike_flags(
    points: DataFrame, factor: float = SPIKE_FACTOR, floor_w: float = SPIKE_FLOOR_W
) -> DataFrame:
    """Add ``is_spike``, true where absolute ``watt`` exceeds both ``floor_w`` and ``factor`` times the site's 99th percentile.

    A spike's ``watt`` is set to null, but its row is kept so that it can be counted.
    """
    site_limits = points.groupBy("site_id").agg(
        (percentile_approx(F.abs("watt"), 0.99, 1000) * factor).alias("limit_w")
    )
    joined = lookup_join(
        points,
        materialise(site_limits.filter(col("limit_w") > floor_w)),
        "site_id",
        spread_by="ts",
    )
    is_spike = F.abs("watt") > coalesce("limit_w", lit(floor_w))
    return joined.withColumns(
        {"is_spike": is_spike, "watt": when(~is_spike, col("watt"))}
    ).drop("limit_w")

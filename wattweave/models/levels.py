"""Normal power levels for each device, estimated from its own readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, try_divide

from wattweave.operators.points import get_field_points
from wattweave.operators.value_ranges import (
    BLOCK_SIZE,
    population_stddev,
    mean,
    converge_range,
)
from wattweave.schemas import METER, PLUG


def compute_normal_power_range(
    meter_writes: DataFrame, n_deviations: float = 5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each meter's power statistics after iterative sigma clipping, repeated until no outliers remain."""

    def next_bounds(inliers: Column, _overall: Column) -> tuple[Column, Column]:
        # The epsilon keeps values exactly on the limit despite rounding error in the standard deviation.
        centre = mean(inliers)
        margin = population_stddev(inliers) * (n_deviations + 1e-11)
        return greatest(inliers.low, centre - margin), least(
            inliers.high, centre + margin
        )

    points = get_field_points(meter_writes, METER, "watt")
    inliers = col("inside")
    return converge_range(points, METER.keys, "watt", next_bounds, block_size).select(
        *METER.keys,
        col("whole.n").alias("n_points"),
        inliers.n.alias("n_kept"),
        col("n_moves").alias("n_rounds"),
        mean(inliers).alias("mean_w"),
        inliers.low.alias("min_w"),
        inliers.high.alias("max_w"),
    )


def estimate_plug_power_states(
    plug_writes: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Estimate each plug's standby power, active power and the threshold between them; constant plugs are omitted.

    The threshold starts midway between the minimum and maximum, then moves to the midpoint of the
    two class means until it converges (Ridler and Calvard, IEEE Trans. SMC 8, 1978).
    """

    def mean_active_power(standby: Column, overall: Column) -> Column:
        return try_divide(overall.total - standby.total, overall.n - standby.n)

    def next_bounds(standby: Column, overall: Column) -> tuple[Column, Column]:
        return (
            overall.low,
            coalesce(
                mean(standby) + mean_active_power(standby, overall),
                overall.low + overall.high,
            )
            / 2,
        )

    points = get_field_points(plug_writes, PLUG, "watt_last")
    standby, overall = col("inside"), col("whole")
    return (
        converge_range(points, PLUG.keys, "watt_last", next_bounds, block_size)
        .filter(standby.n < overall.n)
        .select(
            *PLUG.keys,
            mean(standby).alias("standby_w"),
            mean_active_power(standby, overall).alias("active_w"),
            next_bounds(standby, overall)[1].alias("threshold_w"),
            standby.n.alias("n_standby"),
            (overall.n - standby.n).alias("n_active"),
        )
    )

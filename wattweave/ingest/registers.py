"""Conversion of raw register readouts to meter readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide, when

from wattweave.functions.numbers import is_finite, round_half_away
from wattweave.operators.joins import lookup_join
from wattweave.operators.points import merge_points
from wattweave.schemas import METER

# Maps each meter field to its name in the register map.
_FIELD_TO_REGISTER_NAME = {
    "watt": "Power_cur",
    "kwh_total_in": "Total_in",
    "kwh_total_out": "Total_out",
}


def pivot_registers(readouts: DataFrame, register_map: DataFrame) -> DataFrame:
    """Pivot registers into one meter point per readout, scaled and rounded according to the register map.

    Unmapped codes and non-finite values are ignored. The latest remaining value is kept for each field.
    """
    mapped = lookup_join(
        readouts.filter(is_finite("raw_value")),
        register_map,
        "code",
        spread_by="seq",
        how="inner",
    )
    scaled = mapped.withColumn(
        "value", round_half_away(try_divide("raw_value", "divisor"), "decimals")
    )
    field_cols = {
        field: when(col("field_name") == name, col("value"))
        for field, name in _FIELD_TO_REGISTER_NAME.items()
    }
    return merge_points(scaled.withColumns(field_cols), METER)

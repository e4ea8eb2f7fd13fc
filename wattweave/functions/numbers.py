"""Column expressions for rounding, parsing and formatting numbers."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_string,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    printf,
    regexp_replace,
    repeat,
    rint,
    sequence,
    signum,
    substr,
    substring_index,
    transform,
    try_divide,
    when,
)

PLAIN_INTEGER_PATTERN = r"-?\d+"
PLAIN_DECIMAL_PATTERN = r"-?\d+(?:\.\d+)?"

# Every double of at least this magnitude is an integer.
_MIN_INTEGRAL_DOUBLE = float(2**52)
# Veltkamp splitting constant: splits a double into high and low parts whose products with a small number are exact.
_VELTKAMP_SPLITTER = float(2**27 + 1)


def is_finite(value: Column | str) -> Column:
    """Return whether a value is finite: false for NaN and infinities, null for null input."""
    return F.abs(value) < float("inf")


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale in double precision, round half to even and scale back (0.45 gives 0.4). Used by the analyses."""
    scale = 10.0**decimals
    # Adding zero normalises -0.0 to 0.0.
    return rint(value * scale) / scale + 0.0


def round_exact(value: Column, decimals: int) -> Column:
    """Round the exact binary value, matching Python's ``round`` (0.45 gives 0.5). Used during ingestion.

    Scaling can produce a tie even when the exact value is not one. The rounding error of the product,
    computed as in Dekker, Numerische Mathematik 18 (1971), determines which side of the tie the value is on.
    """
    scale = 10.0**decimals
    scaled = value * scale
    split_product = value * _VELTKAMP_SPLITTER
    high = split_product - (split_product - value)
    error = (high * scale - scaled) + (value - high) * scale
    is_tie = F.abs(scaled - rint(scaled)) == 0.5
    adjusted = when(is_tie, scaled + signum(error) / 2).otherwise(scaled)
    return when(
        F.abs(scaled) < _MIN_INTEGRAL_DOUBLE, rint(adjusted) / scale + 0.0
    ).otherwise(value)


def round_half_away(value: Column, decimals: Column | str) -> Column:
    """Round half away from zero, as meter displays do, using a per-row number of ``decimals``.

    A value that falls just short of a decimal tie because of floating-point error is still treated as a tie.
    """
    scale = F.pow(lit(10.0), decimals)
    scaled = F.abs(value) * scale
    fraction = scaled % 1.0
    tolerance = least(scaled * 2.0**-51, lit(1e-3))
    rounded_scaled = scaled - fraction + (fraction + tolerance >= 0.5).cast("double")
    rounded = when(
        rounded_scaled > 0, signum(value) * rounded_scaled / scale
    ).otherwise(0.0)
    return when(scaled < _MIN_INTEGRAL_DOUBLE, rounded).otherwise(value)


def clip_lower(value: Column, bound: float = 0.0) -> Column:
    """Clip a value to a minimum of ``bound``. Unlike ``greatest``, this preserves nulls."""
    return when(value <= bound, bound).otherwise(value)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise null."""
    return when(signum(denominator) > 0, try_divide(numerator, denominator))


def parse_plain_decimal(text: Column) -> Column:
    """Parse digits with an optional minus sign and fraction as a double; return null for any other format."""
    return when(text.rlike(rf"\A{PLAIN_DECIMAL_PATTERN}\z"), text.try_cast("double"))


def format_plain_decimal(value: Column) -> Column:
    """Format a finite double as the shortest decimal that round-trips, without an exponent: 80.0, 0.0005.

    The JVM's string cast is used when it has no exponent and is too short to contain a redundant digit.
    """
    text = value.cast("string")
    magnitude = F.abs(value)
    # At most one decimal of up to 15 digits round-trips to a given normal double, so lower precisions can be skipped.
    precisions = sequence(
        when(magnitude < sys.float_info.min, 0).otherwise(14), lit(16)
    )
    candidates = transform(
        precisions, lambda n: printf(format_string("%%.%de", n), magnitude)
    )
    round_trip_candidates = F.filter(
        candidates, lambda candidate: candidate.try_cast("double") == magnitude
    )
    unsigned = get(
        transform(F.slice(round_trip_candidates, 1, 1), _scientific_to_plain), 0
    )
    signed = concat(when(value < 0, "-").otherwise(""), unsigned)
    return when((length(text) > 16) | text.contains("E"), signed).otherwise(text)


def _scientific_to_plain(scientific: Column) -> Column:
    """Convert scientific notation to plain decimal notation, e.g. ``1.2500e-03`` to ``0.00125``."""
    digits = regexp_replace(scientific, r"\.|0*e.*", "")
    exponent = substring_index(scientific, "e", -1).cast("int")
    zero = lit("0")
    padded = concat(
        repeat(zero, -exponent), digits, repeat(zero, exponent + 2 - length(digits))
    )
    n_integer_digits = greatest(exponent, lit(0)) + 1
    return concat(
        left(padded, n_integer_digits), lit("."), substr(padded, n_integer_digits + 1)
    )

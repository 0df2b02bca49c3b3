"""Lenient number parsing, array quantiles and rounding to six decimal places."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackflow.functions import ColumnOrName, as_column

# A plain cast would also accept "NaN", "Infinity", "0x1p3" and "12d".
_DECIMAL_NUMBER = r"\A\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*+\z"
_MILLION = 1e6


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is not null, NaN or infinite. Spark orders NaN above infinity."""
    value = as_column(value)
    return value.isNotNull() & (F.abs(value) < float("inf"))


def non_negative_or_null(value: ColumnOrName) -> Column:
    value = as_column(value)
    return F.when(is_finite(value) & (value >= 0), value)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, ignoring surrounding whitespace. Return null if invalid."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when((F.abs(number) < float("inf")) & text.rlike(_DECIMAL_NUMBER), number)


def quantile_of_sorted(values: ColumnOrName, quantile: float) -> Column:
    """Return a quantile of a sorted array, interpolated linearly at ``quantile * (n - 1)``."""
    index = (F.size(values) - 1) * quantile
    return interpolate_at(lambda rank: F.get(values, rank.cast("int")), index)


def interpolate_at(value_at: Callable[[Column], Column], index: Column) -> Column:
    """Linearly interpolate between the values at the floor and ceiling of a fractional index."""
    low = value_at(F.floor(index))
    high = value_at(F.ceil(index))
    weight = index - F.floor(index)
    return F.when(low == high, low).otherwise(low * (1 - weight) + high * weight)


def to_millionths(value: ColumnOrName) -> Column:
    """Convert to a fixed-point bigint in millionths, returning null on overflow."""
    return (as_column(value) * _MILLION).try_cast("long")


def _round_half_away(value: Column) -> Column:
    nearest = F.rint(value)
    return F.when(F.abs(value - nearest) == 0.5, value + F.signum(value) / 2).otherwise(
        nearest
    )


def round6(value: ColumnOrName) -> Column:
    """Round to six decimals, ties away from zero. Avoids the per-row BigDecimal of ``F.round``."""
    return _round_half_away(as_column(value) * _MILLION) / _MILLION


def mean6(value: ColumnOrName) -> Column:
    """Aggregate function: return the mean rounded to six decimals, with ties away from zero.

    A floating-point sum can fall on either side of a tie, depending on row order. Summing whole
    millionths and the remainders as whole trillionths is exact regardless of order.
    """
    value = as_column(value)
    millionths = F.rint(value * _MILLION)
    remainder_trillionths = F.rint((value - millionths / _MILLION) * _MILLION**2)
    total = F.sum(millionths) + F.sum(remainder_trillionths) / _MILLION
    return _round_half_away(F.try_divide(total, F.count(value))) / _MILLION

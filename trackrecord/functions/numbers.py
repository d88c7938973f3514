"""Null-safe arithmetic helpers. Missing values and division by zero yield null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def clip(value: Column | str, lower: float, upper: float) -> Column:
    """Clip the value to ``[lower, upper]``, preserving nulls."""
    value = as_column(value)
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide and round towards negative infinity. Exact for any 64-bit integer."""
    value = as_column(value)
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def simple_return(start: Column | str, end: Column | str) -> Column:
    """Return ``end / start - 1``, or null where that is undefined."""
    return finite_or_null(F.try_divide(end, start) - 1)


def compound_growth(ret: Column | str = "ret") -> Column:
    """Aggregate function: return the compounded growth factor.

    Uses a direct product, because a sum of logarithms would silently skip a return of -1 or below.
    """
    return F.product(1 + as_column(ret))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def is_non_constant(value: Column | str) -> Column:
    """Aggregate function: return whether any values differ. Unlike a variance check, this is exact."""
    return F.min(value) < F.max(value)


def sample_std(value: Column | str) -> Column:
    """Aggregate function: return the sample standard deviation (null for a single value, exactly 0 if constant)."""
    return F.when(is_non_constant(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def correlation(x: Column | str, y: Column | str) -> Column:
    """Aggregate function: return the Pearson correlation, or null if either column is constant."""
    std_product = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        is_non_constant(x) & is_non_constant(y),
        F.try_divide(F.covar_pop(x, y), std_product),
    )

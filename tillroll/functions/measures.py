"""Sums, ratios, margins and rounding."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log1p,
    rint,
    try_divide,
    when,
)
from pyspark.sql.types import FractionalType

from tillroll.schema import columns_of_type


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0))


def totals(*columns: str) -> list[Column]:
    """Return a ``total`` aggregate for each column, aliased to the column name."""
    return [total(name).alias(name) for name in columns]


def array_sum(array: Column | str, transform: Callable[[Column], Column]) -> Column:
    """Apply ``transform`` to each array element and sum the results as a double."""
    return aggregate(array, lit(0.0), lambda acc, x: acc + transform(x))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision, returning null if the denominator is 0."""
    return try_divide(_as_double(numerator), _as_double(denominator))


def exact_mean(amount: Column | str) -> Column:
    """Compute a group's mean as exact sum over count, as ``avg`` loses precision on decimals."""
    return safe_divide(F.sum(amount), count(amount))


def profit_margin(
    profit: Column | str = "profit", sales: Column | str = "sales"
) -> Column:
    """Return profit as a fraction of sales, or null if either is null or sales is 0."""
    return safe_divide(profit, sales)


def clip(value: Column, low: float = -1.0, high: float = 1.0) -> Column:
    """Clamp values to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def discount_flag(discount: Column) -> Column:
    """Return whether the discount is positive, treating null as no discount."""
    return coalesce(discount > 0, lit(False))


def log_scale(amount: Column | str) -> Column:
    """Apply ``ln(1 + max(amount, 0))`` to compress long-tailed amounts, treating null as 0."""
    return log1p(greatest(_as_double(amount), lit(0.0)))


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Set fitted values within ``tolerance`` of zero to 0 to suppress floating-point noise."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def round_half_even(value: Column | str, digits: int) -> Column:
    """Round half to even at ``digits`` decimal places by scaling in double precision.

    This matches NumPy. ``bround`` works on decimal digits and differs for values like 1.015.
    """
    scale = float(10**digits)
    return rint(_as_double(value) * scale) / scale


def round_measures(df: DataFrame, digits: int) -> DataFrame:
    """Apply ``round_half_even`` to every fractional column."""
    fractional_columns = columns_of_type(df, FractionalType)
    return df.withColumns(
        {name: round_half_even(name, digits) for name in fractional_columns}
    )


def _as_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")

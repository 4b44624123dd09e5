"""Sums and ratios. Monetary amounts use decimal types from source to report."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,4)"
QUANTITY_TYPE = "decimal(38,2)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero. The byte literal avoids widening the column's type."""
    return F.coalesce(value, F.lit(0).cast("byte"))


def total(value: Column | str, data_type: str = MONEY_TYPE) -> Column:
    """Return the exact sum, or zero if there are no non-null values."""
    return zero_if_null(F.sum(value)).cast(data_type)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is zero."""
    numerator, denominator = (
        (F.col(operand) if isinstance(operand, str) else operand).cast("double")
        for operand in (numerator, denominator)
    )
    return F.try_divide(numerator, denominator)

"""Numeric helpers for the marketing report."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale, round half to even and scale back to match NumPy; ``round`` and ``bround`` handle ties differently."""
    scale = float(10**decimals)
    return F.rint(value * scale) / scale + 0.0  # Adding zero turns -0.0 into 0.0.


def rounded_sum(value: Column | str, decimals: int) -> Column:
    """Sum and round half to even. Order-dependent floating-point error is removed first so it cannot affect ties."""
    scale = float(10**decimals)
    quantization_scale = float(2**23)
    return (
        F.rint(F.rint(F.sum(value) * scale * quantization_scale) / quantization_scale)
        / scale
        + 0.0
    )


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 for a group with no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0.0))

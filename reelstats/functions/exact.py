"""Exact sums and means of decimal ratings, unaffected by row order or floating-point error.

A *total* is a struct. ``units`` is an exact fixed-point sum in units of 1e-18, covering values
with magnitude below 1e10 and at most 18 decimal places. ``rest`` sums all other values as doubles,
so they are still included.
"""

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    greatest,
    lit,
    pmod,
    signum,
    struct,
    try_divide,
    when,
)

_DECIMAL_SCALE = 18
_MAX_DECIMAL_MAGNITUDE = 1e10

# Relative differences below this between two sums of doubles may be only rounding error.
_ROUNDING_TOLERANCE = 1e-12


def to_exact_total(value: Column, text: Column | None = None) -> Column:
    """Convert a double to a total, using ``text`` if given or else its shortest decimal form."""
    magnitude = F.abs(value)
    source = when(
        magnitude.between(10.0**-_DECIMAL_SCALE, _MAX_DECIMAL_MAGNITUDE),
        value if text is None else text,
    )
    decimal = source.try_cast(f"decimal(28, {_DECIMAL_SCALE})")
    # For magnitudes of 0.01 and above, 18 decimal places cover every significant digit of a double.
    is_exact = (magnitude < _MAX_DECIMAL_MAGNITUDE) & (
        (magnitude >= 0.01) | (decimal.cast("double") == value)
    )
    units = (
        when(is_exact, decimal * lit(Decimal(10**_DECIMAL_SCALE)))
        .otherwise(0)
        .cast("decimal(28, 0)")
    )
    return _total_struct(units, when(is_exact, 0.0).otherwise(value))


def sum_totals(total: Column, over: WindowSpec | None = None) -> Column:
    """Sum totals per group, or over the window ``over`` if given."""
    sums = (F.sum(total[field]) for field in ("units", "rest"))
    return _total_struct(
        *(field_sum if over is None else field_sum.over(over) for field_sum in sums)
    )


def exact_mean(total: Column, count: Column) -> Column:
    """Return the mean as the nearest double, so equal means compare equal.

    The result is null if ``count`` is zero or null.
    """
    mean_text = concat(
        try_divide(total["units"], count).cast("string"), lit(f"E-{_DECIMAL_SCALE}")
    )
    return mean_text.cast("double") + try_divide(total["rest"], count)


def mean_in_cents(total: Column, count: Column) -> Column:
    """Return the mean rounded half away from zero to two decimal places, for formatting.

    The mean is left unrounded if the total has a non-zero ``rest``.
    """
    divisor = count * lit(Decimal(10 ** (_DECIMAL_SCALE - 2)))
    hundredths = call_function("div", 2 * F.abs(total["units"]) + divisor, 2 * divisor)
    rounded = signum(total["units"]) * hundredths / 100
    return when(total["rest"] == 0, rounded).otherwise(exact_mean(total, count))


def mean_exceeds(
    total: Column,
    count: Column,
    other_total: Column,
    other_count: Column,
    margin: float,
) -> Column:
    """Check whether the mean of ``total`` is at least ``margin`` above that of ``other_total``."""

    def div_mod(units: Column, divisor: Column) -> tuple[Column, Column]:
        remainder = pmod(units, divisor)
        return ((units - remainder) / divisor).cast("decimal(28, 0)"), remainder

    quotient, remainder = div_mod(total["units"], count)
    other_quotient, other_remainder = div_mod(other_total["units"], other_count)
    excess = (
        quotient
        - other_quotient
        - lit(Decimal(round(Decimal(str(margin)).scaleb(_DECIMAL_SCALE))))
    )
    exceeds_exact = (excess > 0) | (
        (excess == 0) & (remainder * other_count >= other_remainder * count)
    )
    mean = exact_mean(total, count)
    other_mean = exact_mean(other_total, other_count)
    exceeds_approx = mean - other_mean >= greatest(
        lit(margin), F.abs(mean) * _ROUNDING_TOLERANCE
    )
    return when(
        (total["rest"] == 0) & (other_total["rest"] == 0), exceeds_exact
    ).otherwise(exceeds_approx)


def _total_struct(units: Column, rest: Column) -> Column:
    return struct(units.alias("units"), rest.alias("rest"))

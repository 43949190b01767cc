"""Number parsing, validation and formatting, independent of the session's ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    format_string,
    greatest,
    least,
    lit,
    var_samp,
    when,
)

# The rating scale: 0.5 to 5.0 in half-star steps.
STAR_VALUES = tuple(half_stars / 2 for half_stars in range(1, 11))

# Spark's casts also accept words such as "NaN" and suffixes such as "4d"; these patterns do not.
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def is_in_rating_range(rating: Column) -> Column:
    """Check whether a rating is within the inclusive bounds of the rating scale."""
    return rating.between(STAR_VALUES[0], STAR_VALUES[-1])


def clip_to_rating_range(rating: Column) -> Column:
    """Clip a rating to the bounds of the rating scale."""
    return greatest(lit(STAR_VALUES[0]), least(rating, lit(STAR_VALUES[-1])))


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a finite double (ASCII digits only), or return null if invalid."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(value), value)


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a 32-bit integer (ASCII digits only), or return null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def two_decimals(value: Column) -> Column:
    """Format with two decimals, rounding half up (3.725 becomes ``3.73``). Nulls are preserved."""
    return when(value.isNotNull(), format_string("%.2f", value))


def sample_variance(value: Column) -> Column:
    """Compute the sample variance, returning exactly zero when all values are equal.

    Merging partial variances can leave a small floating-point error that depends on partitioning.
    """
    is_constant = (count(value) > 1) & (F.min(value) == F.max(value))
    return when(is_constant, 0.0).otherwise(var_samp(value))

"""Gender codes and age group bucketing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, lit, when

# Gender codes included in the reports.
GENDERS = ("M", "F")

# Age groups in ascending order and their inclusive upper bounds. The last group is unbounded.
AGE_GROUPS = ("0-18", "18-35", "35-50", "50+")
AGE_UPPER_BOUNDS = (18, 35, 50)


def bucket_label(
    value: Column, upper_bounds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the bucket label for ``value``. Bounds are inclusive; the last bucket is unbounded."""
    if not upper_bounds or len(labels) != len(upper_bounds) + 1:
        raise ValueError(
            "buckets need at least one bound, and one more label than bounds"
        )
    if list(upper_bounds) != sorted(set(upper_bounds)):
        raise ValueError("bucket bounds must rise strictly")
    label_expr = when(value > upper_bounds[-1], labels[-1])
    for bound, label in zip(upper_bounds, labels):
        label_expr = label_expr.when(value <= bound, label)
    return label_expr


def age_group(age: Column) -> Column:
    """Return the age group for ``age``, or null if it is null. Ages are not range-checked."""
    return bucket_label(age, AGE_UPPER_BOUNDS, AGE_GROUPS)


def age_group_index(group: Column) -> Column:
    """Return the zero-based index of an age group, youngest first."""
    return array_position(lit(list(AGE_GROUPS)), group) - 1

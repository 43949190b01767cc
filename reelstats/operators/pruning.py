"""Pushdown predicates that let Parquet skip pages of a sorted table irrelevant to a small batch.

Each predicate matches a superset of the relevant rows, and matches all rows when the batch has
too many distinct values for a short predicate. They affect how much is read, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_from_unix_date, floor, lit, unix_date

_MAX_TERMS = 256
_DAYS_PER_RANGE = 4


def in_batch_values(batch: DataFrame, column: str) -> Column:
    """Return a predicate matching the batch's ``column`` values, or all rows if it has too many."""
    values = batch.select(column).distinct().take(_MAX_TERMS + 1)
    if len(values) > _MAX_TERMS:
        return lit(True)
    return _balanced_or([col(column) == value for (value,) in values])


@dataclass(frozen=True)
class DaySpans:
    """Inclusive date ranges that cover a batch. ``ends`` is None if too many would be needed."""

    ends: list[tuple[int, int]] | None

    @classmethod
    def of(cls, batch: DataFrame, date_col: Column) -> "DaySpans":
        """Build ranges that cover every ``date_col`` value in the batch."""
        bucket = floor(unix_date(date_col) / _DAYS_PER_RANGE)
        buckets = {
            bucket_id
            for (bucket_id,) in batch.select(bucket).distinct().take(_MAX_TERMS + 1)
        }
        if len(buckets) > _MAX_TERMS:
            return cls(None)
        start_days = sorted(
            n * _DAYS_PER_RANGE for n in buckets if n - 1 not in buckets
        )
        end_days = sorted(
            (n + 1) * _DAYS_PER_RANGE - 1 for n in buckets if n + 1 not in buckets
        )
        return cls(list(zip(start_days, end_days)))

    def any(self, predicate: Callable[[Column, Column], Column]) -> Column:
        """Combine ``predicate(start, end)`` over all ranges with OR; true if ``ends`` is None."""
        if self.ends is None:
            return lit(True)
        date_ranges = (
            [date_from_unix_date(lit(day)) for day in span] for span in self.ends
        )
        return _balanced_or([predicate(start, end) for start, end in date_ranges])


def _balanced_or(predicates: Sequence[Column]) -> Column:
    """Build a balanced OR tree; Parquet would filter an IN list only by its min and max."""
    if len(predicates) < 2:
        return predicates[0] if predicates else lit(False)
    middle = len(predicates) // 2
    return _balanced_or(predicates[:middle]) | _balanced_or(predicates[middle:])

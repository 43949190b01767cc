"""Range partitioning with sampled boundaries that downstream expressions can reference.

``repartitionByRange`` does not expose its boundaries, so a window over one of its ranges needs a
second shuffle and cannot identify rows at a boundary. Here the range index is an ordinary column.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    collect_list,
    from_json,
    get,
    lit,
    size,
    sort_array,
    to_json,
    when,
)

from reelstats.llm.columns import bind_once
from reelstats.session import get_shuffle_partitions

_SAMPLES_PER_RANGE = 64


@dataclass(frozen=True)
class Ranges:
    """``count`` key ranges, where ``splitters[n]`` is the inclusive upper bound of range ``n``."""

    splitters: Column
    count: int

    @classmethod
    def sampled(cls, df: DataFrame, key: Column) -> "Ranges":
        """Build balanced ranges by sampling a short ``key``, about one per shuffle partition.

        The sample size per range is fixed. Sampling affects only partitioning, never the results.
        """
        n_partitions = get_shuffle_partitions(df.sparkSession)
        fraction = min(1.0, n_partitions * _SAMPLES_PER_RANGE / max(df.count(), 1))
        sample = df.sample(fraction, seed=0).agg(
            sort_array(collect_list(key)).alias("keys")
        )
        step = ceil(size("keys") / n_partitions)
        bounds = sample.select(
            F.filter("keys", lambda _, i: (i + 1) % step == 0).alias("keys")
        )
        bounds_json, n_bounds = bounds.select(to_json("keys"), size("keys")).first()
        return cls(
            from_json(lit(bounds_json), bounds.schema["keys"].dataType), n_bounds + 1
        )

    def number(self, key: Column, after_ties: bool = False) -> Column:
        """Find the range index of ``key`` by binary search; ``after_ties`` skips equal bounds."""
        steps = lit([1 << bit for bit in reversed(range(self.count.bit_length()))])

        def binary_search(target: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                splitter = self.upper_bound(index + step - 1)
                should_advance = splitter <= target if after_ties else splitter < target
                return when(should_advance, index + step).otherwise(index)

            return aggregate(steps, lit(0), advance)

        return bind_once(key, binary_search)

    def upper_bound(self, index: Column) -> Column:
        """Return a range's inclusive upper bound; null for a negative index or the last range."""
        return get(self.splitters, index)

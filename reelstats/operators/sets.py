"""Union operations on DataFrames."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_shards(*shards: DataFrame) -> DataFrame:
    """Union all shards by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, shards)


def union_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the distinct values of ``key`` across both tables."""
    return left.select(key).union(right.select(key)).distinct()


def append_footer(body: DataFrame, footer: DataFrame) -> DataFrame:
    """Union both tables, adding a leading ``section`` column that sorts the footer last."""
    sections = enumerate((body, footer))
    return union_shards(
        *(df.select(lit(i).alias("section"), "*") for i, df in sections)
    )

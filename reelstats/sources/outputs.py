"""Publish a job's Parquet tables as a single unit."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from reelstats.session import run_concurrently
from reelstats.sources.files import join_path, published


def publish_tables(
    output_dir: str,
    verify: Callable[[dict[str, DataFrame]], None] | None = None,
    **tables: DataFrame,
) -> dict[str, DataFrame]:
    """Overwrite ``output_dir`` with one subdirectory per table and return the published tables.

    Readers see either all of the new tables or none of them. ``verify`` is called with the staged
    tables before they are published, and can raise to abort the publish.
    """
    spark = next(iter(tables.values())).sparkSession

    def read_tables(directory: str) -> dict[str, DataFrame]:
        return {
            name: spark.read.schema(df.schema).parquet(join_path(directory, name))
            for name, df in tables.items()
        }

    with published(spark, output_dir, overwrite=True) as staging_dir:
        paths = {name: join_path(staging_dir, name) for name in tables}
        run_concurrently(
            spark,
            *(partial(tables[name].write.parquet, paths[name]) for name in tables),
        )
        if verify:
            verify(read_tables(staging_dir))
    return read_tables(output_dir)

"""Shared fixtures for the Spark session and test data."""

import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelstats.session import build_session
from reelstats.sources.tables import SCHEMAS, Tables
from tests.awkward import generate_edge_case_tables, write_tables

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    local_conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("reelstats tests", "local[*]", local_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate full-scale tables."""
    with settings(spark, NO_BROADCAST):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if not (root_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(root_dir)


@pytest.fixture(scope="session")
def sample(spark, data_root) -> Tables:
    """Return realistic sample tables with 55,000 ratings."""
    return Tables(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Tables:
    """Return synthetic tables of edge-case rows."""
    return Tables(
        spark,
        str(
            write_tables(
                tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
            )
        ),
    )


@pytest.fixture(scope="session")
def frame(spark) -> Callable[[str, list[tuple]], DataFrame]:
    """Return a DataFrame factory taking a DDL schema or table name; short rows are null-padded."""

    def create_df(schema: str, rows: list[tuple]) -> DataFrame:
        struct_type = StructType.fromDDL(SCHEMAS.get(schema, schema))
        records = [dict(zip(struct_type.names, row)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
        )

    return create_df

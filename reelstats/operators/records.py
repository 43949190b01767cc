"""From lines of delimited text to typed columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    raise_error,
    size,
    when,
)

from reelstats.functions.numbers import parse_decimal, parse_integer
from reelstats.functions.text import field_at, split_fields

_PARSERS = {"double": parse_decimal, "int": parse_integer}


def split_lines(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Add ``fields``: the untrimmed pieces of ``line``, without trailing empty ones."""
    # As a plain column, the split would be copied into every filter on it and run again there.
    return lines.withColumn("fields", explode(array(split_fields(col("line"), sep))))


def drop_short_records(records: DataFrame, min_fields: int) -> DataFrame:
    """Keep the records that have at least ``min_fields`` fields."""
    return records.filter(size("fields") >= min_fields)


def project_fields(records: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Replace ``fields`` by trimmed, named columns; a position beyond the record gives null."""
    columns = {
        name: field_at(col("fields"), place) for name, place in positions.items()
    }
    return records.withColumns(columns).drop("fields")


def cast_lenient(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Turn text columns into ``double`` or ``int``; text that is no such number becomes null."""
    return rows.withColumns(
        {name: _PARSERS[kind](col(name)) for name, kind in types.items()}
    )


def cast_strict(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Turn text columns into ``double`` or ``int``; text that is no such number fails the job."""

    def checked(name: str, kind: str) -> Column:
        text = col(name)
        failure = raise_error(concat(lit(f"bad {name}: '"), text, lit("'")))
        return when(text.isNotNull(), coalesce(_PARSERS[kind](text), failure))

    return rows.withColumns({name: checked(name, kind) for name, kind in types.items()})

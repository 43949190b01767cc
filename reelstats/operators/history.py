"""Change data capture: latest changes, SCD Type 2 validity periods and as-of joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    log2,
    sequence,
    spark_partition_id,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from reelstats.operators.aggregates import max_row_per_key
from reelstats.operators.skew import HotKeys, join_dimension
from reelstats.sources.scratch import materialize

# Changes are applied in this order, regardless of arrival order.
CHANGE_ORDER = ("changed_at", "change_id")
DELETE = "delete"

_SLICE_COL = "_slice"
_FOREVER_MICROS = 1 << 60
_GRID_STEP_BITS = 5
_SMALL_HISTORY_PERIODS = 1 << _GRID_STEP_BITS


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each key, regardless of duplicates and arrival order."""
    return max_row_per_key(changes, [key], CHANGE_ORDER)


def build_validity_periods(
    snapshot: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Build an SCD Type 2 history: one row per maximal period in which a record exists unchanged.

    ``snapshot`` holds the initial state, one row per key, and defines the tracked columns.
    ``version`` numbers a record's periods from 1. ``valid_from`` is inclusive and null for the
    initial state; ``valid_to`` is exclusive and null for the current period.

    A hot key's changes are range-partitioned by time into slices that are processed in
    parallel.
    """
    tracked_cols = [column for column in snapshot.columns if column != key]
    state = when(col("op") != DELETE, struct(*tracked_cols))
    change_events = changes.select(
        key, col("changed_at").alias("valid_from"), "change_id", state.alias("state")
    )
    events = max_row_per_key(change_events, [key, "valid_from"], ["change_id"]).drop(
        "change_id"
    )
    initial_events = snapshot.select(key, struct(*tracked_cols).alias("state"))
    events = events.unionByName(initial_events, allowMissingColumns=True)
    if hot_keys := HotKeys.of(changes, key):
        partitioned = events.repartitionByRange(hot_keys.partitions, key, "valid_from")
        events = materialize(partitioned.withColumn(_SLICE_COL, spark_partition_id()))

    events = _scan(
        events, key, "before", struct("valid_from", "state"), F.max, greatest
    )
    transitions = events.filter(~col("state").eqNullSafe(col("before.state")))
    transitions = _scan(
        transitions, key, "valid_to", col("valid_from"), F.min, least, desc
    )
    periods = _scan(
        transitions.filter(col("state").isNotNull()),
        key,
        "earlier",
        lit(1),
        F.sum,
        _null_safe_add,
    )
    version = (zeroifnull("earlier") + 1).cast("int")
    return periods.select(
        key, version.alias("version"), "state.*", "valid_from", "valid_to"
    )


def join_as_of(
    facts: DataFrame, periods: DataFrame, key: str, timestamp_col: str
) -> DataFrame:
    """Join each fact to its key's period valid at ``timestamp_col``, dropping unmatched facts.

    Comparing a fact with all periods of its key would be quadratic for a key with many of both.
    Such a key's periods are binned on time grids whose cell size is close to the period's length.
    A fact probes one cell per grid, so it is compared with a bounded number of periods.
    """
    start = coalesce(unix_micros("valid_from"), lit(-_FOREVER_MICROS))
    end = coalesce(unix_micros("valid_to"), lit(_FOREVER_MICROS))
    event_time = unix_micros(timestamp_col)
    in_period = (start <= event_time) & (event_time < end)
    grid_bits = (ceil(log2(end - start) / _GRID_STEP_BITS) * _GRID_STEP_BITS).cast(
        "int"
    )
    periods = materialize(periods.withColumn("_grid", least(grid_bits, lit(63))))
    long_history_keys = materialize(
        periods.groupBy(key)
        .agg(count("*").alias("n_periods"), collect_set("_grid").alias("_grids"))
        .filter(col("n_periods") > _SMALL_HISTORY_PERIODS)
        .drop("n_periods")
    )

    def get_cell_id(micros: Column) -> Column:
        cell_id = call_function("shiftright", micros, col("_grid"))
        return when(col("_grid") >= 0, cell_id).otherwise(0)

    binned_periods = (
        join_dimension(periods, long_history_keys, key, "left")
        .withColumn("_grid", when(col("_grids").isNull(), -1).otherwise(col("_grid")))
        .withColumn(
            "_cell", explode(sequence(get_cell_id(start), get_cell_id(end - 1)))
        )
        .drop("_grids")
    )
    binned_facts = (
        join_dimension(facts, long_history_keys, key, "left")
        .withColumn("_grid", explode(coalesce("_grids", lit([-1]))))
        .withColumn("_cell", get_cell_id(event_time))
        .drop("_grids")
    )
    candidates = join_dimension(
        binned_facts, materialize(binned_periods), [key, "_grid", "_cell"]
    )
    return candidates.filter(in_period).drop("_grid", "_cell")


def _scan(
    events: DataFrame,
    key: str,
    output_col: str,
    value: Column,
    aggregate: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
    direction: Callable[[str], Column] = asc,
) -> DataFrame:
    """Add a running aggregate of ``value`` over the key's earlier events (later with ``F.desc``).

    Sliced events are aggregated per slice, then merged with the carry-over from preceding slices.
    """

    def preceding_window(partition_cols: Sequence[str], order_col: str) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(direction(order_col))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    if _SLICE_COL not in events.columns:
        return events.withColumn(
            output_col, aggregate(value).over(preceding_window([key], "valid_from"))
        )
    slice_aggs = events.groupBy(key, _SLICE_COL).agg(aggregate(value).alias("_carry"))
    carry = slice_aggs.withColumn(
        "_carry", aggregate(col("_carry")).over(preceding_window([key], _SLICE_COL))
    )
    # Safe to broadcast: only keys that cross a slice boundary carry over, at most one per slice.
    carry = broadcast(carry.filter(col("_carry").isNotNull()))
    local_agg = aggregate(value).over(preceding_window([key, _SLICE_COL], "valid_from"))
    joined = events.join(carry, [key, _SLICE_COL], "left")
    return materialize(
        joined.withColumn(output_col, merge(local_agg, col("_carry"))).drop("_carry")
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return zeroifnull(left) + zeroifnull(right)

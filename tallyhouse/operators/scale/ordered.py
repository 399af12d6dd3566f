"""Running aggregates, row numbers, top-N rows and medians within groups of any size.

A window sends each group to one task. That is the cheapest plan and is used for every group that is
not hot. Hot groups are range-partitioned into evenly sized slices; windows run within each slice,
and a group that spans several slices is offset by its aggregates over the preceding ones.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tallyhouse.operators.scale.skew import HotKeys, find_hot_keys, salted_join
from tallyhouse.runtime import materialize, get_shuffle_partitions

SLICE_COL = "_slice"
_GLOBAL_KEY_COL = "_whole"

Order = Sequence[Column | str]


@dataclass(frozen=True)
class Running:
    """A running aggregate over a group's rows, with a function to merge two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    includes_current: bool = True

    def before(self) -> "Running":
        """Return the same aggregate, excluding the current row."""
        return replace(self, includes_current=False)


def running_sum(value: Column | str) -> Running:
    """Define a running sum, which is 0 before the first value."""
    return Running(value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0)))


def running_count(condition: Column) -> Running:
    """Define a running count of the rows that meet the condition."""
    return running_sum(condition.cast("long"))


def running_max(value: Column | str) -> Running:
    """Define a running maximum. For a struct that starts with the sort columns, this is the latest value."""
    return Running(value, F.max, greatest)


def running_min(value: Column | str) -> Running:
    """Define a running minimum."""
    return Running(value, F.min, least)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    hot: HotKeys | None = None,
    **aggregates: Running,
) -> DataFrame:
    """Add a column for each of `aggregates`, computed in `order` within each group of `keys`.

    `order` must have no ties within a group. Without keys the whole table is one group. Pass `hot`
    to skip hot key detection on `rows`; it may come from a cheaper table that bounds the group
    sizes, such as the one that `rows` is derived from.
    """
    if not keys:
        sliced_df = partition_into_slices(
            rows.withColumn(_GLOBAL_KEY_COL, lit(0)), [], order
        )
        return with_sliced_running_aggregates(
            sliced_df, [_GLOBAL_KEY_COL], order, **aggregates
        ).drop(_GLOBAL_KEY_COL, SLICE_COL)
    hot = find_hot_keys(rows, keys) if hot is None else hot
    window_exprs = {
        name: agg.merge(lit(None), _running_window_expr(agg, keys, order))
        for name, agg in aggregates.items()
    }
    if not hot:
        return rows.withColumns(window_exprs)
    in_hot_group = hot.holds_row() if set(hot.keys) <= set(keys) else lit(True)
    sliced_df = with_sliced_running_aggregates(
        partition_into_slices(rows.filter(in_hot_group), keys, order),
        keys,
        order,
        **aggregates,
    )
    return (
        rows.filter(~in_hot_group)
        .withColumns(window_exprs)
        .unionByName(sliced_df.drop(SLICE_COL))
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    output_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Number the rows of each group from 1, without gaps. See `with_running_aggregates` for the arguments."""
    row_count = running_sum(lit(1))
    if keys:
        return with_running_aggregates(
            rows, keys, order, hot, **{output_col: row_count}
        )
    # Global numbering needs no window: the low 33 bits of monotonically_increasing_id index the rows of a sorted slice.
    sorted_df = _range_partition(
        rows.withColumn(_GLOBAL_KEY_COL, lit(0)), order
    ).sortWithinPartitions(*order)
    sliced_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id() % 2**33 + 1)
    )
    with_offsets_df = _join_slice_offsets(
        sliced_df,
        compute_slice_offsets(sliced_df, [_GLOBAL_KEY_COL], _earlier=row_count),
        [_GLOBAL_KEY_COL],
    )
    return with_offsets_df.select(
        *rows.columns,
        row_count.merge(col("_earlier"), col(output_col)).alias(output_col),
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, limit: int, output_col: str
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1.

    For small limits Spark applies a window group limit before the shuffle, so hot groups need no slicing.
    """
    if limit <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = rows.withColumn(
            output_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked_df = with_row_number(rows, keys, order, output_col)
    return ranked_df.filter(col(output_col) <= limit).withColumn(
        output_col, col(output_col).cast("long")
    )


def compute_medians(
    rows: DataFrame, keys: Sequence[str], value_col: str, hot: HotKeys | None = None
) -> DataFrame:
    """Return `group_size` and the exact `median` of the non-null values of each group.

    Spark's `median` holds all of a group's values in one task. This counts each distinct value
    and finds the middle ones from the running counts.
    """
    counts_df = (
        rows.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("copies"))
    )
    hot = find_hot_keys(rows, keys) if hot is None else hot
    cumulative_df = with_running_aggregates(
        counts_df, keys, [value_col], hot, through=running_sum("copies")
    )
    sizes_df = counts_df.groupBy(*keys).agg(F.sum("copies").alias("group_size"))
    joined_df = salted_join(cumulative_df, sizes_df, keys, hot=hot)
    middle_values_df = joined_df.filter(
        "group_size BETWEEN 2 * (through - copies) AND 2 * through"
    )
    return middle_values_df.groupBy(*keys, "group_size").agg(
        avg(value_col).alias("median")
    )


def partition_into_slices(
    rows: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Range-partition the rows by `(keys, order)` into evenly sized slices, numbered in order in `SLICE_COL`.

    Range boundaries come from a sample, so the result is materialized to give every consumer the same slices.
    """
    return materialize(_range_partition(rows, [*keys, *order]))


def compute_slice_offsets(
    sliced_df: DataFrame, keys: Sequence[str], **aggregates: Running
) -> DataFrame:
    """For each slice that continues a group, return that group's aggregates over the preceding slices.

    Only the first group of a slice can be a continuation, so there is at most one row per slice.
    """
    partials_df = sliced_df.groupBy(*keys, SLICE_COL).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    slice_window = Window.partitionBy(*keys).orderBy(SLICE_COL)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = partials_df.select(
        *keys,
        SLICE_COL,
        lag(SLICE_COL).over(slice_window).alias("_previous_slice"),
        *(
            agg.aggregate(name).over(preceding_window).alias(name)
            for name, agg in aggregates.items()
        ),
    )
    return offsets_df.filter("_previous_slice IS NOT NULL").drop("_previous_slice")


def with_sliced_running_aggregates(
    sliced_df: DataFrame, keys: Sequence[str], order: Order, **aggregates: Running
) -> DataFrame:
    """Add running aggregates to the output of `partition_into_slices`, using one task per slice."""
    offset_aggregates = {f"_start_{name}": agg for name, agg in aggregates.items()}
    partitioned_df = sliced_df.repartitionById(
        get_shuffle_partitions(sliced_df.sparkSession), SLICE_COL
    )
    partials_df = partitioned_df.withColumns(
        {
            name: _running_window_expr(agg, [*keys, SLICE_COL], order)
            for name, agg in aggregates.items()
        }
    )
    merged_exprs = {
        name: agg.merge(col(f"_start_{name}"), col(name))
        for name, agg in aggregates.items()
    }
    return (
        _join_slice_offsets(
            partials_df,
            compute_slice_offsets(sliced_df, keys, **offset_aggregates),
            keys,
        )
        .withColumns(merged_exprs)
        .drop(*offset_aggregates)
    )


def _join_slice_offsets(
    rows: DataFrame, offsets_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    key_aliases = {name: f"_carried_{name}" for name in (*keys, SLICE_COL)}
    join_condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in key_aliases.items())
    )
    return rows.join(
        broadcast(offsets_df.withColumnsRenamed(key_aliases)), join_condition, "left"
    ).drop(*key_aliases.values())


def _range_partition(rows: DataFrame, order: Order) -> DataFrame:
    return rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *order
    ).withColumn(SLICE_COL, spark_partition_id())


def _running_window_expr(agg: Running, keys: Sequence[str], order: Order) -> Column:
    frame_end = Window.currentRow if agg.includes_current else -1
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return agg.aggregate(agg.value).over(window)

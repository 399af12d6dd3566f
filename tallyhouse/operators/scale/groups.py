"""Run several per-group transformations with a single shuffle.

Windows and aggregations need no shuffle if their input is partitioned by a subset of their keys, and
a union of co-partitioned tables preserves that partitioning. A join, however, reshuffles both sides by
all its keys; `join_in_place` returns the same rows without that shuffle. Hot groups are not
pre-partitioned, so each step distributes them by its own, finer-grained keys.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    inline_outer,
    lit,
    struct,
)

from tallyhouse.operators.scale.skew import HotKeys, find_hot_keys
from tallyhouse.runtime import materialize, get_shuffle_partitions

# A task sorts its partition up to this many times, so partitions are smaller than in a plain shuffle by this factor.
_SORTS_PER_TASK = 3
# Smaller partitions do not justify the overhead of a separate task and output file.
_MIN_ROWS_PER_TASK = 25_000

Join = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]


@dataclass(frozen=True)
class GroupPlan:
    """Partitioning plan: the hot keys too large for one task, and the task count for all other groups."""

    hot: HotKeys
    tasks: int

    def run(self, steps: Callable[..., DataFrame], *tables: DataFrame) -> DataFrame:
        """Return the result of `steps(hot, *tables)`, which must process each group independently.

        `steps` is first called with an empty `hot` and the non-hot groups, repartitioned by key. Any
        hot groups are passed in a second call, without repartitioning.
        """
        non_hot_dfs = (
            [df.filter(~self.hot.holds_row()) for df in tables] if self.hot else tables
        )
        partitioned_dfs = (
            df.repartition(self.tasks, *self.hot.keys) for df in non_hot_dfs
        )
        result_df = steps(HotKeys(self.hot.keys, {}), *partitioned_dfs)
        if not self.hot:
            return result_df
        return result_df.unionByName(
            steps(self.hot, *(df.filter(self.hot.holds_row()) for df in tables))
        )


def plan_groups(
    keys: Sequence[str], *tables: DataFrame, generated: str = "0"
) -> GroupPlan:
    """Build a plan from the combined group sizes of `tables`, in one pass over their keys.

    `generated` is a SQL aggregate expression for the number of additional rows the steps produce per group.
    """
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tables
    )
    sizes_df = materialize(
        combined_df.groupBy(*keys).agg(expr(f"count(*) + ({generated}) AS size"))
    )
    total_rows = sizes_df.agg(F.sum("size")).first()[0] or 1
    max_tasks = _SORTS_PER_TASK * get_shuffle_partitions(combined_df.sparkSession)
    hot = find_hot_keys(
        sizes_df.filter(col("size") > total_rows / max_tasks), keys, col("size")
    )
    return GroupPlan(hot, min(max_tasks, math.ceil(total_rows / _MIN_ROWS_PER_TASK)))


def choose_join(hot: HotKeys) -> Join:
    """Choose the join for steps that `GroupPlan.run` calls with `hot`. Spark can split a skewed join, but not a window."""
    return DataFrame.join if hot else join_in_place


def join_in_place(
    rows: DataFrame, partners: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Inner, left, semi or anti join to a table with few rows per key, using a window over the union of both."""
    left_cols = [*keys, *(name for name in rows.columns if name not in keys)]
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)

    def with_matches(
        right_value: Column, aggregate: Callable[[str], Column]
    ) -> DataFrame:
        right_df = partners.filter(keys_not_null).select(
            *keys, right_value.alias("_partner")
        )
        matches = aggregate("_partner").over(Window.partitionBy(*keys))
        return (
            rows.unionByName(right_df, allowMissingColumns=True)
            .withColumn("_found", matches)
            .filter("_partner IS NULL")
        )

    if how in ("left_semi", "left_anti"):
        return (
            with_matches(lit(True), count)
            .filter("_found > 0" if how == "left_semi" else "_found = 0")
            .select(*left_cols)
        )
    inline_fn = {"inner": inline, "left": inline_outer}[how]
    return with_matches(struct(*partners.drop(*keys).columns), collect_list).select(
        *left_cols, inline_fn("_found")
    )

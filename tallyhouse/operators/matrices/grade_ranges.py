"""Partition the profiles of large matrices into blocks by grade range and find candidate block pairs to compare.

Blocks are split in two level by level, as in a k-d tree, and each tracks its minimum and maximum grade per
criterion. A rival block that is strictly worse on some criterion dominates none of a block's profiles; one that is
at least as good on every criterion dominates them all. Either result also holds for all descendant blocks, so only
pairs with overlapping ranges are enumerated.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, map_from_entries

from tallyhouse.operators.scale.ordered import top_n_per_group
from tallyhouse.operators.scale.skew import salted_join
from tallyhouse.runtime import materialize

BLOCK = ["matrix_id", "block"]

# Maximum number of criteria per matrix with tracked ranges. Untracked criteria can only leave pairs unresolved.
_RANGED_CRITERIA = 64
# If a split by grade leaves a block with more than this fraction of its parent's weight, split it by hash next.
_POOR_CUT = 0.8


class BlockLayout(NamedTuple):
    """Profiles with their assigned `block`, unresolved (`block`, `rival`) pairs in `open_pairs`, and resolved results.

    Per block, `settled` holds the count of `dominators` all its profiles share outside `open_pairs` and their `best` rank.
    """

    profiles: DataFrame
    open_pairs: DataFrame
    settled: DataFrame


def lay_out(profiles: DataFrame, max_block_weight: int) -> BlockLayout:
    """Split blocks until each has a single profile or a total `weight` of at most `max_block_weight`."""
    assignments = _with_grade_vectors(profiles).selectExpr(
        "*", "'' AS block", "double('inf') AS parent_weight"
    )
    pairs = (
        profiles.select("matrix_id")
        .distinct()
        .selectExpr("*", "'' AS block", "'' AS rival")
    )
    settled = assignments.filter("false").selectExpr(
        *BLOCK, "copies AS dominators", "rank AS best"
    )
    while True:
        assignments = materialize(assignments)
        block_stats = materialize(_compute_block_stats(assignments, max_block_weight))
        candidate_pairs = materialize(_prune_block_pairs(pairs, block_stats))
        settled = settled.union(
            candidate_pairs.filter("certain").select(*settled.columns)
        ).groupBy(*BLOCK)
        settled = settled.agg(
            F.sum("dominators").alias("dominators"), F.min("best").alias("best")
        )
        open_pairs = candidate_pairs.filter("NOT certain")
        if block_stats.filter("size(halves) > 1").isEmpty():
            return BlockLayout(assignments, open_pairs.select(*BLOCK, "rival"), settled)
        pairs = open_pairs.withColumn("block", explode("halves")).withColumn(
            "rival", explode("rival_halves")
        )
        inherited = settled.join(
            block_stats.select(*BLOCK, "halves"), BLOCK
        ).withColumn("block", explode("halves"))
        pairs = pairs.select(*BLOCK, "rival")
        settled = materialize(inherited.drop("halves"))
        assignments = _split_blocks(assignments, block_stats)


def _with_grade_vectors(profiles: DataFrame) -> DataFrame:
    """Add `point`, the grade vector over the matrix's most used criteria, and `whole`, true if none were omitted."""
    usage = profiles.select(
        "matrix_id", explode("grades.criterion_id").alias("criterion_id")
    )
    usage = usage.groupBy("matrix_id", "criterion_id").count()
    top_criteria = top_n_per_group(
        usage, ["matrix_id"], [desc("count"), "criterion_id"], _RANGED_CRITERIA + 1, "n"
    )
    axes = top_criteria.groupBy("matrix_id").agg(
        expr(
            f"sort_array(collect_list(if(n <= {_RANGED_CRITERIA}, criterion_id, NULL))) AS axes"
        ),
        expr(f"count(*) <= {_RANGED_CRITERIA} AS whole"),
    )
    grade_map = explode(array(map_from_entries("grades")))
    with_axes = salted_join(profiles, axes, ["matrix_id"]).withColumn(
        "by_criterion", grade_map
    )
    return with_axes.selectExpr(
        *profiles.columns,
        "whole",
        "transform(axes, id -> ifnull(by_criterion[id], 0)) AS point",
    )


def _compute_block_stats(assignments: DataFrame, max_block_weight: int) -> DataFrame:
    """Compute each block's `ranges`, totals, child blocks (`halves`) and highest-variance split point (`cut`)."""
    by_axis = assignments.selectExpr(
        *BLOCK, "posexplode(point) AS (axis, grade)"
    ).groupBy(*BLOCK, "axis")
    by_axis = by_axis.agg(
        expr("struct(axis, min(grade) AS low, max(grade) AS high) AS range"),
        expr("struct(var_pop(grade) AS spread, axis, avg(grade) AS mean) AS cut"),
    )
    grade_stats = by_axis.groupBy(*BLOCK).agg(
        expr("sort_array(collect_list(range)) AS ranges"), F.max("cut").alias("cut")
    )
    needs_split_sql = f"sum(weight) > {max_block_weight} AND count(*) > 1"
    totals = assignments.groupBy(*BLOCK, "whole").agg(
        F.sum("weight").alias("block_weight"),
        F.sum("copies").alias("copies"),
        F.min("rank").alias("best"),
        F.min("total").alias("lowest_total"),
        F.max("total").alias("highest_total"),
        expr(
            f"if({needs_split_sql}, array(block || '0', block || '1'), array(block)) AS halves"
        ),
    )
    return totals.join(grade_stats, BLOCK)


def _prune_block_pairs(pairs: DataFrame, block_stats: DataFrame) -> DataFrame:
    """Keep the pairs in which a rival may dominate, flagged `certain` if every rival dominates every profile."""
    own_stats = block_stats.selectExpr(*BLOCK, "struct(*) AS own")
    rival_stats = block_stats.selectExpr(
        "matrix_id", "block AS rival", "struct(*) AS other"
    )

    def compare_bounds_sql(rival_bound: str, own_bound: str) -> str:
        return f"forall(own.ranges, range -> other.ranges[range.axis].{rival_bound} >= range.{own_bound})"

    pair_stats = pairs.join(own_stats, BLOCK).join(rival_stats, ["matrix_id", "rival"])
    return pair_stats.filter(
        f"other.highest_total > own.lowest_total AND {compare_bounds_sql('high', 'low')}"
    ).selectExpr(
        *BLOCK,
        "rival",
        f"own.whole AND other.lowest_total > own.highest_total AND {compare_bounds_sql('low', 'high')} AS certain",
        "other.copies AS dominators",
        "other.best",
        "own.halves",
        "other.halves AS rival_halves",
    )


def _split_blocks(assignments: DataFrame, block_stats: DataFrame) -> DataFrame:
    in_upper_half_sql = f"if(block_weight > {_POOR_CUT} * parent_weight, xxhash64(rank, block) > 0, point[cut.axis] > cut.mean)"
    reassigned = salted_join(
        assignments, block_stats.select(*BLOCK, "block_weight", "halves", "cut"), BLOCK
    ).withColumns(
        {
            "block": expr(
                f"if(size(halves) > 1, halves[int({in_upper_half_sql})], block)"
            ),
            "parent_weight": col("block_weight"),
        }
    )
    return reassigned.select(*assignments.columns)

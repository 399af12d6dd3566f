"""Pareto dominance: a choice is dominated if another is at least as good on every criterion and better on one."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, size

from tallyhouse.operators.matrices.grade_ranges import BLOCK, lay_out
from tallyhouse.operators.matrices.model import CHOICE_KEYS, CRITERION_KEYS, Matrices
from tallyhouse.operators.scale.skew import find_hot_keys, salted_join
from tallyhouse.runtime import materialize, get_shuffle_partitions

# Maximum grades per block. Each profile adds a fixed overhead, which also caps the profiles per block.
GRADES_PER_BLOCK = 131_072
_PROFILE_WEIGHT = 24
# Matrices up to this fraction of a block are compared using array expressions.
_SMALL_SHARE = 1 / 8

# Zero grades are not stored, so a rival's negative grades must be checked as well as the profile's own grades.
_COMPARE_WITHIN_FIELD = """
    filter(field, rival -> rival.total > own.total
        AND forall(own.grades, c -> ifnull(rival.by_criterion[c.criterion_id], 0) >= c.grade)
        AND forall(rival.grades, c -> c.grade > 0 OR c.grade >= ifnull(own.by_criterion[c.criterion_id], 0)))
"""


def compute_dominance(
    matrices: Matrices, block_size: int = GRADES_PER_BLOCK
) -> DataFrame:
    """Return each choice's dominator count and top-ranked dominator; `on_front` marks the Pareto front.

    Choices with identical grades are deduplicated into one profile. A small matrix's profiles are
    compared within a single row. A large matrix is split into blocks by grade range, and only block
    pairs that the ranges cannot resolve are compared, using a few bitset operations per criterion.
    Both paths are exact and produce one count per profile, so pairs of choices are never shuffled.
    """
    choices = materialize(_with_grades(matrices))
    hot = find_hot_keys(choices, ["matrix_id"], weight=size("grades") + 1)
    profiles = choices.groupBy("matrix_id", "grades", "total").agg(
        expr("min(struct(-total AS lag, position, choice_id)) AS rank"),
        count("*").alias("copies"),
    )
    profiles = profiles.withColumn("weight", size("grades") + _PROFILE_WEIGHT)
    size_flags = profiles.groupBy("matrix_id").agg(
        (F.sum("weight") <= block_size * _SMALL_SHARE).alias("small")
    )
    profiles = materialize(salted_join(profiles, size_flags, ["matrix_id"], hot=hot))
    dominated = _compare_small(profiles.filter("small"))
    if not (large_matrix_profiles := profiles.filter("NOT small")).isEmpty():
        dominated = dominated.union(_compare_large(large_matrix_profiles, block_size))
    dominated = dominated.join(
        profiles.select("matrix_id", "rank", "grades"), ["matrix_id", "rank"]
    )
    return salted_join(
        choices, dominated, ["matrix_id", "grades"], "left", hot
    ).selectExpr(
        *CHOICE_KEYS,
        "coalesce(dominators, 0) AS dominators",
        "dominators IS NULL AS on_front",
        "best.choice_id AS best_dominator",
    )


def _with_grades(matrices: Matrices) -> DataFrame:
    """Return each choice with its non-zero `grades` and their `total`."""
    nonzero_cells = matrices.cells.filter("grade <> 0").join(
        matrices.criteria, CRITERION_KEYS, "left_semi"
    )
    choice_grades = nonzero_cells.groupBy(*CHOICE_KEYS).agg(
        expr("sort_array(collect_list(struct(criterion_id, grade))) AS grades"),
        F.sum("grade").alias("total"),
    )
    graded = matrices.choices.join(choice_grades, CHOICE_KEYS, "left")
    return graded.selectExpr(
        *CHOICE_KEYS,
        "position",
        "coalesce(total, 0) AS total",
        "coalesce(grades, array()) AS grades",
    )


def _compare_small(profiles: DataFrame) -> DataFrame:
    """Return each dominated profile's `rank`, its number of `dominators` and the `best` rank among them."""
    profile_struct = (
        "struct(rank, total, copies, grades, map_from_entries(grades) AS by_criterion)"
    )
    profiles_by_matrix = profiles.groupBy("matrix_id").agg(
        expr(f"collect_list({profile_struct}) AS field")
    )
    dominance_expr = f"""aggregate({_COMPARE_WITHIN_FIELD}, struct(own.rank, 0L AS dominators, own.rank AS best),
        (so_far, rival) -> struct(
            so_far.rank, so_far.dominators + rival.copies AS dominators, least(so_far.best, rival.rank) AS best))"""
    return profiles_by_matrix.selectExpr(
        "matrix_id", f"inline(transform(field, own -> {dominance_expr}))"
    ).filter("dominators > 0")


def _compare_large(profiles: DataFrame, block_size: int) -> DataFrame:
    """Compute the same result as `_compare_small` block by block, joining grades only to unresolved block pairs."""
    layout = lay_out(profiles, block_size)
    resolved = layout.profiles.join(layout.settled, BLOCK).select(
        "matrix_id", "rank", "dominators", "best"
    )
    sorted_profiles = expr(
        "sort_array(collect_list(struct(rank, total, copies, grades))) AS profiles"
    )
    blocks = materialize(layout.profiles.groupBy(*BLOCK).agg(sorted_profiles))
    rival_blocks = blocks.selectExpr(
        "matrix_id", "block AS rival", "profiles AS rivals"
    )
    pairs = layout.open_pairs.join(blocks, BLOCK).join(
        rival_blocks, ["matrix_id", "rival"]
    )
    repartitioned = pairs.repartition(
        get_shuffle_partitions(blocks.sparkSession), *BLOCK, "rival"
    )
    compared = repartitioned.select("matrix_id", "profiles", "rivals").mapInArrow(
        _compare_blocks, resolved.schema
    )
    by_profile = compared.union(resolved).groupBy("matrix_id", "rank")
    return by_profile.agg(
        F.sum("dominators").alias("dominators"), F.min("best").alias("best")
    )


class _Block(NamedTuple):
    """Consecutive profiles in a batch starting at index `start`, with non-zero grades stored as parallel arrays."""

    start: int
    totals: np.ndarray
    copies: np.ndarray
    cell_owners: np.ndarray
    cell_criteria: np.ndarray
    cell_grades: np.ndarray

    def grades_for(self, criteria: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a dense array of all profiles' grades for each criterion."""
        order = np.argsort(self.cell_criteria)
        bounds = np.searchsorted(self.cell_criteria[order], criteria[1:])
        for cell_indices in np.split(order, bounds):
            grades = np.zeros_like(self.totals)
            grades[self.cell_owners[cell_indices] - self.start] = self.cell_grades[
                cell_indices
            ]
            yield grades


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed_blocks = pa.concat_arrays([batch["profiles"], batch["rivals"]])
        profiles = packed_blocks.flatten()
        blocks = _unpack_blocks(packed_blocks)
        results = np.concatenate(
            list(
                map(
                    _find_dominated_profiles, blocks[: len(batch)], blocks[len(batch) :]
                )
            )
        )
        dominated_indices, dominator_counts, best_dominator_indices = results.T
        columns = {
            "matrix_id": batch["matrix_id"].take(
                packed_blocks.value_parent_indices().take(dominated_indices)
            ),
            "rank": profiles.field("rank").take(dominated_indices),
            "dominators": dominator_counts,
            "best": profiles.field("rank").take(best_dominator_indices),
        }
        yield pa.record_batch(columns)


def _unpack_blocks(blocks: pa.ListArray) -> list[_Block]:
    profiles = blocks.flatten()
    offsets = blocks.offsets.to_numpy()
    cells = profiles.field("grades").flatten()
    profile_indices = profiles.field("grades").value_parent_indices()
    profile_arrays = [profiles.field("total"), profiles.field("copies")]
    cell_arrays = [
        profile_indices,
        cells.field("criterion_id").dictionary_encode().indices,
        cells.field("grade"),
    ]
    block_fields = [
        np.split(values.to_numpy(), offsets[1:-1]) for values in profile_arrays
    ]
    block_fields += [
        np.split(values.to_numpy(), np.searchsorted(profile_indices, offsets[1:-1]))
        for values in cell_arrays
    ]
    return list(map(_Block, offsets, *block_fields))


def _find_dominated_profiles(own: _Block, rivals: _Block) -> np.ndarray:
    """Return (profile index, dominator count, first dominator index) for each profile in `own` dominated by a rival."""
    criteria = np.union1d(own.cell_criteria, rivals.cell_criteria)
    dominator_bitsets = _greater_equal_bitsets(rivals.totals, own.totals + 1)
    for rival_grades, own_grades in zip(
        rivals.grades_for(criteria), own.grades_for(criteria), strict=True
    ):
        dominator_bitsets &= _greater_equal_bitsets(rival_grades, own_grades)
    dominated_indices = np.flatnonzero(dominator_bitsets.any(axis=1))
    dominator_mask = np.unpackbits(
        dominator_bitsets[dominated_indices], axis=1, count=len(rivals.totals)
    )
    dominator_counts = np.einsum("ij,j->i", dominator_mask, rivals.copies)
    return np.column_stack(
        [
            own.start + dominated_indices,
            dominator_counts,
            rivals.start + dominator_mask.argmax(axis=1),
        ]
    )


def _greater_equal_bitsets(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return one bitset per threshold, marking the values greater than or equal to it."""
    unique_thresholds, inverse_indices = np.unique(thresholds, return_inverse=True)
    return np.packbits(values >= unique_thresholds[:, None], axis=1)[inverse_indices]

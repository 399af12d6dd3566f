"""Integrity checks, ranking sensitivity analysis and choice statistics across matrices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
)

from tallyhouse.operators.matrices.model import (
    CHOICE_KEYS,
    CRITERION_KEYS,
    MAX_GRADE,
    MIN_GRADE,
    Matrices,
)
from tallyhouse.operators.matrices.scoring import MEDALS, rank_choices
from tallyhouse.operators.scale.ordered import top_n_per_group
from tallyhouse.operators.scale.skew import explode_range, find_hot_keys, salted_join
from tallyhouse.runtime import materialize

_INTEGRITY_CHECKS = [
    "orphan_cells",
    "missing_cells",
    "cleared_grades",
    "out_of_range",
    "repeated_names",
]


def audit_integrity(matrices: Matrices) -> DataFrame:
    """Count the integrity violations that distort each matrix's ranking.

    A matrix is `clean` if it has at least one choice, at least one criterion and no violations.
    """
    cells = matrices.cells.join(
        matrices.choices.selectExpr(*CHOICE_KEYS, "true AS has_choice"),
        CHOICE_KEYS,
        "left",
    ).join(
        matrices.criteria.selectExpr(*CRITERION_KEYS, "true AS has_criterion"),
        CRITERION_KEYS,
        "left",
    )
    has_valid_keys = "has_choice AND has_criterion"
    cell_counts = cells.groupBy("matrix_id").agg(
        count("*").alias("cells"),
        expr(f"count_if({has_valid_keys}) AS live_cells"),
        expr(f"count_if({has_valid_keys} AND grade IS NULL) AS cleared_grades"),
        expr(
            f"count_if({has_valid_keys} AND grade NOT BETWEEN {MIN_GRADE} AND {MAX_GRADE}) AS out_of_range"
        ),
    )
    choice_counts = matrices.choices.groupBy("matrix_id").agg(
        count("*").alias("choices")
    )
    criterion_counts = matrices.criteria.groupBy("matrix_id").agg(
        count("*").alias("criteria"), count_distinct("name").alias("names")
    )
    counts = (
        cell_counts.join(choice_counts, "matrix_id", "full")
        .join(criterion_counts, "matrix_id", "full")
        .fillna(0)
    )
    violations = counts.selectExpr(
        "*",
        "cells - live_cells AS orphan_cells",
        "choices * criteria - live_cells AS missing_cells",
        "criteria - names AS repeated_names",
    )
    is_clean = expr("choices > 0 AND criteria > 0") & (
        greatest(*_INTEGRITY_CHECKS) == 0
    )
    return violations.select(
        "matrix_id", "choices", "criteria", *_INTEGRITY_CHECKS, is_clean.alias("clean")
    )


def winner_sensitivity(matrices: Matrices) -> DataFrame:
    """Compute the winner and margin with each criterion left out; it is `decisive` if the winner changes.

    Choices without a cell for the criterion keep their totals, so only the top two of them
    matter, and those are among the first `cells + 2` ranks. This avoids building the dense matrix.
    """
    ranked = materialize(
        rank_choices(matrices).selectExpr(
            *CHOICE_KEYS, "position", "total", "bigint(rank)"
        )
    )
    matched_cells = matrices.cells.join(matrices.criteria, CRITERION_KEYS, "left_semi")
    graded = matched_cells.join(ranked, CHOICE_KEYS).select(
        *CRITERION_KEYS, "rank", "grade"
    )
    cell_counts = matrices.criteria.join(
        matrices.cells.groupBy(*CRITERION_KEYS).count(), CRITERION_KEYS, "left"
    )
    rank_ranges = cell_counts.selectExpr(
        *CRITERION_KEYS, "1L AS top", "coalesce(count, 0) + 2 AS depth"
    )
    top_ranks = explode_range(rank_ranges, "top", "depth", "rank")
    candidates = (
        graded.unionByName(top_ranks, allowMissingColumns=True)
        .groupBy(*CRITERION_KEYS, "rank")
        .agg(expr("coalesce(max(grade), 0) AS grade"))
        .join(ranked, ["matrix_id", "rank"])
        .withColumn("rest", expr("total - grade"))
    )
    top_two = top_n_per_group(
        candidates, CRITERION_KEYS, [desc("rest"), "position", "choice_id"], 2, "place"
    )
    outcomes = top_two.groupBy(*CRITERION_KEYS).agg(
        expr("min_by(choice_id, place) AS winner_without"),
        expr("max(rest) AS total_without"),
        expr("if(count(*) = 2, max(rest) - min(rest), NULL) AS margin_without"),
    )
    winners = ranked.filter("rank = 1").selectExpr("matrix_id", "choice_id AS winner")
    compared = outcomes.join(winners, "matrix_id").withColumn(
        "decisive", expr("winner <> winner_without")
    )
    return compared.select(
        *CRITERION_KEYS,
        "winner",
        "winner_without",
        "total_without",
        "margin_without",
        "decisive",
    )


def choice_leaderboard(matrices: Matrices) -> DataFrame:
    """Return entry count, medal counts, win rate and mean grade per choice name across eligible matrices.

    A matrix is eligible if it has at least two choices and one criterion.
    """
    multi_choice_matrices = (
        matrices.choices.groupBy("matrix_id")
        .count()
        .filter("count >= 2")
        .select("matrix_id")
    )
    hot = find_hot_keys(matrices.choices, ["matrix_id"])
    entries = salted_join(
        rank_choices(matrices).filter("criteria > 0"),
        multi_choice_matrices,
        ["matrix_id"],
        "left_semi",
        hot,
    )
    return entries.groupBy("name").agg(
        count("*").alias("entries"),
        count_distinct("matrix_id").alias("matrices"),
        *(count_if(col("medal") == medal).alias(medal) for medal in MEDALS),
        expr("count_if(rank = 1) / count(*) AS win_rate"),
        expr("sum(total) / sum(criteria) AS mean_grade"),
    )

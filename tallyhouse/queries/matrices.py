"""Queries on decision matrices."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import strengths
from tallyhouse.operators.matrices import analysis, dominance, edits, scoring
from tallyhouse.operators.matrices.model import (
    CELL_KEYS,
    ENTRY_KEYS,
    Matrices,
    aggregate_entry_grades,
)
from tallyhouse.plans import matrices as jobs
from tallyhouse.plans.matrices import load_matrices, read_committed_matrices
from tallyhouse.plans.predictions import fill_grades
from tallyhouse.runtime import new_scratch_path
from tallyhouse.sources.tables import load, table_path

GRID_COLUMNS = (
    *CELL_KEYS,
    "choice_name",
    "choice_position",
    "criterion_name",
    "criterion_position",
    "grade",
    "notes",
)


def dense_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every choice-criterion pair per matrix, with its display grade and scoring grade."""
    return scoring.dense_grid(load_matrices(spark, data_dir))


def rank_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each choice's total, average, rank and medal."""
    return scoring.rank_choices(load_matrices(spark, data_dir)).drop(
        "position", "criteria"
    )


def score_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each choice's score and rank, with its grades by criterion name."""
    return scoring.score_choices(load_matrices(spark, data_dir))


def pivot_by_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the scores to one row per choice."""
    return scoring.pivot_by_choice(load_matrices(spark, data_dir))


def pivot_by_criterion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the scores to one row per criterion."""
    return scoring.pivot_by_criterion(load_matrices(spark, data_dir))


def collect_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each matrix's notes by choice and by criterion."""
    return scoring.collect_notes(load_matrices(spark, data_dir))


def matrix_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each matrix for data quality issues that make its ranking unreliable."""
    return analysis.audit_integrity(load_matrices(spark, data_dir))


def dominated_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each matrix's Pareto front and the top-ranked dominator of each dominated choice."""
    return dominance.compute_dominance(load_matrices(spark, data_dir))


def winner_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each matrix's winner, leaving out one criterion at a time."""
    return analysis.winner_sensitivity(load_matrices(spark, data_dir))


def choice_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appearances, wins and medals per choice name."""
    return analysis.choice_leaderboard(load_matrices(spark, data_dir))


def choice_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Bradley-Terry strengths from pairwise comparisons of choices across all matrices."""
    return strengths.fit_choice_strengths(
        scoring.rank_choices(load_matrices(spark, data_dir))
    )


def predict_missing_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict grades for empty and held-out cells."""
    return fill_grades(spark, data_dir, new_scratch_path(spark, "grades")).read(
        "predictions"
    )


def replay_matrix_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full edit log and return each matrix's resulting grid."""
    return (
        read_committed_matrices(
            jobs.replay_edits(spark, *_get_job_paths(spark, data_dir))
        )
        .grid()
        .select(*GRID_COLUMNS)
    )


def decision_matrix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scores, medals and notes after replaying the full edit log."""
    return jobs.report_decisions(spark, *_get_job_paths(spark, data_dir)).read("report")


def upsert_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert grade and note edits and return the updated cell table."""
    return jobs.update_cells(spark, *_get_job_paths(spark, data_dir)).read(
        "matrix_cells"
    )


def extend_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the add edits and return all choices and criteria with an `added` flag and grade sum."""
    extended = aggregate_entry_grades(
        read_committed_matrices(
            jobs.extend_matrices(spark, *_get_job_paths(spark, data_dir))
        )
    )
    existing = (
        load_matrices(spark, data_dir)
        .entries()
        .selectExpr(*ENTRY_KEYS, "false AS added")
    )
    return (
        extended.join(existing, ENTRY_KEYS, "left")
        .fillna(True)
        .select(*ENTRY_KEYS, "name", "position", "added", "grade_sum")
    )


def prune_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delete edits and return the remaining choices and criteria with cell counts and grade sums."""
    return aggregate_entry_grades(
        read_committed_matrices(
            jobs.prune_matrices(spark, *_get_job_paths(spark, data_dir))
        )
    )


def add_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only `add_choice` edits and return choices and criteria with cell counts and grade sums."""
    return aggregate_entry_grades(
        edits.apply_edits(*_load_matrices_and_edits(spark, data_dir, "add_choice"))
    )


def add_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only `add_criterion` edits and return choices and criteria with cell counts and grade sums."""
    return aggregate_entry_grades(
        edits.apply_edits(*_load_matrices_and_edits(spark, data_dir, "add_criterion"))
    )


def delete_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only `delete_choice` edits and return choices and criteria with cell counts and grade sums."""
    return aggregate_entry_grades(
        edits.prune_matrices(
            *_load_matrices_and_edits(spark, data_dir, "delete_choice")
        )
    )


def delete_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only `delete_criterion` edits and return choices and criteria with cell counts and grade sums."""
    return aggregate_entry_grades(
        edits.prune_matrices(
            *_load_matrices_and_edits(spark, data_dir, "delete_criterion")
        )
    )


def move_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only move edits and return the choices with their updated positions."""
    return edits.apply_edits(
        *_load_matrices_and_edits(spark, data_dir, *edits.MOVE_OPS)
    ).choices


def _get_job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    """Return the edit log path, the matrix input directory and a new scratch output path."""
    return (
        table_path(data_dir, "matrix_edits"),
        data_dir,
        new_scratch_path(spark, "matrices"),
    )


def _load_matrices_and_edits(
    spark: SparkSession, data_dir: str, *ops: str
) -> tuple[Matrices, DataFrame]:
    return load_matrices(spark, data_dir), edits.filter_edits_by_op(
        load(spark, data_dir, "matrix_edits"), *ops
    )

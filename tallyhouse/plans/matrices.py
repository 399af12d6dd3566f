"""Jobs that edit and score decision matrices.

`matrices` is a directory with the tables `matrix_choices`, `matrix_criteria` and `matrix_cells`. Later
runs resume from the tables in `output`, and skip the edits recorded in its `applied_edits` table.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.matrices import edits as editor
from tallyhouse.operators.matrices.model import TABLE_KEYS, Matrices
from tallyhouse.operators.matrices.scoring import decision_report
from tallyhouse.schemas import MATRIX_EDITS
from tallyhouse.sources.store import Append, Store
from tallyhouse.sources.tables import load, read_table


def load_matrices(spark: SparkSession, matrices: str) -> Matrices:
    """Load the matrix tables from a data directory."""
    return Matrices(*(load(spark, matrices, table) for table in TABLE_KEYS))


def read_committed_matrices(store: Store) -> Matrices:
    """Read the matrix tables that a job has committed to the store."""
    return Matrices(*(store.read(table) for table in TABLE_KEYS))


def replay_edits(spark: SparkSession, edits: str, matrices: str, output: str) -> Store:
    """Apply edits of all types in log order and commit the three tables atomically."""
    store, new_edits_df = _open_store_with_new_edits(
        spark, edits, output, *editor.ALL_OPS
    )
    return _commit_edits(
        store,
        new_edits_df,
        editor.apply_edits(_load_current_matrices(store, matrices), new_edits_df),
    )


def extend_matrices(
    spark: SparkSession, edits: str, matrices: str, output: str
) -> Store:
    """Apply only the edits that add choices and criteria."""
    store, new_edits_df = _open_store_with_new_edits(
        spark, edits, output, *editor.ADD_OPS
    )
    return _commit_edits(
        store,
        new_edits_df,
        editor.extend_matrices(_load_current_matrices(store, matrices), new_edits_df),
    )


def prune_matrices(
    spark: SparkSession, edits: str, matrices: str, output: str
) -> Store:
    """Apply only the edits that delete choices and criteria."""
    store, new_edits_df = _open_store_with_new_edits(
        spark, edits, output, *editor.DELETE_OPS
    )
    return _commit_edits(
        store,
        new_edits_df,
        editor.prune_matrices(_load_current_matrices(store, matrices), new_edits_df),
    )


def update_cells(spark: SparkSession, edits: str, matrices: str, output: str) -> Store:
    """Apply only the grade and note edits, and commit the cell table. The choice and criteria tables need not exist."""
    store, new_edits_df = _open_store_with_new_edits(
        spark, edits, output, *editor.CELL_OPS
    )
    cells_df = editor.upsert_cells(
        _load_current_table(store, matrices, "matrix_cells"), new_edits_df
    )
    store.commit(
        {
            "matrix_cells": cells_df,
            "applied_edits": _build_applied_edits_append(new_edits_df),
        }
    )
    return store


def report_decisions(
    spark: SparkSession, edits: str, matrices: str, output: str
) -> Store:
    """Apply all edits, then overwrite `report` with every choice's score, rank, medal and notes."""
    store = replay_edits(spark, edits, matrices, output)
    # The replay has just dropped all orphan cells.
    store.commit(
        {"report": decision_report(read_committed_matrices(store), has_orphans=False)}
    )
    return store


def _open_store_with_new_edits(
    spark: SparkSession, edits: str, output: str, *ops: str
) -> tuple[Store, DataFrame]:
    store = Store(spark, output)
    filtered_edits_df = editor.filter_edits_by_op(
        read_table(spark, edits, MATRIX_EDITS), *ops
    )
    return store, store.unseen("applied_edits", filtered_edits_df, ["seq"])


def _load_current_table(store: Store, matrices: str, table: str) -> DataFrame:
    return store.read(table) if table in store else load(store.spark, matrices, table)


def _load_current_matrices(store: Store, matrices: str) -> Matrices:
    return Matrices(
        *(_load_current_table(store, matrices, table) for table in TABLE_KEYS)
    )


def _commit_edits(store: Store, edits: DataFrame, updated_matrices: Matrices) -> Store:
    store.commit(
        {
            **updated_matrices.tables(),
            "applied_edits": _build_applied_edits_append(edits),
        }
    )
    return store


def _build_applied_edits_append(edits: DataFrame) -> Append:
    return Append(edits.select("seq").distinct())

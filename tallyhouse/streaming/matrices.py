"""Streaming jobs for matrix edits. Each batch reads only the buckets of the affected matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from tallyhouse.functions.times import log_order_key
from tallyhouse.operators.matrices.edits import (
    ALL_OPS,
    apply_edits,
    filter_edits_by_op,
    upsert_cells,
)
from tallyhouse.operators.matrices.model import (
    CELL_KEYS,
    CHOICE_KEYS,
    TABLE_KEYS,
    Matrices,
    filter_by_matrix_ids,
)
from tallyhouse.operators.matrices.scoring import rank_choices
from tallyhouse.plans.matrices import load_matrices
from tallyhouse.runtime import materialize
from tallyhouse.schemas import MATRIX_EDITS
from tallyhouse.sources.store import KeyedOverwrite, Store, Upsert
from tallyhouse.sources.tables import read_stream
from tallyhouse.streaming.runner import (
    DEFAULT_OPTIONS,
    Batch,
    OrderedJob,
    OrderedOptions,
    StreamOptions,
    run_ordered_stream,
    run_stream,
)


def run_editor(
    spark: SparkSession,
    edits: str,
    matrices: str,
    output: str,
    checkpoint: str,
    options: OrderedOptions,
) -> Store:
    """Maintain the choice, criterion and cell tables by applying all edit types in log order."""
    store = Store(spark, output)
    if "matrix_cells" not in store:
        store.commit(
            _to_keyed_overwrites(load_matrices(spark, matrices).without_orphans())
        )

    def process_batch(batch: Batch) -> None:
        affected = _materialize_matrices(_read_affected_matrices(store, batch.rows))
        before = affected.tables()
        after = _materialize_matrices(apply_edits(affected, batch.rows)).tables()
        batch.commit(
            {
                table: Upsert.between(before[table], after[table], key)
                for table, key in TABLE_KEYS.items()
            }
        )

    job = OrderedJob(process_batch, lambda df: filter_edits_by_op(df, *ALL_OPS))
    run_ordered_stream(
        read_stream(spark, edits, MATRIX_EDITS, options.files_per_batch),
        store,
        checkpoint,
        options,
        job,
    )
    return store


def track_rankings(
    spark: SparkSession,
    edits: str,
    matrices: str,
    output: str,
    checkpoint: str,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> Store:
    """Maintain `rankings` as grade edits arrive, leaving the stored choices and criteria unchanged.

    `last_edits` holds each cell's latest edit in log order. A late-arriving older edit never
    overwrites it, so no watermark is needed.
    """
    store = Store(spark, output)
    if "rankings" not in store:
        initial = load_matrices(spark, matrices)
        store.commit(
            {
                **_to_keyed_overwrites(initial),
                "rankings": KeyedOverwrite(_compute_rankings(initial), CHOICE_KEYS),
            }
        )

    def process_batch(batch: Batch) -> None:
        all_edits_df = batch.rows
        if "last_edits" in store:
            all_edits_df = all_edits_df.unionByName(
                filter_by_matrix_ids(
                    store.read("last_edits", near=batch.rows), batch.rows
                )
            )
        latest_df = materialize(_get_latest_cell_edits(all_edits_df))
        affected = _read_affected_matrices(store, batch.rows)
        updated = Matrices(
            affected.choices, affected.criteria, upsert_cells(affected.cells, latest_df)
        )
        new_edits_df = latest_df.join(
            batch.rows.select("seq").distinct(), "seq", "left_semi"
        )
        batch.commit(
            {
                "last_edits": Upsert(new_edits_df, CELL_KEYS),
                "rankings": Upsert(_compute_rankings(updated), CHOICE_KEYS),
            }
        )

    edits_df = read_stream(spark, edits, MATRIX_EDITS, options.files_per_batch)
    run_stream(
        filter_edits_by_op(edits_df, "set_grade").dropna(subset=CELL_KEYS),
        store,
        checkpoint,
        options,
        process_batch,
    )
    return store


def _to_keyed_overwrites(matrices: Matrices) -> dict[str, KeyedOverwrite]:
    return {
        table: KeyedOverwrite(df, TABLE_KEYS[table])
        for table, df in matrices.tables().items()
    }


def _read_affected_matrices(store: Store, edits: DataFrame) -> Matrices:
    return Matrices(*(store.read(table, near=edits) for table in TABLE_KEYS)).named_in(
        edits
    )


def _materialize_matrices(matrices: Matrices) -> Matrices:
    return Matrices(*map(materialize, matrices.tables().values()))


def _get_latest_cell_edits(edits: DataFrame) -> DataFrame:
    return (
        edits.groupBy(*CELL_KEYS)
        .agg(max_by(struct(*edits.columns), log_order_key()).alias("last"))
        .select("last.*")
    )


def _compute_rankings(matrices: Matrices) -> DataFrame:
    return rank_choices(matrices).select(
        *CHOICE_KEYS, "total", "average", "rank", "medal"
    )

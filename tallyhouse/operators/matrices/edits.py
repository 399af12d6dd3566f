"""Apply the editor's edit log to the matrices.

Most edits need no sequential replay: an entry's existence depends only on the edits that reference
it, a list's length is a running sum, and cells are last-write-wins. Only moves, which reference a
position instead of a choice id, are replayed in order; see `reordering`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from tallyhouse.operators.matrices.model import (
    CELL_KEYS,
    CHOICE_KEYS,
    CRITERION_KEYS,
    DEFAULT_GRADE,
    ENTRY_KEYS,
    MATRIX_KEYS,
    Matrices,
    pair_count_sql,
)
from tallyhouse.operators.matrices.reordering import (
    LIST,
    STEPS_PER_PASS,
    reorder_entries,
)
from tallyhouse.operators.scale.groups import GroupPlan, choose_join, plan_groups
from tallyhouse.operators.scale.ordered import (
    with_row_number,
    with_running_aggregates,
    running_count,
    running_max,
    running_sum,
)
from tallyhouse.operators.scale.skew import HotKeys, tiled_join
from tallyhouse.runtime import materialize
from tallyhouse.schemas import LOG_ORDER

ADD_OPS = ("add_choice", "add_criterion")
DELETE_OPS = ("delete_choice", "delete_criterion")
MOVE_OPS = ("move_up", "move_down")
CELL_OPS = ("set_grade", "set_notes")
ALL_OPS = (*ADD_OPS, *DELETE_OPS, *MOVE_OPS, *CELL_OPS)

# A new entry is named with its list's prefix and the list's new length.
NEW_CHOICE_PREFIX = "Choice "
NEW_CRITERION_PREFIX = "Criteria "


def filter_edits_by_op(edits: DataFrame, *ops: str) -> DataFrame:
    """Return the edits whose `op` is one of `ops`."""
    return edits.filter(col("op").isin(*ops))


def apply_edits(
    matrices: Matrices, edits: DataFrame, steps_per_pass: int = STEPS_PER_PASS
) -> Matrices:
    """Apply all edits in log order, returning matrices with contiguous positions and no orphan cells.

    An add appends an id that is not present and creates its default cells; a delete removes an entry
    and its cells; a move swaps adjacent choices. Edits without a valid target are no-ops. Use
    `filter_edits_by_op` on the log to apply only some operations.
    """
    return _apply_edit_log(matrices, edits, steps_per_pass, keep_orphans=False)


def extend_matrices(matrices: Matrices, edits: DataFrame) -> Matrices:
    """Apply only the adds. Stored cells, including orphans, are kept unless a new entry's default cell overwrites them."""
    return _apply_edit_log(
        matrices, filter_edits_by_op(edits, *ADD_OPS), STEPS_PER_PASS, keep_orphans=True
    )


def upsert_cells(cells: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert grade and note edits into the cells. The last write to each field wins, even if it is null."""
    return _merge_cell_updates(cells, _extract_cell_updates(edits))


def prune_matrices(matrices: Matrices, edits: DataFrame) -> Matrices:
    """Apply only the deletes, which are order-independent, and renumber the remaining positions.

    Deletes cascade to cells only from stored entries, so existing orphan cells may remain.
    """
    delete_keys = (
        _extract_entry_edits(filter_edits_by_op(edits, *DELETE_OPS))
        .select(*ENTRY_KEYS)
        .distinct()
    )
    remaining = with_row_number(
        matrices.entries().join(delete_keys, ENTRY_KEYS, "left_anti"),
        LIST,
        ["position", "entry_id"],
        "place",
    )
    deleted = Matrices.from_entries(
        matrices.entries().join(delete_keys, ENTRY_KEYS, "left_semi"), matrices.cells
    )
    cells = matrices.cells.join(deleted.choices, CHOICE_KEYS, "left_anti").join(
        deleted.criteria, CRITERION_KEYS, "left_anti"
    )
    entries = materialize(remaining.withColumn("position", col("place") - 1))
    return Matrices.from_entries(entries, cells.select(*matrices.cells.columns))


def _apply_edit_log(
    matrices: Matrices, edits: DataFrame, steps_per_pass: int, keep_orphans: bool
) -> Matrices:
    def build_final_cells(
        hot: HotKeys, entries: DataFrame, cells: DataFrame, updates: DataFrame
    ) -> DataFrame:
        updated = Matrices.from_entries(entries, _merge_cell_updates(cells, updates))
        return (
            updated if keep_orphans else updated.without_orphans(choose_join(hot))
        ).cells

    list_plan = plan_groups(
        MATRIX_KEYS,
        matrices.entries(),
        filter_edits_by_op(edits, *ADD_OPS, *DELETE_OPS, *MOVE_OPS),
    )
    entries = reorder_entries(
        _build_entry_timeline(matrices, edits, list_plan), list_plan, steps_per_pass
    )
    updates = _extract_cell_updates(edits)
    new_pair_count_sql = f"{pair_count_sql()} - {pair_count_sql('seq IS NULL')}"
    grid_plan = plan_groups(
        MATRIX_KEYS, entries, matrices.cells, updates, generated=new_pair_count_sql
    )
    cells = grid_plan.run(
        build_final_cells,
        entries,
        matrices.cells,
        updates.unionByName(_build_default_cells(entries)),
    )
    return Matrices.from_entries(entries, cells)


def _extract_entry_edits(edits: DataFrame) -> DataFrame:
    entry_edits = filter_edits_by_op(edits, *ADD_OPS, *DELETE_OPS).selectExpr(
        "matrix_id",
        "substring_index(op, '_', -1) AS axis",
        "if(endswith(op, 'choice'), choice_id, criterion_id) AS entry_id",
        "ts",
        "seq",
        "if(startswith(op, 'add'), 1, -1) AS growth",
    )
    return entry_edits.filter("entry_id IS NOT NULL").distinct()


def _build_entry_timeline(
    matrices: Matrices, edits: DataFrame, list_plan: GroupPlan
) -> DataFrame:
    """Build the `reorder_entries` timeline from stored entries and the adds, deletes and moves that take effect.

    Stored entries are treated as adds that precede the log. An add and its matching delete share a `life`.
    """
    moves = filter_edits_by_op(edits, *MOVE_OPS).selectExpr(
        "matrix_id",
        "'choice' AS axis",
        "ts",
        "seq",
        "0 AS growth",
        "bigint(position) - int(op = 'move_up') AS upper",
    )
    return list_plan.run(
        _filter_effective_edits,
        matrices.entries(),
        _extract_entry_edits(edits),
        moves.filter("upper >= 0").distinct(),
    )


def _filter_effective_edits(
    hot: HotKeys, stored: DataFrame, entry_edits: DataFrame, moves: DataFrame
) -> DataFrame:
    entry_history = with_running_aggregates(
        stored.withColumn("growth", lit(1)).unionByName(
            entry_edits, allowMissingColumns=True
        ),
        ENTRY_KEYS,
        LOG_ORDER,
        # Entries of a hot matrix are rarely hot keys themselves, so detect skew again at the entry level.
        None if hot else hot,
        previous=running_max(struct("ts", "seq", "growth")).before(),
        life=running_count(expr("growth < 0")).before(),
    )
    effective_edits = entry_history.filter(
        "growth <> coalesce(previous.growth, -1)"
    ).drop("previous")
    timeline = with_running_aggregates(
        effective_edits.unionByName(moves, allowMissingColumns=True),
        LIST,
        [*LOG_ORDER, "position", "entry_id"],
        hot,
        length=running_sum("growth"),
        place=running_count(expr("growth > 0")).before(),
        step=running_count(expr("growth <= 0")).before(),
        run=running_count(expr("growth < 0")).before(),
    )
    prefix = when(col("axis") == "choice", NEW_CHOICE_PREFIX).otherwise(
        NEW_CRITERION_PREFIX
    )
    with_names = timeline.withColumn(
        "name", coalesce("name", concat(prefix, col("length").cast("string")))
    )
    return with_names.filter("upper IS NULL OR upper + 1 < length").drop(
        "position", "length"
    )


def _build_default_cells(entries: DataFrame) -> DataFrame:
    """Build a default cell for each choice-criterion pair with a new entry, timestamped with the later add."""

    def select_axis(axis: str) -> DataFrame:
        added_at_sql = f"if(seq IS NULL, NULL, struct(ts, seq)) AS {axis}_born"
        return entries.filter(col("axis") == axis).selectExpr(
            "matrix_id", f"entry_id AS {axis}_id", added_at_sql
        )

    # New choices join to all criteria; stored choices join only to new criteria.
    choices = select_axis("choice").withColumn(
        "new_choice", col("choice_born").isNotNull()
    )
    join_flags = expr("if(criterion_born IS NULL, array(true), array(true, false))")
    criteria = select_axis("criterion").withColumn("new_choice", explode(join_flags))
    pairs = tiled_join(choices, criteria, ["matrix_id", "new_choice"])
    return pairs.withColumn("at", greatest("choice_born", "criterion_born")).selectExpr(
        *CELL_KEYS,
        "at.*",
        "true AS sets_grade",
        "true AS sets_notes",
        f"{DEFAULT_GRADE} AS grade",
        "'' AS notes",
    )


def _extract_cell_updates(edits: DataFrame) -> DataFrame:
    """Return the grade and note edits, with flags for the field that each one sets."""
    cell_edits = filter_edits_by_op(edits, *CELL_OPS).dropna(subset=CELL_KEYS)
    return cell_edits.selectExpr(
        *CELL_KEYS,
        "ts",
        "seq",
        "op = 'set_grade' AS sets_grade",
        "op = 'set_notes' AS sets_notes",
        "grade",
        "notes",
    )


def _merge_cell_updates(cells: DataFrame, updates: DataFrame) -> DataFrame:
    null_version_sql = "CAST(NULL AS struct<ts: timestamp, seq: bigint>) AS at"
    stored = cells.selectExpr(
        *CELL_KEYS,
        *(
            f"struct({null_version_sql}, {field} AS value) AS {field}"
            for field in ("grade", "notes")
        ),
    )
    update_exprs = (
        f"if(sets_{field}, struct(struct(ts, seq) AS at, {field} AS value), NULL) AS {field}"
        for field in ("grade", "notes")
    )
    versions_by_cell = stored.unionByName(
        updates.selectExpr(*CELL_KEYS, *update_exprs)
    ).groupBy(*CELL_KEYS)
    return versions_by_cell.agg(
        expr("max(grade).value AS grade"), expr("max(notes).value AS notes")
    )

"""Compute scores, ranks and score table views. A missing cell or a null grade scores 0."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    try_element_at,
)

from tallyhouse.operators.matrices.model import (
    CELL_KEYS,
    CHOICE_KEYS,
    CRITERION_KEYS,
    DEFAULT_GRADE,
    ENTRY_KEYS,
    MATRIX_KEYS,
    Matrices,
)
from tallyhouse.operators.scale.groups import Join, choose_join, plan_groups
from tallyhouse.operators.scale.ordered import with_row_number
from tallyhouse.operators.scale.skew import HotKeys, find_hot_keys, salted_join

MEDALS = ("gold", "silver", "bronze")

_HAS_NOTE = "notes <> ''"


def dense_grid(matrices: Matrices) -> DataFrame:
    """Return the dense grid with both the grade shown in the editor and the grade used for scoring."""
    return matrices.grid().selectExpr(
        *CELL_KEYS,
        "choice_name",
        "criterion_name",
        "has_cell",
        f"if(has_cell, grade, {DEFAULT_GRADE}) AS shown_grade",
        "coalesce(grade, 0) AS scored_grade",
        "coalesce(notes, '') AS notes",
    )


def rank_choices(matrices: Matrices, has_orphans: bool = True) -> DataFrame:
    """Return each choice with its `total`, its `average` over all `criteria` of its matrix, its `rank` and `medal`.

    Ties are broken by list position. Only stored cells are read; the dense grid is never built. If the cells
    are known to have no orphans, `has_orphans=False` skips the criteria join so they are summed before any shuffle.
    """
    hot = find_hot_keys(matrices.choices, ["matrix_id"])
    cells = (
        matrices.cells.join(matrices.criteria, CRITERION_KEYS, "left_semi")
        if has_orphans
        else matrices.cells
    )
    totals = matrices.choices.join(
        cells.groupBy(*CHOICE_KEYS).agg(F.sum("grade").alias("total")),
        CHOICE_KEYS,
        "left",
    )
    criteria_counts = matrices.criteria.groupBy("matrix_id").agg(
        count("*").alias("criteria")
    )
    scored = salted_join(totals, criteria_counts, ["matrix_id"], "left", hot).fillna(
        0, ["total", "criteria"]
    )
    ranked = with_row_number(
        scored, ["matrix_id"], [desc("total"), "position", "choice_id"], "rank", hot
    )
    rank = col("rank").cast("int")
    return ranked.select(
        *CHOICE_KEYS,
        "name",
        "position",
        "criteria",
        "total",
        # Round half up after multiplying in double precision, so 41 / 40 gives 1.02 where `round` gives 1.03.
        expr("floor(try_divide(total, criteria) * 100 + 0.5D) / 100 AS average"),
        rank.alias("rank"),
        try_element_at(lit(list(MEDALS)), rank).alias("medal"),
    )


def score_choices(matrices: Matrices) -> DataFrame:
    """Rank the choices with `rank_choices` and add their `scores` by criterion name.

    If criteria share a name, only the last in the list appears in `scores`, but all count towards the total.
    """
    deduped_criteria = matrices.criteria.groupBy("matrix_id", "name").agg(
        expr("max(struct(position, criterion_id)) AS last")
    )
    grid = Matrices(
        matrices.choices,
        deduped_criteria.select("matrix_id", "name", "last.*"),
        matrices.cells,
    ).grid()
    scores = grid.groupBy(*CHOICE_KEYS).agg(
        _collect_sorted("criterion_name AS name", "coalesce(grade, 0) AS grade").alias(
            "scores"
        )
    )
    scored = rank_choices(matrices).join(scores, CHOICE_KEYS, "left")
    return scored.select(
        *CHOICE_KEYS,
        "name",
        "total",
        "average",
        _coalesce_to_empty_array("scores", "scores"),
        "rank",
        "medal",
    )


def pivot_by_choice(matrices: Matrices) -> DataFrame:
    """Pivot to one row per choice. Matrices differ in width, so headers and grades are arrays in criterion order."""
    pivoted = rank_choices(matrices).join(
        _across(matrices, CHOICE_KEYS, "criterion"), CHOICE_KEYS, "left"
    )
    return pivoted.select(
        *CHOICE_KEYS,
        "name",
        "rank",
        *_pivot_array_columns("criterion"),
        "total",
        "average",
    )


def pivot_by_criterion(matrices: Matrices) -> DataFrame:
    """Pivot to one row per criterion, with headers and grades as arrays ordered by choice position."""
    pivoted = matrices.criteria.join(
        _across(matrices, CRITERION_KEYS, "choice"), CRITERION_KEYS, "left"
    )
    return pivoted.select(
        *CRITERION_KEYS, "name", "position", *_pivot_array_columns("choice")
    )


def collect_notes(matrices: Matrices) -> DataFrame:
    """Return each choice and criterion with its `notes`, formatted as `name: note` and ordered by the other axis."""
    entry_notes = _collect_axis_notes(matrices, "choice", "criterion").union(
        _collect_axis_notes(matrices, "criterion", "choice")
    )
    return (
        matrices.entries()
        .join(entry_notes, ENTRY_KEYS, "left")
        .select(*ENTRY_KEYS, "name", _coalesce_to_empty_array("notes", "notes"))
    )


def decision_report(matrices: Matrices, has_orphans: bool = True) -> DataFrame:
    """Return each choice with its score, rank, medal and notes. See `rank_choices` for `has_orphans`."""

    def with_notes(hot: HotKeys, ranked: DataFrame, *tables: DataFrame) -> DataFrame:
        join = choose_join(hot)
        notes = _collect_axis_notes(Matrices(*tables), "choice", "criterion", join)
        return join(
            ranked,
            notes.selectExpr("matrix_id", "entry_id AS choice_id", "notes"),
            CHOICE_KEYS,
            "left",
        )

    note_tables = matrices.choices, matrices.criteria, matrices.cells.filter(_HAS_NOTE)
    report = plan_groups(MATRIX_KEYS, *note_tables).run(
        with_notes, rank_choices(matrices, has_orphans), *note_tables
    )
    return report.select(
        *CHOICE_KEYS,
        "name",
        "position",
        "total",
        "average",
        "rank",
        "medal",
        _coalesce_to_empty_array("notes", "notes"),
    )


def _collect_sorted(*fields: str) -> Column:
    return expr(f"sort_array(collect_list(struct({', '.join(fields)})))")


def _coalesce_to_empty_array(array_col: str, alias: str) -> Column:
    return coalesce(array_col, array()).alias(alias)


def _across(matrices: Matrices, row_keys: list[str], pivot_axis: str) -> DataFrame:
    cells = _collect_sorted(
        f"{pivot_axis}_position",
        f"{pivot_axis}_id AS id",
        f"{pivot_axis}_name AS name",
        "coalesce(grade, 0) AS grade",
    )
    return matrices.grid().groupBy(*row_keys).agg(cells.alias("across"))


def _pivot_array_columns(pivot_axis: str) -> list[Column]:
    return [
        _coalesce_to_empty_array("across.id", f"{pivot_axis}_ids"),
        _coalesce_to_empty_array("across.name", f"{pivot_axis}_names"),
        _coalesce_to_empty_array("across.grade", "grades"),
    ]


def _collect_axis_notes(
    matrices: Matrices, axis: str, other_axis: str, join: Join = DataFrame.join
) -> DataFrame:
    note_cells = matrices.cells.filter(_HAS_NOTE)
    for labels, join_keys in (
        (matrices.labelled_criteria(), CRITERION_KEYS),
        (matrices.labelled_choices(), CHOICE_KEYS),
    ):
        note_cells = join(note_cells, labels.drop(f"{axis}_name"), join_keys, "inner")
    notes = _collect_sorted(
        f"{other_axis}_position",
        f"{other_axis}_id",
        f"concat({other_axis}_name, ': ', notes) AS note",
    )["note"]
    entry_notes = note_cells.groupBy("matrix_id", f"{axis}_id").agg(
        notes.alias("notes")
    )
    return entry_notes.selectExpr(
        "matrix_id", f"'{axis}' AS axis", f"{axis}_id AS entry_id", "notes"
    )

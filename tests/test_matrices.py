"""Test matrix scoring and editing against hand-computed cases and reference implementations."""

from collections import defaultdict
from itertools import permutations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.models.strengths import fit_choice_strengths
from tallyhouse.operators.matrices import (
    dominance,
    edits,
    grade_ranges,
    reordering,
    scoring,
)
from tallyhouse.operators.matrices.model import TABLE_KEYS, Matrices
from tallyhouse.plans.matrices import load_matrices
from tallyhouse.queries import matrices as queries
from tallyhouse.queries import matrices_sql
from tallyhouse.runtime import materialize
from tallyhouse.schemas import MATRIX_EDITS, TABLES
from tests import odd_tables
from tests.helpers import (
    assert_same_rows,
    at,
    make_df,
    read_rows,
    records,
    run_sql,
    to_sorted_tuples,
    write_data_dir,
)
from tests.one_at_a_time import build_edited_grid


def make_matrices(spark, tables: dict[str, list[dict]]) -> Matrices:
    return Matrices(
        *(make_df(spark, tables[name], TABLES[name]) for name in TABLE_KEYS)
    )


def make_single_matrix(spark, grades: dict[str, list[int | None]]) -> Matrices:
    """Build a matrix from one row of grades per choice, omitting cells whose grade is None."""
    num_criteria = len(next(iter(grades.values())))
    choices = [
        {"choice_id": name, "name": name, "position": pos}
        for pos, name in enumerate(grades)
    ]
    criteria = [
        {"criterion_id": str(pos), "name": f"k{pos}", "position": pos}
        for pos in range(num_criteria)
    ]
    cells = [
        {"choice_id": name, "criterion_id": str(pos), "grade": grade}
        for name, row in grades.items()
        for pos, grade in enumerate(row)
        if grade is not None
    ]
    tables = zip(TABLE_KEYS, (choices, criteria, cells), strict=True)
    return make_matrices(
        spark,
        {table: [{"matrix_id": "m", **row} for row in rows] for table, rows in tables},
    )


@pytest.fixture
def faulty(spark) -> Matrices:
    """Matrix tables with null keys, null text, duplicate IDs and orphaned rows."""
    table_rows = (
        [
            ("m", "a", "A", 0),
            ("m", "a", "A", 0),
            ("m", None, "N", 1),
            ("m", "b", "B", 2),
            (None, "a", "X", 0),
        ],
        [
            ("m", "k", "K", 0),
            ("m", "j", None, 1),
            (None, "k", "Y", 0),
            ("bare", "k", "K", 0),
        ],
        [
            ("m", "a", "k", 1, "one"),
            ("m", "a", "k", 2, None),
            ("m", None, "k", 3, "lost"),
            ("m", "b", None, 4, ""),
            ("m", "b", "j", None, "two"),
            (None, "a", "k", 6, "lost"),
            ("m", "x", "k", 7, ""),
            ("m", "b", "x", 8, "x"),
        ],
    )
    tables = {
        name: [dict(zip(TABLES[name].names, row)) for row in rows]
        for name, rows in zip(TABLE_KEYS, table_rows)
    }
    return make_matrices(spark, tables)


def test_grid_preserves_duplicate_ids_and_does_not_join_on_null_keys(
    faulty, either_plan
):
    assert to_sorted_tuples(
        faulty.grid(), "choice_id", "criterion_id", "grade", "notes", "has_cell"
    ) == [
        (None, "j", None, None, False),
        (None, "k", None, None, False),
        *[("a", "j", None, None, False)] * 2,
        *[("a", "k", 1, "one", True)] * 2,
        *[("a", "k", 2, None, True)] * 2,
        ("b", "j", None, "two", True),
        ("b", "k", None, None, False),
    ]


def test_edits_merge_duplicate_ids_and_drop_cells_with_null_keys(
    spark, faulty, either_plan
):
    steps = [
        {"op": "move_up", "position": 2},
        {"op": "add_choice", "choice_id": "c"},
        {
            "op": "set_grade",
            "choice_id": "c",
            "criterion_id": "k",
            "grade": None,
            "notes": "not set",
        },
        {"op": "set_grade", "choice_id": None, "criterion_id": "k", "grade": 9},
        {"op": "delete_choice", "choice_id": None},
        {"op": "delete_choice", "choice_id": "a", "matrix_id": None},
    ]
    edit_log = [
        {"seq": seq, "ts": at(seq), "matrix_id": "m", **step}
        for seq, step in enumerate(steps)
    ]
    edited = edits.apply_edits(faulty, make_df(spark, edit_log * 2, MATRIX_EDITS))
    assert to_sorted_tuples(edited.choices, "matrix_id", "position", "name") == [
        (None, 0, "X"),
        ("m", 0, "A"),
        ("m", 1, "B"),
        ("m", 2, "N"),
        ("m", 3, "Choice 4"),
    ]
    assert to_sorted_tuples(
        edited.cells, "choice_id", "criterion_id", "grade", "notes"
    ) == [
        ("a", "k", 2, "one"),
        ("b", "j", None, "two"),
        ("c", "j", 5, ""),
        ("c", "k", None, ""),
    ]


def test_report_ignores_orphaned_and_null_key_cells_and_preserves_duplicate_ids(
    faulty, either_plan
):
    assert to_sorted_tuples(
        scoring.decision_report(faulty),
        "matrix_id",
        "rank",
        "choice_id",
        "total",
        "average",
        "notes",
    ) == [
        (None, 1, "a", 0, None, []),
        ("m", 1, "a", 3, 1.5, ["K: one", "K: one"]),
        ("m", 2, "a", 3, 1.5, ["K: one", "K: one"]),
        ("m", 3, None, 0, 0.0, []),
        ("m", 4, "b", 0, 0.0, [None]),
    ]


def test_report_job_excludes_cells_of_deleted_or_unknown_criteria(
    spark, faulty, tmp_path
):
    steps = [{"op": "delete_criterion", "criterion_id": "k"}]
    steps += [
        {"op": "set_grade", "choice_id": "b", "criterion_id": name, "grade": 4}
        for name in ("j", "k", "y")
    ]
    edit_log = [
        {"seq": seq, "ts": at(seq), "matrix_id": "m", **step}
        for seq, step in enumerate(steps)
    ]
    tables = {name: records(df) for name, df in faulty.tables().items()}
    report_df = queries.decision_matrix_report(
        spark, write_data_dir(tmp_path, tables | {"matrix_edits": edit_log})
    )
    assert to_sorted_tuples(report_df, "matrix_id", "rank", "choice_id", "total") == [
        (None, 1, "a", 0),
        ("m", 1, "b", 4),
        ("m", 2, "a", 0),
        ("m", 3, None, 0),
    ]


def test_empty_tables_produce_empty_grid_and_report(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, {})
    assert queries.replay_matrix_edits(spark, data_dir).isEmpty()
    assert queries.decision_matrix_report(spark, data_dir).isEmpty()


def test_ranking_breaks_ties_by_position_before_and_after_move(spark):
    matrix = make_single_matrix(
        spark, {"van": [4, 9, 9], "bus": [8, 7, 7], "cab": [None, 10, 7]}
    )
    columns = ("rank", "choice_id", "total", "average", "medal")
    assert to_sorted_tuples(scoring.rank_choices(matrix), *columns) == [
        (1, "van", 22, 7.33, "gold"),
        (2, "bus", 22, 7.33, "silver"),
        (3, "cab", 17, 5.67, "bronze"),
    ]
    steps = [
        {"op": "move_up", "position": 1},
        {"op": "add_criterion", "criterion_id": "new"},
    ]
    edits_df = make_df(
        spark,
        (
            {"seq": seq, "ts": at(0), "matrix_id": "m", **step}
            for seq, step in enumerate(steps)
        ),
        MATRIX_EDITS,
    )
    edited = edits.apply_edits(matrix, edits_df)
    assert to_sorted_tuples(
        scoring.rank_choices(edited), "rank", "choice_id", "total"
    ) == [(1, "bus", 27), (2, "van", 27), (3, "cab", 22)]
    assert to_sorted_tuples(edited.criteria, "position", "name")[-1] == (
        3,
        "Criteria 4",
    )


@pytest.mark.parametrize(
    ("grades", "average"),
    [([41] + [None] * 39, 1.02), ([-1] + [0] * 7, -0.12), ([], None)],
)
def test_averages_round_half_up_after_floating_point_scaling(spark, grades, average):
    assert to_sorted_tuples(
        scoring.rank_choices(make_single_matrix(spark, {"only": grades})), "average"
    ) == [(average,)]


@pytest.mark.parametrize(
    ("seed", "steps_per_pass"),
    [(2, 10_000), (3, 70)],
    ids=["one pass", "several passes"],
)
def test_random_edits_match_reference(spark, either_plan, seed, steps_per_pass):
    rng = Random(seed)
    tables = odd_tables.matrices(rng)
    edit_log = odd_tables.matrix_edits(rng, 1200)
    edited = edits.apply_edits(
        make_matrices(spark, tables),
        make_df(spark, edit_log, MATRIX_EDITS),
        steps_per_pass,
    )
    assert_same_rows(
        edited.grid().drop("has_cell"), build_edited_grid(tables, edit_log)
    )


def test_sample_log_grid_and_report_match_reference(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    grid = build_edited_grid(
        {name: read_rows(data_dir, name) for name in TABLE_KEYS},
        read_rows(data_dir, "matrix_edits"),
    )
    assert_same_rows(queries.replay_matrix_edits(spark, data_dir), grid)

    cells_by_choice = defaultdict(list)
    for cell in sorted(grid, key=lambda cell: cell["criterion_position"]):
        cells_by_choice[cell["matrix_id"], cell["choice_id"]].append(cell)
    report = records(queries.decision_matrix_report(spark, data_dir))
    assert cells_by_choice.keys() == {
        (row["matrix_id"], row["choice_id"])
        for row in report
        if row["average"] is not None
    }
    for row in report:
        cells = cells_by_choice[row["matrix_id"], row["choice_id"]]
        sort_keys = [
            (-other["total"], other["position"])
            for other in report
            if other["matrix_id"] == row["matrix_id"]
        ]
        assert row["total"] == sum(cell["grade"] or 0 for cell in cells)
        assert row["notes"] == [
            f"{cell['criterion_name']}: {cell['notes']}"
            for cell in cells
            if cell["notes"]
        ]
        assert (
            row["rank"] == sorted(sort_keys).index((-row["total"], row["position"])) + 1
        )


def test_move_choices_applies_only_move_edits(spark, odd, odd_dir):
    grid = build_edited_grid(
        odd, [edit for edit in odd["matrix_edits"] if edit["op"] in edits.MOVE_OPS]
    )
    moved_df = queries.move_choices(spark, odd_dir).filter("matrix_id <> 'no criteria'")
    expected = {
        (cell["matrix_id"], cell["choice_position"], cell["choice_id"]) for cell in grid
    }
    assert to_sorted_tuples(moved_df, "matrix_id", "position", "choice_id") == sorted(
        expected
    )


def test_dominance_matches_sql_with_small_block_size(spark, odd_dir):
    actual_df = dominance.compute_dominance(
        load_matrices(spark, odd_dir), block_size=80
    )
    assert_same_rows(actual_df, run_sql(odd_dir, matrices_sql.DOMINATED_CHOICES))


def test_equal_choices_count_as_separate_dominators_and_do_not_dominate_each_other(
    spark,
):
    matrix = make_single_matrix(
        spark,
        {"a": [2, 0], "b": [2, None], "c": [1, -1], "d": [None, None], "e": [9, -2]},
    )
    actual = to_sorted_tuples(
        dominance.compute_dominance(matrix), "choice_id", "dominators", "best_dominator"
    )
    assert actual == [
        ("a", 0, None),
        ("b", 0, None),
        ("c", 2, "a"),
        ("d", 2, "a"),
        ("e", 0, None),
    ]


def test_dominance_avoids_arrow_udfs_for_small_matrices(spark, odd_dir, capsys):
    dominance.compute_dominance(load_matrices(spark, odd_dir)).explain()
    assert "Arrow" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "ranged_criteria", [64, 2], ids=["all criteria ranged", "some criteria ranged"]
)
def test_large_matrix_dominance_matches_reference_and_prunes_block_pairs(
    spark, monkeypatch, ranged_criteria
):
    grades = np.random.default_rng(4).integers(-20, 80, (1500, 3))
    layouts = []

    def lay_out_spy(*args):
        layouts.append(grade_ranges.lay_out(*args))
        return layouts[0]

    monkeypatch.setattr(dominance, "lay_out", lay_out_spy)
    monkeypatch.setattr(grade_ranges, "_RANGED_CRITERIA", ranged_criteria)
    matrix = make_single_matrix(
        spark, {f"{index:04}": row for index, row in enumerate(grades.tolist())}
    )
    expected = []
    for index, choice_grades in enumerate(grades):
        dominators = np.flatnonzero(
            (grades >= choice_grades).all(axis=1) & (grades > choice_grades).any(axis=1)
        )
        best = min(
            dominators, key=lambda dominator: -grades[dominator].sum(), default=None
        )
        expected.append(
            (f"{index:04}", len(dominators), None if best is None else f"{best:04}")
        )
    assert (
        to_sorted_tuples(
            dominance.compute_dominance(matrix, 1_600),
            "choice_id",
            "dominators",
            "best_dominator",
        )
        == expected
    )
    num_blocks = layouts[0].profiles.select("block").distinct().count()
    assert num_blocks >= 32 and layouts[0].open_pairs.count() < 0.4 * num_blocks**2
    assert layouts[0].settled.isEmpty() == (ranged_criteria < 3)


def test_strengths_match_pairwise_reference_for_narrow_and_wide_matrices(spark):
    rng = Random(5)
    names_by_matrix = {
        "narrow": [0, 1, 1, 2, 1100],
        "wide": list(range(1050)),
        "alone": [3, 3],
    }
    totals = {
        matrix_id: [rng.randint(0, 400) for _ in names]
        for matrix_id, names in names_by_matrix.items()
    }
    games = np.zeros((1101, 1101))
    wins = np.zeros(1101)
    for matrix_id, names in names_by_matrix.items():
        for (name, total), (opponent, opponent_total) in permutations(
            zip(names, totals[matrix_id]), 2
        ):
            if name != opponent:
                games[name, opponent] += 1
                wins[name] += (total > opponent_total) + (total == opponent_total) / 2
    strengths = np.ones(1101)
    for _ in range(20):
        strengths = (wins + 1) / (
            2 / (strengths + 1)
            + (games / np.add.outer(strengths, strengths)).sum(axis=1)
        )

    choices = [
        {
            "matrix_id": matrix_id,
            "choice_id": str(pos),
            "name": str(name),
            "position": pos,
            "grade": total,
        }
        for matrix_id, names in names_by_matrix.items()
        for pos, (name, total) in enumerate(zip(names, totals[matrix_id]))
    ]
    criteria = [
        {"matrix_id": matrix_id, "criterion_id": "k", "name": "k", "position": 0}
        for matrix_id in names_by_matrix
    ]
    cells = [choice | {"criterion_id": "k"} for choice in choices]
    matrices = make_matrices(spark, dict(zip(TABLE_KEYS, (choices, criteria, cells))))
    actual_df = fit_choice_strengths(scoring.rank_choices(matrices))
    compared = np.flatnonzero(games.any(axis=1))
    expected = {
        "name": compared.astype(str),
        "games": games[compared].sum(axis=1).astype(int),
    }
    assert_same_rows(
        actual_df,
        pa.table(expected | {"wins": wins[compared], "strength": strengths[compared]}),
    )


@pytest.mark.parametrize("length", [12, 600], ids=["short list", "long list"])
def test_hot_matrix_stage_count_is_logarithmic_in_move_count(
    spark, monkeypatch, length
):
    rng, stages = Random(6), []
    monkeypatch.setattr(
        reordering, "materialize", lambda df: stages.append(1) or materialize(df)
    )
    tables = odd_tables.matrices(rng)
    steps = [
        {"op": "add_choice", "choice_id": f"new {index}"} for index in range(length)
    ]
    steps += [
        {"op": rng.choice(edits.MOVE_OPS), "position": rng.randrange(length)}
        for _ in range(3150)
    ]
    steps.insert(2000, {"op": "delete_choice", "choice_id": "new 3"})
    edit_log = [
        {"seq": seq, "ts": at(seq), "matrix_id": "a", **step}
        for seq, step in enumerate(steps)
    ]
    edited = edits.apply_edits(
        make_matrices(spark, tables),
        make_df(spark, edit_log, MATRIX_EDITS),
        steps_per_pass=50,
    )
    assert_same_rows(
        edited.grid().drop("has_cell"), build_edited_grid(tables, edit_log)
    )
    # The 64 slices of moves need six merge levels, plus three materialized inputs and up to three passes.
    assert len(stages) <= 12

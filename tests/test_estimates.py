"""Tests that compare approximate aggregates with exact results and evaluate models on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyhouse.functions.quantiles import QUANTILES
from tallyhouse.models import categories, completion, grades, segments
from tallyhouse.operators.chat.traffic import ACTIVITY_WINDOW_DAYS
from tallyhouse.operators.finance.ledger import transactions
from tallyhouse.operators.finance.sessions import sessionize
from tallyhouse.operators.matrices.model import CELL_KEYS, Matrices
from tallyhouse.plans import predictions
from tallyhouse.plans.matrices import load_matrices
from tallyhouse.queries import chat, finance, matrices, reminder_reads
from tallyhouse.runtime import materialize
from tallyhouse.sources.tables import load, table_path
from tests.helpers import at, read_rows, records, to_sorted_tuples


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def ledger(spark, sample):
    return materialize(
        transactions(sessionize(load(spark, sample, "finance_messages")))
    )


@pytest.fixture(params=["sample", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles_are_close(
    rows: list[dict], key_col: str, count_col: str, groups: dict[str, list]
) -> None:
    assert {row[key_col]: row[count_col] for row in rows} == {
        name: len(values) for name, values in groups.items()
    }
    for row in rows:
        values = sorted(groups[row[key_col]])
        tolerance = 0.005 * len(values) + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_amount_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for row in records(finance.finance_ledger(spark, data_dir)):
        groups[row["category"].lower()].append(row["amount"])
    rows = records(finance.amount_quantiles_approx(spark, data_dir))
    assert_quantiles_are_close(rows, "category", "transactions", groups)
    assert all(
        (row["smallest"], row["largest"])
        == (min(groups[row["category"]]), max(groups[row["category"]]))
        for row in rows
    )


def test_completion_time_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for row in read_rows(data_dir, "reminders"):
        if (
            row["completed"]
            and row["completed_at"]
            and row["completed_at"] >= row["created_at"]
        ):
            for month in (f"{row['created_at']:%Y-%m}", "all"):
                groups[month].append(
                    (row["completed_at"] - row["created_at"]) // timedelta(seconds=1)
                )
    assert_quantiles_are_close(
        records(reminder_reads.completion_time_quantiles_approx(spark, data_dir)),
        "month",
        "finished",
        groups,
    )


def test_active_chats(spark, data_dir):
    chats = defaultdict(set)
    for bot in ("finance", "reminder"):
        for row in read_rows(data_dir, f"{bot}_messages"):
            for name in (
                (bot, "any") if row["text"] and row["chat_id"] is not None else ()
            ):
                chats[name, row["ts"].date()].add(row["chat_id"])
    estimates = records(chat.active_chats_approx(spark, data_dir))
    assert sorted((row["bot"], row["day"]) for row in estimates) == sorted(chats)
    for row in estimates:
        for window, days in ACTIVITY_WINDOW_DAYS.items():
            exact = len(
                set().union(
                    *(
                        chats.get((row["bot"], row["day"] - timedelta(lag)), ())
                        for lag in range(days)
                    )
                )
            )
            assert row[window] == pytest.approx(exact, rel=0.05, abs=2)


def test_grade_model_beats_mean_baseline_without_label_leakage(spark, sample, tmp_path):
    store = predictions.fill_grades(spark, sample, str(tmp_path))
    errors = [
        row["predicted"] - row["actual"]
        for row in records(store.read("predictions"))
        if row["role"] == "test"
    ]
    (evaluation,) = records(store.read("evaluation"))
    assert evaluation["rmse"] == pytest.approx(np.sqrt(np.mean(np.square(errors))))
    assert evaluation["rmse"] < 0.7 * evaluation["baseline_rmse"]

    original = load_matrices(spark, sample)
    flip_grade_expr = "if(choice_position = criterion_position AND grade BETWEEN 1 AND 10, 11 - grade, grade) AS grade"
    cells_df = (
        original.grid()
        .filter("has_cell")
        .selectExpr(*CELL_KEYS, flip_grade_expr, "notes")
        .repartition(3)
    )
    rerun_df = grades.predict_grades(
        Matrices(original.choices, original.criteria, cells_df)
    )
    assert to_sorted_tuples(rerun_df, *CELL_KEYS, "predicted") == to_sorted_tuples(
        store.read("predictions"), *CELL_KEYS, "predicted"
    )


def test_completion_model_exceeds_auc_threshold_without_label_leakage(
    spark, sample, tmp_path
):
    cutoff = reminder_reads.COMPLETION_TRAINING_ENDS
    store = predictions.score_reminders(
        spark, table_path(sample, "reminders"), str(tmp_path), cutoff
    )
    scored = records(store.read("predictions"))
    positive_scores, negative_scores = (
        np.array([row["probability"] for row in scored if row["completed"] is status])
        for status in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert records(store.read("evaluation")) == [
        {"scored_rows": len(scored), "auc": pytest.approx(auc)}
    ]
    assert auc > 0.72

    masked_df = load(spark, sample, "reminders").withColumn(
        "completed", col("completed") & (col("created_at") < cutoff)
    )
    rerun_df = completion.predict_completion(
        masked_df.drop("completed_at", "updated_at").repartition(3), cutoff
    )
    assert to_sorted_tuples(rerun_df, "id", "probability") == to_sorted_tuples(
        store.read("predictions"), "id", "probability"
    )


def test_category_model_beats_majority_baseline_without_label_leakage(
    spark, sample, ledger, tmp_path
):
    cutoff = finance.CATEGORY_TRAINING_ENDS
    store = predictions.categorize_expenses(
        spark, table_path(sample, "finance_messages"), str(tmp_path), cutoff
    )
    correct = [
        row["suggested"] == row["category"]
        for row in records(store.read("predictions"))
        if row["category"]
    ]
    (evaluation,) = records(store.read("evaluation"))
    assert evaluation["accuracy"] == pytest.approx(np.mean(correct))
    assert evaluation["accuracy"] > evaluation["baseline_accuracy"] + 0.25

    masked_df = ledger.withColumn(
        "category", when(col("ts") < cutoff, col("category")).otherwise("")
    ).repartition(3)
    rerun_df = categories.suggest_categories(masked_df, cutoff)
    assert to_sorted_tuples(rerun_df, "seq", "suggested") == to_sorted_tuples(
        store.read("predictions"), "seq", "suggested"
    )


def test_segments_have_low_variance_and_do_not_depend_on_partitioning(
    spark, sample, ledger
):
    chats = records(finance.spender_segments(spark, sample))
    expenses = [(row["chat_id"], row["category"].lower()) for row in records(ledger)]
    pair_counts = Counter(expenses)
    chat_counts = Counter(chat_id for chat_id, _ in expenses)
    category_counts = Counter(name for _, name in expenses)
    top_categories = sorted(
        category_counts, key=lambda name: (-category_counts[name], name)
    )[:10]
    expected = {
        chat_id: [pair_counts[chat_id, name] / total for name in top_categories]
        for chat_id, total in chat_counts.items()
        if total >= 10
    }
    assert {row["chat_id"]: row["shares"] for row in chats} == expected

    shares = np.array([row["shares"] for row in chats])
    labels = np.array([row["segment"] for row in chats])
    within_variance = sum(
        shares[labels == label].var(axis=0).sum() * (labels == label).mean()
        for label in set(labels)
    )
    assert set(labels) == set(range(5))
    assert within_variance < 0.7 * shares.var(axis=0).sum()
    rerun_df = segments.segment_chats(segments.category_shares(ledger).repartition(5))
    assert to_sorted_tuples(rerun_df, "chat_id", "segment") == sorted(
        (row["chat_id"], row["segment"]) for row in chats
    )


def test_edge_case_rows_get_valid_predictions(spark, odd, odd_dir, split_hot_keys):
    assert all(
        1 <= row["predicted"] <= 10
        for row in records(matrices.predict_missing_grades(spark, odd_dir))
    )
    assert all(
        0 <= row["segment"] < 5
        for row in records(finance.spender_segments(spark, odd_dir))
    )
    for cutoff in (at(-20 * 86_400), at(-1e9)):
        scored = records(
            reminder_reads.predict_reminder_completion(spark, odd_dir, cutoff)
        )
        assert len(scored) == sum(
            row["created_at"] >= cutoff for row in odd["reminders"]
        )
        assert all(0 < row["probability"] < 1 for row in scored)


def test_suggestions_are_training_labels_or_null_without_training_data(
    spark, odd_dir, split_hot_keys
):
    expenses = records(finance.finance_ledger(spark, odd_dir))
    for cutoff in (finance.CATEGORY_TRAINING_ENDS, at(-1)):
        training_labels = {
            row["category"].lower() for row in expenses if row["ts"] < cutoff
        } - {""}
        suggestions = records(finance.suggest_expense_category(spark, odd_dir, cutoff))
        assert len(suggestions) == sum(row["ts"] >= cutoff for row in expenses) > 0
        assert {row["suggested"] for row in suggestions} <= (training_labels or {None})

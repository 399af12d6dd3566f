"""Test physical plan properties that affect scalability."""

import math
import re
from collections import Counter

import pytest

from tallyhouse import runtime
from tallyhouse.operators.matrices import edits, reordering, scoring
from tallyhouse.operators.scale import groups
from tallyhouse.operators.scale.ordered import with_row_number
from tallyhouse.plans import matrices as jobs
from tallyhouse.plans.matrices import load_matrices
from tallyhouse.queries import chat, finance, matrices, reminder_reads
from tallyhouse.sources.database import trial_database
from tallyhouse.sources.tables import load
from tests.helpers import records, settings


@pytest.fixture
def plan_of(spark, capsys):
    """Disable automatic broadcast joins and yield a function that returns a DataFrame's physical plan."""

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield get_physical_plan


def get_shuffle_types(plan: str) -> list[str]:
    return re.findall(r"\bExchange (\w+)", plan)


def get_shuffle_keys(plan: str) -> list[str]:
    return re.findall(
        r"\bExchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan)
    )


@pytest.fixture
def several_tasks(monkeypatch):
    """Lower the minimum rows per task so that even tiny tables are grouped across multiple tasks."""
    monkeypatch.setattr(groups, "_MIN_ROWS_PER_TASK", 10)


def test_sessionize_pushes_down_filter_and_shuffles_once(spark, odd_dir, plan_of):
    plan = plan_of(finance.sessionize(spark, odd_dir))
    assert get_shuffle_types(plan) == ["hashpartitioning"]
    assert "EqualTo(chat_type,private)" in plan


def test_reminder_stats_uses_column_pruning_and_partial_aggregation(
    spark, odd_dir, plan_of
):
    plan = plan_of(reminder_reads.reminder_stats(spark, odd_dir))
    assert "ReadSchema: struct<chat_id:bigint,completed:boolean>" in plan
    assert "partial_count" in plan


def test_addressed_messages_pushes_down_bot_filter_and_parses_json_once(
    spark, odd_dir, plan_of
):
    plan = plan_of(chat.addressed_messages(spark, odd_dir))
    assert "EqualTo(bot,assistant)" in plan
    assert plan.count("from_json(") == 1


def test_top_n_applies_partial_limit_before_shuffle(spark, odd_dir, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(reminder_reads.latest_per_chat(spark, odd_dir)),
    )


def test_ranking_avoids_broadcasts_and_prunes_notes_column(spark, odd_dir, plan_of):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|notes",
        plan_of(matrices.rank_choices(spark, odd_dir)),
    )


def test_grid_shuffles_each_table_once_and_never_shuffles_pairs(
    spark, odd_dir, plan_of, several_tasks
):
    assert (
        get_shuffle_keys(plan_of(load_matrices(spark, odd_dir).grid()))
        == ["matrix_id"] * 3
    )


def test_apply_edits_does_not_shuffle_by_entry_or_cell(
    spark, odd_dir, plan_of, several_tasks, monkeypatch
):
    plans = []
    original_materialize = runtime.materialize
    monkeypatch.setattr(
        reordering,
        "materialize",
        lambda df: plans.append(plan_of(df)) or original_materialize(df),
    )
    edited = edits.apply_edits(
        load_matrices(spark, odd_dir), load(spark, odd_dir, "matrix_edits")
    )
    timeline_shuffles, order_shuffles, cell_shuffles = (
        Counter(get_shuffle_keys(plan)) for plan in (*plans, plan_of(edited.cells))
    )
    assert {
        keys: count for keys, count in timeline_shuffles.items() if "seq" not in keys
    } == {"matrix_id": 3}
    assert order_shuffles == {"matrix_id": 5, "matrix_id, axis": 1}
    assert cell_shuffles == {"matrix_id": 4, "matrix_id, new_choice": 2}


def test_report_shuffles_notes_once_and_never_shuffles_individual_grades(
    spark, odd_dir, plan_of, several_tasks, monkeypatch
):
    plans = []

    def decision_report_spy(*args, **kwargs):
        report_df = scoring.decision_report(*args, **kwargs)
        plans.append(plan_of(report_df))
        return report_df

    monkeypatch.setattr(jobs, "decision_report", decision_report_spy)
    matrices.decision_matrix_report(spark, odd_dir)
    assert Counter(get_shuffle_keys(plans[0])) == {
        "matrix_id": 6,
        "matrix_id, choice_id": 2,
    }


def test_only_hot_key_is_sliced_and_slices_stay_in_separate_partitions(
    spark, split_hot_keys
):
    numbered_df = with_row_number(
        spark.range(800).selectExpr("id", "id DIV 700 AS key"), ["key"], ["id"], "n"
    )
    rows = records(numbered_df.selectExpr("spark_partition_id() AS task", "key", "n"))
    hot_counts, cold_counts = (
        Counter(row["task"] for row in rows if row["key"] == key) for key in (0, 1)
    )
    assert (len(hot_counts), len(cold_counts)) == (8, 1)
    assert max(hot_counts.values()) < 114


def test_size_estimates_stay_finite_across_iterative_joins(spark):
    df = spark.range(3, numPartitions=1)
    for _ in range(10):
        df = runtime.materialize(df.join(df.select("id"), "id"))
    assert runtime.estimate_size_bytes(df) < math.inf
    assert df.count() == 3


def test_local_directory_and_in_process_database_are_rejected_on_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(spark)
    with pytest.raises(RuntimeError, match="in-process database"), trial_database(
        spark
    ):
        pass

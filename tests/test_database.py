"""Tests for the reminder table, using an embedded Derby database."""

import pytest
from py4j.protocol import Py4JJavaError
from tallyhouse.schemas import REMINDERS
from tallyhouse.sources.database import (
    SETTINGS_PREFIX,
    ReminderDatabase,
    trial_database,
)
from tests.helpers import assert_same_rows, at, make_df, settings


@pytest.fixture
def url(spark):
    with trial_database(spark) as jdbc_url:
        yield jdbc_url


@pytest.fixture
def database(spark, url, odd):
    db = ReminderDatabase(spark, url)
    db.create_if_absent(make_df(spark, odd["reminders"], REMINDERS))
    return db


def test_connection_properties_are_read_from_spark_config(spark, database, url, odd):
    # Use a dummy username; Derby gives each user a separate schema.
    with settings(spark, {SETTINGS_PREFIX + "user": "someone"}):
        user_db = ReminderDatabase(spark, url)
    user_db.create_if_absent(make_df(spark, [], REMINDERS))
    assert (user_db.read().count(), database.read().count()) == (
        0,
        len(odd["reminders"]),
    )


def test_extreme_values_round_trip_and_outlier_ids_do_not_skew_partitions(
    spark, url, odd
):
    extremes = [
        {"id": 2**63 - 1, "text": "🎂 \n" * 30_000},
        {"id": -(2**63), "text": "", "created_at": at(-4e9 + 0.000_001)},
    ]
    rows = odd["reminders"] + [
        odd["reminders"][0] | overrides for overrides in extremes
    ]
    database = ReminderDatabase(spark, url)
    database.create_if_absent(make_df(spark, rows, REMINDERS))
    database.create_if_absent(make_df(spark, [], REMINDERS))
    assert_same_rows(database.read(), rows)
    partition_counts = (
        database.read()
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in partition_counts.collect()) <= len(rows) / 8 + 1


def test_commit_deduplicates_rows_from_task_retries(spark, database, odd):
    new_row = odd["reminders"][0] | {"id": 900}
    database.commit(
        make_df(spark, [new_row] * 3, REMINDERS),
        spark.range(0),
        spark.range(1).toDF("seq"),
        900,
        0,
    )
    assert_same_rows(database.read(), [*odd["reminders"], new_row])


@pytest.mark.parametrize(
    ("text", "commits_before", "error"),
    [(None, 0, Py4JJavaError), ("late", 5, RuntimeError)],
)
def test_failed_commit_leaves_database_unchanged(
    spark, database, odd, text, commits_before, error
):
    updates_df = make_df(spark, [odd["reminders"][0] | {"text": text}], REMINDERS)
    with pytest.raises(error):
        database.commit(
            updates_df,
            spark.range(30, 31),
            spark.range(1).toDF("seq"),
            900,
            commits_before,
        )
    assert_same_rows(database.read(), odd["reminders"])
    assert database.state() == (0, odd["reminders"][-1]["id"])
    assert database.applied_calls().isEmpty()

"""Tests for partitioning by group key and joining within partitions."""

import pytest

from tallyhouse.operators.scale.groups import join_in_place, plan_groups
from tests.helpers import assert_same_rows, records


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_in_place_matches_standard_join_on_null_and_duplicate_keys(spark, how):
    keys = [("a", 1), ("a", 1), ("a", 2), ("a", None), (None, 1), ("b", 1)]
    left_df = spark.createDataFrame(
        [(i, *key) for i, key in enumerate(keys)], "own int, team string, id int"
    )
    lookup_rows = [
        ("a", 1, "x"),
        ("a", 1, "x"),
        ("a", None, "y"),
        (None, 1, "z"),
        ("b", 1, None),
        ("c", 1, "w"),
    ]
    lookup_df = spark.createDataFrame(lookup_rows, "team string, id int, value string")
    for right_df in (lookup_df, lookup_df.limit(0)):
        actual = join_in_place(
            left_df.repartition(3, "team"),
            right_df.repartition(3, "team"),
            ["team", "id"],
            how,
        )
        expected = left_df.join(right_df, ["team", "id"], how)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected)


def test_regular_keys_are_colocated_and_hot_keys_stay_distributed(
    spark, split_hot_keys
):
    def add_partition_id(hot_keys, df):
        return df.selectExpr(
            "key", f"{bool(hot_keys)} AS hot", "spark_partition_id() AS task"
        )

    df = spark.range(0, 1000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, -1, nullif(id % 100, 1)) AS key"
    )
    rows = records(plan_groups(["key"], df).run(add_partition_id, df))
    assert len(rows) == 1000
    assert {(row["key"], row["task"]) for row in rows if row["hot"]} == {
        (-1, partition) for partition in range(4)
    }
    assert len({(row["key"], row["task"]) for row in rows if not row["hot"]}) == 50


def test_task_count_and_hot_keys_depend_on_generated_row_count(spark):
    df = spark.range(1000).selectExpr("least(id, 500) AS key")
    default_plan = plan_groups(["key"], df)
    pairwise_plan = plan_groups(["key"], df, generated="count(*) * count(*)")
    assert (default_plan.tasks, len(default_plan.hot.shares)) == (1, 0)
    assert (pairwise_plan.tasks, len(pairwise_plan.hot.shares)) == (11, 1)
    assert plan_groups(["key"], df.limit(0)).tasks == 1

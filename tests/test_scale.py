"""Test that skew-aware operators match their standard equivalents and distribute hot keys across partitions."""

import statistics
from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    desc,
    expr,
    lag,
    lit,
    spark_partition_id,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from tallyhouse.operators.scale import graphs, ordered, skew, spans
from tests.helpers import (
    assert_same_rows,
    at,
    make_df,
    records,
    settings,
    to_sorted_tuples,
)


@pytest.fixture
def skewed(spark):
    """A 900-row DataFrame with two thirds of its rows under key 0 and some null values."""
    return spark.range(900).selectExpr(
        "id", "if(id % 3 = 0, id % 40 + 1, 0) AS key", "nullif(id * 7 % 11, 3) AS value"
    )


def max_partition_fraction(df) -> float:
    partition_sizes = Counter(
        row["task"] for row in records(df.withColumn("task", spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_only_keys_exceeding_per_task_share_are_hot(skewed, split_hot_keys):
    hot_keys = skew.find_hot_keys(skewed, ["key"])
    assert to_sorted_tuples(
        skewed.filter(hot_keys.holds_row()).select("key").distinct(), "key"
    ) == [(0,)]
    assert not skew.find_hot_keys(skewed.filter("key > 0"), ["key"])
    assert not skew.find_hot_keys(skewed.filter("key < 0"), ["key"])


def test_small_tables_have_no_hot_keys(skewed):
    assert not skew.find_hot_keys(skewed, ["key"])


def test_sampling_detects_hot_key_in_large_and_exploded_tables(spark):
    for ids_df in (
        spark.range(1_500_000),
        spark.range(1).selectExpr("explode(sequence(1, 600000)) AS id"),
    ):
        hot_keys = skew.find_hot_keys(
            ids_df.selectExpr("if(id % 3 = 0, -1, id) AS key"), ["key"]
        )
        assert list(hot_keys.shares.values()) == [pytest.approx(1 / 3, rel=0.05)]


@pytest.mark.parametrize("keys", [["key"], ["nullable_key"], []])
def test_running_aggregates_match_window_functions(skewed, either_plan, keys):
    skewed = skewed.withColumn("nullable_key", expr("nullif(key, 0)"))
    actual_df = ordered.with_running_aggregates(
        skewed,
        keys,
        [desc("id")],
        total=ordered.running_sum("value"),
        earlier=ordered.running_count(expr("value > 5")).before(),
        highest=ordered.running_max("value").before(),
        latest=ordered.running_min(struct("id", "value")).before(),
    )
    running_window = Window.partitionBy(*keys).orderBy(desc("id"))
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.withColumns(
        {
            "total": coalesce(F.sum("value").over(running_window), lit(0)),
            "earlier": count_if(expr("value > 5")).over(preceding_window),
            "highest": F.max("value").over(preceding_window),
            "latest": lag(struct("id", "value")).over(running_window),
        }
    )
    assert_same_rows(
        *(df.withColumn("latest", to_json("latest")) for df in (actual_df, expected_df))
    )


def test_slices_are_balanced_with_one_offset_row_each(skewed):
    sliced_df = ordered.partition_into_slices(skewed, ["key"], ["id"])
    assert max_partition_fraction(sliced_df) < 0.2
    offsets_df = ordered.compute_slice_offsets(
        sliced_df, ["key"], total=ordered.running_sum("value")
    )
    assert max(Counter(to_sorted_tuples(offsets_df, ordered.SLICE_COL)).values()) == 1


def test_medians_are_exact(skewed, either_plan):
    rows = [row for row in records(skewed) if row["value"] is not None]
    groups = {
        key: [row["value"] for row in rows if row["key"] == key]
        for key in {row["key"] for row in rows}
    }
    expected = [
        (key, len(values), statistics.median(values))
        for key, values in sorted(groups.items())
    ]
    assert (
        to_sorted_tuples(
            ordered.compute_medians(skewed, ["key"], "value"),
            "key",
            "group_size",
            "median",
        )
        == expected
    )


@pytest.mark.parametrize("count", [2, 5000])
def test_top_n_per_group_matches_row_number_filter(skewed, count):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    assert_same_rows(
        ordered.top_n_per_group(skewed, ["key"], ["id"], count, "n"),
        skewed.withColumn("n", row_number).filter(f"n <= {count}"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, split_hot_keys, how):
    labels_df = spark.range(20).selectExpr(
        "int(id) AS key", "concat('label ', id) AS label"
    )
    assert_same_rows(
        skew.salted_join(skewed, labels_df, ["key"], how),
        skewed.join(labels_df, "key", how),
    )


def test_salted_join_distributes_hot_key_without_aqe_or_auto_broadcast(
    spark, skewed, split_hot_keys
):
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        counts_df = skewed.groupBy("key").count()
        assert max_partition_fraction(skewed.join(counts_df, "key")) > 0.6
        assert (
            max_partition_fraction(skew.salted_join(skewed, counts_df, ["key"])) < 0.3
        )


def test_salted_join_skips_salting_when_hot_key_is_coarser_than_join_key(
    skewed, split_hot_keys, capsys
):
    hot_keys = skew.find_hot_keys(skewed, ["key"])
    skew.salted_join(
        skewed, skewed.select("key", "id"), ["key", "id"], hot=hot_keys
    ).explain()
    assert "_salt" not in capsys.readouterr().out


@pytest.mark.parametrize("partners", [1, 40])
def test_tiled_join_matches_standard_join_and_balances_partitions(
    skewed, split_hot_keys, partners
):
    right_df = skewed.filter(f"id <= {partners}").selectExpr("key", "id AS other")
    joined_df = skew.tiled_join(skewed, right_df, ["key"])
    assert_same_rows(joined_df, skewed.join(right_df, "key"))
    assert max_partition_fraction(joined_df) < 0.3


def test_explode_range_distributes_long_range_across_partitions(spark):
    ranges_df = spark.sql(
        "VALUES ('long', 5L, 100004L), ('one', 3L, 3L), ('none', 4L, 3L) AS ranges(name, low, high)"
    )
    exploded_df = skew.explode_range(ranges_df, "low", "high", "n")
    assert to_sorted_tuples(exploded_df, "name", "n") == [
        *(("long", n) for n in range(5, 100_005)),
        ("one", 3),
    ]
    assert max_partition_fraction(exploded_df) < 0.3


def test_find_reachable_nodes_traverses_long_and_converging_paths(spark):
    edges_df = spark.range(200).selectExpr(
        "id AS node", "if(id % 3 = 0, id + 3, id + 1) AS next"
    )
    reachable_df = graphs.find_reachable_nodes(spark.range(1, 2).toDF("node"), edges_df)
    assert to_sorted_tuples(reachable_df, "node") == [
        (node,) for node in (1, 2, *range(3, 202, 3))
    ]


def test_connected_components_handles_shuffled_path_star_and_cycles(spark, either_plan):
    path = Random(2).sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((199, leaf) for leaf in range(100, 140)),
        (300, 300),
        (401, 400),
        (400, 401),
    ]
    edges_df = make_df(
        spark,
        ({"a": a, "b": b} for a, b in edges),
        StructType.fromDDL("a long, b long"),
    )
    expected = [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in [*range(101, 140), 199]),
        (401, 400),
    ]
    assert (
        to_sorted_tuples(graphs.connected_components(edges_df), "node", "root")
        == expected
    )


def test_point_in_time_join_matches_spans_valid_at_request_time(spark, either_plan):
    rng = Random(3)
    requests = [
        {"key": rng.choice([0] * 8 + [1, 2]), "ts": at(seq // 10), "seq": seq}
        for seq in range(0, 300, 2)
    ]
    span_rows = []
    for span_id in range(60):
        bounds = (
            {"ts": at(seq // 10), "seq": seq}
            for seq in sorted(rng.sample(range(1, 300, 2), 2))
        )
        valid_from, valid_to = (
            rng.choice([bound, bound, bound, None]) for bound in bounds
        )
        span_rows.append(
            {
                "key": rng.choice([0] * 8 + [1, 3]),
                "id": span_id,
                "score": rng.random(),
                "since": valid_from,
                "until": valid_to,
            }
        )
    bound_ddl = "struct<ts: timestamp, seq: long>"
    requests_df = make_df(
        spark, requests, StructType.fromDDL("key long, ts timestamp, seq long")
    )
    spans_df = make_df(
        spark,
        span_rows,
        StructType.fromDDL(
            f"key long, id long, score double, since {bound_ddl}, until {bound_ddl}"
        ),
    )

    def build_expected(limit: int) -> list[dict]:
        pairs = []
        for request in requests:
            started = [
                span
                for span in span_rows
                if not span["since"] or span["since"]["seq"] < request["seq"]
            ]
            valid = [
                span
                for span in started
                if not span["until"] or request["seq"] < span["until"]["seq"]
            ]
            top_n = sorted(
                (span["score"], span["id"])
                for span in valid
                if span["key"] == request["key"]
            )[:limit]
            ranked = [
                {"n": n, "id": span_id} for n, (_, span_id) in enumerate(top_n, 1)
            ] or [{"n": 0, "id": None}]
            pairs += [{"seq": request["seq"], **row} for row in ranked]
        return pairs

    assert_same_rows(
        spans.point_in_time_join(requests_df, spans_df, ["key"], ["score"]).select(
            "seq", "n", "id"
        ),
        build_expected(len(span_rows)),
    )
    assert_same_rows(
        spans.point_in_time_join_top_n(
            requests_df, spans_df, ["key"], ["score"], 3
        ).select("seq", "n", "id"),
        build_expected(3),
    )

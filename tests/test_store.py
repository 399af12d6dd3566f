"""Test that store commits are atomic and idempotent, and leave existing files intact."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tallyhouse.sources import store as store_module
from tallyhouse.sources.store import Append, KeyedOverwrite, Store, Upsert
from tests.helpers import get_scanned_buckets, to_sorted_tuples


def make_range_df(spark, first_id: int, last_id: int, label: str = "a"):
    return spark.range(first_id, last_id + 1, numPartitions=1).withColumn(
        "label", lit(label)
    )


def test_tables_and_marks_persist_across_store_instances(spark, tmp_path):
    for version in range(1, 6):
        store = Store(spark, str(tmp_path))
        assert store.version == version - 1
        store.commit(
            {"latest": make_range_df(spark, version, version)} if version % 2 else {},
            last=version,
        )
    assert Store(spark, str(tmp_path)).marks == {"last": 5}
    assert to_sorted_tuples(Store(spark, str(tmp_path)).read("latest"), "id") == [(5,)]
    with pytest.raises(KeyError, match="latest"):
        store.read("other")


def test_failed_commit_leaves_tables_and_marks_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit({"first": make_range_df(spark, 1, 1)}, step=1)
    with pytest.raises(PySparkException):
        store.commit(
            {
                "first": make_range_df(spark, 2, 2),
                "second": spark.range(1).selectExpr("string(raise_error('no'))"),
            },
            step=2,
        )
    reopened = Store(spark, str(tmp_path))
    assert (
        to_sorted_tuples(reopened.read("first"), "id"),
        "second" in reopened,
        reopened.marks,
    ) == ([(1,)], False, {"step": 1})


def test_self_referencing_overwrite_preserves_snapshot_and_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    store = Store(spark, str(tmp_path))
    store.commit({"table": make_range_df(spark, 1, 3)})
    snapshot_df = store.read("table")
    store.commit({"table": snapshot_df.filter("id > 1")})
    assert (
        snapshot_df.count(),
        store.read("table").count(),
        (tmp_path / "notes.txt").read_text(),
    ) == (3, 2, "mine")


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    stale_writer = Store(spark, str(tmp_path))
    first_writer.commit({}, winner="quick")
    with pytest.raises(RuntimeError, match="Another job"):
        stale_writer.commit({}, winner="slow")
    assert Store(spark, str(tmp_path)).marks == {"winner": "quick"}


def test_keyed_append_skips_existing_keys(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit({"log": Append(make_range_df(spark, 1, 2), ["id"])})
    store.commit({"log": Append(make_range_df(spark, 2, 3, "b"), ["id"])})
    assert to_sorted_tuples(store.read("log"), "id", "label") == [
        (1, "a"),
        (2, "a"),
        (3, "b"),
    ]


def test_repeated_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_AFTER", 3)
    for row_id in range(11):
        Store(spark, str(tmp_path)).commit(
            {"log": Append(make_range_df(spark, row_id, row_id))}
        )
    folders = Store(spark, str(tmp_path)).folders_in_use()
    assert len(folders) == 3
    assert to_sorted_tuples(spark.read.parquet(*folders), "id") == [
        (row_id,) for row_id in range(11)
    ]


@pytest.mark.parametrize("merge_after", [2, 16])
def test_rows_can_be_upserted_deleted_and_reinserted(
    spark, tmp_path, monkeypatch, merge_after
):
    monkeypatch.setattr(store_module, "MERGE_AFTER", merge_after)
    store = Store(spark, str(tmp_path))
    for change in [
        Upsert(make_range_df(spark, 1, 4), ["id"]),
        Upsert(
            make_range_df(spark, 4, 5, "b"), ["id"], removed=make_range_df(spark, 1, 2)
        ),
        Append(make_range_df(spark, 1, 1, "c")),
        Upsert(
            make_range_df(spark, 4, 4, "d"), ["id"], removed=make_range_df(spark, 5, 9)
        ),
    ]:
        store.commit({"table": change})
    assert to_sorted_tuples(
        Store(spark, str(tmp_path)).read("table"), "id", "label"
    ) == [(1, "c"), (3, "a"), (4, "d")]


def test_small_upsert_touches_one_bucket_and_bucket_count_scales_with_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "BUCKET_BYTES", 10_000)
    monkeypatch.setattr(store_module, "MERGE_AFTER", 2)
    store = Store(spark, str(tmp_path))
    updates_df = make_range_df(spark, 7, 7, "b")
    store.commit({"table": KeyedOverwrite(make_range_df(spark, 1, 10_000), ["id"])})
    initial_folders = set(store.folders_in_use())
    for _ in range(2):
        store.commit({"table": Upsert(updates_df, ["id"], removed=updates_df)})
        pruned_df = store.read("table", near=updates_df.selectExpr("int(id)"))
        assert len(get_scanned_buckets(pruned_df)) == 1 < len(initial_folders)
        assert to_sorted_tuples(pruned_df.filter("id = 7"), "label") == [("b",)]
    assert len(initial_folders - set(store.folders_in_use())) == 1
    assert store.read("table", near=updates_df.limit(0)).isEmpty()

    for first_id in (10_001, 30_001):
        store.commit(
            {"table": Append(make_range_df(spark, first_id, first_id + 19_999))}
        )
    assert len(store.folders_in_use()) > 2 * len(initial_folders)
    assert to_sorted_tuples(Store(spark, str(tmp_path)).read("table"), "id") == [
        (row_id,) for row_id in range(1, 50_001)
    ]

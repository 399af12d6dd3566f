"""Tests for batch jobs: side outputs, idempotent reruns and incremental loads."""

import json
from collections import Counter

import pytest

from tallyhouse.operators.chat.commands import extract_commands
from tallyhouse.operators.reminders.table import ConstraintError
from tallyhouse.plans import backups, chat, finance, matrices, reminder_bot
from tallyhouse.queries import (
    chat_sql,
    finance_sql,
    matrices_sql,
    reminder_bot_sql,
    reminder_writes_sql,
)
from tallyhouse.schemas import MESSAGES, REMINDERS, TABLES
from tallyhouse.sources.tables import load, table_path
from tests.helpers import (
    assert_same_rows,
    at,
    make_df,
    records,
    run_sql,
    settings,
    to_sorted_tuples,
    write_file,
)
from tests.one_at_a_time import build_edited_grid, deduplicate_and_sort, run_commands


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def seed(odd_dir) -> str:
    return table_path(odd_dir, "reminders")


@pytest.fixture
def growing(odd, odd_dir, tmp_path):
    """Provide paths to the first half of a log and to the full log, so the second run sees already processed events."""

    def make_input_paths(table: str) -> list[str]:
        events = deduplicate_and_sort(odd[table])
        return [
            write_file(
                tmp_path / "half.parquet", events[: len(events) // 2], TABLES[table]
            ),
            table_path(odd_dir, table),
        ]

    return make_input_paths


def test_ingest_deduplicates_posts_and_quarantines_malformed_bodies(
    spark, odd, odd_dir, growing, output
):
    for posts_path in growing("webhook_posts"):
        store = chat.ingest_webhooks(spark, posts_path, output)
    statuses = {
        row["seq"]: row["status"]
        for row in records(run_sql(odd_dir, chat_sql.WEBHOOK_INGEST))
    }
    assert to_sorted_tuples(store.read("messages"), "seq") == sorted(
        (seq,) for seq, status in statuses.items() if status == "ok"
    )
    assert_same_rows(
        store.read("quarantine"),
        [
            post
            for post in deduplicate_and_sort(odd["webhook_posts"])
            if statuses[post["seq"]] == "malformed"
        ],
    )


def test_ledger_has_no_duplicates_and_invalid_lines_are_stored_separately(
    spark, odd_dir, growing, output
):
    for messages_path in growing("finance_messages"):
        store = finance.book_expenses(spark, messages_path, output)
    assert_same_rows(store.read("ledger"), run_sql(odd_dir, finance_sql.FINANCE_LEDGER))
    invalid_sql = f"""SELECT seq, status AS reason FROM ({finance_sql.SESSIONIZE})
                  JOIN ({finance_sql.EXTRACT_TRANSACTIONS}) USING (seq) WHERE outcome = 'invalid'"""
    assert_same_rows(
        store.read("invalid_lines").select("seq", "reason"),
        run_sql(odd_dir, invalid_sql),
    )


def test_audit_and_outbox_have_no_duplicates_across_runs(
    spark, odd_dir, growing, seed, output
):
    for messages_path in growing("reminder_messages"):
        chat.record_commands(
            spark, messages_path, table_path(odd_dir, "bot_commands"), output
        )
        store = reminder_bot.build_list_outbox(spark, messages_path, seed, output)
    assert_same_rows(store.read("audit"), run_sql(odd_dir, chat_sql.COMMAND_AUDIT))
    assert_same_rows(
        store.read("outbox"), run_sql(odd_dir, reminder_bot_sql.REMINDER_LIST_MESSAGES)
    )


def test_commands_are_applied_once_across_runs(
    spark, odd, odd_dir, growing, seed, output
):
    for messages_path in growing("reminder_messages"):
        store = reminder_bot.apply_commands(spark, messages_path, seed, output)
    expected, _ = run_commands(
        odd["reminders"],
        records(extract_commands(load(spark, odd_dir, "reminder_messages"))),
    )
    assert_same_rows(store.table, expected.rows.values())
    assert store.last_id == expected.last_id


def test_deleted_reminder_id_is_not_reused_across_runs(spark, tmp_path, output):
    empty_seed = write_file(tmp_path / "empty.parquet", [], REMINDERS)
    # Synthetic chat messages, one per job run.
    for seq, text in enumerate(
        ["/reminderadd first", "/reminderdelete 1", "/reminderadd second"]
    ):
        messages_path = write_file(
            tmp_path / f"{seq}.parquet",
            [{"seq": seq, "ts": at(seq), "chat_id": 1, "text": text}],
            MESSAGES,
        )
        store = reminder_bot.apply_commands(spark, messages_path, empty_seed, output)
    assert to_sorted_tuples(store.table, "id", "text") == [(2, "second")]


@pytest.mark.parametrize(
    "faults",
    [
        [{"id": 30}],
        [{"id": 900}, {"id": 900}],
        [{"id": 900}, {"id": 901, "text": None}],
        [{"id": None}],
    ],
)
def test_append_rejects_duplicate_ids_and_null_required_fields(
    spark, odd, seed, output, faults
):
    with pytest.raises(ConstraintError):
        reminder_bot.start_up(spark, seed, output).append(
            make_df(
                spark,
                [odd["reminders"][0] | overrides for overrides in faults],
                REMINDERS,
            )
        )
    assert_same_rows(reminder_bot.start_up(spark, seed, output).table, odd["reminders"])


def test_export_writes_one_json_line_per_reminder(spark, odd, tmp_path, seed):
    backups.export_backup(spark, seed, str(tmp_path / "export"))
    lines = [
        line
        for part in (tmp_path / "export").glob("part-*")
        for line in part.read_bytes().splitlines()
    ]
    assert Counter(json.loads(line)["text"] for line in lines) == Counter(
        row["text"] for row in odd["reminders"]
    )


def test_exported_backup_restores_into_empty_table(spark, odd, tmp_path, seed, output):
    backups.export_backup(spark, seed, str(tmp_path / "export"))
    empty_seed = write_file(tmp_path / "empty.parquet", [], REMINDERS)
    store = backups.restore_backup(
        spark, str(tmp_path / "export"), empty_seed, output, lines_format="text"
    )
    assert_same_rows(store.table, odd["reminders"])


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path, output):
    (tmp_path / "lines").mkdir()
    for filename, line_numbers in {"a": range(1, 10), "b": range(10, 500)}.items():
        (tmp_path / "lines" / filename).write_text(
            "".join(f"{line_no}\n" for line_no in line_numbers)
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        store = backups.import_backup(
            spark, str(tmp_path / "lines"), output, lines_format="text"
        )
    assert to_sorted_tuples(store.read("quarantine"), "line_no", "body") == [
        (line_no, str(line_no)) for line_no in range(1, 500)
    ]


def test_restore_is_idempotent(spark, odd_dir, seed, output):
    for _ in range(2):
        store = backups.restore_backup(
            spark, table_path(odd_dir, "reminder_imports"), seed, output
        )
    assert store.read("restored").isEmpty()
    assert_same_rows(
        store.table,
        run_sql(odd_dir, reminder_writes_sql.RESTORE_REMINDERS).drop_columns("origin"),
    )
    rejected_sql = f"""SELECT line_no, status AS reason, body FROM ({reminder_writes_sql.IMPORT_RECORDS})
                   JOIN reminder_imports USING (line_no) WHERE status <> 'ok'"""
    assert_same_rows(store.read("quarantine"), run_sql(odd_dir, rejected_sql))


def test_edits_are_applied_once_across_runs_and_leave_no_orphan_cells(
    spark, odd, odd_dir, growing, output
):
    for edits_path in growing("matrix_edits"):
        edited = matrices.read_committed_matrices(
            matrices.replay_edits(spark, edits_path, odd_dir, output)
        )
    assert_same_rows(
        edited.grid().drop("has_cell"), build_edited_grid(odd, odd["matrix_edits"])
    )
    assert edited.cells.count() == edited.live_cells().count()


@pytest.mark.parametrize("job", [matrices.prune_matrices, matrices.extend_matrices])
def test_adds_and_deletes_preserve_unrelated_orphan_cells(
    spark, odd, odd_dir, tmp_path, output, job
):
    noop_edit = {
        "seq": 1,
        "ts": at(0),
        "matrix_id": "gone",
        "op": "delete_choice",
        "choice_id": "0",
    }
    store = job(
        spark,
        write_file(tmp_path / "edits.parquet", [noop_edit], TABLES["matrix_edits"]),
        odd_dir,
        output,
    )
    assert_same_rows(store.read("matrix_cells"), odd["matrix_cells"])


def test_cell_upsert_does_not_require_choice_or_criterion_tables(
    spark, odd, odd_dir, tmp_path, output
):
    write_file(
        tmp_path / "matrix_cells.parquet", odd["matrix_cells"], TABLES["matrix_cells"]
    )
    store = matrices.update_cells(
        spark, table_path(odd_dir, "matrix_edits"), str(tmp_path), output
    )
    assert_same_rows(
        store.read("matrix_cells"), run_sql(odd_dir, matrices_sql.UPSERT_CELLS)
    )

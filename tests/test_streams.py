"""Streams give the batch results however they are cut, across restarts and crashes. Chat turns are made up."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tallyhouse.operators.chat import webhooks
from tallyhouse.operators.chat.commands import audit_commands
from tallyhouse.operators.reminders.replay import CommandReplay
from tallyhouse.operators.reminders.replies import render_replies
from tallyhouse.plans.matrices import read_committed_matrices
from tallyhouse.queries import chat_sql, streams_sql
from tallyhouse.schemas import MESSAGES, TABLES
from tallyhouse.sources import store as store_module
from tallyhouse.sources.store import Append, Store
from tallyhouse.sources.tables import load, read_stream, table_path
from tallyhouse.streaming import chat, finance, matrices, reminders, runner
from tallyhouse.streaming.runner import UNBOUNDED_LATENESS, OrderedJob, OrderedOptions
from tests.helpers import (
    assert_same_rows,
    at,
    get_scanned_buckets,
    make_df,
    records,
    run_sql,
    settings,
    to_sorted_tuples,
    write_file,
)
from tests.one_at_a_time import build_edited_grid

LATENESS = timedelta(minutes=10)

# Per job: its streamed logs, its stored inputs, the table that it keeps and the SQL for that table.
JOBS = {
    finance.run_finance_bot: (
        ["webhook_posts"],
        [],
        "ledger",
        streams_sql.FINANCE_BOT_STREAM,
    ),
    finance.tag_messages: (
        ["finance_messages"],
        [],
        "tagged_messages",
        streams_sql.SESSIONIZE_STREAM,
    ),
    finance.sweep_sessions: (
        ["finance_messages"],
        [],
        "swept_sessions",
        streams_sql.EXPIRE_SESSIONS_STREAM,
    ),
    finance.track_daily_spending: (
        ["finance_messages"],
        [],
        "daily_spending",
        streams_sql.DAILY_SPENDING_STREAM,
    ),
    reminders.run_reminder_bot: (
        ["webhook_posts"],
        ["reminders", "bot_commands"],
        "reminders",
        streams_sql.REMINDER_BOT_STREAM,
    ),
    reminders.track_reminder_stats: (
        ["reminder_changes"],
        ["reminders"],
        "stats",
        streams_sql.REMINDER_STATS_STREAM,
    ),
    chat.track_retries: (
        ["webhook_posts"],
        [],
        "updates",
        streams_sql.WEBHOOK_RETRIES_STREAM,
    ),
    chat.track_command_usage: (
        ["finance_messages", "reminder_messages"],
        ["bot_commands"],
        "hourly_usage",
        streams_sql.COMMAND_USAGE_STREAM,
    ),
    matrices.track_rankings: (
        ["matrix_edits"],
        [None],
        "rankings",
        streams_sql.MATRIX_RANKING_STREAM,
    ),
}


@pytest.fixture(scope="module", autouse=True)
def few_state_stores(spark):
    """Every partition has a state store that writes files in every batch, however few rows it holds."""
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def deliveries(log: list[dict], count: int) -> list[list[dict]]:
    """A log cut into files, with each row and each of its copies delayed by less than the lateness."""
    random = Random(len(log))
    arrived = sorted(log, key=lambda row: row["ts"] + LATENESS * 0.99 * random.random())
    return [
        arrived[part * len(log) // count : (part + 1) * len(log) // count]
        for part in range(count)
    ]


def write_stream_file(folder, number: int, rows: list[dict], schema) -> None:
    """Make a file appear whole in a streamed folder, dated by its number."""
    draft = write_file(folder / "_draft", rows, schema)
    os.utime(draft, (at(number).timestamp(),) * 2)
    os.rename(draft, folder / f"{number}.parquet")


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, odd, odd_dir, tmp_path_factory):
    """Per selected job, its store after two files and after a restart with the third. Tables get several buckets."""

    def run(job, folder):
        logs, stored, *_ = JOBS[job]
        inputs = [str(folder / log) for log in logs] + [
            table_path(odd_dir, name) if name else odd_dir for name in stored
        ]
        stores = []
        for files in ([0, 1], [2]):
            for log in logs:
                for number in files:
                    write_stream_file(
                        folder / log,
                        number,
                        deliveries(odd[log], 3)[number],
                        TABLES[log],
                    )
            options = OrderedOptions(
                LATENESS, files_per_batch=1, end_of_input=2 in files
            )
            stores.append(
                job(
                    spark,
                    *inputs,
                    str(folder / "output"),
                    str(folder / "checkpoint"),
                    options,
                )
            )
        return stores

    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(store_module, "BUCKET_BYTES", 800)
        return {
            job: pool.submit(run, job, tmp_path_factory.mktemp(job.__name__))
            for job in dict.fromkeys(jobs)
        }


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_cut_shuffled_and_restarted_stream_gives_the_batch_result(
    interrupted_runs, odd_dir, job
):
    midway, final = (
        store.read(JOBS[job][2]).toArrow() for store in interrupted_runs[job].result()
    )
    expected = run_sql(odd_dir, JOBS[job][-1])
    assert midway.num_rows > 0
    assert_same_rows(final.select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("job", "bot"),
    [(finance.run_finance_bot, "finance"), (reminders.run_reminder_bot, "reminder")],
)
def test_each_malformed_post_is_quarantined_once_across_a_restart(
    interrupted_runs, odd_dir, job, bot
):
    malformed = f"SELECT seq FROM ({chat_sql.WEBHOOK_INGEST}) WHERE status = 'malformed' AND bot = '{bot}'"
    expected = run_sql(
        odd_dir, f"SELECT DISTINCT * FROM webhook_posts WHERE seq IN ({malformed})"
    )
    assert expected.num_rows > 0
    assert_same_rows(interrupted_runs[job].result()[-1].read("quarantine"), expected)


@pytest.mark.parametrize("job", [reminders.run_reminder_bot])
def test_the_live_bots_audit_and_replies_equal_the_batch_ones_across_a_restart(
    spark, interrupted_runs, odd_dir, job
):
    store = interrupted_runs[job].result()[-1]
    posts = load(spark, odd_dir, "webhook_posts")
    messages = webhooks.filter_text_messages(
        webhooks.decode_posts(webhooks.filter_posts_for_bot(posts, "reminder"))
    )
    assert_same_rows(
        store.read("audit"),
        audit_commands(messages, load(spark, odd_dir, "bot_commands")),
    )
    assert_same_rows(
        store.read("outbox"),
        render_replies(CommandReplay(load(spark, odd_dir, "reminders"), messages)),
    )
    commands = to_sorted_tuples(store.read("audit").filter("command <> 'ping'"), "seq")
    assert (
        commands
        and to_sorted_tuples(store.read("outbox").filter("piece = 1"), "seq")
        == commands
    )


@pytest.mark.parametrize("job", [reminders.track_reminder_stats])
def test_one_call_needs_one_bucket_of_the_reminder_table(spark, interrupted_runs, job):
    store = interrupted_runs[job].result()[-1]
    assert_same_rows(store.read("owners"), store.table.select("chat_id", "id"))
    call = make_df(
        spark,
        [{"id": to_sorted_tuples(store.table, "id")[0][0]}],
        TABLES["reminder_changes"],
    )
    near = store.rows_near(call.limit(0), call)
    assert near.join(call, "id").count() == 1
    assert len(get_scanned_buckets(near)) <= 1 < len(get_scanned_buckets(store.table))


def test_the_live_editor_gives_the_grid_of_a_plain_loop(spark, odd, odd_dir, tmp_path):
    locations = [
        str(tmp_path / "edits"),
        odd_dir,
        str(tmp_path / "output"),
        str(tmp_path / "checkpoint"),
    ]
    for number, edits in enumerate(deliveries(odd["matrix_edits"], 2)):
        write_stream_file(tmp_path / "edits", number, edits, TABLES["matrix_edits"])
        store = matrices.run_editor(
            spark, *locations, OrderedOptions(LATENESS, end_of_input=number == 1)
        )
    edited = read_committed_matrices(store)
    assert_same_rows(
        edited.grid().drop("has_cell"), build_edited_grid(odd, odd["matrix_edits"])
    )
    assert edited.cells.count() == edited.live_cells().count()


def turn(seq: int, second: float, text: str = "hello", chat_id: int = 1) -> dict:
    return {
        "seq": seq,
        "ts": at(second),
        "chat_id": chat_id,
        "chat_type": "private",
        "text": text,
    }


def test_a_silent_chats_session_is_swept_by_other_traffic_or_a_heartbeat(
    spark, tmp_path
):
    options = OrderedOptions(LATENESS)
    locations = [str(tmp_path / name) for name in ("log", "output", "checkpoint")]
    sessions = [
        turn(1, 0, "/log-finance"),
        turn(2, 5, "3, tea"),
        turn(3, 300, "/log-finance", 2),
    ]
    write_stream_file(
        tmp_path / "log", 0, [*sessions, turn(4, 959, chat_id=3)], MESSAGES
    )
    assert (
        finance.sweep_sessions(spark, *locations, options)
        .read("swept_sessions")
        .isEmpty()
    )

    # This moves the watermark onto the first sweep without releasing any row.
    write_stream_file(tmp_path / "log", 1, [turn(5, 960, "", 3)], MESSAGES)
    store = finance.sweep_sessions(spark, *locations, options)
    assert to_sorted_tuples(
        store.read("swept_sessions"), "open_seq", "swept_at", "transactions"
    ) == [(1, at(360), 1)]
    assert to_sorted_tuples(store.read("open_sessions"), "seq") == [(3,)]

    runner.send_heartbeat(spark, locations[-1], lit(at(660)))
    store = finance.sweep_sessions(spark, *locations, options)
    assert to_sorted_tuples(store.read("swept_sessions"), "open_seq") == [(1,), (3,)]
    assert store.read("open_sessions").isEmpty()


@pytest.fixture
def count_usage(spark, tmp_path):
    """Deliver one more file to each bot's log, and run the usage stream until it has caught up."""
    command = {"bot": "finance", "command_name": "help", "command_key": "help"}
    write_file(tmp_path / "registry", [command], TABLES["bot_commands"])
    locations = [
        str(tmp_path / name)
        for name in ("finance", "reminder", "registry", "output", "checkpoint")
    ]

    def run(
        number: int, to_finance: list[dict], to_reminder: list[dict]
    ) -> list[tuple]:
        write_stream_file(tmp_path / "finance", number, to_finance, MESSAGES)
        write_stream_file(tmp_path / "reminder", number, to_reminder, MESSAGES)
        usage = chat.track_command_usage(spark, *locations).read("hourly_usage")
        return to_sorted_tuples(
            usage, "bot", "label", "hour_start", "messages", "first_ts", "last_ts"
        )

    return run


def test_usage_counts_copies_once_among_late_null_and_empty_input(count_usage):
    assert count_usage(0, [], []) == []
    first = [
        turn(1, 5, "/help"),
        turn(-(2**63), 6, None),
        turn(None, 7),
        turn(2**63 - 1, 3600),
    ]
    count_usage(1, first * 2, [turn(1, 5, "/help"), turn(2, 0) | {"ts": None}])
    count_usage(2, [turn(1, 5, "/help"), turn(2, 1, "/help")], [turn(None, 8, "")] * 2)
    assert count_usage(
        3, [*first, turn(2, 7200), turn(5000, 9, "/help")], [turn(None, 8, "")]
    ) == [
        ("finance", "/help", at(0), 3, at(1), at(9)),
        ("finance", "ignored", at(0), 1, at(6), at(6)),
        ("finance", "plain", at(0), 1, at(7), at(7)),
        ("finance", "plain", at(3600), 1, at(3600), at(3600)),
        ("reminder", "ignored", at(0), 1, at(8), at(8)),
        ("reminder", "plain", None, 1, None, None),
        ("reminder", "unknown", at(0), 1, at(5), at(5)),
    ]


def test_usage_survives_a_crash_after_its_commit_without_spark_state(
    count_usage, tmp_path, monkeypatch
):
    commit = Store.commit
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(
            Store,
            "commit",
            lambda *arguments, **marks: commit(*arguments, **marks) or 1 / 0,
        )
        count_usage(0, [turn(1, 0)], [])
    assert count_usage(1, [turn(1, 0), turn(2, 1)], []) == [
        ("finance", "plain", at(0), 2, at(0), at(1))
    ]
    assert not (tmp_path / "checkpoint" / "query" / "state").exists()


def test_usage_is_not_continued_without_the_list_of_counted_messages(
    spark, count_usage, tmp_path
):
    Store(spark, str(tmp_path / "output")).commit({"hourly_usage": spark.range(1)})
    with pytest.raises(ValueError, match="new output and checkpoint"):
        count_usage(0, [turn(1, 0)], [])


def test_a_batch_meets_only_the_counted_messages_near_its_own(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    counted = spark.range(50_000).selectExpr("'finance' AS bot", "id AS seq")
    store.commit({"counted_messages": counted})
    near = chat._read_counted_messages(store, counted.filter("seq IN (1000, 49160)"))
    assert to_sorted_tuples(near, "seq") == [
        (seq,) for seq in (*range(1000, 1024), *range(49152, 49161))
    ]


class FaultInjectingCopyJob:
    """An ordered stream that copies its log, and can crash just before or after a commit."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.batches = []

    def run(
        self, options: OrderedOptions, crash: str = "", checkpoint: str = "checkpoint"
    ) -> list[int]:
        def step(batch: runner.Batch) -> None:
            assert crash != "before"
            batch.commit({"copy": Append(batch.rows.distinct())})
            self.batches.append(to_sorted_tuples(batch.rows, "ts", "seq"))
            assert crash != "after"

        store = Store(self.spark, str(self.folder / "output"))
        log = read_stream(self.spark, str(self.folder / "log"), MESSAGES)
        runner.run_ordered_stream(
            log, store, str(self.folder / checkpoint), options, OrderedJob(step)
        )
        return [seq for (seq,) in to_sorted_tuples(store.read("copy"), "seq")]


def test_a_crash_on_either_side_of_a_commit_loses_and_repeats_nothing(spark, tmp_path):
    copier = FaultInjectingCopyJob(spark, tmp_path)
    options = OrderedOptions(LATENESS)
    write_stream_file(
        tmp_path / "log", 0, [turn(1, -3e9), turn(2, 0), turn(3, 900)], MESSAGES
    )
    for crash in ("before", "after"):
        with pytest.raises(StreamingQueryException):
            copier.run(options, crash)
    assert copier.run(options) == [1, 2]

    with pytest.raises(ValueError, match="kept by the stream"):
        copier.run(options, checkpoint="another")
    shutil.rmtree(tmp_path / "checkpoint")
    with pytest.raises(ValueError, match="is gone"):
        copier.run(options)


def test_a_running_stream_picks_up_new_files_until_it_is_stopped(spark, tmp_path):
    def wait_for_commits(count: int) -> None:
        deadline = time.monotonic() + 120
        while (
            Store(spark, str(tmp_path / "output")).version < count
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)

    write_stream_file(tmp_path / "log", 0, [turn(1, 0)], MESSAGES)
    with ThreadPoolExecutor(1) as pool:
        copied = pool.submit(
            FaultInjectingCopyJob(spark, tmp_path).run,
            OrderedOptions(timedelta(0), interval=timedelta(seconds=0.2)),
        )
        wait_for_commits(2)
        write_stream_file(tmp_path / "log", 1, [turn(2, 1)], MESSAGES)
        wait_for_commits(4)
        for query in spark.streams.active:
            query.stop()
    assert copied.result() == [1, 2]


def test_rows_beyond_the_lateness_are_kept_apart_with_a_warning(
    spark, tmp_path, caplog
):
    copier = FaultInjectingCopyJob(spark, tmp_path)
    options = OrderedOptions(LATENESS)
    write_stream_file(tmp_path / "log", 0, [turn(1, 0), turn(2, 900)], MESSAGES)
    assert copier.run(options) == [1]
    write_stream_file(
        tmp_path / "log", 1, [turn(2, 900), turn(3, 299), turn(4, 301)], MESSAGES
    )
    assert copier.run(replace(options, end_of_input=True)) == [1, 2, 4]
    assert records(Store(spark, str(tmp_path / "output")).read("late_rows")) == [
        turn(3, 299)
    ]
    assert "has 1 rows" in caplog.text


def test_a_late_malformed_post_still_reaches_the_quarantine_once(spark, tmp_path):
    locations = [str(tmp_path / name) for name in ("posts", "output", "checkpoint")]
    posts = [
        {"seq": seq, "ts": at(second), "bot": "finance", "body": "{"}
        for seq, second in enumerate([0, 900, 1])
    ]
    for number, arrived in enumerate([posts[:2], posts[::2]]):
        write_stream_file(tmp_path / "posts", number, arrived, TABLES["webhook_posts"])
        store = finance.run_finance_bot(spark, *locations, OrderedOptions(LATENESS))
    assert to_sorted_tuples(store.read("quarantine"), "seq", "body") == [
        (0, "{"),
        (2, "{"),
    ]


def test_a_backlog_is_released_in_bounded_slices_without_spark_state(spark, tmp_path):
    copier = FaultInjectingCopyJob(spark, tmp_path)
    log = [turn(seq, seq * 37 % 100) for seq in range(200)]
    for number in range(2):
        write_stream_file(tmp_path / "log", number, log[number::2], MESSAGES)
    options = OrderedOptions(
        UNBOUNDED_LATENESS, rows_per_slice=50, end_of_input=True, files_per_batch=1
    )
    with pytest.raises(AssertionError):
        copier.run(options, crash="after")
    assert copier.run(options) == list(range(200))
    assert sum(copier.batches, []) == sorted((row["ts"], row["seq"]) for row in log)
    assert max(map(len, copier.batches)) <= 54
    assert not (tmp_path / "checkpoint" / "query" / "state").exists()

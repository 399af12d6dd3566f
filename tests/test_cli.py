"""Tests for the command-line interface."""

import pytest

from tallyhouse import cli
from tallyhouse.queries import finance_sql, reminder_reads_sql
from tallyhouse.queries.catalog import all_queries
from tallyhouse.schemas import BOT_COMMANDS, MESSAGES
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import table_path
from tests.helpers import assert_same_rows, at, run_sql, to_sorted_tuples, write_file


def test_every_query_is_listed_with_a_summary(capsys):
    cli.main(["list-queries"])
    assert (
        dict(
            line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
        ).keys()
        == all_queries().keys()
    )


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_job_reports_missing_required_arguments(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job.__name__.replace("_", "-")])
    assert "the following arguments are required: --" in capsys.readouterr().err


def test_query_writes_parquet_output(spark, odd_dir, tmp_path):
    output = str(tmp_path / "stats")
    cli.main(
        [
            "query",
            "--name",
            "reminder_stats",
            "--data-dir",
            odd_dir,
            "--output",
            output,
        ],
        spark,
    )
    assert_same_rows(
        spark.read.parquet(output), run_sql(odd_dir, reminder_reads_sql.REMINDER_STATS)
    )
    with pytest.raises(SystemExit, match="no query 'other'"):
        cli.main(["query", "--name", "other", "--data-dir", odd_dir], spark)


def test_streaming_job_accepts_options_and_show_prints_its_table(
    spark, odd_dir, tmp_path, capsys
):
    output = str(tmp_path / "output")
    checkpoint = str(tmp_path / "checkpoint")
    path_args = [
        "--messages",
        table_path(odd_dir, "finance_messages"),
        "--output",
        output,
        "--checkpoint",
        checkpoint,
    ]
    cli.main(
        ["sweep-sessions", *path_args, "--lateness", "60", "--end-of-input"], spark
    )
    assert_same_rows(
        Store(spark, output).read("swept_sessions"),
        run_sql(odd_dir, finance_sql.EXPIRE_SESSIONS),
    )
    cli.main(["show", "--output", output, "--table", "swept_sessions"], spark)
    assert "swept_at" in capsys.readouterr().out


def test_ordered_stream_requires_lateness_argument(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["sweep-sessions", "--messages", "m", "--output", "o", "--checkpoint", "c"]
        )
    assert "required: --lateness" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("override", "booked"), [([], [(1,)]), (["--session-seconds", "90"], [(1,), (2,)])]
)
def test_session_timeout_defaults_to_registry_unless_overridden(
    spark, tmp_path, override, booked
):
    pay_command = {
        "bot": "finance",
        "command_name": "pay",
        "needs_session": True,
        "timeout_minutes": 1,
    }
    # Synthetic chat messages.
    rows = [
        {
            "seq": seq,
            "ts": at(40 * seq),
            "chat_id": 1,
            "chat_type": "private",
            "text": text,
        }
        for seq, text in enumerate(["/pay", "1, tea", "2, tea", "3, tea"])
    ]
    registry = write_file(tmp_path / "r", [pay_command], BOT_COMMANDS)
    messages = write_file(tmp_path / "m", rows, MESSAGES)
    output = str(tmp_path / "output")
    cli.main(
        [
            "book-expenses",
            "--messages",
            messages,
            "--output",
            output,
            "--registry",
            registry,
            *override,
        ],
        spark,
    )
    assert to_sorted_tuples(Store(spark, output).read("ledger"), "seq") == booked

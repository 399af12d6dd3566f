"""Command-line interface. Each job is a subcommand whose options are derived from the job function's parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from tallyhouse.operators.finance.rules import DEFAULT_RULES, SessionRules
from tallyhouse.plans import (
    backups,
    chat,
    finance,
    matrices,
    predictions,
    reminder_bot,
    reminder_changes,
)
from tallyhouse.queries.catalog import all_queries
from tallyhouse.runtime import build_session
from tallyhouse.schemas import BOT_COMMANDS
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming import chat as chat_streams
from tallyhouse.streaming import finance as finance_streams
from tallyhouse.streaming import matrices as matrix_streams
from tallyhouse.streaming import reminders as reminder_streams
from tallyhouse.streaming.runner import OrderedOptions, StreamOptions

JOBS = (
    chat.ingest_webhooks,
    chat.record_commands,
    chat.answer_assistant_inbox,
    finance.book_expenses,
    reminder_bot.start_up,
    reminder_bot.apply_commands,
    reminder_bot.answer_commands,
    reminder_bot.build_list_outbox,
    reminder_changes.merge_changes,
    reminder_changes.insert_reminders,
    reminder_changes.patch_reminders,
    reminder_changes.mark_reminders,
    reminder_changes.delete_reminders,
    reminder_changes.erase_chats,
    reminder_changes.sync_database,
    backups.export_backup,
    backups.import_backup,
    backups.restore_backup,
    matrices.replay_edits,
    matrices.extend_matrices,
    matrices.prune_matrices,
    matrices.update_cells,
    matrices.report_decisions,
    predictions.fill_grades,
    predictions.score_reminders,
    predictions.categorize_expenses,
    finance_streams.run_finance_bot,
    finance_streams.tag_messages,
    finance_streams.sweep_sessions,
    finance_streams.track_daily_spending,
    reminder_streams.run_reminder_bot,
    reminder_streams.track_reminder_stats,
    chat_streams.track_retries,
    chat_streams.track_command_usage,
    matrix_streams.run_editor,
    matrix_streams.track_rankings,
)


def query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> None:
    """Run a built-in query on a data directory; print its first rows, or write it to a new Parquet directory."""
    if name not in all_queries():
        raise SystemExit(f"There is no query {name!r}; `list-queries` names them all.")
    result = all_queries()[name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def show(spark: SparkSession, output: str, table: str) -> None:
    """Print the first rows of a table that a job has committed."""
    Store(spark, output).read(table).show()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = vars(_build_parser().parse_args(argv))
    job = args.pop("job")
    if job is None:
        for name, query_fn in all_queries().items():
            print(f"{name:34} {_get_docstring_summary(query_fn)}")
        return
    spark = spark or build_session()
    if "interval" in args:
        options_cls = OrderedOptions if "lateness" in args else StreamOptions
        args["options"] = options_cls(
            **{field.name: args.pop(field.name) for field in fields(options_cls)}
        )
    if "session_seconds" in args:
        args["rules"] = _build_session_rules(
            spark, args.pop("registry"), args.pop("session_seconds")
        )
    logging.basicConfig()
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    job(spark, **args)


def _build_session_rules(
    spark: SparkSession, registry: str | None, seconds: int | None
) -> SessionRules:
    rules = (
        SessionRules.from_registry(read_table(spark, registry, BOT_COMMANDS))
        if registry
        else DEFAULT_RULES
    )
    return rules if seconds is None else replace(rules, lifetime_seconds=seconds)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser(
        "list-queries", help="Name the ready-made queries."
    ).set_defaults(job=None)
    for job in (query, show, *JOBS):
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job),
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is str:
        parser.add_argument(
            flag,
            required=parameter.default is parameter.empty,
            default=parameter.default,
        )
    elif parameter.annotation is datetime:
        parser.add_argument(
            flag,
            required=True,
            type=_instant,
            help="ISO 8601; UTC unless it has an offset",
        )
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.annotation is SessionRules:
        parser.add_argument(
            "--registry",
            help="take the commands and the session timeout from this table",
        )
        parser.add_argument(
            "--session-seconds",
            type=int,
            metavar="SECONDS",
            help="how long a session lasts",
        )
    elif parameter.annotation in (StreamOptions, OrderedOptions):
        duration_kwargs = {"type": _seconds, "metavar": "SECONDS"}
        parser.add_argument(
            "--interval",
            **duration_kwargs,
            help="keep running, with a batch this often",
        )
        parser.add_argument(
            "--files-per-batch",
            type=int,
            metavar="N",
            default=StreamOptions.files_per_batch,
        )
        if parameter.annotation is OrderedOptions:
            parser.add_argument(
                "--lateness",
                **duration_kwargs,
                required=True,
                help="how late a row may come",
            )
            parser.add_argument(
                "--rows-per-slice",
                type=int,
                metavar="N",
                default=OrderedOptions.rows_per_slice,
            )
            parser.add_argument(
                "--end-of-input",
                action="store_true",
                help="release all waiting rows, for good",
            )


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]

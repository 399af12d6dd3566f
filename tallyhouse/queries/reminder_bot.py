"""Queries on the reminder bot's commands and its replies."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.reminders import digests, replay
from tallyhouse.plans import reminder_bot as jobs
from tallyhouse.runtime import new_scratch_path
from tallyhouse.sources.tables import load, table_path


def materialize_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reminder table after applying all add, complete and delete commands."""
    return jobs.apply_commands(spark, *_get_job_paths(spark, data_dir)).table


def reminder_command_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each add, complete and delete command."""
    return _build_replay(spark, data_dir).outcomes().drop("text")


def check_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each complete and delete command against the stored table without applying it."""
    return replay.check_ownership(
        load(spark, data_dir, "reminder_messages"), load(spark, data_dir, "reminders")
    )


def answer_list_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each list command from the stored table without applying any commands."""
    return replay.answer_list_requests(
        load(spark, data_dir, "reminder_messages"), load(spark, data_dir, "reminders")
    )


def reminder_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each reminder with its validity interval."""
    return _build_replay(spark, data_dir).history()


def reminder_stats_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chat's statistics as of each stats command."""
    return _build_replay(spark, data_dir).stats_replies()


def reminder_list_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chat's reminders as of each list command."""
    return _build_replay(spark, data_dir).list_replies()


def reminder_list_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox messages for list commands."""
    return jobs.build_list_outbox(spark, *_get_job_paths(spark, data_dir)).read(
        "outbox"
    )


def reminder_search_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest matches as of each search command."""
    return _build_replay(spark, data_dir).search_replies()


def reminder_search_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the reply to each search command that has at least one match."""
    matches_df = _build_replay(spark, data_dir).search_replies()
    return digests.render_reports(matches_df, ["seq", "chat_id"], digests.SEARCH_HEADER)


def reminder_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reply to each command on the reminder table, split into message-sized chunks."""
    return jobs.answer_commands(spark, *_get_job_paths(spark, data_dir)).read("outbox")


def _build_replay(spark: SparkSession, data_dir: str) -> replay.CommandReplay:
    return replay.CommandReplay(
        load(spark, data_dir, "reminders"), load(spark, data_dir, "reminder_messages")
    )


def _get_job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    """Return the message log path, the seed table path and a new output path."""
    output_path = new_scratch_path(spark, "reminders")
    return (
        table_path(data_dir, "reminder_messages"),
        table_path(data_dir, "reminders"),
        output_path,
    )

"""Queries that run a streaming job over a bounded log and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.matrices import read_committed_matrices
from tallyhouse.queries.finance import TAG_COLUMNS
from tallyhouse.queries.matrices import GRID_COLUMNS
from tallyhouse.runtime import new_scratch_path
from tallyhouse.sources.tables import table_path
from tallyhouse.streaming import chat, finance, matrices, reminders
from tallyhouse.streaming.runner import UNBOUNDED_LATENESS, OrderedOptions

WHOLE_LOG = OrderedOptions(lateness=UNBOUNDED_LATENESS, end_of_input=True)


def finance_bot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw webhook posts through the finance bot and return the ledger."""
    return finance.run_finance_bot(
        spark, table_path(data_dir, "webhook_posts"), *_create_run_config(spark)
    ).read("ledger")


def sessionize_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each streamed finance message with its outcome and session."""
    store = finance.tag_messages(
        spark, table_path(data_dir, "finance_messages"), *_create_run_config(spark)
    )
    return store.read("tagged_messages").select(*TAG_COLUMNS)


def expire_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the abandoned sessions expired by the streaming job."""
    store = finance.sweep_sessions(
        spark, table_path(data_dir, "finance_messages"), *_create_run_config(spark)
    )
    return store.read("swept_sessions")


def daily_spending_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending per chat and day from the message stream."""
    store = finance.track_daily_spending(
        spark, table_path(data_dir, "finance_messages"), *_create_run_config(spark)
    )
    return store.read("daily_spending")


def reminder_bot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw webhook posts through the reminder bot and return the reminder table."""
    input_paths = (
        table_path(data_dir, name)
        for name in ("webhook_posts", "reminders", "bot_commands")
    )
    return reminders.run_reminder_bot(
        spark, *input_paths, *_create_run_config(spark), silent=True
    ).table


def reminder_outbox_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw webhook posts through the reminder bot and return the reply to each command."""
    input_paths = (
        table_path(data_dir, name)
        for name in ("webhook_posts", "reminders", "bot_commands")
    )
    return reminders.run_reminder_bot(
        spark, *input_paths, *_create_run_config(spark)
    ).read("outbox")


def reminder_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reminder statistics per chat from the change stream."""
    input_paths = (
        table_path(data_dir, name) for name in ("reminder_changes", "reminders")
    )
    return (
        reminders.track_reminder_stats(spark, *input_paths, *_create_run_config(spark))
        .read("stats")
        .drop("rate_text")
    )


def webhook_retries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first delivery and the delivery count for each webhook update."""
    return chat.track_retries(
        spark, table_path(data_dir, "webhook_posts"), *_create_run_config(spark)
    ).read("updates")


def command_usage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both bots' hourly traffic by route and registered command."""
    input_paths = (
        table_path(data_dir, name)
        for name in ("finance_messages", "reminder_messages", "bot_commands")
    )
    return chat.track_command_usage(
        spark, *input_paths, *_create_run_config(spark)
    ).read("hourly_usage")


def matrix_ranking_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each matrix's ranking from the stream of grade edits."""
    store = matrices.track_rankings(
        spark,
        table_path(data_dir, "matrix_edits"),
        data_dir,
        *_create_run_config(spark),
    )
    return store.read("rankings")


def matrix_edits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all edits through the matrix editor and return each matrix's grid."""
    store = matrices.run_editor(
        spark,
        table_path(data_dir, "matrix_edits"),
        data_dir,
        *_create_run_config(spark),
    )
    return read_committed_matrices(store).grid().select(*GRID_COLUMNS)


def _create_run_config(spark: SparkSession) -> tuple[str, str, OrderedOptions]:
    """A new output and checkpoint, and the options that drop no row and deliver the last ones too."""
    run_dir = new_scratch_path(spark, "stream")
    return f"{run_dir}/output", f"{run_dir}/checkpoint", WHOLE_LOG

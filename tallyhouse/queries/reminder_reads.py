"""Queries that read the stored reminder table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.reminders import digests, lookups, reports
from tallyhouse.plans.predictions import score_reminders
from tallyhouse.runtime import new_scratch_path
from tallyhouse.sources.tables import load, table_path

COMPLETION_TRAINING_ENDS = datetime(2025, 1, 1, tzinfo=UTC)


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reminder table with its declared schema."""
    return load(spark, data_dir, "reminders")


def lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reminder for each `get` request, if it exists."""
    return lookups.lookup_by_id(
        _load_requests(spark, data_dir, "get"), read_table(spark, data_dir)
    )


def ids_exist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the id in each `get` request exists."""
    return lookups.ids_exist(
        _load_requests(spark, data_dir, "get"), read_table(spark, data_dir)
    )


def reminders_for_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reminders matching each `list` request."""
    return lookups.reminders_for_chats(
        _load_requests(spark, data_dir, "list"), read_table(spark, data_dir)
    )


def search_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reminders matching each `search` request."""
    return lookups.search_reminders(
        _load_requests(spark, data_dir, "search"), read_table(spark, data_dir)
    )


def recent_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reminders created since the lookback cutoff of each `recent` request."""
    return lookups.recent_reminders(
        _load_requests(spark, data_dir, "recent"), read_table(spark, data_dir)
    )


def count_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reminders matching each `count` and `count_all` request."""
    return lookups.count_matches(
        _load_requests(spark, data_dir, "count", "count_all"),
        read_table(spark, data_dir),
    )


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page of records for each `page` request."""
    return lookups.page_records(
        _load_requests(spark, data_dir, "page"), read_table(spark, data_dir)
    )


def count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the reminder table."""
    return read_table(spark, data_dir).agg(F.count("*").alias("records"))


def count_by_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and completed reminders per chat."""
    return reports.chat_counts(read_table(spark, data_dir))


def number_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reminder a row number within its chat, newest first."""
    return lookups.number_reminders(
        read_table(spark, data_dir).select("id", "chat_id", "created_at")
    )


def latest_per_chat(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the latest `count` reminders per chat."""
    return lookups.latest_per_chat(read_table(spark, data_dir), count)


def reminder_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reminder counts and the completion rate per chat."""
    return reports.reminder_stats(read_table(spark, data_dir))


def reminder_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each chat's digest of active reminders, split in two if it exceeds the message limit."""
    digests_df = digests.render_reports(
        digests.list_active_reminders(read_table(spark, data_dir)), ["chat_id"]
    )
    return digests.split_long_text(digests_df).selectExpr(
        "chat_id", "piece", "entries AS active", "body"
    )


def reminder_digest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each chat's digest of active reminders as message-sized pages."""
    return digests.render_pages(
        digests.list_active_reminders(read_table(spark, data_dir)), ["chat_id"]
    )


def split_long_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reminder's text, split in two if it exceeds the message limit."""
    return digests.split_long_text(
        read_table(spark, data_dir).selectExpr("id", "text AS body")
    )


def reminder_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count created, completed and open reminders per chat and day."""
    return reports.daily_backlog(read_table(spark, data_dir))


def reminder_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the table for inconsistent timestamps, blank text and duplicate active reminders."""
    return reports.audit_table(read_table(spark, data_dir))


def completion_time_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of time to completion by creation month."""
    return reports.completion_time_quantiles(read_table(spark, data_dir))


def predict_reminder_completion(
    spark: SparkSession, data_dir: str, cutoff: datetime = COMPLETION_TRAINING_ENDS
) -> DataFrame:
    """Predict the completion probability of each reminder created at or after `cutoff`."""
    reminders_path = table_path(data_dir, "reminders")
    return score_reminders(
        spark, reminders_path, new_scratch_path(spark, "completion"), cutoff
    ).read("predictions")


def _load_requests(spark: SparkSession, data_dir: str, *ops: str) -> DataFrame:
    return lookups.filter_requests_by_op(
        load(spark, data_dir, "reminder_lookups"), *ops
    )

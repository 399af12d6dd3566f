"""Queries on the finance bot's messages: entries, sessions, the ledger and spending."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import segments
from tallyhouse.operators.chat import overview
from tallyhouse.operators.finance import (
    entries,
    ledger,
    session_reports,
    sessions,
    spelling,
    spending,
)
from tallyhouse.operators.reminders.replay import CommandReplay
from tallyhouse.operators.scale.skew import HotKeys
from tallyhouse.plans.finance import book_expenses
from tallyhouse.plans.predictions import categorize_expenses
from tallyhouse.runtime import new_scratch_path
from tallyhouse.sources.tables import load, table_path

TAG_COLUMNS = (
    "seq",
    "ts",
    "chat_id",
    "outcome",
    "open_seq",
    "date_option",
    "account_option",
)
CATEGORY_TRAINING_ENDS = datetime(2025, 5, 1, tzinfo=UTC)


def normalize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse user-entered monetary amounts into numbers."""
    return entries.normalize_amounts(load(spark, data_dir, "finance_messages"))


def extract_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message as an expense entry, reporting the reason if parsing fails."""
    return entries.extract_transactions(load(spark, data_dir, "finance_messages"))


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each private message with its outcome and session options."""
    return _load_sessionized_messages(spark, data_dir).select(*TAG_COLUMNS)


def session_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's open, expiry and close timestamps and its close reason."""
    return _load_sessions(spark, data_dir).drop("first_entry_at")


def expire_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return abandoned sessions with the time the cleanup sweep removed each one."""
    return session_reports.swept_sessions(_load_sessions(spark, data_dir))


def open_session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent open sessions over time."""
    return session_reports.open_session_count(_load_sessions(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily session funnel: sessions with an entry, time to first entry and close reasons."""
    return session_reports.session_funnel(_load_sessions(spark, data_dir))


def finance_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the expense booking job and return the stored ledger, with log lines and receipts."""
    messages_path = table_path(data_dir, "finance_messages")
    return book_expenses(spark, messages_path, new_scratch_path(spark, "ledger")).read(
        "ledger"
    )


def transaction_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each transaction by whether the user confirmed, rejected or re-entered it."""
    sessionized, hot_keys = _load_sessionized_with_hot_keys(spark, data_dir)
    return ledger.classify_confirmations(sessionized, hot_keys)


def lost_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid expense entries sent outside an open session."""
    sessionized, hot_keys = _load_sessionized_with_hot_keys(spark, data_dir)
    return ledger.lost_entries(sessionized, hot=hot_keys)


def misread_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions misparsed because of a comma in the amount, with corrected values."""
    return ledger.find_misparsed_amounts(_load_sessionized_messages(spark, data_dir))


def monthly_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending by chat, month and category."""
    sessionized, hot_keys = _load_sessionized_with_hot_keys(spark, data_dir)
    return spending.monthly_spending(ledger.transactions(sessionized), hot_keys)


def spending_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spending by month, account and category, with subtotals and a grand total."""
    return spending.spending_rollup(_load_ledger(spark, data_dir))


def account_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each expense with its row number and running totals within its account."""
    sessionized, hot_keys = _load_sessionized_with_hot_keys(spark, data_dir)
    return spending.account_running_totals(ledger.transactions(sessionized), hot_keys)


def recurring_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts booked once a month for at least three consecutive months."""
    return spending.find_recurring_expenses(_load_ledger(spark, data_dir))


def unusual_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier expenses above ten times the median for their chat and category."""
    sessionized, hot_keys = _load_sessionized_with_hot_keys(spark, data_dir)
    return spending.unusual_expenses(ledger.transactions(sessionized), hot=hot_keys)


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount quantiles per category."""
    return spending.amount_quantiles(_load_ledger(spark, data_dir))


def category_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group categories with their spelling variants."""
    return spelling.group_spelling_variants(
        spending.category_counts(_load_ledger(spark, data_dir))
    )


def suggest_expense_category(
    spark: SparkSession, data_dir: str, cutoff: datetime = CATEGORY_TRAINING_ENDS
) -> DataFrame:
    """Predict a category for each expense at or after the training cutoff."""
    messages_path = table_path(data_dir, "finance_messages")
    return categorize_expenses(
        spark, messages_path, new_scratch_path(spark, "categories"), cutoff
    ).read("predictions")


def spender_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular spenders into five segments by their category shares."""
    return segments.segment_chats(
        segments.category_shares(_load_ledger(spark, data_dir))
    )


def chat_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each chat's spending, most frequent category and current reminders."""
    replay = CommandReplay(
        load(spark, data_dir, "reminders"), load(spark, data_dir, "reminder_messages")
    )
    return overview.chat_overview(_load_ledger(spark, data_dir), replay.table())


def _load_sessionized_with_hot_keys(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, HotKeys]:
    messages = load(spark, data_dir, "finance_messages")
    hot_keys = sessions.find_hot_chats(messages)
    return sessions.sessionize(messages, hot=hot_keys), hot_keys


def _load_sessionized_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.sessionize(load(spark, data_dir, "finance_messages"))


def _load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_intervals(_load_sessionized_messages(spark, data_dir))


def _load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.transactions(_load_sessionized_messages(spark, data_dir))

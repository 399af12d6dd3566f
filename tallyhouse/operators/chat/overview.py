"""Build one profile per chat across the finance and reminder bots."""

from pyspark.sql import DataFrame

from tallyhouse.operators.finance.spending import spending_profiles
from tallyhouse.operators.reminders.reports import summarize_backlog


def chat_overview(ledger: DataFrame, reminders: DataFrame) -> DataFrame:
    """Return spending and reminder metrics for every chat that has a transaction or a reminder."""
    profiles = spending_profiles(ledger).join(
        summarize_backlog(reminders), "chat_id", "full"
    )
    return profiles.fillna(
        0, ["transactions", "spent", "active_reminders", "completed_reminders"]
    )

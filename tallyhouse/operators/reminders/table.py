"""Shared helpers for the reminder table: sort order, id assignment and constraint checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from tallyhouse.functions.times import log_order_key
from tallyhouse.operators.scale.ordered import with_row_number
from tallyhouse.schemas import LOG_ORDER, REMINDERS

COLUMNS = REMINDERS.fieldNames()
REQUIRED_COLUMNS = [field.name for field in REMINDERS if not field.nullable]


class ConstraintError(ValueError):
    """Raised when rows violate the reminder table's constraints."""


def newest_first() -> list[Column]:
    """Return the sort order for listing reminders."""
    return [desc("created_at"), desc("id")]


def get_max_id(reminders: DataFrame) -> int:
    """Return the maximum id in the table, or 0 if it is empty."""
    return reminders.agg(F.max("id")).first()[0] or 0


def build_new_reminders(additions: DataFrame, last_id: int) -> DataFrame:
    """Convert log entries with `chat_id`, `user_id` and `text` into active reminders.

    Ids are assigned after `last_id` in log order without gaps, because later entries reference
    reminders by id. The extra column `born` holds the entry's log position.
    """
    numbered = with_row_number(
        additions.select("seq", "ts", "chat_id", "user_id", "text"),
        [],
        LOG_ORDER,
        "place",
    )
    return numbered.select(
        (col("place") + last_id).alias("id"),
        "chat_id",
        "user_id",
        "text",
        lit(False).alias("completed"),
        lit(None).cast("timestamp").alias("completed_at"),
        col("ts").alias("created_at"),
        col("ts").alias("updated_at"),
        log_order_key().alias("born"),
    )


def is_after(event_col: str, start_col: str = "born") -> Column:
    """Check whether `event_col` is non-null and later than `start_col`. A null start precedes every log entry."""
    return expr(
        f"{event_col} IS NOT NULL AND ({start_col} IS NULL OR {event_col} > {start_col})"
    )


def check_constraints(reminders: DataFrame) -> None:
    """Raise `ConstraintError` if an id is duplicated or a required column contains a null."""
    has_null = expr(" OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS))
    id_stats = reminders.groupBy("id").agg(
        count("*").alias("copies"), F.max(has_null).alias("has_null")
    )
    for violation in id_stats.filter("copies > 1 OR has_null").take(1):
        reason = (
            f"has a null in one of {REQUIRED_COLUMNS}"
            if violation.has_null
            else "is repeated"
        )
        raise ConstraintError(f"Reminder id {violation.id} {reason}.")

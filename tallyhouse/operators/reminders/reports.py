"""Statistics and data quality checks for the reminder table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    lower,
    when,
)

from tallyhouse.functions.numbers import format_fixed_point
from tallyhouse.functions.quantiles import approximate_quantiles
from tallyhouse.functions.text import strip
from tallyhouse.functions.times import MICROS_PER_SECOND, format_month, to_utc_date
from tallyhouse.operators.scale.skew import salted_join


def chat_counts(reminders: DataFrame) -> DataFrame:
    """Count the `total` and `completed` reminders per chat."""
    return reminders.groupBy("chat_id").agg(
        count("*").alias("total"), count_if("completed").alias("completed")
    )


def with_completion_rate(counts: DataFrame) -> DataFrame:
    """Add `active`, `completion_rate` (percent) and its formatted `rate_text`, derived from `total` and `completed`."""
    rates = counts.selectExpr(
        "*",
        "total - completed AS active",
        "coalesce(try_divide(completed, total) * 100, 0) AS completion_rate",
    )
    return rates.withColumn("rate_text", format_fixed_point(col("completion_rate"), 1))


def reminder_stats(reminders: DataFrame) -> DataFrame:
    """Return the total, completed and active reminder counts and the completion rate per chat."""
    return with_completion_rate(chat_counts(reminders))


def summarize_backlog(reminders: DataFrame) -> DataFrame:
    """Per chat: its active and completed reminders, and when the oldest active one was created."""
    return reminders.groupBy("chat_id").agg(
        expr("count_if(NOT completed) AS active_reminders"),
        expr("count_if(completed) AS completed_reminders"),
        expr("min(created_at) FILTER (WHERE NOT completed) AS oldest_active_at"),
    )


def daily_backlog(reminders: DataFrame) -> DataFrame:
    """Return the created, finished and end-of-day backlog counts for each chat and day with activity.

    The completion date falls back to `updated_at` if `completed_at` is null, and never precedes the creation date.
    """
    created_date = to_utc_date("created_at")
    completed_date = when(
        col("completed"),
        greatest(created_date, to_utc_date(coalesce("completed_at", "updated_at"))),
    )
    events = reminders.select(
        "chat_id", created_date.alias("start"), completed_date.alias("finish")
    ).selectExpr(
        "chat_id", "stack(2, start, 1, 0, finish, 0, 1) AS (day, created, finished)"
    )
    daily_counts = (
        events.filter("day IS NOT NULL")
        .groupBy("chat_id", "day")
        .agg(F.sum("created").alias("created"), F.sum("finished").alias("finished"))
    )
    # Each window partition has at most one row per calendar day, regardless of chat size.
    cumulative_window = Window.partitionBy("chat_id").orderBy("day")
    return daily_counts.withColumn(
        "backlog", F.sum(expr("created - finished")).over(cumulative_window)
    )


def completion_time_quantiles(reminders: DataFrame) -> DataFrame:
    """Return approximate quantiles of time to completion in whole seconds, by creation month and overall (`all`)."""
    durations = reminders.filter("completed AND completed_at >= created_at").select(
        explode(array(format_month(to_utc_date("created_at")), lit("all"))).alias(
            "month"
        ),
        expr(
            f"(unix_micros(completed_at) - unix_micros(created_at)) DIV {MICROS_PER_SECOND} AS seconds"
        ),
    )
    return durations.groupBy("month").agg(
        count("*").alias("finished"), *approximate_quantiles("seconds")
    )


def audit_table(reminders: DataFrame) -> DataFrame:
    """Return one row per reminder and data quality `issue`: inconsistent timestamps, blank text, or a duplicate.

    An active reminder is a duplicate if an older active reminder in its chat, `first_id`, has the same
    text, ignoring case and surrounding whitespace.
    """
    checks = {
        "missing_stamp": expr("completed AND completed_at IS NULL"),
        "stray_stamp": expr("NOT completed AND completed_at IS NOT NULL"),
        "completed_before_created": expr("completed_at < created_at"),
        "updated_before_created": expr("updated_at < created_at"),
        "blank_text": strip("text") == "",
    }
    failed_checks = array_compact(
        array(*(when(condition, issue) for issue, condition in checks.items()))
    )
    row_issues = reminders.select(
        "id", explode(failed_checks).alias("issue"), "chat_id"
    )

    normalized_text = lower(strip("text")).alias("task")
    active_reminders = (
        reminders.filter("NOT completed")
        .select("id", "chat_id", "created_at", normalized_text)
        .filter("task <> ''")
    )
    text_groups = active_reminders.groupBy("chat_id", "task").agg(
        expr("min(struct(created_at, id)).id AS first_id"), count("*").alias("copies")
    )
    duplicates = salted_join(
        active_reminders, text_groups.filter("copies > 1"), ["chat_id", "task"]
    ).filter("id <> first_id")
    duplicate_issues = duplicates.selectExpr(
        "id", "'duplicate_active' AS issue", "chat_id", "first_id"
    )
    return row_issues.unionByName(duplicate_issues, allowMissingColumns=True)

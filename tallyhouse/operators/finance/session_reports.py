"""Reports on the session table built by `session_intervals`."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from tallyhouse.functions.times import seconds_between, to_utc_date
from tallyhouse.operators.scale.ordered import (
    compute_medians,
    with_running_aggregates,
    running_sum,
)
from tallyhouse.runtime import materialize


def open_session_count(sessions: DataFrame) -> DataFrame:
    """Count opened, closed and concurrent sessions at each timestamp where a session opens or closes.

    A session past its deadline counts as open until it is swept.
    """
    events = sessions.selectExpr(
        "stack(2, opened_at, 1, 0, closed_at, 0, 1) AS (instant, opened, closed)"
    )
    event_counts = events.groupBy("instant").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed")
    )
    return with_running_aggregates(
        event_counts, [], ["instant"], held=running_sum(expr("opened - closed"))
    )


def get_open_sessions_at(sessions: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the sessions open at `timestamp`; `overdue` flags those that the next sweep will remove."""
    as_of = lit(timestamp)
    open_sessions = sessions.filter(
        (col("opened_at") <= as_of) & (as_of < col("closed_at"))
    )
    return open_sessions.withColumn("overdue", as_of > col("expires_at"))


def swept_sessions(sessions: DataFrame) -> DataFrame:
    """Return sessions closed by a cleanup sweep rather than a message, with the sweep time."""
    return sessions.filter("close_reason = 'swept'").selectExpr(
        "open_seq",
        "chat_id",
        "opened_at",
        "expires_at",
        "closed_at AS swept_at",
        "transactions",
    )


def session_funnel(sessions: DataFrame) -> DataFrame:
    """Summarize sessions by start date: how many led to an entry, close reasons and median time to first entry."""
    time_to_first_entry = seconds_between("opened_at", "first_entry_at").alias("wait")
    session_metrics = materialize(
        sessions.select(
            to_utc_date("opened_at").alias("day"),
            "close_reason",
            "transactions",
            "invalid_lines",
            time_to_first_entry,
        )
    )
    counts = session_metrics.groupBy("day").agg(
        count("*").alias("sessions"),
        count("wait").alias("productive"),
        *(
            count_if(col("close_reason") == reason).alias(reason)
            for reason in ("cancelled", "expired", "swept")
        ),
        F.sum("transactions").alias("transactions"),
        F.sum("invalid_lines").alias("invalid_lines"),
    )
    return counts.join(
        compute_medians(session_metrics, ["day"], "wait").selectExpr(
            "day", "median AS median_wait"
        ),
        "day",
        "left",
    )

"""Batch lookups over DataFrames of read requests. Each request must have a unique `seq`.

A `max_rows` that is null or below 1 means no limit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, expr, lit, when

from tallyhouse.functions.times import MICROS_PER_DAY
from tallyhouse.operators.reminders.search import prune_to_top_matches, find_matches
from tallyhouse.operators.reminders.table import COLUMNS, newest_first
from tallyhouse.operators.scale.ordered import (
    with_row_number,
    with_running_aggregates,
    running_count,
    top_n_per_group,
)
from tallyhouse.operators.scale.skew import explode_range, salted_join
from tallyhouse.runtime import materialize, spool

DEFAULT_DAYS_BACK = 7

# Larger than any valid date range, but small enough not to overflow when converted to microseconds.
_MAX_DAYS = 10_000_000


def filter_requests_by_op(requests: DataFrame, *ops: str) -> DataFrame:
    """Filter a read request log to the given operations and deduplicate it."""
    return requests.filter(col("op").isin(*ops)).distinct()


def lookup_by_id(requests: DataFrame, reminders: DataFrame) -> DataFrame:
    """Look up each request's `id`, returning a `found` flag and the reminder's columns."""
    joined = requests.select("seq", "id").join(reminders, "id", "left")
    return joined.select("seq", col("chat_id").isNotNull().alias("found"), *COLUMNS)


def ids_exist(requests: DataFrame, reminders: DataFrame) -> DataFrame:
    """Return a `found` flag for each request's `id`, reading only the table's id column."""
    existing_ids = reminders.select("id", lit(True).alias("found"))
    return requests.join(existing_ids, "id", "left").selectExpr(
        "seq", "id", "found IS NOT NULL AS found"
    )


def count_matches(requests: DataFrame, reminders: DataFrame) -> DataFrame:
    """Count the reminders matching each request's chat and optional status. Op `count_all` counts the whole table."""
    chat_counts = reminders.groupBy("chat_id").agg(
        F.count("*").alias("total"), count_if("completed").alias("done")
    )
    joined = salted_join(
        requests.select("seq", "op", "chat_id", "completed"),
        chat_counts,
        ["chat_id"],
        "left",
    )
    count_in_chat = expr(
        "coalesce(CASE WHEN completed THEN done WHEN NOT completed THEN total - done ELSE total END, 0)"
    )
    match_count = when(
        col("op") == "count_all", reminders.agg(F.count("*")).scalar()
    ).otherwise(count_in_chat)
    return joined.select(
        "seq", "op", "chat_id", "completed", match_count.alias("matches")
    )


def reminders_for_chats(requests: DataFrame, reminders: DataFrame) -> DataFrame:
    """Return the latest `max_rows` reminders in each request's chat, optionally filtered by `completed`."""
    view = status_to_view(col("completed"))
    view_requests = requests.select("seq", "chat_id", "max_rows", view.alias("view"))
    candidates = _filter_to_requested_chats(reminders, view_requests).withColumn(
        "view", explode(array(lit("all"), view))
    )
    return _get_latest_matches(
        view_requests, candidates, ["chat_id", "view"], reminders
    )


def recent_reminders(requests: DataFrame, reminders: DataFrame) -> DataFrame:
    """Return the latest `max_rows` reminders in each request's chat created at most `days_back` days before `ts`."""
    clamped_days = f"least(greatest(coalesce(days_back, {DEFAULT_DAYS_BACK}), -{_MAX_DAYS}), {_MAX_DAYS})"
    cutoff = f"timestamp_micros(unix_micros(ts) - {clamped_days} * {MICROS_PER_DAY}) AS created_at"
    cutoff_requests = requests.selectExpr("seq", "chat_id", "max_rows", cutoff)
    return _get_latest_matches(
        cutoff_requests,
        _filter_to_requested_chats(reminders, cutoff_requests),
        ["chat_id"],
        reminders,
    )


def search_reminders(requests: DataFrame, reminders: DataFrame) -> DataFrame:
    """Return the latest `max_rows` reminders in each request's chat that contain `term`, ignoring case.

    `%` and `_` are wildcards and backslash is the escape character. A blank term matches nothing.
    """
    texts = reminders.select("chat_id", "text", "id", "created_at")
    max_limit = expr("if(count_if(max_rows > 0) = count(*), max(max_rows), NULL)")
    search_requests, matches = find_matches(
        requests.select("seq", "chat_id", "max_rows", "term"), texts, limit=max_limit
    )
    top_matches = prune_to_top_matches(matches, col("limit"), lit(True))
    return _get_latest_matches(
        search_requests, spool(top_matches, "matches"), ["search"], reminders
    )


def page_records(requests: DataFrame, table: DataFrame, key: str = "id") -> DataFrame:
    """Return one page per request, with offset `skip_rows` and limit `max_rows`, ordered by the unique `key`.

    Row numbers are assigned once, and each request joins only to the row numbers on its page.
    """
    row_count = table.count()
    offset = f"least(greatest(skip_rows, 0), {row_count})"
    page_ranges = requests.selectExpr(
        "seq",
        f"{offset} + 1 AS first_no",
        f"least({offset} + if(max_rows > 0, max_rows, NULL), {row_count}) AS last_no",
    )
    numbered_keys = with_row_number(table.select(key), [], [key], "row_no")
    page_keys = explode_range(page_ranges, "first_no", "last_no", "row_no").join(
        numbered_keys, "row_no"
    )
    return page_keys.join(table, key).select("seq", "row_no", *table.columns)


def number_reminders(reminders: DataFrame) -> DataFrame:
    """Add `n`, each reminder's row number within its chat, newest first."""
    return with_row_number(reminders, ["chat_id"], newest_first(), "n")


def latest_per_chat(reminders: DataFrame, count: int) -> DataFrame:
    """Return the latest `count` reminders per chat, with row number `n`."""
    return top_n_per_group(reminders, ["chat_id"], newest_first(), count, "n")


def status_to_view(completed: Column) -> Column:
    """Map a completion status to its list view: `completed`, `active`, or `all` for null."""
    return when(completed, "completed").when(~completed, "active").otherwise("all")


def _filter_to_requested_chats(reminders: DataFrame, requests: DataFrame) -> DataFrame:
    projected = reminders.select("chat_id", "id", "created_at", "completed")
    return salted_join(
        projected, requests.select("chat_id").distinct(), ["chat_id"], "left_semi"
    )


def _get_latest_matches(
    requests: DataFrame,
    candidates: DataFrame,
    join_keys: Sequence[str],
    reminders: DataFrame,
) -> DataFrame:
    """Return the latest candidates for each request's join key, using its `created_at` as an optional lower bound.

    Every result is a prefix of the key's sorted candidates. Requests are unioned and sorted with the
    candidates to compute the prefix length, then joined on row number, so the join emits no extra rows.
    """
    candidate_keys = candidates.select(*join_keys, "id", "created_at")
    combined = candidate_keys.unionByName(
        requests.dropna(subset=join_keys), allowMissingColumns=True
    )
    ranked = materialize(
        with_running_aggregates(
            combined,
            join_keys,
            [*newest_first(), "seq"],
            n=running_count(col("id").isNotNull()),
        )
    )
    rank_ranges = ranked.filter("id IS NULL").selectExpr(
        "seq",
        *join_keys,
        "1L AS first_n",
        "least(n, if(max_rows > 0, max_rows, NULL)) AS last_n",
    )
    ranked_ids = ranked.filter("id IS NOT NULL").select(*join_keys, "n", "id")
    matched_ids = (
        explode_range(rank_ranges, "first_n", "last_n", "n")
        .join(ranked_ids, [*join_keys, "n"])
        .drop(*join_keys)
    )
    return matched_ids.join(reminders, "id").select(
        "seq", "n", "id", "chat_id", "text", "completed", "created_at"
    )

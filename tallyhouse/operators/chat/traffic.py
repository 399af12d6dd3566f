"""Bot usage metrics: hourly counts, retention, active chats and heavy hitters."""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.times import floor_time, to_utc_date
from tallyhouse.operators.chat.screening import (
    filter_messages_for_bot,
    drop_empty_messages,
)

# Trailing window lengths for the active-chat metrics, in days.
ACTIVITY_WINDOW_DAYS = {"daily": 1, "weekly": 7, "monthly": 30}

LogsByBot = Mapping[str, DataFrame]


def hourly_usage(routed_messages: DataFrame) -> DataFrame:
    """Count messages per bot, hour and label (the command if known, else the route). Input must be deduplicated."""
    label = expr("if(route = 'known', concat('/', command), route) AS label")
    return routed_messages.groupBy(
        "bot", floor_time("ts", 3600).alias("hour_start"), label
    ).agg(
        count("*").alias("messages"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def accumulate_hourly_usage(
    existing_usage: DataFrame, new_usage: DataFrame
) -> DataFrame:
    """Merge new `hourly_usage` rows with the existing totals, returning only the keys present in `new_usage`."""
    combined = new_usage.unionByName(
        existing_usage.withColumnRenamed("messages", "earlier"),
        allowMissingColumns=True,
    )
    merged = combined.groupBy("bot", "hour_start", "label").agg(
        expr("coalesce(max(messages), 0) + coalesce(max(earlier), 0) AS messages"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        expr("count(messages) > 0 AS changed"),
    )
    return merged.filter("changed").drop("changed")


def weekly_retention(logs: LogsByBot) -> DataFrame:
    """Compute weekly retention per bot, grouping chats into cohorts by the week of their first message.

    `logs` maps bot names to their messages. Weeks start on Monday, in UTC.
    """
    bot_messages = _union_bot_tables(
        {bot: filter_messages_for_bot(messages, bot) for bot, messages in logs.items()}
    )
    with_day = bot_messages.withColumn("day", to_utc_date("ts"))
    # Each chat's set holds at most one entry per calendar week, regardless of message volume.
    chats = with_day.groupBy("bot", "chat_id").agg(
        expr("collect_set(date_sub(day, weekday(day))) AS weeks")
    )
    chat_weeks = chats.selectExpr(
        "bot", "array_min(weeks) AS cohort_week", "explode(weeks) AS week"
    )
    week_no = expr("int(datediff(week, cohort_week) DIV 7) AS week_no")
    active_counts = chat_weeks.groupBy("bot", "cohort_week", week_no).agg(
        count("*").alias("active_chats")
    )
    cohorts = active_counts.withColumn(
        "cohort_chats",
        F.max("active_chats").over(Window.partitionBy("bot", "cohort_week")),
    )
    return cohorts.withColumn("retention", expr("active_chats / cohort_chats"))


def active_chats(logs: LogsByBot, precision: int = 14) -> DataFrame:
    """Estimate daily, weekly and monthly active chats per bot, and across all bots as bot `any`.

    The logs are read once into a HyperLogLog sketch per bot and day; longer windows merge the sketches.
    The default `precision` has a standard error below one percent.
    """
    text_messages = drop_empty_messages(_union_bot_tables(logs)).filter(
        "chat_id IS NOT NULL"
    )
    daily_sketches = text_messages.groupBy("bot", to_utc_date("ts").alias("day")).agg(
        hll_sketch_agg("chat_id", precision).alias("chats")
    )
    exploded = daily_sketches.withColumn(
        "bot", expr("explode(array(bot, 'any'))")
    ).withColumn(
        "age", explode(sequence(lit(0), lit(max(ACTIVITY_WINDOW_DAYS.values()) - 1)))
    )
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(col("age") < window_days, col("chats")))
        ).alias(window_name)
        for window_name, window_days in ACTIVITY_WINDOW_DAYS.items()
    ]
    active_counts = exploded.groupBy("bot", date_add("day", "age").alias("day")).agg(
        F.min("age").alias("newest"), *estimates
    )
    return active_counts.filter("newest = 0").drop("newest")


def find_heavy_hitter_chats(logs: LogsByBot, min_share: float = 0.005) -> DataFrame:
    """Find chats that account for at least `min_share` of a bot's rows. Duplicates count, as this measures load.

    The first pass uses a frequent-items sketch to find a few hundred candidates, with no false
    negatives. The second counts only those, so the long tail of small chats is never shuffled.
    """

    def find_heavy_hitters(messages: DataFrame) -> DataFrame:
        chats = messages.select("chat_id").dropna()
        candidates = chats.freqItems(["chat_id"], 1 / math.ceil(1 / min_share)).first()[
            0
        ]
        counts = chats.groupBy(
            when(col("chat_id").isin(candidates), col("chat_id")).alias("chat_id")
        ).count()
        summary = counts.agg(
            F.sum("count").alias("bot_rows"),
            collect_list(struct("chat_id", "count")).alias("chats"),
        )
        counts_with_total = summary.selectExpr(
            "inline(chats) AS (chat_id, estimated_rows)", "bot_rows"
        )
        return counts_with_total.filter(
            col("chat_id").isNotNull()
            & (expr("estimated_rows / bot_rows") >= min_share)
        )

    return _union_bot_tables(
        {bot: find_heavy_hitters(messages) for bot, messages in logs.items()}
    )


def _union_bot_tables(tables: LogsByBot) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(bot).alias("bot"), "*") for bot, df in tables.items()),
    )

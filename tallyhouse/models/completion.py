"""Predict the probability that a reminder is completed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    lit,
    log,
    lower,
    regexp_extract_all,
    when,
)

from tallyhouse.operators.scale.ordered import with_running_aggregates, running_sum
from tallyhouse.operators.scale.skew import salted_join

# Per feature type: the smoothing prior (reminders needed for the observed rate to get 50% weight) and the
# feature weight. Words are down-weighted because they occur in phrases and are therefore correlated.
CHAT_PRIOR, CHAT_WEIGHT = 5, 1.0
WORD_PRIOR, WORD_WEIGHT = 30, 0.7

# Log-odds shifts are summed as integer millionths, so sums do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000


def predict_completion(reminders: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the completion `probability` of reminders created at or after `cutoff`, training on earlier ones.

    Uses naive Bayes in log-odds form. The features are the chat and each distinct word of the text.
    Each shifts the base log-odds according to its smoothed completion rate; unseen features have no effect.
    """
    is_earlier = col("created_at") < lit(cutoff)
    train_df = reminders.filter(is_earlier)
    test_df = reminders.filter(~is_earlier)
    base_rate = lit(
        train_df.selectExpr("(count_if(completed) + 1) / (count(*) + 2)").first()[0]
    )

    is_chat = col("clue").startswith("#")
    prior = when(is_chat, CHAT_PRIOR).otherwise(WORD_PRIOR)
    weight = when(is_chat, CHAT_WEIGHT).otherwise(WORD_WEIGHT)
    rate = (count_if("completed") + prior * base_rate) / (count("*") + prior)
    shift = (
        (_log_odds(rate) - _log_odds(base_rate)) * weight * _FIXED_POINT_SCALE
    ).cast("long")
    feature_shifts = (
        train_df.select("completed", _explode_features())
        .groupBy("clue")
        .agg(shift.alias("shift"))
    )

    with_shifts = salted_join(
        test_df.select("id", "chat_id", "completed", _explode_features()),
        feature_shifts,
        ["clue"],
        "left",
    )
    log_odds = (
        _log_odds(base_rate) + expr("coalesce(sum(shift), 0)") / _FIXED_POINT_SCALE
    )
    return with_shifts.groupBy("id", "chat_id", "completed").agg(
        (1 / (1 + exp(-log_odds))).alias("probability")
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as 0.5. The AUC is null unless both classes are present."""
    class_counts = predictions.groupBy("probability").agg(
        expr("count_if(completed) AS done"), expr("count_if(NOT completed) AS open")
    )
    cumulative_counts = with_running_aggregates(
        class_counts, [], ["probability"], open_below=running_sum("open").before()
    )
    return cumulative_counts.selectExpr(
        "coalesce(sum(done + open), 0) AS scored_rows",
        "try_divide(sum(done * (open_below + open / 2)), double(sum(done)) * sum(open)) AS auc",
    )


def _explode_features() -> Column:
    words = array_distinct(regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0))
    return explode(array_append(words, expr("concat('#', chat_id)"))).alias("clue")


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))

"""Predict an expense's category from its amount and the chat's category history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    log1p,
)

from tallyhouse.operators.finance.spending import normalize_category
from tallyhouse.operators.scale.skew import find_hot_keys, salted_join, tiled_join
from tallyhouse.runtime import materialize

# Amounts are bucketed into log-scale bands, so about two thousand bands cover all doubles.
BANDS_PER_LOG_UNIT = 3
# Number of transactions at which a chat's own history has the same weight as the global prior.
CHAT_PRIOR_WEIGHT = 10

_CONTEXT_KEYS = ["chat_id", "band"]
_TOP_CATEGORY_EXPR = "min(struct(-uses, category)).category AS category"


def suggest_categories(ledger: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict a `suggested` category for each transaction at or after `cutoff`, training on earlier ones.

    Uses naive Bayes with the amount band and the chat as features. A chat only boosts categories it
    has used, so the best category is either one of those or the band's most frequent. Only these
    candidates are scored. `baseline` is the most frequent category in the training set.
    """
    band = floor(log1p("amount") * BANDS_PER_LOG_UNIT).alias("band")
    is_earlier = (col("ts") < lit(cutoff)).alias("is_earlier")
    expenses = materialize(
        ledger.select("seq", "chat_id", band, normalize_category(), is_earlier)
    )
    train_df = expenses.filter("is_earlier AND category <> ''")
    test_df = expenses.filter("NOT is_earlier")
    train_count, top_category = (
        _count_category_uses(train_df)
        .selectExpr("sum(uses)", _TOP_CATEGORY_EXPR)
        .first()
    )
    baseline = lit(top_category).cast("string")

    candidates = _generate_candidates(
        test_df.select(*_CONTEXT_KEYS).distinct(), train_df, baseline
    )
    suggestions = salted_join(
        test_df,
        _select_most_likely(materialize(candidates), train_df, train_count),
        _CONTEXT_KEYS,
        "left",
    )
    return suggestions.select(
        "seq", "chat_id", "category", "suggested", baseline.alias("baseline")
    )


def evaluate(suggestions: DataFrame) -> DataFrame:
    """Compute model and baseline accuracy on transactions that have a category."""
    return suggestions.filter("category <> ''").selectExpr(
        "count(*) AS scored_rows",
        "avg(int(suggested = category)) AS accuracy",
        "avg(int(baseline = category)) AS baseline_accuracy",
    )


def _count_category_uses(train_df: DataFrame, *keys: str) -> DataFrame:
    return train_df.groupBy(*keys, "category").agg(count("*").alias("uses"))


def _generate_candidates(
    contexts: DataFrame, train_df: DataFrame, baseline: Column
) -> DataFrame:
    """Return candidates per chat and band: the chat's categories with `chat_uses`, plus the band's top category."""
    chat_counts = _count_category_uses(train_df, "chat_id").withColumnRenamed(
        "uses", "chat_uses"
    )
    top_by_band = (
        _count_category_uses(train_df, "band")
        .groupBy("band")
        .agg(expr(_TOP_CATEGORY_EXPR))
    )
    with_top_category = contexts.join(broadcast(top_by_band), "band", "left")
    fallbacks = with_top_category.select(
        *_CONTEXT_KEYS, coalesce("category", baseline), lit(0)
    )
    return (
        tiled_join(contexts, chat_counts, ["chat_id"])
        .select(*_CONTEXT_KEYS, "category", "chat_uses")
        .union(fallbacks)
    )


def _select_most_likely(
    candidates: DataFrame, train_df: DataFrame, train_count: int | None
) -> DataFrame:
    """Return the highest-scoring candidate for each chat and band as `suggested`."""
    hot_keys = find_hot_keys(candidates, ["category"])
    shares = _count_category_uses(train_df).select(
        "category", (col("uses") / lit(train_count)).alias("share")
    )
    with_share = salted_join(candidates, shares, ["category"], hot=hot_keys)
    with_band_counts = salted_join(
        with_share,
        _count_category_uses(train_df, "band"),
        ["band", "category"],
        "left",
        hot_keys,
    )
    score = (
        f"(coalesce(uses, 0) + share) * (1 + chat_uses / ({CHAT_PRIOR_WEIGHT} * share))"
    )
    return with_band_counts.groupBy(*_CONTEXT_KEYS).agg(
        expr(f"min(struct(-{score}, category)).category AS suggested")
    )

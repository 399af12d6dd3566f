"""Spending reports on the ledger. Categories and accounts are compared in lowercase, and times are UTC.

For functions that take `hot`, passing `find_hot_chats(messages)` saves a pass over the ledger.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    expr,
    grouping_id,
    lit,
    lower,
    translate,
    trunc,
    try_divide,
    when,
    year,
)

from tallyhouse.functions.quantiles import approximate_quantiles
from tallyhouse.functions.times import format_month, parse_iso_date, to_utc_date
from tallyhouse.operators.scale.ordered import (
    compute_medians,
    with_running_aggregates,
    running_sum,
)
from tallyhouse.operators.scale.skew import HotKeys, find_hot_keys, salted_join
from tallyhouse.runtime import materialize
from tallyhouse.schemas import LOG_ORDER

EARLIEST_TYPED_YEAR = 1900


def normalize_category() -> Column:
    """Lowercase the category for comparison in reports."""
    return lower("category").alias("category")


def daily_spending(ledger: DataFrame) -> DataFrame:
    """Return the count, total and maximum of expenses per chat and booking date."""
    return ledger.groupBy("chat_id", to_utc_date("ts").alias("day")).agg(
        count("*").alias("transactions"),
        F.sum("amount").alias("total"),
        F.max("amount").alias("largest"),
    )


def merge_daily_spending(partial_aggregates: DataFrame) -> DataFrame:
    """Merge partial `daily_spending` aggregates that cover disjoint sets of transactions."""
    return partial_aggregates.groupBy("chat_id", "day").agg(
        F.sum("transactions").alias("transactions"),
        F.sum("total").alias("total"),
        F.max("largest").alias("largest"),
    )


def monthly_spending(ledger: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Return spending per chat, month and category, with the category's share of the monthly total.

    The expense date is parsed from free text: `today`, `yesterday` or an ISO date.
    Any other value is counted as unresolved and falls back to the booking date.
    """
    booking_date = to_utc_date("ts")
    date_text = lower("date_text")
    iso_date = parse_iso_date(col("date_text"))
    resolved_date = (
        when(date_text == "today", booking_date)
        .when(date_text == "yesterday", date_sub(booking_date, 1))
        .when(year(iso_date) >= EARLIEST_TYPED_YEAR, iso_date)
    )
    month = format_month(coalesce("named", booking_date)).alias("month")
    category_totals = materialize(
        ledger.withColumn("named", resolved_date)
        .groupBy("chat_id", month, normalize_category())
        .agg(
            count("*").alias("transactions"),
            expr("count_if(named IS NULL) AS unresolved_dates"),
            F.sum("amount").alias("total"),
        )
    )
    monthly_totals = category_totals.groupBy("chat_id", "month").agg(
        F.sum("total").alias("month_total")
    )
    statements = salted_join(
        category_totals, monthly_totals, ["chat_id", "month"], hot=hot
    )
    return statements.withColumn("share", try_divide("total", "month_total")).drop(
        "month_total"
    )


def spending_rollup(ledger: DataFrame) -> DataFrame:
    """Roll up spending across all chats by month, account and category, marking subtotals with `*`."""
    dimensions = ["month", "account", "category"]
    # Pre-aggregate per chat so the rollup does not expand every transaction into four rows.
    per_chat = ledger.groupBy(
        _booking_month(), _normalize_account(), normalize_category(), "chat_id"
    ).agg(
        count("*").alias("transactions"),
        F.sum("amount").alias("total"),
        F.max("amount").alias("largest"),
    )
    measures = {
        "transactions": F.sum("transactions"),
        "chats": count_distinct("chat_id"),
        "total": F.sum("total"),
        "largest": F.max("largest"),
    }
    depth = (len(dimensions) - bit_count(grouping_id())).alias("depth")
    rolled_up = per_chat.rollup(*dimensions).agg(
        depth, *(measure.alias(name) for name, measure in measures.items())
    )
    return rolled_up.select("depth", *dimensions, *measures).fillna("*", dimensions)


def account_running_totals(ledger: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Return each expense with its entry number, running total and month-to-date total within its account."""
    entries = ledger.select(
        "seq", "ts", "chat_id", _normalize_account(), "amount", _booking_month()
    )
    account_keys = ["chat_id", "account"]
    hot = find_hot_keys(entries, account_keys) if hot is None else hot
    with_totals = with_running_aggregates(
        entries,
        account_keys,
        LOG_ORDER,
        hot,
        entry_no=running_sum(lit(1)),
        running_total=running_sum("amount"),
    )
    return with_running_aggregates(
        with_totals,
        [*account_keys, "month"],
        LOG_ORDER,
        hot,
        month_total=running_sum("amount"),
    ).drop("month")


def find_recurring_expenses(ledger: DataFrame, min_months: int = 3) -> DataFrame:
    """Find subscriptions: consecutive months in which a chat booked an amount and category exactly once per month."""
    expense_keys = ["chat_id", "category", "amount"]
    monthly_counts = ledger.groupBy(
        "chat_id",
        normalize_category(),
        "amount",
        trunc(to_utc_date("ts"), "month").alias("month"),
    ).agg(count("*").alias("bookings"), F.max("ts").alias("ts"))
    # Gaps and islands: the window has one row per calendar month, so month minus row number is constant within a run.
    row_number = F.row_number().over(Window.partitionBy(*expense_keys).orderBy("month"))
    single_bookings = monthly_counts.filter("bookings = 1").withColumn(
        "run", add_months("month", -row_number)
    )
    runs = single_bookings.groupBy(*expense_keys, "run").agg(
        format_month(F.min("month")).alias("first_month"),
        format_month(F.max("month")).alias("last_month"),
        count("*").cast("int").alias("months"),
        F.max("ts").alias("last_ts"),
    )
    return runs.filter(col("months") >= min_months).drop("run")


def unusual_expenses(
    ledger: DataFrame,
    factor: float = 10.0,
    min_group_size: int = 5,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return expenses above `factor` times the exact median for their chat and category."""
    group_keys = ["chat_id", "category"]
    expenses = materialize(
        ledger.select("seq", "chat_id", normalize_category(), "amount")
    )
    hot = find_hot_keys(expenses, group_keys) if hot is None else hot
    medians = compute_medians(expenses, group_keys, "amount", hot).filter(
        (col("group_size") >= min_group_size) & (col("median") > 0)
    )
    outliers = salted_join(expenses, medians, group_keys, hot=hot).filter(
        col("amount") > col("median") * factor
    )
    return outliers.selectExpr(
        "seq", "chat_id", "category", "amount", "group_size", "median AS median_amount"
    )


def amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Return the exact count, minimum and maximum, plus approximate quantiles, of amounts per category."""
    return ledger.groupBy(normalize_category()).agg(
        count("*").alias("transactions"),
        F.min("amount").alias("smallest"),
        F.max("amount").alias("largest"),
        *approximate_quantiles("amount"),
    )


def category_counts(ledger: DataFrame) -> DataFrame:
    """Count the transactions in each category."""
    return ledger.groupBy(normalize_category()).agg(count("*").alias("transactions"))


def spending_profiles(ledger: DataFrame) -> DataFrame:
    """Return each chat's transaction count, total spend, latest expense time and most frequent category."""
    category_stats = ledger.groupBy("chat_id", normalize_category()).agg(
        count("*").alias("uses"),
        F.sum("amount").alias("spent"),
        F.max("ts").alias("last_ts"),
    )
    return category_stats.groupBy("chat_id").agg(
        F.sum("uses").alias("transactions"),
        F.sum("spent").alias("spent"),
        F.max("last_ts").alias("last_expense_at"),
        expr("min(struct(-uses, category)).category AS top_category"),
    )


def _normalize_account() -> Column:
    """Normalize the account so `work_card` matches `Work card`, since session options cannot contain spaces."""
    return translate(lower("account_type"), "_", " ").alias("account")


def _booking_month() -> Column:
    return format_month(to_utc_date("ts")).alias("month")

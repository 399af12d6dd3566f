"""Build the expense ledger and audit it against user input. Operates on the output of `sessionize`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    length,
    lower,
    struct,
    substr,
    substring_index,
    when,
)

from tallyhouse.functions.numbers import format_fixed_point, parse_amount
from tallyhouse.functions.text import render_template, strip
from tallyhouse.functions.times import log_order_key, seconds_between
from tallyhouse.operators.finance.entries import (
    parse_entry_fields,
    entry_status,
    extract_intended_amount,
)
from tallyhouse.operators.finance.rules import DEFAULT_RULES, SessionRules
from tallyhouse.operators.scale.ordered import (
    with_running_aggregates,
    running_max,
    running_min,
)
from tallyhouse.operators.scale.skew import HotKeys

# The bot's log line and receipt templates for a transaction, and the confirmation keyword.
LOG_LINE_TEMPLATE = (
    "✅ Transaction logged: {amount}$, {category}, {date_text}, {account_type}"
)
RECEIPT_TEMPLATE = (
    "<b>Transaction recorded:</b>\n"
    "💰 Amount: ${amount}\n"
    "📂 Category: {category}\n"
    "📅 Date: {date_text}\n"
    "💳 Account: {account_type}"
)
CONFIRM_WORD = "yes"


def transactions(sessionized: DataFrame) -> DataFrame:
    """Return the booked expenses. Non-empty session options override the entry's date and account."""
    return _extract_transactions(sessionized).select(
        "seq",
        "ts",
        "chat_id",
        "open_seq",
        "amount",
        "category",
        "date_text",
        "account_type",
    )


def with_receipts(ledger: DataFrame) -> DataFrame:
    """Add the `log_line` and `receipt` columns to each transaction."""
    formatted = ledger.withColumn("printed", format_fixed_point(col("amount"), 2))
    amount = col("printed")
    text_columns = {
        "log_line": render_template(LOG_LINE_TEMPLATE, amount=amount),
        "receipt": render_template(RECEIPT_TEMPLATE, amount=amount),
    }
    return formatted.withColumns(text_columns).drop("printed")


def invalid_lines(sessionized: DataFrame) -> DataFrame:
    """Return in-session messages that are not valid expense entries, with the rejection reason."""
    invalid = sessionized.filter("outcome = 'invalid'")
    return invalid.select(
        "seq", "ts", "chat_id", "open_seq", "text", entry_status().alias("reason")
    )


def classify_confirmations(
    sessionized: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Classify each transaction based on the next message in its session.

    The bot books an entry before asking for confirmation, so `confirmed`, `disowned`, `retyped`
    and `unconfirmed` entries all remain in the ledger.
    """
    messages = sessionized.filter("open_seq <> seq").select(
        "seq", "ts", "chat_id", "open_seq", "outcome", "text"
    )
    next_message = running_min(struct("ts", "seq", "outcome", "text")).before()
    with_reply = with_running_aggregates(
        messages, ["open_seq"], [desc("ts"), desc("seq")], hot, reply=next_message
    )
    confirmation_status = (
        when(expr("reply.outcome = 'cancelled'"), "disowned")
        .when(
            expr("reply.outcome = 'invalid'")
            & (lower(strip("reply.text")) == CONFIRM_WORD),
            "confirmed",
        )
        .when(expr("reply.outcome = 'transaction' AND reply.text = text"), "retyped")
        .otherwise("unconfirmed")
    )
    return with_reply.filter("outcome = 'transaction'").select(
        "seq",
        "chat_id",
        parse_entry_fields()["amount"].alias("amount"),
        col("reply.seq").alias("reply_seq"),
        confirmation_status.alias("verdict"),
    )


def lost_entries(
    sessionized: DataFrame,
    rules: SessionRules = DEFAULT_RULES,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return valid entries that were not booked, with the seconds since the chat's last session deadline."""
    is_opener = expr("outcome = 'opened'")
    is_unbooked = expr("outcome IN ('expired', 'plain')") & (entry_status() == "ok")
    relevant = sessionized.filter(is_opener | is_unbooked).select(
        "seq", "ts", "chat_id", "outcome", "text"
    )
    with_opener = with_running_aggregates(
        relevant,
        ["chat_id"],
        ["ts", "seq"],
        hot,
        opener=running_max(when(is_opener, log_order_key())),
    )
    seconds_late = seconds_between(rules.deadline("opener.ts"), "ts")
    parsed = with_opener.filter(~is_opener).withColumns(
        {
            **parse_entry_fields(),
            "last_open_seq": col("opener.seq"),
            "seconds_late": seconds_late,
        }
    )
    return parsed.select(
        "seq",
        "ts",
        "chat_id",
        "outcome",
        "amount",
        "category",
        "last_open_seq",
        "seconds_late",
    )


def find_misparsed_amounts(sessionized: DataFrame) -> DataFrame:
    """Return transactions split at a comma inside the amount, with the intended amount and category."""
    amount_text = extract_intended_amount()
    misparsed = sessionized.filter(
        amount_text.contains(",") & ~amount_text.rlike("(?<![0-9]),|,(?![0-9])")
    )
    after_amount = substr("text", length(amount_text) + 2)
    corrections = _extract_transactions(misparsed).select(
        "seq",
        "chat_id",
        col("amount").alias("booked_amount"),
        col("category").alias("booked_category"),
        parse_amount(amount_text).alias("meant_amount"),
        when(
            amount_text != col("text"), strip(substring_index(after_amount, ",", 1))
        ).alias("meant_category"),
    )
    return corrections.filter("meant_amount IS NOT NULL")


def _extract_transactions(sessionized: DataFrame) -> DataFrame:
    parsed = sessionized.filter("outcome = 'transaction'").withColumns(
        parse_entry_fields()
    )
    return parsed.withColumns(
        {
            "date_text": expr("if(date_option <> '', date_option, date_text)"),
            "account_type": expr(
                "if(account_option <> '', account_option, account_type)"
            ),
        }
    )

"""Parse expense lines of the form `amount, category[, date[, account]]`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    nullif,
    split,
    substring_index,
    when,
)

from tallyhouse.functions.numbers import parse_amount
from tallyhouse.functions.text import strip

# Defaults for lines that omit the date or the account.
DEFAULT_DATE = "today"
DEFAULT_ACCOUNT = "debit card"


def entry_status() -> Column:
    """Validate `text` as an expense line, returning `ok`, `too_few_fields` or `bad_amount`."""
    return (
        when(~col("text").contains(","), "too_few_fields")
        .when(_parse_entry_amount().isNull(), "bad_amount")
        .otherwise("ok")
    )


def parse_entry_fields() -> dict[str, Column]:
    """Return expressions for the four fields of the expense line in `text`, keyed by column name.

    The line is split on commas before the amount is parsed, so `2,500.10, fuel` yields amount 2
    and category `500.10`. Dates are left as free text.
    """
    fields = split("text", ",", 5)
    category, date, account = (strip(get(fields, index)) for index in (1, 2, 3))
    return {
        "amount": _parse_entry_amount(),
        "category": category,
        "date_text": coalesce(nullif(date, lit("")), lit(DEFAULT_DATE)),
        "account_type": coalesce(account, lit(DEFAULT_ACCOUNT)),
    }


def extract_intended_amount() -> Column:
    """Extract the amount the user intended: everything in `text` before the first comma followed by a space."""
    return substring_index("text", ", ", 1)


def extract_transactions(messages: DataFrame) -> DataFrame:
    """Parse each non-empty message as an expense line, ignoring sessions. Fields are null unless `status` is `ok`."""
    lines = (
        messages.filter("text <> ''")
        .select("seq", "text")
        .distinct()
        .withColumn("status", entry_status())
    )
    is_valid = col("status") == "ok"
    return lines.select(
        "seq",
        "status",
        *(
            when(is_valid, field).alias(name)
            for name, field in parse_entry_fields().items()
        )
    )


def normalize_amounts(messages: DataFrame) -> DataFrame:
    """Return the raw amount text and its parsed value for every message that contains a comma."""
    amounts = (
        messages.filter("contains(text, ',')")
        .select("seq", extract_intended_amount().alias("amount_text"))
        .distinct()
    )
    return amounts.withColumn("amount", parse_amount("amount_text"))


def _parse_entry_amount() -> Column:
    return parse_amount(substring_index("text", ",", 1))

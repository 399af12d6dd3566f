"""Batch job that runs the finance bot over a message history."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.finance.ledger import (
    invalid_lines,
    transactions,
    with_receipts,
)
from tallyhouse.operators.finance.rules import DEFAULT_RULES, SessionRules
from tallyhouse.operators.finance.sessions import sessionize
from tallyhouse.runtime import materialize
from tallyhouse.schemas import MESSAGES
from tallyhouse.sources.store import Append, Store
from tallyhouse.sources.tables import read_table


def build_ledger_tables(sessionized_df: DataFrame) -> dict[str, DataFrame]:
    """Build the rows to append to `ledger` and `invalid_lines` from sessionized messages."""
    return {
        "ledger": with_receipts(transactions(sessionized_df)),
        "invalid_lines": invalid_lines(sessionized_df),
    }


def book_expenses(
    spark: SparkSession, messages: str, output: str, rules: SessionRules = DEFAULT_RULES
) -> Store:
    """Append each expense entered in a session to `ledger`, and the other lines to `invalid_lines`."""
    sessionized_df = sessionize(read_table(spark, messages, MESSAGES), rules)
    lines_df = materialize(
        sessionized_df.filter("outcome IN ('transaction', 'invalid')")
    )
    store = Store(spark, output)
    store.commit(
        {
            table: Append(df, ["seq"])
            for table, df in build_ledger_tables(lines_df).items()
        }
    )
    return store

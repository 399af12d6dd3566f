"""Streaming jobs for the finance bot.

The only state between batches is `open_sessions`: the opening message of each open session, at most one
per chat. Each batch is unioned with that state and sessionized by the same operator used for a full history.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallyhouse.operators.chat import webhooks
from tallyhouse.operators.chat.screening import filter_messages_for_bot
from tallyhouse.operators.finance.ledger import transactions
from tallyhouse.operators.finance.rules import DEFAULT_RULES, SessionRules
from tallyhouse.operators.finance.session_reports import swept_sessions
from tallyhouse.operators.finance.sessions import session_intervals, sessionize
from tallyhouse.operators.finance.spending import daily_spending, merge_daily_spending
from tallyhouse.plans.finance import build_ledger_tables
from tallyhouse.runtime import materialize
from tallyhouse.schemas import MESSAGES
from tallyhouse.sources.store import Append, Change, Store, Upsert
from tallyhouse.sources.tables import read_stream
from tallyhouse.streaming.chat import run_webhook_stream, get_malformed_posts
from tallyhouse.streaming.runner import (
    Batch,
    OrderedJob,
    OrderedOptions,
    run_ordered_stream,
)


@dataclass(frozen=True)
class SessionProgress:
    """One batch's tagged messages, the sessions expired by its end, and the opening messages of those still open."""

    tagged: DataFrame
    swept: DataFrame
    still_open: DataFrame


def run_finance_bot(
    spark: SparkSession,
    posts: str,
    output: str,
    checkpoint: str,
    options: OrderedOptions,
    rules: SessionRules = DEFAULT_RULES,
) -> Store:
    """Stream raw posts into the append-only `ledger`, with `invalid_lines` and a `quarantine` of malformed posts."""

    def process_batch(batch: Batch) -> None:
        progress = _advance_sessions(
            batch, webhooks.filter_text_messages(batch.rows), rules
        )
        appends = {
            **build_ledger_tables(progress.tagged),
            "quarantine": get_malformed_posts(batch.rows),
        }
        batch.commit(
            {
                "open_sessions": progress.still_open,
                **{table: Append(df) for table, df in appends.items()},
            }
        )

    store = Store(spark, output)
    run_webhook_stream(
        store,
        posts,
        "finance",
        checkpoint,
        options,
        OrderedJob(process_batch, follows_clock=True),
    )
    return store


def tag_messages(
    spark: SparkSession,
    messages: str,
    output: str,
    checkpoint: str,
    options: OrderedOptions,
    rules: SessionRules = DEFAULT_RULES,
) -> Store:
    """Append every message to `tagged_messages` with its outcome and its session's options."""

    def build_changes(_: Store, progress: SessionProgress) -> dict[str, Change]:
        return {"tagged_messages": Append(progress.tagged)}

    return _run_session_stream(
        spark, messages, output, checkpoint, options, rules, build_changes
    )


def sweep_sessions(
    spark: SparkSession,
    messages: str,
    output: str,
    checkpoint: str,
    options: OrderedOptions,
    rules: SessionRules = DEFAULT_RULES,
) -> Store:
    """Append each abandoned session to `swept_sessions` once event time, advanced by any chat, reaches its sweep time."""

    def build_changes(_: Store, progress: SessionProgress) -> dict[str, Change]:
        return {"swept_sessions": Append(progress.swept)}

    return _run_session_stream(
        spark, messages, output, checkpoint, options, rules, build_changes
    )


def track_daily_spending(
    spark: SparkSession,
    messages: str,
    output: str,
    checkpoint: str,
    options: OrderedOptions,
    rules: SessionRules = DEFAULT_RULES,
) -> Store:
    """Maintain `daily_spending`. Each batch upserts only the (`chat_id`, `day`) rows with new transactions."""
    key = ["chat_id", "day"]

    def build_changes(store: Store, progress: SessionProgress) -> dict[str, Change]:
        daily_df = daily_spending(transactions(progress.tagged))
        if "daily_spending" in store:
            existing_df = store.read("daily_spending", near=daily_df).join(
                daily_df, key, "left_semi"
            )
            daily_df = merge_daily_spending(daily_df.unionByName(existing_df))
        return {"daily_spending": Upsert(daily_df, key)}

    return _run_session_stream(
        spark, messages, output, checkpoint, options, rules, build_changes
    )


def _run_session_stream(
    spark: SparkSession,
    messages: str,
    output: str,
    checkpoint: str,
    options: OrderedOptions,
    rules: SessionRules,
    build_changes: Callable[[Store, SessionProgress], Mapping[str, Change]],
) -> Store:
    def process_batch(batch: Batch) -> None:
        progress = _advance_sessions(batch, batch.rows, rules)
        batch.commit(
            {
                "open_sessions": progress.still_open,
                **build_changes(batch.store, progress),
            }
        )

    store = Store(spark, output)
    job = OrderedJob(
        process_batch,
        lambda df: filter_messages_for_bot(df, "finance"),
        follows_clock=True,
    )
    run_ordered_stream(
        read_stream(spark, messages, MESSAGES, options.files_per_batch),
        store,
        checkpoint,
        options,
        job,
    )
    return store


def _advance_sessions(
    batch: Batch, messages: DataFrame, rules: SessionRules
) -> SessionProgress:
    messages = messages.select(*MESSAGES.fieldNames())
    if "open_sessions" in batch.store:
        state_df = batch.store.read("open_sessions")
    else:
        state_df = messages.filter("false").selectExpr("*", "0L AS booked")
    tagged_df = materialize(
        sessionize(messages.unionByName(state_df.drop("booked")), rules)
    )
    unfinished_df = (
        swept_sessions(session_intervals(tagged_df, rules))
        .join(state_df.selectExpr("seq AS open_seq", "booked"), "open_seq", "left")
        .withColumn("transactions", expr("transactions + coalesce(booked, 0)"))
        .drop("booked")
    )
    is_expired = rules.swept_at("opened_at") <= batch.clock
    open_sessions_df = unfinished_df.filter(~is_expired).selectExpr(
        "open_seq AS seq", "transactions AS booked"
    )
    next_state_df = (
        tagged_df.filter(~is_expired)
        .join(open_sessions_df, "seq")
        .withColumn("chat_type", lit("private"))
    )
    return SessionProgress(
        tagged_df.join(state_df, "seq", "left_anti"),
        unfinished_df.filter(is_expired),
        next_state_df.select(*state_df.columns),
    )

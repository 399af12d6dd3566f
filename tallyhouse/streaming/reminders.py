"""Streaming jobs for the reminder table. Each micro-batch reads only the buckets it needs and writes only its changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.chat import webhooks
from tallyhouse.operators.chat.commands import audit_commands
from tallyhouse.operators.reminders.changes import ALL_OPS, Delta, calls_of, merge_delta
from tallyhouse.operators.reminders.replay import CommandReplay, extract_referenced_ids
from tallyhouse.operators.reminders.replies import render_replies
from tallyhouse.operators.reminders.reports import (
    chat_counts,
    reminder_stats,
    with_completion_rate,
)
from tallyhouse.plans.reminder_store import ReminderStore
from tallyhouse.runtime import materialize
from tallyhouse.schemas import BOT_COMMANDS, REMINDER_CHANGES
from tallyhouse.sources.store import Append, KeyedOverwrite, Upsert
from tallyhouse.sources.tables import read_stream, read_table
from tallyhouse.streaming.chat import run_webhook_stream, get_malformed_posts
from tallyhouse.streaming.runner import (
    Batch,
    OrderedJob,
    OrderedOptions,
    run_ordered_stream,
)


def run_reminder_bot(
    spark: SparkSession,
    posts: str,
    reminders: str,
    registry: str,
    output: str,
    checkpoint: str,
    options: OrderedOptions,
    silent: bool = False,
) -> ReminderStore:
    """Apply commands from raw webhook posts to `reminders`, logging them to `audit` and malformed posts to `quarantine`.

    Unless `silent` is set, the reply to each command is appended to `outbox`. Replies are not sent.
    """
    store = ReminderStore(spark, output, seed=reminders)
    store.index_by_chat()

    def process_batch(batch: Batch) -> None:
        messages = webhooks.filter_text_messages(batch.rows)
        replay = CommandReplay(
            store.rows_near(messages, extract_referenced_ids(messages)),
            messages,
            store.last_id,
            columnar=False,
        )
        changed_df = materialize(replay.changed_rows())
        changes = {
            **store.upserts(
                changed_df.filter("NOT removed").drop("removed"),
                changed_df.filter("removed"),
            ),
            "audit": Append(
                audit_commands(messages, read_table(spark, registry, BOT_COMMANDS))
            ),
            "quarantine": Append(get_malformed_posts(batch.rows)),
        }
        if not silent:
            changes["outbox"] = Append(render_replies(replay))
        batch.commit(changes, last_id=replay.last_id)

    run_webhook_stream(
        store, posts, "reminder", checkpoint, options, OrderedJob(process_batch)
    )
    return store


def track_reminder_stats(
    spark: SparkSession,
    changes: str,
    reminders: str,
    output: str,
    checkpoint: str,
    options: OrderedOptions,
) -> ReminderStore:
    """Apply a change stream to the `reminders` table and incrementally update the per-chat `stats` table."""
    store = ReminderStore(spark, output, seed=reminders)
    store.index_by_chat()
    if "stats" not in store:
        store.commit(
            {"stats": KeyedOverwrite(reminder_stats(store.table), ["chat_id"])}
        )

    def process_batch(batch: Batch) -> None:
        delta = merge_delta(
            store.rows_near(calls_of(batch.rows, "delete_chat"), batch.rows),
            batch.rows,
            store.last_id,
        )
        counts = materialize(
            _apply_stats_delta(
                store.read("stats", near=delta.before.unionByName(delta.after)), delta
            )
        )
        stats_upsert = Upsert(
            with_completion_rate(counts.filter("total > 0")),
            ["chat_id"],
            counts.filter("total = 0"),
        )
        batch.commit(
            {**store.upserts(delta.after, delta.before), "stats": stats_upsert},
            last_id=delta.last_id,
        )

    change_stream = read_stream(
        spark, changes, REMINDER_CHANGES, options.files_per_batch
    )
    run_ordered_stream(
        change_stream,
        store,
        checkpoint,
        options,
        OrderedJob(process_batch, lambda df: calls_of(df, *ALL_OPS)),
    )
    return store


def _apply_stats_delta(stats: DataFrame, delta: Delta) -> DataFrame:
    """Return updated counts for the affected chats by subtracting `delta.before` and adding `delta.after`."""
    retractions = chat_counts(delta.before).selectExpr(
        "chat_id", "-total AS total", "-completed AS completed"
    )
    count_deltas = chat_counts(delta.after).union(retractions)
    combined_df = (
        stats.join(count_deltas, "chat_id", "left_semi")
        .select(*count_deltas.columns)
        .union(count_deltas)
    )
    return combined_df.groupBy("chat_id").agg(
        F.sum("total").alias("total"), F.sum("completed").alias("completed")
    )

"""Batch jobs that run the reminder bot over a message history."""

from pyspark.sql import SparkSession

from tallyhouse.operators.reminders.digests import render_reports, split_long_text
from tallyhouse.operators.reminders.replay import CommandReplay
from tallyhouse.operators.reminders.replies import render_replies
from tallyhouse.plans.reminder_store import ReminderStore
from tallyhouse.schemas import MESSAGES, REMINDERS
from tallyhouse.sources.store import Append, Change, Store
from tallyhouse.sources.tables import read_table


def start_up(spark: SparkSession, reminders: str, output: str) -> ReminderStore:
    """Initialize the `reminders` table from the seed table, unless it already exists in `output`."""
    store = ReminderStore(spark, output, seed=reminders)
    store.create_if_absent()
    return store


def apply_commands(
    spark: SparkSession, messages: str, reminders: str, output: str
) -> ReminderStore:
    """Apply add, complete and delete commands to the `reminders` table, skipping those applied by earlier runs."""
    store = ReminderStore(spark, output, seed=reminders)
    replay, changes = _replay_new_messages(store, messages)
    store.commit(changes, last_id=replay.last_id)
    return store


def answer_commands(
    spark: SparkSession, messages: str, reminders: str, output: str
) -> ReminderStore:
    """Apply new commands like `apply_commands`, and append their replies to `outbox`; nothing is sent."""
    store = ReminderStore(spark, output, seed=reminders)
    replay, changes = _replay_new_messages(store, messages)
    store.commit(
        {**changes, "outbox": Append(render_replies(replay))}, last_id=replay.last_id
    )
    return store


def build_list_outbox(
    spark: SparkSession, messages: str, reminders: str, output: str
) -> Store:
    """Append a formatted reply to `outbox` for each list command; nothing is sent.

    `reminders` is a snapshot of the table before the first message.
    """
    replay = CommandReplay(
        read_table(spark, reminders, REMINDERS), read_table(spark, messages, MESSAGES)
    )
    reports_df = render_reports(replay.list_replies(), ["seq", "chat_id"]).drop(
        "entries"
    )
    store = Store(spark, output)
    store.commit({"outbox": Append(split_long_text(reports_df), ["seq"])})
    return store


def _replay_new_messages(
    store: ReminderStore, messages: str
) -> tuple[CommandReplay, dict[str, Change]]:
    new_messages_df = store.unseen(
        "applied_messages", read_table(store.spark, messages, MESSAGES), ["seq"]
    )
    replay = CommandReplay(store.table, new_messages_df, store.last_id)
    return replay, {
        "reminders": replay.table(),
        "applied_messages": Append(new_messages_df.select("seq").distinct()),
    }

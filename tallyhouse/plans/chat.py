"""Jobs that process raw webhook posts and bot commands."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.chat import webhooks
from tallyhouse.operators.chat.assistant import Model, answer_messages
from tallyhouse.operators.chat.commands import audit_commands
from tallyhouse.operators.chat.screening import filter_addressed_messages
from tallyhouse.runtime import materialize
from tallyhouse.schemas import BOT_COMMANDS, MESSAGES, WEBHOOK_POSTS
from tallyhouse.sources.language_model import HostedModel
from tallyhouse.sources.store import Append, Store
from tallyhouse.sources.tables import read_table


def ingest_webhooks(spark: SparkSession, posts: str, output: str) -> Store:
    """Decode raw posts into `messages`, `empty_posts` (no text) and `quarantine` (malformed, with the body)."""
    store = Store(spark, output)
    new_posts_df = read_table(spark, posts, WEBHOOK_POSTS)
    for table in ("messages", "empty_posts", "quarantine"):
        new_posts_df = store.unseen(table, new_posts_df, ["seq"])
    decoded_df = materialize(webhooks.decode_posts(new_posts_df.distinct()))
    store.commit(
        {
            "messages": Append(webhooks.filter_text_messages(decoded_df)),
            "empty_posts": Append(
                decoded_df.filter("status = 'empty'").drop("status", "body")
            ),
            "quarantine": Append(webhooks.filter_malformed_posts(decoded_df)),
        }
    )
    return store


def record_commands(
    spark: SparkSession, messages: str, registry: str, output: str
) -> Store:
    """Append a record to `audit` for each registered command sent to the reminder bot."""
    audit_df = audit_commands(
        read_table(spark, messages, MESSAGES), read_table(spark, registry, BOT_COMMANDS)
    )
    store = Store(spark, output)
    store.commit({"audit": Append(audit_df, ["seq"])})
    return store


def assistant_inbox(posts: DataFrame, bot_name: str) -> DataFrame:
    """Extract the distinct messages addressed to the assistant bot from raw posts."""
    decoded_df = webhooks.decode_posts(
        webhooks.filter_posts_for_bot(posts, "assistant")
    )
    return filter_addressed_messages(
        webhooks.filter_text_messages(decoded_df), bot_name
    ).distinct()


def answer_assistant_inbox(
    spark: SparkSession,
    posts: str,
    output: str,
    bot_name: str,
    model: Model | None = None,
) -> Store:
    """Append a reply to `outbox` for each new message to the assistant; nothing is sent.

    The model defaults to the one configured in the Spark session. If there is none, new messages
    are only recorded in `unasked`, and a later run answers them.
    """
    store = Store(spark, output)
    inbox_df = store.unseen(
        "outbox",
        assistant_inbox(read_table(spark, posts, WEBHOOK_POSTS), bot_name),
        ["seq"],
    )
    replies_df = answer_messages(
        materialize(inbox_df), model or HostedModel.from_settings(spark)
    )
    processed_df, pending_df = (
        replies_df.filter(condition).select(
            "seq", "ts", "chat_id", "text", "answered", "reply"
        )
        for condition in ("asked", "NOT asked")
    )
    store.commit({"outbox": Append(processed_df), "unasked": pending_df})
    return store

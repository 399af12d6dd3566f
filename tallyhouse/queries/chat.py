"""Queries on webhook posts, commands and traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.chat import commands, screening, traffic, webhooks
from tallyhouse.plans import chat as jobs
from tallyhouse.runtime import new_scratch_path
from tallyhouse.sources.tables import load, table_path

ASSISTANT_NAME = "zuvomi_bot"


def webhook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the webhook ingestion job and return every stored post with its status."""
    store = jobs.ingest_webhooks(
        spark, table_path(data_dir, "webhook_posts"), new_scratch_path(spark, "ingest")
    )
    messages, empty, malformed = (
        store.read(table).withColumn("status", lit(status))
        for table, status in {
            "messages": "ok",
            "empty_posts": "empty",
            "quarantine": "malformed",
        }.items()
    )
    posts = messages.unionByName(empty).unionByName(malformed, allowMissingColumns=True)
    return posts.select(
        "seq",
        "ts",
        "bot",
        "status",
        "update_id",
        "chat_id",
        "chat_type",
        "text",
        "entities",
    )


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed posts of all bots, flattened to chat, text and entity columns."""
    decoded = webhooks.decode_posts(load(spark, data_dir, "webhook_posts").distinct())
    return decoded.filter("status <> 'malformed'").drop("status", "body")


def addressed_messages(
    spark: SparkSession, data_dir: str, bot_name: str = ASSISTANT_NAME
) -> DataFrame:
    """Return the assistant's private messages and the group messages that mention it."""
    return jobs.assistant_inbox(load(spark, data_dir, "webhook_posts"), bot_name)


def assistant_replies(
    spark: SparkSession, data_dir: str, bot_name: str = ASSISTANT_NAME
) -> DataFrame:
    """Return the assistant's reply to each message, or the fallback apology if the session configures no hosted model."""
    posts_path = table_path(data_dir, "webhook_posts")
    store = jobs.answer_assistant_inbox(
        spark, posts_path, new_scratch_path(spark, "assistant"), bot_name
    )
    return store.read("outbox").union(store.read("unasked"))


def drop_empty_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finance bot's deduplicated messages with non-empty text."""
    return screening.drop_empty_messages(
        load(spark, data_dir, "finance_messages")
    ).distinct()


def private_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finance bot's deduplicated messages from private chats."""
    return screening.filter_private_messages(
        load(spark, data_dir, "finance_messages")
    ).distinct()


def extract_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message to the reminder bot into a command and its arguments."""
    return commands.extract_commands(load(spark, data_dir, "reminder_messages"))


def extract_command_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name and options of each slash command sent to the finance bot."""
    return commands.extract_command_options(load(spark, data_dir, "finance_messages"))


def route_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify both bots' messages as ignored, plain, unknown or known, and add each command's session settings."""
    return _load_routed_commands(spark, data_dir).distinct()


def command_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit log of the reminder bot's registered commands."""
    messages_path = table_path(data_dir, "reminder_messages")
    registry_path = table_path(data_dir, "bot_commands")
    return jobs.record_commands(
        spark, messages_path, registry_path, new_scratch_path(spark, "audit")
    ).read("audit")


def unknown_command_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unknown command with its closest registered match, if any."""
    return commands.suggest_for_unknown_commands(
        _load_routed_commands(spark, data_dir), load(spark, data_dir, "bot_commands")
    )


def chat_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention of chats for each bot."""
    return traffic.weekly_retention(_load_message_logs(spark, data_dir))


def active_chats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active chats for each bot."""
    return traffic.active_chats(_load_message_logs(spark, data_dir))


def busiest_chats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter chats with an estimated 0.5% or more of a bot's traffic."""
    return traffic.find_heavy_hitter_chats(_load_message_logs(spark, data_dir))


def _load_message_logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        bot: load(spark, data_dir, f"{bot}_messages") for bot in ("finance", "reminder")
    }


def _load_routed_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    registry = load(spark, data_dir, "bot_commands")
    finance, reminder = (
        commands.route_commands(log, registry, bot)
        for bot, log in _load_message_logs(spark, data_dir).items()
    )
    return finance.union(reminder)

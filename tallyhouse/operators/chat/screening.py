"""Filters that select the messages each bot handles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    length,
    lit,
    lower,
    substring,
    when,
)

HAS_TEXT = "text <> ''"
IS_PRIVATE = "chat_type = 'private' AND chat_id IS NOT NULL"

BOT_MESSAGE_FILTERS = {
    "finance": f"{HAS_TEXT} AND {IS_PRIVATE}",
    "reminder": f"{HAS_TEXT} AND chat_id <> 0",
}

GROUP_CHAT_TYPES = ("group", "supergroup")


def drop_empty_messages(messages: DataFrame) -> DataFrame:
    """Drop messages with null or empty text. Whitespace-only messages are kept."""
    return messages.filter(HAS_TEXT)


def filter_private_messages(messages: DataFrame) -> DataFrame:
    """Keep messages from private chats."""
    return messages.filter(IS_PRIVATE)


def filter_messages_for_bot(messages: DataFrame, bot: str) -> DataFrame:
    """Keep the messages that the given bot (`finance` or `reminder`) handles."""
    return messages.filter(BOT_MESSAGE_FILTERS[bot])


def filter_addressed_messages(messages: DataFrame, bot_name: str) -> DataFrame:
    """Keep private messages, and group messages with a mention entity matching `@bot_name` (case-insensitive)."""

    def is_bot_mention(entity: Column) -> Column:
        offset = coalesce(entity["offset"], lit(0))
        entity_text = when(
            (offset >= 0) & (offset < length("text")),
            substring("text", offset + 1, entity["length"]),
        )
        return (entity["type"] == "mention") & (
            lower(entity_text) == f"@{bot_name}".lower()
        )

    is_mentioned = col("chat_type").isin(*GROUP_CHAT_TYPES) & exists(
        "entities", is_bot_mention
    )
    reason = when(col("chat_type") == "private", "private").when(
        is_mentioned, "mention"
    )
    with_reason = messages.select(
        "seq", "ts", "chat_id", "chat_type", "text", reason.alias("reason")
    )
    return with_reason.filter("reason IS NOT NULL")

"""Decode raw webhook bodies into typed messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    explode,
    lit,
    struct,
    transform,
    when,
)

from tallyhouse.functions.strict_json import (
    is_null_or_type,
    is_valid_object,
    parse_object,
    string_value,
)

# The update fields that the bots read; other keys are ignored.
UPDATE_SCHEMA = """struct<
    update_id: bigint,
    message: struct<
        chat: struct<id: bigint, type: variant>,
        text: variant,
        entities: array<struct<type: variant, offset: int, length: int>>>>"""


def decode_posts(posts: DataFrame) -> DataFrame:
    """Parse each post's JSON body and set `status` to `ok`, `empty` (no text) or `malformed`.

    A post is malformed unless its body is a single JSON object with values of the declared types.
    Malformed posts have null decoded columns and keep their raw `body`, which is null for valid posts.
    Rows are not deduplicated, so this also works on streaming DataFrames.
    """
    # Wrapping the parse in explode() stops the optimizer from repeating it in every downstream filter.
    parsed = posts.select(
        "*", explode(array(parse_object("body", UPDATE_SCHEMA))).alias("parsed")
    )
    message = col("parsed.value.message")
    chat = message["chat"]
    entities = message["entities"]
    has_invalid_entity = exists(
        entities,
        lambda entity: entity.isNull() | ~is_null_or_type(entity["type"], "STRING"),
    )
    is_valid = (
        is_valid_object("body", col("parsed"))
        & is_null_or_type(chat["type"], "STRING")
        & is_null_or_type(message["text"], "STRING")
        & ~has_invalid_entity.eqNullSafe(True)
    )
    update = struct(
        col("parsed.value.update_id").alias("update_id"),
        chat["id"].alias("chat_id"),
        string_value(chat["type"]).alias("chat_type"),
        coalesce(string_value(message["text"]), lit("")).alias("text"),
        coalesce(transform(entities, _parse_entity), array()).alias("entities"),
    )
    return parsed.withColumn("update", when(is_valid, update)).selectExpr(
        "seq",
        "ts",
        "bot",
        "CASE WHEN update IS NULL THEN 'malformed' WHEN update.text = '' THEN 'empty' ELSE 'ok' END AS status",
        "update.*",
        "if(update IS NULL, body, NULL) AS body",
    )


def filter_malformed_posts(decoded_posts: DataFrame) -> DataFrame:
    """Return malformed posts with their raw bodies, for quarantine."""
    return decoded_posts.filter("status = 'malformed'").select(
        "seq", "ts", "bot", "body"
    )


def filter_text_messages(decoded_posts: DataFrame) -> DataFrame:
    """Keep posts that contain a message with text."""
    return decoded_posts.filter("status = 'ok'").drop("status", "body")


def filter_posts_for_bot(posts: DataFrame, bot: str) -> DataFrame:
    """Keep one bot's posts. Apply this before decoding so the predicate is pushed down to the scan."""
    return posts.filter(col("bot") == bot)


def filter_posts_with_update_id(decoded_posts: DataFrame) -> DataFrame:
    """Keep posts that have an `update_id`, the key used to detect redeliveries."""
    return decoded_posts.filter("update_id IS NOT NULL").select(
        "seq", "ts", "bot", "update_id", "chat_id", "text"
    )


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Return each update's first delivery and delivery count. `updates` must not contain exact duplicate rows."""
    deliveries = updates.groupBy("bot", "update_id").agg(
        F.min(struct("ts", "seq", "chat_id", "text")).alias("first"),
        count("*").alias("deliveries"),
        F.max("ts").alias("last_ts"),
    )
    return deliveries.selectExpr(
        "bot",
        "update_id",
        "first.seq AS first_seq",
        "first.ts AS first_ts",
        "first.chat_id",
        "first.text",
        "deliveries",
        "last_ts",
    )


def _parse_entity(entity: Column) -> Column:
    return struct(
        string_value(entity["type"]).alias("type"),
        entity["offset"].alias("offset"),
        entity["length"].alias("length"),
    )

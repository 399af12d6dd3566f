"""Streaming jobs for raw webhook posts and bot traffic.

These counts are order-independent, so they are updated as rows arrive and late data is never
dropped. The trade-off is unbounded state: every sequence number is retained for deduplication.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit

from tallyhouse.operators.chat import webhooks
from tallyhouse.operators.chat.commands import route_commands
from tallyhouse.operators.chat.screening import BOT_MESSAGE_FILTERS
from tallyhouse.operators.chat.traffic import accumulate_hourly_usage, hourly_usage
from tallyhouse.operators.scale.skew import broadcast_if_small
from tallyhouse.runtime import materialize, get_shuffle_partitions
from tallyhouse.schemas import BOT_COMMANDS, MESSAGES, WEBHOOK_POSTS
from tallyhouse.sources.store import Append, Change, Store, Upsert
from tallyhouse.sources.tables import read_stream, read_table
from tallyhouse.streaming.runner import (
    DEFAULT_OPTIONS,
    Batch,
    OrderedJob,
    OrderedOptions,
    Step,
    StreamOptions,
    run_ordered_stream,
    run_stream,
)

# Group consecutive sequence numbers into blocks so they are shuffled and looked up together.
_SEQ_BLOCK_EXPR = "coalesce(seq DIV 1024, 0) AS block"
# Target number of rows each task sorts during deduplication.
_ROWS_PER_TASK = 100_000
# Spark's default shuffle bypass-merge threshold. Above it, shuffle output is buffered and sorted instead of streamed.
_UNBUFFERED_TASKS = 200


def run_webhook_stream(
    store: Store,
    posts: str,
    bot: str,
    checkpoint: str,
    options: OrderedOptions,
    job: OrderedJob,
) -> None:
    """Run `job` on decoded posts that match the bot's message filter or are malformed.

    The job must append the result of `get_malformed_posts` to `quarantine`; late malformed posts are appended here.
    """

    def prepare(raw_df: DataFrame) -> DataFrame:
        decoded_df = webhooks.decode_posts(
            webhooks.filter_posts_for_bot(raw_df, bot)
        ).drop("entities")
        return decoded_df.filter(f"status = 'malformed' OR {BOT_MESSAGE_FILTERS[bot]}")

    def on_late(late_df: DataFrame) -> dict[str, Change]:
        return {"quarantine": Append(get_malformed_posts(late_df), ["seq"])}

    posts_df = read_stream(store.spark, posts, WEBHOOK_POSTS, options.files_per_batch)
    run_ordered_stream(
        posts_df,
        store,
        checkpoint,
        options,
        replace(job, prepare=prepare, on_late=on_late),
    )


def get_malformed_posts(decoded_df: DataFrame) -> DataFrame:
    """Return the distinct malformed posts."""
    return webhooks.filter_malformed_posts(decoded_df).distinct()


def track_retries(
    spark: SparkSession,
    posts: str,
    output: str,
    checkpoint: str,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> Store:
    """Maintain the `updates` table with each update's first delivery and delivery count."""
    decoded_df = webhooks.decode_posts(
        read_stream(spark, posts, WEBHOOK_POSTS, options.files_per_batch)
    )
    updates_df = webhooks.deduplicate_updates(
        _deduplicate_log(webhooks.filter_posts_with_update_id(decoded_df))
    )
    store = Store(spark, output)
    run_stream(
        updates_df,
        store,
        checkpoint,
        options,
        _make_upsert_step("updates", ["update_id", "bot"]),
        mode="update",
    )
    return store


def track_command_usage(
    spark: SparkSession,
    finance_messages: str,
    reminder_messages: str,
    registry: str,
    output: str,
    checkpoint: str,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> Store:
    """Maintain `hourly_usage` with both bots' message counts by hour and by route or registered command.

    Sequence numbers are committed to `counted_messages` along with the counts. Each batch is deduplicated against
    that table in bulk, which is far cheaper than a read and a write of Spark's state store per message.
    """
    commands_df = read_table(spark, registry, BOT_COMMANDS)

    def read_routed_messages(path: str, bot: str) -> DataFrame:
        return route_commands(
            read_stream(spark, path, MESSAGES, options.files_per_batch),
            commands_df,
            bot,
        )

    def process_batch(batch: Batch) -> None:
        keys_df = batch.rows.select("bot", "seq")
        usage_df = hourly_usage(
            _deduplicate_log(batch.rows, _read_counted_messages(store, keys_df))
        )
        if "hourly_usage" in store:
            usage_df = accumulate_hourly_usage(store.read("hourly_usage"), usage_df)
        commit = _make_upsert_step(
            "hourly_usage",
            ["hour_start", "bot", "label"],
            counted_messages=Append(keys_df),
        )
        commit(replace(batch, rows=usage_df))

    store = Store(spark, output)
    if "hourly_usage" in store and "counted_messages" not in store:
        raise ValueError(
            f"{output} does not list the messages it has counted. Start with a new output and checkpoint."
        )
    routed_df = read_routed_messages(finance_messages, "finance").union(
        read_routed_messages(reminder_messages, "reminder")
    )
    run_stream(
        routed_df.select("bot", "seq", "ts", "route", "command"),
        store,
        checkpoint,
        options,
        process_batch,
    )
    return store


def _read_counted_messages(store: Store, keys_df: DataFrame) -> DataFrame:
    """Read counted messages in the same `seq` blocks as `keys_df`. A range filter lets the scan skip other history."""
    if "counted_messages" not in store:
        return keys_df.limit(0)
    in_range = col("seq").isNull()
    for bot, min_seq, max_seq in (
        keys_df.groupBy("bot").agg(F.min("seq"), F.max("seq")).collect()
    ):
        in_range |= (col("bot") == bot) & col("seq").between(min_seq, max_seq)
    blocks_df = broadcast_if_small(
        materialize(keys_df.selectExpr(_SEQ_BLOCK_EXPR).distinct())
    )
    counted_df = (
        store.read("counted_messages").filter(in_range).selectExpr("*", _SEQ_BLOCK_EXPR)
    )
    return counted_df.join(blocks_df, "block", "left_semi").drop("block")


def _deduplicate_log(log_df: DataFrame, seen_df: DataFrame | None = None) -> DataFrame:
    """Deduplicate by (`bot`, `seq`) across batches, using streaming state or, for a single batch, `seen_df`.

    Rows are first deduplicated within each Arrow batch, so heavy duplication does not inflate the shuffle.
    """
    df = (
        log_df
        if seen_df is None
        else log_df.unionByName(
            seen_df.withColumn("seen", lit(True)), allowMissingColumns=True
        )
    )
    pre_deduped_df = df.mapInArrow(_distinct_within_batches, df.schema)
    if seen_df is None:
        return pre_deduped_df.dropDuplicates(["bot", "seq"])
    # Use at least two partitions, or Spark would run all downstream steps in a single task too.
    num_tasks = max(2, math.ceil(df.count() / _ROWS_PER_TASK))
    num_tasks = min(
        num_tasks, max(_UNBUFFERED_TASKS, get_shuffle_partitions(log_df.sparkSession))
    )
    grouped = (
        pre_deduped_df.selectExpr("*", _SEQ_BLOCK_EXPR)
        .repartition(num_tasks, "block")
        .groupBy("seq", "bot", "block")
    )
    first_values = (
        first(name).alias(name) for name in log_df.drop("bot", "seq").columns
    )
    return (
        grouped.agg(F.max("seen").alias("seen"), *first_values)
        .filter("seen IS NULL")
        .select(*log_df.columns)
    )


def _distinct_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def _make_upsert_step(table: str, key: Sequence[str], **extra_changes: Change) -> Step:
    return lambda batch: batch.commit({table: Upsert(batch.rows, key), **extra_changes})

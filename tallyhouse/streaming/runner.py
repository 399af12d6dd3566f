"""Run streaming queries into a store with exactly-once semantics, optionally in log order."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tallyhouse.runtime import get_shared_dir
from tallyhouse.sources.files import FileSystem
from tallyhouse.sources.store import Append, Change, Store
from tallyhouse.streaming.waiting import PendingRowBuffer

logger = logging.getLogger(__name__)

# Exceeds the calendar's date range, so no row is ever late. All rows stay buffered until the input ends.
UNBOUNDED_LATENESS = timedelta(days=366 * 10_000)

# Use RocksDB to keep state off-heap, unless the session overrides these settings.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_MAX_TIMESTAMP_MICROS = 3 * 10**18


@dataclass(frozen=True, kw_only=True)
class StreamOptions:
    """Options for a streaming job.

    files_per_batch: maximum number of input files per micro-batch.
    interval: processing-time trigger interval. By default, the job processes the available data and stops.
    """

    files_per_batch: int = 1_000
    interval: timedelta | None = None


@dataclass(frozen=True)
class OrderedOptions(StreamOptions):
    """Options for a streaming job that must process entries in log order.

    lateness: watermark delay. Rows less than this far behind the latest `ts` seen are processed in
        log order, and results are delayed by the same amount. Rows that arrive after processing has
        passed their timestamp go to the `late_rows` table. No value suits every log, so there is no default.
    rows_per_slice: approximate maximum number of buffered rows to process at once.
    end_of_input: no more rows will arrive, so flush the buffer and close all sessions.
    """

    lateness: timedelta
    rows_per_slice: int = 100_000_000
    end_of_input: bool = False


DEFAULT_OPTIONS = StreamOptions()


@dataclass(frozen=True)
class Batch:
    """A batch of rows and the commit metadata that marks it as processed."""

    rows: DataFrame
    store: Store
    marks: Mapping[str, Any]

    @property
    def clock(self) -> Column:
        """The event time up to which all entries have been delivered. Only available on ordered streams."""
        return timestamp_micros(lit(self.marks["clock_micros"]))

    def commit(self, changes: Mapping[str, Change], **marks: Any) -> None:
        """Write the batch's changes and mark it as processed in a single commit."""
        self.store.commit(changes, **self.marks, **marks)


Step = Callable[[Batch], None]


@dataclass(frozen=True)
class OrderedJob:
    """Processing logic for an ordered stream.

    step: processes a batch of entries. Each batch entirely precedes the next in log order, so
        duplicates of an entry arrive in the same batch.
    prepare: filters and decodes entries for `step` before buffering. Dropped entries only advance the watermark.
    on_late: returns additional changes to commit for prepared entries that arrived late.
    follows_clock: also call `step` when event time advances without any entries.
    """

    step: Step
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df
    on_late: Callable[[DataFrame], Mapping[str, Change]] = lambda df: {}
    follows_clock: bool = False


def run_stream(
    stream: DataFrame,
    store: Store,
    checkpoint: str,
    options: StreamOptions,
    step: Step,
    mode: str = "append",
) -> None:
    """Call `step` on every micro-batch that `store` has not committed yet."""
    spark = store.spark

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with FileSystem(spark, get_shared_dir(spark)).temporary_folder(
            "batch"
        ) as staging_dir:
            # Already committed batches must still be computed, or Spark's own state would not advance.
            batch_df.write.parquet(staging_dir, "append")
            if batch_id > store.marks.get("batch", -1):
                # Read with the job's session to use AQE, which a stateful stream disables in its own session.
                staged_df = spark.read.schema(batch_df.schema).parquet(staging_dir)
                step(
                    Batch(
                        staged_df, store, {"checkpoint": checkpoint, "batch": batch_id}
                    )
                )

    _validate_checkpoint(store, checkpoint)
    _run_streaming_query(stream, checkpoint, options, handle_batch, mode)


def run_ordered_stream(
    stream: DataFrame,
    store: Store,
    checkpoint: str,
    options: OrderedOptions,
    job: OrderedJob,
) -> None:
    """Buffer entries until the watermark passes them, then deliver them to the job in event-time slices.

    Entries are buffered as Parquet files under `checkpoint`, so Spark's state store is not used.
    """
    spark = store.spark
    lateness_micros = options.lateness // timedelta(microseconds=1)
    _validate_checkpoint(store, checkpoint)
    FileSystem(spark, checkpoint).make_folder(_heartbeat_path(checkpoint))
    heartbeats = spark.readStream.schema("ts timestamp").parquet(
        _heartbeat_path(checkpoint)
    )
    buffer = PendingRowBuffer(
        spark,
        f"{checkpoint}/waiting",
        job.prepare(stream).schema,
        options.rows_per_slice,
    )

    def get_clock_micros() -> int:
        return store.marks.get("clock_micros", -_MAX_TIMESTAMP_MICROS)

    def buffer_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_micros = unix_micros("ts")
        is_entry = col("seq").isNotNull()
        is_late = event_micros <= get_clock_micros()
        watermark_expr = F.max(
            when(is_entry, event_micros - lateness_micros).otherwise(event_micros)
        )
        row_count, late_count, watermark = batch_df.agg(
            count("*"), count_if(is_entry & is_late), watermark_expr
        ).first()
        entries = job.prepare(batch_df.filter(is_entry))
        changes = {}
        if late_count:
            logger.warning(
                "Batch %d has %d rows that came later than allowed; see late_rows.",
                batch_id,
                late_count,
            )
            late_df = entries.filter(is_late).distinct()
            changes = {"late_rows": Append(late_df, ["seq"]), **job.on_late(late_df)}
        partitions = store.marks.get("waiting", []) + buffer.add(
            entries.filter(~is_late), row_count
        )
        watermark = max(
            store.marks.get("watermark_micros", get_clock_micros()),
            get_clock_micros() if watermark is None else watermark,
        )
        store.commit(
            changes,
            checkpoint=checkpoint,
            batch=batch_id,
            waiting=partitions,
            watermark_micros=watermark,
        )

    def flush_buffer(end_micros: int) -> None:
        for time_slice in buffer.slices(
            store.marks.get("waiting", []), get_clock_micros(), end_micros
        ):
            if (
                time_slice.has_rows
                or (job.follows_clock and "clock_micros" in store.marks)
                or end_micros == _MAX_TIMESTAMP_MICROS
            ):
                job.step(
                    Batch(
                        time_slice.rows,
                        store,
                        {
                            "clock_micros": time_slice.until,
                            "waiting": time_slice.remaining,
                        },
                    )
                )
                buffer.remove_all_but(time_slice.remaining)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.marks.get("batch", -1):
            buffer_batch(batch_df, batch_id)
        flush_buffer(store.marks["watermark_micros"])

    _run_streaming_query(
        stream.unionByName(heartbeats, allowMissingColumns=True),
        checkpoint,
        options,
        handle_batch,
    )
    if options.end_of_input:
        flush_buffer(_MAX_TIMESTAMP_MICROS)


def send_heartbeat(spark: SparkSession, checkpoint: str, watermark: Column) -> None:
    """Signal that an ordered stream has read every entry up to `watermark`, so it advances while the log is idle."""
    spark.range(1, numPartitions=1).select(watermark.alias("ts")).write.parquet(
        _heartbeat_path(checkpoint), "append"
    )


def _validate_checkpoint(store: Store, checkpoint: str) -> None:
    if store.marks.get("checkpoint", checkpoint) != checkpoint:
        raise ValueError(
            f"{store.location} is kept by the stream with checkpoint {store.marks['checkpoint']}."
        )
    if "batch" in store.marks and not FileSystem(store.spark, checkpoint).exists(
        f"{checkpoint}/query"
    ):
        raise ValueError(
            f"The checkpoint {checkpoint} is gone, so {store.location} cannot be continued."
        )


def _run_streaming_query(
    stream: DataFrame,
    checkpoint: str,
    options: StreamOptions,
    handle_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    writer = stream.writeStream.foreachBatch(handle_batch).outputMode(mode)
    if options.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{options.interval.total_seconds()} seconds"
        )
    with _use_default_settings(stream.sparkSession, STATE_SETTINGS):
        query = writer.start(checkpointLocation=f"{checkpoint}/query")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _heartbeat_path(checkpoint: str) -> str:
    return f"{checkpoint}/heartbeats"


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

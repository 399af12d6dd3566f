"""Render reminder lists as chat messages."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    substr,
    when,
    xxhash64,
)

from tallyhouse.functions.text import render_template, strip
from tallyhouse.functions.times import format_minute
from tallyhouse.operators.reminders.lookups import number_reminders
from tallyhouse.operators.scale.ordered import with_running_aggregates, running_sum
from tallyhouse.operators.scale.skew import broadcast_if_small, find_hot_keys
from tallyhouse.runtime import materialize

# The bot's list and search templates, status icons, and message length limit in code points.
LIST_HEADER = "📋 **Your Reminders:**\n"
SEARCH_HEADER = "🔍 **Search Results for '{term}':**\n"
ENTRY_TEMPLATE = "\n{n}. {mark} **{text}**\n   🆔 {id} | 📅 {minute}\n"
COMPLETED_MARK = "✅"
ACTIVE_MARK = "⏳"
MAX_MESSAGE_LENGTH = 4000

_ENTRIES_PER_BLOCK = 1024
_ENTRIES_PER_PAGED_BLOCK = 256
_END_BLOCK_SENTINEL = 2**63 - 1


def list_active_reminders(reminders: DataFrame) -> DataFrame:
    """Return each chat's active reminders with a row number `n`, newest first."""
    return number_reminders(
        reminders.filter("NOT completed").select(
            "chat_id", "id", "text", "completed", "created_at"
        )
    )


def render_reports(
    numbered_reminders: DataFrame, keys: Sequence[str], header: str = LIST_HEADER
) -> DataFrame:
    """Render one report `body` per group of numbered reminders, with its count of `entries`.

    Blocks of entries are concatenated in parallel, but each report is a single value and must fit in one task.
    Use `render_pages` for lists that may be too large for that.
    """
    blocks = _group_into_blocks(
        _render_entries(numbered_reminders, header), keys, _ENTRIES_PER_BLOCK
    )
    return blocks.groupBy(*keys).agg(
        F.sum("entries").alias("entries"), _joined("block", "body").alias("body")
    )


def split_long_text(texts: DataFrame, width: int = MAX_MESSAGE_LENGTH) -> DataFrame:
    """Split each `body` once: `piece` 1 is the first `width` code points and 2 is the remainder, dropped if blank."""
    chunks = texts.selectExpr(
        *(name for name in texts.columns if name != "body"),
        f"stack(2, 1, left(body, {width}), 2, substr(body, {width + 1})) AS (piece, body)",
    )
    return chunks.filter((col("piece") == 1) | (strip("body") != ""))


def split_into_chunks(texts: DataFrame, width: int = MAX_MESSAGE_LENGTH) -> DataFrame:
    """Split each `body` into chunks of up to `width` code points, numbered from 1 in `piece`."""
    other_cols = texts.drop("body").columns
    chunks = texts.select(
        *other_cols, posexplode(_chunk_text(col("body"), width)).alias("piece", "body")
    )
    return chunks.withColumn("piece", col("piece") + 1)


def render_pages(
    numbered_reminders: DataFrame,
    keys: Sequence[str],
    header: str = LIST_HEADER,
    width: int = MAX_MESSAGE_LENGTH,
    footer: str = "",
    empty: Column | None = None,
) -> DataFrame:
    """Render the same reports as `render_reports`, split into pages of up to `width` code points.

    `n` must be contiguous from 1. A group whose only row has `n` = 0 renders as `empty`, if provided.
    Sorted entries, such as the output of a window, are concatenated into blocks without a shuffle, and single-block
    reports are split locally. The result is independent of input order. Multi-block reports are never built as one value.
    """
    blocks = materialize(
        _group_into_local_blocks(
            _render_entries(numbered_reminders, header, empty), keys
        )
    )
    multi_block_hashes = materialize(
        blocks.filter("block > 1").select(xxhash64(*keys).alias("_report")).distinct()
    )
    if multi_block_hashes.isEmpty():
        return _paginate_reports(blocks, keys, width, footer)
    multi_block_hashes = broadcast_if_small(multi_block_hashes)
    join_condition = xxhash64(*keys) == col("_report")
    short_report_pages = _paginate_reports(
        blocks.join(multi_block_hashes, join_condition, "left_anti"),
        keys,
        width,
        footer,
    )
    long_report_blocks = materialize(
        blocks.join(multi_block_hashes, join_condition, "left_semi")
    )
    return short_report_pages.union(
        _paginate_blocks(long_report_blocks, keys, width, footer)
    )


def _paginate_reports(
    reports: DataFrame, keys: Sequence[str], width: int, footer: str
) -> DataFrame:
    body = concat("body", when(col("entries") > 0, footer).otherwise(""))
    return split_into_chunks(reports.select(*keys, body.alias("body")), width)


def _paginate_blocks(
    blocks: DataFrame, keys: Sequence[str], width: int, footer: str
) -> DataFrame:
    """Paginate multi-block reports, using a running sum of lengths to find the pages that each block spans."""
    hot = find_hot_keys(blocks, keys, weight=col("entries"))
    blocks = blocks.select(*keys, "block", "body")
    if footer:
        blocks = blocks.union(
            blocks.filter("block = 1").select(
                *keys, lit(_END_BLOCK_SENTINEL), lit(footer)
            )
        )
    with_offsets = with_running_aggregates(
        blocks, keys, ["block"], hot, start=running_sum(length("body")).before()
    )
    remaining_width = expr(f"int({width} - start % {width})")
    chunks = concat(
        array(left("body", remaining_width)),
        _chunk_text(substr("body", remaining_width + 1), width),
    )
    parts = with_offsets.select(
        *keys, "block", "start", posexplode(chunks).alias("page", "part")
    ).filter("part <> ''")
    parts_by_page = parts.groupBy(
        *keys, expr(f"int(start DIV {width} + page + 1) AS piece")
    )
    return parts_by_page.agg(_joined("block", "part").alias("body"))


def _chunk_text(text: Column, width: int) -> Column:
    """Split text into chunks of up to `width` code points in one regex pass. A byte-length check skips it for short text."""
    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{width}}}+"), 0)
    return when(octet_length(text).between(1, width), array(text)).otherwise(chunks)


def _render_entries(
    numbered_reminders: DataFrame, header: str, empty: Column | None = None
) -> DataFrame:
    """Render each reminder's `entry`, prepending the header to the first. Rows with `n` = 0 get `empty` or are dropped."""
    mark = when(col("completed"), COMPLETED_MARK).otherwise(ACTIVE_MARK)
    heading = when(col("n") == 1, render_template(header)).otherwise("")
    entry = concat(
        heading,
        render_template(ENTRY_TEMPLATE, mark=mark, minute=format_minute("created_at")),
    )
    if empty is None:
        return numbered_reminders.filter("n > 0").withColumn("entry", entry)
    return numbered_reminders.withColumn(
        "entry", when(col("n") > 0, entry).otherwise(empty)
    )


def _group_into_blocks(
    entries: DataFrame, keys: Sequence[str], block_size: int
) -> DataFrame:
    """Return the `body` and count of `entries` for each `block` of up to `block_size` consecutive entries."""
    blocks = entries.groupBy(*keys, expr(f"n DIV {block_size} AS block"))
    return blocks.agg(
        expr("count_if(n > 0) AS entries"), _joined("n", "entry").alias("body")
    )


def _group_into_local_blocks(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `_group_into_blocks`, for consecutive entries adjacent within a partition. `block` is the first entry's `n`."""
    rows = entries.select(
        *keys, col("n").cast("long").alias("block"), expr("coalesce(entry, '') AS body")
    )
    return rows.mapInArrow(
        _concat_adjacent_entries, rows.schema.toNullable().add("entries", "long")
    )


def _concat_adjacent_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        *keys, row_numbers, texts = batch.columns
        n = row_numbers.to_numpy()
        continues_block = (n[1:] == n[:-1] + 1) & (
            n[1:] % _ENTRIES_PER_PAGED_BLOCK != 0
        )
        for key in keys:
            continues_block &= (
                np.diff(
                    key.dictionary_encode(null_encoding="encode").indices.to_numpy()
                )
                == 0
            )
        offsets = np.flatnonzero(np.r_[True, ~continues_block, True])
        bodies = pc.binary_join(
            pa.ListArray.from_arrays(offsets, texts), pa.scalar("", texts.type)
        )
        entry_counts = pa.array(np.where(n[offsets[:-1]] > 0, np.diff(offsets), 0))
        first_rows = batch.drop_columns("body").take(offsets[:-1])
        yield first_rows.append_column("body", bodies).append_column(
            "entries", entry_counts
        )


def _joined(order_col: str, text_col: str) -> Column:
    return expr(
        f"array_join(sort_array(collect_list(struct({order_col}, {text_col}))).{text_col}, '')"
    )

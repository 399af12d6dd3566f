"""Sessionization of private chat messages.

Whether an opener starts a session depends on which earlier openers did, so a window function cannot
express it. Messages are shuffled once by chat, sorted, and streamed through a vectorized scan. Hot
chats are first split into partitions that can be scanned independently; see `handover`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, pmod, when

from tallyhouse.functions.commands import extract_slash_command
from tallyhouse.functions.times import MICROS_PER_SECOND
from tallyhouse.operators.chat.commands import parse_session_options
from tallyhouse.operators.chat.screening import (
    filter_messages_for_bot,
    filter_private_messages,
)
from tallyhouse.operators.finance.entries import entry_status
from tallyhouse.operators.finance.handover import (
    BURST_KEYS,
    split_into_bursts,
    find_open_sessions_at_slice_starts,
)
from tallyhouse.operators.finance.rules import DEFAULT_RULES, SessionRules
from tallyhouse.operators.scale.ordered import SLICE_COL, partition_into_slices
from tallyhouse.operators.scale.skew import HotKeys, find_hot_keys
from tallyhouse.runtime import get_shuffle_partitions
from tallyhouse.schemas import LOG_ORDER

_MESSAGE_COLUMNS = ["seq", "ts", "chat_id", "text", "cancels"]
_OPENER_COLUMNS = {
    "open_seq": "seq",
    "opened_at": "ts",
    "date_option": "date_option",
    "account_option": "account_option",
}
_SCAN_SCHEMA = """seq long, ts timestamp, chat_id long, text string, cancels boolean,
              open_seq long, opened_at timestamp, date_option string, account_option string"""


def find_hot_chats(messages: DataFrame) -> HotKeys:
    """Find chats too large for one task. The result also covers any per-chat table derived from the messages."""
    return find_hot_keys(filter_private_messages(messages), ["chat_id"])


def sessionize(
    messages: DataFrame, rules: SessionRules = DEFAULT_RULES, hot: HotKeys | None = None
) -> DataFrame:
    """Tag every message handled by the finance bot with its `outcome` and session.

    Outside a session the outcome is `opened`, `command`, `unknown` or `plain`; inside one it is
    `expired`, `cancelled`, `transaction` or `invalid`. `open_seq`, `opened_at`, `date_option` and
    `account_option` describe the session's opener and are null if the message has no session.
    """
    text = col("text")
    bot_messages = filter_messages_for_bot(messages, "finance").select(
        "seq", "ts", "chat_id", "text"
    )
    flagged = bot_messages.withColumns(
        {"opens": rules.is_opener(text), "cancels": rules.is_cancel(text)}
    )
    partitioned = _partition_for_scan(
        flagged, rules, find_hot_chats(messages) if hot is None else hot
    )
    ordered = partitioned.sortWithinPartitions("chat_id", *LOG_ORDER)
    with_options = ordered.withColumns(parse_session_options(when(col("opens"), text)))
    scan = partial(
        _scan,
        rules.lifetime_seconds * MICROS_PER_SECOND,
        rules.sweep_seconds * MICROS_PER_SECOND,
    )

    command = extract_slash_command(text)
    no_session_outcome = when(~text.startswith("/"), "plain").when(
        command.isin(*rules.other_commands), "command"
    )
    outcome = (
        when(expr("open_seq IS NULL"), no_session_outcome.otherwise("unknown"))
        .when(expr("open_seq = seq"), "opened")
        .when(col("ts") > rules.deadline("opened_at"), "expired")
        .when(col("cancels"), "cancelled")
        .when(entry_status() == "ok", "transaction")
        .otherwise("invalid")
    )
    return (
        with_options.mapInArrow(scan, _SCAN_SCHEMA)
        .withColumn("outcome", outcome)
        .drop("cancels")
    )


def session_intervals(
    sessionized: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate `sessionize` output to one row per session, with its timestamps, close reason and entry counts."""
    sessions = (
        sessionized.filter("open_seq IS NOT NULL")
        .groupBy("open_seq", "chat_id", "date_option", "account_option", "opened_at")
        .agg(
            expr("max(ts) FILTER (WHERE outcome = 'cancelled') AS cancelled_at"),
            expr("max(ts) FILTER (WHERE outcome = 'expired') AS expired_at"),
            expr("count_if(outcome = 'transaction') AS transactions"),
            expr("count_if(outcome = 'invalid') AS invalid_lines"),
            expr("min(ts) FILTER (WHERE outcome = 'transaction') AS first_entry_at"),
        )
    )
    return sessions.select(
        "open_seq",
        "chat_id",
        "date_option",
        "account_option",
        "opened_at",
        rules.deadline("opened_at").alias("expires_at"),
        coalesce("cancelled_at", "expired_at", rules.swept_at("opened_at")).alias(
            "closed_at"
        ),
        expr(
            """CASE WHEN cancelled_at IS NOT NULL THEN 'cancelled' WHEN expired_at IS NOT NULL THEN 'expired'
                    ELSE 'swept' END AS close_reason"""
        ),
        "transactions",
        "invalid_lines",
        "first_entry_at",
    )


def _partition_for_scan(
    messages: DataFrame, rules: SessionRules, hot: HotKeys
) -> DataFrame:
    """Add `burst` and repartition so that each task can scan its rows independently.

    A task receives either a whole burst or one slice of it. A slice that starts mid-session gets a
    copy of that session's opener, flagged as `borrowed`.
    """
    originals = messages.withColumn("borrowed", lit(False))
    if not hot:
        return originals.repartition("chat_id").withColumn("burst", lit(0))
    with_bursts, hot_bursts = split_into_bursts(originals, rules, hot)
    if not hot_bursts:
        return with_bursts.repartition(*BURST_KEYS)

    num_partitions = get_shuffle_partitions(messages.sparkSession)
    unsliced = with_bursts.filter(~hot_bursts.holds_row()).withColumn(
        SLICE_COL, pmod(F.hash(*BURST_KEYS), lit(num_partitions))
    )
    sliced = partition_into_slices(
        with_bursts.filter(hot_bursts.holds_row()).distinct(), BURST_KEYS, LOG_ORDER
    )
    open_sessions = broadcast(find_open_sessions_at_slice_starts(sliced, rules))
    replicated_openers = (
        sliced.drop(SLICE_COL)
        .join(open_sessions, "seq")
        .withColumn("borrowed", lit(True))
    )
    return (
        unsliced.unionByName(sliced)
        .unionByName(replicated_openers)
        .repartitionById(num_partitions, SLICE_COL)
        .drop(SLICE_COL)
    )


def _scan(
    lifetime: int, sweep: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Attach the session opener to each sorted message, dropping duplicates and `borrowed` rows.

    Only the last message and its opener are carried over between batches.
    """
    carryover = None
    for batch in batches:
        carryover = batch.slice(0, 0) if carryover is None else carryover
        rows = pa.concat_batches([carryover, batch])
        rows = rows.filter(_differs_from_previous(rows, "seq"))
        opener_indices = _find_openers(rows, lifetime, sweep)

        sessionized = rows.select(_MESSAGE_COLUMNS)
        for name, source in _OPENER_COLUMNS.items():
            sessionized = sessionized.append_column(
                name,
                rows[source].take(pa.array(opener_indices, mask=opener_indices < 0)),
            )
        yield sessionized.slice(len(carryover)).filter(
            ~_column_to_numpy(rows, "borrowed")[len(carryover) :]
        )
        carryover = rows.take(sorted({opener_indices[-1], len(rows) - 1} - {-1}))


def _find_openers(rows: pa.RecordBatch, lifetime: int, sweep: int) -> np.ndarray:
    """Return the index of each row's session opener, or -1 if the row has no session."""
    timestamps = rows["ts"].cast(pa.int64()).to_numpy()
    # Sessions never span segments. A new segment starts with each burst and after each cancel word.
    is_segment_start = _differs_from_previous(rows, "chat_id") | _differs_from_previous(
        rows, "burst"
    )
    is_segment_start[1:] |= _column_to_numpy(rows, "cancels")[:-1]
    segment_ids = np.cumsum(is_segment_start)
    # A session is already closed when a message arrives if it was overdue at the previous message or the last sweep.
    expiry_check_times = np.maximum(
        np.where(is_segment_start, timestamps, np.roll(timestamps, 1)),
        timestamps - timestamps % sweep,
    )

    candidates = np.column_stack(
        [np.arange(len(timestamps)), segment_ids, expiry_check_times, timestamps]
    )[_column_to_numpy(rows, "opens")]
    accepted, open_segment_id, deadline = [], 0, 0
    for row_index, segment_id, checked_at, ts in candidates.tolist():
        if segment_id != open_segment_id or checked_at > deadline:
            accepted.append(row_index)
            open_segment_id = segment_id
            deadline = ts + lifetime

    latest_opener = np.full(len(timestamps), -1)
    latest_opener[accepted] = accepted
    latest_opener = np.maximum.accumulate(latest_opener)
    return np.where(
        (segment_ids[latest_opener] == segment_ids)
        & (expiry_check_times <= timestamps[latest_opener] + lifetime),
        latest_opener,
        -1,
    )


def _column_to_numpy(rows: pa.RecordBatch, name: str) -> np.ndarray:
    return rows[name].to_numpy(zero_copy_only=False)


def _differs_from_previous(rows: pa.RecordBatch, name: str) -> np.ndarray:
    values = _column_to_numpy(rows, name)
    return np.concatenate([[True], values[1:] != values[:-1]])

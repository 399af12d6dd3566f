"""Split hot chats into partitions that can be sessionized independently.

A chat is split into bursts at each time period that starts with no open session, which is usually
enough. A burst that is still hot is split into slices, and the session open at the start of each
slice is found without a sequential scan. An opener (a session-opening message) is guaranteed to
start a session (`sure`) if a cancel word or enough time separates it from the previous opener. Any
other accepted opener is the first to arrive after an accepted session has expired. The accepted
openers are therefore those reachable from the guaranteed ones through successor links.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    when,
)

from tallyhouse.functions.times import floor_time, log_order_key
from tallyhouse.operators.finance.rules import SessionRules
from tallyhouse.operators.scale.graphs import find_reachable_nodes
from tallyhouse.operators.scale.ordered import (
    SLICE_COL,
    compute_slice_offsets,
    with_running_aggregates,
    running_count,
    with_sliced_running_aggregates,
    running_max,
    running_min,
)
from tallyhouse.operators.scale.skew import HotKeys, find_hot_keys
from tallyhouse.runtime import materialize
from tallyhouse.schemas import LOG_ORDER

BURST_KEYS = ["chat_id", "burst"]

_SWEEPS_PER_PERIOD = 10
_MAX_BROADCAST_PERIODS = 2_000_000
_STRETCH = [*BURST_KEYS, "stretch"]


def split_into_bursts(
    flagged_messages: DataFrame, rules: SessionRules, hot_chats: HotKeys
) -> tuple[DataFrame, HotKeys]:
    """Return the messages with a `burst` number (0 outside hot chats) and the keys of bursts that are still hot."""
    with_period = flagged_messages.withColumn(
        "period", floor_time("ts", _SWEEPS_PER_PERIOD * rules.sweep_seconds)
    )
    period_stats = (
        with_period.filter(hot_chats.holds_row())
        .groupBy("chat_id", "period")
        .agg(
            count("*").alias("messages"),
            expr("max(ts) FILTER (WHERE opens) AS last_opener"),
            expr("max(ts) FILTER (WHERE cancels) AS last_cancel"),
        )
    )
    # Each window partition holds at most one row per period, regardless of the chat's message volume.
    chat_window = Window.partitionBy("chat_id").orderBy("period")
    preceding_window = chat_window.rowsBetween(Window.unboundedPreceding, -1)
    last_open_ts = F.max("last_opener").over(preceding_window)
    last_cancel_ts = F.max("last_cancel").over(preceding_window)
    is_idle = (
        last_open_ts.isNull()
        | (last_cancel_ts > last_open_ts)
        | (rules.swept_at(last_open_ts) <= col("period"))
    )
    period_bursts = period_stats.withColumn("idle", is_idle).withColumn(
        "burst", count_if("idle").over(chat_window)
    )
    periods = materialize(period_bursts.select(*BURST_KEYS, "period", "messages"))

    lookup = periods.drop("messages")
    if periods.count() <= _MAX_BROADCAST_PERIODS:
        lookup = broadcast(lookup)
    with_burst = (
        with_period.join(lookup, ["chat_id", "period"], "left")
        .fillna(0, ["burst"])
        .drop("period")
    )
    return with_burst, find_hot_keys(periods, BURST_KEYS, weight=col("messages"))


def find_open_sessions_at_slice_starts(
    sliced_messages: DataFrame, rules: SessionRules
) -> DataFrame:
    """Return one row per slice that starts in an open session, with its `SLICE_COL` and the opener's `seq`."""
    openers = materialize(_find_trailing_openers(sliced_messages, rules))
    reachable_nodes = find_reachable_nodes(
        openers.filter("sure").selectExpr("seq AS node"), _link_successors(openers)
    )
    accepted_openers = openers.join(reachable_nodes.toDF("seq"), "seq").select(
        *BURST_KEYS, SLICE_COL, log_order_key().alias("opener")
    )
    start_states = compute_slice_offsets(
        sliced_messages.unionByName(accepted_openers, allowMissingColumns=True),
        BURST_KEYS,
        opener=running_max("opener"),
        cancel=running_max(when(col("cancels"), log_order_key())),
        last_ts=running_max("ts"),
    )
    uncancelled_states = start_states.filter("cancel IS NULL OR cancel < opener")
    return uncancelled_states.filter(
        col("last_ts") <= rules.deadline("opener.ts")
    ).select(SLICE_COL, "opener.seq")


def _find_trailing_openers(
    sliced_messages: DataFrame, rules: SessionRules
) -> DataFrame:
    """Return each slice's openers from its last guaranteed one onward; earlier ones cannot affect the next slice.

    `stretch` is the running count of cancel words. A session whose deadline is before `checked_at`
    has already expired when the opener arrives.
    """
    with_running_state = with_sliced_running_aggregates(
        sliced_messages.drop("text"),
        BURST_KEYS,
        LOG_ORDER,
        stretch=running_count(col("cancels")).before(),
        previous_ts=running_max("ts").before(),
        control=running_max(
            expr("if(opens OR cancels, struct(ts, seq, opens), NULL)")
        ).before(),
    )
    openers = with_running_state.filter("opens").withColumn(
        "checked_at", greatest("previous_ts", rules.last_sweep("ts"))
    )
    may_be_in_session = col("control.opens") & (
        col("checked_at") <= rules.deadline("control.ts")
    )
    flagged_openers = openers.withColumn("sure", ~may_be_in_session.eqNullSafe(True))
    last_guaranteed = F.max(when(col("sure"), log_order_key())).over(
        Window.partitionBy(*BURST_KEYS, SLICE_COL)
    )
    trailing_openers = flagged_openers.withColumn("last_sure", last_guaranteed).filter(
        "last_sure IS NULL OR struct(ts, seq) >= last_sure"
    )
    return trailing_openers.select(
        *_STRETCH,
        SLICE_COL,
        "ts",
        "seq",
        "checked_at",
        "sure",
        rules.deadline("ts").alias("due"),
    )


def _link_successors(openers: DataFrame) -> DataFrame:
    """Build an edge from each opener to the first opener in its `stretch` to arrive after its session expires.

    Edges to guaranteed (`sure`) openers are omitted.
    """
    deadlines = openers.selectExpr(*_STRETCH, "seq", "due AS at")
    arrivals = openers.selectExpr(
        *_STRETCH, "seq", "checked_at AS at", "struct(ts, seq, sure) AS arrival"
    )
    timeline = deadlines.unionByName(arrivals, allowMissingColumns=True)
    latest_first = [desc("at"), expr("arrival IS NOT NULL"), "seq"]
    with_successor = with_running_aggregates(
        timeline, _STRETCH, latest_first, following=running_min("arrival")
    )
    return with_successor.filter("arrival IS NULL AND NOT following.sure").selectExpr(
        "seq AS node", "following.seq AS next"
    )

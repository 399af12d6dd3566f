"""Point-in-time joins between requests and the rows that were valid when each request was made.

A request has `ts` and `seq`. A span has an `id` that is unique within its key, and is valid between
the log positions `since` and `until`, where null means unbounded. Comparing every request with
every span of its key would be quadratic. Instead, a key's requests are indexed in log order (the
`turn` column), and one ordered pass gives each span the range of request indexes that it covers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, expr, lit, when

from tallyhouse.operators.scale.ordered import (
    Order,
    with_row_number,
    with_running_aggregates,
    running_count,
    running_sum,
    top_n_per_group,
)
from tallyhouse.operators.scale.skew import explode_range, find_hot_keys, salted_join
from tallyhouse.runtime import materialize, get_shuffle_partitions

# Request index t maps to leaf 2^62 + t of a binary tree in which node n has the children 2n and 2n + 1.
_FIRST_LEAF = 2**62


def point_in_time_join(
    requests_df: DataFrame, spans_df: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Join each request to all spans of its key that are valid at request time, numbered in `order` as `n`.

    An unmatched request gets one row with `n` = 0. The cost is proportional to the output size.
    """
    indexed_requests_df, indexed_spans_df = _index_requests_and_spans(
        requests_df, spans_df, keys
    )
    request_keys = [*keys, "turn"]
    hot = find_hot_keys(indexed_requests_df, request_keys, weight=col("valid_spans"))
    matches_df = salted_join(
        explode_range(indexed_spans_df, "first_turn", "last_turn", "turn"),
        indexed_requests_df,
        request_keys,
        hot=hot,
    )
    return _union_unmatched_requests(
        with_row_number(matches_df, request_keys, order, "n", hot), indexed_requests_df
    )


def point_in_time_join_top_n(
    requests_df: DataFrame,
    spans_df: DataFrame,
    keys: Sequence[str],
    order: Order,
    limit: int,
) -> DataFrame:
    """Like `point_in_time_join`, but return only the first `limit` spans per request.

    Uses a segment tree stored as rows. Each span is assigned to the few nodes that make up its
    range and each node keeps its top spans, so a request only ranks the candidates on its
    leaf-to-root path instead of all valid spans.
    """
    indexed_requests_df, indexed_spans_df = _index_requests_and_spans(
        requests_df, spans_df, keys
    )
    node_keys = ["node", *keys]
    top_spans_df = top_n_per_group(
        _explode_to_tree_nodes(indexed_spans_df), node_keys, order, limit, "n"
    ).drop("n")
    ancestors_df = _explode_tree_levels(indexed_requests_df, "turn").selectExpr(
        *indexed_requests_df.columns, f"shiftright({_FIRST_LEAF} + turn, level) AS node"
    )
    candidates_df = salted_join(ancestors_df, top_spans_df, node_keys)
    return _union_unmatched_requests(
        top_n_per_group(candidates_df, ["seq"], order, limit, "n").drop("node"),
        indexed_requests_df,
    )


def point_in_time_join_pairwise(
    requests_df: DataFrame,
    spans_df: DataFrame,
    keys: Sequence[str],
    order: Order,
    condition: Column,
) -> DataFrame:
    """Like `point_in_time_join`, but for low-fanout keys and with an additional join `condition`.

    All pairs of a key are compared in one task. This needs only one shuffle, but is unsuitable for keys from `find_high_fanout_keys`.
    """
    key_aliases = {name: f"_span_{name}" for name in keys}
    keys_match = expr(
        " AND ".join(f"{name} = {alias}" for name, alias in key_aliases.items())
    )
    is_valid = expr(
        "(since IS NULL OR since < struct(ts, seq)) AND (until IS NULL OR until > struct(ts, seq))"
    )
    # An explicit partition count stops AQE from coalescing small partitions that produce large join output.
    requests_df = requests_df.repartition(
        get_shuffle_partitions(requests_df.sparkSession), *keys
    )
    joined_df = requests_df.join(
        spans_df.withColumnsRenamed(key_aliases),
        keys_match & is_valid & condition,
        "left",
    )
    row_number = F.row_number().over(Window.partitionBy("seq", *keys).orderBy(*order))
    ranked_df = joined_df.withColumn(
        "n", when(keys_match, row_number).otherwise(0).cast("long")
    )
    return ranked_df.drop(*key_aliases.values(), "since", "until")


def _index_requests_and_spans(
    requests_df: DataFrame, spans_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return requests with `turn` and `valid_spans`, and spans that cover any request with `first_turn` and `last_turn`."""
    request_struct = f"struct({', '.join(name for name in requests_df.columns if name not in keys)}) AS request"
    value_cols = [
        name for name in spans_df.columns if name not in (*keys, "id", "since", "until")
    ]
    endpoints_df = spans_df.selectExpr(
        "*", "stack(2, since, 1, until, -1) AS (at, step)"
    )
    start_value_exprs = (f"if(step > 0, {name}, NULL) AS {name}" for name in value_cols)
    events_df = endpoints_df.selectExpr(
        *keys, "id", "at.ts", "at.seq", "step", *start_value_exprs
    ).unionByName(
        requests_df.selectExpr(*keys, "ts", "seq", "0 AS step", request_struct),
        allowMissingColumns=True,
    )
    order = [expr("ts IS NULL AND step < 0"), "ts", "seq", "id"]
    aggregates = {
        "turn": running_count(expr("step = 0")),
        "valid_spans": running_sum("step"),
    }
    cumulative_df = materialize(
        with_running_aggregates(events_df, keys, order, **aggregates).drop("ts", "seq")
    )
    indexed_spans_df = (
        cumulative_df.filter("step <> 0")
        .groupBy("id", *keys)
        .agg(
            expr("min(turn) + 1 AS first_turn"),
            expr("max(turn) AS last_turn"),
            *(any_value(name, ignoreNulls=True).alias(name) for name in value_cols),
        )
    )
    indexed_requests_df = cumulative_df.filter("step = 0").select(
        *keys, "turn", "valid_spans", "request.*"
    )
    return indexed_requests_df, indexed_spans_df.filter("first_turn <= last_turn")


def _explode_to_tree_nodes(spans_df: DataFrame) -> DataFrame:
    """Explode each span to one row per `node` that lies within its index range while the node's parent does not."""
    bounds_df = _explode_tree_levels(spans_df, "last_turn - first_turn + 1").selectExpr(
        "*",
        f"shiftright({_FIRST_LEAF} + first_turn - 1, level) + 1 AS low",
        f"shiftright({_FIRST_LEAF} + last_turn + 1, level) - 1 AS high",
    )
    boundary_nodes_df = bounds_df.filter("low <= high").selectExpr(
        "*", "stack(2, low, 1, high, 0) AS (node, unpaired_side)"
    )
    return (
        boundary_nodes_df.filter("node % 2 = unpaired_side")
        .select(*spans_df.columns, "node")
        .drop("first_turn", "last_turn")
    )


def _explode_tree_levels(df: DataFrame, max_leaves_expr: str) -> DataFrame:
    """Explode each row to one row per tree `level` whose nodes cover at most `max_leaves_expr` leaves."""
    return df.selectExpr(
        "*", f"explode(sequence(0, length(bin({max_leaves_expr})) - 1)) AS level"
    )


def _union_unmatched_requests(
    matches_df: DataFrame, indexed_requests_df: DataFrame
) -> DataFrame:
    unmatched_df = indexed_requests_df.filter("valid_spans = 0").withColumn("n", lit(0))
    return matches_df.unionByName(unmatched_df, allowMissingColumns=True).drop(
        "turn", "valid_spans"
    )

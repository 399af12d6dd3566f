"""Batch matching of search terms against the reminder texts in each chat."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    concat_ws,
    contains,
    count,
    explode,
    expr,
    flatten,
    isnull,
    lower,
    octet_length,
    rlike,
    size,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.text import strip
from tallyhouse.functions.wildcards import (
    extract_literals,
    longest_literal,
    wildcard_to_regex,
    trigrams,
)
from tallyhouse.operators.scale.skew import (
    MAX_BROADCAST_KEYS,
    broadcast_if_small,
    find_hot_keys,
    salted_join,
    tiled_join,
)
from tallyhouse.runtime import materialize, get_shuffle_partitions

# Up to this many terms per chat, a full scan is cheaper than building a trigram index.
MAX_SCANNED_TERMS = 256

# Approximate number of matches a task buffers before sorting and pruning them.
_HELD_MATCHES = 1_000_000

# Sample fraction for estimating trigram frequencies. Results stay exact: any trigram of a term finds all its matches.
_COUNTED_TEXTS = 0.05

# Broadcast threshold for indexed terms, and the estimated overhead per term on top of its pattern.
_MAX_BROADCAST_BYTES = 16 << 20
_BYTES_PER_TERM = 200


def with_patterns(requests: DataFrame) -> DataFrame:
    """Drop requests with a blank `term` and add the `literal` and `regex` columns used by `matches_pattern`."""
    return _with_normalized_terms(requests).select(
        *requests.columns, *_pattern_columns()
    )


def matches_pattern(lower_text: Column) -> Column:
    """Check whether lowercase text matches the row's `literal` and optional `regex`."""
    return contains(lower_text, col("literal")) & (
        isnull("regex") | rlike(lower_text, col("regex"))
    )


def find_matches(
    requests: DataFrame,
    reminders: DataFrame,
    max_scanned_terms: int = MAX_SCANNED_TERMS,
    **search_aggregates: Column,
) -> tuple[DataFrame, DataFrame]:
    """Search each request's chat for texts matching `%term%`, ignoring case.

    Requests with the same chat and normalized term share a `search` id and are evaluated once. Returns
    the requests with a non-blank term, including their `search` id, and the matches for each search.
    Matches have all columns of `reminders` except `chat_id` and `text`, plus `search_aggregates`
    computed over the search's requests.

    In a chat with many terms, each term is compared only with texts containing its rarest trigram.
    All other terms are compared with every text in their chat.
    """
    normalized_requests = _with_normalized_terms(requests)
    hot_chats = find_hot_keys(normalized_requests, ["chat_id"])
    aggregates = (column.alias(name) for name, column in search_aggregates.items())
    distinct_terms = normalized_requests.groupBy("chat_id", "needle").agg(
        F.min("seq").alias("search"), *aggregates
    )
    chat_load = distinct_terms.groupBy("chat_id").agg(
        (count("*") > max_scanned_terms).alias("busy")
    )
    term_trigrams = array_distinct(
        flatten(transform(extract_literals("needle"), trigrams))
    )
    searches = materialize(
        salted_join(distinct_terms, chat_load, ["chat_id"], hot=hot_chats).select(
            *distinct_terms.columns,
            *_pattern_columns(),
            when(col("busy") & (size(term_trigrams) > 0), term_trigrams).alias("grams"),
        )
    )
    search_count, indexed_count = searches.agg(count("*"), count("grams")).first()
    if search_count <= MAX_BROADCAST_KEYS:
        # Filter out unsearched chats before the shuffle. Above the broadcast limit, the join below drops them.
        reminders = reminders.join(
            broadcast(searches.select("chat_id")), "chat_id", "left_semi"
        )

    texts = reminders.withColumn("text", lower("text"))
    patterns = searches.drop("needle")
    candidates = tiled_join(
        texts, patterns.filter("grams IS NULL").drop("grams"), ["chat_id"]
    )
    if indexed_count:
        candidates = candidates.unionByName(
            _join_on_rarest_trigram(patterns.filter("grams IS NOT NULL"), texts)
        )
    matches = candidates.filter(matches_pattern(col("text")))
    search_requests = salted_join(
        normalized_requests,
        searches.select("chat_id", "needle", "search"),
        ["chat_id", "needle"],
        hot=hot_chats,
    )
    return search_requests.drop("needle"), matches.drop(
        "chat_id", "text", "literal", "regex"
    )


def prune_to_top_matches(
    matches: DataFrame, limit: Column, lasting: Column
) -> DataFrame:
    """Drop matches that can never be returned because their search has at least `limit` newer `lasting` matches.

    A `lasting` match is valid for every request in its search. Pruning runs per partition, before any
    shuffle or write, so some extra matches may remain. A search with a null `limit` keeps all its matches.
    """
    annotated = matches.withColumns(
        {"limit": limit.cast("long"), "lasting": lasting.cast("int")}
    )
    return annotated.mapInArrow(_prune_batches, annotated.schema).drop(
        "limit", "lasting"
    )


def _with_normalized_terms(requests: DataFrame) -> DataFrame:
    return requests.withColumn("needle", lower(strip("term"))).filter(
        "needle <> '' AND chat_id IS NOT NULL"
    )


def _pattern_columns() -> list[Column]:
    regex = when(size(extract_literals("needle")) > 1, wildcard_to_regex("needle"))
    return [longest_literal("needle").alias("literal"), regex.alias("regex")]


def _join_on_rarest_trigram(searches: DataFrame, texts: DataFrame) -> DataFrame:
    join_keys = ["chat_id", "gram"]
    search_columns = searches.drop("grams").columns
    term_trigrams = searches.select(*search_columns, explode("grams").alias("gram"))
    searched_texts = texts.join(
        broadcast_if_small(searches.select("chat_id").distinct()),
        "chat_id",
        "left_semi",
    )
    posting_columns = ["chat_id", "id", explode(trigrams("text")).alias("gram")]
    sample_counts = (
        searched_texts.sample(_COUNTED_TEXTS, seed=0)
        .select(*posting_columns)
        .groupBy(*join_keys)
        .count()
    )
    term_trigram_counts = salted_join(term_trigrams, sample_counts, join_keys, "left")
    rarest_trigrams = materialize(
        term_trigram_counts.groupBy(*search_columns).agg(
            expr("min(struct(count, gram)).gram AS gram")
        )
    )
    estimated_bytes = F.sum(
        octet_length(concat_ws("", "literal", "regex")) + _BYTES_PER_TERM
    )
    if rarest_trigrams.agg(estimated_bytes).first()[0] <= _MAX_BROADCAST_BYTES:
        # Broadcast the terms to avoid shuffling the exploded trigrams or the term-text pairs.
        repartitioned = searched_texts.repartition(
            get_shuffle_partitions(texts.sparkSession), "id"
        )
        return (
            repartitioned.withColumn("gram", explode(trigrams("text")))
            .join(broadcast(rarest_trigrams), join_keys)
            .drop("gram")
        )
    key_hashes = broadcast_if_small(
        rarest_trigrams.select(xxhash64(*join_keys).alias("anchor"))
    )
    postings = materialize(
        searched_texts.select(*posting_columns).join(
            key_hashes, xxhash64(*join_keys) == col("anchor"), "left_semi"
        )
    )
    return (
        tiled_join(postings, rarest_trigrams, join_keys)
        .drop(*join_keys)
        .join(texts, "id")
    )


def _prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        yield batch.filter(batch["limit"].is_null())
        buffer.append(batch.filter(batch["limit"].is_valid()))
        if sum(map(len, buffer)) > _HELD_MATCHES:
            buffer = [_prune_matches(buffer)]
            if 2 * len(buffer[0]) > _HELD_MATCHES:
                yield buffer.pop()
    if buffer:
        yield _prune_matches(buffer)


def _prune_matches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    sort_keys = [
        ("search", "ascending"),
        ("created_at", "descending"),
        ("id", "descending"),
    ]
    matches = pa.concat_batches(batches).sort_by(sort_keys)
    search_ids = matches["search"].to_numpy()
    always_valid = matches["lasting"].to_numpy()
    preceding_counts = np.cumsum(always_valid) - always_valid
    return matches.filter(
        preceding_counts - preceding_counts[np.searchsorted(search_ids, search_ids)]
        < matches["limit"].to_numpy()
    )

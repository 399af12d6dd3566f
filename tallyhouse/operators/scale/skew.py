"""Hot key detection, and skew joins that distribute hot keys across tasks.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and
the skew shows in their byte sizes. It misses joins back to an aggregate (use `salted_join`) and
joins whose output is much larger than their input (use `tiled_join`).
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.runtime import estimate_size_bytes, get_shuffle_partitions

# Session setting: a group with at most this many rows is never worth splitting.
MIN_HOT_ROWS_SETTING = "spark.tallyhouse.minHotRows"
DEFAULT_MIN_HOT_ROWS = 50_000

# Splits are hash-partitioned, so several per task are needed to balance the load.
_SPLITS_PER_TASK = 8
_RANGE_CHUNK_SIZE = 4096
_BYTES_PER_HOT_ROW = 100
_SAMPLES_PER_HOT_KEY = 1_000

# Maximum row count for broadcasting a table of 64-bit keys.
MAX_BROADCAST_KEYS = 2_000_000


@dataclass(frozen=True)
class HotKeys:
    """The keys that account for more than one task's share of a table; falsy if there are none.

    `shares` maps each hot key's hash to its share. A hash collision only causes a small group to be treated as hot.
    """

    keys: tuple[str, ...]
    shares: Mapping[int, float]

    def __bool__(self) -> bool:
        return bool(self.shares)

    def holds_row(self) -> Column:
        """Return a predicate matching rows with a hot key, usable on any table that has the key columns."""
        return _key_hash(self.keys).isin(*self.shares)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> HotKeys:
    """Estimate row counts per key, optionally weighted by `weight`, and return the hot keys. Other columns are not read.

    The estimate only affects the query plan, never the result. Unweighted input is therefore sampled
    before the shuffle, and not scanned at all if Spark knows it is too small to benefit from splitting.
    """
    if weight is None:
        min_hot_rows = _get_min_hot_rows(df)
        if _fits_in_bytes(df, min_hot_rows * _BYTES_PER_HOT_ROW):
            return HotKeys(tuple(keys), {})
        sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / max(min_hot_rows, 1))
        df = df.sample(sample_fraction, seed=0)
        weight = lit(1 / sample_fraction)
    key_stats_df = df.groupBy(_key_hash(keys).alias("key_hash")).agg(
        F.sum(weight).alias("weight")
    )
    return HotKeys(
        tuple(keys),
        {
            stats.key_hash: share
            for stats, share in _collect_oversized_keys(key_stats_df)
        },
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Inner, left, semi or anti join to a table that has few rows per key.

    Rows with a hot key are salted and the matching lookup rows are replicated for every salt; other
    keys are joined as usual. Pass `hot` to skip hot key detection on `skewed_df`. If it was computed for
    coarser keys, it is only reused when empty, since a coarser key may have too many matches to replicate.
    """
    if hot is None or (hot and hot.keys != tuple(keys)):
        hot = find_hot_keys(skewed_df, keys)
    if not hot:
        return skewed_df.join(lookup_df, list(keys), how)
    num_splits = _SPLITS_PER_TASK * get_shuffle_partitions(skewed_df.sparkSession)
    num_salts = _lookup_count_by_key(
        keys,
        {
            hot_hash: math.ceil(share * num_splits)
            for hot_hash, share in hot.shares.items()
        },
    )
    salted_df = skewed_df.withColumn("_salt", _deterministic_salt(num_salts, skewed_df))
    replicated_df = lookup_df.withColumn("_salt", _explode_salts(num_salts))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Count a materialized table of 64-bit keys and broadcast it if small, to avoid shuffling the other join side."""
    return broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def find_high_fanout_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys for which a left join would compare more row pairs than the `MIN_HOT_ROWS_SETTING` threshold."""
    left_counts_df = left_df.groupBy(*keys).agg(F.count("*").alias("height"))
    right_counts_df = right_df.groupBy(*keys).agg(F.count("*").alias("width"))
    key_stats_df = left_counts_df.join(right_counts_df, list(keys), "left")
    return key_stats_df.filter(
        f"double(height) * coalesce(width, 1) > {_get_min_hot_rows(left_df)}"
    ).select(*keys)


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two tables that may both have many rows per key (many-to-many).

    If a key would produce more than one task's share of the output, its cross product is split into
    near-square tiles that are joined independently.
    """
    key_hash = _key_hash(keys).alias("key_hash")
    key_hashes_df = left_df.select(key_hash, lit(True).alias("is_left")).union(
        right_df.select(key_hash, lit(False))
    )
    # Count at least one row per side so that unmatched hot keys are also split.
    key_stats_df = key_hashes_df.groupBy("key_hash").agg(
        expr("greatest(count_if(is_left), 1) AS height"),
        expr("greatest(count_if(NOT is_left), 1) AS width"),
    )
    oversized_keys = _collect_oversized_keys(
        key_stats_df.withColumn("weight", expr("double(height) * width"))
    )
    if not oversized_keys:
        return left_df.join(right_df, list(keys))

    num_partitions = get_shuffle_partitions(left_df.sparkSession)
    tile_grids = {
        stats.key_hash: _compute_tile_grid(
            stats, math.ceil(share * _SPLITS_PER_TASK * num_partitions)
        )
        for stats, share in oversized_keys
    }
    left_splits = _lookup_count_by_key(
        keys, {hot_hash: grid[0] for hot_hash, grid in tile_grids.items()}
    )
    right_splits = _lookup_count_by_key(
        keys, {hot_hash: grid[1] for hot_hash, grid in tile_grids.items()}
    )
    join_keys = [*keys, "_down", "_across"]
    tiled_left_df = left_df.withColumn(
        "_down", _deterministic_salt(left_splits, left_df)
    ).withColumn("_across", _explode_salts(right_splits))
    tiled_right_df = right_df.withColumn(
        "_across", _deterministic_salt(right_splits, right_df)
    ).withColumn("_down", _explode_salts(left_splits))
    # An explicit partition count stops AQE from coalescing tiles based on their small input size.
    return (
        tiled_left_df.repartition(num_partitions, *join_keys)
        .join(tiled_right_df.repartition(num_partitions, *join_keys), join_keys)
        .drop("_down", "_across")
    )


def explode_range(
    df: DataFrame, start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Replace `start_col` and `end_col` with one row per integer in their inclusive range.

    Ranges are chunked and repartitioned first, so a long range is expanded by many tasks.
    """
    chunks_df = df.filter(f"{start_col} <= {end_col}").withColumn(
        start_col, explode(sequence(start_col, end_col, lit(_RANGE_CHUNK_SIZE)))
    )
    chunk_values = sequence(
        start_col, least(end_col, col(start_col) + (_RANGE_CHUNK_SIZE - 1))
    )
    return (
        chunks_df.repartition(get_shuffle_partitions(df.sparkSession))
        .withColumn(output_col, explode(chunk_values))
        .drop(start_col, end_col)
    )


def _fits_in_bytes(df: DataFrame, max_bytes: int) -> bool:
    """Return whether Spark knows `df` to be at most `max_bytes`. Its size estimates do not account for generators."""
    generator_pattern = (
        df.sparkSession._jvm.org.apache.spark.sql.catalyst.trees.TreePattern.GENERATE()
    )
    return estimate_size_bytes(
        df
    ) <= max_bytes and not df._jdf.queryExecution().optimizedPlan().containsPattern(
        generator_pattern
    )


def _get_min_hot_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))
    )


def _collect_oversized_keys(key_stats_df: DataFrame) -> list[tuple[Row, float]]:
    """Collect `(row, share)` for keys above one task's share of the total `weight`. There are fewer such keys than tasks."""
    num_partitions = get_shuffle_partitions(key_stats_df.sparkSession)
    min_hot_rows = _get_min_hot_rows(key_stats_df)
    with_total_df = key_stats_df.unionByName(
        key_stats_df.agg(F.sum("weight").alias("weight")), allowMissingColumns=True
    )
    # The grand total row, which has a null key, sorts first.
    top_rows = (
        with_total_df.filter(f"weight > {min_hot_rows}")
        .orderBy(desc("weight"), "key_hash")
        .take(num_partitions + 1)
    )
    shares = ((stats, stats.weight / top_rows[0].weight) for stats in top_rows[1:])
    return [(stats, share) for stats, share in shares if share * num_partitions > 1]


def _compute_tile_grid(stats: Row, num_tiles: int) -> tuple[int, int]:
    """Return the left and right split counts that divide a key's join output into near-square tiles."""
    left_splits = max(
        1,
        min(
            num_tiles,
            stats.height,
            round(math.sqrt(num_tiles * stats.height / stats.width)),
        ),
    )
    return left_splits, min(stats.width, math.ceil(num_tiles / left_splits))


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys as strings, so that hashes match across tables that use different integer widths."""
    return xxhash64(*(col(key).cast("string") for key in keys))


def _lookup_count_by_key(
    keys: Sequence[str], counts_by_hash: Mapping[int, int]
) -> Column:
    """Look up the count for each row's key hash, defaulting to 1."""
    key_hash = _key_hash(keys)
    entries = ", ".join(
        f"{hot_hash}L, {count}" for hot_hash, count in counts_by_hash.items()
    )
    return when(
        key_hash.isin(*counts_by_hash), expr(f"map({entries})")[key_hash]
    ).otherwise(1)


def _deterministic_salt(num_salts: Column, df: DataFrame) -> Column:
    """Return a salt in `[0, num_salts)` that depends only on the row's values, so it is stable across task retries."""
    return pmod(xxhash64(*df.columns), num_salts).cast("int")


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0), num_salts - 1))

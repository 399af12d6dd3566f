"""Batch approximate nearest neighbour search by inner product.

Each query probes the inverted lists of its nearest centroids. The lists are concatenated and split into equal-size
shards, so large lists do not cause skew. Each task handles one shard and one block of the queries that probe it,
scanning each probed list with adaptive pruning. The probe count is tuned against brute force on a query sample.

Duplicate vectors tie for every query, and ties are broken by the smaller id. Only the first few duplicates can
appear in a result, so the rest are skipped, which avoids all-pairs comparisons within a duplicate group.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    flatten,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from tallyhouse.llm.batches import (
    to_list_array,
    list_array_to_matrix,
    run_offsets,
    run_ids,
    with_computed_columns,
)
from tallyhouse.llm.dimension_scan import (
    TopKAccumulator,
    Vectors,
    prune_candidate_pairs,
)
from tallyhouse.llm.labels import bounded_sample
from tallyhouse.llm.vector_index import VectorIndex, get_valid_vectors
from tallyhouse.operators.scale.ordered import top_n_per_group
from tallyhouse.operators.scale.skew import find_hot_keys, salted_join
from tallyhouse.runtime import get_shuffle_partitions, spool

_CANDIDATES_PER_STEP = 512
_TILE_KEYS = ("shard", "block")


@dataclass(frozen=True)
class SearchConfig:
    """Settings for approximate nearest neighbour search.

    The probe count is tuned to reach `target_recall` on `sample_queries` queries, unless `probes` overrides it.
    Candidates are pruned after every `block_dimensions` dimensions; a `caution` of 2.1 wrongly prunes about one in a
    thousand borderline true neighbours. Each task holds up to `shard_rows` entries and `block_queries` queries.
    """

    target_recall: float = 0.97
    sample_queries: int = 256
    probes: int | None = None
    block_dimensions: int = 16
    caution: float = 2.1
    shard_rows: int = 8_192
    block_queries: int = 1_024


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's `k` approximate nearest neighbours, or all if there are fewer, excluding its own id.

    The result has `query_id`, a one-based `rank`, `vec_id` and `score`, the double-precision inner product of the
    original vectors. Ties are broken by the smaller id. Queries that `get_valid_vectors` rejects or that do not
    match the index's dimensions produce no rows.
    """
    # Keep one extra duplicate, since one of them may be the query itself.
    index = index.first_copies(k + 1)
    queries = spool(
        index.quantizer.file(get_valid_vectors(queries)).drop("list"), "queries"
    )
    num_probes = config.probes or _estimate_probes_for_recall(index, queries, k, config)
    total = max(1, int(index.list_sizes.sum()))
    shard_rows = math.ceil(total / math.ceil(total / config.shard_rows))
    offsets = lit(run_offsets(index.list_sizes))
    list_start = offsets[col("list")]
    list_end = offsets[col("list") + 1]
    position = list_start + pmod(xxhash64("vec_id"), list_end - list_start)
    entries = index.entries.withColumn("shard", floor(position / shard_rows))
    shard_queries = _visits(index, queries, num_probes, k, shard_rows)

    shard_loads = shard_queries.groupBy("shard").agg(
        ceil(count("*") / config.block_queries).alias("blocks")
    )
    shard_loads = spool(shard_loads, "shard-loads")
    hot_keys = find_hot_keys(
        shard_loads, ["shard"], col("blocks") * config.block_queries
    )
    shard_queries = salted_join(
        shard_queries, shard_loads, ["shard"], hot=hot_keys
    ).withColumn("block", pmod(xxhash64("vec_id"), "blocks"))
    entries = entries.join(shard_loads, "shard").withColumn(
        "block", expr("explode(sequence(0L, blocks - 1))")
    )
    dimensions = index.quantizer.dimensions
    num_partitions = get_shuffle_partitions(queries.sparkSession)

    def search(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, dimensions, k, config)

    # An explicit partition count stops AQE from coalescing tiles because of their small input size.
    left, right = (
        df.drop("blocks").repartition(num_partitions, *_TILE_KEYS).groupBy(*_TILE_KEYS)
        for df in (shard_queries, entries)
    )
    return _rank_top_k(
        left.cogroup(right).applyInArrow(
            search, "query_id long, vec_id long, score double"
        ),
        k,
    )


def exact_neighbours(
    index: VectorIndex, queries: DataFrame, k: int, sample_queries: int = 256
) -> DataFrame:
    """Return the exact nearest neighbours of up to `sample_queries` sampled queries by brute-force search."""
    sample = bounded_sample(
        index.quantizer.file(get_valid_vectors(queries)), sample_queries, "vec_id"
    )
    return _brute_force_search(
        index, Vectors.of(sample.toArrow(), index.quantizer.dimensions), k
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if there are none."""
    joined = exact.join(
        retrieved.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.selectExpr("ifnull(avg(ifnull(hit, 0)), 1D)").first()[0]


def _estimate_probes_for_recall(
    index: VectorIndex, queries: DataFrame, k: int, config: SearchConfig
) -> int:
    sample = (
        bounded_sample(queries, config.sample_queries, "vec_id")
        .toArrow()
        .sort_by("vec_id")
    )
    sample = Vectors.of(sample, index.quantizer.dimensions)
    # Safe to broadcast: there are at most `k` true neighbours per sampled query.
    exact = broadcast(spool(_brute_force_search(index, sample, k), "true-neighbours"))
    exact = index.entries.join(exact, "vec_id").select("query_id", "list").toArrow()
    if not len(exact):
        return 1
    list_ranks = index.quantizer.ranked_lists(sample.directions).argsort(axis=1)
    probes_needed = (
        list_ranks[
            np.searchsorted(sample.ids, exact["query_id"].to_numpy()),
            exact["list"].to_numpy(),
        ]
        + 1
    )
    return math.ceil(np.quantile(probes_needed, config.target_recall))


def _visits(
    index: VectorIndex, queries: DataFrame, num_probes: int, k: int, shard_rows: int
) -> DataFrame:
    """Route queries to shards, returning one row per query and `shard` with the `lists` to probe there.

    A query probes more than `num_probes` lists if they hold too few entries to return `k` results.
    """
    quantizer = index.quantizer
    sizes = index.list_sizes

    def select_probe_lists(directions: pa.Array) -> list:
        ranked = quantizer.ranked_lists(
            list_array_to_matrix(directions, quantizer.dimensions)
        )
        entries_before = sizes[ranked].cumsum(axis=1) - sizes[ranked]
        probe_mask = ((np.arange(len(sizes)) < num_probes) | (entries_before <= k)) & (
            sizes[ranked] > 0
        )
        return [to_list_array(ranked[probe_mask], probe_mask.sum(axis=1))]

    query_probes = with_computed_columns(
        queries,
        col("direction"),
        select_probe_lists,
        "lists array<long>",
        quantizer.chunk_size,
    )
    offsets = run_offsets(sizes)
    first_shard = lit(offsets[:-1] // shard_rows)
    last_shard = lit((offsets[1:] - 1) // shard_rows)
    shards = flatten(
        transform(
            "lists", lambda list_id: sequence(first_shard[list_id], last_shard[list_id])
        )
    )
    shard_queries = spool(query_probes, "probes").withColumn(
        "shard", explode(array_distinct(shards))
    )
    shard_lists = F.filter(
        "lists",
        lambda list_id: col("shard").between(first_shard[list_id], last_shard[list_id]),
    )
    return shard_queries.withColumn("lists", shard_lists)


def _search_shard(
    query_block: pa.Table,
    shard: pa.Table,
    dimensions: int,
    k: int,
    config: SearchConfig,
) -> pa.Table:
    shard = shard.sort_by([("list", "ascending"), ("vec_id", "ascending")])
    entries = Vectors.of(shard, dimensions)
    top_k = TopKAccumulator(Vectors.of(query_block, dimensions), k)
    query_indices = run_ids(pc.list_value_length(query_block["lists"]).to_numpy())
    probed_lists = pc.list_flatten(query_block["lists"]).to_numpy()
    for list_id, start, size in zip(
        *np.unique(shard["list"].to_numpy(), return_index=True, return_counts=True)
    ):
        rows = query_indices[probed_lists == list_id]
        for offset in (
            range(start, start + size, _CANDIDATES_PER_STEP) if len(rows) else ()
        ):
            candidates = entries[
                offset : min(offset + _CANDIDATES_PER_STEP, start + size)
            ]
            thresholds = top_k.scores[rows, -1]
            pairs = prune_candidate_pairs(
                top_k.queries[rows],
                thresholds,
                candidates,
                config.block_dimensions,
                config.caution,
            )
            top_k.offer(rows[pairs[0]], candidates, pairs[1])
    return top_k.table()


def _brute_force_search(index: VectorIndex, queries: Vectors, k: int) -> DataFrame:
    dimensions = index.quantizer.dimensions

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = TopKAccumulator(queries, k)
        for batch in batches:
            for offset in range(0, len(batch), _CANDIDATES_PER_STEP):
                entries = Vectors.of(
                    batch.slice(offset, _CANDIDATES_PER_STEP), dimensions
                )
                # Matrix multiplication sums in a different order, so use it only to prefilter pairs for exact scoring.
                upper_bounds = (
                    queries.originals @ entries.originals.T
                    + 1e-9 * np.outer(queries.norms, entries.norms)
                )
                rows, columns = np.nonzero(upper_bounds >= top_k.scores[:, -1:])
                top_k.offer(rows, entries, columns)
        yield from top_k.table().to_batches()

    return _rank_top_k(
        index.entries.mapInArrow(search, "query_id long, vec_id long, score double"), k
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    top_k = top_n_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k.selectExpr("query_id", "int(rank) AS rank", "vec_id", "score")

"""Verify Jaccard join candidates against their full n-gram sets without materializing a row per pair.

Each input row is a "visit": a `node`, with its `ngrams` and number of `copies`, that belongs to group `home` and has
a candidate in group `partner`. Visits from `a` to `b` and from `b` to `a` form the two sides of a group pair (the
`meeting` column), and every node on one side is compared with every node on the other. Sides are split into blocks
of bounded size, and a task compares two blocks (a tile) by matrix multiplication. Each pair is in exactly one tile.

The number of tiles is quadratic in the number of blocks, so large group pairs are first pruned by two exact rules:

- A node with too many n-grams that are unique within the group pair cannot match any other node in it. This
  eliminates group pairs whose texts only share a passage.
- Jaccard distance is a metric, so all nodes within half the maximum distance of a reference set, here the n-grams
  found in most nodes, are similar to each other. This core of near-duplicates can be counted without comparisons.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
)

from tallyhouse.llm.batches import run_ids
from tallyhouse.operators.scale.skew import find_hot_keys, salted_join
from tallyhouse.runtime import get_shuffle_partitions, spool

_SIDE = ["home", "partner"]
_NGRAMS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class TileConfig:
    """Tiling settings, which affect performance but not results.

    A block holds at most roughly `block_texts` texts and `block_ngrams` n-grams. Pruning costs about as much as
    replicating each text to `crowded_blocks` tiles, so it only applies once a side has that many blocks.
    """

    block_texts: int = 1_000
    block_ngrams: int = 1_000_000
    crowded_blocks: int = 8

    def blocks(self, condition: str = "true") -> Column:
        """Return an aggregate for the number of blocks needed by the visits matching the SQL `condition`."""
        load = f"greatest(count_if({condition}) / {self.block_texts}, sum(if({condition}, size, 0)) / {self.block_ngrams})"
        return expr(f"int(ceil({load}))")


def count_similar_pairs(
    visits: DataFrame, threshold: float, config: TileConfig
) -> DataFrame:
    """Return partial link counts as `node`, `links` and `peer`. A node may have several rows, or none if unlinked.

    A node's `links` sum to the total copies of all other nodes similar to it. The edges from `node` to `peer` have
    the same connected components as the full similarity graph.
    """

    def summarize(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        left, right, _ = _find_similar_rows(tile, threshold)
        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        links = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
            np.int64
        )
        peers = tile["node"].take(_label_connected_components(src, dst, len(tile)))
        return pa.table({"node": tile["node"], "links": links, "peer": peers}).filter(
            links > 0
        )

    visits = visits.withColumn("core", lit(False))
    sides = _compute_side_stats(visits, config)
    large_sides = sides.where(col("blocks") >= config.crowded_blocks)
    if large_sides.isEmpty():
        return _tiles(_with_side_stats(visits, sides)).applyInArrow(
            summarize, "node binary, links long, peer binary"
        )
    visits = _prune_candidates(visits, large_sides, threshold)
    visits_with_stats = _with_side_stats(visits, _compute_side_stats(visits, config))
    core_links = visits_with_stats.where("core AND other.core_copies > 0").selectExpr(
        "node",
        "other.core_copies - if(home = partner, copies, 0) AS links",
        "other.core_node AS peer",
    )
    tile_links = _tiles(visits_with_stats).applyInArrow(
        summarize, "node binary, links long, peer binary"
    )
    return tile_links.union(core_links.where("links > 0"))


def find_similar_pairs(
    visits: DataFrame, threshold: float, config: TileConfig
) -> DataFrame:
    """Return each similar node pair once, with its sorted `doc_id`s as `left_id` and `right_id`, and `jaccard`."""

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        *endpoints, jaccard = _find_similar_rows(tile, threshold)
        left, right = (tile["doc_id"].take(rows) for rows in np.sort(endpoints, axis=0))
        return pa.table({"left_id": left, "right_id": right, "jaccard": jaccard})

    visits = visits.withColumn("core", lit(False))
    tiles = _tiles(_with_side_stats(visits, _compute_side_stats(visits, config)))
    return tiles.applyInArrow(
        find_tile_pairs, "left_id long, right_id long, jaccard double"
    )


def _compute_side_stats(visits: DataFrame, config: TileConfig) -> DataFrame:
    sides = visits.groupBy(*_SIDE).agg(
        count("*").alias("visits"),
        config.blocks("NOT core").alias("blocks"),
        config.blocks("core").alias("core_blocks"),
        expr("sum(if(core, copies, 0)) AS core_copies"),
        expr("min(if(core, node, NULL)) AS core_node"),
    )
    return spool(sides, "meeting-sides")


def _with_side_stats(visits: DataFrame, sides: DataFrame) -> DataFrame:
    """Add the statistics of each visit's side as `own` and of the opposite side as `other`."""
    stats = "struct(blocks, core_blocks, core_copies, core_node)"
    opposite = sides.selectExpr(
        "partner AS home", "home AS partner", f"{stats} AS other"
    )
    pair_stats = sides.selectExpr(*_SIDE, f"{stats} AS own").join(opposite, _SIDE)
    return salted_join(
        visits,
        spool(pair_stats, "meetings"),
        _SIDE,
        hot=find_hot_keys(sides, _SIDE, col("visits")),
    )


def _tiles(placed: DataFrame) -> GroupedData:
    """Replicate each visit to one tile per block of the opposite side, skipping core-to-core tiles.

    Core blocks have negative ids.
    """
    own_block = "if(core, -1 - pmod(xxhash64(node), own.core_blocks), pmod(xxhash64(node), own.blocks))"
    first_other_block = "if(core, 0, -other.core_blocks)"
    other_block = expr(f"explode(sequence({first_other_block}, other.blocks - 1))")
    replicated = placed.where(f"{first_other_block} < other.blocks").withColumn(
        "met", other_block
    )
    own_key = f"struct(home AS owner, int({own_block}) AS block)"
    other_key = "struct(partner AS owner, met AS block)"
    replicated = replicated.selectExpr(
        f"struct(least({own_key}, {other_key}) AS left, greatest({own_key}, {other_key}) AS right) AS tile",
        f"{own_key} <= {other_key} AS on_left",
        f"{own_key} >= {other_key} AS on_right",
        "node",
        "doc_id",
        "copies",
        "ngrams",
    )
    # An explicit partition count stops AQE from coalescing partitions just because the tiles' input is small.
    return replicated.repartition(
        get_shuffle_partitions(placed.sparkSession), "tile"
    ).groupBy("tile")


def _prune_candidates(
    visits: DataFrame, large_sides: DataFrame, threshold: float
) -> DataFrame:
    """In large group pairs, drop visits that cannot reach the threshold and flag those in the `core`."""
    pair_key = expr(
        "struct(least(home, partner) AS low, greatest(home, partner) AS high)"
    ).alias("meeting")
    visits = visits.select("*", pair_key)
    large_pairs = spool(large_sides.select(pair_key).distinct(), "crowded-meetings")
    hot = find_hot_keys(visits, ["meeting"])
    to_prune, others = (
        salted_join(visits, large_pairs, ["meeting"], how, hot)
        for how in ("left_semi", "left_anti")
    )

    doc_freqs = to_prune.select(
        "meeting", "node", explode("ngrams").alias("ngram")
    ).groupBy("meeting", "ngram")
    doc_freqs = spool(
        doc_freqs.agg(count("*").alias("users"), F.min("node").alias("node")),
        "ngram-uses",
    )
    unshared = (
        doc_freqs.where("users = 1")
        .groupBy("meeting", "node")
        .agg(count("*").alias("unshared"))
    )
    node_counts = to_prune.groupBy("meeting").agg(count("*").alias("nodes"))
    # The set of majority n-grams is less than twice the average node's size, so a consensus stays document-sized.
    majority = salted_join(
        doc_freqs.where("users > 1"), node_counts, ["meeting"]
    ).where("2 * users > nodes")
    consensus = majority.groupBy("meeting").agg(
        collect_list("ngram").alias("consensus")
    )

    upper_bound = expr("(size - ifnull(unshared, 0)) / size")
    candidates = to_prune.join(unshared, ["meeting", "node"], "left").where(
        upper_bound >= threshold
    )
    candidates = salted_join(candidates, consensus, ["meeting"], "left", hot)
    overlap = array_size(array_intersect("ngrams", "consensus"))
    consensus_jaccard = overlap / (col("size") + array_size("consensus") - overlap)
    flagged = candidates.withColumn(
        "core", coalesce(consensus_jaccard >= (1 + threshold) / 2, lit(False))
    )
    return spool(
        others.unionByName(flagged.select(*others.columns)).drop("meeting"),
        "thinned-visits",
    )


def _find_similar_rows(
    tile: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both row indices and the Jaccard similarity of each similar pair. A block may be on both sides."""
    on_left = tile["on_left"].to_numpy()
    on_right = tile["on_right"].to_numpy()
    left = np.flatnonzero(on_left)
    right = np.flatnonzero(on_right)
    sizes = pc.list_value_length(tile["ngrams"]).to_numpy()
    rows = run_ids(sizes)
    ngrams = pd.factorize(pc.list_flatten(tile["ngrams"]).to_numpy())[0]
    # Only n-grams shared by two different rows on opposite sides can contribute to an intersection.
    shared = (
        np.bincount(ngrams, on_left[rows]) * np.bincount(ngrams, on_right[rows]) > 0
    ) & (np.bincount(ngrams) > 1)
    rows = rows[shared[ngrams]]
    columns = (shared.cumsum() - 1)[ngrams[shared[ngrams]]]
    overlap = np.zeros((len(left), len(right)))
    num_columns = shared.sum()
    for start in range(0, num_columns, _NGRAMS_PER_PRODUCT):
        in_chunk = (columns >= start) & (columns < start + _NGRAMS_PER_PRODUCT)
        incidence = np.zeros(
            (len(tile), min(num_columns - start, _NGRAMS_PER_PRODUCT)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlap += incidence[left] @ incidence[right].T
    jaccard = overlap / (sizes[left, None] + sizes[right] - overlap)
    unique_pair_mask = (left[:, None] < right) | ~on_right[left, None]
    left_idx, right_idx = np.nonzero((jaccard >= threshold) & unique_pair_mask)
    return left[left_idx], right[right_idx], jaccard[left_idx, right_idx]


def _label_connected_components(
    src: np.ndarray, dst: np.ndarray, rows: int
) -> np.ndarray:
    """Label each row with the lowest row index in its connected component. Edges must be given in both directions."""
    labels = np.arange(rows)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, labels[src], labels[dst])
        labels = labels[labels]
    return labels

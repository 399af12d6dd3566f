"""Fit Bradley-Terry ratings for option names from pairwise comparisons within each matrix.

Each pair of differently named choices in a matrix counts as a game, but the pairs are never
enumerated. Wins are derived from ranks. Each iteration computes the sum over opponents from one
aggregate per matrix, using the same method for any matrix size, so the cost is linear rather than
quadratic in the number of names.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit

from tallyhouse.operators.scale.skew import explode_range, find_hot_keys, salted_join
from tallyhouse.runtime import materialize

# Approximate number of a matrix's names collected into one block (one row).
_NAMES_PER_BLOCK = 256
_BLOCKS_PER_BATCH = 256
_EXPOSURE_SCHEMA = "name string, exposure double"

# This step size and these bounds make the quadrature accurate to double precision.
_QUADRATURE_STEP = 0.25
_FIRST_NODE = -14
_MAX_EXPONENT = 40


def fit_choice_strengths(ranked_choices: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute `games`, `wins` and `strength` per name from the output of `rank_choices`. A tie is half a win.

    Strengths are initialized to 1 and updated as in Hunter, "MM algorithms for generalized
    Bradley-Terry models" (2004). A prior of one win and one loss against an opponent of strength 1
    keeps them positive and finite.
    """
    game_stats = materialize(
        _aggregate_game_stats(ranked_choices).withColumn(
            "block", expr("pmod(xxhash64(name), blocks)")
        )
    )
    hot_names = find_hot_keys(game_stats, ["name"])
    has_split_matrices = not game_stats.filter("blocks > 1").isEmpty()
    name_totals = game_stats.groupBy("name").agg(
        F.sum("games").alias("games"), F.sum("wins").alias("wins")
    )
    ratings = name_totals.withColumn("strength", lit(1.0))
    for _ in range(iterations):
        ratings = materialize(ratings)
        quadrature = _Quadrature(
            *ratings.selectExpr(
                "least(min(strength), 1D)", "greatest(max(strength), 1D)"
            ).first()
        )
        with_strengths = salted_join(
            game_stats.drop("games", "wins"),
            ratings.select("name", "strength"),
            ["name"],
            hot=hot_names,
        )
        ratings = (
            ratings.unionByName(
                _compute_exposures(with_strengths, quadrature, has_split_matrices),
                allowMissingColumns=True,
            )
            .groupBy("name")
            .agg(
                F.max("games").alias("games"),
                F.max("wins").alias("wins"),
                expr(
                    "(max(wins) + 1) / (2 / (max(strength) + 1) + sum(exposure)) AS strength"
                ),
            )
        )
    return ratings


def _aggregate_game_stats(ranked_choices: DataFrame) -> DataFrame:
    """Compute `copies`, `games`, `wins` and the matrix's `blocks` count for each matrix and name with opponents."""
    entries = materialize(
        ranked_choices.filter("criteria > 0").select(
            "matrix_id", "name", "total", "rank"
        )
    )
    hot_keys = find_hot_keys(entries, ["matrix_id"])
    mean_ranks = entries.groupBy("matrix_id", "total").agg(
        expr("(bigint(min(rank)) + max(rank)) / 2 AS mean_rank")
    )
    name_stats = (
        salted_join(entries, mean_ranks, ["matrix_id", "total"], hot=hot_keys)
        .groupBy("matrix_id", "name")
        .agg(count("*").alias("copies"), F.sum("mean_rank").alias("ranks"))
    )
    matrix_sizes = entries.groupBy("matrix_id").agg(
        count("*").alias("size"), count_distinct("name").alias("names")
    )
    # A choice beats `size - mean_rank` others; pairs of choices with the same name are excluded.
    return salted_join(
        name_stats, matrix_sizes.filter("names > 1"), ["matrix_id"], hot=hot_keys
    ).selectExpr(
        "matrix_id",
        "name",
        "copies",
        f"ceil(names / {_NAMES_PER_BLOCK}) AS blocks",
        "copies * (size - copies) AS games",
        "copies * size - ranks - copies * (copies - 1) / 2 AS wins",
    )


class _Quadrature:
    """Nodes `t` and weights `w` that approximate `1 / (a + b)` as the sum of `w * exp(-t * a) * exp(-t * b)`.

    Applies the trapezoidal rule to the integral of `exp(-t * (a + b))`, with `t` proportional to
    `exp(u - exp(-u))`. Needs about 30 nodes, plus nine per order of magnitude that the strengths span.
    """

    def __init__(self, min_strength: float, max_strength: float):
        u = (
            np.arange(
                _FIRST_NODE,
                np.log(_MAX_EXPONENT * max_strength / min_strength) / _QUADRATURE_STEP
                + 1,
            )
            * _QUADRATURE_STEP
        )
        self._nodes = np.exp(u - np.exp(-u)) / (2 * max_strength)
        self._weights = _QUADRATURE_STEP * self._nodes * (1 + np.exp(-u))

    def block_sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each block's `field` column with `sums`, the sum of its names' factors at each node."""
        for blocks, _, sums in self._with_factors(batches):
            yield blocks.drop_columns("field").append_column(
                "sums", pa.array(list(sums))
            )

    def exposures(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each name's exposure from the matrix totals (`everyone`) minus its own factors.

        If that column is absent, each block is a whole matrix and its own sums are the totals.
        """
        for blocks, factors, sums in self._with_factors(batches):
            if "everyone" in blocks.column_names:
                sums = blocks["everyone"].flatten().to_numpy().reshape(sums.shape)
            opponent_sums = (
                sums.repeat(blocks["field"].value_lengths(), axis=0) - factors
            )
            names = blocks["field"].flatten().field("name")
            yield pa.record_batch(
                {
                    "name": names,
                    "exposure": (factors * opponent_sums * self._weights).sum(axis=1),
                }
            )

    def _with_factors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _BLOCKS_PER_BATCH):
                blocks = batch.slice(start, _BLOCKS_PER_BATCH)
                _, name_counts, strengths = blocks["field"].flatten().flatten()
                factors = name_counts.to_numpy()[:, None] * np.exp(
                    -np.outer(strengths, self._nodes)
                )
                offsets = blocks["field"].offsets.to_numpy()[:-1]
                yield blocks, factors, np.add.reduceat(factors, offsets - offsets[0])


def _compute_exposures(
    with_strengths: DataFrame, quadrature: _Quadrature, has_split_matrices: bool
) -> DataFrame:
    """Sum `1 / (strength + opponent's strength)` over each name's games within each matrix."""
    blocks = with_strengths.groupBy("matrix_id", "blocks", "block")
    blocks = blocks.agg(expr("collect_list(struct(name, copies, strength)) AS field"))
    block_dfs = [blocks.filter("blocks = 1")]
    if has_split_matrices:
        block_dfs.append(_with_matrix_sums(blocks.filter("blocks > 1"), quadrature))
    return reduce(
        DataFrame.union,
        (df.mapInArrow(quadrature.exposures, _EXPOSURE_SCHEMA) for df in block_dfs),
    )


def _with_matrix_sums(blocks: DataFrame, quadrature: _Quadrature) -> DataFrame:
    """Add `everyone`, the element-wise sum over all blocks of the matrix."""
    sums = blocks.mapInArrow(
        quadrature.block_sums,
        "matrix_id string, blocks long, block long, sums array<double>",
    )
    by_node = sums.selectExpr("*", "posexplode(sums) AS (node, part)").groupBy(
        "matrix_id", "blocks", "node"
    )
    totals = by_node.agg(F.sum("part").alias("total")).groupBy("matrix_id", "blocks")
    totals = totals.agg(
        expr("sort_array(collect_list(struct(node, total))).total AS everyone")
    )
    # Replicate the totals per block so the join keys are unique regardless of matrix size.
    ranges = totals.selectExpr(
        "matrix_id", "everyone", "0L AS first_block", "blocks - 1 AS last_block"
    )
    return blocks.join(
        explode_range(ranges, "first_block", "last_block", "block"),
        ["matrix_id", "block"],
    )

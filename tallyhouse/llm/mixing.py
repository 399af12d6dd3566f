"""Mix sources to target weights by entropy balancing, using only built-in DataFrame functions.

Each document gets a sampling rate, its expected number of copies. Among all rates that meet each source's target
size and respect the repeat limit, those that minimise relative entropy to the base rates are

    rate = min(limit, base rate * exp(tilt * size ** size_power))

with one `tilt` per source: the Lagrange multiplier of its size constraint (Hainmueller, "Entropy Balancing for
Causal Effects", 2012). With `size_power` 1, entropy is measured per document, so the fewest documents change and
resampling mostly affects long ones. With 0 it is measured per word, which preserves each source's length
distribution.

Documents are never shuffled by source. The solver works on counts aggregated by source and size, and rounding
needs only one cutoff per source, so a document's copy count depends only on its own row and one row of the plan.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    exp,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    nanvl,
    sha2,
    shiftrightunsigned,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse.operators.scale.ordered import with_row_number
from tallyhouse.operators.scale.skew import salted_join
from tallyhouse.runtime import materialize, spool

# Narrow per-source tables are broadcast up to this many sources; larger ones use a salted join.
MAX_BROADCAST_SOURCES = 200_000

_GROUPS_PER_TASK = 500_000
_SOURCES_PER_TASK = 10_000
_MAX_NEWTON_STEPS = 60
_RELATIVE_TOLERANCE = 1e-6
# Tilts are searched within [-40, 40]. Outside that range, rates are either capped or effectively zero.
_EXPONENT_RANGE = 40.0


@dataclass(frozen=True)
class MixConfig:
    """Settings for source mixing.

    `budget` is the output size as a multiple of the corpus size. `max_repeats` caps the copies of each document.
    `base_rate` optionally names a column of prior sampling weights, such as a quality score. Documents whose base
    rate is not a positive number are never sampled.
    """

    budget: float = 1.0
    max_repeats: int = 3
    size_power: float = 1.0
    base_rate: str | None = None


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] | Mapping[str | None, float],
    config: MixConfig = MixConfig(),
) -> DataFrame:
    """Add `source_size`, the source's `target` size, and each document's sampling `rate` and integer `copies`.

    `docs` requires `doc_id`, `source` and an integer `size`. `weights` maps sources to weights, defaulting to 0; a
    sequence is assigned round-robin to the sources in code point order. Null is its own source and sorts last.
    The budget is allocated by weight. Targets are capped at what the repeat limit allows, and the excess is
    redistributed among the other sources.

    The total size of a source's copies is within half a document of its target, and the result is deterministic.
    Rows with the same id, source and size count as one document for that bound and get the same number of copies.
    A null size is treated as 0. Zero-size documents keep their rounded base rate, unless their source's target is 0.
    """
    keyed = _with_inputs(docs, config)
    doc_sizes = spool(keyed.drop("row"), "document-sizes")
    groups = doc_sizes.groupBy("key", "source", "size", "base").agg(
        count("*").alias("documents")
    )
    groups = spool(groups, "size-counts")
    groups = groups.coalesce(1 + groups.count() // _GROUPS_PER_TASK)
    sources = groups.groupBy("key", "source").agg(
        expr("sum(size * documents) AS source_size"),
        expr(
            f"double(sum(if(base > 0, size * documents, 0))) * {config.max_repeats} AS capacity"
        ),
    )
    sources = materialize(sources)
    solver = _MixSolver(config, sources.count())
    plan = solver.tilts(groups, solver.targets(_with_weights(sources, weights)))
    mixed = solver.with_rates(keyed, solver.cutoffs(doc_sizes, plan))
    copies = expr("int(floor(rate)) + int(coalesce(priority <= cutoff, false))")
    added_cols = ("source_size", "target", "rate", "copies")
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return mixed.withColumn("copies", copies).select(*passthrough_cols, *added_cols)


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a zero-based `copy` index."""
    return mixed.withColumn(
        "copy", explode(expr("slice(sequence(0, copies), 1, copies)"))
    )


@dataclass(frozen=True)
class _MixSolver:
    """Builds a sampling plan from source sizes, passing a materialized table of one row per source between steps."""

    rules: MixConfig
    source_count: int

    def targets(self, sources: DataFrame) -> DataFrame:
        """Allocate target sizes by water-filling, redistributing the excess of sources at capacity by weight."""
        sources = self._in_few_tasks(materialize(sources.drop("source")))
        size_per_weight, prev_capped_count = 0.0, -1
        while True:
            is_capped = col("capacity") <= col("weight") * size_per_weight
            totals = sources.agg(
                count_if(is_capped).alias("full"),
                (
                    F.sum("source_size") * self.rules.budget
                    - F.sum(when(is_capped, col("capacity")).otherwise(0))
                ),
                F.sum(when(~is_capped, col("weight"))),
            )
            capped_count, remaining_budget, uncapped_weight = totals.first()
            if capped_count == prev_capped_count or not uncapped_weight:
                return sources.withColumn(
                    "target", least("capacity", col("weight") * size_per_weight)
                )
            size_per_weight = max(size_per_weight, remaining_budget / uncapped_weight)
            prev_capped_count = capped_count

    def tilts(self, groups: DataFrame, targets: DataFrame) -> DataFrame:
        """Solve for the tilts of all sources at once, using Newton's method on the dual.

        The dual's gradient is the expected size minus the target, and its Hessian is diagonal, so one aggregation
        computes both. Steps use the log of the size, which is nearly linear in the tilt. The repeat limit makes it
        non-smooth, so a step that leaves the current bracket falls back to bisection.
        """
        plan = targets.selectExpr(
            "key",
            "source_size",
            "target",
            f"if(target = capacity, {_EXPONENT_RANGE}D, 0D) AS tilt",
            f"-{_EXPONENT_RANGE}D AS low",
            f"{_EXPONENT_RANGE}D AS high",
        )
        for _ in range(_MAX_NEWTON_STEPS):
            rated = self._attach(groups, plan).withColumn("rate", self._rate())
            expected_size = expr("documents * size * rate")
            slope = when(
                col("rate") < self.rules.max_repeats, expected_size * self._lever()
            )
            moments = rated.groupBy(*plan.columns).agg(
                F.sum(expected_size).alias("expected"), F.sum(slope).alias("hessian")
            )
            updated_plan = materialize(self._in_few_tasks(_newton_step(moments)))
            plan = updated_plan.select(*plan.columns)
            if updated_plan.filter("NOT solved").isEmpty():
                return plan.drop("low", "high")
        raise ArithmeticError(
            f"Entropy balancing did not converge in {_MAX_NEWTON_STEPS} steps."
        )

    def cutoffs(self, doc_sizes: DataFrame, plan: DataFrame) -> DataFrame:
        """Find the priority cutoff for rounding rates up that brings each source closest to its target.

        Sizes are aggregated into priority bins, and only the bin that reaches the target is sorted. For a corpus of
        n documents, each window partition therefore holds about sqrt(n) rows.
        """
        num_bins = math.isqrt(doc_sizes.count()) + 1
        rated = self.with_rates(doc_sizes, plan).withColumn(
            "bin", floor(col("priority") * num_bins)
        )
        bin_totals = rated.groupBy("key", "target", "bin").agg(
            expr("sum(size) AS size"), expr("sum(size * floor(rate)) AS certain")
        )
        source_window = Window.partitionBy("key")
        deficits = bin_totals.withColumn(
            "missing", col("target") - F.sum("certain").over(source_window)
        )
        last_bins = _compute_remaining_deficit(
            deficits.filter("bin IS NOT NULL"), "bin"
        ).filter("missing > 0")
        last_bins = last_bins.groupBy("key").agg(
            F.max("bin").alias("last_bin"), F.min("missing").alias("missing")
        )
        candidates = self._attach(rated, materialize(last_bins)).filter(
            "bin = last_bin"
        )
        candidates = candidates.groupBy("key", "bin", "missing", "priority").agg(
            expr("sum(size) AS size")
        )
        # Round up if the deficit is at least half the document's size. If none qualifies, the cutoff excludes the bin.
        cutoff = f"coalesce(max(if(2 * missing >= size, priority, NULL)), min(priority) * {1 - 2**-52!r}D) AS cutoff"
        cutoffs = (
            _compute_remaining_deficit(candidates, "priority")
            .groupBy("key")
            .agg(expr(cutoff))
        )
        return materialize(self._attach(plan, materialize(cutoffs), "left"))

    def with_rates(self, rows: DataFrame, plan: DataFrame) -> DataFrame:
        """Join the plan and add `rate` and a round-up `priority` between 0 and 1, which is null for integer rates.

        Uses Pareto sampling (Rosén, 1997): selecting the lowest priorities includes each document with a
        probability close to the fractional part of its rate. Zero-size documents round to the nearest integer rate.
        """
        rate = when(col("size") > 0, self._rate()).otherwise(F.round(self._rate()))
        fraction, draw = col("rate") % 1, col("draw")
        priority = when(
            fraction > 0,
            draw * (1 - fraction) / (draw * (1 - fraction) + fraction * (1 - draw)),
        )
        return (
            self._attach(rows, plan)
            .withColumn("rate", rate)
            .withColumn("priority", priority)
        )

    def _lever(self) -> Column:
        return when(
            col("size") > 0, F.pow("size", lit(self.rules.size_power))
        ).otherwise(0.0)

    def _rate(self) -> Column:
        tilted = least(
            col("base") * exp(col("tilt") * self._lever()),
            lit(float(self.rules.max_repeats)),
        )
        return when(expr("target > 0 AND base > 0"), tilted).otherwise(0.0)

    def _attach(
        self, rows: DataFrame, per_source: DataFrame, how: str = "inner"
    ) -> DataFrame:
        if self.source_count <= MAX_BROADCAST_SOURCES:
            return rows.join(broadcast(per_source), "key", how)
        return salted_join(rows, per_source, ["key"], how)

    def _in_few_tasks(self, per_source: DataFrame) -> DataFrame:
        return per_source.coalesce(1 + self.source_count // _SOURCES_PER_TASK)


def _with_inputs(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Pack each document into a `row` struct and add the solver inputs. `key` is a null-safe join key for `source`."""
    base = (
        nanvl(col(config.base_rate).cast("double"), lit(0.0))
        if config.base_rate
        else lit(1.0)
    )
    size = greatest(col("size").cast("long"), lit(0))
    return docs.select(
        struct("*").alias("row"),
        "source",
        coalesce(sha2(col("source").cast("string"), 224), lit("")).alias("key"),
        size.alias("size"),
        greatest(base, lit(0.0)).alias("base"),
        (
            (shiftrightunsigned(xxhash64("doc_id", "source", size), 12) + 0.5) / 2.0**52
        ).alias("draw"),
    )


def _with_weights(
    sources: DataFrame, weights: Sequence[float] | Mapping[str | None, float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        map_args = [
            lit(arg)
            for name, weight in weights.items()
            if name is not None
            for arg in (name, float(weight))
        ]
        weight = when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
            try_element_at(create_map(*map_args).cast("map<string, double>"), "source")
        )
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    ranked = with_row_number(sources, [], [asc_nulls_last("source")], "place")
    return ranked.withColumn(
        "weight", get(lit(list(map(float, weights))), (col("place") - 1) % len(weights))
    )


def _newton_step(moments: DataFrame) -> DataFrame:
    bracketed = moments.withColumns(
        {
            "solved": expr(
                f"abs(expected - target) <= {_RELATIVE_TOLERANCE}D * greatest(target, 1)"
            ),
            "low": expr("if(expected < target, tilt, low)"),
            "high": expr("if(expected > target, tilt, high)"),
            "step": expr(
                "tilt + try_divide(ln(try_divide(target, expected)) * expected, hessian)"
            ),
        }
    )
    return bracketed.withColumn(
        "tilt",
        expr(
            "CASE WHEN solved THEN tilt WHEN step > low AND step < high THEN step ELSE (low + high) / 2 END"
        ),
    )


def _compute_remaining_deficit(rows: DataFrame, order_col: str) -> DataFrame:
    """Subtract the cumulative `size` of the preceding rows in the same source from each row's `missing`."""
    cumulative_size = F.sum("size").over(Window.partitionBy("key").orderBy(order_col))
    return rows.withColumn("missing", col("missing") - (cumulative_size - col("size")))

"""Compute the final order of lists after swaps by position and deletes by id.

A task replays a bounded number of a list's steps in order, using only positions and never loading
the list. Longer histories are compacted first: positional swaps compose regardless of the list's
contents, so chunks of the history are reduced to sparse permutations in parallel, then merged
pairwise in O(log n) levels for n swaps. Permutations cannot be merged across a delete, because the
deleted id's position depends on all earlier steps. The remaining steps are applied in passes.
"""

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr
from pyspark.sql.types import LongType, MapType, StructType

from tallyhouse.operators.scale.groups import GroupPlan, choose_join
from tallyhouse.operators.scale.ordered import (
    with_row_number,
    with_running_aggregates,
    running_sum,
)
from tallyhouse.operators.scale.skew import HotKeys, salted_join
from tallyhouse.runtime import materialize

LIST = ["matrix_id", "axis"]
STEPS_PER_PASS = 250_000

_LIFE = [*LIST, "entry_id", "life"]
_PIECE = [*LIST, "run", "piece"]


def reorder_entries(
    timeline: DataFrame, list_plan: GroupPlan, steps_per_pass: int = STEPS_PER_PASS
) -> DataFrame:
    """Return the remaining entries with a contiguous `position`. `list_plan` must be sized on both entries and steps.

    In `timeline`, `growth` is 1 for an entry, whose `place` is its index among all entries ever in its
    list; -1 for the delete that ends an entry's `life`; and 0 for a swap of positions `upper` and `upper + 1`.
    Deletes and swaps are numbered by `step`, and `run` counts the preceding deletes. Adds always append,
    so entries added later can be placed at the end up front without being affected by earlier steps.
    """
    timeline = materialize(timeline)
    entries = timeline.filter("growth > 0").select(*_LIFE, "name", "ts", "seq", "place")
    # A step is either a delete or a permutation, with one row per entry moved from `source` to `target`.
    shifts_sql = "stack(2, upper, upper + 1, upper + 1, upper) AS (source, target)"
    swaps = timeline.filter("growth = 0").selectExpr(*LIST, "step", "run", shifts_sql)
    steps = (
        timeline.filter("growth < 0")
        .select(*_LIFE, "step", "run")
        .unionByName(swaps, allowMissingColumns=True)
    )
    max_chunk_index = (steps.agg(F.max("step")).first()[0] or 0) // steps_per_pass
    if not max_chunk_index:
        return materialize(_apply_pass(steps, entries, list_plan)).withColumnRenamed(
            "place", "position"
        )

    steps = _assign_passes(
        _compose_swaps(steps, steps_per_pass, max_chunk_index),
        2 * steps_per_pass,
        list_plan.hot,
    )
    finished = []
    while (pass_id := steps.agg(F.min("turn")).first()[0]) is not None:
        pending_lists = steps.select(*LIST).distinct()
        finished.append(
            salted_join(entries, pending_lists, LIST, "left_anti", list_plan.hot)
        )
        entries = salted_join(entries, pending_lists, LIST, "left_semi", list_plan.hot)
        pass_steps = steps.filter(col("turn") == pass_id)
        steps = steps.filter(col("turn") > pass_id)
        displacements = pass_steps.selectExpr(
            *LIST, "source AS place", "target AS slot"
        )
        entries = materialize(
            list_plan.run(_apply_displacements, entries, displacements)
            if pass_id % 2
            else _apply_pass(pass_steps, entries, list_plan)
        )
    return reduce(DataFrame.unionByName, finished, entries).withColumnRenamed(
        "place", "position"
    )


def _compose_swaps(
    steps: DataFrame, steps_per_chunk: int, max_chunk_index: int
) -> DataFrame:
    """Compact the history by composing each run of swaps between deletes into a single step."""
    swaps = steps.filter("target IS NOT NULL").withColumn(
        "piece", expr(f"step DIV {steps_per_chunk}")
    )
    shifts = _compute_displacements(swaps, _PIECE).withColumnsRenamed(
        {"place": "source", "slot": "target"}
    )
    for _ in range(max_chunk_index.bit_length()):
        paired = materialize(shifts).withColumns(
            {"later": expr("piece % 2 = 1"), "piece": expr("piece DIV 2")}
        )
        first = paired.filter("NOT later").selectExpr(
            *_PIECE, "source", "target AS via"
        )
        second = paired.filter("later").selectExpr(*_PIECE, "source AS via", "target")
        composed = first.join(second, [*_PIECE, "via"], "full")
        shifts = composed.selectExpr(
            *_PIECE, "ifnull(source, via) AS source", "ifnull(target, via) AS target"
        )
    permutations = shifts.filter("source <> target").selectExpr(
        *LIST, "2 * run AS step", "source", "target"
    )
    deletes = steps.filter("target IS NULL").selectExpr(*_LIFE, "2 * run + 1 AS step")
    return materialize(deletes.unionByName(permutations, allowMissingColumns=True))


def _assign_passes(steps: DataFrame, rows_per_pass: int, hot: HotKeys) -> DataFrame:
    """Assign each step a pass (`turn`). A permutation too large for one task gets its own odd pass, applied by a join."""
    step_sizes = steps.groupBy(*LIST, "step").count()
    step_sizes = with_running_aggregates(
        step_sizes, LIST, ["step"], hot, earlier=running_sum("count").before()
    )
    passes = step_sizes.selectExpr(
        *LIST,
        "step",
        f"2 * (earlier DIV {rows_per_pass}) + int(count > {rows_per_pass}) AS turn",
    )
    return materialize(salted_join(steps, passes, [*LIST, "step"]))


def _apply_pass(
    steps: DataFrame, entries: DataFrame, list_plan: GroupPlan
) -> DataFrame:
    """Apply one pass of steps to the entries and renumber `place` contiguously."""

    def locate_deletes(
        hot: HotKeys, positions: DataFrame, deletes: DataFrame
    ) -> DataFrame:
        return choose_join(hot)(positions, deletes, _LIFE, "inner").selectExpr(
            *LIST, "step", "place AS source"
        )

    def delete_and_reorder(
        hot: HotKeys, entries: DataFrame, deletes: DataFrame, displacements: DataFrame
    ) -> DataFrame:
        return _apply_displacements(
            hot, choose_join(hot)(entries, deletes, _LIFE, "left_anti"), displacements
        )

    deletes = steps.filter("target IS NULL").select(*_LIFE, "step")
    delete_positions = list_plan.run(
        locate_deletes, entries.select(*_LIFE, "place"), deletes
    )
    positional_steps = steps.filter("target IS NOT NULL").unionByName(
        delete_positions, allowMissingColumns=True
    )
    return list_plan.run(
        delete_and_reorder,
        entries,
        deletes,
        _compute_displacements(positional_steps, LIST),
    )


def _apply_displacements(
    hot: HotKeys, entries: DataFrame, displacements: DataFrame
) -> DataFrame:
    with_slots = choose_join(hot)(entries, displacements, [*LIST, "place"], "left")
    renumbered = with_row_number(
        with_slots, LIST, [coalesce("slot", "place")], "rank", hot
    )
    return renumbered.withColumn("place", col("rank") - 1).drop("slot", "rank")


def _compute_displacements(steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replay each group's steps and return the initial `place` and final `slot` of every moved entry."""
    grouped_steps = steps.groupBy(*keys).agg(
        expr("sort_array(collect_list(struct(step, source, target))) AS steps"),
        count("target").alias("shifts"),
    )
    schema = StructType([grouped_steps.schema[key] for key in keys]).add(
        "moved", MapType(LongType(), LongType())
    )
    replayed = (
        grouped_steps.filter("shifts > 0")
        .drop("shifts")
        .mapInArrow(_replay_step_batches, schema)
    )
    return replayed.selectExpr(*keys, "explode(moved) AS (place, slot)")


def _replay_step_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(field.to_pylist() for field in batch["steps"].flatten().flatten()))
        displacements = [
            list(_replay_steps(islice(rows, size)).items())
            for size in batch["steps"].value_lengths().to_pylist()
        ]
        yield batch.drop_columns("steps").append_column(
            "moved", pa.array(displacements, pa.map_(pa.int64(), pa.int64()))
        )


def _replay_steps(rows: Iterable[tuple[int, int, int | None]]) -> dict[int, int]:
    """Map moved entries to their final slots. Slots are fixed: deletes vacate them and permutations reassign their entries."""
    vacated_slots = []
    slot_by_entry = {}
    entry_by_slot = {}

    def find_occupied_slot(index: int) -> int:
        return index + bisect_right(
            range(len(vacated_slots)), index, key=lambda i: vacated_slots[i] - i
        )

    for _, step_rows in groupby(rows, itemgetter(0)):
        slot_updates = {}
        for _, source, target in step_rows:
            if target is None:
                insort(vacated_slots, slot_by_entry.pop(source, source))
            else:
                slot = find_occupied_slot(source)
                slot_updates[find_occupied_slot(target)] = entry_by_slot.get(slot, slot)
        entry_by_slot.update(slot_updates)
        slot_by_entry.update(zip(slot_updates.values(), slot_updates))
    return slot_by_entry

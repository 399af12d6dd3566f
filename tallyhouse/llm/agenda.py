"""Byte-pair encoding (BPE): merge adjacent symbols in score order.

A segment's merge candidates are the adjacent pairs that form a vocabulary piece. The highest-scoring pair is merged
first, with ties going to the leftmost, until no candidates remain.
"""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd

from tallyhouse.llm.batches import run_offsets, run_ids, run_sums

# Segments up to this length are rescanned after each merge in one vectorized pass. Longer segments use a heap.
_LONGEST_SCANNED = 48
_ABSORBED = -1


class MergeRules:
    """BPE merge table mapping pairs to a merged piece and rank. A symbol is a piece id or any other integer >= 0."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        merges = [
            (ids[piece[:split]] << 32 | ids[piece[split:]], piece_id)
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        ]
        pairs, self._joined = np.array(merges, np.int64).reshape(-1, 2).T
        self._pairs = pd.Index(pairs)
        # The last rank is a sentinel for pairs with no merge rule.
        self._turns = np.append(
            np.unique(-scores, return_inverse=True)[1][self._joined], len(scores)
        )
        self._by_pair: dict[int, tuple[int, int]] = {}

    def merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to concatenated segments and return the resulting symbols and segment lengths."""
        symbols = symbols.astype(np.int64)
        offsets = run_offsets(lengths)
        for segment_id in np.flatnonzero(lengths > _LONGEST_SCANNED):
            segment = symbols[offsets[segment_id] : offsets[segment_id + 1]]
            segment[:] = self._work_off_heap(segment.tolist())
        segment_ids = run_ids(lengths)
        positions = np.flatnonzero((lengths <= _LONGEST_SCANNED)[segment_ids])
        while len(positions):
            positions = self._join_best_pairs(
                symbols, positions, segment_ids[positions]
            )
        keep_mask = symbols != _ABSORBED
        return symbols[keep_mask], run_sums(keep_mask, lengths)

    def _join_best_pairs(
        self, symbols: np.ndarray, positions: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Merge each segment's best pair in place. Return the remaining positions of the segments that changed."""
        current = symbols[positions]
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        rule_ids = self._pairs.get_indexer(current << 32 | np.roll(current, -1))
        rule_ids[starts - 1] = -1
        best = (
            np.minimum.reduceat(
                self._turns[rule_ids] << 32 | np.arange(len(positions)), starts
            )
            & 0xFFFFFFFF
        )
        has_merge = rule_ids[best] >= 0
        best = best[has_merge]
        symbols[positions[best]], symbols[positions[best + 1]] = (
            self._joined[rule_ids[best]],
            _ABSORBED,
        )
        is_active = np.repeat(has_merge, np.diff(starts, append=len(positions)))
        is_active[best + 1] = False
        return positions[is_active]

    def _work_off_heap(self, symbols: list[int]) -> list[int]:
        """Merge a segment using a `(rank, position, pair)` heap. An entry is stale once its position's pair changes."""
        if not self._by_pair:
            self._by_pair = dict(
                zip(
                    self._pairs.tolist(),
                    zip(self._turns.tolist(), self._joined.tolist()),
                )
            )
        next_pos = list(range(1, len(symbols) + 2))
        prev_pos = list(range(-1, len(symbols)))
        symbols.append(_ABSORBED)

        def get_pair(pos: int) -> int:
            return (
                symbols[pos] << 32 | symbols[next_pos[pos]] if pos >= 0 else _ABSORBED
            )

        def build_entries(*positions: int) -> list[tuple[int, int, int]]:
            pairs = ((pos, get_pair(pos)) for pos in positions)
            return [
                (self._by_pair[pair][0], pos, pair)
                for pos, pair in pairs
                if pair in self._by_pair
            ]

        heap = build_entries(*range(len(symbols) - 1))
        heapify(heap)
        while heap:
            _, pos, pair = heappop(heap)
            if get_pair(pos) == pair:
                right = next_pos[pos]
                symbols[pos], symbols[right] = self._by_pair[pair][1], _ABSORBED
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                for entry in build_entries(prev_pos[pos], pos):
                    heappush(heap, entry)
        return symbols[:-1]

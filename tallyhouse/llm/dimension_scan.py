"""Compare a batch of queries against candidate vectors, a few dimensions at a time.

After a random rotation, every dimension contributes about equally to the squared distance between two unit vectors.
The first few therefore estimate the full distance, and a candidate is pruned once the estimate rejects the hypothesis
that it could enter the query's top k (Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with
Reliable and Efficient Distance Comparison Operations", 2023). The rest are scored on the original vectors.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import list_array_to_matrix, positions_in_runs

# Unit vectors are single-precision; this tolerance prevents rounding errors from pruning a tie.
_TOLERANCE = 1e-4
# While more than this fraction of pairs is active, a dense matrix product is faster than indexing individual pairs.
_DENSE_FRACTION = 0.1
_VALUES_PER_STEP = 1 << 21


@dataclass(frozen=True)
class Vectors:
    """A batch of ids, original vectors, norms and rotated unit vectors."""

    ids: np.ndarray
    originals: np.ndarray
    norms: np.ndarray
    directions: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dimensions: int) -> "Vectors":
        originals, directions = (
            list_array_to_matrix(rows[name], dimensions)
            for name in ("embedding", "direction")
        )
        return cls(
            rows["vec_id"].to_numpy(),
            originals.astype(np.float64),
            rows["norm"].to_numpy(),
            directions,
        )

    def __getitem__(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(
            self.ids[rows],
            self.originals[rows],
            self.norms[rows],
            self.directions[rows],
        )


class TopKAccumulator:
    """Track each query's top `count` inner products in descending order, breaking ties by the smaller id."""

    def __init__(self, queries: Vectors, count: int):
        self.queries = queries
        self.scores = np.full((len(queries.ids), count), -np.inf)
        self.ids = np.zeros(self.scores.shape, np.int64)

    def offer(
        self, query_idx: np.ndarray, candidates: Vectors, candidate_idx: np.ndarray
    ) -> None:
        """Score (query, candidate) pairs exactly, summing in dimension order, and update the top k."""
        step = max(1, _VALUES_PER_STEP // candidates.originals.shape[1])
        non_self = np.flatnonzero(
            self.queries.ids[query_idx] != candidates.ids[candidate_idx]
        )
        for start in range(0, len(non_self), step):
            rows = query_idx[non_self[start : start + step]]
            columns = candidate_idx[non_self[start : start + step]]
            scores = (
                self.queries.originals[rows] * candidates.originals[columns]
            ).cumsum(axis=1)[:, -1]
            self._merge(rows, candidates.ids[columns], scores)

    def table(self) -> pa.Table:
        """Return the results as a table of `query_id`, `vec_id` and `score`."""
        rows, ranks = np.nonzero(self.scores > -np.inf)
        columns = (
            self.queries.ids[rows],
            self.ids[rows, ranks],
            self.scores[rows, ranks],
        )
        return pa.table(list(columns), ["query_id", "vec_id", "score"])

    def _merge(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_rows, new_counts = np.unique(rows, return_counts=True)
        k = self.scores.shape[1]
        rows = np.concatenate([rows, np.repeat(updated_rows, k)])
        ids = np.append(ids, self.ids[updated_rows])
        scores = np.append(scores, self.scores[updated_rows])
        top_k = np.lexsort((ids, -scores, rows))[
            positions_in_runs(new_counts + k) < k
        ].reshape(-1, k)
        self.ids[updated_rows], self.scores[updated_rows] = ids[top_k], scores[top_k]


def prune_candidate_pairs(
    queries: Vectors,
    thresholds: np.ndarray,
    candidates: Vectors,
    block_dimensions: int,
    epsilon: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate row indices of the pairs that pass every pruning test.

    A candidate's inner product reaches the query's threshold only if the squared distance between their unit vectors
    is within a radius derived from their norms. After each block of dimensions, the partial distance may exceed its
    proportional share of that radius by a margin, which grows with `epsilon` and shrinks to zero at the last block.
    """
    num_dims = queries.directions.shape[1]
    with np.errstate(over="ignore"):
        radii = (
            2 - 2 * (thresholds / queries.norms)[:, None] / candidates.norms
        ).astype(np.float32)

    def iter_blocks():
        for start in range(0, num_dims, block_dimensions):
            stop = min(start + block_dimensions, num_dims)
            radius_scale = min(
                1.0,
                stop / num_dims * (1 + epsilon * (1 / stop - 1 / num_dims) ** 0.5) ** 2,
            )
            yield queries.directions[:, start:stop].copy(), candidates.directions[
                :, start:stop
            ].copy(), radius_scale

    blocks = iter_blocks()
    distances = np.zeros_like(radii)
    is_active = np.ones(radii.shape, bool)
    for q_block, c_block, radius_scale in blocks:
        distances += (
            np.square(q_block).sum(axis=1)[:, None]
            + np.square(c_block).sum(axis=1)
            - 2 * q_block @ c_block.T
        )
        is_active &= distances <= radius_scale * radii + _TOLERANCE
        if is_active.mean() <= _DENSE_FRACTION:
            break
    (rows, columns), distances, radii = (
        np.nonzero(is_active),
        distances[is_active],
        radii[is_active],
    )
    for q_block, c_block, radius_scale in blocks:
        distances += np.square(q_block[rows] - c_block[columns]).sum(axis=1)
        is_active = distances <= radius_scale * radii + _TOLERANCE
        rows = rows[is_active]
        columns = columns[is_active]
        distances = distances[is_active]
        radii = radii[is_active]
    return rows, columns

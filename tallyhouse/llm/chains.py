"""Forward-backward inference over linear chains, vectorized across all texts in a chunk."""

import math
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.batches import positions_in_runs


@dataclass(frozen=True)
class Chains:
    """Forward and backward messages (up to scale) of concatenated chains; one row per item, one column per label."""

    factors: np.ndarray
    from_before: np.ndarray
    from_after: np.ndarray
    transition_factors: np.ndarray
    opens: np.ndarray  # whether an item is the first of its chain

    @classmethod
    def infer(
        cls, emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
    ) -> "Chains":
        """Run forward-backward, given emission (item, label) and transition (label, next label) log-potentials."""
        factors = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        transition_factors = np.exp(transitions)
        is_start = positions_in_runs(lengths) == 0
        backward = _messages(
            factors[::-1], transition_factors.T, np.roll(is_start, -1)[::-1]
        )[::-1]
        return cls(
            factors,
            _messages(factors, transition_factors, is_start),
            backward,
            transition_factors,
            is_start,
        )

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label for each item, given its whole chain."""
        beliefs = self.from_before * self.factors * self.from_after
        return beliefs / beliefs.sum(axis=1, keepdims=True)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label-to-label transition, summed over all chains."""
        next_idx = np.flatnonzero(~self.opens)
        left = (self.from_before * self.factors)[next_idx - 1]
        right = (self.factors * self.from_after)[next_idx]
        normalizers = ((left @ self.transition_factors) * right).sum(
            axis=1, keepdims=True
        )
        return (left / normalizers).T @ right * self.transition_factors


def _messages(
    factors: np.ndarray, transition_factors: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the forward message each item receives from the preceding items in its chain.

    One step per item would be slow for a long text, so the items are split into equal-length blocks processed in
    parallel. Each block starts from the preceding block's final message in the previous sweep, and sweeps repeat
    until these boundary messages converge. Their influence decays quickly, so two sweeps are usually enough.
    """
    num_items, num_labels = factors.shape
    steps = math.isqrt(num_items) // 2 + 1
    padding = -num_items % steps
    factors = np.pad(factors, ((0, padding), (0, 0)), constant_values=1).reshape(
        -1, steps, num_labels
    )
    factors = factors.transpose(1, 2, 0).copy()
    is_start = np.pad(is_start, (0, padding)).reshape(-1, steps).T
    messages = np.empty_like(factors)
    incoming = np.ones(factors.shape[1:])
    while True:
        message = incoming
        for step in range(steps):
            messages[step] = np.where(is_start[step], 1.0, message)
            message = transition_factors.T @ (messages[step] * factors[step])
            message /= message.sum(axis=0)
        next_incoming = np.roll(message, 1, axis=1)
        if np.allclose(next_incoming, incoming, rtol=1e-10, atol=0):
            return messages.transpose(2, 0, 1).reshape(-1, num_labels)[:num_items]
        incoming = next_incoming

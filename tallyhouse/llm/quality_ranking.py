"""A quality classifier trained on pairwise document preferences.

In the Bradley-Terry model, the probability that one document is preferred to another is the logistic function of
the difference in their strengths. Strength is linear in features of the full text, so fitting is logistic
regression on feature differences. Preferences give no absolute quality cutoff, so the threshold is a quantile of
the strengths across the corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp

from tallyhouse.llm.batches import (
    list_array_to_matrix,
    matrix_to_list_array,
    sanitize_text,
    with_computed_columns,
)
from tallyhouse.llm.labels import (
    ScoreDistribution,
    bounded_sample,
    sample_per_label,
    with_texts,
)
from tallyhouse.llm.text_statistics import RATIOS, rule_statistics, compute_text_counts

# Length is encoded as piecewise-linear features between these log word counts, so its effect need not be monotonic.
_LENGTH_KNOTS = np.log1p([0, 10, 30, 50, 100, 1_000, 10_000])
_FEATURES = 2 * len(RATIOS) + len(_LENGTH_KNOTS) - 1
_MIN_FEATURE_SCALE = 0.05
_MAX_STRENGTH = 100.0
_MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with one weight per feature. `centre` is the feature vector with strength 0."""

    weights: np.ndarray
    centre: np.ndarray

    def rank(self, docs: DataFrame) -> DataFrame:
        """Add the `strength` of each full text, including empty ones. Identical texts get identical strengths."""

        def compute_strengths(texts: pa.Array) -> list:
            return [
                ((_extract_features(texts) - self.centre) * self.weights).sum(axis=1)
            ]

        return with_computed_columns(
            docs, sanitize_text(), compute_strengths, "strength double"
        )


def preferences_from_labels(
    labels: DataFrame, max_rows_per_label: int = 5_000, rivals: int = 4
) -> DataFrame:
    """Build `winner` and `loser` pairs from a bounded sample of `get_valid_labels` output, preferring label 1 to 0.

    Each sampled document is paired with at least `rivals` documents of the other class, or all if there are fewer.
    """
    sample = sample_per_label(labels, max_rows_per_label).toArrow().sort_by("doc_id")
    winners, losers = (
        sample.filter(pc.field("label") == label)["doc_id"] for label in (1, 0)
    )
    minority_count, majority_count = sorted((len(winners), len(losers)))
    indices = np.tile(np.arange(majority_count), min(rivals, minority_count))
    shifts = np.repeat(np.arange(min(rivals, minority_count)), majority_count)
    winner_indices, loser_indices = (
        (indices, indices + shifts)
        if len(winners) == majority_count
        else (indices + shifts, indices)
    )
    pairs = pa.table(
        {
            "winner": winners.take(winner_indices % len(winners)),
            "loser": losers.take(loser_indices % len(losers)),
        }
    )
    return labels.sparkSession.createDataFrame(pairs)


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = 50_000, ridge: float = 1.0
) -> Ranker:
    """Fit a ranker on up to `max_pairs` sampled rows of `preferences`, whose `winner` and `loser` are document ids.

    Pairs that reference a missing document are ignored. If no pairs remain, all documents get strength 0.
    """
    pairs = bounded_sample(
        preferences.select("winner", "loser").dropna(), max_pairs, "winner", "loser"
    ).toArrow()
    ids = pa.table(
        {
            "doc_id": pa.chunked_array(
                [column.combine_chunks() for column in pairs.columns]
            ).unique()
        }
    )
    sample = with_texts(docs.sparkSession.createDataFrame(ids), docs)
    sample = with_computed_columns(
        sample,
        sanitize_text(),
        lambda texts: [matrix_to_list_array(_extract_features(texts))],
        "x array<double>",
    )
    sample = sample.select("doc_id", "x").toArrow().sort_by("doc_id")
    indices = pa.table(
        {
            name: pc.index_in(pairs[name], sample["doc_id"])
            for name in pairs.column_names
        }
    ).drop_null()
    if not len(indices):
        return Ranker(np.zeros(_FEATURES), np.zeros(_FEATURES))
    features = list_array_to_matrix(sample["x"], _FEATURES)
    scales = np.maximum(features.std(axis=0), _MIN_FEATURE_SCALE)
    differences = (
        features[indices["winner"].to_numpy()] - features[indices["loser"].to_numpy()]
    ) / scales
    return Ranker(
        minimize_logistic_loss(differences, ridge) / scales, features.mean(axis=0)
    )


def minimize_logistic_loss(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Find the weights minimising `sum(log(1 + exp(-differences @ w))) + ridge * w @ w / 2` by damped Newton steps."""

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, -differences @ w).sum() + ridge * w @ w / 2

    weights = np.zeros(differences.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        hessian = (
            differences.T * (error_probs * (1 - error_probs))
        ) @ differences + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, differences.T @ error_probs - ridge * weights)
        if np.abs(step).max() < 1e-7:
            break
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
    return weights


def select_strength_threshold(
    ranked: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> float:
    """Return the `reject_share` quantile of all document strengths. Ties fall on the same side of the threshold.

    The default share is the one that best separates all labels from `get_valid_labels`, or 0 if a class is missing.
    """
    strengths = ScoreDistribution.of(
        ranked, col("strength"), labels, -_MAX_STRENGTH, _MAX_STRENGTH
    )
    return strengths.quantile(
        strengths.separating_share() if reject_share is None else reject_share
    )


def classify(
    ranked: DataFrame, threshold: float, score_cutoff: float = 0.7
) -> DataFrame:
    """Add a `score` from 0 to 1 and `predicted`, which is 1 if the score is at least `score_cutoff` and 0 otherwise.

    The score is the probability of being preferred to a fixed reference document slightly below `threshold`, chosen
    so that a document at the threshold scores `score_cutoff`.
    """
    score = 1 / (
        1
        + exp(threshold - col("strength") - math.log(score_cutoff / (1 - score_cutoff)))
    )
    return ranked.withColumns(
        {"score": score, "predicted": (score >= score_cutoff).cast("int")}
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    counts = compute_text_counts(texts)
    ratios = rule_statistics(counts)
    length_features = (
        np.log1p(counts["n_words"])[:, None] - _LENGTH_KNOTS[:-1]
    ) / np.diff(_LENGTH_KNOTS)
    return np.hstack([ratios, np.sqrt(ratios), length_features.clip(0, 1)])

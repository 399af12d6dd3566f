"""Utilities for labelled documents: label cleaning, bounded sampling and score threshold selection."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    expr,
    greatest,
    least,
    lit,
    rint,
    xxhash64,
)

from tallyhouse.llm.batches import run_offsets, sanitize_text

# Scores are quantized to this many equal steps across their range, which bounds the histogram size.
_NUM_STEPS = 20_000


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one `doc_id` and `label` per document labelled 0 or 1 in `label_col`, excluding those with both."""
    binary_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    binary_labels = binary_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    label_ranges = binary_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to `max_rows` rows uniformly, ordering by the hash of `keys` so that reruns are deterministic."""
    return df.orderBy(xxhash64(*keys), *keys).limit(max_rows)


def sample_per_label(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows per class from the output of `get_valid_labels`."""
    positives, negatives = (
        bounded_sample(labels.filter(col("label") == label), max_rows, "doc_id")
        for label in (1, 0)
    )
    return positives.union(negatives)


def with_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Add `text` to a sample, which must be small enough to broadcast. A duplicate id gets the text that sorts last."""
    joined = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    return joined.groupBy(*sample.columns).agg(F.max("text").alias("text"))


@dataclass(frozen=True)
class ScoreDistribution:
    """Histogram of observed scores in ascending order, with total, positive (1) and negative (0) document counts."""

    scores: np.ndarray
    documents: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray

    @classmethod
    def of(
        cls,
        scored: DataFrame,
        score: Column,
        labels: DataFrame,
        low: float,
        high: float,
    ) -> "ScoreDistribution":
        """Bin all rows of `scored`, clipping scores to [`low`, `high`]. `labels` come from `get_valid_labels`."""
        bin_width = (high - low) / _NUM_STEPS
        clipped = least(greatest(score, lit(low)), lit(high))
        binned = scored.select("doc_id", rint(clipped / bin_width).alias("at"))
        histogram = binned.join(labels, "doc_id", "left").groupBy("at")
        histogram = histogram.agg(
            count("*"), expr("count_if(label = 1)"), expr("count_if(label = 0)")
        )
        bins, *counts = (
            column.to_numpy() for column in histogram.toArrow().sort_by("at").columns
        )
        return cls(bins * bin_width, *counts)

    def quantile(self, fraction: float) -> float:
        """Return the threshold with closest to `fraction` of the documents below it, without splitting tied scores."""
        cumulative = run_offsets(self.documents)
        split_idx = int(np.abs(cumulative - fraction * cumulative[-1]).argmin())
        padded_scores = np.concatenate(
            [self.scores[:1] - 1, self.scores, self.scores[-1:] + 1]
        )
        return (
            float(padded_scores[split_idx : split_idx + 2].mean())
            if len(padded_scores)
            else 0.0
        )

    def separating_score(self) -> float | None:
        """Return the threshold that minimizes misclassifications: positives below it plus negatives above it.

        The threshold is the midpoint of the widest optimal gap between labelled scores. Return None if there is no
        gap or if either class is missing.
        """
        labelled = self.ones + self.zeros > 0
        scores = self.scores[labelled]
        positives = self.ones[labelled]
        negatives = self.zeros[labelled]
        if len(scores) < 2 or not (positives.any() and negatives.any()):
            return None
        errors = (positives.cumsum() - negatives.cumsum())[:-1]
        best_gap = np.lexsort((-np.diff(scores), errors))[0]
        return float(scores[best_gap : best_gap + 2].mean())

    def separating_share(self) -> float:
        """Return the fraction of all documents below `separating_score`, or 0 if there is no such threshold."""
        threshold = self.separating_score()
        return (
            0.0
            if threshold is None
            else float(
                self.documents[self.scores < threshold].sum() / self.documents.sum()
            )
        )

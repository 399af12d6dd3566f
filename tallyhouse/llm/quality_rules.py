"""Quality filtering with two fixed thresholds, plus an isolation forest instead of hand-tuned ones for other metrics.

`compute_quality_metrics` scans the texts once. The forest is then trained on the statistics of documents labelled
good, and its threshold is chosen to best separate all labels.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.llm.batches import (
    list_array_to_matrix,
    matrix_to_list_array,
    sanitize_text,
    with_computed_columns,
)
from tallyhouse.llm.isolation_forest import IsolationForest
from tallyhouse.llm.labels import ScoreDistribution, bounded_sample
from tallyhouse.llm.text_statistics import RATIOS, rule_statistics, compute_text_counts

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Number of tree traversals (rows times trees) evaluated per chunk.
_PATHS_PER_CHUNK = 200_000


@dataclass(frozen=True)
class ForestConfig:
    """Settings for the isolation forest.

    Each tree is fitted on its own sample of `rows_per_tree` rows. `default_threshold` applies when a class is
    missing from the labels.
    """

    trees: int = 100
    rows_per_tree: int = 256
    default_threshold: float = 0.7
    seed: int = 0


def compute_quality_metrics(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add the `BASE_COUNTS` columns, rule `statistics` and `base_failed`, computed over each full text.

    A text fails the base rules if it has fewer than `min_words` words, which includes null and empty texts, or if
    more than `max_repeat_percent` percent of its words are in repeated trigrams.
    """

    def compute_metrics(texts: pa.Array) -> list:
        counts = compute_text_counts(texts)
        return [
            *(counts[name] for name in BASE_COUNTS),
            matrix_to_list_array(rule_statistics(counts)),
        ]

    schema = ", ".join(
        [*(f"{name} long" for name in BASE_COUNTS), "statistics array<double>"]
    )
    base_failed = expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    return with_computed_columns(
        docs, sanitize_text(), compute_metrics, schema
    ).withColumn("base_failed", base_failed)


def classify_quality(
    metrics: DataFrame, labels: DataFrame, config: ForestConfig = ForestConfig()
) -> DataFrame:
    """Add an `anomaly` score from 0 to 1 and `kept`, true if the base rules pass and the score is below the threshold.

    `labels` is the output of `get_valid_labels`, with 1 for good. If no document that passes the base rules is
    labelled good, the training sample is drawn from all that pass. `metrics` is read three times, so materialize
    it first.
    """
    passed = metrics.filter("NOT base_failed").select("doc_id", "statistics")
    for population in (
        passed.join(labels.filter("label = 1"), "doc_id", "left_semi"),
        passed,
    ):
        sample = bounded_sample(
            population, config.trees * config.rows_per_tree, "doc_id", "statistics"
        ).toArrow()
        if len(sample):
            break
    features = list_array_to_matrix(sample["statistics"], len(RATIOS))
    forest = IsolationForest.fit(
        features, config.trees, config.rows_per_tree, config.seed
    )

    def compute_anomaly_scores(statistics: pa.Array) -> list:
        return [forest.anomaly_scores(list_array_to_matrix(statistics, len(RATIOS)))]

    chunk_size = _PATHS_PER_CHUNK * len(RATIOS) // config.trees
    scored = with_computed_columns(
        metrics, col("statistics"), compute_anomaly_scores, "anomaly double", chunk_size
    )
    inlier_scores = ScoreDistribution.of(
        scored.filter("NOT base_failed"), 1 - col("anomaly"), labels, 0.0, 1.0
    )
    inlier_cutoff = inlier_scores.separating_score()
    threshold = config.default_threshold if inlier_cutoff is None else 1 - inlier_cutoff
    return scored.withColumn("kept", ~col("base_failed") & (col("anomaly") < threshold))

"""Operators configured with production settings, shared by the predefined queries and the corpus pipeline."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import quality_ranking, toxicity
from tallyhouse.llm.labels import in_fold, get_valid_labels
from tallyhouse.sources.tables import table_path

# `in_fold` arguments for each model's holdout set, which is excluded from training and reserved for evaluation.
QUALITY_HOLDOUT = (4, 2)
LANGUAGE_HOLDOUT = (4, 2)
TOXICITY_HOLDOUT = (5, 0)

# Assigned round-robin to the sources, sorted by code point.
SOURCE_WEIGHTS = (1, 2, 3)

Step = Callable[[DataFrame], DataFrame]


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def score_quality(
    docs: DataFrame, labels: DataFrame, keep: Step = lambda df: df
) -> DataFrame:
    """Train on `labels.quality` and add `strength`, `score` and `predicted` (1 for high-quality documents).

    Selecting the threshold requires a pass over the strengths before classification. They are computed twice,
    without shuffling any text, unless `keep` materializes the ranked columns that the caller needs.
    """
    train_labels = get_valid_labels(
        labels.filter(~in_fold(*QUALITY_HOLDOUT)), "quality"
    )
    ranker = quality_ranking.fit_ranker(
        docs, quality_ranking.preferences_from_labels(train_labels)
    )
    ranked_df = keep(ranker.rank(docs))
    return quality_ranking.classify(
        ranked_df, quality_ranking.select_strength_threshold(ranked_df, train_labels)
    )


def score_toxicity(
    docs: DataFrame, labels: DataFrame, keep: Step = lambda df: df
) -> DataFrame:
    """Train on `labels.toxic` and add `density`, `matches`, `score` and `predicted` (1 for toxic documents).

    See `score_quality` for `keep`.
    """
    train_labels = get_valid_labels(labels.filter(~in_fold(*TOXICITY_HOLDOUT)), "toxic")
    matched_df = keep(toxicity.learn_lexicon(docs, train_labels).match(docs))
    return toxicity.classify(
        matched_df, toxicity.select_density_threshold(matched_df, train_labels)
    )

"""Tests for rule statistics against a naive reference, and for both quality models on held-out documents."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import quality_ranking, quality_rules
from tallyhouse.llm.isolation_forest import IsolationForest
from tallyhouse.llm.text_statistics import compute_text_counts
from tallyhouse.llm.words import WORD
from tests.helpers import records, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    make_labels_df,
    prose,
    table,
)


def counted_plainly(text: str) -> tuple[int, ...]:
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Return 400 documents (every fifth one is low quality) and labels for the first 200."""
    rng = Random(2)
    texts = [
        (prose if doc_id % 5 else junk)(rng, rng.randint(60, 400))
        for doc_id in range(400)
    ]
    return documents(spark, texts), make_labels_df(
        spark, [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(200)]
    )


@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "b ", "a\n", "\n", " \r\n", "é#<", "\xa0"])
        ).map("".join),
        max_size=4,
    )
)
def test_text_counts_match_reference_and_respect_document_boundaries(texts):
    counts = compute_text_counts(pa.array(texts, pa.string()))
    assert list(zip(*(counts[name] for name in quality_rules.BASE_COUNTS))) == list(
        map(counted_plainly, texts)
    )


def test_base_rules_fail_just_past_their_thresholds(spark):
    def make_text(num_distinct: int, num_repeated: int) -> str:
        return " ".join([*map(str, range(num_distinct)), *"x" * num_repeated])

    texts = [
        make_text(49, 0),
        make_text(50, 0),
        make_text(25, 25),
        make_text(25, 26),
        *EDGE_CASE_TEXTS,
    ]
    metrics_df = quality_rules.compute_quality_metrics(
        documents(spark, texts).selectExpr("*", "'old' AS n_words", "0 AS statistics")
    )
    classified_df = quality_rules.classify_quality(
        metrics_df, make_labels_df(spark, [])
    )
    expected_failed = [True, False, False, True] + [True] * len(EDGE_CASE_TEXTS)
    expected = [
        (doc_id, *counted_plainly(text or ""), expected_failed[doc_id])
        for doc_id, text in enumerate(texts)
    ]
    assert (
        to_sorted_tuples(
            classified_df, "doc_id", *quality_rules.BASE_COUNTS, "base_failed"
        )
        == expected
    )
    assert classified_df.filter("kept AND base_failed").isEmpty()


def test_anomaly_score_increases_with_distance_from_training_data():
    features = np.column_stack(
        [np.random.default_rng(0).standard_normal(2000), np.zeros(2000)]
    )
    scores = IsolationForest.fit(features, 50, 64, 0).anomaly_scores(
        np.array([[0, 0], [2, 0], [5, 0], [50, 0], [50, 1.0]])
    )
    assert (np.diff(scores) > 0).all()
    assert 0 < scores[0] < 0.5 < scores[-1] < 1


def test_calibrated_isolation_forest_classifies_held_out_documents(corpus):
    docs_df, labels_df = corpus
    predictions = records(
        quality_rules.classify_quality(
            quality_rules.compute_quality_metrics(docs_df), labels_df
        ).filter("doc_id >= 200")
    )
    assert (
        np.mean([row["kept"] == (row["doc_id"] % 5 > 0) for row in predictions]) >= 0.98
    )


def test_minimizing_logistic_loss_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.standard_normal((20_000, 3))
    first_won = rng.random(20_000) < 1 / (1 + np.exp(-differences @ true_weights))
    fitted_weights = quality_ranking.minimize_logistic_loss(
        np.where(first_won[:, None], differences, -differences), 1.0
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


def test_preferences_are_bounded_and_use_every_sampled_document(corpus):
    pairs = to_sorted_tuples(
        quality_ranking.preferences_from_labels(corpus[1], 50, rivals=2),
        "winner",
        "loser",
    )
    winners, losers = map(set, zip(*pairs))
    assert (len(set(pairs)), len(winners), len(losers)) == (100, 50, 40)
    assert all(winner % 5 and not loser % 5 for winner, loser in pairs)


def test_ranker_classifies_held_out_documents_and_supports_quantile_thresholds(
    spark, corpus
):
    docs_df, labels_df = corpus
    ranker = quality_ranking.fit_ranker(
        docs_df, quality_ranking.preferences_from_labels(labels_df)
    )
    ranked_df = ranker.rank(docs_df)
    classified_df = quality_ranking.classify(
        ranked_df, quality_ranking.select_strength_threshold(ranked_df, labels_df)
    )
    assert to_sorted_tuples(classified_df, "doc_id", "predicted") == [
        (doc_id, int(doc_id % 5 > 0)) for doc_id in range(400)
    ]
    median_split_df = quality_ranking.classify(
        ranked_df,
        quality_ranking.select_strength_threshold(
            ranked_df, labels_df, reject_share=0.5
        ),
    )
    assert median_split_df.filter("predicted = 1").count() == pytest.approx(200, abs=5)

    edge_case_df = documents(spark, EDGE_CASE_TEXTS * 2).selectExpr(
        "*", "'old' AS strength", "'old' AS score"
    )
    scores = [
        score
        for _, score in to_sorted_tuples(
            quality_ranking.classify(ranker.rank(edge_case_df), 0.0), "doc_id", "score"
        )
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]


def test_ranker_learns_custom_preferences(spark, corpus):
    pairs = [
        (None, 1),
        (999, 1),
        *((doc_id, doc_id + 1) for doc_id in range(0, 200, 5)),
    ]
    ranked_df = quality_ranking.fit_ranker(
        corpus[0], table(spark, "winner long, loser long", pairs)
    ).rank(corpus[0])
    assert all(
        doc_id % 5 == 0
        for _, doc_id in to_sorted_tuples(ranked_df, "strength", "doc_id")[-80:]
    )


def test_single_class_labels_reject_no_documents(spark, corpus):
    labels_df = make_labels_df(spark, [(1, 1), (2, 1)])
    ranked_df = quality_ranking.fit_ranker(
        corpus[0], quality_ranking.preferences_from_labels(labels_df)
    ).rank(corpus[0])
    classified_df = quality_ranking.classify(
        ranked_df, quality_ranking.select_strength_threshold(ranked_df, labels_df)
    )
    assert classified_df.filter("predicted = 0").isEmpty()

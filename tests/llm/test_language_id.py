"""Test forward-backward inference against brute force, and the tagger on held-out and code-switched texts."""

from itertools import product
from random import Random

import numpy as np
import pytest

from tallyhouse.llm.chains import Chains
from tallyhouse.llm.language_id import TrainingConfig, fit_tagger
from tests.helpers import records, to_sorted_tuples
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    table,
)


@pytest.fixture(scope="module")
def tagger(spark):
    random = Random(3)
    langs = ["aa"] * 600 + ["bb"] * 100 + ["cc"] * 30
    rows = [
        (doc_id, prose(random, 80, lang), lang) for doc_id, lang in enumerate(langs)
    ]
    edge_cases = [
        (None, "no id", "aa"),
        (1, "no language", None),
        (2, None, "dd"),
        (3, "123", "ee"),
    ]
    return fit_tagger(
        table(spark, DOCUMENTS_SCHEMA, rows + edge_cases),
        TrainingConfig(documents_per_language=100),
    )


def test_marginals_and_expected_transitions_match_brute_force():
    random = np.random.default_rng(0)
    lengths = np.array([0, 1, 7, 0, 4])
    emissions = random.standard_normal((12, 3))
    transitions = 3 * random.standard_normal((3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(12), [1, 8]):
        paths = np.array(list(product(range(3), repeat=len(positions))))
        weights = np.exp(
            emissions[positions, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    chains = Chains.infer(emissions, transitions, lengths)
    assert chains.marginals() == pytest.approx(marginals)
    assert chains.expected_transitions() == pytest.approx(transition_counts)


def test_evidence_propagates_across_long_chain():
    emissions = np.zeros((3000, 2))
    emissions[-1, 1] = np.log(9)
    chains = Chains.infer(emissions, 40 * np.eye(2), np.array([3000]))
    assert chains.marginals()[0] == pytest.approx([0.1, 0.9])


def test_classifies_held_out_texts_despite_class_imbalance(spark, tagger):
    random, langs = Random(4), list(SYLLABLES) * 30
    predictions = tagger.identify(
        documents(spark, [prose(random, 12, lang) for lang in langs])
    )
    assert tagger.languages == list(SYLLABLES)
    assert to_sorted_tuples(
        predictions.filter("score > 0.8"), "doc_id", "lang_pred"
    ) == list(enumerate(langs))


def test_detects_exact_code_switch_boundaries_and_scores_full_text(spark, tagger):
    random = Random(5)
    text = " ".join(
        [
            prose(random, 3000, "aa"),
            "-- 42",
            prose(random, 10, "cc"),
            prose(random, 6990, "bb"),
        ]
    )
    (prediction,) = records(tagger.identify(documents(spark, [text])))
    spans = [tuple(span.values()) for span in prediction["spans"]]
    assert spans == [("aa", 0, 2999), ("cc", 3002, 3011), ("bb", 3012, 10001)]
    assert (prediction["lang_pred"], prediction["score"]) == (
        "bb",
        pytest.approx(0.7, abs=0.03),
    )


def test_transitions_infer_language_of_unknown_word_from_context(spark, tagger):
    texts = [
        f"{prose(Random(6), 5, lang)} 汉 {prose(Random(7), 5, lang)}"
        for lang in SYLLABLES
    ]
    assert [
        len(row["spans"]) for row in records(tagger.identify(documents(spark, texts)))
    ] == [1, 1, 1]


def test_only_texts_without_a_letter_are_undetermined(spark, tagger):
    texts = [*EDGE_CASE_TEXTS, "́", "1a"]
    for row in records(
        tagger.identify(documents(spark, texts).selectExpr("*", "'old' AS score"))
    ):
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            row["lang_pred"] != "und",
            0 < row["score"] <= 1,
            bool(row["spans"]),
        ) == (has_letter,) * 3


def test_fit_with_zero_one_or_too_many_languages(spark):
    docs = table(spark, DOCUMENTS_SCHEMA, [(1, "one", "aa"), (2, "two", "bb")])
    assert (
        to_sorted_tuples(fit_tagger(docs.limit(0)).identify(docs), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert (
        to_sorted_tuples(
            fit_tagger(docs.filter("doc_id = 1")).identify(docs), "lang_pred", "score"
        )
        == [("aa", 1.0)] * 2
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_tagger(docs, TrainingConfig(max_languages=1))

"""Tests for text normalization, lexicon matching and lexicon learning. All insults and obfuscations are synthetic."""

from random import Random

import pyarrow as pa
import pytest

from tallyhouse.llm import toxicity
from tallyhouse.llm.folding import normalize_texts
from tallyhouse.llm.toxicity import Lexicon
from tests.helpers import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_labels_df, words

EMPTY_LEXICON = Lexicon({})


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("You 1D10T!!! Really,really", "you idiot really really"),
        ("іdіоt ΜΟRΟΝ ｆｏｏｌ 𝐣𝐞𝐫𝐤", "idiot moron fool jerk"),
        ("id​i­ot $tup!d p@thetic", "idiot stupid pathetic"),
        ("@loser fool$$$ (7357) scum-bag", "loser fool 7357 scum bag"),
        ("Café café ... \n", "café café"),
        ("", ""),
    ],
)
def test_normalizes_obfuscated_text(text, folded):
    assert normalize_texts(pa.array([text, "Plain."])).to_pylist() == [folded, "plain"]


def test_lexicon_handles_whole_words_stems_phrases_and_exceptions(spark):
    weights = {"loser": 1.0, "rat": 0.25, "rat face": 2.0, "grub*": 0.5}
    lexicon = Lexicon(weights, frozenset({"lab rat", "grubby"}))
    cases = {
        "rat rat, RAT": (0.75, 3, ["rat"]),
        "pirate rats closer": (0, 3, []),
        "1oser l0$3r": (2, 2, ["loser"]),
        "you rat\nface": (2, 3, ["rat face"]),
        "lab-rat, you rat": (0.25, 4, ["rat"]),
        "lab rat face": (2, 3, ["rat face"]),
        "grub grubs grubby grubworm": (1, 4, ["grub*"]),
    }
    expected = [
        (text, weight / (word_count + 100), matches)
        for text, (weight, word_count, matches) in sorted(cases.items())
    ]
    assert (
        to_sorted_tuples(
            lexicon.match(documents(spark, cases)), "text", "density", "matches"
        )
        == expected
    )


def test_density_is_length_normalized_and_includes_matches_at_end_of_text(spark):
    texts = [
        "You idiot.",
        "word " * 5000 + "idiot",
        "word " * 5000 + "idiot " * 60,
        "Pond scum is green.",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, texts).selectExpr(
        "*", "'old' AS density", "'old' AS predicted"
    )
    predictions = to_sorted_tuples(
        toxicity.classify(toxicity.ENGLISH_INSULTS.match(docs_df)),
        "doc_id",
        "predicted",
        "score",
    )
    assert [doc_id for doc_id, predicted, _ in predictions if predicted] == [0, 2]
    assert [score for *_, score in predictions[3:]] == [0.0] * (
        1 + len(EDGE_CASE_TEXTS)
    )
    assert EMPTY_LEXICON.match(docs_df).filter("density > 0").isEmpty()


def test_learned_lexicon_classifies_held_out_documents_and_is_robust_to_near_duplicates(
    spark,
):
    rng = Random(8)

    def make_text(is_toxic: bool) -> str:
        tokens = words(rng, rng.randint(80, 300)) + ["zorgan"] * (rng.random() < 0.04)
        if is_toxic:
            tokens += [
                rng.choice(["blerg", f"zorg{word}", f"zorg{word}"])
                for word in words(rng, 6)
            ]
        return " ".join(rng.sample(tokens, len(tokens)))

    texts = [make_text(doc_id % 6 == 0) for doc_id in range(600)]
    texts += [f"{texts[0]} bystander {i}" for i in range(40)]
    docs_df = documents(spark, texts)
    labels_df = make_labels_df(
        spark,
        [
            (doc_id, int(doc_id % 6 == 0 or doc_id >= 600))
            for doc_id in (*range(400), *range(600, 640))
        ],
    )
    lexicon = toxicity.learn_lexicon(docs_df, labels_df, EMPTY_LEXICON)
    assert {"blerg", "zorg*"} <= lexicon.weights.keys()
    assert all(entry.startswith(("blerg", "zorg")) for entry in lexicon.weights)
    assert lexicon.exceptions == {"zorgan"}
    matched_df = lexicon.match(docs_df)
    classified_df = toxicity.classify(
        matched_df, toxicity.select_density_threshold(matched_df, labels_df)
    ).filter("doc_id BETWEEN 400 AND 599")
    assert to_sorted_tuples(classified_df, "doc_id", "predicted") == [
        (doc_id, int(doc_id % 6 == 0)) for doc_id in range(400, 600)
    ]


def test_single_class_labels_fall_back_to_default_lexicon_and_threshold(spark):
    docs_df = documents(spark, ["some words"])
    labels_df = make_labels_df(spark, [(0, 1)])
    assert toxicity.learn_lexicon(docs_df, labels_df) == toxicity.ENGLISH_INSULTS
    assert (
        toxicity.select_density_threshold(EMPTY_LEXICON.match(docs_df), labels_df)
        == toxicity.DEFAULT_THRESHOLD
    )

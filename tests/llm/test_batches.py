"""Tests for the helpers shared by all operators."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.llm.batches import (
    iter_chunk_slices,
    sanitize_text,
    with_computed_columns,
)
from tallyhouse.llm.labels import ScoreDistribution, in_fold, get_valid_labels
from tallyhouse.llm.words import WORD, Words, word_count
from tests.helpers import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_labels_df, table


def test_chunks_stay_under_the_limit_unless_one_item_exceeds_it():
    chunks = iter_chunk_slices(np.array([3, 3, 0, 9, 1, 5, 1]), 6)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


def test_computed_columns_overwrite_existing_columns_and_use_sanitized_text(spark):
    df = spark.sql(
        "VALUES (1, string(x'61ff'), 'old'), (2, NULL, 'old'), (2, 'abc', 'old') AS t(`a.b`, text, n)"
    )
    result = with_computed_columns(
        df,
        sanitize_text(),
        lambda texts: [pc.utf8_length(texts), texts],
        "n long, seen string",
        1,
    )
    assert result.columns == ["a.b", "text", "n", "seen"]
    assert to_sorted_tuples(result, "n", "seen") == [(0, ""), (2, "a�"), (3, "abc")]


@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0ab😀"), max_size=5))
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(texts, pa.string()))
    assert words.counts.tolist() == [len(re.findall(WORD, text)) for text in texts]
    assert words.vocabulary.take(words.codes).to_pylist() == re.findall(
        WORD, " ".join(texts)
    )


def test_spark_word_count_matches_python_regex(spark):
    result = documents(spark, EDGE_CASE_TEXTS).withColumn("words", word_count())
    assert to_sorted_tuples(result, "doc_id", "words") == list(
        enumerate(len(re.findall(WORD, t or "")) for t in EDGE_CASE_TEXTS)
    )


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    ids = [None, -7, *range(20), 2**62]
    result = table(spark, "doc_id long", zip(ids)).withColumn("held", in_fold(4, 2))
    expected = [
        (i, i is not None and zlib.crc32(str(i).encode()) % 4 == 2) for i in ids
    ]
    assert to_sorted_tuples(result, "doc_id", "held") == expected


def test_drops_invalid_duplicate_and_conflicting_labels(spark):
    labels = make_labels_df(
        spark, [(1, 1), (1, 1), (1, None), (2, 0), (2, 1), (3, 7), (None, 1), (4, 0)]
    )
    assert to_sorted_tuples(get_valid_labels(labels, "label"), "doc_id", "label") == [
        (1, 1),
        (4, 0),
    ]


def test_thresholds_include_unlabelled_rows_and_never_split_ties(spark):
    scored_df = table(
        spark,
        "doc_id long, score double",
        enumerate([-99.0, 1.0, 1.0, 1.0, 2.0, 3.0, 7.0, 8.0]),
    )
    distribution = ScoreDistribution.of(
        scored_df,
        col("score"),
        make_labels_df(spark, [(1, 0), (4, 0), (7, 1)]),
        0.0,
        10.0,
    )
    assert [distribution.quantile(q) for q in (0, 0.25, 0.4, 1)] == [
        -0.5,
        0.5,
        1.5,
        8.5,
    ]
    assert (distribution.separating_score(), distribution.separating_share()) == (
        5.0,
        0.75,
    )

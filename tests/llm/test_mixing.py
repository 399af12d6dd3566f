"""Tests for source mixing: target sizes, exponentially tilted sampling rates and rounded copy counts."""

import math
from collections import defaultdict
from random import Random

import pytest

from tallyhouse.llm import mixing
from tallyhouse.llm.mixing import MixConfig, mix_sources, repeat_rows
from tests.helpers import assert_same_rows, records, to_sorted_tuples
from tests.llm.corpus import table

SIZED_DOCUMENTS_SCHEMA = "doc_id long, source string, size long, liking double"


def group_by_source(mixed) -> dict[str | None, list[dict]]:
    rows_by_source = defaultdict(list)
    for row in records(mixed):
        rows_by_source[row["source"]].append(row)
    return rows_by_source


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Return sources needing heavy or light downsampling and uncapped or capped upsampling, with long-tailed sizes."""
    random = Random(1)
    sources = ["A"] * 900 + ["a"] * 350 + ["b"] * 200 + ["é"] * 3 + [None] * 150
    return [
        (doc_id, source, int(random.lognormvariate(4, 1)))
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mixed(spark, corpus):
    return mix_sources(
        table(spark, SIZED_DOCUMENTS_SCHEMA, corpus), (1, 2, 3)
    ).toArrow()


def test_rates_are_exponential_in_size_and_meet_the_targets(mixed, corpus):
    rows_by_source = group_by_source(mixed)
    assert sum(rows[0]["target"] for rows in rows_by_source.values()) == pytest.approx(
        sum(size for *_, size in corpus)
    )
    for rows in rows_by_source.values():
        assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
            rows[0]["target"], rel=1e-5
        )
        tilts = [math.log(row["rate"]) / row["size"] for row in rows if row["rate"] < 3]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_copies_are_rounded_rates_within_half_a_document_of_the_target(mixed):
    for rows in group_by_source(mixed).values():
        assert all(
            math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 3
            for row in rows
        )
        max_rounded_doc_size = max(
            (row["size"] for row in rows if row["rate"] % 1), default=0
        )
        assert (
            abs(sum(row["copies"] * row["size"] for row in rows) - rows[0]["target"])
            <= max_rounded_doc_size / 2
        )


def test_result_is_independent_of_row_order_and_join_strategy(
    spark, corpus, mixed, split_hot_keys, monkeypatch, capsys
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 0)
    result = mix_sources(
        table(spark, SIZED_DOCUMENTS_SCHEMA, corpus[::-1]).repartition(5), (1, 2, 3)
    )
    assert_same_rows(result.drop("rate"), mixed.drop_columns("rate"))
    result.explain()
    assert "Python" not in capsys.readouterr().out


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    # With a budget of 600, "b" is capped first. Its excess then caps the null source; "a" and "c" split the rest 1:3.
    rows = [
        (1, "a", 400),
        (2, "b", 1),
        (3, "c", 138),
        (4, "d", 0),
        (4, "d", None),
        (None, None, 25),
        (None, None, 25),
    ]
    docs = table(
        spark, SIZED_DOCUMENTS_SCHEMA, [*rows, (5, "a", 11), (6, "a", 0)]
    ).selectExpr("*", "'mine' AS key", "'old' AS rate")
    result = mix_sources(docs, (1, 2, 3))
    assert list(
        dict.fromkeys(to_sorted_tuples(result, "source", "source_size", "target"))
    ) == [
        (None, 50, 150.0),
        ("a", 411, 111.75),
        ("b", 1, 3.0),
        ("c", 138, 335.25),
        ("d", 0, 0.0),
    ]
    assert to_sorted_tuples(
        repeat_rows(result).filter("doc_id IN (1, 2, 3, 4, 6)"), "doc_id", "copy", "key"
    ) == [
        (2, 0, "mine"),
        (2, 1, "mine"),
        (2, 2, "mine"),
        (3, 0, "mine"),
        (3, 1, "mine"),
        (6, 0, "mine"),
    ]


def test_named_weights_base_rates_and_entropy_per_word(spark):
    rows = [
        (1, "a", 10, 1.0),
        (2, "a", 30, 0.5),
        (3, "a", 20, None),
        (4, "other", 20, 1.0),
        (5, None, 20, 1.0),
    ]
    config = MixConfig(budget=0.5, max_repeats=2, size_power=0, base_rate="liking")
    result = mix_sources(
        table(spark, SIZED_DOCUMENTS_SCHEMA, rows), {"a": 4, None: 1}, config
    )
    assert [
        rate for _, rate in to_sorted_tuples(result, "doc_id", "rate")
    ] == pytest.approx([1.6, 0.8, 0, 0, 0.5])


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(table(spark, SIZED_DOCUMENTS_SCHEMA, []), (1, 2, 3)).count() == 0

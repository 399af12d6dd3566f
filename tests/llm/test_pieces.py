"""Tests that encoding and decoding of full texts match the SentencePiece library."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import agenda, pieces
from tests.helpers import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table

TEXTS = [
    *EDGE_CASE_TEXTS,
    " ",
    "▁",
    "a▁b  c" + " " * 37,
    "<s> <unk></s> <0x41>",
    "aaaaaaa ======",
    "Hello",
    "Hello",
]


@pytest.fixture(scope="module")
def model() -> pieces.PieceModel:
    return pieces.PieceModel.load()


def test_encode_and_decode_match_library_on_edge_cases(spark, model):
    docs_df = documents(spark, TEXTS).selectExpr("*", "'old' AS ids", "0 AS decoded")
    expected_ids = [model.library.encode(text or "") for text in TEXTS]
    expected = [
        (doc_id, ids, model.library.decode(ids))
        for doc_id, ids in enumerate(expected_ids)
    ]
    assert (
        to_sorted_tuples(
            pieces.encode_and_decode(docs_df, model), "doc_id", "ids", "decoded"
        )
        == expected
    )
    assert (
        to_sorted_tuples(
            pieces.decode(pieces.encode(docs_df, model), model),
            "doc_id",
            "ids",
            "decoded",
        )
        == expected
    )
    assert pieces.encode(docs_df.limit(0), model).count() == 0


@given(st.lists(st.text("the  an=-\n▁é語🦜") | st.text(), min_size=1, max_size=4))
def test_encode_matches_library_on_arbitrary_text(model, texts):
    assert model.encode(pa.array(texts)).to_pylist() == model.library.encode(
        texts, num_threads=1
    )


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2, 35, 132, 153, 229, 243, 259, 261, 28705])),
        min_size=1,
        max_size=4,
    )
)
def test_decode_matches_library_on_control_ids_and_invalid_utf8(model, id_lists):
    assert model.decode(pa.array(id_lists, pa.list_(pa.int32()))) == [
        model.library.decode(ids) for ids in id_lists
    ]


def test_decode_handles_null_and_out_of_vocabulary_ids(spark, model):
    ids_df = table(
        spark, "n int, ids array<int>", [(0, None), (1, [None]), (2, [-1, 32_000])]
    )
    assert to_sorted_tuples(pieces.decode(ids_df, model), "n", "decoded") == [
        (0, ""),
        (1, " ⁇ "),
        (2, " ⁇  ⁇ "),
    ]


def test_incorrect_merge_anywhere_in_batch_raises_library_mismatch(monkeypatch, model):
    monkeypatch.setattr(
        agenda.MergeRules, "merge", lambda self, symbols, lengths: (symbols, lengths)
    )
    with pytest.raises(pieces.LibraryMismatch, match="hello"):
        model.encode(pa.array(["", "hello"]))


@pytest.mark.parametrize("longest_scanned", [0, 1000], ids=["heap", "scan"])
def test_heap_and_scan_merge_strategies_match_library(
    monkeypatch, model, longest_scanned
):
    monkeypatch.setattr(agenda, "_LONGEST_SCANNED", longest_scanned)
    texts = [
        "".join(Random(size).choices("aaetnsh= 🦜", k=size)) for size in range(300)
    ]
    assert model.encode(pa.array(texts)).to_pylist() == model.library.encode(
        texts, num_threads=1
    )


@given(
    st.lists(st.lists(st.text("the a▁é🦜"), min_size=1, max_size=3), max_size=6),
    st.sampled_from([0, 100, 10_000]),
)
def test_segment_cache_does_not_change_token_ids_at_any_capacity(
    model, batches, max_bytes
):
    cache = pieces.SegmentCache(max_bytes)
    for texts in batches:
        assert model.encode(pa.array(texts), cache).to_pylist() == model.library.encode(
            texts, num_threads=1
        )


def test_segment_is_recomputed_only_if_it_did_not_fit_in_cache():
    cache = pieces.SegmentCache(200)
    cache_misses = []
    oversized_segment = "x" * 200

    def fake_encode(segments: pa.Array) -> pa.ListArray:
        cache_misses.append(segments.to_pylist())
        return pa.array(
            [[len(segment)] for segment in cache_misses[-1]], pa.list_(pa.int32())
        )

    for segments in (
        ["a", "bb"],
        ["ccc", "a"],
        [oversized_segment, "bb"],
        ["ccc", oversized_segment],
    ):
        ids = cache.ids_of(pa.array(segments, pa.large_string()), fake_encode)
        assert ids.to_pylist() == [[len(segment)] for segment in segments]
    assert cache_misses == [
        ["a", "bb"],
        ["ccc"],
        [oversized_segment],
        [oversized_segment],
    ]

"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tallyhouse.llm import jaccard_tiles
from tallyhouse.llm.jaccard_join import JaccardJoin, JoinConfig
from tallyhouse.llm.jaccard_tiles import TileConfig
from tallyhouse.llm.minhash import Banding, ShingleConfig
from tallyhouse.llm.words import WORD
from tests.helpers import assert_same_rows, to_sorted_tuples
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, documents, table, words

SMALL_TILES = TileConfig(block_texts=4, block_ngrams=1_000, crowded_blocks=3)


def find_similar_pairs(texts: list[str | None]) -> dict[tuple[int, int], float]:
    def extract_ngrams(text: str | None) -> set[tuple]:
        tokens = re.findall(WORD, (text or "").lower())
        return {
            tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))
        }

    ngram_sets = list(map(extract_ngrams, texts))
    scores = {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(ngram_sets), 2)
    }
    return {pair: score for pair, score in scores.items() if score >= 0.8}


def classes(texts: list[str | None]) -> list[tuple[int, int, int]]:
    pairs, class_ids = find_similar_pairs(texts), list(range(len(texts)))
    for pair in pairs:
        min_id, max_id = sorted(class_ids[doc_id] for doc_id in pair)
        class_ids = [
            min_id if class_id == max_id else class_id for class_id in class_ids
        ]
    return [
        (doc_id, class_id, sum(doc_id in pair for pair in pairs))
        for doc_id, class_id in enumerate(class_ids)
    ]


def replace_random_words(random: Random, original: list[str], num_edits: int) -> str:
    positions = random.sample(range(len(original)), num_edits)
    return " ".join(
        f"x{random.random()}" if i in positions else word
        for i, word in enumerate(original)
    )


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    random = Random(9)
    original = words(random, 200)
    chain = words(random, 400)
    passage = words(random, 100)
    short = list("abcdefghi")
    corpus = [
        *(
            replace_random_words(random, original, random.choice([0, 1, 1, 2, 3, 5]))
            for _ in range(60)
        ),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 9)),
        *(" ".join(passage + words(random, 30)) for _ in range(40)),
        *(" ".join(words(random, 40)) for _ in range(20)),
        # Texts with five, four and three n-grams. The similarity of the first two equals the threshold.
        *(" ".join(short[:length]) for length in (9, 8, 7)),
        "A  b\nc",
        "a b c",
        "c b a",
        *EDGE_CASE_TEXTS,
    ]
    return random.sample(corpus, len(corpus))


def test_classes_links_and_pairs_match_brute_force(spark, texts):
    join = JaccardJoin(documents(spark, texts))
    assert to_sorted_tuples(join.classes(), "doc_id", "class_id", "n_links") == classes(
        texts
    )
    representative_ids = [
        [other or "" for other in texts].index(text or "") for text in texts
    ]
    assert to_sorted_tuples(
        join.representatives(), "doc_id", "representative_id"
    ) == list(enumerate(representative_ids))
    expected = [
        (*pair, score)
        for pair, score in find_similar_pairs(texts).items()
        if set(pair) <= set(representative_ids)
    ]
    assert to_sorted_tuples(join.pairs(), "left_id", "right_id", "jaccard") == expected


def test_small_tiles_pruning_and_salting_preserve_results(spark, texts, split_hot_keys):
    join = JaccardJoin(documents(spark, texts), JoinConfig(tiles=SMALL_TILES))
    assert to_sorted_tuples(join.classes(), "doc_id", "class_id", "n_links") == classes(
        texts
    )


def test_near_duplicate_cluster_and_shared_passage_produce_few_tile_rows(
    spark, monkeypatch
):
    random = Random(10)
    original = words(random, 400)
    passage = words(random, 100)
    texts = [replace_random_words(random, original, 1) for _ in range(300)]
    texts += [" ".join(passage + words(random, 30)) for _ in range(300)]
    tile_row_counts = []
    original_tiles = jaccard_tiles._tiles

    def spy_on_tiles(df):
        tile_row_counts.append(
            original_tiles(df).count().groupBy().sum("count").first()[0]
        )
        return original_tiles(df)

    monkeypatch.setattr(jaccard_tiles, "_tiles", spy_on_tiles)
    result = JaccardJoin(
        documents(spark, texts), JoinConfig(tiles=SMALL_TILES)
    ).classes()
    assert to_sorted_tuples(result, "doc_id", "class_id", "n_links") == [
        (doc_id, 0, 299) if doc_id < 300 else (doc_id, doc_id, 0)
        for doc_id in range(600)
    ]
    assert tile_row_counts[0] < 2 * len(texts)


def test_deduplication_keeps_one_full_row_per_class(spark, split_hot_keys):
    long_text = " ".join(words(Random(11), 100))
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (None, long_text),
        (7, "twice"),
        (7, "twice"),
        (7, "same id"),
        (None, "no id"),
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, [*rows, (9, None), (8, "")]).selectExpr(
        "*", "1 AS node", "2 AS row", "3 AS `a.b`"
    )
    assert_same_rows(
        JaccardJoin(docs).one_per_class(),
        docs.filter("doc_id IN (3, 7, 8) OR text = 'no id'").distinct(),
    )


def test_selects_strictest_banding_that_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.9999, 192)
    assert banding == Banding(bands=31, rows=6)
    assert (
        banding.recall(0.8)
        >= 0.9999
        > max(Banding(30, 6).recall(0.8), Banding(192 // 7, 7).recall(0.8))
    )
    with pytest.raises(ValueError, match="cannot give"):
        Banding.for_recall(0.1, 0.9999, 8)


def test_band_collision_rate_matches_theory(spark):
    random = Random(12)
    originals = [words(random, 104) for _ in range(300)]
    texts = [
        " ".join(original[:length]) for original in originals for length in (104, 84)
    ]
    banded_df = Banding(31, 6).with_buckets(documents(spark, texts), ShingleConfig())
    buckets = np.array(
        [row for _, row in to_sorted_tuples(banded_df, "doc_id", "buckets")]
    )
    collision_counts = (buckets[::2] == buckets[1::2]).sum(axis=1)
    assert collision_counts.mean() == pytest.approx(31 * 0.8**6, rel=0.05)
    assert collision_counts.var() == pytest.approx(31 * 0.8**6 * (1 - 0.8**6), rel=0.25)

"""Tests for the built-in corpus queries on sample and empty tables, and for the pipeline on synthetic cases."""

import hashlib
import inspect
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from html import unescape
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm import queries, queries_sql, recipes
from tallyhouse.llm.labels import in_fold
from tallyhouse.llm.pieces import PieceModel
from tests.helpers import assert_same_rows, read_rows, records, run_sql
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, junk, prose, table
from tests.llm.test_jaccard_join import classes
from tests.llm.test_neighbours import brute_force_knn

TABLES = ("documents", "labels", "pages", "embeddings")
QUERIES = [
    func
    for _, func in inspect.getmembers(queries, inspect.isfunction)
    if func.__module__ == queries.__name__
]


def run_all_queries(spark, data_dir: str) -> dict:
    """Run the queries and the pipeline concurrently, since small inputs leave most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        all_queries = [corpus_pipeline.run, *QUERIES]
        return {
            query: pool.submit(lambda query=query: query(spark, data_dir).toArrow())
            for query in all_queries
        }


@pytest.fixture(scope="module")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def results(spark, sample_dir) -> dict:
    return run_all_queries(spark, sample_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.source_mix, queries_sql.SOURCE_SIZES),
        (queries.archive_round_trip, queries_sql.ARCHIVE_RECORDS),
        (queries.rule_verdicts, queries_sql.BASE_RULE_COUNTS),
    ],
    ids=["sizes", "records", "rules"],
)
def test_exact_columns_match_reference_sql(results, sample_dir, query, sql):
    expected = run_sql(sample_dir, sql, TABLES)
    assert_same_rows(results[query].result().select(expected.column_names), expected)


def test_token_digests_match_sentencepiece(results, sample_dir):
    tokenizer = PieceModel.load().library
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids := tokenizer.encode(doc["text"])),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                tokenizer.decode(ids).encode()
            ).hexdigest(),
        }
        for doc in read_rows(sample_dir, "documents")
    ]
    assert_same_rows(results[queries.piece_round_trip].result(), expected)


@pytest.mark.parametrize(
    ("query", "truths", "truth", "prediction"),
    [
        (queries.quality_scores, "labels", "quality", "predicted"),
        (queries.toxicity_scores, "labels", "toxic", "predicted"),
        (queries.document_languages, "documents", "lang", "lang_pred"),
    ],
)
def test_model_accuracy_on_held_out_documents(
    results, sample_dir, query, truths, truth, prediction
):
    ground_truth = {row["doc_id"]: row[truth] for row in read_rows(sample_dir, truths)}
    held_out = [
        row
        for row in records(results[query].result())
        if row["held_out"] and row["doc_id"] in ground_truth
    ]
    assert (
        np.mean([row[prediction] == ground_truth[row["doc_id"]] for row in held_out])
        >= 0.95
    )


def test_extracted_page_text_matches_article_element(results, sample_dir):
    texts = {
        row["page_id"]: row["text"]
        for row in records(results[queries.page_texts].result())
    }
    for page in read_rows(sample_dir, "pages"):
        article = re.search("(?s)<article>.*</article>", page["html"])[0]
        assert texts[page["page_id"]] == " ".join(
            unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_near_duplicate_classes_and_neighbours_against_brute_force(results, sample_dir):
    actual = sorted(
        tuple(row.values())
        for row in records(results[queries.near_duplicate_classes].result())
    )
    assert actual == classes(
        [doc["text"] for doc in read_rows(sample_dir, "documents")]
    )

    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(sample_dir, "embeddings")
    }
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(
            vectors, (n for n in vectors if n % 20 == 0), 20
        )
    }
    actual = {
        (row["query_id"], row["vec_id"])
        for row in records(results[queries.embedding_neighbours].result())
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_pipeline_outputs_tokens_of_filtered_deduplicated_documents(
    results, sample_dir
):
    texts = [doc["text"] for doc in read_rows(sample_dir, "documents")]
    tokenizer = PieceModel.load().library
    rows = records(results[corpus_pipeline.run].result())
    assert all(row["ids"] == tokenizer.encode(texts[row["doc_id"]]) for row in rows)
    copy_counts = Counter(row["doc_id"] for row in rows)
    assert set(copy_counts.values()) == {1, 2, 3}
    assert len(
        {class_id for doc_id, class_id, _ in classes(texts) if doc_id in copy_counts}
    ) == len(copy_counts)
    excluded_ids = {
        row["doc_id"]
        for row in read_rows(sample_dir, "labels")
        if row["toxic"] or not row["quality"]
    }
    assert excluded_ids.isdisjoint(copy_counts)


def test_empty_tables_return_empty_results_with_same_schema(
    spark, results, sample_dir, tmp_path
):
    for name in TABLES:
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    for query, future in run_all_queries(spark, str(tmp_path)).items():
        assert (len(future.result()), future.result().schema) == (
            0,
            results[query].result().schema,
        )


@pytest.mark.parametrize(
    ("score", "column", "holdout"),
    [
        (recipes.score_quality, "quality", recipes.QUALITY_HOLDOUT),
        (recipes.score_toxicity, "toxic", recipes.TOXICITY_HOLDOUT),
    ],
)
def test_held_out_labels_languages_and_sources_do_not_leak_into_scores(
    spark, results, sample_dir, score, column, holdout
):
    docs_df = recipes.load(spark, sample_dir, "documents")
    labels_df = recipes.load(spark, sample_dir, "labels")
    flipped_labels_df = labels_df.withColumn(
        column, (in_fold(*holdout) != labels_df[column].cast("boolean")).cast("int")
    )
    query = queries.quality_scores if column == "quality" else queries.toxicity_scores
    scored_df = score(
        docs_df.select("doc_id", "text").repartition(3), flipped_labels_df
    ).select("doc_id", "score")
    assert_same_rows(scored_df, results[query].result().select(["doc_id", "score"]))


def test_each_stage_handles_synthetic_cases_and_preserves_columns(spark, tmp_path):
    rng = Random(13)
    texts = [
        prose(rng, 150) if doc_id >= 20 else junk(rng, 150) for doc_id in range(120)
    ]
    # Inject synthetic insults, then an exact duplicate and a near-duplicate.
    texts[20:30] = [f"{text} You idiot, you m0ron." for text in texts[20:30]]
    texts[31:33] = [texts[30], f"{texts[30]} Ka."]
    rows = [
        (doc_id, text, None, [None, "a", "b"][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[40], *((None, text) for text in EDGE_CASE_TEXTS)]
    conflicting_columns = ("score", "predicted", "size", "copies", "document", "ids")
    docs_df = table(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", *(f"'mine' AS {name}" for name in conflicting_columns)
    )
    labels = [
        (doc_id, int(doc_id >= 20), int(20 <= doc_id < 30))
        for doc_id in range(0, 120, 2)
    ]
    table(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    with ThreadPoolExecutor(5) as pool:
        outputs = list(
            pool.map(
                lambda stage: records(stage[1](spark, docs_df, str(tmp_path))),
                corpus_pipeline.STAGES,
            )
        )
    *doc_outputs, tokenized_rows = outputs
    input_rows = records(docs_df)
    assert all(row in input_rows for output in doc_outputs for row in output)
    ids_by_stage = (
        [row["doc_id"] for row in output if row["doc_id"] is not None]
        for output in doc_outputs
    )
    high_quality_ids, non_toxic_ids, deduplicated_ids, resampled_ids = map(
        sorted, ids_by_stage
    )
    assert high_quality_ids == sorted([*range(20, 120), 40])
    assert non_toxic_ids == sorted([*range(20), *range(30, 120), 40])
    assert deduplicated_ids == [*range(31), *range(33, 120)]
    # A very long text makes the null source the largest, so "a" is upsampled and "b" is capped at the repeat limit.
    assert {
        resampled_ids.count(doc_id) for doc_id in range(1, 120, 3) if doc_id != 40
    } == {1, 2}
    assert {resampled_ids.count(doc_id) for doc_id in range(2, 120, 3)} == {3}
    assert len(tokenized_rows) == len(input_rows)

"""Predefined queries that run each operator on a full table in a data directory and return compact results."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import pieces, quality_rules, recipes, warc
from tallyhouse.llm.jaccard_join import JaccardJoin
from tallyhouse.llm.labels import in_fold, get_valid_labels
from tallyhouse.llm.language_id import fit_tagger
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.neighbours import nearest_neighbours
from tallyhouse.llm.recipes import load
from tallyhouse.llm.vector_index import build_index
from tallyhouse.llm.words import word_count
from tallyhouse.runtime import new_scratch_path, spool

# Placeholder: WARC records require a capture timestamp, but the pages table has none.
_CAPTURED_AT = datetime(1970, 1, 1, tzinfo=UTC)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    tokenized_df = pieces.encode_and_decode(
        load(spark, data_dir, "documents"), pieces.PieceModel.load()
    )
    return tokenized_df.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to new WARC archives with deduplicated payloads, then read the records back."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(load(spark, data_dir, "pages"), archive_dir, _CAPTURED_AT)
    return warc.read_archives(spark, archive_dir).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "ifnull(record_type, raise_error(archive || ' was damaged at byte ' || offset)) AS record_type",
        "refers_to",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix with source weights 1, 2 and 3."""
    word_counts_df = load(spark, data_dir, "documents").select(
        "doc_id", "source", word_count().alias("size")
    )
    mixed_df = mix_sources(spool(word_counts_df, "word-counts"), recipes.SOURCE_WEIGHTS)
    return mixed_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "source"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a pairwise ranker and flag whether its label was held out from training."""
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels")
    scored_df = recipes.score_quality(
        docs, labels, lambda df: spool(df.select("doc_id", "strength"), "strengths")
    )
    return scored_df.select(
        "doc_id",
        in_fold(*recipes.QUALITY_HOLDOUT).alias("held_out"),
        "score",
        "predicted",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language with a word-level tagger and flag those held out from training."""
    docs = load(spark, data_dir, "documents")
    is_held_out = in_fold(*recipes.LANGUAGE_HOLDOUT)
    tagged_df = fit_tagger(docs.filter(~is_held_out)).identify(docs)
    return tagged_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted_df = extract_main_text(load(spark, data_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts and whether it passes both the base rules and the isolation forest."""
    base_cols = ["doc_id", *quality_rules.BASE_COUNTS, "base_failed"]
    metrics_df = quality_rules.compute_quality_metrics(
        load(spark, data_dir, "documents")
    ).select(*base_cols, "statistics")
    labels = get_valid_labels(
        load(spark, data_dir, "labels").filter(~in_fold(*recipes.QUALITY_HOLDOUT)),
        "quality",
    )
    return quality_rules.classify_quality(
        spool(metrics_df, "rule-statistics"), labels
    ).select(*base_cols, "kept", "anomaly")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a weighted lexicon and flag whether its label was held out from training."""
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels")
    scored_df = recipes.score_toxicity(
        docs, labels, lambda df: spool(df.select("doc_id", "density"), "densities")
    )
    return scored_df.select(
        "doc_id",
        in_fold(*recipes.TOXICITY_HOLDOUT).alias("held_out"),
        "score",
        "predicted",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at word 5-gram Jaccard similarity >= 0.8."""
    return JaccardJoin(load(spark, data_dir, "documents")).classes()


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 inner-product neighbours of each vector whose id is a multiple of 20."""
    embeddings = load(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), 20
    )

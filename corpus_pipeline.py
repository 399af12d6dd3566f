"""Turn raw documents into training tokens: filter by quality and toxicity, deduplicate, mix sources, tokenize.

Each stage takes the session, the previous stage's output, and the data directory, which contains the `labels`
table. Its output is materialized as Parquet in the shared directory before the next stage starts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tallyhouse.llm import pieces, recipes
from tallyhouse.llm.jaccard_join import JaccardJoin
from tallyhouse.llm.mixing import mix_sources, repeat_rows
from tallyhouse.llm.words import word_count
from tallyhouse.runtime import spool


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents accepted by the pairwise ranker. All are kept unless the labels cover both classes."""
    scored = recipes.score_quality(
        _pack_documents(docs), recipes.load(spark, sf_dir, "labels")
    )
    return scored.filter("predicted = 1").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the lexicon flags as toxic. Null and empty texts are kept."""
    scored = recipes.score_toxicity(
        _pack_documents(docs), recipes.load(spark, sf_dir, "labels")
    )
    return scored.filter("predicted = 0").select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each cluster of exact and near duplicates. Texts with no words are one cluster."""
    return JaccardJoin(docs).one_per_class()


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so every source, including null, gets its target share of words."""
    docs_with_size = _pack_documents(docs).withColumn("size", word_count())
    return repeat_rows(mix_sources(docs_with_size, recipes.SOURCE_WEIGHTS)).select(
        "document.*"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `source`, `n_tokens` and `ids` for each input row. A null text has no tokens."""
    encoded = pieces.encode(docs, pieces.PieceModel.load())
    return encoded.selectExpr(
        "doc_id", "source", "bigint(size(ids)) AS n_tokens", "ids"
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a data directory."""
    docs = recipes.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = spool(stage(spark, docs, sf_dir), name)
    return docs


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Pack each row into a `document` struct so columns added by an operator cannot overwrite the originals."""
    return docs.select("doc_id", "text", "source", struct("*").alias("document"))

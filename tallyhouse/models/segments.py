"""Cluster chats by their spending categories."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, lit, when

from tallyhouse.operators.finance.spending import normalize_category
from tallyhouse.runtime import materialize

_CHATS_PER_TASK = 250_000
_MIN_TASKS = 8


def category_shares(
    ledger: DataFrame, num_categories: int = 10, min_transactions: int = 10
) -> DataFrame:
    """Compute transaction `shares` in the overall top categories for each chat with at least `min_transactions`."""
    chat_counts = materialize(
        ledger.groupBy("chat_id", normalize_category()).agg(count("*").alias("uses"))
    )
    global_counts = chat_counts.groupBy("category").agg(F.sum("uses").alias("uses"))
    top_categories = [
        row.category
        for row in global_counts.orderBy(desc("uses"), "category").take(num_categories)
    ]
    shares = [
        F.sum(when(col("category") == name, col("uses")).otherwise(0)) / F.sum("uses")
        for name in top_categories
    ]
    chats = chat_counts.groupBy("chat_id").agg(
        F.sum("uses").alias("transactions"),
        array(*shares).cast("array<double>").alias("shares"),
    )
    return chats.filter(col("transactions") >= min_transactions)


def segment_chats(chats: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Assign each chat a `segment` by running k-means on `shares`.

    k-means samples its initial centroids per partition, so rows are repartitioned and sorted by
    `chat_id` to make the clustering independent of the input partitioning.
    """
    chats = materialize(chats)
    chat_count = chats.count()
    if chat_count == 0:
        return chats.withColumn("segment", lit(0))
    features_df = chats.withColumn("features", array_to_vector("shares"))
    train_df = features_df.repartition(
        max(_MIN_TASKS, chat_count // _CHATS_PER_TASK), "chat_id"
    ).sortWithinPartitions("chat_id")
    model = KMeans(
        predictionCol="segment", k=num_segments, seed=seed, solver="row"
    ).fit(train_df)
    return model.transform(features_df).drop("features")

"""Map misspelled expense categories to a canonical spelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, inline, length

from tallyhouse.operators.scale.graphs import connected_components
from tallyhouse.operators.scale.skew import salted_join
from tallyhouse.runtime import materialize

# All splits of the category into `head + gap + tail`, where the gap is at most one character.
_EDIT_KEYS_EXPR = """
    flatten(transform(sequence(0, length(category)), cut -> transform(
        sequence(0, int(cut < length(category))),
        gap -> struct(left(category, cut) AS head, substr(category, cut + gap + 1) AS tail))))
"""


def group_spelling_variants(
    counts: DataFrame, min_length: int = 5, max_length: int = 40
) -> DataFrame:
    """Cluster categories connected by chains of single-character edits under their most frequent spelling.

    `counts` holds `transactions` per `category`. Categories that are short, very long or contain
    digits are not clustered, since one edit usually changes their meaning.
    """
    counts = materialize(counts)
    eligible = counts.filter(
        length("category").between(min_length, max_length)
        & ~col("category").rlike("[0-9]")
    )
    components = connected_components(
        _build_single_edit_edges(eligible)
    ).withColumnRenamed("node", "category")
    members = counts.join(components, "category", "left").withColumn(
        "root", coalesce("root", "category")
    )
    clusters = members.groupBy("root").agg(
        expr("min(struct(-transactions, category)).category AS canonical"),
        count("*").alias("spellings"),
        F.sum("transactions").alias("group_transactions"),
    )
    return salted_join(members, clusters, ["root"]).drop("root")


def _build_single_edit_edges(categories: DataFrame) -> DataFrame:
    """Build edges that yield the same connected components as all pairs at edit distance one.

    Categories sharing a (head, tail) key are within one edit of each other, and every such pair
    shares a key. Linking each to the minimum category for its key avoids generating all pairs.
    """
    edit_keys = categories.select("category", inline(expr(_EDIT_KEYS_EXPR)))
    representatives = edit_keys.groupBy("head", "tail").agg(
        F.min("category").alias("b"), count("*").alias("words")
    )
    return edit_keys.join(
        representatives.filter("words > 1"), ["head", "tail"]
    ).selectExpr("category AS a", "b")

"""Jaccard similarity self-join of documents on their word n-grams, using MinHash LSH.

1. Identical texts are deduplicated into one node, so exact duplicates add no further cost.
2. Nodes are shuffled by band hash. Nodes that share an LSH bucket are candidates.
3. Each node is assigned to a group based on its largest bucket, so similar texts usually share a group. A node is
   replicated once to each group in which it has a candidate (a "visit"), however many bands and candidates match.
4. `jaccard_tiles` verifies the visits against full n-gram sets. No bucket is capped or sampled.

Null, empty and blank texts match each other and nothing else. Every row is treated as a separate document, even if
its id is null or duplicated.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    sha2,
    size,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tallyhouse.llm.batches import sanitize_text
from tallyhouse.llm.jaccard_tiles import (
    TileConfig,
    count_similar_pairs,
    find_similar_pairs,
)
from tallyhouse.llm.minhash import Banding, ShingleConfig
from tallyhouse.operators.scale.graphs import connected_components
from tallyhouse.operators.scale.skew import find_hot_keys, salted_join
from tallyhouse.runtime import spool


@dataclass(frozen=True)
class JoinConfig:
    """Join settings. Documents are linked when their Jaccard similarity is at least `similarity`.

    LSH bands and rows are chosen, within `max_hashes`, so that a pair exactly at the threshold is found with
    probability `recall`. More similar pairs are missed far less often, and there are no false positives.
    """

    similarity: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    shingling: ShingleConfig = ShingleConfig()
    tiles: TileConfig = TileConfig()


class JaccardJoin:
    """Similarity self-join of `docs`. Candidates are materialized on construction and verified by the methods."""

    def __init__(self, docs: DataFrame, config: JoinConfig = JoinConfig()):
        self._docs, self._rules = docs, config
        banding = Banding.for_recall(
            config.similarity, config.recall, config.max_hashes
        )
        texts = docs.select(col("doc_id").cast("long"), _text_hash(), "text")
        self._members = spool(
            banding.with_buckets(texts, config.shingling).drop("text"),
            "document-buckets",
        )
        by_text = self._members.groupBy("node", "buckets")
        self._nodes = spool(
            by_text.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies")),
            "text-buckets",
        )
        candidates = _assign_candidate_groups(self._nodes).join(
            self._nodes.drop("buckets"), "node"
        )
        candidates = spool(
            candidates.select("*", _salted_join_key("node")), "candidates"
        )
        candidate_texts = (
            self._without_floods(texts)
            .join(candidates, "row_key")
            .dropDuplicates(["row_key"])
        )
        sets = (
            config.shingling.with_ngrams(candidate_texts)
            .withColumn("size", size("ngrams"))
            .drop("row_key", "text")
        )
        self._visits = (
            spool(sets, "ngram-sets")
            .withColumn("partner", explode("partners"))
            .drop("partners")
        )

    def classes(self) -> DataFrame:
        """Return one row per document with `doc_id`, `class_id` and `n_links`.

        `n_links` counts the other documents that are similar to it, including exact duplicates. A class is a
        connected component of the similarity graph, identified by its smallest `doc_id`.
        """
        linked = (
            self._classified_nodes()
            .filter("n_links > 0")
            .select("node", "copies", "class_id", "n_links")
        )
        linked = spool(linked, "text-classes")
        hot_keys = find_hot_keys(linked, ["node"], col("copies"))
        classified = salted_join(
            self._members.drop("buckets"), linked, ["node"], "left", hot_keys
        )
        return classified.selectExpr(
            "doc_id",
            "ifnull(class_id, doc_id) AS class_id",
            "ifnull(n_links, 0) AS n_links",
        )

    def one_per_class(self) -> DataFrame:
        """Return the input row with the smallest `doc_id` per class. Ties on id and text are broken arbitrarily."""
        leader_keys = spool(
            self._classified_nodes().filter("leads").select(_salted_join_key("node")),
            "class-leaders",
        )
        rows = self._docs.select(
            _salted_join_key(_text_hash()), struct("*").alias("row")
        ).dropDuplicates(["row_key"])
        return rows.join(leader_keys, "row_key", "left_semi").select("row.*")

    def pairs(self) -> DataFrame:
        """Return similar pairs of distinct texts: their representatives' `left_id` and `right_id`, and `jaccard`."""
        return find_similar_pairs(
            self._visits, self._rules.similarity, self._rules.tiles
        )

    def representatives(self) -> DataFrame:
        """Return each document's `doc_id` and its `representative_id`, the smallest id with the same text."""
        representative_ids = self._nodes.selectExpr(
            "node", "doc_id AS representative_id"
        )
        return salted_join(
            self._members.drop("buckets"), representative_ids, ["node"]
        ).drop("node")

    def _without_floods(self, texts: DataFrame) -> DataFrame:
        """Return `row_key` and `text`, deduplicating hot keys (same id and text) map-side before any shuffle."""
        keyed = texts.select(_salted_join_key("node"), "text")
        hot = find_hot_keys(self._members.select(_salted_join_key("node")), ["row_key"])
        return (
            keyed.filter(~hot.holds_row()).union(
                keyed.filter(hot.holds_row()).distinct()
            )
            if hot
            else keyed
        )

    def _classified_nodes(self) -> DataFrame:
        """Add `class_id`, `n_links` and `leads` (whether the node represents its class) to each node."""
        edges = spool(
            count_similar_pairs(
                self._visits, self._rules.similarity, self._rules.tiles
            ),
            "links",
        )
        roots = connected_components(edges.selectExpr("node AS a", "peer AS b"))
        linked = (
            edges.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(roots, "node", "left")
        )
        linked = linked.join(self._nodes.select("node", "doc_id"), "node")
        linked = spool(
            linked.withColumn("root", coalesce("root", "node")), "linked-texts"
        )
        leaders = linked.groupBy("root").agg(
            expr("min(struct(doc_id IS NULL AS unnamed, doc_id, node)) AS leader")
        )
        linked = salted_join(linked.drop("doc_id"), spool(leaders, "leaders"), ["root"])
        return self._nodes.join(linked, "node", "left").withColumns(
            {
                "class_id": expr("ifnull(leader.doc_id, doc_id)"),
                "n_links": expr("copies - 1 + ifnull(links, 0)"),
                "leads": expr("ifnull(leader.node = node, true)"),
            }
        )


def _text_hash() -> Column:
    """Return the text's SHA-256 truncated to 128 bits, enough to make collisions negligible."""
    return unhex(substring(sha2(sanitize_text(), 256), 1, 32)).alias("node")


def _salted_join_key(node: Column | str) -> Column:
    """Salt the text hash with `doc_id` so that joins spread duplicates of a text across tasks."""
    return concat(node, expr("binary(ifnull(string(doc_id), ''))")).alias("row_key")


def _assign_candidate_groups(nodes: DataFrame) -> DataFrame:
    """For each node with a candidate, return its own group (`home`) and its candidates' groups (`partners`).

    A bucket's members have home buckets at least as large as that bucket, and large buckets are rare. The number of
    groups per bucket is therefore bounded by the square root of the total membership count, and is small in practice.
    """
    memberships = nodes.select("node", explode("buckets").alias("bucket"))
    # Buckets with mostly the same members are likely to share a minimum hash, and so form a single group.
    shared = memberships.groupBy("bucket").agg(
        count("*").alias("members"), F.min(xxhash64("node")).alias("name")
    )
    shared = spool(shared.filter("members > 1"), "shared-buckets")
    hot_keys = find_hot_keys(shared, ["bucket"], col("members"))
    home = F.max(struct("members", "name")).over(Window.partitionBy("node"))["name"]
    assigned = salted_join(memberships, shared, ["bucket"], hot=hot_keys).select(
        "node", "bucket", home.alias("home")
    )
    assigned = spool(assigned, "bucket-members")
    bucket_groups = spool(
        assigned.groupBy("bucket").agg(collect_set("home").alias("groups")),
        "bucket-groups",
    )
    node_groups = salted_join(assigned, bucket_groups, ["bucket"], hot=hot_keys)
    return node_groups.groupBy("node", "home").agg(
        expr("array_distinct(flatten(collect_set(groups))) AS partners")
    )

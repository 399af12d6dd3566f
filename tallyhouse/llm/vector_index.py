"""An inverted file (IVF) index: vectors are normalized, randomly rotated and assigned to their nearest centroid."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, size, xxhash64

from tallyhouse.llm.batches import (
    list_array_to_matrix,
    matrix_to_list_array,
    with_computed_columns,
)
from tallyhouse.llm.labels import bounded_sample
from tallyhouse.operators.scale.ordered import top_n_per_group
from tallyhouse.runtime import spool

MAX_TRAINING_COMPONENTS = 1 << 23

_KMEANS_STEPS = 10
_MIN_TRAINING_ROWS_PER_LIST = 16
_PRODUCTS_PER_CHUNK = 1 << 22


@dataclass(frozen=True)
class Quantizer:
    """A coarse quantizer: an orthogonal `rotation` and the inverted lists' unit `centroids` in the rotated space."""

    rotation: np.ndarray
    centroids: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_lists: int, seed: int) -> "Quantizer":
        """Fit spherical k-means, initialized from the first rows of `sample`, which must be in random order."""
        dimensions = sample.shape[1]
        rotation = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((dimensions, dimensions))
        )[0]
        unit_vectors, _ = _normalize_and_rotate(
            sample if len(sample) else np.ones((1, dimensions)), rotation
        )
        quantizer = cls(rotation, unit_vectors[:num_lists].copy())
        for _ in range(_KMEANS_STEPS):
            cluster_sums = np.zeros_like(quantizer.centroids)
            for chunk in np.array_split(
                unit_vectors, math.ceil(unit_vectors.size / quantizer.chunk_size)
            ):
                np.add.at(cluster_sums, quantizer.nearest_lists(chunk), chunk)
            norms = np.linalg.norm(cluster_sums, axis=1, keepdims=True)
            np.divide(cluster_sums, norms, out=quantizer.centroids, where=norms > 0)
        return quantizer

    @property
    def dimensions(self) -> int:
        return len(self.rotation)

    @property
    def chunk_size(self) -> int:
        """The maximum number of vector components to compare against all centroids at once."""
        return self.dimensions * max(
            1, _PRODUCTS_PER_CHUNK // max(len(self.centroids), self.dimensions)
        )

    def nearest_lists(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors @ self.centroids.T).argmax(axis=1)

    def ranked_lists(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return all list ids for each vector, ordered from nearest to farthest centroid."""
        return np.argsort(-unit_vectors @ self.centroids.T, axis=1, kind="stable")

    def file(self, vectors: DataFrame) -> DataFrame:
        """Add `direction`, `norm` and `list` to rows from `get_valid_vectors`, dropping dimension mismatches."""

        def assign_lists(embeddings: pa.Array) -> tuple:
            unit_vectors, norms = _normalize_and_rotate(
                list_array_to_matrix(embeddings, self.dimensions), self.rotation
            )
            return (
                matrix_to_list_array(unit_vectors),
                norms,
                self.nearest_lists(unit_vectors),
            )

        valid_df = vectors.filter(size("embedding") == self.dimensions)
        output_schema = "direction array<float>, norm double, list long"
        return with_computed_columns(
            valid_df, col("embedding"), assign_lists, output_schema, self.chunk_size
        )


@dataclass(frozen=True)
class VectorIndex:
    """The materialized `entries` produced by `Quantizer.file`, and the size of each inverted list."""

    quantizer: Quantizer
    entries: DataFrame
    list_sizes: np.ndarray

    @classmethod
    def of(cls, quantizer: Quantizer, entries: DataFrame) -> "VectorIndex":
        """Materialize entries that are already assigned to lists, and compute each list's size."""
        entries = spool(entries, "vector-index")
        sizes = dict(entries.groupBy("list").count().collect())
        return cls(
            quantizer,
            entries,
            np.array(
                [sizes.get(list_id, 0) for list_id in range(len(quantizer.centroids))]
            ),
        )

    def first_copies(self, max_copies: int) -> "VectorIndex":
        """Return an index with at most `max_copies` entries per distinct vector, keeping the smallest ids.

        Hashes are counted first to avoid shuffling vectors when there is nothing to drop.
        """
        if (
            self.entries.groupBy(xxhash64("embedding"))
            .count()
            .filter(col("count") > max_copies)
            .isEmpty()
        ):
            return self
        return self.of(
            self.quantizer,
            top_n_per_group(
                self.entries, ["embedding"], ["vec_id"], max_copies, "copy"
            ).drop("copy"),
        )


def get_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding`, dropping null ids and vectors that are null, zero or not entirely finite.

    Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    is_valid_expr = "forall(embedding, x -> ifnull(abs(x) < double('inf'), false)) AND exists(embedding, x -> x <> 0)"
    valid_df = df.filter(f"vec_id IS NOT NULL AND {is_valid_expr}")
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def build_index(
    vectors: DataFrame, max_training_rows: int = 32_768, seed: int = 0
) -> VectorIndex:
    """Index the n vectors from `get_valid_vectors` that have the most common dimension, in about sqrt(n) lists.

    The centroids are fitted on a sample capped by `max_training_rows` and `MAX_TRAINING_COMPONENTS`. The sample
    size also limits the number of lists.
    """
    valid_df = spool(get_valid_vectors(vectors), "vectors")
    most_common_size = (
        valid_df.groupBy(size("embedding").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    dimensions, num_vectors = most_common_size or (1, 0)
    valid_df = valid_df.filter(size("embedding") == dimensions)
    max_sample_rows = min(max_training_rows, MAX_TRAINING_COMPONENTS // dimensions)
    sampled_ids_df = bounded_sample(
        valid_df.select("vec_id"), max_sample_rows, "vec_id"
    )
    sample = valid_df.join(broadcast(sampled_ids_df), "vec_id").select(
        xxhash64("vec_id").alias("draw"), "embedding"
    )
    sample = list_array_to_matrix(
        sample.toArrow().sort_by("draw")["embedding"], dimensions
    )
    num_lists = max(
        1, min(math.isqrt(num_vectors), len(sample) // _MIN_TRAINING_ROWS_PER_LIST)
    )
    quantizer = Quantizer.fit(sample, num_lists, seed)
    return VectorIndex.of(quantizer, quantizer.file(valid_df))


def _normalize_and_rotate(
    vectors: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return rotated unit vectors and original norms. Max-abs scaling avoids overflow and underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    scaled = vectors / max_abs
    scaled_norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return ((scaled / scaled_norms) @ rotation).astype(np.float32), (
        scaled_norms * max_abs
    ).ravel()

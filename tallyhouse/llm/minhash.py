"""Shingling of full texts into 64-bit word n-gram hashes, and MinHash LSH banding over them."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct

from tallyhouse.llm.batches import (
    to_list_array,
    matrix_to_list_array,
    run_offsets,
    positions_in_runs,
    sanitize_text,
    with_computed_columns,
)
from tallyhouse.llm.words import Words, splitmix64_finalize, hash_strings


@dataclass(frozen=True)
class ShingleConfig:
    """Shingling settings. Each n-gram spans `words` words. A shorter text, even an empty one, yields one n-gram."""

    words: int = 5
    ignore_case: bool = True

    def hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened n-gram hashes of all texts, including duplicates, and the n-gram count per text."""
        words = Words.of(texts)
        vocabulary = (
            pc.utf8_lower(words.vocabulary) if self.ignore_case else words.vocabulary
        )
        lengths = np.maximum(words.counts, self.words)
        counts = lengths - self.words + 1
        positions = positions_in_runs(lengths)
        padded = np.zeros(len(positions), np.uint64)
        padded[positions < np.repeat(words.counts, lengths)] = hash_strings(vocabulary)[
            words.codes
        ]
        ngrams = padded
        for shift in range(1, self.words):
            ngrams = ngrams * np.uint64(0x9E3779B97F4A7C15) + np.roll(padded, -shift)
        return (
            splitmix64_finalize(ngrams[positions < np.repeat(counts, lengths)]),
            counts,
        )

    def with_ngrams(self, docs: DataFrame) -> DataFrame:
        """Add `ngrams`, the distinct n-gram hashes of each text."""

        def compute_ngrams(texts: pa.Array) -> list:
            hashes, counts = self.hashes(texts)
            return [to_list_array(hashes.view(np.int64), counts)]

        with_duplicates = with_computed_columns(
            docs, sanitize_text(), compute_ngrams, "ngrams array<long>"
        )
        return with_duplicates.withColumn("ngrams", array_distinct("ngrams"))


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme. Texts are candidates if all `rows` MinHash values match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float, max_hashes: int) -> "Banding":
        """Return the banding with the longest bands (fewest false positives) that reaches `recall` at `similarity`."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError(
                "The similarity must be in (0, 1] and the recall in (0, 1)."
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot give a recall of {recall} at a similarity of {similarity}."
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this Jaccard similarity become candidates."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def with_buckets(self, docs: DataFrame, shingling: ShingleConfig) -> DataFrame:
        """Add `buckets`, one hash per band. Different bands never share a bucket."""
        seeds = splitmix64_finalize(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        ).reshape(self.bands, self.rows)

        def compute_buckets(texts: pa.Array) -> list:
            hashes, counts = shingling.hashes(texts)
            starts = run_offsets(counts)[:-1]
            hashes32 = hashes.astype(np.uint32)
            permuted = np.empty_like(hashes32)
            keys = np.tile(seeds[:, 0], (len(texts), 1))
            for (band, _), multiplier in np.ndenumerate(
                seeds.astype(np.uint32) | np.uint32(1)
            ):
                np.multiply(hashes32, multiplier, out=permuted)
                keys[:, band] = splitmix64_finalize(
                    keys[:, band] + np.minimum.reduceat(permuted, starts)
                )
            return [matrix_to_list_array(keys.view(np.int64))]

        return with_computed_columns(
            docs, sanitize_text(), compute_buckets, "buckets array<long>"
        )

"""Word utilities: count words in Spark, or tokenize and dictionary-encode a chunk of texts inside a task."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from tallyhouse.llm.batches import positions_in_runs, run_sums

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str = "text") -> Column:
    """Return the number of words in `text`, or 0 if it is null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words of several texts. String operations run once per `vocabulary` entry."""

    vocabulary: pa.Array
    codes: np.ndarray  # vocabulary index of each word
    counts: np.ndarray  # words per text

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        words = cls.from_lists(pc.ascii_split_whitespace(texts))
        return words.only(pc.binary_length(words.vocabulary).to_numpy() > 0)

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> "Words":
        encoded = word_lists.flatten().dictionary_encode()
        counts = pc.list_value_length(word_lists).to_numpy().astype(np.int64)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), counts
        )

    def only(self, vocab_mask: np.ndarray) -> "Words":
        """Filter the words using a boolean mask over the vocabulary."""
        word_mask = vocab_mask[self.codes]
        return Words(self.vocabulary, self.codes[word_mask], self.per_text(word_mask))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by text, given one value or one row of values per word."""
        return run_sums(values, self.counts)


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and the length of each string."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(strings)], strings),
        pa.scalar("", strings.type),
    )
    return (
        np.frombuffer(joined[0].as_py().encode("utf-32-le"), np.uint32),
        pc.utf8_length(strings).to_numpy(),
    )


def encode_pairs(left_codes: np.ndarray, right_codes: np.ndarray) -> np.ndarray:
    """Assign a unique id, counting from 0, to each distinct pair of codes. Codes must be small and non-negative."""
    return pd.factorize(left_codes * (right_codes.max(initial=0) + 1) + right_codes)[0]


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to distribute unsigned 64-bit integers uniformly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across tasks."""
    characters, lengths = code_points(strings)
    return run_sums(
        splitmix64_finalize(
            (((positions_in_runs(lengths) + 1) << 32) | characters).view(np.uint64)
        ),
        lengths,
    )

"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes and suffixes, its character n-grams, and the language lexicons that contain it.
Learned transitions disambiguate words from context while still allowing code-switching. Corpora only have one
language label per document, so training sequences are built by concatenating passages from different documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from tallyhouse.llm.batches import (
    CHUNK_SIZE,
    to_list_array,
    positions_in_runs,
    run_ids,
    sanitize_text,
    with_computed_columns,
)
from tallyhouse.llm.chains import Chains
from tallyhouse.llm.labels import bounded_sample
from tallyhouse.llm.words import (
    WORD,
    Words,
    code_points,
    splitmix64_finalize,
    hash_strings,
)

UNDETERMINED = "und"

_NUM_HASH_BUCKETS = 1 << 17
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_PREFIX, _SUFFIX = np.uint64(1), np.uint64(2)
_MEAN_PASSAGE_WORDS = 24
_SEQUENCE_WORDS = 64
_SEQUENCES_PER_STEP = 64
_LEARNING_RATE = 0.2
_OUTPUT_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, first_word: long, last_word: long>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. About `documents_per_language` documents each supply one `words_per_document` excerpt."""

    documents_per_language: int = 1_000
    words_per_document: int = 64
    lexicon_words: int = 500
    max_languages: int = 256
    epochs: int = 3
    seed: int = 0


@dataclass(frozen=True)
class LanguageTagger:
    """CRF tagger. `weights` is indexed by language and hashed feature, `transitions` by language and next language.

    `listed_words` holds the sorted hashes of all lexicon words, and `listings` a hash of each word's set of languages.
    """

    languages: list[str]
    listed_words: np.ndarray
    listings: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, the language with the largest expected fraction (`score`) of the full text's words.

        `spans` are runs of words with the same most likely language, using 0-based word positions. Words without
        letters are ignored. Ties go to the first language in code point order. A text without letters, or any text
        if no language was learned, is `UNDETERMINED` with score 0 and no spans.
        """
        chunk_size = 4 * CHUNK_SIZE // max(len(self.languages), 4)
        return with_computed_columns(
            docs, sanitize_text(), self._label, _OUTPUT_SCHEMA, chunk_size
        )

    def features(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word indices and feature hash buckets, with one entry per feature of each word."""
        characters, lengths = code_points(tokens)
        char_to_word = run_ids(lengths)
        positions = positions_in_runs(lengths)
        remaining = lengths[char_to_word] - positions
        hashes = hash_strings(tokens)
        lexicon_idx = np.searchsorted(self.listed_words, hashes, side="right") - 1
        features = [
            (
                np.arange(len(hashes)),
                self.listings[lexicon_idx] * (self.listed_words[lexicon_idx] == hashes),
            )
        ]
        ngrams = np.zeros(len(characters), np.uint64)
        for size in range(1, _MAX_AFFIX_LENGTH + 1):
            ngrams = splitmix64_finalize(ngrams + np.roll(characters, 1 - size))
            in_bounds = remaining >= size
            for salt, mask in (
                (_PREFIX, in_bounds & (positions == 0)),
                (_SUFFIX, remaining == size),
            ):
                features.append(
                    (char_to_word[mask], splitmix64_finalize(ngrams[mask] + salt))
                )
            if size <= _MAX_NGRAM_LENGTH:
                features.append((char_to_word[in_bounds], ngrams[in_bounds]))
        word_indices, feature_hashes = map(np.concatenate, zip(*features))
        return word_indices, feature_hashes.view(np.int64) & (_NUM_HASH_BUCKETS - 1)

    def emissions(self, word_indices: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Return emission scores per word and language by summing the weights of the word's `features`."""
        return np.column_stack(
            [np.bincount(word_indices, weights[buckets]) for weights in self.weights]
        )

    def _label(self, texts: pa.Array) -> tuple:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)
        words, positions = _extract_alphabetic_words(texts)
        emissions = self.emissions(*self.features(words.vocabulary))[words.codes]
        chains = Chains.infer(emissions, self.transitions, words.counts)
        marginals = chains.marginals()
        names = pa.array([*self.languages, UNDETERMINED])
        # Round off floating-point noise, which depends on a text's position in its chunk.
        fractions = (
            words.per_text(marginals) / np.maximum(words.counts, 1)[:, None]
        ).round(7)
        predictions = np.where(
            words.counts > 0, fractions.argmax(axis=1), len(self.languages)
        )
        labels = marginals.argmax(axis=1)
        starts = chains.opens | (labels != np.roll(labels, 1))
        ends = np.roll(starts, -1)
        spans = {
            "lang": names.take(labels[starts]),
            "first_word": positions[starts],
            "last_word": positions[ends],
        }
        spans = to_list_array(
            pa.record_batch(spans).to_struct_array(), words.per_text(starts)
        )
        return names.take(predictions), fractions.max(axis=1), spans


def fit_tagger(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageTagger:
    """Train a tagger on documents with a non-null `lang` and at least one letter in `text`.

    Training uses AdaGrad on a bounded sample to maximize the conditional likelihood of the concatenated sequences.
    """
    sample = _sample_excerpts(docs, config)
    languages = sorted(set(sample["lang"].to_pylist()))
    words, _ = _extract_alphabetic_words(sample["excerpt"].combine_chunks())
    labels = np.repeat(
        pc.index_in(sample["lang"], pa.array(languages, pa.string())).to_numpy(),
        words.counts,
    )
    num_langs = len(languages)
    lexicon = _build_lexicon(
        hash_strings(words.vocabulary)[words.codes],
        labels,
        num_langs,
        config.lexicon_words,
    )
    tagger = LanguageTagger(
        languages,
        *lexicon,
        np.zeros((num_langs, _NUM_HASH_BUCKETS), np.float32),
        np.zeros((num_langs, num_langs)),
    )
    parameters = (tagger.weights, tagger.transitions)
    accumulators = [np.ones_like(param) for param in parameters]
    rng = np.random.default_rng(config.seed)
    batch_size = _SEQUENCES_PER_STEP * _SEQUENCE_WORDS
    for _ in range(config.epochs):
        order = _shuffle_passages(words.counts, rng)
        for start in range(0, len(order), batch_size):
            batch = order[start : start + batch_size]
            gradients = _compute_gradients(
                tagger, words.vocabulary.take(words.codes[batch]), labels[batch]
            )
            for param, accumulator, gradient in zip(
                parameters, accumulators, gradients
            ):
                accumulator += gradient**2
                param += _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return tagger


def _extract_alphabetic_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return words containing a letter, lowercased and stripped of non-letters, and their positions in each text."""
    words = Words.of(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"^\P{L}+|[^\p{L}\p{M}]+", ""
    )
    normalized = normalized.dictionary_encode()
    words = Words(
        normalized.dictionary, normalized.indices.to_numpy()[words.codes], words.counts
    )
    has_letters = pc.binary_length(words.vocabulary).to_numpy() > 0
    return (
        words.only(has_letters),
        positions_in_runs(words.counts)[has_letters[words.codes]],
    )


def _sample_excerpts(docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample excerpts stratified by language, so rare languages are covered. An excerpt may start at any word."""
    labelled = docs.select("doc_id", "lang", sanitize_text().alias("text")).filter(
        "lang IS NOT NULL"
    )
    lang_counts = labelled.groupBy("lang").count().take(config.max_languages + 1)
    if len(lang_counts) > config.max_languages:
        raise ValueError(
            f"The documents name more than {config.max_languages} languages."
        )
    rates = [
        lit(item)
        for lang, count in lang_counts
        for item in (lang, config.documents_per_language / count)
    ]
    rate = create_map(*rates).cast("map<string, double>")[col("lang")]
    row_hash = xxhash64("doc_id", "text")
    sample = labelled.filter(pmod(row_hash, lit(2**40)) / 2**40 < rate).filter(
        col("text").rlike(r"\p{L}")
    )
    sample = sample.select(
        "lang",
        row_hash.alias("draw"),
        regexp_extract_all("text", lit(WORD), 0).alias("words"),
    )
    start = f"1 + pmod(hash(draw), greatest(size(words) - {config.words_per_document}, 0) + 1)"
    excerpt = f"array_join(slice(words, {start}, {config.words_per_document}), ' ')"
    excerpts = sample.selectExpr("lang", f"{excerpt} AS excerpt")
    max_rows = 2 * config.documents_per_language * len(lang_counts)
    return bounded_sample(excerpts.distinct(), max_rows, "lang", "excerpt").toArrow()


def _build_lexicon(
    hashes: np.ndarray, labels: np.ndarray, num_langs: int, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a lexicon of each language's most frequent words. Words seen once are excluded to avoid overfitting."""
    lexicon = {0: 0}
    for language, lang_hash in enumerate(
        splitmix64_finalize(np.arange(1, num_langs + 1, dtype=np.uint64)).tolist()
    ):
        words, counts = np.unique(hashes[labels == language], return_counts=True)
        most_frequent = np.argsort(-counts, kind="stable")[:top_k]
        for word in words[most_frequent[counts[most_frequent] > 1]].tolist():
            lexicon[word] = lexicon.get(word, 0) ^ lang_hash
    return tuple(
        np.array(column, np.uint64) for column in zip(*sorted(lexicon.items()))
    )


def _shuffle_passages(counts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Randomly split the excerpts into passages and return the word indices in shuffled passage order."""
    passage_ids = np.cumsum(
        (positions_in_runs(counts) == 0)
        | (rng.random(counts.sum()) < 1 / _MEAN_PASSAGE_WORDS)
    )
    return np.argsort(rng.permutation(len(passage_ids) + 1)[passage_ids], kind="stable")


def _compute_gradients(
    tagger: LanguageTagger, tokens: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split the tokens into sequences and return observed minus expected counts of features and transitions."""
    word_indices, buckets = tagger.features(tokens)
    sequence_lengths = np.bincount(np.arange(len(labels)) // _SEQUENCE_WORDS)
    chains = Chains.infer(
        tagger.emissions(word_indices, buckets), tagger.transitions, sequence_lengths
    )
    observed = np.eye(len(tagger.languages))[labels]
    next_idx = np.flatnonzero(~chains.opens)
    weight_grads = [
        np.bincount(buckets, residual[word_indices], _NUM_HASH_BUCKETS)
        for residual in (observed - chains.marginals()).T
    ]
    return (
        np.array(weight_grads, np.float32),
        observed[next_idx - 1].T @ observed[next_idx] - chains.expected_transitions(),
    )

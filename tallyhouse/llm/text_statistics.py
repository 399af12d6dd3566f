"""Text statistics used by the quality rules, computed on one chunk of complete texts at a time."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import run_ids, run_sums
from tallyhouse.llm.words import WORD, Words, code_points, encode_pairs

SYMBOLS = "#*$%&|<>"

_SENTENCE_TERMINATORS = ".?。？…"
_CLAUSE_SEPARATORS = ",;:、，"
_CHARACTER_CLASSES = (
    "n_symbols",
    "n_stops",
    "n_pauses",
    "n_capitals",
    "n_small_letters",
    "n_digits",
    "n_other_marks",
)
_SHORT_WORD_LENGTH = 3

# The (numerator, denominator) count names for each rule statistic.
RATIOS = (
    *((char_class, "word_chars") for char_class in _CHARACTER_CLASSES),
    ("n_words", "word_chars"),
    ("n_short_words", "n_words"),
    ("n_letterless_words", "n_words"),
    ("n_symbols", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_doubled_words", "n_words"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
)


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the counts referenced by `RATIOS` for each text.

    Lines are split on line feeds, and blank lines are ignored. `n_repeat_words` counts words in trigrams that
    occur more than once in the text. `n_doubled_words` counts words that equal the previous word.
    """
    words = Words.of(texts)
    text_ids = run_ids(words.counts)
    characters, vocab_lengths = code_points(words.vocabulary)
    class_ids = _classify_characters(characters)
    word_lengths = vocab_lengths[words.codes]
    vocab_counts = {
        name: run_sums(class_ids == class_id, vocab_lengths)
        for class_id, name in enumerate(_CHARACTER_CLASSES)
    }
    counts = {
        name: words.per_text(count[words.codes]) for name, count in vocab_counts.items()
    }
    text_word_codes = encode_pairs(text_ids, words.codes)
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    lines = lines.only(
        pc.match_substring_regex(lines.vocabulary, WORD).to_numpy(zero_copy_only=False)
    )
    distinct_line_counts = lines.per_text(
        _is_first_occurrence(encode_pairs(run_ids(lines.counts), lines.codes))
    )
    return counts | {
        "n_words": words.counts,
        "word_chars": words.per_text(word_lengths),
        "n_short_words": words.per_text(word_lengths <= _SHORT_WORD_LENGTH),
        "n_letterless_words": words.per_text(
            (vocab_counts["n_capitals"] + vocab_counts["n_small_letters"] == 0)[
                words.codes
            ]
        ),
        "n_distinct_words": words.per_text(_is_first_occurrence(text_word_codes)),
        "n_repeat_words": words.per_text(_in_repeated_window(text_word_codes)),
        "n_doubled_words": words.per_text(np.diff(text_word_codes, prepend=-1) == 0),
        "n_lines": lines.counts,
        "n_dup_lines": lines.counts - distinct_line_counts,
    }


def rule_statistics(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Return one row of `RATIOS` per text, with values in [0, 1]. A zero denominator gives 0."""
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in RATIOS
        ]
    )


def _classify_characters(characters: np.ndarray) -> np.ndarray:
    char_counts = np.bincount(characters)
    class_lookup = np.zeros(len(char_counts), np.uint8)
    class_lookup[char_counts > 0] = [
        _classify_character(chr(code_point))
        for code_point in np.flatnonzero(char_counts)
    ]
    return class_lookup[characters]


def _classify_character(character: str) -> int:
    """Return the index of the first matching class in `_CHARACTER_CLASSES`."""
    category = unicodedata.category(character)
    matches = (
        character in SYMBOLS,
        character in _SENTENCE_TERMINATORS,
        character in _CLAUSE_SEPARATORS,
        category == "Lu",
        category[0] in "LM",
    )
    return (*matches, category[0] == "N", True).index(True)


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Flag each code's first occurrence. Codes are assigned in ascending order, so new ones raise the running max."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _in_repeated_window(text_word_codes: np.ndarray) -> np.ndarray:
    """Flag words in repeated trigrams. Texts never share codes, so a trigram spanning texts cannot repeat."""
    trigram_codes = encode_pairs(
        encode_pairs(text_word_codes[:-2], text_word_codes[1:-1]), text_word_codes[2:]
    )
    starts = np.flatnonzero(np.bincount(trigram_codes)[trigram_codes] > 1)
    mask = np.zeros(len(text_word_codes), bool)
    mask[np.concatenate([starts, starts + 1, starts + 2])] = True
    return mask

"""Toxicity scoring with a weighted lexicon.

Texts are normalized to undo obfuscation, then a single Aho-Corasick pass finds all entries and exception phrases,
regardless of lexicon size. A text's `density` is its total match weight per word. Labelled documents are used to
learn additional entries in any language and to select the density threshold for classifying a text as toxic.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    log,
    sqrt,
)

from tallyhouse.llm.batches import sanitize_text, with_computed_columns
from tallyhouse.llm.folding import normalize_texts
from tallyhouse.llm.labels import ScoreDistribution, sample_per_label, with_texts
from tallyhouse.llm.minhash import Banding, ShingleConfig
from tallyhouse.runtime import spool

DEFAULT_THRESHOLD = 0.006

# Smoothing term added to each word count, so that a single match in a short text does not give an extreme density.
_PRIOR_WORDS = 100
_SCORE_STEEPNESS = 4
_ENTRY_STEMS_EXPR = "transform(filter(sequence(4, 10), n -> n < length(entry)), n -> left(entry, n) || '*')"
_MAX_ENTRY_LENGTH = 40
_MAX_OCCURRENCES_PER_DOCUMENT = 2
_MIN_EXCEPTION_OCCURRENCES = 3
_MAX_EXCEPTION_LIFT = 3


@dataclass(frozen=True)
class Lexicon:
    """Words and phrases with their `weights`, plus benign `exceptions` within which matches are ignored.

    An entry ending in `*` is a stem and matches longer words with that prefix.
    """

    weights: Mapping[str, float]
    exceptions: frozenset[str] = frozenset()

    def match(self, docs: DataFrame) -> DataFrame:
        """Add `density`, computed over the full text (0 if empty), and `matches`, the distinct matched entries.

        If several entries start at the same word, only the one with the highest weight counts.
        """
        automaton = self._automaton()

        def match_batch(texts: pa.Array) -> tuple:
            densities, matched_entries = [], []
            for text in normalize_texts(texts).to_pylist():
                matches = _find_lexicon_matches(automaton, f" {text} ")
                densities.append(
                    sum(weight for weight, _ in matches)
                    / (text.count(" ") + 1 + _PRIOR_WORDS)
                )
                matched_entries.append(sorted({entry for _, entry in matches}))
            return densities, matched_entries

        return with_computed_columns(
            docs, sanitize_text(), match_batch, "density double, matches array<string>"
        )

    def _automaton(self) -> ahocorasick.Automaton:
        """Build the automaton from space-padded patterns. Stems omit the trailing space; exceptions have no weight."""
        entries = sorted(self.weights.items(), key=lambda item: item[::-1])
        entries += [(phrase, None) for phrase in sorted(self.exceptions)]
        normalized_entries = normalize_texts(
            pa.array([entry for entry, _ in entries], pa.string())
        ).to_pylist()
        automaton = ahocorasick.Automaton()
        # Normalization maps "1" to "i", but it can also mean "l". Exact spellings are added last to override variants.
        for letter in ("i", "l"):
            for (entry, weight), normalized in zip(entries, normalized_entries):
                pattern = (
                    " "
                    + normalized.replace("l", letter)
                    + ("" if entry.endswith("*") else " ")
                )
                if normalized:
                    automaton.add_word(pattern, (len(pattern), weight, entry))
        automaton.make_automaton()
        return automaton


# Seed lexicon of common English insults. Terms that also have a benign meaning get a lower weight.
ENGLISH_INSULTS = Lexicon(
    dict.fromkeys(
        "asshole,bastard,bitch,dumbass,fuck you,go to hell,idiot,idiot*,imbecile,kill yourself,moron,moron*,"
        "piece of shit,scumbag".split(","),
        1.0,
    )
    | dict.fromkeys(
        "dumb,fool,jerk,loser,pathetic,scum,shut up,stupid,worthless".split(","), 0.5
    ),
    frozenset(
        {
            "april fool",
            "dumb luck",
            "dumb terminal",
            "idiot proof",
            "jerk chicken",
            "knee jerk",
            "pond scum",
        }
    ),
)


@dataclass(frozen=True)
class LexiconConfig:
    """Settings for learning a lexicon from a sample of up to `max_rows_per_label` documents per class.

    An entry must be at least `min_lift` times as frequent in toxic text as in clean text, with a log-likelihood
    ratio (G) of at least `min_evidence`. Its weight grows with log lift and is capped at 1 at `full_lift`. The top
    `max_entries` entries by G are kept, and the same limit applies to exceptions.
    """

    max_rows_per_label: int = 5_000
    min_lift: float = 20.0
    full_lift: float = 200.0
    min_evidence: float = 24.0
    max_entries: int = 20_000


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = ENGLISH_INSULTS,
    config: LexiconConfig = LexiconConfig(),
) -> Lexicon:
    """Extend `seed_lexicon` with words and stems typical of documents with label 1 (see `get_valid_labels`).

    Words that match the lexicon but are common in clean documents become exceptions. Returns `seed_lexicon`
    unchanged if either class has no words.
    """
    word_counts_df = spool(
        _count_entries_by_label(
            with_texts(sample_per_label(labels, config.max_rows_per_label), docs)
        ),
        "word-counts",
    )
    toxic_total, clean_total = word_counts_df.agg(
        F.sum("toxic"), F.sum("clean")
    ).first()
    if not (toxic_total and clean_total):
        return seed_lexicon
    toxic_fraction = toxic_total / (toxic_total + clean_total)
    lift = col("toxic") / (col("clean") + 0.5) * (clean_total / toxic_total)
    g_statistic = 2 * sum(
        coalesce(
            col(count_col)
            * log(col(count_col) / expr("toxic + clean") / expected_fraction),
            lit(0.0),
        )
        for count_col, expected_fraction in (
            ("toxic", toxic_fraction),
            ("clean", 1 - toxic_fraction),
        )
    )
    stemmed_df = word_counts_df.withColumn("stem", explode(expr(_ENTRY_STEMS_EXPR)))
    stem_counts_df = stemmed_df.groupBy(col("stem").alias("entry")).agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        expr("count_if(toxic > 0) >= 3 AND min(witness) < max(witness) AS varied"),
    )
    candidates_df = word_counts_df.drop("witness").unionByName(
        stem_counts_df.filter("varied").drop("varied")
    )
    candidates_df = candidates_df.filter(
        (lift >= config.min_lift) & (g_statistic >= config.min_evidence)
    )
    candidates_df = candidates_df.orderBy(g_statistic.desc(), "entry").limit(
        config.max_entries
    )
    learned_weights_df = candidates_df.select(
        "entry", least(log(config.full_lift, lift), lit(1.0))
    )
    weights = {**seed_lexicon.weights, **dict(learned_weights_df.collect())}
    benign_df = word_counts_df.filter(
        (col("clean") >= _MIN_EXCEPTION_OCCURRENCES) & (lift < _MAX_EXCEPTION_LIFT)
    )
    return Lexicon(
        weights,
        seed_lexicon.exceptions
        | _most_common_matched_words(benign_df, list(weights), config.max_entries),
    )


def select_density_threshold(matched_df: DataFrame, labels: DataFrame) -> float:
    """Return the density that best separates the classes, or `DEFAULT_THRESHOLD` if none does.

    `labels` comes from `get_valid_labels`. Densities are compared on a square-root scale to stabilize variance.
    """
    sqrt_threshold = ScoreDistribution.of(
        matched_df, sqrt("density"), labels, 0.0, 1.0
    ).separating_score()
    return DEFAULT_THRESHOLD if sqrt_threshold is None else sqrt_threshold**2


def classify(matched_df: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Add `score` (0 to 1, with 0.5 at the threshold) and `predicted` (1 if the score is at least 0.5, else 0)."""
    odds = F.pow(col("density") / threshold, _SCORE_STEEPNESS)
    score = odds / (1 + odds)
    return matched_df.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def _find_lexicon_matches(
    automaton: ahocorasick.Automaton, text: str
) -> list[tuple[float, str]]:
    """Return the top (weight, entry) match at each word of a normalized text, ignoring matches inside exceptions."""
    candidates, exception_ends = [], {}
    for end, (length, weight, entry) in automaton.iter(text) if len(automaton) else ():
        start = end - length + 1
        if text[end] != " " and text[end + 1] == " ":
            continue
        if weight is None:
            exception_ends.update(
                dict.fromkeys(range(start, end), text.index(" ", end))
            )
        else:
            candidates.append(((weight, entry), start, end))
    best_by_start = {
        start: match
        for match, start, end in sorted(candidates)
        if exception_ends.get(start, 0) < end
    }
    return list(best_by_start.values())


def _most_common_matched_words(
    word_counts_df: DataFrame, entries: list[str], limit: int
) -> set[str]:
    """Return the top `limit` words matching any of the lexicon `entries`, ranked by frequency in clean documents."""
    lexicon_df = word_counts_df.sparkSession.createDataFrame(
        pa.table({"form": pa.array(entries, pa.string())})
    )
    forms_df = word_counts_df.withColumn(
        "form", explode(array_append(expr(_ENTRY_STEMS_EXPR), col("entry")))
    )
    matched_df = (
        forms_df.join(broadcast(lexicon_df), "form", "left_semi")
        .select("entry", "clean")
        .distinct()
    )
    return {row.entry for row in matched_df.orderBy(desc("clean"), "entry").take(limit)}


def _count_entries_by_label(sample_df: DataFrame) -> DataFrame:
    """Count each `entry` in `toxic` and `clean` documents. `witness` is the smallest toxic `doc_id` containing it.

    To stop repetition from inflating the counts, near-duplicates are dropped and occurrences per document are capped.
    """
    normalized_df = with_computed_columns(
        sample_df,
        sanitize_text(),
        lambda texts: [normalize_texts(texts)],
        "text string",
    )
    normalized_df = spool(normalized_df, "folded-sample")
    buckets_df = Banding(bands=8, rows=3).with_buckets(normalized_df, ShingleConfig())
    buckets_df = buckets_df.select(
        "doc_id", "label", explode("buckets").alias("bucket")
    )
    min_ids_df = buckets_df.groupBy("label", "bucket").agg(
        F.min("doc_id").alias("first")
    )
    duplicates_df = (
        buckets_df.join(min_ids_df, ["label", "bucket"])
        .filter("doc_id > first")
        .select("doc_id")
    )
    deduplicated_df = normalized_df.join(
        broadcast(duplicates_df), "doc_id", "left_anti"
    )
    capped_words_expr = f"filter(words, (word, i) -> NOT word <=> get(words, i - {_MAX_OCCURRENCES_PER_DOCUMENT}))"
    words_df = deduplicated_df.selectExpr(
        "doc_id", "label", "sort_array(split(text, ' ')) AS words"
    )
    words_df = words_df.withColumn("entry", explode(expr(capped_words_expr))).filter(
        F.length("entry").between(1, _MAX_ENTRY_LENGTH)
    )
    return words_df.groupBy("entry").agg(
        expr("count_if(label = 1) AS toxic"),
        expr("count_if(label = 0) AS clean"),
        expr("min(if(label = 1, doc_id, NULL)) AS witness"),
    )

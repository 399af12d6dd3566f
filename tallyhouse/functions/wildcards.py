"""LIKE-style search terms: `%` matches any sequence of characters, `_` matches one character and `\\` escapes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    concat,
    length,
    lit,
    regexp_extract_all,
    right,
    split,
    struct,
    transform,
    when,
)


def extract_literals(term: Column | str) -> Column:
    """Split a term on its special characters into literal substrings. Any matching text contains them all."""
    return split(term, r"[%_\\]")


def longest_literal(term: Column | str) -> Column:
    """Return the longest substring from `extract_literals`: the whole term if it has no special characters."""
    by_length = transform(
        extract_literals(term),
        lambda literal: struct(length(literal), literal.alias("run")),
    )
    return array_max(by_length)["run"]


def wildcard_to_regex(term: Column | str) -> Column:
    """Build a regular expression equivalent to `LIKE '%term%'`.

    Every `%` starts an atomic group that commits to its first match. Spark's built-in `LIKE` backtracks
    through all combinations instead, so one term with many wildcards could stall a task.
    """
    tokens = regexp_extract_all(concat(lit("%"), term, lit("%")), lit(r"(?s)\\?."), 0)

    def translate_token(token: Column) -> Column:
        literal = concat(lit(r"\Q"), right(token, lit(1)), lit(r"\E"))
        return when(token == "%", ")(?>.*?").when(token == "_", ".").otherwise(literal)

    return concat(
        lit(r"(?s)\A(?>"),
        array_join(transform(tokens, translate_token), ""),
        lit(r"\z)"),
    )


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams in a text."""
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(...))."), 1))

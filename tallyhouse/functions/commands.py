"""Parsers for the two command syntaxes: `/name arguments` and `/name key=value ...`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    try_element_at,
    when,
)

from tallyhouse.functions.text import NON_SPACE, SPACE

_WORD_COMMAND = (
    rf"\A{SPACE}*+/([\p{{L}}\p{{N}}_]++)(?:{SPACE}++([^\n]*{NON_SPACE}))?+{SPACE}*+\z"
)


def extract_command_name(text: Column | str) -> Column:
    """Extract the lowercased name from `/name` or `/name one line of arguments`; empty for any other text."""
    return lower(regexp_extract(text, _WORD_COMMAND, 1))


def extract_command_args(text: Column | str) -> Column:
    """Extract the trimmed arguments of a command matched by `extract_command_name`; empty if there are none."""
    return regexp_extract(text, _WORD_COMMAND, 2)


def extract_slash_command(text: Column) -> Column:
    """Extract the first token without its leading slash; null if the text does not start with a slash."""
    return when(text.startswith("/"), regexp_extract(text, rf"\A/({NON_SPACE}*)", 1))


def extract_command_option(text: Column, key: str) -> Column:
    """Extract the value of the last `key=value` token after the command; null if there is none."""
    values = regexp_extract_all(text, lit(rf"{SPACE}\Q{key}\E=({NON_SPACE}*)"), 1)
    return when(text.contains(f"{key}="), try_element_at(values, lit(-1)))


def is_integer(text: Column) -> Column:
    """Check whether the text consists of ASCII digits with an optional leading sign."""
    return text.rlike(r"\A[+-]?[0-9]++\z")


def typed_id(text: Column) -> Column:
    """Parse a user-entered id; null unless it is an integer that fits in 64 bits."""
    return when(is_integer(text), text.try_cast("long"))

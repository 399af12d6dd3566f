"""Whitespace handling and message templates."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, concat, lit

# Unicode whitespace, plus the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set and its complement as regex property classes, which are much faster than listing each character.
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
NON_SPACE = r"[^\p{IsWhite_Space}\x1c-\x1f]"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. Spark's `trim` removes plain spaces only."""
    return btrim(text, lit(WHITE_SPACE))


def render_template(template: str, **values: Column) -> Column:
    """Fill each `{name}` placeholder from `values`, falling back to the column of that name."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append((values[name] if name in values else col(name)).cast("string"))
    return concat(*parts)

"""Parse user-entered monetary amounts and format doubles exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    call_function,
    ceil,
    concat,
    floor,
    format_number,
    get,
    instr,
    lit,
    log2,
    lpad,
    ltrim,
    regexp_replace,
    regexp_substr,
    reverse,
    sequence,
    transform,
    translate,
    when,
)

_PLAIN_NUMBER = r"\A(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"

# Doubles that overflow a long are formatted using base-10^9 limbs; 35 limbs fit the largest double.
_LIMB_DIGITS = 9
_LIMB = 10**_LIMB_DIGITS
_NUM_LIMBS = 35
_LONG_BITS = 62


def parse_amount(text: Column | str) -> Column:
    """Parse a user-entered amount such as `$1,234.56`, `1.234,56 €` or `12,5`; null if unparseable.

    Everything but digits, dots and commas is ignored, including signs. A comma is a thousands separator
    if the first dot comes after it, and the decimal separator otherwise. Non-ASCII digits yield null,
    since dropping them would silently produce a smaller amount.
    """
    cleaned = regexp_replace(text, r"[^\p{Nd}.,]+", "")
    comma_pos = instr(text, ",")
    dot_pos = instr(text, ".")
    normalized = (
        when(comma_pos == 0, cleaned)
        .when(dot_pos > comma_pos, translate(cleaned, ",", ""))
        .otherwise(translate(cleaned, ",.", "."))
    )
    return regexp_substr(normalized, lit(_PLAIN_NUMBER)).cast("double")


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format a non-negative double to one or more decimal places, without grouping or an exponent.

    The exact binary value is rounded half to even, so 4.125 gives `4.12` and 1.015 gives `1.01`.
    Spark's formatters start from the shortest decimal representation, which loses digits of large values.
    """
    int_part = floor(value)
    fraction = format_number(value - int_part, decimals)
    carry = fraction.startswith("1").cast("long")
    return (
        when(
            value < 2.0**_LONG_BITS,
            concat((int_part + carry).cast("string"), fraction.substr(2, decimals + 1)),
        )
        .when(value == float("inf"), "inf")
        .when(
            value.isNotNull(),
            concat(_format_large_double(value), lit("." + "0" * decimals)),
        )
    )


def _format_large_double(value: Column) -> Column:
    """Format all digits of a double that overflows a long: scale it down, then repeatedly double it in decimal."""
    exponent = ceil(log2(value)).cast("int") - (_LONG_BITS - 4)
    scaled = (value / F.pow(2.0, exponent)).cast("long")
    low_limbs = array(scaled % _LIMB, call_function("div", scaled, lit(_LIMB)))
    initial_limbs = concat(low_limbs, array_repeat(lit(0).cast("long"), _NUM_LIMBS - 2))

    def double_limbs(limbs: Column, _: Column) -> Column:
        return transform(
            limbs,
            lambda limb, i: limb * 2 % _LIMB
            + when(get(limbs, i - 1) * 2 >= _LIMB, 1).otherwise(0),
        )

    limbs = reverse(aggregate(sequence(lit(1), exponent), initial_limbs, double_limbs))
    padded = array_join(
        transform(limbs, lambda limb: lpad(limb.cast("string"), _LIMB_DIGITS, "0")), ""
    )
    return ltrim(padded, lit("0"))

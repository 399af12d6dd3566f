"""Tests that compare column expressions with hand-computed results and Python's string and number handling."""

import math
import sys
from datetime import UTC, date, datetime
from itertools import product
from random import Random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, rlike, split, timestamp_micros

from tallyhouse.functions import commands, numbers, text, times, wildcards
from tests.helpers import records
from tests.one_at_a_time import matches_like


def evaluate(spark, column_fn, values, data_type=None) -> dict:
    """Apply a column function to the values and return a mapping from each value to its result."""
    df = spark.createDataFrame(
        pa.table({"value": pa.array(list(values), data_type or pa.string())})
    )
    return {
        row["value"]: row["result"]
        for row in records(df.withColumn("result", column_fn(col("value"))))
    }


def test_strip_matches_python_whitespace_handling(spark):
    assert set(text.WHITE_SPACE) == {
        chr(codepoint)
        for codepoint in range(sys.maxunicode)
        if chr(codepoint).isspace()
    }
    values = [
        f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}",
        text.WHITE_SPACE,
        "",
        "\N{ZERO WIDTH SPACE}🎂 ",
    ]
    assert evaluate(spark, text.strip, values) == {
        value: value.strip() for value in values
    }


def test_parses_amounts(spark):
    expected = {
        **{
            "30$": 30.0,
            "$1,234.56": 1234.56,
            "1.234,56 €": 1234.56,
            "12,5": 12.5,
            "1,234": 1.234,
        },
        **{"-5": 5.0, "1e3": 13.0, ".5": 0.5, "5.": 5.0, "0": 0.0, "9" * 400: math.inf},
        **dict.fromkeys(
            ["1,234,567", "1.2.3", "1.2,3,4", "abc", ".", "", "1٣", "NaN", None]
        ),
    }
    assert evaluate(spark, numbers.parse_amount, expected) == expected


def test_format_fixed_point_uses_exact_binary_value(spark):
    rng = Random(1)
    values = [
        0.0,
        4.125,
        1.015,
        2.675,
        6.25,
        0.995,
        99.999,
        1e-300,
        1e23,
        2.0**62,
        sys.float_info.max,
        math.inf,
    ]
    values += [i / 2000 for i in range(4000)]
    values += [
        rng.random() * 2.0**exponent
        for exponent in [*range(80), *range(40, 70), *range(80, 1024, 41)]
    ]
    values += [math.nextafter(2.0**exponent, 0) for exponent in (53, 62, 63, 64, 200)]
    for decimals in (1, 2):
        actual = evaluate(
            spark,
            lambda value, decimals=decimals: numbers.format_fixed_point(
                value, decimals
            ),
            values,
            pa.float64(),
        )
        assert actual == {value: f"{value:.{decimals}f}" for value in values}


def test_extracts_command_name_and_args(spark):
    expected = {
        "/ReminderAdd Buy milk": ["reminderadd", "Buy milk"],
        " /ping\x1c": ["ping", ""],
        "/ÉCHO\n\n a\rb": ["écho", "a\rb"],
        "/a_1½": ["a_1½", ""],
        **{
            non_command: ["", ""]
            for non_command in [
                "/ping@bot",
                "/echo a\nb",
                "/log-finance",
                "/",
                "/ x",
                "hi",
                " ",
            ]
        },
    }
    actual = evaluate(
        spark,
        lambda value: array(
            commands.extract_command_name(value), commands.extract_command_args(value)
        ),
        expected,
    )
    assert actual == expected


def test_extracts_slash_command_and_last_option_value(spark):
    expected = {
        "/log-finance date=a date=b=c": ["log-finance", "b=c"],
        "/Log\xa0date=a\ndate=": ["Log", ""],
        "/date=a update=b Date=c": ["date=a", None],
        "/ date=x": ["", "x"],
        " /help": [None, None],
    }
    actual = evaluate(
        spark,
        lambda value: array(
            commands.extract_slash_command(value),
            commands.extract_command_option(value, "date"),
        ),
        expected,
    )
    assert actual == expected


def test_parses_id_arguments(spark):
    expected = {"7": 7, "+007": 7, "-0": 0, "0" * 40 + "1": 1, str(-(2**63)): -(2**63)}
    expected |= dict.fromkeys([str(2**63), "1.0", "1_0", "٣", " 1", "1\n", "", "+"])
    assert evaluate(spark, commands.typed_id, expected) == expected


def test_timestamps_are_formatted_in_utc_across_dst_transitions(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        datetime(2025, 11, 2, 4, 45, 59, 250000, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
        datetime(987, 1, 1, 12, 0, 0, 1, tzinfo=UTC),
    ]

    def format_timestamp(micros):
        ts = timestamp_micros(micros)
        return array(
            times.format_iso_timestamp(ts),
            times.format_minute(ts),
            times.format_month(times.to_utc_date(ts)),
        )

    micros = pa.array(timestamps).cast(pa.int64()).to_pylist()
    expected = [
        [iso, iso[:16].replace("T", " "), iso[:7]]
        for iso in (ts.isoformat() for ts in timestamps)
    ]
    assert evaluate(spark, format_timestamp, micros, pa.int64()) == dict(
        zip(micros, expected, strict=True)
    )


def test_parse_iso_instant_accepts_only_complete_valid_timestamps(spark):
    valid = [
        "2025-01-09T07:05:00Z",
        "2024-02-29T23:59:59.5-00:30",
        "2025-03-09T02:30:00.000001+23:59",
    ]
    invalid = [
        "2025-02-29T00:00:00Z",
        "2025-01-09T24:00:00Z",
        "2025-01-09T07:05:60Z",
        "2025-01-09T07:05:00",
        "2025-01-09",
    ]
    invalid += [
        "2025-01-09 07:05:00Z",
        "2025-01-09T07:05:00.1234567Z",
        "2025-01-09T07:05:00+0100",
        valid[0] + "\n",
        "",
        "Z",
    ]
    expected = {
        value: datetime.fromisoformat(value) for value in valid
    } | dict.fromkeys(invalid)
    assert evaluate(spark, times.parse_iso_instant, expected) == expected


def test_parse_iso_date_is_strict(spark):
    expected = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(
        ["2025-02-29", "2025-1-5", "2025-01-05T", "2025"]
    )
    assert evaluate(spark, times.parse_iso_date, expected) == expected


def test_wildcard_search_matches_reference_implementation(spark):
    terms = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product("a🎂%_\\.", repeat=size)
    ] + ["a%a%a\\", "\\E", "(a"]
    texts = [
        "".join(chars)
        for size in range(4)
        for chars in product("a🎂%\\\n", repeat=size)
    ] + ["aaa%a%", "E", "(a."]

    def find_matches(term):
        def is_match(candidate):
            return candidate.contains(wildcards.longest_literal(term)) & rlike(
                candidate, wildcards.wildcard_to_regex(term)
            )

        return F.filter(split(lit("|".join(texts)), r"\|"), is_match)

    assert evaluate(spark, find_matches, terms) == {
        term: [value for value in texts if matches_like(value, term)] for term in terms
    }


def test_wildcard_regex_avoids_catastrophic_backtracking(spark):
    term = "a%" * 30 + "b"
    assert evaluate(
        spark,
        lambda value: rlike(lit("a" * 50_000), wildcards.wildcard_to_regex(value)),
        [term],
    ) == {term: False}


def test_trigrams_count_code_points(spark):
    expected = {"a🎂\nb": ["a🎂\n", "🎂\nb"], "aaaa": ["aaa"], "ab": []}
    assert evaluate(spark, wildcards.trigrams, expected) == expected

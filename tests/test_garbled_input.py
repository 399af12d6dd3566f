"""Fuzz tests: jobs must handle synthetic malformed text and JSON without failing and agree with a strict parser."""

import json
from random import Random

import pytest

from tallyhouse.operators.chat.webhooks import decode_posts
from tallyhouse.operators.reminders.backup import import_records
from tallyhouse.queries.catalog import all_queries, equivalent_sql
from tallyhouse.schemas import REMINDER_IMPORTS, WEBHOOK_POSTS
from tests.helpers import (
    assert_same_rows,
    at,
    make_df,
    run_sql,
    to_sorted_tuples,
    write_data_dir,
)

TEXT_FRAGMENTS = [
    *"//,,,..0159 \n\r\t\x1c\xa0_=@-é٣🎂",
    ", ",
    "ab",
    "date=",
    "account=",
]
JSON_FRAGMENTS = [
    *"{}[]\",:\\ 0-.e\n\0'é🎂",
    "null",
    "true",
    "1e999",
    "9" * 30,
    '"a":1',
    "[" * 50,
    "/**/",
]
UPDATE_SCHEMA = {
    "update_id": range(-(2**63), 2**63),
    "message": {
        "chat": {"id": range(-(2**63), 2**63), "type": str},
        "text": str,
        "entities": [
            {
                "type": str,
                "offset": range(-(2**31), 2**31),
                "length": range(-(2**31), 2**31),
            }
        ],
    },
}


def fuzz_json(document: dict, count: int) -> list[str]:
    """Return `count` mutations of the document's JSON, each with one random substring replaced."""
    rng = Random(1)
    text = json.dumps(document, separators=(",", ":"))
    bodies = []
    for _ in range(count):
        start = rng.randint(0, len(text))
        replacement = "".join(rng.choices(JSON_FRAGMENTS, k=rng.randint(0, 2)))
        bodies.append(
            text[:start]
            + replacement
            + text[start + rng.choice([0, 0, 1, 1, 3, 4, 20]) :]
        )
    return bodies


def parse_json_object(body: str) -> dict | None:
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def matches_schema(value, schema) -> bool:
    if isinstance(schema, dict):
        return isinstance(value, dict) and all(
            value.get(key) is None or matches_schema(value[key], schema[key])
            for key in schema
        )
    if isinstance(schema, list):
        return isinstance(value, list) and all(
            matches_schema(element, schema[0]) for element in value
        )
    return (
        type(value) is int and value in schema
        if isinstance(schema, range)
        else isinstance(value, schema)
    )


def test_decode_posts_handles_fuzzed_json(spark):
    message = {
        "chat": {"id": 7, "type": "p"},
        "text": "hi",
        "entities": [{"type": "m", "offset": 1, "length": 2}],
    }
    bodies = fuzz_json(
        {"update_id": 5, "other": [1, {"b": "c"}], "message": message}, 20_000
    )
    posts_df = make_df(
        spark,
        ({"seq": seq, "body": body} for seq, body in enumerate(bodies)),
        WEBHOOK_POSTS,
    )
    for body, (_, text) in zip(
        bodies, to_sorted_tuples(decode_posts(posts_df), "seq", "text"), strict=True
    ):
        update = parse_json_object(body)
        assert text == (
            (update.get("message") or {}).get("text") or ""
            if matches_schema(update, UPDATE_SCHEMA)
            else None
        ), body


def test_import_records_handles_fuzzed_json(spark):
    timestamp = "2025-01-09T07:05:00.5+01:00"
    bodies = fuzz_json(
        {
            "id": 1,
            "chat_id": 2,
            "text": "a",
            "created_at": timestamp,
            "updated_at": timestamp,
        },
        10_000,
    )
    lines_df = make_df(
        spark,
        ({"line_no": i, "body": body} for i, body in enumerate(bodies)),
        REMINDER_IMPORTS,
    )
    imported = to_sorted_tuples(
        import_records(lines_df), "line_no", "status", "id", "text"
    )
    for body, (_, status, reminder_id, text) in zip(bodies, imported, strict=True):
        record = parse_json_object(body)
        assert (status == "malformed") == (record is None), body
        assert status != "ok" or (repr(reminder_id), text) == (
            repr(record["id"]),
            record["text"],
        ), body


@pytest.mark.parametrize(
    "name",
    [
        "extract_commands",
        "extract_command_options",
        "normalize_amounts",
        "extract_transactions",
    ],
)
def test_query_matches_sql_on_fuzzed_messages(spark, tmp_path, name):
    rng = Random(2)
    prefixes = rng.choices(["", "/", "/ab", " /Ab "], k=20_000)
    texts = (
        prefix + "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 9)))
        for prefix in prefixes
    )
    messages = [
        {"seq": seq, "ts": at(0), "chat_id": 1, "text": text}
        for seq, text in enumerate(texts)
    ]
    data_dir = write_data_dir(
        tmp_path, {"finance_messages": messages, "reminder_messages": messages}
    )
    assert_same_rows(
        all_queries()[name](spark, data_dir), run_sql(data_dir, equivalent_sql()[name])
    )

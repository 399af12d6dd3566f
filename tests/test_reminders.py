"""Test reminder operators against hand-computed cases and reference implementations. All messages are synthetic."""

import json
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tallyhouse.operators.chat.commands import extract_commands
from tallyhouse.operators.reminders import backup, digests, lookups, search
from tallyhouse.operators.reminders import replay as replay_module
from tallyhouse.operators.reminders.replay import CommandReplay
from tallyhouse.operators.reminders.replies import render_replies
from tallyhouse.runtime import materialize
from tallyhouse.schemas import MESSAGES, REMINDER_IMPORTS, REMINDER_LOOKUPS, REMINDERS
from tests import odd_tables
from tests.helpers import assert_same_rows, at, make_df, records, to_sorted_tuples
from tests.one_at_a_time import matches_like, run_commands


def reminder(reminder_id: int, chat_id: int = 1, **overrides) -> dict:
    timestamps = {"completed_at": None, "created_at": at(-9), "updated_at": at(-9)}
    return {
        "id": reminder_id,
        "chat_id": chat_id,
        "user_id": None,
        "text": "task",
        "completed": False,
        **timestamps,
        **overrides,
    }


def log(entries) -> list[dict]:
    return [{"seq": seq, "ts": at(seq), **entry} for seq, entry in enumerate(entries)]


def test_commands_validate_existence_and_ownership_and_never_reuse_ids(spark):
    cases = [
        (1, "/reminderadd Buy milk", "ok", 1, 1),
        (1, "/remindercomplete 2", "not_found", 2, 1),
        (1, "/reminderadd Pay 50% rent", "ok", 2, 2),
        (2, "/remindercomplete 2", "not_owner", 2, 0),
        (1, "/remindercomplete +01", "ok", 1, 2),
        (2, "/reminderadd Call home", "ok", 3, 1),
        (2, "/reminderdelete 3", "ok", 3, 0),
        (1, "/reminderdelete 3", "not_found", 3, 2),
        (2, "/reminderdelete x", "invalid_id", None, 0),
        (2, "/reminderdelete", "missing_id", None, 0),
        (2, f"/reminderdelete {2**63}", "not_found", None, 0),
        (1, "/reminderadd", "missing_text", None, 2),
        (1, "/reminderadd 3", "ok", 4, 3),
    ]
    messages_df = make_df(
        spark,
        log({"chat_id": chat_id, "text": text} for chat_id, text, *_ in cases),
        MESSAGES,
    )
    replay = CommandReplay(make_df(spark, [], REMINDERS), messages_df)
    outcomes = to_sorted_tuples(
        replay.outcomes(), "seq", "status", "reminder_id", "chat_total"
    )
    assert outcomes == [(seq, *case[2:]) for seq, case in enumerate(cases)]
    assert to_sorted_tuples(replay.table(), "id", "completed_at") == [
        (1, at(4)),
        (2, None),
        (4, None),
    ]
    assert replay.last_id == 4


def test_random_commands_match_reference(spark, either_plan):
    rng = Random(7)
    reminders = odd_tables.make_stored_reminders(rng)
    messages_df = make_df(spark, odd_tables.reminder_messages(rng, 600), MESSAGES)
    expected_table, expected_replies = run_commands(
        reminders, records(extract_commands(messages_df))
    )
    replay = CommandReplay(make_df(spark, reminders, REMINDERS), messages_df)
    assert_same_rows(replay.table(), expected_table.rows.values())
    assert_same_rows(
        replay.stats_replies().select("seq", "total", "completed"),
        expected_replies["reminderstats"],
    )
    assert_same_rows(
        replay.list_replies().select("seq", "n", "id", "completed"),
        expected_replies["reminderlist"],
    )
    assert_same_rows(
        replay.search_replies().select("seq", "n", "id", "completed"),
        expected_replies["remindersearch"],
    )


@pytest.mark.parametrize("max_scanned_terms", [1000, 3], ids=["scan", "trigram index"])
def test_search_matches_brute_force_scan(spark, split_hot_keys, max_scanned_terms):
    rng = Random(9)
    reminders = [
        reminder(
            n, rng.choice([1, 1, 2]), text="".join(rng.choices("aabB🎂%\\", k=n % 25))
        )
        for n in range(120)
    ]
    terms = ("".join(rng.choices("aaabB🎂z%_\\", k=n % 6 + 1)) for n in range(200))
    requests = log(
        {"chat_id": rng.choice([1] * 40 + [2, 3]), "term": term} for term in terms
    )
    expected = [
        (request["seq"], row["id"])
        for request in requests
        for row in reminders
        if request["chat_id"] == row["chat_id"]
        and matches_like(row["text"].lower(), request["term"].lower())
    ]
    requests_df = make_df(spark, requests, REMINDER_LOOKUPS).select(
        "seq", "chat_id", "term"
    )
    searches_df, matches_df = search.find_matches(
        requests_df, make_df(spark, reminders, REMINDERS), max_scanned_terms
    )
    assert (
        to_sorted_tuples(searches_df.join(matches_df, "search"), "seq", "id")
        == expected
    )


def test_broad_searches_in_hot_chat_materialize_rows_proportional_to_output(
    spark, monkeypatch
):
    materialized_counts = []

    def materialize_spy(df, purpose=""):
        df = materialize(df)
        if "search" in df.columns:
            materialized_counts.append(df.count())
        return df

    monkeypatch.setattr(lookups, "materialize", materialize_spy)
    monkeypatch.setattr(lookups, "spool", materialize_spy)
    monkeypatch.setattr(replay_module, "materialize", materialize_spy)
    monkeypatch.setattr(search, "_HELD_MATCHES", 5_000)
    reminders_df = make_df(
        spark, [reminder(index, text="a" * 60) for index in range(3000)], REMINDERS
    )
    terms = ["a%" * count for count in range(1, 41)]
    requests_df = make_df(
        spark,
        log({"chat_id": 1, "term": term, "max_rows": 10} for term in terms),
        REMINDER_LOOKUPS,
    )
    commands_df = make_df(
        spark,
        log({"chat_id": 1, "text": f"/remindersearch {term}"} for term in terms),
        MESSAGES,
    )
    expected = [(seq, n, 3000 - n) for seq in range(40) for n in range(1, 11)]
    assert (
        to_sorted_tuples(
            lookups.search_reminders(requests_df, reminders_df), "seq", "n", "id"
        )
        == expected
    )
    assert (
        to_sorted_tuples(
            CommandReplay(reminders_df, commands_df).search_replies(), "seq", "n", "id"
        )
        == expected
    )
    assert max(materialized_counts) <= 9 * len(expected)


def test_search_is_correct_when_terms_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(search, "_MAX_BROADCAST_BYTES", 0)
    reminders = [reminder(index, text=f"Task {index}") for index in range(40)]
    requests = log({"chat_id": 1, "term": f"task {index}"} for index in range(6))
    expected = [
        (request["seq"], row["id"])
        for request in requests
        for row in reminders
        if request["term"] in row["text"].lower()
    ]
    requests_df = make_df(spark, requests, REMINDER_LOOKUPS).select(
        "seq", "chat_id", "term"
    )
    searches_df, matches_df = search.find_matches(
        requests_df, make_df(spark, reminders, REMINDERS), 3
    )
    assert (
        to_sorted_tuples(searches_df.join(matches_df, "search"), "seq", "id")
        == expected
    )


def test_hot_chat_falls_back_to_full_search_only_when_recent_adds_are_inconclusive(
    spark, split_hot_keys, monkeypatch
):
    full_searches = set()

    def find_matches_spy(requests_df, *args, **kwargs):
        full_searches.update(to_sorted_tuples(requests_df, "chat_id", "term"))
        return search.find_matches(requests_df, *args, **kwargs)

    monkeypatch.setattr(replay_module, "find_matches", find_matches_spy)
    monkeypatch.setattr(replay_module, "_STRETCH", 32, raising=False)
    reminders = [
        reminder(1, 1, text="milk and tea"),
        reminder(2, 2, text="milk", created_at=at(10**6)),
    ]
    messages = []
    for index in range(200):
        chat_id = index % 2 + 1
        messages.append(
            (chat_id, f"/reminderadd Milk {'and tea' if index % 24 == 0 else index}")
        )
        if index % 7 == 0:
            messages.append(
                (
                    chat_id,
                    f"/reminder{'delete' if index % 3 else 'complete'} {index + 1}",
                )
            )
        if index > 40 and index % 15 == 0:
            messages += [
                (chat_id, f"/remindersearch {term}")
                for term in ("milk", "m_lk", "tea", "rice")
            ]
    messages_df = make_df(
        spark,
        log({"chat_id": chat_id, "text": text} for chat_id, text in messages),
        MESSAGES,
    )
    _, expected_replies = run_commands(
        reminders, records(extract_commands(messages_df))
    )
    actual_df = CommandReplay(
        make_df(spark, reminders, REMINDERS), messages_df
    ).search_replies()
    assert_same_rows(
        actual_df.select("seq", "n", "id", "completed"),
        expected_replies["remindersearch"],
    )
    assert full_searches == {
        (1, "tea"),
        (1, "rice"),
        (2, "milk"),
        (2, "m_lk"),
        (2, "tea"),
        (2, "rice"),
    }


def test_pagination_keeps_ordered_lists_in_their_partitions_and_handles_interleaved_lists(
    spark,
):
    entries_df = spark.range(60, numPartitions=4).selectExpr(
        "id DIV 5 AS chat_id",
        "id % 5 + 1 AS n",
        "id",
        "'task' AS text",
        "false AS completed",
    )
    entries_df = entries_df.withColumn("created_at", lit(at(0)))
    pages_df = digests.render_pages(entries_df, ["chat_id"], width=50, footer="end")
    chat_partitions = to_sorted_tuples(
        pages_df.withColumn("task", spark_partition_id()), "chat_id", "task"
    )
    assert set(chat_partitions) == {(chat_id, chat_id // 3) for chat_id in range(12)}
    # Interleave the chats so that entry 1 of one chat is followed by entry 2 of another.
    interleaved_df = materialize(
        entries_df.coalesce(1).sortWithinPartitions("n", "chat_id")
    )
    assert_same_rows(
        digests.render_pages(interleaved_df, ["chat_id"], width=50, footer="end"),
        pages_df,
    )


def test_all_reply_types_are_split_into_chunks_within_width_limit(spark):
    texts = [f"/reminderadd {'🎂' * 250}", "/reminderlist", "/remindersearch 🎂"]
    messages_df = make_df(
        spark, log({"chat_id": 1, "text": text} for text in texts), MESSAGES
    )
    chunks = to_sorted_tuples(
        render_replies(
            CommandReplay(make_df(spark, [], REMINDERS), messages_df), width=100
        ),
        "seq",
        "piece",
        "body",
    )
    chunk_counts = [4, 5, 4]
    assert [chunk[:2] for chunk in chunks] == [
        (seq, i + 1) for seq in range(3) for i in range(chunk_counts[seq])
    ]
    assert all(
        len(body) == 100
        for seq, chunk_number, body in chunks
        if chunk_number < chunk_counts[seq]
    )
    assert "".join(body for *_, body in chunks).count("🎂" * 250) == 3


def test_long_digest_is_preserved_when_split_in_two_or_paginated(spark, either_plan):
    reminders = [reminder(index, text="🎂" * (index % 9)) for index in range(2500)]
    entries = (
        f"\n{n}. ⏳ **{row['text']}**\n   🆔 {row['id']} | 📅 2025-02-28 23:59\n"
        for n, row in enumerate(reminders[::-1], 1)
    )
    report = "📋 **Your Reminders:**\n" + "".join(entries)
    active_df = digests.list_active_reminders(make_df(spark, reminders, REMINDERS))
    chunks_df = digests.split_long_text(digests.render_reports(active_df, ["chat_id"]))
    assert to_sorted_tuples(chunks_df, "piece", "body") == [
        (1, report[:4000]),
        (2, report[4000:]),
    ]
    pages = [report[start : start + 4000] for start in range(0, len(report), 4000)]
    assert to_sorted_tuples(
        digests.render_pages(active_df, ["chat_id"]), "piece", "body"
    ) == list(enumerate(pages, 1))


def test_split_long_text_drops_blank_remainder(spark):
    texts_df = spark.sql(
        "VALUES (1, 'abc'), (2, 'abc \n'), (3, 'abc d') AS texts(id, body)"
    )
    chunks = to_sorted_tuples(
        digests.split_long_text(texts_df, width=3), "id", "piece", "body"
    )
    assert chunks == [(1, 1, "abc"), (2, 1, "abc"), (3, 1, "abc"), (3, 2, " d")]


def test_export_import_round_trip(spark, odd):
    reminders = [
        *odd["reminders"],
        reminder(2**63 - 1, text='"\\\0\N{LINE SEPARATOR}', created_at=at(-2e9 + 0.5)),
    ]
    exported_df = backup.export_records(make_df(spark, reminders, REMINDERS))
    for (_, body), row in zip(
        to_sorted_tuples(exported_df, "id", "body"), reminders, strict=True
    ):
        assert "\n" not in body
        assert json.loads(body) == row | {
            col: row[col].isoformat() for col in backup.TIMESTAMP_COLUMNS if row[col]
        }
    imported_df = backup.import_records(
        exported_df.select(F.col("id").alias("line_no"), "body")
    )
    assert_same_rows(
        backup.get_accepted_records(imported_df).drop("line_no"), reminders
    )


def test_import_rejects_record_with_first_validation_error(spark):
    timestamp = "2025-01-09T07:05:00Z"
    record = {
        "id": 1,
        "chat_id": -2,
        "text": "",
        "created_at": timestamp,
        "updated_at": timestamp,
    }
    bad_values = [
        {"id": "1"},
        {"id": 1.0},
        {"id": True},
        {"user_id": 2**63},
        {"text": 5},
        {"completed": 0},
        {"created_at": 5},
    ]
    expected = {
        **dict.fromkeys(
            [None, "", "[]", "null", json.dumps(record)[:-1], json.dumps(record) + "x"],
            "malformed",
        ),
        **{
            json.dumps(record | extra): "unknown_key"
            for extra in [{"due": None}, {"Text": "a", "id": "1"}]
        },
        **{
            json.dumps(record | value | {"chat_id": None}): "bad_value"
            for value in bad_values
        },
        **dict.fromkeys(
            ['{"meta": {"k": 1, "k": 2}}', f'{{"n": {"9" * 1100}}}'], "unknown_key"
        ),
        **dict.fromkeys(
            ['{"text": {"k": 1, "k": 2}}', f'{{"user_id": {"9" * 1100}}}'], "bad_value"
        ),
        **dict.fromkeys(
            ['{"text": {"k": 1, "k": 2}', f'{{"user_id": 0{"9" * 1100}}}'], "malformed"
        ),
        json.dumps(record | {"text": "9" * 1100}): "ok",
        **dict.fromkeys(["{}", json.dumps(record | {"text": None})], "missing_value"),
        **dict.fromkeys(
            [
                json.dumps(record),
                json.dumps(record | {"completed": None}),
                json.dumps(record)[:-1] + ', "id": 1}',
            ],
            "ok",
        ),
    }
    lines_df = make_df(
        spark,
        ({"line_no": line_no, "body": body} for line_no, body in enumerate(expected)),
        REMINDER_IMPORTS,
    )
    statuses = to_sorted_tuples(backup.import_records(lines_df), "line_no", "status")
    assert {
        body: status for body, (_, status) in zip(expected, statuses, strict=True)
    } == expected

"""Generate small random input tables with skewed keys, closely spaced timestamps and edge-case rows.

All chats, texts and malformed payloads are synthetic test data.
"""

import json
from datetime import timedelta, timezone
from random import Random

from tests.helpers import at

HOT_CHAT_ID = 7
SECONDS_PER_DAY = 86_400

REGISTRY = [
    {
        "bot": "finance",
        "command_name": "log-finance",
        "command_key": "log_finance",
        "needs_session": True,
        "timeout_minutes": 5,
    },
    *(
        {
            "bot": "finance",
            "command_name": name,
            "command_key": name,
            "needs_session": False,
        }
        for name in ("help", "status")
    ),
    *(
        {"bot": "reminder", "command_name": name, "command_key": name}
        for name in (
            "ping",
            *(
                f"reminder{verb}"
                for verb in ("add", "list", "complete", "stats", "search", "delete")
            ),
        )
    ),
]

SESSION_OPEN_COMMANDS = [
    "/log-finance",
    "/log-finance",
    "/log-finance account=Work_Card",
    "/log-finance date=yesterday\naccount=a=b",
    "/log-finance date=2025-01-31 date=",
]
FINANCE_LINES = [
    *(
        "3, tea",
        "3, tea",
        "4.125$, Coffee",
        "1.015, cofee, Today, work card",
        "0, covfee, 2025-02-30",
        "900, tea",
        "5,,,",
    ),
    *(
        "2,500.10, fuel",
        "1.234,56 €, Miete, 1899-12-31",
        "7,5",
        ".5 ,\x1cTaxi\xa0, 2024-02-29, cash, more",
        "1e3, 🍕 night",
    ),
    *(
        "1.2.3, x",
        "٣, tea",
        "abc, food",
        "yes",
        " YES ",
        "no ",
        " ",
        "",
        None,
        "/help",
        "/status 1, tea",
        "/",
        "/Hlep",
        "/log-financ",
    ),
]
CANCEL_REPLIES = ["no", "N", "Edit", "CHANGE"]
TASKS = [
    "Buy milk",
    "buy MILK ",
    "pay 50% rent",
    "a_b\\c",
    "two\nlines",
    "Ünïcode 🎂 cake",
    "",
    " ",
    "ends in %",
    "x" * 4100,
]
SEARCH_TERMS = [
    "milk",
    "MILK",
    "m_lk",
    "%",
    "_",
    "50\\%",
    "b%k",
    "\\\\",
    "in \\",
    "o%l",
    "_ cake",
    "ü",
    "\\a",
    "a.b",
    "zzz",
    " ",
    None,
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables, keyed by table name."""
    rng = Random(seed)
    reminders = make_stored_reminders(rng)
    return {
        "bot_commands": REGISTRY,
        "finance_messages": finance_messages(rng),
        "reminder_messages": reminder_messages(rng),
        "webhook_posts": webhook_posts(rng),
        "reminders": reminders,
        "reminder_changes": reminder_changes(rng),
        "reminder_lookups": reminder_lookups(rng),
        "reminder_imports": reminder_imports(rng, reminders),
        **matrices(rng),
        "matrix_edits": matrix_edits(rng),
    }


def make_shuffled_log(
    rng: Random, entries: list[dict], steps=(0, 0, 1, 20, 60)
) -> list[dict]:
    """Assign timestamps (with ties) and out-of-order sequence numbers, duplicate some entries, and shuffle."""
    elapsed_seconds, log = 0, []
    for entry, seq in zip(
        entries, rng.sample(range(-5, 3 * len(entries)), len(entries)), strict=True
    ):
        elapsed_seconds += rng.choice(steps)
        log += [{"seq": seq, "ts": at(elapsed_seconds), **entry}] * rng.choice(
            [1] * 12 + [2, 4]
        )
    rng.shuffle(log)
    return log


def random_chat_id(rng: Random) -> int | None:
    return rng.choice([HOT_CHAT_ID] * 9 + [1, 1, 1, 2, 2, -3, 0, None])


def random_reminder_id(rng: Random) -> int:
    return rng.choice([30, rng.randint(-2, 60), rng.randint(40, 130)])


def message(rng: Random, text: str | None) -> dict:
    chat_type = rng.choice(["private"] * 20 + ["Private", "group", "supergroup", None])
    return {"chat_id": random_chat_id(rng), "chat_type": chat_type, "text": text}


def finance_messages(
    rng: Random, count: int = 1200, cancels: float = 0.02
) -> list[dict]:
    texts = (
        rng.choice(
            rng.choices(
                [SESSION_OPEN_COMMANDS, FINANCE_LINES, CANCEL_REPLIES],
                [0.35, 0.6, cancels],
            )[0]
        )
        for _ in range(count)
    )
    steps = [0, 10, 10, 20, 30, 30, 60, 60] * 12 + [
        1e-6,
        299,
        300,
        360,
        9 * SECONDS_PER_DAY,
    ]
    return make_shuffled_log(rng, [message(rng, text) for text in texts], steps)


def random_reminder_message(rng: Random) -> str | None:
    id_arg = rng.choice(
        [str(random_reminder_id(rng))] * 12
        + ["", "x", "+030", "1 2", "9" * 20, "٣", "1_0", "3.0"]
    )
    return rng.choice(
        [
            *[f"/reminderadd {rng.choice(TASKS)}"] * 4,
            *[f"/remindercomplete {id_arg}"] * 5,
            f" /ReminderDelete\n{id_arg}\x1f",
            f"/reminderlist {rng.choice(['', 'ALL', 'done', 'completed', 'what'])}",
            *[
                f"/remindersearch {rng.choice([*SEARCH_TERMS, '%', '%', '%', '%']) or ''}"
            ]
            * 2,
            "/reminderstats now",
            rng.choice(
                [
                    "/ping@bot",
                    "/PING a\rb",
                    "/écho",
                    "/remindrad x",
                    "hello",
                    " ",
                    "",
                    None,
                ]
            ),
        ]
    )


def reminder_messages(rng: Random, count: int = 400) -> list[dict]:
    return make_shuffled_log(
        rng, [message(rng, random_reminder_message(rng)) for _ in range(count)]
    )


def webhook_posts(rng: Random) -> list[dict]:
    posts = []
    for _ in range(500):
        bot = rng.choice(["finance", "finance", "reminder", "reminder", "assistant"])
        text_by_bot = {
            "finance": rng.choice(
                SESSION_OPEN_COMMANDS * 2 + FINANCE_LINES + CANCEL_REPLIES[:1]
            ),
            "reminder": random_reminder_message(rng),
            "assistant": rng.choice(
                ["@Zuvomi_Bot hi", "🎂 @zuvomi_bot", "@zuvomi_bots"]
            ),
        }
        chat_type = (
            rng.choice(["group", "supergroup", "channel", "private"])
            if bot == "assistant"
            else "private"
        )
        entity = {
            "type": "mention",
            "offset": rng.choice([0, 2, -1, None, 2**31 - 1]),
            "length": rng.choice([11, 11, 99, None]),
        }
        content = {
            "chat": {"id": random_chat_id(rng), "type": chat_type},
            "text": text_by_bot[bot],
            "entities": [entity],
        }
        body = json.dumps(
            {"update_id": rng.choice([None, 1, *range(90)]), "message": content},
            ensure_ascii=rng.random() < 0.5,
        )
        posts.append(
            {
                "bot": bot,
                "body": rng.choice(
                    [body] * 40 + [body[:-9], body + "}", "{}", '{"message": 5}', None]
                ),
            }
        )
    return make_shuffled_log(rng, posts)


def make_stored_reminders(rng: Random) -> list[dict]:
    def random_timestamp():
        return at(-rng.randint(0, 40) * SECONDS_PER_DAY + rng.choice([0, 0, 0.25]))

    return [
        {
            "id": reminder_id,
            "chat_id": HOT_CHAT_ID if reminder_id == 30 else random_chat_id(rng) or 5,
            "user_id": rng.choice([None, 11]),
            "text": rng.choice(TASKS),
            "completed": rng.random() < 0.4,
            "completed_at": rng.choice([None, random_timestamp()]),
            "created_at": random_timestamp(),
            "updated_at": random_timestamp(),
        }
        for reminder_id in sorted({30, -(2**62), *rng.sample(range(-2, 60), 45)})
    ]


def reminder_changes(rng: Random, count: int = 300) -> list[dict]:
    field_names = [
        "chat_id",
        "user_id",
        "text",
        "completed",
        "completed_at",
        "Text",
        "id",
        None,
    ]
    op_weights = {
        "insert": 20,
        "patch": 40,
        "complete": 12,
        "reopen": 12,
        "delete": 3,
        "delete_chat": 3,
        "other": 1,
    }
    changes = [
        {
            "op": op,
            "id": (
                rng.choice([random_reminder_id(rng)] * 9 + [None])
                if op != "delete"
                else rng.randint(31, 90)
            ),
            "chat_id": (
                rng.choice([1, 2, -3, 99, None])
                if op == "delete_chat"
                else random_chat_id(rng)
            ),
            "user_id": rng.choice([None, 11]),
            "text": rng.choice([*TASKS, None]),
            "completed": rng.choice([True, False, False, None]),
            "completed_at": rng.choice([None, at(0)]),
            "set_fields": rng.choice(
                [None, *[rng.choices(field_names, k=rng.randint(0, 3))] * 9]
            ),
        }
        for op in rng.choices(list(op_weights), list(op_weights.values()), k=count)
    ]
    return make_shuffled_log(rng, changes)


def reminder_lookups(rng: Random) -> list[dict]:
    lookups = [
        {
            "op": rng.choice(
                [
                    "get",
                    "list",
                    "search",
                    "search",
                    "recent",
                    "count",
                    "count_all",
                    "page",
                ]
            ),
            "id": rng.choice([random_reminder_id(rng), None]),
            "chat_id": random_chat_id(rng),
            "completed": rng.choice([True, False, None]),
            "term": rng.choice(SEARCH_TERMS),
            "days_back": rng.choice([None, 0, -1, 3, 20, 2**31 - 1, -(2**31)]),
            "max_rows": rng.choice([None, 0, -1, 1, 3, 2**31 - 1]),
            "skip_rows": rng.choice([None, -1, 0, 7, 44, 2**63 - 1]),
        }
        for _ in range(200)
    ]
    return make_shuffled_log(rng, lookups, steps=[0] * 40 + [SECONDS_PER_DAY])


def reminder_imports(rng: Random, reminders: list[dict]) -> list[dict]:
    lines = []
    for line_no in range(150):
        record = dict(rng.choice(reminders))
        record["id"] = rng.choice([record["id"], random_reminder_id(rng)])
        tz = timezone(timedelta(minutes=rng.choice([0, 330, -45])))
        record |= {
            name: value.astimezone(tz).isoformat()
            for name, value in record.items()
            if name.endswith("_at") and value
        }
        invalid_overrides = [
            {"due": None},
            {"id": "1"},
            {"chat_id": 1.0},
            {"text": None},
            {"completed": None},
            {"created_at": "2025-02-30T00:00:00Z"},
        ]
        body = json.dumps(record | rng.choice([{}] * 12 + invalid_overrides))
        lines.append(
            {
                "line_no": line_no,
                "body": rng.choice([body] * 20 + [body[:20], f"[{body}]", None]),
            }
        )
    return lines


def random_matrix_id(rng: Random) -> str:
    return rng.choice(
        ["big"] * 5 + ["a", "b", "c", "no choices", "no criteria", "unknown"]
    )


def matrices(rng: Random) -> dict[str, list[dict]]:
    shapes = {
        "big": (30, 3),
        "a": (4, 6),
        "b": (1, 1),
        "c": (5, 2),
        "no choices": (0, 2),
        "no criteria": (3, 0),
    }

    def make_axis_rows(axis: str, axis_index: int) -> list[dict]:
        return [
            {
                "matrix_id": matrix_id,
                f"{axis}_id": str(i),
                "name": rng.choice("AAABCDÉf🎂"),
                "position": rng.randint(-1, 6),
            }
            for matrix_id, shape in shapes.items()
            for i in range(shape[axis_index])
        ]

    cells = [
        {
            "matrix_id": matrix_id,
            "choice_id": str(choice_id),
            "criterion_id": str(criterion_id),
            "grade": rng.choice([1, 1, 2, 2, 2, 3, 10, 0, -4, None, 2**31 - 1]),
            "notes": rng.choice(["", "", None, " ", "fine", "two\nlines"]),
        }
        for matrix_id, (num_choices, num_criteria) in {**shapes, "gone": (1, 1)}.items()
        for choice_id in range(num_choices + 1)
        for criterion_id in range(num_criteria + 1)
        if rng.random() < 0.8
    ]
    return {
        "matrix_choices": make_axis_rows("choice", 0),
        "matrix_criteria": make_axis_rows("criterion", 1),
        "matrix_cells": cells,
    }


def matrix_edits(rng: Random, count: int = 500) -> list[dict]:
    ops = ["set_grade", "set_notes", "add_choice", "move_up", "move_down"] * 2 + [
        "add_criterion",
        "delete_choice",
        "delete_criterion",
        "x",
    ]
    edits = [
        {
            "matrix_id": random_matrix_id(rng),
            "op": rng.choice(ops),
            "choice_id": rng.choice([None, *map(str, [*range(8), *range(36)])]),
            "criterion_id": rng.choice([None, *"1234567"]),
            "position": rng.choice(
                [None, -1, 2**31 - 1, -(2**31), *range(6), *range(33)]
            ),
            "grade": rng.choice([None, 0, 4, 9, 11]),
            "notes": rng.choice([None, "", "new"]),
        }
        for _ in range(count)
    ]
    return make_shuffled_log(rng, edits)

"""Test queries against hand-computed results on a small synthetic dataset covering ties, nulls and boundary values."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tallyhouse.queries.catalog import all_queries
from tests.helpers import assert_same_rows, at, write_data_dir
from tests.odd_tables import SECONDS_PER_DAY, REGISTRY

# Offsets in seconds from the start of the logs, Saturday 1 March 2025.
MONDAY = 2 * SECONDS_PER_DAY
APRIL = 31 * SECONDS_PER_DAY


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


def log(columns: str, *values: tuple, **defaults) -> list[dict]:
    """Build log rows with `seq` starting at 1 and `ts` derived from `second` (default 0).

    Rows are returned in reverse order, followed by a duplicate of the fourth input row.
    """
    entries = [
        {"seq": seq, "ts": at(row.get("second", 0)), **defaults, **row}
        for seq, row in enumerate(rows(columns, *values), 1)
    ]
    return [*entries[::-1], entries[3]]


TABLES = {
    "bot_commands": REGISTRY,
    "finance_messages": log(
        "second chat_id text chat_type",
        (0, 1, "/log-finance account=My_Card"),
        (10, 1, "20, Tea, yesterday"),
        (11, 1, " Yes"),
        (20, 1, "2, tea"),
        (20, 1, "2, tea"),  # seq 5
        (30, 1, "2, tea, soon"),
        (300, 1, "21, TEA, 2025-02-30"),
        (300.5, 1, "7, late"),
        (0, 2, "/log-finance"),
        (5, 2, "0, "),  # seq 10
        (20, 2, "No"),
        (30, 2, "3, bus"),
        (APRIL, 1, "/log-finance account=my_card"),
        (APRIL + 1, 1, "4, bus"),
        (MONDAY, 3, "5, never opened"),  # seq 15
        (MONDAY - 1, 3, "/Help"),
        (MONDAY, 3, "/hlep"),
        (MONDAY, 3, "/xyz"),
        (0, 4, "/help", "group"),
        (0, None, "/help"),  # seq 20
        (MONDAY, 3, "/status"),
        (APRIL + 2, 1, "12, Air"),
        (4, 2, "0, zoo"),
        chat_type="private",
    ),
    "reminders": rows(
        "id chat_id text completed completed_at created_at updated_at",
        (1, 1, "Milk", False, None, at(-7 * SECONDS_PER_DAY), at(-7 * SECONDS_PER_DAY)),
        (
            5,
            1,
            " milk ",
            False,
            at(-SECONDS_PER_DAY),
            at(-7 * SECONDS_PER_DAY),
            at(-7 * SECONDS_PER_DAY),
        ),
        (6, 1, "Milk", True, None, at(-7 * SECONDS_PER_DAY - 1), at(-SECONDS_PER_DAY)),
        (
            90,
            2,
            "\x1c",
            True,
            at(-3 * SECONDS_PER_DAY),
            at(-2 * SECONDS_PER_DAY),
            at(-4 * SECONDS_PER_DAY),
        ),
    ),
    "reminder_lookups": log(
        "op id chat_id completed max_rows days_back skip_rows",
        ("get", 5, 2),
        ("get", 2),
        ("get", None),
        ("list", None, 1),
        ("list", None, 1, False, 1),  # seq 5
        ("list", None, 1, True, 0),
        ("list", None, None),
        ("recent", None, 1),
        ("recent", None, 2, None, None, 0),
        ("recent", None, 2, False, -1, 2),  # seq 10
        ("count", None, 1),
        ("count", None, 1, False),
        ("count", None, 9),
        ("count_all", None, 1),
        ("page", None, None, None, 5, None, 2),  # seq 15
        ("page", None, None, None, None, None, 4),
        ("page", None, None, None, 1, None, -1),
    ),
    "reminder_messages": log(
        "second chat_id text",
        (0, 1, "/reminderlist DONE"),
        (60, 1, "/ReminderComplete 1"),
        (60, 1, "/remindercomplete 1"),
        (70, 2, "/reminderdelete 1"),
        (80, 1, "/reminderdelete 1"),  # seq 5
        (179, 2, "/reminderadd it's"),
        (179, 2, "/remindersearch IT_"),
        (200, 1, "/remindercomplete 91"),
        (200, 3, "/reminderlist"),
        (200, 0, "/ping"),  # seq 10
        (200, 1, "/remindersearch bread"),
        (200, 1, "/reminderdelete x"),
        (200, 1, "/reminderstats"),
        (200, 1, "/remindersearch"),
        (200, 1, "/pong"),  # seq 15
        (200, 1, "hello"),
    ),
    "matrix_choices": rows(
        "matrix_id choice_id name position",
        ("m", "c", "Van", 1),
        ("m", "a", "Van", 1),
        ("m", "b", "Bus", 0),
        ("n", "a", "Solo", 0),
        ("o", "a", "Bus", 0),
    ),
    "matrix_criteria": rows(
        "matrix_id criterion_id name position",
        ("m", "z", "Age", 1),
        ("m", "x", "Cost", 0),
        ("m", "y", "Cost", 1),
        ("o", "x", "Fun", 0),
    ),
    "matrix_cells": rows(
        "matrix_id choice_id criterion_id grade notes",
        ("m", "a", "x", 11, "dear"),
        ("m", "a", "y", None, " "),
        ("m", "a", "z", -1),
        ("m", "b", "x", 4, "fair"),
        ("m", "b", "y", 3),
        ("m", "b", "z", 3, ""),
        ("m", "c", "z", 2, "old"),
        ("m", "gone", "x", 9, "lost"),
        ("m", "a", "gone", 7),
        ("o", "a", "x", 10),
    ),
    "matrix_edits": log(
        "op choice_id criterion_id",
        ("delete_choice", "gone"),
        ("delete_choice", None, "y"),
        ("delete_criterion", "a", "x"),
        ("delete_choice", "b"),
        matrix_id="m",
    ),
}

COMPLETED_LIST = (
    "📋 **Your Reminders:**\n\n1. ✅ **Milk**\n   🆔 6 | 📅 2025-02-21 23:59\n"
)
SEARCH_RESULT = "🔍 **Search Results for 'IT_':**\n\n1. ⏳ **it's**\n   🆔 91 | 📅 2025-03-01 00:02\n"
COMPLETION = "✅ **Reminder Completed!**\n\n📝 **Text:** Milk\n🆔 **ID:** 1\n⏰ **Completed at:** 2025-03-01 00:01"
ENTRY_SUM_COLUMNS = "matrix_id entry_id position cells grade_sum"
UNEDITED_ROWS = [("n", "a", 0, 0, 0), ("o", "a", 0, 1, 10), ("o", "x", 0, 1, 10)]

EXPECTED = {
    "route_commands": rows(
        "bot seq route needs_session timeout_minutes",
        *(("finance", seq, "known", True, 5) for seq in (1, 9, 13)),
        *(
            ("finance", seq, "plain", False, 0)
            for seq in (*range(2, 9), 10, 11, 12, 14, 15, 22, 23)
        ),
        *(("finance", seq, "unknown", False, 0) for seq in (16, 17, 18)),
        *(("finance", seq, "ignored", False, 0) for seq in (19, 20)),
        ("finance", 21, "known", False, 0),
        *(
            ("reminder", seq, "known", False, 0)
            for seq in (*range(1, 10), *range(11, 15))
        ),
        ("reminder", 10, "ignored", False, 0),
        ("reminder", 15, "unknown", False, 0),
        ("reminder", 16, "plain", False, 0),
    ),
    "command_audit": [
        {
            "seq": seq,
            "log_line": f"Command executed: /reminder{action} by chat_id {chat_id} with args: '{args}'",
        }
        for seq, action, chat_id, args in [
            (1, "list", 1, "DONE"),
            (2, "complete", 1, "1"),
            (3, "complete", 1, "1"),
            (4, "delete", 2, "1"),
            (5, "delete", 1, "1"),
            (6, "add", 2, "it's"),
            (7, "search", 2, "IT_"),
            (8, "complete", 1, "91"),
            (9, "list", 3, ""),
            (11, "search", 1, "bread"),
            (12, "delete", 1, "x"),
            (13, "stats", 1, ""),
            (14, "search", 1, ""),
        ]
    ],
    "unknown_command_suggestions": rows(
        "bot command uses suggestion distance",
        ("finance", "Help", 1, "help", 0),
        ("finance", "hlep", 1, "help", 2),
        ("finance", "xyz", 1, None, None),
        ("reminder", "pong", 1, "ping", 1),
    ),
    "chat_retention": rows(
        "bot cohort_week week_no active_chats cohort_chats retention",
        ("finance", date(2025, 2, 24), 0, 3, 3, 1.0),
        ("finance", date(2025, 2, 24), 1, 1, 3, 1 / 3),
        ("finance", date(2025, 2, 24), 5, 1, 3, 1 / 3),
        ("reminder", date(2025, 2, 24), 0, 3, 3, 1.0),
    ),
    "busiest_chats_approx": rows(
        "bot chat_id estimated_rows bot_rows",
        *(
            ("finance", chat_id, count, 23)
            for chat_id, count in {1: 12, 2: 5, 3: 5, 4: 1}.items()
        ),
        *(
            ("reminder", chat_id, count, 17)
            for chat_id, count in {0: 1, 1: 11, 2: 4, 3: 1}.items()
        ),
    ),
    "open_session_count": rows(
        "instant opened closed held",
        (at(0), 2, 0, 2),
        (at(20), 0, 1, 1),
        (at(300.5), 0, 1, 0),
        (at(APRIL), 1, 0, 1),
        (at(APRIL + 360), 0, 1, 0),
    ),
    "session_funnel": rows(
        "day sessions productive cancelled expired swept transactions invalid_lines median_wait",
        (date(2025, 3, 1), 2, 2, 1, 1, 0, 7, 1, 7.0),
        (date(2025, 4, 1), 1, 1, 0, 0, 1, 2, 0, 1.0),
    ),
    "transaction_confirmations": rows(
        "seq reply_seq verdict",
        (2, 3, "confirmed"),
        (4, 5, "retyped"),
        (10, 11, "disowned"),
        *(
            (seq, reply_seq, "unconfirmed")
            for seq, reply_seq in {5: 6, 6: 7, 7: 8, 14: 22, 22: None, 23: 10}.items()
        ),
    ),
    "lost_entries": rows(
        "seq outcome amount last_open_seq seconds_late",
        (8, "expired", 7.0, 1, 0.5),
        (12, "plain", 3.0, 9, -270.0),
        (15, "plain", 5.0, None, None),
    ),
    "monthly_spending": rows(
        "chat_id month category transactions unresolved_dates total share",
        (1, "2025-02", "tea", 1, 0, 20.0, 1.0),
        (1, "2025-03", "tea", 4, 2, 27.0, 1.0),
        (1, "2025-04", "air", 1, 0, 12.0, 0.75),
        (1, "2025-04", "bus", 1, 0, 4.0, 0.25),
        (2, "2025-03", "", 1, 0, 0.0, None),
        (2, "2025-03", "zoo", 1, 0, 0.0, None),
    ),
    "spending_rollup": rows(
        "depth month account category transactions chats total largest",
        (0, "*", "*", "*", 9, 2, 63.0, 21.0),
        (1, "2025-03", "*", "*", 7, 2, 47.0, 21.0),
        (1, "2025-04", "*", "*", 2, 1, 16.0, 12.0),
        (2, "2025-03", "debit card", "*", 2, 1, 0.0, 0.0),
        (2, "2025-03", "my card", "*", 5, 1, 47.0, 21.0),
        (2, "2025-04", "my card", "*", 2, 1, 16.0, 12.0),
        (3, "2025-03", "debit card", "", 1, 1, 0.0, 0.0),
        (3, "2025-03", "debit card", "zoo", 1, 1, 0.0, 0.0),
        (3, "2025-03", "my card", "tea", 5, 1, 47.0, 21.0),
        (3, "2025-04", "my card", "air", 1, 1, 12.0, 12.0),
        (3, "2025-04", "my card", "bus", 1, 1, 4.0, 4.0),
    ),
    "account_running_totals": rows(
        "seq entry_no running_total month_total",
        (2, 1, 20.0, 20.0),
        (4, 2, 22.0, 22.0),
        (5, 3, 24.0, 24.0),
        (6, 4, 26.0, 26.0),
        (7, 5, 47.0, 47.0),
        (14, 6, 51.0, 4.0),
        (22, 7, 63.0, 16.0),
        (23, 1, 0.0, 0.0),
        (10, 2, 0.0, 0.0),
    ),
    "unusual_expenses": rows(
        "seq category amount group_size median_amount", (7, "tea", 21.0, 5, 2.0)
    ),
    "chat_overview": rows(
        "chat_id transactions spent last_expense_at top_category active_reminders completed_reminders oldest_active_at",
        (1, 7, 63.0, at(APRIL + 2), "tea", 1, 1, at(-7 * SECONDS_PER_DAY)),
        (2, 2, 0.0, at(5), "", 1, 1, at(179)),
    ),
    "lookup_by_id": rows(
        "seq found id chat_id text",
        (1, True, 5, 1, " milk "),
        (2, False, 2, None, None),
        (3, False, None, None, None),
    ),
    "reminders_for_chats": rows(
        "seq n id", (4, 1, 5), (4, 2, 1), (4, 3, 6), (5, 1, 5), (6, 1, 6)
    ),
    "recent_reminders": rows("seq n id", (8, 1, 5), (8, 2, 1), (10, 1, 90)),
    "count_reminders": rows("seq matches", (11, 3), (12, 2), (13, 0), (14, 4)),
    "page_records": rows("seq row_no id", (15, 3, 6), (15, 4, 90), (17, 1, 1)),
    "reminder_stats": rows(
        "chat_id total completed active rate_text",
        (1, 3, 1, 2, "33.3"),
        (2, 1, 1, 0, "100.0"),
    ),
    "reminder_backlog_daily": rows(
        "chat_id day created finished backlog",
        (1, date(2025, 2, 21), 1, 0, 1),
        (1, date(2025, 2, 22), 2, 0, 3),
        (1, date(2025, 2, 28), 0, 1, 2),
        (2, date(2025, 2, 27), 1, 1, 0),
    ),
    "reminder_table_audit": rows(
        "id issue first_id",
        (5, "stray_stamp", None),
        (5, "duplicate_active", 1),
        (6, "missing_stamp", None),
        *(
            (90, issue, None)
            for issue in (
                "blank_text",
                "completed_before_created",
                "updated_before_created",
            )
        ),
    ),
    "check_ownership": rows(
        "seq status",
        (2, "ok"),
        (3, "ok"),
        (4, "not_owner"),
        (5, "ok"),
        (8, "not_found"),
        (12, "invalid_id"),
    ),
    "answer_list_requests": rows("seq n id", (1, 1, 6)),
    "reminder_history": rows(
        "id version seq completed valid_from valid_to ended_by",
        (1, 1, None, False, at(-7 * SECONDS_PER_DAY), at(60), "completed"),
        (1, 2, 2, True, at(60), at(60), "completed"),
        (1, 3, 3, True, at(60), at(80), "deleted"),
        (5, 1, None, False, at(-7 * SECONDS_PER_DAY), None, None),
        (6, 1, None, True, at(-SECONDS_PER_DAY), None, None),
        (90, 1, None, True, at(-4 * SECONDS_PER_DAY), None, None),
        (91, 1, 6, False, at(179), None, None),
    ),
    "reminder_list_messages": rows("seq chat_id piece body", (1, 1, 1, COMPLETED_LIST)),
    "reminder_search_messages": rows(
        "seq chat_id entries body", (7, 2, 1, SEARCH_RESULT)
    ),
    "reminder_outbox": rows(
        "seq body",
        (
            1,
            f"{COMPLETED_LIST}\n\n**Usage:**\n• `/reminderlist` - Show active reminders\n"
            "• `/reminderlist all` - Show all reminders\n• `/reminderlist completed` - Show completed reminders",
        ),
        (2, COMPLETION),
        (3, COMPLETION),
        (4, "❌ You can only delete your own reminders."),
        (
            5,
            "🗑️ **Reminder Deleted Successfully!**\n\n📝 **Text:** Milk\n🆔 **ID:** 1\n\n"
            "The reminder has been permanently removed from the database.",
        ),
        (
            6,
            "✅ **Reminder Added Successfully!**\n\n📝 **Text:** it's\n🆔 **ID:** 91\n📊 **Total reminders:** 2\n\n"
            "Your reminder has been saved to the database.",
        ),
        (7, SEARCH_RESULT),
        (8, "❌ Reminder not found or doesn't belong to you."),
        (
            9,
            "📋 **No active reminders found.**\n\nUse `/reminderadd <text>` to add a new reminder.",
        ),
        (
            11,
            "🔍 **No reminders found matching 'bread'**\n\nTry a different search term or add a new reminder.",
        ),
        (12, "❌ Please provide a valid reminder ID (number)."),
        (
            13,
            "📊 **Your Reminder Statistics**\n\n📋 **Total reminders:** 2\n✅ **Completed:** 1\n⏳ **Active:** 1\n"
            "📈 **Completion rate:** 50.0%\n\nKeep up the good work! 🎉",
        ),
        (14, "❌ Please provide search text.\nUsage: `/remindersearch groceries`"),
    ),
    "dense_grid": rows(
        "matrix_id choice_id criterion_id has_cell shown_grade scored_grade notes",
        ("m", "a", "x", True, 11, 11, "dear"),
        ("m", "a", "y", True, None, 0, " "),
        ("m", "a", "z", True, -1, -1, ""),
        ("m", "b", "x", True, 4, 4, "fair"),
        ("m", "b", "y", True, 3, 3, ""),
        ("m", "b", "z", True, 3, 3, ""),
        ("m", "c", "x", False, 5, 0, ""),
        ("m", "c", "y", False, 5, 0, ""),
        ("m", "c", "z", True, 2, 2, "old"),
        ("o", "a", "x", True, 10, 10, ""),
    ),
    "score_choices": rows(
        "matrix_id choice_id total average rank medal scores",
        ("m", "b", 10, 3.33, 1, "gold", rows("name grade", ("Age", 3), ("Cost", 3))),
        ("m", "a", 10, 3.33, 2, "silver", rows("name grade", ("Age", -1), ("Cost", 0))),
        ("m", "c", 2, 0.67, 3, "bronze", rows("name grade", ("Age", 2), ("Cost", 0))),
        ("n", "a", 0, None, 1, "gold", []),
        ("o", "a", 10, 10.0, 1, "gold", rows("name grade", ("Fun", 10))),
    ),
    "pivot_by_choice": rows(
        "matrix_id choice_id criterion_names grades",
        ("m", "a", ["Cost", "Cost", "Age"], [11, 0, -1]),
        ("m", "b", ["Cost", "Cost", "Age"], [4, 3, 3]),
        ("m", "c", ["Cost", "Cost", "Age"], [0, 0, 2]),
        ("n", "a", [], []),
        ("o", "a", ["Fun"], [10]),
    ),
    "pivot_by_criterion": rows(
        "matrix_id criterion_id choice_ids grades",
        ("m", "x", ["b", "a", "c"], [4, 11, 0]),
        ("m", "y", ["b", "a", "c"], [3, 0, 0]),
        ("m", "z", ["b", "a", "c"], [3, -1, 2]),
        ("o", "x", ["a"], [10]),
    ),
    "collect_notes": rows(
        "matrix_id entry_id notes",
        ("m", "a", ["Cost: dear", "Cost:  "]),
        ("m", "b", ["Cost: fair"]),
        ("m", "c", ["Age: old"]),
        ("m", "x", ["Bus: fair", "Van: dear"]),
        ("m", "y", ["Van:  "]),
        ("m", "z", ["Van: old"]),
        *((matrix_id, entry_id, []) for matrix_id, entry_id, *_ in UNEDITED_ROWS),
    ),
    "matrix_integrity_audit": rows(
        "matrix_id choices criteria orphan_cells missing_cells cleared_grades out_of_range repeated_names clean",
        ("m", 3, 3, 2, 2, 1, 2, 1, False),
        ("n", 1, 0, 0, 0, 0, 0, 0, False),
        ("o", 1, 1, 0, 0, 0, 0, 0, True),
    ),
    "winner_sensitivity": rows(
        "matrix_id criterion_id winner winner_without total_without margin_without decisive",
        ("m", "x", "b", "b", 6, 4, False),
        ("m", "y", "b", "a", 10, 3, True),
        ("m", "z", "b", "a", 11, 4, True),
        ("o", "x", "a", "a", 0, None, False),
    ),
    "choice_leaderboard": rows(
        "name entries matrices gold silver bronze win_rate mean_grade",
        ("Bus", 1, 1, 1, 0, 0, 1.0, 10 / 3),
        ("Van", 2, 1, 0, 1, 1, 0.0, 2.0),
    ),
    "prune_matrices": rows(
        ENTRY_SUM_COLUMNS,
        ("m", "a", 0, 2, -1),
        ("m", "c", 1, 1, 2),
        ("m", "y", 0, 1, 0),
        ("m", "z", 1, 2, 1),
        *UNEDITED_ROWS,
    ),
    "delete_choices": rows(
        ENTRY_SUM_COLUMNS,
        ("m", "a", 0, 3, 10),
        ("m", "c", 1, 1, 2),
        ("m", "x", 0, 1, 11),
        ("m", "y", 1, 1, 0),
        ("m", "z", 2, 2, 1),
        *UNEDITED_ROWS,
    ),
    "delete_criteria": rows(
        ENTRY_SUM_COLUMNS,
        ("m", "b", 0, 2, 6),
        ("m", "a", 1, 2, -1),
        ("m", "c", 2, 1, 2),
        ("m", "y", 0, 2, 3),
        ("m", "z", 1, 3, 4),
        *UNEDITED_ROWS,
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    data_dir = write_data_dir(tmp_path_factory.mktemp("worked"), TABLES)
    queries = all_queries()
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda name=name: queries[name](spark, data_dir).toArrow()
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_results(results, name):
    assert_same_rows(
        results[name].result().select(list(EXPECTED[name][0])), EXPECTED[name]
    )

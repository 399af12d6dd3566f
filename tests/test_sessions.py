"""Test sessionization, the ledger and their reports. All chat messages are synthetic."""

from random import Random

import pytest

from tallyhouse.operators.finance import ledger, session_reports, spelling, spending
from tallyhouse.operators.finance.rules import SessionRules
from tallyhouse.operators.finance.sessions import session_intervals, sessionize
from tallyhouse.schemas import MESSAGES
from tallyhouse.sources.tables import load
from tests import odd_tables
from tests.helpers import assert_same_rows, at, make_df, records, to_sorted_tuples
from tests.one_at_a_time import tag_messages

TRACE = [
    (0, "5, tea", "plain"),
    (10, "/log-finance account=cash", "opened"),
    (20, "30$, food", "transaction"),
    (30, "yes", "invalid"),
    (40, "/log-finance", "invalid"),
    (310, "2, gum", "transaction"),
    (320, "/log-finance", "expired"),
    (330, "/log-finance", "opened"),
    (340, "NO", "cancelled"),
    (420, "/log-finance", "opened"),
    (780, "/help", "command"),
]


def chat(events) -> list[dict]:
    return [
        {
            "seq": seq,
            "ts": at(second),
            "chat_id": 1,
            "chat_type": "private",
            "text": text,
        }
        for seq, (second, text, *_) in enumerate(events)
    ]


def assert_tags_match_reference(spark, messages: list[dict]) -> None:
    assert_same_rows(
        sessionize(make_df(spark, messages, MESSAGES)).select(
            "seq", "outcome", "open_seq"
        ),
        tag_messages(messages),
    )


def test_sessionize_handles_expiry_cancellation_and_sweep_with_duplicate_rows(
    spark, either_plan
):
    tagged_df = sessionize(make_df(spark, chat(TRACE) * 2, MESSAGES))
    assert to_sorted_tuples(tagged_df, "seq", "outcome") == [
        (seq, outcome) for seq, (_, _, outcome) in enumerate(TRACE)
    ]
    assert to_sorted_tuples(
        session_intervals(tagged_df),
        "opened_at",
        "closed_at",
        "close_reason",
        "transactions",
        "invalid_lines",
    ) == [
        (at(10), at(320), "expired", 2, 2),
        (at(330), at(340), "cancelled", 0, 0),
        (at(420), at(780), "swept", 0, 0),
    ]


def test_overdue_session_stays_open_until_swept(spark):
    sessions_df = session_intervals(sessionize(make_df(spark, chat(TRACE), MESSAGES)))
    open_sessions = {
        second: to_sorted_tuples(
            session_reports.get_open_sessions_at(sessions_df, at(second)), "overdue"
        )
        for second in (720, 721, 780)
    }
    assert open_sessions == {720: [(False,)], 721: [(True,)], 780: []}


@pytest.mark.parametrize(("seed", "cancels"), [(2, 0.0), (3, 0.01), (4, 0.3)])
def test_random_chats_match_reference(spark, either_plan, seed, cancels):
    assert_tags_match_reference(
        spark, odd_tables.finance_messages(Random(seed), cancels=cancels)
    )


def test_split_chats_with_few_or_no_gaps_or_cancellations_match_reference(
    spark, split_hot_keys
):
    rng = Random(5)
    assert_tags_match_reference(
        spark, odd_tables.finance_messages(Random(6), cancels=0.003)
    )
    assert_tags_match_reference(
        spark,
        chat((step * 7, rng.choice(["/log-finance", "1, a"])) for step in range(2000)),
    )


def test_split_long_and_short_bursts_with_cancellations_match_reference(
    spark, split_hot_keys
):
    rng, events = Random(7), []
    for minute in range(400):
        texts = rng.choices(["/log-finance", "1, a", "no"], [5, 12, 0.4], k=4)
        last_text = "no" if minute in (149, 159, 179, 299, 309) else "/log-finance"
        events += [
            (minute * 60 + second, text)
            for second, text in zip((0, 7, 7, 30, 59), [*texts, last_text], strict=True)
        ]
    assert_tags_match_reference(spark, chat(events) * 2)


def test_open_command_with_same_timestamp_as_cancellation_continues_burst(
    spark, split_hot_keys
):
    cycle = [
        (540, "/log-finance"),
        (599, "no"),
        (599, "/log-finance"),
        (600, "1, a"),
        (610, "no"),
    ]
    events = [
        (1200 * repeat + second, text) for repeat in range(30) for second, text in cycle
    ]
    assert_tags_match_reference(spark, chat(events))


def test_single_session_can_span_all_slices(spark, split_hot_keys):
    assert_tags_match_reference(
        spark, chat([(0, "/log-finance"), *[(1, "1, a"), (1, "/log-finance")] * 200])
    )


def test_sweeps_align_to_minute_boundaries_before_unix_epoch(spark, either_plan):
    offset_seconds = -60 * 365 * 86_400
    assert_tags_match_reference(
        spark, chat((offset_seconds + second, text) for second, text, _ in TRACE)
    )


def test_default_rules_match_registry(spark, data_root):
    registry_df = load(spark, f"{data_root}/sf0.001", "bot_commands")
    assert SessionRules.from_registry(registry_df) == SessionRules()
    with pytest.raises(ValueError, match="0 commands"):
        SessionRules.from_registry(registry_df, "reminder")


def test_custom_lifetime_and_sweep_interval_match_reference(spark, odd, either_plan):
    tagged_df = sessionize(
        make_df(spark, odd["finance_messages"], MESSAGES),
        SessionRules(lifetime_seconds=70, sweep_seconds=600),
    )
    assert_same_rows(
        tagged_df.select("seq", "outcome", "open_seq"),
        tag_messages(odd["finance_messages"], 70, 600),
    )


def test_session_options_override_fields_without_shifting_positions(spark):
    texts = [
        "/log-finance date=2024-01-15",
        "5, tea, cash",
        "no",
        "/log-finance date= account=cash",
        "4.125, tea, monday, card",
    ]
    transactions_df = ledger.with_receipts(
        ledger.transactions(
            sessionize(make_df(spark, chat(enumerate(texts)), MESSAGES))
        )
    )
    assert to_sorted_tuples(transactions_df, "seq", "log_line") == [
        (1, "✅ Transaction logged: 5.00$, tea, 2024-01-15, debit card"),
        (4, "✅ Transaction logged: 4.12$, tea, monday, cash"),
    ]


def test_comma_in_amount_is_parsed_as_delimiter_and_flagged(spark):
    tagged_df = sessionize(
        make_df(
            spark,
            chat(enumerate(["/log-finance", "2,500.10, fuel", "7,5", "3,tea"])),
            MESSAGES,
        )
    )
    flagged = to_sorted_tuples(
        ledger.find_misparsed_amounts(tagged_df),
        "booked_amount",
        "booked_category",
        "meant_amount",
        "meant_category",
    )
    assert flagged == [(2.0, "500.10", 2500.1, "fuel"), (7.0, "5", 7.5, None)]


def test_recurring_expenses_span_year_boundary_and_end_at_duplicate_charge(spark):
    months = [
        "2024-11",
        "2024-12",
        "2025-01",
        "2025-02",
        "2025-02",
        "2025-03",
        "2025-04",
        "2025-05",
        "2025-06",
        "2025-08",
    ]
    transactions_df = spark.sql(
        "SELECT explode(split(:months, ',')) AS month", {"months": ",".join(months)}
    ).selectExpr(
        "1L AS chat_id",
        "if(month > '2025', 'Gym', 'gym') AS category",
        "9.5D AS amount",
        "timestamp(month || '-01T00:00:00Z') AS ts",
    )
    runs = to_sorted_tuples(
        spending.find_recurring_expenses(transactions_df),
        "first_month",
        "last_month",
        "months",
    )
    assert runs == [("2024-11", "2025-01", 3), ("2025-03", "2025-06", 4)]


def test_spelling_variants_are_grouped_transitively_at_edit_distance_one(spark):
    category_counts = {
        "coffee": 9,
        "cofee": 1,
        "cofeé": 1,
        "coffees": 9,
        "cofefe1": 1,
        "ocffee": 2,
        "cofe": 1,
        "🍕 bar": 1,
        "🍔 bar": 2,
        "": 3,
    }
    counts_df = spark.createDataFrame(
        list(category_counts.items()), "category string, transactions long"
    )
    canonical = {
        row["category"]: row["canonical"]
        for row in records(spelling.group_spelling_variants(counts_df))
    }
    expected_merges = {
        "cofee": "coffee",
        "cofeé": "coffee",
        "coffees": "coffee",
        "🍕 bar": "🍔 bar",
    }
    assert canonical == {
        category: expected_merges.get(category, category)
        for category in category_counts
    }

"""Render the bot's replies to reminder commands."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from tallyhouse.functions.text import render_template
from tallyhouse.functions.times import format_minute
from tallyhouse.operators.reminders.digests import (
    LIST_HEADER,
    MAX_MESSAGE_LENGTH,
    SEARCH_HEADER,
    split_into_chunks,
    render_pages,
)
from tallyhouse.operators.reminders.replay import (
    ADD,
    COMPLETE,
    DELETE,
    SEARCH,
    CommandReplay,
)

# Reply templates for changes (keyed by command and status), lists (keyed by view), stats and searches.
_INVALID_ID_REPLY = "❌ Please provide a valid reminder ID (number)."
_NOT_FOUND_REPLY = "❌ Reminder not found or doesn't belong to you."
CHANGE_REPLIES = {
    f"{ADD} ok": (
        "✅ **Reminder Added Successfully!**\n\n📝 **Text:** {text}\n🆔 **ID:** {reminder_id}\n"
        "📊 **Total reminders:** {chat_total}\n\nYour reminder has been saved to the database."
    ),
    f"{ADD} missing_text": "❌ Please provide reminder text.\nUsage: `/reminderadd Buy groceries tomorrow`",
    f"{COMPLETE} ok": (
        "✅ **Reminder Completed!**\n\n📝 **Text:** {text}\n🆔 **ID:** {reminder_id}\n"
        "⏰ **Completed at:** {minute}"
    ),
    f"{COMPLETE} missing_id": "❌ Please provide reminder ID.\nUsage: `/remindercomplete 123`",
    f"{COMPLETE} invalid_id": _INVALID_ID_REPLY,
    f"{COMPLETE} not_found": _NOT_FOUND_REPLY,
    f"{COMPLETE} not_owner": _NOT_FOUND_REPLY,
    f"{DELETE} ok": (
        "🗑️ **Reminder Deleted Successfully!**\n\n📝 **Text:** {text}\n🆔 **ID:** {reminder_id}\n\n"
        "The reminder has been permanently removed from the database."
    ),
    f"{DELETE} missing_id": "❌ Please provide reminder ID.\nUsage: `/reminderdelete 123`",
    f"{DELETE} invalid_id": _INVALID_ID_REPLY,
    f"{DELETE} not_found": "❌ Reminder not found.",
    f"{DELETE} not_owner": "❌ You can only delete your own reminders.",
}
EMPTY_LIST_REPLIES = {
    "active": "📋 **No active reminders found.**\n\nUse `/reminderadd <text>` to add a new reminder.",
    "completed": "📋 **No completed reminders found.**\n\nUse `/reminderlist` to see active reminders.",
    "all": "📋 **No reminders found.**\n\nUse `/reminderadd <text>` to add your first reminder.",
}
LIST_FOOTER = (
    "\n\n**Usage:**\n• `/reminderlist` - Show active reminders\n• `/reminderlist all` - Show all reminders\n"
    "• `/reminderlist completed` - Show completed reminders"
)
STATS_REPLY = (
    "📊 **Your Reminder Statistics**\n\n📋 **Total reminders:** {total}\n✅ **Completed:** {completed}\n"
    "⏳ **Active:** {active}\n📈 **Completion rate:** {rate_text}%\n\nKeep up the good work! 🎉"
)
NO_TERM_REPLY = "❌ Please provide search text.\nUsage: `/remindersearch groceries`"
NO_MATCH_REPLY = "🔍 **No reminders found matching '{term}'**\n\nTry a different search term or add a new reminder."

_KEYS = ["seq", "chat_id"]


def render_replies(replay: CommandReplay, width: int = MAX_MESSAGE_LENGTH) -> DataFrame:
    """Render one reply per replayed command, using the table state as of that command.

    Each row has the command's `seq` and `chat_id`, a 1-based chunk number `piece`, and that chunk's `body`. Chunks
    have at most `width` code points, so each fits in a message and long lists are never held in memory in full.
    """
    no_term_replies = _build_reply_chunks(
        replay.commands_named(SEARCH).filter("args = ''"), lit(NO_TERM_REPLY), width
    )
    replay.prepare_answers()
    # Render reply types concurrently: each runs a series of jobs, many too small to saturate the cluster.
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(no_term_replies.sparkSession)(renderer),
                replay,
                width,
            )
            for renderer in (
                _render_change_replies,
                _render_stats_replies,
                _render_list_replies,
                _render_search_replies,
            )
        ]
    return reduce(DataFrame.union, (future.result() for future in futures)).union(
        no_term_replies
    )


def _render_list_replies(replay: CommandReplay, width: int) -> DataFrame:
    empty_reply = _render_template_by_key(EMPTY_LIST_REPLIES, col("shown"))
    return render_pages(
        replay.list_replies(), _KEYS, LIST_HEADER, width, LIST_FOOTER, empty_reply
    )


def _render_search_replies(replay: CommandReplay, width: int) -> DataFrame:
    return render_pages(
        replay.search_replies(),
        _KEYS,
        SEARCH_HEADER,
        width,
        empty=render_template(NO_MATCH_REPLY),
    )


def _render_change_replies(replay: CommandReplay, width: int) -> DataFrame:
    outcomes = replay.outcomes().withColumn(
        "verdict", concat_ws(" ", "command", "status")
    )
    return _build_reply_chunks(
        outcomes,
        _render_template_by_key(
            CHANGE_REPLIES, col("verdict"), minute=format_minute("ts")
        ),
        width,
    )


def _render_stats_replies(replay: CommandReplay, width: int) -> DataFrame:
    return _build_reply_chunks(
        replay.stats_replies(), render_template(STATS_REPLY), width
    )


def _build_reply_chunks(df: DataFrame, body: Column, width: int) -> DataFrame:
    return split_into_chunks(df.select(*_KEYS, body.alias("body")), width)


def _render_template_by_key(
    templates: Mapping[str, str], key: Column, **values: Column
) -> Column:
    return coalesce(
        *(
            when(key == name, render_template(template, **values))
            for name, template in templates.items()
        )
    )

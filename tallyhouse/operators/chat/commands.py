"""Parse commands from messages and look them up in the command registry.

The registry has one row per implemented command, so it is small enough to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    levenshtein,
    lit,
    lower,
    nullif,
    struct,
    transform,
    when,
)

from tallyhouse.functions.commands import (
    extract_command_option,
    extract_slash_command,
    extract_command_name,
    extract_command_args,
)
from tallyhouse.functions.text import render_template
from tallyhouse.operators.chat.screening import (
    BOT_MESSAGE_FILTERS,
    filter_messages_for_bot,
)

# Format of a command's audit log entry.
AUDIT_LINE_TEMPLATE = (
    "Command executed: /{command} by chat_id {chat_id} with args: '{args}'"
)


def extract_commands(messages: DataFrame) -> DataFrame:
    """Split each message to the reminder bot into `command` and `args`; both are empty for plain text."""
    bot_messages = (
        filter_messages_for_bot(messages, "reminder")
        .select("seq", "ts", "chat_id", "text")
        .distinct()
    )
    return bot_messages.withColumns(
        {"command": extract_command_name("text"), "args": extract_command_args("text")}
    ).drop("text")


def extract_command_options(messages: DataFrame) -> DataFrame:
    """Extract the command and its date and account options from each slash message to the finance bot."""
    slash_messages = (
        messages.filter("startswith(text, '/')")
        .select("seq", "chat_id", "text")
        .distinct()
    )
    return slash_messages.withColumns(
        {
            "command": extract_slash_command(col("text")),
            **parse_session_options(col("text")),
        }
    ).drop("text")


def parse_session_options(text: Column) -> dict[str, Column]:
    """Return expressions for a finance command's session options, keyed by column name."""
    return {
        "date_option": extract_command_option(text, "date"),
        "account_option": extract_command_option(text, "account"),
    }


def route_commands(messages: DataFrame, registry: DataFrame, bot: str) -> DataFrame:
    """Label one bot's messages as `ignored`, `plain`, `unknown` or `known` and add the command's settings.

    Session state is ignored. Rows are not deduplicated, so this also works on streaming DataFrames.
    """
    is_handled = expr(BOT_MESSAGE_FILTERS[bot]).eqNullSafe(True)
    command = (
        extract_slash_command(col("text"))
        if bot == "finance"
        else nullif(extract_command_name("text"), lit(""))
    )
    parsed = messages.select(
        "seq",
        "ts",
        "chat_id",
        is_handled.alias("attended"),
        when(is_handled, command).alias("command"),
    )
    return parsed.join(
        broadcast(_get_bot_commands(registry, bot)), "command", "left"
    ).select(
        lit(bot).alias("bot"),
        "seq",
        "ts",
        "chat_id",
        expr(
            """CASE WHEN NOT attended THEN 'ignored' WHEN command IS NULL THEN 'plain'
                    WHEN command_key IS NULL THEN 'unknown' ELSE 'known' END AS route"""
        ),
        "command",
        "command_key",
        expr("coalesce(needs_session, false) AS needs_session"),
        expr("coalesce(timeout_minutes, 0) AS timeout_minutes"),
    )


def audit_commands(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one audit record per registered command sent to the reminder bot, whether or not it succeeds."""
    known_commands = extract_commands(messages).join(
        broadcast(_get_bot_commands(registry, "reminder")), "command", "left_semi"
    )
    return known_commands.select(
        "seq",
        "ts",
        "chat_id",
        "command",
        "args",
        render_template(AUDIT_LINE_TEMPLATE).alias("log_line"),
    )


def suggest_for_unknown_commands(
    routed_messages: DataFrame, registry: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Count uses of each unknown command and suggest the closest registered command within `max_distance`.

    Uses case-insensitive Levenshtein distance. Ties are broken by name in code point order.
    """
    unknown_commands = (
        routed_messages.filter("route = 'unknown'")
        .select("bot", "command", "chat_id", "seq", "ts")
        .distinct()
    )
    command_stats = unknown_commands.groupBy("bot", "command").agg(
        count("*").alias("uses"),
        count_distinct("chat_id").alias("chats"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    registered_names = registry.groupBy("bot").agg(
        collect_list("command_name").alias("names")
    )

    def score_candidate(name: Column) -> Column:
        distance = levenshtein(lower("command"), name)
        return when(
            distance <= max_distance,
            struct(distance.alias("distance"), name.alias("suggestion")),
        )

    best_matches = command_stats.join(
        broadcast(registered_names), "bot", "left"
    ).withColumn("best", array_min(transform("names", score_candidate)))
    return best_matches.select(
        *command_stats.columns, "best.suggestion", "best.distance"
    )


def _get_bot_commands(registry: DataFrame, bot: str) -> DataFrame:
    return (
        registry.filter(col("bot") == bot)
        .drop("bot")
        .withColumnRenamed("command_name", "command")
    )

"""DuckDB SQL equivalents of the queries in `queries.chat`."""

from tallyhouse.queries.shared_sql import (
    WHITESPACE_CHARS,
    json_is_null_or_type,
    json_is_integer,
    strip,
    utc,
)

WEBHOOK_INGEST = f"""
WITH parsed AS (
    SELECT seq, ts, bot, TRY_CAST(body AS JSON) AS doc, doc -> 'message' AS message, message -> 'chat' AS chat,
           coalesce(json_extract(message, '$.entities[*]'), []) AS listed
    FROM (SELECT DISTINCT * FROM webhook_posts)
), sound AS (
    SELECT seq, TRY_CAST(doc ->> 'update_id' AS BIGINT) AS update_id, TRY_CAST(chat ->> 'id' AS BIGINT) AS chat_id,
           chat ->> 'type' AS chat_type, coalesce(message ->> 'text', '') AS text,
           [{{'type': e ->> 'type', 'offset': TRY_CAST(e ->> 'offset' AS INT),
             'length': TRY_CAST(e ->> 'length' AS INT)}}
            FOR e IN listed] AS entities
    FROM parsed
    WHERE json_type(doc) = 'OBJECT' AND {json_is_null_or_type("message", "OBJECT")} AND {json_is_null_or_type("chat", "OBJECT")}
      AND {json_is_integer("doc -> 'update_id'", "BIGINT")} AND {json_is_integer("chat -> 'id'", "BIGINT")}
      AND {json_is_null_or_type("chat -> 'type'", "VARCHAR")} AND {json_is_null_or_type("message -> 'text'", "VARCHAR")}
      AND {json_is_null_or_type("message -> 'entities'", "ARRAY")}
      AND false NOT IN [json_type(e) = 'OBJECT' AND {json_is_null_or_type("e -> 'type'", "VARCHAR")}
                        AND {json_is_integer("e -> 'offset'", "INT")} AND {json_is_integer("e -> 'length'", "INT")}
                        FOR e IN listed]
)
SELECT seq, ts, bot, CASE WHEN text IS NULL THEN 'malformed' WHEN text = '' THEN 'empty' ELSE 'ok' END AS status,
       update_id, chat_id, chat_type, text, entities
FROM parsed LEFT JOIN sound USING (seq)
"""

READ_UPDATES = (
    f"SELECT * EXCLUDE (status) FROM ({WEBHOOK_INGEST}) WHERE status <> 'malformed'"
)

ADDRESSED_MESSAGES = f"""
SELECT seq, ts, chat_id, chat_type, text, if(chat_type = 'private', 'private', 'mention') AS reason
FROM ({WEBHOOK_INGEST})
WHERE bot = 'assistant' AND status = 'ok' AND (
    chat_type = 'private' OR chat_type IN ('group', 'supergroup') AND '@zuvomi_bot' IN [
        lower(substr(text, coalesce(e."offset", 0)::BIGINT + 1, e.length))
        FOR e IN entities IF e.type = 'mention' AND coalesce(e."offset", 0) >= 0 AND e.length >= 0])
"""

DROP_EMPTY_MESSAGES = "SELECT DISTINCT * FROM finance_messages WHERE text <> ''"

PRIVATE_MESSAGES = "SELECT DISTINCT * FROM finance_messages WHERE chat_type = 'private' AND chat_id IS NOT NULL"


def extract_commands_sql(messages_table: str) -> str:
    """Build SQL that parses messages into commands and arguments using the reminder bot's rules."""
    pattern = rf"'^/([\pL\pN_]+)(?:[{WHITESPACE_CHARS}]+([^\n]+))?$'"
    return f"""
        SELECT DISTINCT seq, ts, chat_id, lower(regexp_extract({strip("text")}, {pattern}, 1)) AS command,
               regexp_extract({strip("text")}, {pattern}, 2) AS args
        FROM {messages_table} WHERE text <> '' AND chat_id <> 0"""


def extract_option_sql(key: str) -> str:
    """Build a SQL expression that extracts the value of the last `key=` token in `text`."""
    tokens = f"regexp_split_to_array(text, '[{WHITESPACE_CHARS}]+')"
    return f"[substr(token, {len(key) + 2}) FOR token IN {tokens} IF starts_with(token, '{key}=')][-1]"


SLASH_COMMAND = f"CASE WHEN starts_with(text, '/') THEN substr(regexp_split_to_array(text, '[{WHITESPACE_CHARS}]+')[1], 2) END"

EXTRACT_COMMANDS = extract_commands_sql("reminder_messages")

EXTRACT_COMMAND_OPTIONS = f"""
SELECT DISTINCT seq, chat_id, {SLASH_COMMAND} AS command,
       {extract_option_sql("date")} AS date_option, {extract_option_sql("account")} AS account_option
FROM finance_messages WHERE starts_with(text, '/')
"""

ROUTE_COMMANDS = f"""
WITH screened AS (
    SELECT DISTINCT 'finance' AS bot, seq, ts, chat_id,
           (text <> '' AND chat_id IS NOT NULL AND chat_type = 'private') IS TRUE AS attended,
           if(attended, {SLASH_COMMAND}, NULL) AS command
    FROM finance_messages
    UNION ALL
    SELECT DISTINCT 'reminder', seq, m.ts, m.chat_id, command IS NOT NULL, nullif(command, '')
    FROM reminder_messages m LEFT JOIN ({EXTRACT_COMMANDS}) USING (seq)
)
SELECT s.bot, seq, ts, chat_id,
       CASE WHEN NOT attended THEN 'ignored' WHEN command IS NULL THEN 'plain'
            WHEN command_name IS NULL THEN 'unknown' ELSE 'known' END AS route,
       command, command_key, needs_session IS TRUE AS needs_session, coalesce(timeout_minutes, 0) AS timeout_minutes
FROM screened s LEFT JOIN bot_commands c ON c.bot = s.bot AND command_name = command
"""

COMMAND_AUDIT = f"""
SELECT *, printf($$Command executed: /%s by chat_id %d with args: '%s'$$, command, chat_id, args) AS log_line
FROM ({EXTRACT_COMMANDS}) WHERE command IN (SELECT command_name FROM bot_commands WHERE bot = 'reminder')
"""

# DuckDB measures edit distance in bytes. Registered names are ASCII, so other characters can be replaced with `?`.
UNKNOWN_COMMAND_SUGGESTIONS = f"""
WITH tried AS (
    SELECT bot, command, count(*) AS uses, count(DISTINCT chat_id) AS chats, min(ts) AS first_ts, max(ts) AS last_ts
    FROM ({ROUTE_COMMANDS}) WHERE route = 'unknown' GROUP BY ALL
), nearest AS (
    SELECT bot, command, command_name AS suggestion,
           levenshtein(regexp_replace(lower(command), '[^ -~]', '?', 'g'), command_name)::INT AS distance
    FROM tried JOIN bot_commands USING (bot) WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY bot, command ORDER BY distance, command_name) = 1
)
SELECT * FROM tried LEFT JOIN nearest USING (bot, command)
"""

CHAT_RETENTION = f"""
WITH weeks AS (
    SELECT DISTINCT bot, chat_id, date_trunc('week', {utc("ts")})::DATE AS week
    FROM ({ROUTE_COMMANDS}) WHERE route <> 'ignored'
), cohorts AS (
    SELECT bot, chat_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY bot, min(week)) AS cohort_chats
    FROM weeks GROUP BY bot, chat_id
)
SELECT bot, cohort_week, ((week - cohort_week) // 7)::INT AS week_no, count(*) AS active_chats, cohort_chats,
       count(*) / cohort_chats AS retention
FROM weeks JOIN cohorts USING (bot, chat_id) GROUP BY bot, cohort_week, week_no, cohort_chats
"""

BUSIEST_CHATS_APPROX = """
SELECT bot, chat_id, count(*) AS estimated_rows, (sum(count(*)) OVER (PARTITION BY bot))::BIGINT AS bot_rows
FROM (SELECT 'finance' AS bot, chat_id FROM finance_messages UNION ALL SELECT 'reminder', chat_id
     FROM reminder_messages)
WHERE chat_id IS NOT NULL GROUP BY bot, chat_id QUALIFY estimated_rows * 200 >= bot_rows
"""

"""DuckDB SQL equivalents of the queries in `queries.reminder_bot`."""

from tallyhouse.queries.chat_sql import EXTRACT_COMMANDS, extract_commands_sql
from tallyhouse.queries.shared_sql import (
    COMPLETION_RATE,
    LIST_REPORT,
    REPORT_ENTRIES,
    contains_term,
    split_long_messages,
)

_IS_NUMBER = "regexp_full_match(args, '[+-]?[0-9]+')"
_PARSED_ID = f"CASE WHEN {_IS_NUMBER} THEN TRY_CAST(args AS BIGINT) END"
_LIST_VIEW = "if(lower(args) = 'all', 'all', if(lower(args) IN ('completed', 'done'), 'completed', 'active'))"
_ROW_NUMBER = "if(id IS NULL, 0, row_number() OVER (PARTITION BY c.seq ORDER BY created_at DESC, id DESC))"
_VALID_AT_COMMAND = "v.chat_id = c.chat_id AND first_step <= step AND step < coalesce(next_step, step + 1)"


def replay_ctes_sql(messages_table: str) -> str:
    """Build CTEs for the numbered `commands` in a message table and the resulting reminder `versions`."""
    return f"""
        WITH commands AS MATERIALIZED (
            SELECT *, row_number() OVER (ORDER BY ts, seq) AS step, {_PARSED_ID} AS typed_id
            FROM ({extract_commands_sql(messages_table)})
        ), originals AS MATERIALIZED (
            SELECT *, 0 AS first_step, NULL::BIGINT AS seq FROM reminders
            UNION ALL
            SELECT (SELECT coalesce(max(id), 0) FROM reminders) + row_number() OVER (ORDER BY step),
                   chat_id, NULL, args, false, NULL, ts, ts, step, seq
            FROM commands WHERE command = 'reminderadd' AND args <> ''
        ), effective AS MATERIALIZED (
            SELECT id, c.* FROM commands c JOIN originals o ON id = typed_id AND o.chat_id = c.chat_id
                   AND first_step < step
            WHERE command IN ('remindercomplete', 'reminderdelete')
            QUALIFY step <= coalesce(min(step) FILTER (command = 'reminderdelete') OVER (PARTITION BY id), step)
        ), starts AS (
            SELECT * FROM originals
            UNION ALL
            SELECT id, o.chat_id, user_id, text, true, ts, created_at, ts, step, e.seq
            FROM effective e JOIN originals o USING (id) WHERE command = 'remindercomplete'
        ), versions AS MATERIALIZED (
            SELECT s.*, e.step AS next_step, e.ts AS valid_to, e.command AS ending
            FROM starts s ASOF LEFT JOIN effective e ON s.id = e.id AND s.first_step < e.step
        )"""


def materialize_reminders_sql(messages_table: str) -> str:
    """Build a query for the reminders that remain after replaying a message table."""
    return f"""{replay_ctes_sql(messages_table)}
        SELECT id, chat_id, user_id, text, completed, completed_at, created_at, updated_at FROM versions
        WHERE ending IS NULL"""


_REPLAY_CTES = replay_ctes_sql("reminder_messages")

MATERIALIZE_REMINDERS = materialize_reminders_sql("reminder_messages")

REMINDER_HISTORY = f"""{_REPLAY_CTES}
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY first_step))::INT AS version, seq, chat_id, text, completed,
       completed_at, updated_at AS valid_from, valid_to,
       CASE ending WHEN 'remindercomplete' THEN 'completed' WHEN 'reminderdelete' THEN 'deleted' END AS ended_by
FROM versions
"""

REMINDER_COMMAND_OUTCOMES = f"""{_REPLAY_CTES}
SELECT c.seq, ts, c.chat_id, command,
       CASE WHEN command = 'reminderadd' THEN if(args = '', 'missing_text', 'ok')
            WHEN args = '' THEN 'missing_id' WHEN NOT {_IS_NUMBER} THEN 'invalid_id'
                 WHEN named.id IS NULL THEN 'not_found'
            WHEN named.chat_id <> c.chat_id THEN 'not_owner' ELSE 'ok' END AS status,
       if(command = 'reminderadd', added.id, typed_id) AS reminder_id,
       (SELECT count(*) FROM versions v WHERE {_VALID_AT_COMMAND}) AS chat_total
FROM commands c
LEFT JOIN originals added ON added.seq = c.seq
LEFT JOIN versions named ON named.id = typed_id AND named.first_step < step AND step <= coalesce(named.next_step, step)
WHERE command IN ('reminderadd', 'remindercomplete', 'reminderdelete')
"""

REMINDER_STATS_REPLIES = f"""{_REPLAY_CTES}
SELECT *, {COMPLETION_RATE}
FROM (SELECT c.seq, ts, c.chat_id, count(id) AS total, count(id) FILTER (completed) AS completed
      FROM commands c LEFT JOIN versions v ON {_VALID_AT_COMMAND} WHERE command = 'reminderstats' GROUP BY ALL)
"""

REMINDER_LIST_REPLIES = f"""{_REPLAY_CTES}
SELECT c.seq, c.chat_id, shown, {_ROW_NUMBER} AS n, id, text, completed, created_at
FROM (SELECT *, {_LIST_VIEW} AS shown FROM commands WHERE command = 'reminderlist') c
LEFT JOIN versions v ON {_VALID_AT_COMMAND} AND shown IN ('all', if(completed, 'completed', 'active'))
"""

REMINDER_LIST_MESSAGES = split_long_messages(
    f"SELECT seq, chat_id, {LIST_REPORT} AS body FROM ({REMINDER_LIST_REPLIES}) WHERE n > 0 GROUP BY ALL"
)

REMINDER_SEARCH_REPLIES = f"""{_REPLAY_CTES}
SELECT c.seq, c.chat_id, args AS term, {_ROW_NUMBER} AS n, id, text, completed, created_at
FROM commands c LEFT JOIN versions v ON {_VALID_AT_COMMAND} AND {contains_term("text", "args")}
WHERE command = 'remindersearch' AND args <> '' QUALIFY n <= 10
"""

REMINDER_SEARCH_MESSAGES = f"""
SELECT seq, chat_id, count(*) AS entries,
       $$🔍 **Search Results for '$$ || term || $$':**$$ || chr(10) || {REPORT_ENTRIES} AS body
FROM ({REMINDER_SEARCH_REPLIES}) WHERE n > 0 GROUP BY seq, chat_id, term
"""

CHECK_OWNERSHIP = f"""
SELECT seq, c.chat_id, command, reminder_id,
       CASE WHEN args = '' THEN 'missing_id' WHEN NOT {_IS_NUMBER} THEN 'invalid_id' WHEN id IS NULL THEN 'not_found'
            WHEN r.chat_id <> c.chat_id THEN 'not_owner' ELSE 'ok' END AS status
FROM (SELECT *, {_PARSED_ID} AS reminder_id FROM ({EXTRACT_COMMANDS})) c LEFT JOIN reminders r ON id = reminder_id
WHERE command IN ('remindercomplete', 'reminderdelete')
"""

ANSWER_LIST_REQUESTS = f"""
SELECT seq, {_ROW_NUMBER} AS n, id, chat_id, text, completed, created_at
FROM ({EXTRACT_COMMANDS}) c JOIN reminders USING (chat_id)
WHERE command = 'reminderlist' AND {_LIST_VIEW} IN ('all', if(completed, 'completed', 'active'))
"""

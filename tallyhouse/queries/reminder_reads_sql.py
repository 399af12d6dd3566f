"""DuckDB SQL equivalents of the queries in `queries.reminder_reads`."""

from tallyhouse.queries.shared_sql import (
    COMPLETION_RATE,
    LIST_REPORT,
    contains_term,
    split_long_messages,
    strip,
    utc,
)


def _requests_sql(op: str) -> str:
    return f"(SELECT DISTINCT * FROM reminder_lookups WHERE op = '{op}') c"


def _latest_matches_sql(op: str, condition: str) -> str:
    return f"""
        SELECT seq, row_number() OVER (PARTITION BY seq ORDER BY created_at DESC, r.id DESC) AS n,
               r.id, chat_id, text, r.completed, created_at
        FROM {_requests_sql(op)} JOIN reminders r USING (chat_id) WHERE {condition}
        QUALIFY n <= max_rows OR coalesce(max_rows, 0) < 1"""


READ_TABLE = "SELECT * FROM reminders"

LOOKUP_BY_ID = f"""
SELECT seq, r.id IS NOT NULL AS found, c.id, r.* EXCLUDE (id) FROM {_requests_sql("get")} LEFT JOIN reminders r ON r.id = c.id
"""

IDS_EXIST = f"SELECT seq, id, found FROM ({LOOKUP_BY_ID})"

REMINDERS_FOR_CHATS = _latest_matches_sql(
    "list", "c.completed IS NULL OR c.completed = r.completed"
)

SEARCH_REMINDERS = _latest_matches_sql(
    "search", f"{strip('term')} <> '' AND {contains_term('text', strip('term'))}"
)

RECENT_REMINDERS = _latest_matches_sql(
    "recent",
    "epoch_us(created_at) >= epoch_us(ts) - coalesce(days_back, 7)::HUGEINT * 86400000000",
)

COUNT_REMINDERS = """
SELECT DISTINCT seq, op, chat_id, completed,
       if(op = 'count_all', (SELECT count(*) FROM reminders),
          (SELECT count(*) FROM reminders r
               WHERE r.chat_id = c.chat_id AND r.completed = coalesce(c.completed, r.completed))) AS matches
FROM reminder_lookups c WHERE op IN ('count', 'count_all')
"""

PAGE_RECORDS = f"""
SELECT seq, r.*
FROM {_requests_sql("page")} JOIN (SELECT row_number() OVER (ORDER BY id) AS row_no, * FROM reminders) r
  ON row_no > greatest(skip_rows, 0) AND (row_no - greatest(skip_rows, 0) <= max_rows OR coalesce(max_rows, 0) < 1)
"""

COUNT_RECORDS = "SELECT count(*) AS records FROM reminders"

COUNT_BY_CHAT = """
SELECT chat_id, count(*) AS total, count(*) FILTER (completed) AS completed FROM reminders GROUP BY ALL
"""

_ROW_NUMBER = (
    "row_number() OVER (PARTITION BY chat_id ORDER BY created_at DESC, id DESC) AS n"
)

NUMBER_REMINDERS = f"SELECT id, chat_id, created_at, {_ROW_NUMBER} FROM reminders"

LATEST_PER_CHAT = f"SELECT *, {_ROW_NUMBER} FROM reminders QUALIFY n <= 10"

REMINDER_STATS = f"SELECT *, {COMPLETION_RATE} FROM ({COUNT_BY_CHAT})"

_REPORTS = f"""
SELECT chat_id, count(*) AS active, {LIST_REPORT} AS body
FROM (SELECT *, {_ROW_NUMBER} FROM reminders WHERE NOT completed) GROUP BY ALL
"""

REMINDER_DIGEST = (
    f"SELECT chat_id, piece, active, body FROM ({split_long_messages(_REPORTS)})"
)

REMINDER_DIGEST_PAGES = f"""
SELECT chat_id, (start // 4000 + 1)::INT AS piece, substr(body, start + 1, 4000) AS body
FROM (SELECT *, unnest(range(0, length(body), 4000)) AS start FROM ({_REPORTS}))
"""

SPLIT_LONG_TEXT = split_long_messages("SELECT id, text AS body FROM reminders")

REMINDER_BACKLOG_DAILY = f"""
WITH lives AS (
    SELECT chat_id, {utc("created_at")}::DATE AS start,
           if(completed, greatest(start, {utc("coalesce(completed_at, updated_at)")}::DATE), NULL) AS finish
    FROM reminders
), days AS (SELECT DISTINCT chat_id, unnest([start, coalesce(finish, start)]) AS day FROM lives)
SELECT chat_id, day, count(*) FILTER (start = day) AS created, count(*) FILTER (finish = day) AS finished,
       count(*) FILTER (start <= day AND (finish IS NULL OR finish > day)) AS backlog
FROM days JOIN lives USING (chat_id) GROUP BY ALL
"""

REMINDER_TABLE_AUDIT = f"""
WITH tasks AS (
    SELECT *, lower({strip("text")}) AS task,
           first_value(id) OVER (PARTITION BY chat_id, completed, task ORDER BY created_at, id) AS oldest
    FROM reminders
), checked AS (
    SELECT id, chat_id, oldest, unnest([
        if(completed AND completed_at IS NULL, 'missing_stamp', NULL),
        if(NOT completed AND completed_at IS NOT NULL, 'stray_stamp', NULL),
        if(completed_at < created_at, 'completed_before_created', NULL),
        if(updated_at < created_at, 'updated_before_created', NULL),
        if(task = '', 'blank_text', NULL),
        if(NOT completed AND task <> '' AND id <> oldest, 'duplicate_active', NULL)]) AS issue
    FROM tasks
)
SELECT id, issue, chat_id, if(issue = 'duplicate_active', oldest, NULL) AS first_id FROM checked WHERE issue IS NOT NULL
"""

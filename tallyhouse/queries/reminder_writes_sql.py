"""DuckDB SQL equivalents of the queries in `queries.reminder_writes`."""

from tallyhouse.queries.shared_sql import json_is_null_or_type, json_is_integer, strip

_COLUMNS = "id, chat_id, user_id, text, completed, completed_at, created_at, updated_at"


def _apply_changes_sql(*ops: str) -> str:
    """Build a recursive query that applies matching changes to each row, one at a time in log order."""

    def patched_value_sql(field: str) -> str:
        return f"if(op = 'patch' AND list_contains(set_fields, '{field}'), c.{field}, w.{field})"

    return f"""
        WITH RECURSIVE calls AS MATERIALIZED (
            SELECT *, row_number() OVER (ORDER BY ts, seq) AS step
            FROM (SELECT DISTINCT * FROM reminder_changes WHERE op IN {list(ops)})
        ), walk AS (
            (SELECT *, 0::BIGINT AS step, true AS alive FROM reminders
             UNION ALL
             SELECT (SELECT coalesce(max(id), 0) FROM reminders) + row_number() OVER (ORDER BY step),
                    chat_id, user_id, {strip("text")}, false, NULL, ts, ts, step, true
             FROM calls WHERE op = 'insert' AND chat_id IS NOT NULL AND {strip("text")} <> '')
            UNION ALL
            SELECT w.id, {patched_value_sql("chat_id")} AS chat_now, {patched_value_sql("user_id")} AS user_now, {patched_value_sql("text")} AS text_now,
                   CASE op WHEN 'complete' THEN true WHEN 'reopen' THEN false
                        ELSE {patched_value_sql("completed")} END AS completed_now,
                   CASE op WHEN 'complete' THEN ts WHEN 'reopen' THEN NULL
                        ELSE {patched_value_sql("completed_at")} END AS stamp_now,
                   created_at,
                   if((chat_now, user_now, text_now, completed_now, stamp_now)
                      IS DISTINCT FROM (w.chat_id, w.user_id, w.text, w.completed, w.completed_at), ts, updated_at),
                   c.step, op NOT IN ('delete', 'delete_chat')
            FROM (SELECT *, unnest([id, chat_id]) AS target, unnest([false, true]) AS by_chat FROM walk WHERE alive) w
            JOIN calls c ON by_chat = (op = 'delete_chat') AND target = if(op = 'delete_chat', c.chat_id, c.id)
            WHERE c.step > w.step AND op <> 'insert'
              AND chat_now IS NOT NULL AND text_now IS NOT NULL AND completed_now IS NOT NULL
            QUALIFY c.step = min(c.step) OVER (PARTITION BY w.id)
        )
        SELECT {_COLUMNS} FROM walk QUALIFY step = max(step) OVER (PARTITION BY id) AND alive"""


MERGE_REMINDER_CHANGES = _apply_changes_sql(
    "insert", "patch", "complete", "reopen", "delete", "delete_chat"
)

REMINDER_DATABASE_SYNC = MERGE_REMINDER_CHANGES

INSERT_REMINDERS = _apply_changes_sql("insert")

REMINDER_TABLE_SETUP = INSERT_REMINDERS

WRITE_TABLE = "SELECT * FROM reminders"

PATCH_RECORDS = _apply_changes_sql("patch")

COMPLETE_AND_REOPEN_REMINDERS = _apply_changes_sql("complete", "reopen")

COMPLETE_REMINDERS = _apply_changes_sql("complete")

REOPEN_REMINDERS = _apply_changes_sql("reopen")

DELETE_BY_ID = _apply_changes_sql("delete")

DELETE_BY_CHAT = """
SELECT seq, chat_id,
       if(row_number() OVER (PARTITION BY chat_id ORDER BY ts, seq) = 1, coalesce(held, 0), 0) AS deleted
FROM (SELECT DISTINCT seq, ts, chat_id FROM reminder_changes WHERE op = 'delete_chat')
LEFT JOIN (SELECT chat_id, count(*) AS held FROM reminders GROUP BY ALL) USING (chat_id)
"""


def _parse_timestamp_sql(key: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)"
    return f"CASE WHEN regexp_full_match(doc ->> '{key}', '{pattern}') THEN TRY_CAST(doc ->> '{key}' AS TIMESTAMPTZ) END"


def _is_valid_timestamp_sql(key: str) -> str:
    json_expr = f"doc -> '{key}'"
    return f"({json_is_null_or_type(json_expr)} OR {_parse_timestamp_sql(key)} IS NOT NULL)"


IMPORT_RECORDS = f"""
WITH judged AS (
    SELECT line_no, doc,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN NOT list_has_all(string_split('{_COLUMNS}', ', '), json_keys(doc)) THEN 'unknown_key'
                WHEN NOT ({json_is_integer("doc -> 'id'", "BIGINT")} AND {json_is_integer("doc -> 'chat_id'", "BIGINT")}
                          AND {json_is_integer("doc -> 'user_id'", "BIGINT")} AND {json_is_null_or_type("doc -> 'text'", "VARCHAR")}
                          AND {json_is_null_or_type("doc -> 'completed'", "BOOLEAN")} AND {_is_valid_timestamp_sql("completed_at")}
                          AND {_is_valid_timestamp_sql("created_at")} AND {_is_valid_timestamp_sql("updated_at")}) THEN 'bad_value'
                WHEN list_count(doc ->> ['id', 'chat_id', 'text', 'created_at', 'updated_at']) < 5 THEN 'missing_value'
                ELSE 'ok' END AS status
    FROM (SELECT line_no, TRY_CAST(body AS JSON) AS doc FROM reminder_imports)
), records AS (
    SELECT line_no, TRY_CAST(doc ->> 'id' AS BIGINT) AS id, TRY_CAST(doc ->> 'chat_id' AS BIGINT) AS chat_id,
           TRY_CAST(doc ->> 'user_id' AS BIGINT) AS user_id, doc ->> 'text' AS text,
           ((doc ->> 'completed') = 'true') IS TRUE AS completed, {_parse_timestamp_sql("completed_at")} AS completed_at,
           {_parse_timestamp_sql("created_at")} AS created_at, {_parse_timestamp_sql("updated_at")} AS updated_at
    FROM judged WHERE status = 'ok'
)
SELECT line_no, status, {_COLUMNS} FROM judged LEFT JOIN records USING (line_no)
"""

RESTORE_REMINDERS = f"""
WITH candidates AS (
    SELECT {_COLUMNS} FROM ({IMPORT_RECORDS}) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, line_no DESC) = 1
), winners AS (
    SELECT c.*, if(r.id IS NULL, 'inserted', 'replaced') AS origin
    FROM candidates c LEFT JOIN reminders r ON r.id = c.id WHERE r.id IS NULL OR c.updated_at > r.updated_at
)
SELECT * FROM winners UNION ALL SELECT *, 'kept' FROM reminders ANTI JOIN winners USING (id)
"""

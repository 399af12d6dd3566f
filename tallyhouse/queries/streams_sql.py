"""DuckDB SQL equivalents of the final results of `queries.streams`."""

from tallyhouse.queries.chat_sql import ROUTE_COMMANDS, WEBHOOK_INGEST
from tallyhouse.queries.finance_sql import (
    EXPIRE_SESSIONS,
    FINANCE_LEDGER,
    SESSIONIZE,
    ledger_sql,
)
from tallyhouse.queries.matrices_sql import UPSERT_CELLS, rank_choices_sql
from tallyhouse.queries.reminder_bot_sql import materialize_reminders_sql
from tallyhouse.queries.reminder_writes_sql import MERGE_REMINDER_CHANGES
from tallyhouse.queries.shared_sql import utc


def _bot_messages_sql(bot: str) -> str:
    return f"(SELECT seq, ts, chat_id, chat_type, text FROM ({WEBHOOK_INGEST}) WHERE bot = '{bot}' AND status = 'ok')"


FINANCE_BOT_STREAM = ledger_sql(_bot_messages_sql("finance"))

SESSIONIZE_STREAM = SESSIONIZE

EXPIRE_SESSIONS_STREAM = EXPIRE_SESSIONS

DAILY_SPENDING_STREAM = f"""
SELECT chat_id, {utc("ts")}::DATE AS day, count(*) AS transactions, sum(amount) AS total, max(amount) AS largest
FROM ({FINANCE_LEDGER}) GROUP BY ALL
"""

REMINDER_BOT_STREAM = materialize_reminders_sql(_bot_messages_sql("reminder"))

REMINDER_STATS_STREAM = f"""
SELECT *, total - completed AS active, completed / total * 100 AS completion_rate
FROM (SELECT chat_id, count(*) AS total, count(*) FILTER (completed) AS completed
     FROM ({MERGE_REMINDER_CHANGES}) GROUP BY ALL)
"""

WEBHOOK_RETRIES_STREAM = f"""
SELECT bot, update_id, first(seq ORDER BY ts, seq) AS first_seq, min(ts) AS first_ts,
       first(chat_id ORDER BY ts, seq) AS chat_id,
       first(text ORDER BY ts, seq) AS text, count(*) AS deliveries, max(ts) AS last_ts
FROM ({WEBHOOK_INGEST}) WHERE update_id IS NOT NULL GROUP BY ALL
"""

COMMAND_USAGE_STREAM = f"""
SELECT bot, to_timestamp(epoch_us(ts) // 3600000000 * 3600) AS hour_start,
       if(route = 'known', '/' || command, route) AS label,
       count(*) AS messages, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({ROUTE_COMMANDS}) GROUP BY ALL
"""

MATRIX_RANKING_STREAM = f"""
SELECT matrix_id, choice_id, total, average, rank, medal FROM {rank_choices_sql(f"({UPSERT_CELLS})")}
"""

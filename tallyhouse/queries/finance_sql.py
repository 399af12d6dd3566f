"""DuckDB SQL equivalents of the queries in `queries.finance`."""

from tallyhouse.queries.chat_sql import SLASH_COMMAND, extract_option_sql
from tallyhouse.queries.reminder_bot_sql import MATERIALIZE_REMINDERS
from tallyhouse.queries.shared_sql import parse_unsigned_number, strip, utc

NORMALIZE_AMOUNTS = rf"""
WITH cleaned AS (
    SELECT DISTINCT seq, split_part(text, ', ', 1) AS amount_text,
           regexp_replace(amount_text, '[^\p{{Nd}}.,]', '', 'g') AS kept,
           CASE WHEN strpos(kept, ',') > strpos(kept, '.') THEN replace(replace(kept, '.', ''), ',', '.')
                ELSE replace(kept, ',', '') END AS digits
    FROM finance_messages WHERE contains(text, ',')
)
SELECT seq, amount_text, {parse_unsigned_number("digits")} AS amount FROM cleaned
"""


def extract_transactions_sql(messages_table: str) -> str:
    """Build SQL that parses each message in a table as an expense entry."""
    return rf"""
        WITH split AS (
            SELECT DISTINCT seq, [{strip("field")} FOR field IN string_split(text, ',')] AS fields,
                   regexp_replace(split_part(text, ',', 1), '[^\p{{Nd}}.]', '', 'g') AS digits
            FROM {messages_table} WHERE text <> ''
        ), accepted AS (
            SELECT seq, {parse_unsigned_number("digits")} AS amount, fields[2] AS category,
                   coalesce(nullif(fields[3], ''), 'today') AS date_text,
                   coalesce(fields[4], 'debit card') AS account_type
            FROM split WHERE len(fields) > 1 AND amount IS NOT NULL
        )
        SELECT seq, CASE WHEN len(fields) = 1 THEN 'too_few_fields' WHEN amount IS NULL THEN 'bad_amount'
               ELSE 'ok' END AS status,
               amount, category, date_text, account_type
        FROM split LEFT JOIN accepted USING (seq)"""


def sessionize_sql(messages_table: str) -> str:
    """Build SQL that sessionizes messages row by row. No session spans a gap over six minutes, so bursts are independent."""
    return f"""
        WITH RECURSIVE attended AS (
            SELECT seq, ts, chat_id, text, status, epoch_us(ts) AS micros, {SLASH_COMMAND} AS command,
                   micros - lag(micros) OVER (PARTITION BY chat_id ORDER BY ts, seq) AS pause
            FROM (SELECT DISTINCT seq, ts, chat_id, chat_type, text FROM {messages_table})
                 JOIN ({extract_transactions_sql(messages_table)}) USING (seq)
            WHERE chat_type = 'private' AND chat_id IS NOT NULL
        ), bursts AS MATERIALIZED (
            SELECT *, row_number() OVER in_chat AS n, coalesce(pause > 360000000, true) AS starts_burst
            FROM attended WINDOW in_chat AS (PARTITION BY chat_id ORDER BY ts, seq)
        ), walk(chat_id, n, outcome, open_seq, deadline) AS (
            SELECT chat_id, n - 1, NULL::VARCHAR, NULL::BIGINT, NULL::BIGINT FROM bursts WHERE starts_burst
            UNION ALL
            SELECT chat_id, n, result, CASE WHEN result = 'opened' THEN seq WHEN inside THEN open_seq END,
                   CASE WHEN result = 'opened' THEN micros + 300000000
                        WHEN result IN ('transaction', 'invalid') THEN deadline END
            FROM (
                SELECT b.*, open_seq, deadline, (micros < (deadline // 60000000 + 1) * 60000000) IS TRUE AS inside,
                       CASE WHEN inside AND micros > deadline THEN 'expired'
                            WHEN inside AND lower(text) IN ('edit', 'change', 'no', 'n') THEN 'cancelled'
                            WHEN inside THEN if(status = 'ok', 'transaction', 'invalid')
                            WHEN command = 'log-finance' THEN 'opened' WHEN command IN ('help', 'status') THEN 'command'
                            WHEN command IS NOT NULL THEN 'unknown' ELSE 'plain' END AS result
                FROM walk w JOIN bursts b ON b.chat_id = w.chat_id AND b.n = w.n + 1
                     AND starts_burst = (outcome IS NULL))
        ), options AS (
            SELECT seq AS open_seq, {extract_option_sql("date")} AS date_option, {extract_option_sql("account")} AS account_option
            FROM bursts
        )
        SELECT seq, ts, chat_id, outcome, open_seq, date_option, account_option
        FROM walk JOIN bursts USING (chat_id, n) LEFT JOIN options USING (open_seq) WHERE outcome IS NOT NULL"""


def ledger_sql(messages_table: str) -> str:
    """Build SQL that derives the expense ledger from a table of messages."""
    return f"""
        SELECT *, printf('✅ Transaction logged: %.2f$, %s, %s, %s', amount, category, date_text,
               account_type) AS log_line,
               concat_ws(chr(10), '<b>Transaction recorded:</b>', printf('💰 Amount: $%.2f', amount),
                         '📂 Category: ' || category, '📅 Date: ' || date_text, '💳 Account: ' || account_type) AS receipt
        FROM (
            SELECT seq, ts, chat_id, open_seq, amount, category,
                   coalesce(nullif(date_option, ''), date_text) AS date_text,
                   coalesce(nullif(account_option, ''), account_type) AS account_type
            FROM ({sessionize_sql(messages_table)}) JOIN ({extract_transactions_sql(messages_table)}) USING (seq) WHERE outcome = 'transaction')"""


EXTRACT_TRANSACTIONS = extract_transactions_sql("finance_messages")

SESSIONIZE = sessionize_sql("finance_messages")

FINANCE_LEDGER = ledger_sql("finance_messages")

_EXPENSES = f"""(
    SELECT * REPLACE (lower(category) AS category), replace(lower(account_type), '_', ' ') AS account,
           {utc("ts")}::DATE AS booked_on, strftime(booked_on, '%Y-%m') AS booked_in
    FROM ({FINANCE_LEDGER}))"""

_TEXTS = "(SELECT DISTINCT seq, text FROM finance_messages)"

SESSION_INTERVALS = f"""
SELECT open_seq, chat_id, date_option, account_option, min(ts) AS opened_at,
       min(ts) + INTERVAL 300 SECONDS AS expires_at,
       coalesce(max(ts) FILTER (outcome IN ('cancelled', 'expired')),
            to_timestamp((epoch_us(min(ts)) // 60000000 + 6) * 60))
           AS closed_at,
       coalesce(max(outcome) FILTER (outcome IN ('cancelled', 'expired')), 'swept') AS close_reason,
       count(*) FILTER (outcome = 'transaction') AS transactions, count(*) FILTER (outcome = 'invalid') AS invalid_lines
FROM ({SESSIONIZE}) WHERE open_seq IS NOT NULL GROUP BY open_seq, chat_id, date_option, account_option
"""

EXPIRE_SESSIONS = f"""
SELECT open_seq, chat_id, opened_at, expires_at, closed_at AS swept_at, transactions
FROM ({SESSION_INTERVALS}) WHERE close_reason = 'swept'
"""

OPEN_SESSION_COUNT = f"""
WITH steps AS (SELECT unnest([opened_at, closed_at]) AS instant, unnest([1, -1]) AS step FROM ({SESSION_INTERVALS}))
SELECT instant, count(*) FILTER (step = 1) AS opened, count(*) FILTER (step = -1) AS closed,
       (sum(sum(step)) OVER (ORDER BY instant))::BIGINT AS held
FROM steps GROUP BY instant
"""

SESSION_FUNNEL = f"""
WITH firsts AS (SELECT open_seq, min(ts) AS first_ts FROM ({SESSIONIZE}) WHERE outcome = 'transaction' GROUP BY ALL)
SELECT {utc("opened_at")}::DATE AS day, count(*) AS sessions, count(first_ts) AS productive,
       count(*) FILTER (close_reason = 'cancelled') AS cancelled, count(*) FILTER (close_reason = 'expired') AS expired,
       count(*) FILTER (close_reason = 'swept') AS swept, sum(transactions)::BIGINT AS transactions,
       sum(invalid_lines)::BIGINT AS invalid_lines,
       median((epoch_us(first_ts) - epoch_us(opened_at)) / 1e6) AS median_wait
FROM ({SESSION_INTERVALS}) LEFT JOIN firsts USING (open_seq) GROUP BY ALL
"""

TRANSACTION_CONFIRMATIONS = f"""
WITH replies AS (
    SELECT *, lead({{'seq': seq, 'outcome': outcome, 'text': text}}) OVER (PARTITION BY open_seq ORDER BY ts,
           seq) AS reply
    FROM ({SESSIONIZE}) JOIN {_TEXTS} USING (seq)
)
SELECT seq, chat_id, amount, reply.seq AS reply_seq,
       CASE WHEN reply.outcome = 'cancelled' THEN 'disowned'
            WHEN reply.outcome = 'invalid' AND lower({strip("reply.text")}) = 'yes' THEN 'confirmed'
            WHEN reply.outcome = 'transaction' AND reply.text = text THEN 'retyped' ELSE 'unconfirmed' END AS verdict
FROM replies JOIN ({EXTRACT_TRANSACTIONS}) USING (seq) WHERE outcome = 'transaction'
"""

LOST_ENTRIES = f"""
WITH placed AS (
    SELECT *, last_value(if(outcome = 'opened', seq, NULL) IGNORE NULLS) OVER in_chat AS last_open_seq,
           max(if(outcome = 'opened', ts, NULL)) OVER in_chat AS opened_at
    FROM ({SESSIONIZE}) WINDOW in_chat AS (PARTITION BY chat_id ORDER BY ts, seq)
)
SELECT seq, ts, chat_id, outcome, amount, category, last_open_seq,
       (epoch_us(ts) - epoch_us(opened_at) - 300000000) / 1e6 AS seconds_late
FROM placed JOIN ({EXTRACT_TRANSACTIONS}) USING (seq) WHERE outcome IN ('expired', 'plain') AND status = 'ok'
"""

MISREAD_AMOUNTS = f"""
SELECT seq, chat_id, booked.amount AS booked_amount, category AS booked_category, meant.amount AS meant_amount,
       if(amount_text = text, NULL,
            {strip("split_part(substr(text, length(amount_text) + 2), ',', 1)")}) AS meant_category
FROM ({FINANCE_LEDGER}) booked JOIN ({NORMALIZE_AMOUNTS}) meant USING (seq) JOIN {_TEXTS} USING (seq)
WHERE contains(amount_text, ',') AND NOT regexp_matches(amount_text, '(^|[^0-9]),|,($|[^0-9])')
     AND meant.amount IS NOT NULL
"""

MONTHLY_SPENDING = f"""
WITH dated AS (
    SELECT *, CASE WHEN lower(date_text) = 'today' THEN booked_on WHEN lower(date_text) = 'yesterday' THEN booked_on - 1
                   WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND date_text >= '1900'
                   THEN TRY_CAST(date_text AS DATE) END AS named
    FROM {_EXPENSES}
), lines AS (
    SELECT chat_id, strftime(coalesce(named, booked_on), '%Y-%m') AS month, category, count(*) AS transactions,
           count(*) - count(named) AS unresolved_dates, sum(amount) AS total
    FROM dated GROUP BY ALL
)
SELECT *, total / nullif(sum(total) OVER (PARTITION BY chat_id, month), 0) AS share FROM lines
"""

SPENDING_ROLLUP = f"""
SELECT depth::INT AS depth, if(depth >= 1, booked_in, '*') AS month, if(depth >= 2, account, '*') AS account,
       if(depth = 3, category, '*') AS category, count(*) AS transactions, count(DISTINCT chat_id) AS chats,
       sum(amount) AS total, max(amount) AS largest
FROM (SELECT *, unnest(range(4)) AS depth FROM {_EXPENSES}) GROUP BY ALL
"""

ACCOUNT_RUNNING_TOTALS = f"""
SELECT seq, ts, chat_id, account, amount, row_number() OVER overall AS entry_no,
       sum(amount) OVER overall AS running_total,
       sum(amount) OVER (PARTITION BY chat_id, account, booked_in ORDER BY ts, seq) AS month_total
FROM {_EXPENSES} WINDOW overall AS (PARTITION BY chat_id, account ORDER BY ts, seq)
"""

RECURRING_EXPENSES = f"""
WITH regular AS (
    SELECT * FROM {_EXPENSES} QUALIFY count(*) OVER (PARTITION BY chat_id, category, amount, booked_in) = 1
), runs AS (
    SELECT *, year(booked_on) * 12 + month(booked_on) - row_number() OVER (PARTITION BY chat_id, category,
           amount ORDER BY ts) AS run
    FROM regular
)
SELECT chat_id, category, amount, min(booked_in) AS first_month, max(booked_in) AS last_month, count(*)::INT AS months,
       max(ts) AS last_ts
FROM runs GROUP BY chat_id, category, amount, run HAVING count(*) >= 3
"""

UNUSUAL_EXPENSES = f"""
SELECT seq, chat_id, category, amount, count(*) OVER alike AS group_size, median(amount) OVER alike AS median_amount
FROM {_EXPENSES} WINDOW alike AS (PARTITION BY chat_id, category)
QUALIFY group_size >= 5 AND median_amount > 0 AND amount > 10 * median_amount
"""

CATEGORY_SPELLING_GROUPS = f"""
WITH RECURSIVE counts AS MATERIALIZED (
    SELECT category, count(*) AS transactions FROM {_EXPENSES} GROUP BY ALL
), shortened AS MATERIALIZED (
    SELECT category, place, left(category, place) || substr(category, place + 2) AS rest
    FROM (SELECT category, unnest(range(length(category))) AS place FROM counts)
    WHERE length(category) BETWEEN 5 AND 40 AND NOT regexp_matches(category, '[0-9]')
), links AS MATERIALIZED (
    SELECT x.category AS a, y.category AS b FROM shortened x JOIN shortened y USING (place, rest)
    UNION SELECT x.category, y.category FROM shortened x JOIN shortened y ON x.rest = y.category
    UNION SELECT x.category, y.category FROM shortened x JOIN shortened y ON x.category = y.rest
), reach(category, member) AS (
    SELECT category, category FROM counts UNION SELECT category, b FROM reach JOIN links ON a = member
)
SELECT category, own.transactions, first(member ORDER BY other.transactions DESC, member) AS canonical,
       count(*) AS spellings, sum(other.transactions)::BIGINT AS group_transactions
FROM reach JOIN counts own USING (category) JOIN counts other(member, transactions) USING (member) GROUP BY ALL
"""

CHAT_OVERVIEW = f"""
WITH spending AS (
    SELECT chat_id, count(*) AS transactions, sum(amount) AS spent, max(ts) AS last_expense_at,
           first(category ORDER BY uses DESC, category) AS top_category
    FROM (SELECT *, count(*) OVER (PARTITION BY chat_id, category) AS uses FROM {_EXPENSES}) GROUP BY ALL
), backlog AS (
    SELECT chat_id, count(*) FILTER (NOT completed) AS active, count(*) FILTER (completed) AS done,
           min(created_at) FILTER (NOT completed) AS oldest_active_at
    FROM ({MATERIALIZE_REMINDERS}) GROUP BY ALL
)
SELECT chat_id, coalesce(transactions, 0) AS transactions, coalesce(spent, 0) AS spent, last_expense_at, top_category,
       coalesce(active, 0) AS active_reminders, coalesce(done, 0) AS completed_reminders, oldest_active_at
FROM spending FULL JOIN backlog USING (chat_id)
"""

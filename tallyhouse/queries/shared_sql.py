"""DuckDB expressions shared by the `*_sql` modules."""

WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_unsigned_number(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '[0-9]+\.?[0-9]*|\.[0-9]+') THEN TRY_CAST({text} AS DOUBLE) END"


def json_is_null_or_type(json_expr: str, *json_types: str) -> str:
    """Build a predicate that checks whether a JSON value is missing, null or of a type in `json_types`."""
    allowed_types = ", ".join(f"'{json_type}'" for json_type in ("NULL", *json_types))
    return f"coalesce(json_type({json_expr}), 'NULL') IN ({allowed_types})"


def json_is_integer(json_expr: str, sql_type: str) -> str:
    """Build a predicate that checks whether a JSON value is missing, null or an integer that fits `sql_type`."""
    is_castable = f"TRY_CAST(({json_expr})::VARCHAR AS {sql_type}) IS NOT NULL"
    return f"({json_is_null_or_type(json_expr)} OR {json_is_null_or_type(json_expr, 'BIGINT', 'UBIGINT')} AND {is_castable})"


def contains_term(text: str, term: str) -> str:
    return rf"lower({text}) LIKE '%' || lower({term}) || '%' ESCAPE '\'"


def split_long_messages(query: str) -> str:
    """Build a query that splits each `body` in two after 4000 code points, dropping the remainder if blank."""
    return f"""
        SELECT * FROM (
            SELECT * EXCLUDE (body), unnest([1, 2]) AS piece, unnest([left(body, 4000), substr(body, 4001)]) AS body
            FROM ({query}))
        WHERE piece = 1 OR {strip("body")} <> ''"""


REPORT_ENTRIES = f"""string_agg(
    chr(10) || n || '. ' || if(completed, '✅', '⏳') || ' **' || text || '**' || chr(10)
    || '   🆔 ' || id || ' | 📅 ' || strftime({utc("created_at")}, '%Y-%m-%d %H:%M') || chr(10), '' ORDER BY n)"""

LIST_REPORT = f"'📋 **Your Reminders:**' || chr(10) || {REPORT_ENTRIES}"

COMPLETION_RATE = """total - completed AS active,
    if(total = 0, 0, completed / total * 100) AS completion_rate, printf('%.1f', completion_rate) AS rate_text"""

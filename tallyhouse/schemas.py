"""Declared schemas of the input tables.

Log schemas start with `seq` and `ts`. Event order is `(ts, seq)`, regardless of storage order.
Logs have at-least-once semantics, so rows with the same `seq` are duplicates of one entry.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LOG_ORDER = ("ts", "seq")


def _required_field(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def _table_schema(*fields: StructField) -> StructType:
    return StructType(list(fields))


def _log_schema(*fields: StructField) -> StructType:
    return _table_schema(
        _required_field("seq", LongType()),
        _required_field("ts", TimestampType()),
        *fields
    )


MESSAGES = _log_schema(
    StructField("chat_id", LongType()),
    StructField("chat_type", StringType()),
    StructField("text", StringType()),
)

WEBHOOK_POSTS = _log_schema(
    _required_field("bot", StringType()), StructField("body", StringType())
)

BOT_COMMANDS = _table_schema(
    _required_field("bot", StringType()),
    _required_field("command_name", StringType()),
    _required_field("command_key", StringType()),
    StructField("needs_session", BooleanType()),
    StructField("timeout_minutes", IntegerType()),
)

REMINDERS = _table_schema(
    _required_field("id", LongType()),
    _required_field("chat_id", LongType()),
    StructField("user_id", LongType()),
    _required_field("text", StringType()),
    _required_field("completed", BooleanType()),
    StructField("completed_at", TimestampType()),
    _required_field("created_at", TimestampType()),
    _required_field("updated_at", TimestampType()),
)

REMINDER_CHANGES = _log_schema(
    _required_field("op", StringType()),
    StructField("id", LongType()),
    StructField("chat_id", LongType()),
    StructField("user_id", LongType()),
    StructField("text", StringType()),
    StructField("completed", BooleanType()),
    StructField("completed_at", TimestampType()),
    StructField("set_fields", ArrayType(StringType())),
)

REMINDER_LOOKUPS = _log_schema(
    _required_field("op", StringType()),
    StructField("id", LongType()),
    StructField("chat_id", LongType()),
    StructField("completed", BooleanType()),
    StructField("term", StringType()),
    StructField("days_back", IntegerType()),
    StructField("max_rows", IntegerType()),
    StructField("skip_rows", LongType()),
)

REMINDER_IMPORTS = _table_schema(
    _required_field("line_no", LongType()), StructField("body", StringType())
)

MATRIX_CHOICES = _table_schema(
    _required_field("matrix_id", StringType()),
    _required_field("choice_id", StringType()),
    _required_field("name", StringType()),
    _required_field("position", IntegerType()),
)

MATRIX_CRITERIA = _table_schema(
    _required_field("matrix_id", StringType()),
    _required_field("criterion_id", StringType()),
    _required_field("name", StringType()),
    _required_field("position", IntegerType()),
)

MATRIX_CELLS = _table_schema(
    _required_field("matrix_id", StringType()),
    _required_field("choice_id", StringType()),
    _required_field("criterion_id", StringType()),
    StructField("grade", IntegerType()),
    StructField("notes", StringType()),
)

MATRIX_EDITS = _log_schema(
    _required_field("matrix_id", StringType()),
    _required_field("op", StringType()),
    StructField("choice_id", StringType()),
    StructField("criterion_id", StringType()),
    StructField("position", IntegerType()),
    StructField("grade", IntegerType()),
    StructField("notes", StringType()),
)

TABLES = {
    "finance_messages": MESSAGES,
    "reminder_messages": MESSAGES,
    "webhook_posts": WEBHOOK_POSTS,
    "bot_commands": BOT_COMMANDS,
    "reminders": REMINDERS,
    "reminder_changes": REMINDER_CHANGES,
    "reminder_lookups": REMINDER_LOOKUPS,
    "reminder_imports": REMINDER_IMPORTS,
    "matrix_choices": MATRIX_CHOICES,
    "matrix_criteria": MATRIX_CRITERIA,
    "matrix_cells": MATRIX_CELLS,
    "matrix_edits": MATRIX_EDITS,
}

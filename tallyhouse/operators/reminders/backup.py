"""Export reminders as JSON records, validate them on import, and restore backups into the table."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    explode,
    expr,
    lit,
    map_keys,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import StructField, TimestampType

from tallyhouse.functions.strict_json import (
    is_null_or_type,
    is_valid_object,
    parse_object,
    truncate_long_numbers,
)
from tallyhouse.functions.times import format_iso_timestamp, parse_iso_instant
from tallyhouse.operators.reminders.table import COLUMNS, REQUIRED_COLUMNS
from tallyhouse.schemas import REMINDERS

TIMESTAMP_COLUMNS = ["created_at", "updated_at", "completed_at"]


def export_records(reminders: DataFrame) -> DataFrame:
    """Serialize each reminder to a single-line JSON `body` with all columns, including nulls, and ISO 8601 timestamps."""
    formatted = reminders.withColumns(
        {ts_col: format_iso_timestamp(ts_col) for ts_col in TIMESTAMP_COLUMNS}
    )
    body = to_json(struct(*COLUMNS), {"ignoreNullFields": "false"})
    return formatted.select(
        "id",
        *(col(ts_col).alias(f"{ts_col}_text") for ts_col in TIMESTAMP_COLUMNS),
        body.alias("body"),
    )


def import_records(lines: DataFrame) -> DataFrame:
    """Parse each line's `body` and validate it against the reminder schema.

    `status` is the first match among `malformed`, `unknown_key`, `bad_value`, `missing_value` and
    `ok`. Rejected lines have nulls in the reminder columns and keep their `body`. A missing
    `completed` defaults to false.
    """
    # Generators keep the optimizer from repeating the parsing in every downstream expression.
    parsed = lines.select(
        "*",
        explode(array(parse_object("body", "map<string, variant>"))).alias("parsed"),
    )
    parsed = parsed.withColumn(
        "convertible", explode(array(is_valid_object("body", col("parsed"))))
    )
    # A well-formed object may hold values that a variant cannot represent, such as a nested object with duplicate keys.
    truncated_body = truncate_long_numbers(col("body"))
    parsed_as_strings = parse_object(truncated_body, "map<string, string>")
    keys = when(col("convertible"), map_keys("parsed.value"))
    keys = keys.when(
        is_valid_object(truncated_body, parsed_as_strings),
        map_keys(parsed_as_strings["value"]),
    )
    parsed = parsed.withColumn("keys", explode(array(keys)))
    raw_values = {
        field.name: try_element_at("parsed.value", lit(field.name))
        for field in REMINDERS
    }
    record = struct(
        *(
            _cast_json_value(raw_values[field.name], field).alias(field.name)
            for field in REMINDERS
        )
    )
    typed = parsed.withColumn("record", explode(array(record)))

    type_checks = (
        is_null_or_type(raw_values[name], "VOID") | col("record")[name].isNotNull()
        for name in COLUMNS
    )
    missing_required = expr(
        " OR ".join(
            f"record.{name} IS NULL" for name in REQUIRED_COLUMNS if name != "completed"
        )
    )
    status = (
        when(col("keys").isNull(), "malformed")
        .when(exists("keys", lambda key: ~key.isin(COLUMNS)), "unknown_key")
        .when(~reduce(and_, type_checks, col("convertible")), "bad_value")
        .when(missing_required, "missing_value")
        .otherwise("ok")
    )
    record_with_default = col("record").withField(
        "completed", expr("coalesce(record.completed, false)")
    )
    validated = typed.withColumn("status", status).withColumn(
        "record", when(col("status") == "ok", record_with_default)
    )
    return validated.selectExpr(
        "line_no", "status", "record.*", "if(status = 'ok', NULL, body) AS body"
    )


def get_accepted_records(imported: DataFrame) -> DataFrame:
    """Return the valid reminders from the output of `import_records`."""
    return imported.filter("status = 'ok'").select("line_no", *COLUMNS)


def get_rejected_lines(imported: DataFrame) -> DataFrame:
    """Return the lines from `import_records` to quarantine, with their rejection reason and raw body."""
    return imported.filter("status <> 'ok'").selectExpr(
        "line_no", "status AS reason", "body"
    )


def restore(reminders: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert backup records, keeping the latest version of each id. `origin` is `kept`, `replaced` or `inserted`.

    Ties on `updated_at` go to the stored row, then to the record with the highest line number.
    """
    stored = reminders.withColumn("stored", lit(True))
    versions = stored.unionByName(
        records.withColumn("stored", lit(False)), allowMissingColumns=True
    )
    value_cols = [name for name in COLUMNS if name != "updated_at"]
    latest = versions.groupBy("id").agg(
        F.max(struct("updated_at", "stored", "line_no", *value_cols)).alias("best"),
        F.max("stored").alias("was_stored"),
    )
    origin_sql = "CASE WHEN best.stored THEN 'kept' WHEN was_stored THEN 'replaced' ELSE 'inserted' END AS origin"
    return latest.selectExpr(*(f"best.{name}" for name in COLUMNS), origin_sql)


def _cast_json_value(value: Column, field: StructField) -> Column:
    """Cast a JSON value to the field's type, returning null if it is missing or has the wrong type or format."""
    if field.dataType == TimestampType():
        return when(
            is_null_or_type(value, "STRING"),
            parse_iso_instant(value.try_cast("string")),
        )
    return when(
        is_null_or_type(value, field.dataType.simpleString().upper()),
        value.try_cast(field.dataType),
    )

"""Jobs that export and import reminders as JSON records.

A backup's `lines` are a `parquet` table of `line_no` and `body`, or `text` files like those the export writes.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.reminders import backup
from tallyhouse.operators.reminders.table import get_max_id
from tallyhouse.operators.scale.ordered import with_row_number
from tallyhouse.plans.reminder_store import ReminderStore
from tallyhouse.runtime import materialize
from tallyhouse.schemas import REMINDER_IMPORTS, REMINDERS
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import read_table


def export_backup(spark: SparkSession, reminders: str, output: str) -> DataFrame:
    """Write every reminder to a new directory as UTF-8 JSON lines, and return the records."""
    records_df = backup.export_records(read_table(spark, reminders, REMINDERS))
    records_df.select("body").write.text(output)
    return records_df


def import_backup(
    spark: SparkSession, lines: str, output: str, lines_format: str = "parquet"
) -> Store:
    """Validate backup lines, writing valid ones to `records` and rejected ones to `quarantine`."""
    imported_df = _import_backup(spark, lines, lines_format)
    store = Store(spark, output)
    store.commit(
        {
            "records": backup.get_accepted_records(imported_df),
            "quarantine": backup.get_rejected_lines(imported_df),
        }
    )
    return store


def restore_backup(
    spark: SparkSession,
    lines: str,
    reminders: str,
    output: str,
    lines_format: str = "parquet",
) -> ReminderStore:
    """Upsert backup records into the `reminders` table, keeping the latest version of each reminder.

    `restored` lists the ids that were inserted or replaced, and `quarantine` the rejected lines.
    """
    imported_df = _import_backup(spark, lines, lines_format)
    store = ReminderStore(spark, output, seed=reminders)
    merged_df = materialize(
        backup.restore(store.table, backup.get_accepted_records(imported_df))
    )
    store.commit(
        {
            "reminders": merged_df.drop("origin"),
            "restored": merged_df.filter("origin <> 'kept'").select("id", "origin"),
            "quarantine": backup.get_rejected_lines(imported_df),
        },
        last_id=max(store.last_id, get_max_id(merged_df)),
    )
    return store


def _import_backup(spark: SparkSession, lines: str, lines_format: str) -> DataFrame:
    if lines_format not in ("parquet", "text"):
        raise ValueError(
            f"Backup lines come as 'parquet' or 'text', not {lines_format!r}."
        )
    lines_df = (
        read_table(spark, lines, REMINDER_IMPORTS)
        if lines_format == "parquet"
        else _read_numbered_lines(spark, lines)
    )
    return materialize(backup.import_records(lines_df))


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all text files and number their lines consecutively across files, in file name order."""
    position_expr = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id()) AS place"
    return with_row_number(
        spark.read.text(path).selectExpr("value AS body", position_expr),
        [],
        ["place"],
        "line_no",
    ).drop("place")

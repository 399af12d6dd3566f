"""Queries that apply change logs and backups to the reminder table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.reminders import changes
from tallyhouse.operators.reminders.table import COLUMNS
from tallyhouse.plans import backups
from tallyhouse.plans import reminder_changes as jobs
from tallyhouse.plans.reminder_bot import start_up
from tallyhouse.runtime import materialize, new_scratch_path
from tallyhouse.sources.database import trial_database
from tallyhouse.sources.tables import load, table_path

DATABASE_URL_SETTING = "spark.tallyhouse.database.url"


def merge_reminder_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after merging the full change log."""
    return jobs.merge_changes(spark, *_get_job_paths(spark, data_dir)).table


def insert_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after applying the `insert` operations."""
    return jobs.insert_reminders(spark, *_get_job_paths(spark, data_dir)).table


def patch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after applying the `patch` operations."""
    return jobs.patch_reminders(spark, *_get_job_paths(spark, data_dir)).table


def complete_and_reopen_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after applying the `complete` and `reopen` operations."""
    return jobs.mark_reminders(spark, *_get_job_paths(spark, data_dir)).table


def complete_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after applying only the `complete` operations."""
    return _apply_updates(spark, data_dir, "complete")


def reopen_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after applying only the `reopen` operations."""
    return _apply_updates(spark, data_dir, "reopen")


def delete_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after applying the deletes by id."""
    return jobs.delete_reminders(spark, *_get_job_paths(spark, data_dir)).table


def delete_by_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of reminders deleted by each `delete_chat` operation."""
    return jobs.erase_chats(spark, *_get_job_paths(spark, data_dir)).read(
        "erasure_report"
    )


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and write the reminder table, then read it back."""
    return start_up(
        spark, table_path(data_dir, "reminders"), new_scratch_path(spark, "reminders")
    ).table


def reminder_table_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored table after initialization, the inserts and a restart that must be a no-op."""
    _, seed_path, output_path = _get_job_paths(spark, data_dir)
    store = start_up(spark, seed_path, output_path)
    store.append(
        changes.inserted_reminders(
            load(spark, data_dir, "reminder_changes"), store.last_id
        )
    )
    return start_up(spark, seed_path, output_path).table


def reminder_database_sync(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Sync the full change log to a relational database and return the resulting table.

    Connects to `url`, falling back to the session's `DATABASE_URL_SETTING`. If neither is set,
    a local-mode session runs the job against an in-process database.
    """
    changes_path, seed_path, _ = _get_job_paths(spark, data_dir)
    url = url or spark.conf.get(DATABASE_URL_SETTING, None)
    if url:
        return jobs.sync_database(spark, changes_path, seed_path, url).read()
    with trial_database(spark) as embedded_url:
        return materialize(
            jobs.sync_database(spark, changes_path, seed_path, embedded_url).read()
        )


def export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each reminder as JSON and return the exported records."""
    return backups.export_backup(
        spark, table_path(data_dir, "reminders"), new_scratch_path(spark, "export")
    )


def import_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed reminder or the rejection reason for each backup line."""
    store = backups.import_backup(
        spark,
        table_path(data_dir, "reminder_imports"),
        new_scratch_path(spark, "import"),
    )
    valid_df = store.read("records").selectExpr("line_no", "'ok' AS status", *COLUMNS)
    return valid_df.unionByName(
        store.read("quarantine").selectExpr("line_no", "reason AS status"),
        allowMissingColumns=True,
    )


def restore_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the backup and return the table with each row's origin."""
    _, seed_path, output_path = _get_job_paths(spark, data_dir)
    store = backups.restore_backup(
        spark, table_path(data_dir, "reminder_imports"), seed_path, output_path
    )
    return store.table.join(store.read("restored"), "id", "left").fillna(
        "kept", ["origin"]
    )


def _get_job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    """Return the change log path, the seed table path and a new output path."""
    output_path = new_scratch_path(spark, "reminders")
    return (
        table_path(data_dir, "reminder_changes"),
        table_path(data_dir, "reminders"),
        output_path,
    )


def _apply_updates(spark: SparkSession, data_dir: str, op: str) -> DataFrame:
    updates_df = changes.calls_of(load(spark, data_dir, "reminder_changes"), op)
    return changes.update_reminders(load(spark, data_dir, "reminders"), updates_df)

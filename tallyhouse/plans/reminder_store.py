"""A store for the reminder table and the highest id assigned so far."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.reminders.table import COLUMNS, check_constraints, get_max_id
from tallyhouse.runtime import materialize
from tallyhouse.schemas import REMINDERS
from tallyhouse.sources.store import Append, Change, KeyedOverwrite, Store, Upsert
from tallyhouse.sources.tables import read_table

_CHAT_ORDER_COLUMNS = ["chat_id", "id"]


class ReminderStore(Store):
    """A store that falls back to the table at `seed` until the `reminders` table is first committed."""

    def __init__(self, spark: SparkSession, location: str, seed: str):
        super().__init__(spark, location)
        self._seed = seed

    @property
    def table(self) -> DataFrame:
        return (
            self.read("reminders")
            if "reminders" in self
            else read_table(self.spark, self._seed, REMINDERS)
        )

    @property
    def last_id(self) -> int:
        """The highest assigned id. Stored as a high-water mark, because using the table's max id would reuse deleted ids."""
        return (
            self.marks["last_id"] if "last_id" in self.marks else self._highest_seed_id
        )

    def create_if_absent(self) -> None:
        """Create the table from the seed if it does not exist."""
        if "reminders" not in self:
            check_constraints(self.table)
            self.commit({"reminders": self.table}, last_id=self.last_id)

    def append(self, df: DataFrame) -> None:
        """Append `df` atomically. Nothing is appended if any row has a duplicate id or lacks a required value."""
        self.create_if_absent()
        df = materialize(df.select(*COLUMNS).to(self.table.schema))
        combined_df = self.table.union(df)
        check_constraints(combined_df)
        changes = (
            self.upserts(df) if self.key_of("reminders") else {"reminders": Append(df)}
        )
        self.commit(changes, last_id=max(self.last_id, get_max_id(combined_df)))

    def index_by_chat(self) -> None:
        """Prepare the table for incremental updates: bucket it by chat and add an `owners` index bucketed by id."""
        if not self.key_of("reminders"):
            check_constraints(self.table)
            changes = {
                "reminders": KeyedOverwrite(self.table, _CHAT_ORDER_COLUMNS),
                "owners": KeyedOverwrite(
                    self.table.select(*_CHAT_ORDER_COLUMNS), ["id"]
                ),
            }
            self.commit(changes, last_id=self.last_id)

    def rows_near(self, chats_df: DataFrame, ids_df: DataFrame) -> DataFrame:
        """Read a subset of the indexed table that covers every `chat_id` in `chats_df` and every `id` in `ids_df`."""
        ids_df = ids_df.select("id").dropna().distinct()
        owners_df = self.read("owners", near=ids_df).join(ids_df, "id", "left_semi")
        return self.read(
            "reminders",
            near=chats_df.select("chat_id").union(owners_df.select("chat_id")),
        )

    def upserts(
        self, df: DataFrame, deletes_df: DataFrame | None = None
    ) -> dict[str, Change]:
        """Build the changes that upsert `df` into the indexed table, in place of the rows in `deletes_df`."""
        owners_upsert = Upsert(df.select(*_CHAT_ORDER_COLUMNS), ["id"], deletes_df)
        return {
            "reminders": Upsert(df, _CHAT_ORDER_COLUMNS, deletes_df),
            "owners": owners_upsert,
        }

    @cached_property
    def _highest_seed_id(self) -> int:
        return get_max_id(self.table)

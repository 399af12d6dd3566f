"""Buffer an ordered stream's entries in time-partitioned Parquet files until the watermark passes them."""

import math
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, size, unix_micros
from pyspark.sql.types import StructType

from tallyhouse.sources.files import FileSystem

# Partition metadata: `folder`, and the `first` and `last` event times in microseconds. The job persists the list.
Part = dict


class TimeSlice(NamedTuple):
    """A slice of rows up to event time `until`, and the partitions that still contain later rows."""

    rows: DataFrame
    has_rows: bool
    until: int
    remaining: list[Part]


class PendingRowBuffer:
    """Writes entries to partitions and reads them back in time slices, each up to about `rows_per_slice` rows."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        rows_per_slice: int,
    ):
        self._spark = spark
        self._location = location
        self._rows_per_slice = rows_per_slice
        self._schema = StructType(list(schema)).add("_micros", "long")
        self._files = FileSystem(spark, location)
        self._written: set[str] = set()

    def add(self, entries: DataFrame, max_row_count: int) -> list[Part]:
        """Buffer entries, given an upper bound on their count. Files are sorted by time to enable data skipping."""
        timestamped_df = entries.withColumn("_micros", unix_micros("ts"))
        boundaries = lit(self._cuts(timestamped_df, max_row_count)).cast("array<long>")
        partitioned_df = timestamped_df.withColumn(
            "part",
            size(F.filter(boundaries, lambda boundary: boundary < col("_micros"))),
        )
        folder = f"{self._location}/{uuid.uuid4().hex}"
        self._written.add(folder)
        partitioned_df.sortWithinPartitions("part", "_micros").write.partitionBy(
            "part"
        ).parquet(folder)
        written_df = self._spark.read.schema("_micros long, part int").parquet(folder)
        time_ranges = (
            written_df.groupBy("part").agg(F.min("_micros"), F.max("_micros")).collect()
        )
        return [
            {"folder": f"{folder}/part={partition_id}", "first": first, "last": last}
            for partition_id, first, last in time_ranges
        ]

    def slices(
        self, partitions: list[Part], start_micros: int, end_micros: int
    ) -> Iterator[TimeSlice]:
        """Yield slices covering (start_micros, end_micros]. Rows with the same timestamp stay in the same slice."""
        if end_micros <= start_micros:
            return
        ready_df = self._between(partitions, start_micros, end_micros)
        row_count = ready_df.count()
        for slice_end in sorted({*self._cuts(ready_df, row_count), end_micros}):
            yield TimeSlice(
                self._between(partitions, start_micros, slice_end).drop("_micros"),
                row_count > 0,
                slice_end,
                _get_parts_ending_after(partitions, slice_end),
            )
            start_micros = slice_end

    def remove_all_but(self, partitions: list[Part]) -> None:
        """Delete the directories written by this instance that contain none of `partitions`."""
        for folder in self._written - {
            partition["folder"].rpartition("/")[0] for partition in partitions
        }:
            self._files.remove_folder(folder)
            self._written.remove(folder)

    def _between(
        self, partitions: list[Part], start_micros: int, end_micros: int
    ) -> DataFrame:
        folders = [
            partition["folder"]
            for partition in _get_parts_ending_after(partitions, start_micros)
            if partition["first"] <= end_micros
        ]
        df = self._spark.read.schema(self._schema).parquet(*folders)
        return df.filter(
            (col("_micros") > start_micros) & (col("_micros") <= end_micros)
        )

    def _cuts(self, df: DataFrame, row_count: int) -> list[int]:
        num_slices = math.ceil(row_count / self._rows_per_slice)
        if num_slices < 2:
            return []
        quantiles = [i / num_slices for i in range(1, num_slices)]
        return (
            df.agg(percentile_approx("_micros", quantiles, 100 * num_slices)).first()[0]
            or []
        )


def _get_parts_ending_after(
    partitions: list[Part], timestamp_micros: int
) -> list[Part]:
    return [
        partition for partition in partitions if partition["last"] > timestamp_micros
    ]

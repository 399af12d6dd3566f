"""Helpers for running NumPy and Arrow code on columns inside tasks, in chunks of bounded byte size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_SIZE = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with replacement characters."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at about one chunk, since text rows are wide, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(CHUNK_SIZE))


def with_computed_columns(
    df: DataFrame,
    values: Column,
    compute: Callable[[pa.Array], Sequence],
    ddl: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns declared in `ddl` by applying `compute` to chunks of strings or lists.

    `compute` returns one sequence per column. Each task has its own copy of it, so it may keep a cache.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = (
                pc.list_value_length(batch)
                if pa.types.is_list(batch.type)
                else pc.binary_length(batch)
            )
            for chunk in iter_chunk_slices(sizes.fill_null(0).to_numpy(), chunk_size):
                columns = zip(compute(batch[chunk]), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(data, field.type) for data, field in columns],
                    fields=fields,
                )

    result = compute_udf(values)
    return df.withColumns({name: result[name] for name in schema.names})


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `limit`. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """Return each item's zero-based position within its run, given the run lengths."""
    offsets = run_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def run_ids(counts: np.ndarray) -> np.ndarray:
    """Return the index of the run each item belongs to, given the run lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def run_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of rows with lengths `counts`. An empty run sums to 0."""
    nonempty_sums = np.add.reduceat(
        values, run_offsets(counts)[:-1][counts > 0], axis=0
    )
    sums = np.zeros((len(counts), *values.shape[1:]), nonempty_sums.dtype)
    sums[counts > 0] = nonempty_sums
    return sums


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per consecutive run of values."""
    return pa.ListArray.from_arrays(pa.array(run_offsets(counts), pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)

"""Batch and streaming readers for Parquet inputs with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.schemas import TABLES
from tallyhouse.sources.files import FileSystem


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under `data_dir`. It may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table. The explicit schema avoids opening files for schema inference."""
    return spark.read.schema(schema).parquet(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from `data_dir` with its declared schema."""
    return read_table(spark, table_path(data_dir, name), TABLES[name])


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory. If `path` is a file, stream only that file."""
    if FileSystem(spark, path).is_file(path):
        # The file source requires a directory or a glob, so rewrite the file name as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)

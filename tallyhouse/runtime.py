"""Spark session settings and the shared directory for intermediate results."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# These settings only affect performance and housekeeping; results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Adaptive execution regenerates the full plan description for the event log after each stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings for local mode, where tasks are short and spend much of their time allocating memory.
LOCAL_SETTINGS = {
    # Every sort and hash table zeroes a full page before its first row. This page size allows 32 GB per task.
    "spark.buffer.pageSize": "4m",
    # UseTransparentHugePages is only recognized on Linux.
    "spark.driver.extraJavaOptions": "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages",
}

_MAX_SIZE_ESTIMATE = 1e300


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; `settings` adds to or overrides them."""
    defaults = RECOMMENDED_SETTINGS | (
        LOCAL_SETTINGS if _is_local_master(master or "") else {}
    )
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**defaults, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executors."""
    return _is_local_master(spark.sparkContext.master)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a session on a single machine may leave the setting out; it gets a temporary folder until
    the process ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or _get_temp_dir())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and store the result in the shared directory so it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    # A checkpoint inherits its plan's size estimate. In iterative joins the estimate's digit count doubles each
    # iteration, until planning takes longer than execution. Writing to Parquet resets it to the actual size.
    return (
        spool(rows, "pass")
        if estimate_size_bytes(rows) > _MAX_SIZE_ESTIMATE
        else rows.checkpoint()
    )


def spool(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a large result as Parquet so Spark knows its size and can prune columns."""
    scratch_path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


def estimate_size_bytes(rows: DataFrame) -> float:
    """Return the optimizer's size estimate without running a job. For a join, it is the product of both sides."""
    statistics = rows._jdf.queryExecution().optimizedPlan().stats().simpleString()
    size, unit = re.match(r"sizeInBytes=(\S+) (\w)", statistics).groups()
    return float(size) * 1024 ** "BKMGTPE".index(unit)


def _is_local_master(master: str) -> bool:
    return master.partition("[")[0] == "local"


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir

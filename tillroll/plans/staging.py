"""Materialization of intermediate results in shared storage, where they survive executor loss."""

import datetime
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, shiftright, struct
from pyspark.sql.types import DataType, StructType

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PARQUET_CODEC = "zstd"
SALT_COLUMN = "_piece"

# Each salt covers at most 524,288 rows, so that its matching lookup rows fit in task memory.
_PIECE_BITS = 19
_COLOCATION_SETTINGS = {
    # Allow tables partitioned by salt to be joined on the salt and a key without a shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Allow a task to write a few buckets or partitions without first sorting and spilling its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillroll-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, grouped by application for easy cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/tillroll-{app_id}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a result for reuse by several readers that each need most of its columns."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize a wide result as Parquet, so that each reader scans only the columns it needs."""
    path = fresh_folder(df.sparkSession, "staged")
    df.write.parquet(path, compression=PARQUET_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_bucketed(df: DataFrame, about_rows: int | None = None) -> DataFrame:
    """Like ``stage``, but assign a ``SALT_COLUMN`` value to each block of rows a task writes.

    The files are bucketed by salt, which needs no shuffle and exposes the partitioning to Spark.
    Under ``preserve_bucketing``, ``join_lookup`` can then join these rows without shuffling them.
    ``df`` is counted first unless ``about_rows`` is given, which affects only the bucket count.
    """
    spark = df.sparkSession
    table_name = f"tillroll_staged_{uuid.uuid4().hex}"
    num_rows = df.count() if about_rows is None else about_rows
    num_buckets = 2 * (num_rows >> _PIECE_BITS) + spark.sparkContext.defaultParallelism
    salted = df.withColumn(
        SALT_COLUMN, shiftright(monotonically_increasing_id(), _PIECE_BITS)
    )
    writer = salted.write.bucketBy(num_buckets, SALT_COLUMN).option(
        "compression", PARQUET_CODEC
    )
    with preserve_bucketing(spark):
        writer.saveAsTable(table_name, "parquet", path=fresh_folder(spark, "staged"))
    staged = spark.table(table_name)
    # The table is external, so only its catalog entry is dropped; ``staged`` is already resolved.
    spark.sql(f"DROP TABLE {table_name}")
    return staged


def preserve_bucketing(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which jobs avoid shuffling rows that are bucketed by salt.

    Outside it, the same jobs return the same rows but require a shuffle for each join.
    """
    return _temporary_conf_defaults(spark, _COLOCATION_SETTINGS)


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable shuffle file cleanup after each job, unless the session overrides it.

    Otherwise, shuffle files fill the executors' disks until their plans are garbage collected.
    """
    return _temporary_conf_defaults(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


def collect_as_literals(single_row_df: DataFrame) -> dict[str, Column]:
    """Run a global aggregate and return its values as typed literals, keyed by column name."""
    row = single_row_df.first()
    return {
        field.name: _typed_literal(row[field.name], field.dataType)
        for field in single_row_df.schema
    }


def aggregate_as_literal(df: DataFrame, aggregate: Column) -> Column:
    """Compute a single aggregate over all of ``df`` and return it as a literal."""
    return collect_as_literals(df.agg(aggregate.alias("value")))["value"]


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _typed_literal(value: object, kind: DataType) -> Column:
    if value is not None and isinstance(kind, StructType):
        return struct(
            *[_typed_literal(value[f.name], f.dataType).alias(f.name) for f in kind]
        )
    return lit(str(value) if isinstance(value, datetime.date) else value).cast(kind)

"""Run streaming queries that write to tables with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    first,
    inline,
    isnull,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.text import FINGERPRINT_COLUMNS, fingerprint
from tillroll.plans.joins import split_by_candidate_keys
from tillroll.sinks.tables import Table

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = Lock()
_RUNNING_COUNT = "_copies_so_far"


@dataclass(frozen=True)
class RunningStream:
    """Handle to a started streaming query. ``read`` returns its current result."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Block until the query terminates, then return its result."""
        self.query.awaitTermination()
        return self.read()


def start_stream(
    stream: DataFrame,
    output: str,
    write_batch: Callable[[DataFrame, str], None],
    table: Table,
    every: str | None = None,
    reads_once: bool = False,
    distinct_by: Sequence[str] = (),
    sift: bool = False,
) -> RunningStream:
    """Start a query that calls ``write_batch`` with each micro-batch and its unique label.

    ``write_batch`` must write ``table`` last. Progress and state are kept in ``output/checkpoint``.
    On restart, an incomplete batch is replayed with the same label. If ``every`` is set to a
    trigger interval such as ``"1 minute"``, the query keeps running; otherwise it processes the
    available data and stops. Each batch is cached unless ``reads_once`` is set.

    Rows are deduplicated on ``distinct_by`` and gain two columns: ``copies`` (occurrences in the
    batch) and ``is_new`` (not seen in an earlier batch). For wide rows with few duplicates, set
    ``sift`` to cache the batch before deduplication and shuffle only the duplicates.
    """
    if distinct_by:
        stream = _with_running_counts(stream, distinct_by)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if distinct_by and not sift:
            batch = _deduplicate_batch(batch, distinct_by)
        if reads_once and not sift and not table.was_written_by(label):
            write_batch(batch, label)
            return
        # State is committed only after a full read, so force one even if ``write_batch`` skips it.
        batch.persist().count()
        try:
            write_batch(
                _deduplicate_repeated_keys(batch, distinct_by) if sift else batch, label
            )
        finally:
            batch.unpersist()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with _START_LOCK, _use_rocksdb_state_store(stream.sparkSession):
        return RunningStream(writer.start(), table.read)


def start_grouped_stream(
    stream: DataFrame,
    output: str,
    write_batch: Callable[[DataFrame, str], None],
    table: Table,
    group_keys: Sequence[str],
    aggregates: Sequence[Column],
    every: str | None = None,
) -> RunningStream:
    """Like ``start_stream``, but deduplicate on ``FINGERPRINT_COLUMNS`` and aggregate by group.

    ``group_keys`` must be string columns. ``write_batch`` receives one row per group with new rows,
    containing its ``aggregates`` and whether the group ``is_new`` to the stream. Aggregates are
    computed over the batch's distinct rows, each with its own ``is_new`` flag. Only fingerprints
    and counts are kept as state.
    """
    group_fingerprint = dict(
        zip(FINGERPRINT_COLUMNS, fingerprint(group_keys), strict=True)
    )
    state_keys = array(
        struct(*FINGERPRINT_COLUMNS, lit(False).alias("_is_group")),
        struct(*group_fingerprint.values(), lit(True).alias("_is_group")),
    )
    grouped = stream.select(inline(state_keys)).groupBy(
        *FINGERPRINT_COLUMNS, "_is_group"
    )
    duplicates = grouped.agg(count("*").alias(_RUNNING_COUNT)).filter(
        col(_RUNNING_COUNT) > 1
    )

    def write_grouped_batch(batch: DataFrame, label: str) -> None:
        rows = batch.filter("_is_group IS NOT TRUE").drop("_is_group")
        running_counts = batch.filter("_is_group").select(
            *FINGERPRINT_COLUMNS, _RUNNING_COUNT
        )
        groups = (
            _deduplicate_repeated_keys(rows, FINGERPRINT_COLUMNS)
            .groupBy(*group_keys)
            .agg(
                *aggregates,
                F.sum("copies").alias("copies"),
                bool_or("is_new").alias("_gained"),
            )
            .filter("_gained")
            .withColumns(group_fingerprint)
            .join(running_counts, list(FINGERPRINT_COLUMNS), "left")
            .withColumn("is_new", col("copies") == coalesce(_RUNNING_COUNT, lit(1)))
        )
        write_batch(groups.drop(*FINGERPRINT_COLUMNS, _RUNNING_COUNT, "_gained"), label)

    with_counts = stream.unionByName(duplicates, allowMissingColumns=True)
    return start_stream(with_counts, output, write_grouped_batch, table, every)


def _with_running_counts(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union the stream with its running row count per combination of ``keys``.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to one task, whereas an
    aggregation combines them map-side before the shuffle.
    """
    counts = stream.groupBy(*keys).agg(count("*").alias(_RUNNING_COUNT))
    return stream.unionByName(counts, allowMissingColumns=True)


def _deduplicate_batch(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a batch on ``keys``, adding ``copies`` and ``is_new`` columns.

    A row is new when its batch count equals its running count, which defaults to 1 if missing.
    """
    value_cols = batch.drop(*keys, _RUNNING_COUNT).columns
    batch_count = count_if(isnull(_RUNNING_COUNT))
    return batch.groupBy(*keys).agg(
        *[first(name, ignorenulls=True).alias(name) for name in value_cols],
        batch_count.alias("copies"),
        (batch_count == coalesce(F.max(_RUNNING_COUNT), lit(1))).alias("is_new"),
    )


def _deduplicate_repeated_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``_deduplicate_batch``, but skip the shuffle for keys seen only once in the stream."""
    candidates, unique = split_by_candidate_keys(
        batch, batch.filter(col(_RUNNING_COUNT) > 1), keys
    )
    dedup_cols = {"copies": lit(1), "is_new": lit(True)}
    passthrough = (
        unique.filter(isnull(_RUNNING_COUNT))
        .drop(_RUNNING_COUNT)
        .withColumns(dedup_cols)
    )
    return _deduplicate_batch(candidates, keys).unionByName(passthrough)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to RocksDB to keep state off-heap; with no watermark it is unbounded."""
    missing_settings = [
        name for name in _ROCKSDB_SETTINGS if spark.conf.get(name, None) is None
    ]
    for name in missing_settings:
        spark.conf.set(name, _ROCKSDB_SETTINGS[name])
    try:
        yield
    finally:
        for name in missing_settings:
            spark.conf.unset(name)

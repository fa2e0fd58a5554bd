"""Token totals by source, language and tokenizer version, updated incrementally from deltas."""

import json
from collections.abc import Callable, Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from tillroll.llm.arrays import set_default_arrow_batch_size, slice_batches
from tillroll.sinks.versions import latest_version, new_version

KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_bytes", "n_tokens")

_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_bytes long, n_tokens long"
_BATCHES_FILE = "_batches.json"

TokenCounter = Callable[[pa.Array], pa.Array]


def count_tokens(docs: DataFrame, counters: Mapping[str, TokenCounter]) -> DataFrame:
    """Return ``doc_id``, ``KEYS`` and ``MEASURES`` for each input row and tokenizer version.

    Null text is treated as empty, and duplicate rows are counted separately.
    """

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for version, counter in counters.items():
                output = batch.drop_columns("text")
                output = output.add_column(
                    3, "tokenizer", pa.repeat(version, len(batch))
                )
                yield output.append_column(
                    "n_tokens", counter(batch["text"]).cast(pa.int64())
                )

    set_default_arrow_batch_size(docs.sparkSession)
    text = coalesce(col("text").cast("string"), lit(""))
    input_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        *[col(name).cast("string").alias(name) for name in ("source", "lang")],
        lit(1).cast("long").alias("n_docs"),
        octet_length(text).cast("long").alias("n_bytes"),
        text.alias("text"),
    )
    return input_df.mapInArrow(add_token_counts, f"doc_id long, {_SCHEMA}")


def insert_delta(counts: DataFrame) -> DataFrame:
    """Return the delta for inserted documents, given their ``count_tokens`` output."""
    return counts.select(*KEYS, *MEASURES)


def delete_delta(counts: DataFrame) -> DataFrame:
    """Return the delta for deleted documents, given the counts they were inserted with."""
    return counts.select(*KEYS, *[(-col(name)).alias(name) for name in MEASURES])


def update_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the delta for recounted documents, whose grouping keys may also have changed."""
    return delete_delta(before).union(insert_delta(after))


class TokenRollup:
    """Persisted totals with incremental updates whose cost scales with the batch, not the corpus.

    The totals and batch id are committed atomically, so an interrupted batch has no effect and
    replaying a batch at any later time is idempotent. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        version = latest_version(self.spark, self.path)
        return (
            json.loads((version.folder / _BATCHES_FILE).read_text()) if version else []
        )

    def totals(self) -> DataFrame:
        """Return ``MEASURES`` summed by ``KEYS``, including null keys and omitting all-zero rows.

        Deltas are commutative, so a total can be negative if a delete arrives before its insert.
        """
        version = latest_version(self.spark, self.path)
        if version is None:
            return self.spark.createDataFrame([], _SCHEMA).limit(0)
        return self.spark.read.schema(_SCHEMA).parquet(version.folder.path)

    def commit(self, batch_id: str, *deltas: DataFrame) -> bool:
        """Apply ``deltas``, or return False if ``batch_id`` has already been committed."""
        committed_ids = self.batches()
        if batch_id in committed_ids:
            return False
        combined = reduce(DataFrame.unionByName, deltas, self.totals())
        totals = combined.groupBy(*KEYS).agg(
            *[F.sum(name).alias(name) for name in MEASURES]
        )
        nonzero_totals = totals.filter(" OR ".join(f"{name} != 0" for name in MEASURES))
        with new_version(self.spark, self.path) as version:
            nonzero_totals.write.parquet(version.folder.path)
            (version.folder / _BATCHES_FILE).write_text(
                json.dumps([*committed_ids, batch_id])
            )
        return True

"""Rate limiting that keeps micro-batches within cluster capacity, regardless of backlog size."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

_BYTES_PER_CORE = 128 * 2**20


def rate_limited_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader capped at ``files_per_batch`` files, or else one split per core."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    batch_bytes = spark.sparkContext.defaultParallelism * _BYTES_PER_CORE
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)

"""Streaming ingestion of CSV files."""

from pyspark.sql import DataFrame

from tillroll.sinks.tables import Table
from tillroll.sources import csv_files
from tillroll.streaming.runner import RunningStream, start_stream


def stream_file_ingest(
    files: DataFrame, output: str, every: str | None = None
) -> RunningStream:
    """Ingest each file once into ``raw_lines``, ``rejected`` and the ``ledger`` result table."""
    names = ("raw_lines", "rejected", "ledger")
    raw_lines, rejected, ledger = (
        Table(files.sparkSession, f"{output}/{name}") for name in names
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        raw_lines.append(csv_files.readable_records(batch), label)
        rejected.append(csv_files.get_rejections(batch), label)
        # Write the ledger last so any file it lists is fully written to the other two tables.
        ledger.append(csv_files.build_file_ledger(batch), label)

    records = csv_files.parse_records(csv_files.split_records(files))
    return start_stream(records, output, write_batch, ledger, every)

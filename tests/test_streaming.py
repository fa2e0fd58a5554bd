"""Multi-batch streaming tests covering recovery from a failure just before or after a commit."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_seconds

from tests import made_up
from tests.support import (
    Stopped,
    assert_matches_sql,
    read_order_file_records,
    rows,
    settings,
    read_table_rows,
)
from tillroll.queries import inputs, streams
from tillroll.sinks import tables
from tillroll.sinks.tables import Table
from tillroll.sources.parquet import stream_parquet
from tillroll.streaming import changes, files, lines
from tillroll.streaming.runner import start_stream


@pytest.fixture
def interrupted(spark, tmp_path, awkward_data, monkeypatch):
    """Stream a table in four batches, failing the second after ``writes`` commits and restarting."""

    def run(table_name, start_query, writes):
        input_dir = tmp_path / "arrivals"
        all_rows = read_table_rows(awkward_data, table_name)
        input_dir.mkdir()

        def process_batches(*batch_ids):
            for batch_id in batch_ids:
                pq.write_table(
                    made_up.arrow(all_rows[batch_id::4], table_name),
                    input_dir / f"{batch_id}.parquet",
                )
            return start_query(
                stream_parquet(spark, str(input_dir), made_up.SCHEMAS[table_name], 1)
            ).result()

        remaining_writes = iter(range(writes - 1))

        def fail_after_commit(_table):
            if next(remaining_writes, None) is None:
                raise Stopped

        def fail_before_commit(*_args):
            raise Stopped

        with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            process_batches(0)
            expect_failure = pytest.raises(StreamingQueryException, match="Stopped")
            with monkeypatch.context() as patch, expect_failure:
                if writes:
                    patch.setattr(Table, "_compact_if_due", fail_after_commit)
                else:
                    patch.setattr(tables, "_write_layout", fail_before_commit)
                process_batches(1)
            return process_batches(2, 3)

    return run


@pytest.mark.parametrize("writes", [0, 1, 2])
def test_order_totals_recover_after_failure(
    spark, interrupted, awkward_data, output, writes
):
    table = inputs.create_line_table(spark, awkward_data)
    result = interrupted(
        "order_line_changes",
        lambda feed: changes.stream_order_totals(feed, table, output),
        writes,
    )
    assert_matches_sql(result, "stream_order_totals", awkward_data)


@pytest.mark.parametrize("writes", [0, 1])
def test_feed_lateness_recovers_after_failure(
    interrupted, awkward_data, output, writes
):
    result = interrupted(
        "order_line_changes",
        lambda feed: changes.stream_feed_lateness(feed, output),
        writes,
    )
    assert_matches_sql(result, "stream_feed_lateness", awkward_data)


@pytest.mark.parametrize("writes", [0, 1])
def test_file_ingest_recovers_after_failure(
    spark, interrupted, awkward_data, output, writes
):
    ledger = interrupted(
        "order_files",
        lambda files_df: files.stream_file_ingest(files_df, output),
        writes,
    )
    valid_count = len(read_order_file_records(awkward_data))
    assert sorted(rows(ledger, "file_id")) == [(n,) for n in range(1, 10)]
    assert rows(ledger.groupBy().sum("readable_records", "unreadable_records")) == [
        (valid_count, 3)
    ]
    assert Table(spark, f"{output}/raw_lines").read().count() == valid_count
    assert Table(spark, f"{output}/rejected").read().count() == 3 + 4


def test_detects_duplicates_across_batches_with_frozen_clock(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(F, "current_timestamp", lambda: timestamp_seconds(lit(0)))
    input_dir = tmp_path / "arrivals"
    table = Table(spark, f"{output}/table")
    input_dir.mkdir()

    def write_batch(batch_df, label):
        table.append(batch_df.withColumn("label", lit(label)), label)

    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        for batch_id, names in enumerate([["a", "a", None], ["a", None, None, "b"]]):
            pq.write_table(pa.table({"name": names}), input_dir / f"{batch_id}.parquet")
            stream_df = spark.readStream.schema("name string").parquet(str(input_dir))
            result = start_stream(
                stream_df, output, write_batch, table, distinct_by=["name"]
            ).result()
    assert set(rows(result, "label", "name", "copies", "is_new")) == {
        ("batch-0", "a", 2, True),
        ("batch-0", None, 1, True),
        ("batch-1", "a", 1, False),
        ("batch-1", None, 2, False),
        ("batch-1", "b", 1, True),
    }


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_lateness_ignores_dst_in_session_time_zone(spark, tmp_path, zone):
    hours_to_march_9 = 67 * 24
    late_change = made_up.change(
        1, "insert", hours_to_march_9 + 1.5, hours_to_march_9 + 3.25, row_id=1
    )
    data = made_up.write_tables(tmp_path, order_line_changes=[late_change])
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        report = streams.stream_feed_lateness(spark, data)
        assert rows(report) == [(date(2025, 3, 9), "insert", 1, 1, 1, 6300, 0)]

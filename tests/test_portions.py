"""Tests that chunking bounds the number of rows each task reads. All data is synthetic."""

from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import col, collate, lit, spark_partition_id, when

from tests import made_up
from tests.support import assert_matches_sql, assert_same_rows, rows, settings
from tillroll.operators.cleaning import drop_duplicate_rows
from tillroll.plans import portions
from tillroll.queries.catalog import all_queries

QUERIES = all_queries()
PORTION, LINES = 200, 2400


@contextmanager
def in_small_portions(spark):
    """Force chunking on small tables and fail if a task's shuffle read exceeds two chunks."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    low_parallelism_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    first_job = context.dagScheduler().numTotalJobs()
    with settings(spark, low_parallelism_conf), pytest.MonkeyPatch.context() as patch:
        patch.setattr(portions, "ROWS_PER_TASK", PORTION)
        yield
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job, context.dagScheduler().numTotalJobs())
    )
    records_read = []
    for stage_id in {stage_id for job in jobs if job for stage_id in job.stageIds}:
        tasks = context.statusStore().taskList(stage_id, 0, LINES)
        metrics = [tasks.apply(n).taskMetrics().get() for n in range(tasks.size())]
        records_read += [task.shuffleReadMetrics().recordsRead() for task in metrics]
    assert 0 < max(records_read) <= 2 * PORTION


def lines(count: int = LINES) -> list[dict]:
    """Build single-line orders for a few customers, with unsorted and sometimes invalid dates."""
    return [
        made_up.line(
            row_id=n,
            order_id=f"O{n}",
            customer_id=f"C{n % 200}",
            order_date=f"1/{n * 7 % 32}/2020",
        )
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    """Write input with a few duplicate lines and one line repeated for a third of the table."""
    raw_lines = (
        lines() + lines(50) + [made_up.line(row_id=None, city=None)] * (LINES // 2)
    )
    return made_up.write_tables(
        tmp_path_factory.mktemp("export"), order_lines=raw_lines
    )


def assert_chunked_query_matches_sql(
    spark, name: str, data_dir: str, ordered: bool = False
) -> None:
    with in_small_portions(spark):
        assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir, ordered)


def test_sort_is_chunked(spark, export):
    assert_chunked_query_matches_sql(spark, "sort_by_order_date", export, ordered=True)


def test_deduplication_is_chunked(spark, export):
    assert_chunked_query_matches_sql(spark, "drop_duplicate_rows", export)


def test_deduplication_is_chunked_when_all_lines_are_duplicated(spark, tmp_path):
    shared_id_lines = [line | {"row_id": line["row_id"] // 4} for line in lines()]
    data_dir = made_up.write_tables(tmp_path, order_lines=shared_id_lines * 2)
    assert_chunked_query_matches_sql(spark, "drop_duplicate_rows", data_dir)


def test_customer_aggregation_is_chunked(spark, tmp_path):
    anonymous = [
        made_up.line(row_id=-n, customer_id=None, order_id=None)
        for n in range(LINES // 2)
    ]
    wholesale = [
        line | {"customer_id": "W", "order_id": "W1", "sales": 7} for line in lines(600)
    ]
    data_dir = made_up.write_tables(
        tmp_path, order_lines=lines() + anonymous + wholesale
    )
    expected = rows(QUERIES["segmentation_job"](spark, data_dir))
    with in_small_portions(spark):
        assert_same_rows(rows(QUERIES["segmentation_job"](spark, data_dir)), expected)


@pytest.mark.parametrize("name", ["write_csv", "sorted_csv_export"])
def test_csv_export_is_chunked(spark, export, name):
    assert_chunked_query_matches_sql(spark, name, export)


def test_null_counts_are_chunked(spark, export):
    assert_chunked_query_matches_sql(spark, "null_counts", export)


def test_column_selection_cleans_lines_in_chunks(spark, export):
    assert_chunked_query_matches_sql(spark, "select_known_columns", export)


def test_null_counts_are_chunked_when_lines_differ_only_in_text(spark, tmp_path):
    without_ids = [line | {"row_id": None} for line in lines()]
    padded = [
        line | {"city": " Milltown ", "ship_date": "01/09/2020"}
        for line in without_ids[:50]
    ]
    duplicates = [made_up.line(row_id=None, city=None)] * (LINES // 2)
    data_dir = made_up.write_tables(
        tmp_path, order_lines=without_ids + padded + duplicates
    )
    assert_chunked_query_matches_sql(spark, "null_counts", data_dir)


def test_deduplication_with_numeric_skew_respects_collation_and_ignores_sign_of_zero(
    spark,
):
    is_first_copy = col("id") < LINES
    df = spark.range(2 * LINES).select(
        lit(1).alias("quantity"),
        (col("id") % LINES).cast("string").alias("order_id"),
        collate(when(is_first_copy, "lamp").otherwise("LAMP"), "UTF8_LCASE").alias(
            "product"
        ),
        when(is_first_copy, 0.0).otherwise(-0.0).alias("weight"),
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(portions, "ROWS_PER_TASK", PORTION)
        deduplicated = rows(drop_duplicate_rows(df), "order_id")
    assert_same_rows(deduplicated, [(str(n),) for n in range(LINES)])


def test_column_selection_has_balanced_partitions_with_low_cardinality_sales(
    spark, tmp_path
):
    records = [
        line | {"row_id": None, "sales": line["row_id"] % 80}
        for line in lines(LINES - 50)
    ]
    data_dir = made_up.write_tables(tmp_path, order_lines=records + records[:50])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(portions, "ROWS_PER_TASK", PORTION)
        result = QUERIES["select_known_columns"](spark, data_dir)
    assert max(Counter(rows(result, spark_partition_id())).values()) <= 1.25 * PORTION
    assert_matches_sql(result, "select_known_columns", data_dir)

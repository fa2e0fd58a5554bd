"""End-to-end publishing jobs. Each returns a result read back from its published output."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.jobs.ingest import read_orders_csv, store_lines
from tillroll.jobs.publish import Analysis, audit_tables, audit_views, run_stages
from tillroll.operators.cleaning import date_sort_columns
from tillroll.plans.parallelism import memoize
from tillroll.plans.staging import (
    fresh_folder,
    preserve_bucketing,
    stage,
    stage_bucketed,
)
from tillroll.queries import inputs
from tillroll.schema import money_as_double
from tillroll.sinks.csv import read_numbered_csv, write_csv
from tillroll.sinks.database import get_session_database


def exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the quality report and the summaries; return checksums of the three tables."""
    return _run_on_export(spark, data_dir, "exploration")


def feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the enriched lines and monthly features; return checksums of both tables."""
    return _run_on_export(spark, data_dir, "features")


def segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the segment and cohort tables; return checksums of all four."""
    return _run_on_export(spark, data_dir, "segmentation")


def publish_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four stages on the landed CSV files; return checksums of the ten tables."""
    output_dir = fresh_folder(spark, "published")
    load_raw = memoize(
        lambda: read_orders_csv(inputs.order_files(spark, data_dir), output_dir)
    )
    analysis = Analysis(
        stage_bucketed(store_lines(spark, load_raw, output_dir).read()), load_raw
    )
    return audit_tables(spark, output_dir, run_stages(analysis, output_dir))


def republish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten tables before and after merging the change feed; return view checksums."""
    output_dir = fresh_folder(spark, "published")
    database = f"tillroll_{uuid.uuid4().hex}"
    line_table = inputs.create_line_table(spark, data_dir)

    def publish_and_audit(run_number: int) -> DataFrame:
        table_names = run_stages(
            Analysis(stage_bucketed(line_table.read())), output_dir, database=database
        )
        audit = audit_views(spark, database, table_names)
        return stage(audit.select(lit(run_number).alias("run_number"), "*"))

    first_audit = publish_and_audit(1)
    line_table.merge(inputs.read_line_changes(spark, data_dir))
    return first_audit.union(publish_and_audit(2))


def sorted_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned lines as date-sorted, gzipped CSV; return the records with row numbers."""
    lines = inputs.load_full_lines(spark, data_dir)
    path = fresh_folder(spark, "sorted_lines")
    estimated_rows = inputs.raw_lines(spark, data_dir).count()
    write_csv(
        lines,
        path,
        order_by=date_sort_columns(lines),
        compress=True,
        about_rows=estimated_rows,
    )
    return money_as_double(read_numbered_csv(spark, path))


def load_extract_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the extract table in the session's database; return the table's row count."""
    database = get_session_database(spark)
    table_name = "dashboard_data"
    extract = Analysis(inputs.load_bucketed_lines(spark, data_dir)).dashboard()
    with preserve_bucketing(spark):
        database.replace_table(extract, table_name)
    return database.row_count(spark, table_name).select(
        lit(table_name).alias("table_name"), "row_count"
    )


def _run_on_export(spark: SparkSession, data_dir: str, stage_name: str) -> DataFrame:
    lines = inputs.load_bucketed_lines(spark, data_dir)
    analysis = Analysis(lines, lambda: inputs.raw_lines(spark, data_dir))
    output_dir = fresh_folder(spark, stage_name)
    return audit_tables(
        spark, output_dir, run_stages(analysis, output_dir, [stage_name])
    )

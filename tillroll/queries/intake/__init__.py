"""Order line ingestion from the export, source CSV files or a warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from tillroll.jobs import ingest
from tillroll.plans.staging import fresh_folder
from tillroll.queries import inputs
from tillroll.schema import money_as_double
from tillroll.sources import csv_files, star_schema
from tillroll.sources.parquet import read_table


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export: parse dates, trim text, deduplicate rows and add date columns."""
    return money_as_double(inputs.load_full_lines(spark, data_dir))


def file_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header and report any missing or extra columns."""
    return csv_files.file_header_check(inputs.order_files(spark, data_dir))


def read_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parseable records from all accepted files, typed but not cleaned."""
    files = inputs.order_files(spark, data_dir)
    return ingest.read_orders_csv(
        files, fresh_folder(spark, "intake"), amounts=DoubleType()
    )


def ingest_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all source files into a table and read back the cleaned order lines."""
    files = inputs.order_files(spark, data_dir)
    return money_as_double(
        ingest.ingest_order_files(files, fresh_folder(spark, "intake")).read()
    )


def star_schema_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize six warehouse tables into flat order lines."""
    table_names = ("lineitem", "orders", "customer", "nation", "region", "part")
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return money_as_double(star_schema.star_schema_order_lines(**tables))


def delivery_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of new and duplicate order lines per source file."""
    files = inputs.order_files(spark, data_dir)
    return money_as_double(
        ingest.report_duplicates(files, fresh_folder(spark, "intake"))
    )

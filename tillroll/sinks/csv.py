"""Publish tables as UTF-8 CSV and read them back."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    when,
)
from pyspark.sql.types import DecimalType, StructField

from tillroll.functions.text import quoted
from tillroll.plans.joins import join_lookup
from tillroll.plans.ordering import exclusive_cumulative_sum
from tillroll.plans.portions import sort_in_bounded_partitions
from tillroll.plans.staging import checkpoint
from tillroll.schema import MONEY
from tillroll.sinks.catalog import quote_qualified_name, replace_view
from tillroll.sinks.filesystem import read_schema, write_schema
from tillroll.sinks.versions import current_folder, new_version

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# charToEscapeQuoteEscaping would default to NUL, making the reader drop a NUL before a quote.
_READ_OPTIONS = _DIALECT | {
    "multiLine": True,
    "mode": "FAILFAST",
    "charToEscapeQuoteEscaping": '"',
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    single_file: bool = False,
    label: str | None = None,
    heading: Callable[[str], str] = str,
    compress: bool = False,
    about_rows: int | None = None,
) -> str:
    """Publish ``df`` at ``path``, replacing previous output, and return the new version's folder.

    Every file has a header, and empty strings are written as nulls. ``order_by`` sorts rows across
    files in file name order (nulls last; ``-name`` for descending). ``single_file`` writes all
    rows in one task, so use it only for tables that will be read on a single machine anyway.
    ``compress`` writes ``.csv.gz`` files, which this module's readers handle transparently.
    Sizing the partitions of a distributed sort triggers a count unless ``about_rows`` is given.
    """
    sort_columns = [
        desc_nulls_last(name[1:]) if name.startswith("-") else asc_nulls_last(name)
        for name in order_by
    ]
    if single_file:
        df = (
            df.repartition(1).sortWithinPartitions(*sort_columns)
            if sort_columns
            else df.repartition(1)
        )
    elif sort_columns:
        df = sort_in_bounded_partitions(df, sort_columns, about_rows)
    df = df.toDF(*map(heading, df.columns))
    with new_version(df.sparkSession, path, label=label) as version:
        formatted_df = df.select(*map(_strip_trailing_zeros, df.schema))
        compression_options = _GZIP_OPTIONS if compress else {}
        formatted_df.write.options(
            **_DIALECT, **compression_options, emptyValue=""
        ).csv(version.folder.path)
        write_schema(version.folder, df.schema)
    return version.folder.path


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the table at ``path`` using its saved schema."""
    folder = current_folder(spark, path)
    return (
        spark.read.options(**_READ_OPTIONS).schema(read_schema(folder)).csv(folder.path)
    )


def point_view(spark: SparkSession, path: str, database: str, name: str) -> None:
    """Point the catalog view ``database.name`` at the current version of the table at ``path``.

    The view is backed by an external table for that version. Backing tables for earlier versions
    are dropped from the catalog, but their files are retained.
    """
    folder = current_folder(spark, path)
    prefix = f"{name}__version_"
    backing_name = f"{prefix}{uuid.uuid4().hex}"
    options = {option: str(value) for option, value in _READ_OPTIONS.items()}
    qualified_name = quote_qualified_name(f"{database}.{backing_name}")
    spark.catalog.createTable(
        qualified_name, folder.uri(), "csv", read_schema(folder), **options
    )
    replace_view(spark, f"{database}.{name}", f"SELECT * FROM {qualified_name}")
    for table in spark.catalog.listTables(quote_qualified_name(database), f"{prefix}*"):
        if table.name != backing_name and table.tableType == "EXTERNAL":
            spark.sql(f"DROP TABLE {quote_qualified_name(f'{database}.{table.name}')}")


def read_numbered_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read with ``read_csv`` and add ``line_no``, a 1-based row number across all files in order.

    Each file is read sequentially by a single task, so its records get consecutive IDs. The only
    window function runs over one row per file.
    """
    df = read_csv(spark, path)
    records = checkpoint(
        df.select(
            "*",
            col("_metadata.file_name").alias("_file"),
            monotonically_increasing_id().alias("_id"),
        )
    )
    part_number = regexp_extract("_file", r"^part-(\d+)", 1).cast("long")
    preceding_count = exclusive_cumulative_sum(
        "_records", Window.orderBy(part_number, "_file")
    )
    file_offsets = (
        records.groupBy("_file")
        .agg(count("*").alias("_records"), F.min("_id").alias("_first"))
        .select("_file", (preceding_count - col("_first") + 1).alias("_shift"))
    )
    line_no = (col("_id") + col("_shift")).alias("line_no")
    return join_lookup(records, checkpoint(file_offsets), ["_file"]).select(
        line_no, *df.columns
    )


def _strip_trailing_zeros(field: StructField) -> Column:
    """Strip trailing zeros from high-scale decimals and format zero as ``0.0``, not ``0E-18``."""
    value = col(quoted(field.name))
    if isinstance(field.dataType, DecimalType) and field.dataType.scale > MONEY.scale:
        trimmed = regexp_replace(value.cast("string"), r"(\.[0-9]+?)0+$", "$1")
        value = when(value == 0, "0.0").otherwise(trimmed)
    return value.alias(field.name)

"""Catalog views that provide stable names for outputs stored in versioned folders."""

from pyspark.sql import SparkSession

from tillroll.functions.text import quoted


def quote_qualified_name(name: str) -> str:
    """Quote each part of a dot-separated catalog identifier."""
    return ".".join(map(quoted, name.split(".")))


def replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Define view ``name`` as ``query``, altering an existing view so it stays available."""
    ddl_command = (
        "ALTER" if spark.catalog.tableExists(quote_qualified_name(name)) else "CREATE"
    )
    spark.sql(f"{ddl_command} VIEW {quote_qualified_name(name)} AS {query}")

"""Data-quality reports: profiling, completeness checks and issues to fix at the source."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    posexplode,
    sqrt,
    struct,
    when,
)
from pyspark.sql.types import LongType, NumericType, StringType, StructField

from tillroll.functions.dates import month_index, parse_date
from tillroll.functions.measures import safe_divide, round_measures, total, totals
from tillroll.functions.text import fingerprint
from tillroll.operators.cleaning import normalise_with_fingerprint
from tillroll.plans.joins import join_lookup
from tillroll.plans.quantiles import QUARTILES, VALUE_COUNT, Distribution
from tillroll.plans.staging import checkpoint
from tillroll.schema import (
    DATE_COLUMNS,
    MEASURES,
    TEXT_COLUMNS,
    require_columns,
    select_known_columns,
)

GAP_DIMENSIONS = ("region", "state", "sub_category", "product_id")
QUALITY_FLAGS = (
    "bad_order_date",
    "bad_ship_date",
    "ships_before_order",
    "missing_key",
    "no_margin",
)

# A line with a null in any of these columns is excluded from at least one summary.
_GROUPING_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "customer_name",
    "segment",
    "region",
    "category",
    "sub_category",
)


def dataset_profile(lines: DataFrame, column_count: int | None = None) -> DataFrame:
    """Return a one-row profile: size, date range, distinct customers, orders, products and totals.

    Pass the table's ``column_count`` when ``lines`` contains only a subset of its columns.
    """
    return lines.agg(
        count("*").alias("row_count"),
        lit(column_count or len(lines.columns)).alias("column_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        count_distinct("customer_id").alias("customers"),
        count_distinct("order_id").alias("orders"),
        count_distinct("product_id").alias("products"),
        total("sales").alias("total_sales"),
        total("profit").alias("total_profit"),
    )


def duplicate_row_count(raw: DataFrame) -> DataFrame:
    """Count duplicate rows before and after cleaning, and row ids that remain non-unique.

    Returns one row. Each aggregation rolls up the counts of the previous one, so the table is
    scanned once, and text is shuffled only as fingerprints.
    """
    require_columns(raw)
    raw_text = select_known_columns(raw, [*DATE_COLUMNS, *TEXT_COLUMNS])
    string_columns = [col(name).cast("string") for name in raw_text.columns]
    fingerprinted = raw.withColumn("spelling", struct(*fingerprint(string_columns)))
    normalised = normalise_with_fingerprint(fingerprinted, keep=["spelling"])
    dedup_keys = normalised.drop("spelling").columns
    counts_by_row_id = (
        normalised.groupBy(*dedup_keys, "spelling")
        .agg(count("*").alias("rows"))
        .groupBy(*dedup_keys)
        .agg(*totals("rows"), count("*").alias("spellings"))
        .groupBy("row_id")
        .agg(*totals("rows", "spellings"), count("*").alias("lines"))
    )
    return counts_by_row_id.agg(
        total("rows").alias("raw_rows"),
        (total("rows") - total("spellings")).alias("raw_duplicates"),
        (total("rows") - total("lines")).alias("cleaned_duplicates"),
        total("lines").alias("clean_rows"),
        count(when(col("lines") > 1, col("row_id"))).alias("reused_row_ids"),
    )


def delivery_duplicates(records: DataFrame, files: DataFrame) -> DataFrame:
    """Count each file's new lines, within-file duplicates and duplicates of earlier files.

    A line counts as new in the earliest landed file that contains it. Duplicates are derived by
    subtracting new lines from the file's totals, which avoids joining lines to their duplicates.
    """
    normalised = normalise_with_fingerprint(records, keep=["file_id"])
    dedup_keys = normalised.drop("file_id").columns
    arrival_times = files.select("file_id", "landed_at")
    line_counts = checkpoint(
        normalised.groupBy(*dedup_keys, "file_id").agg(count("*").alias("copies"))
    )
    first_file = F.min(struct("landed_at", "file_id"))["file_id"].alias("file_id")
    first_seen = (
        join_lookup(line_counts, arrival_times, ["file_id"])
        .groupBy(*dedup_keys)
        .agg(first_file)
    )
    combined = arrival_times.select("file_id")
    for df in (
        records.select("file_id", "sales"),
        line_counts.select("file_id", "copies"),
        first_seen.select(
            "file_id", (-col("sales")).alias("sales"), lit(True).alias("new")
        ),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.groupBy("file_id").agg(
        total("copies").alias("readable_records"),
        (total("copies") - count("copies")).alias("repeats_in_file"),
        (count("copies") - count("new")).alias("repeats_of_earlier"),
        count("new").alias("new_lines"),
        total("sales").alias("repeated_sales"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return the null count of each column that contains nulls."""
    return (
        df.agg(*[count_if(isnull(name)).alias(name) for name in df.columns])
        .unpivot([], None, "column_name", "null_count")
        .filter(col("null_count") > 0)
    )


def numeric_summary(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Compute each column's count, mean, sample stddev, min, max and exact quartiles.

    Results are rounded to 2 decimal places.
    """
    distribution = Distribution(
        df.unpivot([], list(columns), "measure", "value"), "value", ["measure"]
    )
    value, weight = col("value"), col("weight")
    means = distribution.counts.groupBy("measure").agg(
        safe_divide(F.sum(value * weight), F.sum(weight)).alias("mean_value")
    )
    sum_of_squares = F.sum(weight * (value - col("mean_value")) ** 2)
    stats = (
        distribution.counts.join(broadcast(means), "measure")
        .groupBy("measure", "mean_value")
        .agg(
            sqrt(safe_divide(sum_of_squares, F.sum(weight) - 1)).alias("std_value"),
            F.min(value).cast("double").alias("min_value"),
            F.max(value).cast("double").alias("max_value"),
        )
    )
    requested_measures = df.sparkSession.range(1).select(
        posexplode(lit(list(columns))).alias("place", "measure")
    )
    summary = (
        requested_measures.join(
            stats.join(distribution.quantiles(QUARTILES), "measure"), "measure", "left"
        )
        .orderBy("place")
        .select(
            "measure",
            coalesce(VALUE_COUNT, lit(0)).alias(VALUE_COUNT),
            "mean_value",
            "std_value",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )
    return round_measures(summary, 2)


def missing_month_runs(months: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find runs of missing months per series. ``months`` must have one row per series and month."""
    previous = lag("order_month").over(Window.partitionBy(*by).orderBy("order_month"))
    return months.select(
        *by,
        add_months(previous, 1).alias("gap_start"),
        add_months("order_month", -1).alias("gap_end"),
        (month_index("order_month", previous) - 1).alias("missing_months"),
    ).filter(col("missing_months") > 0)


def month_gaps(
    lines: DataFrame, dimensions: Sequence[str] = GAP_DIMENSIONS
) -> DataFrame:
    """Find missing months overall and for every member of each dimension present in ``lines``."""
    months = (
        select_known_columns(lines, ["order_month", *dimensions])
        .withColumn("all", lit("all"))
        .distinct()
        .unpivot("order_month", None, "dimension", "member")
        .dropna()
        .distinct()
    )
    return missing_month_runs(months, ["dimension", "member"])


def suspect_lines(raw: DataFrame) -> DataFrame:
    """Return raw rows that cleaning or summaries would null out or drop, with ``QUALITY_FLAGS``."""
    require_columns(raw)
    order_date = parse_date("order_date")
    ship_date = parse_date("ship_date")
    flags = {
        "bad_order_date": isnotnull("order_date") & order_date.isNull(),
        "bad_ship_date": isnotnull("ship_date") & ship_date.isNull(),
        "ships_before_order": coalesce(ship_date < order_date, lit(False)),
        "missing_key": reduce(operator.or_, map(isnull, _GROUPING_COLUMNS)),
        "no_margin": isnull("sales") | (col("sales") == 0) | isnull("profit"),
    }
    return raw.withColumns(flags).filter(greatest(*QUALITY_FLAGS))


def customer_key_conflicts(lines: DataFrame) -> DataFrame:
    """Find customer ids with multiple names or segments.

    Also reports the extra rows and sales that the resulting join fan-out adds to the extract.
    """
    is_variant = isnotnull("customer_name") & isnotnull("segment")
    extra_variants = col("variants") - 1
    return (
        lines.dropna(subset="customer_id")
        .groupBy("customer_id", "customer_name", "segment")
        .agg(count("*").alias("line_count"), F.sum("sales").alias("sales"))
        .groupBy("customer_id")
        .agg(
            count_if(is_variant).alias("variants"),
            count_distinct(when(is_variant, col("customer_name"))).alias("name_count"),
            count_distinct(when(is_variant, col("segment"))).alias("segment_count"),
            F.sum("line_count").alias("line_count"),
            total("sales").alias("sales"),
        )
        .filter(extra_variants > 0)
        .withColumn("extra_rows", col("line_count") * extra_variants)
        .withColumn("extra_sales", col("sales") * extra_variants)
        .drop("sales")
    )


def column_checksums(df: DataFrame, table_name: str) -> DataFrame:
    """Compute each column's non-empty count and sum, to reconcile a table with its consumers."""

    def build_checksum(position: int, field: StructField) -> Column:
        value = df[field.name]
        is_populated = (
            value != "" if isinstance(field.dataType, StringType) else value.isNotNull()
        )
        is_summable = isinstance(field.dataType, NumericType) and field.name != "row_id"
        # A large customer's order count, summed over all their lines, overflows a 64-bit integer.
        amount = value.cast("decimal(20,0)") if field.dataType == LongType() else value
        return struct(
            lit(table_name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(position).alias("column_position"),
            count("*").alias("row_count"),
            count_if(is_populated).alias("filled"),
            (total(amount) if is_summable else lit(None)).cast("double").alias("total"),
        )

    checksums = [
        build_checksum(position, field)
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*checksums).alias("columns")).select(inline("columns"))

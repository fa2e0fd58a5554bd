"""Individual steps of the four pipeline stages, for tracing a published metric to its source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillroll import schema
from tillroll.functions import dates, measures
from tillroll.jobs import publish
from tillroll.operators import cleaning, cohorts, extract, orders, rfm, trends
from tillroll.plans import ordering, scores
from tillroll.plans.staging import checkpoint, fresh_folder
from tillroll.queries import inputs
from tillroll.schema import money_as_double
from tillroll.sinks import csv


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order and ship dates of the raw rows, with no other cleaning."""
    return money_as_double(cleaning.parse_dates(inputs.raw_lines(spark, data_dir)))


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with dates parsed and strings trimmed, before deduplication."""
    return cleaning.trim_strings(parse_dates(spark, data_dir))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the parsed and trimmed rows."""
    trimmed = cleaning.normalise(inputs.raw_lines(spark, data_dir))
    return money_as_double(cleaning.drop_duplicate_rows(trimmed))


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's order date with its year, month and year-month label."""
    return _select_line_columns(
        spark, data_dir, "order_date", "order_year", "order_month", "order_yearmonth"
    )


def ship_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days from order to shipment for each line."""
    return _select_line_columns(spark, data_dir, "order_date", "ship_date", "ship_days")


def month_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar months from order to shipment for each line."""
    months_to_ship = dates.month_index("ship_date", "order_date").alias(
        "months_to_ship"
    )
    return _select_line_columns(
        spark, data_dir, "order_date", "ship_date", months_to_ship
    )


def discount_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each line was discounted."""
    flag = measures.discount_flag(col("discount")).alias("discounted")
    return _select_line_columns(spark, data_dir, "discount", flag)


def profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's profit margin."""
    return _select_line_columns(
        spark, data_dir, measures.profit_margin().alias("profit_margin")
    )


def clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's profit margin, clipped to [-1, 1] for charts."""
    return _select_line_columns(
        spark, data_dir, measures.clip(measures.profit_margin()).alias("margin")
    )


def sort_by_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the cleaned lines by order date, ascending with nulls last."""
    lines = inputs.load_full_lines(spark, data_dir)
    raw_lines = inputs.raw_lines(spark, data_dir)
    return money_as_double(cleaning.sort_by_order_date(lines, raw_lines.count()))


def select_known_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned lines in the extract's column order, without columns added downstream."""
    lines = inputs.load_full_lines(spark, data_dir)
    return money_as_double(schema.select_known_columns(lines, extract.EXTRACT_COLUMNS))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, profit, orders and customers by month."""
    return money_as_double(_load_monthly_totals(spark, data_dir))


def check_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order months. Fails if they are not contiguous."""
    months = inputs.lines(spark, data_dir).select("order_month").dropna().distinct()
    return trends.check_month_gaps(months)


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-month rolling means of sales and profit."""
    means = [
        trends.rolling_mean(name).alias(f"{name}_3m_rollavg")
        for name in ("sales", "profit")
    ]
    return _load_monthly_totals(spark, data_dir).select("order_month", *means)


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth of sales and profit. Fails if a month is missing."""
    growth = [
        trends.yoy_growth(name).alias(f"{name}_yoy_growth")
        for name in ("sales", "profit")
    ]
    return trends.check_month_gaps(_load_monthly_totals(spark, data_dir)).select(
        "order_month", *growth
    )


def months_since_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's offset from the first order month."""
    month_offset = trends.months_since_start().alias("months_since_start")
    return _load_monthly_totals(spark, data_dir).select("order_month", month_offset)


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the monthly totals to two decimal places using half-even rounding."""
    return measures.round_measures(_load_monthly_totals(spark, data_dir), 2)


def head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals for the first six and last six months."""
    monthly = checkpoint(_load_monthly_totals(spark, data_dir))
    return money_as_double(ordering.head_tail(monthly, ["order_month"], 6))


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference date used to calculate recency."""
    return rfm.snapshot_date(inputs.lines(spark, data_dir))


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary value before scoring."""
    return money_as_double(_load_customer_metrics(spark, data_dir))


def global_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by frequency. Tie-breaking explains why tied customers' scores can differ."""
    customers = _load_customer_metrics(spark, data_dir).select(
        *rfm.CUSTOMER_NAME_KEYS, "frequency"
    )
    return ordering.global_rank(
        customers, ["frequency", *rfm.CUSTOMER_NAME_KEYS], "frequency_rank"
    )


def quantile_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's three RFM quintile scores."""
    scored = scores.quantile_scores(
        _load_customer_metrics(spark, data_dir), rfm.RFM_SCORES, rfm.CUSTOMER_NAME_KEYS
    )
    return scored.select(*rfm.CUSTOMER_NAME_KEYS, *rfm.SCORE_COLUMNS)


def rfm_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM scores with the three-digit code and total score."""
    return rfm.add_rfm_code(quantile_score(spark, data_dir))


def rfm_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM scores and segment label."""
    return rfm.label_segments(quantile_score(spark, data_dir))


def rfm_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer RFM columns included in the extract."""
    lines = inputs.lines(spark, data_dir, *rfm.CUSTOMER_NAME_KEYS, "order_id")
    return money_as_double(extract.rfm_attributes(rfm.customer_rfm(lines)))


def first_purchase_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cohort (first purchase month)."""
    lines = inputs.lines(spark, data_dir, "customer_id")
    return cohorts.first_purchase_month(lines)


def assign_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's active months with their cohort and months since first purchase."""
    lines = inputs.lines(spark, data_dir, "customer_id")
    return cohorts.assign_cohort(cohorts.customer_months(lines))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customer counts per cohort, pivoted on months since first purchase."""
    lines = inputs.lines(spark, data_dir, "customer_id")
    counts = checkpoint(cohorts.cohort_counts(lines))
    return cohorts.cohort_matrix(counts, "active_customers")


def cohort_retention_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention percentages per cohort, pivoted to match the heatmap."""
    lines = inputs.lines(spark, data_dir, "customer_id")
    retention = cohorts.cohort_heatmap(cohorts.cohort_counts(lines))
    return cohorts.cohort_matrix(retention, "retention_pct", "cohort_label")


def attach_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each line with its order's totals."""
    lines = inputs.load_staged_lines(
        spark, data_dir, "row_id", "order_id", "sales", "profit"
    )
    return money_as_double(orders.attach_order_totals(lines))


def attach_monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each line with its month's trend features. Fails if a month is missing."""
    lines = inputs.load_staged_lines(
        spark, data_dir, "row_id", "order_month", *rfm.LINE_COLUMNS
    )
    monthly = trends.monthly_features(lines)
    return extract.attach_monthly_features(
        lines.select("row_id", "order_month"), monthly
    )


def attach_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each line with its customer's cohort and months since first purchase."""
    lines = inputs.load_staged_lines(
        spark, data_dir, "row_id", "customer_id", "order_month"
    )
    return cohorts.attach_cohort(lines, checkpoint(cohorts.first_purchase_month(lines)))


def attach_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join RFM scores on customer ID. Lines fan out to one row per name and segment of that ID."""
    lines = inputs.load_staged_lines(
        spark, data_dir, "row_id", "customer_name", "segment", *rfm.LINE_COLUMNS
    )
    scored = extract.attach_rfm(
        lines.select("row_id", "customer_id"), rfm.customer_rfm(lines)
    )
    return money_as_double(scored)


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the cleaned lines through CSV. Empty strings are read back as null."""
    path = fresh_folder(spark, "lines_csv")
    csv.write_csv(inputs.load_full_lines(spark, data_dir), path)
    return money_as_double(csv.read_csv(spark, path))


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten tables from the export and return their row and column counts."""
    lines = inputs.load_bucketed_lines(spark, data_dir)
    analysis = publish.Analysis(lines, lambda: inputs.raw_lines(spark, data_dir))
    output_dir = fresh_folder(spark, "published")
    audit = publish.audit_tables(
        spark, output_dir, publish.run_stages(analysis, output_dir)
    )
    return audit.groupBy("table_name", "row_count").agg(
        count("*").alias("column_count")
    )


def _select_line_columns(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return money_as_double(inputs.lines(spark, data_dir).select("row_id", *columns))


def _load_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = inputs.lines(spark, data_dir, "customer_id", "order_id")
    return trends.monthly_totals(lines)


def _load_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = inputs.lines(spark, data_dir, *rfm.CUSTOMER_NAME_KEYS, "order_id")
    return rfm.customer_metrics(lines)

"""Denormalised dashboard tables: lines enriched with order, month and customer features.

These functions scan ``lines`` several times, so pass a materialised table. A bucketed table from
``stage_bucketed`` also avoids shuffling the lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, lit, pmod, struct, xxhash64

from tillroll.functions.dates import month_index
from tillroll.functions.measures import discount_flag, profit_margin, total
from tillroll.operators.cohorts import attach_cohort, first_purchase_month
from tillroll.operators.orders import attach_order_totals
from tillroll.operators.trends import TREND_COLUMNS
from tillroll.plans.joins import join_lookup
from tillroll.plans.ordering import head_tail
from tillroll.plans.staging import checkpoint
from tillroll.schema import select_known_columns

# Extract columns: line, customer, geography, product, measures, dates, trends, RFM and cohort.
EXTRACT_COLUMNS = (
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "ship_days",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "region",
    "state",
    "city",
    "postal_code",
    "category",
    "sub_category",
    "product_id",
    "product_name",
    "sales",
    "quantity",
    "discount",
    "discounted",
    "profit",
    "profit_margin",
    "order_total_sales",
    "order_total_profit",
    "order_line_items",
    "order_year",
    "order_month",
    "order_yearmonth",
    "months_since_start",
    "sales_3m_rollavg",
    "profit_3m_rollavg",
    "sales_yoy_growth",
    "profit_yoy_growth",
    "recency",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_score",
    "rfm_sum",
    "segment_rfm",
    "customer_first_purchase",
    "cohort_month",
    "cohort_index",
)
PREVIEW_COLUMNS = (
    "order_date",
    "region",
    "category",
    "sales",
    "profit",
    "profit_margin",
    "segment_rfm",
    "cohort_month",
    "cohort_index",
)


def attach_monthly_features(lines: DataFrame, monthly: DataFrame) -> DataFrame:
    """Join monthly trend features to each line. Four-digit years bound the broadcast size."""
    features = broadcast(monthly.select("order_month", *TREND_COLUMNS))
    return lines.join(features, "order_month", "left").select(
        *lines.columns, *TREND_COLUMNS
    )


def orders_enriched(lines: DataFrame, monthly: DataFrame) -> DataFrame:
    """Enrich each line with its margin, discount flag, order totals and ``monthly_features``."""
    enriched = lines.withColumns(
        {"profit_margin": profit_margin(), "discounted": discount_flag(col("discount"))}
    )
    return attach_monthly_features(attach_order_totals(enriched), monthly)


def rfm_attributes(rfm: DataFrame) -> DataFrame:
    """Select the ``customer_rfm`` columns used in the extract."""
    return rfm.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        "rfm_score",
        "rfm_sum",
        "segment_rfm",
        col("first_purchase").alias("customer_first_purchase"),
    )


def attach_rfm(lines: DataFrame, rfm: DataFrame) -> DataFrame:
    """Left-join ``rfm_attributes`` on customer id. Duplicate ids in ``rfm`` fan out the lines."""
    return join_lookup(lines, rfm_attributes(rfm), ["customer_id"], "left")


def customer_attributes(lines: DataFrame, rfm: DataFrame) -> DataFrame:
    """Combine cohort month and RFM scores, so that the lines need only one customer join."""
    return checkpoint(
        first_purchase_month(lines).join(rfm_attributes(rfm), "customer_id", "left")
    )


def dashboard_data(
    lines: DataFrame, enriched: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Build the flat extract from the ``orders_enriched`` and ``customer_attributes`` of ``lines``.

    Returns the ``EXTRACT_COLUMNS``, except those missing from the input. RFM scores are joined on
    customer id only, so if customers are keyed by name, each line fans out to one row per name and
    segment of its id; ``quality.customer_key_conflicts`` measures the effect.
    """
    extract = attach_cohort(enriched, attributes, count_keys_in=lines)
    return select_known_columns(extract, EXTRACT_COLUMNS)


def extract_row_count(lines: DataFrame, rfm: DataFrame) -> DataFrame:
    """Return the extract's row count as a single row, without building the extract."""
    per_customer = lines.groupBy("customer_id").count()
    joined = per_customer.join(rfm.select("customer_id"), "customer_id", "left")
    return joined.agg(total("count").alias("row_count"))


def extract_preview(
    lines: DataFrame, attributes: DataFrame, num_rows: int = 3
) -> DataFrame:
    """Return the ``PREVIEW_COLUMNS`` of the extract's first and last ``num_rows`` rows by date.

    Only lines whose sort key matches a head or tail line can appear, so only those are joined.
    """
    sort_keys = ["order_date", "row_id", "region", "category", "sales", "profit"]
    sort_struct = struct(*sort_keys).alias("_position")
    head_tail_keys = head_tail(lines.select(*sort_keys), sort_keys, num_rows).select(
        sort_struct
    )
    candidates = checkpoint(
        lines.select(*sort_keys, "customer_id", "order_month", sort_struct)
        .join(broadcast(head_tail_keys), "_position", "left_semi")
        .join(attributes, "customer_id", "left")
        .withColumn("cohort_index", month_index("order_month", "cohort_month"))
        .withColumn("profit_margin", profit_margin())
    )
    preview = head_tail(
        candidates, [*sort_keys, "segment_rfm", "cohort_month"], num_rows
    )
    return preview.select("table_end", "place", *PREVIEW_COLUMNS)


def customer_sample(extract: DataFrame, num_buckets: int = 10) -> DataFrame:
    """Deterministically sample 1 in ``num_buckets`` customers by id hash, with all their rows."""
    is_sampled = pmod(xxhash64("customer_id"), lit(num_buckets)) == 0
    return extract.filter(isnotnull("customer_id") & is_sampled)

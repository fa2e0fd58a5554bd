"""The four publishing stages: exploration, features, segmentation and the dashboard extract.

Each stage depends only on the cleaned order lines. It writes tables to ``<output>/<table>``,
summary reports to ``<output>/reports`` and chart data to ``<output>/charts``.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.operators import (
    cohorts,
    extract,
    margins,
    quality,
    rfm,
    summaries,
    trends,
)
from tillroll.plans.ordering import head_tail
from tillroll.plans.parallelism import memoize, run_concurrently
from tillroll.plans.staging import (
    SALT_COLUMN,
    checkpoint,
    enable_shuffle_cleanup,
    preserve_bucketing,
    stage,
    stage_bucketed,
)
from tillroll.schema import require_columns, title
from tillroll.sinks.catalog import quote_qualified_name
from tillroll.sinks.csv import point_view, read_csv, write_csv
from tillroll.sinks.filesystem import Location
from tillroll.sinks.versions import was_written_by

Outputs = dict[str, Callable[[], DataFrame]]

# The ten published tables and the sort keys used when exporting them for desktop tools.
TABLE_SORT_KEYS = {
    "monthly_sales": ["order_month"],
    "category_summary": ["category"],
    "region_summary": ["-sales", "region"],
    "monthly_features": ["order_month"],
    "orders_enriched": ["order_date", "row_id"],
    "customer_rfm": ["customer_id"],
    "rfm_segment_summary": ["-revenue", "segment_rfm"],
    "cohort_counts": cohorts.COHORT_CELL_KEYS,
    "cohort_retention": ["cohort_month"],
    "dashboard_data": ["order_date", "row_id"],
}
# Wide tables with one row per order line. Uncompressed, they are many times the size of the input.
_LINE_TABLES = ("orders_enriched", "dashboard_data")


class Analysis:
    """Materialized, cleaned order lines and the memoized results that several outputs share.

    ``raw`` loads the raw input; if provided, the quality report includes a duplicate count.
    Set ``store_extract`` if the dashboard extract will be read more than once. The wide tables
    require lines from ``stage_bucketed``; any other input is staged as a bucketed copy. Write those
    tables inside ``preserve_bucketing``.
    """

    def __init__(
        self,
        lines: DataFrame,
        raw: Callable[[], DataFrame] | None = None,
        customer_keys: Sequence[str] = rfm.CUSTOMER_NAME_KEYS,
        store_extract: bool = False,
    ):
        require_columns(lines)
        input_df, lines = lines, lines.drop(SALT_COLUMN)
        self.lines = lines
        self.raw = raw
        self._pieces = memoize(
            lambda: (
                input_df if SALT_COLUMN in input_df.columns else stage_bucketed(lines)
            )
        )
        self.month_totals = memoize(lambda: checkpoint(trends.monthly_totals(lines)))
        self.monthly = memoize(lambda: trends.trend_table(self.month_totals()))
        self._enriched = memoize(
            lambda: extract.orders_enriched(self._pieces(), self.monthly())
        )
        self.enriched = memoize(lambda: self._enriched().drop(SALT_COLUMN))
        self.customers = memoize(
            lambda: rfm.customer_rfm(lines, customer_keys, stored=True)
        )
        self.attributes = memoize(
            lambda: extract.customer_attributes(lines, self.customers())
        )
        self.dashboard = memoize(
            self._stored_extract if store_extract else self._extract
        )

    def _extract(self) -> DataFrame:
        extract_inputs = run_concurrently(
            self.lines.sparkSession, [self._enriched, self.attributes]
        )
        return extract.dashboard_data(self._pieces(), *extract_inputs)

    def _stored_extract(self) -> DataFrame:
        with preserve_bucketing(self.lines.sparkSession):
            return stage(self._extract())


def exploration_stage(analysis: Analysis) -> Outputs:
    """Return builders for quality reports, monthly, category and region summaries, and margin charts."""
    lines, load_raw = analysis.lines, analysis.raw
    get_monthly_sales = memoize(
        lambda: trends.add_rolling_sales_mean(analysis.month_totals().drop("customers"))
    )
    get_margin_counts = memoize(lambda: margins.margin_counts(lines))
    outputs = {
        "reports/numeric_summary": lambda: quality.numeric_summary(lines),
        "reports/dataset_profile": lambda: quality.dataset_profile(lines),
        "reports/null_counts": lambda: quality.null_counts(lines),
        "reports/monthly_sales_ends": lambda: head_tail(
            get_monthly_sales(), ["order_month"], 3
        ),
        "charts/profit_matrix": lambda: summaries.profit_matrix(
            summaries.subcategory_region_profit(lines)
        ),
        "charts/margin_box_stats": lambda: margins.margin_box_stats(
            get_margin_counts()
        ),
        "charts/margin_density": lambda: margins.margin_density(get_margin_counts()),
        "charts/margin_histogram": lambda: margins.margin_histogram(
            get_margin_counts()
        ),
        "monthly_sales": get_monthly_sales,
        "category_summary": lambda: summaries.category_summary(lines),
        "region_summary": lambda: summaries.region_summary(lines),
    }
    if load_raw is None:
        return outputs
    return {
        "reports/duplicate_rows": lambda: quality.duplicate_row_count(load_raw()),
        **outputs,
    }


def feature_stage(analysis: Analysis) -> Outputs:
    """Return builders for the enriched lines and monthly trend table. Fails if a month is missing."""
    monthly_df = analysis.monthly()
    return {
        "orders_enriched": analysis.enriched,
        "monthly_features": analysis.monthly,
        "reports/monthly_features_ends": lambda: head_tail(
            monthly_df, ["order_month"], 6
        ),
    }


def segmentation_stage(analysis: Analysis) -> Outputs:
    """Return builders for customer RFM scores, segments and cohort retention."""
    get_cohort_counts = memoize(
        lambda: checkpoint(cohorts.cohort_counts(analysis.lines))
    )
    return {
        "customer_rfm": analysis.customers,
        "cohort_counts": lambda: get_cohort_counts().orderBy(*cohorts.COHORT_CELL_KEYS),
        "cohort_retention": lambda: cohorts.cohort_matrix(
            cohorts.cohort_retention(get_cohort_counts()), "retention"
        ),
        "charts/retention_percent": lambda: cohorts.cohort_matrix(
            cohorts.cohort_heatmap(get_cohort_counts()), "retention_pct", "cohort_label"
        ),
        "reports/retention_summary": lambda: cohorts.retention_summary(
            get_cohort_counts()
        ),
        "rfm_segment_summary": lambda: rfm.rfm_segment_summary(analysis.customers()),
        "reports/segment_distribution": lambda: rfm.segment_distribution(
            analysis.customers()
        ),
    }


def extract_stage(analysis: Analysis) -> Outputs:
    """Return builders for the denormalized dashboard extract. Fails if a month is missing."""
    lines = analysis.lines
    dashboard_df = analysis.dashboard()
    customers_df = analysis.customers()
    column_count = lit(len(dashboard_df.columns))
    return {
        "dashboard_data": analysis.dashboard,
        "reports/extract_size": lambda: extract.extract_row_count(
            lines, customers_df
        ).withColumn("column_count", column_count),
        "reports/extract_preview": lambda: extract.extract_preview(
            lines, analysis.attributes()
        ),
    }


STAGES = {
    "exploration": exploration_stage,
    "features": feature_stage,
    "segmentation": segmentation_stage,
    "extract": extract_stage,
}


def run_stages(
    analysis: Analysis,
    output: str,
    stages: Iterable[str] = STAGES,
    run_id: str | None = None,
    desktop: bool = False,
    database: str | None = None,
    compress: bool = True,
) -> list[str]:
    """Publish the stages' outputs as CSV, replacing previous versions, and return their names.

    Rerunning an interrupted run with the same ``run_id`` skips its completed outputs. A stage that
    detects a missing month writes nothing; the error is raised after the other stages finish.
    With ``desktop``, each table in ``TABLE_SORT_KEYS`` is one sorted file with readable headers. With
    ``database``, each gets a view of the same name that points to its latest version. The two
    line-level tables are gzipped unless ``desktop`` is set or ``compress`` is disabled.
    """
    spark = analysis.lines.sparkSession
    if database:
        create_sql = f"CREATE DATABASE IF NOT EXISTS {quote_qualified_name(database)} LOCATION :folder"
        spark.sql(create_sql, {"folder": Location(spark, f"{output}/catalog").uri()})

    def publish_output(name: str, build: Callable[[], DataFrame]) -> str:
        write_options = {"compress": compress and name in _LINE_TABLES}
        if desktop and name in TABLE_SORT_KEYS:
            write_options = {
                "order_by": TABLE_SORT_KEYS[name],
                "single_file": True,
                "heading": title,
            }
        if not was_written_by(spark, f"{output}/{name}", run_id):
            write_csv(build(), f"{output}/{name}", label=run_id, **write_options)
        if database and name in TABLE_SORT_KEYS:
            point_view(spark, f"{output}/{name}", database, name)
        return name

    def run_stage(stage_name: str) -> list[str]:
        outputs = STAGES[stage_name](analysis)
        return run_concurrently(
            spark, [partial(publish_output, *item) for item in outputs.items()]
        )

    with enable_shuffle_cleanup(spark), preserve_bucketing(spark):
        published = run_concurrently(
            spark, [partial(run_stage, name) for name in dict.fromkeys(stages)]
        )
    return [name for names in published for name in names]


def audit_tables(spark: SparkSession, output: str, names: Iterable[str]) -> DataFrame:
    """Read back the published tables in ``names`` and return their column checksums."""
    return _compute_checksums(names, lambda name: read_csv(spark, f"{output}/{name}"))


def audit_views(spark: SparkSession, database: str, names: Iterable[str]) -> DataFrame:
    """Like ``audit_tables``, but read through the views in ``database``, as a dashboard would."""
    return _compute_checksums(
        names, lambda name: spark.table(quote_qualified_name(f"{database}.{name}"))
    )


def _compute_checksums(
    names: Iterable[str], read_table: Callable[[str], DataFrame]
) -> DataFrame:
    checksums = [
        quality.column_checksums(read_table(name), name)
        for name in names
        if name in TABLE_SORT_KEYS
    ]
    return reduce(DataFrame.unionByName, checksums)

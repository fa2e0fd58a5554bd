"""End-to-end tests for the four publishing stages, from input to CSV output."""

import csv
import math
from pathlib import Path

import pyarrow as pa
import pytest
from tests.made_up import cleaned, make_sample_lines
from tests.support import (
    Stopped,
    assert_same_rows,
    run_reference_sql,
    collect_column,
    rows,
)
from tillroll.jobs import publish
from tillroll.operators.quality import column_checksums
from tillroll.operators.trends import MissingMonthsError
from tillroll.queries import dashboard, publishing, steps
from tillroll.sinks.csv import read_csv, read_numbered_csv
from tillroll.sinks.versions import current_folder, latest_version

EXPLORATION_TABLES = ("monthly_sales", "category_summary", "region_summary")
FEATURE_TABLES = ("orders_enriched", "monthly_features")
SEGMENTATION_TABLES = (
    "customer_rfm",
    "rfm_segment_summary",
    "cohort_counts",
    "cohort_retention",
)
ALL_TABLES = (
    *EXPLORATION_TABLES,
    *FEATURE_TABLES,
    *SEGMENTATION_TABLES,
    "dashboard_data",
)


def build_expected_pivot(name, data_dir, index_col, value_col):
    pdf = run_reference_sql(name, data_dir).to_pandas()
    matrix = pdf.pivot(
        index=index_col, columns="cohort_index", values=value_col
    ).add_prefix("m")
    return pa.Table.from_pandas(matrix.reset_index())


def expected_table(name, data_dir):
    if name == "cohort_retention":
        return build_expected_pivot(name, data_dir, "cohort_month", "retention")
    return run_reference_sql(name, data_dir)


def expected_checksums(table_names, data_dir):
    for name in table_names:
        table = expected_table(name, data_dir)
        for position, field in enumerate(table.schema, start=1):
            non_empty = [
                v for v in table[field.name].to_pylist() if v not in (None, "")
            ]
            is_numeric = pa.types.is_integer(field.type) or pa.types.is_floating(
                field.type
            )
            total = (
                math.fsum(non_empty) if is_numeric and field.name != "row_id" else None
            )
            yield name, field.name, position, table.num_rows, len(non_empty), total


@pytest.fixture
def duplicate_report(spark, output, monkeypatch):
    """Redirect publishing to ``output`` and return a function that reads the duplicate report."""
    for module in (publishing, steps):
        monkeypatch.setattr(module, "fresh_folder", lambda *_: output)
    return lambda: read_csv(spark, f"{output}/reports/duplicate_rows")


def test_missing_month_fails_only_feature_and_extract_stages(
    spark, cluster_like, output
):
    lines = cleaned(spark, make_sample_lines())
    publish.run_stages(publish.Analysis(lines), output, ["features"], database="gaps")
    with pytest.raises(MissingMonthsError):
        publish.run_stages(
            publish.Analysis(lines.where("row_id != 6")), output, database="gaps"
        )
    assert [
        spark.table(f"gaps.{n}").count() for n in ("orders_enriched", "customer_rfm")
    ] == [9, 4]
    assert read_csv(spark, f"{output}/orders_enriched").count() == 9
    assert latest_version(spark, f"{output}/dashboard_data") is None
    assert read_csv(spark, f"{output}/customer_rfm").count() == 4
    regions = read_numbered_csv(spark, f"{output}/region_summary").orderBy("line_no")
    assert collect_column(regions, "region") == ["West", "East"]


def test_interrupted_run_resumes_without_rewriting_completed_tables(
    spark, output, monkeypatch
):
    analysis = publish.Analysis(cleaned(spark, make_sample_lines()))
    real_write = publish.write_csv

    def fail_on_orders_enriched(df, path, **options):
        if path.endswith("orders_enriched"):
            raise Stopped
        return real_write(df, path, **options)

    def get_versions():
        return [
            latest_version(spark, f"{output}/{name}").number for name in FEATURE_TABLES
        ]

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(publish, "write_csv", fail_on_orders_enriched)
        publish.run_stages(analysis, output, ["features"], run_id="monday")
    table_names = publish.run_stages(analysis, output, ["features"], run_id="monday")
    resumed_audit = rows(publish.audit_tables(spark, output, table_names))
    assert get_versions() == [1, 1]
    publish.run_stages(analysis, output, ["features"], run_id="tuesday")
    assert get_versions() == [2, 2]
    assert_same_rows(
        rows(publish.audit_tables(spark, output, table_names)), resumed_audit
    )


def test_desktop_tables_are_single_sorted_files_with_display_headers(
    spark, cluster_like, output
):
    analysis = publish.Analysis(cleaned(spark, make_sample_lines()))
    publish.run_stages(analysis, output, ["segmentation", "extract"], desktop=True)

    def read_rows(name):
        (file,) = Path(current_folder(spark, f"{output}/{name}").path).glob("*.csv")
        return list(csv.DictReader(file.read_text().splitlines()))

    extract = read_rows("dashboard_data")
    assert [record["Row ID"] for record in extract] == list("123456789")
    headers = {
        "Sub-Category",
        "Order YearMonth",
        "Sales_3M_RollAvg",
        "Profit_YoY_Growth",
        "RFM_Sum",
    }
    assert headers <= set(extract[0])
    assert list(read_rows("cohort_retention")[0]) == [
        "Cohort_Month",
        "0",
        "1",
        "2",
        "3",
    ]
    assert [float(row["Revenue"]) for row in read_rows("rfm_segment_summary")] == [
        510,
        240,
        120,
        80,
    ]


def test_checksum_can_exceed_64_bits(spark):
    counts = spark.range(4).selectExpr(f"{2**62} AS frequency")
    assert collect_column(column_checksums(counts, "counts"), "total") == [2.0**64]

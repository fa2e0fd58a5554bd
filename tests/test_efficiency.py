"""Tests for physical plan properties that determine how the jobs scale."""

import re
from pathlib import Path

import pytest

from tests.support import plan, rows, settings
from tillroll.queries import inputs
from tillroll.queries.catalog import all_queries
from tillroll.sinks import versions
from tillroll.sinks.filesystem import Location
from tillroll.sinks.tables import Table

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000

SMALL_TASK_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}

QUERIES = all_queries()


def get_scanned_columns(df) -> set[str]:
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan(df, "formatted"))
    return set(re.findall(r"(\w+):", schema))


@pytest.mark.parametrize(
    "name",
    ["clean_orders", "monthly_sales", "shipping_delay_profile", "duplicate_row_count"],
)
def test_cleaning_codegen_stays_below_jit_limit(spark, small_data, name):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = plan(QUERIES[name](spark, small_data), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < MAX_JIT_METHOD_BYTES
    )


def test_duplicate_insensitive_query_scans_only_required_columns(spark, small_data):
    counts_df = QUERIES["cohort_counts"](spark, small_data)
    assert get_scanned_columns(counts_df) == {"customer_id", "order_date"}


def test_unused_string_columns_are_not_shuffled(spark, small_data):
    plan_text = plan(inputs.lines(spark, small_data, "region"), "formatted")
    (shuffled_columns,) = re.findall(r"Exchange\nInput \[\d+\]: (.*)", plan_text)
    assert "region#" in shuffled_columns and "product_name#" not in shuffled_columns


def test_stored_table_splits_skewed_keys_and_partitions(spark, cluster_like, output):
    table = Table(spark, output, keys=["key"], partition_by=["part"])
    skewed_df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key", "id", "1 AS part"
    )
    with settings(spark, SMALL_TASK_CONF):
        table.replace(skewed_df)
        assert len(table.read().inputFiles()) > 1
        table.upsert(skewed_df.where("key < 9 OR id = 0"))
        total_df = table.read().groupBy().sum("id")
        assert total_df.collect() == [(sum(n for n in range(90_000) if n % 3),)]
    assert "skew=true" in plan(total_df)


def sum_plan_metric(df, node_prefix: str, metric: str) -> int:
    """Execute ``df`` and sum a metric over final plan nodes whose names start with the prefix."""

    def sum_subtree(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_subtree(node.plan())
        children = [node.children().apply(n) for n in range(node.children().size())]
        node_value = (
            node.metrics().apply(metric).value() if name.startswith(node_prefix) else 0
        )
        return node_value + sum(map(sum_subtree, children))

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def test_batch_processes_only_affected_buckets_and_rows(spark, cluster_like, output):
    table = Table(spark, output, keys=["key"])
    source_df = spark.range(8000).selectExpr("concat('k', id) AS key", "id")
    table.replace(source_df)
    table.upsert(source_df.where("id = 7").selectExpr("key", "0 AS id"))
    matched_df = table.lookup(source_df.where("id = 7"))
    assert rows(matched_df) == [("k7", 0)]
    assert re.search(
        r"PartitionFilters: .*_key_bucket#\d+ = \d\)", plan(matched_df, "formatted")
    )
    assert sum_plan_metric(matched_df, "Scan", "numOutputRows") < 1200

    total_df = table.read().groupBy().sum("id")
    assert sum_plan_metric(total_df, "Exchange", "shuffleRecordsWritten") < 30
    base_path = table.latest().folder.path.replace("2.upsert", "1.full")
    table.compact()
    assert len(list(Path(table.latest().folder.path).glob("_key_bucket=*"))) == 1
    assert base_path not in versions.superseded_folders(spark, output)
    assert (
        table.read().groupBy().sum("id").collect()
        == total_df.collect()
        == [(31_995_993,)]
    )


def test_latest_version_lookup_does_not_scan_history(spark, output, monkeypatch):
    for number in range(1, 71):
        with versions.new_version(spark, output) as version:
            assert version.number == number
    checked_paths = []
    original_exists = Location.exists
    monkeypatch.delattr(Location, "names")
    monkeypatch.setattr(
        Location,
        "exists",
        lambda path: checked_paths.append(path) or original_exists(path),
    )
    assert (
        versions.latest_version(spark, output).number == 70 and len(checked_paths) <= 16
    )


def test_dashboard_extract_is_read_without_recomputing_joins(spark, small_data):
    assert "Join" not in plan(QUERIES["dashboard_data"](spark, small_data))


def test_month_filter_prunes_line_table_partitions(spark, small_data):
    march_df = (
        inputs.create_line_table(spark, small_data)
        .read()
        .where("order_month = DATE '2022-03-01'")
    )
    assert re.search(
        r"PartitionFilters: .*order_month#\d+ = 2022-03-01", plan(march_df, "formatted")
    )


@pytest.mark.parametrize("name", ["dashboard_data", "rfm_history"])
def test_plans_have_no_python_udfs_or_cross_joins(
    spark, cluster_like, small_data, monkeypatch, name
):
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_plan_and_checkpoint)
    plans.append(plan(QUERIES[name](spark, small_data)))
    assert len(plans) > 1
    assert not re.search(
        r"Python|InPandas|InArrow|Cartesian|NestedLoop", "".join(plans)
    )

"""Tests comparing each query with its reference SQL, where one exists.

Query planning dominates the runtime on tables this small, so each group's queries run concurrently.
"""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from tests import made_up
from tests.support import CLUSTER_LIKE_CONF, assert_matches_sql, settings
from tillroll.operators import baskets
from tillroll.queries import inputs, steps
from tillroll.queries.catalog import all_queries
from tillroll.queries.statements import has_statement

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
# Single-step queries are covered by the others, and the warehouse has its own edge-case tables.
END_TO_END_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if QUERIES[name].__module__ != steps.__name__ and name != "star_schema_order_lines"
]
ORDERED_QUERIES = {
    "monthly_sales",
    "monthly_features",
    "category_summary",
    "region_summary",
    "rfm_segment_summary",
    "segment_distribution",
    "sort_by_order_date",
    "head_tail",
}


def compare_selected_queries(request, spark, data_dir: str) -> dict[str, Future]:
    """Run the reference SQL comparison for each selected test that uses the requesting fixture."""

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), name, data_dir, name in ORDERED_QUERIES
        )

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {
            n: pool.submit(inheritable_thread_target(spark)(compare), n) for n in names
        }


@pytest.fixture(scope="module")
def sample_comparisons(request, spark, small_data):
    return compare_selected_queries(request, spark, small_data)


@pytest.fixture(scope="module")
def awkward_comparisons(request, spark, awkward_data):
    with settings(spark, CLUSTER_LIKE_CONF):
        return compare_selected_queries(request, spark, awkward_data)


@pytest.fixture(scope="module")
def empty_comparisons(request, spark, tmp_path_factory):
    return compare_selected_queries(
        request, spark, made_up.write_tables(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("large_order", [1, 5])
def test_large_order_counts_match_sql_without_pair_expansion(
    spark, small_data, large_order
):
    result = baskets.bought_together(
        inputs.load_full_lines(spark, small_data), 10, large_order
    )
    assert_matches_sql(result, "bought_together", small_data)

"""Test that the CLI runs a query and writes the expected result."""

import pytest
from tests.llm.support import assert_matches_sql
from tillroll.llm import statements
from tillroll.llm.__main__ import main


def test_cli_writes_query_result(spark, small_data, output):
    main(["exact_dedup", "--data", small_data, "--output", output])
    assert_matches_sql(spark.read.parquet(output), statements.EXACT_DEDUP, small_data)

"""Result comparison helpers and single-machine reference implementations."""

import csv
import io
import math
import re
from contextlib import contextmanager, redirect_stdout
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillroll.queries.statements import load_statement
from tillroll.schema import CSV_HEADERS, REQUIRED_COLUMNS, money_as_double
from tillroll.sources.csv_files import NULL_MARKERS

CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def settings(spark, overrides: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def rows(df, *columns) -> list[tuple]:
    """Collect rows as tuples, converting monetary values to floats."""
    return [
        tuple(row) for row in money_as_double(df.select(*(columns or ["*"]))).collect()
    ]


def collect_column(df, column) -> list:
    return [row[0] for row in rows(df, column)]


def plan(df, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(load_statement(query_name)).to_arrow_table()


def assert_matches_sql(
    df, query_name: str, data_dir: str, ordered: bool = False
) -> None:
    actual, expected = money_as_double(df).toArrow(), run_reference_sql(
        query_name, data_dir
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual, expected = (
        [tuple(row.values()) for row in t.to_pylist()] for t in (actual, expected)
    )
    assert_same_rows(actual, expected, ordered)


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that rows are equal, tolerating floating-point error from summation order."""

    def get_sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            float(f"{value:.7g}") for value in row if isinstance(value, float)
        ]

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
        return a == b

    if not ordered:
        actual = sorted(actual, key=get_sort_key)
        expected = sorted(expected, key=get_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def parse_order_file(content: bytes) -> tuple[str, list[str], list[dict], int]:
    """Parse a file with ``csv`` and return (status, header, valid records, malformed count)."""
    records = [
        r for r in csv.reader(io.StringIO(content.decode("latin-1"), newline="")) if r
    ]
    if not records:
        return "empty", [], [], 0
    header, *records = records
    if any(CSV_HEADERS[name] not in header for name in REQUIRED_COLUMNS):
        return "rejected", header, [], 0
    integer_rule = (r"-?[0-9]+", int)
    decimal_rule = (r"-?[0-9]+(\.[0-9]+)?", Decimal)
    numeric_rules = {"row_id": integer_rule, "quantity": integer_rule}
    numeric_rules |= dict.fromkeys(("sales", "discount", "profit"), decimal_rule)
    valid_records = []
    for record in records:
        fields = dict(reversed(list(zip(header, record))))
        row = {
            name: fields.get(header_name, "")
            for name, header_name in CSV_HEADERS.items()
        }
        row = {
            name: None if text in NULL_MARKERS else text for name, text in row.items()
        }
        applicable_rules = {
            name: rule for name, rule in numeric_rules.items() if row[name] is not None
        }
        is_well_formed = all(
            re.fullmatch(rule[0], row[name]) for name, rule in applicable_rules.items()
        )
        if is_well_formed and len(record) <= len(header):
            valid_records.append(
                row
                | {name: rule[1](row[name]) for name, rule in applicable_rules.items()}
            )
    return "accepted", header, valid_records, len(records) - len(valid_records)


def read_order_file_records(data_dir: str) -> list[dict]:
    """Return the valid records from all order files in ``data_dir``."""
    files = read_table_rows(data_dir, "order_files")
    return [record for file in files for record in parse_order_file(file["content"])[2]]

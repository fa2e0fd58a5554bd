"""Tests for the CSV and warehouse sources, using synthetic malformed files."""

import csv
import random
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tests import made_up
from tests.made_up import csv_bytes, deliveries, create_table_df, line
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_matches_sql,
    assert_same_rows,
    collect_column,
    read_order_file_records,
    parse_order_file,
    rows,
    settings,
    read_table_rows,
)
from tillroll.jobs import ingest
from tillroll.operators.cleaning import clean_orders
from tillroll.queries import intake, streams
from tillroll.schema import (
    CSV_HEADERS,
    OPTIONAL_COLUMNS,
    RAW_COLUMNS,
    REQUIRED_COLUMNS,
    TEXT_COLUMNS,
    MissingColumnsError,
)
from tillroll.sinks.tables import Table
from tillroll.sources import csv_files


def parse_all_order_files(data):
    return [
        (f["file_id"], *parse_order_file(f["content"]))
        for f in read_table_rows(data, "order_files")
    ]


def as_tuple(record):
    money_columns = ("sales", "discount", "profit")
    return tuple(
        float(v) if k in money_columns and v is not None else v
        for k, v in record.items()
    )


@pytest.fixture(params=["as deliveries", "by path"])
def read(request, spark, tmp_path, output):
    """Read files with each CSV reader. The path-based reader uses splits of a few records."""

    def read_files(*contents, split_bytes=700):
        if request.param == "as deliveries":
            files_df = create_table_df(spark, deliveries(*contents), "order_files")
            return ingest.read_orders_csv(files_df, output)
        (export_dir := tmp_path / "exports").mkdir()
        for index, content in enumerate(contents):
            (export_dir / f"{index}.csv").write_bytes(content)
        conf = {"maxPartitionBytes": split_bytes, "maxPartitionNum": 16}
        with settings(
            spark, {f"spark.sql.files.{name}": str(n) for name, n in conf.items()}
        ):
            return ingest.read_large_export(spark, str(export_dir), output)

    return read_files


def test_header_check(spark, data):
    expected = []
    for file_id, status, header, _, _ in parse_all_order_files(data):
        required, optional = (
            {CSV_HEADERS[c] for c in columns}
            for columns in (REQUIRED_COLUMNS, OPTIONAL_COLUMNS)
        )
        diffs = (
            required - set(header),
            optional - set(header),
            set(header) - required - optional,
        )
        joined_diffs = ["|".join(sorted(names)) if header else "" for names in diffs]
        expected.append((file_id, status, len(header), *joined_diffs))
    assert_same_rows(rows(intake.file_header_check(spark, data)), expected)


def test_records_match_python_csv_module(spark, data):
    expected = [
        (id_, *as_tuple(r))
        for id_, _, _, records, _ in parse_all_order_files(data)
        for r in records
    ]
    assert_same_rows(rows(intake.read_orders_csv(spark, data)), expected)


def test_file_ingest_ledger(spark, data):
    expected = [
        (
            file_id,
            status,
            len(records),
            unreadable,
            float(sum(r["sales"] or 0 for r in records)),
        )
        for file_id, status, _, records, unreadable in parse_all_order_files(data)
    ]
    assert_same_rows(rows(streams.stream_file_ingest(spark, data)), expected)


def test_ingest_cleans_all_files_together(spark, data, tmp_path):
    reference_data = made_up.write_tables(
        tmp_path, order_lines=read_order_file_records(data)
    )
    assert_matches_sql(
        intake.ingest_order_files(spark, data), "clean_orders", reference_data
    )


def test_rejections_are_quarantined_with_reason_and_overwritten_on_rerun(spark, output):
    records = [line(), line() | {"sales": "$18.40"}, line(quantity=2**31)]
    contents = (
        csv_bytes(records) + b"," * 21,
        csv_bytes([line()], RAW_COLUMNS[:-1]),
        b"",
    )
    files_df = create_table_df(spark, deliveries(*contents), "order_files")
    for _ in range(2):
        assert ingest.ingest_order_files(files_df, output).read().count() == 1
    rejected_df = (
        Table(spark, f"{output}/rejected").read().orderBy("file_id", "record_no")
    )
    assert rows(rejected_df, "file_id", "record_no", "reason") == [
        (1, 2, "malformed number in sales"),
        (1, 3, "number too large in quantity"),
        (1, 4, "more fields than the header"),
        (2, None, "header lacks Profit"),
        (3, None, "no header"),
    ]
    assert "$18.40" in rejected_df.first().record


def test_handles_unbalanced_quotes_long_fields_and_duplicate_headers(read):
    long_value = 'a "b",\n' * 50_000
    content = csv_bytes([line(order_id=long_value)], [*RAW_COLUMNS, "Order ID"])
    content += b'2,12" pipe\n3,"never closed\n4,last'
    assert collect_column(
        read(content, split_bytes=50_000).orderBy("row_id"), "order_id"
    ) == [long_value, '12" pipe', '"never closed', "last"]


def test_random_files_match_python_csv_module(read):
    rng = random.Random(11)

    def random_text():
        tokens = [
            '"',
            '""',
            ",",
            "\n",
            "\r\n",
            "\\",
            " ",
            "a",
            "é",
            "\x85",
            "\x00",
            "NA",
            "$1",
        ]
        return "".join(rng.choices(tokens, k=rng.randrange(5)))

    def random_file():
        columns = rng.sample([*RAW_COLUMNS, "Clerk"], len(RAW_COLUMNS) + 1)
        lines = [
            line(**{name: random_text() for name in TEXT_COLUMNS}) for _ in range(8)
        ]
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        return csv_bytes(lines, columns, quoting=quoting)[: rng.choice([None, -2])]

    contents = [random_file() for _ in range(200)]
    expected = [
        as_tuple(record)
        for content in contents
        for record in parse_order_file(content)[2]
    ]
    assert len(expected) == 1600
    assert_same_rows(rows(read(*contents).drop("file_id")), expected)


def test_preserves_records_with_unbalanced_quotes_or_quoted_newlines(read):
    unbalanced = {10: '"stray', 990: '"'}
    quoted = {500: "a, b", 600: "c\r\n\r\nd", 700: "\n" * 3000}
    raw_fields = unbalanced | {row_id: f'"{value}"' for row_id, value in quoted.items()}
    records = "".join(
        f"{n},{raw_fields.get(n, 'plain')},1/5/2020\r\n" for n in range(1000)
    )
    actual = rows(read(b"\n" + csv_bytes([]) + records.encode()), "row_id", "order_id")
    assert sorted(actual) == list(
        (dict.fromkeys(range(1000), "plain") | unbalanced | quoted).items()
    )


def test_both_readers_split_random_bytes_into_same_records(spark, tmp_path):
    rng = random.Random(5)
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "\r", "a"]
    contents = [
        csv_bytes([]) + "".join(rng.choices(tokens, k=600)).encode() for _ in range(30)
    ]
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.csv").write_bytes(content)
    split_df = csv_files.split_records(
        create_table_df(spark, deliveries(*contents), "order_files")
    )
    conf = {
        "spark.sql.files.maxPartitionBytes": "23",
        "spark.sql.files.maxPartitionNum": "16",
    }
    with settings(spark, conf):
        scanned_rows = rows(
            csv_files.scan_records(spark, str(tmp_path)), "record", "fields"
        )
    assert sorted(scanned_rows) == sorted(rows(split_df, "record", "fields"))


def test_reading_and_cleaning_preserve_decimal_precision(read):
    amounts = {"sales": "123456789012345.5", "discount": "0.00004", "profit": "1.23456"}
    lines = clean_orders(read(csv_bytes([line() | amounts])))
    assert lines.select(*amounts).collect() == [tuple(map(Decimal, amounts.values()))]


def test_numeric_amount_is_preserved_or_raises_on_overflow(spark):
    def clean_sales(value):
        raw_df = create_table_df(spark, [line()]).withColumn("sales", lit(value))
        return collect_column(clean_orders(raw_df), "sales")

    assert [*clean_sales(123456789012345.5), *clean_sales(1.23456)] == [
        123456789012345.5,
        1.23456,
    ]
    with pytest.raises(PySparkException, match="does not fit"):
        clean_sales(1e30)


def test_duplicates_are_attributed_to_source_file(spark, output):
    first = line()
    second = line(row_id=2, sales=7)
    null_sales = line(row_id=3, sales=None)
    file_rows = (
        [first, first | {"region": " West"}, second],
        [second, second, null_sales],
        [first, null_sales],
    )
    files = deliveries(*map(csv_bytes, file_rows), b"")
    files[1]["landed_at"] = datetime(2024, 12, 31)
    for _ in range(2):
        report = ingest.report_duplicates(
            create_table_df(spark, files, "order_files"), output
        )
    assert sorted(rows(report)) == [
        (1, 3, 1, 1, 1, 107),
        (2, 3, 1, 0, 2, 7),
        (3, 2, 0, 2, 0, 100),
        (4, 0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("multiline", [True, False])
def test_large_export_matches_delivery_parsing(spark, tmp_path, output, multiline):
    names = [
        'café, 12" x',
        " padded ",
        "back\\",
        "NA",
        "#5",
        *["two\nlines"] * multiline,
    ]
    lines = [line(row_id=n, product_name=names[n % len(names)]) for n in range(300)]
    content = csv_bytes(lines, ["Clerk", *RAW_COLUMNS[::-1]], lineterminator="\n")
    content += b"x,1.5\n\nx,$2\n" + b"," * 22 + b"\n"
    (tmp_path / "export.csv").write_bytes(content)
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "512", **CLUSTER_LIKE_CONF}
    ):
        df = ingest.read_large_export(spark, str(tmp_path / "export.csv"), output)
    assert len(df.inputFiles()) >= 8, "the file was not shared among tasks"
    assert_same_rows(
        rows(df.drop("file_id")), map(as_tuple, parse_order_file(content)[2])
    )
    assert Table(spark, f"{output}/rejected").read().count() == 2


def test_large_export_supports_utf8_encoding(spark, tmp_path, output):
    content = csv_bytes([line(customer_name="Zoë")]).decode("latin-1")
    (tmp_path / "export.csv").write_bytes(content.encode("utf-8"))
    df = ingest.read_large_export(
        spark, str(tmp_path / "export.csv"), output, encoding="UTF-8"
    )
    assert collect_column(df, "customer_name") == ["Zoë"]


def test_large_export_fails_fast_on_invalid_header(spark, tmp_path, output):
    (tmp_path / "export.csv").write_bytes(csv_bytes([line()], RAW_COLUMNS[:-1]))
    with pytest.raises(MissingColumnsError, match="Profit"):
        ingest.read_large_export(spark, str(tmp_path / "export.csv"), output)


def test_warehouse_with_orphans_duplicates_and_non_finite_values(
    spark, cluster_like, tmp_path
):
    day, nan = datetime(1999, 1, 31), float("nan")
    tables = {
        "region": {"r_regionkey": [0], "r_name": ["R"]},
        "nation": {"n_nationkey": [0, 1], "n_name": ["N", "M"], "n_regionkey": [0, 9]},
        "customer": {
            "c_custkey": [1, 2],
            "c_name": [" a", None],
            "c_nationkey": [0, 1],
            "c_mktsegment": ["S", "S"],
        },
        "orders": {
            "o_orderkey": [1, 2, 3, 4],
            "o_custkey": [1, 1, 2, None],
            "o_orderdate": [day, None, day, day],
            "o_orderpriority": ["1"] * 4,
        },
        "part": {
            "p_partkey": [1, 2],
            "p_name": ["x", "y"],
            "p_type": ["t", "t"],
            "p_brand": ["b", "b"],
            "p_retailprice": [2.125, nan],
        },
        "lineitem": {
            "l_orderkey": [1, 1, 1, 2, 2, 3, 4, 9],
            "l_partkey": [1, 1, 2, 1, None, 1, 1, 1],
            "l_suppkey": [5, 5, None, 5, 5, 5, 5, 5],
            "l_linenumber": [1] * 8,
            "l_quantity": [2.9, 2.9, -1.5, nan, 1, 1, 1, 1],
            "l_extendedprice": [10.125, 10.125, -0.375, float("inf"), 1, 1, 1, 1],
            "l_discount": [0.125, 0.125, 0, None, 0, 0, 0, 0],
            "l_shipdate": [day] * 8,
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    lines = intake.star_schema_order_lines(spark, str(tmp_path))
    assert_matches_sql(lines, "star_schema_order_lines", str(tmp_path))
    assert sorted(collect_column(lines, "row_id")) == [
        "1-1-1-5-2",
        "1-1-1-5-2",
        "1-1-2--1",
        "2-1-1-5",
    ]

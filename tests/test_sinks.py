"""Tests for the versioned CSV, Parquet table and database sinks."""

import csv
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, explode, lit

from tests.support import (
    Stopped,
    assert_same_rows,
    collect_column,
    rows,
    settings,
)
from tillroll.sinks import versions
from tillroll.sinks.csv import read_csv, read_numbered_csv, write_csv
from tillroll.sinks.database import SETTING_PREFIX, Database, get_session_database
from tillroll.sinks.tables import Table


def pairs(spark, *items):
    keys, values = zip(*items) if items else ((), ())
    return spark.createDataFrame(
        pa.table({"k": pa.array(keys, "string"), "v": pa.array(values, "int64")})
    )


def inject_write_failure(df):
    """Add an assertion that fails the write partway, when the last column reaches 5."""
    return df.filter(assert_true(col(df.columns[-1]) < 5).isNull())


@pytest.mark.parametrize("single_file", [False, True])
def test_file_name_order_matches_row_order(spark, cluster_like, output, single_file):
    unsorted_df = spark.range(500).select((col("id") * 7 % 500).alias("n"))
    folder = write_csv(unsorted_df, output, ["n"], single_file)
    files = [
        list(csv.reader(f.read_text().splitlines()))
        for f in sorted(Path(folder).glob("*.csv"))
    ]
    assert (len(files) == 1) == single_file
    assert all(records[0] == ["n"] for records in files)
    assert [int(n) for records in files for (n,) in records[1:]] == list(range(500))
    assert sorted(rows(read_numbered_csv(spark, output))) == [
        (n + 1, n) for n in range(500)
    ]


def test_strings_round_trip_through_csv(spark, output):
    texts = [
        " a ",
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "NA",
        "007",
        "é𝒵",
        "#",
    ]
    texts += map("".join, product('x"\0\uffff,\n', repeat=4))
    write_csv(
        pairs(spark, *[(text, n) for n, text in enumerate([*texts, "", None])]), output
    )
    assert collect_column(read_csv(spark, output).orderBy("v"), "k") == [
        *texts,
        None,
        None,
    ]


def test_high_precision_decimals_round_trip_without_scientific_notation(spark, output):
    amounts = ["0.0", "100.0", "-1.23456", "123456789012345.5", "0.00004"]
    decimals_df = spark.range(1).select(
        explode(lit(amounts).cast("array<decimal(38,18)>"))
    )
    (file,) = Path(write_csv(decimals_df, output, single_file=True)).glob("*.csv")
    assert file.read_text().split() == ["col", *amounts]
    assert read_csv(spark, output).collect() == decimals_df.collect()


def test_csv_overwrite_is_atomic(spark, output):
    first_folder = write_csv(spark.range(3), output)
    with pytest.raises(PySparkException):
        write_csv(inject_write_failure(spark.range(9)), output)
    assert read_csv(spark, output).count() == 3
    assert versions.superseded_folders(spark, output) == []
    write_csv(spark.range(4), output)
    assert read_csv(spark, output).count() == 4
    assert first_folder in versions.superseded_folders(spark, output)


def test_upserts_update_delete_and_reinsert_keys(spark, output):
    table = Table(spark, output, ["k"])
    table.replace(pairs(spark, ("a", 1), ("a", 2), ("b", 3), (None, 4), ("", 5)))
    initial_snapshot = table.read()
    table.upsert(
        pairs(spark, ("a", 6), (None, 7)), removed=pairs(spark, ("b", 0), ("z", 0))
    )
    table.upsert(pairs(spark, ("b", 8)), removed=pairs(spark, ("a", 0)))
    assert_same_rows(rows(table.read()), [("b", 8), (None, 7), ("", 5)])
    assert_same_rows(rows(table.read(as_of=2)), [("a", 6), (None, 7), ("", 5)])
    assert_same_rows(rows(Table(spark, output).read()), rows(table.read()))
    assert initial_snapshot.count() == 5


def test_sync_writes_only_changed_rows(spark, output):
    table = Table(spark, output, ["k"])
    table.sync(pairs(spark, ("a", 1), ("b", 2), ("c", 3)))
    table.sync(pairs(spark, ("a", 1), ("b", 9), ("d", 4)))
    table.compact()
    assert sorted(rows(table.read())) == [("a", 1), ("b", 9), ("d", 4)]
    old, new = table.changes_between(1, 3)
    assert (sorted(rows(old)), sorted(rows(new))) == (
        [("b", 2), ("c", 3)],
        [("b", 9), ("d", 4)],
    )
    assert all(df.isEmpty() for df in table.changes_between(2, 3))
    table.replace(pairs(spark))
    assert table.changes_between(1, 4) is None


def test_appends_are_idempotent_across_compaction(spark, output):
    table = Table(spark, output)
    for batch in range(18):
        for _ in range(2):
            table.append(pairs(spark, ("a", batch)), f"batch-{batch}")
    assert sorted(collect_column(table.read(), "v")) == list(range(18))
    assert len(versions.superseded_folders(spark, output)) == 17


def test_small_upserts_are_compacted_without_rewriting_large_base(spark, output):
    table = Table(spark, output, ["id"])
    table.replace(spark.range(20_000).selectExpr("id", "sha2(string(id), 512) AS note"))
    for batch in range(17):
        updates = spark.range(3).withColumn("note", lit(batch))
        deletes = spark.range(9, 10 + batch)
        table.upsert(updates, deletes.offset(batch), f"batch-{batch}")
    expired = versions.superseded_folders(spark, output)
    assert len(expired) == 16 and all(".upsert." in folder for folder in expired)
    assert not any(
        folder in file for folder in expired for file in table.read().inputFiles()
    )
    assert rows(table.lookup(spark.range(2, 3).union(spark.range(9, 26)))) == [
        (2, "16")
    ]
    assert table.read().count() == 20_000 - 17
    assert [df.count() for df in table.changes_between(1, 19)] == [20, 3]


def test_database_load_replaces_table_only_when_row_count_matches(spark, monkeypatch):
    database = get_session_database(spark)
    real_load = Database._load
    database.replace_table(pairs(spark, ("a", 1)), "sample")
    task_retried = iter([True, False, True, True, True])

    def load_with_task_retries(self, df, table):
        real_load(self, df.union(df) if next(task_retried) else df, table)

    monkeypatch.setattr(Database, "_load", load_with_task_retries)
    database.replace_table(pairs(spark, ("é\n", 2), (None, 3)), "sample")
    with pytest.raises(RuntimeError, match="expected 1"):
        database.replace_table(pairs(spark, ("c", 4)), "sample")
    assert_same_rows(
        rows(spark.read.jdbc(database.url, "sample")), [("é\n", 2), (None, 3)]
    )
    with pytest.raises(ValueError, match="table name"):
        database.replace_table(pairs(spark), "a; b")


def test_failed_swap_preserves_old_table_when_renames_autocommit(spark, monkeypatch):
    with settings(spark, {f"{SETTING_PREFIX}connections": "2"}):
        database = get_session_database(spark)
        real_rename = Database._rename
    assert database.connections == 2
    database.replace_table(pairs(spark, ("old", 1)), "sample")

    def fail_on_staging_table_rename(self, connection, old, new):
        if new == "sample" and not old.endswith("_old"):
            raise Stopped
        real_rename(self, connection, old, new)
        connection.commit()

    monkeypatch.setattr(Database, "_rename", fail_on_staging_table_rename)
    with pytest.raises(Stopped):
        database.replace_table(pairs(spark, ("new", 2)), "sample")
    assert rows(spark.read.jdbc(database.url, "sample")) == [("old", 1)]

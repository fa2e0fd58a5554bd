"""Compression tests: line-level tables are published as gzip CSV and stored as zstd Parquet."""

import csv
import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.made_up import cleaned, make_sample_lines
from tillroll.jobs import publish
from tillroll.plans.staging import checkpoint
from tillroll.queries import publishing


def read_row_ids(folder: Path, suffix: str = ".csv.gz") -> list[int]:
    """Read the row IDs from a folder's part files in filename order, without Spark."""
    row_ids = []
    for path in sorted(folder.glob(f"part-*{suffix}")):
        opener = gzip.open if path.suffix == ".gz" else open
        with opener(path, "rt", encoding="utf-8", newline="") as csv_file:
            row_ids += [int(record["row_id"]) for record in csv.DictReader(csv_file)]
    return row_ids


@pytest.fixture
def published(spark, tmp_path, output, monkeypatch):
    """Provide a function that runs a query and returns its output folder.

    The input has nine order lines and a change feed that deletes the last one.
    """
    monkeypatch.setattr(publishing, "fresh_folder", lambda *_: output)
    data_dir = made_up.write_tables(
        tmp_path / "data",
        order_lines=make_sample_lines(),
        order_line_changes=[made_up.change(1, "delete", 0, 0, row_id=9)],
        order_files=made_up.deliveries(made_up.csv_bytes(make_sample_lines())),
    )

    def run_query(query) -> Path:
        query(spark, data_dir)
        return Path(output)

    return run_query


@pytest.mark.parametrize(
    ("options", "ending"), [({}, ".csv.gz"), ({"compress": False}, ".csv")]
)
def test_line_tables_are_gzipped_unless_compression_is_disabled(
    spark, output, options, ending
):
    analysis = publish.Analysis(checkpoint(cleaned(spark, make_sample_lines())))
    publish.run_stages(analysis, output, ["features"], **options)
    assert sorted(
        read_row_ids(Path(output, "orders_enriched/v000001.full"), ending)
    ) == [*range(1, 10)]
    assert list(Path(output, "monthly_features/v000001.full").glob("*.csv"))


def test_republish_retains_both_versions_gzipped(published):
    folder = published(publishing.republish_tables)
    for table_name in ("orders_enriched", "dashboard_data"):
        row_ids_by_version = [
            sorted(read_row_ids(version))
            for version in sorted((folder / table_name).glob("v*"))
        ]
        assert row_ids_by_version == [[*range(1, 10)], [*range(1, 9)]]


def test_sorted_export_is_gzipped_and_ordered(published):
    assert read_row_ids(published(publishing.sorted_csv_export) / "v000001.full") == [
        *range(1, 10)
    ]

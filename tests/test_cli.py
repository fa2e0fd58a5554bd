"""End-to-end CLI tests, from input files to published output."""

import pytest

from tests import made_up
from tests.made_up import change, csv_bytes, line, make_sample_lines
from tests.support import collect_column
from tillroll import cli
from tillroll.sinks.csv import read_csv
from tillroll.sinks.tables import Table


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "get_session", lambda _cores: spark)

    def run_command(command):
        cli.main(command.split())
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.csv").write_bytes(csv_bytes(make_sample_lines()[:6]))
    (folder / "b.csv").write_bytes(csv_bytes(make_sample_lines()[4:]))
    return folder


@pytest.fixture
def data(tmp_path):
    changes = [change(1, "delete", 0, 0, row_id=9)]
    return made_up.write_tables(
        tmp_path / "data", order_lines=make_sample_lines(), order_line_changes=changes
    )


@pytest.mark.parametrize("form", ["csv", "deliveries"])
def test_publish(spark, run, landing, output, form):
    stdout = run(
        f"publish --input {landing} --format {form} --output {output} --stages extract"
    )
    assert read_csv(spark, f"{output}/reports/extract_size").collect() == [(9, 47)]
    assert "Champions" in stdout


def test_restarted_run_does_not_reread_input(run, landing, output):
    for input_path in (landing, landing / "no-longer-there"):
        assert "9 cleaned" in run(
            f"ingest --input {input_path} --output {output} --run-id monday"
        )


def test_scoring_by_id_aggregates_renamed_customer_into_one_row(
    spark, run, tmp_path, output
):
    export_path = tmp_path / "export.csv"
    export_path.write_bytes(csv_bytes([line(), line(customer_name="Anne")]))
    run(
        f"publish --input {export_path} --output {output} --stages segmentation --by-id"
    )
    assert collect_column(read_csv(spark, f"{output}/customer_rfm"), "monetary") == [
        200
    ]


def test_ingest_then_refresh_and_export(spark, run, data, output):
    assert "9 cleaned" in run(
        f"ingest --input {data}/order_lines.parquet --format parquet --output {output}"
    )
    lines_path = f"{output}/order_lines"
    changes_path = f"{data}/order_line_changes.parquet"
    stdout = run(
        f"refresh --lines {lines_path} --changes {changes_path} --output {output} --tables monthly_features"
    )
    assert "new" in stdout
    for _ in range(2):
        run(
            f"export lines --input {lines_path} --format lines --output {output} --single-file"
        )
    assert collect_column(read_csv(spark, f"{output}/lines_export"), "row_id") == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
    ]
    assert run(f"versions {output}/lines_export").split()[::2] == [
        "current",
        "superseded",
    ]


def test_view_reflects_refreshed_dashboard_table(spark, run, data, output):
    run(f"ingest --input {data}/order_lines.parquet --format parquet --output {output}")
    refresh_command = (
        f"refresh --lines {output}/order_lines --output {output} --tables dashboard"
    )
    for changes_option, expected_count in (
        ("", 9),
        (f"--changes {data}/order_line_changes.parquet", 8),
    ):
        run(f"{refresh_command} --view default.dashboard {changes_option}")
        view_df = spark.table("dashboard")
        assert (view_df.filter("order_year = 2020").count(), len(view_df.columns)) == (
            expected_count,
            47,
        )


def test_stream_ingests_landing_folder(spark, run, landing, output):
    run(f"stream file_ingest --input {landing} --output {output} --files-per-batch 1")
    assert Table(spark, f"{output}/raw_lines").read().count() == 11


def test_train_then_score(spark, run, data, output):
    input_options = f"--input {data}/order_lines.parquet --format parquet"
    for subcommand in ("train", "score"):
        run(f"{subcommand} customer_spend {input_options} --output {output}")
    assert Table(spark, f"{output}/customer_spend/scores").read().count() == 5


def test_query(run, data):
    assert "2020-05-01" in run(f"query snapshot_date --data {data}")

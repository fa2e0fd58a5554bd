"""Retail order analytics on Spark."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import ingest, publish, refresh
from tillroll.jobs.line_table import LineTable
from tillroll.models import clusters, customer_outlook, profitability, projections
from tillroll.models.training import load_model
from tillroll.operators import cleaning, extract, rfm
from tillroll.plans.parallelism import memoize
from tillroll.queries.catalog import all_queries
from tillroll.schema import LINE_CHANGE_SCHEMA, RAW_LINE_SCHEMA
from tillroll.session import get_session
from tillroll.sinks import versions
from tillroll.sinks.csv import read_csv, write_csv
from tillroll.sinks.database import get_session_database
from tillroll.sinks.tables import Table
from tillroll.sources import csv_files, parquet
from tillroll.streaming import changes, files, lines

_ENCODINGS = (csv_files.ENCODING, "UTF-8")
_REFRESHES = {
    "monthly_features": refresh.refresh_monthly_features,
    "customer_rfm": refresh.refresh_customer_rfm,
    "order_totals": refresh.refresh_order_totals,
    "dashboard": refresh.refresh_dashboard_table,
}
_LINE_STREAMS = {
    "clean_orders": lines.stream_clean_orders,
    "monthly_totals": lines.stream_monthly_totals,
    "customer_metrics": lines.stream_customer_metrics,
    "cohort_counts": lines.stream_cohort_counts,
}
_OTHER_STREAMS = ("file_ingest", "feed_lateness", "order_totals", "segment_sales")
_TRAINERS = {
    "repeat_purchase": customer_outlook.backtest_repeat_purchase,
    "customer_spend": customer_outlook.backtest_spend,
    "loss_lines": profitability.backtest_loss_lines,
    "sales_forecast": projections.sales_forecast,
    "rfm_clusters": lambda cleaned: clusters.rfm_clusters(
        rfm.customer_metrics(cleaned, rfm.CUSTOMER_ID_KEYS)
    ),
}
_CUSTOMER_SCORERS = {
    "repeat_purchase": (
        customer_outlook.score_repeat_purchase,
        customer_outlook.HALF_YEAR,
    ),
    "customer_spend": (customer_outlook.score_spend, customer_outlook.YEAR),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(arguments)
    args.command(get_session(args.local), args)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Clean the input into the table OUTPUT/order_lines."""
    print(f"{_load_analysis(spark, args).lines.count():,} cleaned lines")


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Run the publishing stages, and print their reports."""
    analysis = _load_analysis(spark, args)
    options = args.stages, args.run_id, args.desktop, args.database, not args.plain
    for name in publish.run_stages(analysis, args.output, *options):
        print(f"{name}: {versions.current_folder(spark, f'{args.output}/{name}').path}")
        if name.startswith("reports/"):
            read_csv(spark, f"{args.output}/{name}").show(30, truncate=False)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write all lines in date order, or the extract for one customer in ten, as CSV."""
    analysis = _load_analysis(spark, args)
    rows = (
        analysis.lines
        if args.name == "lines"
        else extract.customer_sample(analysis.dashboard())
    )
    path = f"{args.output}/{args.name}_export"
    print(write_csv(rows, path, cleaning.date_sort_columns(rows), args.single_file))


def _load_database(spark: SparkSession, args: Namespace) -> None:
    """Replace the extract in the database named by spark.tillroll.database.url."""
    get_session_database(spark).replace_table(
        _load_analysis(spark, args).dashboard(), args.table
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge changes into a table of lines, and bring the tables built on it up to date."""
    source = LineTable(spark, args.lines)
    if args.changes:
        source.merge(spark.read.parquet(args.changes))
    for name in args.tables:
        path = f"{args.output}/{name}_table"
        result = _REFRESHES[name](source, path)
        if "refresh_status" in result.columns:
            result.groupBy("refresh_status").count().toDF(name, "rows").show()
        if name == "dashboard" and args.view:
            Table(spark, path).point_view(args.view)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from a folder of arriving files, lines or changes."""
    source = args.input
    per_batch = args.files_per_batch
    sink = (args.output, args.every)
    if args.name == "file_ingest":
        landed = csv_files.stream_landing_folder(spark, source, per_batch)
        running = files.stream_file_ingest(landed, *sink)
    elif args.name in _LINE_STREAMS:
        raw = parquet.stream_parquet(spark, source, RAW_LINE_SCHEMA, per_batch)
        running = _LINE_STREAMS[args.name](raw, *sink)
    else:
        feed = parquet.stream_parquet(spark, source, LINE_CHANGE_SCHEMA, per_batch)
        if args.name == "feed_lateness":
            running = changes.stream_feed_lateness(feed, *sink)
        elif not args.lines:
            raise SystemExit(f"The stream {args.name} needs --lines")
        elif args.name == "order_totals":
            running = changes.stream_order_totals(
                feed, LineTable(spark, args.lines), *sink
            )
        else:
            scores = rfm.customer_rfm(
                LineTable(spark, args.lines).read(), rfm.CUSTOMER_ID_KEYS
            )
            running = changes.stream_segment_sales(feed, scores, *sink)
    running.result().show()


def _train(spark: SparkSession, args: Namespace) -> None:
    """Fit a model, and save it with its report in OUTPUT/NAME."""
    _TRAINERS[args.name](_load_analysis(spark, args).lines).save(
        f"{args.output}/{args.name}"
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Apply the model saved in OUTPUT/NAME to the input, into the table OUTPUT/NAME/scores."""
    folder = f"{args.output}/{args.name}"
    model = load_model(spark, folder)
    cleaned = _load_analysis(spark, args).lines
    if args.name in _CUSTOMER_SCORERS:
        score, horizon = _CUSTOMER_SCORERS[args.name]
        scores = score(
            model, customer_outlook.build_customer_snapshots(cleaned, horizon=horizon)
        )
    else:
        scores = profitability.score_loss_lines(model, cleaned)
    Table(spark, f"{folder}/scores").replace(scores)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        print(write_csv(result, args.output))
    else:
        result.show()


def _versions(spark: SparkSession, args: Namespace) -> None:
    """Print an output's current folder, and the superseded ones that may be expired."""
    print("current", versions.current_folder(spark, args.path).path)
    for folder in versions.superseded_folders(spark, args.path):
        print("superseded", folder)


def _read_raw_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.format == "deliveries":
        return ingest.read_orders_csv(
            csv_files.read_landing_folder(spark, args.input), args.output
        )
    if args.format == "csv":
        return ingest.read_large_export(spark, args.input, args.output, args.encoding)
    return spark.read.parquet(args.input)


def _load_analysis(spark: SparkSession, args: Namespace) -> publish.Analysis:
    """The stored cleaned lines, which are ingested first unless the input is such a table."""
    keys = rfm.CUSTOMER_ID_KEYS if args.by_id else rfm.CUSTOMER_NAME_KEYS
    if args.format == "lines":
        return publish.Analysis(LineTable(spark, args.input).read(), customer_keys=keys)
    raw = memoize(lambda: _read_raw_lines(spark, args))
    lines = ingest.store_lines(spark, raw, args.output, args.run_id)
    return publish.Analysis(lines.read(), raw, keys)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.set_defaults(by_id=False)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *parents: argparse.ArgumentParser) -> Callable:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(command=run)
        return sub.add_argument

    paths, source, customers = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    paths.add_argument("--input", required=True)
    paths.add_argument("--output", required=True)
    source.add_argument(
        "--format",
        choices=("csv", "deliveries", "parquet", "lines"),
        default="csv",
        help="CSV files of any size, a folder of small ones that may be rejected, raw Parquet, "
        "or a table of lines that was ingested before",
    )
    source.add_argument(
        "--encoding", choices=_ENCODINGS, default=_ENCODINGS[0], help="of --format csv"
    )
    source.add_argument(
        "--run-id", help="repeat it to skip what a stopped run had finished"
    )
    customers.add_argument(
        "--by-id", action="store_true", help="score customers by id alone"
    )

    command(_ingest, paths, source)

    option = command(_publish, paths, source, customers)
    option("--stages", nargs="+", choices=publish.STAGES, default=list(publish.STAGES))
    option(
        "--desktop",
        action="store_true",
        help="one sorted file a table, with titled headings",
    )
    option(
        "--plain",
        action="store_true",
        help="do not gzip the two tables with a row per line",
    )
    option(
        "--database",
        help="a catalog database in which each table has a view of its name",
    )

    option = command(_export, paths, source, customers)
    option("name", choices=("lines", "sample"))
    option("--single-file", action="store_true")

    option = command(_load_database, paths, source, customers)
    option("--table", default="dashboard_data")

    option = command(_refresh)
    option("--lines", required=True, help="the ingested table of lines")
    option("--changes", help="Parquet change feed to merge first")
    option("--output", required=True)
    option("--tables", nargs="+", choices=_REFRESHES, default=list(_REFRESHES))
    option("--view", help="a catalog view to point at the refreshed dashboard table")

    option = command(_stream, paths)
    option("name", choices=(*_LINE_STREAMS, *_OTHER_STREAMS))
    option("--lines", help="the ingested table of lines")
    option("--every", help="keep running at an interval such as '1 minute'")
    option("--files-per-batch", type=int)

    option = command(_train, paths, source)
    option("name", choices=_TRAINERS)

    option = command(_score, paths, source)
    option("name", choices=(*_CUSTOMER_SCORERS, "loss_lines"))

    option = command(_query)
    option(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    option("--data", required=True)
    option("--output", help="write the result as CSV instead of showing its first rows")

    option = command(_versions)
    option("path")
    return parser

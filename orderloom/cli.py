"""Command-line interface. Run with ``python -m orderloom <command>`` or via ``spark-submit``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.config import PAGE_SIZE
from orderloom.operators.cleaning import Cleaning, DataQualityError
from orderloom.plans import report
from orderloom.plans.consolidation import Delivery, consolidate
from orderloom.plans.fraud_scoring import FraudScorer
from orderloom.plans.incremental_summary import IncrementalSummary
from orderloom.plans.loading import CsvLoader, JsonLoader
from orderloom.plans.order_tables import CurrentOrders, OrderArchive
from orderloom.plans.pages import read_report_page
from orderloom.plans.quality_gate import QualityGate
from orderloom.queries.catalog import QUERIES
from orderloom.schema import MissingColumnsError
from orderloom.session import cluster_session, local_session
from orderloom.sources.csv_lines import read_lines
from orderloom.sources.outputs import save_table
from orderloom.sources.report_store import SECTION_SCHEMAS, Report
from orderloom.sources.tables import ORDER_FORMATS, read_orders
from orderloom.streaming import messages, orders
from orderloom.streaming.feed import FILES_PER_BATCH, read_feed
from orderloom.streaming.net_sales import NetSalesStream

_HISTORY_STREAMS = {
    "clean": orders.CleanOrderStream,
    "alerts": orders.FraudAlertStream,
    "hourly": orders.HourlyRevenueStream,
    "restock": orders.RestockStream,
    "net": NetSalesStream,
}
_MESSAGE_STREAMS = {
    "latest": messages.LatestOrderStream,
    "quality": messages.QualityMonitorStream,
}


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Clean raw orders and save the summary CSV, chart tables, map layers and JSON report."""
    outputs = report.build_report(
        spark,
        options.orders,
        options.output,
        coords_path=options.coords,
        file_format=options.format,
        strict=options.strict,
        min_removed=options.min_removed,
        pages=not options.no_pages,
    )
    return report.control_totals(outputs)


def _read_report_section(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Read one section of a published report."""
    section = Report(spark, options.report).section(options.name)
    return section.orderBy(section.columns)


def _read_orders_page(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Read one page of a published report's orders."""
    return read_report_page(
        Report(spark, options.report), options.limit, options.offset
    ).orderBy("position")


def _explain_flagged_orders(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    """List a published report's flagged orders with the metrics that triggered each flag."""
    return report.explain_flags(Report(spark, options.report)).orderBy(
        "deviations", ascending=False
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train a fraud model on raw orders and their reviews, and save it."""
    history = Cleaning(read_orders(spark, options.orders))
    FraudScorer.fit(history, spark.read.parquet(options.reviews)).save(
        spark, options.model
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score raw orders with a saved fraud model and save the results."""
    scored_orders = FraudScorer.load(spark, options.model).score(
        read_orders(spark, options.orders)
    )
    return save_table(scored_orders, options.output, "scored_orders")


def _consolidate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Clean and consolidate order tables, CSV files and JSON messages into one table."""
    deliveries = {
        path: Delivery.of_table(read_orders(spark, path)) for path in options.tables
    }
    deliveries |= {
        path: Delivery.of_csv(read_lines(spark, path)) for path in options.csv
    }
    deliveries |= {
        path: Delivery.of_json(spark.read.parquet(path)) for path in options.json
    }
    return consolidate(deliveries, options.output)


def _load_csv(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load new CSV files into a raw order table, mapping columns by each file's header."""
    loader = CsvLoader(spark, options.table)
    loader.load(read_lines(spark, options.files))
    return loader.files()


def _load_json(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load new JSON messages from a Parquet table into an order table."""
    loader = JsonLoader(spark, options.table)
    loader.load(spark.read.parquet(options.messages))
    return loader.outcomes().groupBy("status").count()


def _append(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append new rows from the feed to an order archive."""
    archive = OrderArchive(spark, options.table)
    if options.history:
        archive.initialize(read_orders(spark, options.history))
    archive.append(spark.read.parquet(options.feed))


def _upsert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert the feed into a table of current orders, keeping the latest message per order."""
    current_orders = CurrentOrders(spark, options.table)
    if options.history:
        current_orders.initialize(read_orders(spark, options.history))
    current_orders.merge(spark.read.parquet(options.feed))


def _run_quality_gate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish the feed's daily batches that pass price validation and quarantine the rest."""
    gate = QualityGate(spark, options.table)
    gate.run(spark.read.parquet(options.feed))
    return gate.status().orderBy("batch_date")


def _summarize(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add a named batch of raw orders to an incremental product summary."""
    summary = IncrementalSummary(spark, options.table)
    summary.add_batch(options.batch, read_orders(spark, options.orders))
    return summary.summary()


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job over a feed folder."""
    if options.job in _MESSAGE_STREAMS:
        job = _MESSAGE_STREAMS[options.job](spark, options.output)
    else:
        history = read_orders(spark, options.history)
        job = _HISTORY_STREAMS[options.job](spark, options.output, history)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job.start(
        read_feed(spark, options.feed, options.files_per_batch), **trigger
    ).awaitTermination()
    return job.result()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a predefined query against the shop tables in a folder."""
    return QUERIES[options.name](spark, options.data)


def _parse_count(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError(
            f"expected a whole number of 0 or more, got {text!r}"
        )
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Order analytics on Spark."
    )
    parser.add_argument(
        "--local", type=_parse_count, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--show", type=_parse_count, default=50, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result to a new folder"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("queries", help="List the ready-made queries.")

    def add_command(name: str, handler, *path_args: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    report_parser = add_command("report", _report, "orders", "output")
    report_parser.add_argument("--format", choices=ORDER_FORMATS, default="parquet")
    report_parser.add_argument("--coords", help="Parquet table of region, lat, lon")
    report_parser.add_argument(
        "--strict", action="store_true", help="save nothing if a check fails"
    )
    report_parser.add_argument(
        "--min-removed", type=_parse_count, default=0, help="removals the checks expect"
    )
    report_parser.add_argument(
        "--no-pages", action="store_true", help="skip the sort that serving pages needs"
    )

    add_command("section", _read_report_section, "report").add_argument(
        "name", choices=SECTION_SCHEMAS
    )
    page_parser = add_command("page", _read_orders_page, "report")
    page_parser.add_argument("--limit", type=_parse_count, default=PAGE_SIZE)
    page_parser.add_argument("--offset", type=_parse_count, default=0)

    add_command("explain", _explain_flagged_orders, "report")
    add_command("train", _train, "orders", "reviews", "model")
    add_command("score", _score, "model", "orders", "output")

    consolidate_parser = add_command("consolidate", _consolidate, "output")
    consolidate_parser.add_argument("tables", nargs="+", help="Parquet order tables")
    consolidate_parser.add_argument(
        "--csv", action="append", default=[], help="a folder of CSV files"
    )
    consolidate_parser.add_argument(
        "--json", action="append", default=[], help="a Parquet table of JSON messages"
    )
    add_command("load-csv", _load_csv, "files", "table")
    add_command("load-json", _load_json, "messages", "table")
    for name, handler in (("append", _append), ("upsert", _upsert)):
        merge_parser = add_command(name, handler, "feed", "table")
        merge_parser.add_argument(
            "--history", help="raw orders to start a new table with"
        )
    add_command("gate", _run_quality_gate, "feed", "table")
    add_command("summarize", _summarize, "orders", "table", "batch")

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=[*_HISTORY_STREAMS, *_MESSAGE_STREAMS])
    stream_parser.add_argument("feed")
    stream_parser.add_argument("output")
    stream_parser.add_argument(
        "--history", help="raw orders to take medians and the threshold from"
    )
    stream_parser.add_argument(
        "--every", help='keep running, with a batch every e.g. "1 minute"'
    )
    stream_parser.add_argument(
        "--files-per-batch", type=_parse_count, default=FILES_PER_BATCH
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    if (
        options.command == "stream"
        and options.job in _HISTORY_STREAMS
        and not options.history
    ):
        parser.error(f"the stream {options.job!r} needs --history")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    spark = local_session(options.local) if options.local else cluster_session()
    try:
        result = options.handler(spark, options)
    except (DataQualityError, MissingColumnsError, FileNotFoundError) as exc:
        print(f"orderloom: {exc}", file=sys.stderr)
        return 1
    if result is not None and options.save:
        result.write.parquet(options.save)
    elif result is not None:
        result.show(
            options.limit if options.command == "page" else options.show, truncate=False
        )
    return 0

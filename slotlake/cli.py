"""Command-line interface to the warehouse, for ``python -m slotlake`` and ``spark-submit``."""

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from slotlake.models.catalog import CATALOG, build_order
from slotlake.models.model import refresh
from slotlake.operators.intervals import merge_overlapping_ranges
from slotlake.plans.backfill import backfill
from slotlake.plans.build import stored_sizes, warehouse_build
from slotlake.plans.late_rows import repair
from slotlake.plans.load import load
from slotlake.quality.acceptance import AcceptanceFailure, run_acceptance_checks
from slotlake.quality.assertions import PASSED, load_assertions, run_assertions
from slotlake.serving.listing import Request
from slotlake.serving.lookups import lookup_slots
from slotlake.serving.requests import open_listing
from slotlake.session import create_session
from slotlake.sources.export import SIGHTING_TABLES, export_source_range
from slotlake.sources.feeds import TABLE_BY_FEED
from slotlake.sources.ingest import ingest_sources
from slotlake.sources.reader import Sources
from slotlake.sources.single_feed import add_feed_files
from slotlake.storage.warehouse import Warehouse
from slotlake.streaming.forward_fill import warehouse_forward_fill
from slotlake.streaming.runner import StreamOptions

Arguments = argparse.Namespace


def run_build(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the tables incrementally, computing only what is incomplete or has new input."""
    options = {
        name: getattr(args, name)
        for name in ("tables", "range_days", "redo", "ingested")
    }
    return warehouse_build(spark, args.sources, args.warehouse, **options)


def run_load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Idempotently ingest a delivery of raw files and update the tables from the stored sources."""
    delivery = Sources(spark, args.sources)
    warehouse = Warehouse(spark, args.warehouse)
    return load(delivery, warehouse, args.name, build_order(args.tables))


def run_repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Recompute the ranges affected by late-arriving data and count the changed rows."""
    sources = Sources(spark, args.sources)
    warehouse = Warehouse(spark, args.warehouse)
    return repair(sources, warehouse, build_order(args.tables))


def run_slots(spark: SparkSession, args: Arguments) -> DataFrame:
    """Look up the given slots in the stored tables."""
    return lookup_slots(
        spark, args.sources, args.warehouse, network=args.network, slots=args.slots
    )


def run_forward_fill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update the tables from new source files, once or continuously."""
    stream_options = StreamOptions(every=args.every, max_files=args.max_files)
    options = {"tables": args.tables, "snapshot_seconds": args.snapshot_seconds}
    return warehouse_forward_fill(
        spark, args.sources, args.warehouse, stream_options, **options
    )


def run_refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Recompute a range of one table from the raw feeds."""
    model = CATALOG[args.table]
    scope = {"start": args.start, "end": args.end, "networks": args.networks}
    refresh(model, spark, args.sources, warehouse_dir=args.warehouse, **scope)
    return stored_sizes(Warehouse(spark, args.warehouse), [model])


def run_backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill one table, newest range first, and report the ranges recorded in the ledger."""
    sources = Sources(spark, args.sources)
    warehouse = Warehouse(spark, args.warehouse)
    limits = {"range_size": args.range_size, "max_ranges": args.max_ranges}
    backfill(CATALOG[args.table], sources, warehouse, **limits)
    return merge_overlapping_ranges(
        warehouse.ledger.read().filter(f"table_name = '{args.table}'")
    )


def run_ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append the raw files to the warehouse's source tables."""
    return ingest_sources(
        spark, args.sources, warehouse_dir=args.warehouse, network=args.network
    )


def run_add_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add single-feed files that use the feed's native column names to a source folder."""
    added_df = add_feed_files(
        Sources(spark, args.sources), args.feed, args.files, args.network
    )
    return added_df.groupBy("meta_network_name", "feed").count()


def run_export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export a range of one network's source rows, one dataset per feed."""
    options = {
        name: getattr(args, name)
        for name in ("tables", "network", "column", "start", "end")
    }
    exported_df = export_source_range(
        spark, args.sources, output_dir=args.output, **options
    )
    return (
        exported_df.groupBy("table_name", "feed")
        .sum("row_count")
        .toDF("table", "feed", "rows")
    )


def run_list(spark: SparkSession, args: Arguments) -> DataFrame:
    """Print one page of a stored table or of the ledger."""
    listing = open_listing(args.table, Warehouse(spark, args.warehouse))
    return listing.pages(Request.from_dict(args.request))


def run_check(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the assertions in a JSON or YAML file against the stored tables and the ledger."""
    warehouse = Warehouse(spark, args.warehouse)
    stores = {name: warehouse.store(model.table) for name, model in CATALOG.items()}
    tables = {
        name: store.read()
        for name, store in stores.items()
        if store.dataset.folder.exists()
    }
    tables["progress_ledger"] = warehouse.ledger.read()
    return run_assertions(spark, tables, load_assertions(args.assertions))


def run_accept(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the sources, build five tables and validate their row counts."""
    return run_acceptance_checks(spark, args.sources, warehouse_dir=args.warehouse)


def parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(prog="slotlake", description=__doc__)
    subparsers = root.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, *dir_options: str) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for option in dir_options:
            sub.add_argument(f"--{option}", required=True, metavar="DIR")
        return sub

    def add_table_argument(sub: argparse.ArgumentParser, name: str, **kwargs) -> None:
        sub.add_argument(name, choices=sorted(CATALOG), metavar="TABLE", **kwargs)

    sub = add_command("build", run_build, "sources", "warehouse")
    add_table_argument(
        sub, "--tables", nargs="+", help="only these and what they depend on"
    )
    sub.add_argument(
        "--range-days", type=int, help="record progress after this much slot time"
    )
    sub.add_argument("--redo", action="store_true", help="build even what is finished")
    sub.add_argument(
        "--ingested", action="store_true", help="read the feeds that were ingested"
    )

    sub = add_command("load", run_load, "sources", "warehouse")
    sub.add_argument("name", help="names the delivery, such as 2025-01-31")
    add_table_argument(
        sub, "--tables", nargs="+", help="only these and what they depend on"
    )

    sub = add_command("repair", run_repair, "sources", "warehouse")
    add_table_argument(
        sub, "--tables", nargs="+", help="only these and what they depend on"
    )

    sub = add_command("slots", run_slots, "sources", "warehouse")
    sub.add_argument("slots", nargs="+", type=int)
    sub.add_argument("--network")

    sub = add_command("forward-fill", run_forward_fill, "sources", "warehouse")
    add_table_argument(
        sub, "--tables", nargs="+", help="only these and what they depend on"
    )
    sub.add_argument(
        "--every", help='keep running, with a batch every "30 seconds" or so'
    )
    sub.add_argument("--max-files", type=int, help="source files per batch")
    sub.add_argument(
        "--snapshot-seconds", type=int, help="least time between snapshots"
    )

    sub = add_command("refresh", run_refresh, "sources", "warehouse")
    add_table_argument(sub, "table")
    sub.add_argument(
        "--start", help="a UTC time, Unix second or block number; included"
    )
    sub.add_argument("--end", help="as --start; included")
    sub.add_argument("--networks", nargs="+")

    sub = add_command("backfill", run_backfill, "sources", "warehouse")
    add_table_argument(sub, "table")
    sub.add_argument("--range-size", type=int, help="seconds or blocks per range")
    sub.add_argument("--max-ranges", type=int, help="stop after this many ranges")

    sub = add_command("ingest", run_ingest, "sources", "warehouse")
    sub.add_argument("--network", help="relabel all rows to this network")

    sub = add_command("add-feed", run_add_feed, "sources")
    sub.add_argument("feed", choices=sorted(TABLE_BY_FEED), metavar="FEED")
    sub.add_argument("files", nargs="+")
    sub.add_argument("--network", help="relabel all rows to this network")

    sub = add_command("export", run_export, "sources", "output")
    sub.add_argument("--network", required=True)
    sub.add_argument("--tables", nargs="+", default=SIGHTING_TABLES)
    sub.add_argument("--column", default="slot_start_date_time")
    sub.add_argument("--start")
    sub.add_argument("--end")

    sub = add_command("list", run_list, "warehouse")
    sub.add_argument("table")
    sub.add_argument(
        "request", type=json.loads, help="JSON: filters, order_by, page_size, offset"
    )

    add_command("check", run_check, "warehouse").add_argument("assertions", type=Path)
    add_command("accept", run_accept, "sources", "warehouse")
    return root


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its report as JSON lines.

    The exit status is 1 if a check did not pass, and 2 if the request or the input is invalid.
    """
    args = parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("slotlake").setLevel(logging.INFO)
    try:
        report = args.run(SparkSession.getActiveSession() or create_session(), args)
    except AcceptanceFailure as failure:
        report = failure.report
    except ValueError as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    # Safe to collect: a report has one row per table, feed or assertion, or is a single page.
    rows = report.selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false'))"
    ).collect()
    for (row,) in rows:
        print(row)
    is_check = args.command in ("check", "accept")
    return int(is_check and any(json.loads(row)["status"] != PASSED for (row,) in rows))

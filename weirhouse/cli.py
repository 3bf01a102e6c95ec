"""The command line: one command for each step from the source database to the reports."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from weirhouse.errors import MissingInputError, WeirhouseError
from weirhouse.gold.window import PRESETS, WindowRequest
from weirhouse.ingest.bronze import drain_landing
from weirhouse.ingest.bronze_tables import bronze_tables
from weirhouse.ingest.extract import extract_schemas, extract_tables
from weirhouse.ingest.landing import SOURCE_SYSTEMS, land_files
from weirhouse.ingest.orders import split_by_channel
from weirhouse.ingest.staging import read_staged_exports
from weirhouse.invoicing.staged import invoices_from_staging
from weirhouse.model import checks
from weirhouse.model.publish import published_window
from weirhouse.model.schema import MODEL, widen_model
from weirhouse.plans import builds
from weirhouse.quality import exports, reconcile
from weirhouse.quality.columns import audit_columns
from weirhouse.quality.products import identity_groups
from weirhouse.reports import cross_fact, revenue, sentiment, stock, trends
from weirhouse.reports.standings import standings
from weirhouse.session import build_session
from weirhouse.sources.files import read_files
from weirhouse.sources.jdbc import Database
from weirhouse.sources.lake import Lake
from weirhouse.sources.raw import raw_tables
from weirhouse.sources.tables import CatalogSchema, Tables
from weirhouse.warehouse import verify
from weirhouse.warehouse.database import load_database
from weirhouse.warehouse.store import Warehouse, as_of_batch

log = logging.getLogger(__name__)

CATALOG_PREFIX = "catalog:"

Command = Callable[[SparkSession, argparse.Namespace], None]

REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "revenue_vs_sentiment": cross_fact.revenue_vs_sentiment,
    "category_quadrants": cross_fact.category_quadrants,
    "category_reach": cross_fact.category_reach,
    "product_scorecard": cross_fact.product_scorecard,
    "revenue_by_product": revenue.revenue_by_product,
    "revenue_by_channel": revenue.revenue_by_channel,
    "revenue_by_territory": revenue.revenue_by_territory,
    "product_margin": revenue.product_margin,
    "order_value_quantiles": revenue.order_value_quantiles,
    "pain_points_by_aspect": sentiment.pain_points_by_aspect,
    "negative_sentiment_spikes": sentiment.negative_sentiment_spikes,
    "stock_by_location": stock.stock_by_location,
    "inventory_turnover": stock.inventory_turnover,
    "daily_revenue_and_sentiment": trends.daily_revenue_and_sentiment,
    "batch_growth_by_category": trends.batch_growth_by_category,
    "standings": standings,
    "batches": verify.batches,
    "rows_by_batch": verify.rows_by_batch,
    "control_totals": verify.control_totals,
}

# Maps each audit name to its lake layer and audit function.
AUDITS: dict[str, tuple[str, Callable[[Tables], DataFrame]]] = {
    "duplicate_keys": ("bronze", exports.duplicate_keys),
    "unreadable_cells": ("bronze", exports.unreadable_cells),
    "column_profile": ("bronze", exports.column_profile),
    "channel_coverage": ("silver", reconcile.channel_coverage),
    "invoice_reconciliation": ("silver", reconcile.invoice_reconciliation),
    "product_identity_groups": (
        "silver",
        lambda silver: identity_groups(silver["product"]),
    ),
    "column_audit": ("gold", audit_columns),
    "key_checks": ("gold", checks.key_checks),
    "unknown_members": ("gold", checks.unknown_members),
    "type_fit": ("gold", checks.type_fit),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if the job rejected its input or failed, else 0."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.run in (_build, _run)
        and args.window != "custom"
        and (args.start or args.end)
    ):
        parser.error("--start and --end need --window custom")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("weirhouse").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except WeirhouseError as error:
        log.error("%s", error)
        return 1
    return 0


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export source tables as CSV into a staging folder."""
    export_dir = f"{args.staging}/exports"
    if args.schemas or any("." in name for name in args.tables or ()):
        table_args = (name.partition("=") for name in args.tables or ())
        folders = {
            name: folder or name.rpartition(".")[2] for name, _, folder in table_args
        }
        extract_schemas(
            partial(_open_source_tables, spark, args.source),
            export_dir,
            args.schemas,
            folders,
        )
    else:
        extract_tables(_open_source_tables(spark, args.source), export_dir, args.tables)


def _split(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split the source's orders and their related rows into online and offline CSV."""
    raw = (
        read_staged_exports(spark, f"{args.source}/exports")
        if args.staged
        else _open_source_tables(spark, args.source)
    )
    split_by_channel(raw, args.target)


def _invoices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split the newest staged exports by channel and assemble the offline invoices."""
    invoices_from_staging(spark, f"{args.staging}/exports", args.target)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy new staged files into the landing zone."""
    land_files(read_files(spark, args.staging), args.landing, args.only, in_parts=True)


def _ingest_bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move the landed files into the lake's bronze layer."""
    drain_landing(spark, args.landing, Lake(spark, args.lake).bronze_dir, in_parts=True)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract, land, build and load in one go."""
    if _is_jdbc_url(args.warehouse):
        raise MissingInputError(
            "'run' needs a warehouse folder; load a database with 'load'"
        )
    lake = Lake(spark, args.lake)
    warehouse = Warehouse(spark, args.warehouse)
    builds.extract_and_load(
        _open_source_tables(spark, args.source),
        args.staging,
        args.landing,
        lake,
        warehouse,
        _build_window_request(args),
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build silver, gold and the model, or one branch, from bronze or from raw Parquet tables."""
    lake = Lake(spark, args.lake)
    request = _build_window_request(args)
    if args.landing:
        _ingest_bronze(spark, args)
    raw = (
        raw_tables(spark, args.raw)
        if args.raw
        else bronze_tables(spark, lake.bronze_dir, args.one_line)
    )
    branches = {
        "all": lambda: builds.build_from_raw(raw, lake, request),
        "document": lambda: builds.build_document_branch(raw, lake),
        "social": lambda: builds.build_social_branch(raw, lake),
        "sales": lambda: builds.build_sales_branch(raw, lake, request),
        "inventory": lambda: builds.build_inventory_branch(raw, lake, request),
    }
    branches[args.branch]()


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the lake's model as the next batch, under the window that it was built with."""
    model = Lake(spark, args.lake).model
    window = published_window(model)
    if _is_jdbc_url(args.warehouse):
        specs = widen_model() if args.roomy else MODEL
        load_database(
            Database(spark, args.warehouse), model, window, args.full_refresh, specs
        )
    else:
        Warehouse(spark, args.warehouse).load(model, window, args.full_refresh)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first rows of a report on the warehouse, or write all of it as Parquet."""
    location = args.warehouse
    tables = (
        Database(spark, location)
        if _is_jdbc_url(location)
        else _require_loaded_warehouse(spark, location).read()
    )
    _show_or_write(REPORTS[args.name](as_of_batch(tables, args.batch)), args)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first rows of an audit of the lake, or write all of it as Parquet."""
    lake, (layer, audit) = Lake(spark, args.lake), AUDITS[args.name]
    layers = {
        "bronze": bronze_tables(spark, lake.bronze_dir),
        "silver": lake.silver,
        "gold": lake.gold,
    }
    _show_or_write(audit(layers[layer]), args)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the folders that many batches have left, and list those that no reader needs any more."""
    tables = _require_loaded_warehouse(spark, args.warehouse).tables
    tables.compact()
    print(*tables.unreferenced_folders(), sep="\n")


def _require_loaded_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Open the warehouse, raising if it has no batches so a mistyped path is not read as empty tables."""
    warehouse = Warehouse(spark, root)
    if not warehouse.read().number:
        raise MissingInputError(f"no batch has been loaded into {root}")
    return warehouse


def _show_or_write(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _is_jdbc_url(location: str) -> bool:
    return location.startswith("jdbc:")


def _open_source_tables(spark: SparkSession, location: str, schema: str = "") -> Tables:
    """Open the tables in a source schema. For Parquet sources, each schema is a subfolder."""
    if _is_jdbc_url(location):
        return Database(spark, location, schema=schema or None)
    if location == CATALOG_PREFIX:
        return CatalogSchema(spark, schema or spark.catalog.currentDatabase())
    return raw_tables(spark, f"{location}/{schema}")


def _build_window_request(args: argparse.Namespace) -> WindowRequest:
    return WindowRequest(args.window, args.as_of, args.start, args.end)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="weirhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    positional_help = {
        "source": f"a JDBC URL, a folder of Parquet tables, or '{CATALOG_PREFIX}' for the session's catalog",
        "staging": "the folder that holds exports/, social/ and documents/",
        "landing": "the landing zone",
        "lake": "the root folder of the lake",
        "warehouse": "the root folder of the warehouse, or a JDBC URL",
        "target": "the folder to write to",
    }

    def add_command(
        name: str, handler: Command, *positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in positional:
            subparser.add_argument(arg_name, help=positional_help[arg_name])
        return subparser

    extract = add_command("extract", _extract, "source", "staging")
    extract.add_argument(
        "--schemas",
        nargs="+",
        default=[],
        help="export every base table of these schemas",
    )
    extract.add_argument(
        "--tables", nargs="+", help="TABLE or SCHEMA.TABLE[=FOLDER]; default: all"
    )
    split = add_command("split", _split, "source", "target")
    split.add_argument(
        "--staged",
        action="store_true",
        help="the source is a staging folder of CSV exports",
    )
    add_command("invoices", _invoices, "staging").add_argument(
        "--target", help="default: beside the exports"
    )
    land = add_command("land", _land, "staging", "landing")
    land.add_argument(
        "--only", nargs="+", choices=list(SOURCE_SYSTEMS), default=list(SOURCE_SYSTEMS)
    )
    add_command("drain", _ingest_bronze, "landing", "lake")

    build = add_command("build", _build, "lake")
    source_group = build.add_mutually_exclusive_group()
    source_group.add_argument("--landing", help="drain this landing zone first")
    source_group.add_argument(
        "--raw", help="read this folder of Parquet tables instead of bronze"
    )
    build.add_argument(
        "--branch",
        choices=["all", "document", "social", "sales", "inventory"],
        default="all",
    )
    build.add_argument(
        "--one-line",
        nargs="+",
        default=[],
        metavar="TABLE",
        help="exports whose cells are one line",
    )
    for command_parser in (
        build,
        add_command("run", _run, "source", "staging", "landing", "lake", "warehouse"),
    ):
        command_parser.add_argument("--window", choices=PRESETS, default="full")
        for date_option in ("--as-of", "--start", "--end"):
            command_parser.add_argument(
                date_option, type=date.fromisoformat, metavar="YYYY-MM-DD"
            )

    load = add_command("load", _load, "lake", "warehouse")
    load.add_argument(
        "--full-refresh",
        action="store_true",
        help="discard the warehouse and load as batch 1",
    )
    load.add_argument(
        "--roomy",
        action="store_true",
        help="create database columns far wider than declared",
    )

    add_command("compact", _compact).add_argument(
        "warehouse", help="the root folder of the warehouse"
    )

    report = add_command("report", _report, "warehouse")
    audit = add_command("audit", _audit, "lake")
    report.add_argument(
        "--batch",
        type=int,
        help="show the report as it stood after this batch; default: the last",
    )
    for query_parser, names in ((report, REPORTS), (audit, AUDITS)):
        query_parser.add_argument("name", choices=list(names))
        query_parser.add_argument(
            "--rows", type=int, default=50, help="how many rows to show"
        )
        query_parser.add_argument(
            "--output", help="a new folder to write the whole result to"
        )
    return parser

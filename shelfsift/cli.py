"""The command line, for ``python -m shelfsift`` and ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfsift.operators.catalog import FULL_MODE, PARTS_BY_MODE
from shelfsift.operators.cleaning import IMAGE_DIRECTORY
from shelfsift.plans.callbacks import run_callbacks
from shelfsift.plans.captures import load_cache
from shelfsift.plans.crawl import run_crawl
from shelfsift.plans.database import SqlCatalog
from shelfsift.plans.images import write_file_inventory
from shelfsift.plans.listings import run_one_listing, run_url_list
from shelfsift.plans.nights import apply_nightly_runs
from shelfsift.queries import all_queries
from shelfsift.session import session_builder, temporary_scratch
from shelfsift.shops import SHOPS
from shelfsift.sinks.database import Database
from shelfsift.sinks.warehouse import Warehouse
from shelfsift.sources.cached_files import responses_in
from shelfsift.sources.captures import CaptureStore
from shelfsift.sources.tables import read_responses, read_table
from shelfsift.streaming.landing import read_landing_stream
from shelfsift.streaming.nightly import NightlyRefresh

_MAX_DISPLAY_ROWS = 50


def _load_responses(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.captures:
        return CaptureStore(spark, args.captures).responses()
    if args.from_cached_files:
        return responses_in(Warehouse(spark, args.output)["cached_files"].read())
    return read_responses(spark, args.data)


def _load_image_files(warehouse: Warehouse, data_dir: str) -> DataFrame:
    stock = warehouse["image_files"]
    return (
        stock.read()
        if stock.exists()
        else read_table(warehouse.spark, data_dir, "image_files")
    )


def _crawl(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn captured pages into offers or price updates."""
    warehouse = Warehouse(spark, args.output)
    return run_crawl(
        _load_responses(spark, args),
        read_table(spark, args.data, "shops"),
        warehouse,
        retailers=args.retailer,
        locale=args.locale,
        run_id=args.run,
        mode=args.mode,
        images=args.images,
        image_directory=args.image_directory,
        cache=args.cache,
        spec_columns=args.spec_columns,
        downloads=read_table(spark, args.data, "images") if args.store_images else None,
        image_files=(
            _load_image_files(warehouse, args.data) if args.store_images else None
        ),
        initial_products=(
            read_table(spark, args.data, "products") if args.load else None
        ),
        collation=args.collation,
        database=(
            SqlCatalog(Database(spark, args.database), warehouse)
            if args.database
            else None
        ),
    ).report


def _listing(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Follow a single listing from its URL."""
    return run_one_listing(
        _load_responses(spark, args),
        read_table(spark, args.data, "shops"),
        Warehouse(spark, args.output),
        retailer=args.retailer,
        listing_url=args.url,
    )


def _listings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Follow all listings that a text file names, one URL per line."""
    settings = read_table(spark, args.data, "shops")
    return run_url_list(
        args.file, _load_responses(spark, args), settings, Warehouse(spark, args.output)
    )


def _callbacks(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Crawl a shop with your own parse callbacks."""
    offers, rejects = run_callbacks(
        _load_responses(spark, args),
        read_table(spark, args.data, "shops"),
        Warehouse(spark, args.output),
        args.retailer,
        pkgutil.resolve_name(args.callbacks),
    )
    reasons = offers.selectExpr("'accepted' AS outcome").union(
        rejects.select("reject_reason")
    )
    return reasons.groupBy("outcome").count()


def _replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply the nights of raw offers and price updates that the product table has missed."""
    tables = (
        read_table(spark, args.data, name)
        for name in ("raw_offers", "price_updates", "products")
    )
    return apply_nightly_runs(
        *tables, Warehouse(spark, args.output), datetime.now(UTC)
    ).orderBy("run_id", ascending=False)


def _decode(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the new raw files of a response cache into the warehouse."""
    return (
        load_cache(args.folder, Warehouse(spark, args.output))
        .groupBy("outcome", "charset")
        .count()
    )


def _stock(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the image folder, for later crawls to tell which images are missing."""
    return (
        write_file_inventory(
            args.root, Warehouse(spark, args.output), args.image_directory
        )
        .groupBy("retailer")
        .count()
    )


def _nightly(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bring the product table up to date with the captures that have landed since the last start."""
    job = NightlyRefresh(
        settings=read_table(spark, args.data, "shops"),
        initial_products=read_table(spark, args.data, "products"),
        warehouse=Warehouse(spark, args.output),
        load_time=datetime.now(UTC),
    )
    if args.captures:
        store = CaptureStore(spark, args.captures)
        store.ingest(args.landing)
        responses = store.new_responses()
    else:
        responses = read_landing_stream(
            spark, args.landing, "responses", args.files_per_batch
        )
    return (
        job.run(responses, batch_by_batch=not args.backlog).groupBy("retailer").count()
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a fetcher's new JSON-lines files into a capture store."""
    store = CaptureStore(spark, args.captures)
    store.ingest(args.landing)
    return store.damaged_lines().groupBy("retailer", "run_id").count()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the ready-made queries."""
    query = all_queries()[args.name]
    given = {"output": args.output, "load_time": datetime.now(UTC)}
    taken = inspect.signature(query).parameters
    rows = query(
        spark, args.data, **{name: given[name] for name in given if name in taken}
    )
    if args.save:
        rows.write.parquet(args.save)
        return spark.read.parquet(args.save)
    return rows


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfsift", description="Captured pages to a catalog."
    )
    commands = parser.add_subparsers(required=True)
    retailers = [shop.retailer for shop in SHOPS]
    folders = {
        "data": "folder of the input tables",
        "output": "warehouse folder to write to",
        "landing": "folder in which new capture files land",
        "captures": "capture store, if the responses land as JSON lines and not as Parquet",
        "save": "new folder for the whole result, as Parquet",
    }

    def command(
        run: Callable[..., DataFrame], needs: Sequence[str], takes: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        options.set_defaults(command=run)
        for name in (*needs, *takes):
            options.add_argument(
                f"--{name}", required=name in needs, help=folders[name]
            )
        return options

    crawl = command(_crawl, ["data", "output"], ["captures"])
    crawl.add_argument(
        "--retailer", action="append", choices=retailers, help="default: all"
    )
    crawl.add_argument("--locale", help="default: all")
    crawl.add_argument("--run", help="the run_id of one night; default: all")
    crawl.add_argument("--mode", choices=sorted(PARTS_BY_MODE), default=FULL_MODE)
    crawl.add_argument("--images", action=argparse.BooleanOptionalAction, default=True)
    crawl.add_argument("--image-directory", default=IMAGE_DIRECTORY)
    crawl.add_argument(
        "--load", action="store_true", help="also keep the product table"
    )
    crawl.add_argument(
        "--collation",
        help="how that table compares URLs, such as UNICODE_CI_AI; default: exactly",
    )
    crawl.add_argument(
        "--database",
        metavar="JDBC_URL",
        help="also keep the product tables of this database",
    )
    crawl.add_argument(
        "--store-images", action="store_true", help="also store the downloaded images"
    )
    crawl.add_argument(
        "--spec-columns",
        action="store_true",
        help="give offers a column per specification key",
    )
    crawl.add_argument(
        "--cache", action="store_true", help="borrow missing pages from earlier nights"
    )

    listing = command(_listing, ["data", "output"], ["captures"])
    listing.add_argument("retailer", choices=retailers)
    listing.add_argument("url")
    listings = command(_listings, ["data", "output"], ["captures"])
    listings.add_argument("file")
    callbacks = command(_callbacks, ["data", "output"], ["captures"])
    callbacks.add_argument("retailer")
    callbacks.add_argument(
        "callbacks", metavar="MODULE:NAME", help="a mapping from names to callbacks"
    )
    for options in (crawl, listing, listings, callbacks):
        options.add_argument(
            "--from-cached-files",
            action="store_true",
            help="read the responses that decode loaded",
        )

    command(_replay, ["data", "output"])
    command(_decode, ["output"]).add_argument("folder")
    stock = command(_stock, ["output"])
    stock.add_argument("root", help="the folder that holds the image directory")
    stock.add_argument("--image-directory", default=IMAGE_DIRECTORY)
    nightly = command(_nightly, ["data", "output", "landing"], ["captures"])
    nightly.add_argument(
        "--files-per-batch",
        type=int,
        help="Parquet files to parse between checkpoints; default: all",
    )
    nightly.add_argument(
        "--backlog",
        action="store_true",
        help="evaluate each run once, when all batches are parsed",
    )
    command(_ingest, ["landing", "captures"])
    query = command(_query, ["data"], ["output", "save"])
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its outcome."""
    args = _build_parser().parse_args(argv)
    spark = session_builder().getOrCreate()
    with temporary_scratch(spark):
        args.command(spark, args).show(_MAX_DISPLAY_ROWS)

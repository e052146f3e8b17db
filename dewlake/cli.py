"""The command line. A scheduler runs `daily`; the other commands run single layers, streams and queries."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dewlake.layer import ENTITY_TYPES
from dewlake.plans import bronze, daily, gold, inserts, maintenance, silver
from dewlake.plans.database import load_bronze, rebuild_layers, transform_table
from dewlake.queries import all_queries
from dewlake.reports.dashboard import CHOICE_FILTERS, ReviewFilter, build_tiles
from dewlake.session import build_session
from dewlake.sources.inputs import read_bronze, read_input, read_pages, read_scraped
from dewlake.sources.jdbc import Database
from dewlake.sources.warehouse import Warehouse
from dewlake.streaming import catalog, pages, reviews, runner


def _read_load_counts(warehouse: Warehouse) -> DataFrame:
    return bronze.load_counts(warehouse).orderBy(
        "batch_ts", "table_name", ascending=[False, True]
    )


def _stored_products(warehouse: Warehouse) -> DataFrame:
    return warehouse.table("bronze/product").read()


def _shelved_products(warehouse: Warehouse) -> DataFrame:
    return gold.get_categorized_products(silver.read_silver(warehouse))


# For each streaming job: its function, the input table that lands for it, and the stored tables that it needs.
STREAMS = {
    "review_cards": (pages.review_cards, "crawl_pages"),
    "card_prices": (pages.card_prices, "crawl_pages"),
    "review_intake": (reviews.review_intake, "scraped_reviews", _stored_products),
    "distinct_reviews": (reviews.distinct_reviews, "bronze_review"),
    "fact_reviews": (reviews.fact_reviews, "bronze_review", _shelved_products),
    "daily_review_counts": (reviews.daily_review_counts, "bronze_review"),
    "top_products": (reviews.top_products, "bronze_review", _shelved_products),
    "latest_catalog": (catalog.latest_catalog, "scraped_products"),
}

# For each load of a single table: its function, and the input tables that it takes after the warehouse.
INSERT_COMMANDS = {
    "categories": (inserts.replace_categories, "scraped_categories"),
    "products": (inserts.insert_products, "scraped_products"),
    "reviews": (inserts.append_reviews, "scraped_reviews"),
    "new_reviews": (inserts.merge_new_reviews, "scraped_reviews"),
    "catalog_history": (
        maintenance.upsert_catalog,
        "bronze_product",
        "scraped_products",
    ),
    "review_history": (maintenance.append_review_history, "bronze_review"),
}

SHARED_OPTIONS = {
    "data": {"required": True, "help": "folder with the input tables"},
    "warehouse": {"required": True, "help": "root folder of the warehouse"},
    "database": {
        "default": "gold",
        "help": "catalog name under which the gold tables are published",
    },
    "new-reviews-only": {
        "action": "store_true",
        "help": "keep the reviews that are already cleaned",
    },
    "prefix": {
        "default": "",
        "help": "what the names of the database's tables start with, such as 'reviews.'",
    },
    "output": {
        "help": "new folder for the whole result as Parquet; without it, the first rows are printed"
    },
}


def run_daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest new crawls, then rebuild silver and gold."""
    warehouse = Warehouse(spark, args.warehouse)
    daily.run_daily(
        warehouse, read_pages(spark, args.data), args.database, args.new_reviews_only
    )
    return _read_load_counts(warehouse)


def run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load new crawls, and late pages of loaded ones, into bronze."""
    warehouse = Warehouse(spark, args.warehouse)
    daily.ingest_pages(warehouse, read_pages(spark, args.data))
    return _read_load_counts(warehouse)


def run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load new batches of scraped records, and late records of loaded ones, into bronze."""
    warehouse = Warehouse(spark, args.warehouse)
    bronze.load_scraped(warehouse, read_scraped(spark, args.data))
    return _read_load_counts(warehouse)


def run_refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Carry new batches of scraped records through to gold one by one, logging how each changes the fact table."""
    warehouse = Warehouse(spark, args.warehouse)
    daily.refresh_by_batch(warehouse, read_scraped(spark, args.data), args.database)
    return _read_load_counts(warehouse)


def run_import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a warehouse from existing bronze tables."""
    inserts.import_bronze(
        Warehouse(spark, args.warehouse), **read_bronze(spark, args.data).by_kind()
    )


def run_add(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load or merge one kind of record, without the rest of the daily load."""
    add, *input_names = INSERT_COMMANDS[args.what]
    add(
        Warehouse(spark, args.warehouse),
        *(read_input(spark, args.data, name) for name in input_names),
    )


def run_prune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy bronze to another warehouse without some categories, their products and their reviews."""
    source = Warehouse(spark, args.warehouse)
    target = Warehouse(spark, args.target)
    maintenance.cascade_delete(source.layer("bronze"), args.url_part, target)
    bronze.hand_over(source, target)


def run_silver(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild silver from stored bronze."""
    warehouse = Warehouse(spark, args.warehouse)
    source = warehouse.layer("bronze")
    if args.new_reviews_only:
        silver.update_silver(warehouse)
    else:
        silver.rebuild_silver(warehouse, source)
    return silver.summarize_rebuild(warehouse, source)


def run_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild gold from stored silver."""
    gold.rebuild_gold(
        Warehouse(spark, args.warehouse), args.database, args.new_reviews_only
    )


def run_dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute the dashboard's tiles from stored silver."""
    filters = ReviewFilter(
        **{field.name: getattr(args, field.name) for field in fields(ReviewFilter)}
    )
    return build_tiles(silver.read_silver(Warehouse(spark, args.warehouse)), filters)


def run_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a bronze table of the configured relational database into a silver table there."""
    transform_table(Database.from_settings(spark), args.kind, args.source, args.target)


def run_database_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new batches of scraped records into the bronze tables of the configured relational database."""
    warehouse = Warehouse(spark, args.warehouse)
    load_bronze(
        Database.from_settings(spark),
        warehouse,
        read_scraped(spark, args.data),
        args.prefix,
    )


def run_database_rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild silver and gold inside the configured relational database."""
    rebuild_layers(Database.from_settings(spark), args.prefix)


def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a live table current from the files that land in a folder."""
    warehouse = Warehouse(spark, args.warehouse)
    make_job, input_name, *stored = STREAMS[args.job]
    arrivals = runner.watch_folder(spark, args.landing, input_name)
    job = make_job(arrivals, *(read(warehouse) for read in stored), warehouse)
    if args.every:
        runner.start(spark, job.trigger(processingTime=args.every)).awaitTermination()
    else:
        runner.run_available_now(spark, job)


def run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query; `list` shows their names."""
    return all_queries()[args.name](spark, args.data)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dewlake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable, *options: str) -> argparse.ArgumentParser:
        name = run.__name__.removeprefix("run_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for option in options:
            added.add_argument(f"--{option}", **SHARED_OPTIONS[option])
        return added

    command(run_daily, "data", "warehouse", "database", "output", "new-reviews-only")
    command(run_ingest, "data", "warehouse", "output")
    command(run_load, "data", "warehouse", "output")
    command(run_refresh, "data", "warehouse", "database", "output")
    command(run_database_load, "data", "warehouse", "prefix")
    command(run_database_rebuild, "prefix")
    command(run_import, "data", "warehouse")
    command(run_silver, "warehouse", "output", "new-reviews-only")
    command(run_gold, "warehouse", "database", "new-reviews-only")

    command(run_add, "data", "warehouse").add_argument("what", choices=INSERT_COMMANDS)

    prune = command(run_prune, "warehouse")
    prune.add_argument(
        "url_part", help="text in the URLs of the categories to leave out"
    )
    prune.add_argument(
        "--target", required=True, help="root folder of the warehouse to write"
    )

    dashboard = command(run_dashboard, "warehouse", "output")
    for name, choices in CHOICE_FILTERS.items():
        dashboard.add_argument(
            f"--{name.replace('_', '-')}", nargs="+", choices=choices
        )
    for name in ("start", "end"):
        dashboard.add_argument(
            f"--{name}", type=date.fromisoformat, metavar="YYYY-MM-DD"
        )

    database = command(run_database)
    database.add_argument("kind", choices=ENTITY_TYPES)
    database.add_argument("source", help="bronze table to read")
    database.add_argument("target", help="silver table to empty and fill")

    stream = command(run_stream, "warehouse")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--landing",
        required=True,
        help="folder in which the input's Parquet files arrive",
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute', instead of stopping",
    )

    command(run_query, "data", "output").add_argument(
        "name", choices=all_queries(), metavar="NAME"
    )
    commands.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name}: {query.__doc__}" for name, query in all_queries().items()
            )
        )
        return
    try:
        result = args.run(build_session(), args)
    except ValueError as refusal:
        raise SystemExit(f"dewlake {args.command}: {refusal}") from refusal
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(50, truncate=60)

"""Daily pipeline that loads fetched pages or scraped records into bronze, silver and gold."""

from functools import partial

from pyspark.sql import DataFrame

from dewlake.functions.times import time_literal
from dewlake.layer import Layer
from dewlake.operators.joins import salted_lookup
from dewlake.plans import bronze
from dewlake.plans.extract import parse_pages
from dewlake.plans.gold import detect_fact_changes, get_max_review_id, rebuild_gold
from dewlake.plans.scrape import scrape
from dewlake.plans.silver import rebuild_silver, update_silver
from dewlake.session import run_concurrently
from dewlake.sources import scratch
from dewlake.sources.batches import batch_name, batch_time, in_batch
from dewlake.sources.inbox import PAGES, Inbox
from dewlake.sources.tables import Table
from dewlake.sources.warehouse import Warehouse


def ingest_pages(warehouse: Warehouse, pages: DataFrame) -> None:
    """Load new crawls from `pages`, oldest first, and reprocess loaded crawls that have late-arriving pages.

    Parsed results are stored in `received/pages`, so no page is parsed twice. `audit/review_stops` records where an
    error stopped the extraction of a product's reviews.
    """
    inbox = Inbox(warehouse, PAGES)
    audit_table = warehouse.table("audit/review_stops")
    inbox.receive([pages], parse_pages)

    def read_crawls(*deliveries: str) -> Layer:
        scraped, review_stops = scrape(*inbox.rows(*deliveries))
        batch_times = map(batch_time, deliveries)
        run_concurrently(
            warehouse.spark,
            *(
                partial(
                    audit_table.part(batch_name(ts)).replace, in_batch(review_stops, ts)
                )
                for ts in batch_times
            ),
        )
        return scraped

    bronze.load_deliveries(warehouse, inbox.deliveries(), read_crawls)


def run_daily(
    warehouse: Warehouse,
    pages: DataFrame,
    database: str = "gold",
    new_reviews_only: bool = False,
) -> None:
    """Refresh bronze, silver and gold in order, building each layer from the stored upstream tables.

    If a layer fails, the error propagates and downstream layers are left unchanged. Rerunning completes the work. With
    `new_reviews_only`, review text for unchanged days is not cleaned and written again; see `update_silver`.
    """
    ingest_pages(warehouse, pages)
    if new_reviews_only:
        update_silver(warehouse)
    else:
        rebuild_silver(warehouse, warehouse.layer("bronze"))
    rebuild_gold(warehouse, database, new_reviews_only)


def refresh_by_batch(
    warehouse: Warehouse, scraped: Layer, database: str = "gold"
) -> None:
    """Process each new batch of `scraped` through all three layers and log its changes to `audit/fact_changes`.

    A batch's changes are logged exactly once, before its star schema is published, so a restart neither loses nor
    duplicates them. Loads written to bronze by other jobs are logged together under the latest of those loads.
    """
    change_log, last_id = warehouse.table("audit/fact_changes"), None

    def publish_pending_loads() -> None:
        nonlocal last_id
        pending_loads = sorted(
            set(bronze.finished_loads(warehouse)) - change_log.notes("published_")
        )
        if pending_loads:
            if last_id is None:
                last_id = get_max_review_id(
                    warehouse.table("gold/fact_product_review").read()
                )
            log_changes = partial(
                _log_changes,
                warehouse,
                change_log.part(pending_loads[-1]),
                pending_loads[-1],
                last_id,
            )
            last_cleaned_id = update_silver(warehouse)
            rebuild_gold(warehouse, database, True, log_changes)
            last_id = max(last_id, last_cleaned_id)
        for load_name in pending_loads:
            change_log.part(pending_loads[-1]).note(f"published_{load_name}")

    publish_pending_loads()
    bronze.load_scraped(warehouse, scraped, after_each=publish_pending_loads)


def _log_changes(
    warehouse: Warehouse,
    entry: Table,
    delivery: str,
    last_id: int,
    old_fact: DataFrame,
    new_fact: DataFrame,
) -> None:
    if entry.is_finished():
        return
    with scratch.short_lived(warehouse.spark):
        changes = materialized = scratch.materialize(
            detect_fact_changes(old_fact, new_fact, last_id)
        )
        for kind in bronze.CHILD_KINDS:
            url_lookup = bronze.issued_ids(warehouse, kind).withColumnRenamed(
                "id", f"{kind}_id"
            )
            changes = salted_lookup(
                changes,
                url_lookup,
                f"{kind}_id",
                "review_id",
                how="left",
                hot_in=materialized,
            )
        entry.replace(
            changes.withColumn("batch_ts", time_literal(batch_time(delivery)))
        )
    entry.mark_finished()

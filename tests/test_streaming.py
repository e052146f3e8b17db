"""Streaming jobs produce the same table regardless of input batching, restarts and failures."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dewlake import schemas
from dewlake.functions.reviews import REVIEW_KEY
from dewlake.plans.gold import get_categorized_products
from dewlake.queries import crawl, sql
from dewlake.sources.inputs import read_input
from dewlake.sources.tables import Table
from dewlake.streaming import catalog, leaderboard, pages, reviews, runner
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    day,
    connect_duckdb,
    values,
)
from tests.pages import SITE, product_card, product_page


@pytest.fixture
def feed(spark, awkward_data, tmp_path, monkeypatch):
    """Stream a shuffled table in three micro-batches, restarting the job for each.

    If `crash_after` is set, the second micro-batch fails just after writing that table and is retried.
    """

    def run(table_name, make_job, crash_after=None):
        source_table = pq.read_table(f"{awkward_data}/{table_name}.parquet")
        shuffled_indices = random.Random(5).sample(
            range(len(source_table)), len(source_table)
        )
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()

        def inject_failure(write):
            def write_and_crash(table, df):
                write(table, df)
                if f"/{crash_after}/" in table.path:
                    raise OSError("stopped")

            return write_and_crash

        for batch_id in range(3):
            pq.write_table(
                source_table.take(shuffled_indices[batch_id::3]),
                landing_dir / f"{batch_id}.parquet",
            )
            if crash_after and batch_id == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    patch.setattr(Table, "replace", inject_failure(Table.replace))
                    patch.setattr(Table, "append", inject_failure(Table.append))
                    runner.run_available_now(
                        spark,
                        make_job(runner.watch_folder(spark, landing_dir, table_name)),
                    )
            runner.run_available_now(
                spark, make_job(runner.watch_folder(spark, landing_dir, table_name))
            )

    return run


def run_reference_sql(data_dir, query_name):
    return connect_duckdb(data_dir).sql(sql.build_statement(query_name)).fetchall()


def expected_cards(spark, data_dir, malformed=False):
    cards_df = crawl.extract_review_cards(spark, data_dir)
    return cards_df.filter(cards_df.malformed == malformed).drop("page_no", "malformed")


def expected_pairs(spark, data_dir):
    prices = crawl.extract_product_price(spark, data_dir).collect()
    return [
        (
            c.seq,
            c.card_pos,
            page.seq,
            c.batch_ts,
            c.product_url,
            c.brand_name,
            c.product_name,
            page.price,
        )
        for c in crawl.extract_product_cards(spark, data_dir)
        .filter("product_url IS NOT NULL")
        .collect()
        for page in prices
        if (page.batch_ts, page.product_url) == (c.batch_ts, c.product_url)
    ]


def assert_one_row_per_review(spark, data_dir, deduplicated_df):
    history_df = read_input(spark, data_dir, "bronze_review")
    assert_same_rows(
        deduplicated_df.select(*REVIEW_KEY), history_df.select(*REVIEW_KEY).distinct()
    )
    assert set(values(deduplicated_df)) <= set(values(history_df, *REVIEW_KEY, "id"))


def test_review_cards(spark, awkward_data, warehouse, feed):
    feed(
        "crawl_pages",
        lambda stream: pages.review_cards(stream, warehouse),
        crash_after="review_cards",
    )
    assert_same_rows(
        warehouse.table("live/review_cards").read(), expected_cards(spark, awkward_data)
    )
    assert_same_rows(
        warehouse.table("live/malformed_cards").read(),
        expected_cards(spark, awkward_data, True),
    )


def test_card_prices(spark, awkward_data, warehouse, feed):
    feed(
        "crawl_pages",
        lambda stream: pages.card_prices(stream, warehouse),
        crash_after="priced_cards",
    )
    assert_same_rows(
        warehouse.table("live/priced_cards").read(), expected_pairs(spark, awkward_data)
    )


def test_distinct_reviews(spark, awkward_data, warehouse, feed):
    feed("bronze_review", lambda stream: reviews.distinct_reviews(stream, warehouse))
    assert_one_row_per_review(
        spark, awkward_data, warehouse.table("live/distinct_reviews").read()
    )


def test_daily_review_counts(awkward_data, warehouse, feed):
    feed(
        "bronze_review",
        lambda stream: reviews.daily_review_counts(stream, warehouse),
        "daily_review_counts",
    )
    counts_df = warehouse.swapped_table("live/daily_review_counts").read()
    assert_same_rows(
        counts_df, run_reference_sql(awkward_data, "stream_daily_review_counts")
    )


def test_latest_catalog(awkward_data, warehouse, feed):
    feed(
        "scraped_products",
        lambda stream: catalog.latest_catalog(stream, warehouse),
        crash_after="catalog",
    )
    assert_same_rows(
        catalog.get_live_catalog_table(warehouse).read(),
        run_reference_sql(awkward_data, "stream_latest_catalog"),
    )


def deliver_and_run_stream(spark, landing_dir, table_name, make_job, *rows):
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows), landing_dir / f"{rows[0]['seq']}.parquet"
    )
    runner.run_available_now(
        spark, make_job(runner.watch_folder(spark, landing_dir, table_name))
    )


def test_catalog_update_appends_one_row_without_rewriting_files(
    spark, warehouse, tmp_path
):
    job = partial(catalog.latest_catalog, warehouse=warehouse)
    versions = catalog.get_live_catalog_table(warehouse).versions
    products = [
        {"seq": seq, "batch_ts": day(1 + seq // 500), "product_url": str(seq % 500)}
        for seq in range(501)
    ]
    deliver_and_run_stream(
        spark, tmp_path / "landing", "scraped_products", job, *products[:500]
    )
    initial_files = set(versions.read().inputFiles())
    deliver_and_run_stream(
        spark, tmp_path / "landing", "scraped_products", job, products[500]
    )
    assert (
        initial_files < set(versions.read().inputFiles())
        and versions.read().count() == 501
    )
    assert values(catalog.get_live_catalog_table(warehouse).read(), "seq") == list(
        range(1, 501)
    )


def test_late_price_reads_only_its_crawl_partition(spark, warehouse, tmp_path):
    job = partial(pages.card_prices, warehouse=warehouse)
    url = f"{SITE}/gel"
    listing = {"url": SITE, "page_kind": "listing", "html": product_card(url)}
    listings = [listing | {"seq": seq, "batch_ts": day(seq)} for seq in (1, 2)]
    deliver_and_run_stream(spark, tmp_path / "landing", "crawl_pages", job, *listings)
    # Corrupt the later crawl's partition so the job fails unless that partition is pruned.
    (other_crawl_file,) = tmp_path.glob("*/live/cards/crawl_day=2025-04-02/*/*.parquet")
    other_crawl_file.write_text("not Parquet")
    price_page = listings[0] | {
        "seq": 3,
        "parent_url": url,
        "page_kind": "product",
        "html": product_page("5"),
    }
    deliver_and_run_stream(spark, tmp_path / "landing", "crawl_pages", job, price_page)
    assert values(
        warehouse.table("live/priced_cards").read(), "listing_seq", "price"
    ) == [(1, "5")]


def test_leaderboard_stays_exact_with_few_full_category_recomputes(
    spark, warehouse, monkeypatch
):
    rng = random.Random(8)
    board = leaderboard.Leaderboard(warehouse, k=2, spare=3)
    standings = {}
    recompute_calls = []
    monkeypatch.setattr(
        leaderboard,
        "_latest",
        lambda df: recompute_calls.append(df) or board.standings.resolve(df),
    )
    rating_updates = {product: float(rng.randint(1, 5)) for product in range(40)}
    for count in range(1, 8):
        rows = {
            product: (product % 2, product, mean, count)
            for product, mean in rating_updates.items()
        }
        standings |= rows
        for _ in range(1 + (count == 3)):
            board.update(
                spark.createDataFrame(
                    list(rows.values()), board.standings.versions.schema
                ).coalesce(1)
            )
        ranked = sorted(standings.values(), key=lambda row: (-row[2], -row[3], row[1]))
        top_k = [
            row
            for category in (0, 1)
            for row in [row for row in ranked if row[0] == category][:2]
        ]
        assert [row[2] for row in values(board.leaders.read())] == [
            row[1] for row in top_k
        ]
        rating_updates = {
            rng.randrange(40): float(rng.randint(1, 5)),
            top_k[0][1]: 1.0,
            top_k[1][1]: 2.0,
        }
    assert 1 <= len(recompute_calls) <= 3


def test_replay_splits_input_into_micro_batches_and_preserves_session_config(
    spark, small_data, warehouse
):
    batch_sizes, original_conf = [], spark.conf.getAll
    stream = runner.replay_input(spark, small_data, "bronze_review", instalments=4)
    runner.run_available_now(
        spark,
        runner.create_foreach_batch_writer(
            stream,
            warehouse,
            "sizes",
            lambda batch_df, batch_id: batch_sizes.append(batch_df.count()),
        ),
    )
    assert (
        len(batch_sizes) == 4
        and sum(batch_sizes) == read_input(spark, small_data, "bronze_review").count()
    )
    assert spark.conf.getAll == original_conf

"""Tests that page parsing uses bounded memory regardless of the input batch size."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql.pandas.types import to_arrow_type

from dewlake.functions import cards
from dewlake.plans import daily, extract
from dewlake.reports.crawl import summarize_crawl_health
from dewlake.schemas import PAGE_CONTENT
from tests import pages
from tests.helpers import make_arrow_table, day, settings, table, values

# Synthetic review text.
LONG_REVIEW = "soft" * 5000


def make_fetches(count):
    page = {
        "batch_ts": day(1),
        "page_kind": "reviews",
        "html": pages.review_card({"review_text": LONG_REVIEW}),
    }
    return [page | {"seq": seq, "url": f"{pages.SITE}/{seq}"} for seq in range(count)]


def read(rows):
    return cards.parse_page_batches(
        to_arrow_type(PAGE_CONTENT), make_arrow_table("crawl_pages", rows).to_batches()
    )


def test_peak_python_memory_does_not_scale_with_batch_size():
    peak_bytes = []
    for count in (100, 1000):
        batches = read(make_fetches(count))
        tracemalloc.start()
        try:
            parsed = pa.Table.from_batches(batches)
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
        assert parsed["seq"].to_pylist() == list(range(count))
        assert {
            page["review_cards"][0]["review_text"]
            for page in parsed["content"].to_pylist()
        } == {LONG_REVIEW}
    assert peak_bytes[1] < 2 * peak_bytes[0]


def test_batch_splitting_preserves_content_for_every_page_kind():
    html_by_kind = {
        "landing": pages.landing(("Toner", "/toner")),
        "listing": pages.product_card("/gel"),
        "product": pages.product_page("Rp. 5"),
        "reviews": pages.review_card({"review_text": LONG_REVIEW}) * 60,
    }
    crawl = [
        row | {"page_kind": kind, "html": html_by_kind[kind]}
        for row, kind in zip(make_fetches(4), html_by_kind)
    ]
    expected = [next(read([row]))["content"][0].as_py() for row in crawl]
    assert len(expected[-1]["review_cards"]) == 60
    assert [batch["content"].to_pylist() for batch in read(crawl * 3)] == [expected] * 3


def test_batch_splitting_preserves_failed_fetches():
    rows = [
        row | {"html": html}
        for row, html in zip(make_fetches(6), [LONG_REVIEW * 60, None, ""] * 2)
    ]
    assert [batch["seq"].to_pylist() for batch in read(rows)] == [
        [0],
        [1, 2, 3],
        [4, 5],
    ]


@pytest.fixture
def batch_sizes(spark, monkeypatch):
    """Record the size in bytes of every batch that Spark passes to a `mapInArrow` function."""
    sizes = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def record_size(batch):
        sizes.add((batch.nbytes,))
        return batch

    def map_in_arrow_spy(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(record_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
    return sizes


def test_daily_ingest_uses_bounded_arrow_batches(spark, warehouse, batch_sizes):
    daily.ingest_pages(
        warehouse, table(spark, "crawl_pages", *make_fetches(1000)).coalesce(1)
    )
    review_cards_df = extract.review_cards(warehouse.table("received/pages").read())
    assert values(review_cards_df, "seq", "review_text") == [
        (seq, LONG_REVIEW) for seq in range(1000)
    ]
    assert max(batch_sizes.value) < 4_000_000


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_pages_are_not_truncated_at_batch_boundaries(spark, batch_rows):
    # Synthetic prices that place characters of every UTF-8 width at every byte offset.
    prices = ["x" * offset + "é肌🧴&\n\u2028z" * 300 for offset in range(20)]
    html_pages = map(pages.product_page, prices)
    rows = [
        row | {"page_kind": "product", "html": html}
        for row, html in zip(make_fetches(22), [None, *html_pages, ""])
    ]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        parsed = values(
            extract.parse_pages(table(spark, "crawl_pages", *rows).coalesce(1)),
            "seq",
            "url",
            "price",
        )
    assert parsed == [
        (row["seq"], row["url"], price)
        for row, price in zip(rows, [None, *prices, None])
    ]


def test_crawl_health_counts_every_fetch_using_bounded_arrow_batches(
    spark, batch_sizes
):
    rows = make_fetches(1200)
    for row, html in zip(
        rows[::6], [None, "", "<p>No reviews yet.", '<div class="review-card">'] * 50
    ):
        row["html"] = html
    health_df = summarize_crawl_health(table(spark, "crawl_pages", *rows).coalesce(1))
    assert values(health_df) == [(day(1), "reviews", 1200, 1200, 100, 50, 1050, 50)]
    assert max(batch_sizes.value) < 4_000_000

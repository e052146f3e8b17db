"""Tests for backfilling an already loaded crawl with late-arriving pages."""

from datetime import timedelta

import pytest

from dewlake.plans import daily
from dewlake.queries import runs
from dewlake.sources.tables import Table
from tests import brute_force, pages
from tests.helpers import assert_same_rows, day, table, values

GEL, OIL, TONER = (f"{pages.SITE}/{name}" for name in ("gel", "oil", "toner"))


def make_fetch(seq, kind, html, parent_url=None, page_no=None, on_day=1):
    url_fields = {
        "url": f"{parent_url or pages.SITE}?{kind}={page_no}",
        "parent_url": parent_url,
        "page_no": page_no,
    }
    return {
        "seq": seq,
        "batch_ts": day(on_day),
        "page_kind": kind,
        "html": html,
        **url_fields,
    }


def make_crawl(first_seq, on_day):
    fetches = [
        ("landing", pages.landing(("Toner", TONER))),
        ("listing", pages.product_card(GEL), TONER, 1),
        ("reviews", pages.review_card() * 2, GEL, 1),
        ("reviews", pages.review_card(), GEL, 2),
        ("reviews", pages.review_card(), OIL, 1),
    ]
    return [
        make_fetch(seq, *page, on_day=on_day)
        for seq, page in enumerate(fetches, first_seq)
    ]


@pytest.mark.parametrize("data_set", ["data", "awkward_data"])
def test_backfill_includes_reviews_from_all_pages_and_preserves_ids(
    spark, request, data_set
):
    data_dir = request.getfixturevalue(data_set)
    all_pages = brute_force.read_pages(data_dir)
    on_time_pages = [
        page
        for page in all_pages
        if page["fetched_at"] <= page["batch_ts"] + timedelta(hours=18)
    ]
    initial, (_, products, backfilled) = brute_force.build_bronze_from_pages(
        on_time_pages
    )[2], brute_force.build_bronze_from_pages(all_pages)
    initial, backfilled = (
        {(row["seq"], row["card_pos"]): row for row in rows}
        for rows in (initial, backfilled)
    )
    prices = {row["product_url"]: row["price"] for row in products}
    expected = []
    review_columns = ("batch_ts", "product_url", "reviewer_name", "review_text")
    for review_id, (key, row) in enumerate((initial | backfilled).items(), 1):
        status = (
            "added"
            if key not in initial
            else "kept" if key in backfilled else "withdrawn"
        )
        expected.append(
            (
                *key,
                review_id,
                status,
                *map(row.get, review_columns),
                prices.get(row["product_url"]),
            )
        )
    assert_same_rows(runs.late_page_backfill(spark, data_dir), expected)


def test_backfill_recovers_from_crash_without_rewriting_other_crawls_or_reusing_ids(
    spark, warehouse, monkeypatch
):
    review_table = warehouse.table("bronze/review")
    original_replace = Table.replace
    on_time_pages = make_crawl(10, 1) + make_crawl(20, 2)
    daily.ingest_pages(warehouse, table(spark, "crawl_pages", *on_time_pages))
    first_crawl_files = {
        path for path in review_table.read().inputFiles() if "20250401" in path
    }

    def truncate_reviews_and_fail(self, df):
        original_replace(self, df.limit(0) if "/bronze/review/" in self.path else df)
        if "/bronze/review/" in self.path:
            raise OSError("stopped")

    late_pages = [
        make_fetch(30, "listing", pages.product_card(OIL), TONER, 2, on_day=2)
    ]
    late_pages += [make_fetch(31, "reviews", None, GEL, 2, on_day=2)]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "replace", truncate_reviews_and_fail)
        daily.ingest_pages(warehouse, table(spark, "crawl_pages", *late_pages))
    daily.ingest_pages(warehouse, table(spark, "crawl_pages"))

    assert values(review_table.read(), "id", "seq") == [
        (1, 12),
        (2, 12),
        (3, 13),
        (4, 22),
        (5, 22),
        (7, 24),
    ]
    assert values(warehouse.table("withdrawn/review").read(), "id", "seq") == [(6, 23)]
    assert values(warehouse.table("rejected/review").read(), "seq", "reason") == [
        (14, "unknown product")
    ]
    assert values(warehouse.table("bronze/product").read(), "id", "product_url") == [
        (1, GEL),
        (2, OIL),
    ]
    assert set() < first_crawl_files < set(review_table.read().inputFiles())

    monkeypatch.setattr(
        Table, "replace", lambda self, df: pytest.fail(f"{self.path} was written")
    )
    daily.ingest_pages(
        warehouse, table(spark, "crawl_pages", *on_time_pages, *late_pages)
    )

"""Tests that compare the crawl-processing jobs with pure-Python reference implementations."""

from collections import defaultdict

import duckdb
import pytest

from dewlake.plans import scrape
from dewlake.queries import crawl, runs, sql
from tests import brute_force, pages
from tests.helpers import assert_same_rows, day, table, values

REVIEWS_QUERY = "?cat=&cat_id=0&age_range=&skin_type=&skin_tone=&skin_undertone=&hair_texture=&hair_type=&order=newest&page="


@pytest.fixture(params=["data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def fetched(data_dir):
    return brute_force.read_pages(data_dir)


def assert_records(actual_df, expected):
    assert not expected or actual_df.columns == list(expected[0])
    assert_same_rows(actual_df, [tuple(record.values()) for record in expected])


@pytest.mark.parametrize(
    ("query", "kind", "read"),
    [
        (crawl.extract_categories, "landing", brute_force.links),
        (crawl.extract_product_cards, "listing", brute_force.product_cards),
        (crawl.extract_review_cards, "reviews", brute_force.review_cards),
    ],
)
def test_extracted_records_match_reference(spark, data_dir, fetched, query, kind, read):
    assert_records(
        query(spark, data_dir),
        [
            row
            for page in brute_force.filter_by_page_kind(fetched, kind)
            for row in read(page)
        ],
    )


def test_prices_and_pagination_match_reference(spark, data_dir, fetched):
    products = brute_force.filter_by_page_kind(fetched, "product")
    listings = brute_force.filter_by_page_kind(fetched, "listing")
    expected_prices = [
        (page["seq"], page["batch_ts"], page["parent_url"], brute_force.price(page))
        for page in products
    ]
    expected_pagination = [
        (page["seq"], page["url"], page["page_no"], brute_force.has_more(page))
        for page in listings
    ]
    assert_same_rows(crawl.extract_product_price(spark, data_dir), expected_prices)
    assert_same_rows(crawl.detect_next_page(spark, data_dir), expected_pagination)


def test_scraped_records_match_reference(spark, data_dir, fetched):
    reviews, stops = brute_force.scrape_reviews(fetched)
    assert_records(
        crawl.scrape_categories(spark, data_dir), brute_force.scrape_categories(fetched)
    )
    assert_records(
        crawl.scrape_products(spark, data_dir), brute_force.scrape_products(fetched)
    )
    assert_records(crawl.scrape_reviews(spark, data_dir), reviews)
    assert_same_rows(
        crawl.review_stops(spark, data_dir).select("seq", "card_pos"), stops
    )


def test_crawl_frontier_matches_reference(spark, data_dir, fetched):
    required_pages = set()
    for row in brute_force.scrape_categories(fetched):
        if row["category_url"] is not None:
            required_pages.add(
                (row["batch_ts"], "listing", row["category_url"] + "?page=1")
            )
    for row in brute_force.scrape_products(fetched):
        if row["product_url"] is not None:
            required_pages.add((row["batch_ts"], "product", row["product_url"]))
            required_pages.add(
                (row["batch_ts"], "reviews", f"{row['product_url']}{REVIEWS_QUERY}1")
            )
    responses = defaultdict(list)
    for page in fetched:
        responses[page["batch_ts"], page["url"]].append(page["html"])
    pending_pages = [
        (ts, kind, url, len(responses[ts, url]))
        for ts, kind, url in required_pages
        if not any(responses[ts, url])
    ]
    assert_same_rows(crawl.crawl_frontier(spark, data_dir), pending_pages)


def test_crawl_health_matches_reference(spark, data_dir, fetched):
    parsers = {
        "landing": brute_force.links,
        "listing": brute_force.product_cards,
        "reviews": brute_force.review_cards,
        "product": lambda page: (
            [] if brute_force.price(page) == "Price not available" else [{}]
        ),
    }
    groups = defaultdict(list)
    for page in fetched:
        records = (
            parsers[page["page_kind"]](page) if page["page_kind"] in parsers else []
        )
        groups[page["batch_ts"], page["page_kind"]].append(page | {"records": records})
    expected = [
        (
            *key,
            len(group),
            len({page["url"] for page in group}),
            sum(not page["html"] for page in group),
            sum(bool(page["html"]) and not page["records"] for page in group),
            sum(len(page["records"]) for page in group),
            sum(
                record.get("malformed", False)
                for page in group
                for record in page["records"]
            ),
        )
        for key, group in groups.items()
    ]
    assert_same_rows(crawl.crawl_health(spark, data_dir), expected)


def test_pages_to_bronze_matches_reference(spark, data_dir, fetched):
    categories, products, reviews = brute_force.build_bronze_from_pages(fetched)
    expected = [
        ("category", c["category_name"], None, c["category_url"], None, c["batch_ts"])
        for c in categories
    ]
    for p in products:
        expected.append(
            (
                "product",
                p["product_name"],
                p["price"],
                p["product_url"],
                p["category_url"],
                p["batch_ts"],
            )
        )
    for r in reviews:
        expected.append(
            (
                "review",
                r["reviewer_name"],
                r["review_text"],
                None,
                r["product_url"],
                r["batch_ts"],
            )
        )
    assert_same_rows(runs.pages_to_bronze(spark, data_dir), expected)


def test_scrape_failure_stops_only_affected_product_and_is_reported(spark):
    valid_card = pages.review_card()
    malformed_card = pages.review_card(without="review-date")
    fetches = [
        ("a", 1, valid_card + malformed_card + valid_card),
        ("a", 2, valid_card),
        ("b", 7, valid_card),
        ("b", None, None),
        ("b", 1, valid_card),
        (None, 1, "<p>No reviews yet."),
        (None, 2, valid_card),
    ]
    rows = (
        {"seq": seq, "batch_ts": day(1), "url": f"u{seq}", "page_kind": "reviews"}
        | {"parent_url": product_url, "page_no": page_no, "html": html}
        for seq, (product_url, page_no, html) in enumerate(fetches)
    )
    reviews_df, stops_df = scrape.scrape_reviews(table(spark, "crawl_pages", *rows))
    assert values(reviews_df, "product_url", "page_no", "card_pos") == [
        ("a", 1, 1),
        ("b", 1, 1),
        ("b", 7, 1),
    ]
    assert values(stops_df, "product_url", "page_no", "card_pos", "reason") == [
        (None, 1, None, "page without cards"),
        ("a", 1, 2, "malformed card"),
        ("b", None, None, "page without cards"),
    ]


def test_listing_page_urls_are_generated_up_to_max_page(spark):
    categories_df = table(
        spark,
        "scraped_categories",
        {"category_url": "c?x"},
        {"category_url": "c?x"},
        {},
    )
    assert values(scrape.build_listing_page_urls(categories_df, max_page=2), "url") == [
        "c?x?page=1",
        "c?x?page=2",
    ]
    with pytest.raises(ValueError, match="max_page"):
        scrape.build_listing_page_urls(categories_df, max_page=0)

"""Queries over fetched pages and the URLs to fetch next."""

from pyspark.sql import DataFrame, SparkSession

from dewlake.plans import extract, scrape
from dewlake.reports import crawl
from dewlake.sources.inputs import read_input, read_pages
from dewlake.sources.warehouse import Warehouse


def scrape_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract category names and links from each crawl's landing page."""
    return scrape.scrape_categories(read_pages(spark, data_dir))


def scrape_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each crawl's product cards, with prices from the product pages."""
    return scrape.scrape_products(read_pages(spark, data_dir))


def scrape_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's reviews up to its first malformed card or empty page, which is noted in `audit/review_stops`."""
    reviews, stops = scrape.scrape_reviews(read_pages(spark, data_dir))
    Warehouse.temporary(spark).table("audit/review_stops").replace(stops)
    return reviews


def review_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page and card at which a product's reviews were truncated, and the reason."""
    return scrape.scrape_reviews(read_pages(spark, data_dir)).stops


def listing_page_urls(
    spark: SparkSession, data_dir: str, max_page: int = 1
) -> DataFrame:
    """Return the listing page URLs to fetch next."""
    return scrape.build_listing_page_urls(
        read_input(spark, data_dir, "scraped_categories"), max_page
    )


def review_page_urls(
    spark: SparkSession, data_dir: str, max_page: int = 1
) -> DataFrame:
    """Return the review page URLs to fetch next, which request unfiltered reviews, newest first."""
    return scrape.build_review_page_urls(
        read_input(spark, data_dir, "scraped_products"), max_page
    )


def detect_next_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each fetched listing page has a next page."""
    return extract.get_listing_pagination(
        extract.parse_pages(read_pages(spark, data_dir), "listing", fields=["has_more"])
    )


def extract_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one record per category link from every fetched landing page, including refetches."""
    return extract.get_category_links(
        extract.parse_pages(read_pages(spark, data_dir), "landing")
    )


def extract_product_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one record per product card from every fetched listing page, including refetches."""
    return extract.get_product_cards(
        extract.parse_pages(read_pages(spark, data_dir), "listing")
    )


def extract_product_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the price text from every fetched product page, including refetches."""
    return extract.get_product_prices(
        extract.parse_pages(read_pages(spark, data_dir), "product")
    )


def extract_review_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one record per card from every fetched review page, with its star rating, thumb and malformed flag."""
    return extract.review_cards(
        extract.parse_pages(read_pages(spark, data_dir), "reviews")
    )


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that each crawl should have fetched but did not retrieve."""
    return crawl.get_crawl_frontier(read_pages(spark, data_dir))


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, repeated and empty fetches per crawl and page kind."""
    return crawl.summarize_crawl_health(read_pages(spark, data_dir))

"""Table-driven tests for the column cleaning rules."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dewlake.functions import catalog, reviews, text

AS_OF = date(2025, 2, 15)

# Maps each rule to its test cases, given as (*arguments, expected result).
CASES = {
    catalog.fill_category_name: [
        (None, "/products/cleanser/facial-wash-12", "Facial-wash"),
        ("", "/products/care/SPF 50-7-8?page=2", "Spf 50-7"),
        ("", "/products/care/gel-7\n", "Gel-7\n"),
        ("", "/about", ""),
        (None, None, None),
        (" ", "/products/care/toner", " "),
    ],
    catalog.fill_brand_name: [
        ("", "/p/acme-lab/gel-2", "ACME-LAB"),
        (None, "/p/acme/gel/", "GEL"),
        (None, "/straße/gel", "STRASSE"),
        ("", "gel", None),
        ("Acme", None, "Acme"),
    ],
    catalog.fill_product_name: [
        (None, "/p/acme/gel-2?x", "GEL-2?X"),
        ("", "/p/acme/gel/", ""),
        ("", None, None),
    ],
    catalog.url_segments: [("a//b/", ["a", "", "b", ""]), (None, None)],
    catalog.clean_review_count: [
        ("(87)", "87"),
        ("(1.2k) (4)", "4"),
        ("(1.234)", ""),
        ("87", ""),
        (None, None),
    ],
    catalog.clean_price: [
        ("Rp. 1.250.000", "1250000"),
        ("Rp.  9.5", " 95"),
        ("Rp 9.500", "Rp 9500"),
        ("rp. 1", "rp 1"),
    ],
    catalog.price_amount: [
        ("Rp.9.500", 9500),
        ("Rp. 0", 0),
        ("9" * 18, 10**18 - 1),
        *(
            (invalid, None)
            for invalid in (
                "1" * 19,
                "Rp.\xa09",
                "Rp. 9,00",
                "5\n",
                "-5",
                "٣",
                "",
                None,
            )
        ),
    ],
    catalog.listed_rating: [
        ("4.6", Decimal("4.6")),
        ("5", Decimal(5)),
        *((invalid, None) for invalid in ("4,6", "(0)", "10", "4.", "4.555", " 4")),
    ],
    catalog.brand_key: [(" acme-lab-", "ACME LAB"), ("é", "É"), (None, None)],
    catalog.url_key: [
        ("HTTP://A/b//?x#y", "http://a/b"),
        ("a#b?c", "a"),
        ("/?x", None),
    ],
    reviews.clean_description: [
        (" , Light, Warm", "Light, Warm"),
        ("Oily, , ", "Oily,"),
        (",,Dry,,", ",Dry,"),
        ("Dry\t,\n", "Dry"),
        (",", ""),
        (None, None),
    ],
    reviews.classify_skin_type: [
        ("Normal to Dry", "Dry"),
        ("Oily Combination", "Combination"),
        ("oily", "Unknown"),
    ],
    reviews.classify_skin_tone: [
        ("Medium Light", "Light"),
        ("Light, Dark", "Dark"),
        (None, "Unknown"),
    ],
    reviews.classify_undertone: [
        ("Cool Neutral", "Neutral"),
        ("Cool, Warm", "Warm"),
        ("", "Unknown"),
    ],
    reviews.classify_recommendation: [
        ("Ana recommends it", "thumb_up"),
        ("Recommends", "thumb_down"),
        (None, None),
    ],
    reviews.encode_thumb: [
        ("thumb_up", 1),
        ("THUMB_UP", 0),
        ("thumb_down", 0),
        (None, 0),
    ],
    reviews.fill_rating: [(None, 0), (4, 4), (10, 10)],
    reviews.normalize_purchase_point: [
        ("lazada mall", "Lazada"),
        ("Lazada at BORMA", "Borma"),
        ("fd flash sale Shopee", "FD Flash Sale"),
        ("fd  flash sale", "fd  flash sale"),
        (None, None),
    ],
    reviews.classify_platform: [
        ("JD-id", "E-commerce"),
        ("JD\nid", "Other"),
        ("Giant on SHOPEE", "E-commerce"),
        ("giant", "Supermarket"),
        ("Brand Website", "Official Website"),
        ("a daily event", "Event"),
        ("BuKalapak", "Other"),
        (None, "Other"),
    ],
    reviews.resolve_review_date: [
        ("Edited a day ago", AS_OF, date(2025, 2, 14)),
        ("1 or 020 days ago", AS_OF, date(2025, 1, 26)),
        ("99999 days ago", AS_OF, AS_OF - timedelta(days=99_999)),
        ("30 hours ago", AS_OF, AS_OF),
        ("3 jAN 2024", None, date(2024, 1, 3)),
        ("29 Feb 2024", AS_OF, date(2024, 2, 29)),
        ("2 days ago", None, None),
        *(
            (out_of_range, AS_OF, None)
            for out_of_range in (
                "100000 days ago, 2 hours ago",
                "9" * 30 + " days ago",
                "01 Jan 0000",
            )
        ),
        *(
            (invalid, AS_OF, None)
            for invalid in (
                "1 day ago",
                "an hour ago",
                "2 DAYS AGO",
                "31 Feb 2024",
                "07 March 2024",
            )
        ),
        *(
            (invalid, AS_OF, None)
            for invalid in (
                "03 Okt 2024",
                "03 Jan 2024 ",
                "03 Jan 2024\n",
                "2024-01-03",
                "",
                None,
            )
        ),
    ],
    text.words: [
        ("Très CHIC, 2x 很好用。ok", ["très", "chic", "x", "很好用", "ok"]),
        ("50/50", []),
        (None, []),
    ],
}


@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.__name__)
def test_cleaning_rule_returns_expected_values(spark, rule):
    input_df = spark.createDataFrame([case[:-1] for case in CASES[rule]])
    result_df = input_df.withColumn("result", rule(*map(F.col, input_df.columns)))
    assert [tuple(row) for row in result_df.collect()] == CASES[rule]

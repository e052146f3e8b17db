"""A small synthetic test dataset with many nulls, ties, duplicates and unusual strings.

Every column is sampled from a short list of edge-case values, so their combinations occur in every join and
aggregation. All names, texts and malformed pages are fictional.
"""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from dewlake import schemas
from dewlake.functions.urls import REVIEWS_QUERY
from tests import pages
from tests.helpers import make_arrow_table

SITE = pages.SITE
CATEGORY_URLS = [
    None,
    "",
    f"{SITE}/about",
    f"{SITE}/products/mask/clay-7",
    f"{SITE}/products/care/LED wand-2-9?x=1",
]
CATEGORY_URLS += [f"{SITE}/products/care/toner-{number}" for number in range(3)]
CATEGORY_NAMES = [None, "", " ", "Toner", "Toner", "Crème", "é" * 255, "🙂" * 256]
PRODUCT_URLS = [
    None,
    "",
    "gel",
    f"{SITE}/p/acme/gel-1/",
    f"{SITE}/P/ACME/GEL-1?ref=2",
    f"{SITE}/p/acme/gel-2#top",
]
PRODUCT_URLS += [
    f"{SITE}/p/{brand}/gel-{number}"
    for brand in ("acme", "acme-lab")
    for number in range(14)
]
PRICES = [
    None,
    "",
    "Price not available",
    "Rp 9.500",
    "Rp.\xa09.500",
    "Rp. 0",
    "Rp.9.500",
    "Rp. 9.500",
    "9" * 18,
]
PRICES += ["9" * 19, "9" * 51, "Rp. 5\n", "Rp. 1.000 - Rp. 2.000"] + [
    f"Rp. {n}.000" for n in range(10, 130, 8)
] * 2
DATES = [
    None,
    "",
    "a day ago",
    "1 day ago",
    "Edited 12 days ago",
    "007 days ago",
    "100000 days ago",
    "30 hours ago",
]
DATES += [
    "an hour ago",
    "3 Jan 2025",
    "03 jAN 2025",
    "31 Feb 2024",
    "07 March 2024",
    "15 Mar 2025",
    "01 Jul 2024",
]
DATES += ["40 days ago", "10 Feb 2025", " 10 Feb 2025"] + ["10 Feb 2025"] * 6
REVIEW_TEXTS = [
    None,
    "",
    " ",
    "Lovely, LOVELY gel",
    "très chic 🙂",
    "sticky\nand itchy",
    "not bad 50/50",
    "很好用",
]
REVIEW_TEXTS += [f"{word} " * 25 for word in ("soft", "awful", "fresh", "clear")]
STORES = [
    None,
    "",
    "Shopee",
    "SHOPEE",
    "lazada mall",
    "fd flash sale Shopee",
    "JD-id",
    "giant",
    "Brand Website",
]
STORES += ["Beauty Fest", " Corner shop ", "corner SHOP", "BORMA Dago", "x" * 101]
DESCRIPTIONS = [
    None,
    "",
    " , Light, Warm ,",
    "Oily, , ",
    "oily",
    "Normal to Dry, Medium Dark, Cool Neutral",
]
DESCRIPTIONS += ["Oily, Medium Light, Warm", "Combination, Medium, Neutral"] * 3
BATCH_TIMESTAMPS = [
    datetime(2025, 4, 1, 1),
    datetime(2025, 4, 1, 23, 59, 59, 999999),
    datetime(2025, 4, 4),
]


def write_edge_case_inputs(folder, seed=0):
    """Write all input tables to `folder` and return its path as a string."""
    rng = random.Random(seed)
    category_ids = rng.sample([*range(-2, 14), 2**40], 14)
    product_ids = rng.sample([*range(-3, 90), 2**33, 2**45], 70)
    load_times = [None] + [
        datetime(2025, 3, 31, 2) - timedelta(days=days_ago)
        for days_ago in (0, 1, 20, 21, 22, 29, 30, 59, 60)
    ]

    def make_bronze_rows(ids, make_row):
        return [
            make_row(rng) | {"id": row_id, "created_at": rng.choice(load_times)}
            for row_id in ids
        ]

    def make_scraped_rows(count, make_row):
        records = [
            make_row(rng) | {"seq": seq, "batch_ts": rng.choice(BATCH_TIMESTAMPS)}
            for seq in _random_sparse_ids(rng, count)
        ]
        return rng.sample(
            records + rng.choices(records, k=count // 5), count + count // 5
        )

    category_fks = [None, 99, *category_ids[:8]]
    products = [
        row | {"category_id": rng.choice(category_fks)}
        for row in make_bronze_rows(product_ids, _random_product)
    ]
    for duplicate_product in rng.sample(products, 8):
        duplicate_product |= {
            name: products[0][name]
            for name in ("brand_name", "product_name", "price", "product_url")
        }
    product_fks = [None, 999, *product_ids[:50], *[product_ids[1]] * 25]
    reviews = [
        row | {"product_id": rng.choice(product_fks)}
        for row in make_bronze_rows(_random_sparse_ids(rng, 900), _random_review)
    ]
    for duplicate_review in rng.sample(reviews, 250):
        original = rng.choice(reviews)
        duplicate_review |= {
            name: original[name]
            for name in ("product_id", "reviewer_name", "rating", "review_text")
        }
    tables = {
        "bronze_category": make_bronze_rows(category_ids, _random_category),
        "bronze_product": products,
        "bronze_review": reviews,
        "scraped_categories": make_scraped_rows(30, _random_category),
        "scraped_products": make_scraped_rows(160, _random_product),
        "scraped_reviews": make_scraped_rows(400, _random_review),
        "crawl_pages": [
            _random_page(rng) | {"seq": seq} for seq in _random_sparse_ids(rng, 330)
        ],
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def write_empty_inputs(folder):
    """Write an empty Parquet file for each input table."""
    for name in schemas.INPUT_TABLES:
        pq.write_table(make_arrow_table(name, []), folder / f"{name}.parquet")
    return str(folder)


def _random_sparse_ids(rng, count):
    return rng.sample([*range(-5, 2 * count), *range(2**40, 2**40 + count // 4)], count)


def _random_category(rng):
    return {
        "category_name": rng.choice(CATEGORY_NAMES),
        "category_url": rng.choice(CATEGORY_URLS),
    }


def _random_product(rng):
    return {
        "brand_name": rng.choice(
            [None, "", " ", "Acme", "ACME", "Acme Lab", "Ácme", " Acme "]
        ),
        "product_name": rng.choice(
            [None, "", " ", "n" * 256, *(f"Gel {number}" for number in range(20))]
        ),
        "rating": rng.choice(
            [
                None,
                "",
                "4,6",
                "(0)",
                "5",
                "4.5",
                "4.50",
                "4.51",
                "4.6",
                "3.5",
                "10",
                "4.555",
            ]
        ),
        "reviews": rng.choice(
            [None, "(0)", "(3)", "(87) reviews", "(1.2k) (4)", "87", f"({'9' * 19})"]
        ),
        "price": rng.choice(PRICES),
        "product_url": rng.choice(PRODUCT_URLS),
        "category_url": rng.choice(CATEGORY_URLS),
    }


def _random_review(rng):
    return {
        "product_url": rng.choice([*PRODUCT_URLS, f"{SITE}/p/gone"]),
        "reviewer_name": rng.choice(
            [
                None,
                "",
                " ",
                "Ana",
                "ana",
                "Ána",
                "ｚ",
                "🙂",
                "n" * 256,
                *map(str, range(12)),
            ]
        ),
        "reviewer_age": rng.choice([None, "", "19 - 24", "25 - 29"]),
        "reviewer_description": rng.choice(DESCRIPTIONS),
        "rating": rng.choice([None, -1, 0, 1, 2, 3, 4, 5, 5, 5, 5, 10]),
        "thumb": rng.choice(
            [None, "", "THUMB_UP", "thumb_up", "thumb_up", "thumb_down"]
        ),
        "review_text": rng.choice(REVIEW_TEXTS),
        "usage_period": rng.choice([None, "", "1 - 3 months", "1 - 3 Months"]),
        "purchase_point": rng.choice(STORES),
        "review_date": rng.choice(DATES),
    }


def _random_page(rng):
    kind = rng.choices(
        ["landing", "listing", "product", "reviews", "sitemap"], [3, 8, 10, 20, 1]
    )[0]
    parent_url = rng.choice(PRODUCT_URLS[:16])
    page_no = rng.choice([None, 1, 1, 2, 5])
    if kind == "landing":
        url = f"{SITE}/category/{rng.randrange(3)}"
        parent_url = None
        page_no = None
        html = pages.landing(
            *(
                (rng.choice(CATEGORY_NAMES) or "", rng.choice(CATEGORY_URLS))
                for _ in range(6)
            )
        )
    elif kind == "listing":
        parent_url = rng.choice(CATEGORY_URLS)
        url = f"{parent_url or SITE}?page={page_no}"
        cards = (
            pages.product_card(
                rng.choice(PRODUCT_URLS[:16]), rating=rng.choice([None, "4.6"])
            )
            for _ in range(4)
        )
        html = "".join(cards) + rng.choice(
            ["", '<button class="btn btn-load-more">More</button>']
        )
    elif kind == "product":
        url = f"{parent_url or SITE}{rng.choice(['', '?again'])}"
        page_no = None
        html = pages.product_page(rng.choice(PRICES))
    else:
        url = f"{parent_url or SITE}{REVIEWS_QUERY}{page_no}"
        omittable_classes = [None, "profile-age", "recommend", "card-profile-wrapper"]
        omitted_classes = rng.choices(
            omittable_classes, [16, 1, 2, 1], k=rng.randrange(6)
        )
        html = "".join(
            pages.review_card(_random_review(rng), without=css_class)
            for css_class in omitted_classes
        )
    batch_ts = rng.choice(BATCH_TIMESTAMPS)
    return {
        "batch_ts": batch_ts,
        "fetched_at": batch_ts,
        "url": url,
        "page_kind": kind,
        "parent_url": parent_url,
        "page_no": page_no,
        "html": rng.choices([html, None, "", "<h1>Busy</h1>"], [20, 1, 1, 1])[0],
    }

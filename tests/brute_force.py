"""Pure-Python reference implementation of the crawl rules, built on `html.parser`, for verifying the Spark jobs."""

import re
from html.parser import HTMLParser
from itertools import groupby
from urllib.parse import urljoin
from xml.etree.ElementTree import Element, SubElement

import pyarrow.parquet as pq

LENGTH_LIMITS = {
    "category": {"category_name": 255},
    "product": {
        "product_name": 255,
        "brand_name": 255,
        "rating": 50,
        "reviews": 50,
        "price": 50,
    },
    "review": {"reviewer_name": 255, "reviewer_age": 50, "thumb": 50}
    | dict.fromkeys(("usage_period", "purchase_point", "review_date"), 100),
}


class _HtmlTreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("page")]

    def handle_starttag(self, tag, attrs):
        if tag in ("p", "div", "ul", "footer", "aside"):
            self.handle_endtag("p")
        if tag == "li":
            self.handle_endtag("li")
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        tags = [element.tag for element in self.path]
        if tag in tags:
            del self.path[len(tags) - 1 - tags[::-1].index(tag) :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            SubElement(self.path[-1], "#text").text = data


def _parse_html(page):
    builder = _HtmlTreeBuilder()
    builder.feed(page["html"] or "")
    builder.close()
    return builder.path[0]


def _find_by_class(root, css_class):
    return [
        e
        for e in root.iter()
        if e is not root and css_class in e.get("class", "").split()
    ]


def _extract_text(elements):
    if not elements:
        return None
    raw = "".join("\0" if e.tag == "br" else e.text or "" for e in elements[0].iter())
    return "\n".join(
        line.strip(" ") for line in re.sub("[ \t\r\n\f\xa0]+", " ", raw).split("\0")
    ).strip("\n")


def _extract_link(page, elements):
    return (
        urljoin(page["url"], elements[0].get("href"))
        if elements and "href" in elements[0].attrib
        else None
    )


def read_pages(data_dir):
    return sorted(
        pq.read_table(f"{data_dir}/crawl_pages.parquet").to_pylist(),
        key=lambda page: page["seq"],
    )


def filter_by_page_kind(pages, kind):
    return [page for page in pages if page["page_kind"] == kind]


def get_latest_fetches(pages, kind):
    latest = {
        (page["batch_ts"], page["url"]): page
        for page in filter_by_page_kind(pages, kind)
    }
    return sorted(latest.values(), key=lambda page: page["seq"])


def links(page):
    groups = _find_by_class(_parse_html(page), "category-landing-list")
    columns = [
        column
        for group in groups
        for column in _find_by_class(group, "category-landing-column")
    ]
    return [
        {"seq": page["seq"], "link_pos": pos, "batch_ts": page["batch_ts"]}
        | {
            "category_name": _extract_text([a]),
            "category_url": _extract_link(page, [a]),
        }
        for pos, a in enumerate((a for column in columns for a in column.iter("a")), 1)
    ]


def product_cards(page):
    def find_text(card, tag, class_substring):
        return _extract_text(
            [e for e in card.iter(tag) if class_substring in e.get("class", "")]
        )

    return [
        {
            "seq": page["seq"],
            "card_pos": pos,
            "batch_ts": page["batch_ts"],
            "brand_name": find_text(card, "p", "fd-body-md-bold"),
            "product_name": find_text(card, "p", "fd-body-md-regular"),
            "rating": find_text(card, "span", "fd-body-sm-regular"),
            "reviews": find_text(card, "span", "fd-body-sm-regular grey"),
            "product_url": _extract_link(page, [card]),
            "category_url": page["parent_url"],
        }
        for pos, card in enumerate(_find_by_class(_parse_html(page), "product-card"), 1)
    ]


def has_more(page):
    return bool(_find_by_class(_parse_html(page), "btn-load-more"))


def price(page):
    price_text = _extract_text(_find_by_class(_parse_html(page), "product-price"))
    return "Price not available" if price_text is None else price_text


def review_cards(page):
    def extract_info_field(card, index):
        wrappers = (
            [e for e in wrapper if e.tag != "#text"]
            for wrapper in _find_by_class(card, "information-wrapper")
        )
        return _extract_text(
            [
                b
                for children in wrappers
                for p in children[index : index + 1]
                if p.tag == "p"
                for b in p.iter("b")
            ]
        )

    rows = []
    for pos, card in enumerate(_find_by_class(_parse_html(page), "review-card"), 1):
        recommendation = _extract_text(_find_by_class(card, "recommend"))
        profile = _find_by_class(card, "card-profile-wrapper")
        row = {
            "seq": page["seq"],
            "card_pos": pos,
            "batch_ts": page["batch_ts"],
            "page_no": page["page_no"],
            "product_url": page["parent_url"],
            "reviewer_url": _extract_link(page, profile),
            "reviewer_name": _extract_text(_find_by_class(card, "profile-username")),
            "reviewer_age": _extract_text(_find_by_class(card, "profile-age")),
            "reviewer_description": _extract_text(
                _find_by_class(card, "profile-description")
            ),
            "rating": len(_find_by_class(card, "icon-ic_big_star_full")),
            "thumb": (
                None
                if recommendation is None
                else "thumb_up" if "recommends" in recommendation else "thumb_down"
            ),
            "review_text": _extract_text(_find_by_class(card, "text-content")),
            "usage_period": extract_info_field(card, 0),
            "purchase_point": extract_info_field(card, 1),
            "review_date": _extract_text(_find_by_class(card, "review-date")),
        }
        required_fields = (
            "reviewer_name",
            "reviewer_age",
            "review_text",
            "usage_period",
            "purchase_point",
            "review_date",
        )
        rows.append(
            row
            | {
                "malformed": not profile
                or any(row[name] is None for name in required_fields)
            }
        )
    return rows


def scrape_categories(pages):
    return [
        link for page in get_latest_fetches(pages, "landing") for link in links(page)
    ]


def scrape_products(pages):
    product_pages = (
        page
        for page in get_latest_fetches(pages, "product")
        if page["parent_url"] is not None
    )
    prices = {
        (page["batch_ts"], page["parent_url"]): price(page) for page in product_pages
    }
    return [
        card
        | {
            "price": prices.get(
                (card["batch_ts"], card["product_url"]), "Price not available"
            )
        }
        for page in get_latest_fetches(pages, "listing")
        for card in product_cards(page)
    ]


def scrape_reviews(pages):
    """Return the scraped reviews and the `(seq, card_pos)` of each malformed card or empty page that ended a scrape."""

    def get_product_key(page):
        return page["batch_ts"], repr(page["parent_url"])

    reviews, stop_positions = [], []
    sorted_pages = sorted(
        get_latest_fetches(pages, "reviews"),
        key=lambda p: (get_product_key(p), p["page_no"] is None, p["page_no"] or 0),
    )
    for _, review_pages in groupby(sorted_pages, get_product_key):
        empty_page_sentinel = {"card_pos": None, "malformed": True}
        for card in (
            card
            for page in review_pages
            for card in review_cards(page)
            or [empty_page_sentinel | {"seq": page["seq"]}]
        ):
            if card.pop("malformed"):
                stop_positions.append((card["seq"], card["card_pos"]))
                break
            reviews.append(card)
    return (
        sorted(reviews, key=lambda card: (card["seq"], card["card_pos"])),
        stop_positions,
    )


def build_bronze_from_pages(pages):
    """Return the expected bronze categories, products and reviews after all crawls, as records with their URLs."""

    def get_valid_records(
        records, batch_ts, entity_type, parent_type=None, parent_rows=()
    ):
        parent_urls = {row[f"{parent_type}_url"] for row in parent_rows} - {None}
        rows = []
        for record in records:
            within_limits = all(
                len(record[name] or "") <= limit
                for name, limit in LENGTH_LIMITS[entity_type].items()
            )
            url = record.get(f"{entity_type}_url")
            is_first = url is None or all(
                row[f"{entity_type}_url"] != url for row in rows
            )
            has_parent = not parent_type or record[f"{parent_type}_url"] in parent_urls
            if (
                record["batch_ts"] == batch_ts
                and within_limits
                and is_first
                and has_parent
            ):
                rows.append(record)
        return rows

    scraped = scrape_categories(pages), scrape_products(pages), scrape_reviews(pages)[0]
    categories, products, reviews = [], [], []
    for batch_ts in sorted({page["batch_ts"] for page in pages}):
        categories = get_valid_records(scraped[0], batch_ts, "category")
        products = get_valid_records(
            scraped[1], batch_ts, "product", "category", categories
        )
        reviews += get_valid_records(
            scraped[2], batch_ts, "review", "product", products
        )
    return categories, products, reviews

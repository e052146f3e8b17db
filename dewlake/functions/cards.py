"""Site-specific selectors and page parsers, applied to Arrow batches inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import repeat

import pyarrow as pa
import pyarrow.compute as pc

from dewlake.functions.markup import Element, parse

# Product card fields: the first element with this tag whose class attribute contains this substring.
PRODUCT_TEXT_SELECTORS = {
    "brand_name": ("p", "fd-body-md-bold"),
    "product_name": ("p", "fd-body-md-regular"),
    "rating": ("span", "fd-body-sm-regular"),
    "reviews": ("span", "fd-body-sm-regular grey"),
}
# Review card fields: the first element with this CSS class.
REVIEW_TEXT_CLASSES = {
    "reviewer_name": "profile-username",
    "reviewer_age": "profile-age",
    "reviewer_description": "profile-description",
    "recommendation": "recommend",
    "review_text": "text-content",
    "review_date": "review-date",
}
# Other CSS classes used by the site.
CATEGORY_LIST_CLASS = "category-landing-list"
CATEGORY_COLUMN_CLASS = "category-landing-column"
PRODUCT_CARD_CLASS = "product-card"
LOAD_MORE_CLASS = "btn-load-more"
PRICE_CLASS = "product-price"
REVIEW_CARD_CLASS = "review-card"
PROFILE_LINK_CLASS = "card-profile-wrapper"
FULL_STAR_CLASS = "icon-ic_big_star_full"
INFORMATION_CLASS = "information-wrapper"

_CHUNK_BYTES = 1 << 20
_FRAGMENT_BATCH_SIZE = 1000


def _first_text(elements: Iterable[Element]) -> str | None:
    return next((element.text() for element in elements), None)


def category_links(page: Element, url: str) -> list[dict]:
    columns = [
        column
        for group in page.of_class(CATEGORY_LIST_CLASS)
        for column in group.of_class(CATEGORY_COLUMN_CLASS)
    ]
    links = dict.fromkeys(
        link for column in columns for link in column.descendants() if link.tag == "a"
    )
    return [
        {"category_name": link.text(), "category_url": link.link(url)} for link in links
    ]


def product_cards(page: Element, url: str) -> list[dict]:
    return [
        _parse_product_card(card, url) for card in page.of_class(PRODUCT_CARD_CLASS)
    ]


def has_more(page: Element, url: str) -> bool:
    return bool(page.of_class(LOAD_MORE_CLASS))


def price(page: Element, url: str) -> str | None:
    return _first_text(page.of_class(PRICE_CLASS))


def review_cards(page: Element, url: str) -> list[dict]:
    return [_parse_review_card(card, url) for card in page.of_class(REVIEW_CARD_CLASS)]


def _parse_product_card(card: Element, url: str) -> dict:
    descendants = card.descendants()
    record = {
        field: _first_text(
            element
            for element in descendants
            if element.tag == tag and css_class in element.class_text
        )
        for field, (tag, css_class) in PRODUCT_TEXT_SELECTORS.items()
    }
    return record | {"product_url": card.link(url)}


def _parse_review_card(card: Element, url: str) -> dict:
    by_class = {}
    for element in card.descendants():
        for name in element.classes:
            by_class.setdefault(name, []).append(element)
    record = {
        field: by_class[name][0].text()
        for field, name in REVIEW_TEXT_CLASSES.items()
        if name in by_class
    }
    bold_fields = _extract_bold_fields(by_class.get(INFORMATION_CLASS, ()))
    return record | {
        "has_profile": PROFILE_LINK_CLASS in by_class,
        "reviewer_url": (
            by_class[PROFILE_LINK_CLASS][0].link(url)
            if PROFILE_LINK_CLASS in by_class
            else None
        ),
        "rating": len(by_class.get(FULL_STAR_CLASS, ())),
        "usage_period": bold_fields.get(1),
        "purchase_point": bold_fields.get(2),
    }


def _extract_bold_fields(containers: Iterable[Element]) -> dict[int, str]:
    """Return the first bold paragraph text in `containers`, keyed by the paragraph's sibling position (1 or 2)."""
    fields, positions, visited = {}, {}, set()
    for container in containers:
        for element in (
            () if container in visited else (container, *container.descendants())
        ):
            visited.add(element)
            children = [child for child in element.children if type(child) is Element]
            positions.update(zip(children, (1, 2)))
            if (
                element.tag == "p"
                and element in positions
                and fields.get(positions[element]) is None
            ):
                fields[positions[element]] = _first_text(
                    node for node in element.descendants() if node.tag == "b"
                )
    return fields


# Maps each content field to the page kind it applies to and its parser.
FIELD_PARSERS = {
    "links": ("landing", category_links),
    "product_cards": ("listing", product_cards),
    "has_more": ("listing", has_more),
    "price": ("product", price),
    "review_cards": ("reviews", review_cards),
}


def read_pieces(
    content_type: pa.StructType, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run `parse_page_batches` on fragmented pages: one row per HTML `piece`, then a row with the `page` metadata."""
    return parse_page_batches(content_type, _reassemble_pages(batches))


def _reassemble_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the pages completed in each chunk of fragments, buffering partial pages across chunks."""
    chunks = (
        batch.slice(offset, _FRAGMENT_BATCH_SIZE)
        for batch in batches
        for offset in range(0, len(batch), _FRAGMENT_BATCH_SIZE)
    )
    buffer = []
    for chunk in chunks:
        completed_html = []
        for fragment in chunk["piece"].to_pylist():
            if fragment is None:
                completed_html.append("".join(buffer))
                buffer.clear()
            else:
                buffer.append(fragment)
        pages = pa.RecordBatch.from_struct_array(chunk["page"].drop_null())
        yield pages.append_column("html", pa.array(completed_html, pa.large_string()))


def parse_page_batches(
    content_type: pa.StructType, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each page's `html` with parsed `content`, extracting only the `content_type` fields for its page kind.

    Records take far more memory as Python objects than in Arrow, so pages are parsed and yielded in chunks.
    """
    parsers = [(field.name, *FIELD_PARSERS[field.name]) for field in content_type]

    def parse_page(
        kind: str, url: str, html: pa.StringScalar, attribute_cache: dict
    ) -> dict:
        page = parse(html.as_py(), attribute_cache)
        return {
            name: parser(page, url)
            for name, expected_kind, parser in parsers
            if expected_kind == kind
        }

    for batch in batches:
        for pages in _split_batch(batch):
            kinds = pages["page_kind"].to_pylist()
            urls = pages["url"].to_pylist()
            content = pa.array(
                list(map(parse_page, kinds, urls, pages["html"], repeat({}))),
                content_type,
            )
            yield pages.drop_columns(["html"]).append_column("content", content)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks of whole pages, each with about `_CHUNK_BYTES` of HTML."""
    start = size = 0
    for end, length in enumerate(pc.binary_length(batch["html"]).to_pylist(), 1):
        size += length or 0
        if size >= _CHUNK_BYTES or end == len(batch):
            yield batch[start:end]
            start, size = end, 0

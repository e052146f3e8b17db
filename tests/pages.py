"""Builders for synthetic test HTML that follows the site's layout."""

from html import escape

SITE = "https://shop.example"


def _href_attribute(url):
    return "" if url is None else f' href="{escape(url)}"'


def _escape_text(value):
    return escape(value or "").replace("\n", "<br>")


def landing(*links):
    items = "".join(
        f"<li><a{_href_attribute(url)}>{_escape_text(name)}</a>" for name, url in links
    )
    return f'<div class="x category-landing-list"><div class="category-landing-column"><ul>{items}</ul></div></div>'


def product_card(url, brand="Acme", name="Gel", rating="4.6", reviews="(87)"):
    stars = (
        "" if rating is None else f'<span class="x fd-body-sm-regular">{rating}</span>'
    )
    return (
        f'<a class="x product-card"{_href_attribute(url)}><div><p class="fd-body-md-bold">{_escape_text(brand)}'
        f'<p class="fd-body-md-regular">{_escape_text(name)}</div>'
        f'{stars}<span class="fd-body-sm-regular grey">{reviews}</span></a>'
    )


def product_page(price):
    price_html = (
        "" if price is None else f"<DIV CLASS=product-price>{_escape_text(price)}</DIV>"
    )
    return f'<s class="product-price-old">Rp. 1</s>{price_html}'


def review_card(review=None, without=None):
    """Render a card from a dict of raw review values, replacing CSS class `without` to simulate a missing element."""
    fields = {
        name: _escape_text(value)
        for name, value in (review or {}).items()
        if name != "rating"
    }
    stars = '<i class="icon-ic_big_star_full"></i>' * (
        (review or {}).get("rating") or 0
    )
    recommendation = (
        "recommends" if fields.get("thumb") == "thumb_up" else "doesn't recommend"
    )
    card = (
        f'<div class="x review-card"><a class="card-profile-wrapper" href="/user/1">'
        f'<p class="profile-username">{fields.get("reviewer_name", "ana")}'
        f'<p class="profile-age">{fields.get("reviewer_age", "19 - 24")}</p>'
        f'<p class="profile-description">{fields.get("reviewer_description", "Oily")}</p></a>'
        f'<span>{stars}<i class="icon-ic_big_star_empty"></i></span><p class="recommend">Ana {recommendation} this'
        f'<p class="text-content">{fields.get("review_text", "Fine")}</p>'
        f'<div class="information-wrapper"><p>Used: <b>{fields.get("usage_period", "1 week")}</b>'
        f"<p>From: <b>{fields.get('purchase_point', 'Shopee')}</b></div>"
        f'<p class="review-date">{fields.get("review_date", "2 days ago")}</p></div>'
    )
    return card.replace(f'"{without}"', '"other"')

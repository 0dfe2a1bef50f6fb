"""Tests for regex-based HTML selection, checked against a parsed element tree. All pages are synthetic."""

import random

import pytest

from shelfsift.functions.markup import (
    extract_attribute,
    cards,
    child,
    containing,
    select,
    tag,
    text,
)
from shelfsift.functions.sql import let
from shelfsift.functions.text import decoded
from shelfsift.functions.tidying import tidy_html
from shelfsift.queries.pages import offers_from_data_attributes, offers_from_item_cards
from tests.plain.tree import parse
from tests.rows import evaluate, write_tables


def random_page(rng, depth=5):
    def random_attributes():
        classes = " ".join(rng.sample(["a", "b", "a-b", "A"], rng.randint(0, 2)))
        candidates = [
            rng.choice([f'class="{classes}"', f"CLASS = '{classes}'", "class=a"]),
            f"id={rng.choice(['x1', 'y2', 'yx'])}",
            rng.choice(
                [
                    "title=\"<div class='a'> &amp;\"",
                    "title='class=\"b\"'",
                    "data-class=a",
                ]
            ),
            "hidden",
        ]
        return "".join(
            " " + attribute for attribute in rng.sample(candidates, rng.randint(0, 4))
        )

    def random_node():
        kind = rng.choice(
            ["text", "div", "div", "span", "ul", "hidden"] if depth else ["text"]
        )
        if kind == "text":
            return rng.choice(
                ["one", " 2 < 3 > 1 ", "&lt;b&gt;", "\n", f"<img{random_attributes()}>"]
            )
        if kind == "hidden":
            return rng.choice(["<!-- {} -->", "<script>{}</script>"]).format(
                "</div><i class=a>"
            )
        if kind == "ul":
            items = (
                f"<li{random_attributes()}>{random_page(rng, depth - 1)}{rng.choice(['</li>', ''])}"
                for _ in range(rng.randint(0, 3))
            )
            return f"<ul{random_attributes()}>{''.join(items)}</ul>"
        end_tag = rng.choice([f"</{kind.upper()} >"] * 6 + ["", "</span>", "</li>"])
        return f"<{kind}{random_attributes()}>{random_page(rng, depth - 1)}{end_tag}"

    return "".join(random_node() for _ in range(rng.randint(0, 4)))


def found(spark, pages, *path, search=select):
    """Return the direct text and title attribute of every element matching the selector path, per page."""
    values = f"array({text('element')}, {extract_attribute('title', 'element')})"
    decoded_values = f"transform({values}, value -> {decoded('value')})"
    elements = let("page", tidy_html("body"), search("page", *path))
    return evaluate(
        spark, f"transform({elements}, element -> {decoded_values})", body=pages
    )


PATHS = {
    ".a": [tag(classes="a")],
    "div.a.b": [tag("div", "a b")],
    "li": [tag("li")],
    "[id*=x]": [tag(id=containing("x"))],
    "#x1 .a": [tag(id="x1"), tag(classes="a")],
    "div span li": [tag("div"), tag("span"), tag("li")],
    ".a > .a": [tag(classes="a"), child(classes="a")],
    "div > ul > li": [tag("div"), child("ul"), child("li")],
}


@pytest.mark.parametrize("selector", PATHS)
def test_paths_match_same_elements_as_css_selectors(spark, selector):
    rng = random.Random(selector)
    pages = [random_page(rng) for _ in range(200)]
    expected = [
        [
            [element.own_text, element.get("title") or ""]
            for element in parse(page).all(selector)
        ]
        for page in pages
    ]
    assert any(expected)
    actual = found(spark, pages, *PATHS[selector])
    if ">" in selector:
        # Children are grouped by parent, which differs from document order when parents are nested.
        actual, expected = (
            list(map(sorted, results)) for results in (actual, expected)
        )
    assert actual == expected


def test_unclosed_card_excludes_next_card_and_footer(spark):
    page = "<main><div class=card>1<div class=card>2<b>x</main><footer>3</footer>"
    assert found(spark, [page], tag("div", "card"), search=cards) == [
        [["1", ""], ["2", ""]]
    ]


def listings(folder, retailer, *bodies):
    pages = [
        {"retailer": retailer, "url": f"https://a.example/{n}", "body": body}
        for n, body in enumerate(bodies)
    ]
    return write_tables(folder, responses=pages)


def test_unclosed_tags_do_not_misattribute_or_corrupt_prices(spark, tmp_path):
    card = "<div class=product-item><h2 class=product-name><a href=p></a></h2>"
    price = "<meta itemprop=price content=7>"
    folder = listings(
        tmp_path,
        "cardshop",
        f"<div>{card}{card}{price}</div></div>",
        f"<body>{card}<footer>{price}</footer></body>",
        f"{card}<footer>{price}</footer><div><span class=beforeprice>100 SAR</div> 2 left</div>",
    )
    offers = (
        offers_from_item_cards(spark, folder)
        .orderBy("response_id", "pos")
        .select("price", "old_price")
    )
    assert list(map(tuple, offers.collect())) == [
        (None, None),
        (7, None),
        (None, None),
        (7, 100),
    ]


def test_extracts_all_offers_from_deeply_nested_cards(spark, tmp_path):
    fields = "<a class=itemLink href=p></a><b class=itemPrice>5</b>"
    nested_blocks = ["<div>" * 200 + "</div>" * 200, "<ul><li>" * 50 + "</ul>" * 50, ""]
    body = f"<div class=category-products><ul>{''.join(f'<li>{block}{fields}' for block in nested_blocks)}</ul></div>"
    offers = offers_from_data_attributes(
        spark, listings(tmp_path, "tagshop", body)
    ).collect()
    assert [(row.price, row.reject_reason) for row in offers] == [(5, None)] * 3


def test_truncated_page_keeps_preceding_elements(spark):
    pages = [
        f"<p class=a>1</p>{tail}"
        for tail in ("<p class=a title='x", "<!-- <p class=a>", "<script>")
    ]
    assert found(spark, pages, tag("p", "a")) == [[["1", ""]]] * 3


def test_handles_deep_nesting(spark):
    inner = "<div>" * 2000 + "x" + "</div>" * 2000
    page = "<div>" * 500 + f"<div class=a>1{inner}2</div>3" + "</div>" * 500
    assert found(spark, [page], tag(classes="a")) == [[["12", ""]]]


def test_multi_megabyte_page_is_fully_parsed(spark):
    items = "".join(
        f"<li title='{'t' * 50}'><div><b>x</b></div>{n}" for n in range(30_000)
    )
    (elements,) = found(
        spark,
        [f"<div id=x><ul>{items}</ul></div>"],
        tag(id="x"),
        child("ul"),
        child("li"),
    )
    assert [own_text for own_text, _ in elements] == [str(n) for n in range(30_000)]

"""Tests for scalar functions, on known cases and on random inputs checked against reference implementations."""

import html
import random
from decimal import Decimal
from html.entities import html5

import pytest

from shelfsift.functions import documents, money, sql, text, urls
from tests.plain import values
from tests.rows import evaluate


def random_texts(fragments, count=3000, longest=9):
    rng = random.Random(7)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, longest))) for _ in range(count)
    ]


# Price text -> (expected amount from the current parser, expected amount from the legacy parser).
PRICE_CASES = {
    "1,299.00": ("1299.00", "1299.00"),
    "1.299,50": ("1299.50", "1299.50"),
    "SR 45": ("45", "45"),
    "12,5": ("12.50", "12.50"),
    "1,299": ("1299", "1.30"),
    "1,234,567": ("1234567", "1234.57"),
    "99.50 ر.س": ("99.50", "9950"),
    "ر.س 99": ("99", "0.99"),
    "-5.00": (None, "5"),
    "10 - 20": (None, "1020"),
    "2.675": ("2.68", "2.68"),
    "١٬٢٣٤٫٥": ("1234.50", None),
    "1,000,000,000,000,000": ("1e15", "1e12"),
    "9" * 16 + ".995": (None, None),
    "0." + "4" * 60: ("0.44", "0.44"),
    "N/A": (None, None),
    None: (None, None),
}


@pytest.mark.parametrize(
    ("rule", "column"), [(money.amount, 0), (money.legacy_amount, 1)]
)
def test_parses_known_price_texts(spark, rule, column):
    expected = [
        amounts[column] and Decimal(amounts[column]) for amounts in PRICE_CASES.values()
    ]
    assert evaluate(spark, rule("x"), x=PRICE_CASES) == expected


def test_price_parsing_matches_reference_on_random_texts(spark):
    texts = random_texts(
        [*"0159.,- ٣٫٬", ",000", ",299", "SR", "\n", "12345"], longest=6
    )
    assert evaluate(spark, money.amount("x"), x=texts) == list(
        map(values.amount, texts)
    )
    legacy_amounts = evaluate(spark, money.legacy_amount("x"), x=texts)
    assert legacy_amounts == list(map(values.legacy_amount, texts))


def test_percent_off_is_exact_and_truncates_toward_zero(spark):
    expression = money.percent_off(money.amount("price"), money.amount("old"))
    prices = {
        "price": ["199", "0.90", "120.50", "5", "9" * 16],
        "old": ["299", "1", "100", "0", "0.01"],
    }
    assert evaluate(spark, expression, **prices) == [
        33,
        10,
        -20,
        None,
        100 - int("9" * 16) * 10**4,
    ]


def test_every_named_entity_is_decoded(spark):
    names = [name for name in html5 if name.endswith(";")]
    decoded = evaluate(spark, text.decoded("x"), x=[f"a&{name}b" for name in names])
    assert decoded == [f"a{html5[name]}b" for name in names]


def test_numeric_entities_are_decoded_per_html_spec(spark):
    numbers = [
        "#39",
        "#xe8",
        "#X1F600",
        "#146",
        "#129",
        "#65279",
        "#0000065",
        "#x00000041",
    ]
    numbers += ["#0", "#xD800", "#1114112", "#" + "9" * 30, "#x" + "f" * 30]
    texts = [f"&{number};" for number in numbers]
    assert evaluate(spark, text.decoded("x"), x=texts) == list(
        map(html.unescape, texts)
    )


def test_random_texts_are_decoded_once_and_trimmed(spark):
    fragments = [
        "&",
        "amp;",
        "lt;",
        "nbsp;",
        "#39;",
        "#",
        ";",
        "copy",
        "é",
        "😀",
        *" \n\xa0　​",
    ]
    texts = random_texts(fragments)
    expected = [values.trim(values.decode(raw_text)) for raw_text in texts]
    assert evaluate(spark, text.cleaned("x"), x=texts) == expected


def test_extracts_model_codes(spark):
    cases = {
        "Fan pv-1000 X-2000": "PV1000",
        "1000 a1-2-3-4": "A1234",
        "AB-123 (X1234) é1234x": None,
    }
    assert evaluate(spark, text.model_code("x"), x=cases) == list(cases.values())


def test_resolve_url_matches_rfc_3986_examples(spark):
    links = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        ".": "http://a/b/c/",
        "../..": "http://a/",
        "../../../../g": "http://a/g",
        "/./g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
    }
    resolved = urls.resolve_url("link", "'http://a/b/c/d;p?q'")
    assert evaluate(spark, resolved, link=links) == list(links.values())


def test_resolve_url_matches_reference_on_random_links(spark):
    links = random_texts(
        ["/", "/", ".", "..", "../", "a b", "%7C", "?", "#", "x:", "é"], longest=6
    )
    bases = [
        "https://h",
        "https://h/",
        "https://u@h:1/a//b/../c?q=/x#f/",
        "https://h?a/b",
    ]
    bases = [*bases, "h/a", "https:///a", "mailto:x", None] * (len(links) // 8)
    resolved = evaluate(
        spark, urls.resolve_url("nullif(link, '')", "base"), link=links, base=bases
    )
    assert resolved == list(map(values.resolve, links, bases))


def test_query_params_are_matched_by_exact_name(spark):
    input_urls = ["/a&p=1", "/a?p=1", "/a?up=1&p=2&pp=3#f", "/a?x=?p=1#&p=2"]
    assert evaluate(spark, urls.get_query_param("x", "p"), x=input_urls) == [
        "",
        "1",
        "2",
        "",
    ]
    expected_after_remove = ["/a&p=1", "/a", "/a?up=1&pp=3#f", "/a?x=?p=1#&p=2"]
    assert (
        evaluate(spark, urls.remove_query_param("x", "p"), x=input_urls)
        == expected_after_remove
    )
    expected_after_set = [
        "/a&p=1?p=9",
        "/a?p=9",
        "/a?up=1&p=9&pp=3#f",
        "/a?x=?p=1&p=9#&p=2",
    ]
    assert (
        evaluate(spark, urls.set_query_param("x", "p", "4 + 5"), x=input_urls)
        == expected_after_set
    )


def test_image_path_matches_reference_on_random_urls(spark):
    image_urls = [
        "https://cdn.example" + path for path in random_texts([*"/..?#", "a", "JPG"])
    ]
    codes = ["F1/B", None] * (len(image_urls) // 2)
    paths = evaluate(
        spark,
        urls.image_path("images", "'shop'", "code", "x"),
        code=codes,
        x=image_urls,
    )
    assert paths == [
        values.image_path("shop", *pair) for pair in zip(codes, image_urls)
    ]


def test_only_well_formed_json_objects_are_parsed(spark):
    valid = ['{"a": 1}', ' {"a":"0","a":"1","b":{"c":[{}]}}\n']
    invalid = [
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} x',
        "{'a': 1}",
        '[{"a": 1}]',
        '{"a":1,"b":tru}',
        "",
    ]
    invalid += [
        '{"a":1},"x":1',
        '{"a":1},"complete":true}',
        '{"a":1}]',
        '{"a":1,2:3}',
        '{"a":01}',
    ]
    parsed = evaluate(
        spark, documents.parsed("x", "struct<a: string>") + ".a", x=valid + invalid
    )
    assert parsed == ["1"] * len(valid) + [None] * len(invalid)


def test_json_numbers_are_preserved_verbatim(spark):
    numbers = ["12000000.5", "0.0005", "5.10", "1234567890123456.78", "-0", "1.5E3"]
    texts = [f'{{"b": ["\\"1, ", -2], "a": {number} }}' for number in numbers]
    for parse in (documents.parsed, documents.parsed_start):
        assert (
            evaluate(spark, parse("x", "struct<a: string>") + ".a", x=texts) == numbers
        )


def test_leading_json_object_allows_duplicate_keys_but_must_be_well_formed(spark):
    texts = [
        '{"x":1,"a":1,"x":{"y":1,"y":2}};run()',
        '{"a":1,"b":[',
        """{"a":1,'b':2}""",
        '[{"a":1}]',
        "",
    ]
    assert evaluate(spark, documents.parsed_start("x", "a string") + ".a", x=texts) == [
        "1",
        None,
        None,
        None,
        None,
    ]


def test_canonicalize_json_preserves_values_and_sorts_keys_by_code_point(spark):
    raw_json = r"""{"s": {"😀": 4.0, "Ａ": [1.10, "2", {"n": {}, "a": []}], "n": 0, "k": "}", "k": null, "é\"": "é"}}"""
    (canonical,) = evaluate(
        spark,
        documents.canonicalize_json(
            documents.extract_json_member("x", "s"), {"n": "value || '.5'"}
        ),
        x=[raw_json],
    )
    assert (
        canonical
        == r"""{"k":null,"n":0.5,"é\"":"é","Ａ":[1.10,"2",{"a":[],"n":{}}],"😀":4.0}"""
    )


@pytest.mark.parametrize(
    "odd_text", ["it's", "a\\n\\", "${spark.app.name}", "`a`.b, (c)\n", "%_😀"]
)
def test_sql_literals_and_identifiers_escape_special_characters(spark, odd_text):
    identifier = sql.identifier(odd_text)
    row = (
        spark.range(1)
        .selectExpr(f"{sql.literal(odd_text)} AS {identifier}")
        .selectExpr(identifier)
        .first()
    )
    assert row.asDict() == {odd_text: odd_text}

"""Plain-Python helpers for parsing and normalizing text, price and URL values."""

import hashlib
import html
import json
import re
from decimal import ROUND_HALF_UP, Context, Decimal
from html.entities import html5

WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)

RUN_KEY = ("retailer", "locale", "run_id")


def get_values(row, *columns):
    return tuple(row[column] for column in columns)


def first_by(rows, key, order_by):
    """Return a dict mapping each key to its first row when sorted by `order_by`."""
    first_rows = {}
    for row in sorted(rows, key=lambda row: get_values(row, *order_by)):
        first_rows.setdefault(get_values(row, *key), row)
    return first_rows


def last_by(rows, key, order_by):
    return {
        get_values(row, *key): row
        for row in sorted(rows, key=lambda row: get_values(row, *order_by))
    }


def trim(text):
    return None if text is None else text.strip(WHITE_SPACE) or None


def decode(text):
    def decode_entity(match):
        if match[1].startswith("#"):
            return html.unescape(match[0])
        return html5.get(match[1], match[0])

    return text and re.sub(
        r"&(#[0-9]+;|#[xX][0-9a-fA-F]+;|[A-Za-z0-9]+;)", decode_entity, text
    )


def joined(*parts):
    return None if None in parts else "".join(parts)


def join_path_levels(*levels):
    return "/".join(filter(None, map(trim, levels))) or None


def fill_template(template, key):
    return None if template is None or key is None else template.replace("{}", key)


def integer(text):
    return (
        int(text)
        if isinstance(text, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", text)
        else None
    )


def _to_cents(number):
    value = Decimal(number).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=1000))
    return value if value < 10**16 else None


def amount(text):
    text = (text or "").translate(str.maketrans("٠١٢٣٤٥٦٧٨٩٫٬", "0123456789.,"))
    numbers = re.findall(r"-?[0-9]+(?:[.,][0-9]+)*", text)
    if len(numbers) != 1 or numbers[0].startswith("-"):
        return None
    *integer_parts, fraction = re.split("[.,]", numbers[0])
    if not integer_parts or re.fullmatch(r"[0-9]{1,3}(,[0-9]{3})+", numbers[0]):
        return _to_cents("".join([*integer_parts, fraction]))
    return _to_cents("".join(integer_parts) + "." + fraction)


def legacy_amount(text):
    integer_part, separator, fraction = (text or "").replace(",", ".").rpartition(".")
    number = (
        re.sub("[^0-9]", "", integer_part) + separator + re.sub("[^0-9]", "", fraction)
    )
    return _to_cents(number) if number.strip(".") else None


def reject_reason(retailer, url, price_text, old_price_text):
    if url is None:
        return "no_url"
    if amount(price_text) is None:
        return "bad_price"
    if (
        trim(old_price_text)
        and amount(old_price_text) is None
        and retailer != "cardshop"
    ):
        return "bad_old_price"
    return None


def _split(url):
    pattern = r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"
    return re.fullmatch(pattern, url, re.DOTALL).groups("")


def _remove_dot_segments(path):
    """Remove dot segments per RFC 3986, section 5.2.4. The path must be empty or start with a slash."""
    segments = []
    while path:
        segment = re.match("/[^/]*", path)[0]
        path = path[len(segment) :]
        if segment in ("/.", "/.."):
            path = path or "/"
            segments = segments[:-1] if segment == "/.." else segments
        else:
            segments.append(segment)
    return "".join(segments)


def resolve(link, base):
    """Resolve a link against a base URL per RFC 3986, section 5.2.2."""
    link = trim(link)
    if link is None:
        return None
    scheme, authority, path, query, fragment = _split(link)
    if scheme:
        return link
    scheme, base_authority, base_path, base_query, _ = _split(trim(base) or "")
    if not scheme or len(base_authority) <= 2:
        return None
    if not authority and not path:
        return scheme + base_authority + base_path + (query or base_query) + fragment
    if not authority and not path.startswith("/"):
        path = base_path.rpartition("/")[0] + "/" + path
    return (
        scheme
        + (authority or base_authority)
        + _remove_dot_segments(path)
        + query
        + fragment
    )


def is_on_site(url, domain):
    scheme, authority, *_ = _split(url)
    host = authority[2:].rpartition("@")[2].partition(":")[0].lower() if scheme else ""
    return (
        domain is None or host == domain.lower() or host.endswith("." + domain.lower())
    )


def image_path(retailer, ean, image_url):
    if image_url is None:
        return ""
    stem = (trim(ean) or hashlib.sha256(image_url.encode()).hexdigest()).replace(
        "/", "_"
    )
    _, dot, extension = _split(image_url)[2].split("/")[-1].lstrip(".").rpartition(".")
    return f"images/{retailer}/{stem}{dot and dot + extension}"


def merge_pairs_to_json(pairs):
    merged = {trim(key): trim(value) for key, value in pairs if trim(key)}
    return compact_json(merged)


def compact_json(value):
    return json.dumps(value, sort_keys=True, ensure_ascii=False, separators=(",", ":"))

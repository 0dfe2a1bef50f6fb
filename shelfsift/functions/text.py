"""Text helpers for trimming, entity decoding and normalizing brands, codes and category paths."""

from __future__ import annotations

from html.entities import html5, name2codepoint

from shelfsift.functions.sql import case_when, let, literal

# Placeholder that shops use in the brand field of unbranded products.
NO_BRAND = "Non Branded"

_ENTITY = r"&(?:[A-Za-z][A-Za-z0-9]*|#[0-9]+|#[xX][0-9A-Fa-f]+);"

# All named HTML entities as one lookup string of "<characters>&<name>;<separator>" entries.
# Common entities come first, so most lookups scan only the first few kilobytes.
_SEPARATOR = "\x1f"
_NAMED_ENTITIES = "".join(
    f"{html5[name]}&{name}{_SEPARATOR}"
    for name in sorted(
        html5, key=lambda name: (name[:-1] not in name2codepoint, html5[name])
    )
    if name.endswith(";")
)

# HTML decodes numeric references 128 to 159 as Windows-1252, so "&#146;" is a curly apostrophe.
_C1_CONTROLS = "".join(map(chr, range(128, 160)))
_WINDOWS_1252 = "".join(
    control.encode("latin-1").decode("cp1252", "ignore") or control
    for control in _C1_CONTROLS
)


def extract(text: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from the first match of a Java regex; '' if there is no match."""
    return f"regexp_extract({text}, {literal(pattern)}, {group})"


def extract_all(text: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from every match of a Java regex, as an array."""
    return f"regexp_extract_all({text}, {literal(pattern)}, {group})"


def remove_matches(text: str, pattern: str) -> str:
    """Remove all matches of a Java regex from the text."""
    return f"regexp_replace({text}, {literal(pattern)}, '')"


def matches(text: str, pattern: str) -> str:
    """Check whether a Java regex matches anywhere in the text."""
    return f"rlike({text}, {literal(pattern)})"


def trim_to_null(text: str) -> str:
    """Trim leading and trailing Unicode whitespace; null if the result is empty."""
    trimmed_matches = extract_all(text, r"(?Us)\S(?:.*\S)?", 0)
    return f"get({trimmed_matches}, 0)"


def decoded(text: str) -> str:
    """Decode HTML entities in a single pass, leaving unknown entities and bare ampersands unchanged."""
    decoded_token = case_when(
        [
            (f"NOT {matches('piece', '^' + _ENTITY)}", "piece"),
            ("startswith(piece, '&#')", _decode_numeric_entity("piece")),
        ],
        _decode_named_entity("piece"),
    )
    tokens = extract_all(text, f"{_ENTITY}|[^&]+|&", 0)
    decoded_text = f"array_join(transform({tokens}, piece -> {decoded_token}), '')"
    return f"if(contains({text}, '&'), {decoded_text}, {text})"


def _decode_named_entity(entity: str) -> str:
    prefix = f"substring_index({literal(_NAMED_ENTITIES)}, {entity}, 1)"
    replacement = f"substring_index({prefix}, {literal(_SEPARATOR)}, -1)"
    return let("found", replacement, f"if(found = '', {entity}, found)")


def _decode_numeric_entity(entity: str) -> str:
    hexadecimal = extract(entity, "^&#[xX]0*([0-9A-Fa-f]{1,6});")
    decimal = extract(entity, "^&#([0-9]+);")
    code_point = f"coalesce(try_cast({decimal} AS int), try_cast(conv({hexadecimal}, 16, 10) AS int))"
    is_valid_code_point = (
        "point BETWEEN 1 AND 1114111 AND point NOT BETWEEN 55296 AND 57343"
    )
    character = "decode(unhex('0000FEFF' || lpad(hex(point), 8, '0')), 'UTF-32')"
    mapped = (
        f"translate({character}, {literal(_C1_CONTROLS)}, {literal(_WINDOWS_1252)})"
    )
    return let("point", code_point, f"if({is_valid_code_point}, {mapped}, '�')")


def cleaned(text: str) -> str:
    """Decode HTML entities, then trim whitespace; null if the result is empty."""
    return trim_to_null(decoded(text))


def replace_apostrophes_with_backticks(text: str) -> str:
    """Replace apostrophes with backticks to match the legacy loader's storage format."""
    return f"replace({text}, '\\'', '`')"


def first_word(text: str) -> str:
    """Return the text before the first space, used as a fallback when a shop provides no brand."""
    return f"substring_index({text}, ' ', 1)"


def brand(text: str) -> str:
    """Return the brand name, or null if it is the placeholder for unbranded products."""
    return f"nullif({text}, {literal(NO_BRAND)})"


def strip_label(text: str) -> str:
    """Strip everything through the last colon, if any, and trim: 'Model: F1/B' becomes 'F1/B'."""
    return trim_to_null(f"substring_index({text}, ':', -1)")


def category_path(*levels: str) -> str:
    """Join the non-null levels (strings or string arrays) with '/'; null if the result is empty."""
    return f"nullif(concat_ws('/', {', '.join(levels)}), '')"


def normalize_spec_name(key: str) -> str:
    """Normalize a specification key to a column name: 'Main Colour' becomes 'main_colour'."""
    return f"translate(lower({trim_to_null(key)}), ' `', '_\\'')"


def words(text: str) -> str:
    """Split the text on whitespace and return the distinct lowercase tokens."""
    tokens = extract_all(f"lower({text})", r"(?U)\S+", 0)
    return f"array_distinct({tokens})"


def model_code(product_name: str) -> str:
    """Extract the manufacturer's model code, normalized so that 'pv-1000' and 'PV1000' are equal.

    The code is the first word of ASCII letters, digits and hyphens that contains a letter and at least
    four digits. Returns null if the product name has no such word.
    """
    pattern = (
        r"(?<![^ ])(?=[0-9-]*[A-Za-z])(?=(?:[A-Za-z-]*[0-9]){4})[A-Za-z0-9-]++(?![^ ])"
    )
    return f"upper(replace(get({extract_all(product_name, pattern, 0)}, 0), '-', ''))"

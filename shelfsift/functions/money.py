"""Parse English and Arabic price strings into exact decimal amounts."""

from __future__ import annotations

from shelfsift.functions.sql import literal
from shelfsift.functions.text import extract, remove_matches

MONEY_TYPE = "decimal(18,2)"

# Arabic-Indic digits, the Arabic decimal and thousands separators, and their ASCII equivalents.
_ARABIC_NUMERIC_CHARS = "٠١٢٣٤٥٦٧٨٩٫٬"
_ASCII_NUMERIC_CHARS = "0123456789.,"

_SINGLE_NUMBER = r"\A\D*+(?<!-)(\d++(?:[.,]\d++)*+)\D*+\z"
_NOT_LAST_SEPARATOR = r"[.,](?=\d+[.,])"
_LAST_THOUSANDS_COMMA = r",(?=\d{3}\z)(?<=\A\d{1,3}(?:,\d{3}){0,5},)"


def amount(text: str) -> str:
    """Parse a price string as a decimal; null unless it contains exactly one non-negative number.

    Commas between groups of three digits are thousands separators; otherwise the last separator is
    the decimal point. For example, '1,299' is 1299.00, '1.299,50' is 1299.50 and '10 - 20' is null.
    Amounts are rounded half up to two decimal places.
    """
    normalized = f"translate({text}, {literal(_ARABIC_NUMERIC_CHARS)}, {literal(_ASCII_NUMERIC_CHARS)})"
    number = extract(normalized, _SINGLE_NUMBER)
    ungrouped = remove_matches(number, f"{_NOT_LAST_SEPARATOR}|{_LAST_THOUSANDS_COMMA}")
    return f"try_cast(replace({ungrouped}, ',', '.') AS {MONEY_TYPE})"


def legacy_amount(text: str) -> str:
    """Parse a price using the legacy loader's rules, for comparison with the tables it wrote.

    That loader treated the last dot or comma anywhere in the text as the decimal point and ignored
    all other non-digits, so '1,299' is 1.30 and '10 - 20' is 1020.00.
    """
    digits = remove_matches(f"replace({text}, ',', '.')", r"[^0-9.]|\.(?=[^.]*\.)")
    return f"try_cast({digits} AS {MONEY_TYPE})"


def percent_off(price: str, old_price: str) -> str:
    """Compute the discount in whole percent, truncated toward zero; null if the old price is null or zero."""
    # Subtract the remainder first to keep the division exact; "div" would overflow on extreme prices.
    scaled_discount = f"100 * ({old_price} - {price})"
    percent = f"try_divide({scaled_discount} - try_mod({scaled_discount}, {old_price}), {old_price})"
    return f"CAST({percent} AS decimal(21,0))"

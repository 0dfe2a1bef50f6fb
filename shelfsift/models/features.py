"""Feature preprocessing shared by the models."""

from __future__ import annotations

from shelfsift.functions import text


def tokenize_name(name: str) -> str:
    """Return SQL that splits a name into words, removing hyphens and apostrophes as they vary by retailer."""
    return text.words(f"translate({name}, '-`\\'', '')")


def normalize_label(label: str) -> str:
    """Return SQL that lowercases a brand or category and converts the legacy loader's backticks to apostrophes."""
    return f"lower(translate({label}, '`', '\\''))"

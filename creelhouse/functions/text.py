"""Helpers for cleaning manually entered text."""

from __future__ import annotations

from creelhouse.functions.sql import literal


def matches(text: str, pattern: str) -> str:
    """Check whether ``text``, including any trailing newline, fully matches ``pattern``."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    whitespace_pattern = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
    return f"regexp_replace({text}, {literal(whitespace_pattern)}, '')"


def trim_to_null(text: str) -> str:
    """Trim spaces (U+0020 only) from ``text``, returning null if the result is empty."""
    return f"nullif(trim({text}), '')"


def parse_int(text: str) -> str:
    """Parse ASCII digits, with optional sign and padding, as a 32-bit integer; null if invalid."""
    return f"IF({matches(text, ' *[+-]?[0-9]+ *')}, try_cast({text} AS INT), NULL)"


def or_label(text: str, label: str, placeholder: str | None = None) -> str:
    """Return ``text``, falling back to ``label`` if it is null or equals ``placeholder``."""
    cleaned_text = (
        text if placeholder is None else f"nullif({text}, {literal(placeholder)})"
    )
    return f"coalesce({cleaned_text}, {literal(label)})"

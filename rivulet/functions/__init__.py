"""Column expressions shared by the jobs: tokenising, decoding, JSON."""

from rivulet.functions.text import (
    json_field_text,
    strip_whitespace,
    text_column,
    tokens,
    utf8_text,
)

__all__ = [
    "json_field_text",
    "strip_whitespace",
    "text_column",
    "tokens",
    "utf8_text",
]

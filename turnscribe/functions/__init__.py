"""Column expressions shared by the jobs."""

from turnscribe.functions.names import base_name, stem
from turnscribe.functions.text import (
    CONFIDENCE_THRESHOLD,
    CONTINUATIONS,
    WHITESPACE,
    pieces,
    starts_with_any,
    strip_ws,
    term,
)

__all__ = [
    "CONFIDENCE_THRESHOLD",
    "CONTINUATIONS",
    "WHITESPACE",
    "base_name",
    "pieces",
    "starts_with_any",
    "stem",
    "strip_ws",
    "term",
]

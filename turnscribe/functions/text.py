"""Text expressions used by the transcript rules and the term analytics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.strip() removes (str.isspace()): U+0009-000D,
# U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f "
    "\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Opening strings that mark an utterance as continuing the previous speaker's turn.
# The test is a case-sensitive prefix test with no word boundary.
CONTINUATIONS = ("and", "but", "or", "so")

# Words kept in utterances have at least this recognizer confidence (inclusive).
CONFIDENCE_THRESHOLD = 0.8


def strip_ws(col: Column | str) -> Column:
    """Remove Unicode whitespace at both ends, as Python's ``str.strip()`` does.

    Spark's ``trim`` only removes spaces, so tabs, newlines and no-break spaces
    would survive it.
    """
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def term(col: Column | str) -> Column:
    """Normalized vocabulary term of a recognized word.

    Strip whitespace at both ends, remove every ``?``, then lower-case. An empty
    result means the word carries no term.
    """
    return F.lower(F.replace(strip_ws(col), F.lit("?"), F.lit("")))


def starts_with_any(col: Column, prefixes=CONTINUATIONS) -> Column:
    """True when ``col`` starts with one of ``prefixes`` (case-sensitive)."""
    out = F.lit(False)
    for p in prefixes:
        out = out | col.startswith(p)
    return out


def pieces(col: Column | str) -> Column:
    """Non-empty pieces of a text split on single spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(c, " "), lambda x: x != F.lit(""))

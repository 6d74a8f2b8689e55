"""Text normalisation of names as submitted by reporters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode white-space character (tab, newline, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space, the
# en-quad..hair spaces, line and paragraph separators, narrow no-break,
# medium mathematical and ideographic spaces) plus the ASCII file, group,
# record and unit separators.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_RUN = "[" + "".join(f"\\u{ord(c):04x}" for c in WHITESPACE_CHARS) + "]+"

# Text tokens that mean "no value" once upper-cased.
MISSING_TOKENS = ("NAN",)


def normalize_name(col: "Column | str") -> Column:
    """Upper-case, collapse white space to one space, trim; 'NAN' becomes null.

    To pick rows by whether a name is null, ask ``has_name`` of the text as submitted: a filter on
    the result would normalise every name once more, below the projection.  translate() maps
    every white-space character to a blank by table lookup before one regex
    collapses blank runs.
    """
    c = F.col(col) if isinstance(col, str) else col
    spaced = F.trim(F.translate(F.upper(c), WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS)))
    return F.nullif(F.regexp_replace(spaced, " {2,}", " "), F.lit(MISSING_TOKENS[0]))


def has_name(col: "Column | str") -> Column:
    """Whether ``normalize_name`` gives a value for the text, blank or not; told without normalising it."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.upper(F.btrim(c, F.lit(WHITESPACE_CHARS))).isin(*MISSING_TOKENS)


def blank_to_null(col: "Column | str") -> Column:
    """Null for the empty string; other values unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def strip_all(col: "Column | str") -> Column:
    """Trim every kind of leading and trailing white space, not only blanks."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", "")


def contains_any(col: "Column | str", keywords: Iterable[str]) -> Column:
    """True when the text contains any keyword (case-sensitive); null text is false."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.lit(False)
    for k in keywords:
        expr = expr | c.contains(k)
    return F.coalesce(expr, F.lit(False))

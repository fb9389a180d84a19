"""Tokenisation of free text and classification of stop-list entries.

A token is a maximal run of ASCII letters and digits, lowercased. Every other character
(punctuation, apostrophes, accented and non-Latin letters, ligatures, the Kelvin sign ...)
separates tokens. Replacement happens before lowercasing, so characters whose lowercase
form is ASCII (the Kelvin sign, dotted capital I) never turn into letters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# what a token may contain, and therefore what a stop entry must look like to ever match
TOKEN_PATTERN = r"^[a-z0-9]+\z"
_SEPARATORS = r"[^a-zA-Z0-9]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """The non-empty tokens of a line, in order, as ``array<string>``; null for a null line.

    ``array_remove`` drops the empty strings that leading separators leave; unlike a lambda
    filter it runs in generated code.
    """
    spaced = F.lower(F.regexp_replace(_col(line), _SEPARATORS, " "))
    return F.array_remove(F.split(spaced, " "), "")


def token_count(line: Column | str) -> Column:
    """Number of tokens in a line; 0 for a null line."""
    return F.when(_col(line).isNull(), F.lit(0)).otherwise(F.size(tokens(line)))


def matchable(entry: Column | str) -> Column:
    """True when a stop entry could equal a token: non-empty and only ``a-z0-9``."""
    return F.coalesce(_col(entry).rlike(TOKEN_PATTERN), F.lit(False))


def entries(body: Column | str) -> Column:
    """The comma-separated entries of a stop-list body, exactly as written, empties kept."""
    return F.split(_col(body), ",", -1)

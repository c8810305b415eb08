"""Tokenisers and text utilities."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from chattermill.functions.columns import ColumnOrName, to_column

Tokeniser = Callable[[Column], Column]
"""Turns a text column into a column of arrays of strings."""

_MENTION_OR_LINK = r"(?<!\P{IsWhite_Space})(?:@|https?://)\P{IsWhite_Space}*+"
_TERM = r"[\p{L}\p{M}\p{N}]{3,}+"


def split_words(text: ColumnOrName) -> Column:
    """Split text on single spaces, dropping trailing empty tokens and leaving the rest unchanged.

    For example, ``" a b "`` gives ``["", "a", "b"]``, an empty string gives ``[""]``, and all spaces give ``[]``.
    """
    trimmed = F.rtrim(text)
    is_all_spaces = (trimmed == "") & (to_column(text) != "")
    return F.when(is_all_spaces, F.array()).otherwise(F.split(trimmed, " "))


def normalized_terms(text: ColumnOrName) -> Column:
    """Extract lowercased tokens of three or more Unicode letters, marks or numbers, ignoring mentions and URLs."""
    cleaned_text = F.regexp_replace(F.lower(text), _MENTION_OR_LINK, "")
    return F.regexp_extract_all(cleaned_text, F.lit(_TERM), 0)


def utf16_length(text: ColumnOrName) -> Column:
    """Return the length in UTF-16 code units. Characters above U+FFFF count as two."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("bigint")


def replace_line_breaks(text: ColumnOrName, replacement: str) -> Column:
    """Replace each CR and each LF with ``replacement``."""
    text = to_column(text)
    # Check first: contains is several times faster than regexp_replace, and line breaks are rare.
    has_line_breaks = text.contains("\n") | text.contains("\r")
    return F.when(
        has_line_breaks, F.regexp_replace(text, r"[\r\n]", replacement)
    ).otherwise(text)

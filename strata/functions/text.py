"""Tokenising text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.split() sees it: the Unicode White_Space
# property plus the information separators U+001C to U+001F.
WHITESPACE_CLASS = r"\p{IsWhite_Space}\x{1C}-\x{1F}"

# Word separators: runs of the 32 ASCII punctuation characters
# !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ (Java's \p{Punct}) and of whitespace.
WORD_SEPARATORS = r"[\p{Punct}" + WHITESPACE_CLASS + r"]+"

# Token separators of the plain whitespace count: space, tab, line feed,
# carriage return and form feed only.
ASCII_WHITESPACE_SEPARATORS = r"[ \t\n\r\f]+"


def word_pieces(text: Column) -> Column:
    """Words of ``text`` in their own case; may contain empty strings at the edges.
    Lower-case each piece by itself: how a letter is lowered can depend on whether
    it ends the word."""
    return F.split(text, WORD_SEPARATORS)


def whitespace_tokens(text: Column) -> Column:
    """Case-preserving tokens of ``text`` split on ASCII whitespace."""
    return F.split(text, ASCII_WHITESPACE_SEPARATORS)

"""Text decoding, tokenizing and case folding.

Lines split on the space character U+0020 only. Every piece is a word,
including the empty pieces that doubled, leading and trailing spaces produce;
tabs, carriage returns and punctuation stay inside words. Case folding is
Unicode full lower-case mapping (final sigma and dotted capital I included),
applied to each word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.functions.common import col_of


def decode_utf8(c) -> Column:
    """Bytes to text; each maximal invalid UTF-8 subsequence becomes U+FFFD."""
    return F.make_valid_utf8(col_of(c).cast("binary"))


def is_valid_utf8(c) -> Column:
    """True when the bytes are valid UTF-8, null for null input."""
    return F.is_valid_utf8(col_of(c).cast("binary"))


def split_words(c) -> Column:
    """Array of the words of a line; null for a null line."""
    return F.split(col_of(c), " ", -1)


def fold_case(c) -> Column:
    return F.lower(col_of(c))


def first_char(c) -> Column:
    return F.substring(col_of(c), 1, 1)


def char_length(c) -> Column:
    """Length in Unicode code points."""
    return F.char_length(col_of(c))

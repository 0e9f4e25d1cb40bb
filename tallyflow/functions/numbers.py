"""Reading numbers sent as text by the numeric-prefix rule.

After leading blanks (space, tab, line feed, vertical tab, form feed, carriage
return) the longest prefix of the form ``[+-] digits [. digits]`` or
``[+-] . digits``, optionally followed by an exponent ``e|E [+-] digits``, is
the number. It is read as a double and rounded to float32 (so ``1e400`` is
infinite and ``1e-400`` is zero). Text without such a prefix reads as 0, as
``atof`` would return. Only ASCII decimal digits count: ``nan``, ``inf``, hex
and other scripts' digits have no numeric prefix.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.functions.common import col_of

NUMERIC_PREFIX = (r"^[ \t\n\x0B\f\r]*"
                  r"([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)")


def numeric_prefix(c) -> Column:
    """The numeric prefix as text; '' when there is none, null for null."""
    return F.regexp_extract(col_of(c), NUMERIC_PREFIX, 1)


def has_number(c) -> Column:
    """True when the text starts (after blanks) with a numeric prefix."""
    return F.coalesce(numeric_prefix(c) != "", F.lit(False))


def parse_number(c) -> Column:
    """The float32 value of the numeric prefix; 0 when there is none or null."""
    value = numeric_prefix(c).try_cast("double").cast("float")
    return F.coalesce(value, F.lit(0.0).cast("float"))

"""Small numeric and string expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def positive_zero(c) -> Column:
    """Report -0.0 as 0.0 and leave every other value (NaN, null) alone."""
    c = col_of(c)
    return F.when(c == 0, F.lit(0.0).cast("float")).otherwise(c)


def nan_to_null(c) -> Column:
    """NaN becomes null, so min and max skip it (Spark ranks NaN highest)."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def ascii_lower(c) -> Column:
    """Lower-case A-Z only; other characters, accented or not, stay as they are."""
    return F.translate(col_of(c), _UPPER, _LOWER)

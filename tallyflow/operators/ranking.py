"""Top-N rows per group by one ranked window.

Spark keeps only the first N rows of each group in every task before it
shuffles, so a hot group sends at most N rows per task to the final ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n in ``rank_col``.

    The ordering must be total (ties broken by a unique column) for the
    result to be deterministic.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    within = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(within)).where(F.col(rank_col) <= n)

"""Records of a feed as its values arrive, from extremes kept between micro-batches.

A value is a record when no earlier value of its feed (by position, not by
arrival) is beyond it. Values that arrive later can only end a record, never
make one. So it is enough to hand on each value that is a record among those
known when it arrives: the final records are found among these few.

The feed is cut into blocks of consecutive positions. State is one pair of
extremes for each block, with the positions where they occur first, and a
value that arrives late updates its own block alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tallyflow.operators.extremes import DEFAULT_BLOCK

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, which this kind of state requires."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ON_DISK)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(PROVIDER)
        else:
            spark.conf.set(PROVIDER, before)


class BlockRecords(StatefulProcessor):
    """Values of one block that are records among those known so far."""

    def __init__(self, value: str, order: str):
        self.value, self.order = value, order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.extremes = handle.getValueState("extremes", "low double, low_at long, high double, high_at long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known = self.extremes.get() if self.extremes.exists() else None
        for frame in rows:
            frame = frame[frame[self.value].notna()].sort_values(self.order, kind="stable")
            if not len(frame):
                continue
            values, order = frame[self.value].to_numpy(np.float64), frame[self.order].to_numpy()
            low, low_at, high, high_at = known or (np.nan, 0, np.nan, 0)
            # fmin and fmax skip NaN, which stands for "nothing known".
            earlier = np.r_[np.nan, values[:-1]]
            lows = np.fmin(np.fmin.accumulate(earlier), np.where(order > low_at, low, np.nan))
            highs = np.fmax(np.fmax.accumulate(earlier), np.where(order > high_at, high, np.nan))
            yield frame[~(values > lows) | ~(values < highs)]
            known = (*_merged(low, low_at, values, order, 1), *_merged(high, high_at, values, order, -1))
        if known:
            self.extremes.update(known)

    def close(self) -> None:
        pass


def _merged(best: float, at: int, values: np.ndarray, order: np.ndarray, sign: int) -> tuple[float, int]:
    """The smallest (sign 1) or largest (sign -1) value known, and its first position."""
    i = int(np.argmin(values * sign))
    new = (float(values[i]), int(order[i]))
    return new if np.isnan(best) or (sign * new[0], new[1]) < (sign * best, at) else (best, at)


def stream_record_values(values: DataFrame, value: str, order: str, by: Sequence[str],
                         block: int = DEFAULT_BLOCK) -> DataFrame:
    """Values of a stream that are records of their feed when they arrive.

    ``order`` is a position (long), ``by`` names the feed. Missing values and
    NaN are no records. ``record_values`` over the rows returned so far gives
    the records of all values so far, whatever their order of arrival.
    """
    blocked = values.withColumn("_block", F.floor(F.col(order) / F.lit(block)))
    return blocked.groupBy(*by, "_block").transformWithStateInPandas(
        BlockRecords(value, order), values.schema, "Append", "None")

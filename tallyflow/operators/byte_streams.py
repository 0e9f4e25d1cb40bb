"""Byte streams that are stored in numbered parts of any size.

The parts are cut without regard to what they hold, so a value may start in
one and end in another. A stream is a table of parts: columns that order them,
and ``content``, their bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.frames import decode_float32_le
from tallyflow.session import stored


def fixed_blocks(parts: DataFrame, order: Sequence[str], size: int) -> DataFrame:
    """Cut a stream anew into blocks of ``size`` bytes: block (from 0) and content.

    Only the last block can be shorter. Null parts count as empty; a stream
    without bytes has no blocks. Parts are placed by range, and each range adds
    up its own lengths, so no task sees the whole stream.
    """
    ranges = stored(parts.select(*order, "content").where(F.octet_length("content") > 0)
                    .repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id())
                    .withColumn("range", F.spark_partition_id()), "stream-parts")
    length = F.octet_length("content").cast("long")
    totals = ranges.groupBy("range").agg(F.sum(length).alias("length"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)     # one row per range
    totals = totals.select("range", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("range").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.withColumn("before", F.coalesce(F.sum(length).over(inside), F.lit(0))).join(totals, "range").select(
        (F.col("start") + F.col("before")).alias("start"), "content")
    last = F.floor((F.col("start") + length - 1) / size)
    pieces = placed.select("start", "content", F.explode(F.sequence(F.floor(F.col("start") / size), last)).alias("block"))
    skipped = F.greatest(F.col("block") * size - F.col("start"), F.lit(0))
    upto = F.least((F.col("block") + 1) * size - F.col("start"), length)
    piece = F.substring("content", (skipped + 1).cast("int"), (upto - skipped).cast("int"))
    whole = F.transform(F.sort_array(F.collect_list(F.struct("start", piece.alias("bytes")))), lambda p: F.hex(p["bytes"]))
    return pieces.groupBy("block").agg(F.unhex(F.array_join(whole, "")).alias("content"))


def stream_frames(parts: DataFrame, order: Sequence[str], frame_len: int) -> DataFrame:
    """Frames of ``frame_len`` float32 values from a stream without headers.

    Returns frame_no (from 0), bytes, error (``cut`` for a last frame that
    lacks bytes) and vector (null for a cut frame).
    """
    size = 4 * frame_len
    frames = fixed_blocks(parts, order, size).select(
        F.col("block").alias("frame_no"), F.octet_length("content").cast("long").alias("bytes"), "content")
    whole = F.col("bytes") == size
    return frames.select("frame_no", "bytes", F.when(~whole, "cut").alias("error"),
                         decode_float32_le(F.when(whole, F.col("content"))).alias("vector"))

"""Packed float32 frames: validity checks and decoding.

A frame is headerless: ``frame_len`` little-endian IEEE-754 float32 values.
The checks are plain column expressions; decoding the bytes is the one step
Spark has no built-in for, so it runs as an Arrow UDF that reads a whole
batch's bytes as float32 values at once, without an object for each frame.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.common import col_of


def frame_error(content, frame_len) -> Column:
    """null_content, partial (not a multiple of 4 bytes), length_mismatch, or null."""
    content, frame_len = col_of(content), col_of(frame_len)
    n_bytes = F.octet_length(content)
    return (F.when(content.isNull(), F.lit("null_content"))
            .when(n_bytes % 4 != 0, F.lit("partial"))
            .when(n_bytes != frame_len.cast("long") * 4, F.lit("length_mismatch")))


@F.arrow_udf(T.ArrayType(T.FloatType()))
def _decode_le_float32(content: pa.Array) -> pa.Array:
    size = pc.binary_length(content)
    whole = pc.fill_null(pc.equal(pc.bit_wise_and(size, 3), 0), False)
    values = np.frombuffer(b"".join(frame.as_buffer() for frame in content.filter(whole)), "<f4")
    ends = np.cumsum(pc.if_else(whole, size, 0).to_numpy(zero_copy_only=False), dtype=np.int64) // 4
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(values), mask=pc.invert(whole))


def decode_float32_le(content) -> Column:
    """Bytes as an array of little-endian float32 values (NaN, inf and -0 kept)."""
    return _decode_le_float32(col_of(content))

"""Live check of workers' replies: which frames must be sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.operators.extremes import array_extremes
from tallyflow.plans.frames import decode_frames
from tallyflow.session import run_folder
from tallyflow.sources.tables import stream_table
from tallyflow.streaming import sinks
from tallyflow.streaming.runner import run_available

CHECKED = T.StructType([T.StructField("frame_id", T.LongType()), T.StructField("client", T.StringType()),
                        T.StructField("due_at", T.TimestampType()), T.StructField("replies", T.LongType()),
                        T.StructField("solved", T.BooleanType())])
REPLY = "struct<worker int, attempt int, replied_at timestamp, min_value float, max_value float>"
FRAME = "struct<client string, sent_at timestamp, min_value float, max_value float>"


def overdue_frames(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                   max_files_per_trigger: int | None = None, timeout: str = "6 hours") -> DataFrame:
    """Frames that no worker answered rightly within ``timeout`` of sending, each once.

    Frames and replies are read as streams. Their state holds each frame's
    true extremes and the replies so far, so it does not matter which comes
    first, or how late. A micro-batch writes the frames whose replies it
    changes; a frame without any right reply in time, a frame that cannot be
    decoded too, is in the result with the number of replies in time.
    """
    run = run_dir.rstrip("/") if run_dir else run_folder(spark, "overdue_frames")
    _, low, high = array_extremes("vector")
    frames = decode_frames(stream_table(spark, data_dir, "vector_frames", max_files_per_trigger)).select(
        "frame_id", F.struct("client", "sent_at", low.alias("min_value"), high.alias("max_value")).alias("frame"),
        F.lit(None).cast(REPLY).alias("reply"))
    replies = stream_table(spark, data_dir, "worker_replies", max_files_per_trigger).select(
        "frame_id", F.lit(None).cast(FRAME).alias("frame"),
        F.struct("worker", "attempt", "replied_at", "min_value", "max_value").alias("reply"))
    answered = frames.unionByName(replies).groupBy("frame_id").agg(
        F.max("frame").alias("frame"), F.collect_set("reply").alias("replies"))

    due_at = F.col("frame.sent_at") + F.expr(f"INTERVAL {timeout}")
    in_time = F.filter("replies", lambda r: r["replied_at"].between(F.col("frame.sent_at"), due_at))
    right = F.exists(in_time, lambda r: F.coalesce(
        (r["min_value"] == F.col("frame.min_value")) & (r["max_value"] == F.col("frame.max_value")), F.lit(False)))
    checked = answered.where("frame IS NOT NULL").select(
        "frame_id", "frame.client", due_at.alias("due_at"), F.size(in_time).cast("long").alias("replies"), right.alias("solved"))
    run_available(checked, f"{run}/checkpoint", "update",
                  lambda batch, number: sinks.write_changes(batch, f"{run}/checked", number, ["frame_id"]))
    return sinks.latest_by_key(spark, f"{run}/checked", CHECKED, ["frame_id"]).where("NOT solved").drop("solved")

"""Jobs over ``vector_frames`` (packed float32 vectors) and ``worker_replies``.

A frame is one row, so its per-frame work (decode, extremes, shards, chunks)
runs inside one task without any shuffle; only the per-client, per-worker and
per-reply rollups shuffle, and those move a few numbers per frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.common import positive_zero
from tallyflow.functions.frames import decode_float32_le, frame_error
from tallyflow.operators import extremes as ex
from tallyflow.operators.messages import chunk_vector, vector_body
from tallyflow.session import stored
from tallyflow.sources.tables import read_table

FRAMES = "vector_frames"
REPLIES = "worker_replies"


def decode_frames(frames: DataFrame) -> DataFrame:
    """Adds ``error`` and ``vector`` (null for bad frames)."""
    err = frame_error("content", "frame_len")
    return (frames.withColumn("error", err)
            .withColumn("vector", F.when(F.col("error").isNull(), decode_float32_le("content"))))


def ingest_float_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frame with its error and decoded vector."""
    frames = read_table(spark, data_dir, FRAMES).select("frame_id", "frame_len", "content")
    return decode_frames(frames).select("frame_id", "error", "vector")


def frame_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames that cannot be decoded, with the reason and their byte length."""
    frames = read_table(spark, data_dir, FRAMES).select("frame_id", "client", "frame_len", "content")
    bad = frames.withColumn("reason", frame_error("content", "frame_len")).where(F.col("reason").isNotNull())
    return bad.select("frame_id", "client", "reason", F.octet_length("content").alias("byte_len"))


def good_frames(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    frames = read_table(spark, data_dir, FRAMES).select("frame_id", "frame_len", "content", *cols)
    return decode_frames(frames).where(F.col("error").isNull())


def frame_truth(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Good frames with n, min_value and max_value of their non-NaN values."""
    n, lo, hi = ex.array_extremes("vector")
    return good_frames(spark, data_dir, *cols).select(
        "frame_id", *cols, n.alias("n"), lo.alias("min_value"), hi.alias("max_value"))


def shard_extremes(spark: SparkSession, data_dir: str, shards: int = 4) -> DataFrame:
    """Each good frame's elements split among ``shards`` workers by index:
    per-shard count and extremes, plus the merged row (shard null)."""
    rows = good_frames(spark, data_dir).select("frame_id", F.inline(ex.shard_rows("vector", shards)))
    return rows.select("frame_id", "shard", "n", "min_value", "max_value")


def frame_extremes_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: good and bad frames, elements, and extremes over good frames."""
    frames = read_table(spark, data_dir, FRAMES).select("client", "frame_len", "content")
    decoded = decode_frames(frames)
    n, lo, hi = ex.array_extremes("vector")
    per_frame = decoded.select("client", F.col("error").isNull().alias("good"),
                               n.alias("n"), lo.alias("lo"), hi.alias("hi"))
    return per_frame.groupBy("client").agg(
        F.count_if("good").alias("good_frames"),
        F.count_if(~F.col("good")).alias("bad_frames"),
        F.coalesce(F.sum(F.when(F.col("good"), F.col("n"))), F.lit(0)).cast("long").alias("elements"),
        positive_zero(F.min("lo")).alias("min_value"),
        positive_zero(F.max("hi")).alias("max_value"))


def pack_frames_as_messages(spark: SparkSession, data_dir: str, chunk: int = 256) -> DataFrame:
    """Good frames re-encoded as JSON vector messages of at most ``chunk`` elements."""
    chunks = good_frames(spark, data_dir).select("frame_id", F.inline(chunk_vector("vector", chunk)))
    return chunks.select("frame_id", "chunk", vector_body(F.col("values")).alias("body"))


def final_replies(replies: DataFrame) -> DataFrame:
    """The highest attempt of each (frame_id, worker), with the number of attempts."""
    last = F.max_by(F.struct("min_value", "max_value"), "attempt")
    return (replies.groupBy("frame_id", "worker")
            .agg(F.count(F.lit(1)).cast("int").alias("attempts"), last.alias("_last"),
                 F.max("attempt").alias("attempt"))
            .select("frame_id", "worker", "attempts", "attempt",
                    F.col("_last.min_value").alias("min_value"),
                    F.col("_last.max_value").alias("max_value")))


def _correct(reply_min, reply_max, true_min, true_max):
    return (F.coalesce(reply_min == true_min, F.lit(False)),
            F.coalesce(reply_max == true_max, F.lit(False)))


def frame_reply_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each worker's final reply per frame against the frame's true extremes;
    frames nobody answered get one row with null worker and false flags."""
    frames = read_table(spark, data_dir, FRAMES).select("frame_id")
    truth = frame_truth(spark, data_dir).select("frame_id", F.col("min_value").alias("t_min"),
                                                F.col("max_value").alias("t_max"))
    finals = final_replies(read_table(spark, data_dir, REPLIES))
    checked = finals.join(truth, "frame_id", "left")
    min_ok, max_ok = _correct(F.col("min_value"), F.col("max_value"), F.col("t_min"), F.col("t_max"))
    answered = checked.select("frame_id", "worker", "attempts", "min_value", "max_value",
                              min_ok.alias("min_ok"), max_ok.alias("max_ok"))
    unanswered = frames.join(finals.select("frame_id"), "frame_id", "left_anti").select(
        "frame_id", F.lit(None).cast("int").alias("worker"), F.lit(None).cast("int").alias("attempts"),
        F.lit(None).cast("float").alias("min_value"), F.lit(None).cast("float").alias("max_value"),
        F.lit(False).alias("min_ok"), F.lit(False).alias("max_ok"))
    return answered.unionByName(unanswered)


def _scored_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reply row with whether it is correct, plus its pair's final attempt."""
    replies = read_table(spark, data_dir, REPLIES)
    truth = frame_truth(spark, data_dir).select("frame_id", F.col("min_value").alias("t_min"),
                                                F.col("max_value").alias("t_max"))
    min_ok, max_ok = _correct(F.col("min_value"), F.col("max_value"), F.col("t_min"), F.col("t_max"))
    return replies.join(truth, "frame_id", "left").withColumn("correct", min_ok & max_ok)


def worker_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per worker: frames answered, replies, correct final and first answers."""
    scored = _scored_replies(spark, data_dir)
    per_pair = scored.groupBy("worker", "frame_id").agg(
        F.count(F.lit(1)).alias("_replies"),
        F.max_by("correct", "attempt").alias("_final_ok"),
        F.max(F.when(F.col("attempt") == 1, F.col("correct").cast("int"))).alias("_first_ok"))
    return per_pair.groupBy("worker").agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum("_replies").alias("replies"),
        F.count_if("_final_ok").alias("correct_final"),
        F.count_if(F.col("_first_ok") == 1).alias("correct_first"))


def frames_to_resend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames with no correct final reply from any worker: bad_frame, no_reply or wrong."""
    frames = read_table(spark, data_dir, FRAMES).select("frame_id", "client", "frame_len", "content")
    status = frames.select("frame_id", "client",
                           frame_error("content", "frame_len").isNotNull().alias("bad"))
    per_pair = _scored_replies(spark, data_dir).groupBy("frame_id", "worker").agg(
        F.count(F.lit(1)).alias("_replies"), F.max_by("correct", "attempt").alias("_final_ok"))
    per_frame = per_pair.groupBy("frame_id").agg(
        F.sum("_replies").alias("replies"), F.bool_or("_final_ok").alias("_any_ok"))
    joined = status.join(per_frame, "frame_id", "left")
    reason = (F.when(F.col("bad"), F.lit("bad_frame"))
              .when(F.col("replies").isNull(), F.lit("no_reply"))
              .when(~F.col("_any_ok"), F.lit("wrong")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("frame_id", "client", F.coalesce("replies", F.lit(0)).cast("long").alias("replies"),
                    "reason"))


def speedup_by_worker_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether more workers help: per number of distinct workers that replied
    to a frame, the frames, how many got a correct reply on any attempt, and
    the mean seconds from sending to the first correct reply."""
    frames = read_table(spark, data_dir, FRAMES).select("frame_id", "sent_at")
    answered = _scored_replies(spark, data_dir).groupBy("frame_id").agg(
        F.count_distinct("worker").alias("workers"), F.min(F.when(F.col("correct"), F.col("replied_at"))).alias("at"))
    seconds = (F.unix_micros("at") - F.unix_micros("sent_at")) / F.lit(1e6)
    return (frames.join(answered, "frame_id", "left")
            .groupBy(F.coalesce("workers", F.lit(0)).cast("int").alias("workers"))
            .agg(F.count(F.lit(1)).alias("frames"), F.count("at").alias("solved"), F.avg(seconds).alias("avg_seconds")))


def frame_extremes_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each good frame's n, min and max with the running extremes over all
    good frames so far, ordered by sent_at then frame_id (batch form)."""
    return running_over_frames(frame_truth(spark, data_dir, "sent_at"))


def running_over_frames(per_frame: DataFrame) -> DataFrame:
    """run_min/run_max of per-frame extremes in (sent_at, frame_id) order.

    Frames are dealt to ranges of about equal row counts, however unevenly
    they were sent. Each range's extremes are accumulated over the ranges
    before it (a table of one row per range), and a window inside each range
    finishes the running value, so no single task sorts all frames. The dealt
    rows are stored first: ranges are drawn from a sample, and all later steps
    must see the same ones.
    """
    dealt = stored(per_frame.select("frame_id", "sent_at", F.col("n").cast("int").alias("n"), "min_value", "max_value")
                   .repartitionByRange("sent_at", "frame_id").withColumn("_range", F.spark_partition_id()),
                   "frames-by-time")
    ranges = dealt.groupBy("_range").agg(F.min("min_value").alias("_low"), F.max("max_value").alias("_high"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    prefix = ranges.select("_range", F.min("_low").over(before).alias("_low"), F.max("_high").over(before).alias("_high"))
    inside = (Window.partitionBy("_range").orderBy("sent_at", "frame_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return dealt.join(prefix, "_range").select(
        "frame_id", "n", "min_value", "max_value",
        positive_zero(F.least(F.min("min_value").over(inside), F.col("_low"))).alias("run_min"),
        positive_zero(F.greatest(F.max("max_value").over(inside), F.col("_high"))).alias("run_max"))


# Reference SQL (DuckDB dialect) for the frame checks that need no decoding.
FRAME_QUARANTINE_SQL = """
SELECT frame_id, client,
       CASE WHEN content IS NULL THEN 'null_content'
            WHEN octet_length(content) % 4 <> 0 THEN 'partial'
            ELSE 'length_mismatch' END AS reason,
       octet_length(content)::INTEGER AS byte_len
FROM vector_frames
WHERE content IS NULL OR octet_length(content) <> 4 * frame_len
"""

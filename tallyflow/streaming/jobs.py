"""The streaming jobs: word counts and counters, interval statistics, feed
and frame extremes, message validation, routing and upserts.

Every job takes ``(spark, data_dir, run_dir=None, max_files_per_trigger=None)``.
``run_dir`` holds the checkpoints and output tables; reusing it resumes the
job where it stopped, leaving it out starts a fresh run under the session's
checkpoint folder. Each job returns its final result table as a batch
DataFrame read back from the durable output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.common import positive_zero
from tallyflow.functions.numbers import parse_number
from tallyflow.operators import messages as msg
from tallyflow.operators import words as w
from tallyflow.operators.extremes import array_extremes, record_values
from tallyflow.operators.routing import distinct_bindings
from tallyflow.plans.frames import decode_frames, running_over_frames
from tallyflow.plans.messages import report_extremes
from tallyflow.session import run_folder
from tallyflow.sources.exchange import publish, subscribe
from tallyflow.sources.tables import read_table, stream_table
from tallyflow.streaming import sinks
from tallyflow.streaming.records import state_on_disk, stream_record_values
from tallyflow.streaming.runner import run_available


def _run_dir(spark: SparkSession, run_dir: str | None, name: str) -> str:
    return run_dir.rstrip("/") if run_dir else run_folder(spark, name)


def _log_words(spark, data_dir, max_files, keep=()):
    """Folded words of the log stream, each record identity counted once.

    Every identity seen stays in state, so a copy arriving in any later
    micro-batch is dropped and no late record is lost.
    """
    records = stream_table(spark, data_dir, "line_records", max_files).select(
        *w.LOG_IDENTITY, "timestamp", "key", "value")
    lines = w.decode_log(records)
    return w.folded_words(lines, keep=keep)


def _epoch_sink(table: str):
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.write_epoch(batch, table, batch_id)
    return on_batch


def _change_sink(table: str, keys: list[str]):
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.write_changes(batch, table, batch_id, keys)
    return on_batch


WORD_COUNT = T.StructType([T.StructField("word", T.StringType()),
                           T.StructField("count", T.LongType())])


def socket_word_count(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Case-sensitive word counts over all socket lines since start-up.

    All endpoints arrive merged in one stream; the whole count table is
    restated after each micro-batch (complete mode).
    """
    run = _run_dir(spark, run_dir, "socket_word_count")
    lines = stream_table(spark, data_dir, "socket_lines", max_files_per_trigger).select("value")
    counts = w.word_counts(w.tokenize(lines, "value"))
    run_available(counts, f"{run}/checkpoint", "complete", _epoch_sink(f"{run}/counts"))
    return sinks.snapshot(spark, f"{run}/counts", WORD_COUNT)


def log_word_count(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Case-insensitive word counts over the message log since start-up.

    Records are counted once per (topic, partition, offset) even when a copy
    arrives in a later micro-batch (the identities seen are kept in state).
    """
    run = _run_dir(spark, run_dir, "log_word_count")
    counts = w.word_counts(_log_words(spark, data_dir, max_files_per_trigger))
    run_available(counts, f"{run}/checkpoint", "complete", _epoch_sink(f"{run}/counts"))
    return sinks.snapshot(spark, f"{run}/counts", WORD_COUNT)


COUNTER_NAMES = ["total", "p", "s", "r", "p6", "p8", "p11"]
COUNTERS_TEXT = T.StructType([T.StructField(n, T.StringType()) for n in COUNTER_NAMES])


def log_word_counters(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The seven cumulative counters, from one read of the log in one query,
    so they always describe the same input."""
    run = _run_dir(spark, run_dir, "log_word_counters")
    words = _log_words(spark, data_dir, max_files_per_trigger)
    counters = w.counters_as_text(w.word_counters(words), COUNTER_NAMES)
    run_available(counters, f"{run}/checkpoint", "complete", _epoch_sink(f"{run}/counters"))
    result = sinks.snapshot(spark, f"{run}/counters", COUNTERS_TEXT)
    if not sinks.epochs(spark, f"{run}/counters"):
        return spark.createDataFrame([tuple("0" for _ in COUNTER_NAMES)], COUNTERS_TEXT)
    return result


INTERVAL_WORDS = T.StructType([T.StructField("window_start", T.TimestampType()),
                               T.StructField("word", T.StringType()),
                               T.StructField("count", T.LongType())])


def interval_word_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                         max_files_per_trigger: int | None = None,
                         interval: str = "10 minutes") -> DataFrame:
    """Folded word counts per event-time interval; each micro-batch emits the
    intervals and words it changed (update mode). Late records count in
    their own interval, so no watermark drops them."""
    run = _run_dir(spark, run_dir, "interval_word_counts")
    words = _log_words(spark, data_dir, max_files_per_trigger, keep=["ts"])
    counts = (words.groupBy(F.window("ts", interval).alias("_w"), "word")
              .agg(F.count(F.lit(1)).alias("count"))
              .select(F.col("_w.start").alias("window_start"), "word", "count"))
    run_available(counts, f"{run}/checkpoint", "update", _change_sink(f"{run}/changes", ["window_start", "word"]))
    return sinks.latest_by_key(spark, f"{run}/changes", INTERVAL_WORDS, ["window_start", "word"])


INTERVAL_COUNTERS = T.StructType(
    [T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType())]
    + [T.StructField(n, T.LongType()) for n in COUNTER_NAMES])


def _interval_counters(words: DataFrame, interval: str, ts: str = "ts") -> DataFrame:
    return (w.word_counters(words, by=[F.window(ts, interval).alias("_w")])
            .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    *COUNTER_NAMES))


def interval_word_counters(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                           max_files_per_trigger: int | None = None,
                           interval: str = "10 minutes") -> DataFrame:
    """Per event-time interval: total, by initial p/s/r and by length 6/8/11."""
    run = _run_dir(spark, run_dir, "interval_word_counters")
    words = _log_words(spark, data_dir, max_files_per_trigger, keep=["ts"])
    run_available(_interval_counters(words, interval), f"{run}/checkpoint", "update",
                  _change_sink(f"{run}/changes", ["window_start"]))
    return sinks.latest_by_key(spark, f"{run}/changes", INTERVAL_COUNTERS, ["window_start"])


def late_interval_counters(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                           max_files_per_trigger: int | None = None,
                           interval: str = "10 minutes", delay: str = "30 minutes") -> DataFrame:
    """Interval counters in append mode: each interval is emitted once, after
    the watermark (latest event time minus ``delay``) passes its end; records
    arriving behind the watermark are dropped, and so are redelivered copies
    seen within it. With de-duplication and aggregation chained, Spark judges
    a record late against the watermark of the previous micro-batch.
    Intervals still open when the input ends are not emitted."""
    run = _run_dir(spark, run_dir, "late_interval_counters")
    records = (stream_table(spark, data_dir, "line_records", max_files_per_trigger)
               .withWatermark("timestamp", delay)
               .dropDuplicatesWithinWatermark(list(w.LOG_IDENTITY)))
    lines = w.decode_log(records, deduplicate=False)
    words = w.folded_words(lines, keep=["ts"])
    run_available(_interval_counters(words, interval), f"{run}/checkpoint", "append",
                  _epoch_sink(f"{run}/emitted"))
    return sinks.all_rows(spark, f"{run}/emitted", INTERVAL_COUNTERS)


def word_count_table_upsert(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """A word-count table kept current by writing, per micro-batch, only the
    words whose count changed (update mode). The table is the newest row per
    word; replaying a micro-batch rewrites its own epoch with the same rows."""
    run = _run_dir(spark, run_dir, "word_count_table_upsert")
    counts = w.word_counts(_log_words(spark, data_dir, max_files_per_trigger))
    run_available(counts, f"{run}/checkpoint", "update", _change_sink(f"{run}/word_table", ["word"]))
    return sinks.latest_by_key(spark, f"{run}/word_table", WORD_COUNT, ["word"])


def _feed_values(spark, data_dir, max_files):
    feed = stream_table(spark, data_dir, "reading_feed", max_files)
    return (feed.select("conn_id", "seq", "raw", "received_at")
            .dropDuplicates(["conn_id", "seq"])
            .withColumn("value", parse_number("raw")))


CONN_EXTREMES = T.StructType([T.StructField("conn_id", T.StringType()),
                              T.StructField("n", T.LongType()),
                              T.StructField("min_value", T.FloatType()),
                              T.StructField("max_value", T.FloatType())])


def stream_connection_extremes(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Each connection's count and extremes so far; each micro-batch emits
    only the connections it changed."""
    run = _run_dir(spark, run_dir, "stream_connection_extremes")
    values = _feed_values(spark, data_dir, max_files_per_trigger)
    agg = values.groupBy("conn_id").agg(F.count(F.lit(1)).alias("n"),
                                        positive_zero(F.min("value")).alias("min_value"),
                                        positive_zero(F.max("value")).alias("max_value"))
    run_available(agg, f"{run}/checkpoint", "update", _change_sink(f"{run}/changes", ["conn_id"]))
    return sinks.latest_by_key(spark, f"{run}/changes", CONN_EXTREMES, ["conn_id"])


INTERVAL_EXTREMES = T.StructType([T.StructField("conn_id", T.StringType()),
                                  T.StructField("window_start", T.TimestampType()),
                                  T.StructField("n", T.LongType()),
                                  T.StructField("min_value", T.FloatType()),
                                  T.StructField("max_value", T.FloatType())])


def interval_extremes(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                      max_files_per_trigger: int | None = None,
                      interval: str = "1 hour") -> DataFrame:
    """Per connection and interval of receipt time: count, min and max."""
    run = _run_dir(spark, run_dir, "interval_extremes")
    values = _feed_values(spark, data_dir, max_files_per_trigger)
    agg = (values.groupBy("conn_id", F.window("received_at", interval).alias("_w"))
           .agg(F.count(F.lit(1)).alias("n"), positive_zero(F.min("value")).alias("min_value"),
                positive_zero(F.max("value")).alias("max_value"))
           .select("conn_id", F.col("_w.start").alias("window_start"), "n", "min_value", "max_value"))
    run_available(agg, f"{run}/checkpoint", "update", _change_sink(f"{run}/changes", ["conn_id", "window_start"]))
    return sinks.latest_by_key(spark, f"{run}/changes", INTERVAL_EXTREMES, ["conn_id", "window_start"])


FEED_VALUES = T.StructType([T.StructField("conn_id", T.StringType()),
                            T.StructField("seq", T.LongType()),
                            T.StructField("value", T.FloatType())])


def value_feed_records(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The value server's replies: per connection, each value that sets or
    ties its running min or max. Extremes are kept between micro-batches, and
    only values that are records when they arrive are written. The replies are
    found among these, so a value that arrives late takes its place in ``seq``
    order and ends the records behind it that it beats."""
    run = _run_dir(spark, run_dir, "value_feed_records")
    values = (stream_table(spark, data_dir, "reading_feed", max_files_per_trigger)
              .select("conn_id", "seq", parse_number("raw").alias("value")))
    with state_on_disk(spark):
        run_available(stream_record_values(values, "value", "seq", ["conn_id"]), f"{run}/checkpoint", "append",
                      _epoch_sink(f"{run}/candidates"))
    records = record_values(sinks.all_rows(spark, f"{run}/candidates", FEED_VALUES), "value", "seq", ["conn_id"],
                            distinct_on=["conn_id", "seq"])
    return records.select("conn_id", "seq", "value", "is_min", "is_max")


def _messages(spark, data_dir, max_files):
    return (stream_table(spark, data_dir, "vector_messages", max_files)
            .dropDuplicates(["msg_id"]))


QUARANTINE = T.StructType([T.StructField("msg_id", T.LongType()),
                           T.StructField("exchange", T.StringType()),
                           T.StructField("routing_key", T.StringType()),
                           T.StructField("published_at", T.TimestampType()),
                           T.StructField("body", T.StringType()),
                           T.StructField("error", T.StringType())])
KEY_EXTREMES = T.StructType([T.StructField("exchange", T.StringType()),
                             T.StructField("routing_key", T.StringType()),
                             T.StructField("min_value", T.FloatType()),
                             T.StructField("max_value", T.FloatType())])


def stream_message_extremes(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Running extremes of valid vector messages per (exchange, routing_key);
    invalid messages go to a quarantine table with their reason.

    Each micro-batch checks its messages once and writes one small row for
    each; its quarantine and its extremes per key come from those rows. The
    extremes of all micro-batches so far are merged on reading."""
    run = _run_dir(spark, run_dir, "stream_message_extremes")
    checked = msg.check_messages(stream_table(spark, data_dir, "vector_messages", max_files_per_trigger))
    rows = msg.reduce_messages(checked, "exchange", "routing_key", "published_at", "error",
                               F.when(F.col("error").isNotNull(), F.col("body")).alias("body"))
    keys = ["exchange", "routing_key"]

    def merged(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*keys).agg(positive_zero(F.min("min_value")).alias("min_value"),
                                        positive_zero(F.max("max_value")).alias("max_value"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.write_epoch(batch, f"{run}/checked", batch_id)
        done = sinks.read_epoch(spark, f"{run}/checked", batch_id, batch.schema)
        sinks.write_epoch(done.where("error IS NOT NULL").select(*QUARANTINE.names), f"{run}/quarantine", batch_id)
        sinks.write_epoch(merged(done.where("error IS NULL")), f"{run}/extremes", batch_id)

    run_available(rows, f"{run}/checkpoint", "append", on_batch)
    return merged(sinks.all_rows(spark, f"{run}/extremes", KEY_EXTREMES))


BINDING_EXTREMES = T.StructType([T.StructField("exchange", T.StringType()),
                                 T.StructField("routing_key", T.StringType()),
                                 T.StructField("messages", T.LongType()),
                                 T.StructField("min_value", T.FloatType()),
                                 T.StructField("max_value", T.FloatType())])


def stream_vector_extremes(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                           max_files_per_trigger: int | None = None,
                           exchange: str = "amq.direct", binding_key: str = "vetor") -> DataFrame:
    """A subscriber's running answer on one exchange and binding key: valid
    messages so far and the extremes over all their vectors. Each micro-batch
    that brings a valid message emits the new answer (update mode); there is
    no row before the first one."""
    run = _run_dir(spark, run_dir, "stream_vector_extremes")
    stream = (stream_table(spark, data_dir, "vector_messages", max_files_per_trigger)
              .where((F.col("exchange") == exchange) & (F.col("routing_key") == binding_key)))
    valid = msg.check_messages(stream).where(F.col("error").isNull())
    keys = ["exchange", "routing_key"]
    answer = msg.reduce_messages(valid, *keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("messages"), positive_zero(F.min("min_value")).alias("min_value"),
        positive_zero(F.max("max_value")).alias("max_value"))
    run_available(answer, f"{run}/checkpoint", "update", _change_sink(f"{run}/changes", keys))
    return (sinks.latest_by_key(spark, f"{run}/changes", BINDING_EXTREMES, keys)
            .select("messages", "min_value", "max_value"))


VECTOR_MESSAGE = T.StructType([T.StructField("frame_id", T.LongType()),
                               T.StructField("chunk", T.LongType()),
                               T.StructField("exchange", T.StringType()),
                               T.StructField("routing_key", T.StringType()),
                               T.StructField("body", T.StringType())])
RECEIVED = T.StructType([T.StructField("frame_id", T.LongType()),
                         T.StructField("chunk", T.LongType()),
                         T.StructField("tamanho", T.IntegerType()),
                         T.StructField("min_value", T.FloatType()),
                         T.StructField("max_value", T.FloatType())])


def publish_subscribe_extremes(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                               max_files_per_trigger: int | None = None, exchange: str = "amq.direct",
                               routing_key: str = "lab3", chunk: int = 4096) -> DataFrame:
    """Vectors sent through the durable exchange and reported by a subscriber.

    A publisher stream writes each good frame as JSON messages of at most
    ``chunk`` values; a subscriber stream reads its binding and appends the
    size and extremes of each message. A publisher stopped half-way may send
    some messages again, so those with the same frame and chunk count once."""
    run = _run_dir(spark, run_dir, "publish_subscribe_extremes")
    frames = stream_table(spark, data_dir, "vector_frames", max_files_per_trigger)
    good = decode_frames(frames.select("frame_id", "frame_len", "content")).where(F.col("error").isNull())
    sent = good.select("frame_id", F.inline(msg.chunk_vector("vector", chunk))).select(
        "frame_id", "chunk", F.lit(exchange).alias("exchange"), F.lit(routing_key).alias("routing_key"),
        msg.vector_body(F.col("values")).alias("body"))
    queue = f"{run}/exchange"
    publish(spark.createDataFrame([], VECTOR_MESSAGE), queue)  # the folder exists before any message
    run_available(sent, f"{run}/publisher", "append", lambda batch, _: publish(batch, queue))

    arrived = msg.check_messages(subscribe(spark, queue, exchange, routing_key, VECTOR_MESSAGE, streaming=True))
    numbers = F.filter("vetor", lambda x: x.isNotNull())
    received = arrived.select("frame_id", "chunk", "tamanho", F.array_min(numbers).alias("min_value"),
                              F.array_max(numbers).alias("max_value"))
    run_available(received, f"{run}/subscriber", "append", _epoch_sink(f"{run}/received"))
    return (sinks.all_rows(spark, f"{run}/received", RECEIVED).dropDuplicates(["frame_id", "chunk"])
            .groupBy("frame_id").agg(F.sum("tamanho").cast("int").alias("tamanho"),
                                     positive_zero(F.min("min_value")).alias("min_value"),
                                     positive_zero(F.max("max_value")).alias("max_value")))


CONSUMED = T.StructType([T.StructField("msg_id", T.LongType()),
                         T.StructField("error", T.StringType()),
                         T.StructField("min_value", T.FloatType()),
                         T.StructField("max_value", T.FloatType()),
                         T.StructField("line", T.StringType())])


def consume_vector_messages(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                            max_files_per_trigger: int | None = None,
                            exchange: str = "amq.direct", binding_key: str = "vetor") -> DataFrame:
    """A subscriber on one exchange and binding key: each matching message,
    once, with its error or its extremes and report line. Invalid messages
    are also written to a quarantine table, from the rows that the
    micro-batch has already stored."""
    run = _run_dir(spark, run_dir, "consume_vector_messages")
    stream = (stream_table(spark, data_dir, "vector_messages", max_files_per_trigger)
              .where((F.col("exchange") == exchange) & (F.col("routing_key") == binding_key))
              .dropDuplicates(["msg_id"]))
    checked = msg.check_messages(stream).withColumn("body", F.when(F.col("error").isNotNull(), F.col("body")))
    rows = report_extremes(checked, "exchange", "routing_key", "published_at", "body")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.write_epoch(batch, f"{run}/consumed", batch_id)
        done = sinks.read_epoch(spark, f"{run}/consumed", batch_id, batch.schema)
        sinks.write_epoch(done.where("error IS NOT NULL").select(*QUARANTINE.names), f"{run}/quarantine", batch_id)

    run_available(rows, f"{run}/checkpoint", "append", on_batch)
    return sinks.all_rows(spark, f"{run}/consumed", CONSUMED)


DELIVERY = T.StructType([T.StructField("queue", T.StringType()),
                         T.StructField("msg_id", T.LongType()),
                         T.StructField("published_at", T.TimestampType()),
                         T.StructField("body", T.StringType())])


def stream_route_messages(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliver published messages to per-queue outputs by direct-exchange
    bindings (a static table), once per (queue, message) across restarts."""
    run = _run_dir(spark, run_dir, "stream_route_messages")
    messages = _messages(spark, data_dir, max_files_per_trigger)
    bindings = distinct_bindings(read_table(spark, data_dir, "queue_bindings"))
    cond = [messages["exchange"] == bindings["exchange"],
            messages["routing_key"] == bindings["binding_key"]]
    routed = messages.join(bindings, cond).select(bindings["queue"], messages["msg_id"],
                                                  messages["published_at"], messages["body"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # The folders carry a prefixed copy, since a folder name would not keep the type or an empty name.
        sinks.write_epoch(batch.withColumn("to_queue", F.concat(F.lit("q:"), "queue")), f"{run}/deliveries",
                          batch_id, partition_by=["to_queue"])

    run_available(routed, f"{run}/checkpoint", "append", on_batch)
    return sinks.all_rows(spark, f"{run}/deliveries", DELIVERY)


CHECKED_FRAMES = T.StructType([T.StructField("frame_id", T.LongType()),
                               T.StructField("client", T.StringType()),
                               T.StructField("sent_at", T.TimestampType()),
                               T.StructField("n", T.IntegerType()),
                               T.StructField("min_value", T.FloatType()),
                               T.StructField("max_value", T.FloatType()),
                               T.StructField("reason", T.StringType()),
                               T.StructField("byte_len", T.IntegerType())])


def frame_extremes_service(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Decode frames as they arrive: per good frame its extremes and the
    running extremes over all good frames up to it. Each micro-batch decodes
    its frames once and appends one small row per frame, with the reason for
    bad ones; the running values follow from that table, so a frame that
    arrives late takes its place in ``sent_at`` order."""
    run = _run_dir(spark, run_dir, "frame_extremes_service")
    frames = stream_table(spark, data_dir, "vector_frames", max_files_per_trigger)
    n, lo, hi = array_extremes("vector")
    checked = decode_frames(frames.select("frame_id", "client", "frame_len", "content", "sent_at")).select(
        "frame_id", "client", "sent_at", n.cast("int").alias("n"), lo.alias("min_value"), hi.alias("max_value"),
        F.col("error").alias("reason"), F.octet_length("content").alias("byte_len"))
    run_available(checked, f"{run}/checkpoint", "append", _epoch_sink(f"{run}/frames"))
    good = sinks.all_rows(spark, f"{run}/frames", CHECKED_FRAMES).where("reason IS NULL")
    return running_over_frames(good)

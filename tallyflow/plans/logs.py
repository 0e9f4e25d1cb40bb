"""Jobs over the text line tables: ``line_records`` (a message log) and
``socket_lines`` (lines received from text sockets).

Log records are identified by (topic, partition, offset); copies are dropped
before counting. Words come from splitting each decoded line on U+0020 and,
for the case-insensitive jobs, lower-casing each word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.text import decode_utf8, is_valid_utf8
from tallyflow.operators import words as w
from tallyflow.operators.ranking import top_n_per_group
from tallyflow.session import checkpoint_root, run_folder
from tallyflow.sources.tables import read_table

LOG = "line_records"
SOCKETS = "socket_lines"


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decoded line per record identity."""
    return w.decode_log(read_table(spark, data_dir, LOG))


def _log_words(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    records = read_table(spark, data_dir, LOG).select(*w.LOG_IDENTITY, "timestamp", "key", "value")
    return w.folded_words(w.decode_log(records), keep=keep)


def log_word_count_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-insensitive word frequencies per topic."""
    return w.word_counts(_log_words(spark, data_dir, keep=["topic"]), by=["topic"])


def selected_words_by_topic(spark: SparkSession, data_dir: str, letters: Sequence[str] = w.DEFAULT_LETTERS,
                            lengths: Sequence[int] = w.DEFAULT_LENGTHS) -> DataFrame:
    """Frequencies per topic of the folded words that start with one of
    ``letters`` or have one of ``lengths``, and which of the two holds."""
    initial, length = w.has_initial(letters), w.has_length(lengths)
    chosen = _log_words(spark, data_dir, keep=["topic"]).where(initial | length)
    return w.word_counts(chosen, by=["topic"]).select(
        "topic", "word", "count", initial.alias("by_initial"), length.alias("by_length"))


def word_counts_by_producer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-insensitive word frequencies per producer key (null keys together)."""
    return w.word_counts(_log_words(spark, data_dir, keep=["producer_key"]), by=["producer_key"])


def interval_word_counts_batch(spark: SparkSession, data_dir: str,
                               interval: str = "10 minutes") -> DataFrame:
    """Case-insensitive word frequencies per event-time interval (batch form)."""
    words = _log_words(spark, data_dir, keep=["ts"]).withColumn("_w", F.window("ts", interval))
    counts = w.word_counts(words, by=["_w"])
    return counts.select(F.col("_w.start").alias("window_start"), "word", "count")


def top_words_per_interval(spark: SparkSession, data_dir: str, interval: str = "10 minutes",
                           k: int = 10) -> DataFrame:
    """The ``k`` most frequent folded words of each interval (ties by word)."""
    counts = interval_word_counts_batch(spark, data_dir, interval)
    top = top_n_per_group(counts, ["window_start"], [F.col("count").desc(), F.col("word")], k)
    return top.select("window_start", F.col("rank").cast("int").alias("rank"), "word", "count")


def rising_words(spark: SparkSession, data_dir: str, interval: str = "1 hour", k: int = 10) -> DataFrame:
    """The ``k`` folded words of each interval whose frequency rose most
    against the interval before (ties by word); words that did not rise are
    left out. Each count also enters the next interval with a minus sign, so
    the rise is a plain sum."""
    counts = interval_word_counts_batch(spark, data_dir, interval)
    later = F.col("window_start") + F.expr(f"INTERVAL {interval}")
    changes = counts.select("word", F.inline(F.array(
        F.struct("window_start", "count", F.col("count").alias("rise")),
        F.struct(later.alias("window_start"), F.lit(0).cast("long").alias("count"), (-F.col("count")).alias("rise")))))
    rises = changes.groupBy("window_start", "word").agg(F.sum("count").alias("count"), F.sum("rise").alias("rise"))
    top = top_n_per_group(rises.where("rise > 0"), ["window_start"], [F.col("rise").desc(), F.col("word")], k)
    return top.select("window_start", F.col("rank").cast("int").alias("rank"), "word", "count", "rise")


def interval_word_counters_batch(spark: SparkSession, data_dir: str,
                                 interval: str = "10 minutes") -> DataFrame:
    words = _log_words(spark, data_dir, keep=["ts"]).withColumn("_w", F.window("ts", interval))
    counters = w.word_counters(words, by=["_w"])
    return counters.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                           "total", "p", "s", "r", "p6", "p8", "p11")


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimates of distinct folded words, per topic and overall
    (topic null); each sketch is merged across tasks, so nothing is shuffled
    per word."""
    words = _log_words(spark, data_dir, keep=["topic"])
    return (words.rollup("topic").agg(F.approx_count_distinct("word", rsd).cast("double")
                                      .alias("distinct_words"))
            .select("topic", "distinct_words"))


def approx_top_words(spark: SparkSession, data_dir: str, support: float = 0.001) -> DataFrame:
    """Words holding at least ``support`` of all words, with their counts.

    Counts are exact (so within any error bound): per-task partial
    aggregation already limits the shuffle to one row per distinct word and
    task. The count table is checkpointed to the shared checkpoint folder,
    so the log is read once for both the word total and the threshold.
    """
    checkpoint_root(spark)
    counts = w.word_counts(_log_words(spark, data_dir)).checkpoint(eager=True)
    total = counts.agg(F.sum("count")).first()[0] or 0
    return (counts.where(F.col("count") >= F.lit(support * total))
            .select("word", F.col("count").alias("est_count")))


def decode_log_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One clean line per record identity, flagging values that are not UTF-8.

    The lines are written once under ``out_dir`` (a fresh run folder under
    the checkpoint root by default), laid out by ``valid_utf8``: the
    ``valid_utf8=false`` folder is the quarantine and also keeps each
    undecodable record's original bytes. The result is read back from there.
    """
    out = out_dir or run_folder(spark, "decode_log_lines")
    records = read_table(spark, data_dir, LOG).select(*w.LOG_IDENTITY, "timestamp", "key", "value")
    deduped = records.dropDuplicates(list(w.LOG_IDENTITY))
    decoded = deduped.select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"),
        decode_utf8("value").alias("line"), is_valid_utf8("value").alias("valid_utf8"),
        F.when(~is_valid_utf8("value"), F.col("value")).alias("raw"))
    decoded.write.mode("errorifexists").partitionBy("valid_utf8").parquet(out)
    return spark.read.schema(decoded.schema).parquet(out).select("topic", "partition", "offset", "ts", "line", "valid_utf8")


def merge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All socket lines and log records as one (source, line, ts) table."""
    sockets = read_table(spark, data_dir, SOCKETS).select(
        F.concat(F.lit("socket:"), "endpoint").alias("source"), F.col("value").alias("line"),
        F.col("timestamp").alias("ts"))
    log = log_lines(spark, data_dir).select(
        F.concat(F.lit("log:"), "topic").alias("source"), "line", "ts")
    return w.merge_sources(sockets, log)


def socket_word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive word frequencies over all socket lines (batch form)."""
    lines = read_table(spark, data_dir, SOCKETS).select("value")
    return w.word_counts(w.tokenize(lines, "value"))


def socket_word_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven word counters (total, initials p/s/r, lengths 6/8/11) over
    the socket lines, words lower-cased, per endpoint and overall (endpoint
    null)."""
    lines = read_table(spark, data_dir, SOCKETS).select("endpoint", F.col("value").alias("line"))
    words = w.folded_words(lines, keep=["endpoint"])
    return words.rollup("endpoint").agg(*w.counter_columns())


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message ids and log record identities that arrived more than once."""
    messages = (read_table(spark, data_dir, "vector_messages")
                .groupBy("msg_id").agg(F.count(F.lit(1)).alias("copies"),
                                       F.min("published_at").alias("first_seen"))
                .select(F.lit("message").alias("kind"), F.col("msg_id").cast("string").alias("ident"),
                        "copies", "first_seen"))
    records = (read_table(spark, data_dir, LOG)
               .groupBy(*w.LOG_IDENTITY).agg(F.count(F.lit(1)).alias("copies"),
                                             F.min("timestamp").alias("first_seen"))
               .select(F.lit("record").alias("kind"),
                       F.concat_ws("/", "topic", F.col("partition").cast("string"),
                                   F.col("offset").cast("string")).alias("ident"),
                       "copies", "first_seen"))
    return messages.unionByName(records).where(F.col("copies") > 1)


# Reference SQL (DuckDB dialect) for the redelivery report.
REDELIVERED_MESSAGES_SQL = """
SELECT 'message' AS kind, CAST(msg_id AS VARCHAR) AS ident, count(*)::BIGINT AS copies,
       min(published_at) AS first_seen
FROM vector_messages GROUP BY msg_id HAVING count(*) > 1
UNION ALL
SELECT 'record', topic || '/' || CAST("partition" AS VARCHAR) || '/' || CAST("offset" AS VARCHAR),
       count(*)::BIGINT, min("timestamp")
FROM line_records GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""


# Reference SQL (DuckDB dialect) for the case-sensitive socket word count:
# split on the space character only, keeping empty pieces.
SOCKET_WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM socket_lines)
GROUP BY word
"""

"""Jobs over ``vector_messages`` and ``queue_bindings``.

Copies of a message share ``msg_id`` and are identical, so each job keeps one
row per ``msg_id`` (one shuffle on the id, which no routing key can skew).
Jobs that need only a few numbers of each message work those out first, so
that bodies are not shuffled.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.common import ascii_lower, positive_zero
from tallyflow.functions.json_view import json_view
from tallyflow.operators import extremes as ex
from tallyflow.operators import messages as msg
from tallyflow.operators.ranking import top_n_per_group
from tallyflow.operators.routing import distinct_bindings, route
from tallyflow.session import run_folder
from tallyflow.sources.tables import read_table

MESSAGES = "vector_messages"
BINDINGS = "queue_bindings"


def distinct_messages(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    table = read_table(spark, data_dir, MESSAGES)
    if cols:
        table = table.select(*cols)
    return table.dropDuplicates(["msg_id"])


def checked_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per msg_id with ``error``, ``tamanho`` and ``vetor``."""
    return msg.check_messages(distinct_messages(spark, data_dir))


def validate_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct message with its error (null when it is valid).

    The checked messages are written once, laid out as ``status=valid`` and
    ``status=quarantine`` folders under ``out_dir`` (a fresh run folder under
    the checkpoint root by default); the quarantine keeps each rejected
    message's body and reason. The result is read back from that table.
    """
    out = out_dir or run_folder(spark, "validate_messages")
    checked = checked_messages(spark, data_dir).select(
        "msg_id", "exchange", "routing_key", "published_at", "error",
        F.when(F.col("error").isNotNull(), F.col("body")).alias("body"),
        F.when(F.col("error").isNull(), F.lit("valid")).otherwise(F.lit("quarantine")).alias("status"))
    checked.write.mode("errorifexists").partitionBy("status").parquet(out)
    return spark.read.schema(checked.schema).parquet(out).select("msg_id", "exchange", "routing_key", "error")


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejected messages with their reason and original body."""
    return (checked_messages(spark, data_dir).where(F.col("error").isNotNull())
            .select("msg_id", "exchange", "routing_key", "published_at", "body", "error"))


def unpack_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages as (msg_id, tamanho, vetor)."""
    return (checked_messages(spark, data_dir).where(F.col("error").isNull())
            .select("msg_id", "tamanho", "vetor"))


def unpack_messages_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages in long form: (msg_id, idx, value)."""
    return msg.unpack_long(checked_messages(spark, data_dir))


def message_shard_extremes(spark: SparkSession, data_dir: str, shards: int = 4) -> DataFrame:
    """Each valid message's vector split among ``shards`` workers by element
    index: per-shard count and extremes and the merged answer (shard null),
    all worked out inside the message's own row. Elements that are no numbers
    keep their place but do not count; an empty vector gives no row."""
    valid = checked_messages(spark, data_dir).where(F.col("error").isNull() & (F.size("vetor") > 0))
    numbers = F.transform("vetor", lambda x: F.coalesce(x, F.lit(float("nan")).cast("float")))
    vectors = valid.select("msg_id", numbers.alias("vector"))
    return vectors.select("msg_id", F.inline(ex.shard_rows("vector", shards, idle=True)))


def message_extremes_by_routing_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (exchange, routing_key): valid messages, elements, min and max."""
    valid = msg.check_messages(read_table(spark, data_dir, MESSAGES)).where(F.col("error").isNull())
    return msg.reduce_messages(valid, "exchange", "routing_key").groupBy("exchange", "routing_key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("elements").cast("long").alias("elements"),
        positive_zero(F.min("min_value")).alias("min_value"),
        positive_zero(F.max("max_value")).alias("max_value"))


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = distinct_messages(spark, data_dir, "msg_id", "exchange", "routing_key", "published_at")
    return route(messages, read_table(spark, data_dir, BINDINGS))


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (queue, message) delivery."""
    return deliveries(spark, data_dir).select("queue", "msg_id", "exchange", "routing_key")


def first_messages(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """The first ``n`` deliveries (smallest msg_id) of each queue.

    For one message per queue this is a plain aggregate (the smallest
    (msg_id, published_at) pair), combined inside each task before the
    shuffle; for more it is a salted top-N."""
    delivered = deliveries(spark, data_dir)
    if n == 1:
        first = delivered.groupBy("queue").agg(F.min(F.struct("msg_id", "published_at")).alias("_first"))
        return first.select("queue", "_first.msg_id", "_first.published_at")
    top = top_n_per_group(delivered, ["queue"], [F.col("msg_id")], n)
    return top.select("queue", "msg_id", "published_at")


def queue_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per bound queue (0 for queues that receive nothing)."""
    per_queue = deliveries(spark, data_dir).groupBy("queue").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("msg_id").alias("first_msg"), F.max("msg_id").alias("last_msg"))
    queues = distinct_bindings(read_table(spark, data_dir, BINDINGS)).select("queue").distinct()
    return (queues.join(per_queue, "queue", "left")
            .select("queue", F.coalesce("deliveries", F.lit(0)).alias("deliveries"),
                    "first_msg", "last_msg"))


def patch_arrays(spark: SparkSession, data_dir: str, op: str = "insert", index: int = 2,
                 value: float = 0) -> DataFrame:
    """Valid messages with their vetor array edited: ``op`` is append,
    insert (before ``index``), replace or delete (at ``index``)."""
    return msg.patch_vectors(distinct_messages(spark, data_dir), op, index, json.dumps(value))


def flatten_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of each message's vetor array: position, type, number.

    Bodies Spark's parser reads faithfully, with one key matching vetor, are
    flattened from the variant type; the rest go through the JSON view."""
    from tallyflow.operators.documents import variant_json_type, with_variant
    messages = distinct_messages(spark, data_dir, "msg_id", "body").withColumn("_text", msg.strip_bom("body"))
    staged = with_variant(messages, "_text")
    staged = staged.withColumn("_vk", F.filter(F.map_keys("_m"), lambda k: ascii_lower(k) == "vetor"))
    staged = staged.withColumn("_fast", F.col("_v").isNotNull() & (F.col("_m").isNull() | (F.size("_vk") <= 1)))
    fast_arr = F.when(F.size("_vk") == 1, F.try_element_at("_m", F.get(F.col("_vk"), 0))).try_cast("array<variant>")
    fast_items = F.transform(fast_arr, lambda e: F.struct(
        variant_json_type(F.schema_of_variant(e)).alias("type"),
        F.try_variant_get(e, "$", "double").alias("num")))
    viewed = staged.withColumn("_view", json_view(F.when(~F.col("_fast"), F.col("_text"))))
    vetor = msg.member(F.col("_view"), "vetor")
    slow_items = F.when((F.col("_view.kind") == "object") & (vetor["type"] == "array"),
                        F.arrays_zip(vetor["item_types"].alias("type"), vetor["item_nums"].alias("num")))
    items = viewed.select("msg_id", F.when(F.col("_fast"), fast_items).otherwise(slow_items).alias("_items"))
    return items.select("msg_id", F.size("_items").alias("size"),
                        F.posexplode("_items").alias("pos", "_it")).select(
        "msg_id", "size", "pos", F.col("_it.type").alias("item_type"),
        F.when(F.col("_it.type") == "number", F.col("_it.num")).alias("item"))


def consume_vector_messages(spark: SparkSession, data_dir: str, exchange: str = "amq.direct",
                            binding_key: str = "vetor") -> DataFrame:
    """Messages on one binding: error, extremes and the ``Menor``/``Maior`` line."""
    table = read_table(spark, data_dir, MESSAGES)
    matching = table.where((F.col("exchange") == exchange) & (F.col("routing_key") == binding_key))
    return report_extremes(msg.check_messages(matching.dropDuplicates(["msg_id"])))


def report_extremes(checked: DataFrame, *more: str) -> DataFrame:
    """Error, extremes and report line of each checked message, and its columns ``more``."""
    kept = F.filter("vetor", lambda x: x.isNotNull() & ~F.isnan(x))
    lo, hi = positive_zero(F.array_min(kept)), positive_zero(F.array_max(kept))
    line = ex.report_line(lo, hi)
    return checked.select("msg_id", "error", lo.alias("min_value"), hi.alias("max_value"),
                          line.alias("line"), *more)


# Reference SQL (DuckDB dialect) for the routing jobs, stated independently of
# the Spark plans above: bindings and message copies deliver once, keys match
# exactly.
_DELIVERIES_SQL = """
WITH messages AS (
  SELECT DISTINCT msg_id, exchange, routing_key, published_at FROM vector_messages
), bindings AS (
  SELECT DISTINCT queue, exchange, binding_key FROM queue_bindings
), deliveries AS (
  SELECT b.queue, m.msg_id, m.exchange, m.routing_key, m.published_at
  FROM messages m JOIN bindings b ON m.exchange = b.exchange AND m.routing_key = b.binding_key
)
"""

ROUTE_MESSAGES_SQL = _DELIVERIES_SQL + """
SELECT queue, msg_id, exchange, routing_key FROM deliveries
"""

FIRST_MESSAGES_SQL = _DELIVERIES_SQL + """
SELECT queue, min(msg_id) AS msg_id, arg_min(published_at, msg_id) AS published_at
FROM deliveries GROUP BY queue
"""

QUEUE_DEPTHS_SQL = _DELIVERIES_SQL + """
SELECT q.queue, count(d.msg_id)::BIGINT AS deliveries, min(d.msg_id) AS first_msg, max(d.msg_id) AS last_msg
FROM (SELECT DISTINCT queue FROM queue_bindings) q LEFT JOIN deliveries d USING (queue)
GROUP BY q.queue
"""

"""Jobs over ``reading_feed``: numbers sent as text, one per message, per connection.

A row is identified by (conn_id, seq); redelivered copies are identical rows.
Aggregates that copies cannot change (min, max, first position) skip the
de-duplication; counts use distinct ``seq`` values, which Spark aggregates on
the small (conn_id, seq) pairs instead of shuffling whole rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.common import positive_zero
from tallyflow.functions.numbers import has_number, parse_number
from tallyflow.operators import extremes as ex
from tallyflow.sources.tables import read_table

FEED = "reading_feed"
FEED_KEY = ["conn_id", "seq"]


def feed_values(feed: DataFrame) -> DataFrame:
    """Adds ``value`` (numeric-prefix rule, float32) and ``is_valid``."""
    return (feed.withColumn("value", parse_number("raw"))
            .withColumn("is_valid", has_number("raw")))


def ingest_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (conn_id, seq): the value read by the numeric-prefix rule,
    and whether the text had a number at all."""
    feed = read_table(spark, data_dir, FEED).select("conn_id", "seq", "raw")
    return (feed_values(feed.dropDuplicates(FEED_KEY))
            .select("conn_id", "seq", positive_zero("value").alias("value"), "is_valid"))


def reading_quality_by_connection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connection: all rows, distinct positions, and how many distinct
    rows parse as numbers, do not, or carry no text."""
    feed = read_table(spark, data_dir, FEED)
    state = (F.when(F.col("raw").isNull(), F.lit("null"))
             .when(has_number("raw"), F.lit("valid")).otherwise(F.lit("invalid")))
    per_row = (feed.groupBy(*FEED_KEY)
               .agg(F.count(F.lit(1)).alias("copies"), F.any_value(state).alias("state")))
    return per_row.groupBy("conn_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_seq"),
        F.count_if(F.col("state") == "valid").alias("valid"),
        F.count_if(F.col("state") == "invalid").alias("invalid"),
        F.count_if(F.col("state") == "null").alias("null_raw"))


def _values(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_values(read_table(spark, data_dir, FEED).select("conn_id", "seq", "raw", "received_at"))


def extremes_by_connection(spark: SparkSession, data_dir: str) -> DataFrame:
    """True minimum and maximum per connection, with its number of values."""
    return ex.extremes(_values(spark, data_dir), "value", ["conn_id"], count_distinct="seq")


def extremes_zero_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zero-started server's answer per connection: min <= 0 <= max."""
    return ex.extremes(_values(spark, data_dir), "value", ["conn_id"], seed=0.0)


def connection_extremes_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the zero-started answer equals the true extremes, per side."""
    true = ex.extremes(_values(spark, data_dir), "value", ["conn_id"])
    # A state that starts at zero answers least(0, min) and greatest(0, max).
    return true.select("conn_id", F.coalesce(F.col("min_value") <= 0, F.lit(False)).alias("min_ok"),
                       F.coalesce(F.col("max_value") >= 0, F.lit(False)).alias("max_ok"))


def running_extremes(spark: SparkSession, data_dir: str, block: int = ex.DEFAULT_BLOCK) -> DataFrame:
    """Every value with the minimum and maximum of its connection so far, by seq."""
    values = _values(spark, data_dir).select("conn_id", "seq", "value")
    run = ex.running_extremes(values, "value", "seq", ["conn_id"], block=block,
                              distinct_on=FEED_KEY)
    return run.select("conn_id", "seq", positive_zero("value").alias("value"), "run_min", "run_max")


def value_feed_records(spark: SparkSession, data_dir: str, block: int = ex.DEFAULT_BLOCK) -> DataFrame:
    """The values that set or tie their connection's running min or max."""
    values = _values(spark, data_dir).select("conn_id", "seq", "value")
    rec = ex.record_values(values, "value", "seq", ["conn_id"], block=block, distinct_on=FEED_KEY)
    return rec.select("conn_id", "seq", "value", "is_min", "is_max")


def value_feed_settle(spark: SparkSession, data_dir: str) -> DataFrame:
    """First positions of each connection's final extremes and when both were seen."""
    return ex.settled_at(_values(spark, data_dir), "value", "seq", ["conn_id"])


def interval_extremes(spark: SparkSession, data_dir: str, interval: str = "1 hour") -> DataFrame:
    """Per connection and interval of receipt time: n, min and max (batch form)."""
    values = _values(spark, data_dir)
    win = F.window("received_at", interval)
    out = ex.extremes(values.withColumn("_w", win), "value", ["conn_id", "_w"], count_distinct="seq")
    return out.select("conn_id", F.col("_w.start").alias("window_start"), "n",
                      "min_value", "max_value")


def numbered(df: DataFrame, order: str, by: list[str], block: int = ex.DEFAULT_BLOCK,
             out: str = "number", distinct: bool = False) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... by ``order`` (unique per group).

    Counts per block of ``order`` values are summed over earlier blocks, so a
    hot group is numbered by many tasks, not one. The block counts are taken
    from the input itself (distinct ``order`` values), which shuffles only
    small (group, block, order) tuples. With ``distinct`` repeated (group,
    order) rows, which must be identical copies, are numbered once.
    """
    keys = by + ["_block"]
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block)))
    rows = blocked.repartition(*keys)
    if distinct:
        rows = rows.dropDuplicates(keys + [order])
    counts = blocked.groupBy(*keys).agg(F.count_distinct(order).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys).orderBy(order)
    return (rows.join(offsets, keys)
            .withColumn(out, F.col("_offset") + F.row_number().over(inside) - 1)
            .drop("_block", "_offset"))


def pack_messages(spark: SparkSession, data_dir: str, chunk: int = 1000) -> DataFrame:
    """Each connection's values, in seq order, as JSON vector messages of at
    most ``chunk`` values: (conn_id, chunk, body)."""
    from tallyflow.operators.messages import pack_vectors
    values = feed_values(read_table(spark, data_dir, FEED).select("conn_id", "seq", "raw"))
    values = values.withColumn("value", positive_zero("value"))
    rows = numbered(values, "seq", ["conn_id"], distinct=True)
    return pack_vectors(rows, ["conn_id"], "number", "value", chunk)


# Reference SQL (DuckDB dialect) over the same tables, stating the results of
# the feed jobs independently of the Spark plans above. Each statement reads
# ``reading_feed`` through the same three steps: distinct rows, the numeric
# prefix as a double, and the float32 value (beyond float range an infinity).
_FEED_VALUES_SQL = r"""
WITH feed AS (
  SELECT DISTINCT conn_id, seq, raw, received_at FROM reading_feed
), parsed AS (
  SELECT *, regexp_extract(raw, '^[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1)
              AS prefix
  FROM feed
), doubles AS (
  SELECT *, TRY_CAST(NULLIF(prefix, '') AS DOUBLE) AS d FROM parsed
), valued AS (
  SELECT conn_id, seq, raw, received_at, coalesce(prefix, '') <> '' AS is_valid,
         COALESCE(CASE WHEN d IS NULL THEN NULL
                       WHEN TRY_CAST(d AS FLOAT) IS NULL
                         THEN CASE WHEN d > 0 THEN 'inf'::FLOAT ELSE '-inf'::FLOAT END
                       ELSE d::FLOAT END, 0::FLOAT) AS value
  FROM doubles
)
"""

INGEST_NUMBERS_SQL = _FEED_VALUES_SQL + """
SELECT conn_id, seq, value + 0::FLOAT AS value, is_valid FROM valued
"""

EXTREMES_BY_CONNECTION_SQL = _FEED_VALUES_SQL + """
SELECT conn_id, count(*)::BIGINT AS n, min(value) + 0::FLOAT AS min_value,
       max(value) + 0::FLOAT AS max_value
FROM valued GROUP BY conn_id
"""

EXTREMES_ZERO_SEED_SQL = _FEED_VALUES_SQL + """
SELECT conn_id, least(0::FLOAT, min(value)) + 0::FLOAT AS min_value,
       greatest(0::FLOAT, max(value)) + 0::FLOAT AS max_value
FROM valued GROUP BY conn_id
"""

CONNECTION_EXTREMES_CHECK_SQL = _FEED_VALUES_SQL + """
SELECT conn_id, min(value) = least(0::FLOAT, min(value)) AS min_ok,
       max(value) = greatest(0::FLOAT, max(value)) AS max_ok
FROM valued GROUP BY conn_id
"""

VALUE_FEED_SETTLE_SQL = _FEED_VALUES_SQL + """
, agg AS (SELECT conn_id, min(value) AS lo, max(value) AS hi FROM valued GROUP BY conn_id)
SELECT a.conn_id, a.lo + 0::FLOAT AS min_value, a.hi + 0::FLOAT AS max_value,
       min(v.seq) FILTER (WHERE v.value = a.lo) AS min_at,
       min(v.seq) FILTER (WHERE v.value = a.hi) AS max_at,
       greatest(min(v.seq) FILTER (WHERE v.value = a.lo), min(v.seq) FILTER (WHERE v.value = a.hi))
         AS settled_at
FROM agg a JOIN valued v USING (conn_id)
GROUP BY a.conn_id, a.lo, a.hi
"""

RUNNING_EXTREMES_SQL = _FEED_VALUES_SQL + """
SELECT conn_id, seq, value + 0::FLOAT AS value,
       min(value) OVER w + 0::FLOAT AS run_min, max(value) OVER w + 0::FLOAT AS run_max
FROM valued
WINDOW w AS (PARTITION BY conn_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

VALUE_FEED_RECORDS_SQL = _FEED_VALUES_SQL + """
, flagged AS (
  SELECT conn_id, seq, value,
         coalesce(value <= min(value) OVER w, true) AS is_min,
         coalesce(value >= max(value) OVER w, true) AS is_max
  FROM valued
  WINDOW w AS (PARTITION BY conn_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT conn_id, seq, value + 0::FLOAT AS value, is_min, is_max FROM flagged WHERE is_min OR is_max
"""

INTERVAL_EXTREMES_SQL = _FEED_VALUES_SQL + """
SELECT conn_id, to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS window_start,
       count(*)::BIGINT AS n, min(value) + 0::FLOAT AS min_value, max(value) + 0::FLOAT AS max_value
FROM valued GROUP BY ALL
"""

READING_QUALITY_BY_CONNECTION_SQL = _FEED_VALUES_SQL + """
, copies AS (SELECT conn_id, count(*)::BIGINT AS rows FROM reading_feed GROUP BY conn_id)
SELECT v.conn_id, c.rows, count(*)::BIGINT AS distinct_seq,
       count(*) FILTER (WHERE raw IS NOT NULL AND is_valid)::BIGINT AS valid,
       count(*) FILTER (WHERE raw IS NOT NULL AND NOT is_valid)::BIGINT AS invalid,
       count(*) FILTER (WHERE raw IS NULL)::BIGINT AS null_raw
FROM valued v JOIN copies c USING (conn_id)
GROUP BY v.conn_id, c.rows
"""

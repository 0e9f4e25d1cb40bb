"""Minimum and maximum: overall, per group, per shard, running and records.

NaN is skipped (it fails every comparison), -0 is reported as 0, and an
optional ``seed`` starts the state at a value, as a server whose state begins
at zero would answer. Everything is an aggregate or a bounded window, so no
step gathers a whole group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.common import col_of, nan_to_null, positive_zero

DEFAULT_BLOCK = 1 << 16


def _seeded(agg: Column, seed, fn) -> Column:
    return agg if seed is None else fn(agg, F.lit(seed).cast("float"))


def extremes(df: DataFrame, value: str, by: Sequence[str] = (), seed: float | None = None,
             count_distinct: str | None = None) -> DataFrame:
    """(*by, [n,] min_value, max_value) in one pass.

    ``count_distinct`` names a column whose distinct values give ``n``; min
    and max ignore repeated rows, so copies need no separate de-duplication.
    """
    v = nan_to_null(value)
    aggs = []
    if count_distinct:
        aggs.append(F.count_distinct(count_distinct).alias("n"))
    aggs += [positive_zero(_seeded(F.min(v), seed, F.least)).alias("min_value"),
             positive_zero(_seeded(F.max(v), seed, F.greatest)).alias("max_value")]
    return df.groupBy(*by).agg(*aggs)


def array_extremes(vector) -> tuple[Column, Column, Column]:
    """(n, min, max) of the non-NaN elements of an array column."""
    kept = F.filter(col_of(vector), lambda x: ~F.isnan(x))
    return (F.size(kept), positive_zero(F.array_min(kept)), positive_zero(F.array_max(kept)))


def shard_rows(vector, shards: int, idle: bool = False) -> Column:
    """Array of (shard, n, min_value, max_value): one per shard holding a
    non-NaN element (element i goes to shard i mod ``shards``), then the
    merged row with a null shard. With ``idle``, shards whose elements are
    all NaN are kept too, with n 0."""
    vec = col_of(vector)

    def shard(s):
        xs = F.filter(vec, lambda x, i: (F.pmod(i, F.lit(shards)) == s) & ~F.isnan(x))
        return F.struct(s.cast("int").alias("shard"), F.size(xs).cast("long").alias("n"),
                        positive_zero(F.array_min(xs)).alias("min_value"),
                        positive_zero(F.array_max(xs)).alias("max_value"))

    per_shard = F.filter(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), shard),
                         lambda r: (r["shard"] < F.size(vec)) if idle else (r["n"] > 0))
    n, lo, hi = array_extremes(vec)
    merged = F.struct(F.lit(None).cast("int").alias("shard"), n.cast("long").alias("n"),
                      lo.alias("min_value"), hi.alias("max_value"))
    return F.concat(per_shard, F.array(merged))


def running_extremes(df: DataFrame, value: str, order: str, by: Sequence[str] = (),
                     inclusive: bool = True, block: int = DEFAULT_BLOCK,
                     distinct_on: Sequence[str] | None = None,
                     out: tuple[str, str] = ("run_min", "run_max")) -> DataFrame:
    """Minimum and maximum of ``value`` over each row and all rows before it.

    ``order`` is a long column, unique within ``by`` once ``distinct_on``
    copies are dropped. A plain window partitioned by ``by`` would sort a hot
    group, or with no ``by`` the whole table, in one task. Instead rows are cut
    into blocks of ``block`` consecutive ``order`` values: per-block extremes
    (a small table) are accumulated over earlier blocks, joined back, and a
    window inside each block finishes the job. With ``inclusive=False`` the
    current row is left out (null before the first row).
    """
    by = list(by)
    keys = by + ["_block"]
    v = nan_to_null(value)
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block)))
    rows = blocked.repartition(*keys)
    if distinct_on:
        rows = rows.dropDuplicates(list(distinct_on) + ["_block"])
    # Copies cannot change a minimum or maximum, so the block summary comes
    # straight from the input with partial aggregation: only one small row
    # per block and task is shuffled, not the rows themselves.
    blocks = blocked.groupBy(*keys).agg(F.min(v).alias("_bmin"), F.max(v).alias("_bmax"))
    before = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select(*keys, F.min("_bmin").over(before).alias("_pmin"),
                           F.max("_bmax").over(before).alias("_pmax"))
    inside = Window.partitionBy(*keys).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    # Null-safe keys infer no extra not-null filter, so both sides read the
    # same shuffled rows and Spark reuses that exchange instead of a rescan.
    prefix = prefix.select(*[F.col(k).alias(f"_p{i}") for i, k in enumerate(keys)], "_pmin", "_pmax")
    cond = [rows[k].eqNullSafe(prefix[f"_p{i}"]) for i, k in enumerate(keys)]
    joined = rows.join(prefix, cond).drop(*[f"_p{i}" for i in range(len(keys))])
    lo, hi = out
    return (joined
            .withColumn(lo, positive_zero(F.least(F.min(v).over(inside), F.col("_pmin"))))
            .withColumn(hi, positive_zero(F.greatest(F.max(v).over(inside), F.col("_pmax"))))
            .drop("_block", "_pmin", "_pmax"))


def record_values(df: DataFrame, value: str, order: str, by: Sequence[str] = (),
                  seed: float | None = None, block: int = DEFAULT_BLOCK,
                  distinct_on: Sequence[str] | None = None) -> DataFrame:
    """Rows whose value sets or ties the running minimum or maximum.

    A row is a record when it is <= every earlier value (``is_min``) or >=
    every earlier value (``is_max``); the first row of a group is both. With
    ``seed`` the earlier values include the seed.
    """
    prev = running_extremes(df, value, order, by, inclusive=False, block=block,
                            distinct_on=distinct_on, out=("_prev_min", "_prev_max"))
    v = F.col(value)
    pmin, pmax = F.col("_prev_min"), F.col("_prev_max")
    if seed is not None:
        pmin = F.least(pmin, F.lit(seed).cast("float"))
        pmax = F.greatest(pmax, F.lit(seed).cast("float"))
    is_min = F.coalesce(v <= pmin, pmin.isNull() & ~F.isnan(v))
    is_max = F.coalesce(v >= pmax, pmax.isNull() & ~F.isnan(v))
    return (prev.withColumn("is_min", is_min).withColumn("is_max", is_max)
            .where(F.col("is_min") | F.col("is_max"))
            .withColumn(value, positive_zero(value))
            .drop("_prev_min", "_prev_max"))


def settled_at(df: DataFrame, value: str, order: str, by: Sequence[str] = ()) -> DataFrame:
    """(*by, min_value, max_value, min_at, max_at, settled_at).

    ``min_at`` is the first ``order`` position holding the final minimum (-0
    equal to 0), ``max_at`` likewise, and ``settled_at`` the later of the two:
    the point by which both final extremes have been seen. One aggregate of
    (value, position) structs, so copies and skew need no special care.
    """
    v = positive_zero(nan_to_null(value))
    lo = F.min(F.when(v.isNotNull(), F.struct(v.alias("v"), F.col(order).alias("at"))))
    hi = F.min(F.when(v.isNotNull(), F.struct((-v).alias("v"), F.col(order).alias("at"))))
    return (df.groupBy(*by).agg(lo.alias("_lo"), hi.alias("_hi"))
            .select(*by,
                    positive_zero(F.col("_lo.v")).alias("min_value"),
                    positive_zero(-F.col("_hi.v")).alias("max_value"),
                    F.col("_lo.at").alias("min_at"), F.col("_hi.at").alias("max_at"),
                    F.greatest("_lo.at", "_hi.at").alias("settled_at")))


def generate_vector(spark, n: int, num_partitions: int | None = None) -> DataFrame:
    """The V-shaped test vector ``sqrt((i - n div 2)^2)`` for 0 <= i < n, as
    (idx, value); the square is rounded to float32 before the root, as the
    original senders computed it."""
    ids = spark.range(0, n, 1, num_partitions) if num_partitions else spark.range(n)
    square = F.pow(F.col("id") - F.lit(n // 2), 2).cast("float")
    return ids.select(F.col("id").alias("idx"), F.sqrt(square).cast("float").alias("value"))


def shard_extremes_long(df: DataFrame, value: str, idx: str, shards: int,
                        by: Sequence[str] = ()) -> DataFrame:
    """Long-form vectors split among ``shards`` workers by ``idx mod shards``:
    (*by, shard, n, min_value, max_value) per shard, plus the merged row with
    a null shard, both from one aggregate over two grouping sets."""
    v = nan_to_null(value)
    rows = df.withColumn("shard", F.pmod(F.col(idx), F.lit(shards)).cast("int"))
    by = list(by)
    return (rows.groupingSets([[*by, "shard"], by], *by, "shard")
            .agg(F.count(v).alias("n"), positive_zero(F.min(v)).alias("min_value"),
                 positive_zero(F.max(v)).alias("max_value")))


def report_line(lo, hi) -> Column:
    """``Menor <min>\tMaior <max>`` with six decimals; null without a minimum."""
    lo, hi = col_of(lo), col_of(hi)
    return F.when(lo.isNotNull(), F.format_string("Menor %f\tMaior %f", lo, hi))


def vector_extremes(df: DataFrame, vector: str, by: Sequence[str] = (),
                    seed: float | None = None) -> DataFrame:
    """Extremes over all elements of the vectors of each group; usable on a
    stream, where the state outlives each message."""
    kept = F.filter(vector, lambda x: x.isNotNull() & ~F.isnan(x))
    per_row = df.select(*by, F.array_min(kept).alias("_lo"), F.array_max(kept).alias("_hi"))
    return per_row.groupBy(*by).agg(
        positive_zero(_seeded(F.min("_lo"), seed, F.least)).alias("min_value"),
        positive_zero(_seeded(F.max("_hi"), seed, F.greatest)).alias("max_value"))


def verify_extremes(actual: DataFrame, expected: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join from ``expected``: (*on, min_ok, max_ok); a missing or null answer fails."""
    a = actual.select(*on, F.col("min_value").alias("_a_min"), F.col("max_value").alias("_a_max"))
    joined = expected.join(a, list(on), "left")
    return joined.select(*on,
                         F.coalesce(F.col("_a_min") == F.col("min_value"), F.lit(False)).alias("min_ok"),
                         F.coalesce(F.col("_a_max") == F.col("max_value"), F.lit(False)).alias("max_ok"))

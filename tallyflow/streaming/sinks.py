"""Durable, replay-safe outputs for streaming jobs.

Every micro-batch writes its rows once, under ``<table>/epoch=<batch id>/``.
A micro-batch replayed after a failure finds its epoch already committed
(a ``_SUCCESS`` marker) and writes nothing; an attempt that died half-way
leaves an uncommitted folder that readers ignore, and the replay writes a
new attempt beside it. Nothing is ever deleted or overwritten. Readers take:

- ``snapshot``: the newest epoch (complete-mode results, which restate the
  whole table each time);
- ``latest_by_key``: the newest row per key over all epochs (update-mode
  results: each epoch holds only the keys it changed, a merge-on-read table).
  ``write_changes`` merges these tables from time to time into
  ``<table>/base=<batch id>/``, so readers need only the newest base and the
  epochs after it;
- ``all_rows``: every epoch (append-mode results).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


MERGE_EVERY = 50


def _committed_attempts(spark: SparkSession, table: str, kind: str = "epoch", after: int = -1) -> dict[int, str]:
    """Epoch number -> the folder of its committed attempt, for the epochs (or
    with kind ``base`` the merged tables) later than ``after``."""
    fs, hpath = _fs(spark, table)
    if not fs.exists(hpath):
        return {}
    path_cls = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(f"{kind}=")):
            continue
        epoch = int(name.split("=", 1)[1])
        if epoch <= after:
            continue
        attempts = sorted(a.getPath().getName() for a in fs.listStatus(status.getPath())
                          if a.isDirectory() and a.getPath().getName().startswith("attempt="))
        for attempt in attempts:
            if fs.exists(path_cls(status.getPath(), f"{attempt}/_SUCCESS")):
                found[epoch] = f"{table}/{name}/{attempt}"
                break
    return found


def _is_committed(spark: SparkSession, table: str, epoch: int, kind: str = "epoch") -> bool:
    """Whether one epoch has a committed attempt (lists that epoch only)."""
    fs, hpath = _fs(spark, f"{table}/{kind}={epoch}")
    if not fs.exists(hpath):
        return False
    path_cls = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return any(a.isDirectory() and fs.exists(path_cls(a.getPath(), "_SUCCESS"))
               for a in fs.listStatus(hpath))


def epochs(spark: SparkSession, table: str) -> list[int]:
    """Committed epochs of a table."""
    return sorted(_committed_attempts(spark, table))


def write_epoch(batch: DataFrame, table: str, epoch: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows unless that epoch is already committed."""
    if _is_committed(batch.sparkSession, table, epoch):
        return
    writer = batch.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/epoch={epoch}/attempt={uuid.uuid4().hex}")


def write_changes(batch: DataFrame, table: str, epoch: int, keys: Sequence[str],
                  merge_every: int = MERGE_EVERY) -> None:
    """Write the keys that one micro-batch changed; after every
    ``merge_every`` epochs, also the newest row of each key so far."""
    spark = batch.sparkSession
    write_epoch(batch, table, epoch)
    if (epoch + 1) % merge_every == 0 and not _is_committed(spark, table, epoch, "base"):
        merged = latest_by_key(spark, table, batch.schema, keys)
        merged.write.mode("errorifexists").parquet(f"{table}/base={epoch}/attempt={uuid.uuid4().hex}")


def _empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def _read(spark: SparkSession, table: str, folders: list[str], schema: StructType) -> DataFrame:
    """The rows of the given committed attempt folders in one scan; the
    folder names add ``epoch`` (and ``attempt``) columns."""
    places = StructType([*schema.fields, StructField("epoch", LongType()), StructField("attempt", StringType())])
    return spark.read.schema(places).option("basePath", table).parquet(*folders)


def snapshot(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    done = _committed_attempts(spark, table)
    if not done:
        return _empty(spark, schema)
    return _read(spark, table, [done[max(done)]], schema).select(*schema.names)


def epoch_folder(spark: SparkSession, table: str, epoch: int) -> str:
    return _committed_attempts(spark, table)[epoch]


def read_epoch(spark: SparkSession, table: str, epoch: int, schema: StructType) -> DataFrame:
    """The rows committed for one epoch."""
    return spark.read.schema(schema).parquet(epoch_folder(spark, table, epoch))


def all_rows(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    done = _committed_attempts(spark, table)
    if not done:
        return _empty(spark, schema)
    return _read(spark, table, [done[e] for e in sorted(done)], schema).select(*schema.names)


def latest_by_key(spark: SparkSession, table: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The newest version of each key: from the newest merged base and the epochs after it."""
    bases = _committed_attempts(spark, table, "base")
    base = max(bases, default=-1)
    done = _committed_attempts(spark, table, after=base)
    parts = []
    if bases:
        parts.append(spark.read.schema(schema).parquet(bases[base]).withColumn("epoch", F.lit(base).cast("long")))
    if done:
        parts.append(_read(spark, table, [done[e] for e in sorted(done)], schema).select(*schema.names, "epoch"))
    if not parts:
        return _empty(spark, schema)
    rows = reduce(DataFrame.unionByName, parts)
    if len(done) + bool(bases) == 1:
        return rows.select(*schema.names)
    others = [c for c in schema.names if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "epoch").alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*schema.names)

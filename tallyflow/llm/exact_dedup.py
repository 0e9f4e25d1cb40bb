"""Exact de-duplication against a persistent index of text digests.

The index is a table of one row per distinct text, bucketed and sorted by
digest. A new batch is reduced to one row per digest, sort-merge anti-joined
with the index, and what is new is appended. Every step is a DataFrame
operation.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.stored import stored
from tallyflow.session import run_folder

ASCII_SPACE = " \t\n\x0b\x0c\r"


def text_digest(text):
    """SHA-256 (lowercase hex) of a text without its ASCII white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), ASCII_SPACE, "").cast("binary"), 256)


def open_index(spark: SparkSession, path: str, buckets: int | None = None) -> str:
    """Name of the catalog table over the index at ``path``, created if it is new.

    ``buckets`` is fixed when an index is created (default: the session's
    shuffle partitions); pass the same number when opening it again.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = "text_digests_" + hashlib.sha256(path.encode()).hexdigest()[:16]
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {name} (text_sha256 STRING, keep_id BIGINT, batch STRING)
        USING parquet CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS
        LOCATION '{path}'""")
    return name


def mark_copies(docs: DataFrame, index_path: str | None = None, buckets: int | None = None,
                carry: list[str] | None = None, batch: str | None = None) -> DataFrame:
    """Say for each row of ``docs`` which row of its group of equal texts stays.

    Texts are equal when they are identical without ASCII white space. The
    row with the most code points stays, then the smallest doc_id; among rows
    that repeat the same doc_id, one stays. A text that an earlier batch put
    in the index keeps that batch's row, and all its new copies are dropped.

    ``batch`` names these rows in the index. Name a batch that may have to run
    again: its own earlier entries are then not taken for those of others, and
    it gives the same result however far the run before it came.

    docs: doc_id, text and any other columns. carry: the columns to return
    (default: all). Adds keep_id, group_size (rows of this batch), kept and
    text_sha256, replacing columns of the same names. Null texts count as
    empty, and null doc_ids lose every tie. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    carry = [c for c in (docs.columns if carry is None else carry)
             if c not in ("keep_id", "group_size", "kept", "text_sha256")]
    length = F.char_length(F.coalesce("text", F.lit("")))
    own = stored(docs.select(
        F.struct(*carry).alias("doc"), F.col("doc_id").cast("long").alias("id"),
        length.alias("length"), text_digest(F.col("text")).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row")), "digests")

    first = F.min(F.struct(-F.col("length"), F.col("id").isNull(), "id", "row"))
    groups = stored(own.groupBy("text_sha256").agg(F.count("*").alias("group_size"), first.alias("first")),
                    "digest-groups")

    index_path = index_path or run_folder(spark, "digest-index")
    index = open_index(spark, index_path, buckets)
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    batch = batch or hashlib.sha256(run_folder(spark, "batch").encode()).hexdigest()[:16]
    (groups.join(spark.table(index).hint("merge"), "text_sha256", "left_anti")
     .select("text_sha256", F.col("first.id").alias("keep_id"), F.lit(batch).alias("batch"))
     .repartition(n_buckets, "text_sha256").write.insertInto(index))

    decided = stored(groups.select("text_sha256", "group_size", F.col("first.row").alias("keep_row"))
                     .join(spark.table(index), "text_sha256"), "digest-decisions")
    return own.join(decided, "text_sha256").select(
        "doc.*", "keep_id", "group_size",
        ((F.col("batch") == batch) & (F.col("row") == F.col("keep_row"))).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, index_path: str | None = None, batch: str | None = None) -> DataFrame:
    """The rows of ``docs`` that ``mark_copies`` keeps, with their own columns."""
    marked = mark_copies(docs.select(F.struct(*docs.columns).alias("whole"), "doc_id", "text"),
                         index_path, carry=["whole"], batch=batch)
    return marked.where("kept").select("whole.*")

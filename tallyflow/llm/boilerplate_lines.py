"""Remove lines that many sites share.

A HyperLogLog sketch per line hash estimates on how many sites the line
occurs; sketches merge in the aggregation, so a line that every document
carries costs one small sketch per task. Lines whose estimate is near the
threshold get an exact count before anything is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.exact_dedup import ASCII_SPACE
from tallyflow.llm.stored import stored

MIN_SITES = 10
SKETCH_BITS = 10
#: Relative width of the band that is counted exactly: over four standard errors at 2**10 registers.
BAND = 0.15


def bare(line: Column) -> Column:
    """A line without the ASCII white space around it, such as the carriage return of a CRLF line end."""
    return F.trim(line, F.lit(ASCII_SPACE))


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines that occur on at least ``min_sites`` sites.

    lines: line (long hash) and site (string; null is no site), one row per occurrence.
    """
    spread = lines.where("site IS NOT NULL").groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    spread = stored(spread.where(F.col("sites") >= min_sites * (1 - BAND)), "line-spread")
    clear = F.col("sites") > min_sites * (1 + BAND)
    near = (lines.join(spread.where(~clear), "line", "left_semi").groupBy("line", "site").count()
            .groupBy("line").agg(F.count("site").alias("sites")).where(F.col("sites") >= min_sites))
    return spread.where(clear).select("line").unionByName(near.select("line"))


def remove_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Documents without the lines that ``min_sites`` or more sites share.

    docs: doc_id, text, source (the site) and any other columns, which are
    ignored. Lines are compared without surrounding ASCII white space; blank lines are
    never boilerplate. Returns doc_id, text, n_lines and n_removed for every
    row. A null text stays null with 0 lines. Rows that repeat a doc_id are
    each cleaned. An empty table gives an empty result.
    """
    key = F.xxhash64(bare(F.col("part")))
    lines = stored(docs.where("text IS NOT NULL")
                   .select("doc_id", F.col("source").alias("site"), F.explode(F.split("text", "\n")).alias("part"))
                   .where(bare(F.col("part")) != "").select("doc_id", "site", key.alias("line")), "lines")
    shared = stored(shared_lines(lines, min_sites), "shared-lines")
    per_doc = (lines.join(shared, "line").groupBy(F.col("doc_id").alias("with_id"))
               .agg(F.collect_set("line").alias("drop")))
    parts = F.split("text", "\n")
    kept = F.filter(parts, lambda p: ~F.array_contains("drop", F.xxhash64(bare(p))))
    return (docs.select("doc_id", "text").join(per_doc, F.col("doc_id").eqNullSafe(F.col("with_id")), "left")
            .select("doc_id", F.coalesce(F.size(parts), F.lit(0)).alias("n_lines"),
                    F.when(F.col("drop").isNull(), parts).otherwise(kept).alias("rest"))
            .select("doc_id", F.array_join("rest", "\n").alias("text"), "n_lines",
                    F.greatest(F.col("n_lines") - F.size("rest"), F.lit(0)).alias("n_removed")))

"""Clean, de-duplicate, decontaminate and tokenise a document table.

``STAGES`` names the stages in order. Each is a function of (spark, docs,
data_dir) that returns a DataFrame; ``run`` writes what each stage returns as
Parquet and hands it to the next. All stages but the last return documents
with their own columns, fewer rows each time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm import byte_bpe, decontamination, exact_dedup, quality, simhash
from tallyflow.llm.queries import GOOD, RANK_FILE, quality_model
from tallyflow.llm.stored import stored
from tallyflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality network does not reject."""
    whole = docs.select("text", F.struct(*docs.columns).alias("doc"))
    scored = quality.score_quality(whole, quality_model(spark, data_dir))
    return scored.where(F.col("score") >= GOOD).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document that is left, checked by decoding them."""
    bpe = byte_bpe.ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    coded = byte_bpe.encode_and_decode(docs.select("doc_id", "lang", "source", "text"), bpe)
    return coded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"),
                        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("round_trip"))


STAGES = [("quality", keep_good), ("exact copies", drop_exact_copies), ("near copies", drop_near_copies),
          ("benchmark leaks", drop_benchmark_leaks), ("tokens", tokenize)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

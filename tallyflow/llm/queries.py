"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm import byte_bpe, decontamination, exact_dedup, language_id, quality, sharding, simhash
from tallyflow.llm.boilerplate_lines import remove_shared_lines
from tallyflow.llm.page_text import extract_main_text
from tallyflow.llm.repeated_passages import remove_repeated_passages
from tallyflow.llm.word_model import score_texts, train_word_model
from tallyflow.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
GOOD = 0.3


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is in the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html")).drop("html")


def cross_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    return remove_shared_lines(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group that near fingerprints form."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by models that a quarter of the documents is held out from."""
    docs = read_table(spark, data_dir, "documents")
    models = language_id.train_languages(docs.where(~_held_out(4, 2)))
    return language_id.identify_language(docs.select("doc_id", _held_out(4, 2).alias("held_out"), "text"),
                                         models).drop("text")


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityNet:
    """The quality network fitted on labelled documents, with a fifth of the documents held out."""
    labels = read_table(spark, data_dir, "labels").where(~_held_out(5, 0))
    return quality.train_quality(read_table(spark, data_dir, "documents"), labels)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains, give or take a few edits."""
    return decontamination.find_benchmark_items(read_table(spark, data_dir, "documents"),
                                                read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it counts as good."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", _held_out(5, 0).alias("held_out"), "text")
    scored = quality.score_quality(docs, quality_model(spark, data_dir)).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which row of its group of equal texts stays."""
    return exact_dedup.mark_copies(read_table(spark, data_dir, "documents"), carry=["doc_id"])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it earlier documents already have, and a digest of the rest."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in one of eight shards, and its shard once there are nine."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def tokens(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to.

    rank_file defaults to the multilingual rank file in TOKENIZER_DIR.
    """
    bpe = byte_bpe.ByteBpe.from_file(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    coded = byte_bpe.encode_and_decode(read_table(spark, data_dir, "documents").select("doc_id", "text"), bpe)
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def word_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by a word model that a tenth of the documents is held out from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", _held_out(10, 0).alias("held_out"), "text")
    return score_texts(docs, train_word_model(docs.where("NOT held_out")))

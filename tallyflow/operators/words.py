"""Word statistics over line tables: tokenize, fold, count and counters.

Lines become words with ``explode(split(line, ' '))`` and every aggregate is a
plain ``groupBy``, so Spark combines counts inside each task before the
shuffle: a hot word or a hot producer key costs one row per task, not one row
per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.text import (char_length, decode_utf8, first_char, fold_case,
                                      is_valid_utf8, split_words)

LOG_IDENTITY = ("topic", "partition", "offset")
DEFAULT_LETTERS = ("p", "s", "r")
DEFAULT_LENGTHS = (6, 8, 11)


def decode_log(records: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Message-log records as text lines: one row per record identity.

    Redelivered copies share (topic, partition, offset) and are identical, so
    one of each is kept. ``line`` is the value decoded as UTF-8 (invalid
    sequences become U+FFFD), ``valid_utf8`` flags values that needed repair.
    """
    if deduplicate:
        if not records.isStreaming:  # dealt by identity first, copies are dropped after one sort instead of two
            records = records.repartition(*LOG_IDENTITY)
        records = records.dropDuplicates(list(LOG_IDENTITY))
    return records.select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("ts"),
        decode_utf8("key").alias("producer_key"),
        decode_utf8("value").alias("line"),
        is_valid_utf8("value").alias("valid_utf8"),
    )


def tokenize(lines: DataFrame, col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per word of each line, keeping the ``keep`` columns.

    Empty words from repeated or edge spaces are kept; a null line has none.
    """
    return lines.select(*keep, F.explode(split_words(col)).alias("word"))


def fold_words(words: DataFrame, col: str = "word") -> DataFrame:
    return words.withColumn(col, fold_case(col))


def folded_words(lines: DataFrame, col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Tokenize and lower-case: the words the case-insensitive jobs count."""
    return fold_words(tokenize(lines, col, keep))


def word_counts(words: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each word (per ``by`` group): (*by, word, count)."""
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def has_initial(letters: Iterable[str]) -> Column:
    """Whether the word's first character is one of ``letters``."""
    return first_char("word").isin(list(letters))


def has_length(lengths: Iterable[int]) -> Column:
    """Whether the word has one of the given lengths in code points."""
    return char_length("word").isin(list(lengths))


def counter_columns(letters: Sequence[str] = DEFAULT_LETTERS,
                    lengths: Sequence[int] = DEFAULT_LENGTHS) -> list[Column]:
    """total, one count per initial letter and one per length, in one pass."""
    initial = first_char("word")
    size = char_length("word")
    cols = [F.count(F.lit(1)).alias("total")]
    cols += [F.count_if(initial == letter).alias(letter) for letter in letters]
    cols += [F.count_if(size == n).alias(f"p{n}") for n in lengths]
    return cols


def word_counters(words: DataFrame, by: Sequence = (),
                  letters: Sequence[str] = DEFAULT_LETTERS,
                  lengths: Sequence[int] = DEFAULT_LENGTHS) -> DataFrame:
    """The seven counters (total, p, s, r, p6, p8, p11) in one aggregate."""
    return words.groupBy(*by).agg(*counter_columns(letters, lengths))


def counters_as_text(counters: DataFrame, names: Sequence[str]) -> DataFrame:
    """Counts written as decimal text, as the word-metrics console shows them."""
    return counters.select(*[F.col(n).cast("string").alias(n) for n in names])


def merge_sources(*frames: DataFrame) -> DataFrame:
    """UNION ALL of same-schema line tables or streams; duplicates stay."""
    return reduce(DataFrame.unionByName, frames)

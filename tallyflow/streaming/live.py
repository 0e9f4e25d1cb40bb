"""Long-running word jobs on live line sources (text sockets, Kafka).

These start queries that run until stopped, restating their result tables
after every micro-batch. ``socket_word_count`` counts words exactly as
written; ``kafka_word_metrics`` lower-cases words and starts two queries, the
word counts and the seven counters. The seven counters come from one
aggregate, so they always describe the same input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators import words as w
from tallyflow.sources.streams import kafka_lines, socket_lines
from tallyflow.streaming.runner import write_snapshot

COUNTER_NAMES = ["total", "p", "s", "r", "p6", "p8", "p11"]


def word_count_snapshots(lines: DataFrame, checkpoint: str, fold: bool, sink="console",
                         name: str | None = None):
    """Word counts over any stream of ``value`` lines, restated per micro-batch."""
    words = w.tokenize(lines, "value")
    if fold:
        words = w.fold_words(words)
    return write_snapshot(w.word_counts(words), checkpoint, sink, name)


def word_metric_snapshots(lines: DataFrame, checkpoint: str, sink="console", name: str | None = None):
    """The seven counters, as text, over any stream of ``value`` lines."""
    words = w.fold_words(w.tokenize(lines, "value"))
    counters = w.counters_as_text(w.word_counters(words), COUNTER_NAMES)
    return write_snapshot(counters, checkpoint, sink, name)


def socket_word_count(spark: SparkSession, endpoints: str, checkpoint: str, sink="console"):
    """Case-sensitive word counts over ``host:port,...`` text sockets."""
    return word_count_snapshots(socket_lines(spark, endpoints), checkpoint, fold=False, sink=sink)


def kafka_word_metrics(spark: SparkSession, hosts: str, topics: str, checkpoint: str,
                       sink="console"):
    """Folded word counts and the seven counters over Kafka topics (broker
    *i* read for topic *i*); returns the two started queries."""
    lines = kafka_lines(spark, hosts, topics)
    return (word_count_snapshots(lines, f"{checkpoint}/counts", fold=True, sink=sink),
            word_metric_snapshots(lines, f"{checkpoint}/counters", sink=sink))

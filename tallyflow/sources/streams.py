"""Live line sources: plain text sockets and Kafka topics.

Both give a stream of ``(value string, ts timestamp)`` lines, one stream per
endpoint, merged with UNION ALL so every endpoint's lines count. The Kafka
reader needs the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.text import decode_utf8
from tallyflow.operators.words import merge_sources


def parse_endpoints(endpoints: str) -> list[tuple[str, int]]:
    """``"host1:9999,host2:9998"`` as [(host, port), ...]."""
    out = []
    for item in endpoints.split(","):
        item = item.strip()
        if not item:
            continue
        host, sep, port = item.rpartition(":")
        if not sep or not host or not port.isdigit():
            raise ValueError(f"expected host:port, got {item!r}")
        out.append((host, int(port)))
    if not out:
        raise ValueError("no endpoints given")
    return out


def socket_lines(spark: SparkSession, endpoints: str) -> DataFrame:
    """One line stream per ``host:port`` in a comma-separated list, merged."""
    streams = [spark.readStream.format("socket").option("host", host).option("port", port)
               .option("includeTimestamp", True).load()
               .select("value", F.col("timestamp").alias("ts"))
               for host, port in parse_endpoints(endpoints)]
    return merge_sources(*streams)


def pair_hosts_and_topics(hosts: str, topics: str) -> list[tuple[str, str]]:
    """Broker *i* is read for topic *i*; the lists must have equal length."""
    host_list = [h.strip() for h in hosts.split(",") if h.strip()]
    topic_list = [t.strip() for t in topics.split(",") if t.strip()]
    if not host_list or len(host_list) != len(topic_list):
        raise ValueError(f"need one topic per broker, got {len(host_list)} brokers "
                         f"and {len(topic_list)} topics")
    return list(zip(host_list, topic_list))


def kafka_record_lines(records: DataFrame) -> DataFrame:
    """Kafka-shaped records (binary ``value``, ``timestamp``) as text lines."""
    return records.select(decode_utf8("value").alias("value"), F.col("timestamp").alias("ts"),
                          "topic", "partition", "offset")


def kafka_lines(spark: SparkSession, hosts: str, topics: str) -> DataFrame:
    """One stream per (broker, topic) pair, decoded and merged."""
    streams = [kafka_record_lines(spark.readStream.format("kafka")
                                  .option("kafka.bootstrap.servers", host)
                                  .option("subscribe", topic).load())
               for host, topic in pair_hosts_and_topics(hosts, topics)]
    return merge_sources(*streams)

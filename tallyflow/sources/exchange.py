"""A durable message exchange on parquet: publish by (exchange, routing key),
subscribe by binding.

Messages are appended under folders per exchange and routing key, so a
subscriber's equality filter prunes every other folder. Partition values are
stored with a ``~`` prefix because a Hive-style partition cannot hold the
empty string, which is a valid routing key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_PARTS = ("_exchange_part", "_route_part")


def _tagged(c) -> F.Column:
    return F.concat(F.lit("~"), c)


def publish(messages: DataFrame, path: str) -> None:
    """Append messages (with ``exchange`` and ``routing_key`` columns)."""
    (messages.withColumn("_exchange_part", _tagged(F.col("exchange")))
     .withColumn("_route_part", _tagged(F.col("routing_key")))
     .write.mode("append").partitionBy(*_PARTS).parquet(path))


def subscribe(spark: SparkSession, path: str, exchange: str, binding_key: str,
              schema: StructType | None = None, streaming: bool = False) -> DataFrame:
    """The messages published under ``exchange`` with routing key equal to
    ``binding_key`` (exact match), as a batch or a stream."""
    if streaming:
        if schema is None:
            schema = spark.read.parquet(path).schema
        parts = [StructField(name, StringType()) for name in _PARTS if name not in schema.names]
        frame = spark.readStream.schema(StructType([*schema.fields, *parts])).parquet(path)
    else:
        frame = spark.read.parquet(path)
    matching = frame.where((F.col("_exchange_part") == "~" + exchange)
                           & (F.col("_route_part") == "~" + binding_key))
    return matching.drop(*_PARTS)

"""Place documents in shards by descending a weighted hash tree.

Regions hold racks and racks hold shards. At each level a document draws one
exponential number per child, scaled by the child's weight, and follows the
smallest. A draw depends on the document and the child alone, so changing a
weight moves documents only between the subtree that changed and its siblings.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tallyflow.llm.stored import stored

#: (region, rack, shard) of each shard, all of weight 1: two regions of two racks of two shards.
EIGHT_SHARDS = [(s // 4, s // 2, s) for s in range(8)]


def with_shard_in_own_region(tree: Sequence[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Add the next shard as a region of its own: only documents that move into it move at all."""
    region, rack, shard = (max(level) + 1 for level in zip(*tree))
    return [*tree, (region, rack, shard)]


def _draw(key: Column, level: str, children: dict[int, float]) -> Column:
    """The child with the smallest weighted exponential draw."""
    def one(child: int, weight: float) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(child)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        return F.struct((-F.ln(unit) / F.lit(float(weight))).alias("draw"), F.lit(child).alias("child"))
    draws = [one(c, w) for c, w in sorted(children.items()) if w > 0]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["child"]


def shard_of(key: Column, tree: Sequence[tuple[int, int, int]], weights: dict[int, float] | None = None) -> Column:
    """The shard that ``key`` reaches in ``tree``; ``weights`` by shard, 1 where absent, 0 to empty a shard."""
    weight = {shard: (weights or {}).get(shard, 1.0) for _, _, shard in tree}
    if not any(weight.values()):
        raise ValueError("every shard has weight 0")

    def total(level: int, within: tuple[int, ...]) -> dict[int, float]:
        found: dict[int, list[float]] = {}
        for place in tree:
            if place[:level] == within:
                found.setdefault(place[level], []).append(weight[place[2]])
        return {child: math.fsum(w) for child, w in found.items()}

    def descend(level: int, within: tuple[int, ...]) -> Column:
        children = total(level, within)
        if level == 2:
            return _draw(key, "shard", children)
        chosen = _draw(key, ("region", "rack")[level], children)
        return F.coalesce(*[F.when(chosen == child, descend(level + 1, (*within, child)))
                            for child, total_weight in children.items() if total_weight > 0])

    return descend(0, ())


def assign_shards(docs: DataFrame, tree: Sequence[tuple[int, int, int]] = EIGHT_SHARDS) -> DataFrame:
    """Shard, position within the shard and size of each document.

    docs: doc_id, text and any other columns, which are ignored. Returns
    doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard, slot
    (0, 1, ... within the shard, by doc_id) and grown_shard, the shard once
    one more shard has joined as a region of its own. Rows with the same
    doc_id share a shard; null doc_ids count as one more id, first in order.
    Null texts have size 1. An empty table gives an empty result.

    Slots are numbered by ranges of equally many rows, so that no task sorts
    a whole shard.
    """
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    key = F.col("doc_id")
    placed = stored(docs.select(
        key, (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"),
        shard_of(key, tree).cast("int").alias("shard"),
        shard_of(key, with_shard_in_own_region(tree)).cast("int").alias("grown_shard")), "shard-places")
    order = ["shard", "doc_id", "text_crc32", "size"]
    ordered = stored(placed.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "shard-ranges")
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy("shard", "range").agg(F.count("*").alias("n")).select(
        "shard", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "range").orderBy(*order[1:])
    return (ordered.withColumn("place", F.row_number().over(within) - 1).join(starts, ["shard", "range"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("start") + F.col("place")).alias("slot"), "grown_shard"))

"""SimHash near-duplicates with a Gray-order hierarchical index.

Fingerprints that differ in few bits agree on at least two of the blocks that
their bits are cut into, so they meet in the bucket of those two blocks. In a
bucket, fingerprints are sorted by Gray rank, which puts similar ones side by
side. Nodes above them hold the bits that a whole run shares; the search adds
up differences from the top down and leaves a run as soon as they are too many.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.components import connected_components
from tallyflow.llm.stored import stored

WORDS, MAX_BITS = 4, 4
HASH_SEED = 42
FAN_OUT = 8
#: Pairs that one step of the search may have to look at.
PAIRS_AT_ONCE = 2_000_000
#: Rows of one bucket above which components are grown one at a time.
DENSE_BUCKET = 8192
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """64-bit SimHash over shingles of ``words`` words, repeats included; 0 for a text without words."""
    found = (text or "").encode().lower().split()       # on bytes: ASCII letters and ASCII white space only
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(len(w) + 1 for w in found))
    starts = [0, *ends[:-1]]
    last = min(words, len(found)) - 1
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_digest
    spans = list(zip(starts, ends[last:]))
    for at in range(0, len(spans), 65_536):
        hashes = b"".join([digest(joined[a:b - 1], HASH_SEED) for a, b in spans[at:at + 65_536]])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Add ``fingerprint`` (long, the 64 bits as a signed number) of each whole text."""
    @F.arrow_udf("long")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch], np.uint64)
            yield pa.array(found.view(np.int64))

    return docs.withColumn("fingerprint", prints(F.col("text")))


def _spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The members of each range (first, count), and which range each is from."""
    owner = np.repeat(np.arange(len(count)), count)
    return np.arange(len(owner)) + np.repeat(first - (np.cumsum(count) - count), count), owner


class GrayIndex:
    """Fingerprints of one or more buckets, in Gray order under nodes that hold the bits their members share.

    sizes: rows of each bucket, in order; all rows are one bucket by default.
    """

    def __init__(self, prints: np.ndarray, sizes: np.ndarray | None = None):
        size = np.array([len(prints)]) if sizes is None else sizes
        first = np.cumsum(size) - size
        ones, any_one = prints, prints
        levels = [(prints, np.full(len(prints), ALL))]
        children = []                                   # of each node: first one and how many
        while size.max(initial=0) > FAN_OUT:
            nodes = -(-size // FAN_OUT)
            _, bucket = _spread(first, nodes)
            begin = first[bucket] + FAN_OUT * (np.arange(len(bucket)) - np.repeat(np.cumsum(nodes) - nodes, nodes))
            children.append((begin, np.minimum(FAN_OUT, (first + size)[bucket] - begin)))
            ones, any_one = np.bitwise_and.reduceat(ones, begin), np.bitwise_or.reduceat(any_one, begin)
            levels.append((ones, ~(ones ^ any_one)))
            size, first = nodes, np.cumsum(nodes) - nodes
        #: The top nodes of each bucket: first one and how many.
        self.roots = first, size
        self.children = children[::-1]
        #: From the top down: bit pattern and the bits that a node settles and its parent does not.
        self.levels = []
        above = None
        for depth, (pattern, shared) in enumerate(levels[::-1]):
            settled = np.uint64(0) if above is None else np.repeat(above, self.children[depth - 1][1])
            self.levels.append((pattern, shared & ~settled))
            above = shared

    def search(self, queries: np.ndarray, most: int, alive: np.ndarray | None = None,
               bucket: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, member of its bucket) that differ in at most ``most`` bits."""
        own = np.zeros(len(queries), np.int64) if bucket is None else bucket
        node, query = _spread(self.roots[0][own], self.roots[1][own])
        apart = np.zeros(len(query), np.int16)
        for depth, (pattern, settles) in enumerate(self.levels):
            if depth:
                begin, count = self.children[depth - 1]
                node, parent = _spread(begin[node], count[node])
                query, apart = query[parent], apart[parent]
            if alive is not None and depth == len(self.levels) - 1:
                live = alive[node]
                query, node, apart = query[live], node[live], apart[live]
            apart = apart + np.bitwise_count((queries[query] ^ pattern[node]) & settles[node])
            near = apart <= most
            query, node, apart = query[near], node[near], apart[near]
        return query, node


def _unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows the smallest label among them; labels point at rows."""
    while a.size:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label[:] = label[label]


def _link_buckets(prints: np.ndarray, sizes: np.ndarray, label: np.ndarray, most: int) -> None:
    """Unite the labels of all rows that are near each other, in many buckets at once."""
    index, bucket = GrayIndex(prints, sizes), np.repeat(np.arange(len(sizes)), sizes)
    step = np.cumsum(sizes[bucket]) // PAIRS_AT_ONCE
    cuts = np.flatnonzero(np.diff(step, prepend=-1, append=-1))
    for a, b in zip(cuts, cuts[1:]):
        query, found = index.search(prints[a:b], most, bucket=bucket[a:b])
        _unite(label, a + query, found)


def _link_dense_bucket(prints: np.ndarray, label: np.ndarray, most: int) -> None:
    """The same for one large bucket: a row that was reached leaves the index, so each is reached once."""
    index, alive = GrayIndex(prints), np.ones(len(prints), bool)
    for seed in range(len(prints)):
        if not alive[seed]:
            continue
        alive[seed] = False
        front = np.array([seed])
        while front.size:
            part, front = front[:64], front[64:]
            found = np.unique(index.search(prints[part], most, alive)[1])
            alive[found] = False
            label[found] = seed
            front = np.concatenate([front, found])


def near_links(keys: np.ndarray, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all near fingerprints of each bucket: each to the first of its component.

    keys: the bucket of each row, equal ones side by side; prints in Gray order within a bucket.
    """
    label = np.arange(len(prints))
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.concatenate([starts, [len(keys)]]))
    usual = sizes <= DENSE_BUCKET
    rows = np.flatnonzero(np.repeat(usual, sizes))
    if rows.size:
        own = np.arange(len(rows))
        _link_buckets(prints[rows], sizes[usual], own, most)
        label[rows] = rows[own]
    for a, n in zip(starts[~usual], sizes[~usual]):
        own = np.arange(n)
        _link_dense_bucket(prints[a:a + n], own, most)
        label[a:a + n] = a + own
    linked = np.flatnonzero(label != np.arange(len(label)))
    return prints[linked], prints[label[linked]]


def block_masks(max_bits: int) -> list[int]:
    """Masks of two out of ``max_bits + 2`` blocks of bits: near fingerprints agree under at least one."""
    edges = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _gray_rank(value: Column) -> Column:
    """Place of a bit pattern in the reflected Gray code, as an unsigned 64-bit number."""
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` apart.

    prints: fingerprint (long), distinct. Chains of links connect exactly the
    fingerprints that chains of near pairs connect.
    """
    masks = block_masks(max_bits)
    keyed = prints.select(F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(_signed(m))) for m in masks]))
                          .alias("mask", "bits"), "fingerprint")

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[np.ndarray] = []
        as_masks = np.array(masks, np.uint64)

        def linked(rows: np.ndarray) -> pd.DataFrame:
            found = rows[1].view(np.uint64)
            keys = found & as_masks[rows[0]]
            new = np.flatnonzero((keys[1:] != keys[:-1]) | (rows[0][1:] != rows[0][:-1])) + 1
            bucket = np.zeros(len(found), np.int64)
            bucket[new] = 1
            a, b = near_links(np.cumsum(bucket), found, max_bits)
            return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

        for batch in batches:
            rows = np.stack([batch["mask"].to_numpy(np.int64), batch["fingerprint"].to_numpy(np.int64)])
            key = (rows[0], rows[1].view(np.uint64) & as_masks[rows[0]])
            cut = np.flatnonzero((key[0] != key[0][-1]) | (key[1] != key[1][-1]))
            if cut.size:                                # the last bucket may go on in the next batch
                whole = cut[-1] + 1
                yield linked(np.concatenate([*waiting, rows[:, :whole]], axis=1))
                waiting = [rows[:, whole:].copy()]
            elif waiting and self_key(waiting[-1], as_masks) != self_key(rows, as_masks):
                yield linked(np.concatenate(waiting, axis=1))
                waiting = [rows]
            else:
                waiting.append(rows)
        if waiting:
            yield linked(np.concatenate(waiting, axis=1))

    def self_key(rows: np.ndarray, as_masks: np.ndarray) -> tuple[int, int]:
        return int(rows[0][-1]), int(rows[1].view(np.uint64)[-1] & as_masks[rows[0][-1]])

    return (keyed.repartition("mask", "bits")
            .sortWithinPartitions("mask", "bits", _gray_rank(F.col("fingerprint")))
            .select("mask", "fingerprint").mapInPandas(links, "a long, b long"))


def group_near_duplicates(docs: DataFrame, words: int = WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of each document.

    docs: doc_id, text and any other columns, which are ignored. Returns
    doc_id, fingerprint (long) and component_id, the smallest doc_id that
    chains of fingerprints at most ``max_bits`` apart reach. Null and blank
    texts have fingerprint 0 and are grouped like any other. Null doc_ids
    never name a group unless it has no other. Repeated rows are returned as
    often as they come.
    """
    prints = stored(with_fingerprint(docs.select("doc_id", "text"), words).drop("text"), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low")), "distinct-fingerprints")
    found = connected_components(stored(link_fingerprints(distinct.select("fingerprint"), max_bits), "near-links"))
    rooted = distinct.join(found, distinct["fingerprint"] == found["node"], "left").select(
        "fingerprint", "low", F.coalesce("root", "fingerprint").alias("root"))
    rooted = stored(rooted, "rooted-fingerprints")
    groups = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    named = stored(rooted.join(groups, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group: the row with the group's smallest doc_id, whole.

    Null doc_ids come last; of rows that share the smallest doc_id, one stays.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.monotonically_increasing_id().alias("row"))
    rows = stored(docs.select(F.struct(*docs.columns).alias("whole"), order.alias("place")), "numbered-documents")
    heads = (group_near_duplicates(rows.select(F.col("place").alias("doc_id"), "whole.text"), words, max_bits)
             .where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id.row").alias("head")))
    return rows.join(heads, F.col("place.row") == F.col("head"), "left_semi").select("whole.*")

"""Find benchmark items, also slightly edited ones, inside documents.

A random walk over a text (the CGK embedding) turns a small edit distance into
a small Hamming distance. Windows as long as the items are embedded, and
repeated samples of a few embedded characters are hashed: a window that
hashes like an item becomes a candidate, which an exact edit distance settles.
Items too short for that are cut into one piece more than they may have edits:
one piece at least is unharmed, and its places are settled the same way. Items
too short for any edit are found as whole words.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Edits allowed per character of an item.
MAX_EDITS = 0.1
GRAM = 8
#: Letters of scripts that put no spaces between words: Thai to Tibetan, Burmese, Khmer, kana and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: Items of one class are at most this much longer than its window.
CLASS_RATIO = 1.15
STRIDE, COARSE = 3, 16
WALKS, TABLES, SAMPLED = 3, 24, 5
HIT_BITS = 20
SLICE_BYTES = 2_000_000
WINDOWS_AT_ONCE = 100_000
#: Benchmark text that one pass over the documents looks for; more text takes more passes.
PASS_BYTES = 2_000_000


def normal_form(text: str | None) -> bytes:
    """Lower-case UTF-8 with single spaces between words."""
    return " ".join((text or "").lower().split()).encode()


def inside_word(text: bytes, at: int) -> bool:
    """Whether the characters before and after a place belong to one word."""
    sides = text[max(0, at - 4):at].decode(errors="ignore")[-1:], text[at:at + 4].decode(errors="ignore")[:1]
    return all(c and unicodedata.category(c)[0] in "LMN" and not UNSPACED.match(c) for c in sides)


def least_edits(item: bytes, region: bytes) -> int:
    """Smallest edit distance between ``item`` and any substring of ``region``."""
    masks: dict[int, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, high = (1 << len(item)) - 1, 1 << (len(item) - 1)
    more, less, score = full, 0, len(item)
    best = score
    for c in region:                                    # columns as bit vectors of +1 and -1 steps
        match = masks.get(c, 0)
        diagonal = (((match & more) + more) ^ more) | match | less
        up, down = less | (full & ~(diagonal | more)), more & diagonal
        score += bool(up & high) - bool(down & high)
        best = min(best, score)
        up, down = (up << 1) & full, (down << 1) & full
        more, less = down | (full & ~(diagonal | up)), up & diagonal
    return best


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position on."""
    codes = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(GRAM - 1, np.uint8)]), GRAM)
    packed = np.ascontiguousarray(codes).view(np.uint64)[:, 0]
    return ((packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HIT_BITS)).astype(np.int32)


@dataclass
class LengthClass:
    """Items of similar length, hashed by samples of their embeddings."""

    width: int
    items: list[int]
    seed: int
    steps: np.ndarray = field(init=False)               # per walk: whether each byte moves on at each step
    tables: list[list[dict[int, list[int]]]] = field(init=False)
    fewest: int = field(init=False)
    reach: int = field(init=False)

    def __post_init__(self) -> None:
        rng = np.random.default_rng(self.seed)
        n = 2 * self.width
        self.steps = rng.integers(0, 2, (WALKS, n, 256)).astype(np.int32)
        self.sampled = np.sort(rng.integers(0, n, (WALKS, TABLES, SAMPLED)), axis=2)
        self.mix = rng.integers(1, 2 ** 62, (WALKS, TABLES, SAMPLED)).astype(np.uint64) | np.uint64(1)

    def hashes(self, data: np.ndarray, starts: np.ndarray, walk: int) -> np.ndarray:
        """One hash per table of the windows that begin at ``starts``, which ``data`` holds with room to spare."""
        out = np.zeros((TABLES, len(starts)), np.uint64)
        at = starts.astype(np.int32)
        wanted: dict[int, list[tuple[int, int]]] = {}
        for table in range(TABLES):
            for k, step in enumerate(self.sampled[walk, table].tolist()):
                wanted.setdefault(step, []).append((table, k))
        for step in range(max(wanted) + 1):
            seen = data[at]
            for table, k in wanted.get(step, ()):
                out[table] = (out[table] + seen + np.uint64(1)) * self.mix[walk, table, k]
            at += self.steps[walk, step][seen]
        return out

    def index(self, items: list[bytes]) -> None:
        room = 4 * self.width                           # a walk takes at most 2 * width steps
        data = np.frombuffer(b"".join(items[i].ljust(room, b"\0") for i in self.items), np.uint8)
        starts = np.arange(len(self.items)) * room
        self.tables = [[{} for _ in range(TABLES)] for _ in range(WALKS)]
        for walk in range(WALKS):
            for table, row in enumerate(self.hashes(data, starts, walk).tolist()):
                for item, value in zip(self.items, row):
                    self.tables[walk][table].setdefault(value, []).append(item)
        self.known = [[np.sort(np.array(list(t), np.uint64)) for t in tables] for tables in self.tables]


class ItemFinder:
    """Looks for a set of benchmark items in texts."""

    def __init__(self, items: list[bytes], max_edits: float = MAX_EDITS):
        self.items, self.max_edits = items, max_edits
        self.classes: list[LengthClass] = []
        order = sorted((i for i in range(len(items)) if not self.is_short(i)), key=lambda i: len(items[i]))
        for i in order:
            if not self.classes or len(items[i]) > CLASS_RATIO * self.classes[-1].width:
                self.classes.append(LengthClass(len(items[i]), [], seed=len(self.classes)))
            self.classes[-1].items.append(i)
        #: Pieces of short items, by the size of their head, at most eight bytes, and the head as a number:
        #: the items, and where in them the piece begins.
        self.short: dict[int, dict[int, list[tuple[int, int]]]] = {}
        for i, t in enumerate(items):
            if t and self.is_short(i):
                cuts = np.linspace(0, len(t), self.edits(i) + 2).astype(int)
                for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
                    head = t[a:min(b, a + 8)]
                    self.short.setdefault(len(head), {}).setdefault(int.from_bytes(head, "little"), []).append((i, a))
        #: Per hash of a gram: the classes, as bits, whose items contain it.
        self.grams = np.zeros(1 << HIT_BITS, np.uint64)
        for c, own in enumerate(self.classes):
            own.index(items)
            for i in own.items:
                found = gram_hashes(np.frombuffer(items[i], np.uint8))[:len(items[i]) - GRAM + 1]
                self.grams[found] |= np.uint64(1 << c % 64)
            #: Fewest grams that an edited item of the class keeps, and the longest text it may take.
            own.fewest = min(map(self.kept_grams, own.items))
            own.reach = max(len(items[i]) + self.edits(i) for i in own.items)

    def edits(self, item: int) -> int:
        return int(self.max_edits * len(self.items[item]))

    def is_short(self, item: int) -> bool:
        """Whether an item can have no edits, or so many for its length that they may harm every gram."""
        return not self.edits(item) or self.kept_grams(item) <= 0

    def kept_grams(self, item: int) -> int:
        """How many grams an item keeps at least, whatever its edits."""
        return len(self.items[item]) - GRAM + 1 - GRAM * self.edits(item)

    def _windows(self, places: np.ndarray, classes: np.ndarray, size: int, c: int) -> np.ndarray:
        """Starts of windows that share enough grams with the class to hold an item of it.

        places: where grams of any item begin; classes: whose they are. An item
        of n bytes with k edits keeps at least n - 7 - 8k of its 8-grams, so the
        windows left out cannot hold one. Grams are counted by cells of ``COARSE`` bytes.
        """
        own = self.classes[c]
        mine = places[(classes & np.uint64(1 << c % 64)) != 0]
        cells = -(-size // COARSE)
        total = np.concatenate([[0], np.cumsum(np.bincount(mine // COARSE, minlength=cells))])
        first = np.arange(cells)
        last = np.minimum(first + 2 - (-own.reach // COARSE), cells)
        dense = COARSE * np.flatnonzero(total[last] - total[first] >= own.fewest)
        return np.minimum((dense[:, None] + np.arange(0, COARSE, STRIDE)).ravel(), size - 1)

    def _short_items(self, texts: list[bytes], begins: np.ndarray, data: np.ndarray) -> list[tuple[int, int, int]]:
        """(text, item, edits) for each short item that a text holds; without edits, only as whole words."""
        if not self.short:
            return []
        found: dict[tuple[int, int], int] = {}
        places: dict[tuple[int, int], set[int]] = {}
        padded = np.concatenate([data, np.zeros(7, np.uint8)])
        eight = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)).view("<u8")[:, 0]
        for size, known in self.short.items():
            heads = eight & np.uint64((1 << 8 * size) - 1)
            at = np.flatnonzero(np.isin(heads, np.array(list(known), np.uint64)))
            owners = np.searchsorted(begins, at, "right") - 1
            for text, start, head in zip(owners.tolist(), (at - begins[owners]).tolist(), heads[at].tolist()):
                for item, offset in known[head]:
                    if self.edits(item):
                        places.setdefault((text, item), set()).add(max(0, start - offset))
                        continue
                    end = start + len(self.items[item])
                    if ((text, item) not in found and texts[text][start:end] == self.items[item]
                            and not inside_word(texts[text], start) and not inside_word(texts[text], end)):
                        found[text, item] = 0
        for (text, item), starts in places.items():
            edits = self._verify(texts[text], item, sorted(starts))
            if edits is not None:
                found[text, item] = edits
        return [(text, item, edits) for (text, item), edits in found.items()]

    def find(self, texts: list[bytes]) -> list[tuple[int, int, int]]:
        """(text, item, edits) for each item that each text holds; texts are in normal form."""
        ends = np.cumsum([len(t) + 1 for t in texts])
        begins = np.concatenate([[0], ends[:-1]])
        data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
        found = self._short_items(texts, begins, data)
        grams, size = self.grams[gram_hashes(data)], len(data)
        held = np.flatnonzero(grams)
        grams = grams[held]
        data = np.concatenate([data, np.zeros(2 * max([0, *(c.width for c in self.classes)]) + 1, np.uint8)])
        for c, own in enumerate(self.classes):
            starts = self._windows(held, grams, size, c)
            places: dict[tuple[int, int], list[int]] = {}
            for at in range(0, len(starts), WINDOWS_AT_ONCE):
                part = starts[at:at + WINDOWS_AT_ONCE]
                for walk in range(WALKS):
                    for table, row in enumerate(own.hashes(data, part, walk)):
                        for i in np.flatnonzero(np.isin(row, own.known[walk][table])).tolist():
                            text = int(np.searchsorted(ends, part[i], "right"))
                            for item in own.tables[walk][table][int(row[i])]:
                                places.setdefault((text, item), []).append(int(part[i]))
            for (text, item), where in places.items():
                edits = self._verify(texts[text], item, sorted(w - int(begins[text]) for w in set(where)))
                if edits is not None:
                    found.append((text, item, edits))
        return found

    def _verify(self, text: bytes, item: int, starts: list[int]) -> int | None:
        """Exact edits of the best match near any of the starts, if there are few enough."""
        size, allowed = len(self.items[item]), self.edits(item)
        best, at = allowed + 1, 0
        while at < len(starts):
            first = last = starts[at]
            while at < len(starts) and starts[at] <= last + size:
                last, at = starts[at], at + 1
            region = text[max(0, first - allowed - STRIDE):last + size + allowed + STRIDE]
            best = min(best, least_edits(self.items[item], region))
        return best if best <= allowed else None


def _look(finder: ItemFinder, texts: Iterable[str | None]) -> Iterator[tuple[int, int, int]]:
    """(text, item, edits) for each item that each whole text holds, working on a slice of the texts at a time."""
    run: list[bytes] = []
    begin = size = 0
    for text in texts:
        run.append(normal_form(text))
        size += len(run[-1])
        if size >= SLICE_BYTES:
            yield from ((begin + t, item, edits) for t, item, edits in finder.find(run))
            begin, run, size = begin + len(run), [], 0
    if run:
        yield from ((begin + t, item, edits) for t, item, edits in finder.find(run))


def _finders(benchmark: DataFrame, max_edits: float) -> Iterator[tuple[list, Broadcast]]:
    """The item_ids and the finder of each pass: at most about ``PASS_BYTES`` of items."""
    spark = benchmark.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = int(size // PASS_BYTES) + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    for i in range(passes):
        rows = benchmark.where(part == i).select("item_id", "text").collect()
        finder = ItemFinder([normal_form(r.text) for r in rows], max_edits)
        yield [r.item_id for r in rows], spark.sparkContext.broadcast(finder)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """Benchmark items that documents contain, give or take a few edits.

    docs: doc_id, text; benchmark: item_id, text; other columns are ignored.
    Returns doc_id, item_id and edits, the edit distance between the item and
    the most similar passage, wherever that is at most ``max_edits`` times
    the item's bytes. Texts are compared in lower case with single spaces.
    Items too short for an edit are found as whole words only. Null and empty
    documents contain nothing, and empty items are in none. Rows that repeat a
    doc_id or an item are each reported.

    Tasks hold the items of one pass, at most about ``PASS_BYTES``; a larger
    benchmark takes several passes over the documents.
    """
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {dict(benchmark.dtypes)['item_id']}, edits int"
    out = None
    for ids, shared in _finders(benchmark, max_edits):
        def look(batches: Iterator[pd.DataFrame], ids: list = ids, shared: Broadcast = shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                hits = list(_look(shared.value, batch["text"]))
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[[t for t, _, _ in hits]].to_numpy(),
                                    "item_id": [ids[i] for _, i, _ in hits], "edits": [e for _, _, e in hits]})

        found = docs.select("doc_id", "text").where("text IS NOT NULL").mapInPandas(look, schema)
        out = found if out is None else out.unionByName(found)
    return out


def _holds_none(text: Column, shared: Broadcast) -> Column:
    """Whether a text contains no item of a finder."""
    @F.arrow_udf("boolean")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = np.ones(len(batch), bool)
            out[[t for t, _, _ in _look(shared.value, (x.as_py() for x in batch))]] = False
            yield pa.array(out)

    return clean(text)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """The documents that contain no benchmark item, whole.

    Each row is judged by its own text, where it is read: documents are not
    shuffled, and rows that share a doc_id do not share a fate.
    """
    for _, shared in _finders(benchmark, max_edits):
        docs = docs.where(_holds_none(F.col("text"), shared))
    return docs

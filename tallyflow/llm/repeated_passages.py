"""Remove passages that an earlier document already has, by merging sorted suffixes.

Every window of ``WINDOW`` bytes is represented by the suffix that starts at
its smallest byte gram, so equal windows of different documents meet at the
same suffix and neighbouring windows share one. Common grams come last in the
order of grams: where a passage of many documents runs on into different
texts, windows are represented by a rare gram of those texts, so the suffixes
that share a gram stay few. Each task sorts its suffixes
and front-codes them: of each, only what follows the prefix it shares with the
one before is kept. In a bucket, suffixes whose gram has neighbours that no
other suffix has are left out, as they cannot share a window. The rest of the
runs is combined by a loser tree that compares known common prefix lengths
first and bytes only beyond them.
"""

from __future__ import annotations

import gc
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

#: A gram has 9 to 16 bytes.
WINDOW, GRAM = 50, 12
HALF = (WINDOW - GRAM) // 2
#: Text that one task sorts at once, and text whose suffixes one bucket gathers, in bytes.
RUN_BYTES, BUCKET_BYTES = 4_000_000, 12_000_000
PLACE_BITS = 24
#: Grams are counted in one of ``SAMPLED`` slices of ``SLICE_BYTES``; those found ``COMMON`` times or more are common.
SAMPLED, SLICE_BYTES, COMMON = 1000, 4096, 10
LEVEL_BITS, SLOT_BITS = 4, 22
NO_ID = 2 ** 63 - 1

#: A suffix, the bytes before it that its windows cover, its document and its place there.
Suffix = tuple[bytes, bytes, int, int]


@contextmanager
def no_cycle_search() -> Iterator[None]:
    """Pause Python's search for reference cycles: it costs time with millions of tuples, and none are in cycles."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position on; data: at least that many bytes."""
    eight = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view("<u8")[:, 0]
    gram = eight[:-(GRAM - 8)] * np.uint64(0x9E3779B97F4A7C15)
    gram ^= gram >> np.uint64(32)
    gram += eight[GRAM - 8:]                            # the last eight bytes of the gram overlap the first
    gram *= np.uint64(0xD6E8FEB86659FD93)
    gram ^= gram >> np.uint64(32)
    gram *= np.uint64(0xD6E8FEB86659FD93)
    return gram


def slots(gram: np.ndarray) -> np.ndarray:
    """Where a table of levels has the grams of some hashes."""
    return (gram >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def gram_levels(docs: DataFrame) -> np.ndarray:
    """How common grams are, by ``slots``: 0 for rare ones, and one level more for each doubling.

    Levels only set the order of grams, so a wrong estimate never changes
    which windows are found equal. docs: raw (binary).
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = np.frombuffer(b"".join(batch.column("slice").to_pylist()), np.uint8)
            if len(data) >= GRAM:
                gram, n = np.unique(gram_hashes(data), return_counts=True)
                yield pa.RecordBatch.from_pydict({"gram": gram.view(np.int64), "n": n})

    drawn = F.filter(F.sequence(F.lit(0), F.floor(F.octet_length("raw") / SLICE_BYTES)),
                     lambda i: F.pmod(F.xxhash64("draw", i), F.lit(SAMPLED)) == 0)
    found = (docs.select("raw", F.rand(1).alias("draw")).select("raw", F.explode(drawn).alias("i"))
             .select(F.substring("raw", (F.col("i") * SLICE_BYTES + 1).cast("int"), F.lit(SLICE_BYTES)).alias("slice"))
             .mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= COMMON).toArrow())
    level = np.minimum(np.log2(found["n"].to_numpy() / COMMON) + 1, (1 << LEVEL_BITS) - 1).astype(np.uint8)
    levels = np.zeros(1 << SLOT_BITS, np.uint8)
    np.maximum.at(levels, slots(found["gram"].to_numpy().view(np.uint64)), level)
    return levels


def window_suffixes(data: np.ndarray, ends: np.ndarray,
                    levels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same smallest gram: first and last window, place and rank of the gram.

    data: texts one after the other, less than 2**24 bytes; ends: the end of each; levels: of ``gram_levels``.
    """
    if len(data) < WINDOW:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    gram = gram_hashes(data)
    level = levels[slots(gram)]
    common = np.flatnonzero(level)
    gram >>= np.uint64(LEVEL_BITS)
    gram[common] |= level[common].astype(np.uint64) << np.uint64(64 - LEVEL_BITS)
    low = np.uint64((1 << PLACE_BITS) - 1)
    least = (gram & ~low) | np.arange(len(gram), dtype=np.uint64)
    span, size = WINDOW - GRAM + 1, 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:len(least) - (span - size)], least[span - size:])
    place = (least & low).astype(np.int64)
    text = np.searchsorted(ends, np.arange(len(place)), "right")
    inside = np.arange(len(place)) + WINDOW <= ends[text]
    new = np.concatenate([[True], (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])])
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [len(place)]]) - 1
    keep = inside[first]
    first, last = first[keep], last[keep]
    return first, last, place[first], gram[place[first]]


def front_code(run: list[Suffix]) -> bytes:
    """A sorted run of suffixes without the prefixes they share with their predecessors."""
    size = np.array([len(r[0]) for r in run])
    rows = np.frombuffer(b"".join([r[0].ljust(WINDOW, b"\0") for r in run]), np.uint8).reshape(-1, WINDOW)
    differs = np.concatenate([rows[1:] != rows[:-1], np.ones((len(rows) - 1, 1), bool)], axis=1)
    shared = np.minimum(differs.argmax(axis=1), np.minimum(size[1:], size[:-1]))
    shared = bytes([0, *shared.tolist()])
    tails = [r[0][n:] for r, n in zip(run, shared)]
    docs, doc = np.unique(np.array([r[2] for r in run], np.int64), return_inverse=True)
    places = np.array([r[3] for r in run], np.int64)
    wide = int(places.max(initial=0)) >> 32 > 0
    parts = [shared, bytes(map(len, tails)), bytes(len(r[1]) for r in run), b"".join(tails),
             b"".join(r[1] for r in run), docs.tobytes(), doc.astype(np.uint32).tobytes(),
             places.astype(np.int64 if wide else np.uint32).tobytes()]
    head = np.array([len(run), wide, *map(len, parts)], np.int64).tobytes()
    return zstandard.ZstdCompressor(level=6).compress(head + b"".join(parts))


class Run:
    """The suffixes of a front-coded run, as arrays."""

    def __init__(self, blob: bytes):
        raw = zstandard.ZstdDecompressor().decompress(blob)
        n, wide, *sizes = np.frombuffer(raw, np.int64, 10).tolist()
        parts = np.split(np.frombuffer(raw, np.uint8, offset=80), np.cumsum(sizes)[:-1])
        self.shared, tail_sizes, left_sizes, tails, self.lefts, docs, doc, places = parts
        self.size = self.shared + tail_sizes
        self.left_ends = np.cumsum(left_sizes, dtype=np.int64)
        self.left_size = left_sizes
        self.docs = np.frombuffer(docs.tobytes(), np.int64)[np.frombuffer(doc.tobytes(), np.uint32)]
        self.places = np.frombuffer(places.tobytes(), np.int64 if wide else np.uint32)
        #: Each suffix, filled up with zeros.
        self.rows = np.zeros((n, WINDOW), np.uint8)
        start = np.cumsum(tail_sizes, dtype=np.int64) - tail_sizes - self.shared
        row = np.arange(n)
        for i in range(WINDOW if n else 0):             # a byte comes from the last suffix that does not share it
            source = np.maximum.accumulate(np.where(self.shared <= i, row, 0))
            there = np.flatnonzero(self.size > i)
            self.rows[there, i] = tails[start[source[there]] + i]

    def halves(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each gram with the ``HALF`` bytes after it and with those before it; 0 where there are fewer."""
        after = np.zeros((len(self.rows), 32), np.uint8)
        after[:, :GRAM + HALF] = self.rows[:, :GRAM + HALF]
        before = np.zeros_like(after)
        before[:, :GRAM] = self.rows[:, :GRAM]
        full = np.flatnonzero(self.left_size >= HALF)
        before[full, GRAM:GRAM + HALF] = self.lefts[self.left_ends[full, None] - np.arange(1, HALF + 1)]
        before[:, -1] = 1
        found = []
        for part, whole in ((after, self.size >= GRAM + HALF), (before, self.left_size >= HALF)):
            mixed = np.zeros(len(part), np.uint64)
            for word in part.view(np.uint64).T:
                mixed = (mixed ^ word) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(32)
            found.append(np.where(whole, mixed, np.uint64(0)))
        return found[0], found[1]

    def suffixes(self, keep: np.ndarray) -> Iterator[tuple[int, Suffix]]:
        """The suffixes at the places ``keep``, each with the length of the prefix it shares with the one before."""
        if not len(keep):
            return iter(())
        shared = np.minimum.reduceat(self.shared[:keep[-1] + 1], np.concatenate([[0], keep[:-1] + 1]))
        rows, lefts = self.rows[keep].tobytes(), self.lefts.tobytes()
        ends = self.left_ends[keep]
        return ((s, (rows[at:at + n], lefts[a:b], doc, place)) for s, at, n, a, b, doc, place in zip(
            shared.tolist(), range(0, len(rows), WINDOW), self.size[keep].tolist(), (ends - self.left_size[keep]).tolist(),
            ends.tolist(), self.docs[keep].tolist(), self.places[keep].tolist()))


def that_may_repeat(blobs: Iterable[bytes]) -> list[Iterator[tuple[int, Suffix]]]:
    """The runs of a bucket without suffixes that share no window with another.

    A window holds ``HALF`` bytes or more before its gram or after it, so
    suffixes that share one agree on the gram with its next or last bytes.
    """
    runs = [Run(b) for b in blobs]
    hashes = [r.halves() for r in runs]
    seen = np.sort(np.concatenate([h for pair in hashes for h in pair]))
    twice = np.unique(seen[1:][(seen[1:] == seen[:-1]) & (seen[1:] > 0)])

    def often(h: np.ndarray) -> np.ndarray:
        return twice[np.minimum(np.searchsorted(twice, h), len(twice) - 1)] == h if len(twice) else np.zeros(len(h), bool)

    return [r.suffixes(np.flatnonzero(often(after) | often(before))) for r, (after, before) in zip(runs, hashes)]


def merged(runs: list[Iterator[tuple[int, Suffix]]]) -> Iterator[tuple[int, Suffix]]:
    """All suffixes in order, each with the length of the prefix it shares with the one before.

    A loser tree: every inner node keeps the run that lost there and how long
    a prefix its suffix shares with the last winner. Of two suffixes that
    follow the same winner, the one that shares more with it comes first; only
    at equal lengths are bytes compared, and from that length on.
    """
    k = 1
    while k < len(runs):
        k *= 2
    item: list[Suffix | None] = [None] * k
    known = [0] * k
    for r, run in enumerate(runs):
        known[r], item[r] = next(run, (0, None))

    def beats(a: int, b: int) -> bool:
        """Whether run a's suffix comes first; the loser's shared length becomes that with the winner."""
        x, y = item[a], item[b]
        if x is None or y is None:
            return y is None
        if known[a] != known[b]:
            return known[a] > known[b]
        n, s, t = known[a], x[0], y[0]
        most = min(len(s), len(t))
        while n < most and s[n] == t[n]:
            n += 1
        first = len(s) <= len(t) if n == most else s[n] < t[n]
        known[b if first else a] = n
        return first

    lost, won = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = won[2 * node], won[2 * node + 1]
        won[node], lost[node] = (a, b) if beats(a, b) else (b, a)
    top = won[1] if k > 1 else 0
    while item[top] is not None:
        yield known[top], item[top]
        known[top], item[top] = next(runs[top], (0, None))
        node = (top + k) // 2
        while node:
            other = lost[node]
            if not beats(top, other):
                lost[node], top = top, other
            node //= 2


def repeated_windows(group: list[Suffix]) -> Iterator[tuple[int, int, int]]:
    """(document, begin, end) of what a smaller document has too, among suffixes that start with one gram."""
    least: dict[bytes, int] = {}
    first = min(doc for _, _, doc, _ in group)
    if all(doc == first for _, _, doc, _ in group):
        return
    for suffix, left, doc, _ in group:
        whole = left + suffix
        least[whole] = min(doc, least.get(whole, NO_ID))
    if len(least) == 1:
        yield from ((doc, place - len(left), place + len(suffix)) for suffix, left, doc, place in group if doc != first)
        return
    owner: dict[bytes, int] = {}
    for whole, doc in least.items():
        for i in range(len(whole) - WINDOW + 1):
            window = whole[i:i + WINDOW]
            if owner.get(window, NO_ID) >= doc:
                owner[window] = doc
    for suffix, left, doc, place in group:
        whole, begin = left + suffix, place - len(left)
        start = None
        for i in range(len(whole) - WINDOW + 1):
            if owner[whole[i:i + WINDOW]] < doc:
                start = i if start is None else start
                end = i + WINDOW
            elif start is not None and i >= end:
                yield doc, begin + start, begin + end
                start = None
        if start is not None:
            yield doc, begin + start, begin + end


def could_repeat(group: list[Suffix], ahead: int) -> bool:
    """Whether two of a group may share a window, if they share up to ``ahead`` bytes from the gram on."""
    lefts = sorted([left[::-1] for _, left, _, _ in group])
    for a, b in zip(lefts, lefts[1:]):
        n, most = 0, min(len(a), len(b))
        while n < most and a[n] == b[n]:
            n += 1
        if ahead + n >= WINDOW:
            return True
    return False


def repeats_in_order(suffixes: Iterator[tuple[int, Suffix]]) -> Iterator[tuple[int, int, int]]:
    """``repeated_windows`` of each run of suffixes that share a gram."""
    group: list[Suffix] = []
    ahead = 0                                           # the longest shared prefix
    for shared, suffix in suffixes:
        if shared < GRAM:
            if len(group) > 1 and could_repeat(group, ahead):
                yield from repeated_windows(group)
            group, ahead = [], 0
        else:
            ahead = max(ahead, shared)
        group.append(suffix)
    if len(group) > 1:
        yield from repeated_windows(group)


def packed(ranges: list[tuple[int, int, int]]) -> np.ndarray:
    """(document, range) of each (document, begin, end)."""
    rows = np.array(ranges, np.int64).reshape(-1, 3)
    return np.stack([rows[:, 0], rows[:, 1] * 256 + rows[:, 2] - rows[:, 1]], axis=1)


def _sorted_runs(texts: list[tuple[int, int, bytes]], buckets: int,
                 levels: np.ndarray) -> Iterator[tuple[int, bytes, list[tuple[int, int, int]]]]:
    """Front-coded runs of some texts by bucket, and what repeats a smaller document of the same run.

    texts: document, place of the text in it, bytes. Of suffixes that are
    equal with all their windows, only that of the smallest document is sent on.
    """
    data = b"".join(t for _, _, t in texts)
    ends = np.cumsum([len(t) for _, _, t in texts])
    first, last, place, gram = window_suffixes(np.frombuffer(data, np.uint8), ends, levels)
    text = np.searchsorted(ends, first, "right")
    bucket = ((gram >> np.uint64(PLACE_BITS)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
    starts = np.concatenate([[0], ends[:-1]])
    for a, b in zip(cuts, cuts[1:]):
        own = order[a:b]
        found: dict[tuple[bytes, bytes], tuple[int, int]] = {}
        repeats = []
        for f, e, p, t in zip(first[own].tolist(), last[own].tolist(), place[own].tolist(), text[own].tolist()):
            doc, offset, _ = texts[t]
            at = p - int(starts[t]) + offset
            key = data[p:e + WINDOW], data[f:p]
            other = found.get(key)
            if other is None:
                found[key] = doc, at
            elif other[0] != doc:
                if doc < other[0]:
                    found[key], (doc, at) = (doc, at), other
                repeats.append((doc, at - len(key[1]), at + len(key[0])))
            else:
                found[doc, at, key[0], key[1]] = doc, at
        run = sorted((k[-2], k[-1], *v) for k, v in found.items())
        yield int(bucket[own[0]]), front_code(run), repeats


def _pieces(docs: Iterator[tuple[int, bytes]]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts in groups of about ``RUN_BYTES``; longer texts in pieces that overlap by all but one byte of a window."""
    group: list[tuple[int, int, bytes]] = []
    size = 0
    for doc, text in docs:
        for at in range(0, max(1, len(text) - WINDOW + 1), RUN_BYTES):
            piece = text[at:at + RUN_BYTES + WINDOW - 1]
            group.append((doc, at, piece))
            size += len(piece)
            if size >= RUN_BYTES:
                yield group
                group, size = [], 0
    if group:
        yield group


def find_repeats(docs: DataFrame) -> DataFrame:
    """Byte ranges (doc_id, range) covered by windows that a document with a smaller id has too.

    A range is its begin times 256 plus its length.
    docs: doc_id (long; null comes after all others) and raw (binary).
    """
    total = docs.agg(F.sum(F.octet_length("raw"))).first()[0] or 0
    buckets = int(total // BUCKET_BYTES) + 1
    levels = docs.sparkSession.sparkContext.broadcast(gram_levels(docs))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((NO_ID if i is None else i, t) for b in batches
                for i, t in zip(b.column("doc_id").to_pylist(), b.column("raw").to_pylist()))
        for group in _pieces(rows):
            with no_cycle_search():
                found = [(b, run, packed(repeats).tobytes()) for b, run, repeats in _sorted_runs(group, buckets, levels.value)]
            for bucket, run, local in found:
                yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int64()), "run": pa.array([run]),
                                                  "repeats": pa.array([local])})

    def combine(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        out = [np.frombuffer(r, np.int64).reshape(-1, 2) for r in frame["repeats"]]
        with no_cycle_search():
            found = list(repeats_in_order(merged(that_may_repeat(frame["run"]))))
        return pd.DataFrame(np.concatenate([*out, packed(found)]), columns=["doc_id", "range"])

    return (docs.select("doc_id", "raw").mapInArrow(runs, "bucket long, run binary, repeats binary")
            .groupBy("bucket").applyInPandas(combine, "doc_id long, range long"))


@F.arrow_udf(BinaryType())
def _compressed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Texts made small for the shuffle."""
    compress = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        yield pa.array([compress(t.as_py()) for t in batch], pa.binary())


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents without the bytes that earlier documents already have.

    docs: doc_id, text and any other columns, which are ignored. A byte goes
    if a string of ``WINDOW`` bytes that covers it also starts in a document
    with a smaller doc_id; strings are judged on the whole input and never
    cross documents. Returns doc_id, n_bytes, n_removed, n_spans (removed runs
    of bytes) and kept (binary, the remaining bytes). Null texts count as
    empty. Rows that repeat a doc_id are never compared with each other; a
    range found in one is applied to all of them. A null doc_id counts as the largest.
    """
    raw = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("raw"))
    ranges = (find_repeats(raw).groupBy(F.col("doc_id").alias("of"))
              .agg(F.sort_array(F.collect_set("range")).alias("ranges")))

    small = raw.select("doc_id", _compressed("raw").alias("small"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
            for text, found in zip(batch.column("small"), batch.column("ranges")):
                text, kept, at, spans = expand(text.as_py()), [], 0, 0
                for r in found.as_py() or ():
                    begin, end = min(r >> 8, len(text)), min((r >> 8) + (r & 255), len(text))
                    if begin > at or (begin == at == 0 and end > 0 and not spans):
                        kept.append(text[at:begin])
                        spans += end > begin
                    at = max(at, end)
                kept.append(text[at:])
                whole = b"".join(kept)
                for name, value in zip(out, (len(text), len(text) - len(whole), spans, whole)):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(v, pa.binary() if n == "kept" else pa.int64()) for n, v in out.items())],
                ["doc_id", *out])

    kind = dict(docs.dtypes)["doc_id"]
    return (small.join(ranges, F.coalesce("doc_id", F.lit(NO_ID)) == F.col("of"), "left")
            .select("doc_id", "small", "ranges")
            .mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"))

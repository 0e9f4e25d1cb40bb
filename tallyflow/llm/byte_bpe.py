"""Byte-level BPE: texts to token ids and back, for any rank file.

A text is cut into words by a split pattern. Words not seen before are laid
out as rows of padded numpy matrices, one matrix per length bucket. In each
round every row merges its leftmost pair of minimum rank; rows with no pair
left to merge leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_PAIR = np.int32(2 ** 31 - 1)
#: Words of more bytes are merged one at a time with a heap.
WIDEST = 512
MATRIX_CELLS = 2_000_000
#: Characters of text whose words are held at once, and words remembered between texts.
SLICE_CHARS = 1_000_000
REMEMBERED = 300_000


class ByteBpe:
    """The merge table of one vocabulary: pairs of token ids, hashed, with the id they merge into."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {(ranks[t[:i]] << 32) | ranks[t[i:]]: r for t, r in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, NO_PAIR, np.int32)
        left, value = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32)
        slot = self._slot(left)
        while left.size:
            free = self.keys[slot] == -1
            self.keys[slot[free]] = left[free]          # of several keys for one slot, the last stays
            placed = self.keys[slot] == left
            self.merged[slot[placed]] = value[placed]
            left, value, slot = left[~placed], value[~placed], (slot[~placed] + 1) & (len(self.keys) - 1)
        self._words: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Read a rank file: one base64 token and its rank per line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}, pattern)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def merge_into(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, or NO_PAIR; ids below 0 are padding."""
        keys = (left.astype(np.int64) << 32) | right
        keys[(left < 0) | (right < 0)] = -1
        slot = self._slot(keys)
        found = self.keys[slot]
        out = np.where(found == keys, self.merged[slot], NO_PAIR)
        wait = np.flatnonzero((found != keys) & (found != -1) & (keys != -1))
        while wait.size:                                # taken by another pair: look in the next slot
            slot[wait] = (slot[wait] + 1) & (len(self.keys) - 1)
            found = self.keys[slot[wait]]
            hit = found == keys[wait]
            out[wait[hit]] = self.merged[slot[wait[hit]]]
            wait = wait[~hit & (found != -1)]
        out[keys == -1] = NO_PAIR
        return out

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, as int32 bytes."""
        out: list[bytes] = [b""] * len(words)
        buckets: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            if len(word) > WIDEST:
                out[i] = self._encode_long(word)
            elif word:
                buckets.setdefault(max(2, 1 << (len(word) - 1).bit_length()), []).append(i)
        for width, members in buckets.items():
            rows = max(1, MATRIX_CELLS // width)
            for at in range(0, len(members), rows):
                part = members[at:at + rows]
                for i, ids in zip(part, self._encode_matrix([words[i] for i in part], width)):
                    out[i] = ids
        return out

    def _encode_matrix(self, words: list[bytes], width: int) -> list[bytes]:
        size = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < size[:, None], self.byte_ids[raw], np.int32(-1))
        pair = self.merge_into(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(words), -1)
        row, out = np.arange(len(words)), [b""] * len(words)
        while row.size:
            at = pair.argmin(axis=1)
            best = pair[np.arange(len(row)), at]
            done = best == NO_PAIR
            if done.any():
                for i, tokens, n in zip(row[done].tolist(), ids[done], size[done].tolist()):
                    out[i] = tokens[:n].tobytes()
                live = ~done
                row, at, best, size = row[live], at[live], best[live], size[live]
                wide = int(size.max(initial=1))
                ids, pair = ids[live, :wide], pair[live, :max(1, wide - 1)]
                if not row.size:
                    break
            line = np.arange(len(row))
            cols = np.arange(ids.shape[1])
            after = np.minimum(cols + (cols > at[:, None]), ids.shape[1] - 1)
            last = ids.shape[1] - 1
            ids = np.take_along_axis(ids, after, axis=1)
            pair = np.take_along_axis(pair, np.minimum(after[:, :-1], last - 1), axis=1)
            size = size - 1
            ids[line, at] = best
            ids[:, last] = -1
            pair[:, last - 1] = NO_PAIR
            pair[line, np.minimum(at, last - 1)] = self.merge_into(best, ids[line, np.minimum(at + 1, last)])
            back = np.flatnonzero(at > 0)
            pair[back, at[back] - 1] = self.merge_into(ids[back, at[back] - 1], best[back])
        return out

    def _encode_long(self, word: bytes) -> bytes:
        ids = self.byte_ids[np.frombuffer(word, np.uint8)]
        pair = self.merge_into(ids[:-1], ids[1:])
        heap = [(int(r), i) for i, r in enumerate(pair) if r != NO_PAIR]
        heapq.heapify(heap)
        ids, n = ids.tolist(), len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        tokens, rank = self.tokens, {t: r for r, t in enumerate(self.tokens) if t}
        while heap:
            merged, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= n or rank.get(tokens[ids[i]] + tokens[ids[j]]) != merged:
                continue                                # one of the two has merged since
            ids[i], ids[j], after[i] = merged, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (r := rank.get(tokens[ids[a]] + tokens[ids[b]])) is not None:
                    heapq.heappush(heap, (r, a))
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        split = regex.compile(self.pattern).findall
        cut = [split(t) for t in texts]
        new = list(set().union(*cut) - self._words.keys())
        if len(self._words) + len(new) > REMEMBERED:
            self._words.clear()
            new = list(set().union(*cut))
        self._words.update(zip(new, self.encode_words([w.encode() for w in new])))
        return [np.frombuffer(b"".join(map(self._words.__getitem__, words)), np.int32) for words in cut]

    def forget(self) -> None:
        """Free the remembered words; a Python worker outlives its task."""
        self._words.clear()

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_words": {}}


def slices(texts: list[str | None], chars: int) -> Iterator[list[str]]:
    """Consecutive runs of texts of about ``chars`` characters; null becomes empty."""
    run: list[str] = []
    size = 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size >= chars:
            yield run
            run, size = [], 0
    if run:
        yield run


def encode_texts(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Add ``token_ids`` (array of int), the encoding of the whole ``text``.

    Null and empty texts give an empty array. Any other columns stay, except
    an earlier token_ids, which is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [x for run in slices(batch.to_pylist(), SLICE_CHARS) for x in shared.value.encode(run)]
            ends = np.cumsum([0, *map(len, found)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                           pa.array(np.concatenate([*found, np.empty(0, np.int32)])))
        shared.value.forget()

    return docs.withColumn("token_ids", ids(F.col("text")))


def decode_tokens(encoded: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Add ``decoded`` (binary), the bytes that ``token_ids`` stand for; null ids give no bytes."""
    tokens = encoded.sparkSession.sparkContext.broadcast(bpe.tokens)

    @F.arrow_udf("binary")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([b"".join(map(tokens.value.__getitem__, (x.values.to_numpy() if x.is_valid else np.empty(0, int)).tolist()))
                            for x in batch], pa.binary())

    return encoded.withColumn("decoded", text(F.col("token_ids")))


def encode_and_decode(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """``docs`` with the token ids of each text and the bytes they decode to."""
    return decode_tokens(encode_texts(docs, bpe), bpe)

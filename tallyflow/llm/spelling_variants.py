"""Group spelling variants of words: rare forms one edit away from a common one.

Every word's neighbourhood is generated: each letter deleted, and each letter
replaced by a later one of the alphabet. (Insertions are the deletions of the
other word, and earlier letters its replacements.) The generated edits are
probed against blocked Bloom filters of the vocabulary, one per word length,
which every task holds. Only edits that a filter lets through are shuffled to
an exact join with the vocabulary, which removes the false ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.stored import stored

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST = 7
SEEN = 2
#: How many times as frequent as a variant its form is, at least.
RATIO = 10
#: Filter blocks of 64 bits that are broadcast at once (32 MB); a larger vocabulary takes several passes.
BLOCKS = 1 << 22
WORDS_PER_BLOCK = 2
BITS = 6
#: Words whose edits one task generates.
TASK_WORDS = 100_000

_RANDOM = np.random.default_rng(20)
CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = np.uint64(pow(BASE, -1, 1 << 64))


def latin_words(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """One row per word of at least ``shortest`` letters in each text: doc_id and word, with A-Z lower-cased.

    Words are the longest runs of Latin letters. Null and empty texts have none.
    """
    text = F.translate("text", UPPER, LOWER)
    return docs.select("doc_id", F.explode(
        F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))).alias("word"))


def _powers(n: int) -> np.ndarray:
    """BASE to the power of 0 to n - 1, modulo 2^64."""
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, BASE, np.uint64)])


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def _letters(words: list[str]) -> dict[int, np.ndarray]:
    """Words as matrices of letters, by length."""
    by_length: dict[int, list[str]] = {}
    for word in words:
        by_length.setdefault(len(word), []).append(word)
    return {n: np.frombuffer("".join(same).encode("latin-1"), np.uint8).reshape(-1, n) for n, same in by_length.items()}


def _spelled(letters: np.ndarray) -> list[str]:
    """The words of a matrix of letters."""
    text, n = letters.tobytes().decode("latin-1"), letters.shape[1]
    return [text[i:i + n] for i in range(0, len(text), n)]


class Filters:
    """Slices of the Bloom filters: for each length, the blocks from ``start`` on, out of 2 ** ``bits``."""

    def __init__(self, slices: dict[int, tuple[int, int, np.ndarray]]):
        self.slices = slices

    def hits(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
        """Places in ``hashes`` that may belong to words of this length."""
        if length not in self.slices:
            return tuple(np.zeros(0, np.int64) for _ in hashes.shape)
        bits, start, blocks = self.slices[length]
        mixed = _mixed(hashes).ravel()
        at = block_of(mixed, bits) - start
        if len(blocks) < 1 << bits:
            left = np.flatnonzero((at >= 0) & (at < len(blocks)))
            found, mixed = blocks[at[left]], mixed[left]
        else:
            left, found = np.arange(len(mixed)), blocks[at]
        for i in range(BITS):
            hit = np.flatnonzero((found >> ((mixed >> np.uint64(6 * i)) & np.uint64(63))) & np.uint64(1))
            left, found, mixed = left[hit], found[hit], mixed[hit]
        return np.unravel_index(left, hashes.shape)


def block_of(mixed: np.ndarray, bits: int) -> np.ndarray:
    """The filter block of a hash: its highest bits."""
    return (mixed >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(mixed.shape, np.int64)


def _bits(words: int) -> int:
    """The number of blocks for ``words`` words of one length, as a power of two (28 at most for 64-bit hashes)."""
    return min(28, max(0, math.ceil(math.log2(max(1, words / WORDS_PER_BLOCK)))))


def _passes(bits: dict[int, int]) -> list[dict[int, tuple[int, int]]]:
    """Deal all blocks over passes of at most BLOCKS: for each length, its first block and their number."""
    passes, room = [{}], BLOCKS
    for length in sorted(bits):
        start = 0
        while start < 1 << bits[length]:
            if not room:
                passes.append({})
                room = BLOCKS
            taken = min(room, (1 << bits[length]) - start)
            passes[-1][length] = (start, taken)
            start, room = start + taken, room - taken
    return passes


def _filter_blocks(vocabulary: DataFrame, bits: dict[int, int]) -> DataFrame:
    """The filters as rows: length, block and mask."""
    def masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, letters in _letters(batch["word"].to_pylist()).items():
                mixed = _mixed((CODES[letters] * _powers(length)).sum(axis=1, dtype=np.uint64))
                mask = np.zeros(len(mixed), np.uint64)
                for i in range(BITS):
                    mask |= np.uint64(1) << ((mixed >> np.uint64(6 * i)) & np.uint64(63))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(mixed), length, np.int32)), pa.array(block_of(mixed, bits[length])),
                    pa.array(mask.view(np.int64))], ["length", "block", "mask"])

    return vocabulary.select("word").mapInArrow(masks, "length int, block long, mask long").groupBy(
        "length", "block").agg(F.bit_or("mask").alias("mask"))


def _loaded(blocks: DataFrame, bits: dict[int, int], ranges: dict[int, tuple[int, int]]) -> Filters:
    """The blocks of one pass, read to the driver: BLOCKS at most."""
    wanted = F.lit(False)
    for length, (start, taken) in ranges.items():
        wanted = wanted | ((F.col("length") == length) & F.col("block").between(start, start + taken - 1))
    rows = blocks.where(wanted).toArrow()
    lengths, at, masks = (rows[c].to_numpy() for c in ("length", "block", "mask"))
    slices = {}
    for length, (start, taken) in ranges.items():
        same = lengths == length
        filled = np.zeros(taken, np.uint64)
        filled[at[same] - start] = masks[same].view(np.uint64)
        slices[length] = (bits[length], start, filled)
    return Filters(slices)


def _generated(letters: np.ndarray, alphabet: np.ndarray, filters: Filters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edits of equally long words that may be words: the row of each in ``letters``, and its letters."""
    n = letters.shape[1]
    if n not in filters.slices and n - 1 not in filters.slices:
        return
    powers = _powers(n)
    before = np.zeros((len(letters), n + 1), np.uint64)
    np.cumsum(CODES[letters] * powers, axis=1, out=before[:, 1:])
    whole = before[:, -1]
    rows, cut = filters.hits(before[:, :-1] + (whole[:, None] - before[:, 1:]) * BASE_INVERSE, n - 1)
    # Deleting any letter of a run of equal ones gives the same word: take the first.
    first = (cut == 0) | (letters[rows, cut] != letters[rows, cut - 1])
    rows, cut = rows[first], cut[first]
    if len(rows):
        kept = np.arange(n - 1)
        yield rows, letters[rows[:, None], kept + (kept >= cut[:, None])]
    for place in range(n):
        own = letters[:, place]
        for code in np.unique(own):
            same, later = np.flatnonzero(own == code), alphabet[alphabet > code]
            rows, new = filters.hits(whole[same, None] + (CODES[later] - CODES[code]) * powers[place], n)
            if len(rows):
                edited = letters[same[rows]]
                edited[:, place] = later[new]
                yield same[rows], edited


def _near_words(vocabulary: DataFrame, blocks: DataFrame, bits: dict[int, int], alphabet: np.ndarray,
                tasks: int) -> DataFrame:
    """All pairs of words one edit apart, each once: word, n, other and other_n."""
    found, dealt = [], vocabulary.select("word", "n").repartition(tasks, "word")
    for ranges in _passes(bits):
        shared = vocabulary.sparkSession.sparkContext.broadcast(_loaded(blocks, bits, ranges))

        def edits(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words = batch["word"].to_pylist()
                counts = dict(zip(words, batch["n"].to_pylist()))
                for letters in _letters(words).values():
                    own = _spelled(letters)
                    for rows, edited in _generated(letters, alphabet, shared.value):
                        source = [own[i] for i in rows]
                        yield pa.RecordBatch.from_arrays([
                            pa.array(source, pa.string()), pa.array([counts[w] for w in source], pa.int64()),
                            pa.array(_spelled(edited), pa.string())], ["word", "n", "other"])

        found.append(dealt.mapInArrow(edits, "word string, n long, other string"))
    positives = found[0]
    for more in found[1:]:
        positives = positives.unionByName(more)
    return positives.join(vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")


def group_spelling_variants(words: DataFrame) -> DataFrame:
    """Find the words one edit apart and the common form of each rare one.

    words: a column word, one row per occurrence. Words of at least SHORTEST
    Latin letters that occur SEEN times or more make up the vocabulary; all
    others, nulls too, are left out. Returns one row per word of it: word, n
    (occurrences), n_near (words that differ by one inserted, deleted or
    replaced letter), form (the most frequent of these, the first in
    code-point order among equals, where it is at least RATIO times as
    frequent, else null), form_n, and root (where following forms ends; the
    word itself without a form). An empty table gives no rows.
    """
    vocabulary = stored(words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= SEEN)
                        .where(F.col("word").rlike(rf"\A[{LETTERS}]{{{SHORTEST},}}\z")), "vocabulary")
    sizes = vocabulary.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("words"), F.max("n").alias("top"))
    sizes = sizes.collect()
    bits = {r.length: _bits(r.words) for r in sizes}
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r.letter) for r in letters), np.uint8)
    blocks = stored(_filter_blocks(vocabulary, bits), "word-filters")

    tasks = 1 + sum(r.words for r in sizes) // TASK_WORDS
    near = stored(_near_words(vocabulary, blocks, bits, alphabet, tasks), "near-words")
    both = near.select("word", "n", "other", "other_n").unionByName(near.select(
        F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    alone = vocabulary.select("word", "n", F.lit(None).cast("string").alias("other"), F.lit(None).cast("long").alias("other_n"))
    best = F.min(F.when(F.col("other").isNotNull(), F.struct((-F.col("other_n")).alias("less"), "other")))
    grouped = both.unionByName(alone).groupBy("word").agg(
        F.first("n").alias("n"), F.count("other").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= RATIO * F.col("n")
    formed = stored(grouped.select("word", "n", "n_near", F.when(is_form, F.col("best.other")).alias("form"),
                                   F.when(is_form, -F.col("best.less")).alias("form_n")), "word-forms")

    # A form is RATIO times as frequent, so this many steps reach every root; each join doubles the steps taken.
    steps = int(math.log(max([r.top for r in sizes], default=1), RATIO)) + 1
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")),
                       "word-roots")
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

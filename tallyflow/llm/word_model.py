"""Log probability of texts under a hashed maximum-entropy model of words.

A word's slot is predicted from the words before it, in two factors: the
class, then the member of the class. Both are softmax distributions over
weights that hashed features add up: the last word, the last two, and the
words two and three back. The most frequent words have slots of their own. All
others share slots by their last bytes, and a slot's probability is divided
among its words by their counts in the whole training corpus.

Training reads every training text once, in rounds. In each round tasks take
gradient steps from the shared weights over their texts; Spark averages the
changes. Scoring looks up frequent words in each task and joins the counts of
the rest, so the vocabulary has no bound.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.stored import stored

#: Classes, and slots in each.
SIDE = 16
SLOTS = SIDE * SIDE
OWN = SLOTS // 2 - 1
ENDING = 3
#: Words whose counts every task holds, at most.
FREQUENT = 1 << 17
SMOOTH = 0.1
HISTORY = 3
#: Logarithms of the number of weight rows: for classes, and for members.
CLASS_ROWS, MEMBER_ROWS = 16, 17
ROUNDS = 2
TASK_TOKENS = 4_000_000
RATE = 0.06
STEP = 4096
#: Bytes of text that are encoded together.
SLICE = 1 << 22
CHUNK = 4096
END = b""
SCORED = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
_START, _END, _FIRST = range(3)
_HASH = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63],
                 np.uint64)
UP_TO = np.triu(np.ones((SIDE, SIDE), np.float32))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space, with A-Z lower-cased: all of them in a row, and how many each text has."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, ends = parts.flatten(), np.cumsum(pc.list_value_length(parts).to_numpy())
    real = pc.greater(pc.binary_length(words), 0)            # white space at the ends of a text leaves empty words
    before = np.r_[0, np.cumsum(real.to_numpy(zero_copy_only=False))]
    return words.filter(real).cast(pa.binary()), np.diff(before[np.r_[0, ends]])


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive texts of about SLICE bytes together."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy()) // SLICE
    cuts = np.r_[0, np.flatnonzero(np.diff(size)) + 1, len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield texts.slice(a, b - a)


def _shared_slot(word: bytes) -> int:
    return zlib.crc32(word[-ENDING:]) % (SLOTS - OWN - 1)


class WordModel:
    """Vocabulary and weights, as tasks hold them.

    frequent: words and counts, by falling count. slot_mass: the smoothed
    counts that each shared slot holds in all.
    """

    def __init__(self, frequent: list[tuple[bytes, int]], texts: int, shared_mass: np.ndarray):
        n = len(frequent)
        self.frequent = pa.array([word for word, _ in frequent], pa.binary())
        self.others = n + _FIRST
        self.counts = np.array([0, texts, *(c for _, c in frequent)] + [0] * len(shared_mass), np.int64)
        self.slots = np.array([OWN, OWN, *(i if i < OWN else OWN + 1 + _shared_slot(w) for i, (w, _) in enumerate(frequent)),
                               *range(OWN + 1, SLOTS)])
        own = np.zeros(OWN + 1)
        own[:min(n, OWN)] = self.counts[_FIRST:_FIRST + OWN][:min(n, OWN)] + SMOOTH
        own[OWN] = texts + SMOOTH
        self.mass = np.maximum(np.r_[own, shared_mass + SMOOTH], 1e-9)
        share = (self.mass / self.mass.sum()).reshape(SIDE, SIDE).T        # class, member
        self.class_prior = np.log(share.sum(axis=1)).astype(np.float32)
        self.member_prior = np.log(share / share.sum(axis=1, keepdims=True)).astype(np.float32)
        self.weights = np.zeros(((1 << CLASS_ROWS) + (1 << MEMBER_ROWS), SIDE), np.float32)

    def encoded(self, words: pa.Array, sizes: np.ndarray) -> np.ndarray:
        """Word numbers of texts, each between its start marks and its end; rare words have the number of their slot."""
        found = pc.fill_null(pc.index_in(words, self.frequent), -1).to_numpy().astype(np.int64) + _FIRST
        rare = np.flatnonzero(found < _FIRST)
        found[rare] = [self.others + _shared_slot(w) for w in words.take(pa.array(rare)).to_pylist()]
        ids = np.full(len(found) + len(sizes) * (HISTORY + 1), _START)
        text = np.repeat(np.arange(len(sizes)), sizes)
        ids[np.arange(len(found)) + text * (HISTORY + 1) + HISTORY] = found
        ids[np.cumsum(sizes + HISTORY + 1) - 1] = _END
        return ids

    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        return self.weights[:1 << CLASS_ROWS], self.weights[1 << CLASS_ROWS:]

    def log_slots(self, ids: np.ndarray, rate: float = 0.0, seed: int = 0) -> np.ndarray:
        """Natural log probability of the slot of each token, ends included; learns from them at a rate above 0."""
        at = np.flatnonzero(ids != _START)
        hashes = ids.astype(np.uint64) + np.uint64(1)
        slots, out, rng = self.slots[ids[at]], np.empty(len(at)), np.random.default_rng(seed)
        classes, members = self._tables()
        for i in range(0, len(at), STEP):
            here = at[i:i + STEP]
            a, b, c = (hashes[here - back] for back in (1, 2, 3))
            seen = np.stack([a * _HASH[0], (a * _HASH[0]) ^ (b * _HASH[1] + np.uint64(77)), b * _HASH[2], c * _HASH[3]])
            seen = (seen ^ (seen >> np.uint64(32))) * _HASH[4]
            member, group = np.divmod(slots[i:i + STEP], SIDE)
            of_group = (seen ^ ((group.astype(np.uint64) + np.uint64(1)) * _HASH[1])) * _HASH[2]
            out[i:i + STEP] = (
                _softmax(classes, seen >> np.uint64(64 - CLASS_ROWS), self.class_prior, group, rate, rng)
                + _softmax(members, of_group >> np.uint64(64 - MEMBER_ROWS), self.member_prior[group], member, rate, rng))
        return out


def _softmax(table: np.ndarray, features: np.ndarray, prior: np.ndarray, truth: np.ndarray, rate: float,
             rng: np.random.Generator) -> np.ndarray:
    """Log probability of the true outcomes, then one gradient step.

    The gradient is the true outcome minus the expected one; the expectation
    is estimated by one outcome drawn from the model for each token.
    """
    rows = features.astype(np.int64)
    odds = table.take(rows[0], axis=0, mode="clip")
    odds += prior
    for row in rows[1:]:
        odds += table.take(row, axis=0, mode="clip")
    np.exp(np.minimum(odds, 80, out=odds), out=odds)
    below = odds @ UP_TO                              # running sums; products are faster here than cumsum
    total = below[:, -1]
    found = np.log(np.maximum(odds[np.arange(len(truth)), truth] / total, 1e-30))
    if rate:
        passed = below < (total * rng.random(len(truth), np.float32))[:, None]
        drawn = (passed.astype(np.float32) @ UP_TO[:, -1]).astype(np.int64).clip(max=SIDE - 1)
        step = (rate / np.sqrt(np.bincount(rows.ravel())[rows].ravel().astype(np.float32))).astype(np.float32)
        flat, rows = table.reshape(-1), rows * SIDE
        np.add.at(flat, (rows + truth).ravel(), step)
        np.add.at(flat, (rows + drawn).ravel(), -step)
    return found


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: word (binary) and n. The empty word stands for the ends of texts."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([END], pa.binary()), pa.array([batch.num_rows], pa.int64())],
                                             ["word", "n"])
            found = pc.value_counts(split_words(batch["text"])[0])
            yield pa.RecordBatch.from_arrays(found.flatten(), ["word", "n"])

    return docs.select("text").mapInArrow(counts, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _averaged(changes: DataFrame) -> DataFrame:
    """Mean change of each weight over the tasks that changed its row: chunk and change."""
    def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for chunk, raw in zip(batch["chunk"].to_pylist(), batch["change"].to_pylist()):
                change = np.frombuffer(raw, np.float16).reshape(-1, SIDE).astype(np.float64)
                total, tasks = sums.setdefault(chunk, [np.zeros_like(change), np.zeros((len(change), 1))])
                total += change
                tasks += change.any(axis=1, keepdims=True)
        yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int32()), pa.array(
            [(total / np.maximum(tasks, 1)).astype(np.float32).tobytes() for total, tasks in sums.values()], pa.binary())],
            ["chunk", "change"])

    return changes.repartition("chunk").mapInArrow(mean, "chunk int, change binary")


def _trained(model: WordModel, docs: DataFrame, tasks: int) -> WordModel:
    """Run the rounds of training, each over its share of the texts."""
    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local = shared.value
        before = local.weights
        local.weights = before.copy()
        try:
            for number, texts in enumerate(part for batch in batches for part in _slices(batch["text"])):
                local.log_slots(local.encoded(*split_words(texts)), RATE, number)
            change = (local.weights - before).astype(np.float16)
        finally:
            local.weights = before          # the next task of this worker starts from the shared weights
        for chunk in range(0, len(change), CHUNK):
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array(
                [change[chunk:chunk + CHUNK].tobytes()], pa.binary())], ["chunk", "change"])

    for number in range(ROUNDS):
        shared = docs.sparkSession.sparkContext.broadcast(model)
        part = docs.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == number).select("text").coalesce(tasks)
        for row in _averaged(part.mapInArrow(changes, "chunk int, change binary")).collect():
            model.weights[row.chunk:row.chunk + CHUNK] += np.frombuffer(row.change, np.float32).reshape(-1, SIDE)
    return model


def _size_class(n: Column) -> Column:
    """Counts in classes a little over one percent wide."""
    return F.floor(F.log2(n) * 64)


class Corpus:
    """A trained model and the counts of all training words."""

    def __init__(self, model: WordModel, counts: DataFrame, total: int, distinct: int):
        self.model, self.counts, self.total, self.distinct = model, counts, total, distinct


def train_word_model(docs: DataFrame) -> Corpus:
    """Count the words of all texts and fit the model on every one of them.

    docs: text; a null counts as empty. Without texts every word is unknown.
    """
    counts = stored(count_words(docs), "word-counts")
    words = counts.where(F.length("word") > 0)
    sizes = sorted(words.groupBy(_size_class(F.col("n")).alias("size")).agg(F.count("*").alias("words")).collect(), reverse=True)
    held, least = 0, 1 << 30
    for row in sizes:
        held += row.words
        if held > FREQUENT:
            break
        least = row.size
    frequent = sorted(((-r.n, bytes(r.word)) for r in words.where(_size_class(F.col("n")) >= least).collect()))
    frequent = [(word, -n) for n, word in frequent]

    own = F.broadcast(docs.sparkSession.createDataFrame(frequent[:OWN], "word binary, n long").select("word"))
    ending = F.when(F.length("word") > ENDING, F.substring("word", -ENDING, ENDING)).otherwise(F.col("word"))
    mass = np.zeros(SLOTS - OWN - 1)
    for row in words.join(own, "word", "left_anti").groupBy((F.crc32(ending) % len(mass)).alias("slot")).agg(
            F.sum(F.col("n") + SMOOTH).alias("mass")).collect():
        mass[row.slot] = row.mass
    whole = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(
        F.sum(F.when(F.length("word") == 0, F.col("n"))), F.lit(0))).first()
    model = _trained(WordModel(frequent, whole[2], mass), docs, 1 + whole[0] // ROUNDS // TASK_TOKENS)
    return Corpus(model, words.where(_size_class(F.col("n")) < least), whole[0], whole[1])


def _scored(texts: pa.Array, model: WordModel, counted: np.ndarray, spread: np.ndarray) -> pa.StructArray:
    """What a task can tell of each text without the counts of rare words, and those words."""
    words, sizes = split_words(texts)
    ids = model.encoded(words, sizes)
    slots = model.log_slots(ids) / np.log(10)
    ids = ids[ids != _START]
    starts = np.cumsum(np.r_[0, sizes[:-1] + 1])
    frequent = ids < model.others

    def summed(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, starts)

    rare = np.flatnonzero(~frequent[ids != _END])
    by_text = pa.table({"text": np.repeat(np.arange(len(sizes)), sizes)[rare], "word": words.take(pa.array(rare))}).group_by(
        ["text", "word"], use_threads=False).aggregate([([], "count_all")]).sort_by("text").combine_chunks()
    ends = np.searchsorted(by_text["text"].to_numpy(), np.arange(len(sizes) + 1)).astype(np.int32)
    listed = pa.StructArray.from_arrays([pa.concat_arrays(by_text[c].chunks or [pa.array([], kind)]) for c, kind in (
        ("word", pa.binary()), ("count_all", pa.int64()))], ["word", "n"])
    return pa.StructArray.from_arrays(
        [pa.array(sizes + 1), pa.array(summed((model.counts[ids] > 0).astype(np.int64))),
         pa.array(summed(np.where(frequent, counted[ids], 0))), pa.array(summed(slots - spread[ids])),
         pa.ListArray.from_arrays(pa.array(ends), listed)], ["n_tokens", "known", "counted", "slots", "rare"])


def score_texts(docs: DataFrame, corpus: Corpus) -> DataFrame:
    """Log probability of whole texts.

    docs: text and any other columns, which stay, but for text and earlier
    columns with the names of new ones. A null text counts as empty and has
    one token, its end. Adds n_tokens, n_known (tokens
    that training texts have), train_tokens, base_score (log10 probability by
    smoothed counts alone) and score (log10 probability by the model). Repeated
    rows are scored each for itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(corpus.model)

    @F.arrow_udf("struct<n_tokens: long, known: long, counted: double, slots: double, rare: array<struct<word: binary, n: long>>>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        counted = np.log10(model.counts + SMOOTH)
        spread = np.log10(model.mass)[model.slots]
        for batch in batches:
            yield pa.concat_arrays([_scored(part, model, counted, spread) for part in _slices(batch)])

    kept = [c for c in docs.columns if c not in ("text", *SCORED)]
    texts = stored(docs.select(F.struct(F.lit(True).alias("text"), *kept).alias("doc"), scored(F.col("text")).alias("found"))
                   .withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = texts.select("row", F.explode("found.rare").alias("rare")).select("row", "rare.word", F.col("rare.n").alias("times"))
    rare = rare.join(corpus.counts, "word").groupBy("row").agg(
        F.sum("times").alias("times"), F.sum(F.col("times") * F.log10(F.col("n") + SMOOTH)).alias("counted"))
    found, known = F.col("found"), F.coalesce("times", F.lit(0))
    unseen = F.aggregate("found.rare", F.lit(0).cast("long"), lambda total, word: total + word["n"]) - known
    counted = F.col("found.counted") + F.coalesce("counted", F.lit(0.0)) + unseen * float(np.log10(SMOOTH))
    whole = float(np.log10(corpus.total + SMOOTH * (corpus.distinct + 1)))
    return texts.join(rare, "row", "left").select(
        *(F.col("doc")[c].alias(c) for c in kept), found["n_tokens"].alias("n_tokens"), (found["known"] + known).alias("n_known"),
        F.lit(corpus.total).cast("long").alias("train_tokens"),
        (counted - found["n_tokens"] * whole).alias("base_score"),
        F.round(counted + found["slots"], 4).alias("score"))

"""Language of a text by interpolated Kneser-Ney character models.

One model per language gives the probability of each character after the four
before it. N-grams are packed into 64-bit keys and held in sorted arrays. The
language whose model needs the fewest bits per character wins; texts that no
model explains well are marked as rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = 5
SYMBOL_BITS = 12
#: Documents of each language that training reads at most.
SAMPLE = 1200
#: Share of training documents held back to calibrate scores and rejection.
CALIBRATION = 0.2
#: Share of texts of a known language that may be rejected.
REJECTED = 0.005
UNDETERMINED = "und"
SLICE_CHARS = 500_000
RECENT_BITS = 18

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> str:
    """Lower-case words with one space before, between and after them; empty if there is no letter."""
    words = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return f" {words} " if any(map(str.isalpha, words)) else ""


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and whether each is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class KneserNey:
    """One language's model over n-grams of symbol numbers."""

    def __init__(self, grams: np.ndarray, symbols: int):
        self.floor = 1.0 / symbols
        self.levels = []                                # order 1 to ORDER: n-grams, probabilities, contexts, back-off
        keys, counts = np.unique(grams, return_counts=True)
        tables = {ORDER: (keys, counts)}
        for order in range(ORDER - 1, 0, -1):           # below the top, count the different left neighbours
            keys = tables[order + 1][0] & ((1 << (SYMBOL_BITS * order)) - 1)
            tables[order] = np.unique(keys, return_counts=True)
        for order in range(1, ORDER + 1):
            keys, counts = tables[order]
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            context, place, kinds = np.unique(keys >> SYMBOL_BITS, return_inverse=True, return_counts=True)
            total = np.bincount(place, counts)
            back_off = discount * kinds / total
            lower = self._probability(keys & ((1 << (SYMBOL_BITS * (order - 1))) - 1), order - 1)
            self.levels.append((keys, (counts - discount) / total[place] + back_off[place] * lower, context, back_off))

    def _probability(self, keys: np.ndarray, order: int) -> np.ndarray:
        if order == 0:
            return np.full(len(keys), self.floor)
        known, probability, contexts, back_off = self.levels[order - 1]
        at, seen = _find(known, keys)
        out = probability[at]
        rest = np.flatnonzero(~seen)
        if rest.size:
            ctx, has = _find(contexts, keys[rest] >> SYMBOL_BITS)
            lower = self._probability(keys[rest] & ((1 << (SYMBOL_BITS * (order - 1))) - 1), order - 1)
            out[rest] = np.where(has, back_off[ctx], 1.0) * lower
        return out

    def bits(self, keys: np.ndarray) -> np.ndarray:
        """Bits that each n-gram's last character costs after the ones before."""
        return -np.log2(self._probability(keys, ORDER))


class LanguageModels:
    """Models of several languages over one alphabet, with calibrated scores."""

    def __init__(self, texts: dict[str, list[str | None]]):
        """texts: training texts by language; those without a letter are ignored."""
        clean = {lang: [t for t in map(letters, some) if t] for lang, some in sorted(texts.items())}
        clean = {lang: some for lang, some in clean.items() if some}
        self.languages = list(clean)
        seen = _codes("".join("".join(some) for some in clean.values()))
        found, counts = np.unique(seen, return_counts=True)
        self.alphabet = np.sort(found[np.argsort(-counts, kind="stable")[:(1 << SYMBOL_BITS) - 2]])
        self._forget()
        held = {lang: max(1, int(len(some) * CALIBRATION)) if len(some) > 1 else 0 for lang, some in clean.items()}
        self.models = [KneserNey(np.concatenate([self.grams(t) for t in some[held[lang]:]]), len(self.alphabet) + 2)
                       for lang, some in clean.items()]
        self.sharpness, self.most_bits = 1.0, np.inf
        trial = [(i, t) for i, (lang, some) in enumerate(clean.items()) for t in some[:held[lang]]]
        if trial:
            truth = np.array([i for i, _ in trial])
            bits = self.cross_entropy([t for _, t in trial])
            right = bits.argmin(axis=1) == truth
            self.most_bits = float(np.quantile(bits[right].min(axis=1), 1 - REJECTED)) if right.any() else np.inf
            losses = {}
            for sharpness in (0.5, 1, 2, 4, 8, 16, 32):
                p = self._posterior(bits, sharpness)[np.arange(len(truth)), truth]
                losses[sharpness] = -np.log(np.maximum(p, 1e-9)).mean()
            self.sharpness = min(losses, key=losses.get)

    def _forget(self) -> None:
        #: Number of each code point; the last entry stands for all above the alphabet.
        self._symbols = np.zeros(int(self.alphabet[-1]) + 2 if len(self.alphabet) else 1, np.int64)
        self._symbols[self.alphabet] = np.arange(1, len(self.alphabet) + 1)
        self._recent = np.full(1 << RECENT_BITS, -1, np.int64)
        self._recent_bits = np.zeros((1 << RECENT_BITS, len(self.languages)), np.float32)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    def grams(self, text: str) -> np.ndarray:
        """The n-gram that ends at each character after the first space, as packed symbol numbers."""
        codes = _codes(text)
        symbol = self._symbols[np.minimum(codes, len(self._symbols) - 1)]
        padded = np.concatenate([np.full(ORDER - 2, symbol[0]), symbol])
        n = len(symbol) - 1
        keys = np.zeros(n, np.int64)
        for i in range(ORDER):
            keys = (keys << SYMBOL_BITS) | padded[i:i + n]
        return keys

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - RECENT_BITS)).astype(np.int64)

    def _bits(self, keys: np.ndarray) -> np.ndarray:
        """Bits of each n-gram in each language; recent n-grams are remembered."""
        slot = self._slot(keys)
        new = np.unique(keys[self._recent[slot] != keys])
        if not new.size:
            return self._recent_bits[slot]
        bits = np.stack([m.bits(new) for m in self.models], axis=1).astype(np.float32)
        at = self._slot(new)
        at, last = np.unique(at[::-1], return_index=True)
        last = len(new) - 1 - last
        self._recent[at], self._recent_bits[at] = new[last], bits[last]
        out = self._recent_bits[slot]
        rest = np.flatnonzero(self._recent[slot] != keys)
        if rest.size:
            place, there = _find(new, keys[rest])
            out[rest[there]] = bits[place[there]]
            pushed = rest[~there]                       # its slot was just given to a new n-gram
            if pushed.size:
                out[pushed] = np.stack([m.bits(keys[pushed]) for m in self.models], axis=1)
        return out

    def cross_entropy(self, clean: list[str]) -> np.ndarray:
        """Bits per character of each non-empty text in each language."""
        out = np.zeros((len(clean), len(self.models)))
        run: list[np.ndarray] = []
        first = 0
        for i, text in enumerate(clean):
            if len(text) > SLICE_CHARS:                 # a long text is summed in pieces
                pieces = [text[max(0, a - ORDER + 1):a + SLICE_CHARS] for a in range(0, len(text), SLICE_CHARS)]
                sums = sum(self._bits(self.grams(p)[(ORDER - 2) * (k > 0):]).sum(axis=0, dtype=np.float64)
                           for k, p in enumerate(pieces))
                run.append(np.zeros(0, np.int64))
                out[i] = sums / (len(text) - 1)
            else:
                run.append(self.grams(text))
            if sum(map(len, run)) >= SLICE_CHARS or i == len(clean) - 1:
                sizes = np.array([len(r) for r in run])
                own = np.flatnonzero(sizes)
                if own.size:
                    starts = np.cumsum(np.concatenate([[0], sizes[own][:-1]]))
                    out[first + own] = np.add.reduceat(
                        self._bits(np.concatenate(run)), starts, axis=0, dtype=np.float64) / sizes[own, None]
                run, first = [], i + 1
        return out

    @staticmethod
    def _posterior(bits: np.ndarray, sharpness: float) -> np.ndarray:
        p = np.exp2(-sharpness * (bits - bits.min(axis=1, keepdims=True)))
        return p / p.sum(axis=1, keepdims=True)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and whether the text is rejected, for each text."""
        clean = [letters(t) for t in texts]
        some = [i for i, t in enumerate(clean) if t] if self.models else []
        lang, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        if some:
            bits = self.cross_entropy([clean[i] for i in some])
            score[some] = self._posterior(bits, self.sharpness).max(axis=1)
            rejected[some] = bits.min(axis=1) > self.most_bits
            for i, best in zip(some, bits.argmin(axis=1).tolist()):
                lang[i] = self.languages[best]
        return lang, score, rejected


def train_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModels:
    """Fit one model per value of ``lang`` on at most ``sample`` documents each, drawn by hash of the doc_id.

    labelled: doc_id, text and lang; rows with a null lang or doc_id are
    ignored, and of rows that share both, one text counts. The draw covers all
    languages at once and reads no texts, so that just the drawn ones travel.
    """
    known = labelled.where("lang IS NOT NULL AND doc_id IS NOT NULL")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    drawn = (known.select("lang", "doc_id").distinct().withColumn("_place", place)
             .where(F.col("_place") <= sample).drop("_place"))
    rows = (known.select("lang", "doc_id", "text").join(drawn, ["lang", "doc_id"])
            .groupBy("lang", "doc_id").agg(F.min("text").alias("text")).collect())
    texts: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.doc_id)):
        texts.setdefault(row.lang, []).append(row.text)
    return LanguageModels(texts)


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` for each whole text.

    A text that is null or has no letter gets "und", score 0 and is rejected.
    A text that costs more bits per character than nearly all calibration
    texts keeps its best language but is marked as rejected. All other columns
    stay; earlier ones of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("struct<lang_pred: string, score: double, rejected: boolean>")
    def guess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lang, score, rejected = shared.value.predict(batch.to_pylist())
            yield pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                                              pa.array(rejected, pa.bool_())], ["lang_pred", "score", "rejected"])

    found = docs.withColumn("_guess", guess(F.col("text")))
    return found.withColumns({c: F.col("_guess")[c] for c in ("lang_pred", "score", "rejected")}).drop("_guess")

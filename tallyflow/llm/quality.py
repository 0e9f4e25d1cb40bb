"""Document quality from a byte-level convolutional network in numpy.

A text is read as overlapping chunks of bytes that cover it from end to end.
Learned filters slide over each chunk; their mean responses feed a second
layer, whose outputs are max-pooled over the chunks of the document and
combined into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK, STEP = 256, 128
FILTER, STRIDE = 8, 4
#: Labelled documents that training reads at most, per label.
SAMPLE = 1500
#: Chunks drawn from one training document in one epoch.
DRAWN = 12
EPOCHS = 14
BATCH_CHUNKS = 2048


def chunked(raw: bytes) -> np.ndarray:
    """All chunks of a document, one per row; the last is padded with zero bytes."""
    n = max(1, -(-(len(raw) - STEP) // STEP))
    data = np.frombuffer(raw.ljust((n + 1) * STEP, b"\0"), np.uint8)
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[::STEP]


class QualityNet:
    """The network and its training."""

    def __init__(self, seed: int = 7, embed: int = 4, filters: int = 32, hidden: int = 24):
        rng = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * (2 / shape[0]) ** 0.5).astype(np.float32)
        self.w = {"bytes": rng.standard_normal((256, embed)).astype(np.float32),
                  "filters": start(embed * FILTER, filters), "filters_0": np.zeros(filters, np.float32),
                  "hidden": start(filters, hidden), "hidden_0": np.zeros(hidden, np.float32),
                  "out": start(hidden, 1)[:, 0], "out_0": np.zeros(1, np.float32)}

    def _chunks(self, chunks: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.w
        steps = w["bytes"][chunks].reshape(len(chunks), CHUNK // STRIDE, -1)
        seen = np.concatenate([steps[:, :-1], steps[:, 1:]], axis=2)
        active = np.maximum(seen.reshape(-1, seen.shape[2]) @ w["filters"] + w["filters_0"], 0)
        mean = active.reshape(len(chunks), seen.shape[1], -1).mean(axis=1)
        return seen, active, mean, np.maximum(mean @ w["hidden"] + w["hidden_0"], 0)

    def pooled(self, raw: bytes) -> np.ndarray:
        """The largest hidden responses over all chunks of one document."""
        chunks = chunked(raw)
        return np.max([self._chunks(chunks[i:i + BATCH_CHUNKS])[3].max(axis=0)
                       for i in range(0, len(chunks), BATCH_CHUNKS)], axis=0)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for each text."""
        top = np.zeros((len(texts), len(self.w["out"])), np.float32)
        run: list[np.ndarray] = []
        owner: list[int] = []

        def flush() -> None:
            if run:
                sizes = [len(c) for c in run]
                starts = np.cumsum([0, *sizes[:-1]])
                top[owner] = np.maximum.reduceat(self._chunks(np.concatenate(run))[3], starts)
                run.clear()
                owner.clear()

        waiting = 0
        for i, text in enumerate(texts):
            raw = (text or "").encode()
            if len(raw) > BATCH_CHUNKS * STEP // 4:
                top[i] = self.pooled(raw)
                continue
            run.append(chunked(raw))
            owner.append(i)
            waiting += len(run[-1])
            if waiting >= BATCH_CHUNKS:
                flush()
                waiting = 0
        flush()
        odds = (top @ self.w["out"] + self.w["out_0"]).astype(np.float64)
        return np.round(1 / (1 + np.exp(-odds)), 5)     # beyond that, the rounding depends on what shares a batch

    def fit(self, texts: list[str], labels: np.ndarray, seed: int = 7, rate: float = 4e-3) -> QualityNet:
        """Train with Adam on chunks drawn from each document anew in every epoch."""
        rng = np.random.default_rng(seed)
        docs = [chunked((t or "").encode()) for t in texts]
        moment = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.w.items()}
        share = labels.mean()
        weight = np.where(labels == 1, 0.5 / max(share, 1e-3), 0.5 / max(1 - share, 1e-3)).astype(np.float32)
        step = 0
        for epoch in range(EPOCHS):
            order = rng.permutation(len(docs))
            for at in range(0, len(order), 64):
                part = order[at:at + 64]
                drawn = [docs[i][rng.choice(len(docs[i]), min(DRAWN, len(docs[i])), replace=False)] for i in part]
                grads = self._gradients(drawn, labels[part].astype(np.float32), weight[part])
                step += 1
                now = rate * min(1, 2 * (1 - epoch / EPOCHS))
                for k, g in grads.items():
                    m, v = moment[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    self.w[k] -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
        return self

    def _gradients(self, drawn: list[np.ndarray], label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        w, chunks = self.w, np.concatenate(drawn)
        seen, active, mean, hidden = self._chunks(chunks)
        ends = np.cumsum([len(d) for d in drawn])
        best = np.stack([a + hidden[a:b].argmax(axis=0) for a, b in zip([0, *ends[:-1]], ends)])
        cols = np.arange(hidden.shape[1])
        top = hidden[best, cols]
        error = (1 / (1 + np.exp(-(top @ w["out"] + w["out_0"]))) - label) * weight / len(drawn)
        g = {"out": top.T @ error, "out_0": error.sum(keepdims=True)}
        d_hidden = np.zeros_like(hidden)
        np.add.at(d_hidden, (best, cols), error[:, None] * w["out"])
        d_hidden *= hidden > 0
        g |= {"hidden": mean.T @ d_hidden, "hidden_0": d_hidden.sum(axis=0)}
        d_mean = d_hidden @ w["hidden"].T / seen.shape[1]
        d_active = (active > 0) * np.repeat(d_mean, seen.shape[1], axis=0)
        flat = seen.reshape(-1, seen.shape[2])
        g |= {"filters": flat.T @ d_active, "filters_0": d_active.sum(axis=0)}
        d_seen = (d_active @ w["filters"].T).reshape(seen.shape)
        half = seen.shape[2] // 2
        d_steps = np.zeros((len(chunks), CHUNK // STRIDE, half), np.float32)
        d_steps[:, :-1] += d_seen[:, :, :half]
        d_steps[:, 1:] += d_seen[:, :, half:]
        by_byte = d_steps.reshape(-1, w["bytes"].shape[1])
        g["bytes"] = np.stack([np.bincount(chunks.ravel(), by_byte[:, j], 256) for j in range(by_byte.shape[1])],
                              axis=1).astype(np.float32)
        return g


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityNet:
    """Fit a network on at most ``sample`` documents of each label, drawn by hash of the doc_id.

    docs: doc_id and text; labels: doc_id and quality (1 good, 0 bad; rows
    with a null label are ignored). The draw reads labels only, so that just
    the drawn texts travel. Without labelled rows every text scores 1, so that
    a filter on the score keeps all documents.
    """
    drawn = [labels.where(F.col("quality") == label).select("doc_id", "quality").distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for label in (0, 1)]
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
            .limit(4 * sample).collect())
    rows.sort(key=lambda r: (r.doc_id, r.text or "", r.quality))
    net = QualityNet()
    if rows:
        return net.fit([r.text for r in rows], np.array([r.quality for r in rows]))
    net.w["out"][:], net.w["out_0"][:] = 0, 30
    return net


def score_quality(docs: DataFrame, net: QualityNet) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that the whole text is good.

    Empty and null texts are scored as a chunk of zero bytes. All columns
    stay, except an earlier score, which is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(shared.value.scores(batch.to_pylist()), pa.float64())

    return docs.withColumn("score", score(F.col("text")))

"""Held-out accuracy and odd rows of the quality network and the language models."""

import random

import numpy as np
import pytest

from tallyflow.llm.language_id import KneserNey, LanguageModels, identify_language, train_languages
from tallyflow.llm.quality import QualityNet, chunked, score_quality, train_quality

# Invented languages and spam made for the tests.
SYLLABLES = {"aa": ["tha", "in", "er", "on"], "bb": ["sch", "en", "ung", "ü"], "cc": ["ção", "os", "ar", "il"]}


def prose(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 5))) for _ in range(n)).capitalize() + "."


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, lang := rng.choice(list(SYLLABLES)), 60), lang) for i in range(300)]
    models = train_languages(spark.createDataFrame(rows[:200] + [(9, None, "aa"), (9, "x", None)],
                                                   "doc_id long, text string, lang string"))
    odd = [(1, None, "aa"), (2, "", None), (3, "123 !?", "aa"), (4, prose(rng, "bb", 60_000), "x"), (None, "漢字", "x")]
    got = identify_language(spark.createDataFrame(rows[200:] + odd, "doc_id long, text string, score string"), models)
    found = got.collect()
    assert sum(r.lang_pred == lang for r, (_, _, lang) in zip(found, rows[200:])) >= 98
    assert [r.lang_pred for r in found[100:104]] == ["und", "und", "und", "bb"]
    assert all(0 <= r.score <= 1 for r in found) and found[104].rejected and found[102].rejected
    assert identify_language(got.select("doc_id", "text").limit(0), models).count() == 0


def test_probabilities_of_all_symbols_add_up_to_one():
    rng = np.random.default_rng(0)
    symbols = rng.integers(1, 6, 3000)
    keys = sum(symbols[i:i + 2996].astype(np.int64) << (12 * (4 - i)) for i in range(5))
    model = KneserNey(keys, 6)
    for context in (keys[:50] >> 12, np.array([0, 1 << 40])):
        total = sum(np.exp2(-model.bits((context << 12) | s)) for s in range(6))
        assert np.allclose(total, 1)


def test_long_texts_score_like_their_parts():
    rng = random.Random(2)
    models = LanguageModels({lang: [prose(rng, lang, 50) for _ in range(30)] for lang in SYLLABLES})
    text = " " + " ".join(prose(rng, "aa", 50).lower()[:-1] for _ in range(4000)) + " "
    whole = models._bits(models.grams(text)).mean(axis=0, dtype=float)
    assert len(text) > 1_000_000 and np.allclose(models.cross_entropy([text])[0], whole, rtol=1e-5)


def test_quality_of_held_out_texts(spark):
    rng = random.Random(3)
    rows = []
    for i in range(500):
        good = rng.random() < 0.6
        words = prose(rng, rng.choice(list(SYLLABLES)), rng.randrange(20, 300))
        rows.append((i, words if good else words.upper().replace(" ", "!!! "), int(good)))
    known = spark.createDataFrame(rows[:350] + [(901, None, 0), (902, "x", None)], "doc_id long, text string, quality int")
    net = train_quality(known.drop("quality"), known.drop("text"))
    odd = [(1, None, 1), (2, "", 1), (None, "x" * 200_000, 1)]
    found = score_quality(spark.createDataFrame(rows[350:] + odd, "doc_id long, text string, score int"), net).collect()
    assert sum((r.score >= 0.5) == bool(y) for r, (_, _, y) in zip(found, rows[350:])) >= 145
    assert all(0 <= r.score <= 1 for r in found) and found[150].score == found[151].score
    assert train_quality(known.drop("quality"), known.drop("text").limit(0)).scores(["a"]).shape == (1,)


@pytest.mark.parametrize("n", [0, 1, 127, 128, 129, 256, 257, 1000])
def test_chunks_cover_every_byte(n):
    raw = bytes(range(1, 251)) * 4
    chunks = chunked(raw[:n])
    assert chunks.shape[1] == 256
    assert b"".join(c[:128].tobytes() for c in chunks) + chunks[-1][128:].tobytes() == raw[:n].ljust(128 * (len(chunks) + 1), b"\0")


def test_gradients_match_differences():
    net = QualityNet(embed=2, filters=3, hidden=3)
    net.w = {k: v.astype(np.float64) for k, v in net.w.items()}
    net.w["filters_0"] += 0.3
    net.w["hidden_0"] += 0.3
    drawn = [chunked(bytes(range(40, 240)) * 3), chunked(b"abc" * 90)]
    label, weight = np.array([1.0, 0.0]), np.array([1.0, 2.0])

    def loss():
        top = np.stack([net._chunks(d)[3].max(axis=0) for d in drawn])
        p = 1 / (1 + np.exp(-(top @ net.w["out"] + net.w["out_0"])))
        return -(weight * (label * np.log(p) + (1 - label) * np.log(1 - p))).mean()
    for name, grad in net._gradients(drawn, label, weight).items():
        flat = net.w[name].reshape(-1)
        for i in np.argsort(-np.abs(grad.reshape(-1)))[:3]:
            kept, flat[i] = flat[i], flat[i] + 1e-5
            up = loss()
            flat[i] = kept
            assert (up - loss()) / 1e-5 == pytest.approx(grad.reshape(-1)[i], rel=0.02, abs=1e-4)


def test_without_labels_every_document_is_good(spark):
    docs = spark.createDataFrame([(1, "any text"), (2, None)], "doc_id long, text string")
    net = train_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in score_quality(docs, net).collect()] == [1.0, 1.0]

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyflow.llm import word_model
from tallyflow.llm.queries import word_scores
from tallyflow.llm.word_model import END, score_texts, split_words, train_word_model

SCHEMA = "doc_id long, text string, score string"


def sentences(seed, n):
    """Texts made up for this test, in two vocabularies that never mix."""
    rng = random.Random(seed)
    kinds = [[f"{stem}{i}" for i in range(40)] for stem in ("red", "blu")]
    return [" ".join(rng.choice(kinds[i % 2]) for _ in range(rng.randint(5, 60))) for i in range(n)]


def tokens(text):
    return (text or "").encode().lower().split()


def base(text, counts):
    total = sum(counts.values())
    found = tokens(text) + [END]
    score = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in found)
    return len(found), sum(counts[w] > 0 for w in found), total, score


def test_words_of_texts():
    texts = [" a B\x0b\x0cc\r\n", None, "", "\t", "É\x1cx\x85y\xa0Z d", "end "]
    words, sizes = split_words(pa.array(texts))
    assert words.to_pylist() == [w for t in texts for w in tokens(t)] and list(sizes) == [len(tokens(t)) for t in texts]


@pytest.mark.parametrize("frequent", [word_model.FREQUENT, 30, 0])
def test_counts_and_base_score_equal_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(word_model, "FREQUENT", frequent)
    train = sentences(1, 60) + [None, "", "É É é\tA a b\x0bc", "once"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(train)], SCHEMA)
    counts = Counter(w for t in train for w in tokens(t) + [END])
    asked = train[:5] + ["unseen words red1", None, "", "unseen unseen ONCE"] * 2
    rows = score_texts(spark.createDataFrame([(i, t, "x") for i, t in enumerate(asked)], SCHEMA),
                       train_word_model(docs)).collect()
    assert len(rows) == len(asked)
    for r in rows:
        *whole, score = base(asked[r.doc_id], counts)
        assert [r.n_tokens, r.n_known, r.train_tokens] == whole and math.isclose(r.base_score, score, abs_tol=1e-6)


def test_probabilities_of_all_next_words_sum_to_one(spark):
    train = sentences(2, 200)
    corpus = train_word_model(spark.createDataFrame([(i, t, "x") for i, t in enumerate(train)], SCHEMA))
    vocabulary = sorted({w for t in train for w in tokens(t)})
    model = corpus.model
    def encoded(*words):
        return model.encoded(pa.array(words, pa.binary()), np.array([len(words)]))

    start = encoded(b"red1", b"red2")[:-1]
    total = 0.0
    counts = dict(zip(model.frequent.to_pylist(), model.counts[2:]))
    for word in [*vocabulary, None]:
        last = encoded(word)[word_model.HISTORY] if word else 1
        slot = model.log_slots(np.append(start, last))[-1]
        n = counts[word] if word else len(train)
        total += math.exp(slot) * (n + 0.1) / model.mass[model.slots[last]]
    assert 0.98 < total <= 1.0001          # the rest is left for unseen words


def test_the_model_beats_plain_counts_on_new_texts(spark):
    docs = [(i, t, "x") for i, t in enumerate(sentences(3, 3000))]
    corpus = train_word_model(spark.createDataFrame(docs, SCHEMA))
    new = spark.createDataFrame([(i, t) for i, t in enumerate(sentences(4, 50))], "doc_id long, text string")
    gain = score_texts(new, corpus).agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0]
    assert gain > 0.15                     # knowing the vocabulary is worth log10(2) = 0.3


def test_without_training_texts_every_word_is_unknown(spark):
    none = spark.createDataFrame([], SCHEMA)
    corpus = train_word_model(none)
    row = score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), corpus).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert score_texts(none, corpus).count() == 0


def test_held_out_documents_of_a_folder(spark, data_root):
    rows = word_scores(spark, f"{data_root}/sf0.001").toPandas()
    held = rows[rows.held_out]
    assert len(held) and (held.score.sum() > held.base_score.sum()) and rows.train_tokens.nunique() == 1

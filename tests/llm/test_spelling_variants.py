import random
import re
from collections import Counter

import pytest

from tallyflow.llm import spelling_variants
from tallyflow.llm.spelling_variants import group_spelling_variants, latin_words


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words):
    counts = {w: n for w, n in Counter(words).items() if n >= 2 and re.fullmatch("[A-Za-zÀ-ÿ]{7,}", w or "")}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    out = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return out


def misspelled(seed):
    """Words made up for this test, many of them one edit from another."""
    rng = random.Random(seed)
    letters = "abéÿÀz"
    words = []
    for _ in range(60):
        word = "".join(rng.choice(letters) for _ in range(rng.randint(6, 9)))
        for n in (400, 30, 3, 2, 1):
            words += [word] * rng.choice([n, n, 1])
            i = rng.randrange(len(word))
            word = rng.choice([word[:i] + word[i + 1:], word[:i] + rng.choice(letters) + word[i:],
                               word[:i] + rng.choice(letters) + word[i + 1:]])
    return words


def grouped(spark, words):
    return {tuple(r) for r in group_spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()}


@pytest.mark.parametrize("blocks", [1 << 22, 16])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, blocks):
    monkeypatch.setattr(spelling_variants, "BLOCKS", blocks)
    words = misspelled(blocks) + [None, None, "", "", "short", "short", "Ωmegaaaa", "Ωmegaaaa"] + ["x" * 3000] * 2 + ["x" * 2999] * 20
    assert grouped(spark, words) == expected(words)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "ÉCOLES-Latines latinesĀLetters short"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in latin_words(docs).collect()] == [(1, "latines"), (1, "latines"), (1, "letters")]


def test_empty_table(spark):
    assert grouped(spark, []) == set()

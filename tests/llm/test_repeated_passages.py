import random

import numpy as np

from tallyflow.llm import repeated_passages as rp


def plain(rows):
    """rows: (doc_id, text). Removed runs and kept bytes of each, window by window."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    least = {}
    for i, t in texts:
        for a in range(len(t) - 49):
            least[t[a:a + 50]] = min(i, least.get(t[a:a + 50], i))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for a in range(len(t) - 49):
            if least[t[a:a + 50]] < i:
                gone[a:a + 50] = b"\1" * 50
        spans = sum(gone[a] and not (a and gone[a - 1]) for a in range(len(t)))
        out.append((i, len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone) if not g)))
    return sorted(out)


def corpus(rng):
    # Random texts made for the test, with shared passages, copies and periodic parts.
    word = lambda: "".join(rng.choices("aeinrstü", k=rng.randrange(1, 9)))
    passages = [" ".join(word() for _ in range(rng.randrange(4, 30))) for _ in range(12)] + ["ab" * 60, "x" * 49, "y" * 51]
    rows = []
    for i in rng.sample(range(1000), 150):
        parts = [rng.choice(passages) if rng.random() < 0.4 else " ".join(word() for _ in range(rng.randrange(12)))
                 for _ in range(rng.randrange(8))]
        rows.append((i, rng.choice(["", " "]).join(parts)))
    rows += [(2000 + i, rows[i][1]) for i in range(10)]
    return rows + [(3000, None), (3001, ""), (3002, "y" * 5000), (3003, "z" + "y" * 5000)]


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(rp, "SAMPLED", 2)
    rows = corpus(random.Random(4))
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, raw string").repartition(5)
    assert sorted(tuple(r) for r in rp.remove_repeated_passages(df).collect()) == plain(rows)


def whole_run(blob):
    run = rp.Run(blob)
    return run.suffixes(np.arange(len(run.rows)))


def test_pieces_and_many_small_runs(monkeypatch):
    monkeypatch.setattr(rp, "RUN_BYTES", 700)
    rows = [(i, (t or "").encode()) for i, t in corpus(random.Random(5))]
    runs, found = [], set()
    for group in rp._pieces(iter(rows)):
        for _, run, repeats in rp._sorted_runs(group, 1, np.zeros(1 << rp.SLOT_BITS, np.uint8)):
            runs.append(run)
            found.update(repeats)
    before, in_order = b"", list(rp.merged([whole_run(r) for r in runs]))
    for shared, (suffix, *_) in in_order:
        assert before <= suffix and suffix[:shared] == before[:shared]
        assert suffix == before or suffix[shared:shared + 1] != before[shared:shared + 1]
        before = suffix
    few = list(rp.merged(rp.that_may_repeat(runs)))
    assert len(few) < len(in_order) and set(rp.repeats_in_order(iter(few))) == set(rp.repeats_in_order(iter(in_order)))
    found.update(rp.repeats_in_order(iter(few)))
    gone = {i: bytearray(len(t)) for i, t in rows}
    for doc, begin, end in found:
        gone[doc][begin:end] = b"\1" * (end - begin)
    want = {i: n for i, _, n, _, _ in plain([(i, t.decode()) for i, t in rows])}
    assert {i: sum(g) for i, g in gone.items()} == want


def test_odd_rows(spark):
    text = "A sentence that two documents share, word for word, from start to end."
    rows = [(None, text), (5, text), (5, text), (3, "short")]
    got = rp.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.n_spans) for r in got) == [(0, 70, 1), (3, 0, 0), (5, 0, 0), (5, 0, 0)]
    assert rp.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def largest_group(texts, levels):
    """Most suffixes that start with one gram."""
    runs = [whole_run(run) for _, run, _ in rp._sorted_runs(texts, 1, levels)]
    sizes = [0]
    for shared, _ in rp.merged(runs):
        sizes.append(0 if shared < rp.GRAM else sizes.pop())
        sizes[-1] += 1
    return max(sizes)


def test_a_passage_of_many_documents_makes_no_large_group(spark, monkeypatch):
    # Random letters made for the test around one shared passage.
    monkeypatch.setattr(rp, "SAMPLED", 1)
    rng = random.Random(6)
    letters = lambda n: bytes(rng.choices(range(97, 123), k=n))
    passage = letters(200)
    texts = [(i, 0, letters(60) + passage + letters(60)) for i in range(3000)]
    levels = rp.gram_levels(spark.createDataFrame([(t,) for _, _, t in texts], "raw binary"))
    assert largest_group(texts, np.zeros_like(levels)) > 2500
    assert largest_group(texts, levels) < 50

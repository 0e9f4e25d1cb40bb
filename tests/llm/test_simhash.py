import random

import numpy as np
import xxhash

from tallyflow.llm import simhash
from tallyflow.llm.components import connected_components


def plain_fingerprint(text):
    words = [w for w in "".join(c if c not in "\t\n\x0b\x0c\r" else " " for c in text or "").split(" ") if w]
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows, most):
    """rows: (doc_id, fingerprint). Component of each row by comparing all pairs."""
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(rows)):
        for j in range(i):
            if (rows[i][1] ^ rows[j][1]).bit_count() <= most:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    low = {}
    for i, (doc_id, _) in enumerate(rows):
        low[find(i)] = min(low.get(find(i), doc_id), doc_id)
    return [low[find(i)] for i in range(len(rows))]


def test_fingerprint_matches_the_definition():
    rng = random.Random(1)
    texts = [None, "", " \n", "One", "two WORDS", "É İ ß É", "a b c\x1cd e f", "x " * 50]
    texts += [" ".join(rng.choice(["The", "cat", "sat", "ON", "mät\t"]) for _ in range(n)) for n in range(40)]
    for text in texts:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def scattered(rng, n_centres, n_near, spread=6):
    out = []
    for _ in range(n_centres):
        centre = rng.getrandbits(64)
        out.append(centre)
        for _ in range(n_near):
            near = centre
            for bit in rng.sample(range(64), rng.randrange(1, spread)):
                near ^= 1 << bit
            out.append(near)
    return sorted(set(out))


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(2)
    prints = scattered(rng, 120, 3) + scattered(rng, 1, 400)
    df = spark.createDataFrame([(simhash._signed(p),) for p in prints], "fingerprint long")
    found = connected_components(simhash.link_fingerprints(df)).collect()
    root = {r.node: r.root for r in found}
    got = [root.get(simhash._signed(p), simhash._signed(p)) for p in prints]
    want = plain_groups([(simhash._signed(p), p) for p in prints], 4)
    assert got == want


def test_buckets_of_any_size_give_the_links_of_all_pairs(monkeypatch):
    rng = random.Random(3)
    buckets = [scattered(rng, centres, near, 8) for centres, near in [(40, 30), (1, 0), (1, 5), (3, 3), (1, 300), (2, 0)]]
    gray = lambda p: sum((p >> i).bit_count() % 2 << i for i in range(64))
    buckets = [sorted(b, key=gray) for b in buckets]
    prints = np.array([p for b in buckets for p in b], np.uint64)
    keys = np.repeat(np.arange(len(buckets)), [len(b) for b in buckets])
    want, first = [], 0
    for b in buckets:
        want += plain_groups([(first + i, p) for i, p in enumerate(b)], 4)
        first += len(b)
    want = {(int(prints[i]), int(prints[low])) for i, low in enumerate(want) if i != low}
    for dense, at_once in [(8192, 2_000_000), (8192, 500), (10, 2_000_000)]:
        monkeypatch.setattr(simhash, "DENSE_BUCKET", dense)
        monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", at_once)
        assert {(int(a), int(b)) for a, b in zip(*simhash.near_links(keys, prints, 4))} == want


def test_the_index_leaves_whole_runs_out():
    # 65,536 random fingerprints: a node of the lowest level settles about 13 bits, and few agree on 9 of them.
    prints = np.unique(np.random.default_rng(4).integers(0, 2 ** 64, 65_536, np.uint64))
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    prints = prints[np.argsort(rank)]
    looked_at = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            looked_at.append(np.size(at))
            return super().__getitem__(at)
    index = simhash.GrayIndex(prints)
    index.levels = [(pattern.view(Counted), settles) for pattern, settles in index.levels]
    query, found = index.search(prints[:50], 4)
    near = np.bitwise_count(prints[:50, None] ^ prints[None, :]) <= 4
    assert sorted(zip(query.tolist(), found.tolist())) == [tuple(p) for p in np.argwhere(near).tolist()]
    assert looked_at[-1] < 50 * len(prints) / 4


def test_groups_of_documents(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(7, base, 1), (3, base + " more", 1), (9, base.upper(), 1), (4, None, 1), (2, "", 1), (2, "", 1),
            (None, "alone here", 1), (5, "x" * 50_000, 1)]
    got = simhash.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id int"))
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got.collect()) == [
        (0, 0), (2, 2), (2, 2), (3, 3), (4, 2), (5, 5), (7, 3), (9, 3)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.group_near_duplicates(empty).count() == 0


def test_one_row_of_a_group_stays_where_doc_ids_repeat(spark):
    # Random words made for the test.
    rng = random.Random(9)
    a, b, c, d = (" ".join(str(rng.randrange(10 ** 6)) for _ in range(200)) for _ in range(4))
    rows = [(1, a), (1, a), (4, a), (None, b), (None, b), (None, c), (2, c), (1, d)]
    got = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted((r.text, r.doc_id or 0) for r in got.collect()) == sorted([(a, 1), (b, 0), (c, 2), (d, 1)])

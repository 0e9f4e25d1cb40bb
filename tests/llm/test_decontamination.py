import random

from tallyflow.llm.decontamination import ItemFinder, drop_contaminated, find_benchmark_items, least_edits, normal_form


def plain_least_edits(item, region):
    row = [0] * (len(region) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(region, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def words(rng, n):
    # Random syllables made for the test.
    return " ".join("".join(rng.choice(["th", "on", "er", "in", "ed", "a", "st", "re"]) for _ in range(rng.randrange(1, 5)))
                    for _ in range(n))


def edited(rng, text, n):
    text = list(text)
    for _ in range(n):
        i = rng.randrange(len(text))
        kind = rng.randrange(3)
        text[i:i + (kind != 0)] = [] if kind == 1 else [rng.choice("abcdefgh")]
    return "".join(text)


def test_edit_distance_to_a_substring():
    rng = random.Random(1)
    for _ in range(300):
        item, region = (bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, n))) for n in (20, 60))
        assert least_edits(item, region) == plain_least_edits(item, region)
    assert least_edits(b"abc", b"") == 3


def test_recall_and_precision_against_brute_force():
    rng = random.Random(2)
    items = [normal_form(words(rng, rng.randrange(8, 60))) for _ in range(60)]
    finder = ItemFinder(items)
    texts, planted = [], set()
    for i in range(300):
        item = rng.randrange(len(items))
        limit = finder.edits(item)
        passage = edited(rng, items[item].decode(), rng.choice([0, 0, 1, limit // 2, limit, 3 * limit]))
        texts.append(normal_form(f"{words(rng, rng.randrange(200))} {passage} {words(rng, rng.randrange(200))}"))
        if least_edits(items[item], texts[-1]) <= limit:
            planted.add((i, item))
    found = {(t, i): e for t, i, e in finder.find(texts)}
    assert len(planted & found.keys()) >= 0.95 * len(planted)
    assert all(e == least_edits(items[i], texts[t]) <= finder.edits(i) for (t, i), e in found.items())


def test_recall_of_edited_items_of_every_length():
    rng = random.Random(5)
    for size in range(10, 61):
        items = [normal_form(words(rng, 40))[:size].strip().ljust(size, b"e") for _ in range(8)]
        finder, planted, texts = ItemFinder(items), set(), []
        for i in range(80):
            item = i % len(items)
            passage = edited(rng, items[item].decode(), finder.edits(item))
            texts.append(normal_form(f"{words(rng, 20)} {passage} {words(rng, 20)}"))
            if least_edits(items[item], texts[-1]) <= finder.edits(item):
                planted.add((i, item))
        found = {(t, i) for t, i, _ in finder.find(texts)}
        assert len(planted & found) >= 0.9 * len(planted) > 60, size


def test_tables(spark):
    item = "The quick brown fox jumps over the lazy dog, twice a day."
    rows = [(1, f"Before.\n{item.upper()} After.", "x"), (2, "clean text", "x"), (3, None, "x"), (4, "", None),
            (None, item, None), (1, item, "again"), (5, "y " * 40_000 + item.replace("fox", "cat"), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(7, item, 1), (8, None, 1), (9, "short", 1)], "item_id long, text string, doc_id long")
    got = sorted((r.doc_id or 0, r.item_id, r.edits) for r in find_benchmark_items(docs, bench).collect())
    assert got == [(0, 7, 0), (1, 7, 0), (1, 7, 0), (5, 7, 3)]
    clean = docs.union(spark.createDataFrame([(1, "shares its doc_id", "x")], docs.schema))
    assert sorted(r.doc_id for r in drop_contaminated(clean, bench).collect()) == [1, 2, 3, 4]
    assert drop_contaminated(docs, bench.limit(0)).count() == len(rows)
    assert find_benchmark_items(docs.limit(0), bench).count() == 0


def test_short_items_are_found_as_whole_words():
    items = [normal_form(t) for t in ["Blue cow", "7", "été", "東京の首都は", "a rather short item", "", "of"]]
    texts = [normal_form(t) for t in ["The blue  COW.", "blue cows, 17 and 70", "répété; l'été", "日本の東京の首都はどこ", "(7)",
                                      "A rather short item", "", "often; roof; of"]]
    assert sorted(ItemFinder(items).find(texts)) == [(0, 0, 0), (2, 2, 0), (3, 3, 0), (4, 1, 0), (5, 4, 0), (7, 6, 0)]

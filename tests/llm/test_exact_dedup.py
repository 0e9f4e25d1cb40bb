import hashlib
import re

from tallyflow.llm.exact_dedup import drop_copies, mark_copies

SCHEMA = "doc_id long, text string, kept string"
ROWS = [(5, "a b\tc", "x"), (3, "abc", "x"), (4, "a  b c", "y"), (1, None, "z"), (2, " \n\x0b\x0c\r", "z"),
        (9, "only", None), (9, "only", None), (None, "abc", "n"), (7, "a bc", "q"), (8, "ab\x00c" * 3000, "q")]


def expected(rows):
    groups = {}
    for i, (doc_id, text, _) in enumerate(rows):
        key = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(key, []).append((-len(text or ""), doc_id is None, doc_id or 0, i, doc_id))
    out = []
    for key, members in groups.items():
        keep = min(members)
        for m in members:
            out.append((m[4], keep[4], len(members), hashlib.sha256(key.encode()).hexdigest()))
    return sorted(out, key=str), len(groups)


def test_groups_of_equal_texts(spark):
    got = mark_copies(spark.createDataFrame(ROWS, SCHEMA)).collect()
    rows, n_groups = expected(ROWS)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == rows
    assert sum(r.kept for r in got) == n_groups
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_an_index_remembers_earlier_batches(spark, tmp_path):
    index = str(tmp_path / "index")
    first = spark.createDataFrame([(10, "same text"), (11, "first only")], "doc_id long, text string")
    second = spark.createDataFrame([(1, "sametext"), (2, "new"), (3, "n e w")], "doc_id long, text string")
    assert {r.doc_id for r in drop_copies(first, index).collect()} == {10, 11}
    got = {r.doc_id: (r.keep_id, r.kept) for r in mark_copies(second, index).collect()}
    assert got == {1: (10, False), 2: (3, False), 3: (3, True)}


def test_a_named_batch_can_run_again(spark, tmp_path):
    index = str(tmp_path / "index")
    drop_copies(spark.createDataFrame([(1, "old")], "doc_id long, text string"), index, "monday").collect()
    docs = spark.createDataFrame([(2, "o l d"), (3, "new"), (4, "n ew"), (4, "n ew"), (5, "x")], "doc_id long, text string")
    drop_copies(docs.where("doc_id < 5"), index, "tuesday")         # stopped after its entries, before its output
    for _ in range(2):
        assert sorted(r.doc_id for r in drop_copies(docs, index, "tuesday").collect()) == [4, 5]
    assert drop_copies(docs, index, "wednesday").count() == 0


def test_empty_table_and_whole_rows(spark):
    assert mark_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    df = spark.createDataFrame(ROWS, SCHEMA)
    kept = drop_copies(df)
    assert kept.schema == df.schema and kept.count() == expected(ROWS)[1]

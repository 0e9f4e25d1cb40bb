from collections import defaultdict

from tallyflow.llm.boilerplate_lines import remove_shared_lines

SCHEMA = "doc_id long, text string, source string, line string"


def test_matches_exact_site_counts(spark):
    rows = [(i, f"own {i}\nshared by {i % 7}\n\n everywhere \ntail", f"s{i % (i % 7 + 3)}", "x") for i in range(400)]
    rows += [(1000, None, "s1", None), (1001, "", "s2", None), (1002, "tail\ntail", None, None),
             (1003, "tail\nrest", "s1", None), (1003, "other", "s1", None), (None, "tail\nrest2", "s1", None)]
    sites = defaultdict(set)
    for _, text, source, _ in rows:
        for line in (text or "").split("\n"):
            if source is not None and line.strip(" "):
                sites[line.strip(" ")].add(source)
    want = [(str(i), None if t is None else "\n".join(x for x in t.split("\n") if len(sites[x.strip(" ")]) < 6))
            for i, t, _, _ in rows]
    got = remove_shared_lines(spark.createDataFrame(rows, SCHEMA), min_sites=6)
    assert sorted(((str(r.doc_id), r.text) for r in got.collect()), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert remove_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_line_ends_and_tabs_do_not_set_lines_apart(spark):
    ends = ["", "\r", "\t", " \r"]
    rows = [(i, f"own {i}\r\n\r\n\tshared{ends[i % 4]}", f"s{i}", None) for i in range(12)]
    got = remove_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.text, r.n_removed) for r in got) == [(i, f"own {i}\r\n\r", 1) for i in range(12)]

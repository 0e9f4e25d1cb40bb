"""Array elements and differences by path, against plain walks over parsed documents."""

import json
import math

from tallyflow.functions import json_tree
from tallyflow.operators.json_paths import json_array_elements, json_changes

from .brute import reject, rows


def keep_first(pairs):
    return dict(reversed(pairs))


def first_value(text):
    try:
        start = len(text) - len(text.lstrip(" \t\n\r"))
        return True, json.JSONDecoder(object_pairs_hook=keep_first, parse_constant=reject).raw_decode(text, start)[0]
    except (ValueError, TypeError):
        return False, None


def deep(inner, levels):
    return "[" * levels + inner + "]" * levels


# Documents made up for the test.
ODD = ['{"a": [1, {"b": [[], [2.5, "x\\u00e9"]]}], "a": [9]}', '[null, true, 1e400, -0.0] trailing', '{"a/b": {"~": [[1]]}}',
       "[1, 2", "", None, '"text"', "[]", '{"a": {"b": {"c": {"d": {"e": {"f": [1, [2]], "g": "h"}}}}}}', '[1] // comment',
       '{"a": {"b": {"c": {"d": {"e": {"f": [1, [3, 4]], "G": "h"}}}}}}', deep("1", 1500), deep("2", 1500), deep("", 20000)]


def walk_arrays(value, path=""):
    items = value.items() if isinstance(value, dict) else enumerate(value) if isinstance(value, list) else ()
    for key, item in items:
        if isinstance(value, list):
            kind = json_tree.kind(item)
            yield (path, key, len(value), kind, item if kind == "string" else None,
                   float(item) if kind == "number" else None)
        yield from walk_arrays(item, f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}")


def walk_changes(a, b, path=""):
    if isinstance(a, list) and isinstance(b, list):
        a, b = dict(enumerate(a)), dict(enumerate(b))
    if isinstance(a, dict) and isinstance(b, dict):
        for key in {*a, *b}:
            at = f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}"
            if key in a and key in b:
                yield from walk_changes(a[key], b[key], at)
            else:
                yield (at, "removed", a[key], None) if key in a else (at, "added", None, b[key])
    elif json_tree.kind(a) != json_tree.kind(b) or (
            not math.isclose(a, b, rel_tol=2.220446049250313e-16, abs_tol=0) if json_tree.kind(a) == "number" else a != b):
        yield path, "changed", a, b


def plain(text):
    return None if text is None else json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def test_odd_documents(spark):
    df = spark.createDataFrame(list(enumerate(ODD)), "rec_id long, body string")
    rows = json_array_elements(df, "rec_id").collect()
    counts = {i: sum(r.rec_id == i for r in rows) for i in range(len(ODD))}
    assert counts == {0: 6, 1: 4, 2: 2, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0, 8: 3, 9: 1, 10: 4, 11: 1500, 12: 1500, 13: 19999}
    assert {(r.path, r.pos, r.text) for r in rows if r.text} == {("/a/1/b/1", 1, "xé")}
    assert [r.number for r in rows if r.rec_id == 1] == [None, None, math.inf, 0.0]


def test_changes_of_odd_documents(spark):
    schema = "rec_id long, body string"
    pairs = [(8, 10), (11, 12), (13, 13), (0, 2), (1, 3), (7, 6)]
    left = spark.createDataFrame([(i, ODD[a]) for i, (a, _) in enumerate(pairs)], schema)
    right = spark.createDataFrame([(i, ODD[b]) for i, (_, b) in enumerate(pairs)], schema)
    rows = {(r.rec_id, r.path[-12:], r.change, r.old_value, r.new_value) for r in json_changes(left, right, "rec_id").collect()}
    assert rows == {
        (0, "/c/d/e/f/1/0", "changed", "2", "3"), (0, "/c/d/e/f/1/1", "added", None, "4"),
        (0, "/a/b/c/d/e/g", "removed", '"h"', None), (0, "/a/b/c/d/e/G", "added", None, '"h"'),
        (1, "/0/0/0/0/0/0", "changed", "1", "2"), (3, "/a", "removed", '[1,{"b":[[],[2.5,"x\\u00e9"]]}]', None),
        (3, "/a~1b", "added", None, '{"~":[[1]]}'), (5, "", "changed", "[]", '"text"')}

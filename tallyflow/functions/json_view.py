"""Positional views of JSON documents, computed in Arrow-batched pandas UDFs.

Spark's JSON readers keep the last of repeated keys (or reject the document)
and the variant type sorts object keys, but the jobs here must honour the
first occurrence of a key in document order. These two helpers give Spark
exactly that information and nothing more; every rule built on it (key
matching, validation, slicing, patching, comparison) is a Spark expression.

``json_view(text)`` describes the first JSON value in ``text`` after leading
blanks (text after it is ignored):

- ``kind``: null, boolean, number, string, array, object, or invalid;
- ``end``: the 0-based code-point offset just after that value;
- ``entries``: for an object, its members in document order, repeats kept,
  each with the key, the value's JSON type, its number (as a double, and as a
  64-bit integer when it is whole and fits), its text (strings, and
  true/false for booleans), the code-point spans of the key and the value,
  and for an array value its elements' types and numbers (and, with
  ``spans=True``, each element's span).

``json_canonical(text)`` renders a document for structural comparison: keys
sorted, the first of repeated keys kept, numbers replaced by ``#`` in the
``skeleton`` and listed in ``nums`` in the same order.
"""

from __future__ import annotations

import decimal
import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.common import col_of
from tallyflow.functions.json_tree import first_wins, read_deep

ENTRY_TYPE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("key_start", T.IntegerType()),
    T.StructField("key_end", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("num", T.DoubleType()),
    T.StructField("whole", T.LongType()),
    T.StructField("str", T.StringType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("item_types", T.ArrayType(T.StringType())),
    T.StructField("item_nums", T.ArrayType(T.DoubleType())),
    T.StructField("item_starts", T.ArrayType(T.IntegerType())),
    T.StructField("item_ends", T.ArrayType(T.IntegerType())),
])
VIEW_TYPE = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("entries", T.ArrayType(ENTRY_TYPE)),
])
CANONICAL_TYPE = T.StructType([
    T.StructField("valid", T.BooleanType()),
    T.StructField("skeleton", T.StringType()),
    T.StructField("nums", T.ArrayType(T.DoubleType())),
])

_BLANKS = " \t\n\r"
_LONG_MIN, _LONG_MAX = -(2 ** 63), 2 ** 63 - 1


class _Object(list):
    """A JSON object as its list of (key, value) pairs, repeats kept."""


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


_DECODER = json.JSONDecoder(parse_float=decimal.Decimal, parse_constant=_reject_constant,
                            object_pairs_hook=_Object)
_scan_string = json.decoder.scanstring


class _Invalid(Exception):
    pass


def _skip(s: str, i: int) -> int:
    n = len(s)
    while i < n and s[i] in _BLANKS:
        i += 1
    return i


def _json_type(v) -> str:
    if v is None:
        return "null"
    if v is True or v is False:
        return "boolean"
    if isinstance(v, _Object):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    return "number"


def _as_double(v) -> float:
    try:
        return float(v)
    except OverflowError:
        return float("inf") if v > 0 else float("-inf")


def _as_long(v):
    try:
        if isinstance(v, decimal.Decimal):
            if not v.is_finite() or v != v.to_integral_value():
                return None
            v = int(v)
        return v if _LONG_MIN <= v <= _LONG_MAX else None
    except (decimal.DecimalException, OverflowError, ValueError):
        return None


def _clean_text(v: str) -> str:
    try:
        v.encode("utf-8")
        return v
    except UnicodeEncodeError:
        return v.encode("utf-8", "surrogatepass").decode("utf-8", "replace")


def _value(s: str, i: int, decoder: json.JSONDecoder = _DECODER):
    try:
        try:
            return decoder.scan_once(s, i)
        except RecursionError:
            return read_deep(s, i, decoder)
    except (StopIteration, ValueError) as exc:
        raise _Invalid() from exc


_TYPE_NAMES = {type(None): "null", bool: "boolean", int: "number", float: "number",
               decimal.Decimal: "number", str: "string", _Object: "object", list: "array"}
_FLOAT_DECODER = json.JSONDecoder(parse_constant=_reject_constant, object_pairs_hook=_Object)


def _array_spans(s: str, i: int):
    """Start and end offsets of the elements of the array at s[i] == '['."""
    starts, ends = [], []
    j = _skip(s, i + 1)
    if s[j:j + 1] == "]":
        return starts, ends, j + 1
    while True:
        _, end = _value(s, j)
        starts.append(j)
        ends.append(end)
        j = _skip(s, end)
        c = s[j:j + 1]
        if c == ",":
            j = _skip(s, j + 1)
        elif c == "]":
            return starts, ends, j + 1
        else:
            raise _Invalid()


def _array_entry(s: str, j: int, spans: bool) -> tuple[dict, int]:
    values, end = _value(s, j, _FLOAT_DECODER)
    types = [_TYPE_NAMES[type(v)] for v in values]
    nums = [_as_double(v) if t == "number" else None for v, t in zip(values, types)]
    starts = ends = None
    if spans:
        starts, ends, _ = _array_spans(s, j)
    return {"type": "array", "num": None, "whole": None, "str": None, "start": j, "end": end,
            "item_types": types, "item_nums": nums, "item_starts": starts, "item_ends": ends}, end


def _entry(key, key_start, key_end, s, j, spans):
    if s[j:j + 1] == "[":
        entry, end = _array_entry(s, j, spans)
        entry.update(key=key, key_start=key_start, key_end=key_end)
        return entry, end
    v, end = _value(s, j)
    t = _json_type(v)
    text = None
    if t == "string":
        text = _clean_text(v)
    elif t == "boolean":
        text = "true" if v else "false"
    return {"key": key, "key_start": key_start, "key_end": key_end, "type": t,
            "num": _as_double(v) if t == "number" else None,
            "whole": _as_long(v) if t == "number" else None,
            "str": text, "start": j, "end": end, "item_types": None, "item_nums": None,
            "item_starts": None, "item_ends": None}, end


def _object_entries(s: str, i: int, spans: bool):
    entries = []
    j = _skip(s, i + 1)
    if s[j:j + 1] == "}":
        return entries, j + 1
    while True:
        if s[j:j + 1] != '"':
            raise _Invalid()
        try:
            key, key_end = _scan_string(s, j + 1, True)
        except ValueError as exc:
            raise _Invalid() from exc
        k = _skip(s, key_end)
        if s[k:k + 1] != ":":
            raise _Invalid()
        entry, end = _entry(_clean_text(key), j, key_end, s, _skip(s, k + 1), spans)
        entries.append(entry)
        j = _skip(s, end)
        c = s[j:j + 1]
        if c == ",":
            j = _skip(s, j + 1)
        elif c == "}":
            return entries, j + 1
        else:
            raise _Invalid()


def view_of(text, spans: bool = False):
    """The view of one document as a dict (see the module docstring)."""
    if text is None:
        return {"kind": None, "end": None, "entries": None}
    i = _skip(text, 0)
    try:
        if text[i:i + 1] == "{":
            entries, end = _object_entries(text, i, spans)
            return {"kind": "object", "end": end, "entries": entries}
        v, end = _value(text, i)
        return {"kind": _json_type(v), "end": end, "entries": None}
    except _Invalid:
        return {"kind": "invalid", "end": None, "entries": None}


@F.pandas_udf(VIEW_TYPE)
def _view_udf(text: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([view_of(t) for t in text], columns=["kind", "end", "entries"])


@F.pandas_udf(VIEW_TYPE)
def _view_spans_udf(text: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([view_of(t, True) for t in text], columns=["kind", "end", "entries"])


# The helpers are deterministic, but marking them otherwise stops the optimizer
# from copying the call into a pushed-down filter, which would parse every
# document twice.
_view_once = _view_udf.asNondeterministic()
_view_spans_once = _view_spans_udf.asNondeterministic()


def json_view(c, spans: bool = False) -> Column:
    """The positional view of each document; ``spans`` adds array element spans."""
    return (_view_spans_once if spans else _view_once)(col_of(c))


_CANON_DECODER = json.JSONDecoder(parse_constant=_reject_constant, object_pairs_hook=first_wins)


def _skeleton(value, nums: list) -> str:
    """The document with sorted keys and ``#`` for each number, which go to ``nums`` in order."""
    out, todo = [], [value]
    while todo:
        v = todo.pop()
        if isinstance(v, bytes):                        # punctuation put aside below
            out.append(v.decode())
        elif isinstance(v, dict):
            todo.append(b"}")
            for i, k in enumerate(sorted(v, reverse=True), 1):
                todo += [v[k], (("," if i < len(v) else "") + json.dumps(k) + ":").encode()]
            out.append("{")
        elif isinstance(v, list):
            todo.append(b"]")
            for i, x in enumerate(reversed(v), 1):
                todo += [x, b"," if i < len(v) else b""]
            out.append("[")
        elif v is None or isinstance(v, (bool, str)):
            out.append(json.dumps(v))
        else:
            nums.append(_as_double(v))
            out.append("#")
    return "".join(out)


def canonical_of(text):
    """(valid, skeleton, nums) of one document, however deep."""
    if text is None:
        return {"valid": False, "skeleton": None, "nums": None}
    try:
        value, _ = _value(text, _skip(text, 0), _CANON_DECODER)
    except _Invalid:
        return {"valid": False, "skeleton": None, "nums": None}
    nums: list = []
    return {"valid": True, "skeleton": _skeleton(value, nums), "nums": nums}


@F.pandas_udf(CANONICAL_TYPE)
def _canonical_udf(text: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([canonical_of(t) for t in text], columns=["valid", "skeleton", "nums"])


_canonical_once = _canonical_udf.asNondeterministic()


def json_canonical(c) -> Column:
    return _canonical_once(col_of(c))

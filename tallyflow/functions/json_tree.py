"""JSON documents as trees of Python values, of any depth.

For the few documents that Spark's variant type cannot hold faithfully:
repeated keys (the first counts), text after the value, numbers beyond double
range, and nesting deeper than Spark's parser follows. Everything here loops
over stacks of its own, since recursion would end at some depth.
"""

from __future__ import annotations

import decimal
import json
from collections.abc import Callable, Iterator

BLANKS = " \t\n\r"
CLOSING = {"{": "}", "[": "]"}


def skip_blanks(text: str, at: int) -> int:
    while at < len(text) and text[at] in BLANKS:
        at += 1
    return at


def _read_key(text: str, at: int, keys: list[str]) -> int:
    if text[at:at + 1] != '"':
        raise ValueError("a key must be a string")
    key, at = json.decoder.scanstring(text, at + 1)
    at = skip_blanks(text, at)
    if text[at:at + 1] != ":":
        raise ValueError("a key needs a colon")
    keys.append(key)
    return at + 1


def read_deep(text: str, at: int, decoder: json.JSONDecoder) -> tuple[object, int]:
    """The value at ``at`` and the offset after it, as ``decoder`` reads them but without its limit of depth."""
    containers: list[tuple[str, list[str], list]] = []
    while True:
        at = skip_blanks(text, at)
        opening = text[at:at + 1]
        if opening in CLOSING:
            containers.append((opening, [], []))
            at = skip_blanks(text, at + 1)
            if text[at:at + 1] != CLOSING[opening]:
                at = _read_key(text, at, containers[-1][1]) if opening == "{" else at
                continue
        else:
            try:
                value, at = decoder.scan_once(text, at)
            except StopIteration as e:
                raise ValueError("no value") from e
            if not containers:
                return value, at
            containers[-1][2].append(value)
        while True:                                     # after a value: close containers or go on to the next
            at = skip_blanks(text, at)
            opening, keys, values = containers[-1]
            if text[at:at + 1] == CLOSING[opening]:
                value, at = decoder.object_pairs_hook(list(zip(keys, values))) if opening == "{" else values, at + 1
                containers.pop()
                if not containers:
                    return value, at
                containers[-1][2].append(value)
            elif text[at:at + 1] == ",":
                at = skip_blanks(text, at + 1)
                at = _read_key(text, at, keys) if opening == "{" else at
                break
            else:
                raise ValueError("a comma or a closing bracket is missing")


def first_wins(pairs: list[tuple[str, object]]) -> dict:
    found: dict = {}
    for key, value in pairs:
        found.setdefault(key, value)
    return found


def _no_constant(name: str) -> None:
    raise ValueError(f"not JSON: {name}")


_DECODER = json.JSONDecoder(parse_float=decimal.Decimal, parse_constant=_no_constant, object_pairs_hook=first_wins)


def parse(text: str | None) -> tuple[bool, object]:
    """Whether ``text`` starts with a JSON value, and the value. Text after it is ignored."""
    if text is None:
        return False, None
    start = skip_blanks(text, 0)
    try:
        try:
            return True, _DECODER.raw_decode(text, start)[0]
        except RecursionError:
            return True, read_deep(text, start, _DECODER)[0]
    except ValueError:
        return False, None


def kind(value: object) -> str:
    if value is None:
        return "null"
    return {bool: "boolean", str: "string", list: "array", dict: "object"}.get(type(value), "number")


def as_double(value: int | decimal.Decimal) -> float:
    try:
        return float(value)
    except OverflowError:
        return float("inf") if value > 0 else float("-inf")


def render(value: object, number: Callable[[object], str] = str) -> str:
    """JSON text with sorted keys; ``number`` writes the numbers."""
    out, todo = [], [value]
    while todo:
        v = todo.pop()
        if isinstance(v, bytes):                        # punctuation put aside below
            out.append(v.decode())
        elif isinstance(v, dict):
            out.append("{")
            todo.append(b"}")
            for i, key in enumerate(sorted(v, reverse=True)):
                todo += [b"," if i else b"", v[key], json.dumps(key).encode() + b":"]
        elif isinstance(v, list):
            out.append("[")
            todo.append(b"]")
            for i, item in enumerate(reversed(v)):
                todo += [b"," if i else b"", item]
        else:
            out.append(json.dumps(v) if v is None or isinstance(v, (bool, str)) else number(v))
    return "".join(out)


def step(path: str, key: str | int) -> str:
    """The JSON Pointer of a member or element."""
    return f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}"


def array_elements(value: object, path: str = "") -> Iterator[dict]:
    """Every element of every array in a value, with the array's pointer, the element's position and its content."""
    todo = [(path, value)]
    while todo:
        path, v = todo.pop()
        for key, item in v.items() if isinstance(v, dict) else enumerate(v) if isinstance(v, list) else ():
            if isinstance(v, list):
                what = kind(item)
                yield {"path": path, "pos": key, "size": len(v), "item_type": what,
                       "text": item if what == "string" else None, "number": as_double(item) if what == "number" else None}
            if isinstance(item, (dict, list)):
                todo.append((step(path, key), item))


def changes(old: object, new: object, same_number: Callable[[float, float], bool], path: str = "") -> Iterator[dict]:
    """Every value that was added, removed or changed between two values."""
    todo = [(path, old, new)]
    while todo:
        path, a, b = todo.pop()
        if isinstance(a, list) and isinstance(b, list):
            a, b = dict(enumerate(a)), dict(enumerate(b))
        if isinstance(a, dict) and isinstance(b, dict):
            for key in a.keys() | b.keys():
                if key in a and key in b:
                    todo.append((step(path, key), a[key], b[key]))
                else:
                    yield {"path": step(path, key), "change": "removed" if key in a else "added",
                           "old_value": render(a[key]) if key in a else None,
                           "new_value": render(b[key]) if key in b else None}
        elif kind(a) != kind(b) or not (same_number(as_double(a), as_double(b)) if kind(a) == "number" else a == b):
            yield {"path": path, "change": "changed", "old_value": render(a), "new_value": render(b)}


def members(text: str) -> Iterator[tuple[str, int, int, object]]:
    """Each member of the object that ``text`` holds: key, start and end of the value, and the value."""
    at = skip_blanks(text, skip_blanks(text, 0) + 1)
    while text[at:at + 1] != "}":
        keys: list[str] = []
        start = skip_blanks(text, _read_key(text, at, keys))
        value, end = _DECODER.raw_decode(text, start)
        yield keys[0], start, end, value
        at = skip_blanks(text, end)
        if text[at:at + 1] == ",":
            at = skip_blanks(text, at + 1)

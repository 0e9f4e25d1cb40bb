import datetime as dt
import json
import math
from collections import Counter


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_set(df):
    return {tuple(norm(x) for x in r) for r in df.collect()}


def as_counter(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def norm_set(rows):
    return {tuple(norm(x) for x in r) for r in rows}


def plain_json(text):
    """Parse JSON with the first of repeated keys and numbers as floats."""
    def pairs(ps):
        d = {}
        for k, v in ps:
            d.setdefault(k, v)
        return d
    return json.loads(text, object_pairs_hook=pairs, parse_int=float, parse_float=float)

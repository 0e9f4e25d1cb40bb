"""Unpack a JSON message whose vector is too large for one row.

The message arrives in numbered fragments, cut anywhere. Whether a bracket or
comma counts depends on the text before it, so the fragments are read in three
steps, in each of them independently:

1. what a fragment does to the state of the text (inside a string, depth), for
   every state it may start in; a scan over these few numbers gives each its
   true state;
2. the text outside of arrays, and the number of commas between elements;
3. the elements, those cut by a border being joined from their pieces.
"""

from __future__ import annotations

import bisect
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.common import positive_zero
from tallyflow.functions.json_tree import members
from tallyflow.session import stored

#: Start states: outside strings, inside one, and inside one after a backslash.
OUTSIDE, INSIDE, ESCAPED = range(3)


def _marks(content: bytes, state: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The bytes outside strings (others are 0), how deep each byte lies, and the state at the end.

    Depth starts at 0; a bracket lies as deep as what is around it.
    """
    text = np.frombuffer(content, np.uint8)
    at = np.arange(len(text))
    last_other = np.maximum.accumulate(np.where(text != ord("\\"), at, -1 - (state == ESCAPED)))
    odd = (at - last_other) % 2 == 1                     # an odd run of backslashes ends here
    quotes = (text == ord('"')) & ~np.r_[state == ESCAPED, odd[:-1]]
    inside = (np.cumsum(quotes) + (state != OUTSIDE)) % 2 == 1
    text = np.where(inside | quotes, 0, text)
    opening, closing = np.isin(text, list(b"[{")), np.isin(text, list(b"]}"))
    depth = np.cumsum(opening.astype(np.int64) - closing) - opening
    return text, depth, OUTSIDE if not inside[-1] else ESCAPED if odd[-1] else INSIDE


def _effects(content: bytes) -> list[dict]:
    """For each start state, the state at the end and the change of depth."""
    found = [_marks(content, state) for state in (OUTSIDE, INSIDE, ESCAPED)]
    return [{"state": end, "deeper": int(depth[-1] + (text[-1] in b"[{"))} for text, depth, end in found]


def _starts(fragments: list) -> list[dict]:
    """The true state and depth at the start of each fragment, from the effects of all in order."""
    state, depth, out = OUTSIDE, 0, []
    for row in fragments:
        out.append({"fragment": row["fragment"], "state": state, "depth": depth})
        effect = row["effects"][state]
        state, depth = effect["state"], depth + effect["deeper"]
    return out


def _outline(content: bytes, state: int, depth: int) -> dict:
    """The number of commas at depth 2, and each run of bytes above that depth with the commas before it."""
    text, deep, _ = _marks(content, state)
    outer = deep + depth < 2
    commas = np.r_[0, np.cumsum((text == ord(",")) & (deep + depth == 2))]
    runs = np.flatnonzero(np.diff(np.r_[False, outer, False].astype(np.int8))).reshape(-1, 2)
    return {"commas": int(commas[-1]),
            "runs": [{"at": int(a), "commas": int(commas[a]), "text": content[a:b].decode("latin-1")} for a, b in runs]}


def _layout(fragments: list, vector: str, length: str) -> dict:
    """Where the vector lies, what the message says of its length, and the commas before each fragment."""
    text, before, runs, firsts = "", 0, [], []
    for row in fragments:
        firsts.append({"fragment": row["fragment"], "commas": before})
        for run in row["outline"]["runs"]:
            runs.append((len(text), row["fragment"], run["at"], before + run["commas"]))
            text += run["text"]
        before += row["outline"]["commas"]

    def place(offset: int) -> dict:
        start, fragment, at, commas = runs[bisect.bisect(runs, (offset + 1,)) - 1]
        return {"fragment": fragment, "at": at + offset - start, "commas": commas}

    found = {key.encode("latin-1").decode(): (start, end, value) for key, start, end, value in reversed([*members(text)])}
    start, end, _ = found[vector]
    return {"start": place(start), "stop": place(end - 1), "told": found[length][2], "firsts": firsts}


def _borders(content: bytes, state: int, depth: int, first: int, last: int) -> np.ndarray:
    """Where the commas between elements are, from byte ``first`` up to ``last``."""
    text, deep, _ = _marks(content, state)
    commas = np.flatnonzero((text == ord(",")) & (deep + depth == 2))
    return commas[(commas >= first) & (commas < last)]


def _ends(content: bytes, state: int, depth: int, first: int, last: int) -> dict:
    """The pieces of elements at both ends of a fragment, and the number of whole elements between them."""
    commas = _borders(content, state, depth, first, last)
    if not len(commas):
        return {"head": content[first:last].decode("latin-1"), "whole": 0, "tail": None}
    return {"head": content[first:commas[0]].decode("latin-1"), "whole": len(commas) - 1,
            "tail": content[commas[-1] + 1:last].decode("latin-1")}


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """idx and value of the elements that lie whole in a fragment; only one fragment's are held at a time."""
    for batch in batches:
        for row in zip(*batch.columns):
            idx, content, *where = (x.as_py() for x in row)
            commas = _borders(content, *where)
            if len(commas) > 1:
                whole = json.loads(b"[" + content[commas[0] + 1:commas[-1]] + b"]")
                values = pa.array([float(x) if type(x) in (int, float) else None for x in whole], pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(whole)) + idx + 1), values], ["idx", "value"])


def unpack_huge_vector(fragments: DataFrame, vector: str = "vetor", length: str = "tamanho") -> DataFrame:
    """One row per element of the array ``vector`` in a JSON object that arrives in fragments.

    fragments: fragment (long, their order) and content (bytes). Returns idx
    (from 0) and value: a float32, null for an element that is no number. A
    task holds a batch of fragments and the elements of one. One row holds a
    few numbers per fragment and the text outside of arrays. Raises ValueError
    if the array does not have ``length`` elements.
    """
    def call(function, returns: str, *columns: str) -> Column:
        return F.udf(function, returns, useArrow=True)(*columns)

    def of_fragment(function, returns: str, *columns: str) -> Column:
        # Spark sends 100 rows at a time here; an Arrow batch holds far more fragments.
        return F.udf(function, returns, useArrow=False)(*columns)

    def in_order(df: DataFrame, column: str) -> DataFrame:
        return df.agg(F.sort_array(F.collect_list(F.struct("fragment", column))).alias("fragments"))

    parts = fragments.select("fragment", "content").where(F.octet_length("content") > 0)
    effects = parts.select("fragment", of_fragment(_effects, "array<struct<state int, deeper long>>", "content").alias("effects"))
    starts = in_order(effects, "effects").select(F.inline(call(
        _starts, "array<struct<fragment long, state int, depth long>>", "fragments")))
    known = parts.join(stored(starts, "fragment-states"), "fragment")
    outlines = known.select("fragment", of_fragment(
        _outline, "struct<commas long, runs array<struct<at long, commas long, text string>>>",
        "content", "state", "depth").alias("outline"))
    place = "struct<fragment long, at long, commas long>"
    layout = stored(in_order(outlines, "outline").select(call(
        lambda rows: _layout(rows, vector, length),
        f"struct<start {place}, stop {place}, told long, firsts array<struct<fragment long, commas long>>>",
        "fragments").alias("found")), "message-layout")

    found = layout.select("found.start", "found.stop", "found.told").first()
    start, stop = found.start, found.stop
    if found.told != stop.commas - start.commas + 1 and (found.told or stop.commas > start.commas):
        raise ValueError(f"{vector} has {stop.commas - start.commas + 1} elements, but {length} says {found.told}")

    within = known.where(F.col("fragment").between(start.fragment, stop.fragment)).join(
        layout.select(F.inline("found.firsts")), "fragment")
    first = F.when(F.col("fragment") == start.fragment, start.at + 1).otherwise(0)
    last = F.when(F.col("fragment") == stop.fragment, stop.at).otherwise(F.octet_length("content"))
    # Commas of arrays before this one, in the first fragment, come before its start.
    idx = F.greatest(F.col("commas") - start.commas, F.lit(0))
    read = within.select("fragment", idx.alias("idx"), "content", "state", "depth", first.alias("first"), last.alias("last"))
    whole = read.drop("fragment").mapInArrow(_elements, "idx long, value double")
    cuts = read.select("fragment", "idx", of_fragment(_ends, "struct<head string, whole long, tail string>",
                                                      "content", "state", "depth", "first", "last").alias("read"))
    ends = cuts.select("fragment", "idx", F.col("read.head").alias("text")).unionByName(cuts.where("read.tail IS NOT NULL").select(
        "fragment", (F.col("idx") + F.col("read.whole") + 1).alias("idx"), F.col("read.tail").alias("text")))
    text = F.trim(F.array_join(F.sort_array(F.collect_list(F.struct("fragment", "text")))["text"], ""))
    cut = ends.groupBy("idx").agg(text.alias("text")).where("text <> ''").select("idx", F.col("text").try_cast("double").alias("value"))
    return whole.unionByName(cut).select("idx", positive_zero(F.col("value").cast("float")).alias("value"))

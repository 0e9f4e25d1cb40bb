"""Walk JSON documents by path: every array element, and every difference.

Documents are walked as Spark variants, one ``explode`` per level of nesting
and no shuffle. What is nested deeper than LEVELS, and documents that a
variant cannot hold faithfully, go through ``functions.json_tree``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions import json_tree

LEVELS = 5
DBL_EPSILON = 2.220446049250313e-16
ELEMENT = "path string, pos int, size int, item_type string, text string, number double"
CHANGE = "path string, change string, old_value string, new_value string"


def _parsed(body: Column) -> Column:
    """The body as a variant; null where only ``json_tree`` reads it rightly.

    A number beyond double range would become the text Infinity.
    """
    value = F.try_parse_json(body)
    return F.when(~F.to_json(value).contains("Infinity"), value)


def _member_path(path: Column, key: Column) -> Column:
    return F.concat(path, F.lit("/"), F.replace(F.replace(key, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")))


def _kind(text: Column) -> Column:
    """Type of a value from the first character of its JSON text."""
    first = F.substring(text, 1, 1)
    return (F.when(first == "{", "object").when(first == "[", "array").when(first == '"', "string")
            .when(first == "n", "null").when(first.isin("t", "f"), "boolean").otherwise("number"))


def _members(value: Column) -> Column:
    return F.map_entries(value.try_cast("map<string,variant>"))


def json_array_elements(df: DataFrame, key: str, body: str = "body") -> DataFrame:
    """One row per element of every array, at any path and depth.

    Returns ``key``, path (JSON Pointer of the array), pos, size, item_type,
    text (strings) and number. Null and invalid bodies and empty arrays give
    no rows. Of repeated keys the first counts; text after the value is ignored.
    """
    def node(at: Column, array: Column, pos: Column, size: Column, value: Column, inner: bool) -> Column:
        return F.struct(at.alias("at"), array.alias("array"), pos.cast("int").alias("pos"), size.cast("int").alias("size"),
                        value.alias("value"), F.lit(inner).alias("inner"))

    def children(n: Column) -> Column:
        none, kind = F.lit(None), _kind(F.to_json(n["value"]))
        items = n["value"].try_cast("array<variant>")
        in_array = F.transform(items, lambda v, i: node(F.concat(n["at"], F.lit("/"), i.cast("string")), n["at"], i,
                                                        F.size(items), v, True))
        in_object = F.transform(_members(n["value"]), lambda e: node(
            _member_path(n["at"], e["key"]), none.cast("string"), none, none, e["value"], True))
        return F.when(n["inner"] & (kind == "array"), in_array).when(n["inner"] & (kind == "object"), in_object)

    parsed = df.select(key, F.col(body).alias("_body"), _parsed(F.col(body)).alias("_value"))
    top = F.lit(None)
    nodes = parsed.where("_value IS NOT NULL").select(
        key, node(F.lit(""), top.cast("string"), top, top, F.col("_value"), True).alias("n"))
    for _ in range(LEVELS):
        walked = F.array(F.col("n").withField("inner", F.lit(False)))
        nodes = nodes.select(key, F.explode(F.coalesce(F.concat(walked, children(F.col("n"))), F.array("n"))).alias("n"))
    text = F.to_json("n.value")
    found = nodes.where("n.array IS NOT NULL").select(
        key, F.col("n.array").alias("path"), "n.pos", "n.size", _kind(text).alias("item_type"),
        F.when(_kind(text) == "string", F.try_variant_get("n.value", "$", "string")).alias("text"),
        F.when(_kind(text) == "number", F.try_variant_get("n.value", "$", "double")).alias("number"))

    @F.pandas_udf(f"array<struct<{ELEMENT}>>")
    def elements(paths: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([list(json_tree.array_elements(json_tree.parse(t)[1], p)) for p, t in zip(paths, texts)])

    deeper = nodes.where(F.col("n.inner") & _kind(text).isin("array", "object")).select(
        key, F.col("n.at").alias("_at"), text.alias("_text"))
    odd = parsed.where("_value IS NULL AND _body IS NOT NULL").select(key, F.lit("").alias("_at"), F.col("_body").alias("_text"))
    return found.unionByName(deeper.unionByName(odd).select(key, F.inline(elements("_at", "_text"))))


def same_number(a: Column | float, b: Column | float) -> Column | bool:
    """Equal up to the rounding of one double."""
    if isinstance(a, Column):
        return (a == b) | (F.abs(a - b) <= DBL_EPSILON * F.greatest(F.abs(a), F.abs(b)))
    return a == b or abs(a - b) < float("inf") and abs(a - b) <= DBL_EPSILON * max(abs(a), abs(b))


def json_changes(left: DataFrame, right: DataFrame, on: str, body: str = "body") -> DataFrame:
    """Every value that differs between two versions of each document.

    Compares documents that both sides have and whose bodies are valid JSON:
    objects key by key, arrays position by position, numbers up to the
    rounding of a double. Returns ``on``, path (JSON Pointer), change (added,
    removed or changed), old_value and new_value as JSON text. Of repeated
    keys the first counts; text after the value is ignored.
    """
    joined = left.select(on, F.col(body).alias("_old")).join(right.select(on, F.col(body).alias("_new")), on)
    joined = joined.where("_old IS NOT NULL AND _new IS NOT NULL AND _old <> _new").select(
        on, "_old", "_new", _parsed(F.col("_old")).alias("_a"), _parsed(F.col("_new")).alias("_b"))
    known = F.col("_a").isNotNull() & F.col("_b").isNotNull()

    def pair(path: Column, a: Column, b: Column) -> Column:
        return F.struct(path.alias("path"), a.alias("a"), b.alias("b"))

    def both(kind: str) -> Column:
        return (_kind(F.to_json("p.a")) == kind) & (_kind(F.to_json("p.b")) == kind)

    pairs = joined.where(known).select(on, pair(F.lit(""), F.col("_a"), F.col("_b")).alias("p"))
    for _ in range(LEVELS):
        a, b = (F.col(c).try_cast("map<string,variant>") for c in ("p.a", "p.b"))
        keys = F.array_union(F.map_keys(a), F.map_keys(b))
        in_object = F.transform(keys, lambda k: pair(_member_path(F.col("p.path"), k), F.try_element_at(a, k), F.try_element_at(b, k)))
        old, new = (F.col(c).try_cast("array<variant>") for c in ("p.a", "p.b"))
        in_array = F.transform(F.zip_with(old, new, lambda x, y: F.struct(x.alias("a"), y.alias("b"))), lambda e, i: pair(
            F.concat("p.path", F.lit("/"), i.cast("string")), e["a"], e["b"]))
        inner = F.when(both("object"), in_object).when(both("array"), in_array).otherwise(F.array("p"))
        pairs = pairs.select(on, F.explode(F.filter(
            inner, lambda e: ~F.to_json(e["a"]).eqNullSafe(F.to_json(e["b"])))).alias("p"))
    nested = both("object") | both("array")
    numbers = both("number") & same_number(*(F.try_variant_get(c, "$", "double") for c in ("p.a", "p.b")))
    found = pairs.where(~F.coalesce(nested | numbers, F.lit(False))).select(
        on, "p.path", F.when(F.col("p.a").isNull(), "added").when(F.col("p.b").isNull(), "removed")
        .otherwise("changed").alias("change"), F.to_json("p.a").alias("old_value"), F.to_json("p.b").alias("new_value"))

    @F.pandas_udf(f"array<struct<{CHANGE}>>")
    def compared(paths: pd.Series, olds: pd.Series, news: pd.Series) -> pd.Series:
        out = []
        for path, *texts in zip(paths, olds, news):
            (valid, old), (also, new) = map(json_tree.parse, texts)
            out.append(list(json_tree.changes(old, new, same_number, path)) if valid and also else [])
        return pd.Series(out)

    deeper = pairs.where(nested).select(on, F.col("p.path").alias("_at"), F.to_json("p.a").alias("_x"), F.to_json("p.b").alias("_y"))
    odd = joined.where(~known).select(on, F.lit("").alias("_at"), F.col("_old").alias("_x"), F.col("_new").alias("_y"))
    return found.unionByName(deeper.unionByName(odd).select(on, F.inline(compared("_at", "_x", "_y"))))

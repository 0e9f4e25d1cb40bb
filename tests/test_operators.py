"""Operators on small hand-built inputs, including awkward rows."""

import datetime as dt
import json
import math
import struct
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyflow.functions.frames import _decode_le_float32, decode_float32_le, frame_error
from tallyflow.functions.numbers import has_number, parse_number
from tallyflow.operators import extremes as ex
from tallyflow.operators import words as w
from tallyflow.operators.ranking import top_n_per_group
from tallyflow.operators.routing import route

NAN = float("nan")


def test_generate_vector_and_extremes(spark):
    v = ex.generate_vector(spark, 10)
    assert [r.value for r in v.orderBy("idx").collect()] == [5, 4, 3, 2, 1, 0, 1, 2, 3, 4]
    big = ex.extremes(ex.generate_vector(spark, 10_000, 4), "value").first()
    assert (big.min_value, big.max_value) == (0.0, 5000.0)
    assert ex.generate_vector(spark, 10_000).agg(F.sum("value")).first()[0] == 25_000_000


def test_report_line(spark):
    r = ex.extremes(ex.generate_vector(spark, 10), "value").select(
        ex.report_line("min_value", "max_value").alias("line")).first()
    assert r.line == "Menor 0.000000\tMaior 5.000000"


def test_shard_extremes_long(spark):
    got = {tuple(r) for r in ex.shard_extremes_long(ex.generate_vector(spark, 10), "value", "idx", 2).collect()}
    assert got == {(0, 5, 1.0, 5.0), (1, 5, 0.0, 4.0), (None, 10, 0.0, 5.0)}


def test_shard_rows_on_arrays(spark):
    df = spark.createDataFrame([(1, [5.0, NAN, -0.0, 2.0, 7.0])], "id long, v array<float>")
    got = {tuple(r) for r in df.select(F.inline(ex.shard_rows("v", 2))).collect()}
    assert got == {(0, 3, 0.0, 7.0), (1, 1, 2.0, 2.0), (None, 4, 0.0, 7.0)}


STREAM = [("v10", [5, 4, 3, 2, 1, 0, 1, 2, 3, 4]), ("ties", [3, 7, 7, -2, 5, -2, 9]),
          ("positive", [3, 1, 2]), ("negative", [-3, -1, -2]), ("gaps", [1, NAN, None, 2])]


@pytest.fixture
def value_stream(spark):
    rows = [(k, i, None if x is None else float(x)) for k, xs in STREAM for i, x in enumerate(xs)]
    return spark.createDataFrame(rows, "key string, seq long, value float")


def test_extremes_with_and_without_seed(spark, value_stream):
    plain = {r.key: (r.min_value, r.max_value) for r in ex.extremes(value_stream, "value", ["key"]).collect()}
    seeded = {r.key: (r.min_value, r.max_value)
              for r in ex.extremes(value_stream, "value", ["key"], seed=0.0).collect()}
    assert plain == {"v10": (0, 5), "ties": (-2, 9), "positive": (1, 3), "negative": (-3, -1), "gaps": (1, 2)}
    assert seeded == {"v10": (0, 5), "ties": (-2, 9), "positive": (0, 3), "negative": (-3, 0), "gaps": (0, 2)}


def test_extremes_of_empty_input(spark):
    empty = spark.createDataFrame([], "value float")
    assert tuple(ex.extremes(empty, "value").first()) == (None, None)
    assert tuple(ex.extremes(empty, "value", seed=0.0).first()) == (0.0, 0.0)


@pytest.mark.parametrize("block", [2, 1 << 16])
def test_record_values(spark, value_stream, block):
    got = {}
    for r in ex.record_values(value_stream.where(F.col("value").isNotNull() & ~F.isnan("value")),
                              "value", "seq", ["key"], block=block).collect():
        got.setdefault(r.key, []).append(r.seq)
    assert {k: sorted(v) for k, v in got.items()} == {
        "v10": [0, 1, 2, 3, 4, 5], "ties": [0, 1, 2, 3, 5, 6], "positive": [0, 1],
        "negative": [0, 1], "gaps": [0, 3]}


def test_record_values_with_seed(spark, value_stream):
    clean = value_stream.where(F.col("value").isNotNull() & ~F.isnan("value"))
    got = {}
    for r in ex.record_values(clean, "value", "seq", ["key"], seed=0.0).collect():
        got.setdefault(r.key, []).append(r.seq)
    assert {k: sorted(v) for k, v in got.items()} == {
        "v10": [0, 5], "ties": [0, 1, 2, 3, 5, 6], "positive": [0], "negative": [0], "gaps": [0, 3]}


def test_running_extremes_without_key(spark):
    v = ex.generate_vector(spark, 10)
    run = ex.running_extremes(v, "value", "idx", block=3).orderBy("idx").collect()
    assert [(r.run_min, r.run_max) for r in run][-1] == (0.0, 5.0)
    assert [r.run_min for r in run] == [5, 4, 3, 2, 1, 0, 0, 0, 0, 0]


def test_settled_at(spark, value_stream):
    got = {r.key: r.settled_at for r in ex.settled_at(value_stream, "value", "seq", ["key"]).collect()}
    assert got == {"v10": 5, "ties": 6, "positive": 1, "negative": 1, "gaps": 3}


def test_verify_extremes(spark, value_stream):
    true = ex.extremes(value_stream, "value", ["key"])
    served = ex.extremes(value_stream, "value", ["key"], seed=0.0)
    got = {r.key: (r.min_ok, r.max_ok) for r in ex.verify_extremes(served, true, ["key"]).collect()}
    assert got["positive"] == (False, True)
    assert got["gaps"] == (False, True)
    assert got["negative"] == (True, False)
    assert got["v10"] == (True, True)


def test_vector_extremes(spark):
    df = spark.createDataFrame([(0, [3.0, 1.0, 2.0]), (1, [-4.0, 2.0]), (2, []), (3, [9.0])],
                               "msg_id long, v array<float>")
    per_msg = {r.msg_id: (r.min_value, r.max_value)
               for r in ex.vector_extremes(df, "v", ["msg_id"]).collect()}
    assert per_msg == {0: (1, 3), 1: (-4, 2), 2: (None, None), 3: (9, 9)}
    overall = ex.vector_extremes(df, "v", seed=0.0).first()
    assert (overall.min_value, overall.max_value) == (-4, 9)


# Made-up message bodies for the test, many of them deliberately broken.
BODIES = [
    ('{"vetor":[2,1,0,1],"tamanho":4}', None, [2, 1, 0, 1]),
    ('{"vetor":[1,-2,99],"tamanho":2}', None, [1, -2]),
    ('{"VETOR":[7],"Tamanho":1}', None, [7]),
    ('{"vetor":[1,2],"tamanho":1,"tamanho":2}', None, [1]),
    ('{"vetor":[1,2],"tamanho":1.9}', None, [1]),
    ('{"vetor":[1],"tamanho":1}xx', None, [1]),
    ('﻿{"vetor":[3],"tamanho":1}', None, [3]),
    ('{"vetor":[],"tamanho":0}', None, []),
    ('{"vetor":[4,"12",null,true],"tamanho":4}', None, [4, None, None, None]),
    ('{"vetor":[1],"tamanho":-0.5}', None, []),
    ('{"vetor":[1],"tamanho":-1}', "bad_length", None),
    ('{"vetor":[1],"tamanho":3}', "bad_length", None),
    ('{"vetor":[1],"tamanho":1e400}', "bad_length", None),
    ('{"vetor":[1]}', "missing_field", None),
    ('{"vetor":[1],"tamanho":"1"}', "missing_field", None),
    ('{"vetor":{"a":1},"tamanho":1}', "missing_field", None),
    ('[1,2]', "malformed", None),
    ('oops', "malformed", None),
    ('{"vetor":[1,2],"tamanho":2', "malformed", None),
    ('{"vetor":[NaN],"tamanho":1}', "malformed", None),
]


# Made-up text lines for the test, with doubled, trailing and empty pieces.
LINES = [(dt.datetime(2024, 1, 1, 0, 0, 1), "Spark spark stream"),
         (dt.datetime(2024, 1, 1, 0, 0, 9), "python  Parallel "),
         (dt.datetime(2024, 1, 1, 0, 0, 10), ""),
         (dt.datetime(2024, 1, 1, 0, 0, 15), "replication reduce, ação"),
         (dt.datetime(2024, 1, 1, 0, 0, 16), None)]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(LINES, "ts timestamp, line string")


def test_word_counts(spark, lines):
    exact = w.word_counts(w.tokenize(lines))
    assert exact.count() == 9
    folded = {r.word: r["count"] for r in w.word_counts(w.folded_words(lines)).collect()}
    assert folded == {"": 3, "spark": 2, "stream": 1, "python": 1, "parallel": 1,
                      "replication": 1, "reduce,": 1, "ação": 1}
    doubled = {r.word: r["count"] for r in w.word_counts(w.folded_words(w.merge_sources(lines, lines))).collect()}
    assert doubled == {k: 2 * v for k, v in folded.items()}


def test_word_counters(spark, lines):
    r = w.word_counters(w.folded_words(lines)).first()
    assert tuple(r) == (11, 2, 3, 2, 2, 1, 1)
    text = w.counters_as_text(w.word_counters(w.folded_words(lines.limit(0))),
                              ["total", "p", "s", "r", "p6", "p8", "p11"]).first()
    assert tuple(text) == ("0",) * 7


def test_interval_counters(spark, lines):
    words = w.folded_words(lines, keep=["ts"])
    got = {r._w.start: tuple(r)[1:] for r in
           w.word_counters(words, by=[F.window("ts", "10 seconds").alias("_w")]).collect()}
    assert got == {dt.datetime(2024, 1, 1, 0, 0, 0): (7, 2, 3, 0, 2, 1, 0),
                   dt.datetime(2024, 1, 1, 0, 0, 10): (4, 0, 0, 2, 0, 0, 1)}


def test_case_folding_is_unicode_full_mapping(spark):
    # Greek final sigma and Turkish dotted capital I need full case mapping.
    df = spark.createDataFrame([("ΟΔΟΣ İstanbul ǅ",)], "line string")
    got = [r.word for r in w.folded_words(df).collect()]
    assert got == ["οδος", "i̇stanbul", "ǆ"]


def test_top_n_per_group(spark):
    rows = [("a", f"w{i}", i % 5) for i in range(50)] + [("b", "x", 1)]
    df = spark.createDataFrame(rows, "g string, word string, n long")
    top = top_n_per_group(df, ["g"], [F.col("n").desc(), F.col("word")], 3)
    got = sorted((r.g, r["rank"], r.word) for r in top.collect())
    assert got == [("a", 1, "w14"), ("a", 2, "w19"), ("a", 3, "w24"), ("b", 1, "x")]


def test_route_and_first_messages(spark):
    messages = spark.createDataFrame(
        [(0, "amq.direct", "a"), (1, "amq.direct", "a"), (2, "amq.direct", "b"), (3, "amq.direct", "A")],
        "msg_id long, exchange string, routing_key string")
    bindings = spark.createDataFrame(
        [("q1", "amq.direct", "a"), ("q1", "amq.direct", "a"), ("q2", "amq.direct", "a"), ("q3", "amq.direct", "b")],
        "queue string, exchange string, binding_key string")
    delivered = route(messages, bindings)
    assert {(r.queue, r.msg_id) for r in delivered.collect()} == {
        ("q1", 0), ("q1", 1), ("q2", 0), ("q2", 1), ("q3", 2)}
    first = top_n_per_group(delivered, ["queue"], [F.col("msg_id")], 1)
    assert {(r.queue, r.msg_id) for r in first.collect()} == {("q1", 0), ("q2", 0), ("q3", 2)}


def test_numeric_prefix(spark):
    # Made-up feed texts for the test, most of them deliberately malformed.
    texts = ["12abc", "", " 1e2 ", "abc", "-.5", "1e", "3,5", "0x1A", "nan", "inf", "1e400",
             "1e-400", "\t\n+7.25e+1x", "١٢", "12.", ".e1", None, "-0"]
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = [(r.v, r.ok) for r in df.select(parse_number("raw").alias("v"), has_number("raw").alias("ok")).collect()]
    assert got == [(12, True), (0, False), (100, True), (0, False), (-0.5, True), (1, True), (3, True),
                   (0, True), (0, False), (0, False), (math.inf, True), (0, True), (72.5, True),
                   (0, False), (12, True), (0, False), (0, False), (0, True)]


def test_float_frames(spark):
    # Made-up frames for the test: one intact, the others truncated or empty.
    good = bytes.fromhex("0000a040" "00000000" "000020c0")
    rows = [(1, 3, good), (2, 3, good[:11]), (3, 2, good), (4, 1, None), (5, 0, b"")]
    df = spark.createDataFrame(rows, "frame_id long, frame_len int, content binary")
    got = {r.frame_id: (r.err, r.vec) for r in df.select(
        "frame_id", frame_error("content", "frame_len").alias("err"),
        decode_float32_le("content").alias("vec")).collect()}
    assert got[1] == (None, [5.0, 0.0, -2.5])
    assert got[2][0] == "partial"
    assert got[3][0] == "length_mismatch"
    assert got[4] == ("null_content", None)
    assert got[5] == (None, [])


def test_float_frames_of_a_batch_are_copied_only_once():
    content = pa.array([struct.pack("<f", i) * (i % 1000) for i in range(10_000)] + [None, b"cut"])
    tracemalloc.start()
    vectors = _decode_le_float32.func(content)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 1.5 * content.nbytes
    assert vectors[-3:].to_pylist() == [[9999.0] * 999, None, None] and vectors[0].as_py() == []


def test_float_frames_keep_special_values(spark):
    content = struct.pack("<4f", NAN, -0.0, math.inf, 1.5)
    df = spark.createDataFrame([(content,)], "content binary")
    vec = df.select(decode_float32_le("content").alias("v")).first().v
    assert math.isnan(vec[0]) and math.copysign(1, vec[1]) == -1 and vec[2] == math.inf and vec[3] == 1.5

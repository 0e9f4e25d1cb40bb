"""Streams cut into parts at every place, against the whole."""

import json
import struct

import numpy as np
import pyarrow as pa
import pytest

from tallyflow.operators.byte_streams import fixed_blocks, stream_frames
from tallyflow.operators.huge_vectors import _elements, unpack_huge_vector


def cut(data, size):
    return [data[i:i + size] for i in range(0, len(data), size)]


def test_frames_of_a_stream_in_any_parts(spark):
    values = [1.5, -0.0, float("nan"), float("inf"), *range(17)]
    data = struct.pack("<21f", *values)
    for size in (3, 16, 1000):
        parts = [(i // 4, i % 4, part) for i, part in enumerate(cut(data, size))] + [(99, 0, b""), (100, 0, None)]
        rows = stream_frames(spark.createDataFrame(parts, "file int, part int, content binary"), ["file", "part"], 4).collect()
        rows = {r.frame_no: r for r in rows}
        assert {k: (r.bytes, r.error) for k, r in rows.items()} == {**{k: (16, None) for k in range(5)}, 5: (4, "cut")}
        assert rows[5].vector is None
        np.testing.assert_array_equal(np.array([rows[k].vector for k in range(5)]).ravel(), np.array(values[:20], "f4"))


def test_blocks_of_an_empty_stream(spark):
    assert fixed_blocks(spark.createDataFrame([], "part int, content binary"), ["part"], 8).count() == 0


MESSAGES = ['{"vetor":[1.5,null,-0.0,2e3,-7],"tamanho":5}',
            '{ "note" : "a \\\\\\" ] , [", "tamanho":4, "other": [[1,2],[3]], "vetor": [ 1 , "x,]\\\\", [5, 6] , 8 ], "é": {"a": [9]} }',
            '{"vetor":[ ],"tamanho":0}', '{"tamanho":1,"vetor":[42]}']


@pytest.mark.parametrize("message", MESSAGES)
def test_huge_vector_cut_at_every_place(spark, message):
    data = message.encode()
    want = [float(x) if type(x) in (int, float) else None for x in json.loads(message)["vetor"]]
    for size in (1, 2, 7, 1000) if message is MESSAGES[1] else (3, 1000):
        fragments = spark.createDataFrame(list(enumerate(cut(data, size))), "fragment long, content binary")
        assert sorted(unpack_huge_vector(fragments).collect()) == list(enumerate(want))


def test_huge_vector_leaves_the_worker_fragment_by_fragment():
    # Made-up fragments of one message for the test: each holds two whole elements between cut ones.
    columns = {"idx": [0, 3], "content": [b"1,2,3,4", b"5,6,null,7"], "state": [0, 0], "depth": [2, 2], "first": [0, 0], "last": [7, 10]}
    out = _elements(iter([pa.RecordBatch.from_pydict(columns)]))
    assert next(out).to_pydict() == {"idx": [1, 2], "value": [2.0, 3.0]}
    assert next(out).to_pydict() == {"idx": [4, 5], "value": [6.0, None]}


def test_huge_vector_of_the_wrong_length(spark):
    fragments = spark.createDataFrame([(0, b'{"vetor":[1,2],"tamanho":3}')], "fragment long, content binary")
    with pytest.raises(ValueError, match="has 2 elements"):
        unpack_huge_vector(fragments)

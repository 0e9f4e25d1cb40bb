"""Vector message and routing jobs, against the brute-force versions."""

from tallyflow.plans import messages
from tallyflow.streaming import jobs

from . import brute
from .helpers import as_set, norm_set, plain_json


def test_validate_messages(spark, data_dir):
    assert as_set(messages.validate_messages(spark, data_dir)) == brute.validate(data_dir)


def test_unpack_messages(spark, data_dir):
    got = {r.msg_id: (r.tamanho, r.vetor) for r in messages.unpack_messages(spark, data_dir).collect()}
    assert got == brute.unpack(data_dir)


def test_valid_messages_are_the_unpacked_ones(spark, data_dir):
    valid = {r.msg_id for r in messages.validate_messages(spark, data_dir).collect() if r.error is None}
    unpacked = {r.msg_id for r in messages.unpack_messages(spark, data_dir).collect()}
    assert valid == unpacked


def test_unpack_messages_long(spark, data_dir):
    got = as_set(messages.unpack_messages_long(spark, data_dir))
    want = {(mid, i, v) for mid, (_, vec) in brute.unpack(data_dir).items() for i, v in enumerate(vec)}
    assert got == want


def test_message_extremes_by_routing_key(spark, data_dir):
    got = as_set(messages.message_extremes_by_routing_key(spark, data_dir))
    assert got == brute.extremes_by_key(data_dir)


def test_stream_message_extremes(spark, data_dir):
    got = as_set(jobs.stream_message_extremes(spark, data_dir))
    want = {(ex, rk, lo, hi) for ex, rk, _, _, lo, hi in brute.extremes_by_key(data_dir)}
    assert got == want


def test_route_messages(spark, data_dir):
    got = as_set(messages.route_messages(spark, data_dir))
    assert got == {(q, m, ex, rk) for q, m, ex, rk, _, _ in brute.route(data_dir)}


def test_stream_route_messages(spark, data_dir):
    got = as_set(jobs.stream_route_messages(spark, data_dir))
    assert got == norm_set((q, m, pub, body) for q, m, _, _, pub, body in brute.route(data_dir))


def test_first_messages(spark, data_dir):
    assert as_set(messages.first_messages(spark, data_dir)) == norm_set(brute.first_messages(data_dir))


def test_queue_depths(spark, data_dir):
    assert as_set(messages.queue_depths(spark, data_dir)) == brute.queue_depths(data_dir)


def test_patch_arrays(spark, data_dir):
    got = {r.msg_id: plain_json(r.body) for r in messages.patch_arrays(spark, data_dir).collect()}
    assert got == brute.patch_arrays(data_dir)


def test_flatten_array(spark, data_dir):
    assert as_set(messages.flatten_array(spark, data_dir)) == brute.flatten(data_dir)


def test_consume_vector_messages(spark, data_dir):
    want = brute.consume(data_dir)
    assert as_set(messages.consume_vector_messages(spark, data_dir)) == want
    assert as_set(jobs.consume_vector_messages(spark, data_dir)) == want


def test_message_shard_extremes(spark, data_dir):
    assert as_set(messages.message_shard_extremes(spark, data_dir)) == brute.message_shards(data_dir)


def test_validate_messages_writes_a_quarantine(spark, data_dir, tmp_path):
    out = str(tmp_path / "checked")
    messages.validate_messages(spark, data_dir, out_dir=out).count()
    bad = spark.read.parquet(out).where("status = 'quarantine'")
    want = {(m, e) for m, _, _, e in brute.validate(data_dir) if e is not None}
    assert {(r.msg_id, r.error) for r in bad.collect()} == want
    assert all(r.body is not None for r in bad.collect())

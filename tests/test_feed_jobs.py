"""Numeric feed jobs, against the brute-force versions."""

from tallyflow.plans import feeds
from tallyflow.streaming import jobs

from . import brute
from .helpers import as_set, norm_set, plain_json


def test_ingest_numbers(spark, data_dir):
    assert as_set(feeds.ingest_numbers(spark, data_dir)) == brute.ingest_numbers(data_dir)


def test_reading_quality_by_connection(spark, data_dir):
    assert as_set(feeds.reading_quality_by_connection(spark, data_dir)) == brute.reading_quality(data_dir)


def test_extremes_by_connection(spark, data_dir):
    assert as_set(feeds.extremes_by_connection(spark, data_dir)) == brute.extremes_by_connection(data_dir)


def test_extremes_zero_seed(spark, data_dir):
    assert as_set(feeds.extremes_zero_seed(spark, data_dir)) == brute.extremes_zero_seed(data_dir)


def test_connection_extremes_check(spark, data_dir):
    assert as_set(feeds.connection_extremes_check(spark, data_dir)) == brute.connection_check(data_dir)


def test_running_extremes_small_blocks(spark, data_dir):
    got = as_set(feeds.running_extremes(spark, data_dir, block=7))
    assert got == brute.running(data_dir)


def test_running_extremes(spark, data_dir):
    assert as_set(feeds.running_extremes(spark, data_dir)) == brute.running(data_dir)


def test_value_feed_records_batch(spark, data_dir):
    assert as_set(feeds.value_feed_records(spark, data_dir, block=5)) == brute.records(data_dir)


def test_value_feed_records_stream(spark, data_dir):
    assert as_set(jobs.value_feed_records(spark, data_dir)) == brute.records(data_dir)


def test_value_feed_settle(spark, data_dir):
    assert as_set(feeds.value_feed_settle(spark, data_dir)) == brute.settle(data_dir)


def test_interval_extremes(spark, data_dir):
    want = norm_set(brute.interval_extremes(data_dir))
    assert as_set(jobs.interval_extremes(spark, data_dir)) == want
    assert as_set(feeds.interval_extremes(spark, data_dir)) == want


def test_stream_connection_extremes(spark, data_dir):
    assert as_set(jobs.stream_connection_extremes(spark, data_dir)) == brute.extremes_by_connection(data_dir)


def test_pack_messages(spark, data_dir):
    got = {(r.conn_id, r.chunk): plain_json(r.body) for r in feeds.pack_messages(spark, data_dir).collect()}
    want = brute.pack_feed(data_dir)
    assert set(got) == set(want)
    for key, (vals, n) in want.items():
        body = got[key]
        assert body["tamanho"] == n
        assert body["vetor"] == vals

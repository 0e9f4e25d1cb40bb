"""Float frame and worker reply jobs, against the brute-force versions."""

import datetime as dt
import math

import pytest

from tallyflow.plans import frames
from tallyflow.streaming import jobs
from tallyflow.streaming.replies import overdue_frames

from . import brute
from .helpers import as_set, plain_json


def same_floats(a, b):
    return len(a) == len(b) and all(
        (math.isnan(x) and math.isnan(y)) or (x == y and math.copysign(1, x) == math.copysign(1, y))
        for x, y in zip(a, b))


def test_ingest_float_frames(spark, data_dir):
    got = {r.frame_id: (r.error, r.vector) for r in frames.ingest_float_frames(spark, data_dir).collect()}
    want = brute.ingest_frames(data_dir)
    assert set(got) == set(want)
    for fid, (err, vec) in want.items():
        assert got[fid][0] == err
        if vec is None:
            assert got[fid][1] is None
        else:
            assert same_floats(got[fid][1], vec)


def test_frame_quarantine(spark, data_dir):
    assert as_set(frames.frame_quarantine(spark, data_dir)) == brute.quarantine(data_dir)


def test_shard_extremes(spark, data_dir):
    assert as_set(frames.shard_extremes(spark, data_dir)) == brute.shard_extremes(data_dir)


def test_frame_extremes_by_client(spark, data_dir):
    assert as_set(frames.frame_extremes_by_client(spark, data_dir)) == brute.frames_by_client(data_dir)


def test_pack_frames_as_messages(spark, data_dir):
    got = {(r.frame_id, r.chunk): plain_json(r.body)
           for r in frames.pack_frames_as_messages(spark, data_dir).collect()}
    want = brute.pack_frames(data_dir)
    assert set(got) == set(want)
    for key, (vals, n) in want.items():
        assert got[key]["tamanho"] == n
        assert got[key]["vetor"] == vals


def test_frame_reply_check(spark, data_dir):
    assert as_set(frames.frame_reply_check(spark, data_dir)) == brute.reply_check(data_dir)


def test_worker_accuracy(spark, data_dir):
    assert as_set(frames.worker_accuracy(spark, data_dir)) == brute.worker_accuracy(data_dir)


def test_frames_to_resend(spark, data_dir):
    assert as_set(frames.frames_to_resend(spark, data_dir)) == brute.resend(data_dir)


def test_frame_extremes_service(spark, data_dir):
    want = brute.frame_service(data_dir)
    assert as_set(jobs.frame_extremes_service(spark, data_dir)) == want
    assert as_set(frames.frame_extremes_service(spark, data_dir)) == want


def test_speedup_by_worker_count(spark, data_dir):
    got = {r.workers: (r.frames, r.solved, r.avg_seconds)
           for r in frames.speedup_by_worker_count(spark, data_dir).collect()}
    want = brute.speedup(data_dir)
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in want.items()}
    assert {k: v[2] for k, v in got.items()} == pytest.approx({k: v[2] for k, v in want.items()})


def test_vectors_through_the_exchange(spark, data_dir, tmp_path):
    run = str(tmp_path / "run")
    want = brute.received_frames(data_dir)
    assert as_set(jobs.publish_subscribe_extremes(spark, data_dir, run_dir=run, chunk=100)) == want
    assert as_set(jobs.publish_subscribe_extremes(spark, data_dir, run_dir=run, chunk=100)) == want


def test_overdue_frames(spark, data_dir):
    assert as_set(overdue_frames(spark, data_dir, timeout="6 hours")) == brute.overdue(data_dir, 6)
    assert as_set(overdue_frames(spark, data_dir, timeout="1 hour")) == brute.overdue(data_dir, 1)


def test_frames_sent_in_one_burst_are_spread(spark):
    # Made-up extremes; all frames but two carry one time stamp.
    at = dt.datetime(2026, 3, 2)
    rows = [(i, at, 1, float(-i % 97), float(i * 7 % 101)) for i in range(2000)]
    rows += [(2000, at - dt.timedelta(days=1), 0, None, None), (2001, at + dt.timedelta(days=1), 1, -5.0, 500.0)]
    df = spark.createDataFrame(rows, "frame_id long, sent_at timestamp, n int, min_value float, max_value float")
    got = {r.frame_id: (r.run_min, r.run_max) for r in frames.running_over_frames(df.repartition(4)).collect()}
    low = high = None
    for frame_id, _, _, least, most in sorted(rows, key=lambda r: (r[1], r[0])):
        if least is not None:
            low, high = min(least, low if low is not None else least), max(most, high if high is not None else most)
        assert got[frame_id] == (low, high)

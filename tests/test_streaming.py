"""Streaming jobs: stop and resume from the checkpoint with more input files,
several micro-batches, and copies arriving in later micro-batches."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyflow.sources import exchange, streams
from tallyflow.streaming import jobs, sinks
from tallyflow.streaming.replies import overdue_frames

from . import brute
from .helpers import as_set, norm_set


def split_table(src_dir, dst_dir, name, parts, upto):
    """Write the first ``upto`` of ``parts`` slices of a table as part files of
    ``dst_dir/name.parquet/``; copies of a row can land in different slices."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    for i in range(upto):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            # interleave rows so every slice covers the whole time range
            idx = pa.array(range(i, n, parts))
            pq.write_table(table.take(idx), path)


@pytest.fixture
def staged(tmp_path, data_root):
    src = os.path.join(data_root, "sf0.001")
    dst = tmp_path / "data"
    dst.mkdir()
    for name in ("queue_bindings",):
        shutil.copy(f"{src}/{name}.parquet", dst / f"{name}.parquet")
    return src, str(dst), str(tmp_path / "run")


def test_log_word_count_resumes_without_double_counting(spark, staged):
    src, dst, run = staged
    split_table(src, dst, "line_records", 3, 1)
    first = as_set(jobs.log_word_count(spark, dst, run_dir=run))
    assert first == set(brute.log_word_count(dst).items())
    split_table(src, dst, "line_records", 3, 3)
    final = as_set(jobs.log_word_count(spark, dst, run_dir=run, max_files_per_trigger=1))
    assert final == set(brute.log_word_count(src).items())


def test_upsert_table_writes_only_changed_words(spark, staged):
    src, dst, run = staged
    split_table(src, dst, "line_records", 3, 3)
    final = as_set(jobs.word_count_table_upsert(spark, dst, run_dir=run, max_files_per_trigger=1))
    assert final == set(brute.log_word_count(src).items())
    done = sinks.epochs(spark, f"{run}/word_table")
    assert len(done) == 3
    sizes = [spark.read.parquet(sinks.epoch_folder(spark, f"{run}/word_table", e)).count() for e in done]
    assert sizes[1] < len(final) and sizes[2] < len(final)


def test_replayed_epoch_leaves_table_unchanged(spark, staged):
    src, dst, run = staged
    split_table(src, dst, "line_records", 2, 2)
    before = as_set(jobs.word_count_table_upsert(spark, dst, run_dir=run, max_files_per_trigger=1))
    last = sinks.epochs(spark, f"{run}/word_table")[-1]
    batch = spark.read.parquet(sinks.epoch_folder(spark, f"{run}/word_table", last))
    rows = batch.collect()
    # A replay of the last micro-batch, here with every count changed, must
    # leave the committed table as it was.
    altered = spark.createDataFrame([(r.word, r["count"] + 1) for r in rows], batch.schema)
    sinks.write_epoch(altered, f"{run}/word_table", last)
    after = as_set(sinks.latest_by_key(spark, f"{run}/word_table", jobs.WORD_COUNT, ["word"]))
    assert before == after


def test_merged_changes_replace_earlier_epochs(spark, tmp_path):
    table, schema = str(tmp_path / "table"), "word string, count long"
    for epoch in [0, 1, 2, 3, 4, 5, 5, 6, 7]:  # epoch 5 is replayed
        rows = [(f"w{epoch % 3}", epoch), (f"only{epoch}", epoch)]
        sinks.write_changes(spark.createDataFrame(rows, schema), table, epoch, ["word"], merge_every=3)
    latest = sinks.latest_by_key(spark, table, jobs.WORD_COUNT, ["word"])
    assert as_set(latest) == {("w0", 6), ("w1", 7), ("w2", 5)} | {(f"only{e}", e) for e in range(8)}
    read = {path.split("/")[-3] for path in latest.inputFiles()}
    assert read == {"base=5", "epoch=6", "epoch=7"}


def test_counters_and_intervals_across_batches(spark, staged):
    src, dst, run = staged
    split_table(src, dst, "line_records", 3, 3)
    counters = [tuple(r) for r in jobs.log_word_counters(spark, dst, run_dir=run + "-c",
                                                         max_files_per_trigger=1).collect()]
    assert counters == [brute.log_word_counters(src)]
    intervals = as_set(jobs.interval_word_counters(spark, dst, run_dir=run + "-i", max_files_per_trigger=1))
    assert intervals == norm_set(brute.interval_word_counters(src))


def test_socket_word_count_resumes(spark, staged):
    src, dst, run = staged
    split_table(src, dst, "socket_lines", 2, 1)
    jobs.socket_word_count(spark, dst, run_dir=run)
    split_table(src, dst, "socket_lines", 2, 2)
    final = as_set(jobs.socket_word_count(spark, dst, run_dir=run))
    assert final == set(brute.socket_word_count(src).items())


def test_feed_streams_across_batches(spark, staged):
    src, dst, run = staged
    split_table(src, dst, "reading_feed", 3, 3)
    conn = as_set(jobs.stream_connection_extremes(spark, dst, run_dir=run + "-a", max_files_per_trigger=1))
    assert conn == brute.extremes_by_connection(src)
    hourly = as_set(jobs.interval_extremes(spark, dst, run_dir=run + "-b", max_files_per_trigger=1))
    assert hourly == norm_set(brute.interval_extremes(src))


def interleaved(table, folder, parts=3):
    """Each file takes every third row, so that most rows arrive after later ones."""
    folder.mkdir(exist_ok=True)
    for i in range(parts):
        rows = table.take(list(range(i, table.num_rows, parts)))
        yield lambda rows=rows, i=i: pq.write_table(rows, folder / f"part-{i:03}.parquet")


def test_value_feed_records_of_late_values_and_a_restart(spark, staged, tmp_path):
    src, dst, run = staged
    write = list(interleaved(pq.read_table(f"{src}/reading_feed.parquet"), tmp_path / "data" / "reading_feed.parquet"))
    write[2]()
    jobs.value_feed_records(spark, dst, run_dir=run)
    write[0]()
    write[1]()
    final = as_set(jobs.value_feed_records(spark, dst, run_dir=run, max_files_per_trigger=1))
    assert final == brute.records(src)


def test_overdue_frames_whatever_arrives_first(spark, staged):
    src, dst, run = staged
    split_table(src, dst, "vector_frames", 2, 1)
    split_table(src, dst, "worker_replies", 3, 3)
    overdue_frames(spark, dst, run_dir=run, max_files_per_trigger=1)
    split_table(src, dst, "vector_frames", 2, 2)
    for _ in range(2):                                   # the second run finds nothing new and reports nothing twice
        rows = overdue_frames(spark, dst, run_dir=run).collect()
        assert norm_set(rows) == brute.overdue(src, 6) and len(rows) == len(norm_set(rows))


def test_message_streams_across_batches(spark, staged):
    src, dst, run = staged
    split_table(src, dst, "vector_messages", 3, 1)
    jobs.stream_route_messages(spark, dst, run_dir=run + "-r")
    split_table(src, dst, "vector_messages", 3, 3)
    routed = as_set(jobs.stream_route_messages(spark, dst, run_dir=run + "-r", max_files_per_trigger=1))
    assert routed == norm_set((q, m, pub, body) for q, m, _, _, pub, body in brute.route(src))
    first = sinks.epoch_folder(spark, f"{run}-r/deliveries", 0)
    assert any(name.startswith("to_queue=") for name in os.listdir(first.removeprefix("file:")))
    extremes = as_set(jobs.stream_message_extremes(spark, dst, run_dir=run + "-e", max_files_per_trigger=1))
    assert extremes == {(ex, rk, lo, hi) for ex, rk, _, _, lo, hi in brute.extremes_by_key(src)}
    quarantined = spark.read.parquet(f"{run}-e/quarantine").select("msg_id", "error")
    assert {(r.msg_id, r.error) for r in quarantined.collect()} == {
        (m, e) for m, _, _, e in brute.validate(src) if e is not None}
    answer = jobs.stream_vector_extremes(spark, dst, run_dir=run + "-v", max_files_per_trigger=1)
    assert as_set(answer) == brute.binding_extremes(src)
    consumed = as_set(jobs.consume_vector_messages(spark, dst, run_dir=run + "-c", max_files_per_trigger=1))
    assert consumed == brute.consume(src)


def test_frame_service_of_late_frames_and_a_restart(spark, staged, tmp_path):
    src, dst, run = staged
    write = list(interleaved(pq.read_table(f"{src}/vector_frames.parquet"), tmp_path / "data" / "vector_frames.parquet"))
    write[1]()
    jobs.frame_extremes_service(spark, dst, run_dir=run)
    write[2]()
    write[0]()
    got = as_set(jobs.frame_extremes_service(spark, dst, run_dir=run, max_files_per_trigger=1))
    assert got == brute.frame_service(src)


def test_queue_names_come_back_unchanged(spark, tmp_path):
    # Queues, bindings and messages made up for the test.
    data = str(tmp_path / "data")
    spark.createDataFrame([("001", "x", "a"), ("", "x", "a"), ("1", "x", "b")],
                          "queue string, exchange string, binding_key string").write.parquet(f"{data}/queue_bindings.parquet")
    rows = [(1, "x", "a", None, "one"), (2, "x", "b", None, "two"), (3, "x", "c", None, "none")]
    schema = "msg_id long, exchange string, routing_key string, published_at timestamp, body string"
    spark.createDataFrame(rows, schema).write.parquet(f"{data}/vector_messages.parquet")
    got = jobs.stream_route_messages(spark, data, run_dir=str(tmp_path / "run"))
    assert {(r.queue, r.msg_id) for r in got.collect()} == {("001", 1), ("", 1), ("1", 2)}


def test_tables_without_rows(spark, tmp_path, data_root):
    from tallyflow.plans import logs, messages

    for name in ("vector_messages", "line_records", "queue_bindings"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        spark.createDataFrame([], table.schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert messages.validate_messages(spark, str(tmp_path)).count() == 0
    assert logs.decode_log_lines(spark, str(tmp_path)).count() == 0
    assert jobs.stream_route_messages(spark, str(tmp_path)).count() == 0
    assert jobs.stream_message_extremes(spark, str(tmp_path)).count() == 0
    assert jobs.stream_vector_extremes(spark, str(tmp_path)).count() == 0


def test_publish_and_subscribe(spark, tmp_path):
    rows = [(0, "amq.direct", "a", "x"), (1, "amq.direct", "", "y"), (2, "amq.topic", "a", "z"),
            (3, "amq.direct", "A", "w")]
    df = spark.createDataFrame(rows, "msg_id long, exchange string, routing_key string, body string")
    path = str(tmp_path / "exchange")
    exchange.publish(df, path)
    got = {r.msg_id for r in exchange.subscribe(spark, path, "amq.direct", "a").collect()}
    assert got == {0}
    empty_key = exchange.subscribe(spark, path, "amq.direct", "").collect()
    assert [(r.msg_id, r.routing_key) for r in empty_key] == [(1, "")]


def test_source_arguments():
    assert streams.parse_endpoints("localhost:9999, h2:1") == [("localhost", 9999), ("h2", 1)]
    with pytest.raises(ValueError):
        streams.parse_endpoints("localhost")
    assert streams.pair_hosts_and_topics("h1:9092,h2:9092", "t1,t2") == [("h1:9092", "t1"), ("h2:9092", "t2")]
    with pytest.raises(ValueError):
        streams.pair_hosts_and_topics("h1:9092,h2:9092", "t1")


def test_kafka_record_projection(spark, data_root):
    records = spark.read.parquet(os.path.join(data_root, "sf0.001", "line_records.parquet"))
    lines = streams.kafka_record_lines(records)
    assert lines.columns == ["value", "ts", "topic", "partition", "offset"]
    assert lines.count() == records.count()


def test_live_snapshots_on_a_file_stream(spark, tmp_path):
    from pyspark.sql import functions as F

    from tallyflow.streaming import live

    folder = tmp_path / "lines"
    folder.mkdir()
    spark.createDataFrame([("Spark spark stream",), ("python  Parallel ",), ("",), (None,)],
                          "value string").write.mode("append").parquet(str(folder))
    lines = spark.readStream.schema("value string").parquet(str(folder))
    seen = {}

    def keep(batch, batch_id):
        seen[batch_id] = {tuple(r) for r in batch.collect()}

    q = live.word_metric_snapshots(lines, str(tmp_path / "ckpt"), sink=keep)
    q.processAllAvailable()
    q.stop()
    assert seen[max(seen)] == {("8", "2", "3", "0", "2", "1", "0")}
    counts = live.word_count_snapshots(lines.where(F.col("value").isNotNull()), str(tmp_path / "ckpt2"),
                                       fold=True, sink=keep)
    counts.processAllAvailable()
    counts.stop()
    assert ("spark", 2) in seen[max(seen)]


def test_late_record_behind_the_watermark_is_dropped(spark, tmp_path):
    import datetime as dt

    # Made-up log records for the test, in three files read one per
    # micro-batch. The last record is behind the watermark the earlier
    # batches set, so it is dropped. Spark judges a record late against the
    # watermark of the previous micro-batch, hence the middle file.
    schema = ("topic string, partition int, offset long, timestamp timestamp, "
              "timestampType int, key binary, value binary")
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    files = {
        "a": [("t", 0, 0, t0 + dt.timedelta(seconds=1), 0, None, b"Spark spark stream"),
              ("t", 0, 1, t0 + dt.timedelta(seconds=60), 0, None, b"x")],
        "b": [("t", 0, 2, t0 + dt.timedelta(seconds=90), 0, None, b"y")],
        "c": [("t", 0, 3, t0 + dt.timedelta(seconds=2), 0, None, b"python")],
    }
    folder = tmp_path / "data" / "line_records.parquet"
    for sub, rows in files.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / sub))
        for name in os.listdir(tmp_path / sub):
            if name.endswith(".parquet"):
                folder.mkdir(parents=True, exist_ok=True)
                os.link(tmp_path / sub / name, folder / f"{sub}-{name}")
    got = jobs.late_interval_counters(spark, str(tmp_path / "data"), run_dir=str(tmp_path / "run"),
                                      max_files_per_trigger=1, interval="10 seconds", delay="5 seconds")
    rows = sorted((r.window_start, r.total, r.p) for r in got.collect())
    assert rows[0] == (dt.datetime(2024, 1, 1, 0, 0, 0), 3, 0)

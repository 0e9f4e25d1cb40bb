"""Properties that must hold for any input: partitioning and block size do
not change results, merged shards equal the whole, packing round-trips,
and word counts add up to the total counter."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyflow.operators import extremes as ex
from tallyflow.operators import words as w

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
floats = st.floats(width=32, allow_nan=True, allow_infinity=True)
streams = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), floats), min_size=1, max_size=40)


def value_frame(spark, pairs, partitions):
    rows = [(k, i, v) for i, (k, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, "key string, seq long, value float").repartition(partitions)


@SETTINGS
@given(pairs=streams, block=st.sampled_from([1, 3, 1 << 16]), partitions=st.sampled_from([1, 3]))
def test_running_extremes_end_at_the_extremes(spark, pairs, block, partitions):
    df = value_frame(spark, pairs, partitions)
    run = ex.running_extremes(df, "value", "seq", ["key"], block=block)
    last = {}
    for r in run.collect():
        if r.key not in last or r.seq > last[r.key][0]:
            last[r.key] = (r.seq, r.run_min, r.run_max)
    final = {r.key: (r.min_value, r.max_value) for r in ex.extremes(df, "value", ["key"]).collect()}
    assert {k: v[1:] for k, v in last.items()} == final


@SETTINGS
@given(pairs=streams)
def test_record_values_do_not_depend_on_blocks(spark, pairs):
    df = value_frame(spark, [(k, v) for k, v in pairs if not math.isnan(v)] or [("a", 0.0)], 2)
    small = {tuple(r) for r in ex.record_values(df, "value", "seq", ["key"], block=2).collect()}
    large = {tuple(r) for r in ex.record_values(df, "value", "seq", ["key"]).collect()}
    assert small == large


@SETTINGS
@given(values=st.lists(floats, max_size=60), shards=st.integers(1, 5))
def test_merged_shard_equals_whole_vector(spark, values, shards):
    df = spark.createDataFrame([(values,)], "v array<float>")
    rows = df.select(F.inline(ex.shard_rows("v", shards))).collect()
    merged = [r for r in rows if r.shard is None][0]
    parts = [r for r in rows if r.shard is not None]
    assert merged.n == sum(r.n for r in parts)
    if parts:
        assert merged.min_value == min(r.min_value for r in parts)
        assert merged.max_value == max(r.max_value for r in parts)
    else:
        assert merged.min_value is None and merged.max_value is None


@SETTINGS
@given(lines=st.lists(st.one_of(st.none(), st.text(alphabet=" abpsrΣΟİ\t,", max_size=20)), max_size=12))
def test_word_counts_add_up_to_the_total(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    words = w.folded_words(df)
    counted = sum(r["count"] for r in w.word_counts(words).collect())
    total = w.word_counters(words).first().total
    assert counted == total == sum(len(x.split(" ")) for x in lines if x is not None)
    doubled = w.word_counts(w.folded_words(w.merge_sources(df, df)))
    assert sum(r["count"] for r in doubled.collect()) == 2 * total

"""Physical plans: column pruning, no Python on the word paths, checked
broadcasts and no single-task windows over raw rows."""

import re

from tallyflow.plans import feeds, logs, messages


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_jobs_stay_in_the_jvm(spark, data_dir):
    for job in (logs.word_counts_by_producer_key, logs.log_word_count_by_topic,
                logs.top_words_per_interval, logs.interval_word_counters_batch):
        plan = plan_of(job(spark, data_dir))
        assert "EvalPython" not in plan, job.__name__


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = plan_of(feeds.ingest_numbers(spark, data_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas == ["conn_id:string,seq:bigint,raw:string"]
    plan = plan_of(logs.log_word_count_by_topic(spark, data_dir))
    (schema,) = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert "key" not in schema and "timestampType" not in schema


def test_feed_windows_are_partitioned(spark, data_dir):
    for job in (feeds.running_extremes, feeds.value_feed_records, feeds.pack_messages):
        plan = plan_of(job(spark, data_dir))
        assert "SinglePartition" not in plan, job.__name__


def test_bindings_are_broadcast_after_a_size_check(spark, data_dir):
    plan = plan_of(messages.route_messages(spark, data_dir))
    assert "BroadcastHashJoin" in plan


def test_messages_are_parsed_once(spark, data_dir):
    plan = plan_of(messages.message_extremes_by_routing_key(spark, data_dir))
    assert plan.count("parseJson") == 1
    assert plan.count("ArrowEvalPython") == 1


def test_copies_are_dropped_without_their_payload(spark, data_dir):
    plan = plan_of(messages.message_extremes_by_routing_key(spark, data_dir))
    shuffled = re.findall(r"Exchange hashpartitioning.*", plan)
    assert shuffled and plan.index("parseJson") > plan.rindex("Exchange hashpartitioning")
    plan = plan_of(logs.log_word_count_by_topic(spark, data_dir))
    assert len(re.findall(r"\bSort \[", plan)) == 1

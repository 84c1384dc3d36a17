"""One hand-computed case for jobs whose results nothing else compares, with
nulls and NaN among the made-up rows."""

import os
from datetime import datetime, timezone

import pytest
from test_streaming import MEAS, payload, write_batches
from roomsense.plans import topics
from roomsense.schema import RECORD_SCHEMA
from roomsense.sources.tables import topic_source
from roomsense.sources.topics import TopicSource, TopicTarget, publish, read_published, read_records
from roomsense.streaming import jobs

NAN = float("nan")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A small topic: three good live messages and two bad ones, and training
    messages with and without a label."""
    path = str(tmp_path_factory.mktemp("tables"))
    live = [payload(1.0), payload(3.0, Temperature=None), payload(NAN), payload(5.0, CO2=600.0), b"{bad"]
    train = [payload(2.0, Occupancy=1), payload(4.0, Occupancy=0), payload(NAN, Occupancy=0), payload(6.0), payload(7.0, Occupancy="1")]
    time = datetime(2025, 3, 3, tzinfo=timezone.utc)
    rows = [(b"occ-1", v, f"occupancy.{t}", 0, i, time, 0) for t, values in (("live", live), ("train", train)) for i, v in enumerate(values)]
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{path}/topic_records.parquet")
    return path


def test_topic_log_in_one_file_or_several(spark, folder, small_dir):
    for path in (folder, small_dir):
        records = read_records(spark, topic_source(path), ["occupancy.live"])
        assert jobs.stream_monitor_job(spark, path).first()[0] == records.count() > 0


def test_unlabelled_messages_are_dropped(spark, folder):
    assert sorted(r.offset for r in topics.drop_unlabeled(spark, folder).collect()) == [0, 1, 2]


def test_labels_get_an_index_in_text_order(spark, folder):
    assert sorted(map(tuple, topics.index_label(spark, folder).collect())) == [(0, 0.0, 2), (1, 1.0, 1)]


def test_each_measurement_goes_to_its_own_topic(spark, folder):
    rows = topics.route_by_metric(spark, folder).collect()
    lights = sorted((r.offset, r.topic, r.value) for r in rows if r.metric == "Light" and r.offset != 2)
    assert lights == [(0, "light", 1.0), (1, "light", 3.0), (3, "light", 5.0)]
    assert sorted(r.offset for r in rows if r.topic == "temperature") == [0, 2, 3]


def test_first_valid_readings_and_schema(spark, folder):
    assert [(r.offset, r.Light) for r in topics.preview_first_rows(spark, folder).collect()] == [(0, 1.0), (3, 5.0)]
    report = [tuple(r) for r in topics.schema_report(spark, folder).orderBy("position").collect()]
    assert [(name, kind, nullable) for _, name, kind, nullable in report] == [(m, "FLOAT", True) for m in MEAS]


def test_published_messages_come_back(spark, scratch_dir):
    target = TopicTarget(path=os.path.join(scratch_dir, "out"))
    sent = spark.createDataFrame([(None, b"a", "x"), (b"k", b"b", "y"), (b"k", None, "x")], "key binary, value binary, topic string")
    publish(sent, target)
    got = {(r.key and bytes(r.key), r.value and bytes(r.value), r.topic) for r in read_published(spark, target).collect()}
    assert got == {(None, b"a", "x"), (b"k", b"b", "y"), (b"k", None, "x")}
    assert read_published(spark, target, ["y"]).count() == 1


def test_monitor_counts_every_message_and_echoes_it(spark, scratch_dir):
    topic, run = os.path.join(scratch_dir, "topic"), jobs.StreamRun(os.path.join(scratch_dir, "run"))
    write_batches(topic, [[(None, payload(1.0), 0, 0, 0), (b"a", b"{bad", 0, 1, 1)], [(b"a", payload(NAN), 0, 2, 2)]])
    for expected in (3, 4):  # the second time after a restart
        assert jobs.stream_monitor(spark, TopicSource(path=topic), run, max_per_trigger=1).first()[0] == expected
        assert spark.read.parquet(run.sink("echo")).count() == expected
        write_batches(topic, [[(b"b", payload(2.0), 0, 3, 3)]], first=2)

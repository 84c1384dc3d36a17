"""How messages reach the files of their topics."""

import json
import subprocess
import sys
from pathlib import Path

from roomsense.sources.topics import OPEN_TOPICS, TopicTarget, publish, read_published

PUBLISH_FIVE_TOPICS = """
import sys
from roomsense.session import build_session
from roomsense.sources.topics import TopicTarget, publish

folder = sys.argv[1]
spark = build_session("local[1]", extra={
    "spark.eventLog.enabled": "true", "spark.eventLog.dir": folder + "/events",
    "spark.eventLog.compress": "false", "spark.eventLog.rolling.enabled": "false",
})
messages = spark.range(100).selectExpr("cast(null as binary) key", "encode(id, 'UTF-8') value", "concat('t', id % 5) topic")
publish(messages, TopicTarget(path=folder + "/log"))
spark.stop()
"""


def test_messages_are_not_sorted_by_topic(scratch_dir):
    events = Path(scratch_dir, "events")
    events.mkdir()
    subprocess.run([sys.executable, "-c", PUBLISH_FIVE_TOPICS, scratch_dir], check=True, timeout=300)
    (log,) = events.iterdir()
    started = [e for e in map(json.loads, log.read_text().splitlines()) if e["Event"].endswith("SQLExecutionStart")]
    plans = [e["physicalPlanDescription"] for e in started]
    assert any("InsertIntoHadoopFsRelationCommand" in p for p in plans)
    assert not any("Sort" in p for p in plans)


def test_more_topics_than_open_files(spark, scratch_dir):
    target = TopicTarget(path=f"{scratch_dir}/log")
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    topics = OPEN_TOPICS * 3
    sent = spark.range(500).selectExpr(
        "if(id % 7 = 0, null, encode(id, 'UTF-8')) key", "if(id % 11 = 0, null, encode(id, 'UTF-8')) value",
        f"concat('t', id % {topics}) topic",
    )
    publish(sent.union(sent), target)
    got = read_published(spark, target)
    assert got.select("key", "value", "topic").exceptAll(sent.union(sent)).isEmpty()
    assert got.count() == 1000
    assert got.select("topic", "partition", "offset").distinct().count() == 1000
    assert spark.conf.get(setting, None) == before

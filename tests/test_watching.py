"""Streams over made-up topics: results must not depend on batches or restarts."""

import os
import random

import pytest
from pyspark.sql import functions as F
from test_streaming import T0, payload, write_batches

from roomsense.sources.topics import TopicSource
from roomsense.streaming import watching
from roomsense.streaming.jobs import StreamRun


def quantile(values, share):
    """The smallest value that at least this share of all values don't exceed."""
    values = sorted(values)
    return next(v for i, v in enumerate(values, 1) if i >= share * len(values) - 1e-9)


@pytest.mark.parametrize("cuts", [(4000,), (1, 2, 3000)])
def test_fences_rest_on_everything_so_far(spark, scratch_dir, cuts):
    rng = random.Random(1)
    lights = sorted(round(rng.expovariate(0.01), 1) for _ in range(4000))
    rows = [(b"occ-1", payload(v, Temperature=None if i % 3 else v / 7), 0, i, i) for i, v in enumerate(lights)]
    batches = [rows[a:b] for a, b in zip((0, *cuts), (*cuts, 4000))]
    topic, run = os.path.join(scratch_dir, "topic"), StreamRun(os.path.join(scratch_dir, "run"))
    write_batches(topic, batches[:2])
    watching.running_fences(spark, TopicSource(path=topic), run, max_per_trigger=1)
    write_batches(topic, batches[2:], first=2)  # after a restart
    got = {r.column: r for r in watching.running_fences(spark, TopicSource(path=topic), run, max_per_trigger=1).collect()}
    assert got["Light"].n == got["CO2"].n == 4000 and got["Temperature"].n == 1334
    assert quantile(lights, 0.24) <= got["Light"].q1 + 1e-4 and got["Light"].q1 - 1e-4 <= quantile(lights, 0.26)
    assert quantile(lights, 0.74) <= got["Light"].q3 + 1e-4 and got["Light"].q3 - 1e-4 <= quantile(lights, 0.76)
    assert got["Light"].upper == pytest.approx(got["Light"].q3 + 1.5 * (got["Light"].q3 - got["Light"].q1))
    clean = spark.read.parquet(run.sink("clean"))
    assert clean.where("Temperature is null").count() == 0
    assert clean.select("offset").distinct().count() == clean.count() > 1000
    last = clean.where(F.col("batch_id") == clean.agg(F.max("batch_id")).first()[0])
    assert last.agg(F.max("Light")).first()[0] <= got["Light"].upper + 1e-3


def test_fences_without_messages(spark, scratch_dir):
    topic = os.path.join(scratch_dir, "topic")
    write_batches(topic, [[(None, b"{}", 0, 0, 0)]])
    got = watching.running_fences(spark, TopicSource(path=topic), StreamRun(os.path.join(scratch_dir, "run"))).collect()
    assert sorted(map(tuple, got)) == [(c, 0, None, None, None, None) for c in ("CO2", "Light", "Temperature")]


def test_alert_needs_no_further_message(spark, scratch_dir):
    def sent(key, *minutes):
        return [(key, payload(1.0), 0, m, m) for m in minutes]

    topic, run = os.path.join(scratch_dir, "topic"), StreamRun(os.path.join(scratch_dir, "run"))

    def alerts():
        found = watching.silence_alerts(spark, TopicSource(path=topic), run, seconds=3600, max_per_trigger=1).collect()
        return sorted((r.sensor_key, round((r.silent_from.timestamp() - T0.timestamp()) / 60)) for r in found)

    write_batches(topic, [sent(b"quiet", 0, 5, 3) + sent(b"busy", 0, 30), sent(b"busy", 50, 64)])
    assert alerts() == []
    write_batches(topic, [sent(b"busy", 90), sent(b"busy", 120) + sent(None, 1)], first=2)
    assert alerts() == [("quiet", 5)]
    # A pause within one batch, a second one of the same sensor, no alert twice.
    write_batches(topic, [sent(b"quiet", 170) + sent(b"busy", 121, 200), sent(b"busy", 210, 250), sent(b"busy", 260)], first=4)
    assert alerts() == [("busy", 121), ("quiet", 5), ("quiet", 170)]

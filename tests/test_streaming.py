"""Streaming jobs: batch boundaries, restarts and state across batches."""

import json
import os
import random
from datetime import datetime, timedelta, timezone

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from roomsense.functions.scoring import LinearModel
from roomsense.operators.registry import ModelRegistry
from roomsense.plans import topics
from roomsense.sources.topics import TopicSource
from roomsense.streaming import jobs

T0 = datetime(2025, 3, 3, tzinfo=timezone.utc)
MEAS = ["Temperature", "Humidity", "Light", "CO2", "HumidityRatio"]


def payload(light, **extra):
    body = {"Temperature": 21.0, "Humidity": 25.0, "Light": light, "CO2": 500.0, "HumidityRatio": 0.004}
    body.update(extra)
    return json.dumps(body).encode()


def write_batches(folder, batches, first=0):
    """Write one record file per batch straight into ``folder``, with rising
    modification times so the file source reads them in order."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches, start=first):
        table = pa.table({
            "key": pa.array([r[0] for r in rows], pa.binary()),
            "value": pa.array([r[1] for r in rows], pa.binary()),
            "topic": pa.array(["occupancy.live"] * len(rows), pa.string()),
            "partition": pa.array([r[2] for r in rows], pa.int32()),
            "offset": pa.array([r[3] for r in rows], pa.int64()),
            "timestamp": pa.array([T0 + timedelta(minutes=r[4]) for r in rows], pa.timestamp("us", tz="UTC")),
            "timestampType": pa.array([0] * len(rows), pa.int32()),
        })
        path = os.path.join(folder, f"batch-{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))


def model_table(spark, versions):
    rows = [(v, T0 + timedelta(minutes=saved), "LR", MEAS, [0.0, 0.0, 0.02, 0.0, 0.0], -2.0, 0.5, 10, ok)
            for v, saved, ok in versions]
    return spark.createDataFrame(rows, "version long, saved_at timestamp, algorithm string, feature_names array<string>, "
                                       "coefficients array<double>, intercept double, threshold double, train_rows long, "
                                       "committed boolean")


def test_live_scoring_survives_restart_without_loss_or_repeat(spark, scratch_dir):
    # Made-up messages for the test: one malformed payload per batch.
    batches = [[(b"occ-1", payload(50.0 * o), 0, o, o) for o in range(b * 10, b * 10 + 10)] +
               [(b"occ-1", b"{bad", 1, b, b)] for b in range(3)]
    src_dir = os.path.join(scratch_dir, "topic")
    write_batches(src_dir, batches[:2])
    versions = model_table(spark, [(1, 0, True), (2, 5, False)])
    run = jobs.StreamRun(os.path.join(scratch_dir, "run"))
    first = jobs.live_scoring(spark, TopicSource(path=src_dir), lambda: versions, run, max_per_trigger=1).count()
    assert first == 20
    # A third file arrives; the restarted query reads only it.
    write_batches(src_dir, batches[2:], first=2)
    out = jobs.live_scoring(spark, TopicSource(path=src_dir), lambda: versions, run, max_per_trigger=1)
    rows = out.collect()
    assert len(rows) == 30
    assert len({(r.partition, r.offset) for r in rows}) == 30
    assert {r.model_version for r in rows} == {1}
    model = LinearModel.from_row(versions.collect()[0])
    for r in rows:
        p, y = model.predict_row({m: r[m] for m in MEAS})
        assert abs(r.probability - p) < 1e-12 and r.prediction == y
    rejects = spark.read.parquet(run.sink("rejects"))
    assert rejects.count() == 3


def test_change_alerts_cross_batch_boundary(spark, scratch_dir):
    lights = [[0.0, 0.0, 500.0], [0.0]]  # states 0, 0, 1 then 0
    batches = [[(b"occ-9", payload(li), 0, b * 10 + i, b * 10 + i) for i, li in enumerate(bl)]
               for b, bl in enumerate(lights)]
    batches[0].append((None, payload(500.0), 0, 99, 1))  # keyless: ignored
    src_dir = os.path.join(scratch_dir, "topic")
    write_batches(src_dir, batches)
    model = LinearModel.from_row(model_table(spark, [(1, 0, True)]).collect()[0])
    run = jobs.StreamRun(os.path.join(scratch_dir, "run"))
    alerts = jobs.change_alerts(spark, TopicSource(path=src_dir), model, run, max_per_trigger=1)
    got = sorted((r.offset, r.new_state, r.previous_state) for r in alerts.collect())
    assert got == [(2, 1, 0), (10, 0, 1)]


def test_running_statistics_equal_batch_statistics(spark, scratch_dir):
    batches = [[(None, payload(float(b * 7 + i)), 0, b * 10 + i, i) for i in range(b + 2)] for b in range(3)]
    batches[1].append((None, payload(float("nan")).replace(b"NaN", b"NaN"), 0, 50, 1))
    src_dir = os.path.join(scratch_dir, "topic")
    write_batches(src_dir, batches)
    run = jobs.StreamRun(os.path.join(scratch_dir, "run"))
    stats = {r.column: r for r in jobs.running_describe(spark, TopicSource(path=src_dir), run, max_per_trigger=1).collect()}
    lights = pd.Series([float(b * 7 + i) for b in range(3) for i in range(b + 2)])
    assert stats["Light"]["count"] == len(lights)
    assert abs(stats["Light"]["mean"] - lights.mean()) < 1e-9
    assert abs(stats["Light"]["stddev"] - lights.std()) < 1e-9
    assert stats["Light"]["max"] == lights.max()


def test_stream_clean_runs_the_chain_per_batch(spark, scratch_dir):
    batches = [[(None, payload(float(v)), 0, b * 100 + i, i) for i, v in enumerate([10, 11, 12, 13, 14, 500])]
               for b in range(2)]
    src_dir = os.path.join(scratch_dir, "topic")
    write_batches(src_dir, batches)
    run = jobs.StreamRun(os.path.join(scratch_dir, "run"))
    kept = jobs.stream_clean(spark, TopicSource(path=src_dir), run, max_per_trigger=1)
    assert sorted(r.offset for r in kept.collect()) == [0, 1, 2, 3, 4, 100, 101, 102, 103, 104]
    assert kept.where(F.col("Light") == 500).count() == 0


def test_alerts_do_not_depend_on_batches_or_lateness(spark, scratch_dir):
    rng = random.Random(5)
    # Made-up readings of two sensors over three days; every fifth shares its time with another.
    rows = [(f"occ-{i % 2}".encode(), payload(rng.choice([0.0, 500.0])), i % 3, i, rng.randrange(0, 4320, 5)) for i in range(120)]
    expected, last = set(), {}
    for key, value, partition, offset, minute in sorted(rows, key=lambda r: (r[4], r[2], r[3])):
        state = int(json.loads(value)["Light"] > 100)
        if key in last and last[key][0] != state:
            expected.add((key.decode(), partition, offset, state, *last[key]))
        last[key] = (state, minute)
    model = LinearModel.from_row(model_table(spark, [(1, 0, True)]).collect()[0])
    src_dir = os.path.join(scratch_dir, "topic")
    run = jobs.StreamRun(os.path.join(scratch_dir, "run"))
    write_batches(src_dir, [rows[:50], rows[50:90]])
    jobs.change_alerts(spark, TopicSource(path=src_dir), model, run, max_per_trigger=1)
    write_batches(src_dir, [rows[90:]], first=2)
    alerts = jobs.change_alerts(spark, TopicSource(path=src_dir), model, run, max_per_trigger=1)
    minute = ((F.unix_seconds("previous_timestamp") - int(T0.timestamp())) / 60).cast("int").alias("minute")
    got = [tuple(r) for r in alerts.select("sensor_key", "partition", "offset", "new_state", "previous_state", minute).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_each_batch_commits_one_model_whatever_happened_before(spark, scratch_dir):
    rows = [(0, i, T0, 21.0 + i % 3, 25.0, 400.0 * (i % 2) + i, 500.0, 0.004, i % 2) for i in range(40)]
    schema = "partition int, offset long, timestamp timestamp, " + ", ".join(f"{m} float" for m in MEAS) + ", Occupancy int"
    labeled = spark.createDataFrame(rows, schema)
    registry = ModelRegistry(spark, os.path.join(scratch_dir, "models"))
    os.makedirs(os.path.join(scratch_dir, "models", "v000000000001", "model"))  # a save that broke off
    runs = [jobs.StreamRun(os.path.join(scratch_dir, name)) for name in ("one", "two")]
    version = lambda df, run: jobs.retrain_batch(spark, df, 0, registry, run)[-2:]
    assert version(labeled, runs[0]) == (2, None)
    assert version(labeled, runs[0]) == (2, None)
    assert version(labeled, runs[1]) == (3, None)
    assert version(labeled.limit(0), runs[1]) == (None, "empty")
    assert version(labeled.where("Occupancy = 1"), runs[1]) == (None, "one class")
    assert registry.versions() == [2, 3]


def test_file_delivered_again_adds_only_missing_lines(spark, scratch_dir):
    # Made-up files: the second delivery mends the second line.
    head = "date,Temperature,Humidity,Light,CO2,HumidityRatio,Occupancy,sensor\n"
    good, bad = "2025-03-03 00:00:00,21,25,0,500,0.004,0,s\n", "2025-03-03 00:01:00,#ERR,25,0,500,0.004,0,s\n"
    for delivery, lines in ((1, good + bad), (2, good + good)):
        folder = os.path.join(scratch_dir, "landing", f"delivery={delivery}", "room")
        os.makedirs(folder)
        with open(os.path.join(folder, "a.csv"), "w") as out:
            out.write(head + lines)
    run = jobs.StreamRun(os.path.join(scratch_dir, "run"))
    rows = jobs.history_landing(spark, os.path.join(scratch_dir, "landing"), run, max_files_per_trigger=1).collect()
    assert sorted((r.file_name, r.line_no) for r in rows) == [("room/a.csv", 1), ("room/a.csv", 2)]
    assert [r.line for r in spark.read.parquet(run.sink("quarantine")).collect()] == [bad.strip()]


def test_invalid_readings_are_kept_raw(spark, scratch_dir):
    rows = [(b"occ-1", payload(3.0), 0, 0, 0), (b"occ-1", b"{bad", 0, 1, 1), (None, payload(None), 0, 2, 2)]
    write_batches(scratch_dir, [rows])
    os.rename(os.path.join(scratch_dir, "batch-000.parquet"), os.path.join(scratch_dir, "topic_records.parquet"))
    rejects = os.path.join(scratch_dir, "rejects")
    features = topics.assemble_features(spark, scratch_dir, rejects).collect()
    assert [(r.offset, r.features[2]) for r in features] == [(0, 3.0)]
    kept = spark.read.parquet(rejects).orderBy("offset").collect()
    assert [(r.offset, bytes(r.value)) for r in kept] == [(1, b"{bad"), (2, payload(None))]


def test_batches_keep_raw_bytes_of_invalid_readings_only(spark):
    # Keys and payloads are made up for the test.
    fields = ", ".join(f"{m} float" for m in jobs.MEASUREMENTS)
    rows = [(b"a", b"read", *[1.0] * 5), (b"b", b"unread", None, *[1.0] * 4), (b"c", b"nan", float("nan"), *[1.0] * 4)]
    batch = spark.createDataFrame(rows, f"key binary, value binary, {fields}")
    kept = {(r["key"] and bytes(r["key"]), r["value"] and bytes(r["value"])) for r in jobs.with_rejected_bytes(batch).collect()}
    assert kept == {(None, None), (b"b", b"unread"), (b"c", b"nan")}

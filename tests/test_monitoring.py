"""Monitoring jobs against plain Python over the same small tables."""

import json
import math
import unicodedata
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from roomsense.plans import monitoring
from roomsense.schema import MEASUREMENTS
from roomsense.sources.tables import read_table


def table(spark, folder, name):
    return read_table(spark, folder, name).collect()


def measurements(value):
    """The five measurements as single-precision numbers, None where absent."""
    try:
        fields = json.loads(value.decode())
    except (AttributeError, ValueError):
        fields = None
    fields = fields if isinstance(fields, dict) else {}
    numbers = [fields.get(m) for m in MEASUREMENTS]
    return [float(np.float32(x)) if isinstance(x, (int, float)) and not isinstance(x, bool) else None for x in numbers]


def text(key):
    return None if key is None else key.decode()


def live_messages(spark, folder):
    """Live messages with their measurements."""
    return [(r, measurements(r.value)) for r in table(spark, folder, "topic_records") if r.topic == "occupancy.live"]


@pytest.fixture(scope="module")
def live(spark, small_dir):
    return live_messages(spark, small_dir)


@pytest.fixture(scope="module")
def models(spark, small_dir):
    return sorted((m for m in table(spark, small_dir, "model_versions") if m.committed), key=lambda m: m.version)


def predict(model, values):
    by_name = dict(zip(model.feature_names, model.coefficients, strict=True))
    margin = model.intercept + sum(by_name[m] * v for m, v in zip(MEASUREMENTS, values, strict=True))
    return int(1 / (1 + math.exp(-margin)) > model.threshold) if margin > -700 else 0


def usable(values):
    return all(v is not None and not math.isnan(v) for v in values)


def test_labels_that_land_later(spark, data_root, models):
    # In the smallest tables no sensor has both.
    folder = f"{data_root}/sf0.01"
    labels = defaultdict(dict)
    for line in table(spark, folder, "history_rows"):
        try:
            time = datetime.strptime(line.date.replace("T", " ", 1), "%Y-%m-%d %H:%M:%S")
            label = float(line.Occupancy.strip())
        except (AttributeError, ValueError):
            continue
        if label in (0, 1) and line.sensor is not None:
            labels[line.sensor][time] = max(int(label), labels[line.sensor].get(time, 0))
    expected = set()
    for r, values in live_messages(spark, folder):
        times = [t for t in labels.get(text(r.key), ()) if timedelta(0) <= r.timestamp - t <= timedelta(minutes=2)]
        if times and usable(values):
            latest = max(times)
            expected.add((r.partition, r.offset, text(r.key), latest, labels[text(r.key)][latest], predict(models[-1], values)))
    got = monitoring.live_label_match_job(spark, folder).collect()
    assert len(got) == len(expected) > 0 and set(map(tuple, got)) == expected


def test_drift_per_day(spark, small_dir, live):
    days, base = defaultdict(list), defaultdict(list)
    for r, values in live:
        for m, v in zip(MEASUREMENTS, values, strict=True):
            if v is not None and not math.isnan(v):
                days[r.timestamp.date(), m].append(v)
    for r in table(spark, small_dir, "stored_readings"):
        for m in MEASUREMENTS:
            if r[m] is not None and not math.isnan(r[m]):
                base[m].append(r[m])
    got = {(r.day, r.column): (r.live_rows, r.drift) for r in monitoring.feature_drift_job(spark, small_dir).collect()}
    assert got.keys() == days.keys()
    for (day, m), values in days.items():
        points = np.array([*values, *base[m]])
        shares = [np.searchsorted(np.sort(x), points, "right") / len(x) for x in (values, base[m])]
        assert got[day, m] == (len(values), pytest.approx(np.abs(shares[0] - shares[1]).max(), abs=1e-9))


def test_occupied_periods(spark, small_dir, live, models):
    rooms = {
        s.sensor_key: (s.building, " ".join(unicodedata.normalize("NFC", s.room).split()).lower())
        for s in table(spark, small_dir, "sensors") if s.room is not None
    }
    times = defaultdict(list)
    for r, values in live:
        if text(r.key) in rooms and usable(values) and predict(models[-1], values):
            times[rooms[text(r.key)]].append(r.timestamp)
    expected = set()
    for room, found in times.items():
        runs = []
        for t in sorted(found):
            if runs and t - runs[-1][-1] <= timedelta(minutes=30):
                runs[-1].append(t)
            else:
                runs.append([t])
        expected |= {(*room, run[0], run[-1], len(run)) for run in runs}
    got = monitoring.room_occupancy_periods_job(spark, small_dir).collect()
    assert len(got) == len(expected) > 0 and set(map(tuple, got)) == expected


def test_silent_sensors(spark, small_dir):
    messages = table(spark, small_dir, "topic_records")
    first, last = min(r.timestamp for r in messages), max(r.timestamp for r in messages)
    expected = set()
    for s in table(spark, small_dir, "sensors"):
        start, end = max(s.installed_at or first, first), min(s.retired_at or last, last)
        if start <= end:
            times = sorted(r.timestamp for r in messages if text(r.key) == s.sensor_key and start <= r.timestamp <= end)
            times = [start, *times, end]
            expected |= {(s.sensor_key, a, b, (b - a) / timedelta(hours=1)) for a, b in zip(times, times[1:]) if b - a > timedelta(hours=12)}
    got = monitoring.sensor_silence_job(spark, small_dir).collect()
    assert len(got) == len(expected) > 0 and set(map(tuple, got)) == expected


def test_readings_that_a_new_model_classifies_otherwise(spark, small_dir, live, models):
    expected = set()
    for r, values in live:
        then = [m for m in models if m.saved_at <= r.timestamp]
        if then and usable(values) and all(map(math.isfinite, values)):
            old, new = predict(then[-1], values), predict(models[-1], values)
            if old != new:
                expected.add((r.partition, r.offset, text(r.key), r.timestamp, then[-1].version, old, models[-1].version, new))
    got = monitoring.model_change_review_job(spark, small_dir).collect()
    assert len(got) == len(expected) > 0 and set(map(tuple, got)) == expected


def test_drift_reads_live_values_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = [(i % 2, "Light", float(i)) for i in range(100)]
    live = spark.createDataFrame(rows, "day int, column string, v double").mapInPandas(counted, "day int, column string, v double")
    baseline = spark.createDataFrame([("Light", float(i)) for i in range(100)], "column string, v double")
    gaps = monitoring.distribution_gap(baseline, live, "day").collect()
    assert sorted((r["day"], r["rows"], round(r["gap"], 9)) for r in gaps) == [(0, 50, 0.01), (1, 50, 0.01)]
    assert read.value == len(rows)

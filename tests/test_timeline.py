"""Matching, sessions, silences and drift against brute force, on made-up rows.

One key has a third of the rows, and many times lie exactly on a limit or on the
border of two slots."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from roomsense.operators.timeline import sessions, silences, with_latest
from roomsense.plans.monitoring import distribution_gap

T0 = datetime(2025, 3, 3, tzinfo=timezone.utc)
KEYS = ["busy", "busy", "a", "b", "c", None]


def at(seconds):
    return None if seconds is None else T0 + timedelta(seconds=seconds)


def seconds(time):
    return None if time is None else (time.astimezone(timezone.utc) - T0).total_seconds()


def made_up(rng, n, span):
    """Key and time in seconds, many of them multiples of 10."""
    return [(rng.choice(KEYS), rng.choice([rng.randrange(span // 10) * 10, rng.random() * span])) for _ in range(n)]


@pytest.mark.parametrize("limit", [10, 60])
def test_latest_fact(spark, limit):
    rng = random.Random(limit)
    events = made_up(rng, 400, 3000)
    facts = {(k, t): i for i, (k, t) in enumerate(made_up(rng, 150, 3000))}
    left = spark.createDataFrame([(i, k, at(t)) for i, (k, t) in enumerate(events)], "id int, key string, time timestamp")
    right = spark.createDataFrame([(k, at(t), i) for (k, t), i in facts.items()], "key string, time timestamp, id int")
    got = {r.id: r.found and r.found.id for r in with_latest(left, right, ["key"], "time", limit, "found").collect()}
    for i, (k, t) in enumerate(events):
        fits = [(u, f) for (other, u), f in facts.items() if other == k is not None and 0 <= round(t - u, 6) <= limit]
        assert got[i] == (max(fits)[1] if fits else None)
    assert len(got) == len(events)
    assert with_latest(left, right.limit(0), ["key"], "time", limit, "found").where("found is null").count() == 400


def test_sessions(spark):
    rng = random.Random(3)
    events = made_up(rng, 300, 9000)
    table = spark.createDataFrame([(k, at(t)) for k, t in events], "key string, time timestamp")
    expected = set()
    for key in set(KEYS):
        times = sorted(round(t, 6) for k, t in events if k == key)
        runs = [[times[0]]]
        for t in times[1:]:
            runs[-1].append(t) if round(t - runs[-1][-1], 6) <= 60 else runs.append([t])
        expected |= {(key, r[0], r[-1], len(r)) for r in runs}
    got = [(r.key, seconds(r.start), seconds(r.end), r.events) for r in sessions(table, ["key"], "time", 60).collect()]
    assert len(got) == len(expected) > 30
    assert {(k, round(a, 6), round(b, 6), n) for k, a, b, n in got} == expected


def test_silences(spark):
    rng = random.Random(4)
    events = made_up(rng, 250, 9000)
    watch = {"busy": (0, 9000), "a": (1000, 5000), "b": (None, 8000), "c": (7000, 2000), "never": (10, 700), "late": (100, 130)}
    table = spark.createDataFrame([(k, at(t)) for k, t in events], "key string, time timestamp")
    watched = spark.createDataFrame([(k, at(a), at(b)) for k, (a, b) in watch.items()], "key string, watch_from timestamp, watch_until timestamp")
    expected = set()
    for key, (start, end) in watch.items():
        if start is not None and start <= end:
            times = [start, *sorted(round(t, 6) for k, t in events if k == key and start <= t <= end), end]
            expected |= {(key, a, b) for a, b in zip(times, times[1:]) if round(b - a, 6) > 60}
    got = {(r.key, round(seconds(r.silent_from), 6), round(seconds(r.silent_until), 6)) for r in silences(watched, table, "key", "time", 60).collect()}
    assert got == expected and ("never", 10, 700) in got and len(got) > 30


def test_distribution_gap(spark):
    rng = random.Random(5)
    base = [float(rng.choice([0, 1, 2, 3, 5, 8, 13])) for _ in range(90)]
    days = {1: base * 2, 2: [99.0, 100.0], 3: [-1.0], 4: [rng.uniform(-1, 14) for _ in range(40)], 5: [5.0] * 30, 6: [2.5, 13.0]}
    values = spark.createDataFrame([(d, "x", v) for d, vs in days.items() for v in vs] + [(1, "y", 1.0)], "day int, column string, v float")
    stored = spark.createDataFrame([("x", v) for v in base], "column string, v float")
    got = {(r.day, r.column): (r.rows, r.gap) for r in distribution_gap(stored, values, "day").collect()}

    def share(vs, v):
        return sum(x <= v for x in vs) / len(vs)

    for day, vs in days.items():
        expected = max(abs(share(base, v) - share(vs, v)) for v in [*base, *vs])
        assert got[day, "x"] == (len(vs), pytest.approx(expected, abs=1e-6))
    assert (got[1, "x"][1], got[2, "x"][1], got[3, "x"][1]) == (0, 1, 1)
    assert got[1, "y"] == (1, None)

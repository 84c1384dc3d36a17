"""Storing labeled training messages under new ids, batch by batch."""

from datetime import datetime, timezone

from test_streaming import payload

from roomsense.operators import store
from roomsense.operators.registry import ModelRegistry
from roomsense.schema import RECORD_SCHEMA, TRAIN_TOPIC
from roomsense.sources.topics import TopicSource
from roomsense.streaming import jobs


def test_later_batches_read_only_new_ids(spark, scratch_dir, monkeypatch):
    """Made-up messages: some without a label, one without a measurement."""
    name = store.ensure_table(spark, "train_and_store_test", "stored_readings", f"{scratch_dir}/db")
    spark.sql(f"INSERT INTO {name} VALUES (7, 1, 1, 1, 1, 1, 0), (40, 1, 1, 1, 1, 1, 1)")
    time = datetime(2025, 3, 3, tzinfo=timezone.utc)
    values = [payload(1.0, Occupancy=1), payload(2.0), payload(None, Occupancy=0), b"{bad"]
    for batch in range(2):
        rows = [(None, v, TRAIN_TOPIC, 0, 10 * batch + i, time, 0) for i, v in enumerate(values)]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/topic")

    plans, max_id = [], store.max_id
    monkeypatch.setattr(store, "max_id", lambda t: plans.append(t._jdf.queryExecution().toString()) or max_id(t))
    run = jobs.StreamRun(f"{scratch_dir}/run")
    source, registry = TopicSource(path=f"{scratch_dir}/topic"), ModelRegistry(spark, run.sink("models"))
    stored = jobs.train_and_store(spark, source, name, registry, run, max_per_trigger=1).collect()

    assert sorted((r.id, r.Light, r.Occupancy) for r in stored if r.Light) == [(41, 1.0, 1), (43, 1.0, 1)]
    assert sorted(r.id for r in stored) == [41, 42, 43, 44]
    assert spark.table(name).count() == 6
    assert "GreaterThan(id,40)" in plans[1] and "GreaterThan(id,40)" in plans[2]

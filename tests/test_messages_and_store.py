"""Message hygiene, history lines, the stored table and repeatable splits."""

import os
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from roomsense.operators import store
from roomsense.schema import RECORD_SCHEMA
from roomsense.sources.history_files import read_history_csv

T0 = datetime(2025, 3, 3, tzinfo=timezone.utc)


def records(spark, rows):
    """rows: (key, value, topic, partition, offset, seconds after T0)."""
    data = [(k, v, t, p, o, T0 + timedelta(seconds=s), 0) for k, v, t, p, o, s in rows]
    return spark.createDataFrame(data, RECORD_SCHEMA)


def history_frame(spark, rows):
    cols = "file_name string, line_no long, date string, Temperature string, Humidity string, Light string, " \
           "CO2 string, HumidityRatio string, Occupancy string, sensor string"
    return spark.createDataFrame(rows, cols)


def test_history_csv_binds_by_header_and_numbers_lines(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/landing/b")
    with open(f"{scratch_dir}/landing/a.csv", "w") as fh:
        fh.write("date,Temperature,Humidity,Light,CO2,HumidityRatio,Occupancy,sensor\n")
        for i in range(1, 3001):
            fh.write(f"2025-03-09 10:00:00,{20 + i % 7},25,0,420,0.004,{i % 2},occ-1\n")
    with open(f"{scratch_dir}/landing/b/c.csv", "w") as fh:
        fh.write("sensor,Occupancy,CO2,Light,HumidityRatio,Humidity,Temperature\n")
        fh.write('occ-2,1,500,300,0.005,30,"21,5"\n')
        fh.write("occ-2,0,410,0,0.004,22, 19.5\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        rows = read_history_csv(spark, f"{scratch_dir}/landing")
        got = {(r.file_name, r.line_no): r for r in rows.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 3002
    assert all(got[("a.csv", i)].Temperature == str(20 + i % 7) for i in range(1, 3001))
    c1, c2 = got[("b/c.csv", 1)], got[("b/c.csv", 2)]
    assert (c1.Temperature, c1.Light, c1.sensor, c1.date) == ("21,5", "300", "occ-2", None)
    assert (c2.Temperature, c2.Occupancy) == (" 19.5", "0")


def test_number_rows_is_dense_and_ordered(spark):
    rnd = random.Random(9)
    rows = [(p, o) for p in range(3) for o in rnd.sample(range(100000), 500)]
    df = spark.createDataFrame(rows, "partition int, offset long")
    got = sorted((r.partition, r.offset, r.id) for r in store.number_rows(df, "partition", "offset", 41).collect())
    assert [g[2] for g in got] == list(range(42, 42 + len(rows)))


def test_hash_split_is_stable(spark):
    df = spark.range(20000).withColumnRenamed("id", "id")
    a = store.hash_split(df, ["id"], 0.8, 42)
    b = store.hash_split(df.repartition(7).where(F.col("id") % 3 != 0), ["id"], 0.8, 42)
    joined = a.join(b.withColumnRenamed("split", "s2"), "id")
    assert joined.where("split != s2").count() == 0
    share = a.where("split = 'train'").count() / 20000
    assert abs(share - 0.8) < 0.01

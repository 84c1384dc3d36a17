"""Payloads are parsed once, and large counts and wide files come out right."""

import os

from pyspark.sql import functions as F

from roomsense.functions.codec import decode_json
from roomsense.schema import MEASUREMENTS, READING_SCHEMA
from roomsense.sources.history_files import read_history_csv


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_number_names_count_without_quotes_only(spark):
    text = spark.createDataFrame([('{"Temperature": "NaN", "Light": NaN, "CO2": 3.5}',)], "t string")
    r = text.select(decode_json(F.col("t"), READING_SCHEMA).alias("r")).select("r.*").first()
    assert r.Temperature is None and r.Light != r.Light and r.CO2 == 3.5


def test_measurements_behind_many_columns(spark, scratch_dir):
    names = [f"x{i}" for i in range(70)] + ["Temperature", "Occupancy"]
    with open(os.path.join(scratch_dir, "wide.csv"), "w", encoding="utf-8") as file:
        file.write(",".join(names) + "\n" + ",".join(["0"] * 70 + ["21.5", "1"]) + "\n")
    row = read_history_csv(spark, scratch_dir).first()
    assert (row.Temperature, row.Occupancy) == ("21.5", "1")

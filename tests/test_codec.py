"""Decoding and encoding of message payloads and history text cells."""

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomsense.functions import codec

SMALL = T.StructType([T.StructField("a", T.FloatType()), T.StructField("y", T.IntegerType())])


def decode_small(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, value binary")
    out = df.select("i", codec.decode_json(codec.payload_text("value"), SMALL).alias("r")).orderBy("i")
    return [(r.r.a if r.r else None, r.r.y if r.r else None) for r in out.collect()]


def test_decoding_rules(spark):
    payloads = [
        b'{"a":1.5,"y":1}', b'{"a":2}', b'{"a":1.5,"z":3}', b'{"A":1.5}', b'{"a":"x","y":1}',
        b'{"a":"1.5","y":1}', b'{"a":1.5,"y":1.0}', b'{"a":NaN}', b"{bad", b"", None,
        b"{'a': 1.5}", b'\xff\xfe{"a":1}', b'{"a": 2.5, "y": 0',
    ]
    got = decode_small(spark, payloads)
    assert got[0] == (1.5, 1)
    assert got[1] == (2.0, None)
    assert got[2] == (1.5, None)
    assert got[3] == (None, None)
    assert got[4] == (None, 1)
    assert got[5] == (None, 1)
    assert got[6] == (1.5, None)
    assert math.isnan(got[7][0]) and got[7][1] is None
    for row in got[8:]:
        assert row == (None, None)


def test_every_message_gives_one_row(spark):
    payloads = [b'{"Temperature": 21}', None, b"", b"[1,2]", b"5"]
    df = spark.createDataFrame([(p,) for p in payloads], "value binary")
    out = df.select(codec.decode_reading("value").alias("r")).select(*codec.reading_fields("r"))
    rows = out.collect()
    assert len(rows) == len(payloads)
    assert rows[0].Temperature == 21.0


def test_envelope(spark):
    payloads = [
        b'{"data":{"CO2":500.0},"Timestamp":"2024-01-01 09:30:00"}',
        b'{"data":"{\\"CO2\\": 501.0}","Timestamp":"01/01/2024 09:30"}',
        b'{"data":{"CO2":502.0},"Timestamp":null}',
        b'{"CO2": 503.0}',
    ]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, value binary")
    env, reading, ts = codec.decode_envelope("value")
    rows = df.select("i", env.alias("env"), reading.getField("CO2").alias("co2"),
                     F.unix_micros(ts).alias("us")).orderBy("i").collect()
    assert [r.env for r in rows] == [True, True, True, False]
    assert [r.co2 for r in rows[:3]] == [500.0, 501.0, 502.0]
    assert rows[0].us == 1704101400 * 1_000_000
    assert rows[1].us is None and rows[2].us is None


def test_text_behind_the_object_makes_a_payload_unreadable(spark):
    # Made-up payloads: only the first and last hold one object and nothing else.
    payloads = [b' {"a":1.5} \n', b'{"a":1.5} x', b'{"a":1.5}{"a":2}', b'{"a":1.5},{"a":2}', b'{"a":1.5}]', b'{"a":1.5}] }', b'[{"a":1.5}]', b'{"a":1.5,"z":[{}]}']
    assert [a for a, _ in decode_small(spark, payloads)] == [1.5, *[None] * 6, 1.5]


def test_envelope_with_nan_and_null(spark):
    # Made-up payloads.
    payloads = [b'{"data":{"CO2":NaN,"Light":"NaN"}}', b'{"data":null,"x":NaN}', b'{"data":"{\\"CO2\\": NaN}"}', b'{"x":NaN}', b'{"data":[{"CO2":1}]}', b"data"]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, value binary")
    env, reading, _ = codec.decode_envelope("value")
    rows = df.select("i", env.alias("env"), reading.CO2.alias("co2"), reading.Light.alias("light")).orderBy("i").collect()
    assert [r.env for r in rows] == [True, True, True, False, True, False]
    assert math.isnan(rows[0].co2) and math.isnan(rows[2].co2)
    assert {r.light for r in rows} == {rows[1].co2, rows[4].co2} == {None}


def test_encode_round_trip_keeps_null_and_nan(spark):
    rows = [(1, 21.5, None, float("nan"), 400.0, 0.004, 1), (2, None, None, None, None, None, None)]
    schema = "id long, Temperature float, Humidity float, Light float, CO2 float, HumidityRatio float, Occupancy int"
    df = spark.createDataFrame(rows, schema)
    fields = ["Temperature", "Humidity", "Light", "CO2", "HumidityRatio", "Occupancy"]
    enc = df.select("id", codec.encode_json(fields).alias("value"))
    texts = {r.id: bytes(r.value).decode() for r in enc.collect()}
    assert '"Humidity":null' in texts[1] and '"Light":NaN' in texts[1]
    back = enc.select("id", codec.decode_reading("value", True).alias("r")).select(
        "id", *codec.reading_fields("r", True)).orderBy("id").collect()
    assert back[0].Temperature == 21.5 and back[0].Humidity is None and math.isnan(back[0].Light)
    assert back[0].Occupancy == 1
    assert all(back[1][c] is None for c in fields)


def test_decimal_cells(spark):
    cells = ["21.5", " 21.5 ", "-4e2", "4.264e+02", "+.5", "7.", "21,5", "NA", "NaN", "#ERR", "", None, "1.0", "2"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    rows = df.select("i", codec.parse_decimal("c").alias("d"), codec.parse_label("c").alias("l"),
                     codec.is_bad_cell("c", codec.parse_decimal("c")).alias("bad")).orderBy("i").collect()
    assert [r.d for r in rows] == [21.5, 21.5, -400.0, 426.4, 0.5, 7.0, None, None, None, None, None, None, 1.0, 2.0]
    assert rows[12].l == 1 and rows[13].l is None
    assert [r.bad for r in rows[6:12]] == [True, True, True, True, False, False]


def test_history_time(spark):
    df = spark.createDataFrame([("2025-03-09 19:24:02",), ("2025-03-09T19:24:02",), ("",), ("09/03/2025 19:24",)], "d string")
    rows = df.select(F.unix_micros(codec.parse_history_time("d")).alias("us")).collect()
    assert rows[0].us == rows[1].us == 1741548242 * 1_000_000
    assert rows[2].us is None and rows[3].us is None

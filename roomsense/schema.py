"""The one reading schema and the names shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The five measurements of a reading, in feature order.
MEASUREMENTS = ("Temperature", "Humidity", "Light", "CO2", "HumidityRatio")
LABEL = "Occupancy"

# Topic names: scoring messages carry no label, training messages do.
LIVE_TOPIC = "occupancy.live"
TRAIN_TOPIC = "occupancy.train"

# Measurements whose outliers the cleaning chain removes, in chain order.
CLEANED_MEASUREMENTS = ("Temperature", "Light", "CO2")

READING_SCHEMA = T.StructType([T.StructField(c, T.FloatType(), True) for c in MEASUREMENTS])

TRAINING_SCHEMA = T.StructType(
    list(READING_SCHEMA.fields) + [T.StructField(LABEL, T.IntegerType(), True)]
)

# A timestamped envelope: `data` holds a reading as JSON (object or text).
ENVELOPE_SCHEMA = T.StructType(
    [T.StructField("data", T.StringType(), True), T.StructField("Timestamp", T.StringType(), True)]
)

# Shape of a record read from a message broker topic.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# The relational table that labeled readings are stored in.
STORED_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), False)]
    + list(READING_SCHEMA.fields)
    + [T.StructField(LABEL, T.IntegerType(), True)]
)
STORED_KEY = "id"

# History CSV export: every field is text, bound by header name.
HISTORY_TEXT_FIELDS = MEASUREMENTS + (LABEL,)

# Saved logistic models, one row per version.
MODEL_VERSION_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("saved_at", T.TimestampType(), False),
        T.StructField("algorithm", T.StringType(), False),
        T.StructField("feature_names", T.ArrayType(T.StringType()), False),
        T.StructField("coefficients", T.ArrayType(T.DoubleType()), False),
        T.StructField("intercept", T.DoubleType(), False),
        T.StructField("threshold", T.DoubleType(), False),
        T.StructField("train_rows", T.LongType(), False),
        T.StructField("committed", T.BooleanType(), False),
    ]
)

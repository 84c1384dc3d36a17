"""Column expressions that encode and decode readings.

Everything here is a built-in Spark expression, so decoding runs inside the
JVM with whole-stage code generation and no Python per row.

Decoding rules for a message value:

* The bytes must be valid UTF-8; otherwise the payload counts as unparsable.
* The payload is parsed as JSON against a fixed schema, never inferred. A field
  counts only under its exact key (case matters) and only when it holds a JSON
  number; ``NaN`` and ``Infinity`` tokens are numbers. Text such as ``"21.5"``
  gives null for that field alone. Extra fields are ignored.
* A null, empty or unparsable payload gives a row of nulls; no message is
  dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomsense.schema import ENVELOPE_SCHEMA, LABEL, MEASUREMENTS, READING_SCHEMA, TRAINING_SCHEMA

# Strict JSON apart from the non-numeric number tokens NaN and Infinity.
JSON_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "allowUnquotedFieldNames": "false",
}

# A field whose value is the name of a number in quotes.
QUOTED_NUMBER_NAME = r':\s*"[+-]?(NaN|INF|Infinity)"'

# Nulls are written as JSON null rather than left out.
JSON_WRITE_OPTIONS = {"ignoreNullFields": "false"}

# A decimal literal: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Decimal commas, NA, NaN and #ERR do not match.
DECIMAL_LITERAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Event times inside envelopes and history lines.
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value: str | Column = "value") -> Column:
    """The message bytes as text, or null when they are not valid UTF-8."""
    text = _col(value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def decode_json(text: Column, schema: T.StructType) -> Column:
    """Parse one JSON object against ``schema``; any other text gives null.

    Spark reads a quoted ``"NaN"`` as a number too; it is text, so it goes first.
    It also ignores what follows the object. So the text is read as the first of
    two elements of an array: anything behind the object breaks that.
    """
    plain = F.when(text.rlike(QUOTED_NUMBER_NAME), F.regexp_replace(text, QUOTED_NUMBER_NAME, ": null")).otherwise(text)
    parsed = F.from_json(F.concat(F.lit("["), plain, F.lit(",{}]")), T.ArrayType(schema), JSON_READ_OPTIONS)
    # Inside a filter, so that the text is parsed once.
    return F.get(F.get(F.filter(F.array(parsed), lambda p: F.size(p) == 2), F.lit(0)), F.lit(0))


def once(value: Column) -> Column:
    """A column for ``select`` that is computed once per row.

    Spark copies a plain expression into every later condition on it, so a
    decoded payload would be parsed again for each measurement tested.
    """
    return F.explode(F.array(value))


def decode_reading(value: str | Column = "value", with_label: bool = False) -> Column:
    """Decode a message value into a reading struct (plus the label if asked)."""
    schema = TRAINING_SCHEMA if with_label else READING_SCHEMA
    return decode_json(payload_text(value), schema)


def reading_fields(struct: str | Column, with_label: bool = False) -> list[Column]:
    """The struct's measurement columns (and label), one column each."""
    s = _col(struct)
    names = list(MEASUREMENTS) + ([LABEL] if with_label else [])
    return [s.getField(n).alias(n) for n in names]


def is_valid_reading(columns=MEASUREMENTS) -> Column:
    """True when every measurement is present and not NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def is_labeled(label: str = LABEL) -> Column:
    """True when the label is 0 or 1."""
    return F.col(label).isin(0, 1)


def to_utc_time(text: Column, pattern: str = EVENT_TIME_PATTERN) -> Column:
    """Parse ``text`` as a UTC wall-clock time; any other form gives null.

    The zone is fixed in the text itself, so the result does not depend on
    the session time zone.
    """
    return F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit(pattern + "XXX"))


def decode_envelope(value: str | Column = "value") -> tuple[Column, Column, Column]:
    """Decode a timestamped envelope.

    Returns ``(is_envelope, reading, event_time)``: whether the payload is a
    JSON object with a top-level ``data`` key, the reading decoded from
    ``data`` (an object or a text holding JSON) and ``Timestamp`` read as a
    UTC time.
    """
    text = payload_text(value)
    env = decode_json(text, ENVELOPE_SCHEMA)
    return has_data(text, env), envelope_reading(text, env), to_utc_time(env.getField("Timestamp"))


def has_data(text: Column, envelope: Column) -> Column:
    """Whether the text has a top-level key ``data``, even if that is null."""
    fields = F.from_json(text, T.MapType(T.StringType(), T.StringType()), JSON_READ_OPTIONS)
    return F.when(envelope.isNull(), False).when(envelope.getField("data").isNotNull(), True).otherwise(
        F.coalesce(F.map_contains_key(fields, "data"), F.lit(False))
    )


def envelope_reading(text: Column, envelope: Column) -> Column:
    """The reading inside ``data``. An object is decoded in place, because its
    text form has its NaN in quotes."""
    in_place = decode_json(text, T.StructType([T.StructField("data", READING_SCHEMA)])).getField("data")
    return F.coalesce(in_place, decode_json(envelope.getField("data"), READING_SCHEMA))


def encode_json(columns: list[str]) -> Column:
    """UTF-8 JSON bytes holding ``columns``; null becomes JSON null, NaN stays NaN."""
    text = F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_WRITE_OPTIONS)
    # The JSON writer quotes non-finite numbers; measurements are numbers, so
    # write them back as bare tokens that decoders read as numbers.
    text = F.regexp_replace(text, r'":"(NaN|Infinity|-Infinity)"', '":$1')
    return F.encode(text, "UTF-8")


def trimmed(text: str | Column) -> Column:
    """Text without surrounding blanks."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def parse_decimal(text: str | Column) -> Column:
    """The DOUBLE a text cell denotes, or null when it is not a decimal literal."""
    t = trimmed(text)
    return F.when(t.rlike(DECIMAL_LITERAL), t.try_cast("double"))


def parse_label(text: str | Column) -> Column:
    """0 or 1 when the cell is a number equal to it, else null."""
    d = parse_decimal(text)
    return F.when(d.isin(0.0, 1.0), d.cast("int"))


def is_bad_cell(text: str | Column, parsed: Column) -> Column:
    """A cell that holds something after trimming yet parses to null."""
    t = trimmed(text)
    return t.isNotNull() & (F.length(t) > 0) & parsed.isNull()


def parse_history_time(text: str | Column) -> Column:
    """A history ``date`` cell, with a space or ``T`` before the time, as UTC."""
    spaced = F.regexp_replace(_col(text), r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T", "$1 ")
    return to_utc_time(spaced)


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    micros_per_hour = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / micros_per_hour) * micros_per_hour)


def key_text(key: str | Column = "key") -> Column:
    """A message key as UTF-8 text; null stays null."""
    return _col(key).cast("string")

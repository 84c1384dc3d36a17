"""History CSV files against Python's own CSV reader, on made-up files."""

import csv
import io
import os
import random

import pytest

from roomsense.schema import HISTORY_TEXT_FIELDS
from roomsense.sources.history_files import read_history_csv

FIELDS = ["date", "sensor", *HISTORY_TEXT_FIELDS]


def expected(name, content):
    """Rows of one file as the csv module reads it."""
    text = content.decode("utf-8-sig")
    records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    if not records:
        return set()
    place = {n: i for i, n in enumerate(records[0])}
    cells = [[r[place[n]] if place.get(n, len(r)) < len(r) else "" for n in FIELDS] for r in records[1:]]
    return {(name, i, *(c or None for c in row)) for i, row in enumerate(cells, 1)}


def made_up_files():
    rng = random.Random(4)
    notes = ["ok", "a, b", 'said "no"', "two\nlines", "three\r\n,\"\nlines", "", '"', "\n\n\n", "x" * 300, 'tail"\n"', "é\n,,,\n"]
    files = {}
    for i in range(12):
        columns = [*FIELDS, "note", *(f"other_{j}" for j in range(i % 4))]
        rng.shuffle(columns)
        out = io.StringIO()
        writer = csv.writer(out, lineterminator="\r\n" if i % 3 == 0 else "\n", quoting=csv.QUOTE_ALL if i % 5 == 0 else csv.QUOTE_MINIMAL)
        writer.writerow(columns)
        for j in range(i * 15):
            row = [rng.choice(notes) if c == "note" else rng.choice([f"{i}.{j}", " 7 ", "", "NA"]) for c in columns]
            writer.writerow(row[: rng.randrange(3, len(row))] if j % 9 == 0 else row + ["surplus"] * (j % 7 == 0))
            if j % 11 == 0:
                out.write("\r\n" if i % 3 == 0 else "\n")
        files[f"a b/ü+{i}%20.csv"] = out.getvalue().encode()
    files["mark.csv"] = "﻿Temperature,CO2\n1,2\n".encode()
    files["twice.csv"] = b"Temperature,CO2,Temperature\n1,2,3\n1,2\n"
    files["other case.csv"] = b'co2,Light\n1,5" pipe\n2,"a"b\n3,"open'
    files["empty.csv"], files["header.csv"], files["no end.csv"] = b"", b"Light\n", b"Light\n1\n2"
    files["only one.csv"] = b"Light"
    return files


@pytest.mark.parametrize("split_bytes", [397, 1 << 27])
def test_every_record_as_the_csv_module_reads_it(spark, scratch_dir, split_bytes):
    files = made_up_files()
    for name, content in files.items():
        path = os.path.join(scratch_dir, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(content)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        for root in (scratch_dir, f"file://{scratch_dir}/"):
            rows = read_history_csv(spark, root).select("file_name", "line_no", *FIELDS).collect()
            got = set(map(tuple, rows))
            assert len(rows) == len(got)
            assert got == set().union(*(expected(n, c) for n, c in files.items()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

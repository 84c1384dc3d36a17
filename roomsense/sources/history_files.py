"""Landed history CSV files, read as records and bound by header name.

Spark's CSV reader binds one schema by position, takes one header for all files,
and reads a file with quoted line breaks in a single task. History exports order
their columns differently and can be large, so they are read in three steps:

1. Files are read as text lines, a large file by several tasks. Whether a line
   starts inside a quoted cell depends on all lines before it. Each line tells
   where it ends for both cases; a running composition within each split, and
   one over the few splits of a file, then settles every line's case.
2. Lines that belong to one record are joined, and records are numbered: 0 is
   the file's header, data records count from 1, empty lines don't count.
3. Each wanted cell is taken from the position its name has in that file's
   header; of columns with one name the last counts.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.schema import HISTORY_TEXT_FIELDS
from roomsense.session import materialised

# Names taken from each file besides the measurements and label.
EXTRA_FIELDS = ("date", "sensor")

# The inside of a quoted cell, in which two quotes stand for one.
QUOTED = r'[^"]*+(?:""[^"]*+)*+'
# A whole cell with the comma before it. A quote counts only at a cell's start.
CELL = f',(?:"{QUOTED}"[^,]*+|(?!")[^,]*+)'
# The same for a whole record, whose last quoted cell may lack its end.
CELL_OF_RECORD = f',(?:"{QUOTED}(?:"[^,]*+)?|(?!")[^,]*+)'
BYTE_ORDER_MARK = "﻿"


def text_lines(reader, root: str) -> DataFrame:
    """The lines below ``root`` by a batch or stream reader, ended by LF alone,
    so that a CR inside a quoted cell stays, with their file and split."""
    return reader.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root).select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block")
    )


def relative_name(file: Column, root: str) -> Column:
    """A file's path below ``root``. Paths come URL-encoded, apart from +."""
    folder = re.sub(r"^file:/*", "/", root).rstrip("/") + "/"
    path = F.url_decode(F.replace(file, F.lit("+"), F.lit("%2B")))
    return F.right(path, F.length(path) - F.position(F.lit(folder), path) - len(folder) + 1)


def ends_quoted(cells: Column) -> Column:
    """1 if text of whole cells, each after a comma, ends inside a quoted one."""
    return (F.regexp_replace(cells, CELL, "") != "").cast("int")


def settled(ends: DataFrame, within: list[str], order: str) -> DataFrame:
    """Composes, row by row, what each row makes of the state before it.

    ``from_0`` and ``from_1`` say whether a row ends inside a quoted cell when it
    starts outside or inside one. They are replaced by the same two answers for
    all rows from the first one of the group up to and including this one.
    """
    rows = Window.partitionBy(*within).orderBy(order)
    flips = F.sum((F.col("from_0") > F.col("from_1")).cast("int")).over(rows)
    # After a row that ends alike in both cases, only the flips since matter.
    fixed = F.last(F.when(F.col("from_0") == F.col("from_1"), (F.col("from_0") + F.col("_flips")) % 2), True).over(rows)
    composed = ends.withColumn("_flips", flips).withColumn("_fixed", fixed)
    return composed.withColumns(
        {f"from_{start}": (F.coalesce("_fixed", F.lit(start)) + F.col("_flips")) % 2 for start in (0, 1)}
    ).drop("_flips", "_fixed")


def csv_records(lines: DataFrame, root: str) -> DataFrame:
    """``file_name``, ``record_no`` and ``record``, the text of each CSV record.

    ``lines`` comes from :func:`text_lines`, not reshuffled. No window holds
    more than the lines of one split.
    """
    value, split = F.col("value"), ["_file", "_block"]
    has_quotes = F.contains(value, F.lit('"'))
    after_quote = F.regexp_replace(value, f'^{QUOTED}"[^,]*+', "")
    closes = value.rlike(f'^{QUOTED}"')
    numbered = materialised(lines.withColumn("_line", F.monotonically_increasing_id()), "history-lines")
    ends = numbered.select(
        *split, "_line", "value",
        F.when(has_quotes, ends_quoted(F.concat(F.lit(","), value))).otherwise(0).alias("from_0"),
        F.when(has_quotes & closes, ends_quoted(after_quote)).otherwise(1).alias("from_1"),
    )
    in_split = Window.partitionBy(*split).orderBy("_line")
    blank = value.isin("", "\r")
    lines = settled(ends, split, "_line")
    for start in (0, 1):
        lines = lines.withColumn(f"quoted_{start}", F.lag(f"from_{start}", 1, start).over(in_split))
        lines = lines.withColumn(f"records_{start}", F.sum(((F.col(f"quoted_{start}") == 0) & ~blank).cast("int")).over(in_split))
    lines = materialised(lines, "history-quotes")

    last = F.max(F.struct("_line", "from_0", "from_1", "records_0", "records_1"))
    blocks = settled(lines.groupBy(*split).agg(last.alias("last")).select(*split, "last.*"), ["_file"], "_block")
    in_file = Window.partitionBy("_file").orderBy("_block")
    blocks = blocks.withColumn("_quoted", F.lag("from_0", 1, 0).over(in_file))
    count = F.when(F.col("_quoted") == 1, F.col("records_1")).otherwise(F.col("records_0"))
    before = F.coalesce(F.sum(count).over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def case(name: str) -> Column:
        return F.when(F.col("_quoted") == 1, F.col(f"{name}_1")).otherwise(F.col(f"{name}_0"))

    placed = lines.join(blocks.select(*split, "_quoted", before.alias("_before")), split).select(
        relative_name(F.col("_file"), root).alias("file_name"),
        (F.col("_before") + case("records") - 1).alias("record_no"),
        "_block", "_line", "value", case("quoted").alias("starts"), case("from").alias("ends"),
    )
    single = placed.where((F.col("starts") == 0) & (F.col("ends") == 0) & ~blank).select("file_name", "record_no", "value")
    parts = F.sort_array(F.collect_list(F.struct("_block", "_line", "value")))
    several = placed.where((F.col("starts") == 1) | (F.col("ends") == 1)).groupBy("file_name", "record_no").agg(
        F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("value")
    )
    text = F.regexp_replace("value", r"\r$", "")
    text = F.when(F.col("record_no") == 0, F.ltrim(text, F.lit(BYTE_ORDER_MARK))).otherwise(text)
    return single.unionByName(several).select("file_name", "record_no", text.alias("record"))


def cell_text(cell: Column) -> Column:
    """A cell's text without its comma and quotes; null when empty."""
    quoted = F.replace(F.regexp_extract(cell, f'^,"({QUOTED})', 1), F.lit('""'), F.lit('"'))
    text = F.when(F.startswith(cell, F.lit(',"')), F.concat(quoted, F.regexp_replace(cell, f'^,"{QUOTED}"?', "")))
    text = F.coalesce(text, F.substr(cell, F.lit(2)))
    return F.when(text != "", text)


def bind_by_header(records: DataFrame) -> DataFrame:
    """``file_name``, ``line_no``, the whole record as ``line``, and the wanted
    cells by name: null where the column or cell is missing or empty."""
    names = [*EXTRA_FIELDS, *HISTORY_TEXT_FIELDS]
    cells = F.regexp_extract_all(F.concat(F.lit(","), F.col("record")), F.lit(f"({CELL_OF_RECORD})"))
    header = F.reverse(F.transform(cells, cell_text))
    places = records.where("record_no = 0").select("file_name", header.alias("_names")).select(
        "file_name",
        *(
            F.when(F.array_contains("_names", n), F.size("_names") - F.array_position("_names", n) + 1).alias(f"_{n}")
            for n in names
        ),
    )
    data = records.where("record_no > 0").select(
        "file_name", F.col("record_no").cast("bigint").alias("line_no"), F.col("record").alias("line"), cells.alias("_cells")
    )
    return data.join(places, "file_name").select(
        "file_name", "line_no", "line", *(cell_text(F.get("_cells", F.col(f"_{n}").cast("int") - 1)).alias(n) for n in names)
    )


def read_history_csv(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """Every CSV file under ``root`` (recursively) as history rows."""
    lines = text_lines(spark.read.option("pathGlobFilter", pattern), root)
    return bind_by_header(csv_records(lines, root)).drop("line")

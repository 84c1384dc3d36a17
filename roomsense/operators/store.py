"""The stored readings table: creation, row ids, appends, merges, replays.

The table lives in the session catalog (``database.table``), so the same code
writes to a Parquet, Hive or lakehouse table. A JDBC writer is offered for
relational stores reached over the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.operators.ordered import running
from roomsense.schema import LABEL, MEASUREMENTS, STORED_KEY, STORED_SCHEMA
from roomsense.session import materialised

KEY_PROPERTY = "roomsense.key"
VALUE_COLUMNS = list(MEASUREMENTS) + [LABEL]


def _ddl() -> str:
    cols = []
    for f in STORED_SCHEMA.fields:
        cols.append(f"`{f.name}` {f.dataType.simpleString().upper()}{'' if f.nullable else ' NOT NULL'}")
    return ", ".join(cols)


def ensure_table(spark: SparkSession, database: str, table: str, location: str | None = None) -> str:
    """Create the database and the stored readings table when absent.

    An existing table and its rows are left untouched. Returns the table's
    qualified name.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    name = f"`{database}`.`{table}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl()}) USING parquet TBLPROPERTIES ('{KEY_PROPERTY}' = '{STORED_KEY}')")
    return name


def schema_report(spark: SparkSession, name: str) -> DataFrame:
    """position, name, type, nullable, is_key of the stored table's columns.

    File-based tables know no keys and store every column as nullable, so the
    key, which is never null, is named by a property of the table.
    """
    key = spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == KEY_PROPERTY).first()
    actual = spark.table(name).schema
    declared = {f.name: f for f in STORED_SCHEMA.fields}
    rows = []
    for i, f in enumerate(actual.fields):
        d = declared.get(f.name)
        if d is None or d.dataType != f.dataType:
            raise ValueError(f"{name}: column {f.name} {f.dataType.simpleString()} does not match the stored schema")
        is_key = key is not None and key["value"] == f.name
        rows.append((i + 1, f.name, f.dataType.simpleString().upper(), f.nullable and not is_key, is_key))
    return spark.createDataFrame(rows, "position int, name string, type string, nullable boolean, is_key boolean")


def max_id(table: DataFrame) -> int:
    """The largest stored id, 0 when the table is empty."""
    row = table.agg(F.max(STORED_KEY).alias("m")).collect()[0]
    return int(row["m"] or 0)


def number_rows(df: DataFrame, group_col: str, order_col: str, start: int, out: str = "id") -> DataFrame:
    """Number rows start+1, start+2, ... in (group_col, order_col) order.

    Never one window over all rows: positions are running counts within
    ranges of ``order_col`` inside each group, offset by the row counts of the
    groups before it. Groups are sorted into partitions, each of which is summed
    up on its own, offset by the partitions before it.
    """
    x = df.withColumn("_one", F.lit(1))
    ranked = running(x, [group_col], [order_col], [("_rank", "sum", "_one")], inclusive=True)
    groups = ranked.select(group_col, "total__rank").distinct().orderBy(group_col)
    groups = materialised(groups.withColumn("_part", F.spark_partition_id()), "group-sizes")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = groups.groupBy("_part").agg(F.sum("total__rank").alias("_n"))
    parts = parts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_part_offset"))
    before = Window.partitionBy("_part").orderBy(group_col).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("_part_offset") + F.coalesce(F.sum("total__rank").over(before), F.lit(0))
    offsets = groups.join(parts, "_part").select(group_col, offset.alias("_group_offset"))
    numbered = ranked.join(offsets, group_col)
    return numbered.withColumn(out, (F.lit(start) + F.col("_group_offset") + F.col("_rank")).cast("bigint")).drop(
        "_one", "_rank", "total__rank", "_group_offset"
    )


def append_readings(spark: SparkSession, name: str, rows: DataFrame, group_col: str, order_col: str) -> DataFrame:
    """Append ``rows`` (the six value columns plus ordering columns) under new
    ids above every stored id. Returns the appended rows as written."""
    start = max_id(spark.table(name))
    numbered = number_rows(rows, group_col, order_col, start)
    stored = numbered.select(
        F.col("id").cast("bigint").alias("id"),
        *[F.col(c).cast("float").alias(c) for c in MEASUREMENTS],
        F.col(LABEL).cast("int").alias(LABEL),
    )
    stored.write.insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name).where(F.col("id") > start)


def jdbc_append(rows: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append rows to a relational table over JDBC (the store may fill ``id``)."""
    rows.write.jdbc(url, table, mode="append", properties=properties)


def values_match(left: DataFrame, right: DataFrame, columns: Sequence[str] = VALUE_COLUMNS):
    """Null-safe equality on every value column (NaN equals NaN in Spark)."""
    cond = None
    for c in columns:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def new_value_combinations(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct incoming value combinations that match no stored row."""
    distinct = incoming.select(*VALUE_COLUMNS).dropDuplicates()
    existing = stored.select(*VALUE_COLUMNS)
    return distinct.join(existing, values_match(distinct, existing), "left_anti")


def replay_duplicates(stored: DataFrame) -> DataFrame:
    """Groups of stored rows repeating the same values under different ids."""
    return (
        stored.groupBy(*VALUE_COLUMNS)
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("copies") >= 2)
        .select("first_id", "copies", "ids")
    )


def hash_split(df: DataFrame, key_cols: Sequence[str], train_share: float, seed: int, out: str = "split") -> DataFrame:
    """Label each row 'train' or 'test' from a hash of its key and a seed.

    The side depends only on the key and the seed: reruns, other partitionings
    and subsets of rows give every key the same side.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(*[F.col(c) for c in key_cols], F.lit(seed)), F.lit(buckets))
    return df.withColumn(out, F.when(h < F.lit(int(train_share * buckets)), "train").otherwise("test"))

"""Web archives: pages as WARC records, written and read by Spark.

Payloads are held as a table of chunks, one row for each record and chunk
number. An oversized payload becomes a segmented record, a first record and
continuations, so that no reader has to hold it whole: its digest is carried
from chunk to chunk. A page whose payload an earlier page has already is stored
as a revisit without payload.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.llm.tables import let, written
from roomsense.session import new_run_dir
from roomsense.sources.tables import read_table

CHUNK_CHARS = 1 << 16
#: Starts each record; between records stand two line ends.
START = "WARC/1.0\r\n"
BETWEEN = "\r\n\r\n" + START
HEX_TO_BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base32, as archives state it: every five hex digits are four
    digits of 32."""
    groups = F.sequence(F.lit(0), F.lit(7))
    return let(
        F.sha1(payload),
        lambda digest: F.array_join(
            F.transform(
                groups,
                lambda i: F.translate(F.lpad(F.conv(F.substring(digest, i * 5 + 1, 5), 16, 32), 4, "0"), *HEX_TO_BASE32),
            ),
            "",
        ),
    )


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages with payload, its size and digest, and for each page whose payload
    of ``least_bytes`` or more another has too, the smallest page_id that has it.

    Only ids and digests are compared and shuffled. Equal payloads are counted
    together before the shuffle, however many there are."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")).withColumns({
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": payload_digest(F.encode("payload", "UTF-8")),
    })
    facts = written(rows.drop("payload", "url"), "archive-digests").where(F.col("payload_bytes") >= least_bytes)
    first = facts.groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    repeated = first.where("n > 1").drop("n")
    revisits = facts.join(repeated, "payload_digest").where("page_id > first").select("page_id", "payload_digest", "first").distinct()
    return rows.join(revisits, ["page_id", "payload_digest"], "left").withColumnRenamed("first", "refers_to")


def write_archives(pages: DataFrame, path: str, chunk_chars: int = CHUNK_CHARS) -> None:
    """Writes compressed WARC files from the rows of ``with_revisits``.

    Chunks end after ``chunk_chars`` characters, and also inside any text that
    looks like the start of a record, so that records can be told apart by
    their start alone."""
    stored = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise("")
    inside = F.split(stored, r"(?<=\r\n\r\nWARC)(?=/1\.0\r\n)")
    chunks = F.flatten(
        F.transform(
            inside,
            lambda part: F.transform(
                F.sequence(F.lit(0), F.floor((F.greatest(F.length(part), F.lit(1)) - 1) / chunk_chars)),
                lambda i: F.substring(part, (i * chunk_chars + 1).cast("int"), F.lit(chunk_chars)),
            ),
        )
    )
    named = pages.withColumn("record", F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">")))
    rows = named.select("*", F.size(chunks).alias("chunk_count"), F.posexplode(chunks).alias("chunk", "body")).drop("payload")
    first = F.col("chunk") == 0
    revisit = F.col("refers_to").isNotNull()

    def field(name: str, value: Column, where: Column = F.lit(True)) -> Column:
        return F.when(where & value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))).otherwise("")

    own_name = F.when(first, F.col("record")).otherwise(F.concat(F.expr("substring(record, 1, length(record) - 1)"), F.lit(":"), F.col("chunk"), F.lit(">")))
    head = F.concat(
        F.lit(START),
        field("WARC-Type", F.when(~first, "continuation").when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", own_name),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", ""), first),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest"), first),
        field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"), first & revisit),
        field("WARC-Segment-Number", F.col("chunk") + 1, F.col("chunk_count") > 1),
        field("WARC-Segment-Origin-ID", F.col("record"), ~first),
        field("WARC-Segment-Total-Length", F.col("payload_bytes"), ~first & (F.col("chunk") == F.col("chunk_count") - 1)),
        field("Page-Number", F.col("page_id"), first),
        field("Page-First-Number", F.col("refers_to"), first & revisit),
        field("Page-Bytes", F.col("payload_bytes"), first),
        field("Content-Length", F.octet_length("body")),
    )
    text = F.concat(head, F.lit("\r\n"), "body", F.lit("\r\n"))
    rows.select(text).write.option("lineSep", "\r\n").option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of archives that ``write_archives`` wrote: one row for
    each record and chunk number, with the header fields of the record."""
    raw = spark.read.option("lineSep", BETWEEN).text(path)
    cut = raw.select(F.regexp_replace("value", r"\A\s*WARC/1\.0\r\n", "").alias("value")).where("value != ''")
    at = F.instr("value", "\r\n\r\n")
    cut = cut.select(F.substring("value", F.lit(1), at + 1).alias("head"), F.substring("value", at + 4, F.length("value")).alias("body"))

    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract("head", rf"(?m)^{name}: (.*)$", 1), F.lit(""))

    rows = cut.select(
        F.coalesce(field("WARC-Segment-Origin-ID"), field("WARC-Record-ID")).alias("record"),
        (F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(1)) - 1).alias("chunk"),
        field("WARC-Segment-Number").isNotNull().alias("segmented"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Payload-Digest").alias("digest"),
        field("Page-Number").cast("long").alias("page_id"),
        field("Page-First-Number").cast("long").alias("refers_to"),
        field("Page-Bytes").cast("long").alias("page_bytes"),
        field("Content-Length").cast("long").alias("size"),
        F.encode("body", "UTF-8").alias("body"),
    )
    # The last record of a file still has the line ends that follow it.
    return rows.withColumn("body", F.expr("substring(body, 1, cast(size as int))"))


def digest_chunks(chunks: DataFrame) -> DataFrame:
    """Size and digest of each segmented record, taken chunk by chunk: one
    chunk at a time is in memory, and the digest so far goes with the record."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        record, digest, size = None, None, 0

        def done() -> pd.DataFrame:
            code = base64.b32encode(digest.digest()).decode()
            return pd.DataFrame({"record": [record], "read_bytes": [size], "read_digest": [code]})

        for batch in batches:
            for name, body in zip(batch["record"], batch["body"], strict=True):
                if name != record:
                    if record is not None:
                        yield done()
                    record, digest, size = name, hashlib.sha1(), 0
                digest.update(body)
                size += len(body)
        if record is not None:
            yield done()

    ordered = chunks.select("record", "chunk", "body").repartition("record").sortWithinPartitions("record", "chunk")
    return ordered.mapInPandas(run, "record string, read_bytes long, read_digest string")


def records(chunks: DataFrame) -> DataFrame:
    """One row for each page of the archives, with what its payload measures.
    A revisit has the size and digest that its header states."""
    parts = digest_chunks(chunks.where("segmented"))
    heads = chunks.where("chunk = 0").withColumns({
        "own_bytes": F.octet_length("body").cast("long"),
        "own_digest": payload_digest(F.col("body")),
    }).drop("body")
    stated = F.regexp_replace("digest", "^sha1:", "")
    revisit = F.col("record_type") == "revisit"
    return heads.join(parts, "record", "left").select(
        "page_id",
        F.when(revisit, F.col("page_bytes")).otherwise(F.coalesce("read_bytes", "own_bytes")).alias("payload_bytes"),
        F.when(revisit, stated).otherwise(F.coalesce("read_digest", "own_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
        (revisit | (stated == F.coalesce("read_digest", "own_digest"))).alias("intact"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to archives and lists what the archives hold."""
    path = f"{new_run_dir(spark, 'archives')}/warc"
    write_archives(with_revisits(read_table(spark, data_dir, "pages")), path)
    return records(read_archives(spark, path))

"""Fingerprints of documents from closed syncmers.

A run of K words is an anchor if the smallest hash among its inner runs of S
words is the first or the last of them. That depends on the run alone, so an
edit moves no anchor outside the words it touches, and texts that share a
passage share its anchors in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.llm.tables import let, words
from roomsense.sources.tables import read_table

K, S = 4, 2
#: Ranges of neighbouring documents for each of the session's shuffle partitions.
RANGES = 4


def anchors(text: Column) -> Column:
    """Hashes of a text's anchors in the order of their places. A text with
    fewer than K words, or none, has one anchor, the hash of all its words."""

    def chosen(hashes: Column) -> Column:
        n = F.size(hashes)
        inner = F.transform(F.sequence(F.lit(0), n - S), lambda i: F.xxhash64(*(hashes[i + j] for j in range(S))))

        def closed(small: Column) -> Column:
            def at_edge(i: Column) -> Column:
                least = F.least(*(small[i + j] for j in range(K - S + 1)))
                return (least == small[i]) | (least == small[i + K - S])

            places = F.filter(F.sequence(F.lit(0), n - K), at_edge)
            return F.transform(places, lambda i: F.xxhash64(*(hashes[i + j] for j in range(K))))

        return F.when(n >= K, let(inner, closed))

    def whole_if_none(hashes: Column) -> Column:
        return let(
            F.coalesce(chosen(hashes), F.array().cast("array<bigint>")),
            lambda found: F.when(F.size(found) > 0, found).otherwise(F.array(F.xxhash64(hashes))),
        )

    return let(F.transform(words(text), lambda w: F.xxhash64(w)), whole_if_none)


def likeness(a: Column, b: Column) -> Column:
    """Twice the shared anchors over the anchors of both, repeats not counted."""
    return let(
        F.struct(F.array_distinct(a).alias("a"), F.array_distinct(b).alias("b")),
        lambda x: 2 * F.size(F.array_intersect(x["a"], x["b"])) / (F.size(x["a"]) + F.size(x["b"])).cast("double"),
    )


def fingerprint(found: Column) -> Column:
    """The anchors as text, eight hex digits each."""
    return F.array_join(F.transform(found, lambda h: F.right(F.lpad(F.hex(h), 16, "0"), F.lit(8))), "")


def with_next_text(docs: DataFrame, ranges: int = RANGES) -> DataFrame:
    """Each document with the text of the next by ascending doc_id; after the
    last comes the first. Null text counts as empty, a null doc_id comes first,
    and rows with one doc_id stand in the order of their texts' hashes.

    Documents are dealt to ranges of ids with about as many rows each. The first
    of each range also goes to the range before it, so no order of all rows is
    needed.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = ranges * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)]
    cuts = sorted(set(rows.agg(F.percentile_approx("doc_id", shares, 10 * parts)).first()[0] or []))
    limits = F.array(*map(F.lit, cuts)).cast("array<bigint>")
    number = F.size(F.filter(limits, lambda c: c < F.col("doc_id")))
    placed = rows.withColumns({
        "tie": F.xxhash64("text"),
        "part": F.when(F.col("doc_id").isNull(), 0).otherwise(number),
    })
    edges = placed.groupBy("part").agg(F.min(F.struct("doc_id", "tie")).alias("first")).orderBy("part").collect()
    firsts = [F.lit(None)] * (len(cuts) + 1)
    for i, edge in enumerate(edges):
        doc_id, tie = edge["first"]
        firsts[edge["part"]] = F.struct(F.lit(doc_id).cast("long").alias("id"), F.lit(tie).alias("tie"), F.lit(edges[i - 1]["part"]).alias("before"))
    first = F.array(*firsts).cast("array<struct<id:bigint,tie:bigint,before:int>>")[F.col("part")]
    is_first = F.col("doc_id").eqNullSafe(first["id"]) & (F.col("tie") == first["tie"])
    copies = F.array(
        F.struct(F.col("part").alias("within"), F.lit(False).alias("extra")),
        F.struct(F.when(is_first, first["before"]).alias("within"), F.lit(True).alias("extra")),
    )
    dealt = placed.select("doc_id", "text", "tie", F.inline(copies)).where("within is not null")
    order = Window.partitionBy("within").orderBy("extra", "doc_id", "tie")
    return dealt.withColumn("next_text", F.lead("text").over(order)).where("not extra").select(
        "doc_id", "text", "next_text"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with that of an edited text,
    whose second half is the start of the next document, and with that of the
    next document itself."""
    rows = with_next_text(read_table(spark, data_dir, "documents"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = rows.withColumn("edited", edited).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        F.struct(anchors(F.col("text")).alias("own"), anchors(F.col("edited")).alias("edited"), anchors(F.col("next_text")).alias("next")).alias("a"),
    )
    out = let(
        F.col("a"),
        lambda a: F.struct(
            fingerprint(a["own"]).alias("fingerprint"),
            fingerprint(a["edited"]).alias("edited_fingerprint"),
            likeness(a["own"], a["edited"]).alias("near_edited"),
            likeness(a["own"], a["next"]).alias("near_next"),
        ),
    )
    return rows.select("doc_id", "n_chars", "edited_sha256", F.inline(F.array(out)))

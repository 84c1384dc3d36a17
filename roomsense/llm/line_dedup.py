"""Removal of repeated lines, exact or with one word changed.

Two lines are one word edit apart if taking one word out of either, at the same
place, leaves the same words, or if taking one out of the longer leaves the
shorter. So each line sends out hashes of all its variants with one word less,
with and without the place. Lines that meet with a place are all near each
other, and each is compared with the earliest. Those that meet without one are
near the whole line among them, but not always each other: they are compared
with the whole line, and that with the earliest of them. Lines are ordered by
doc_id and line number.

Near lines share their first or their last half. Only lines that share a half
with another send out variants, so lines without a near one cost little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.key_filters import likely
from roomsense.llm.tables import BLANKS, let, words, written
from roomsense.sources.tables import read_table

#: Shorter lines count as repeated only if they are equal.
LEAST_WORDS = 8
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 2**64))
#: What a key stands for: the line itself, or the line without one word, at any
#: place or at a certain one.
WHOLE, SHORTENED, PLACED = 0, 1, 2
#: Keys that a task hands over at once.
KEYS_AT_ONCE = 2**19


def word_hashes(line: Column) -> Column:
    return F.transform(words(line), lambda w: F.xxhash64(w))


def lines(docs: DataFrame) -> DataFrame:
    """The lines that hold words: (doc_id, line, hash, tokens)."""
    rows = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "value"))
    # A filter on the words themselves would cut each line into words twice.
    rows = rows.where(F.col("value").rlike(f"[^{BLANKS}]")).select("doc_id", "line", word_hashes(F.col("value")).alias("tokens"))
    return rows.withColumn("hash", F.xxhash64("tokens"))


def chosen_lines(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """(hash, doc_id, line, tokens) of some lines, given by the first three.
    A filter of their places stops nearly all others before the exchange."""
    key = F.xxhash64("doc_id", "line").alias("key")
    held = written(chosen.select("hash", "doc_id", "line", key), "chosen-lines")
    cut = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "value")).select("doc_id", "line", "value", key)
    found = likely(cut, held).drop("key").join(held, ["doc_id", "line"])
    return found.select("hash", "doc_id", "line", word_hashes(F.col("value")).alias("tokens"))


def halves(tokens: Column) -> Column:
    """Hashes of a line's first and last words: as many as half of its own
    words less one, or half of those of a line with one word more."""
    n = F.size(tokens)
    sizes = F.array_distinct(F.array(F.floor((n - 1) / 2).cast("int"), F.floor(n / 2).cast("int")))
    return F.flatten(
        F.transform(sizes, lambda m: F.array(F.xxhash64(F.slice(tokens, F.lit(1), m), m), F.xxhash64(m, F.slice(tokens, n - m + 1, m))))
    )


def variants(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of a line's words, and of the rest without each word in turn."""
    mixed = tokens.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    powers = np.full(len(mixed), FACTOR)
    powers[0] = 1
    terms = mixed * np.multiply.accumulate(powers)
    before = np.add.accumulate(terms)
    whole = before[-1]
    return whole, before - terms + (whole - before) * INVERSE


def emitted(near: DataFrame) -> DataFrame:
    """(key, kind, hash, doc_id, line) for each line and variant."""

    def frame(batch: pd.DataFrame, keys: list[np.ndarray], end: int) -> pd.DataFrame:
        sizes = np.array([len(k) for k in keys])
        kinds = [np.repeat(np.array([WHOLE, SHORTENED, PLACED], np.int8), [1, n // 2, n // 2]) for n in sizes]
        owners = batch.iloc[end - len(keys) : end]
        columns = {c: np.repeat(owners[c].to_numpy(), sizes) for c in ("hash", "doc_id", "line")}
        return pd.DataFrame({"key": np.concatenate(keys).view(np.int64), "kind": np.concatenate(kinds)} | columns)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, held = [], 0
            for end, tokens in enumerate(batch["tokens"], 1):
                whole, less = variants(np.asarray(tokens, np.int64))
                place = (np.arange(len(less), dtype=np.uint64) + np.uint64(1)) * np.uint64(0xA0761D6478BD642F)
                keys.append(np.concatenate([[whole], less, less ^ place]))
                held += len(keys[-1])
                if held >= KEYS_AT_ONCE or end == len(batch):
                    yield frame(batch, keys, end)
                    keys, held = [], 0

    return near.mapInPandas(run, "key long, kind byte, hash long, doc_id long, line int")


def shared_keys(rows: DataFrame, purpose: str) -> DataFrame:
    """The keys that lines with different hashes have."""
    ends = rows.groupBy("key").agg(F.min("hash").alias("low"), F.max("hash").alias("high"))
    return written(ends.where("low != high").select("key"), purpose)


def near_pairs(sent: DataFrame) -> DataFrame:
    """(hash, kept): lines with an earlier one that they are near to."""
    own = F.struct("doc_id", "line", "hash")
    whole = F.col("kind") == WHOLE
    met = sent.groupBy("key").agg(
        F.min(F.when(whole, own)).alias("whole"),
        F.min(F.when(~whole, own)).alias("less"),
        F.max(F.when(F.col("kind") == PLACED, F.col("hash"))).alias("high"),
        F.min(F.when(F.col("kind") == PLACED, F.col("hash"))).alias("low"),
    )
    met = met.where("(whole is not null and less is not null) or low != high")
    kept = F.when(F.col("kind") == SHORTENED, F.col("whole")).otherwise(F.col("less"))
    return sent.join(met, "key").withColumn("kept", kept).where(F.col("kept") < own).select("hash", F.col("kept.hash").alias("kept")).distinct()


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether two lists of words differ by one word changed, added or left out."""
    places = F.sequence(F.lit(0), F.greatest(F.size(a), F.size(b)) - 1)
    same_start = F.size(F.filter(places, lambda i: F.slice(a, F.lit(1), i + 1) == F.slice(b, F.lit(1), i + 1)))
    return let(
        same_start,
        lambda k: (F.slice(a, k + 2, F.size(a)) == F.slice(b, k + 2, F.size(b)))
        | (F.slice(a, k + 2, F.size(a)) == F.slice(b, k + 1, F.size(b)))
        | (F.slice(a, k + 1, F.size(a)) == F.slice(b, k + 2, F.size(b))),
    )


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, line) of every line that an earlier one equals or, from
    ``least_words`` on, nearly equals, even if that one goes itself. Lines of rows that repeat a doc_id count
    as one; lines of a null doc_id are compared with none."""
    source = lines(docs.where("doc_id is not null"))
    long = F.size("tokens") >= least_words - 1
    rows = written(source.select("doc_id", "line", "hash", F.when(long, halves(F.col("tokens"))).alias("halves")), "lines")
    place = F.struct("doc_id", "line")
    found = written(rows.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")), "distinct-lines")

    keyed = rows.select("hash", F.explode("halves").alias("key"))
    shared = shared_keys(keyed, "shared-halves")
    alike = likely(keyed, shared).join(shared, "key").select("hash").distinct().join(found, "hash").select("hash", "first.doc_id", "first.line")
    near = chosen_lines(docs, alike).where(F.xxhash64("tokens") == F.col("hash"))
    near = written(near.dropDuplicates(["hash"]), "near-lines")
    sent = written(emitted(near), "line-variants")
    pairs = near_pairs(written(likely(sent, shared_keys(sent, "shared-variants")), "likely-variants"))
    tokens = near.select("hash", "tokens")
    checked = pairs.join(tokens, "hash").join(tokens.select(F.col("hash").alias("kept"), F.col("tokens").alias("kept_tokens")), "kept")
    checked = checked.where(F.greatest(F.size("tokens"), F.size("kept_tokens")) >= least_words)
    changed = checked.where(one_edit_apart(F.col("tokens"), F.col("kept_tokens"))).select("hash").distinct().withColumn("changed", F.lit(True))

    judged = found.join(changed, "hash", "left").where("changed or first != last")
    again = rows.select("hash", "doc_id", "line").join(judged.select("hash", "first", "changed"), "hash")
    return again.where(F.col("changed").isNotNull() | (F.struct("doc_id", "line") != F.col("first"))).select("doc_id", "line").distinct()


def without_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The rows with the lines that stay; ``removed`` counts those that go, and
    replaces a column of that name. Rows without words are left as they are."""
    gone = repeated_lines(docs, least_words).groupBy("doc_id").agg(F.collect_list("line").alias("gone_lines")).withColumnRenamed("doc_id", "gone_id")
    rows = docs.join(gone, docs["doc_id"] == gone["gone_id"], "left")
    lines_gone = gone["gone_lines"]
    kept = F.filter(F.split(docs["text"], "\n"), lambda value, i: ~F.array_contains(lines_gone, i))
    text = F.when(lines_gone.isNull(), docs["text"]).otherwise(F.array_join(kept, "\n"))
    return rows.select(
        *(text.alias(c) if c == "text" else docs[c] for c in docs.columns if c != "removed"),
        F.coalesce(F.size(lines_gone), F.lit(0)).alias("removed"),
    )


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without lines that stand earlier already."""
    return without_repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "removed")

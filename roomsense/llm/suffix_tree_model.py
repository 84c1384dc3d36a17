"""A language model with contexts of variable length, for scoring texts.

The model is a probabilistic suffix tree over words. A word or a pair of words
becomes a context if it is frequent enough and what follows it diverges from
what follows its shorter suffix. Each token is scored in the longest context
that its predecessors end with. A context knows the chances of its frequent
successors; what they leave over goes to all other words in proportion to the
chances that the shorter context gives them, down to the smoothed word counts.

The logarithm of a text's chance is a sum over its words, pairs and triples:
each adds what it changes against the shorter context, and as a context the
factor for its other successors. So the tree is one distributed table with a
number for each of them, and texts look theirs up by a join. The most frequent
entries are sent to every task, which spares the join most of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.key_filters import FILTER_BITS, key_filter, may_hold
from roomsense.llm.tables import words, written
from roomsense.sources.tables import read_table

#: Occurrences that a context, or a context with its successor, needs.
LEAST = 8
#: No more than 2**18 words, 2**18 pairs and 2**18 triples can have this share of
#: all tokens. So many entries are sent to every task, the most frequent ones. All
#: others are joined.
SENT_SHARE = 2.0**-18
#: Log-likelihood (nats) that a context must gain on the training texts.
LEAST_GAIN = 8.0
#: Tokens that a task handles at once, and runs of words that it counts before it
#: hands them on. Both bound its memory.
PIECE, COUNTED = 2**18, 2**21
#: Groups of places that are counted apart.
PLACE_GROUPS = 512
HELD_OUT_FOLD, FOLDS = 1, 5


def tokens(docs: DataFrame, held_out: Column) -> DataFrame:
    """Hashes of each text's words, then one end token."""
    hashes = F.concat(F.transform(words(F.col("text")), lambda w: F.xxhash64(w)), F.array(F.xxhash64(F.lit("\n"))))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), hashes.alias("tokens"))


def hashed(keys: np.ndarray) -> np.ndarray:
    """The same as Spark's xxhash64 of each number."""
    one, two, three, four, five = (
        np.uint64(x) for x in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
    )
    turned = lambda x, n: (x << np.uint64(n)) | (x >> np.uint64(64 - n))
    x = (five + np.uint64(42 + 8)) ^ (turned(keys.view(np.uint64) * two, 31) * one)
    x = turned(x, 27) * one + four
    x = (x ^ (x >> np.uint64(33))) * two
    x = (x ^ (x >> np.uint64(29))) * three
    return (x ^ (x >> np.uint64(32))).view(np.int64)


def joined_key(context: Column, suffix: Column) -> Column:
    """Key of a pair by its two words, or of a triple by its two pairs."""
    return F.xxhash64(context).bitwiseXOR(suffix)


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about PIECE tokens, or of one longer text."""
    for batch in batches:
        ends = np.cumsum(np.diff(batch.column("tokens").offsets.to_numpy()), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, done + PIECE, "right")))
            yield batch.slice(start, end - start)
            start = end


def flattened(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens, marks at the texts' first ones, and the texts' starts."""
    starts = column.offsets.to_numpy()[:-1].astype(np.int64) - column.offsets[0].as_py()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    first = np.zeros(len(flat), bool)
    first[starts] = True
    return flat, first, starts


def runs(flat: np.ndarray, first: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Keys of the words, pairs and triples that end at each token, with marks
    at those that lie within one text."""
    pairs = np.roll(hashed(flat), 1) ^ flat
    triples = np.roll(hashed(pairs), 1) ^ pairs
    return [(flat, np.ones(len(flat), bool)), (pairs, ~first), (triples, ~(first | np.roll(first, 1)))]


def frequent_places(training: DataFrame, shorter: np.ndarray, size: int) -> np.ndarray:
    """Bits for the places of all pairs or triples, as size says, that may be
    frequent. Most runs are rare, so only their places are counted first: tasks
    exchange four bytes for each, its place and its count up to LEAST."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, *_ in known_runs(batches, shorter, size):
            place, n = np.unique(keys & (FILTER_BITS - 1), return_counts=True)
            packed = (place << 4 | np.minimum(n, LEAST)).astype(np.uint32)
            cuts = np.searchsorted(place, np.arange(1, PLACE_GROUPS) * (FILTER_BITS // PLACE_GROUPS))
            parts = [part.tobytes() for part in np.split(packed, cuts)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PLACE_GROUPS), pa.int32()), pa.array(parts, pa.binary())], names=["part", "packed"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (row for batch in batches for row in zip(batch["part"].to_pylist(), batch["packed"], strict=True))
        for part, rows in groupby(parts, itemgetter(0)):
            counts = np.zeros(FILTER_BITS // PLACE_GROUPS, np.uint8)
            for _, packed in rows:
                packed = np.frombuffer(packed.as_buffer(), np.uint32)
                place = (packed >> 4) % len(counts)
                counts[place] = np.minimum(counts[place] + (packed & 15), LEAST)
            bits = np.packbits(counts >= LEAST, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([bits], pa.binary())], names=["part", "bits"])

    sent = training.select("tokens").mapInArrow(run, "part int, packed binary")
    found = sent.repartition("part").sortWithinPartitions("part").mapInArrow(add, "part int, bits binary").toArrow()
    out = np.zeros((PLACE_GROUPS, FILTER_BITS // PLACE_GROUPS // 64), np.uint64)
    for part, bits in zip(found["part"].to_pylist(), found["bits"].to_pylist(), strict=True):
        out[part] = np.frombuffer(bits, np.uint64)
    return out.ravel()


def known_runs(batches: Iterator[pa.RecordBatch], shorter: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Keys, contexts and suffixes of the pairs or triples whose two runs with
    one word less are frequent, about COUNTED at a time."""
    waiting, count = [], 0
    for batch in pieces(batches):
        flat, first, _ = flattened(batch.column("tokens"))
        found = runs(flat, first)
        parts, (keys, within) = found[size - 2][0], found[size - 1]
        known = may_hold(shorter, parts)
        at = np.flatnonzero(within & known & np.roll(known, 1))
        waiting.append((keys[at], parts[at - 1], parts[at]))
        count += len(at)
        if count > COUNTED:
            yield tuple(np.concatenate(x) for x in zip(*waiting, strict=True))
            waiting, count = [], 0
    if waiting:
        yield tuple(np.concatenate(x) for x in zip(*waiting, strict=True))


def count_runs(training: DataFrame, shorter: DataFrame, size: int) -> DataFrame:
    """(context, suffix, n) of the frequent pairs or triples, as size says, by
    the keys of the two runs with one word less."""
    known = key_filter(shorter.where(F.col("n") >= LEAST))
    frequent = frequent_places(training, known, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs_found in known_runs(batches, known, size):
            at = may_hold(frequent, runs_found[0])
            keys, context, suffix = (x[at] for x in runs_found)
            _, place, n = np.unique(keys, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(context[place]), pa.array(suffix[place]), pa.array(n, pa.int64())], names=["context", "suffix", "n"]
            )

    counted = training.select("tokens").mapInArrow(run, "context long, suffix long, n long")
    return counted.groupBy("context", "suffix").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST)


def grow(counted: DataFrame, shorter: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tests each context's successors against the shorter context.

    ``shorter`` has (key, n, chance) of the runs with one word less. Gives the
    same for the counted ones, with what each adds to its text's log chance,
    and (key, n, value) of the contexts kept, with their log factor for other
    words.
    """
    suffixes = shorter.select(F.col("key").alias("suffix"), F.col("chance").alias("shorter"))
    entries = written(counted.join(suffixes, "suffix"), "successors")
    sums = entries.groupBy(F.col("context").alias("key")).agg(
        F.sum("n").alias("followed"),
        F.sum(F.col("n") * (F.log("n") - F.col("shorter"))).alias("gained"),
        F.sum(F.exp("shorter")).alias("expected"),
    )
    whole = F.col("n") + 1
    left = 1 - F.col("followed") / whole
    rest = F.log(F.greatest(left, F.lit(1e-12))) - F.log(F.greatest(1 - F.col("expected"), F.lit(1e-12)))
    gain = F.col("n") * ((F.col("gained") - F.col("followed") * F.log(whole)) / whole + left * F.col("value"))
    judged = sums.join(shorter.select("key", "n"), "key").withColumn("value", rest)
    contexts = written(judged.where(gain >= LEAST_GAIN).select("key", "n", "value"), "contexts")
    kept = contexts.select(F.col("key").alias("context"), F.log(F.col("n") + 1).alias("seen"), F.col("value").alias("rest"))
    own = F.log("n") - F.col("seen")
    longer = entries.join(kept, "context", "left").select(
        joined_key(F.col("context"), F.col("suffix")).alias("key"),
        "n",
        F.coalesce(own, "shorter").alias("chance"),
        F.coalesce(own - F.col("shorter") - F.col("rest"), F.lit(0.0)).alias("value"),
    )
    return written(longer, "word-runs"), contexts


def fit(training: DataFrame, counts: DataFrame, whole: float) -> DataFrame:
    """(key, n, known, base, value) of all words, and of the pairs and triples
    that matter: 1 for words, their log chance by word counts, and what each
    adds to its text's log chance."""
    base = F.log((F.col("n") + 0.5) / whole)
    single = counts.select(F.col("token").alias("key"), "n", base.alias("chance"))
    pairs, words_kept = grow(count_runs(training, single, 2), single)
    triples, pairs_kept = grow(count_runs(training, pairs, 3), pairs)
    parts = single.select("key", "n", F.lit(1).alias("known"), F.col("chance").alias("base"), F.col("chance").alias("value"))
    for part in (pairs, words_kept, triples, pairs_kept):
        parts = parts.union(part.where("value != 0").select("key", "n", F.lit(0), F.lit(0.0), "value"))
    summed = parts.groupBy("key").agg(F.max("n").alias("n"), F.sum("known").alias("known"), F.sum("base").alias("base"), F.sum("value").alias("value"))
    return written(summed, "suffix-tree")


def least_sent(tree: DataFrame) -> int:
    """How often an entry must occur to be among those sent to every task."""
    size = F.floor(F.log2("n") * 8)
    sizes = tree.groupBy(size.alias("size")).agg(F.min("n").alias("least"), F.max("n").alias("most"), F.count("*").alias("entries"))
    least, room = 1, int(3 / SENT_SHARE)
    for row in sizes.orderBy(F.desc("size")).collect():
        room -= row.entries
        if room < 0:
            return row.most + 1
        least = row.least
    return least


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Fits the model on the texts that are not held out and scores all.

    Per row: the number of tokens, of those that the training texts have, of
    all training tokens, and the log10 chance of the text by word counts alone
    and by the model. Null text counts as empty and has only its end token.
    Rows that repeat a doc_id are scored each.
    """
    rows = written(tokens(docs, held_out), "tokens")
    training = rows.where("not held_out")
    counts = written(training.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n")), "word-counts")
    total, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    whole = total + 0.5 * (distinct + 1)
    tree = fit(training, counts, whole)
    often = F.col("n") >= least_sent(tree)
    sent = tree.where(often).select("key", "known", "base", "value").toArrow().sort_by("key")
    sent_keys, *sent_values = (sent[c].to_numpy() for c in ("key", "known", "base", "value"))
    held = key_filter(tree)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            flat, first, starts = flattened(batch.column("tokens"))
            text = np.cumsum(first) - 1
            sums, others = np.zeros((3, len(starts))), []
            for keys, within in runs(flat, first):
                at = np.flatnonzero(within & may_hold(held, keys))
                place = np.searchsorted(sent_keys, keys[at])
                here = np.append(sent_keys, 0)[place] == keys[at]
                here &= place < len(sent_keys)
                for total_of, values in zip(sums, sent_values, strict=True):
                    total_of += np.bincount(text[at[here]], values[place[here]], len(starts))
                others.append((text[at[~here]], keys[at[~here]]))
            owner, keys = (np.concatenate(x) for x in zip(*others, strict=True))
            ends = np.append(0, np.cumsum(np.bincount(owner, minlength=len(starts))))
            joined = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[np.argsort(owner, kind="stable")], pa.int64()))
            sizes = np.diff(np.append(starts, len(flat)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("held_out"), pa.array(sizes), *map(pa.array, sums), joined],
                names=["row", "doc_id", "held_out", "n_tokens", "known", "base", "value", "others"],
            )

    kind = dict(docs.dtypes)["doc_id"]
    numbered = rows.withColumn("row", F.monotonically_increasing_id())
    scored = written(
        numbered.mapInArrow(run, f"row long, doc_id {kind}, held_out boolean, n_tokens long, known double, base double, value double, others array<long>"),
        "scored",
    )
    sums = ("known", "base", "value")
    found = (
        scored.select("row", F.explode("others").alias("key"))
        .join(tree.where(~often), "key")
        .groupBy("row")
        .agg(*(F.sum(c).alias(f"joined_{c}") for c in sums))
    )
    known, base, value = (F.col(c) + F.coalesce(f"joined_{c}", F.lit(0.0)) for c in sums)
    unseen = (F.col("n_tokens") - known) * float(np.log(0.5 / whole))
    return scored.drop("others").join(found, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        known.cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        ((base + unseen) / float(np.log(10))).alias("base_score"),
        ((value + unseen) / float(np.log(10))).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, scored by a model that learns from four fifths of them."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(FOLDS))
    return score(read_table(spark, data_dir, "documents"), fold == HELD_OUT_FOLD)

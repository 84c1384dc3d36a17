"""Quality of texts by logistic regression on hashed word n-grams.

A text's features are its words and pairs of neighbouring words, hashed into a
fixed number of buckets and weighed by their share of the text. The weights are
learnt one example at a time by follow-the-regularised-leader updates, which
give each bucket a pace of its own and leave most at zero. A score is one
sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.tables import written
from roomsense.sources.tables import read_table

#: Labelled documents used for fitting, at most; taken by the hash of doc_id.
TRAINING_ROWS = 8_000
BUCKETS_LOG2 = 18
BUCKETS = 1 << BUCKETS_LOG2
#: Passes over the examples, pace, and penalties of the updates.
PASSES, PACE, SMOOTHING, L1, L2 = 8, 0.5, 1.0, 0.02, 1e-4
#: Shares are multiplied by this, so that a text of one feature has this value.
SCALE = 10.0
#: Bytes cut into words at once.
STRETCH = 1 << 18

#: Kinds of bytes: blanks and controls 0, letters and digits 1, signs 2. All
#: characters beyond ASCII count as letters.
KINDS = np.array([0 if b < 33 or b == 127 else 1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)
FACTORS = np.random.default_rng(1).integers(0, 2**63, 4096, np.uint64) * np.uint64(2) + np.uint64(1)
MIX, NEXT, SAME = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


class QualityModel(NamedTuple):
    weights: np.ndarray  # by bucket
    bias: float


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


def stretches(text: np.ndarray) -> Iterator[tuple[int, int]]:
    """Borders of pieces of about STRETCH bytes, none within a word."""
    start = 0
    while start < len(text):
        end = start + STRETCH
        while end < len(text) and KINDS[text[end]] == KINDS[text[end - 1]]:
            end += 1
        yield start, min(end, len(text))
        start = end


def word_grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every word and every pair of neighbouring words: the text's number and
    the bucket. A word is a run of letters and digits, or of signs. A word
    that follows itself gives the same pair whatever it is."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, borders, content = texts.buffers()
    borders = np.frombuffer(borders, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(content or b"", np.uint8)[borders[0] : borders[-1]]
    borders = borders - borders[0]
    last, last_text = np.uint64(0), -1
    for start, end in stretches(content):
        piece = content[start:end]
        kinds = KINDS[piece]
        first = np.ones(len(piece), bool)
        first[1:] = kinds[1:] != kinds[:-1]
        first[borders[np.searchsorted(borders, start) : np.searchsorted(borders, end)] - start] = True
        at = np.flatnonzero(first)
        place = np.arange(len(piece)) - np.repeat(at, np.diff(at, append=len(piece)))
        word = mixed(np.add.reduceat(FACTORS[place & 4095] * (piece + np.uint64(1)), at))
        is_word = kinds[at] > 0
        at, word = at[is_word], word[is_word]
        if not len(at):
            continue
        text = np.searchsorted(borders, at + start, "right") - 1
        before, text_before = np.append(last, word[:-1]), np.append(last_text, text[:-1])
        pair = np.where(word == before, SAME, mixed(before * NEXT + word))[text == text_before]
        last, last_text = word[-1], text[-1]
        bucket = np.concatenate([word, pair]) >> np.uint64(64 - BUCKETS_LOG2)
        yield np.concatenate([text, text[text == text_before]]), bucket.astype(np.int64)


def features(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Each text's buckets and their shares, as bytes of int32 and float32."""
    found = list(word_grams(batch["text"]))
    keys = np.concatenate([t * BUCKETS + b for t, b in found]) if found else np.zeros(0, np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    cuts = np.searchsorted(keys, np.arange(1, len(batch["text"])) * BUCKETS)
    buckets = [b.astype(np.int32).tobytes() for b in np.split(keys % BUCKETS, cuts)]
    shares = [(SCALE * c / max(c.sum(), 1)).astype(np.float32).tobytes() for c in np.split(counts, cuts)]
    columns = [batch["doc_id"], batch["quality"], pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "quality", "buckets", "shares"])


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray, int]], passes: int = PASSES) -> QualityModel:
    """Weights from one update for each example and pass. A last bucket of
    constant value holds the bias, which has no penalty."""
    z, squares = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    penalty = np.append(np.full(BUCKETS, L1), 0.0)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        beyond = np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -np.sign(z[at]) * beyond / ((SMOOTHING + np.sqrt(squares[at])) / PACE + L2)

    for _ in range(passes):
        for buckets, shares, quality in examples:
            at, value = np.append(buckets, BUCKETS), np.append(shares, 1.0)
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - quality) * value
            grown = squares[at] + slope * slope
            z[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / PACE * w
            squares[at] = grown
    final = weights(slice(None))
    return QualityModel(final[:-1].astype(np.float32), float(final[-1]))


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Learns from documents whose label ``quality`` is 0 or 1, at most
    ``rows`` of them. Of several labels for one document the largest counts.
    Without any label the model gives every text 0.5."""
    chosen = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
    id_type = examples.schema["doc_id"].dataType.simpleString()
    found = written(
        examples.mapInArrow(lambda batches: map(features, batches), f"doc_id {id_type}, quality int, buckets binary, shares binary"),
        "quality-examples",
    )
    table = found.orderBy(F.xxhash64("doc_id"), "doc_id", "buckets", "shares").select("buckets", "shares", "quality").toArrow()
    return follow_the_leader(
        [
            (np.frombuffer(b, np.int32), np.frombuffer(s, np.float32), q)
            for b, s, q in zip(*(table[c].to_pylist() for c in table.column_names), strict=True)
        ]
    )


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the chance of good quality, for every row.
    Null and empty texts have no features, so the bias alone decides."""
    weights, bias = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            total, count = np.zeros(rows), np.zeros(rows)
            for text, bucket in word_grams(batch["text"]):
                total += np.bincount(text, weights[bucket], rows)
                count += np.bincount(text, minlength=rows)
            value = bias + SCALE * total / np.maximum(count, 1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-value)))], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of several folds by the CRC-32 of its
    doc_id as text; false for null."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is of good quality. A third of the
    documents, marked ``held_out``, is never learnt from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    model = fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )

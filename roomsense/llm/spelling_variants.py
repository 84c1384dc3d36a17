"""Groups of words that are spelling variants of a more frequent word.

Two words are near if one inserted, deleted or replaced character turns one
into the other. They then share either the first or the second half, so each
word is sorted among those that share a half with it. The sorted list is
scanned with an edit matrix of three diagonals: words with a common beginning
share its rows, and once a beginning is more than one edit away, all words that
start with it are skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby
from math import ceil, log2
from operator import itemgetter
from zlib import crc32

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.tables import written
from roomsense.sources.tables import read_table

LEAST_LENGTH, LEAST_COUNT = 5, 3
#: A word is a variant of a near one that is this many times as frequent.
LEAST_RATIO = 2
#: One in so many words of a document loses a character.
ONE_IN = 97
#: Distinct words that a task counts before it hands them on.
COUNTED = 500_000
#: Lists of words with a common half that are longer are split further.
LIST_WORDS = 100_000
#: Rows of the edit matrix before any character: distances on the diagonals
#: below, on and above the main one. 2 stands for all larger distances.
START = (2, 0, 1)


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word of LEAST_LENGTH letters or more occurs, A-Z in lower
    case. Words that the CRC-32 of document and word selects lose a character
    first, as if mistyped. Null texts have no words; a null doc_id counts as
    empty."""
    runs = re.compile("[a-zÀ-ÿ]{%d,}" % LEAST_LENGTH)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for doc, text in zip(batch["doc"], pc.ascii_lower(batch["text"]), strict=True):
                start = crc32(f"{doc}:".encode())
                for word, n in Counter(runs.findall(text.as_py())).items():
                    h = crc32(word.encode(), start)
                    if h % ONE_IN == 0:
                        cut = h % len(word)
                        word = word[:cut] + word[cut + 1 :]
                    counts[word] += n
                if len(counts) > COUNTED:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        if counts:
            yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})

    texts = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(run, "word string, n long").where(F.length("word") >= LEAST_LENGTH)
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def halved(rows: DataFrame) -> DataFrame:
    """Each row twice: listed under the first half of ``rest`` with the second
    one left, and the other way round. Both halves are cut for a word of
    ``size`` characters, so that one with a character more finds its list."""
    half = F.floor(F.col("size") / 2).cast("int")
    other = F.col("size") - half
    first = F.struct(
        F.concat("key", F.lit(">"), F.left("rest", half)).alias("key"),
        F.right("rest", F.length("rest") - half).alias("rest"),
        other.alias("size"),
    )
    second = F.struct(
        F.concat("key", F.lit("<"), F.right("rest", other)).alias("key"),
        F.left("rest", F.length("rest") - other).alias("rest"),
        half.alias("size"),
    )
    return rows.select("word", "n", F.inline(F.array(first, second)))


def lists(counts: DataFrame) -> DataFrame:
    """Every word in all lists that can hold a near one."""
    sizes = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    rows = halved(counts.select("word", "n", sizes).selectExpr("word", "n", "string(size) as key", "word as rest", "size"))
    while True:
        rows = written(rows, "word-lists")
        long = rows.where("size > 1").groupBy("key").count().where(F.col("count") > LIST_WORDS).select("key")
        if long.isEmpty():
            return rows
        rows = rows.join(long, "key", "left_anti").unionByName(halved(rows.join(long, "key", "left_semi")))


def next_row(row: tuple[int, int, int], word: str, depth: int, char: str) -> tuple[int, int, int]:
    """Edit distances of a beginning one character longer."""
    below, here, above = row
    at = word[depth - 1 : depth + 2] if depth else " " + word[:2]
    below = min(below + (at[:1] != char), here + 1, 2)
    here = min(here + (at[1:2] != char), above + 1, below + 1, 2)
    return below, here, min(above + (at[2:3] != char), here + 1, 2)


def scan(word: str, words: list[str], shared: list[int], after: list[int]) -> Iterator[int]:
    """Places of the words in a sorted list that are one edit from ``word``,
    which has as many characters as them or one less. ``shared`` says how many
    characters each has in common with the one before it, and ``after`` where
    the next one stands that has fewer."""
    rows, known, place = [START], 0, 0
    while place < len(words):
        other = words[place]
        depth = min(shared[place], known)
        del rows[depth + 1 :]
        row = rows[depth]
        while depth < len(other) and min(row) < 2:
            row = next_row(row, word, depth, other[depth])
            rows.append(row)
            depth += 1
        known = depth
        if min(row) < 2:
            if row[1 - len(other) + len(word)] == 1:
                yield place
            place += 1
        else:
            place += 1
            while place < len(words) and shared[place] >= depth:
                place = after[place]


def near_in_list(key: str, rows: list[tuple]) -> Iterator[tuple[str, int, int, int | None, str | None]]:
    """For the words of one list: the word, its count, how many near ones the
    list adds, and the most frequent of them with its count."""
    _, words, size, full, counts = zip(*rows, strict=True)
    shared = [0] * len(words)
    for i in range(1, len(words)):
        a, b = words[i - 1], words[i]
        while shared[i] < min(len(a), len(b)) and a[shared[i]] == b[shared[i]]:
            shared[i] += 1
    after, waiting = [len(words)] * len(words), []
    for i, n in enumerate(shared):
        while waiting and shared[waiting[-1]] > n:
            after[waiting.pop()] = i
        waiting.append(i)
    near = [[] for _ in words]
    for i, word in enumerate(words):
        if len(word) > size[0]:
            continue
        for j in scan(word, words, shared, after) if len(words) > 1 else ():
            if len(words[j]) == len(word):
                near[i].append((-counts[j], full[j]))
            elif "<" not in key or not words[j].startswith(word):  # else another list has the pair
                near[i].append((-counts[j], full[j]))
                near[j].append((-counts[i], full[i]))
    for i, found in enumerate(near):
        if found or len(words[i]) == size[0]:
            n, best = min(found, default=(None, None))
            yield full[i], counts[i], len(found), n and -n, best


def near_words(counts: DataFrame) -> DataFrame:
    """Adds to each word and count how many words are near it (``n_near``), and
    the most frequent of them (``near``, ``near_n``); ties go to the smallest."""
    fields = ["word", "n", "n_near", "near_n", "near"]
    schema = "word string, n long, n_near long, near_n long, near string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)
        out = []

        def made() -> pa.RecordBatch:
            types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], fields)

        for key, listed in groupby(rows, itemgetter(0)):
            out.extend(near_in_list(key, list(listed)))
            if len(out) > 50_000:
                yield made()
                out.clear()
        if out:
            yield made()

    dealt = lists(counts).select("key", "rest", "size", "word", "n").repartition("key").sortWithinPartitions("key", "rest")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("order"), "near")))
    found = dealt.mapInArrow(run, schema).groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Adds ``root``: where a word's form, that one's form and so on end. Each
    form is at least LEAST_RATIO times as frequent as its word, which bounds
    the chain; every step doubles the part of it that is known."""
    linked = forms.where("form is not null").select("word", F.col("form").alias("root"))
    most = forms.agg(F.max("n")).first()[0] or 1
    for _ in range(ceil(log2(max(log2(most), 1) / log2(LEAST_RATIO) + 1))):
        linked = written(linked, "word-roots")
        further = linked.select(F.col("word").alias("root"), F.col("root").alias("next"))
        linked = linked.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return forms.join(linked, "word", "left").withColumn("root", F.coalesce("root", "word"))


def variants(counts: DataFrame) -> DataFrame:
    """For each word with its count ``n``: the more frequent word that it is a
    variant of, or null, and the end of that chain."""
    counts = written(counts, "word-counts")
    is_variant = F.col("near_n") >= LEAST_RATIO * F.col("n")
    forms = near_words(counts).select(
        "word", F.when(is_variant, F.col("near")).alias("form"), "n", "n_near", F.when(is_variant, F.col("near_n")).alias("form_n")
    )
    return with_roots(written(forms, "word-forms")).select("word", "form", "root", "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among all words that occur LEAST_COUNT times or more
    in the documents."""
    counts = word_counts(read_table(spark, data_dir, "documents"))
    return variants(counts.where(F.col("n") >= LEAST_COUNT))

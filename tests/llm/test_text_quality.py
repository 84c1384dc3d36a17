"""Quality scores on texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from roomsense.llm import text_quality


def grams(texts):
    """Buckets of every text, in any order."""
    found = [Counter() for _ in texts]
    for text, bucket in text_quality.word_grams(pa.array(texts, pa.string())):
        for t, b in zip(text.tolist(), bucket.tolist(), strict=True):
            found[t][b] += 1
    return found


def test_grams_depend_on_neither_batch_nor_stretch(monkeypatch):
    rng = random.Random(3)
    parts = ["the", "cat", "été", "!!", " | ", " ", "\n", ",", "x1", "the the", "日本", "$"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(60)] + [None, "", " ", "a" * 9000, "one"]
    together = grams(texts)
    # Each byte beyond ASCII counts as a letter, so runs can be told from the text.
    kind = re.compile(r"(?:[^\W_]|[^\x00-\x7f])+|[^\w\s]+|_+")
    for text, found in zip(texts, together, strict=True):
        n = len(kind.findall(text or ""))
        assert sum(found.values()) == max(2 * n - 1, 0)
    assert together == [grams([t])[0] for t in texts]
    assert grams(["the cat"])[0] == grams([None, "x", "the \n cat"])[2]
    assert grams(["so so"])[0] & grams(["no no"])[0]
    monkeypatch.setattr(text_quality, "STRETCH", 7)
    assert grams(texts) == together
    assert grams(pa.array(texts)[5:].to_pylist()) == together[5:]


def test_quality_of_held_out_texts(spark):
    rng = random.Random(6)

    def text(good):
        words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(rng.randrange(5, 60))]
        return " ".join(words) + "." if good else "!! ".join(words) + "!!"

    rows = [(i, text(i % 4 > 0), float(i), "x") for i in range(400)]
    rows += [(1000, None, 0.0, "x"), (1001, "", 0.0, "x"), (1001, "", 0.0, "x"), (None, text(True), 0.0, "x"), (1002, text(True) * 3000, 0.0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, quality string")
    labels = [(i, int(i % 4 > 0)) for i in range(300)] + [(None, 1), (1000, None), (5, 1), (7, 3)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    model = text_quality.fit(docs, labels)
    again = text_quality.fit(docs.repartition(7), labels.repartition(3))
    assert np.array_equal(model.weights, again.weights) and model.bias == again.bias
    got = text_quality.score(docs, model).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    by_id = {r.doc_id: r.score for r in got}
    assert all((by_id[i] >= 0.5) == (i % 4 > 0) for i in range(300, 400))
    assert by_id[1000] == by_id[1001] and by_id[1002] > 0.5

    none = text_quality.fit(docs, labels.limit(0))
    assert {r.score for r in text_quality.score(docs, none).collect()} == {0.5}
    assert text_quality.score(docs.limit(0), model).count() == 0
    capped = text_quality.fit(docs, labels, rows=50)
    assert np.count_nonzero(capped.weights) and not np.array_equal(capped.weights, model.weights)


def test_held_out_documents_are_never_learnt_from(spark, scratch_dir):
    docs = spark.createDataFrame([(i, "good text") for i in range(60)], "doc_id long, text string")
    held_out = {r.doc_id for r in docs.where(text_quality.in_fold(3, 1)).collect()}
    assert 5 < len(held_out) < 40
    labels = spark.createDataFrame([(i, int(i not in held_out)) for i in range(60)], "doc_id long, quality int")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    got = text_quality.document_quality(spark, scratch_dir).collect()
    # Only labels of the kept folds say 1, so the held-out zeros change nothing.
    assert {r.doc_id for r in got if r.held_out} == held_out
    assert all(r.score > 0.9 and r.predicted == 1 for r in got)

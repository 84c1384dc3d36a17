"""Spelling variants against brute force, on words made up for the test."""

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from roomsense.llm import spelling_variants


def near(a, b):
    """Whether exactly one edit turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts):
    forms, out = {}, {}
    for w, n in counts.items():
        others = sorted((-m, v) for v, m in counts.items() if near(w, v))
        form_n, form = (-others[0][0], others[0][1]) if others and -others[0][0] >= 2 * n else (None, None)
        forms[w] = form
        out[w] = (form, n, len(others), form_n)
    result = set()
    for w, (form, *rest) in out.items():
        root = w
        while forms[root]:
            root = forms[root]
        result.add((w, form, root, *rest))
    return result


@pytest.mark.parametrize("longest_list", [100_000, 5])
def test_variants_equal_brute_force(spark, monkeypatch, longest_list):
    monkeypatch.setattr(spelling_variants, "LIST_WORDS", longest_list)
    rng = random.Random(1)
    # Few letters and repeated ones, so that most words have several near ones.
    counts = {"".join(rng.choices("aabé", k=rng.randrange(5, 9))): int(3 * 1.6 ** rng.randrange(24)) for _ in range(900)}
    counts |= {"a" * n: 3 << n for n in range(5, 20)} | {"einzeln": 5}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = spelling_variants.variants(table).collect()
    assert len(got) == len(counts)
    assert set(map(tuple, got)) == brute_force(counts)


def test_word_counts(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "COUNTED", 20)
    rng = random.Random(2)
    words = ["thing", "THING", "Écoute", "naïveté", "four", "ab1cdefg", "straße", "Ωmega", "don't", "x" * 300, "đuration"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(90))), "x") for i in range(150)] + [(200, None, "x"), (201, "", "x"), (3, "thing" + "-thing" * 20_000, "x")]
    expected = Counter()
    for i, text, _ in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = crc32(f"{i}:{run}".encode())
            expected[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 97 == 0 else run] += 1
    expected = {w: n for w, n in expected.items() if len(w) >= 5}
    table = spark.createDataFrame(docs, "doc_id long, text string, word string")
    assert dict(map(tuple, spelling_variants.word_counts(table).collect())) == expected
    assert len(expected) > 12
    assert spelling_variants.variants(spelling_variants.word_counts(table.limit(0))).count() == 0

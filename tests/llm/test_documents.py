"""Operators on documents against brute force, on rows made up for the test."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roomsense.llm import anchors, licenses, line_dedup, severity, similar_documents, suffix_tree_model, tables


def sentence(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def word_runs(text, size):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())


def changed(rng, text, edits):
    w = text.split(" ")
    for _ in range(edits):
        w[rng.randrange(len(w))] = f"new{rng.randrange(10**6)}"
    return " ".join(w)


def test_similar_documents_equal_brute_force(documents):
    rng = random.Random(5)
    passage = sentence(rng, 60)
    texts = [sentence(rng, rng.randrange(1, 90)) + " " + passage for _ in range(30)]
    for base in (sentence(rng, 80), sentence(rng, 150)):
        texts += [changed(rng, base, rng.randrange(5)) for _ in range(30)]
    texts += ["", None, " ", "one", "one", "two words", "a b c d", "a b c d"]
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    root = {i: i for i, _, _ in rows}

    def find(x):
        return x if root[x] == x else find(root[x])

    sets = {i: word_runs(t, 4) for i, t, _ in rows}
    for a, b in combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    got = similar_documents.groups(documents(rows + [(None, "one", "s")]), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {i: (len(sets[i]), find(i)) for i in root}
    assert similar_documents.groups(documents(rows[:1]).limit(0)).count() == 0


def test_texts_of_a_repeated_id_keep_their_links(documents):
    """Of the two texts of 5, one is a copy of 1 and the other is like 9; those
    of 6 are equally long, and like 10 and 11; 7 comes twice with one text."""
    rng = random.Random(15)
    a, b, c, d, e = (sentence(rng, 80, 9999) for _ in range(5))
    near = lambda text: text + " more"
    texts = [(1, a), (5, a), (5, b), (9, near(b)), (6, c), (6, d), (10, near(c)), (11, near(d)), (7, e), (7, e), (12, near(e))]
    got = similar_documents.groups(documents([(i, t, "s") for i, t in texts]), 4, 85).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: r.component_id for r in got} == {1: 1, 5: 1, 9: 1, 6: 6, 10: 6, 11: 6, 7: 7, 12: 7}


def test_texts_stay_in_place_when_similar_ones_are_left_out(spark, documents, capsys):
    """Only the few ids that go are exchanged, not all texts."""
    rng = random.Random(21)
    texts = [sentence(rng, 80, 9999) for _ in range(20)]
    rows = [(i, t, "s") for i, t in enumerate([*texts, texts[3] + " more", texts[4]])]
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "10000")
    try:
        left = corpus_pipeline.drop_similar(spark, documents(rows), "")
        left.explain()
    finally:
        spark.conf.set(threshold, before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert {r.doc_id for r in left.collect()} == set(range(20))


def test_ngrams_of_one_set_are_left_out_of_the_index(spark):
    sets = spark.createDataFrame([(1, 0, [-9, 4, 7], 3, 3), (2, 0, [-9, 5, 7], 3, 3), (3, 0, [6], 1, 1)], "id long, part long, grams array<long>, n int, early int")
    for counted in (0.2, 1.0):
        got = {(r.gram, r.id) for r in similar_documents.index(sets, counted).collect()}
        assert got == {(-9, 1), (-9, 2), (7, 1), (7, 2)}


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def reworded(rng, text):
    """One word replaced, added or left out."""
    w = text.split(" ")
    at = rng.randrange(len(w))
    w[at : at + rng.randrange(2)] = [f"new{rng.randrange(3)}"] * rng.randrange(2)
    return " ".join(w)


def test_repeated_lines_equal_brute_force(documents):
    rng = random.Random(3)
    bases = [sentence(rng, n) for n in (3, 7, 8, 9, 12, 30)]
    texts = ["\n".join(changed(rng, rng.choice(bases), rng.randrange(3)) for _ in range(4)) + "\n" + sentence(rng, 9) for _ in range(25)]
    texts += [None, "", "\n\n", bases[4].rsplit(" ", 1)[0]]
    texts += ["a b X c d e f g h i\na b c d e f g h i\na b c d e f Y g h i"]
    for n in (6, 7, 8, 9, 20):
        base = sentence(rng, n)
        texts += [reworded(rng, base) for _ in range(12)] + [base] + [reworded(rng, reworded(rng, base)) for _ in range(12)]
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    all_lines = [((i, k), tuple(x.split())) for i, t, _ in rows for k, x in enumerate((t or "").split("\n")) if x.split()]
    expected = {
        p for p, w in all_lines
        if any(q < p and (v == w or (max(len(v), len(w)) >= 8 and one_edit(v, w))) for q, v in all_lines)
    }
    docs = documents(rows)
    assert {(r.doc_id, r.line) for r in line_dedup.repeated_lines(docs).collect()} == expected
    kept = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect()}
    assert len(kept) == len(rows) and kept[25].text is None and kept[27].text == "\n\n"
    for i, t, _ in rows[:25]:
        assert kept[i].text == "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in expected)
        assert kept[i].hash == 7


def test_line_dedup_with_clashing_columns_and_without_rows(spark):
    rows = [(1, "same line\nown", "a", "b", "c"), (2, "same line\nother", "d", "e", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed string, gone_lines string, gone_id string")
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect()}
    assert (got[1].text, got[1].removed, got[2].text, got[2].removed, got[2].gone_lines) == ("same line\nown", 0, "other", 1, "e")
    assert line_dedup.without_repeated_lines(docs.limit(0)).count() == 0


def test_fingerprints(documents):
    rng = random.Random(1)
    same, other = sentence(rng, 200, 9999), sentence(rng, 200, 9999)
    half = same[:700] + other[:700]
    a, b, c = (F.lit(x) for x in (same, other, half))
    near = documents([(1, "", "s")]).select(
        anchors.likeness(anchors.anchors(a), anchors.anchors(a)), anchors.likeness(anchors.anchors(a), anchors.anchors(b)),
        anchors.likeness(anchors.anchors(a), anchors.anchors(c)), F.size(anchors.anchors(F.lit(None).cast("string"))),
    ).first()
    assert near[0] == 1 and near[1] == 0 and 0.35 < near[2] < 0.65 and near[3] == 1


@pytest.mark.parametrize("ranges", [1, 4])
def test_next_text_follows_the_ids(documents, ranges):
    rows = [(i, f"text {i}", "s") for i in random.Random(2).sample(range(1000), 40)] + [(None, None, "s")]
    got = anchors.with_next_text(documents(rows), ranges).collect()
    order = sorted(rows, key=lambda r: -1 if r[0] is None else r[0])
    assert {r.doc_id: r.next_text for r in got} == {r[0]: n[1] or "" for r, n in zip(order, order[1:] + order[:1], strict=True)}
    assert anchors.with_next_text(documents(rows).limit(0)).count() == 0


def test_licenses(documents):
    mit = ". ".join(licenses.SENTENCES[i].capitalize().replace("software and", "software\nand") for i in ("mit-grant", "mit-notice-kept")) + ". "
    texts = {
        1: "Words.\nReleased under the MIT License.\nMore words", 2: "Licensed under the Apache License, Version 2.0.", 3: mit,
        4: ". ".join(reversed(mit.split(". "))), 5: "Licensed under CC BY-NC 4.0.", 6: "a license for fishing", 7: None, 8: "",
        9: "Text\nThis work is licensed under the GNU General Public License, version 3.",
    }
    got = {r.doc_id: r.licenses for r in licenses.scan(documents([(i, t, "s") for i, t in texts.items()])).collect()}
    assert got == {1: ["MIT"], 2: ["Apache-2.0"], 3: ["MIT"], 4: [], 5: ["CC-BY-NC-4.0"], 6: [], 7: [], 8: [], 9: ["GPL-3.0"]}
    for text in licenses.SENTENCES.values():
        assert re.search(licenses.TELLING, text)


GPL = """    This program is free software{0} you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation{1} either version {2} of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
#: The licences' own notices, with made-up holders.
NOTICES = [
    ("GPL-3.0", GPL.format(":", ",", 3)),
    ("GPL-2.0-or-later", GPL.format(";", ";", 2)),
    ("GPL-2.0-or-later", GPL.format(":", ",", 2)),
    ("MPL-2.0", """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
"""),
    ("Apache-2.0", """   Copyright 2020 A. Holder

   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/LICENSE-2.0

   Unless required by applicable law or agreed to in writing, software
   distributed under the License is distributed on an "AS IS" BASIS,
   WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
"""),
    ("MIT", """Copyright (c) 2020 A. Holder

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""),
    ("ISC", """Copyright (c) 2020, A. Holder

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License.\n"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons\nAttribution 4.0 International License.\n"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License.\n"),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0.\n"),
]


def test_licenses_by_their_own_notices(documents):
    assert {name for name, _ in NOTICES} == set(licenses.RULES)
    docs = documents([(i, text, "s") for i, (_, text) in enumerate(NOTICES)])
    assert {r.doc_id: r.licenses for r in licenses.scan(docs).collect()} == {i: [name] for i, (name, _) in enumerate(NOTICES)}


def test_severity_on_held_out_texts(spark, documents):
    rng = random.Random(4)
    bad = ["grumbly", "snarkish", "vilefolk", "vilething"]  # made up insults
    texts = [(i, sentence(rng, 40) + (" " + " ".join(rng.choices(bad, k=1 + i % 5)) if i % 3 == 0 else ""), "s") for i in range(300)]
    docs = documents(texts + [(1000, None, "s"), (1001, sentence(rng, 20) + " vilepeople!", "s")])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = severity.fit(docs, labels)
    got = {r.doc_id: r for r in severity.grade(docs, model, "doc_id").collect()}
    assert all((got[i].toxic_chance >= 0.5) == (i % 3 == 0) for i in range(200, 300))
    assert got[1000].toxic_chance < 0.5 <= got[1001].toxic_chance
    assert len(model.thresholds) == 2 and all(r.toxic_chance <= r.severity <= 2 for r in got.values())
    none = severity.fit(docs, labels.limit(0))
    assert {r.severity for r in severity.grade(docs, none, "doc_id").collect()} == {0.0}


@pytest.mark.parametrize("toxic", [1, 2, 12])
def test_severity_with_few_toxic_examples(spark, documents, toxic):
    # Made up for the test: rude words among harmless ones.
    rng = random.Random(8)
    rude = ["snarfing", "grotlump", "blixard", "vomplet"]
    rows = [(i, sentence(rng, 40) + (" " + " ".join(rng.sample(rude, 3)) if i < toxic or i >= 190 else ""), "s") for i in range(200)]
    rows += [(200, None, "s"), (201, "", "s")]
    labels = spark.createDataFrame([(i, int(i < toxic)) for i in range(180)], "doc_id long, toxic int")
    docs = documents(rows)
    got = {r.doc_id: r.toxic_chance for r in severity.grade(docs, severity.fit(docs, labels), "doc_id").collect()}
    assert len(got) == 202 and all(got[i] < 0.5 for i in [*range(toxic, 190), 200, 201])
    if toxic == 12:
        assert all(got[i] > 0.5 for i in range(190, 200))


def test_suffix_tree_beats_word_counts_on_held_out_texts(documents):
    rng = random.Random(6)
    follows = {f"w{i}": [f"w{rng.randrange(60)}" for _ in range(3)] for i in range(60)}
    rows = []
    for i in range(300):
        text = ["w0"]
        while len(text) < 60:
            text.append(rng.choice(follows[text[-1]]))
        rows.append((i, " ".join(text), "s"))
    rows += [(900, None, "s"), (901, "Unseen W1", "s"), (None, "w1", "s")]
    got = {r.doc_id: r for r in suffix_tree_model.score(documents(rows), F.col("doc_id") >= 250).collect()}
    held = [got[i] for i in range(250, 300)]
    assert sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)
    assert got[900].n_tokens == 1 and (got[901].n_tokens, got[901].n_known) == (3, 2)
    assert got[0].train_tokens == 250 * 61 + 2


@pytest.mark.parametrize("piece", [7, 2**18])
def test_word_count_scores_equal_brute_force(documents, monkeypatch, piece):
    monkeypatch.setattr(suffix_tree_model, "PIECE", piece)
    monkeypatch.setattr(suffix_tree_model, "COUNTED", piece)
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices("a B c É d\u00a0e".split(" "), [5, 3, 1, 1, 1], k=rng.randrange(40))), "s") for i in range(80)]
    rows += [(90, None, "s"), (91, "", "s"), (92, "never seen A", "s"), (93, "a b " * 3000, "s")]
    asked = {i for i, _, _ in rows if i % 3 == 0 or i > 91}

    def split(text):
        small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", small), "\n"]

    counts = Counter(w for i, text, _ in rows if i not in asked for w in split(text))
    whole = counts.total() + 0.5 * (len(counts) + 1)
    got = {r.doc_id: r for r in suffix_tree_model.score(documents(rows), F.col("doc_id").isin(asked)).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        found = split(text)
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / whole) for w in found))
        assert (got[i].n_tokens, got[i].n_known) == (len(found), sum(w in counts for w in found))
        assert got[i].score < 0 and got[i].train_tokens == counts.total()


def test_scores_of_no_documents(documents):
    table = documents([(1, "a", "s")])
    assert suffix_tree_model.score(table.limit(0), F.lit(False)).count() == 0
    assert suffix_tree_model.score(table, F.lit(True)).first().n_known == 0


def test_suffix_tree_keeps_contexts_that_are_rare_in_a_large_corpus(documents, monkeypatch):
    """Scores are the same whether entries are sent to the tasks or joined."""
    rng = random.Random(12)
    rows = [(i, sentence(rng, 50) + " left right left up" * (i % 3 == 0), "s") for i in range(90)] + [(1000, "left right left up", "s")]
    scores = []
    for share in (suffix_tree_model.SENT_SHARE, 0.02, 1.0):
        monkeypatch.setattr(suffix_tree_model, "SENT_SHARE", share)
        scores.append({r.doc_id: r for r in suffix_tree_model.score(documents(rows), F.col("doc_id") >= 1000).collect()})
    for other in scores[1:]:
        assert {i: r.score for i, r in other.items()} == pytest.approx({i: r.score for i, r in scores[0].items()})
    assert scores[2][1000].score > scores[2][1000].base_score + 2


def test_most_frequent_entries_are_sent_as_far_as_there_is_room(spark, monkeypatch):
    tree = spark.createDataFrame([(i, n) for i, n in enumerate([500] + [90] * 5 + [3] * 20 + [1] * 50)], "key long, n long")
    for room, sent in ((3, 1), (6, 6), (30, 26), (76, 76), (900, 76)):
        monkeypatch.setattr(suffix_tree_model, "SENT_SHARE", 3 / room)
        assert tree.where(tree["n"] >= suffix_tree_model.least_sent(tree)).count() == sent


def test_anchor_places_do_not_depend_on_context(documents):
    rng = random.Random(9)
    passage = sentence(rng, 60, 9999)
    found = documents([(1, passage, "s"), (2, sentence(rng, 13) + " " + passage + " " + sentence(rng, 5), "s")]).select("doc_id", anchors.anchors(F.col("text")).alias("a"))
    by_id = defaultdict(list, {r.doc_id: r.a for r in found.collect()})
    assert set(by_id[1]) <= set(by_id[2])


def test_written_rows_lie_in_small_row_groups(spark):
    """A task that writes holds one row group in memory."""
    rows = tables.written(spark.range(0, 4_000_000, 1, 1).select(F.xxhash64("id").alias("h")), "hashes")
    files = [pq.ParquetFile(f.removeprefix("file://")) for f in rows.inputFiles()]
    sizes = [f.metadata.row_group(i).total_byte_size for f in files for i in range(f.metadata.num_row_groups)]
    assert max(sizes) < 1.5 * tables.ROW_GROUP < sum(sizes)

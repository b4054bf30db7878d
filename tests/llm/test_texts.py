"""Operators on the words of a document, against plain readings of small invented texts."""

import os
import random
import re

import pytest

from shoplane.llm import contamination, language, licenses, queries, toxicity, wordpiece

SCHEMA = "doc_id long, text string, words string, h int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)


def test_token_counts_match_greedy_search(spark):
    rng = random.Random(1)
    vocabulary = [b"a", b"b", b" ", b" a", b"ab", b"abab", b"bba", b" ab", b"aabb", "ü".encode()]
    texts = ["".join(rng.choices("ab ü", k=60)) for _ in range(50)] + [None, "", "\t", "abc ab", "a" * 5000]

    def greedy(word):
        count, at = 0, 0
        while at < len(word):
            ends = [len(p) for p in vocabulary if word.startswith(p, at)]
            if not ends:
                return 1
            count, at = count + 1, at + max(ends)
        return count

    found = {r.doc_id: (r.n_words, r.n_tokens) for r in wordpiece.token_counts(frame(spark, enumerate(texts)), vocabulary).collect()}
    words = [(t or "").encode().split() for t in texts]
    assert found == {i: (len(ws), sum(greedy(b" " + w) for w in ws)) for i, ws in enumerate(words)}


def test_benchmark_passages_are_found(spark):
    rng = random.Random(2)
    words = [f"wort{i}" for i in range(5000)]
    draw = lambda n: rng.choices(words, k=n)
    items = [draw(30), draw(60), ["same"] * 12, draw(3), []]
    changed = list(items[1])
    changed[0] = "other"  # one shingle of 56 differs
    half = items[0][:15]
    docs = [draw(100) + items[0] + draw(50), draw(20) + changed, draw(300), half + draw(40), items[2], items[3], [], items[0]]
    texts = [" ".join(d) for d in docs] + [None, ", ".join(items[0]).upper()]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(9, None)], "item_id long, text string")
    found = contamination.contaminated(frame(spark, list(enumerate(texts)) * 2), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (4, 2), (5, 3), (7, 0), (9, 0)}
    assert min(r.similarity for r in found) >= 0.8 and len(found) == 6
    assert contamination.contaminated(frame(spark, []), benchmark).count() == 0
    assert contamination.contaminated(frame(spark, [(1, "x")]), benchmark.where("false")).count() == 0


def test_license_detections(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "x CC-BY y\nLicensed under CC BY-NC 4.0.", None, "",
             "All rights\nreserved. GNU General Public License v3", "mit under license", "All rights were reserved",
             "SPDX-License-Identifier: MIT", "ALL RIGHTS RESERVED " * 3000]
    found = {r.doc_id: r for r in licenses.license_statements(frame(spark, enumerate(texts))).collect()}
    labels = {i: sorted({d.label for d in r.detections}) for i, r in found.items()}
    assert labels == {0: ["apache-2.0"], 1: ["cc-by", "cc-by-nc-4.0"], 2: [], 3: [], 4: ["gpl", "reserved"], 5: [], 6: [],
                      7: ["mit"], 8: ["reserved"]}
    assert [(d["first"], d["last"]) for d in found[1].detections if d.base] == [(1, 2), (6, 7)]
    assert found[8].n_words == 9000 and len(found[8].detections) == 3000


def test_licenses_by_identifier_and_abbreviation(spark):
    texts = {"SPDX-License-Identifier: MPL-2.0": "mpl-2.0", "SPDX-License-Identifier: LGPL-2.1-only": "lgpl-2.1",
             "SPDX-License-Identifier: AGPL-3.0-or-later": "agpl-3.0", "SPDX-License-Identifier: EPL-2.0": "epl-2.0",
             "Licensed under the GPLv3.": "gpl-3.0", "released under GPL3": "gpl-3.0", "under the terms of the GNU LGPL v2.1": "lgpl-2.1",
             "the AGPL license": "agpl", "Licensed under the MPL": "mpl", "the Expat license": "mit",
             "SPDX-License-Identifier: GPL-2.0-only": "gpl-2.0", "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
             "governed\nby the MIT license": "mit", "subject  to the MIT licence": "mit", "covered\tby MIT\nlicense": "mit",
             "terms\nof the MIT license": "mit", "License: MIT": "mit", "the Boost Software License": "bsl-1.0"}
    found = licenses.license_statements(frame(spark, enumerate(texts))).collect()
    assert {r.doc_id: {d.label for d in r.detections} for r in found} == {i: {x} for i, x in enumerate(texts.values())}
    for _, keyword, _, expression, *_ in licenses.rules():
        # Without its keyword no expression has a way to match.
        assert re.search(rf"(?<![a-z0-9]){keyword}", expression)


def test_licences_by_their_texts(spark):
    texts = {"Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation "
             "files (the \"Software\")": {"mit"},
             "Redistribution and use in source and binary forms, with or without\nmodification, are permitted": {"bsd"},
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
             "published by the Free Software Foundation, either version 3 of the License": {"gpl", "gpl-3.0"},
             "This is free and unencumbered software released into the public domain.": {"unlicense"},
             "The story was covered by MIT Technology Review.": set(), "He has a license boost in his car": set(),
             "covered by the original BSD team": set(), "subject to Apache 2 helicopters": set()}
    found = licenses.license_statements(frame(spark, enumerate(texts))).collect()
    assert {r.doc_id: {d.label for d in r.detections} for r in found} == dict(enumerate(texts.values()))
    assert licenses.license_statements(frame(spark, [])).count() == 0


def test_base_phrases_of_whole_documents(spark, sf01):
    phrases = [(phrase.split(), label) for phrase, label in licenses.BASE_PHRASES]
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "text").collect()}
    for r in queries.document_licenses(spark, sf01).collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), docs[r.doc_id])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for phrase, label in phrases for i in range(len(words)) if words[i:i + len(phrase)] == phrase]
        starts, labels = [i for i, _ in places], sorted({label for _, label in places})
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert set(labels) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_languages_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "lang")
    rows = queries.document_languages(spark, sf01).join(docs, "doc_id").where("held_out and lang is not null").collect()
    assert sum(r.lang_pred == r.lang for r in rows) > 0.97 * len(rows)


def test_texts_without_letters_have_no_language(spark):
    labelled = spark.createDataFrame([("der hund und die katze", "de"), ("the dog and the cat", "en"), (None, "en"), ("12", "de"),
                                      ("words", None)] * 30, "text string, lang string")
    model = language.train_language_model(labelled)
    docs = frame(spark, [(0, None), (1, ""), (2, "12 !? ½ m² Ⅳ".replace("m", "")), (3, "the cat"), (4, "und der " * 20_000)])
    found = [r.p for r in docs.orderBy("doc_id").select(language.predicted(model, docs.text).alias("p")).collect()]
    assert [p.lang for p in found] == ["und", "und", "und", "en", "de"]
    assert [p.accepted for p in found] == [False, False, False, True, True]
    nothing = language.train_language_model(labelled.where("false"))
    assert {r.p.lang for r in docs.select(language.predicted(nothing, docs.text).alias("p")).collect()} == {"und"}


@pytest.mark.parametrize("known", [["de", "en"], ["de", "en", "es"]])
def test_unseen_languages_are_rejected(spark, sf01, known):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet")).where("length(text) > 200")
    model = language.train_language_model(docs.where(docs.lang.isin(known) & (docs.doc_id % 2 == 0)))
    rows = docs.where("doc_id % 2 = 1").select("lang", language.predicted(model, docs.text).alias("found")).collect()
    accepted = {seen: [r.found.accepted for r in rows if r.lang and (r.lang in known) == seen] for seen in (True, False)}
    assert sum(accepted[True]) > 0.97 * len(accepted[True])
    assert sum(accepted[False]) < 0.1 * len(accepted[False])
    # Made up for the test: random letters in no language.
    rng = random.Random(6)
    junk = [" ".join("".join(rng.choices("bcdfghjklmnpqrstvwxyz", k=7)) for _ in range(40)) for _ in range(20)]
    assert not any(model.predict(text)[2] for text in junk)


def brute_segments(scores):
    """Ruzzo and Tompa's recursive definition: take the best segment, then search on both sides."""
    if not any(s > 0 for s in scores):
        return []
    best = max(((sum(scores[a:b]), -(b - a), -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)))
    _, _, _, a, b = best
    return brute_segments(scores[:a]) + [(a, b, best[0])] + [(a2 + b, b2 + b, s) for a2, b2, s in brute_segments(scores[b:])]


def test_segments_match_definition():
    rng = random.Random(5)
    for _ in range(200):
        scores = [rng.choice([-1.0, -1.0, rng.uniform(-3, -1), rng.uniform(0.5, 4), rng.uniform(0.5, 4)]) for _ in range(14)]
        places = [i for i, s in enumerate(scores) if s != -1.0]
        found = toxicity.segments(places, [scores[i] for i in places], 1.0)
        assert [round(s, 6) for *_, s in found] == [round(s, 6) for *_, s in brute_segments(scores)]


def test_toxicity_of_held_out_documents(spark, data_folder):
    tables = os.path.join(data_folder, "sf0.1")
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    rows = queries.document_toxicity(spark, tables).join(labels, "doc_id").where("held_out and toxic is not null").collect()
    assert sum(r.predicted == r.toxic for r in rows) > 0.95 * len(rows)
    toxic = [r for r in rows if r.toxic]
    assert sum(r.predicted for r in toxic) > 0.85 * len(toxic)


def test_toxicity_without_labels(spark):
    docs = frame(spark, [(1, None), (2, ""), (3, "some words")])
    model = toxicity.train_toxicity_model(docs, spark.createDataFrame([(1, None)], "doc_id long, toxic int"))
    assert all(r.score < 0.5 and not r.passages for r in toxicity.passages(docs, model).collect())


@pytest.fixture(scope="module")
def data_folder(sf01):
    return os.path.dirname(sf01)

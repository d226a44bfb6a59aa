"""Corpus operators against plain Python on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from themelens.llm.common import saved, tokenizer_file
from themelens.llm.components import connected_components
from themelens.llm.cuckoo import CuckooFilter
from themelens.llm.decontaminate import contamination
from themelens.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode
from themelens.llm.licenses import license_blocks
from themelens.llm.line_dedup import LineIndex, without_repeated_lines
from themelens.llm.near_dedup import Densifier, band_hashes, bands_for, near_duplicates
from themelens.llm.packing import pack, plan_sequences, token_pieces
from themelens.llm.quality import DIMENSIONS, train_quality_model, with_quality, word_buckets, word_vectors
from themelens.llm.token_counts import token_counts
from themelens.llm.token_files import read_token_files, with_checksums, write_token_files
from themelens.llm.warc import read_warc, write_warc

WORDS = "alpha Beta gamma délta epsilon ZETA eta theta 12 kappa's über mu".split()
COLUMNS = "doc_id long, text string, n_tokens long, start string, _kept string"


def made_up_texts() -> list[str | None]:
    """Random prose with copies, near copies, shared lines, and odd values."""
    random.seed(5)
    prose = [" ".join(random.choices(WORDS, k=random.randint(5, 200))) for _ in range(12)]
    long = " ".join(f"w{i} x{i % 7}" for i in range(3000))
    near = " ".join(f"n{i}" for i in range(150))
    shared = "A line that several documents share"
    return [None, "", " ", "\n\n", "a", "A", "  two  spaces \t tab ", "<|endoftext|> it's</s> ▁x ▁ y", *prose,
            prose[0].upper(), prose[0], long, long + " end", near, near + " more", near.replace("n75", "changed"),
            f"{shared}\n{prose[1]}", f"{prose[2]}\n  {shared.upper()} \nshort\nshort", f"{shared}\n{shared}"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "x", None) for i, t in enumerate(made_up_texts())]
    # A repeated row and rows without an id.
    return saved(spark.createDataFrame([*rows, rows[8], (None, "no id", 1, "x", None), (None, None, 1, "x", None)],
                                       COLUMNS), "docs")


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda c: c[0].lower(), text)


def test_contamination(spark, docs, rows, empty):
    texts = made_up_texts()
    items = [(1, " ".join(texts[9].split()[3:20])), (2, "w10 x3 w11"), (None, "gamma"), (4, None), (5, "?!"),
             (6, "nowhere " * 12)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or ""))
    expected = []
    for doc_id, text in rows:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            for k in range(max(1, len(item) - 9)) if item else ():
                window = item[k:k + 10]
                for p in range(len(own) - len(window) + 1):
                    if own[p:p + len(window)] == window:
                        hit.update(range(p, p + len(window)))
                        found |= {str(item_id)} - {"None"}
        expected.append((doc_id, len(own), len(hit), sorted(found), bool(hit)))
    got = [(r.doc_id, r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in contamination(docs, benchmark).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert any(e[2] for e in expected)
    assert contamination(empty, benchmark).count() == 0
    assert not contamination(docs, benchmark.limit(0)).where("contaminated").count()


def test_golomb_codes_round_trip():
    values = np.unique(np.random.default_rng(1).integers(0, 2**64, 5000, dtype="uint64"))
    for v in (values, values[:1], np.array([0, 1, 2**64 - 1], dtype="uint64"), np.arange(9, dtype="uint64")):
        assert (golomb_decode(len(v), *golomb_encode(v)) == v).all()


def test_exact_duplicates(docs, rows, empty):
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(lower(text), []).append(doc_id)
    for r in exact_duplicates(docs).collect():
        text = next(t for t in groups if hashlib.sha256(t.encode()).hexdigest() == r.text_sha256)
        keep = max((i for i in groups[text] if i is not None), default=None)
        assert r.doc_id in groups[text]
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(groups[text]), r.doc_id == keep)
    assert exact_duplicates(docs).count() == len(rows)
    assert exact_duplicates(empty).count() == 0


def test_cuckoo_filter_keeps_all_and_forgets_deleted():
    hashes = np.random.default_rng(2).integers(-2**63, 2**63, 3000)
    assert not CuckooFilter(64).insert(hashes)  # too small, and says so
    cuckoo = CuckooFilter.holding(hashes)
    assert CuckooFilter.from_bytes(cuckoo.to_bytes()).contains(hashes).all()
    cuckoo.delete(hashes[:1500])
    assert cuckoo.contains(hashes[1500:]).all()
    assert cuckoo.contains(hashes[:1500]).mean() < 0.02


def surplus_free(rows: list[tuple]) -> dict:
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    first: dict[str, int] = {}
    for doc_id, text in rows:
        for line in text.split("\n"):
            if doc_id is not None:
                first[key(line)] = min(doc_id, first.get(key(line), doc_id))
    return {i: "\n".join(x for x in t.split("\n") if i is None or len(key(x)) < 10 or first[key(x)] == i)
            for i, t in rows if i is not None}


clean = lambda index, d: {r.doc_id: r.text for r in index.clean(d).collect() if r.doc_id is not None}


def test_line_index_inserts_and_deletes(spark, docs, rows, empty, scratch):
    index = LineIndex(spark, scratch + "/index")
    index.insert(docs)
    assert clean(index, docs) == surplus_free(rows)
    first = max(i for i, t in rows if i is not None) - 2  # the first holder of the shared line
    index.delete(docs.where(F.col("doc_id") == first))
    left = docs.where(F.col("doc_id") != first)
    assert clean(index, left) == surplus_free([r for r in rows if r[0] not in (first, None)])
    index.insert(docs.where(F.col("doc_id") == first))
    assert clean(index, docs) == surplus_free(rows)
    assert without_repeated_lines(empty).count() == 0


def test_line_index_outgrows_its_filters(spark, scratch, monkeypatch):
    monkeypatch.setattr("themelens.llm.line_dedup.KEYS_PER_SHARD", 40)
    monkeypatch.setattr("themelens.llm.line_dedup.REFERENCES_PER_LOOKUP", 50)
    index, every = LineIndex(spark, scratch + "/index"), []
    for version, n in enumerate((10, 75, 5, 400)):  # full filters are built anew, then there are more of them
        batch = [(1000 * version + i, f"line number {version} {i // 2}\na line that all documents share") for i in range(2 * n)]
        index.insert(spark.createDataFrame(batch, "doc_id long, text string"))
        every += batch
    assert clean(index, spark.createDataFrame(every, "doc_id long, text string")) == surplus_free(every)


def test_cleaned_documents_keep_columns_of_any_name(spark):
    made_up = [(1, "one shared line", 5, "a", "b", 7), (2, "one shared line", 6, "c", "d", 8)]
    docs = spark.createDataFrame(made_up, "doc_id long, text string, drops int, lines string, doc string, n_lines int")
    assert sorted(map(tuple, without_repeated_lines(docs).collect())) == [
        (1, "one shared line", 5, "a", "b", 1, 0), (2, "", 6, "c", "d", 1, 1)]


def test_licenses(spark, empty):
    texts = ["Some prose. Released under the MIT License.", "This work is licensed under the GNU General Public License, "
             "version 2.", "Licensed under the Apache License, Version 9.0.", "A driving license is needed here.", None]
    found = license_blocks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(0, "MIT"), (1, "GPL-2.0")}
    assert license_blocks(empty).count() == 0


BSD = """Copyright (c) 2020, Some Body. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
GNU = """ * This {} is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {}General Public License
 * as published by the Free Software Foundation; either version {}
 * of the License, or (at your option) any later version."""


def test_licenses_in_their_usual_surroundings(spark):
    # Documents made up for the test around the licences' own wordings.
    expected = [
        ("This project is licensed under the MIT License.", ["MIT"]),
        ("The parser by J. Doe is distributed under the terms of the\nMIT license, see LICENSE.", ["MIT"]),
        ("Licensed under the Apache License, Version 2.0 or the MIT license, at your option.", ["Apache-2.0", "MIT"]),
        ("It is not licensed under the MIT License.", []),
        ("Licensed under the GNU Lesser General Public License v3.", ["LGPL-3.0"]),
        (BSD + DISCLAIMER, ["BSD-2-Clause"]), (BSD + ENDORSEMENT + DISCLAIMER, ["BSD-3-Clause"]),
        ((BSD + ENDORSEMENT) * 30 + BSD, ["BSD-3-Clause"] * 30 + ["BSD-2-Clause"]),
        ("GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\n Copyright (C) 1989, 1991 Free Software Foundation, Inc.,\n"
         " 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", ["GPL-2.0"]),
        (GNU.format("program", "", "2"), ["GPL-2.0"]), (GNU.format("library", "Lesser ", "2.1"), ["LGPL-2.1"]),
        (GNU.format("program", "Affero ", "3"), ["AGPL-3.0"]), (GNU.format("program", "", "7"), []),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
         ["CC-BY-SA-4.0"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was "
         "not distributed with this\nfile, You can obtain one at http://mozilla.org/MPL/2.0/.", ["MPL-2.0"]),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
         "granted, provided that the above\ncopyright notice and this permission notice appear in all copies.", ["ISC"]),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(expected)], "doc_id long, text string")
    found = Counter((r.doc_id, r.license) for r in license_blocks(docs).collect())
    assert found == Counter((i, name) for i, (_, names) in enumerate(expected) for name in names)


def test_near_duplicates(docs, rows, empty):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in rows if i is not None}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {
        i: (len(sets[i]), root[i]) for i in sets}
    assert len(got) == len(rows) and any(root[i] != i for i in root)
    assert near_duplicates(empty).count() == 0


def test_near_duplicates_among_pages_of_one_template(spark):
    # Pages made up for the test: two share 200 of 244 shingles (0.82), those of a pair 206 of 238 (0.87).
    template = " ".join(f"t{i}" for i in range(204))
    own = {i: [f"p{i}w{k}" for k in range(22)] for i in range(600)}
    for i in range(0, 60, 2):
        own[i + 1][:6] = own[i][:6]
    pages = spark.createDataFrame([(i, " ".join([template, *own[i]])) for i in own], "doc_id long, text string")
    linked = {r.doc_id: r.component_id for r in near_duplicates(pages).collect() if not r.kept}
    assert linked == {i + 1: i for i in range(0, 60, 2)}
    linked = near_duplicates(pages.where("doc_id < 100"), min_similarity=80)
    assert {r.component_id for r in linked.collect()} == {0}


def test_corpus_keeps_one_of_documents_with_four_fifths_in_common(spark):
    # 100 of 120 shingles are common to the first two (0.83), 100 of 130 to the first and the third (0.77).
    common = [f"c{i}" for i in range(104)]
    texts = [" ".join([*common, *(f"d{i}w{k}" for k in range(n))]) for i, n in enumerate((10, 10, 20))]
    docs = saved(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "docs")
    assert sorted(r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()) == [0, 2]


@pytest.mark.parametrize("similarity", [80, 85])
def test_similar_sets_share_a_bucket_at_every_size(similarity):
    random = np.random.default_rng(similarity)
    densifier, missed, pairs = Densifier(6 * bands_for(similarity)), 0, 0
    for union in (5, 10, 20, 40, 200):
        common = -(-similarity * union // 100)
        for _ in range(1500):
            hashes = random.integers(0, 2**64, union, dtype="uint64")
            one, other = hashes[:common + (union - common) // 2], np.append(hashes[:common], hashes[common + (union - common) // 2:])
            missed += not (band_hashes(one, densifier) == band_hashes(other, densifier)).any()
            pairs += 1
    assert missed <= pairs / 1000


def test_cuckoo_filter_keeps_every_key_that_stays():
    random = np.random.default_rng(8)
    keys = np.unique(random.integers(-2**63, 2**63, 60_000))
    kept = CuckooFilter.holding(keys)
    while len(keys) > 100:
        gone = random.random(len(keys)) < 0.5
        kept.delete(keys[gone])
        keys = keys[~gone]
        assert kept.contains(keys).all()
    assert kept.contains(random.integers(-2**63, 2**63, 10_000)).mean() < 0.01


def test_components_of_a_long_path(spark):
    path = list(range(40))
    random.Random(3).shuffle(path)
    edges = spark.createDataFrame([*zip(path, path[1:]), (100, 101), (7, 7)], "u long, v long")
    assert {r.node: r.root for r in connected_components(edges).collect()} == {**{i: 0 for i in range(1, 40)}, 101: 100}


def test_token_counts(docs, rows, empty):
    import sentencepiece

    model = tokenizer_file("piece_bpe_32k.model")
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    expected = Counter((i, len(t.encode()), len(processor.encode(t))) for i, t in rows)
    for common in (5, 100_000):
        got = token_counts(docs, model, common).select("doc_id", "n_bytes", "n_tokens").collect()
        assert Counter(map(tuple, got)) == expected
    assert token_counts(empty, model).count() == 0


def token_ids(text: str) -> np.ndarray:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids + [2], dtype="<u4")


def test_token_files(spark, docs, rows, empty, scratch):
    model, start = tokenizer_file("byte_bpe_50k.json"), 0
    write_token_files(docs, scratch + "/tokens", model)
    got = with_checksums(read_token_files(spark, scratch + "/tokens")).orderBy("start").collect()
    for r, (doc_id, text) in zip(got, sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0, x[1])), strict=True):
        ids = token_ids(text)
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    write_token_files(empty, scratch + "/none", model)
    assert read_token_files(spark, scratch + "/none").count() == 0


def test_packing(docs, rows, empty):
    pieces = pack(saved(token_pieces(docs.where("doc_id <> 8"), tokenizer_file("byte_bpe_50k.json"), keep_ids=True),
                        "pieces")).toPandas()
    for doc_id, text in rows:
        if doc_id not in (8, None):
            own = pieces[pieces.doc_id == doc_id].sort_values("piece")
            assert b"".join(own.ids) == token_ids(text).tobytes()
            assert (own.length[1:] == 1024).all() and list(own.start) == [0, *own.length.cumsum()[:-1]]
    for _, one in pieces.groupby("sequence_id"):
        one = one.sort_values("offset")
        assert list(one.offset) == [0, *one.length.cumsum()[:-1]] and one.length.sum() <= 1024
    assert pack(saved(token_pieces(empty, tokenizer_file("byte_bpe_50k.json")), "pieces")).count() == 0


def test_plan_replaces_the_smallest_piece_by_two_that_fit():
    # Greedy takes 6 and 3; 2 and 2 fill the place of 3 better.
    assert plan_sequences({6: 1, 3: 1, 2: 2}, 10) == [(1, {6: 1, 2: 2}), (1, {3: 1})]
    counts = Counter(random.Random(4).choices(range(1, 1025), k=20_000))
    plan = plan_sequences(counts)
    assert sum((Counter({n: t * k for n, k in p.items()}) for t, p in plan), Counter()) == counts
    assert sum(t for t, _ in plan) <= 1.01 * sum(n * c for n, c in counts.items()) / 1024 + 1


def test_quality_scores(spark, small_dir, empty):
    docs, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = train_quality_model(docs, labels)
    odd = spark.createDataFrame([(1, None), (None, ""), (3, "x " * 300_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in with_quality(odd, model).collect())
    assert with_quality(empty, model).count() == 0
    scored = with_quality(docs, model).join(labels, "doc_id").where("quality IS NOT NULL").toPandas()
    assert ((scored.score >= 0.5) == scored.quality).mean() > 0.9


def test_quality_without_labels_or_documents(spark, docs, empty):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    for known, labelled in ((docs, labels.limit(0)), (empty, labels), (docs, labels.where("doc_id IS NULL"))):
        scored = with_quality(docs, train_quality_model(known, labelled), "start_")
        assert {r.start_ for r in scored.collect()} == {0.5} and scored.columns == [*docs.columns, "start_"]


def test_words_of_unlabelled_documents_have_contexts(spark):
    docs = spark.createDataFrame([*((i, f"good plain words {i % 3}") for i in range(20)), (20, "seen nowhere else")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    vectors = word_vectors(train_quality_model(docs, labels).contexts.value)
    assert (np.abs(vectors[word_buckets("seen nowhere else")[0], DIMENSIONS:]).sum(axis=1) > 0).all()


def test_archives(spark, scratch):
    # Pages made up for the test.
    pages = [(3, "http://a/ b", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (4, "u\r\nX: y", ""), (5, "u", "z" * 200_000),
             (None, "u", "alone"), (6, "u", "\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r for r in read_warc(write_warc(table, scratch + "/w"), with_payload=True).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        "1": ("response", None), "3": ("revisit", "1"), "2": ("response", None), "4": ("revisit", "2"),
        "5": ("response", None), "6": ("response", None), None: ("response", None)}
    assert all(r.payload_bytes == len((html or "").encode()) for i, _, html in pages
               for r in [got[None if i is None else str(i)]])
    assert bytes(got["6"].payload) == b"\r\n\r\n"
    assert read_warc(write_warc(table.limit(0), scratch + "/none")).count() == 0


def test_exact_duplicates_over_many_parts_and_senders(spark, monkeypatch, docs, rows, empty):
    monkeypatch.setattr("themelens.llm.exact_dedup.PART_BITS", 2)
    monkeypatch.setattr("themelens.llm.exact_dedup.FINGERPRINTS_AT_ONCE", 5)
    test_exact_duplicates(docs, rows, empty)


def test_licences_named_in_tags_titles_and_long_sentences(spark):
    long = "This work is licensed under, " + "as agreed by all of the many people involved, " * 8 + "the MIT License."
    texts = {"License: MIT": {"MIT"}, "# SPDX-License-Identifier: Apache-2.0": {"Apache-2.0"}, long: {"MIT"},
             "Intro.\nEclipse Public License 2.0\nMore.": {"EPL-2.0"}, "CC0 1.0 Universal": {"CC0-1.0"},
             "Boost Software License - Version 1.0 - August 17th, 2003": {"BSL-1.0"},
             "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
             "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
             "commercial or non-commercial, and by any means.": {"Unlicense"},
             # Prose about licences.
             "The Eclipse Public License 2.0 was discussed at length.": set(), "Er kam\nmit\nihr. Licence fees rose.": set(),
             "Our driving licence office opens at 2.0 pm under the bridge.": set()}
    found = license_blocks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [{r.license for r in found if r.doc_id == k} for k in range(len(texts))] == list(texts.values())

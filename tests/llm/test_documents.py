"""Document operators against brute force, exact round trips and held-out accuracy, on small tables made up here."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventlens.llm import near_dedup
from eventlens.llm.byte_pairs import WORD_END, decode_ids, encode_texts, read_ranks
from eventlens.llm.components import components
from eventlens.llm.fingerprints import containment, fingerprint, fingerprint_texts, likeness
from eventlens.llm.key_bits import split_by_keys
from eventlens.llm.licenses import scan_licenses
from eventlens.llm.line_dedup import drop_repeated_lines, line_key
from eventlens.llm.near_dedup import band_rows, drop_near_duplicates, near_duplicates, shingles, sketch
from eventlens.llm.packing import best_fit, pack_sequences
from eventlens.llm.quality import fit_quality, quality_score
from eventlens.llm.sharding import curve_position, hilbert_index, hilbert_shards
from eventlens.llm.token_files import pack, read_token_files, unpack, write_token_files
from eventlens.llm.token_pieces import token_pieces
from eventlens.llm.tokens import TextEncoder, text_encoder
from eventlens.llm.vector_dedup import near_vectors, nearest_pivots

ODD = [None, "", " ", "\n\n", "a", "a  b   \n\n\nc ", "Foo. Foo.\nFoo., 'tis x! m²5 a_b_. x's.", "x" * 3000, "日本語 😀 é"]


def prose(n: int, seed: int, vocabulary: int = 3000) -> str:
    """Made-up words in lines of ten."""
    r = random.Random(seed)
    words = [f"w{r.randrange(vocabulary)}" for _ in range(n)]
    return "\n".join(" ".join(words[i:i + 10]) for i in range(0, n, 10))


@pytest.fixture(scope="module")
def texts():
    base = [prose(120, k) for k in range(12)]
    near = [t.replace(" ", " new ", 1 + k % 2) for k, t in enumerate(base[:6])]
    shared = [f"{prose(40, 90 + k)}\n  A Passage that Many share \n{prose(10, 70 + k)}" for k in range(4)]
    return [*base, *near, base[0], base[0], *shared, prose(5000, 99), *ODD]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Besides id and text, columns whose names the operators use themselves."""
    rows = [(i, t, 1, "x", 0, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_lines int, kept string, shard int, ids int")


def test_fingerprints(spark, docs, texts):
    rows = docs.select("doc_id", fingerprint("text").alias("f")).collect()
    assert [r["f"] for r in rows] == fingerprint_texts([(t or "").encode() for t in texts])
    by_id = {r["doc_id"]: r["f"] for r in rows}
    assert by_id[0] == by_id[18] and by_id[len(texts) - len(ODD)] == ""
    one, moved = prose(2000, 1).encode(), b"a few new words " + prose(2000, 1).encode()
    a, b, c = fingerprint_texts([one, moved, prose(2000, 2).encode()])
    assert containment(a, b) > 0.95 and containment(a, c) < 0.05
    assert spark.range(1).select(likeness(F.lit(""), F.lit(a))).first()[0] == 0


def test_repeated_lines(docs, texts):
    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").encode().split(b"\n"):
            holders[line_key(line)].add(i)
    result = {r["doc_id"]: r for r in drop_repeated_lines(docs).collect()}
    assert len(result) == len(texts)
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        stay = [x for x in lines if (k := line_key(x.encode())) is None or min(holders[k]) == i]
        assert (result[i]["text"] or "") == "\n".join(stay)
        assert (result[i]["n_lines"], result[i]["n_dropped"]) == (len(lines), len(lines) - len(stay))
    full = drop_repeated_lines(docs, filter_bits=1 << 10)  # filters this small suspect nearly every line
    assert {r["doc_id"]: r["text"] for r in full.collect()} == {i: r["text"] for i, r in result.items()}


def test_components(spark):
    links = [(k, k + 1) for k in range(20, 40)] + [(90, 50), (50, 70), (5, 5), (1, None)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 20 for k in range(20, 41)}, 90: 50, 50: 50, 70: 50}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, texts, size):
    sets = [shingles((t or "").encode(), size) for t in texts]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    rows = {r["doc_id"]: r for r in near_duplicates(docs, size).collect()}
    assert [rows[i]["component_id"] for i in range(len(sets))] == root
    assert [rows[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]
    left = drop_near_duplicates(docs, size)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {i for i, c in enumerate(root) if i == c}


def test_near_duplicates_at_lower_similarity(spark):
    # Pairs that share 100 of 200 words.
    rows = [(2 * k + side, " ".join(f"p{k}w{i}" for i in range(50 * side, 150 + 50 * side))) for k in range(40) for side in (0, 1)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1, percent=50).collect()
    assert all(r["component_id"] == r["doc_id"] // 2 * 2 for r in found)
    assert band_rows(80) == 6
    with pytest.raises(ValueError):
        band_rows(2)


def test_buckets_with_the_same_members_are_compared_once(spark, monkeypatch):
    # Three texts share 700 of the 800 words of any two, and two others 700 of 800.
    rows = [(k, " ".join([*(f"g{k // 3}w{i}" for i in range(700)), *(f"d{k}w{i}" for i in range(50))])) for k in range(5)]
    sent, deal = [], near_dedup.in_blocks
    monkeypatch.setattr(near_dedup, "in_blocks", lambda members, *args: sent.append(members.count()) or deal(members, *args))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1, percent=90).collect()
    assert all(r["kept"] for r in found) and len(found) == 5
    assert sent == [3]


def test_texts_without_a_similar_one_are_not_sent_to_joins(spark, monkeypatch):
    rows = [(k, " ".join(f"d{k // 2 if k < 4 else k}w{i}" for i in range(k % 2, 90))) for k in range(300)]
    sent, split = [], near_dedup.split_by_keys

    def counted(table, *args):
        parts = split(table, *args)
        if "text" in table.columns:
            sent.append([part.count() for part in parts])
        return parts

    monkeypatch.setattr(near_dedup, "split_by_keys", counted)
    left = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["doc_id"] for r in left) == [0, 2, *range(4, 300)]
    assert len(sent) == 2 and all(likely < 10 and likely + others == 300 for likely, others in sent)


def test_rows_are_split_by_keys_without_losing_any(spark):
    rows = spark.createDataFrame([(k, "x") for k in (None, -5, 0, 7, 7, 1 << 40)], "id long, key_at string")
    found, others = split_by_keys(rows, "id", spark.createDataFrame([(7,), (-5,), (7,)], "k long"))
    assert sorted(r["id"] for r in found.collect()) == [-5, 7, 7] and found.columns == rows.columns
    assert Counter(r["id"] for r in others.collect()) == Counter([None, 0, 1 << 40])


def test_rows_that_share_an_id_leave_the_smallest_text(spark):
    rows = [(1, "c d"), (1, "a b"), (2, "e f"), (3, "e f"), (None, "a b"), (None, "a b"), (4, None), (4, "g h")]
    left = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, left)) == Counter([(1, "a b"), (2, "e f"), (None, "a b"), (None, "a b"), (4, None)])


def test_sketch_estimates_similarity():
    r = np.random.default_rng(0)
    pool = [r.integers(0, 1 << 62, 900).astype(np.uint64) for _ in range(60)]
    assert abs(np.mean([(sketch(x[:800]) == sketch(x[100:])).mean() for x in pool]) - 7 / 9) < 0.02
    assert len(sketch(np.array([7], np.uint64))) == 240


def test_near_vectors(spark):
    r = np.random.default_rng(1)
    x = r.normal(size=(60, 16))
    x = np.concatenate([x, x[:20] + 0.05 * r.normal(size=(20, 16)), x[:5]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    # Made-up vectors that can't be compared.
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0] * 3]
    rows = spark.createDataFrame(list(enumerate([*x.tolist(), *odd])), "vec_id long, embedding array<double>")
    found = {v["vec_id"]: v for v in near_vectors(rows).collect()}
    assert sum(found[i]["n_links"] for i in range(len(x))) >= 0.9 * (links.sum() - len(x))
    assert all(found[i]["n_links"] <= links[i].sum() - 1 for i in range(len(x)))
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(len(x), len(x) + len(odd)))


def test_different_vectors_may_share_an_id(spark):
    near = [1.0, 0.01, 0.0]
    rows = [(5, [1.0, 0.0, 0.0]), (5, [0.0, 1.0, 0.0]), (7, near), (7, near), (9, [0.01, 1.0, 0.0]), (3, [0.0, 0.0, 1.0])]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(tuple(r)[:3] for r in found) == [(3, 0, 3), (5, 1, 5), (5, 2, 5), (7, 2, 5), (7, 2, 5), (9, 1, 5)]


def test_near_vectors_of_several_lengths(spark):
    r = np.random.default_rng(4)
    parts, rows = [], []
    for size, count in ((32, 2200), (24, 2100), (8, 40)):  # the first two need pivots
        x = r.normal(size=(count, size))
        x = np.concatenate([x, x[:count // 4] + 0.3 * r.normal(size=(count // 4, size)), x[:5]])
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        parts.append((len(rows), (unit @ unit.T >= 0.9).sum(axis=1) - 1))
        rows += x.tolist()
    found = near_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>"))
    links = np.array([v["n_links"] for v in sorted(found.collect())])
    assert len(links) == len(rows)
    for start, expected in parts:
        mine = links[start:start + len(expected)]
        assert (mine <= expected).all() and mine.sum() >= 0.95 * expected.sum()


@pytest.mark.parametrize("count", [128, 1264, 4096])
def test_near_vectors_share_pivots(count):
    r = np.random.default_rng(3)
    one, off, pivots = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (r.normal(size=(n, 64)) for n in (2000, 2000, count)))
    off -= (off * one).sum(axis=1, keepdims=True) * one
    two = 0.9 * one + (1 - 0.9 ** 2) ** 0.5 * off / np.linalg.norm(off, axis=1, keepdims=True)  # at cosine 0.9
    a, b = nearest_pivots(one, pivots), nearest_pivots(two, pivots)
    assert np.mean((a[:, :, None] == b[:, None, :]).sum(axis=(1, 2)) >= 2) > 0.96


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoder_equals_tokenizer(texts, name):
    encoder = text_encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    values = [t or "" for t in texts] + ["ΑΣ ΣΑ.", "don't Stop's\n the\tX", "<|endoftext|> hi"]
    assert encoder.encode(values) == encoder.encode(values) == encoder.whole(values)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_cuts_words_where_the_tokenizer_does(name):
    parts = [*"  \n\n\t\r\x1c\x01\0\x85\xa0\u2003\u3000aBz09'.,-_<\"\u00e9\u00df\u0416\u03a3\u0130\u5b57\u2014\u201c\u0301\u0338\U0001f600",
             "'s", " the", "...", "<|endoftext|>"]
    r = random.Random(5)
    texts = ["".join(r.choices(parts, k=r.choice([0, 1, 2, 3, 5, 8, 40]))) for _ in range(5000)]  # made up for the test
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    assert encoder.encode(texts) == encoder.whole(texts)
    assert encoder.encode(pa.array(["x", None, "a  b", "", " c"]).slice(1)) == encoder.whole(["", "a  b", "", " c"])
    assert encoder.encode([]) == [] and encoder.encode([None, ""]) == [b"", b""]


def test_encoder_looks_up_each_different_word_once():
    class Counted(dict):
        asked = 0

        def get(self, word):
            self.asked += 1
            return super().get(word)

    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.ids = Counted()
    texts = ["one two, three\nfour " * 500] * 20
    assert encoder.encode(texts) == encoder.whole(texts)
    assert encoder.ids.asked < 20


def test_word_aligned_code():
    r = np.random.default_rng(2)
    wide = r.integers(0, 1 << 62, 500).astype(np.uint64) >> r.integers(0, 62, 500).astype(np.uint64)
    for ids in (np.zeros(0, np.uint64), np.zeros(700, np.uint64), np.array([2**64 - 1, 0, 2**60, 5], np.uint64), wide):
        words, offsets = pack(ids)
        assert np.array_equal(unpack(words, offsets, len(ids)), ids)


def test_token_files(spark, docs, texts, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(docs, f"{scratch_dir}/ids", path)
    rows = sorted(read_token_files(spark, f"{scratch_dir}/ids").collect(), key=lambda r: r["doc_id"])
    expected = [x + bytes(4) for x in text_encoder(path).whole([t or "" for t in texts])]
    assert [bytes(r["ids"]) for r in rows] == expected
    assert [r["start"] for r in rows] == [sum(len(x) // 4 for x in expected[:i]) for i in range(len(rows))]


def test_quality_on_held_out_texts(spark):
    good = [prose(80, k, 300) for k in range(120)]
    bad = ["###".join(prose(80, 500 + k, 300).upper().split()) for k in range(120)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*good, *bad, None, ""])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(240) if i % 3] + [(999, None)], "doc_id long, label int")
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality_score(fit_quality(docs, labels), "text")).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i < 120) for i in range(0, 240, 3)]) > 0.95
    assert scores[240] == scores[241] and all(0 <= s <= 1 for s in scores.values())
    assert docs.select(quality_score(fit_quality(docs, labels.limit(0)), "text")).distinct().first()[0] == 0.5


def test_hilbert_shards(docs, texts):
    cells = sorted(((hilbert_index((x, y, z)), (x, y, z)) for x in range(16) for y in range(16) for z in range(16)))
    assert [i for i, _ in cells] == list(range(4096))
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for (_, p), (_, q) in zip(cells, cells[1:]))
    rows = hilbert_shards(docs, 5, ["text", "doc_id"]).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert sum(sizes.values()) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n)) for s, n in sizes.items())


def test_curve_tells_texts_with_a_long_common_prefix_apart(spark):
    names = [None, *(f"common-crawl-{year}" for year in range(2015, 2022))]
    df = spark.createDataFrame([(names[i % 8], 1) for i in range(400)], "source string, n int")
    places = df.select("source", curve_position(df, ["source", "n"]).alias("at")).distinct().collect()
    assert len(places) == len({r["at"] for r in places}) == 8


def test_byte_pairs_round_trip(spark, docs, texts):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    few = docs.where(F.length("text").isNull() | (F.length("text") < 2000))
    rows = encode_texts(few, ranks, most_frequent=50).withColumn("back", decode_ids("ids", ranks)).collect()
    for r in rows:
        assert r["ids"] == plain.encode_ordinary(r["text"] or "")
        assert bytes(r["back"]) == (r["text"] or "").encode()


def test_byte_pairs_of_repeated_letters_and_unknown_ids(spark):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    words = ["a" * 37, "ab" * 20, "é" * 9, "汉字汉字汉", "\U0001f600" * 3, "x", "", None]
    rows = encode_texts(spark.createDataFrame([(w,) for w in words], "text string"), ranks).collect()
    assert all(r["ids"] == plain.encode_ordinary(r["text"] or "") for r in rows) and len(rows) == len(words)
    odd = spark.createDataFrame([([1, 999_999],), ([],)], "ids array<int>").select(decode_ids("ids", ranks)).collect()
    assert odd[0][0] is None and bytes(odd[1][0]) == b""


def test_byte_pairs_of_texts_that_hold_the_end_mark(spark):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = [WORD_END * 3, f"a{WORD_END}1 {WORD_END}", f"1{WORD_END[::-1]}", f"$0{WORD_END}\n a  1"]
    rows = encode_texts(spark.createDataFrame([(t,) for t in texts], "text string"), ranks).collect()
    assert [r["ids"] for r in rows] == [plain.encode_ordinary(r["text"]) for r in rows] and len(rows) == 4


def test_packing(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pack_sequences(token_pieces(docs, path, 512), 512, order=("doc_id", "piece"), islands=2, epochs=2).collect()
    lengths = [len(x) // 4 + 1 for x in text_encoder(path).whole([t or "" for t in texts])]
    assert sum(r["length"] for r in rows) == sum(lengths)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for held in sequences.values():
        assert [o for o, _ in sorted(held)] == [sum(n for _, n in sorted(held)[:k]) for k in range(len(held))]
        assert sum(n for _, n in held) <= 512
    assert len(sequences) <= -(-sum(lengths) // 512) + 1
    assert best_fit({3: 2, 2: 2}, 5) == {(3, 2): 2}


def test_licenses(spark):
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""
    cases = [(bsd, ["BSD-2-Clause"]), ("x\nReleased under the MIT License.\ny", ["MIT"]), ("the mit license", []),
             ("Licensed under the Apache License, Version 2.0.\nLicensed under CC BY-NC 4.0.", ["Apache-2.0", "CC-BY-NC-4.0"]),
             (None, []), ("", [])]
    rows = scan_licenses(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, text string")).collect()
    assert [r["licenses"] for r in sorted(rows)] == [found for _, found in cases]


MIT = """MIT License

Copyright (c) 2020 Some Holder

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM.
"""
ISC = """Copyright (c) 2020 Some Holder
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS.
"""
BSD_3 = """Copyright (c) 2020, Some Holder

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GPL = """/*
 * This program is free software%s you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation%s either version %d of the License, or
 * (at your option) any later version.
 */"""
MPL = """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at https://mozilla.org/MPL/2.0/."""


def test_usual_license_notices(spark):
    names = ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only",
             "GPL-3.0-or-later", "LGPL-3.0-only", "AGPL-3.0-only", "MPL-2.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0",
             "CC0-1.0", "Unlicense"]
    cases = [(MIT, ["MIT"]), (MIT.replace("\n", "\r\n"), ["MIT"]), (ISC, ["ISC"]), ("ISC License\n\n" + ISC, ["ISC"]),
             (BSD_3, ["BSD-3-Clause"]), (BSD_3[:BSD_3.index("3. ")], ["BSD-2-Clause"]),
             (GPL % (";", ";", 2), ["GPL-2.0-or-later"]), (GPL % (":", ",", 3), ["GPL-3.0-or-later"]), (MPL, ["MPL-2.0"]),
             ("This is not released under the MIT License.", []), ("SPDX-License-Identifier: MITRE", []),
             *[(f"#!/bin/sh\n# SPDX-License-Identifier: {name}\nexit", [name]) for name in names]]
    rows = scan_licenses(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, text string")).collect()
    assert [r["licenses"] for r in sorted(rows)] == [found for _, found in cases]


def test_named_holders_expressions_and_older_versions(spark):
    lgpl = (GPL % (";", ";", 2)).replace("program", "library").replace("General", "Lesser General").replace("version 2", "version 2.1")
    cases = [(BSD_3.replace("the copyright holder nor", "Example Inc. nor"), ["BSD-3-Clause"]), (lgpl, ["LGPL-2.1-or-later"]),
             ("// SPDX-License-Identifier: MIT OR Apache-2.0\n", ["Apache-2.0", "MIT"]),
             ("SPDX-License-Identifier: (GPL-2.0+ AND MIT)", ["GPL-2.0-or-later", "MIT"]),
             ("SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0-or-later"]), ("SPDX-License-Identifier: LGPL-2.1-only", ["LGPL-2.1-only"]),
             ("Released under the terms of the MIT license.", ["MIT"]), ("Mine or yours and MIT OR Apache-2.0", [])]
    rows = scan_licenses(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, text string")).collect()
    assert [r["licenses"] for r in sorted(rows)] == [found for _, found in cases]


def test_licences_in_lines_and_in_wrapped_text(spark):
    named = "Third-party parts\nReleased under the MIT License.\n"
    cases = [(named + ISC, ["ISC", "MIT"]), (ISC + named, ["ISC", "MIT"]),
             (f"{named}{BSD_3}\nParts\nLicensed under CC BY 4.0\n{GPL % (';', ';', 2)}",
              ["BSD-3-Clause", "CC-BY-4.0", "GPL-2.0-or-later", "MIT"])]
    rows = scan_licenses(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, text string")).collect()
    assert [r["licenses"] for r in sorted(rows)] == [found for _, found in cases]


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (drop_repeated_lines(none), drop_near_duplicates(none), hilbert_shards(none, 4, ["text", "shard"]),
                   pack_sequences(token_pieces(none, path, 512), 512), near_vectors(vectors), scan_licenses(none)):
        assert result.collect() == []

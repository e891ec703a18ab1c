"""The training-data operators against brute-force versions, round trips and held-out accuracy.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import neardup
from quarry.llm.bit_codes import nearest_neighbours
from quarry.llm.exact_topk import top_k_search
from quarry.llm.licenses import find_licenses
from quarry.llm.mixing import mix_sources, pivotal_rounding
from quarry.llm.neardup import merge_components, near_duplicates
from quarry.llm.packing import packed_pieces
from quarry.llm.substrings import remove_repeated_passages
from quarry.llm.token_files import Shard, compress, read_token_files, write_token_files
from quarry.llm.tokens import default_tokenizer, encoder
from quarry.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from quarry.llm.words import split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id LONG, text STRING, source STRING, row LONG, score DOUBLE"  # the last two clash with inner names


def _texts(n: int = 150) -> list[tuple]:
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 120))) for _ in range(n)]
    passage = " ".join(rng.choices(words, k=30))
    texts[5:9] = [texts[4]] * 4  # copies
    texts[10] = texts[11] + " more"
    texts[12], texts[13] = f"{texts[20]} {passage} x", f"{passage}\n{passage}\t{texts[21]}"
    texts[14], texts[15], texts[16] = None, "", "One~ ~ word <|endoftext|>"
    texts[17] = " ".join(rng.choices(words, k=9000))
    return [(i, t, None if i % 7 == 0 else f"s{i % 3}", 1, 0.5) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_of_slices_are_the_words_of_the_texts():
    texts = pa.array(["Ab\x0bcD  é", None, "", " x\x1cY "])
    for part, expected in ((texts, ["ab", "cd", "é", "x\x1cy"]), (texts.slice(3), ["x\x1cy"])):
        words = split_words(part, lower=True)
        assert [words.distinct.to_pylist()[c] for c in words.codes] == expected


def test_grammar_round_trip_and_random_access():
    rng = np.random.default_rng(2)
    lengths = np.array([0, 1, 5000, 0, 700, 1])
    ids = rng.integers(0, 12, lengths.sum()).astype(np.int32)
    shard = Shard(compress(ids, lengths, 49408))
    assert len(shard.symbols) < len(ids)
    assert (shard.all_ids() == ids).all()
    ends = np.cumsum(lengths)
    for k, n in enumerate(lengths):
        own = ids[ends[k] - n:ends[k]]
        assert (shard.document(k) == own).all()
        assert (shard.document(k, 3, 50) == own[3:53]).all()


def _encoded(rows, end):
    tokenizer = encoder(default_tokenizer()).tokenizer
    return {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [end] for r in rows}


def test_token_files_hold_every_id_in_order(spark, docs, rows, empty, tmp_path):
    write_token_files(docs, f"{tmp_path}/ids", default_tokenizer(), end_id=1)
    found = read_token_files(spark.read.parquet(f"{tmp_path}/ids")).orderBy("doc_id").collect()
    before = 0
    for row, (doc_id, ids) in zip(found, sorted(_encoded(rows, 1).items()), strict=True):
        assert (row["doc_id"], row["start"]) == (doc_id, before)
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        before += len(ids)
    write_token_files(empty, f"{tmp_path}/none", default_tokenizer(), end_id=1)
    assert read_token_files(spark.read.parquet(f"{tmp_path}/none")).count() == 0


def test_packing_places_each_id_once_without_gaps(docs, rows, empty):
    pieces = packed_pieces(docs, default_tokenizer(), end_id=2, window=256).collect()
    texts, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids = texts.setdefault(p["doc_id"], [])
        assert p["start"] == len(ids)
        ids += np.frombuffer(p["ids"], "<u4").tolist()
    assert texts == _encoded(rows, 2)
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(sequences.values()) == 256 and sum(n < 256 for n in sequences.values()) <= 1
    assert packed_pieces(empty, default_tokenizer(), end_id=2).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((300, 16)).astype(np.float32)
    x[50:60] = x[49]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [float("nan")] * 16), (902, [None] + [1.0] * 15), (903, [float("inf")] * 16), (None, [1.0] * 16)]
    return x.astype(float), spark.createDataFrame(rows + odd, "vec_id LONG, vector ARRAY<FLOAT>").repartition(4)


def _assert_top_k(x, table, block=20):
    scaled = np.floor(1024 * x).astype(np.int64)
    found = top_k_search(table, table.where("vec_id % 7 = 0"), k=10, block=block).collect()
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found}
    expected = {}
    for q in range(0, len(x), 7):
        scores = scaled @ scaled[q]
        order = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:10]
        expected |= {(q, k + 1): (i, scores[i]) for k, i in enumerate(order)}
    assert got == expected


def test_top_k_equals_brute_force(vectors):
    x, table = vectors
    _assert_top_k(x, table)
    assert top_k_search(table.limit(0), table.limit(0)).count() == 0


def test_top_k_of_close_scores_under_a_wide_range(spark):
    rng = np.random.default_rng(5)
    x = (rng.standard_normal((6, 16))[np.arange(600) % 6] + 0.05 * rng.standard_normal((600, 16)))
    x = (0.05 * x).astype(np.float32)
    x[599] *= 1000  # one long vector makes the first bins so wide that several passes are needed
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id LONG, vector ARRAY<FLOAT>")
    _assert_top_k(x.astype(float), table.repartition(4), block=100)


def test_one_bit_neighbours_reach_the_recall(vectors):
    x, table = vectors
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    found = nearest_neighbours(table, table.where("vec_id % 5 = 0"), k=5).collect()
    hits = 0
    for q in range(0, 300, 5):
        scores = unit @ unit[q]
        scores[q] = -2
        own = [r for r in found if r["query_id"] == q]
        assert len(own) == 5
        assert all(abs(r["score"] - scores[r["vec_id"]]) < 1e-9 for r in own)
        hits += sum(r["score"] >= np.sort(scores)[-5] - 1e-9 for r in own)
    assert hits / 300 >= 0.9


def test_repeated_passages_equal_brute_force(docs, rows, empty):
    seen, expected = set(), {}
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = set()
        for p in range(len(words) - 19):
            window = tuple(words[p:p + 20])
            gone |= set(range(p, p + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected[doc_id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    found = remove_repeated_passages(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in found} == expected
    assert any(n for _, n, _ in expected.values())
    assert remove_repeated_passages(empty).count() == 0


def test_near_duplicates_equal_brute_force(docs, rows, empty):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        sets[doc_id] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = near_duplicates(docs, shingle=3, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates(empty).count() == 0


@pytest.mark.parametrize("block", [16, 1024])
def test_a_large_group_of_near_copies_lists_no_pairs(spark, monkeypatch, block):
    rng = random.Random(9)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(120):  # made up: most pairs lie just above or below the wanted similarity
        words = list(base)
        for _ in range(rng.randint(0, 6)):
            del words[rng.randrange(len(words))]
        texts.append(words)
    sets = [{tuple(w[i:i + 3]) for i in range(len(w) - 2)} for w in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    made = []

    def counted(components, links):
        made.append(links.count())
        return merge_components(components, links)

    monkeypatch.setattr(neardup, "merge_components", counted)
    monkeypatch.setattr(neardup, "BLOCK_TEXTS", block)
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id LONG, text STRING")
    found = near_duplicates(docs, shingle=3, percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group))
    assert 1 < len(set(group)) < 100
    blocks = -(-len(texts) // block)
    assert made[-1] < blocks * len(texts)


def test_mix_meets_the_targets_and_repeats(docs, empty):
    found = mix_sources(docs)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert rows == {r["doc_id"]: r for r in mix_sources(docs.repartition(3)).collect()}
    sources = {r["doc_id"]: r["source"] for r in docs.select("doc_id", "source").collect()}
    assert all(r["taken"] <= 3 * r["size"] for r in rows.values())
    for source in set(sources.values()):
        own = [r for i, r in rows.items() if sources[i] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    assert abs(sum(r["taken"] for r in rows.values()) - sum(r["size"] for r in rows.values())) <= len(set(sources.values()))
    assert mix_sources(empty).count() == 0


def test_rounding_keeps_the_words_when_steps_settle_both_documents(spark):
    equal = spark.range(200).selectExpr("'a' source", "id doc_id", "10L size", "0.5D share")
    assert sum(r["share"] for r in pivotal_rounding(equal).collect()) == 100


def test_licenses_by_sentence_sequence(spark, empty):
    texts = ["Some words.\nReleased under the MIT License.", "nothing here", None,
             "// Licensed under the Apache License, Version 2.0 (the \"License\");\n// you may not use this file except in "
             "compliance with the License.\n// You may obtain a copy of the License at\n\n"
             "// http://www.apache.org/licenses/LICENSE-2.0\n\n// Unless required by applicable law or agreed to in "
             "writing, software\n// distributed under the License is distributed on an \"AS IS\" BASIS,\n// WITHOUT "
             "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.\n// See the License for the specific "
             "language governing permissions and\n// limitations under the License."]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")).orderBy("doc_id").collect()
    assert [r["licenses"] for r in found] == [["MIT"], [], [], ["Apache-2.0"]]
    assert len(found[3]["matches"][0].split()) == 6  # the whole notice, not its first sentence
    assert find_licenses(empty).count() == 0


def _gnu(kind, what, version):
    return (f"    This {what} is free software: you can redistribute it and/or modify\n    it under the terms of the GNU {kind}General\n"
            f"    Public License as published by the Free Software Foundation, either version {version} of the License, or\n"
            f"    (at your option) any later version.\n\n    This {what} is distributed in the hope that it will be useful,\n"
            "    but WITHOUT ANY WARRANTY; without even the implied warranty of\n    MERCHANTABILITY or FITNESS FOR A PARTICULAR "
            f"PURPOSE.  See the\n    GNU {kind}General Public License for more details.\n")


def test_licenses_in_their_usual_wordings(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
           "following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this\n   list of "
           "conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice,\n"
           "   this list of conditions and the following disclaimer in the documentation\n   and/or other materials provided with the "
           "distribution.\n\n")
    expected = {
        _gnu("", "program", "3"): ["GPL-3.0-or-later"], _gnu("", "program", "2"): ["GPL-2.0-or-later"],
        _gnu("Lesser ", "library", "2.1"): ["LGPL-2.1-or-later"], _gnu("Affero ", "program", "3"): ["AGPL-3.0-or-later"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
        bsd + "THIS SOFTWARE IS PROVIDED": ["BSD-2-Clause"],
        bsd + "3. Neither the name of Some Group nor the names of its\n   contributors may be used to endorse or promote products "
              "derived from\n   this software without specific prior written permission.": ["BSD-3-Clause"],
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
        "provided that the above\ncopyright notice and this permission notice appear in all copies.": ["ISC"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "This software is released under the MIT License.": ["MIT"],
        "This project is licensed under the MIT License - see the LICENSE file for details": ["MIT"],
        "# SPDX-License-Identifier: MIT\nimport os": ["MIT"],
        "// SPDX-License-Identifier: (MIT OR GPL-2.0+)\n": ["MIT", "GPL-2.0-or-later"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0-only"],
        "Licensed under CC BY-NC 4.0. All rights reserved.": ["CC-BY-NC-4.0", "all-rights-reserved"],
        "This project is not licensed under the MIT License.": [], "Is it released under the MIT License or another?": [],
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id LONG, text STRING")
    found = {r["doc_id"]: r["licenses"] for r in find_licenses(docs).collect()}
    assert [found[i] for i in range(len(expected))] == list(expected.values())


def test_toxicity_on_held_out_texts(spark, empty):
    rng = random.Random(8)  # "gronk" stands in for an insult
    plain = ["".join(rng.choices("abdefilmost", k=5)) for _ in range(200)]
    rows = [(i, " ".join(rng.choices(plain, k=60) + (["gronk" + rng.choice("aeiou")] * 3 if i % 4 == 0 else [])), int(i % 4 == 0))
            for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, toxic INT")
    model = fit_toxicity(docs.where("doc_id < 900"), docs.select("doc_id", "toxic"))
    found = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).collect()}
    assert np.mean([(found[i] >= 0.5) == bool(t) for i, _, t in rows[900:]]) > 0.95
    assert drop_toxic(docs, model).columns == docs.columns
    nothing = fit_toxicity(empty, docs.select("doc_id", "toxic"))
    assert score_toxicity(spark.createDataFrame([(1, None)], "doc_id LONG, text STRING"), nothing).first()["score"] < 0.5


def test_toxicity_keeps_the_share_of_toxic_texts_when_sampled(spark):
    rng = random.Random(9)  # the texts tell nothing about their made-up labels
    words = ["".join(rng.choices("abdefilmost", k=5)) for _ in range(50)]
    rows = [(i, " ".join(rng.choices(words, k=30)), int(i % 9 == 0)) for i in range(2700)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, toxic INT")
    model = fit_toxicity(docs, docs.select("doc_id", "toxic"), learn_from=300)
    assert abs(np.mean([r["score"] for r in score_toxicity(docs, model).collect()]) - 1 / 9) < 0.06

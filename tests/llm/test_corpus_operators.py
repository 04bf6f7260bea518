"""Corpus operators on small made-up rows: brute-force versions, round trips and odd rows."""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

import corpus_pipeline
from cyclotab.llm import (components, fingerprints, jaccard_join, language, licenses, mixing, pieces, quality, sharding,
                          vectors, warc)
from cyclotab.llm.common import is_held_out, new_folder
from cyclotab.llm.shingles import shingle_sets

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sentences(seed, words, vocabulary="the of and river stone market letter window garden paper music winter light"):
    rng = random.Random(seed)
    return " ".join(rng.choice(vocabulary.split()) + str(rng.randint(0, 9)) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null and empty texts, a very long one, repeated rows and texts, null ids, labels and sources."""
    base = sentences(1, 300)
    rows = [(1, base, "en", "a"), (2, base + " end", "en", "a"), (3, None, "en", None), (4, "", None, "b"),
            (5, "one two", "en", "b"), (6, "One\tTWO", "en", "b"), (7, sentences(2, 30_000), "en", "a"),
            (8, "é 12 !?", "fr", "c"), (9, "12 34", "fr", "c"), (1, base, "en", "a"), (None, base, "en", "a")]
    return spark.createDataFrame([(*r, None) for r in rows], DOCS)


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set()


def classes(nodes, links):
    label = {n: n for n in nodes}
    for a, b in links:
        low, high = sorted((label[a], label[b]))
        label = {n: low if x == high else x for n, x in label.items()}
    return label


def test_components_equal_sequential_merging(spark):
    rng = random.Random(3)
    links = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 460)]
    links += [(5, 5), links[0]]
    found = components.connected_components(spark.createDataFrame([*links, (7, None)], "a long, b long"))
    assert {r.node: r.component_id for r in found.collect()} == classes({n for ab in links for n in ab} | {7}, links)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_shared_shingles_come_back_in_few_rows():
    parts, texts = 16, [sentences(i, 200, "river stone") for i in range(300)]
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(300), pa.int64()), "text": texts})
    dealt = pd.concat([b.to_pandas() for b in jaccard_join._deal(parts)(iter([batch]))])
    back = pd.concat([jaccard_join._count_shared(parts)(rows) for _, rows in dealt.groupby("part")])
    assert len(back) <= parts * parts
    found = pd.concat([jaccard_join._add_shared(rows) for _, rows in back.groupby("part")]).set_index("doc_id")
    sets = list(shingle_sets(texts))
    small = [s[:jaccard_join._beyond(len(s)) + -(-len(s) // jaccard_join.SPARE)] for s in sets]
    times = Counter(np.concatenate(small).tolist())
    assert found["size"].to_dict() == {i: len(s) for i, s in enumerate(sets)}
    assert found["shared"].to_dict() == {i: sum(times[x] > 1 for x in s.tolist()) for i, s in enumerate(small)}


@pytest.mark.parametrize("common", [1000, 3])
def test_join_finds_every_link(spark, odd_docs, monkeypatch, common):
    monkeypatch.setattr(jaccard_join, "COMMON", common)
    rng = random.Random(4)
    rows = [(r.doc_id, r.text) for r in odd_docs.where("doc_id is not null").collect()]
    for family in range(12):
        words = sentences(family + 10, rng.choice((8, 40, 120))).split()
        for k in range(12):
            edited = [w if rng.random() > 0.025 * (k % 4) else "new" + str(rng.randint(0, 99)) for w in words]
            rows.append((100 + family * 20 + k, " ".join(edited)))
    sets = {i: words_of(t) for i, t in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    got = jaccard_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(sets[i]), c) for i, c in classes(sets, links).items()}
    assert len(got) == len(sets)


def test_join_splits_large_families_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 10)
    words = sentences(5, 60).split()
    rows = [(i, " ".join([*words[:i], "changed", *words[i + 1:]])) for i in range(40)]
    found = jaccard_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_one_document_of_each_class_stays(odd_docs):
    left = [r.doc_id for r in jaccard_join.drop_near_duplicates(odd_docs).collect()]
    assert sorted(x for x in left if x) == [1, 3, 4, 5, 7, 8, 9] and left.count(None) == 1


def test_archive_round_trip(spark):
    big = "<p>é " + "x" * 2000
    rows = [(1, "http://a b", big), (5, None, big), (3, "u", big), (2, "u", None), (4, "u", ""), (6, "u", "small"),
            (7, "u", "small"), (8, "u", "y" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = new_folder(spark, "test-archive")
    warc.write_bundles(pages, path)
    index = warc.read_index(spark, path)
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.intact) for r in index.collect()}
    assert got == {i: ("revisit", 5, len(big.encode()), True) if i in (1, 3)
                   else ("response", None, len((html or "").encode()), True) for i, _, html in rows}
    assert {r.page_id: r.html for r in warc.fetch_payloads(spark, path, index.where("page_id > 4")).collect()} == {
        i: html for i, _, html in rows if i > 4}
    empty = new_folder(spark, "test-archive")
    warc.write_bundles(pages.limit(0), empty)
    assert warc.read_index(spark, empty).count() == 0


def test_quality_model_learns_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((4000, len(quality.FEATURES)))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    score = quality.fit(x[:3000], y[:3000]).score(x[3000:])
    assert ((score > 0.5) == y[3000:]).mean() > 0.95
    assert quality.fit(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]


def test_quality_on_held_out_documents(spark, mid_dir):
    found = quality.classify_quality(spark, mid_dir)
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    right = found.where("held_out").join(labels, "doc_id").selectExpr("avg(int(predicted = quality))").first()[0]
    assert right > 0.95 and found.count() == 1000


def test_scores_of_odd_texts(odd_docs):
    scored = quality.score_texts(odd_docs.withColumnRenamed("lang", "score"), quality.fit(np.empty((0, 13)), np.empty(0)))
    assert [r.score for r in scored.collect()] == [0.5] * 11


def test_languages(spark, mid_dir, odd_docs):
    found = language.identify_languages(spark, mid_dir).join(
        spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.97
    got = language.identify(odd_docs, language.learn_profiles(odd_docs)).collect()
    assert [r.lang_pred for r in got] == ["en", "en", "und", "und", "en", "en", "en", "fr", "und", "en", "en"]
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in language.identify(odd_docs, {}).collect()} == {"und"}


def test_texts_in_unlearned_languages_go(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    assert corpus_pipeline.keep_known_languages(spark, docs, mid_dir).where(is_held_out()).count() == docs.where(
        is_held_out()).count()
    some = docs.where(is_held_out() | (docs["lang"] != "fr"))
    left = corpus_pipeline.keep_known_languages(spark, some, mid_dir).groupBy("lang").count().collect()
    before = {r.lang: r["count"] for r in some.groupBy("lang").count().collect()}
    left = {r.lang: r["count"] for r in left}
    assert left.pop("fr", 0) <= 0.05 * before.pop("fr") and left == before


def test_least_score_counts_every_labelled_text(spark):
    # Invented scores: from every 100 texts, 60 lie close together and 40 far below.
    scored = spark.range(60_000).selectExpr("if(id % 100 < 60, 0.8, 0.4) + (id % 7) / 1000 as score", "'en' as lang_pred")
    values = np.array([r.score for r in scored.collect()], float)
    low, high = np.percentile(values.round(3), [25, 75])
    assert language.least_score(scored) == pytest.approx(low - 3 * (high - low))
    assert language.least_score(scored.where("score < 0")) == 0


def test_signs_for_numbers_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "½ ² 12 Ⅷ ௧"), (2, "½ the ²"), (3, "мир")], "doc_id long, text string")
    found = language.identify(docs, {"en": language.ngrams(["the"])[0]}).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["und", "en", "en"]


def test_stages_leave_other_columns_alone(spark, mid_dir):
    names = ["score", "_score", "lang_pred", "copies", "id", "doc", "share", "size", "_guess", "component_id"]
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").selectExpr("*", *(f"concat('own ', doc_id) as {n}" for n in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, mid_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", *names]
    rows = docs.select("doc_id", *names).collect()
    assert len(rows) > 300 and all(value == f"own {r.doc_id}" for r in rows for value in r[1:])


def test_pipeline_encodes_what_its_stages_keep(spark, data_root):
    rows = corpus_pipeline.run(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) > 50 and all(r.n_pieces == len(r.pieces) > 0 for r in rows) and any(r.restored for r in rows)


def test_texts_stay_without_language_labels(spark, odd_docs):
    docs = odd_docs.selectExpr("doc_id", "text", "cast(null as string) as lang", "source", "n_chars")
    left = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted(r.doc_id or 0 for r in left) == [0, 1, 1, 2, 5, 6, 7, 8]


def test_licenses(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
           "documentation files (the \"Software\"), to deal\nin the Software without restriction, including without "
           "limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the "
           "Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following "
           "conditions:\n\nThe above copyright notice and this permission notice shall be included in all\ncopies or "
           "substantial portions of the Software.")
    rows = [(1, "Words\nReleased under the MIT License.\nmore", ["MIT"]), (2, mit, ["MIT"]), (3, None, []), (4, "", []),
            (5, "This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
            (6, "A licence to dream. Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.",
             ["Apache-2.0", "CC-BY-NC-4.0"])]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, licenses string")
    assert {r.doc_id: r.licenses for r in licenses.scan_licenses(docs).collect()} == {i: x for i, _, x in rows}
    anchor = re.compile(licenses.ANCHOR + "|warrant|in compliance")
    assert all(anchor.search(s) for s in licenses.LICENSE_SENTENCES)


def test_standard_license_headers(spark):
    def gnu(name, stop, version, what="This program"):
        return (f"# Copyright (C) 2020 Some Author\n# {what} is free software{stop} you can redistribute it and/or modify\n"
                f"# it under the terms of the GNU {name} as published by\n# the Free Software Foundation{stop.replace(':', ',')} "
                f"either version {version} of the License, or\n# (at your option) any later version.\n#\n"
                f"# {what} is distributed in the hope that it will be useful,\n# but WITHOUT ANY WARRANTY.\n#\n"
                f"# You should have received a copy of the GNU {name}\n# along with this program.  If not, see "
                "<https://www.gnu.org/licenses/>.\n\nimport os\n")

    bsd = ("Copyright (c) 2020, Some Author\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or "
           "without\nmodification, are permitted provided that the following conditions are met:\n\n1. Redistributions of source "
           "code must retain the above copyright notice, this\n   list of conditions and the following disclaimer.\n\n"
           "2. Redistributions in binary form must reproduce the above copyright notice,\n   this list of conditions and the "
           "following disclaimer in the documentation\n   and/or other materials provided with the distribution.\n\n")
    endorse = ("3. Neither the name of Some Author Inc. nor the names of its\n   contributors may be used to endorse or promote "
               "products derived from\n   this software without specific prior written permission.\n\n")
    apache = ("/*\n * Copyright 2020 Some Author\n *\n * Licensed under the Apache License, Version 2.0 (the \"License\");\n"
              " * you may not use this file except in compliance with the License.\n * You may obtain a copy of the License at\n"
              " *\n *     http://www.apache.org/licenses/LICENSE-2.0\n */\n")
    mpl = ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was "
           "not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */\n")
    isc = ("Copyright (c) 2020 Some Author\nPermission to use, copy, modify, and/or distribute this software for any\npurpose with "
           "or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all "
           "copies.\n")
    cases = [(gnu("General Public License", ";", "2"), "GPL-2.0-or-later"), (gnu("General Public License", ":", "3"), "GPL-3.0-or-later"),
             (gnu("Lesser General Public License", ";", "2.1", "This library"), "LGPL-2.1-or-later"),
             (gnu("Affero General Public License", ":", "3"), "AGPL-3.0-or-later"), (mpl, "MPL-2.0"), (apache, "Apache-2.0"),
             (apache.replace(" * ", "").replace(" *", ""), "Apache-2.0"), (bsd, "BSD-2-Clause"), (bsd + endorse, "BSD-3-Clause"),
             ("BSD 3-Clause License\n\n" + bsd + endorse, "BSD-3-Clause"), (isc, "ISC"), ("BSD 3-Clause License", "BSD-3-Clause"),
             ("// This program is free software; you can redistribute it and/or modify\n// it under the terms of the GNU General "
              "Public License version 2 as\n// published by the Free Software Foundation.", "GPL-2.0"),
             ("GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n", "GPL-3.0"),
             ("This project is licensed under the MIT License - see the LICENSE file for details.", "MIT"),
             ("Licensed under the MIT License - see the LICENSE file for details.", "MIT"),
             ("The MIT License is short. Licensed under MIT technology patents.", None)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in licenses.scan_licenses(docs).collect()}
    assert got == {i: [x] if x else [] for i, (_, x) in enumerate(cases)}


def test_notices_and_tags_that_name_several_licenses(spark):
    either = ("## License\n\nLicensed under either of\n\n * Apache License, Version 2.0\n   ([LICENSE-APACHE](LICENSE-APACHE) or "
              "http://www.apache.org/licenses/LICENSE-2.0)\n * MIT license\n   ([LICENSE-MIT](LICENSE-MIT) or "
              "http://opensource.org/licenses/MIT)\n\nat your option.\n")
    boost = ("Boost Software License - Version 1.0 - August 17th, 2003\n\nPermission is hereby granted, free of charge, to any person "
             "or organization\nobtaining a copy of the software and accompanying documentation covered by\nthis license (the "
             "\"Software\") to use, reproduce, display, distribute,\nexecute, and transmit the Software, and to prepare derivative "
             "works of the\nSoftware, and to permit third-parties to whom the Software is furnished to\ndo so, all subject to the "
             "following:\n")
    zlib = ("This software is provided 'as-is', without any express or implied\nwarranty. In no event will the authors be held liable "
            "for any damages\narising from the use of this software.\n\nPermission is granted to anyone to use this software for any "
            "purpose,\nincluding commercial applications, and to alter it and redistribute it\nfreely, subject to the following "
            "restrictions:\n\n1. The origin of this software must not be misrepresented.\n")
    cases = [("SPDX-License-Identifier: MIT", ["MIT"]), ("int x;\n/* SPDX-License-Identifier: GPL-2.0-only */\nint y;", ["GPL-2.0"]),
             ("// SPDX-License-Identifier: (GPL-2.0+ OR MIT) AND BSD-3-Clause\n", ["BSD-3-Clause", "GPL-2.0-or-later", "MIT"]),
             ("# SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception\nimport os", ["Apache-2.0"]),
             ("<!-- SPDX-License-Identifier: LGPL-2.1-or-later -->", ["LGPL-2.1-or-later"]),
             ("Licensed under either of Apache License, Version 2.0 or MIT license", ["Apache-2.0", "MIT"]), (either, ["Apache-2.0", "MIT"]),
             ("This project is dual-licensed under the MIT License and the Apache License 2.0.", ["Apache-2.0", "MIT"]),
             ("Licensed under MIT/Apache-2.0.", ["Apache-2.0", "MIT"]),
             ("Released under GPL v2 or later, or the MIT License.", ["GPL-2.0-or-later", "MIT"]),
             ("// Distributed under the Boost Software License, Version 1.0.\n//    (See accompanying file LICENSE_1_0.txt or copy at\n"
              "//          https://www.boost.org/LICENSE_1_0.txt)\n", ["BSL-1.0"]), (boost, ["BSL-1.0"]), (zlib, ["Zlib"]),
             ("/*\n * This program and the accompanying materials are made available under the\n * terms of the Eclipse Public License "
              "2.0 which is available at\n * https://www.eclipse.org/legal/epl-2.0/\n */", ["EPL-2.0"]),
             ("All rights reserved. This program and the accompanying materials\nare made available under the terms of the Eclipse Public "
              "License v1.0\nwhich accompanies this distribution", ["EPL-1.0"]),
             ("Licensed under the MIT License and loved by users of the Apache License 2.0.", ["MIT"]),
             ("SPDX-License-Identifier:", []), ("SPDX-License-Identifier: LicenseRef-Own", [])]
    odd = [("words without end " * 50_000 + "\nLicensed under the MIT License.", ["MIT"])] * 2
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases + odd)], "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in licenses.scan_licenses(docs).collect()}
    assert got == {i: x for i, (_, x) in enumerate(cases + odd)}
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_targets_fill_up(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490), (None, 0)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": 30.0, "b": pytest.approx(970 * 2 / 3), "c": pytest.approx(970 / 3), None: 0.0}


def test_permutation_is_one(spark):
    from pyspark.sql import functions as F

    for n in (1, 2, 7, 1000):
        rows = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit("x"))).collect()
        assert sorted(r[0] for r in rows) == list(range(n))


def test_mix_meets_targets(spark, mid_dir, odd_docs):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    got = mixing.mixed_sizes(docs).toPandas()
    assert len(got) == 1000 and (got.taken <= 3 * got["size"]).all()
    by = got.groupby("source", dropna=False).agg({"taken": "sum", "target": "first"})
    assert (abs(by.taken - by.target) <= 2 * mixing.BLOCK_WORDS).all()
    again = mixing.mixed_sizes(docs.repartition(7)).toPandas()
    assert got.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    assert mixing.mixed_sizes(odd_docs).count() == 11 and mixing.mixed_sizes(odd_docs.limit(0)).count() == 0
    assert mixing.mixed_documents(odd_docs).columns == odd_docs.columns


def test_small_sources_end_at_their_targets(spark):
    def documents(*sizes):
        return [(100 * s + i, "w " * n, f"s{s}") for s, counts in enumerate(sizes) for i, n in enumerate(counts)]

    for rows in (documents([90], [90], [60]), documents([50, 40], [300, 7], [1]), documents([128, 128], [129], [255, 2, 600])):
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
        got = mixing.mixed_sizes(docs).toPandas()
        by = got.groupby("source").agg({"taken": "sum", "target": "first"})
        assert (abs(by.taken - by.target) <= 0.5).all() and (got.taken <= 3 * got["size"]).all()


def test_blocks_hold_the_words_of_their_spans(spark, odd_docs):
    spans = mixing.mixed_spans(odd_docs).collect()
    taken = sum(r.taken for r in mixing.mixed_sizes(odd_docs).collect())
    texts = {r.doc_id: (r.text or "").split() for r in odd_docs.collect()}
    slots = {}
    for r in sorted(spans, key=lambda r: (r.slot, r.start)):
        assert 0 <= r.offset < r.offset + r.words <= len(texts[r.doc_id])
        slots.setdefault((r.shard, r.slot), []).extend(texts[r.doc_id][r.offset:r.offset + r.words])
    blocks = mixing.block_texts(odd_docs, mixing.mixed_spans(odd_docs)).collect()
    assert {(r.shard, r.slot): r.text.split() for r in blocks} == slots and len(blocks) == len(slots)
    assert sorted(r.slot for r in blocks) == list(range(len(blocks))) and max(map(len, slots.values())) == mixing.BLOCK_WORDS
    assert sum(map(len, slots.values())) == taken > 30_000


def test_embeddings_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    rows = [(i, (base[i % 60] + 0.12 * rng.normal(size=16) * (i % 3)).tolist()) for i in range(300)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [1.0, 2.0])]
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    label = classes(range(300), zip(*(a.tolist() for a in np.nonzero(near)), strict=True))
    got = {r.vec_id: r for r in vectors.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
           .collect()}
    assert all(got[i].n_links == near[i].sum() and got[i].component_id == label[i] for i in range(300))
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)


def test_vectors_of_every_length_link_over_many_cells(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_ROWS", 5)
    rng = np.random.default_rng(2)
    rows, label = [], {}
    for first, width, n in ((0, 16, 900), (2000, 12, 700), (5000, 3, 1), (5001, 1, 2)):
        base = rng.normal(size=(n // 3 + 1, width))
        x = np.array([base[i % len(base)] + 0.1 * rng.normal(size=width) * (i % 3) for i in range(n)])
        rows += [(first + i, v.tolist()) for i, v in enumerate(x)]
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        near = np.argwhere(np.triu(x @ x.T >= 0.9, 1)) + first
        label |= {(a, b): True for a, b in near.tolist()}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    indexes = vectors.fit_indexes(frame)
    assert min(len(book) for width in (16, 12) for book in indexes[width].books) >= 10
    got = {r.vec_id: r for r in vectors.link_vectors(frame).collect()}
    assert len(got) == len(rows) and 2 * len(label) >= sum(r.n_links for r in got.values()) >= 2 * 0.95 * len(label)
    want = classes(got, label)
    assert np.mean([got[i].component_id == want[i] for i in got]) > 0.95
    # Without room for an index of its own, a length is still compared whole.
    monkeypatch.setattr(vectors, "fit_indexes", lambda *_: {16: indexes[16]})
    alone = {r.vec_id: r for r in vectors.link_vectors(frame).collect()}
    exact = {i: sum(i in pair for pair in label) for i in range(2000, 2700)}
    assert {i: alone[i].n_links for i in exact} == exact
    assert vectors.link_vectors(frame.limit(0)).count() == 0


def test_mixed_rows_are_the_parts_of_the_blocks(spark, odd_docs):
    docs = odd_docs.dropDuplicates().selectExpr("*", "concat('own ', doc_id) as slot", "'x' as rest")
    rows = mixing.mixed_documents(docs).collect()
    spans = mixing.mixed_spans(docs).collect()
    texts = {r.doc_id: (r.text or "").split() for r in docs.collect()}
    assert sorted((r.doc_id or 0, r.text.split()) for r in rows) == sorted(
        (s.doc_id or 0, texts[s.doc_id][s.offset:s.offset + s.words]) for s in spans)
    assert all(r.slot == (r.doc_id and f"own {r.doc_id}") and r.rest == "x" for r in rows) and len(rows) > 200
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_syncmers_do_not_depend_on_context():
    passage = sentences(6, 60)
    plain = set(fingerprints.closed_syncmers(passage)[1].tolist())
    inside = set(fingerprints.closed_syncmers("before " + passage + " after")[1].tolist())
    assert plain and plain <= inside
    raw = passage.encode()
    at, _ = fingerprints.closed_syncmers(passage)
    inner = fingerprints.mixed(np.array([int.from_bytes(raw[i:i + 8], "big") for i in range(len(raw) - 7)], np.uint64))
    assert at.tolist() == [i for i in range(len(raw) - 23) if inner[i:i + 17].min() in (inner[i], inner[i + 16])]


@pytest.mark.parametrize("split", [1000, 2])
def test_shared_passages_have_their_places(spark, monkeypatch, split):
    monkeypatch.setattr(fingerprints, "SPLIT", split)
    passage, one, two = sentences(20, 60), sentences(21, 60, "é alpha beta"), sentences(22, 60, "gamma delta")
    texts = {1: sentences(23, 20_000, "north south east") + passage + sentences(24, 50, "west"),
             2: sentences(25, 20_000, "red green blue") + passage, 3: one + two, 4: two + one, 5: "short", 6: "short",
             7: None, 8: "", **{i: "a common line that is in many texts " + str(i) * 30 for i in range(11, 17)}}
    raw = {i: (t or "").encode() for i, t in texts.items()}
    docs = spark.createDataFrame([*texts.items(), (None, passage)], "doc_id long, text string")
    got = fingerprints.matching_spans(docs).collect()
    assert all(raw[r.doc_id][r.at:r.at + r.length] == raw[r.other_id][r.other_at:r.other_at + r.length] for r in got)
    longest = {}
    for r in got:
        longest.setdefault((r.doc_id, r.other_id), []).append(r.length)
    least = len(passage) - 2 * (fingerprints.K - fingerprints.S)
    assert max(longest[1, 2]) >= least and longest[5, 6] == [5]
    swapped = sorted((r.at, r.other_at) for r in got if (r.doc_id, r.other_id) == (3, 4) and r.length > 200)
    assert len(swapped) == 2 and swapped[0][1] > swapped[1][1]
    assert {p for p in longest if p[0] > 10} == set(itertools.combinations(range(11, 17), 2))
    assert len(got) == len({(r.doc_id, r.other_id, r.at, r.other_at) for r in got})
    across = fingerprints.matching_spans(docs.where("doc_id = 2"), docs.where("doc_id = 1")).collect()
    assert {(r.other_id, r.doc_id, r.other_at, r.at) for r in across} == {
        (r.doc_id, r.other_id, r.at, r.other_at) for r in got if r.other_id == 2}


def test_fingerprints_of_edited_texts(spark, odd_docs):
    unique = odd_docs.dropDuplicates().where("doc_id is not null")
    got = {r.doc_id: r for r in fingerprints.compare_edited(unique).collect()}
    texts = {r.doc_id: r.text or "" for r in unique.collect()}
    for i, text in texts.items():
        following = texts[max((j for j in texts if j < i), default=max(texts))]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert got[i].n_chars == len(text) and got[i].edited_fingerprint == fingerprints.fingerprint(edited)
        assert got[i].fingerprint == fingerprints.fingerprint(text) and 0 <= got[i].near_next <= 1
    assert fingerprints.compare_edited(odd_docs).count() == 11


def test_likeness_of_short_and_of_swapped_texts():
    halves = sentences(30, 40), sentences(31, 40, "red green blue cyan")
    plain, swapped = (fingerprints.fingerprint(" ".join(x)) for x in (halves, halves[::-1]))
    assert fingerprints.likeness(plain, plain) == 1 and 0.3 < fingerprints.likeness(plain, swapped) < 0.7
    for words in range(5, 11):
        for seed in range(50):
            text, other = sentences(seed, words), sentences(seed + 100, words, "red green blue cyan")
            half = len(text) // 2
            own = fingerprints.fingerprint(text)
            near = fingerprints.likeness(own, fingerprints.fingerprint(text[:len(text) - half] + other[:half]))
            assert near > fingerprints.likeness(own, fingerprints.fingerprint(other))


def test_shards_are_even_and_move_little(spark, odd_docs):
    rows = spark.range(5000).withColumnRenamed("id", "doc_id")
    eight = {r.doc_id: r for r in sharding.assign_shards(rows).collect()}
    nine = {r.doc_id: r.shard for r in sharding.assign_shards(rows, 9).collect()}
    for s in range(8):
        slots = sorted(r.slot for r in eight.values() if r.shard == s)
        assert slots == list(range(625))
    assert sum(nine[i] != r.shard for i, r in eight.items()) < 5000 * 0.35
    assert sharding.assign_shards(odd_docs.withColumnRenamed("lang", "shard")).count() == 11
    assert sharding.assign_shards(rows.limit(0)).count() == 0


def test_pieces_equal_the_library(spark, mid_dir, odd_docs):
    from sentencepiece import SentencePieceProcessor

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs a folder of tokenizer files")
    model = pieces.read_model()
    own, library = pieces.PieceModel(model), SentencePieceProcessor(model_proto=model)
    texts = [r.text or "" for r in spark.read.parquet(f"{mid_dir}/documents.parquet").limit(200).collect()]
    texts += ["", " ", "  a  b ", "aaaaaaaaa", "日本語 \U0001f600\n\n x", "don't (stop).", "▁x"]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text)
        assert own.decode(ids) == library.decode(ids.tolist())
    assert all(r.restored for r in pieces.encoded(odd_docs, model).collect())

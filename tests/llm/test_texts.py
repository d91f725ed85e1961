"""Documents: similarity, quality, benchmark passages and licences, against brute force. All texts are made up."""

from __future__ import annotations

import random
import textwrap

import numpy as np
import pyarrow as pa

from turnout.llm import decontamination, jaccard_join, licenses, quality
from turnout.llm.batches import storing

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "i", "o", "u", "an", "er")]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def shingles(text, width=3):
    words = (text or "").encode().lower().split()
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def brute_components(sets, percent):
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def test_similar_documents_equal_brute_force(spark, table):
    rng, rows = random.Random(5), [(1, None, 0), (2, "", 0), (3, " \t\n", 0), (4, "One two", 0), (5, "one  TWO", 0), (6, "one", 0)]
    for group in range(12):
        base = sentence(rng, rng.choice((9, 40, 120, 400))).split()
        for _ in range(8):
            words = list(base)
            for _ in range(rng.randint(0, max(1, len(words) // 40))):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            rows.append((10 + len(rows), " ".join(words), group))
    df = table(rows, "doc_id long, text string, region int")  # the last name is also one of the operator's own
    want = brute_components({i: shingles(t) for i, t, _ in rows}, 90)
    for block in (2048, 6):  # the small one cuts groups into shells and blocks
        got = jaccard_join.similar_documents(df, storing(spark, "test"), block=block).collect()
        assert {r.doc_id: r.component_id for r in got} == want
        assert {r.doc_id: r.n_shingles for r in got} == {i: len(shingles(t)) for i, t, _ in rows}


def test_pivot_cells_lose_no_link():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**60, 200, dtype=np.uint64)
    sets = [np.unique(np.where(rng.random(200) < rng.random() * 0.12, rng.integers(0, 2**60, 200, dtype=np.uint64), base))
            for _ in range(150)]
    want = brute_components({i: set(s.tolist()) for i, s in enumerate(sets)}, 90)
    assert jaccard_join.link_sets(sets, 90, cell=16).tolist() == [want[i] for i in range(150)]


def test_empty_tables_and_null_ids(spark, table):
    schema = "doc_id long, text string"
    assert jaccard_join.similar_documents(table([], schema), storing(spark, "test")).collect() == []
    rows = table([(None, "a b c d"), (7, "a b c d"), (7, "a b c d")], schema)
    got = jaccard_join.similar_documents(rows, storing(spark, "test")).collect()
    assert sorted((r.component_id or 0) for r in got) == [0, 7, 7]


def test_quality_model_on_held_out_texts(table):
    rng = random.Random(2)
    rows = [(i, " | ".join(sentence(rng, 30).split()) if i % 3 == 0 else sentence(rng, 30) + ".", int(i % 3 > 0)) for i in range(600)]
    docs = table([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    model = quality.train(docs, table([(i, q) for i, _, q in rows], "doc_id long, quality int"))
    got = quality.score_documents(docs, model).where(quality.held_out()).collect()
    labels = {i: q for i, _, q in rows}
    known = [r for r in got if r.doc_id in labels]
    assert len(known) > 80 and sum(r.predicted == labels[r.doc_id] for r in known) >= 0.97 * len(known)
    assert quality.score_documents(docs, model).where("score BETWEEN 0 AND 1").count() == 602


def test_linear_time_score_equals_the_sum_over_pairs():
    rng = np.random.default_rng(3)
    size = quality.WORD_BUCKETS + len(quality.STATISTICS) * quality.RANGES
    model = quality.FactorisationMachine(0.3, rng.normal(size=size), rng.normal(size=(size, 4)))
    rows, ids, values = quality.features(pa.array(["some words, some more", None]))
    for row, got in enumerate(model.logits(rows, ids, values, 2)):
        own = [(i, v) for r, i, v in zip(rows, ids, values, strict=True) if r == row]
        pairs = sum(model.factors[i] @ model.factors[j] * v * w for k, (i, v) in enumerate(own) for j, w in own[:k])
        assert np.isclose(got, 0.3 + sum(model.weights[i] * v for i, v in own) + pairs)


def test_edited_passages_are_found(table):
    rng = random.Random(4)
    items = [(i, sentence(rng, 40)) for i in range(20)] + [(98, None), (99, "")]
    docs, want = [(100, None), (101, ""), (102, sentence(rng, 3000))], set()
    for i, text in items[:20]:
        letters = list(text.upper())
        for _ in range(len(letters) // 25):
            letters[rng.randrange(len(letters))] = "X"
        docs.append((i, sentence(rng, 50) + ",\n" + "".join(letters) + ". " + sentence(rng, 50)))
        want.add((i, i))
    found = decontamination.find_passages(table(docs, "doc_id long, text string"), table(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want


def test_licences_follow_their_sentences(table):
    apache = ("// Licensed under the Apache License, Version 2.0 (the License);\n// you may not use this file except in\n"
              "// compliance with the License. You may obtain a copy of the License at example.org.")
    rows = [(1, apache), (2, "Some text.\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0."), (3, "No terms."),
            (4, None), (5, ""), (6, "This program has a licence of its own.")]
    got = {r.doc_id: r for r in licenses.scan_licenses(table(rows, "doc_id long, text string")).collect()}
    assert got[1].sentence_ids == ["apache2", "apacheObey", "apacheCopy"] and got[1].licenses == ["Apache-2.0"]
    assert got[2].licenses == ["MIT", "CC-BY-NC"]
    assert [got[i].licenses for i in (3, 4, 5, 6)] == [[]] * 4 and got[6].n_unknown == 1


def test_line_breaks_inside_legal_phrases(table):
    texts = ["All rights\nreserved.", "// This is free and unencumbered software released into the public\n// domain.",
             "Creative\n  Commons Attribution.", "It is in the public\ndomain."]
    got = licenses.scan_licenses(table(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in got] == [["all-rights-reserved"], ["Unlicense"], ["CC-BY"], []]
    assert [r.n_unknown for r in got] == [0, 0, 0, 1]


def test_sentences_report_all_their_licences(table):
    texts = ["SPDX-License-Identifier: GPL-3.0-only",
             "// SPDX-License-Identifier: MIT\n// Licensed under the Apache License, Version 2.0",
             "/* SPDX-License-Identifier: (BSD-2-Clause OR GPL-2.0-only WITH Linux-syscall-note) */\nint main;",
             "Released under the MIT License or licensed under the Apache License 2.0, and the logo under CC BY-SA.",
             "CC BY 4.0 for texts, CC BY-NC-SA 4.0 for pictures, CC BY 4.0 for code"]
    got = licenses.scan_licenses(table(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in got] == [
        ["GPL-3.0-only"], ["Apache-2.0", "MIT"], ["BSD-2-Clause", "GPL-2.0-only WITH Linux-syscall-note"],
        ["Apache-2.0", "MIT", "CC-BY-SA"], ["CC-BY-NC-SA", "CC-BY"]]
    assert got[1].sentence_ids == ["spdx:MIT", "apache2"] and got[4].sentence_ids == ["ccBy", "ccByNcSa", "ccBy"]


def gnu_notice(name, version):
    return (f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
            f"the Free Software Foundation{version}.\n\nThis program is distributed in the hope that it will be useful, but WITHOUT ANY "
            "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU "
            f"{name} for more details.\n\nYou should have received a copy of the GNU {name} along with this program.")


def test_standard_notices(table):
    later = " of the License, or (at your option) any later version"
    bsd = ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met:", "1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
           "the following disclaimer.", "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
           "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."]
    advert = ("3. All advertising materials mentioning features or use of this software must display the following acknowledgement: This "
              "product includes software developed by Example Inc. and others.")
    endorse = ("4. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products derived "
               "from this software without specific prior written permission.")
    as_is = ('THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, '
             "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY ARE DISCLAIMED.")
    work = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    notices = [
        ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
         "the License. You may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0\n\nUnless required by "
         'applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT '
         "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
         "permissions and limitations under the License."),
        ("BSD-4-Clause", "\n".join([*bsd, advert, endorse, "", as_is])), ("BSD-3-Clause", "\n".join([*bsd, endorse, "", as_is])),
        ("BSD-2-Clause", "\n".join([*bsd, "", as_is])),
        ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
         'files (the "Software"), to deal in the Software without restriction, subject to the following conditions:\n\nThe above copyright '
         "notice and this permission notice shall be included in all copies or substantial portions of the Software.\n\nTHE SOFTWARE IS "
         'PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE '
         "FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY."),
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
         "provided that the above copyright notice and this permission notice appear in all copies.\n\nTHE SOFTWARE IS PROVIDED "
         '"AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE.'),
        ("AGPL-3.0", gnu_notice("Affero General Public License", ", either version 3" + later)),
        ("LGPL-or-later", gnu_notice("Lesser General Public License", "; either version 2.1" + later)),
        ("LGPL-or-later", gnu_notice("Library General Public License", "; either version 2" + later)),
        ("LGPL", gnu_notice("Lesser General Public License", "; version 2.1")),
        ("GPL-3.0-or-later", gnu_notice("General Public License", ", either version 3" + later)),
        ("GPL-2.0-or-later", gnu_notice("General Public License", "; either version 2" + later)),
        ("GPL-3.0-only", gnu_notice("General Public License", ", version 3")),
        ("GPL-2.0-only", gnu_notice("General Public License", "; version 2")),
        ("MIT", "This package is released under the MIT License."),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
         "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
        ("CC0-1.0", "You should have received a copy of the CC0 Public Domain Dedication along with this software."),
        ("CC-BY-NC-SA", work.format("-NonCommercial-ShareAlike")), ("CC-BY-NC-ND", work.format("-NonCommercial-NoDerivatives")),
        ("CC-BY-NC", work.format("-NonCommercial")), ("CC-BY-SA", work.format("-ShareAlike")),
        ("CC-BY-ND", work.format("-NoDerivatives")), ("CC-BY", work.format("")),
        ("Unlicense", "This is free and unencumbered software released into the public domain."),
        ("all-rights-reserved", "Copyright 2020 Example Ltd. All rights reserved.")]
    assert {name for name, _ in notices} == {name for name, _ in licenses.RULES}
    wrapped = [(i, "\n".join(" * " + line for part in text.split("\n") for line in textwrap.wrap(part, 60) or [""]))
               for i, (_, text) in enumerate(notices)]
    rows = [(i, text) for i, (_, text) in enumerate(notices)] + [(100 + i, text) for i, text in wrapped]
    got = {r.doc_id: r.licenses for r in licenses.scan_licenses(table(rows, "doc_id long, text string")).collect()}
    assert got == {i: [notices[i % 100][0]] for i, _ in rows}

"""License notices: alignment laws, changed and repeated notices, and odd texts."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from bazaar.llm.licenses import TEMPLATES, align, find_notices, longest_increasing
from tests.llm.rows import ODD_TEXTS, prose


def test_longest_increasing_matches_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        values = [rng.randrange(9) for _ in range(rng.randrange(9))]
        best = max(n for n in range(len(values) + 1)
                   for c in combinations(values, n) if all(x < y for x, y in zip(c, c[1:])))
        chain = [values[i] for i in longest_increasing(values)]
        assert len(chain) == best and all(x < y for x, y in zip(chain, chain[1:]))


def test_alignment_is_increasing_and_exact():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.randrange(12) for _ in range(rng.randrange(20))] for _ in range(2))
        matched = align(a, b)
        assert all(a[i] == b[j] for i, j in matched)
        assert all(p < r and q < s for (p, q), (r, s) in zip(matched, matched[1:]))
        assert align(a, a) == [(i, i) for i in range(len(a))]


def test_notices_are_found_wherever_they_stand(spark):
    rng = random.Random(5)
    gpl = TEMPLATES["GPL-3.0"][0]
    mit = TEMPLATES["MIT"][0]
    cases = [  # made up for the test
        (prose(rng, 3000) + " " + mit + " " + prose(rng, 3000), ["MIT"]),
        (" ".join([mit] * 500), ["MIT"] * 500),
        (f"{mit}\n{gpl}\n{mit.upper()}", ["MIT", "GPL-3.0", "MIT"]),
        (gpl.replace("licensed", "hereby licensed, as is,"), ["GPL-3.0"]),
        (gpl.replace("General", "Lesser General"), ["LGPL-3.0"]),
        (gpl.replace("work", "file"), ["GPL-3.0"]),
        ("Released under the sea, the license of the driver", []),
        ("the of is under " * 20_000, []),
        *[(text, []) for text in ODD_TEXTS],
    ]
    rows = [(i, text, "clash") for i, (text, _) in enumerate(cases)] + [(None, mit, None), (None, mit, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, notices string")
    got = find_notices(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        want = ["MIT"] if row["doc_id"] is None else cases[row["doc_id"]][1]
        assert [n["license"] for n in row["notices"]] == want, row["doc_id"]
    assert find_notices(docs.limit(0)).count() == 0


def test_common_notices_have_their_license(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
           "Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    isc = "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"
    cases = [
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("License: CC BY 3.0", "CC-BY-3.0"),
        ("(CC-BY-NC-SA-2.5)", "CC-BY-NC-SA-2.5"),
        ("under a Creative Commons Attribution-NoDerivatives 4.0 licence", "CC-BY-ND-4.0"),
        (gnu.format("General Public License", 3), "GPL-3.0"),
        (gnu.format("General Public License", 2), "GPL-2.0"),
        (gnu.format("Lesser General Public License", "2.1").replace("program", "library"), "LGPL-2.1"),
        (gnu.format("Affero General Public License", 3), "AGPL-3.0"),
        (isc + ", provided that the above copyright notice and this permission notice appear in all copies.", "ISC"),
        ("This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
         "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
         "commercial or non-commercial, and by any means.", "Unlicense"),
        ("SPDX-License-Identifier: AGPL-3.0-or-later", "AGPL-3.0"),
    ]
    docs = spark.createDataFrame([(i, f"before it {text} and after") for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = {r["doc_id"]: [n["license"] for n in r["notices"]] for r in find_notices(docs).collect()}
    assert got == {i: [license] for i, (_, license) in enumerate(cases)}


def test_every_license_line_of_the_documents_is_found(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("text")).where(r"text rlike '(?i)licen[sc]ed? |all rights reserved'")
    assert lines.count() > 0
    assert find_notices(lines).where("size(notices) = 0").count() == 0

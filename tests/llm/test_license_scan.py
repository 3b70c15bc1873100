"""Licence scores and inheritance against a direct version."""

import math
import re
from collections import Counter

import pytest

from acctlens.llm import license_scan

SCHEMA = "path string, text string, license string"
PROSE = "A page about rivers.\nNothing else is said here."
FILES = {
    "a/LICENSE": "Released under the MIT License.",
    "a/x.txt": PROSE,
    "a/b/c/y.txt": PROSE,
    "a/b/c/own.txt": "Licensed under CC BY-NC 4.0.\n" + PROSE,
    "a/b/c/late.txt": PROSE * 500 + "\nLicensed under the Apache License, Version 2.0.",
    "a/b/d/COPYING.md": "This work is licensed under the GNU General Public License, version 3.",
    "a/b/d/e/z": PROSE,
    "ab/other.txt": PROSE,
    "unknown/LICENSE": PROSE,
    "unknown/w": "You need a driving license for this job in the city of stone bridges.",
    "top.txt": PROSE, "none": None, "": "", "a//odd": PROSE,
}


def plain_score(text):
    def words(value):
        return Counter(re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)?", value.lower()))

    said = [(name, words(statement)) for name, statement in license_scan.STATEMENTS]

    def rarity(word):
        return math.log1p(len(said) / (sum(word in w for _, w in said) or 1))

    def cosine(a, b):
        dot = sum(n * b[w] * rarity(w) ** 2 for w, n in a.items())
        norm = math.prod(math.sqrt(sum((n * rarity(w)) ** 2 for w, n in v.items()))
                         for v in (a, b))
        return dot / norm if norm else 0

    return min((-round(cosine(words(text), w), 9), name) for name, w in said)


def test_own_and_inherited_licences(spark):
    files = spark.createDataFrame(
        [*((path, text, "own") for path, text in FILES.items()), ("a/x.txt", PROSE, "own"),
         (None, None, None)], SCHEMA)
    got = {r.path: r for r in license_scan.file_licenses(files).collect()}
    assert set(got) == set(FILES)
    want = {"a/LICENSE": "a/LICENSE", "a/x.txt": "a/LICENSE", "a/b/c/y.txt": "a/LICENSE",
            "a/b/c/own.txt": "a/b/c/own.txt", "a/b/c/late.txt": "a/b/c/late.txt",
            "a/b/d/COPYING.md": "a/b/d/COPYING.md", "a/b/d/e/z": "a/b/d/COPYING.md",
            "a//odd": "a/LICENSE"}
    for path, row in got.items():
        assert row.declared_in == want.get(path), path
        if path in want:
            said = FILES[want[path]]
            line = next(x for x in said.split("\n") if re.search("(?i)licen[cs]e", x))
            score, name = plain_score(line)
            assert (row.license, row.score) == (name, pytest.approx(-score)), path
        else:
            assert row.license is None and row.score is None


def test_whole_licence_files(spark):
    owner = "Copyright (c) 2019-2024 The Stone Bridge Authors"  # made up for the test
    texts = dict(license_scan.FULL_TEXTS)
    names = ["MIT", "Apache-2.0", "BSD-3-Clause", "GPL-2.0"]
    rows = [row for name in names for row in [
        (f"{name}/LICENSE", owner + "\n\n" + " ".join(texts[name].split()), name),
        (f"{name}/src/x.txt", PROSE, name)]]
    got = license_scan.file_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.path: r.license for r in got} == {path: name for path, _, name in rows}
    assert all(r.score > 0.8 and r.declared_in.endswith("/LICENSE") for r in got)


def test_notices_and_texts_name_the_same_licences():
    assert {name for name, _ in license_scan.NOTICES} <= {n for n, _ in license_scan.FULL_TEXTS}


def test_empty_table(spark):
    assert license_scan.file_licenses(spark.createDataFrame([], SCHEMA)).count() == 0

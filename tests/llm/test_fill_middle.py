"""Rearranged texts against a plain version by slicing, and back."""

import hashlib
import re

import pytest

from acctlens.llm import fill_middle

TEXTS = ["one\ntwo\nthree\n", "one\ntwo\nthree", "", None, "\n", "\n\n\nend", "no line end",
         "é漢字\n\U0001f600 b\n", "has <S> inside\nx\n", "< P>\n<M\nS>", "long line\n" * 200_000]


def _plainly(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digits[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    p, m, s = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_matches_slicing_and_restores(spark):
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS * 8)] + [(3, "a\nb\nc", "y", 2)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    found = fill_middle.restore_texts(fill_middle.fill_middle(docs.repartition(3)))
    got = sorted((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored)
                 for r in found.collect() if r.form != "plain")
    want = [(i, *_plainly(i, text), text or "") for i, text, *_ in rows]
    assert got == sorted(row for row in want if row[2] != "plain")
    assert {row[2] for row in got} == {"psm", "spm"}
    plain = found.where("form = 'plain'").collect()
    assert sorted((r.doc_id, r.restored) for r in plain) == sorted(
        (row[0], row[-1]) for row in want if row[2] == "plain")


def test_rates_empty_table_and_null_id(spark):
    docs = spark.createDataFrame([(None, "a\nb\n"), (1, "a\nb\n")], "doc_id long, text string")
    assert {r.form for r in fill_middle.fill_middle(docs, rate=0).collect()} == {"plain"}
    assert {r.form for r in fill_middle.fill_middle(docs, spm_rate=100).collect()} == {"spm"}
    assert fill_middle.restore_texts(fill_middle.fill_middle(docs.limit(0))).count() == 0


def test_overlapping_sentinels_are_refused():
    with pytest.raises(ValueError):
        fill_middle.Sentinels(b"<P>", b"<<S", b"<M>")

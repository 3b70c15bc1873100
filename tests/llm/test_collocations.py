"""Phrase scores against a version that counts every phrase."""

import random
import re
from collections import Counter

import numpy as np

from acctlens.llm import collocations


def _plainly(rows, min_count, top, absorbed=100):
    found = []
    for lang in {row[0] or "und" for row in rows}:
        counts, n = Counter(), 0
        for text in (row[1] or "" for row in rows if (row[0] or "und") == lang):
            text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                counts.update(" ".join(words[i:i + k]) for k in range(1, 6)
                              for i in range(len(words) - k + 1))
        often = {p: c for p, c in counts.items() if c >= min_count and " " in p}
        out = []
        for phrase, a in often.items():
            if any(f" {phrase} " in f" {p} " and len(p) > len(phrase) and 100 * c >= absorbed * a
                   for p, c in often.items()):
                continue
            words = phrase.split(" ")
            cuts = [(counts[" ".join(words[:k])], counts[" ".join(words[k:])])
                    for k in range(1, len(words))]
            left, right = min(cuts, key=lambda c: 1000 * a * n // (c[0] * c[1]))
            out.append((1000 * a * n // (left * right), a, phrase, left, right, n))
        out.sort(key=lambda r: (-r[0], -r[1], r[2].encode()))
        found += [(lang, i, p, a, left, right, n, s)
                  for i, (s, a, p, left, right, n) in enumerate(out[:top], 1)]
    return sorted(found)


def _rows(seed, texts=300):
    rng = random.Random(seed)
    common = ["New York City", "über den Wolken", "a b a b a b", "ÉA é漢", "x  y\tz"]
    return [(rng.choice(["en", "de", None, "und"]),
             "".join(rng.choice(["the ", "of ", "Cat ", ". ", ",", "\n", f"r{rng.randrange(90)} ",
                                 rng.choice(common) + " "]) for _ in range(rng.randrange(60))))
            for _ in range(texts)] + [("en", None), ("fr", ""), ("en", "New York City. " * 30)]


def test_matches_counting_everything(spark):
    rows = _rows(1) * 2
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = collocations.collocations(docs, min_count=12, top=40).collect()
    assert sorted(tuple(r) for r in got) == _plainly(rows, 12, 40)
    assert any(r.phrase.count(" ") == 4 for r in got)


def test_full_hash_table_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SLOTS", 8)
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 300)
    rows = _rows(2)
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows],
                                 "lang string, text string, shard int, slot int")
    got = collocations.collocations(docs, min_count=9, absorbed_percent=60).collect()
    assert sorted(tuple(r) for r in got) == _plainly(rows, 9, 2000, 60)


def test_phrase_is_counted_in_every_shard_if_its_parts_share_slots():
    """Other phrases took the slots of `a b` and `b c` two scans before `a`, `b` and `c` came."""
    reached = np.zeros(1 << 16, np.uint8)
    for phrases, scan in (([b"a", b"b", b"c"], 3), ([b"a b", b"b c"], 1)):
        reached[collocations.phrase_slots(phrases, ["en"] * len(phrases), len(reached))] = scan
    for scan in (4, 5, 6):
        found = {phrase: int(begun) for phrases, begins, _ in collocations.count_phrases(
            b"a b c", "en", scan, reached, 3, 3) for phrase, begun in zip(phrases, begins)}
        assert found[b"a b c"] == 3


def test_empty_table(spark):
    assert collocations.collocations(
        spark.createDataFrame([], "lang string, text string")).count() == 0

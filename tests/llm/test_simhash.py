"""Fingerprints and near-duplicate components against direct versions."""

import random

import numpy as np
import xxhash

from acctlens.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text, size=4):
    words = ("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")).encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    """prints: id -> fingerprint; links compared pair by pair."""
    group = {i: i for i in prints}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(prints)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = sorted((top(i), top(j)))
                group[b] = a
    return {i: top(i) for i in ids}


def sample_texts(seed=5):
    rng = random.Random(seed)
    vocabulary = [f"word{i}" for i in range(300)]
    rows = []
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.choice([1, 3, 30, 200]))
        for _ in range(rng.choice([1, 1, 4])):
            copy = list(words)
            if rng.random() < 0.7:
                copy[rng.randrange(len(copy))] = "Changed"
            rows.append((len(rows), " ".join(copy)))
    return [*rows, (900, None), (901, ""), (902, " \n\t"), (903, "Größe É x y")]


def test_components_match_pairwise_comparison(spark):
    rows = sample_texts()
    # Odd rows: a repeated row, a row without id, and a clashing column name.
    docs = spark.createDataFrame([(*r, "own") for r in [*rows, rows[0], (None, rows[1][1])]],
                                 SCHEMA)
    got = simhash.near_duplicates(docs).collect()
    prints = {i: plain_fingerprint(text) for i, text in rows}
    want = plain_components(prints, 4)
    assert len(got) == len(rows) + 2
    for row in got:
        if row.doc_id is None:
            assert row.component_id is None
        else:
            assert row.fingerprint == f"{prints[row.doc_id]:016x}"
            assert row.component_id == want[row.doc_id]


def test_one_row_of_each_component_stays(spark):
    rows = sample_texts()
    docs = spark.createDataFrame([(*r, "own") for r in [*rows, rows[0], (None, "no id")]], SCHEMA)
    kept = simhash.drop_near_duplicates(docs)
    want = plain_components({i: plain_fingerprint(t) for i, t in rows}, 4)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(
        set(want.values()))
    assert kept.where("doc_id is null").count() == 1


def test_different_texts_under_one_id_stay(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(40)) for name in ("river", "stone", "bridge"))
    rows = [(1, a, "own"), (2, a, "own"), (2, b, "own"), (2, b, "own"), (2, c, "own"),
            (3, c, "own")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(1, a), (2, b), (2, c)])


def test_documents_may_have_any_columns(spark):
    a, b = (" ".join(f"{name}{i}" for i in range(40)) for name in ("river", "stone"))
    names = ["doc_id", "text", "_id", "_fingerprint", "id", "row", "label", "component_id"]
    rows = [(i, text, 7, 8, 9, 10, 11, 12) for i, text in [(1, a), (2, a), (3, b)]]
    once = simhash.drop_near_duplicates(spark.createDataFrame(rows, names))
    assert once.columns == names and sorted(map(tuple, once.collect())) == [rows[0], rows[2]]
    rows.append((3, a, 7, 8, 9, 10, 11, 12))  # an id with two texts
    again = simhash.drop_near_duplicates(spark.createDataFrame(rows, names))
    assert sorted(map(tuple, again.collect())) == [rows[0], rows[2]]


def test_links_do_not_depend_on_blocks_or_chunks(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2 ** 63, 6, dtype=np.int64)
    points = [int(c ^ (1 << int(a)) ^ (1 << int(b)) ^ (1 << int(d)))
              for c in centres for a, b, d in rng.integers(0, 62, (40, 3))]
    want = plain_components({p: p for p in set(points)}, 4)
    prints = spark.createDataFrame([(p,) for p in points], "fingerprint long")
    for chunk, blocks in [(4096, 5), (16, 5), (16, 7)]:
        monkeypatch.setattr(simhash, "CHUNK", chunk)
        monkeypatch.setattr(simhash, "blocks_for", lambda *_: blocks)
        got = {r.fingerprint: r.label for r in simhash.linked_fingerprints(prints, 4).collect()}
        assert all(got.get(p, p) == group for p, group in want.items())


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.drop_near_duplicates(docs).count() == 0

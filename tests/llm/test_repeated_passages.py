"""Repeated passages against a version that looks at every window."""

import random

import numpy as np
import pytest

from acctlens.llm import repeated_passages
from acctlens.llm.repeated_passages import cut_repeats


def _plainly(rows, window):
    first = {}
    for doc_id, text in rows:
        words = (text or "").split(" ")
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if doc_id is not None:
                first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - window + 1):
            if doc_id is not None and first[tuple(words[i:i + window])] < doc_id:
                gone.update(range(i, i + window))
        out.append((str(doc_id), len(words), len(gone),
                    " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out)


def _got(spark, rows, window, **more):
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows],
                                 "doc_id long, text string, row int, parts string")
    return sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_text)
                  for r in cut_repeats(docs.repartition(4), window=window).collect())


@pytest.mark.parametrize("window, vocabulary", [(24, 3), (50, 500)])
def test_matches_every_window(spark, window, vocabulary):
    rng = random.Random(window)
    passages = [" ".join(rng.choices("abcdefgh", k=n)) for n in (19, 50, 51, 70, 200)]

    def text():
        parts = [" ".join(f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(60)))
                 if rng.random() < .5 else rng.choice(passages) for _ in range(rng.randrange(8))]
        return " ".join(filter(None, parts))

    rows = [(i, text()) for i in range(80)]
    rows += [(100 + i, rows[i % 5][1]) for i in range(20)]  # copies
    rows += [(7, rows[3][1]), (7, rows[3][1]), (None, rows[4][1]), (200, None), (201, "")]
    rows += [(202, "a " * 400 + "a"), (203, "a " * 300 + "a")]
    assert _got(spark, rows, window) == _plainly(rows, window)


def test_long_text_is_read_in_blocks(spark, monkeypatch):
    rng = np.random.default_rng(1)
    words = [f"v{n}" for n in rng.integers(0, 10 ** 6, 5000)]
    whole = repeated_passages.stretches(
        repeated_passages.word_hashes(" ".join(words).encode()), 50)
    monkeypatch.setattr(repeated_passages, "BLOCK", 700)
    monkeypatch.setattr(repeated_passages, "PIECE_BYTES", 1000)
    text = " ".join(words).encode()
    blocks = repeated_passages.stretches(repeated_passages.word_hashes(text), 50)
    assert whole[3].sum() == blocks[3].sum() == 4951
    assert set(whole[0]) == set(blocks[0])
    assert repeated_passages.cut_words(text, [(3, 4990)]) == (
        5000, 4987, " ".join(words[:3] + words[4990:]).encode())


def test_empty_table(spark):
    assert cut_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0

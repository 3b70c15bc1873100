"""Sampled segmentations: exact shares, reproducible draws and lossless decoding."""

import os
from collections import Counter

import numpy as np
import pytest

from acctlens.llm import piece_sampling

SCHEMA = "doc_id long, text string, pieces string"
TEXTS = ["Hello world", " two  spaces ", "line\nbreak\n\n end", "▁ the sign itself▁", "\0 zero",
         "漢字 \U0001F600 mixed é́", "", None, " ", "\n", "a", "tab\tand\r\n", "x" * 3000,
         "word " * 2000, "￿ \x01"]


@pytest.fixture(scope="module")
def known():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_sampling.load_vocabulary(path, 1.0)


def all_ways(text, known, ids):
    """Every segmentation into pieces, with its weight."""
    if not text:
        return {(): 1.0}
    return {(piece, *rest): weight * known.weights[piece]
            for end in range(1, len(text) + 1)
            for piece in ids.get(text[:end], ())
            for rest, weight in all_ways(text[end:], known, ids).items()}


def test_draws_follow_the_weights(known):
    lattices = piece_sampling.Lattices(known)
    numbers = lattices.numbers(["there", "sing"] * 30_000)
    seeds = piece_sampling._mixed(np.arange(60_000, dtype=np.uint64))
    pieces, lengths = lattices.sample(numbers, seeds)
    drawn = np.split(pieces, np.cumsum(lengths)[:-1])
    ids = {text.decode(): [i] for i, text in enumerate(known.texts)
           if i not in known.byte_ids and text.isascii()}
    for place, word in enumerate([" there", " sing"]):
        ways = all_ways(word, known, ids)
        total = sum(ways.values())
        found = Counter(tuple(d.tolist()) for d in drawn[place::2])
        assert set(found) <= set(ways)
        for way, weight in ways.items():
            assert found[way] / 30_000 == pytest.approx(weight / total, abs=0.012)


def test_decoding_is_lossless_and_draws_repeat(spark):
    rows = [(i, text, "own") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, rows[0], (None, "no id", None), (99, "word " * 2000, "")],
                                 SCHEMA)
    encoded = piece_sampling.encode_texts(docs)
    got = piece_sampling.decode_pieces(encoded).collect()
    texts = {i: text for i, text, _ in docs.collect()}
    assert len(got) == docs.count()
    for row in got:
        assert row.lossless and row.decoded == texts[row.doc_id]
        assert (row.pieces is None) == (texts[row.doc_id] is None)
    again = piece_sampling.encode_texts(docs.repartition(5)).collect()
    pieces = {r.doc_id: r.pieces for r in got}
    assert {r.doc_id: r.pieces for r in again} == pieces
    assert pieces[99] != pieces[TEXTS.index("word " * 2000)]
    assert piece_sampling.decode_pieces(
        piece_sampling.encode_texts(docs.limit(0))).count() == 0

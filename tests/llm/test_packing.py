"""Packing: cheapest cuts against trying all, and exact cover of every document."""

import os
import random
import zlib
from functools import lru_cache
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from acctlens.llm import packing


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(0)
    for _ in range(60):
        ends = np.cumsum(rng.integers(1, 8, 9))
        costs = rng.integers(0, 6, 9)

        def cost(chosen):
            places = np.r_[0, ends[list(chosen)]]
            lengths = np.diff(places)
            if lengths.max() > 12:
                return np.inf
            return (12 - lengths).sum() + costs[list(chosen)].sum()

        choices = [(*c, 8) for n in range(9) for c in combinations(range(8), n)]
        got = packing.plan_cuts(ends, costs, 12)
        assert cost(np.searchsorted(ends, got)) == min(map(cost, choices))


@lru_cache
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def expected_ids(text):
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 2]


def test_every_token_lies_in_one_piece(spark):
    rng = random.Random(1)
    words = ["Tree", "it's", "über", "x1y", "(far)", "end.", "why?", " odd", "éa", "İs",
             "<|endoftext|>", "漢字", "\U0001F600", "don't.", "a b", "ΟΔΟΣ", "\x1cq"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 5, 60, 400]))) for _ in range(120)]
    texts += [None, "", "\n", "x" * 9000, "one\r\ntwo\tthree  four", "no stop " * 3000]
    rows = [(i, text, "own") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, "no id", "own")],
                                 "doc_id long, text string, start string").repartition(3)
    for size in (4096, 256):
        pieces = packing.pack(docs, size=size).toPandas()
        for (doc_id, text, _) in rows:
            ids, own = np.array(expected_ids(text), "<u4"), pieces[pieces.doc_id == doc_id]
            own = own.sort_values("start")
            assert (own.doc_tokens == len(ids)).all()
            assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]]
            assert own.length.sum() == len(ids)
            assert own.ids_crc32.tolist() == [zlib.crc32(ids[a:a + n])
                                              for a, n in zip(own.start, own.length)]
        assert len(pieces[pieces.doc_id.isna()]) >= 1
        padding = 0
        for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
            total = int(sequence.length.sum())
            assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
            assert total <= size
            padding += 0 if total.bit_count() == 1 else size - total
        assert padding < 0.06 * pieces.length.sum()


def test_texts_without_sentences_leave_little_padding(spark):
    for tokens in (2100, 2500):
        docs = spark.createDataFrame([(i, "tree " * (tokens - 1)) for i in range(60)],
                                     "doc_id long, text string").coalesce(1)
        pieces = packing.pack(docs).toPandas()
        totals = pieces.groupby("sequence_id").length.sum()
        assert totals.sum() == 60 * tokens
        assert sum(4096 - n for n in totals if n.bit_count() > 1) < 0.05 * totals.sum()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs).count() == 0

"""Simple-8b coding and token files as exact round trips."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from acctlens.llm import token_files


@pytest.mark.parametrize("top", [2, 300, 50257, 2 ** 31, 2 ** 63])
def test_ids_survive_coding(top):
    rng = np.random.default_rng(top % 97)
    for n in (0, 1, 59, 1024, 1025, 5000):
        ids = (rng.integers(0, top, n, dtype=np.uint64) >> rng.integers(0, 20, n, np.uint64)
               if n else np.empty(0, np.uint64))
        words, blocks, escaped = token_files.encode_ids(ids)
        assert (token_files.decode_ids(words, blocks, escaped, n) == ids).all()
        if top == 2 and n == 5000:
            assert len(words) < n / 50
    assert len(escaped) > 0 or top < 2 ** 63


def test_pieces_encode_like_whole_texts():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(0)
    signs = [" ", "\n", "\t", "\xa0", "　", "\x1c", "\0", "a", "Bc", "é", "1", "'s", "!",
             "\r", "́", "漢", "<|endoftext|>", " the", " the", "\n"]
    for _ in range(4000):
        text = "".join(rng.choices(signs, k=rng.randrange(12)))
        pieces = token_files.text_pieces(text, ("<|endoftext|>",))
        assert "".join(map(token_files.piece_text, pieces)) == text
        ids = [i for piece in pieces
               for i in tokenizer.encode(token_files.piece_text(piece)).ids]
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_new_words_are_encoded_together():
    """Thousands of words take few calls of the tokenizer, and get the ids they have alone."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = []

    class Counted:
        get_vocab, get_vocab_size = tokenizer.get_vocab, tokenizer.get_vocab_size

        def encode_batch_fast(self, batch, **options):
            texts.extend(batch)
            return tokenizer.encode_batch_fast(batch, **options)

    rng = random.Random(1)
    signs = ["ba", "Ko", "tir", "é", "漢", "́", "7", "'s", "!", "\u200b", "Ġ", "😀", "\0"]
    words = ["".join(rng.choices(signs[:-1], k=rng.randrange(1, 9))) for _ in range(5000)]
    pieces = [*words, "", "\n", *("\0" + word for word in words[:20]), "\0", "\0  ", "x\0y"]
    rng.shuffle(pieces)
    ids, lengths = token_files.piece_encoder(Counted())(pieces)
    want = [tokenizer.encode(token_files.piece_text(piece)).ids for piece in pieces]
    assert lengths.tolist() == list(map(len, want))
    assert ids.tolist() == [i for piece in want for i in piece]
    assert len(texts) < 100
    assert [len(part) for part in token_files.piece_encoder(Counted())([])] == [0, 0]


def test_files_give_back_every_document(spark, tmp_path):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {i * 7 % 101: f"Text {i}.\n\nIt's  number {i} of many. " * (i % 9)
             for i in range(100)} | {500: None, 501: "long " * 300_000}
    rows = [(i, text, 1) for i, text in texts.items()]
    docs = spark.createDataFrame([*rows, rows[3], (None, "no id", 1)],
                                 "doc_id long, text string, part int").repartition(5)
    token_files.write_tokens(docs, str(tmp_path / "ids"))
    got = token_files.read_tokens(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, *sorted([*texts, rows[3][0]])]
    start = 0
    for row in got:
        text = texts[row.doc_id] if row.doc_id is not None else "no id"
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens) == (start, len(want))
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        start += len(want)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(docs, str(tmp_path / "ids"))
    assert token_files.read_tokens(spark, str(tmp_path / "ids")).count() == 0

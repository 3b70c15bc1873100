"""Vocabulary measures and counts against direct versions on small texts."""

import math
import os
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from acctlens.llm import fertility

SCHEMA = "doc_id long, text string, kept string"
PROSE = ("The river rises in the hills above the old town and runs past the mill, where the"
         " children used to swim on warm evenings. A narrow road follows its bank as far as"
         " the second bridge; beyond it the valley opens, and farms lie scattered among"
         " orchards that were planted a century ago by settlers from the coast.")
TEXTS = [
    (1, PROSE), (2, None), (3, ""), (4, " \n\t "), (5, "# a $ b"), (6, PROSE + "\n" + PROSE),
    (7, "same line\n\nother\nsame line\n same line\nsame line"), (8, "a b c a b c a b"),
    # Made up for the test: text that no prose vocabulary cuts well.
    (9, " ".join(f"{i * 7919 % 99991:x}q{i * 104729 % 65537:x}z" for i in range(120))),
    (10, " ".join("\U0001F9FF\U0001FAE0" for _ in range(60))),
    (11, "Größe x y " * 3), (None, PROSE), (1, PROSE),
]


def plain_measures(text, model):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2)
              if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    tokens = [t for w in words for t in model.encode(w)]
    counts = Counter(tokens)
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(inside),
        "base_failed": len(words) < 50 or 100 * len(inside) > 50 * len(words),
        "chars_per_token": sum(map(len, words)) / max(1, len(tokens)),
        "byte_fallback_share": sum(map(model.is_byte, tokens)) / max(1, len(tokens)),
        "token_entropy": -sum(n / len(tokens) * math.log2(n / len(tokens))
                              for n in counts.values()),
    }


def test_measures_match_direct_counts(spark):
    model = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.createDataFrame([(*row, "own") for row in TEXTS], SCHEMA)
    got = fertility.measure_texts(docs).collect()
    for (doc_id, text), row in zip(TEXTS, got, strict=True):
        assert row.doc_id == doc_id
        for name, value in plain_measures(text, model).items():
            assert getattr(row, name) == pytest.approx(value), (doc_id, name)


def test_prose_stays_and_junk_goes(spark):
    docs = spark.createDataFrame([(*row, "own") for row in TEXTS], SCHEMA)
    kept = fertility.keep_good_texts(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [1, None, 1]
    assert fertility.keep_good_texts(docs.limit(0)).count() == 0
    assert fertility.measure_texts(docs.limit(0)).count() == 0


def test_repeated_runs_with_large_word_numbers():
    import numpy as np

    words = np.array([5, 2 ** 30, 7, 9, 5, 2 ** 30, 7])
    assert fertility.repeated_run_words(words) == 6

"""Quality rules on how a public vocabulary splits a text.

A vocabulary learned from ordinary prose cuts ordinary prose into few,
varied tokens. Encoded data, random characters, wrongly decoded text and
boilerplate give many short tokens, many single-byte fallbacks or few
distinct tokens. Each text is measured by characters per token, the share
of byte-fallback tokens and the entropy of its tokens, and compared with
a band for its script. Plain counts of words, symbols, repeated lines and
repeated word runs are given beside them.

Nulls: a null text counts as empty. An empty text has no words, fails the
word minimum and is not kept. Rows with equal texts get equal measures.
Long texts are measured whole. Other columns of the input are ignored by
``measure_texts`` and passed on by ``keep_good_texts``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.llm.words import TokenTable, keep_one, offsets, text_slices, tokenizer_file, utf8

SYMBOLS = b"#*$%&|<>"

# First code points of Unicode ranges and the script that follows each.
SCRIPT_STARTS = [(0x0, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x590, "hebrew"),
                 (0x600, "arabic"), (0x900, "indic"), (0xE00, "thai"), (0xE80, "other"),
                 (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x2E80, "cjk"),
                 (0xD800, "other"), (0xF900, "cjk"), (0xFB00, "other"), (0x20000, "cjk")]
_STARTS = np.array([start for start, _ in SCRIPT_STARTS])
_SCRIPTS = sorted({script for _, script in SCRIPT_STARTS})
_SCRIPT_OF = np.array([_SCRIPTS.index(script) for _, script in SCRIPT_STARTS])


@dataclass(frozen=True)
class Band:
    """What a script's texts may measure; outside it they are rejected."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy: float


BANDS = {
    "latin": Band(1.4, 8.0, 0.10, 3.5),
    "greek": Band(0.7, 6.0, 0.30, 3.5),
    "cyrillic": Band(1.0, 8.0, 0.10, 3.5),
    "hebrew": Band(0.6, 6.0, 0.30, 3.0),
    "arabic": Band(0.6, 6.0, 0.30, 3.0),
    "indic": Band(0.3, 6.0, 0.80, 2.5),
    "thai": Band(0.3, 6.0, 0.80, 2.5),
    "cjk": Band(0.4, 4.0, 0.60, 3.5),
    "other": Band(0.2, 8.0, 1.00, 2.5),
}

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long,"
            " n_repeat_words long, script string, chars_per_token double,"
            " byte_fallback_share double, token_entropy double")


def _describe(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Characters and script of each word; a word without a letter has script -1."""
    chars, scripts = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
    for i, word in enumerate(words):
        text = word.decode()
        chars[i] = len(text)
        letter = next((c for c in text if c.isalpha()), None)
        scripts[i] = (-1 if letter is None else
                      _SCRIPT_OF[np.searchsorted(_STARTS, ord(letter), "right") - 1]
                      if ord(letter) >= 0x370 else _SCRIPTS.index("latin"))
    return chars, scripts


def _table(model_file: str) -> tuple[TokenTable, np.ndarray]:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    is_byte = np.array([model.is_byte(i) for i in range(model.vocab_size())])
    return TokenTable(lambda words: model.encode([w.decode() for w in words], num_threads=1),
                      _describe), is_byte


def repeated_run_words(words: np.ndarray, run: int = 3) -> int:
    """Words inside runs of ``run`` words that occur twice or more.

    ``words`` holds a number per word. Runs are numbered exactly, one
    more word at a time, so no two different runs are ever mixed up.
    """
    if len(words) <= run:
        return 0
    runs = words
    for i in range(1, run):
        runs = np.unique(runs[:-1] << 32 | words[i:], return_inverse=True)[1].ravel()
    repeated = np.flatnonzero(np.bincount(runs)[runs] > 1)
    inside = np.zeros(len(words), bool)
    for i in range(run):
        inside[repeated + i] = True
    return int(np.count_nonzero(inside))


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _entropy(tokens: np.ndarray) -> float:
    if not len(tokens):
        return 0.0
    counts = np.bincount(tokens)
    counts = counts[counts > 0]
    return float(np.log2(len(tokens)) - (counts * np.log2(counts)).sum() / len(tokens))


def _measures(texts: list[bytes], model_file: str) -> dict[str, list | np.ndarray]:
    table, is_byte = keep_one(("fertility", model_file), lambda: _table(model_file))
    words = [text.split() for text in texts]
    at = offsets(map(len, words))
    numbers = table.numbers(list(chain.from_iterable(words)))
    tokens, per_word = table.expand(numbers)
    word_ends = offsets(per_word)
    token_at = word_ends[at]
    chars, scripts = ((column[numbers] for column in table.columns[2:])
                      if len(numbers) else (numbers, numbers))
    per_script = np.zeros((len(texts), len(_SCRIPTS)))
    doc = np.repeat(np.arange(len(texts)), np.diff(at))
    np.add.at(per_script, (doc[scripts >= 0], scripts[scripts >= 0]), chars[scripts >= 0])
    main = [_SCRIPTS[k] if row[k] else "other"
            for row, k in zip(per_script, per_script.argmax(axis=1))]
    total_chars = np.diff(offsets(chars)[at])
    n_tokens = np.diff(token_at)
    n_bytes = np.diff(offsets(is_byte[tokens])[token_at])
    spans = list(zip(at[:-1], at[1:], token_at[:-1], token_at[1:]))
    return {
        "n_words": np.diff(at),
        "word_chars": total_chars,
        "n_symbols": [len(t) - len(t.translate(None, SYMBOLS)) for t in texts],
        "n_dup_lines": [_repeated_lines(t) for t in texts],
        "n_repeat_words": [repeated_run_words(numbers[a:b]) for a, b, _, _ in spans],
        "script": main,
        "chars_per_token": total_chars / np.maximum(n_tokens, 1),
        "byte_fallback_share": n_bytes / np.maximum(n_tokens, 1),
        "token_entropy": [_entropy(tokens[a:b]) for _, _, a, b in spans],
    }


def _verdicts(found: dict, bands: dict[str, Band], min_words: int,
              max_repeat_pct: int) -> tuple[np.ndarray, np.ndarray]:
    n_words, repeated = np.asarray(found["n_words"]), np.asarray(found["n_repeat_words"])
    failed = (n_words < min_words) | (100 * repeated > max_repeat_pct * n_words)
    inside = [band.min_chars_per_token <= chars <= band.max_chars_per_token
              and byte_share <= band.max_byte_share and entropy >= band.min_entropy
              for band, chars, byte_share, entropy in zip(
                  (bands[script] for script in found["script"]), found["chars_per_token"],
                  found["byte_fallback_share"], found["token_entropy"])]
    return failed, ~failed & np.array(inside, bool)


def measure_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  bands: dict[str, Band] = BANDS, min_words: int = 50,
                  max_repeat_pct: int = 50, tokenizer_dir: str | None = None) -> DataFrame:
    """Measures and verdict of every text, one row per input row.

    Returns the id, the columns of ``MEASURES``, ``base_failed`` (too few
    words, or too many of them in repeated runs) and ``kept`` (not failed,
    and inside the band of its script).
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model_file = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
        for part in text_slices(batches):
            found = _measures(utf8(part.column("text")), model_file)
            failed, kept = _verdicts(found, bands, min_words, max_repeat_pct)
            yield pa.RecordBatch.from_pydict(
                {"id": part.column("id"), **found, "base_failed": failed, "kept": kept})

    schema = f"id {id_type}, {MEASURES}, base_failed boolean, kept boolean"
    return rows.mapInArrow(measure, schema).withColumnRenamed("id", id_column)


def keep_good_texts(docs: DataFrame, text_column: str = "text",
                    bands: dict[str, Band] = BANDS, min_words: int = 50,
                    max_repeat_pct: int = 50, tokenizer_dir: str | None = None) -> DataFrame:
    """The rows whose text ``measure_texts`` keeps, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model_file = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
        for part in text_slices(batches, text_column):
            found = _measures(utf8(part.column(text_column)), model_file)
            kept = _verdicts(found, bands, min_words, max_repeat_pct)[1]
            yield part.filter(pa.array(kept))

    return docs.mapInArrow(keep, docs.schema)

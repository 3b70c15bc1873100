"""Language of texts by a linear-chain conditional random field over words.

Every word gets a score per language from its affixes and inner n-grams
(hashed) and from a lexicon of frequent training words. Learned transition
weights tie neighbouring words, so a word that fits several languages takes
that of its surroundings, and code-switched text is labelled piece by piece.
Forward-backward gives each word's exact marginal probabilities; a text's
language is the one with the greatest mean over its words with a letter.

The model is learned from a bounded sample of labelled texts (``Sample``):
training lines join word runs of different texts, so that switches occur.

Nulls: a text that is null or has no letter is ``und`` with score 0, and so
is every text when there is no labelled text to learn from. Rows without a
label are not learned from. Texts are labelled whole, whatever their length;
equal texts get equal results.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctlens.llm.words import WordTable, keep_one, offsets, text_slices, utf8

UNKNOWN = "und"
HASH_ROWS = (1 << 16) + 1  # for 16 bits of hash; row 0 stands for no feature
NGRAMS = (2, 3, 4)  # bytes, with a mark before and after the word
BLOCK = 32  # words that the chain passes in one sweep


@dataclass(frozen=True)
class Sample:
    """Bounds of the training sample: texts per language and words per text."""

    texts: int = 250
    words: int = 256
    steps: int = 40


@dataclass
class Model:
    """Languages, word-feature weights, lexicon rows and transition probabilities."""

    languages: list[str]
    ngrams: np.ndarray
    lexicon: dict[bytes, int]
    words: np.ndarray
    transitions: np.ndarray


def _features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of marked words, end to end, and where each word's begin."""
    marked = b"".join(b"\x02" + word.lower() + b"\x03" for word in words)
    text = np.frombuffer(marked, np.uint8).astype(np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text))
    found = np.zeros((len(text), len(NGRAMS)), np.int64)
    for column, n in enumerate(NGRAMS):
        mixed = np.full(max(0, len(text) - n + 1), n, np.uint32)
        for i in range(n):
            mixed = (mixed ^ text[i:len(text) - n + 1 + i]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
        inside = left[:len(mixed)] >= n
        found[:len(mixed), column] = ((mixed >> np.uint32(16)).astype(np.int64) + 1) * inside
    return found.ravel(), (np.cumsum(sizes) - sizes) * len(NGRAMS)


def _has_letter(word: bytes) -> bool:
    text = word.decode()
    return text.isalpha() or any(c.isalpha() for c in text)


def _word_scores(words: list[bytes], model: Model) -> np.ndarray:
    features, starts = _features(words)
    rows = np.fromiter((model.lexicon.get(word.lower(), 0) for word in words),
                       np.int64, len(words))
    return np.add.reduceat(model.ngrams[features], starts) + model.words[rows]


def _normal(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)


def _sweep(emit: np.ndarray, step: np.ndarray, start: np.ndarray,
           end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward values of lines side by side: arrays (word, line, language)."""
    ahead, back = np.empty_like(emit), np.empty_like(emit)
    now = start
    for t in range(len(emit)):
        now = ahead[t] = _normal((now @ step) * emit[t])
    now = end
    for t in range(len(emit) - 1, -1, -1):
        back[t] = now
        now = _normal((now * emit[t]) @ step.T)
    return ahead, back


def marginals(emit: np.ndarray, counts: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Probability of each language for each word of consecutive texts.

    ``emit`` holds each word's positive factor per language and ``counts``
    the words per text. Texts are cut into blocks of ``BLOCK`` words. The
    product of a block's transfer matrices carries the chain over it, so the
    result is exact while all blocks of all texts are passed side by side.
    """
    k = emit.shape[1]
    blocks = -(-counts // BLOCK)
    first = np.cumsum(blocks) - blocks
    n_blocks = int(blocks.sum())
    at = np.arange(len(emit)) + np.repeat(first * BLOCK - (np.cumsum(counts) - counts), counts)
    # Padding after a text's end has factor 1 and leaves its values unchanged.
    padded = np.ones((n_blocks * BLOCK, k), emit.dtype)
    padded[at] = emit
    lines = np.ascontiguousarray(padded.reshape(n_blocks, BLOCK, k).transpose(1, 0, 2))
    start = np.full((n_blocks, k), 1 / k, emit.dtype)
    end = np.ones((n_blocks, k), emit.dtype)
    if n_blocks and blocks.max() > 1:
        carry = np.broadcast_to(np.eye(k, dtype=emit.dtype), (n_blocks, k, k))
        for factors in lines:
            carry = (carry.reshape(-1, k) @ step).reshape(-1, k, k) * factors[:, None, :]
            carry /= carry.sum(axis=(1, 2), keepdims=True)
        for i in range(1, int(blocks.max())):
            here = first[blocks > i] + i
            start[here] = _normal(np.einsum("dl,dlm->dm", start[here - 1], carry[here - 1]))
            here = (first + blocks)[blocks > i] - i
            end[here - 1] = _normal(np.einsum("dlm,dm->dl", carry[here], end[here]))
    ahead, back = _sweep(lines, step, start, end)
    return _normal(ahead * back).transpose(1, 0, 2).reshape(-1, k)[at]


def _training_lines(texts: list[list[bytes]], labels: np.ndarray,
                    words_per_text: int) -> tuple[list[bytes], np.ndarray]:
    """Word runs spread over each text, shuffled and joined; a multiple of ``BLOCK`` words."""
    rng = np.random.default_rng(0)
    runs = []
    for text, label in zip(texts, labels):
        pieces = [text[i:i + 16] for i in range(0, len(text), 16)]
        spread = np.linspace(0, len(pieces) - 1, min(len(pieces), words_per_text // 16))
        runs += [(pieces[int(i)], label) for i in spread]
    order = rng.permutation(len(runs))
    words = list(chain.from_iterable(runs[i][0] for i in order))
    tags = np.repeat([runs[i][1] for i in order], [len(runs[i][0]) for i in order])
    whole = max(len(words) // BLOCK, 1) * BLOCK
    # A sample of less than one line is repeated to fill it.
    return [words[i % len(words)] for i in range(whole)], np.resize(tags, whole)


def train(rows: list[tuple[bytes, str]], sample: Sample = Sample()) -> Model | None:
    """Fit a model to (text, language) rows by gradient ascent on the likelihood."""
    rows = [(words, label) for text, label in rows if (words := text.split())]
    if not rows:
        return None
    languages = sorted({label for _, label in rows})
    k = len(languages)
    labels = np.array([languages.index(label) for _, label in rows])
    words, tags = _training_lines([words for words, _ in rows], labels, sample.words)
    distinct, numbers = np.unique(np.array(words, object), return_inverse=True)
    distinct = distinct.tolist()
    seen = Counter(word.lower() for word in words)
    lexicon = {word: i + 1 for i, word in enumerate(w for w, n in seen.items() if n >= 4)}
    features, starts = _features(distinct)
    owner = np.repeat(np.arange(len(distinct)), np.diff(np.r_[starts, len(features)]))
    rows_of = np.array([lexicon.get(word.lower(), 0) for word in distinct])
    model = Model(languages, np.zeros((HASH_ROWS, k), np.float32), lexicon,
                  np.zeros((len(lexicon) + 1, k), np.float32), np.full((k, k), 1 / k, np.float32))
    raw = np.zeros((k, k))
    truth = np.eye(k, dtype=np.float32)[tags]
    pairs = np.zeros((k, k))
    line_tags = tags.reshape(-1, BLOCK)
    np.add.at(pairs, (line_tags[:, :-1].ravel(), line_tags[:, 1:].ravel()), 1)
    squares = [np.full(x.shape, 1e-6) for x in (model.ngrams, model.words, raw)]

    def summed(place: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        return np.stack([np.bincount(place, values[:, j], size) for j in range(k)], axis=1)

    for _ in range(sample.steps):
        scores = (np.add.reduceat(model.ngrams[features], starts) + model.words[rows_of])[numbers]
        emit = np.exp(scores - scores.max(axis=1, keepdims=True)) + np.float32(1e-9)
        lines = np.ascontiguousarray(emit.reshape(-1, BLOCK, k).transpose(1, 0, 2))
        ends = np.full(lines.shape[1:], 1, np.float32)
        ahead, back = _sweep(lines, model.transitions, ends / k, ends)
        found = _normal(ahead * back).transpose(1, 0, 2).reshape(-1, k)
        both = (ahead[:-1, :, :, None] * model.transitions
                * (lines[1:] * back[1:])[:, :, None, :])
        expected = (both / both.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))
        by_word = summed(numbers, truth - found, len(distinct))
        gap = pairs - expected
        slopes = [
            summed(features, by_word[owner], HASH_ROWS) - 0.1 * model.ngrams,
            summed(rows_of, by_word, len(model.words)) - 0.1 * model.words,
            gap - model.transitions * gap.sum(axis=1, keepdims=True),
        ]
        for weights, slope, square in zip((model.ngrams, model.words, raw), slopes, squares):
            square += slope ** 2
            weights += (0.3 * slope / np.sqrt(square)).astype(weights.dtype)
        model.ngrams[0] = model.words[0] = 0
        model.transitions = _normal(np.exp(raw - raw.max(axis=1, keepdims=True))).astype(np.float32)
    return model


def learn(labelled: DataFrame, text_column: str = "text", label_column: str = "lang",
          key_column: str = "doc_id", sample: Sample = Sample()) -> Model | None:
    """Fit a model to at most ``sample.texts`` texts of each language.

    The texts are those whose keys hash lowest, so a repeated run learns the
    same model.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).alias("label"),
                           F.xxhash64(key_column).alias("key")).where(
        F.col("text").isNotNull() & F.col("label").isNotNull())
    place = F.row_number().over(Window.partitionBy("label").orderBy("key"))
    chosen = (rows.select("label", "key").withColumn("place", place)
              .where(F.col("place") <= sample.texts).select("label", "key").distinct())
    found = (rows.join(F.broadcast(chosen), ["label", "key"])
             .dropDuplicates(["label", "key"]).orderBy("label", "key").toArrow())
    return train(list(zip(utf8(found.column("text").combine_chunks()),
                          found.column("label").to_pylist())), sample)


def _table(stored: bytes) -> tuple[Model, WordTable]:
    """The model in a task, and its table of distinct words."""
    model = pickle.loads(stored)

    def measure(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        scores = _word_scores(words, model)
        emit = np.exp(scores - scores.max(axis=1, keepdims=True)) + np.float32(1e-9)
        return emit, np.fromiter(map(_has_letter, words), bool, len(words))

    return model, WordTable(measure)


def _label(texts: list[bytes], stored: bytes) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Each text's language, its mean share, and how sure the words' own languages are."""
    model, table = keep_one(("language", stored), lambda: _table(stored))
    words = [text.split() for text in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    numbers = table.numbers(list(chain.from_iterable(words)))
    if not len(numbers):
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
    emit, letters = (column[numbers] for column in table.columns)
    found = marginals(emit, counts, model.transitions) * letters[:, None]
    at = offsets(counts)
    sums = np.concatenate([np.zeros((1, found.shape[1])), np.cumsum(found, axis=0, dtype=float)])
    totals = np.diff(sums[at], axis=0)
    with_letter = np.diff(offsets(letters)[at])
    scores = np.clip(totals.max(axis=1) / np.maximum(with_letter, 1), 0, 1)
    sure = np.diff(np.r_[0, np.cumsum(found.max(axis=1), dtype=float)][at])
    sure = np.clip(sure / np.maximum(with_letter, 1), 0, 1)
    best = totals.argmax(axis=1)
    return [model.languages[i] if n else UNKNOWN for i, n in zip(best, with_letter)], scores, sure


def predict(docs: DataFrame, model: Model | None, id_column: str = "doc_id",
            text_column: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) of every row's text."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    if model is None:
        return rows.select(F.col("id").alias(id_column), F.lit(UNKNOWN).alias("lang_pred"),
                           F.lit(0.0).alias("score"))
    stored = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            languages, scores, _ = _label(utf8(part.column("text")), stored.value)
            yield pa.RecordBatch.from_pydict(
                {"id": part.column("id"), "lang_pred": languages, "score": scores})

    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(label, f"id {id_type}, lang_pred string, score double")
            .withColumnRenamed("id", id_column))


def keep_identified(docs: DataFrame, model: Model | None, text_column: str = "text",
                    min_score: float = 0.4) -> DataFrame:
    """The rows whose words have known languages, with all their columns.

    ``min_score`` is the least mean of each word's best language probability, so a
    text that switches between many languages stays if its words are clear.
    Without a model there is nothing to judge by, and every row stays.
    """
    if model is None:
        return docs
    stored = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_column):
            languages, _, sure = _label(utf8(part.column(text_column)), stored.value)
            known = np.array([language != UNKNOWN for language in languages], bool)
            yield part.filter(pa.array(known & (sure >= min_score)))

    return docs.mapInArrow(keep, docs.schema)

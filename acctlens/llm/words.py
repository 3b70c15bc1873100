"""Helpers shared by the operators that read whole texts inside tasks.

Text arrives in Arrow batches. A batch is cut into slices of a few
megabytes, so working memory does not follow the batch size, and every
distinct word is measured or encoded once per Python worker. Words are
runs of characters other than the space and U+0009 to U+000D, which is
exactly how ``bytes.split`` cuts UTF-8 text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
KEPT_LENGTH = 24 << 20  # characters or bytes of the words in a table


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; null becomes empty."""
    binary = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [text or b"" for text in column.cast(binary).to_pylist()]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in ``TOKENIZER_DIR`` if not given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


_kept: list[tuple] = []


def keep_one(key: tuple, make: Callable[[], object]):
    """What ``make`` builds for ``key``, kept in this Python worker for later tasks.

    Only the last one is kept: workers outlive a job, and the tables of several
    operators together would not fit into an executor's memory.
    """
    if not _kept or _kept[0][0] != key:
        _kept.clear()
        _kept.append((key, make()))
    return _kept[0][1]


class _Index(dict):
    """Numbers words by first sight and lists the new ones in ``fresh``."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list = []

    def __missing__(self, word) -> int:
        number = self[word] = len(self)
        self.fresh.append(word)
        return number


class WordTable:
    """Values of distinct words, worked out once and looked up by number.

    ``measure`` maps a list of new words to a tuple of arrays with one
    row per word. The table starts afresh once it holds ``limit`` words or
    ``KEPT_LENGTH`` of their characters, so its memory stays bounded whatever
    the vocabulary; numbers are valid until the next call of ``numbers``.
    """

    def __init__(self, measure: Callable[[list], tuple[np.ndarray, ...]],
                 limit: int = 600_000) -> None:
        self._measure, self._limit = measure, limit
        self._index, self.columns, self._length = _Index(), (), 0

    def numbers(self, words: Sequence) -> np.ndarray:
        if len(self._index) >= self._limit or self._length >= KEPT_LENGTH:
            self._index, self.columns, self._length = _Index(), (), 0
        found = np.fromiter(map(self._index.__getitem__, words), np.int64, len(words))
        if self._index.fresh:
            new = self._measure(self._index.fresh)
            self._length += sum(map(len, self._index.fresh))
            self.columns = (tuple(np.concatenate(pair) for pair in zip(self.columns, new))
                            if self.columns else new)
            self._index.fresh = []
        return found


class TokenTable(WordTable):
    """Token ids of distinct pieces of text, each piece encoded once.

    ``encode`` maps a list of pieces to their lists of ids, or to an array of all
    ids and one of each piece's count; ``describe`` may add further arrays with one
    row per piece.
    """

    def __init__(self, encode: Callable[[list], list[Sequence[int]] | tuple[np.ndarray, ...]],
                 describe: Callable[[list], tuple[np.ndarray, ...]] = lambda pieces: (),
                 limit: int = 600_000) -> None:
        super().__init__(self._encoded, limit)
        self._encode, self._describe = encode, describe
        self._ids = np.empty(0, np.int32)

    def _encoded(self, pieces: list) -> tuple[np.ndarray, ...]:
        ids = self._encode(pieces)
        if isinstance(ids, tuple):
            flat, lengths = ids
        else:
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter(chain.from_iterable(ids), np.int32, int(lengths.sum()))
        kept = self._ids if self.columns else self._ids[:0]
        starts = len(kept) + np.cumsum(lengths) - lengths
        self._ids = np.concatenate([kept, flat])
        return (starts, lengths, *self._describe(pieces))

    def expand(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered pieces in a row, and each piece's count of ids."""
        if not len(numbers):
            return self._ids[:0], numbers
        lengths = self.columns[1][numbers]
        ends = np.cumsum(lengths)
        at = np.repeat(self.columns[0][numbers] - (ends - lengths), lengths)
        return self._ids[at + np.arange(ends[-1])], lengths


def offsets(counts: np.ndarray | Iterable[int]) -> np.ndarray:
    """Where each of the consecutive groups begins, with the total at the end."""
    if not isinstance(counts, np.ndarray):
        counts = np.fromiter(counts, np.int64)
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64


def mix_bits(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RunHashes:
    """Hashes of any runs of consecutive words, from sums over all words before."""

    def __init__(self, words: np.ndarray) -> None:
        with np.errstate(over="ignore"):
            powers = np.full(len(words) + 1, _BASE, np.uint64)
            powers[0] = 1
            np.cumprod(powers, out=powers)
            self._sums = np.zeros(len(words) + 1, np.uint64)
            np.cumsum(words * powers[:-1], out=self._sums[1:])
            inverse = np.full(len(words) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
            inverse[0] = 1
            self._inverse = np.cumprod(inverse, out=inverse)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return mix_bits((self._sums[end] - self._sums[start]) * self._inverse[start])

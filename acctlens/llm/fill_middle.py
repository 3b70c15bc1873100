"""Texts rearranged so that a model learns to fill in the middle.

Two cuts between units (lines, unless a pattern says otherwise) divide a text
into prefix, middle and suffix. The text lies in a byte array: a sentinel is put
before each part, and neighbouring parts change places by rotation, which takes
three reversals of the bytes in place. Undoing the rotations and removing the
sentinels gives back the exact text.

========  ==========================================
form      output
========  ==========================================
``psm``   ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
``spm``   ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
``plain`` the text itself
========  ==========================================

Cuts and form follow from a hash of the seed and the row's id alone, so any run
and any partitioning gives the same output. Null texts count as empty. Empty
texts and texts that contain a sentinel stay plain. A null id is hashed as an
empty one; rows with equal ids get cuts from the same numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from acctlens.llm.words import text_slices, utf8

OUTPUT = ("n long, form string, prefix_chars long, middle_chars long, output string")


@dataclass(frozen=True)
class Sentinels:
    """Marks before the parts; they never overlap, so a text without them keeps them apart."""

    prefix: bytes = b"<P>"
    suffix: bytes = b"<S>"
    middle: bytes = b"<M>"

    def __post_init__(self) -> None:
        marks = self.all()
        if any(a[:1] in b[1:] or (a is not b and b.startswith(a)) for a in marks for b in marks):
            raise ValueError("a sentinel's first character must not occur later in any sentinel")

    def all(self) -> tuple[bytes, bytes, bytes]:
        return self.prefix, self.suffix, self.middle


def rotate(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange the neighbours ``[start, cut)`` and ``[cut, end)`` by three reversals."""
    view = np.frombuffer(buffer, np.uint8)
    for low, high in ((start, cut), (cut, end), (start, end)):
        half = (high - low) // 2
        left, right = view[low:low + half], view[high - half:high][::-1]
        kept = left.copy()
        left[:] = right
        right[:] = kept


def _chars(part: bytes | bytearray) -> int:
    """Code points of UTF-8 bytes: all bytes but the continuing ones."""
    return int(np.count_nonzero(np.frombuffer(part, np.int8) >= -64))


def rearrange(text: bytes, cuts: tuple[int, int], form: str,
              marks: Sentinels = Sentinels()) -> bytearray:
    """The text cut at two byte positions, in the order of ``form``."""
    first, second = cuts
    buffer = bytearray(text)
    for at, mark in ((second, marks.suffix), (first, marks.middle), (0, marks.prefix)):
        buffer[at:at] = mark
    middle = len(marks.prefix) + first
    suffix = middle + len(marks.middle) + second - first
    rotate(buffer, middle, suffix, len(buffer))
    if form == "spm":
        rotate(buffer, 0, middle, middle + len(buffer) - suffix)
    return buffer


def restore(output: bytes, form: str, marks: Sentinels = Sentinels()) -> bytes | bytearray:
    """The text that ``rearrange`` was given."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    middle = buffer.index(marks.middle)
    if form == "spm":
        rotate(buffer, 0, buffer.index(marks.prefix), middle)
    suffix = buffer.index(marks.suffix)
    rotate(buffer, suffix, middle, len(buffer))
    suffix, middle = suffix + len(buffer) - middle, suffix
    for at, mark in ((suffix, marks.suffix), (middle, marks.middle), (0, marks.prefix)):
        del buffer[at:at + len(mark)]
    return buffer


def _numbers(seed: int, row_id) -> list[int]:
    """Four evenly spread 32-bit numbers that depend on the seed and the id alone."""
    key = f"{seed}:{'' if row_id is None else row_id}"
    digits = hashlib.sha256(key.encode()).hexdigest()
    return [int(digits[i:i + 8], 16) for i in range(0, 32, 8)]


def _line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, with 0 in front; the last may lack its line feed."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    rest = [len(text)] if text and text[-1] != 10 else []
    return np.concatenate([[0], ends, rest]).astype(np.int64)


def fill_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                seed: int = 7, rate: int = 100, spm_rate: int = 50,
                marks: Sentinels = Sentinels()) -> DataFrame:
    """Rearrange ``rate`` percent of the texts, ``spm_rate`` percent of them suffix first.

    Returns the id, ``n`` (lines), ``form``, ``prefix_chars`` and
    ``middle_chars`` (code points, null if plain) and ``output``.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def one(row_id, text: bytes) -> tuple:
        ends = _line_ends(text)
        n = len(ends) - 1
        a, b, use, order = _numbers(seed, row_id)
        if not text or use % 100 >= rate or any(mark in text for mark in marks.all()):
            return n, "plain", None, None, text
        first, second = (int(ends[cut]) for cut in sorted((a % (n + 1), b % (n + 1))))
        form = "spm" if order % 100 < spm_rate else "psm"
        return (n, form, _chars(text[:first]), _chars(text[first:second]),
                bytes(rearrange(text, (first, second), form, marks)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_slices(batches, text_column):
            ids = chunk.column(id_column)
            found = [one(*row) for row in zip(ids.to_pylist(), utf8(chunk.column(text_column)))]
            n, form, prefix, middle, output = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n, pa.int64()), pa.array(form, pa.string()),
                 pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                 pa.array(output, pa.binary()).cast(pa.string())],
                [id_column, "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(id_column, text_column).mapInArrow(
        run, f"`{id_column}` {id_type}, {OUTPUT}")


def restore_texts(rearranged: DataFrame, marks: Sentinels = Sentinels()) -> DataFrame:
    """Add ``restored``, the text before it was rearranged, from ``output`` and ``form``."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rearranged.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_slices(batches, "output"):
            texts = [bytes(restore(output, form, marks)) for output, form in
                     zip(utf8(chunk.column("output")), chunk.column("form").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*chunk.columns, pa.array(texts, pa.binary()).cast(pa.string())],
                [*chunk.schema.names, "restored"])

    return rearranged.mapInArrow(run, f"{schema}, restored string")

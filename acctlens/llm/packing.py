"""Packing token streams into sequences of a fixed size, in document order.

The documents of a task are one stream of token ids, each document closed by
an end id. Cuts may fall after a document or a sentence, or at a higher cost inside
a long sentence. Dynamic programming picks the cuts that minimise padding plus a
penalty per truncation. The best start of a window
is kept in a monotone queue, so each candidate cut costs constant time.

Each task packs the rows it reads in their order, with no shuffle. It keeps a
few megabytes of text at a time and carries the last windows over, so a text
of any length is packed whole. Only a task's last sequence may be short. It is
padded unless its length is a power of two, and is split into powers of two
where that costs less.

Nulls: a null text counts as empty and packs as its end id; a null id is
carried along. Repeated rows are packed once each.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.llm.bpe import word_encoder
from acctlens.llm.words import TokenTable, keep_one, offsets, text_slices, tokenizer_file, utf8


@dataclass(frozen=True)
class Penalties:
    """Cost of a cut, in tokens of padding; a cut after a document is free."""

    after_sentence: int = 4
    inside_sentence: int = 64


PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long,"
          " offset long")


def _table(path: str) -> tuple[TokenTable, np.ndarray]:
    """Encodes words, and tells which token ids close a sentence.

    The vocabulary ends every word with ``</w>`` and drops white space, so
    words can be encoded one by one.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    closes = np.zeros(tokenizer.get_vocab_size(), bool)
    closes[[i for token, i in tokenizer.get_vocab().items()
            if re.fullmatch(r"[^\w\s]*[.!?][^\w\s]*</w>", token)]] = True

    encode = word_encoder(tokenizer, lower=True)
    return TokenTable(lambda words: encode([word.decode() for word in words]),
                      limit=900_000), closes


def plan_cuts(ends: np.ndarray, costs: np.ndarray, size: int) -> np.ndarray:
    """The cheapest choice of window ends among ``ends``, the last one included.

    Windows hold at most ``size`` tokens. The cost is the padding of every
    window plus the ``costs`` of the chosen ends. Neighbouring ends must be
    at most ``size`` apart.
    """
    # value[i]: least cost of all windows up to end i, plus end i itself.
    place, value, back = [0], [0], [0]
    queue = deque([0])
    for j, (end, cost) in enumerate(zip(ends.tolist(), costs.tolist()), 1):
        while place[queue[0]] < end - size:
            queue.popleft()
        start = queue[0]
        total = value[start] + size + cost
        while queue and value[queue[-1]] > total:
            queue.pop()
        queue.append(j)
        place.append(end)
        value.append(total)
        back.append(start)
    cuts, j = [], len(ends)
    while j:
        cuts.append(place[j])
        j = back[j]
    return np.array(cuts[::-1], np.int64)


def _candidates(ids: np.ndarray, doc_ends: np.ndarray, closes: np.ndarray, size: int,
                penalties: Penalties) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, and what each cut costs."""
    cost_at = np.full(len(ids) + 1, -1, np.int32)
    cost_at[1:][closes[ids]] = penalties.after_sentence
    cost_at[doc_ends] = 0
    natural = np.flatnonzero(cost_at >= 0)
    starts = np.r_[0, natural[:-1]]
    # Within this many tokens a natural end leaves less padding than any other cut costs.
    step = max(1, min(penalties.inside_sentence, size))
    for i in np.flatnonzero(natural - starts > step):
        cost_at[starts[i] + step:natural[i]:step] = penalties.inside_sentence
    ends = np.flatnonzero(cost_at >= 0)
    return ends, cost_at[ends]


def _split_tail(cuts: np.ndarray, size: int, penalties: Penalties) -> np.ndarray:
    """Cut the last window into powers of two if that costs less than its padding."""
    start, end = (cuts[-2] if len(cuts) > 1 else 0), cuts[-1]
    length = int(end - start)
    powers = [1 << bit for bit in range(length.bit_length() - 1, -1, -1) if length >> bit & 1]
    if (len(powers) - 1) * penalties.inside_sentence >= size - length:
        return cuts
    return np.r_[cuts[:-1], start + np.cumsum(powers)]


def pack(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
         size: int = 4096, end_id: int = 2, penalties: Penalties = Penalties(),
         tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of documents with their places in sequences of ``size`` tokens.

    One row per piece: the document's id, ``start`` (its ids before the
    piece), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit numbers), ``doc_tokens`` (end id included), ``sequence_id`` and the
    piece's ``offset`` in the sequence.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
        table, closes = keep_one(("packing", path), lambda: _table(path))
        next_id = TaskContext.get().partitionId() << 32
        # The open end of the stream: ids, and per document its id, size and ids left.
        ids, names = np.empty(0, "<u4"), None
        doc_tokens, left = np.empty(0, np.int64), np.empty(0, np.int64)
        for part in chain(text_slices(batches), [None]):
            if part is not None:
                new_ids, counts = _encode(utf8(part.column("text")), table, end_id)
                ids = np.concatenate([ids, new_ids])
                names = (part.column("id") if names is None else
                         pa.concat_arrays([names, part.column("id")]))
                doc_tokens, left = np.r_[doc_tokens, counts], np.r_[left, counts]
            if not len(ids):
                continue
            doc_ends = np.cumsum(left)
            cuts = plan_cuts(*_candidates(ids, doc_ends, closes, size, penalties), size)
            cuts = _split_tail(cuts, size, penalties) if part is None else cuts[:-2]
            if not len(cuts):
                continue
            # Pieces lie between neighbouring cuts and document ends.
            stop = np.union1d(cuts, doc_ends[doc_ends <= cuts[-1]])
            start = np.r_[0, stop[:-1]]
            doc = np.searchsorted(doc_ends, start, "right")
            window = np.searchsorted(cuts, start, "right")
            yield pa.RecordBatch.from_pydict({
                "id": names.take(pa.array(doc)),
                "start": start - doc_ends[doc] + doc_tokens[doc],
                "length": stop - start,
                "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(start, stop)],
                "doc_tokens": doc_tokens[doc],
                "sequence_id": next_id + window,
                "offset": start - np.r_[0, cuts][window],
            })
            next_id += len(cuts)
            first = int(np.searchsorted(doc_ends, cuts[-1], "right"))
            ids, names, doc_tokens = ids[cuts[-1]:], names[first:], doc_tokens[first:]
            left = np.diff(np.r_[cuts[-1], doc_ends[first:]])

    return (rows.mapInArrow(packed, f"id {id_type}, {PIECES}")
            .withColumnRenamed("id", id_column))


def _encode(texts: list[bytes], table: TokenTable, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the texts in a row, each closed by ``end_id``, and their counts."""
    words = [text.split() for text in texts]
    ids, lengths = table.expand(table.numbers(list(chain.from_iterable(words))))
    ends = offsets(lengths)[offsets(map(len, words))[1:]]
    return np.insert(ids.astype("<u4"), ends, end_id), np.diff(np.r_[0, ends]) + 1

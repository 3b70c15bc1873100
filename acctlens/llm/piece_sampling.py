"""Sampled segmentations of texts into the pieces of a public vocabulary.

All ways to cut a text into pieces form a lattice. Forward filtering adds up
the weight of every way to reach each place; backward sampling then walks from
the end, taking each piece with its exact share of the weight. The random
numbers come from the row's key and the place in the text, so a repeated run
gives the same pieces, and other keys give others.

No piece crosses the start of a run of spaces or a line break, so the lattice
splits there into units. A unit's lattice is filtered once and serves all its
occurrences, which are sampled side by side.

Characters without a piece are written as their UTF-8 bytes, and so is the sign
that the vocabulary uses for a space. Decoding therefore gives back every text
exactly. Nulls: a null text has null pieces and decodes to null; an empty one
has a single piece, the vocabulary's leading space. A null key seeds like an
empty one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acctlens.llm.words import WordTable, keep_one, offsets, text_slices, tokenizer_file

SPACE = "▁"
_UNIT = re.compile(r"\n| *[^ \n]+| +")


@dataclass
class Vocabulary:
    """Pieces with their weights, and a tree of their characters.

    ``step_keys`` are sorted numbers (node, character) and ``step_nodes`` the
    nodes they lead to; ``node_pieces`` is the piece that a node completes, or
    -1. Above the pieces' ids, ``len(texts)`` plus a code point stands for that
    character written as bytes.
    """

    texts: list[bytes]
    weights: np.ndarray
    byte_ids: np.ndarray
    step_keys: np.ndarray
    step_nodes: np.ndarray
    node_pieces: np.ndarray
    longest: int


@lru_cache(maxsize=2)
def load_vocabulary(path: str, sharpness: float) -> Vocabulary:
    """Read a piece vocabulary.

    It lists its pieces from the most to the least frequent by their scores,
    so a piece's weight is taken as ``1 / (place + 20) ** sharpness``.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.vocab_size()
    byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    texts = [model.id_to_piece(i).replace(SPACE, " ") for i in range(size)]
    special = set(byte_ids) | {i for i in range(size)
                               if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
    order = sorted(range(size), key=lambda i: (i in special, -model.get_score(i)))
    weights = np.empty(size)
    weights[order] = (np.arange(size) + 20.0) ** -sharpness
    steps: dict[int, int] = {}
    node_pieces = [-1]
    for i in set(range(size)) - special:
        node = 0
        for character in texts[i]:
            node = steps.setdefault(node << 21 | ord(character), len(node_pieces))
            if node == len(node_pieces):
                node_pieces.append(-1)
        node_pieces[node] = i
    keys = np.array(sorted(steps))
    encoded = [text.encode() for text in texts]
    for value, i in enumerate(byte_ids):
        encoded[i] = bytes([value])
    return Vocabulary(encoded, weights, np.array(byte_ids, np.int32), keys,
                      np.array([steps[key] for key in keys.tolist()]), np.array(node_pieces),
                      max(len(texts[i]) for i in range(size) if i not in special))


def ending_pieces(codes: np.ndarray, left: np.ndarray, known: Vocabulary) -> np.ndarray:
    """For each character the pieces that end with it, by length (from 1); -1 for none.

    ``left`` counts the characters from each one to the end of its unit.
    """
    found = np.full((len(codes), known.longest), -1, np.int32)
    at, node = np.arange(len(codes)), np.zeros(len(codes), np.int64)
    for length in range(known.longest):
        inside = left[at] > length
        at, node = at[inside], node[inside]
        key = node << 21 | codes[at + length]
        step = np.minimum(np.searchsorted(known.step_keys, key), len(known.step_keys) - 1)
        known_step = known.step_keys[step] == key
        at, node = at[known_step], known.step_nodes[step[known_step]]
        found[at + length, length] = known.node_pieces[node]
    alone = found[:, 0] < 0
    found[alone, 0] = len(known.texts) + codes[alone]
    return found


def filter_lattices(texts: list[str], known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Pieces ending at each character of the texts, and their cumulated shares.

    A share is the part of all ways to reach the place that end with the piece.
    The texts are passed side by side, one character at a time.
    """
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))
    pieces = ending_pieces(codes, left, known)
    weights = np.where(pieces >= 0, known.weights[np.minimum(pieces, len(known.texts) - 1)], 0)
    in_bytes = np.flatnonzero(pieces[:, 0] >= len(known.texts))
    n_bytes = 1 + (codes[in_bytes, None] >= [0x80, 0x800, 0x10000]).sum(axis=1)
    weights[in_bytes, 0] = known.weights[known.byte_ids].min() ** n_bytes
    shares = np.empty(pieces.shape, np.float32)
    order = np.argsort(-sizes, kind="stable")
    begin, still = (np.cumsum(sizes) - sizes)[order], np.searchsorted(
        -sizes[order], -np.arange(sizes.max(initial=0)), "left")
    # The ways to reach the last places before the current one, latest first. Only
    # their ratios matter, so they are kept relative to the latest.
    ways = np.zeros((len(texts), known.longest))
    ways[:, 0] = 1
    for step, active in enumerate(still.tolist()):
        here = begin[:active] + step
        total = np.cumsum(weights[here] * ways[:active], axis=1)
        shares[here] = total / total[:, -1:]
        ways[:active, 1:] = ways[:active, :-1] / total[:, -1:]
        ways[:active, 0] = 1
    return pieces, shares


def text_units(text: str) -> list[str]:
    """Cut a text, with its leading space, where no piece can cross.

    A unit stands for itself after a space; after U+0000 it is literal.
    """
    if text[:1] == " " or "  " in text or "\0" in text:
        return ["\0" + unit for unit in _UNIT.findall(" " + text)]
    return text.replace("\n", " \n \0").split(" ")


def _unit_text(unit: str) -> str:
    return unit[1:] if unit[:1] == "\0" else unit if unit == "\n" else " " + unit


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finisher of the SplitMix64 generator)."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


class Lattices(WordTable):
    """Filtered lattices of distinct units, as edge arrays grouped by place.

    A place is a character of a unit. Its edges are the pieces that end there.
    """

    def __init__(self, known: Vocabulary, limit: int = 150_000) -> None:
        super().__init__(self._filtered, limit)
        self._known = known
        self._edges = self._none = (np.zeros(0, np.int32), np.zeros(0, np.float32),
                                    np.zeros(0, np.int32), np.zeros(0, np.int32))

    def _filtered(self, units: list[str]) -> tuple[np.ndarray]:
        parts = [self._edges if self.columns else self._none]
        ends = []
        n_places, n_edges = len(parts[0][0]), len(parts[0][1])
        for begin in range(0, len(units), 10_000):
            texts = list(map(_unit_text, units[begin:begin + 10_000]))
            pieces, shares = filter_lattices(texts, self._known)
            end = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
            place, length = np.nonzero(pieces >= 0)
            before = place - length - 1
            # A walk ends where its unit begins.
            unit_begin = np.r_[0, end][np.searchsorted(end, place, "right")]
            parts.append((n_edges + np.searchsorted(place, np.arange(len(pieces))),
                          shares[place, length],
                          np.where(before >= unit_begin, before + n_places, -1),
                          pieces[place, length]))
            ends.append(np.where(np.diff(np.r_[0, end]) > 0, end - 1 + n_places, -1))
            n_places, n_edges = n_places + len(pieces), n_edges + len(place)
        self._edges = tuple(np.concatenate(column).astype(kept.dtype)
                            for column, kept in zip(zip(*parts), self._none))
        return (np.concatenate(ends),)

    def sample(self, numbers: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the numbered units in a row, and each unit's count of them."""
        first, share, before, piece = self._edges
        lengths = np.zeros(len(numbers), np.int64)
        place = self.columns[0][numbers]
        unit = np.flatnonzero(place >= 0)
        place, steps = place[unit], []
        while len(unit):
            turn = np.uint64((len(steps) + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
            drawn = ((_mixed(seeds[unit] + turn) >> np.uint64(40)) * 2.0 ** -24).astype(np.float32)
            edge = first[place]
            behind = np.flatnonzero(share[edge] <= drawn)
            while len(behind):
                edge[behind] += 1
                behind = behind[share[edge[behind]] <= drawn[behind]]
            steps.append((unit, piece[edge]))
            lengths[unit] += 1
            place = before[edge]
            going = place >= 0
            unit, place = unit[going], place[going]
        ends = np.cumsum(lengths)
        ids = np.empty(int(lengths.sum()), np.int32)
        for step, (units, pieces) in enumerate(steps, 1):
            ids[ends[units] - step] = pieces
        return self._in_bytes(ids, lengths)

    def _in_bytes(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write characters without a piece as the pieces of their bytes."""
        size = len(self._known.texts)
        at = np.flatnonzero(ids >= size)
        if not len(at):
            return ids, lengths
        written = [chr(code).encode() for code in (ids[at] - size).tolist()]
        count = np.ones(len(ids), np.int64)
        count[at] = list(map(len, written))
        unit = np.repeat(np.arange(len(lengths)), lengths)
        ends = np.cumsum(count)
        out = np.repeat(ids, count)
        places = np.repeat(ends[at] - count[at], count[at]) + (
            np.arange(count[at].sum()) - np.repeat(np.cumsum(count[at]) - count[at], count[at]))
        out[places] = self._known.byte_ids[np.frombuffer(b"".join(written), np.uint8)]
        return out, np.bincount(unit, count, len(lengths)).astype(np.int64)


def encode_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 seed: int = 0, sharpness: float = 1.0,
                 tokenizer_dir: str | None = None) -> DataFrame:
    """The id and sampled ``pieces`` (ids) of every row, and whether they are ``lossless``.

    The latter decodes the pieces again and compares them with the text. A
    greater ``sharpness`` prefers long and frequent pieces more strongly.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("key"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
        known = load_vocabulary(path, sharpness)
        lattices = keep_one(("pieces", path, sharpness), lambda: Lattices(known))
        for part in text_slices(batches, max_bytes=2 << 20):
            texts = part.column("text").to_pylist()
            units = [text_units(text) if text is not None else [] for text in texts]
            counts = np.fromiter(map(len, units), np.int64, len(units))
            numbers = lattices.numbers(list(chain.from_iterable(units)))
            keys = np.array([xxhash.xxh64_intdigest(key, seed)
                             for key in part.column("key").to_pylist()], np.uint64)
            within = np.arange(len(numbers)) - np.repeat(np.cumsum(counts) - counts, counts)
            seeds = _mixed(np.repeat(keys, counts) + within.astype(np.uint64)
                           * np.uint64(0xD1342543DE82EF95))
            ids, lengths = (lattices.sample(numbers, seeds) if len(numbers)
                            else (np.empty(0, np.int32), numbers))
            at = offsets(lengths)[offsets(counts)]
            lossless = [text is None or decode_ids(ids[a:b], known) == text
                        for text, a, b in zip(texts, at, at[1:])]
            missing = pa.array([text is None for text in texts])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.ListArray.from_arrays(
                    pa.array(at, pa.int32()), pa.array(ids), mask=missing), pa.array(lossless)],
                ["id", "pieces", "lossless"])

    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(encode, f"id {id_type}, pieces array<int>, lossless boolean")
            .withColumnRenamed("id", id_column))


def decode_ids(ids: np.ndarray, known: Vocabulary) -> str:
    """The text that pieces stand for, without the vocabulary's leading space."""
    return b"".join(map(known.texts.__getitem__, ids.tolist())).decode()[1:]


def decode_pieces(docs: DataFrame, pieces_column: str = "pieces",
                  decoded_column: str = "decoded", tokenizer_dir: str | None = None) -> DataFrame:
    """All columns of ``docs`` and the text that each row's pieces stand for."""
    schema = T.StructType([*(field for field in docs.schema if field.name != decoded_column),
                           T.StructField(decoded_column, T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
        known = load_vocabulary(path, 1.0)
        for batch in batches:
            found = [decode_ids(pieces.values.to_numpy(), known) if pieces.is_valid else None
                     for pieces in batch.column(pieces_column)]
            columns = {name: batch.column(name) for name in schema.names if name != decoded_column}
            columns[decoded_column] = pa.array(found, pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(decode, schema)

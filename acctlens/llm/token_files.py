"""Token ids in Simple-8b coded files, in document order.

A word of 64 bits holds a selector in its top four bits and as many ids as
fit below it at the selector's width, so frequent (small) ids take few bits.
Ids of more than 60 bits are escaped: their word holds the escape selector
and the id is listed apart. Ids are coded in blocks whose word offsets are
stored, so all blocks are packed and unpacked side by side with array
operations.

The files are Parquet. A row holds the ids of some consecutive documents:
``part`` and ``first`` (ids before the row in its part), the documents' ids and
counts, and the packed ids. Parts are ranges of document ids in ascending
order, nulls first. A document never spans rows.

Nulls: a null text counts as empty and has its end id alone. Rows with equal
ids stay separate documents, in any order.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from acctlens.llm.bpe import BYTE_CHARACTERS
from acctlens.llm.words import TokenTable, keep_one, offsets, text_slices, tokenizer_file, utf8

BLOCK = 1024
ROW_BYTES = 1 << 20  # text per file row
WORDS_AT_ONCE = 200  # encoded as one text
# Ids per word by selector, and the bits of each; the last selector is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = 60 // COUNTS
ESCAPE = len(COUNTS) - 1
# The narrowest selector for each id, looked up for small ids and searched for others.
_LIMITS = np.uint64(1) << WIDTHS[:ESCAPE].astype(np.uint64)
_SMALL = np.searchsorted(_LIMITS, np.arange(1 << 16, dtype=np.uint64), "right").astype(np.int8)

_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_ODD_SPACE = re.compile(f"[{_SPACE}]".replace("\t-\r ", "\0\t\v\f\r"))
_PIECE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack unsigned 64-bit ids into words; also each block's first word, and escaped ids."""
    if not len(ids):
        return ids.astype(np.uint64), np.empty(0, np.int64), ids.astype(np.uint64)
    need = (_SMALL[ids] if ids.max() < len(_SMALL)
            else np.searchsorted(_LIMITS, ids.astype(np.uint64), "right"))
    ids = ids.astype(np.uint64)
    block_starts = np.arange(0, len(ids), BLOCK)
    # A selector fits where none of the ids it would take needs a wider one. One that
    # fits leaves every wider one fitting too, so the search narrows step by step.
    widest = int(need.max())
    selector = np.full(len(ids), widest, np.int8)
    fits = np.arange(len(ids))
    block_ends = np.minimum((fits // BLOCK + 1) * BLOCK, len(ids))
    for s in range(widest - 1, -1, -1):
        wider = np.zeros(len(ids) + 1, np.int32)
        np.cumsum(need > s, out=wider[1:])
        stop = np.minimum(fits + COUNTS[s], block_ends[fits])
        fits = fits[wider[stop] == wider[fits]]
        if not len(fits):
            break
        selector[fits] = s
    takes = COUNTS[selector]
    begins, at = [], block_starts
    while len(at):
        begins.append(at)
        after = at + takes[at]
        at = after[(after // BLOCK == at // BLOCK) & (after < len(ids))]
    begin = np.sort(np.concatenate(begins))
    chosen = selector[begin]
    words = chosen.astype(np.uint64) << np.uint64(60)
    # Blocks stand apart by the ids of a full word, so the last word of each needs no care.
    padded = np.zeros((len(block_starts), BLOCK + COUNTS[0]), np.uint64)
    padded[:, :BLOCK] = np.pad(ids, (0, -len(ids) % BLOCK)).reshape(-1, BLOCK)
    place = begin + begin // BLOCK * COUNTS[0]
    for s in np.unique(chosen[chosen < ESCAPE]):
        rows = np.flatnonzero(chosen == s)
        packed, at = words[rows], place[rows]
        for k in range(COUNTS[s]):
            packed |= padded.ravel()[at + k] << np.uint64(k * WIDTHS[s])
        words[rows] = packed
    return words, np.searchsorted(begin, block_starts), ids[begin[chosen == ESCAPE]]


def decode_ids(words: np.ndarray, block_words: np.ndarray, escaped: np.ndarray,
               n_ids: int) -> np.ndarray:
    """The ids that ``encode_ids`` packed; all blocks are unpacked together."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    before = offsets(COUNTS[selector])
    block = np.repeat(np.arange(len(block_words)), np.diff(np.r_[block_words, len(words)]))
    # A block's last word may hold fewer ids than it could; there is room for them all.
    ids = np.zeros((len(block_words), BLOCK + COUNTS[0]), np.uint64)
    place = block * ids.shape[1] + before[:-1] - before[block_words][block]
    for s in np.unique(selector[selector < ESCAPE]):
        rows = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            ids.ravel()[place[rows] + k] = words[rows] >> np.uint64(k * WIDTHS[s]) & mask
    ids.ravel()[place[selector == ESCAPE]] = escaped
    return ids[:, :BLOCK].ravel()[:n_ids]


def text_pieces(text: str, special: tuple[str, ...] = ()) -> list[str]:
    """Cut a text where the byte-level vocabulary never joins characters.

    The vocabulary puts one space before the word that follows it. Pieces
    are named briefly: a word stands for itself after a space, and a piece
    after U+0000 is taken literally.
    """
    if any(token in text for token in special):
        return ["\0" + text]
    if (_ODD_SPACE.search(text) or text[:1] in (" ", "\n") or text[-1:] in (" ", "\n")
            or any(pair in text for pair in ("  ", "\n\n", " \n", "\n "))):
        return ["\0" + piece for piece in _PIECE.findall(text)]
    return ("\0" + text).replace("\n", " \n \0").split(" ")


def piece_text(piece: str) -> str:
    return piece[1:] if piece[:1] == "\0" else piece if piece == "\n" else " " + piece


def piece_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """Encodes pieces to an array of all their ids and one of each piece's count.

    Words that follow a space are encoded as running text, many at a time. Only their
    first ids stand for a space, which tells them apart again.
    """
    opens_word = np.zeros(tokenizer.get_vocab_size(), bool)
    opens_word[[i for token, i in tokenizer.get_vocab().items()
                if token.startswith(chr(BYTE_CHARACTERS[32]))]] = True

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        literal = [i for i, piece in enumerate(pieces) if piece[:1] in ("", "\0", "\n")]
        is_word = np.ones(len(pieces), bool)
        is_word[literal] = False
        words = list(compress(pieces, is_word.tolist()))
        texts = [" " + " ".join(words[at:at + WORDS_AT_ONCE])
                 for at in range(0, len(words), WORDS_AT_ONCE)]
        texts += [piece_text(pieces[i]) for i in literal]
        found = [encoding.ids for encoding in
                 tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        running = len(texts) - len(literal)
        ids = np.fromiter(chain.from_iterable(found), np.int32)
        sizes = np.fromiter(map(len, found[running:]), np.int64, len(literal))
        n_running = len(ids) - int(sizes.sum())
        begins = np.flatnonzero(opens_word[ids[:n_running]])
        # Words come first here; each piece's ids go back to its own place.
        lengths = np.concatenate([np.diff(begins, append=n_running), sizes])
        starts = np.concatenate([begins, n_running + np.cumsum(sizes) - sizes])
        place = np.where(is_word, np.cumsum(is_word) - 1, len(words) + np.cumsum(~is_word) - 1)
        starts, lengths = starts[place], lengths[place]
        ends = np.cumsum(lengths)
        return ids[np.repeat(starts - (ends - lengths), lengths) + np.arange(len(ids))], lengths

    return encode


def _table(path: str) -> tuple[TokenTable, tuple[str, ...]]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    special = tuple(token.content for token in tokenizer.get_added_tokens_decoder().values())
    return TokenTable(piece_encoder(tokenizer), limit=1_200_000), special


def _encode(texts: list[bytes], path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    table, special = keep_one(("token files", path), lambda: _table(path))
    pieces = [text_pieces(text.decode(), special) for text in texts]
    ids, lengths = table.expand(table.numbers(list(chain.from_iterable(pieces))))
    ends = offsets(lengths)[offsets(map(len, pieces))[1:]]
    return np.insert(ids, ends, end_id), np.diff(np.r_[0, ends]) + 1


def write_tokens(docs: DataFrame, path: str, id_column: str = "doc_id",
                 text_column: str = "text", end_id: int = 0,
                 tokenizer_dir: str | None = None) -> None:
    """Tokenise every text and write the ids to ``path`` in ascending id order."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                rows.rdd.getNumPartitions())  # the latter follows the input's size

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = 0
        for chunk in text_slices(batches, max_bytes=ROW_BYTES):
            ids, counts = _encode(utf8(chunk.column("text")),
                                  tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id)
            words, block_words, escaped = encode_ids(ids)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "first": [first],
                "doc_ids": pa.array([chunk.column("id").to_pylist()],
                                    pa.list_(chunk.column("id").type)),
                "doc_counts": [counts], "block_words": [block_words.astype(np.int32)],
                "words": [words.astype("<u8").tobytes()],
                "escaped": [escaped.astype("<u8").tobytes()]})
            first += len(ids)

    (rows.repartitionByRange(parts, F.col("id").asc_nulls_first()).sortWithinPartitions("id")
     .mapInArrow(coded, f"part int, first long, doc_ids array<{id_type}>,"
                        " doc_counts array<long>, block_words array<int>, words binary,"
                        " escaped binary")
     .write.option("compression", "none").parquet(path))  # the ids are packed already


def read_tokens(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """Documents written by ``write_tokens``.

    Columns: the id, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids``, the ids as little-endian unsigned 32-bit numbers.
    """
    rows = spark.read.parquet(path)
    id_type = rows.schema["doc_ids"].dataType.elementType.simpleString()
    sizes = rows.groupBy("part").agg(
        F.sum(F.aggregate("doc_counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    # One row per part, so this order over all of them is small.
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part"))
                                   - F.col("size")).alias("before"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                counts = row["doc_counts"].values.to_numpy()
                at = offsets(counts)
                ids = decode_ids(np.frombuffer(row["words"].as_py(), "<u8"),
                                 row["block_words"].values.to_numpy().astype(np.int64),
                                 np.frombuffer(row["escaped"].as_py(), "<u8"),
                                 int(at[-1])).astype("<u4")
                yield pa.RecordBatch.from_pydict({
                    "part": np.full(len(counts), row["part"].as_py(), np.int32),
                    "id": row["doc_ids"].values, "first": row["first"].as_py() + at[:-1],
                    "n_tokens": counts,
                    "ids": [ids[a:b].tobytes() for a, b in zip(at, at[1:])]})

    found = rows.mapInArrow(decoded, f"part int, id {id_type}, first long, n_tokens long,"
                                     " ids binary")
    return found.join(F.broadcast(before), "part").select(
        F.col("id").alias(id_column), (F.col("before") + F.col("first")).alias("start"),
        "n_tokens", "ids")

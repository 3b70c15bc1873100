"""Passages repeated across documents, found by seed and extend.

A window is a fixed number of consecutive words of one document. Every word is
removed that lies in a window whose words also stand in a document with a
smaller id. Windows are judged on the input, so the result does not depend on
any order of work.

1. *Seeds.* Each window chooses an anchor, the short run of words in it with the
   smallest hash (winnowing). Equal windows choose equal anchors, and windows side
   by side mostly share theirs, so one row stands for a whole stretch of windows.
2. *Extend.* Stretches meet on their anchors. Where all words of a stretch are the
   same as in an earlier document, the match reaches both ends of the stretch.
   Elsewhere the match stops inside: such a stretch is read again and its windows
   are compared one by one.
3. *Repeats.* Windows found side by side join into maximal spans, which are cut out.

Nothing pairs up the members of a group of copies: every comparison is with the
smallest id that has the same words. Words are compared by two 64-bit hashes.

Words are runs of characters other than the space and U+0009 to U+000D. Null texts
have none. Rows without an id stay whole and nothing is removed for their sake. Rows
with equal ids do not count as repeats of one another; each is judged by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.llm.words import RunHashes, mix_bits, text_slices, utf8
from acctlens.session import work_dir

SEED_WORDS = 20
PIECE_BYTES = 4 << 20   # of a long text, split into words at once
BLOCK = 1 << 22         # windows looked at together
_POSITION = np.uint64((1 << 23) - 1)


def word_pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in lists that cover a few megabytes each."""
    start = 0
    while start < len(text):
        end = start + PIECE_BYTES
        while end < len(text) and text[end] not in b" \t\n\v\f\r":
            end += 1
        yield text[start:end].split()
        start = end


def word_hashes(text: bytes) -> np.ndarray:
    parts = [np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
             for words in word_pieces(text)]
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:])


def stretches(words: np.ndarray, window: int, seed: int = SEED_WORDS) -> tuple[np.ndarray, ...]:
    """Windows that share an anchor, side by side, for one document's word hashes.

    Returns each stretch's anchor hash, the hash of all its words, its first
    window and its number of windows.
    """
    found = []
    for begin in range(0, len(words) - window + 1, BLOCK):
        runs = RunHashes(words[begin:begin + BLOCK + window - 1])
        at = np.arange(len(runs._sums) - seed)
        seeds = runs.of(at, at + seed)
        # The position breaks ties: of equal seeds the last in the window counts.
        ranked = seeds & ~_POSITION | (_POSITION - at.astype(np.uint64))
        chosen = (_POSITION - (_smallest(ranked, window - seed + 1) & _POSITION)).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        count = np.diff(first, append=len(chosen))
        found.append((seeds[chosen[first]], runs.of(first, first + count + window - 1),
                      first + begin, count))
    if not found:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    return tuple(map(np.concatenate, zip(*found)))


def _spans(pairs) -> list[tuple[int, int]]:
    """Union of ranges of words."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(pairs):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, bytes]:
    """Words in all, words in ``spans``, and the others joined by one space."""
    kept, seen = [], 0
    for words in word_pieces(text):
        keep = np.ones(len(words), bool)
        for start, end in spans:
            keep[max(0, start - seen):max(0, end - seen)] = False
        kept.append(b" ".join(compress(words, keep)))
        seen += len(words)
    return seen, sum(end - start for start, end in spans), b" ".join(filter(None, kept))


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                window: int = 50) -> DataFrame:
    """Every text without the passages that an earlier document has too.

    Returns the id, ``n_words``, ``n_removed``, ``removed`` (maximal spans of
    words, end exclusive) and ``kept_text``, the kept words joined by one space.
    """
    folder = work_dir(docs.sparkSession, "passages")
    # Rows with equal ids may hold different texts, so a row also goes by its text.
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        F.xxhash64(text_column).alias("row"))
    id_type = texts.schema["id"].dataType.simpleString()

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_slices(batches):
            found = [stretches(word_hashes(text), window) for text in utf8(chunk.column("text"))]
            owner = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            anchor, stretch, first, count = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_pydict({
                "id": chunk.column("id").take(owner), "row": chunk.column("row").take(owner),
                "anchor": anchor.view(np.int64), "stretch": stretch.view(np.int64),
                "first": first.astype(np.int32), "count": count.astype(np.int32)})

    found = _saved(texts.where(F.col("id").isNotNull()).mapInArrow(
        seeds, f"id {id_type}, row long, anchor long, stretch long, first int, count int"),
        f"{folder}/seeds")
    # What is saved is joined as it lies, so that Spark can split the rows of a hot anchor.
    shared = _saved(found.groupBy("anchor").agg(
        F.min("id").alias("low"), F.max("id").alias("high"),
        (F.min("stretch") < F.max("stretch")).alias("mixed"))
        .where("low < high").select("anchor", "mixed"), f"{folder}/shared")
    meeting = _saved(found.join(shared, "anchor"), f"{folder}/meeting")
    earliest = _saved(meeting.groupBy("anchor", "stretch").agg(F.min("id").alias("earliest")),
                      f"{folder}/earliest")
    judged = _saved(meeting.join(earliest, ["anchor", "stretch"])
                    .where("mixed or earliest < id")
                    .select("id", "row", "first", "count", (F.col("earliest") < F.col("id"))
                            .alias("whole")), f"{folder}/judged")
    unsure = judged.where("not whole").groupBy("id", "row").agg(
        F.collect_list(F.struct("first", "count")).alias("parts"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_slices(batches):
            parts = chunk.column("parts").to_pylist()
            for i, text in enumerate(utf8(chunk.column("text"))):
                words = word_hashes(text)
                at = np.unique(np.concatenate([np.arange(p["first"], p["first"] + p["count"])
                                               for p in parts[i]]))
                once, twice = (RunHashes(w).of(at, at + window) for w in (words, mix_bits(words)))
                same = np.full(len(at), i)
                yield pa.RecordBatch.from_pydict({
                    "id": chunk.column("id").take(same), "row": chunk.column("row").take(same),
                    "first": at.astype(np.int32), "once": once.view(np.int64),
                    "twice": twice.view(np.int64)})

    single = _saved(texts.join(unsure, ["id", "row"]).select("id", "row", "text", "parts")
                    .mapInArrow(windows, f"id {id_type}, row long, first int, once long,"
                                         " twice long"), f"{folder}/windows")
    earlier = _saved(single.groupBy("once", "twice").agg(
        F.min("id").alias("earliest"), F.max("id").alias("latest"))
        .where("earliest < latest").drop("latest"), f"{folder}/earlier")
    matches = (judged.where("whole").select("id", "row", "first", "count")
               .unionByName(single.join(earlier, ["once", "twice"]).where("earliest < id")
                            .select("id", "row", "first", F.lit(1).alias("count")))
               .groupBy("id", "row").agg(F.collect_list(F.struct("first", "count"))
                                         .alias("parts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_slices(batches):
            out = []
            for text, parts in zip(utf8(chunk.column("text")), chunk.column("parts").to_pylist()):
                spans = _spans((p["first"], p["first"] + p["count"] + window - 1)
                               for p in parts or ())
                n, removed, kept = cut_words(text, spans)
                out.append((n, removed, [{"start": a, "end": b} for a, b in spans], kept))
            n, removed, spans, kept = zip(*out)
            yield pa.RecordBatch.from_arrays([
                chunk.column("id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                pa.array(kept, pa.binary()).cast(pa.string())],
                [id_column, "n_words", "n_removed", "removed", "kept_text"])

    return texts.join(matches, ["id", "row"], "left").select("id", "text", "parts").mapInArrow(
        cut, f"`{id_column}` {id_type}, n_words long, n_removed long,"
             " removed array<struct<start: long, end: long>>, kept_text string")

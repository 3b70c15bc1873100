"""Phrases whose words stand together more often than chance, by language.

Phrases of up to five words are counted by dynamic itemset counting. The corpus is
cut into shards that are scanned one after another in a cycle, and phrases of all
lengths are counted in the same scan. A longer phrase joins in as soon as both
phrases it holds, all words but the last and all but the first, have reached the
minimum count, and it is done when it has seen every shard once. So only phrases
that can be frequent are ever counted, and their counts are exact.

What has reached the minimum is told to the tasks by a table of fixed size with one
slot per hash, holding the scan in which a phrase got there. Two phrases in one slot
only make a longer phrase join in sooner than it had to.

Texts are lower-cased (A-Z only) and split at ``.,;:!?`` and U+000A to U+000D into
pieces, those at spaces and tabs into words. Phrases never cross pieces. A null
language counts as ``und``, a null text as empty; repeated rows count each time.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctlens.llm.words import RunHashes, text_slices, utf8
from acctlens.session import work_dir

SHARDS = 3
SLOTS = 1 << 24
CHUNK_BYTES = 8 << 20
BREAK = b"."
_LOWER = bytes(BREAK[0] if c in b".,;:!?\n\v\f\r" else c
               for c in bytes(range(256)).lower())
HASHED_WORDS = 1 << 17  # at once
_SIGNS = np.random.default_rng(1).integers(1, 1 << 64, 256, np.uint64)  # a number for each byte
COUNTS = "lang string, phrase string, begun int, count long"


def _chunks(text: bytes) -> Iterator[bytes]:
    """A lower-cased text, some megabytes at a time, cut at breaks."""
    start = 0
    while start < len(text):
        end = text.find(BREAK, start + CHUNK_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def find_words(text: bytes) -> tuple[np.ndarray, ...]:
    """Where each word starts and ends, the number of its piece, and its hash."""
    signs = np.frombuffer(text, np.uint8)
    breaks = signs == BREAK[0]
    inside = np.zeros(len(signs) + 2, np.int8)
    inside[1:-1] = ~(breaks | (signs == 32) | (signs == 9))
    edges = np.flatnonzero(np.diff(inside))
    start, end = edges[::2], edges[1::2]
    hashes = np.empty(len(start), np.uint64)
    for low in range(0, len(start), HASHED_WORDS):
        some = slice(low, low + HASHED_WORDS)
        origin = start[low]
        runs = RunHashes(_SIGNS[signs[origin:end[some][-1]]])
        hashes[some] = runs.of(start[some] - origin, end[some] - origin)
    return start, end, np.cumsum(breaks, dtype=np.int32)[start], hashes


def count_phrases(text: bytes, lang: str, scan: int, reached: np.ndarray, shards: int,
                  longest: int) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Phrases under way in one scan, with their starts and counts, by length.

    ``reached`` has the scan in which each slot's phrase reached the minimum, or 0.
    Within a chunk of text, phrases are told apart by 64-bit hashes.
    """
    start, end, piece, words = find_words(text)
    if scan <= shards:
        yield [b""], np.zeros(1, int), np.array([len(words)])
    runs = RunHashes(words ^ np.uint64(xxhash.xxh3_64_intdigest(lang)))
    spaced = b"\t" in text or b"  " in text
    at = np.arange(len(words))
    begun = np.zeros(len(at), np.uint8)
    for size in range(1, longest + 1):
        keys = runs.of(at, at + size)
        slots = (keys % np.uint64(len(reached))).astype(np.int64)
        due = np.flatnonzero(begun.astype(np.int64) + shards >= scan)
        if len(due):
            order = np.argsort(keys[due])
            ranked = keys[due[order]]
            begins = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
            first = due[order[begins]]
            phrases = [text[a:b] for a, b in zip(start[at[first]].tolist(),
                                                 end[at[first] + size - 1].tolist())]
            if spaced:
                phrases = [b" ".join(phrase.split()) for phrase in phrases]
            yield phrases, begun[first], np.diff(begins, append=len(order))
        # A longer phrase needs both of its parts; the later one tells when it began. That
        # is never before the parts began, even if another phrase took their slots earlier.
        since = np.zeros(len(words) + 1, np.uint8)
        since[at] = np.where(reached[slots] > 0, np.maximum(reached[slots], begun), 0)
        at = at[(since[at] > 0) & (since[at + 1] > 0)]
        if size == 1:
            at = at[piece[at] == piece[at + 1]]
        begun = np.maximum(since[at], since[at + 1])


def phrase_slots(phrases: list[bytes], langs: list[str], size: int) -> np.ndarray:
    """The slot that ``count_phrases`` finds for each phrase in a table of ``size``."""
    _, _, piece, words = find_words(BREAK.join(phrases))
    counts = np.bincount(piece, minlength=len(phrases))
    seeds = {lang: xxhash.xxh3_64_intdigest(lang) for lang in set(langs)}
    ends = np.cumsum(counts)
    runs = RunHashes(words ^ np.repeat(np.array([seeds[x] for x in langs], np.uint64), counts))
    return (runs.of(ends - counts, ends) % np.uint64(size)).astype(np.int32)


def frequent_phrases(docs: DataFrame, min_count: int, longest: int, lang_column: str = "lang",
                     text_column: str = "text") -> DataFrame:
    """Counts of all phrases that occur ``min_count`` times: ``lang, phrase, count``.

    The empty phrase has the number of all words of the language.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "phrases")
    (docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"),
                 F.col(text_column).alias("text"))
     .withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(SHARDS)))
     .write.partitionBy("shard").parquet(f"{folder}/shards"))
    shards = spark.read.schema("lang string, text string, shard int").parquet(f"{folder}/shards")
    n_slots = SLOTS
    reached = np.zeros(n_slots, np.uint8)
    open_counts, finished = None, []
    scan = last = 0
    while scan < last + SHARDS:
        scan += 1
        told = spark.sparkContext.broadcast(zlib.compress(reached, 1))  # mostly zeros

        def scanned(batches: Iterator[pa.RecordBatch], scan=scan, told=told):
            reached = np.frombuffer(zlib.decompress(told.value), np.uint8)
            for chunk in text_slices(batches, max_bytes=CHUNK_BYTES):
                texts = defaultdict(list)
                for lang, text in zip(chunk.column("lang").to_pylist(),
                                      utf8(chunk.column("text"))):
                    texts[lang].append(text)
                for lang, some in texts.items():
                    for part in _chunks(BREAK.join(some).translate(_LOWER)):
                        for found in count_phrases(part, lang, scan, reached, SHARDS, longest):
                            yield _counted(lang, *found)

        new = shards.where(F.col("shard") == (scan - 1) % SHARDS).select("lang", "text") \
            .mapInArrow(scanned, COUNTS)
        if open_counts is not None:
            new = new.unionByName(open_counts)
        path = f"{folder}/scan-{scan}"
        (new.groupBy("lang", "phrase").agg(F.min("begun").alias("begun"),
                                           F.sum("count").alias("count")).write.parquet(path))
        told.destroy()
        counts = spark.read.parquet(path)
        frequent = F.col("count") >= min_count
        done = F.col("begun") + SHARDS <= scan
        finished.append(counts.where(done & (frequent | (F.col("phrase") == "")))
                        .select("lang", "phrase", "count"))
        open_counts = counts.where(~done)
        extends = F.size(F.split("phrase", " ")) < longest

        def slotted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in batches:
                if chunk.num_rows:
                    yield pa.RecordBatch.from_pydict({"slot": phrase_slots(
                        utf8(chunk.column("phrase")), chunk.column("lang").to_pylist(), n_slots)})

        # One number per slot at most, whatever the corpus.
        slots = (counts.where(frequent & extends & (F.col("phrase") != ""))
                 .select("lang", "phrase").mapInArrow(slotted, "slot int").distinct()
                 .toPandas()["slot"].to_numpy())
        slots = slots[reached[slots] == 0]
        if len(slots):
            reached[slots], last = scan, scan
    found = finished[0]
    for more in finished[1:]:
        found = found.unionByName(more)
    return found


def _counted(lang, phrases, begun, counts) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array([lang] * len(phrases), pa.string()),
        pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(begun, pa.int32()),
        pa.array(counts, pa.int64())], ["lang", "phrase", "begun", "count"])


def _part(first: int | F.Column, length: int | F.Column) -> F.Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000,
                 absorbed_percent: int = 100, lang_column: str = "lang",
                 text_column: str = "text") -> DataFrame:
    """The ``top`` phrases of two or more words of each language, by score.

    A phrase that occurs ``a`` times is cut into two parts that occur ``l`` and ``r``
    times among all ``n`` words: 1000 times how much likelier they are to stand
    together than by chance, rounded down, at the cut where that is least (the first
    such cut). Phrases go that lie inside a longer one with ``absorbed_percent`` of
    their count. Ties in score go by count, then by the phrase's bytes.
    """
    path = f"{work_dir(docs.sparkSession, 'phrases')}/frequent"
    frequent_phrases(docs, min_count, longest, lang_column, text_column).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    size = F.size("words")
    phrases = (counts.withColumn("words", F.split("phrase", " ")).where(size > 1)
               .withColumnRenamed("count", "a"))
    inside = (phrases.where(size > 2)
              .withColumn("length", F.explode(F.sequence(F.lit(2), size - 1)))
              .withColumn("first", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)))
              .select("lang", _part(F.col("first"), F.col("length")).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (phrases.join(inside, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull()
                   | (100 * F.col("longer") < absorbed_percent * F.col("a"))))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    words = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    cuts = (kept.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
            .select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"),
                    _part(F.col("k") + 1, size - F.col("k")).alias("right"))
            .join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(words, "lang"))
    scored = (cuts.withColumn("score", F.expr(
        "1000 * cast(a as decimal(18)) * cast(n as decimal(16))"
        " div (cast(l as decimal(19)) * cast(r as decimal(19)))"))
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r"))
                                                 .alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))

"""Near-duplicate texts by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; each is set if more than half of the text's
word shingles have it set in their XXH64 hash. Texts whose fingerprints
differ in few bits are linked, and linked texts form components.

Links are found among distinct fingerprints, so exact copies cost nothing.
The 64 bits are cut into blocks. Two fingerprints within the radius agree
on all blocks but ``radius`` at least, so every combination of blocks that
may agree is a shard key, and no link falls between shards. Each shard is
a BK-tree: a child hangs under its parent by their Hamming distance, and a
search follows only edges within the radius of its own distance. A crowded
shard is cut into chunks; every chunk's tree meets every chunk's
fingerprints in a task of its own. Inside a task links are joined to
groups at once, so pairs are never written out. The number of blocks grows
with the number of fingerprints, which keeps shards small at any size and
changes no result.

Nulls: a null text counts as empty and has fingerprint zero. A null id
names no document: such a row keeps its fingerprint, has no component and
links nothing. Rows with the same id and text are one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from acctlens.llm.words import text_slices, utf8
from acctlens.operators.graph import connected_items
from acctlens.session import checkpoint_root

BITS = 64
HASH_SEED = 42
CHUNK = 4096  # fingerprints of a crowded shard that share a tree
ROWS_PER_TASK = 50_000
PAIRS_AT_ONCE = 4_000_000
SPREAD = 64  # tasks that may share the fingerprints of one large component


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one text: A-Z lower-cased, shingles joined by single spaces."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in spans],
                      "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * ones.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """``id`` and ``fingerprint`` (bigint) of every row."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [fingerprint(text, shingle_words) for text in utf8(part.column("text"))]
            yield pa.RecordBatch.from_pydict(
                {"id": part.column("id"), "fingerprint": pa.array(found, pa.int64())})

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"id {id_type}, fingerprint long")


class BKForest:
    """BK-trees over the fingerprints of many shards, searched all at once.

    ``roots`` gives for each fingerprint the index of its shard's first
    one, which is the root of the shard's tree.
    """

    def __init__(self, points: np.ndarray, roots: np.ndarray) -> None:
        self.points = points
        below, waiting = roots.copy(), np.flatnonzero(roots != np.arange(len(points)))
        slots, children = [], []
        while len(waiting):
            away = np.bitwise_count(points[waiting] ^ points[below[waiting]])
            slot, first, place = np.unique(below[waiting] * (BITS + 1) + away,
                                           return_index=True, return_inverse=True)
            slots.append(slot)
            children.append(waiting[first])
            below[waiting] = waiting[first][place]
            waiting = np.delete(waiting, first)
        slot = np.concatenate([np.empty(0, np.int64), *slots])
        order = np.argsort(slot)
        self._children = np.concatenate([np.empty(0, np.int64), *children])[order]
        filled = np.bincount(slot, minlength=len(points) * (BITS + 1))
        self._before = np.concatenate([[0], np.cumsum(filled)])

    def within(self, queries: np.ndarray, roots: np.ndarray,
               radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, fingerprint) within ``radius``, as indexes; ``roots`` as above."""
        query, node = np.arange(len(queries)), roots
        found = []
        while len(query):
            away = np.bitwise_count(queries[query] ^ self.points[node]).astype(np.int64)
            near = away <= radius
            found.append((query[near], node[near]))
            slot = node * (BITS + 1)
            first = self._before[slot + np.maximum(away - radius, 0)]
            count = self._before[slot + np.minimum(away + radius, BITS) + 1] - first
            ends = np.cumsum(count)
            query = np.repeat(query, count)
            node = self._children[np.repeat(first - (ends - count), count)
                                  + np.arange(len(query))]
        return tuple(np.concatenate(side) for side in zip(*found)) if found else (query, node)


def _merge(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of each pair; a label is its group's first index."""
    while True:
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            return label
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        label[np.maximum(a, b)] = np.minimum(a, b)
        while (label != (up := label[label])).any():
            label = up


def _shard_links(shard: np.ndarray, points: np.ndarray, in_tree: np.ndarray,
                 asks: np.ndarray, radius: int) -> np.ndarray:
    """For rows ordered by shard and ``in_tree`` first: the first row each is grouped with."""
    starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
    sizes = np.diff(np.r_[starts, len(shard)])
    root = np.repeat(starts, sizes)
    # A shard without tree rows, or without searching ones, has nothing to find.
    in_tree_at = np.flatnonzero(in_tree)
    tree_number = np.cumsum(in_tree) - 1
    forest = BKForest(points[in_tree_at], tree_number[root[in_tree_at]])
    asking = np.flatnonzero(asks & in_tree[root])
    label = np.arange(len(points))
    work = np.cumsum(np.repeat(np.add.reduceat(in_tree.astype(np.int64), starts), sizes)[asking])
    at = 0
    while at < len(asking):
        done = work[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(work, done + PAIRS_AT_ONCE, "right")))
        some = asking[at:end]
        query, node = forest.within(points[some], tree_number[root[some]], radius)
        label = _merge(label, some[query], in_tree_at[node])
        at = end
    return label


def block_masks(radius: int, blocks: int) -> list[int]:
    """A bit mask for every choice of ``blocks - radius`` blocks, as signed 64-bit numbers."""
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - radius)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def blocks_for(n_fingerprints: int, radius: int) -> int:
    """How many blocks make the least work: more of them mean more keys but smaller shards."""
    def work(blocks: int) -> float:
        shared_bits = BITS * (blocks - radius) / blocks
        return comb(blocks, radius) * (1 + n_fingerprints / 2 ** shared_bits / 50)

    return min(range(radius + 1, radius + 6), key=work)


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Group every distinct ``fingerprint`` with those reachable in steps of ``radius`` bits.

    Returns ``fingerprint`` and ``label``, the group's smallest fingerprint,
    for fingerprints that have a link.
    """
    checkpoint_root(prints.sparkSession)
    distinct = prints.select("fingerprint").distinct().checkpoint()
    total = distinct.count()
    masks = block_masks(radius, blocks_for(total, radius))
    value = F.col("fingerprint")
    keys = F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), value.bitwiseAND(F.lit(mask)).alias("shared"))
        for i, mask in enumerate(masks)]))
    keyed = distinct.select("fingerprint", keys.alias("key")).select("fingerprint", "key.*")
    crowded = (keyed.groupBy("choice", "shared").agg(F.count(F.lit(1)).alias("size"))
               .where(F.col("size") > 1)
               .withColumn("chunks", F.ceil(F.col("size") / CHUNK).cast("int")))
    # Fingerprints alone in their shard have nobody to meet there.
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    meets = (keyed.join(crowded, ["choice", "shared"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("fingerprint", F.xxhash64(
                 "choice", "shared", F.least("own", "other"),
                 F.greatest("own", "other")).alias("shard"),
                 (F.col("own") <= F.col("other")).alias("in_tree"),
                 (F.col("own") >= F.col("other")).alias("asks")))
    tasks = max(1, len(masks) * total // ROWS_PER_TASK)

    def link(table: pa.Table) -> pa.Table:
        columns = {name: table.column(name).to_numpy() for name in table.column_names}
        order = np.lexsort((~columns["in_tree"], columns["shard"]))
        points = columns["fingerprint"][order].view(np.uint64)
        label = _shard_links(columns["shard"][order], points, columns["in_tree"][order],
                             columns["asks"][order], radius)
        grouped = np.flatnonzero(label != np.arange(len(label)))
        hubs = np.unique(label[grouped])
        return pa.table({"fingerprint": points[np.r_[grouped, hubs]].view(np.int64),
                         "hub": points[np.r_[label[grouped], hubs]].view(np.int64)})

    links = (meets.groupBy(F.pmod("shard", F.lit(tasks)).alias("task"))
             .applyInArrow(link, "fingerprint long, hub long"))
    return connected_items(links, "fingerprint", "hub")


def _hex(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), BITS // 4, "0"))


def _grouped_rows(docs: DataFrame, id_column: str, text_column: str, shingle_words: int,
                  max_bits: int) -> DataFrame:
    """``id``, ``fingerprint``, ``label`` (one per component) and ``component_id`` of every row."""
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, id_column, text_column, shingle_words).checkpoint()
    named = prints.where(F.col("id").isNotNull())
    first = named.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    labels = linked_fingerprints(named, max_bits)
    grouped = (first.join(labels, "fingerprint", "left")
               .withColumn("linked", F.col("label").isNotNull())
               .withColumn("label", F.coalesce("label", "fingerprint"))
               .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.lit(SPREAD)).cast("int")))
    smallest = (grouped.where("linked").groupBy("label").agg(F.min("first_id").alias("smallest"))
                .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))))
    components = grouped.join(smallest, ["label", "part"], "left").select(
        "fingerprint", "label", F.coalesce("smallest", "first_id").alias("component_id"))
    return prints.join(components, "fingerprint", "left")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint (hexadecimal) and component of every row.

    ``component_id`` is the smallest id among the documents reachable over
    links of ``max_bits`` differing bits or fewer, the row's own included.
    """
    return _grouped_rows(docs, id_column, text_column, shingle_words, max_bits).select(
        F.col("id").alias(id_column), _hex(F.col("fingerprint")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))


def _with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """The columns ``id``, ``text`` and ``row`` of every document, and its ``fingerprint``."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [fingerprint(text, shingle_words) for text in utf8(part.column("text"))]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.int64())],
                                             [*part.schema.names, "fingerprint"])

    return docs.mapInArrow(hashed, StructType([*docs.schema, StructField("fingerprint",
                                                                         LongType())]))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text", shingle_words: int = 4,
                         max_bits: int = 4) -> DataFrame:
    """Keep of each component the row with the smallest id, with all its columns.

    Rows without an id stay. Of several rows with the smallest id the one with the
    smallest fingerprint stays. Different texts under one id are judged each by its own.
    """
    found = _grouped_rows(docs, id_column, text_column, shingle_words, max_bits)
    found = found.where(F.col("id").isNotNull()).checkpoint()
    first = F.col("id") == F.col("component_id")
    copies = found.where(~first).select("id").distinct()
    repeated = (found.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") > 1).select("id"))
    # Documents travel as one column, so that no name of theirs can clash.
    whole = docs.select(F.col(id_column).alias("id"), F.struct("*").alias("row"))
    if repeated.isEmpty():
        return whole.join(copies, "id", "left_anti").select("row.*")
    # An id with several rows does not tell which of them to keep; their fingerprints do.
    stay = found.where(first).groupBy("label", "id").agg(F.min("fingerprint").alias("fingerprint"))
    several = _with_fingerprints(
        whole.join(repeated, "id", "left_semi").select("id", F.col("row")[text_column]
                                                       .alias("text"), "row"), shingle_words)
    several = several.join(stay, ["id", "fingerprint"], "left_semi")
    return (whole.join(copies.union(repeated), "id", "left_anti").select("row")
            .union(several.dropDuplicates(["id", "fingerprint"]).select("row")).select("row.*"))

"""The best new products of every buyer by learned factors, found exactly.

Buyers and products are dealt into parts, and each pair of parts is searched by
itself, so no task holds all of either. Within a pair, products with similar factors
form blocks. As no factor is negative, a block's greatest factors bound the score of
all its products, and a block is skipped for buyers who have better ones already.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 256  # products, or buyers, that are compared together
PART_BUYERS = 200_000
PART_ITEMS = 200_000


def _alike(factors: np.ndarray) -> list[np.ndarray]:
    """Row numbers in blocks of similar factors, halved along the widest one."""
    left, blocks = [np.arange(len(factors))], []
    while left:
        rows = left.pop()
        if len(rows) <= BLOCK:
            blocks.append(rows)
            continue
        widest = np.ptp(factors[rows], axis=0).argmax()
        rows = rows[np.argsort(factors[rows, widest], kind="stable")]
        left += [rows[:len(rows) // 2], rows[len(rows) // 2:]]
    return blocks


def _lists(table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column in a row, and where each list begins."""
    lists = table.column(column).combine_chunks()
    return lists.flatten().to_numpy(), np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]


def best_new(buyers: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """The ``k`` items of the highest score for each buyer, without those in ``own``.

    Both tables have ``id`` and ``features``. Ties go to the smaller item id.
    """
    found = [pa.table({"buyer": pa.array([], pa.int32()), "item": pa.array([], pa.int32()),
                       "score": pa.array([], pa.float64())})]
    if not buyers.num_rows or not items.num_rows:
        return found[0]
    traits = _lists(items, "features")[0].reshape(items.num_rows, -1)
    blocks = _alike(traits)
    starts = np.r_[0, np.cumsum([len(rows) for rows in blocks])]
    order = np.concatenate(blocks)
    traits, names = traits[order], items.column("id").to_numpy()[order]
    peaks = np.maximum.reduceat(traits, starts[:-1])
    smallest = np.minimum.reduceat(names, starts[:-1])
    by_name = np.argsort(names)
    for rows in _alike(_lists(buyers, "features")[0].reshape(buyers.num_rows, -1)):
        group = buyers.take(rows)
        tastes = _lists(group, "features")[0].reshape(len(rows), -1)
        own, own_starts = _lists(group, "own")
        owner = np.repeat(np.arange(len(rows)), np.diff(own_starts))
        place = by_name[np.minimum(np.searchsorted(names, own, sorter=by_name), len(names) - 1)]
        here = np.flatnonzero(names[place] == own)
        here = here[np.argsort(place[here])]
        owner, place = owner[here], place[here]
        cuts = np.searchsorted(place, starts)
        bounds = tastes @ peaks.T * np.float32(1.0001)  # room for rounding
        best = np.full((len(rows), k), -1, np.float32)
        which = np.full((len(rows), k), np.iinfo(np.int32).max, np.int32)

        def improves(score: np.ndarray, who: np.ndarray | slice, block: int) -> np.ndarray:
            last = best[who, -1]
            return (score > last) | (score == last) & (smallest[block] < which[who, -1])

        for block in np.argsort(-bounds.sum(axis=0)):
            live = np.flatnonzero(improves(bounds[:, block], slice(None), block))
            if not len(live):
                continue
            span = slice(starts[block], starts[block + 1])
            scores = tastes[live] @ traits[span].T
            bought = slice(cuts[block], cuts[block + 1])
            at = np.minimum(np.searchsorted(live, owner[bought]), len(live) - 1)
            known = live[at] == owner[bought]
            scores[at[known], place[bought][known] - starts[block]] = -1
            hit = np.flatnonzero(improves(scores.max(axis=1), live, block))
            who = live[hit]
            both = np.hstack([best[who], scores[hit]])
            ids = np.hstack([which[who], np.tile(names[span], (len(who), 1))])
            top = np.lexsort((ids, -both))[:, :k]
            best[who] = np.take_along_axis(both, top, axis=1)
            which[who] = np.take_along_axis(ids, top, axis=1)
        row, column = np.nonzero(best >= 0)
        found.append(pa.table({"buyer": group.column("id").to_numpy()[row],
                               "item": which[row, column],
                               "score": best[row, column].astype(float)}))
    return pa.concat_tables(found)


def best_new_items(buyers: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``best_new`` for all buyers and items: ``buyer``, ``item`` and ``score``.

    Factors must not be negative. A buyer has up to ``k`` rows for every part of the items.
    """
    cores = buyers.sparkSession.sparkContext.defaultParallelism
    sides = max(2 * cores, -(-buyers.count() // PART_BUYERS))
    shelves = -(-items.count() // PART_ITEMS) or 1
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (sides, shelves)]
    left = buyers.select("id", "features", "own", (F.col("id") % sides).alias("side"),
                         every[1].alias("shelf"))
    right = items.select("id", "features", (F.col("id") % shelves).alias("shelf"),
                         every[0].alias("side"))
    return left.groupBy("side", "shelf").cogroup(right.groupBy("side", "shelf")).applyInArrow(
        lambda some, others: best_new(some, others, k), "buyer int, item int, score double")

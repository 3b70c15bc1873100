"""Nearest neighbours by learned partitions.

Fitting takes a bounded sample of the vectors. Its nearest-neighbour graph is
cut into partitions of equal size that separate few neighbours, and a small
network learns to tell from a vector in which partitions its neighbours lie.
Every row is filed under its most probable partition. A query is compared
with all rows of its several most probable partitions, by exact Euclidean
distance in double precision. How many partitions a query needs depends on how
clustered the vectors are; it is measured against brute force on held-out
vectors of the sample, to reach a wanted recall. A query goes on to further
partitions while those visited hold too few rows, so it always gets its ``k``
neighbours, or all rows there are.

Large partitions are split into cells of bounded size, and each cell returns
only its nearest rows per query, so neither a crowded partition nor a vector
that many rows share ends up in one task.

Nulls: a row takes no part if its id or vector is null, or if the vector is
all zero, has a null or non-finite component or another length than most.
Rows with equal ids count once, with their nearest vector. Ties go to the
smaller id. Without valid vectors the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctlens.session import checkpoint_root

CELL_ROWS = 20_000


@dataclass(frozen=True)
class Fit:
    """Bounds and sizes of the learned index."""

    sample: int = 8192  # vectors that the index is learned from
    neighbours: int = 10
    partitions: int = 16  # a power of two
    hidden: int = 128
    epochs: int = 60
    held_out: int = 512  # sample vectors kept back to choose the number of probes
    recall: float = 0.96  # wanted share of true neighbours in the probed partitions


@dataclass
class Router:
    """A network with one hidden layer that gives a vector's partition scores."""

    mean: np.ndarray
    scale: float
    layers: list[np.ndarray]

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        inner, inner_bias, outer, outer_bias = self.layers
        scaled = (vectors - self.mean) / self.scale
        return np.maximum(scaled @ inner + inner_bias, 0) @ outer + outer_bias


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The indexes of each vector's ``k`` nearest others."""
    squares = (vectors ** 2).sum(axis=1)
    found = []
    for start in range(0, len(vectors), 1024):
        part = vectors[start:start + 1024]
        away = squares - 2 * part @ vectors.T
        away[np.arange(len(part)), start + np.arange(len(part))] = np.inf
        found.append(np.argpartition(away, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_partitions(graph: np.ndarray, partitions: int) -> np.ndarray:
    """Halve the graph again and again where few edges cross; parts differ by one at most.

    Each half is a side of the median of the graph's slowest-mixing vector,
    found by repeatedly averaging over neighbours.
    """
    label = np.zeros(len(graph), np.int64)
    left = np.repeat(np.arange(len(graph)), graph.shape[1])
    right = graph.ravel()
    rng = np.random.default_rng(0)
    value = rng.standard_normal(len(graph))
    for _ in range(partitions.bit_length() - 1):
        same = label[left] == label[right]
        a, b = np.r_[left[same], right[same]], np.r_[right[same], left[same]]
        degree = np.bincount(a, minlength=len(graph)) + 1
        sizes = np.maximum(np.bincount(label), 1)
        value = rng.standard_normal(len(graph))
        for _ in range(100):
            value = (np.bincount(a, value[b], len(graph)) + value) / degree
            value -= (np.bincount(label, value) / sizes)[label]
            value /= np.sqrt(np.bincount(label, value ** 2) / sizes)[label] + 1e-12
        order = np.lexsort((value, label))
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        start = np.cumsum(np.bincount(label)) - np.bincount(label)
        label = 2 * label + (place - start[label] >= (np.bincount(label)[label] + 1) // 2)
    return label


def train_router(vectors: np.ndarray, graph: np.ndarray, label: np.ndarray,
                 fit: Fit) -> Router:
    """Learn the share of each vector's neighbours in every partition."""
    rng = np.random.default_rng(0)
    onehot = np.eye(fit.partitions, dtype=np.float32)[label]
    target = (onehot + onehot[graph].sum(axis=1)) / (graph.shape[1] + 1)
    mean = vectors.mean(axis=0)
    router = Router(mean, float((vectors - mean).std()) or 1.0, [
        (rng.standard_normal((vectors.shape[1], fit.hidden))
         / np.sqrt(vectors.shape[1])).astype(np.float32), np.zeros(fit.hidden, np.float32),
        np.zeros((fit.hidden, fit.partitions), np.float32),
        np.zeros(fit.partitions, np.float32)])
    inputs = ((vectors - router.mean) / router.scale).astype(np.float32)
    first = [np.zeros_like(layer) for layer in router.layers]
    second = [np.zeros_like(layer) for layer in router.layers]
    step = 0
    for _ in range(fit.epochs):
        order = rng.permutation(len(inputs))
        for start in range(0, len(order), 256):
            batch = inputs[order[start:start + 256]]
            inner, inner_bias, outer, outer_bias = router.layers
            hidden = np.maximum(batch @ inner + inner_bias, 0)
            scores = hidden @ outer + outer_bias
            found = np.exp(scores - scores.max(axis=1, keepdims=True))
            gap = (found / found.sum(axis=1, keepdims=True)
                   - target[order[start:start + 256]]) / len(batch)
            below = (gap @ outer.T) * (hidden > 0)
            step += 1
            for i, slope in enumerate([batch.T @ below, below.sum(axis=0),
                                       hidden.T @ gap, gap.sum(axis=0)]):
                first[i] += 0.1 * (slope - first[i])
                second[i] += 0.01 * (slope ** 2 - second[i])
                router.layers[i] = router.layers[i] - 0.002 * (first[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-8)
    return router


@dataclass
class Index:
    """How to file a vector, and how many partitions a query must visit."""

    router: Router
    probes: int

    def partitions(self, vectors: np.ndarray) -> np.ndarray:
        """Partitions of each vector, the most probable first."""
        return np.argsort(-self.router.scores(vectors), axis=1, kind="stable")


def learn_index(vectors: np.ndarray, fit: Fit = Fit()) -> Index:
    """Learn the partitions from a sample, and the probes that reach the wanted recall."""
    held_out = min(fit.held_out, len(vectors) // 4)
    known = vectors[held_out:]
    graph = neighbour_graph(known, min(fit.neighbours, len(known) - 1))
    router = train_router(known, graph, balanced_partitions(graph, fit.partitions), fit)
    index = Index(router, fit.partitions)
    if held_out:
        squares = (known ** 2).sum(axis=1)
        away = squares - 2 * vectors[:held_out] @ known.T
        near = np.argpartition(away, graph.shape[1] - 1, axis=1)[:, :graph.shape[1]]
        home = index.partitions(known)[:, 0]
        visits = index.partitions(vectors[:held_out]).argsort(axis=1)  # place of each partition
        needed = np.take_along_axis(visits, home[near], axis=1)
        reached = np.cumsum(np.bincount(needed.ravel(), minlength=fit.partitions)) / needed.size
        index.probes = int(np.searchsorted(reached, fit.recall - 1e-9)) + 1
    return index


def _valid_rows(ids: pa.Array, vectors: pa.Array, length: int | None
                ) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and values of the rows that take part; ``length`` None takes the usual one."""
    sizes = np.array([len(v) if v.is_valid else 0 for v in vectors], np.int64)
    if length is None:
        length = int(np.bincount(sizes).argmax()) if len(sizes) else 0
    rows = np.flatnonzero((sizes == length) & (sizes > 0)
                          & ids.is_valid().to_numpy(zero_copy_only=False))
    values = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
    values = values.astype(float).reshape(len(rows), length)
    good = np.isfinite(values).all(axis=1) & values.any(axis=1)
    return rows[good], values[good]


def _nearest(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
             k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` nearest other rows: query id, row id and exact distance."""
    squares = (rows ** 2).sum(axis=1)
    # Rows that repeat an id could take all the places of others.
    reach = k + len(ids) - len(np.unique(ids))
    out: list[list[np.ndarray]] = [[], [], []]
    for start in range(0, len(queries), 256):
        part = queries[start:start + 256]
        rough = squares + (part ** 2).sum(axis=1)[:, None] - 2 * part @ rows.T
        rough[query_ids[start:start + 256, None] == ids] = np.inf
        for query_id, query, away in zip(query_ids[start:], part, rough):
            # Rounding may misplace rows by little, so all near the k-th are measured exactly.
            limit = np.partition(away, reach - 1)[reach - 1] if reach <= len(away) else np.inf
            slack = 1e-9 * (squares.max() + (query ** 2).sum())
            close = np.flatnonzero((away <= limit + slack) & np.isfinite(away))
            exact = np.sqrt(((rows[close] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[close], exact))
            best = best[np.sort(np.unique(ids[close[best]], return_index=True)[1])][:k]
            out[0].append(np.full(len(best), query_id))
            out[1].append(ids[close[best]])
            out[2].append(exact[best])
    return tuple(np.concatenate(column) if column else np.empty(0) for column in out)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10,
                       id_column: str = "vec_id", vector_column: str = "embedding",
                       fit: Fit = Fit()) -> DataFrame:
    """The ``k`` nearest rows found for every row where ``is_query`` holds.

    Columns: ``query_id``, ``rank`` (from 1), the id and ``score``, the
    Euclidean distance. A query is no neighbour of its own.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"),
                          F.col(vector_column).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query"))
    sample = (rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull())
              .orderBy(F.xxhash64("id"), "id").limit(fit.sample).select("id", "vector").toArrow())
    _, known = _valid_rows(sample.column("id").combine_chunks(),
                           sample.column("vector").combine_chunks(), None)
    empty = f"query_id long, rank int, {id_column} long, score double"
    if len(known) < 2:
        return spark.createDataFrame([], empty)
    index = learn_index(known, fit)
    length, probes = known.shape[1], index.probes

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            valid, values = _valid_rows(batch.column("id"), batch.column("vector"), length)
            part = batch.take(pa.array(valid))
            yield pa.RecordBatch.from_pydict({
                "partition": index.partitions(values)[:, 0].astype(np.int32),
                "is_query": part.column("is_query"), "id": part.column("id"),
                "vector": part.column("vector")})

    home = rows.mapInArrow(
        file, "partition int, is_query boolean, id long, vector array<double>").checkpoint()
    # How many ids each partition adds, as one number per partition; an id counts once.
    held = np.zeros(fit.partitions, np.int64)
    for row in (home.groupBy("id").agg(F.min("partition").alias("partition"))
                .groupBy("partition").count().collect()):
        held[row["partition"]] = row["count"]

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, values = _valid_rows(batch.column("id"), batch.column("vector"), length)
            order = index.partitions(values)
            # A partition is visited if those before it are too few or hold too few others.
            before = np.cumsum(held[order], axis=1) - held[order]
            query, place = np.nonzero((np.arange(fit.partitions) < probes) | (before <= k))
            part = batch.take(pa.array(query))
            yield pa.RecordBatch.from_pydict({
                "partition": order[query, place].astype(np.int32),
                "asks": np.ones(len(query), bool),
                "id": part.column("id"), "vector": part.column("vector")})

    visits = home.where("is_query").select("id", "vector").mapInArrow(
        visit, "partition int, asks boolean, id long, vector array<double>").checkpoint()
    filed = home.select("partition", F.lit(False).alias("asks"), "id", "vector").union(visits)
    cells = F.ceil(F.col("size") / CELL_ROWS).cast("int")
    sizes = filed.groupBy("partition", "asks").agg(F.count(F.lit(1)).alias("size"))
    # At most one row per partition: small whatever the table's size.
    chunks = sizes.groupBy("partition").agg(
        F.max(F.when(~F.col("asks"), cells)).alias("row_chunks"),
        F.max(F.when(F.col("asks"), cells)).alias("query_chunks")).dropna()
    own = F.pmod(F.xxhash64("id"), F.when(F.col("asks"), F.col("query_chunks"))
                 .otherwise(F.col("row_chunks")))
    others = F.when(F.col("asks"), F.col("row_chunks")).otherwise(F.col("query_chunks"))
    placed = (filed.join(F.broadcast(chunks), "partition").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
              .withColumn("row_chunk", F.when(F.col("asks"), F.col("other"))
                          .otherwise(F.col("own")))
              .withColumn("query_chunk", F.when(F.col("asks"), F.col("own"))
                          .otherwise(F.col("other"))))

    def search(cell: pa.Table) -> pa.Table:
        asks = cell.column("asks").to_numpy()
        ids = cell.column("id").to_numpy()
        values = cell.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, length)
        # Repeated rows count once.
        filed_at = np.flatnonzero(~asks)
        keys = np.column_stack([ids[filed_at].view(float), values[filed_at]])
        filed_at = filed_at[np.unique(keys.view(f"V{keys.shape[1] * 8}").ravel(),
                                      return_index=True)[1]]
        found = _nearest(ids[filed_at], values[filed_at], ids[asks], values[asks], k)
        return pa.table({"query_id": pa.array(found[0], pa.int64()),
                         "id": pa.array(found[1], pa.int64()),
                         "score": pa.array(found[2], pa.float64())})

    found = (placed.groupBy("partition", "row_chunk", "query_chunk")
             .applyInArrow(search, "query_id long, id long, score double")
             .groupBy("query_id", "id").agg(F.min("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))

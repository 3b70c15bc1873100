"""Log-probabilities of texts from logistic mixing of context-bound bit predictors.

A text is a row of words and an end token. Words are coded byte by byte, each
with a closing space, and bytes bit by bit. For every bit several predictors
look up how often it was set after the last one, two, three, ... bytes of the
word. How much was seen after the longest contexts gates the weights that mix the
predictions in the logistic domain. The weights learn online from all words, and an
adaptive map then corrects each mixed probability towards the frequencies seen. The
bits of all words add up to the text's probability.

Texts repeat passages of each other, which a model of single words cannot see. So
words are also grouped into passages, cut after every word whose checksum is a
multiple of sixteen, wherever the passage stands. A passage counts as one sign of
the text: it is coded whole if it was seen in training, and else word by word.
Both ways add to its probability, in the shares that Witten and Bell proposed.

Every context is counted by itself over the words of all training texts. A step
leads from a beginning of a word to its next byte; words that begin alike share their
steps. Steps are dealt to parts by the three bytes before them, so a part holds all
that was seen after these and any longer context. What was seen after shorter ones is
little and known to every part. Each part fits weights to all its steps, and the
parts' weights are averaged by how much they saw.

When texts are scored the model stands still: equal texts get equal scores, in any
order and partitioning. A text that was learned from would find all its own passages,
so its own occurrences are left out of their counts; only passages that other texts
share with it count. Beside it stands the score of a plain word-frequency model with
add-one smoothing, from the same counts. Frequent words are kept in memory and only
the others are joined, so no frequent word crowds a task.

Nulls: a null text counts as empty and consists of the end token. Repeated rows
are learned from and scored once each. Without training texts all bits are
even, and the plain model knows no word.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctlens.llm.words import (RunHashes, WordTable, keep_one, mix_bits, offsets, text_slices,
                                utf8)
from acctlens.session import checkpoint_root

END = b""  # the end token: a word without bytes
PASSAGE_WORDS = 16  # in the mean
PASSAGE = " "  # before a passage's hash, which no word can begin with
ORDERS = (0, 1, 2, 3, 4, 6)  # bytes of context; a whole beginning of the word comes on top
SHORT = 2  # bytes of the contexts that every part knows
BLOCK = 1 << 14  # counts after short contexts that are summed up together
EVIDENCE = (1, 4, 16, 100, 1000, 20_000)  # bounds of a context's count, for the gate
GATES = (len(EVIDENCE) + 1) ** 2
MAP_STEPS = 33  # the adaptive map covers -8 to 8 in the logistic domain
FREQUENT_WORDS = 250_000  # kept in memory while scoring
TABLES_AT_ONCE = 16  # partial tables that are added up together
TABLE_WORDS = 250_000  # distinct words that a partial table should stand for
PART_WORDS = 100_000  # distinct words for each part of the steps
CHUNK_BYTES = 1 << 20  # of words whose steps are worked out side by side
STEPS_AT_ONCE = 100_000  # whose bits are predicted side by side
BITS = np.arange(256) >> np.arange(7, -1, -1)[:, None] & 1  # of every byte, highest first


@dataclass
class Mixer:
    """Mixing weights and the adaptive map, by gate."""

    weights: np.ndarray
    refined: np.ndarray


@dataclass
class LanguageModel:
    """What was learned: word counts and their totals, and the bit model for tasks.

    ``short`` holds the steps after short contexts and how often each was taken.
    """

    counts: DataFrame
    n_tokens: int
    n_words: int
    n_passages: int
    distinct_passages: int
    short: Broadcast
    mixer: Mixer


@dataclass
class Steps:
    """Distinct steps from a beginning of a word to its next byte.

    ``near`` holds the six bytes before the step, the nearest one highest, and lowest the
    next byte. ``whole`` is a hash of the whole beginning, and lowest the next byte.
    """

    near: np.ndarray
    whole: np.ndarray
    n: np.ndarray


def _one_each(values: np.ndarray, numbers: np.ndarray, size: int) -> np.ndarray:
    """A value for every number, where equal numbers have equal values or any will do."""
    found = np.empty(size, values.dtype)
    found[numbers] = values
    return found


def word_steps(words: list[bytes], n: np.ndarray) -> tuple[Steps, np.ndarray, np.ndarray]:
    """The steps of words that occur ``n`` times; each word's steps by number; where these begin."""
    text = np.frombuffer(b"".join(b" " + word + b" " for word in words), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    begin = np.repeat(np.cumsum(sizes) - sizes, sizes)
    coded = np.flatnonzero(np.arange(len(text)) > begin)
    hashes = RunHashes(text + np.uint64(1)).of(begin[coded], coded)
    whole, numbers = np.unique(hashes & ~np.uint64(255) | text[coded], return_inverse=True)
    coded = _one_each(coded, numbers, len(whole))
    depth = coded - begin[coded]
    near = text[coded]
    for back in range(1, max(ORDERS) + 1):
        before = np.where(depth >= back, text[coded - np.minimum(back, depth)], np.uint64(0))
        near |= before << np.uint64(56 - 8 * back)
    taken = np.bincount(numbers, np.repeat(n, sizes - 1), len(whole))
    return Steps(near, whole, taken), numbers, np.cumsum(sizes - 1) - (sizes - 1)


def within(near: np.ndarray, order: int) -> np.ndarray:
    """Steps with only the nearest ``order`` bytes of their context."""
    return near & np.uint64((1 << 56) - (1 << 56 - 8 * order) | 255)


def add_up(steps: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct steps in order, and how often each was taken."""
    distinct, numbers = np.unique(steps, return_inverse=True)
    return distinct, np.bincount(numbers, n, len(distinct))


def branches(steps: np.ndarray, known: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How often each step's context went on with the first 0, 1, ... 8 bits of its byte.

    ``known`` are all steps from these contexts in order, taken ``n`` times.
    """
    low, high = np.searchsorted(known, [steps.min() & ~np.uint64(255), steps.max()])
    high = np.searchsorted(known, known[high] | np.uint64(255), "right")
    known, upto = known[low:high], np.concatenate([[0], np.cumsum(n[low:high])])
    found = np.empty((9, len(known)))
    for bits in range(9):
        branch = known >> np.uint64(8 - bits)
        ends = np.r_[0, np.flatnonzero(branch[1:] != branch[:-1]) + 1, len(known)]
        found[bits] = np.repeat(np.diff(upto[ends]), np.diff(ends))
    return found[:, np.searchsorted(known, steps)]


def context_counts(steps: Steps, short: tuple[np.ndarray, np.ndarray]
                   ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Some steps at a time, by number, with their ``branches`` in each predictor's contexts.

    ``steps`` are distinct and all that share their three nearest bytes.
    """
    order = np.argsort(steps.near)
    near, known = steps.near[order], {}
    finer = near, steps.n[order]
    for size in reversed(ORDERS):
        if size == SHORT:  # others took these steps too
            finer = (np.concatenate([short[0], finer[0]]),
                     np.concatenate([short[1], np.zeros(len(finer[0]))]))
        finer = known[size] = add_up(within(finer[0], size), finer[1])
    # Cut between the longest contexts, so that each is seen whole.
    cuts = np.flatnonzero(near[1:] >> np.uint64(8) != near[:-1] >> np.uint64(8)) + 1
    cuts = np.r_[cuts, len(near)]
    ends = np.unique(cuts[np.searchsorted(cuts, np.r_[
        np.arange(STEPS_AT_ONCE, len(near), STEPS_AT_ONCE), len(near)])])
    for start, end in zip([0, *ends], ends):
        some = order[start:end]
        counts = np.empty((len(ORDERS) + 1, 9, len(some)))
        for i, size in enumerate(ORDERS):
            counts[i] = branches(within(near[start:end], size), *known[size])
        counts[-1] = branches(steps.whole[some], *add_up(steps.whole[some], steps.n[some]))
        found = [counts]  # given away, so that it can be freed before the next
        del counts
        yield some, found.pop()


def predictions(counts: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each predictor's belief in every bit, in the logistic domain, and the bits' gates.

    Gates follow what is known of the whole beginning and of the last four bytes.
    """
    beliefs = np.empty((len(counts), *bits.shape), np.float32)
    for belief, count in zip(beliefs, counts):  # one by one, to hold little at once
        np.log(((count[1:] + 0.3) / (count[:-1] - count[1:] + 0.3)).astype(np.float32), out=belief)
    beliefs *= 2 * bits.astype(np.float32) - 1
    whole, four = (np.searchsorted(EVIDENCE, counts[i, :-1], "right") for i in (-1, -3))
    return beliefs, whole * (len(EVIDENCE) + 1) + four


def _mix(inputs: np.ndarray, gate: np.ndarray, mixer: Mixer
         ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability that each bit is set; also the mixed value and its place in the map."""
    mixed = np.clip(np.einsum("kn,nk->n", inputs, mixer.weights[gate]), -7.99, 7.99)
    step = (mixed + 8) * ((MAP_STEPS - 1) / 16)
    low = step.astype(np.int64)
    part = step - low
    place = gate * MAP_STEPS + low
    refined = mixer.refined.take(place) * (1 - part) + mixer.refined.take(place + 1) * part
    plain = 1 / (1 + np.exp(-mixed))
    # Half-way keeps the map from overruling a sure prediction on thin evidence.
    return np.clip((plain + refined) / 2, 1e-5, 1 - 1e-5), plain, step


def step_scores(steps: Steps, short: tuple[np.ndarray, np.ndarray], mixer: Mixer) -> np.ndarray:
    """The log10 probability of each step's byte."""
    scores = np.empty(len(steps.near))
    for some, counts in context_counts(steps, short):
        bits = BITS[:, steps.near[some] & np.uint64(255)]
        beliefs, gate = predictions(counts, bits)
        del counts
        chance = _mix(beliefs.reshape(len(beliefs), -1), gate.ravel(), mixer)[0]
        scores[some] = np.log10(np.where(bits, chance.reshape(bits.shape),
                                         1 - chance.reshape(bits.shape))).sum(axis=0)
    return scores


def new_mixer() -> Mixer:
    even = 1 / (1 + np.exp(-np.linspace(-8, 8, MAP_STEPS)))
    return Mixer(np.full((GATES, len(ORDERS) + 1), 0.3, np.float32), np.tile(even, (GATES, 1)))


def fit_mixer(steps: Steps, short: tuple[np.ndarray, np.ndarray], rounds: int = 3) -> np.ndarray:
    """Fit weights and map online to all steps, each as important as its count.

    A step's own occurrence is left out of the counts while the weights learn from it.
    Returns sums that can be added to those of other parts, for ``joint_mixer``.
    """
    mixer = new_mixer()
    seen = np.full((GATES, MAP_STEPS), 20.0)
    hits = first = mixer.refined * seen
    squares = np.full(mixer.weights.shape, 1e-4)
    importance = np.minimum(steps.n / steps.n.mean(), 200)
    for some, counts in context_counts(steps, short):
        bits = BITS[:, steps.near[some] & np.uint64(255)]
        counts -= 1
        beliefs, gates = predictions(counts, bits)
        del counts
        order = np.random.default_rng(0).permutation(len(some))
        beliefs, gates, bits = beliefs[:, :, order], gates[:, order], bits[:, order]
        shares = importance[some[order]]
        for _ in range(rounds):
            for start in range(0, len(order), 2500):
                batch = slice(start, start + 2500)
                inputs = beliefs[:, :, batch].reshape(len(beliefs), -1)
                gate = gates[:, batch].ravel()
                _, plain, step = _mix(inputs, gate, mixer)
                share, bit = np.tile(shares[batch], 8), bits[:, batch].ravel()
                gap = (bit - plain) * share
                slope = np.stack([np.bincount(gate, gap * row, GATES) for row in inputs], axis=1)
                squares += slope ** 2
                mixer.weights += (0.1 * slope / np.sqrt(squares)).astype(np.float32)
                place = gate * MAP_STEPS + np.rint(step).astype(np.int64)
                seen = seen + np.bincount(place, share, seen.size).reshape(seen.shape)
                hits = hits + np.bincount(place, share * bit, seen.size).reshape(seen.shape)
                mixer.refined = hits / seen
    seen = seen - 20
    weight = seen.sum(axis=1, keepdims=True)
    return np.concatenate([(mixer.weights * weight).ravel(), weight.ravel(),
                           (hits - first).ravel(), seen.ravel()])


def joint_mixer(sums: np.ndarray) -> Mixer:
    """The mean of all parts' weights, and the map of all they saw."""
    mixer = new_mixer()
    weights, weight, hits, seen = np.split(sums, np.cumsum(
        [mixer.weights.size, GATES, mixer.refined.size]))
    known = weight > 0
    mixer.weights[known] = weights.reshape(GATES, -1)[known] / weight[known, None]
    mixer.refined = ((mixer.refined * 20 + hits.reshape(GATES, -1))
                     / (20 + seen.reshape(GATES, -1))).astype(np.float32)
    return mixer


def checksums(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.uint64, len(words))


def passages(sums: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Where the passages of consecutive texts begin, and their hashes as signs.

    ``sums`` are the checksums of the texts' words.
    """
    starts = np.union1d(np.flatnonzero(sums % PASSAGE_WORDS == 0) + 1, text_starts)
    starts = starts[starts < len(sums)]
    lengths = np.diff(np.r_[starts, len(sums)])
    place = np.arange(len(sums)) - np.repeat(starts, lengths)
    power = np.cumprod(np.full(lengths.max(initial=0) + 1, 0xD1342543DE82EF95, np.uint64))
    hashes = np.add.reduceat((sums + np.uint64(1)) * power[place], starts)
    return starts, [f"{PASSAGE}{value:x}" for value in hashes.tolist()]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a task's words and passages, written out whenever they grow large."""
    words: Counter[bytes] = Counter()
    signs: Counter[str] = Counter()
    for part in chain(text_slices(batches), [None]):
        if part is not None:
            texts = [[*text.lower().split(), END] for text in utf8(part.column("text"))]
            flat = list(chain.from_iterable(texts))
            words.update(flat)
            signs.update(passages(checksums(flat), offsets(map(len, texts))[:-1])[1])
        if len(words) + len(signs) > 500_000 or part is None:
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([pa.array(list(words), pa.binary()).cast(pa.string()),
                                   pa.array(list(signs), pa.string())]),
                 pa.array([*words.values(), *signs.values()], pa.int64())], ["word", "n"])
            words.clear()
            signs.clear()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words and their counts, about ``CHUNK_BYTES`` at a time."""
    held, size = [], 0
    for part in chain(text_slices(batches, "word", CHUNK_BYTES), [None]):
        if part is not None:
            held.append(part)
            size += part.nbytes
        if held and (part is None or size >= CHUNK_BYTES):
            yield (list(chain.from_iterable(utf8(one.column("word")) for one in held)),
                   np.concatenate([one.column("n").to_numpy() for one in held]))
            held, size = [], 0


def _partial_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a task's words took each step after a short context, in blocks.

    Untouched blocks are left out.
    """
    table = np.zeros(1 << 8 * (SHORT + 1))
    for words, n in _chunks(batches):
        steps = word_steps(words, n)[0]
        near, taken = add_up(within(steps.near, SHORT), steps.n)
        table[near >> np.uint64(48 - 8 * SHORT) & ~np.uint64(255) | near & np.uint64(255)] += taken
    for block in range(0, len(table), BLOCK):
        part = table[block:block + BLOCK]
        if part.any():
            yield pa.RecordBatch.from_pydict(
                {"block": [block], "task": [TaskContext.get().partitionId()],
                 "sums": [part.astype(np.float32).tobytes()]})


def _add_tables(table: pa.Table) -> pa.Table:
    sums = sum(np.frombuffer(part.as_py(), np.float32).astype(float)
               for part in table.column("sums"))
    return pa.table({"block": table.column("block")[:1], "task": table.column("task")[:1],
                     "sums": [sums.astype(np.float32).tobytes()]})


def _added_up(words: DataFrame) -> DataFrame:
    """The tables of all words, one row per block.

    Each task makes tables of its own. A few at a time are added up, then a few of the
    sums, and so on, so no task's input grows with the number of tasks.
    """
    schema = "block long, task long, sums binary"
    tables, left = words.mapInArrow(_partial_tables, schema), words.rdd.getNumPartitions()
    while left > 1:
        tables = (tables.withColumn("task", F.floor(F.col("task") / TABLES_AT_ONCE))
                  .groupBy("block", "task").applyInArrow(_add_tables, schema))
        left = -(-left // TABLES_AT_ONCE)
    return tables


STEP_SCHEMA = "part long, chunk long, near binary, whole binary, n binary"


def _parts(steps: Steps, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The steps' numbers ordered by part, and where each part begins."""
    part = (mix_bits(steps.near >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
    return np.argsort(part, kind="stable"), offsets(np.bincount(part, minlength=parts))


def _deal(words: DataFrame, parts: int, with_words: bool) -> DataFrame:
    """The words' steps by part, packed; ``with_words`` adds a row with the words of each chunk."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for names, n in _chunks(batches):
            steps = word_steps(names, n)[0]
            order, at = _parts(steps, parts)
            rows = [(part, chunk, *(column[order[at[part]:at[part + 1]]].tobytes()
                                    for column in (steps.near, steps.whole, steps.n)))
                    for part in np.flatnonzero(np.diff(at)).tolist()]
            if with_words:
                rows.append((-1 - chunk, chunk, b" ".join(names), b"", n.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column) for column in zip(*rows)],
                ["part", "chunk", "near", "whole", "n"])
            chunk += 1

    # Neighbours in the alphabet share most of their steps.
    return words.select("word", "n").orderBy("word").mapInArrow(deal, STEP_SCHEMA)


def _part_steps(table: pa.Table) -> tuple[Steps, np.ndarray]:
    """A part's distinct steps, and the number of each one that came in."""
    near, whole, n = (np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
                      for name, kind in [("near", np.uint64), ("whole", np.uint64), ("n", float)])
    distinct, numbers = np.unique(whole, return_inverse=True)
    return Steps(_one_each(near, numbers, len(distinct)), distinct,
                 np.bincount(numbers, n, len(distinct))), numbers


def _fitted(words: DataFrame, parts: int, short: Broadcast) -> Mixer:
    """The mixer that all steps of all words teach."""
    def fit(table: pa.Table) -> pa.Table:
        sums = fit_mixer(_part_steps(table)[0], short.value)
        return pa.table({"place": np.arange(len(sums)), "value": sums})

    sums = (_deal(words, parts, False).groupBy("part").applyInArrow(fit, "place long, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).toArrow())
    if not len(sums):
        return new_mixer()
    return joint_mixer(sums.sort_by("place").column("value").to_numpy())


def word_scores(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds to distinct words and their counts in training the log10 probability of each."""
    parts = -(-model.n_words // PART_WORDS) or 1
    short, mixer = model.short, model.mixer

    def score(table: pa.Table) -> pa.Table:
        if table.column("part")[0].as_py() < 0:
            return table.select(["part", "chunk", "near", "n"])
        steps, numbers = _part_steps(table)
        scores = step_scores(steps, short.value, mixer)[numbers]
        at = offsets(len(n) // 8 for n in table.column("n").to_pylist())
        return pa.table({"part": table.column("part"), "chunk": table.column("chunk"),
                         "near": pa.nulls(len(table), pa.binary()),
                         "n": [scores[i:j].tobytes() for i, j in zip(at, at[1:])]})

    def total(table: pa.Table) -> pa.Table:
        names, *found = table.sort_by("part").select(["near", "n"]).to_pylist()
        words, n = names["near"].split(b" "), np.frombuffer(names["n"], np.int64)
        steps, numbers, first = word_steps(words, n)
        scores = np.empty(len(steps.near))
        scores[_parts(steps, parts)[0]] = np.frombuffer(b"".join(row["n"] for row in found))
        return pa.table({"word": pa.array(words, pa.binary()).cast(pa.string()), "n": n,
                         "word_score": np.add.reduceat(scores[numbers], first)})

    return (_deal(words, parts, True)
            .groupBy("part").applyInArrow(score, "part long, chunk long, near binary, n binary")
            .groupBy("chunk").applyInArrow(total, "word string, n long, word_score double"))


def _is_passage() -> Column:
    return F.col("word").startswith(PASSAGE)


def learn(texts: DataFrame, text_column: str = "text") -> LanguageModel:
    """Count the words of all texts and fit the bit model to them."""
    spark = texts.sparkSession
    checkpoint_root(spark)
    counts = (texts.select(F.col(text_column).alias("text"))
              .mapInArrow(_count_words, "word string, n long").where("n > 0")
              .groupBy("word").agg(F.sum("n").alias("n")).checkpoint())
    totals = counts.groupBy().agg(*[
        F.coalesce(F.sum(F.when(kind, value)), F.lit(0)).alias(name)
        for name, kind, value in [("tokens", ~_is_passage(), F.col("n")),
                                  ("words", ~_is_passage(), F.lit(1)),
                                  ("passages", _is_passage(), F.col("n")),
                                  ("distinct_passages", _is_passage(), F.lit(1))]]).first()
    words = counts.where(~_is_passage())
    table = np.zeros(1 << 8 * (SHORT + 1), np.float32)
    # A partial table is large however few its words, so their number follows the vocabulary.
    joined = words.coalesce(-(-totals.words // TABLE_WORDS) or 1)
    for row in _added_up(joined).toLocalIterator():  # at most one row per block of the fixed table
        table[row.block:row.block + BLOCK] = np.frombuffer(row.sums, np.float32)
    taken = np.flatnonzero(table)
    steps = taken.astype(np.uint64)
    short = spark.sparkContext.broadcast((
        steps >> np.uint64(8) << np.uint64(56 - 8 * SHORT) | steps & np.uint64(255),
        table[taken].astype(float)))
    mixer = _fitted(words, -(-totals.words // PART_WORDS) or 1, short)
    return LanguageModel(counts, totals.tokens, totals.words, totals.passages,
                         totals.distinct_passages, short, mixer)


def _table(stored: bytes) -> WordTable:
    """In a task: each distinct word's score and count, whether it is frequent, and checksum."""
    frequent, scores, counts = pickle.loads(stored)

    def measure(words: list[bytes]) -> tuple[np.ndarray, ...]:
        # Words that are not frequent get the zeros at the end.
        at = np.array([frequent.get(word, -1) for word in words])
        return scores[at], counts[at], at >= 0, checksums(words)

    return WordTable(measure, limit=700_000)


def _vocabulary(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """All words of the model and of further texts, with counts in training and scores."""
    others = (texts.mapInArrow(_count_words, "word string, n long")
              .select("word", F.lit(0).cast("long").alias("n")))
    words = (model.counts.unionByName(others).where(~_is_passage())
             .groupBy("word").agg(F.sum("n").alias("n")))
    return word_scores(words, model).checkpoint()


def score_texts(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                text_column: str = "text", is_learned: Column | None = None) -> DataFrame:
    """Scores of every row's text; ``is_learned`` holds for those the model learned from.

    Columns: the id, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (the plain word model), ``score`` (the bit
    model), both log10 probabilities, and ``bits_per_byte`` of the latter.
    """
    learned = F.lit(False) if is_learned is None else F.coalesce(is_learned, F.lit(False))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       learned.alias("is_learned"))
    id_type = rows.schema["id"].dataType.simpleString()
    # Learned texts have no words that the model lacks.
    vocabulary = _vocabulary(rows.where(~F.col("is_learned")).select("text"), model)
    top = vocabulary.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    frequent = {word: i for i, word in enumerate(utf8(top.column("word").combine_chunks()))}
    stored = docs.sparkSession.sparkContext.broadcast(pickle.dumps((
        frequent, np.append(top.column("word_score").to_numpy(), 0.0),
        np.append(top.column("n").to_numpy(), 0))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = keep_one(("scores", stored.value), lambda: _table(stored.value))
        key = TaskContext.get().partitionId() << 40
        for part in text_slices(batches):
            texts = utf8(part.column("text"))
            words = [[*text.lower().split(), END] for text in texts]
            flat, at = list(chain.from_iterable(words)), offsets(map(len, words))
            numbers = table.numbers(flat)
            scores, counts, is_frequent, sums = (column[numbers] for column in table.columns)
            starts, signs = passages(sums, at[:-1])
            text_of = np.searchsorted(at, starts, "right") - 1
            within_text = Counter(zip(text_of.tolist(), signs))
            own = np.fromiter(map(within_text.__getitem__, zip(text_of.tolist(), signs)), np.int64,
                              len(signs))
            own *= part.column("is_learned").to_numpy(zero_copy_only=False)[text_of]
            first = np.searchsorted(starts, at[:-1])
            n_bytes = np.zeros(len(starts), np.int64)
            n_bytes[first] = list(map(len, texts))
            passage = np.arange(len(starts)) - first[text_of]
            yield pa.RecordBatch.from_pydict({
                "key": key + text_of, "passage": passage,
                "id": part.column("id").take(pa.array(text_of)),
                "word": pa.array(signs, pa.string()),
                "n_tokens": np.diff(np.r_[starts, len(flat)]),
                "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
                "logs": np.add.reduceat(np.log10(counts + 1.0), starts),
                "score": np.add.reduceat(scores, starts), "n_bytes": n_bytes, "own": own})
            # Rare words go on to be joined with their counts and scores, as passages do.
            rare = np.flatnonzero(~is_frequent)
            place = np.searchsorted(starts, rare, "right") - 1
            zero = np.zeros(len(rare), np.int64)
            yield pa.RecordBatch.from_pydict({
                "key": key + text_of[place], "passage": passage[place],
                "id": pa.nulls(len(rare), part.column("id").type),
                "word": pa.array([flat[i] for i in rare], pa.binary()).cast(pa.string()),
                "n_tokens": zero, "n_known": zero, "logs": zero.astype(float),
                "score": zero.astype(float), "n_bytes": zero, "own": zero})
            key += len(texts)

    found = rows.mapInArrow(score, f"key long, passage long, id {id_type}, word string,"
                                   " n_tokens long, n_known long, logs double, score double,"
                                   " n_bytes long, own long")
    known = vocabulary.unionByName(model.counts.where(_is_passage()), allowMissingColumns=True)
    # Shuffled by text as they are: few words of a passage meet before that.
    joined = found.join(known, "word", "left").select(
        "key", "passage", "id", "n_tokens", "n_known", "logs", "n_bytes",
        F.coalesce("word_score", "score").alias("score"),
        (F.col("n") - F.col("own")).alias("n")).repartition("key")
    is_word = F.col("n_tokens") == 0  # a rare one; passages have tokens
    by_passage = joined.groupBy("key", "passage").agg(
        F.max("id").alias("id"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + (is_word & (F.col("n") > 0)).cast("long")).alias("n_known"),
        F.sum(F.when(is_word, F.log10(F.col("n") + 1)).otherwise(F.col("logs"))).alias("logs"),
        F.sum("score").alias("score"),
        F.max(F.when(~is_word, F.col("n"))).alias("others"),  # occurrences in other texts
        F.sum("n_bytes").alias("n_bytes"))
    # log10 of seen / all + new / all * 10 ** score, where the power may be too small to hold.
    everything = float(model.n_passages + model.distinct_passages or 1)
    by_word = F.col("score") + F.log10(F.lit((model.distinct_passages or 1) / everything))
    whole = F.log10(F.when(F.col("others") > 0, F.col("others")) / everything)
    both = F.greatest(by_word, whole) + F.log10(1 + F.pow(F.lit(10.0), -F.abs(by_word - whole)))
    sums = by_passage.groupBy("key").agg(
        F.max("id").alias("id"), F.sum(F.coalesce(both, by_word)).alias("score"),
        *[F.sum(name).alias(name) for name in ("n_tokens", "n_known", "logs", "n_bytes")])
    size = F.log10(F.lit(float(model.n_tokens + model.n_words + 1)))
    return sums.select(
        F.col("id").alias(id_column), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * size).alias("base_score"), "score",
        (-F.col("score") / F.log10(F.lit(2.0)) / F.greatest("n_bytes", F.lit(1)))
        .alias("bits_per_byte"))

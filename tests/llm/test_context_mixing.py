"""Text scores: exact counts, a proper distribution and better held-out scores."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from acctlens.llm import context_mixing

SCHEMA = "doc_id long, text string, score string"


def made_texts(n, seed):
    """Texts of invented words, some with a passage that several texts share."""
    rng = random.Random(seed)
    parts = ["ba", "ko", "tir", "mu", "sha", "len", "or"]
    passage = " ".join(random.Random(7).choices([a + b for a in parts for b in parts], k=60))
    return [" ".join("".join(rng.choices(parts, k=rng.randrange(1, 4)))
                     for _ in range(rng.randrange(1, 80))) + f" {passage}" * (i % 4 == 0)
            for i in range(n)]


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


@pytest.mark.parametrize("frequent", [100_000, 3])
def test_counts_and_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(context_mixing, "FREQUENT_WORDS", frequent)
    train = [*made_texts(300, 1), "", None, "BAKO É Größe"]
    rows = [(i, text, "own") for i, text in enumerate([*made_texts(40, 2), None, "", "é Bako zz"])]
    rows += [rows[0], (None, "bako", None)]
    model = context_mixing.learn(spark.createDataFrame([(t,) for t in train], "text string"))
    got = context_mixing.score_texts(spark.createDataFrame(rows, SCHEMA), model).collect()
    counts = Counter(token for text in train for token in tokens(text))
    total = sum(counts.values())
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in rows)
    texts = {i: text for i, text, _ in rows}
    for row in got:
        own = tokens(texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(own), sum(counts[t] > 0 for t in own), total)
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
    assert sum(r.score for r in got) > sum(r.base_score for r in got)


def test_own_occurrences_are_left_out(spark):
    """Each of three copies knows its passage from the two others; a lone text from none."""
    words = [w for w in "bako tirmu shalen orko lenba".split() if zlib.crc32(w.encode()) % 16]
    copy, lone = words[0], words[1]
    docs = spark.createDataFrame([(1, copy, ""), (2, copy, ""), (3, copy, ""), (4, lone, "")], SCHEMA)
    model = context_mixing.learn(docs)
    apart, known = ({r.doc_id: 10 ** r.score for r in context_mixing.score_texts(
        docs, model, is_learned=is_learned).collect()} for is_learned in (F.col("doc_id") > 0, None))
    everything = model.n_passages + model.distinct_passages
    assert everything == 6
    for doc_id in docs.toPandas().doc_id:
        assert known[doc_id] - apart[doc_id] == pytest.approx(1 / everything)
    assert apart[1] > 2 / everything > 1 / everything > apart[4]


def test_tables_of_many_tasks_add_up(spark, monkeypatch):
    monkeypatch.setattr(context_mixing, "TABLES_AT_ONCE", 2)
    words = spark.createDataFrame([(w, 3) for w in "bako tirmu shalen orko lenba mu or".split()],
                                  "word string, n long")
    sums = [{row.block: np.frombuffer(row.sums, np.float32) for row in
             context_mixing._added_up(words.repartition(tasks)).collect()} for tasks in (1, 7)]
    assert sums[0].keys() == sums[1].keys()
    assert all((sums[0][block] == sums[1][block]).all() for block in sums[0])


def test_few_words_make_few_tables(spark, monkeypatch):
    """Words spread over many partitions do not each fill tables of their own."""
    added_up, tasks = context_mixing._added_up, []

    def counted(words):
        tasks.append(words.rdd.getNumPartitions())
        return added_up(words)

    monkeypatch.setattr(context_mixing, "_added_up", counted)
    monkeypatch.setattr(context_mixing, "TABLE_WORDS", 3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        context_mixing.learn(spark.createDataFrame([("bako tirmu shalen orko",)], "text string"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert tasks == [2]  # four words and the end token, three to a table


def part_of(counts):
    """All steps of counted words as one part, and the steps after short contexts."""
    steps, *places = context_mixing.word_steps([*counts], np.array([*counts.values()]))
    return steps, context_mixing.add_up(
        context_mixing.within(steps.near, context_mixing.SHORT), steps.n), places


def test_bits_form_a_distribution():
    """All one-byte continuations of a word together have probability one."""
    words = Counter(w.encode() for text in made_texts(50, 3) for w in text.split())
    steps, short, _ = part_of(words)
    mixer = context_mixing.joint_mixer(context_mixing.fit_mixer(steps, short))
    unseen = {b"ba" + bytes([value]): 0 for value in range(256)}
    steps, _, (numbers, first) = part_of({**unseen, **words})
    scores = context_mixing.step_scores(steps, short, mixer)[numbers]
    assert (10 ** scores[first[:256] + 2]).sum() == pytest.approx(1, abs=1e-5)


def test_every_context_is_counted_by_itself(monkeypatch):
    """However many contexts there are, none mixes with another."""
    monkeypatch.setattr(context_mixing, "STEPS_AT_ONCE", 5_000)
    rng = random.Random(5)
    words = Counter("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(1, 12))).encode()
                    for _ in range(20_000))
    seen = Counter()
    for word, n in words.items():
        padded = bytes(6) + b" " + word + b" "
        for i in range(7, len(padded)):
            contexts = [padded[i - k:i] for k in context_mixing.ORDERS] + [padded[6:i]]
            for predictor, context in enumerate(contexts):
                for bits in range(9):
                    seen[predictor, context, bits, padded[i] >> 8 - bits] += n
    steps, short, (numbers, first) = part_of(words)
    counts = np.empty((len(context_mixing.ORDERS) + 1, 9, len(steps.near)))
    for some, part in context_mixing.context_counts(steps, short):
        counts[:, :, some] = part
    for word, start in list(zip(words, first))[::40]:
        padded = bytes(6) + b" " + word + b" "
        for i in range(7, len(padded)):
            contexts = [padded[i - k:i] for k in context_mixing.ORDERS] + [padded[6:i]]
            assert counts[:, :, numbers[start + i - 7]].tolist() == [
                [seen[predictor, context, bits, padded[i] >> 8 - bits] for bits in range(9)]
                for predictor, context in enumerate(contexts)]


def test_weights_learn_from_all_words(spark, monkeypatch):
    """Every step of every word reaches the mixer, in however many parts they are."""
    monkeypatch.setattr(context_mixing, "PART_WORDS", 40)
    monkeypatch.setattr(context_mixing, "CHUNK_BYTES", 500)
    joint_mixer, learned = context_mixing.joint_mixer, []
    monkeypatch.setattr(context_mixing, "joint_mixer",
                        lambda sums: learned.append(sums) or joint_mixer(sums))
    monkeypatch.setattr(context_mixing, "fit_mixer", lambda steps, short: np.array(
        [steps.n.sum(), len(steps.n), *np.zeros(10_000)])[:joint_size()])
    texts = made_texts(200, 4)
    context_mixing.learn(spark.createDataFrame([(text,) for text in texts], "text string"))
    words = Counter(token or "" for text in texts for token in tokens(text))
    steps = {(word + " ")[:i + 1] for word in words for i in range(len(word) + 1)}
    assert learned[0][:2].tolist() == [sum(n * (len(w) + 1) for w, n in words.items()), len(steps)]


def joint_size():
    mixer = context_mixing.new_mixer()
    return mixer.weights.size + len(mixer.weights) + 2 * mixer.refined.size


def test_scores_do_not_depend_on_parts(spark, monkeypatch):
    """A word has one score, whichever chunk and part its steps fall into."""
    texts = spark.createDataFrame([(text,) for text in made_texts(200, 6)], "text string")
    model = context_mixing.learn(texts)
    words = model.counts.where("word not like ' %'")
    found = []
    for part_words, chunk_bytes, at_once in [(100_000, 1 << 20, 100_000), (40, 500, 50)]:
        monkeypatch.setattr(context_mixing, "PART_WORDS", part_words)
        monkeypatch.setattr(context_mixing, "CHUNK_BYTES", chunk_bytes)
        monkeypatch.setattr(context_mixing, "STEPS_AT_ONCE", at_once)
        found.append({r.word: (r.n, pytest.approx(r.word_score))
                      for r in context_mixing.word_scores(words, model).collect()})
    assert len(found[0]) == model.n_words and found[0] == {
        word: (n, score.expected) for word, (n, score) in found[1].items()}


def test_no_texts(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = context_mixing.learn(empty)
    assert context_mixing.score_texts(empty, model).count() == 0
    row = context_mixing.score_texts(spark.createDataFrame([(1, "a b", "")], SCHEMA), model).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.score < 0

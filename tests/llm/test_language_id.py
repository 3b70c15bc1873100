"""Language prediction: exact marginals, held-out accuracy and odd rows."""

import numpy as np
import pytest

from acctlens.llm import language_id

# Made-up words from syllables of two invented languages.
SYLLABLES = {"aa": ["ba", "ko", "ti", "mu", "ra"], "bb": ["schen", "pfl", "ung", "wek", "zor"]}


def made_text(rng, language, n_words):
    return " ".join("".join(rng.choice(SYLLABLES[language], rng.integers(2, 5)))
                    for _ in range(n_words))


@pytest.fixture(scope="module")
def model():
    rng = np.random.default_rng(0)
    rows = [(made_text(rng, language, 60).encode(), language)
            for language in SYLLABLES for _ in range(40)]
    return language_id.train(rows)


def test_marginals_match_plain_forward_backward():
    rng = np.random.default_rng(1)
    k, counts = 3, np.array([0, 5, 100, 1, 33, 32, 0])
    step = rng.random((k, k))
    step /= step.sum(axis=1, keepdims=True)
    emit = rng.random((counts.sum(), k))
    got, at = language_id.marginals(emit, counts, step), 0
    for n in counts:
        factors = emit[at:at + n]
        ahead, back = [np.full(k, 1 / k)], [np.ones(k)]
        for factor in factors:
            ahead.append(ahead[-1] @ step * factor)
        for factor in factors[::-1]:
            back.append(step @ (back[-1] * factor))
        both = np.array(ahead[1:]).reshape(-1, k) * np.array(back[:-1][::-1]).reshape(-1, k)
        np.testing.assert_allclose(got[at:at + n], both / both.sum(axis=1, keepdims=True))
        at += n


def test_switched_text_is_labelled_word_by_word(model):
    rng = np.random.default_rng(2)
    words = (made_text(rng, "aa", 20) + " " + made_text(rng, "bb", 20)).encode().split()
    scores = language_id._word_scores(words, model)
    found = language_id.marginals(np.exp(scores), np.array([40]), model.transitions)
    assert (found.argmax(axis=1) == np.repeat([0, 1], 20)).mean() > 0.95


def test_predictions(spark, model):
    rng = np.random.default_rng(3)
    texts = {i: (language, made_text(rng, language, 50))
             for i, language in enumerate(["aa", "bb"] * 20)}
    rows = [(i, text, "own") for i, (_, text) in texts.items()]
    odd = [(100, None, "own"), (101, "", "own"), (102, "12 % 3", "own"), (None, "bakoti", "own")]
    docs = spark.createDataFrame([*rows, rows[0], *odd], "doc_id long, text string, score string")
    got = language_id.predict(docs, model).collect()
    assert len(got) == docs.count()
    for row in got:
        assert 0 <= row.score <= 1
        if row.doc_id in texts:
            assert row.lang_pred == texts[row.doc_id][0]
        elif row.doc_id is not None:
            assert (row.lang_pred, row.score) == ("und", 0)
    kept = language_id.keep_identified(docs, model)
    assert kept.columns == docs.columns
    assert kept.count() == len(rows) + 2
    assert language_id.keep_identified(docs.limit(0), model).count() == 0


def test_text_in_many_languages_is_kept(spark):
    rng = np.random.default_rng(5)
    syllables = {**SYLLABLES, "cc": ["qui", "xel", "vy"], "dd": ["hoo", "daj", "nnif"]}

    def text(language, n_words):
        return " ".join("".join(rng.choice(syllables[language], 3)) for _ in range(n_words))

    model = language_id.train([(text(language, 60).encode(), language)
                               for language in syllables for _ in range(40)])
    mixed = " ".join(text(language, 30) for language in syllables)
    docs = spark.createDataFrame([(1, mixed)], "doc_id long, text string")
    assert language_id.predict(docs, model).first().score < 0.4
    assert language_id.keep_identified(docs, model).count() == 1


def test_learning_from_a_table(spark):
    rng = np.random.default_rng(4)
    rows = [(i, made_text(rng, language, 40), language)
            for i, language in enumerate(["aa", "bb"] * 30)]
    labelled = spark.createDataFrame([*rows, rows[0], (900, None, "aa"), (901, "x", None)],
                                     "doc_id long, text string, lang string")
    model = language_id.learn(labelled)
    assert model.languages == ["aa", "bb"]
    assert language_id.learn(labelled.limit(0)) is None
    assert {r.lang_pred for r in language_id.predict(labelled, None).collect()} == {"und"}
    assert language_id.keep_identified(labelled, None).count() == len(rows) + 3

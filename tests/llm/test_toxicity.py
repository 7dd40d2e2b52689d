"""Restoring hidden words and scoring texts, on made-up words and labels."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from eventlens.llm import toxicity

# Invented vocabulary: the labels follow from the second list.
PLAIN = ["table", "garden", "letter", "window", "morning", "bottle", "paper", "river", "basket", "little"]
RUDE = ["grumbok", "snivlet", "doltard"]


def made_up(seed, n, hide=lambda word, rng: word):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = rng.choices(PLAIN, k=rng.randint(5, 60))
        toxic = int(rng.random() < 0.3)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), hide(rng.choice(RUDE), rng))
        rows.append((i, " ".join(words), toxic))
    return rows


@pytest.fixture(scope="module")
def scorer(spark):
    rows = made_up(1, 400)
    docs = spark.createDataFrame([(i, text, "x") for i, text, _ in rows], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows] + [(1, 7), (2, None), (None, 1), (-5, 1)],
                                   "doc_id long, toxic int")
    return toxicity.train(docs, labels)


def test_the_best_reading_is_found(scorer):
    model = scorer.language.tolist()
    for span in ["gr0mb0k", "d0lt4rd", "snivleeeet", "g r u m b o k", "5n1vl3t", "a-b-c", "w111ndow", "1.1"]:
        def score(path):
            total, x, y = sum(cost for _, cost in path), 0, 0
            for letter in "".join(text for text, _ in path) + " ":
                z = toxicity._class(letter)
                total, x, y = total + model[x][y][z], y, z
            return total
        best = max(map(score, itertools.product(*toxicity.lattice(span))))
        found = toxicity.restore(span, model)
        assert any("".join(t for t, _ in path) == found and abs(score(path) - best) < 1e-9
                   for path in itertools.product(*toxicity.lattice(span)))


def test_hidden_words_come_back(scorer):
    model = scorer.language.tolist()
    for span, words in {"gr0mb0k": ["grombok"], "D0LT4RD!!": ["doltard"], "snivleeeet": ["snivlet"], "$n1vl3t": ["snivlet"],
                        "d o l t a r d": ["doltard"], "d.o.l.t.a.r.d": ["doltard"], "little": ["little"], "42": [],
                        "": [], "letter,": ["letter"]}.items():
        assert toxicity.restored_words(span, model) == words


def disguise(word, rng):
    how = rng.randrange(3)
    if how == 0:
        return word.translate(str.maketrans("oieats", "013475"))
    return " ".join(word) if how == 1 else word.replace(word[2], word[2] * 4, 1)


@pytest.mark.parametrize("hide", [lambda word, rng: word.upper() + "!!", disguise])
def test_unseen_texts_are_told_apart(scorer, hide):
    rows = made_up(2, 300, hide)
    scores = scorer.scores(pa.array([text for _, text, _ in rows]))
    assert np.mean((scores >= 0.5) == np.array([label for *_, label in rows])) > 0.97


def test_odd_texts_and_labels(spark, scorer):
    texts = [None, "", " \n", "a b", "\x1c \U0001f600", "grumbok " * 100_000, "0" * 5000 + "x", "x " * 3000]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts * 2)], "doc_id long, text string, toxicity string")
    rows = toxicity.scored(docs, scorer).orderBy("doc_id").collect()
    assert [r.toxicity for r in rows[:8]] == [r.toxicity for r in rows[8:]]
    assert all(0 <= r.toxicity <= 1 for r in rows) and rows[0].toxicity == rows[1].toxicity < 0.5 < rows[5].toxicity
    none = spark.createDataFrame([], "doc_id long, toxic int")
    blind = toxicity.train(docs, none)
    assert {r.toxicity for r in toxicity.scored(docs, blind).collect()} == {0.5}
    assert toxicity.scored(docs.limit(0), toxicity.train(docs.limit(0), none)).count() == 0

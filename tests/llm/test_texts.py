"""Line, passage and near-copy removal and quality rules against plain Python models."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from eventlens.llm import boosting, line_copies, near_copies, passages, quality
from eventlens.llm.components import components
from eventlens.llm.words import mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Invented rows: null and empty texts, repeated rows, a missing id, a text of white space only.
ODD = [(None, "only text without an id"), (1, None), (2, ""), (3, " \n\t\n"), (4, "a b"), (4, "a b"),
       (5, "é " * 3000), (6, "\x1c x\r\r\n")]


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def invented_texts(seed, n=120):
    rng = random.Random(seed)
    sources = [[rng.choice(["a", "b", "cé"]) for _ in range(300)] for _ in range(3)]
    rows = []
    for i in rng.sample(range(10_000), n):
        words = []
        for _ in range(rng.randint(0, 4)):
            source, at = rng.choice(sources), rng.randrange(280)
            words += source[at:at + rng.randint(1, 60)] + [str(rng.random())] * rng.choice([0, 1, 30])
        rows.append((i, rng.choice([" ", "\n"]).join(words)))
    return rows


def test_passages_match_the_definition(spark):
    rows = invented_texts(1) + [(-2, None), (-1, "")]
    first, words = {}, {}
    for doc, text in rows:
        words[doc] = WORD.findall(text or "")
        for i in range(len(words[doc]) - 19):
            key = tuple(words[doc][i:i + 20])
            first[key] = min(first.get(key, (10 ** 9, 0)), (doc, i))
    expected = set()
    for doc, own in words.items():
        gone = {k for i in range(len(own) - 19) if first[tuple(own[i:i + 20])] < (doc, i) for k in range(i, i + 20)}
        expected.add((doc, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    assert {tuple(r) for r in passages.without_passages(frame(spark, rows)).collect()} == expected


@pytest.mark.parametrize("run, width", [
    (passages.without_passages, 8), (near_copies.near_classes, 8), (line_copies.repeated_lines, 7)])
def test_odd_and_empty_tables(spark, run, width):
    docs = frame(spark, [(*r, "x", 1) for r in ODD], "doc_id long, text string, id string, start int")
    assert run(docs).count() == width
    assert run(docs.limit(0)).count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_distance_and_shared_keys():
    rng = random.Random(3)
    for _ in range(4000):
        a = bytes(rng.choices(b"abc", k=rng.randint(4, 20)))
        b = bytearray(a)
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(b))
            b[at:at + rng.randint(0, 1)] = bytes(rng.choices(b"abc", k=rng.randint(0, 1)))
        b, limit = bytes(b) or b"a", rng.randint(1, 2)
        close = distance(a, b) <= limit
        assert line_copies.within(a, b, limit) == line_copies.within(list(a), list(b), limit) == close
        if close:
            keys = line_copies.segment_keys(mix(np.frombuffer(a + b, np.uint8).astype(np.uint64)), np.array([0, len(a)]),
                                            np.array([len(a), len(a) + len(b)]), lambda n: np.full(len(n), limit),
                                            np.zeros(2, np.uint64))
            assert set(keys[0]) & set(keys[1]) - {0}


def test_near_lines_match_every_pair_compared(spark):
    # Invented lines of 1 to 60 words with changed, added and lost words, letters and digits.
    rng = random.Random(11)
    lines = []
    for _ in range(60):
        base = [rng.choice(["é", "w", "x"]) + "abcdefgh"[rng.randrange(8)] * rng.randint(1, 9) for _ in range(rng.choice([1, 3, 5, 6, 7, 12, 39, 41, 60]))]
        if len(base) < 6:
            base[0] = "語" * 12 + base[0]
        for _ in range(5):
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(words) + 1)
                words[at:at + rng.randint(0, 1)] = rng.choice([[], ["new"], [f"n{rng.randrange(3)}"], [" "]])
            lines.append((" ".join(words) + rng.choice(["", "", "s"])).strip() or "none")
    lines = [lines[i] for i in rng.sample(range(len(lines)), len(lines))]

    def close(a, b):
        one, two = a.split(), b.split()
        if re.sub("[^0-9]", "", a) != re.sub("[^0-9]", "", b):
            return False
        if max(len(one), len(two)) < 6:
            a, b = a.encode(), b.encode()
            return a == b or min(len(a), len(b)) >= 30 and distance(a, b) <= 1
        least = min(len(one), len(two))
        return a == b or least >= 6 and distance(one, two) <= (1 if least < 40 else 2)

    least = list(range(len(lines)))
    links = [(i, j) for i in range(len(lines)) for j in range(i) if close(lines[i], lines[j])]
    for _ in lines:
        for i, j in links:
            least[i] = least[j] = min(least[i], least[j])
    docs = frame(spark, list(enumerate(lines)))
    found = {r.id for r in line_copies.repeated_lines(docs).collect() if r.repeated}
    assert found == {i for i, first in enumerate(least) if first < i}
    assert len(found) > 80


def test_repeated_lines_and_whole_copies(spark):
    line = "This line stands in many documents, word for word"
    own = ["The first text has a line of its own, number %d" % i for i in (111, 222, 333, 444)]
    docs = frame(spark, [(1, f"{line}\n{own[0]}"), (2, f"{own[1]}\n{line}!\nshort"), (3, f"{own[2]}\n{own[3]}\n{line}"),
                         (4, f"{line}\n{own[0]}")])
    found = {r.id: r.repeated for r in line_copies.repeated_lines(docs).collect()}
    assert found == {1: [], 2: [1], 3: [2], 4: [0, 1]}
    kept = {r.doc_id: r.text for r in line_copies.without_repeated_lines(docs).collect()}
    assert kept == {1: f"{line}\n{own[0]}", 2: f"{own[1]}\nshort", 3: f"{own[2]}\n{own[3]}", 4: f"{line}\n{own[0]}"}


def test_only_copies_of_one_document_keep_repeated_lines(spark):
    rng = random.Random(4)
    lines = [" ".join(f"w{rng.randrange(9000)}" for _ in range(12)) for _ in range(12)]
    lines[2] = "The end."
    docs = frame(spark, [(i, "\n".join(lines[3 * i:3 * i + 3])) for i in range(3)] + [
        (3, "\n".join([lines[0], lines[3], lines[6], lines[9]])),  # from several documents
        (4, "\n".join([lines[10]] * 5)),                           # from itself
        (5, "\n".join([*lines[:3], lines[2]]))])                   # a copy of the first
    kept = {r.doc_id: r.text.split("\n") for r in line_copies.without_repeated_lines(docs).collect()}
    assert kept == {0: lines[:3], 1: lines[3:6], 2: lines[6:9], 3: [lines[9]], 4: [lines[10]], 5: lines[:3]}


def test_short_lines_repeat_equal_ones(spark):
    docs = frame(spark, [(1, "All rights reserved.\n\nOne"), (2, "Two\n\n \t\n \t\nAll rights reserved.\nAll rights reserved"), (3, "One")])
    found = {r.id: r.repeated for r in line_copies.repeated_lines(docs).collect()}
    assert found == {1: [], 2: [4], 3: [0]}


def test_components_of_a_chain(spark):
    links = frame(spark, [(i, i + 1) for i in range(20)] + [(31, 30), (30, 31), (40, 40)], "a long, b long")
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(21)}, 30: 30, 31: 30}


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(5)
    left = [[str(rng.randrange(900)) for _ in range(rng.choice([3, 40, 400]))] for _ in range(200)]
    right = [[w if rng.random() > 0.03 else "x" for w in words] for words in left]
    a, b = (pa.array([" ".join(w) for w in side]) for side in (left, right))

    def bag(words):
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))

    exact = [sum((bag(x) & bag(y)).values()) / sum((bag(x) | bag(y)).values()) for x, y in zip(left, right)]
    assert np.allclose(near_copies.similarities(a, b), exact)
    signed = [near_copies.signatures(*near_copies.phrases(side)[:2], 200) for side in (a, b)]
    assert abs((signed[0] == signed[1]).mean(axis=1) - exact).mean() < 0.06


def test_near_copies_keep_one_of_each_class(spark):
    rng = random.Random(7)
    base = [[f"w{rng.randrange(5000)}" for _ in range(200)] for _ in range(6)]
    rows = []
    for i, words in enumerate(base):
        for copy in range(8):
            changed = list(words)
            changed[rng.randrange(200)] = "changed"
            rows.append((i + 100 * copy, " ".join(changed)))
    docs = frame(spark, rows)
    assert {r.id: r.class_id for r in near_copies.near_classes(docs).collect()} == {d: d % 100 for d, _ in rows}
    assert sorted(r.doc_id for r in near_copies.without_near_copies(docs.union(docs)).collect()) == list(range(6))


def test_document_statistics():
    texts = [t for _, t in ODD] + ["a\n\na\r\na\r", "x y z x y z x y z x y z", "$5 #1"] + [t for _, t in invented_texts(2, 30)]
    for text, got in zip(texts, quality.text_statistics(pa.array(texts, pa.string()))):
        words = WORD.findall(text or "")
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        twice = {k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert list(got[:5]) == [len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
                                 len(lines) - len(set(lines)), len(twice)]


def test_trees_learn_and_stay_monotone():
    rng = np.random.default_rng(1)
    x = rng.uniform(size=(3000, 2))
    y = ((x[:, 0] < 0.6) & (rng.uniform(size=3000) > 0.05)).astype(float)
    forest = boosting.fit(x[:2000], y[:2000], [-1, 0])
    assert ((forest.score(x[2000:]) > 0) == y[2000:]).mean() > 0.9
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.3)], axis=1)
    assert (np.diff(forest.score(line)) <= 1e-9).all()


def test_quality_without_labels_uses_base_rules(spark):
    labels = frame(spark, [], "doc_id long, quality int")
    docs = frame(spark, ODD + [(9, "ten words that stand here for no purpose but length")])
    assert [r.doc_id for r in quality.good_documents(docs, labels).collect()] == [9]


def test_near_copies_find_every_link_of_a_loose_group(spark):
    # Variants of one text, some so far from it that only other variants are near them.
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(150):
        words = list(base)
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(120)] = rng.choice(["x", "y", f"z{rng.random()}"])
        texts.append(" ".join(words))
    a, b = np.triu_indices(len(texts), 1)
    alike = near_copies.similarities(pa.array([texts[i] for i in a]), pa.array([texts[i] for i in b])) >= 0.8
    least = list(range(len(texts)))
    for _ in texts:
        for i, j in zip(a[alike], b[alike]):
            least[i] = least[j] = min(least[i], least[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert len(set(least)) > 5
    assert {r.id: r.class_id for r in near_copies.near_classes(docs).collect()} == dict(enumerate(least))


def test_agreement_from_bit_planes(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 2 ** 32, (40, 64), dtype=np.uint32)
    y = np.where(rng.random((40, 64)) < 0.6, x, x + np.uint32(1))
    rows = [(p.tolist(), q.tolist()) for p, q in zip(near_copies.bit_planes(x), near_copies.bit_planes(y))]
    found = spark.createDataFrame(rows, "x array<bigint>, y array<bigint>").select(near_copies.agreeing("x", "y")).collect()
    assert [r[0] for r in found] == (x == y).sum(axis=1).tolist()

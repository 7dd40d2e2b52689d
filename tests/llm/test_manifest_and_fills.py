"""Merkle manifest and fill-in-middle texts against plain Python models."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from eventlens.llm import manifest, middle_fill

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, tree string, root int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha("".join(below[i:i + 3])) for i in range(0, len(below), 3)])
    return levels


def path_of(levels, i):
    path = []
    for level in levels[:-1]:
        run = i // 3 * 3
        path.append(("".join(level[run:i]), "".join(level[i + 1:run + 3])))
        i //= 3
    return path


def test_manifest_matches_plain_trees(spark):
    """Invented rows in groups of 1 to 300 leaves, among them null and empty groups and repeated ids."""
    rng = random.Random(5)
    groups = {None: 4, "": 1, "b": 300, "a": 81, "é": 82, "z": 3}
    rows = [(rng.randrange(10 ** 6), rng.choice([None, "", "x\ny", f"t{i}"]), None, group, i, "clash", 1)
            for group, n in groups.items() for i in range(n)]
    rows += [rows[7], rows[7]]
    docs = spark.createDataFrame(rows, DOCUMENT)
    leaf = manifest.document_leaf(F.col("text"))
    found = manifest.manifest(docs, "source", "doc_id", leaf, F.lit("x")).collect()

    def name(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    trees = {}
    for group in groups:
        own = [(r[0], sha("".join(name(v) for v in (r[0], r[3], r[2], r[4], r[1])))) for r in rows if r[3] == group]
        trees[group] = (sorted(own), levels_of([digest for _, digest in sorted(own)]))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    top = levels_of([trees[g][1][-1][0] for g in order])
    expected = sorted((key, str(group), digest, trees[group][1][-1][0], top[-1][0],
                       tuple(path_of(trees[group][1], i) + path_of(top, k)))
                      for k, group in enumerate(order) for i, (key, digest) in enumerate(trees[group][0]))
    assert sorted((r.key, str(r.group), r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in found) == expected
    for r in found[:50]:
        below = r.leaf
        for left, right in r.path:
            below = sha(left + below + right)
        assert below == r.root


def test_changed_text_breaks_its_proof_alone(spark, tmp_path):
    # Texts invented for the test. Ids whose checksum is even lose their line feeds.
    rows = [(i, text, "en", "s", 1) for i, text in enumerate([None, "", "one line", "two\nlines"] * 5)]
    spark.createDataFrame(rows, ", ".join(DOCUMENT.split(", ")[:5])).write.parquet(str(tmp_path / "documents.parquet"))
    import zlib
    for r in manifest.document_proofs(spark, str(tmp_path)).collect():
        changed = zlib.crc32(str(r.doc_id).encode()) % 2 == 0 and r.doc_id % 4 == 3
        assert r.verified != changed and (r.folded_root == r.root) == r.verified


def test_manifest_of_an_empty_table(spark):
    docs = spark.createDataFrame([], DOCUMENT)
    assert manifest.manifest(docs, "source", "doc_id", manifest.document_leaf(F.col("text")), F.lit("")).count() == 0


def expected_fill(doc_id, text):
    units = UNIT.findall(text or "")
    n, text = len(units), text or ""
    one, two, fills, order = (int(sha(f"42:{doc_id}")[8 * k:8 * k + 8], 16) for k in range(4))
    if not text or re.search("<[PSM]>", text) or fills % 100 >= 50:
        return (doc_id, n, "plain", None, None, text)
    a, b = sorted((one % (n + 1), two % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if order % 100 < 80:
        return (doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
    return (doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")


@pytest.mark.parametrize("piece_units", [2, 1 << 16])
def test_fills_match_the_definition_and_come_back(spark, piece_units):
    rng = random.Random(11)
    texts = ["".join(rng.choice(["a", "é", " ", "\n", "\x1c", "<", "P>", "<S", "\U0001f600", "\t "])
                     for _ in range(rng.randrange(60))) for _ in range(300)]
    rows = list(enumerate(texts + [None, "", " ", "a <M> b", "word " * 50_000]))
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows + rows[:3]], "doc_id long, text string, row string, at int")
    expected = sorted(expected_fill(*r) for r in rows + rows[:3])
    found = sorted(tuple(r) for r in middle_fill.round_trip(docs, piece_units=piece_units).collect())
    assert [(*e[:5], sha(e[5]), sha(rows[e[0]][1] or "")) for e in expected] == found
    assert {e[2] for e in expected} == {"plain", "psm", "spm"}
    if piece_units > 2:
        assert sorted(map(tuple, middle_fill.filled_texts(docs).collect())) == sorted((e[0], e[2], e[5]) for e in expected)
    for doc_id, _, form, _, _, output in expected:
        assert middle_fill.original_text(output, form) == (rows[doc_id][1] or "")


def test_fills_of_an_empty_table_and_a_missing_id(spark):
    docs = spark.createDataFrame([(None, "some text")], "doc_id long, text string")
    assert middle_fill.round_trip(docs).first().restored_sha256 == sha("some text")
    assert middle_fill.round_trip(docs.limit(0)).count() == 0

"""The Merkle manifest against a plain reading of its rules."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tunestar.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, leaf string, node string, tree int"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row, more=0):
    doc_id, source, lang, n_chars, text = row
    values = (doc_id, source, lang, None if n_chars is None else n_chars + more, text)
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root of a list of nodes, and for each node its siblings with their side."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            if at ^ 1 < len(nodes):
                paths[i].append((at & 1, nodes[at ^ 1]))
            else:
                paths[i].append(None)
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        places = [at // 2 for at in places]
    return nodes[0], paths


def fold(node, path):
    for step in path:
        node = digest(node if step is None else step[1] + node if step[0] else node + step[1])
    return node


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for lang in langs}
    subroots = {lang: climb([leaf(r) for r in trees[lang]]) for lang in langs}
    root, upper = climb([subroots[lang][0] for lang in langs])
    result = []
    for above, lang in zip(upper, langs):
        for row, path in zip(trees[lang], subroots[lang][1]):
            path = path + above
            changed = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0
            end = fold(leaf(row, int(changed)), path)
            result.append((row[0], leaf(row), subroots[lang][0], root, digest("".join(s[1] for s in path if s)), end, end == root))
    return sorted(result, key=repr)


@pytest.mark.parametrize("height", [2, 3, 12])
def test_manifest_equals_a_plain_tree(spark, height):
    # Made-up rows: a large, a small and a single group, rows without a language, repeated rows, nulls, clashing names.
    rows = [(i, "web", "en", i, f"text {i}") for i in range(77)] + [(i, None, "dé", None, None) for i in range(9)]
    rows += [(2**60 + 1, "a", None, 1, ""), (None, "a", None, 1, "x"), (5, "a", "zz", 3, "é:-"), (3, "web", "en", 3, "text 3"), (8, "b", "", 1, "y")]
    docs = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA).repartition(5)
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, 1).otherwise(0)
    found = manifest.manifest(docs, F.col("n_chars") + changed, height).drop("proof")
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows)
    assert not all(r[-1] for r in expected(rows))


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "b", None, None, None)], SCHEMA)
    row = manifest.manifest(docs).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == digest("")
    assert manifest.manifest(docs.where("false")).count() == 0

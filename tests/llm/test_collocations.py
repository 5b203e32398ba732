"""Collocations against plain counting of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tunestar.llm import collocations as C

SCHEMA = "doc_id bigint, text string, lang string, words int, phrase string, n int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def plain_counts(rows):
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower(text)):
            found = re.findall("[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    return counts


def plain_collocations(rows, least, top):
    result = []
    for lang, f in plain_counts(rows).items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        listed = []
        for p, a in frequent.items():
            longer = [c for q, c in frequent.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if any(100 * c >= 80 * a for c in longer):
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            listed.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(listed)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    vocabulary = ["New", "york", "CITY", "é", "ß'", "of", "the", "a", "b-c", "日本", "x", "İ"]
    made = []
    for i in range(400):
        text = "".join(pick.choice(vocabulary[:3 + i % 10]) + pick.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "new york city "]) for _ in range(pick.randint(0, 60)))
        made.append((i, text, pick.choice(["en", "en", "en", "de", None])))
    return made + [(900, None, "en"), (901, "", "fr"), (None, " ,,; \n", "fr"), (902, "a b", "und"), (902, "a b", "und")]


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, "p", 2) for r in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("least,top", [(5, 2000), (30, 7)])
def test_collocations_equal_plain_counting(spark, rows, least, top):
    found = C.collocations(frame(spark, rows), least, top)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, least, top)


def test_phrases_in_parts_of_a_long_text(rows):
    long = " ".join(t or "" for _, t, _ in rows)
    for limit in (1, 10, 97):
        parts = list(C.stretches(long, limit))
        assert sum(own for _, own in parts) == len(long) and max(map(len, (p for p, _ in parts))) < limit + 80
        words = C.Words([("en", *part) for part in parts])
        counts = np.zeros(len(words.tokens), bool)
        for first, end in zip(words.firsts, words.counted):
            counts[first:end] = True
        found = Counter()
        for size, at, _ in C.due_phrases(words.tokens, np.zeros(len(counts), np.uint64), np.full(1 << 17, 255, np.uint8), None, True):
            at = at[counts[at]]
            found.update(tuple(p.split(" ")) for p in words.phrases(at, size).to_pylist())
        assert found == plain_counts([(1, long, "en")])["en"]


def test_long_documents_are_counted_once(spark, rows):
    long = [(1, " ".join(t or "" for _, t, _ in rows) * 60, "en"), (2, "a b c", "en"), (3, "x" * 1_200_000 + " a b", "en")]
    assert len(long[0][1]) > 2 * C.GROUP_CHARS
    assert sorted(map(tuple, C.collocations(frame(spark, long)).collect())) == plain_collocations(long, 30, 2000)


def test_no_documents(spark, rows):
    assert C.collocations(frame(spark, rows).where("false")).count() == 0


def test_a_clash_of_hashes_loses_no_phrase():
    tokens, salts = np.append(C.codes(3), np.uint64(0)), np.zeros(4, np.uint64)
    now, old = np.full(1 << 17, 255, np.uint8), np.zeros(1 << 17, np.uint8)
    pairs = [keys for _, _, keys in C.due_phrases(tokens, salts, now, None, True)][1]
    for place in (pairs >> np.uint64(44)).tolist():   # set by other phrases, before the words of these were frequent
        old[place >> 3] |= 1 << (place & 7)
    assert [len(at) for _, at, _ in C.due_phrases(tokens, salts, now, old, False)] == [0, 2, 1, 0]

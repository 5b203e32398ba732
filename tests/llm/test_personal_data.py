"""The tagger for personal data of irregular form.  All names, addresses and numbers here are made up for the test."""

from itertools import product

import numpy as np
import pytest

from tunestar.llm import pii
from tunestar.llm.pii_tagger import KINDS, TAGS, Tagger, _allowed

FIRST = ["ada", "bo.lind", "carla_m", "dmitri", "eve-k", "femi", "gus.t", "hana"]
HOSTS = ["mail.example.com", "post.example.org", "example.net", "dept.example.edu"]


def card(i):
    """A number of 16 digits with a right checksum."""
    start = f"4{i * 7_654_321 % 10**14:014d}"
    return next(start + d for d in "0123456789" if pii.luhn(start + d))


def datum(kind, i):
    number = f"{i * 7919 % 10**10:010d}"
    digits = card(i)
    return [f"{FIRST[i % 8]}{i}@{HOSTS[i % 4]}", f"{i % 250}.{i * 7 % 250}.{i * 13 % 250}.{i * 29 % 250}",
            " ".join(digits[k:k + 4] for k in range(0, 16, 4)), f"+1 ({number[:3]}) {number[3:6]}-{number[6:]}"][kind]


@pytest.fixture(scope="module")
def tagger(spark):
    before = ["please write to", "the record shows", "we were given", "in the list stands"]
    rows = [(i, f"{before[i % 4]} {datum(i % 4, i + 1)} and then {i * 37} more items followed on page {i}") for i in range(1200)]
    return pii.fit_tagger(spark.createDataFrame(rows, "doc_id bigint, text string"))


class RunTagger:
    """Stands in for a tagger: every run of letters, digits and ``@`` is an address, as far as the window shows it."""

    def decode(self, windows):
        solid = (windows != ord(" ")) & (windows != 130)
        first = solid & ~np.pad(solid, ((0, 0), (1, 0)))[:, :-1]
        return np.where(first, 1, np.where(solid, 2, 0)).astype(np.int8)


def test_spans_of_any_length_are_joined_across_windows():
    for length, before in product((5, 47, 48, 49, 70, 95, 96, 97, 150, 400), (0, 1, 30, 47, 48, 90, 200)):
        half = length // 2 - 2
        address = "a" * max(half, 1) + "@" + "b" * max(length - half - 4, 1) + ".cd"
        text = "x " * (before // 2) + address + " end"
        start = text.index(address)
        assert (0, start, start + len(address)) in pii.tagged_spans(RunTagger(), ["", text, "none"])[1], (length, before)


def test_decoding_finds_the_best_allowed_path():
    tagger = Tagger.fresh(3)
    rng = np.random.default_rng(3)
    tagger.weights["moves"] = rng.normal(0, 1, (TAGS, TAGS)).astype(np.float32)
    windows = rng.integers(32, 127, (20, 4))
    scores, moves, start = tagger.emissions(windows.T), tagger.weights["moves"] + _allowed(), _allowed()[0]
    for row, tags in enumerate(tagger.decode(windows)):
        def total(path):
            return start[path[0]] + sum(scores[t, row, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:]))
        assert total(tags) == pytest.approx(max(map(total, product(range(TAGS), repeat=4))), abs=1e-3)


def test_trained_tagger_finds_irregular_forms_in_other_phrases(tagger):
    found, asked = [0] * len(KINDS), 60
    for i in range(5000, 5000 + asked):
        name, host = datum(0, i).split("@")
        number, digits = f"{i * 7919 % 10**10:010d}", card(i)
        forms = [f"{name} (at){host}", datum(1, i).replace(".", "[.]", 1).replace(".", " . ", 1) if i % 2 else datum(1, i).replace(".", "[.]"),
                 "/".join((digits[:4], digits[4:8], digits[8:12], digits[12:])), f"({number[:3]}){number[3:6]}-{number[6:]}"]
        for kind, form in enumerate(forms):
            text = f"{'some words ' * (i % 9)}you can use {form} from now on"
            start = text.index(form)
            _, added = pii.all_spans([text], tagger)[0]
            found[kind] += (kind, start, start + len(form)) in added
    assert min(found) >= 0.8 * asked, dict(zip(KINDS, found))


def test_trained_tagger_leaves_plain_text_alone(tagger):
    texts = [f"page {i} of {i * 3} was sold for {i}.50 in {1900 + i % 120}, item {i * 991}" for i in range(300)]
    assert sum(len(base) + len(added) for base, added in pii.all_spans(texts, tagger)) <= 3

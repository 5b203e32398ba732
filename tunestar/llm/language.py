"""Language identification for documents that may mix languages.

The script of a word (from Unicode ranges) decides which languages are possible.
Letter trigrams give every word a score per language.  The Viterbi algorithm
then labels the words of a text, with a penalty for each change of language, so
single odd words do not break a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.words import grouped

FEATURE_BITS = 16
SWITCH_PENALTY = 12.0
GROUP_SCORES = 16_000_000     # characters labelled together, times languages
SAMPLE_PER_LANGUAGE = 2_000   # labelled documents that the model is fitted on

#: First code points of the ranges of larger scripts; a range ends where the next one starts.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Indic"), (0x0E00, "Thai"), (0x0E80, "other"), (0x10A0, "Georgian"),
    (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"),
    (0x3040, "Japanese"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xD7B0, "other"), (0x20000, "Han"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
SCRIPT_IDS = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _lower(text: str) -> str:
    """The text in lower case; a character that would become several stays as it is."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c if len(c.lower()) > 1 else c.lower() for c in text)


def _features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Trigram feature of every letter, first letter of every word, words per text, and letter positions.

    Texts are joined with a line feed, and positions count from there.
    """
    joined = "\n".join(_lower(t or "") for t in texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    at = np.flatnonzero(letter)
    shown = np.where(letter, points, np.uint32(0))
    shown = np.concatenate(([np.uint32(0)], shown, [np.uint32(0)]))
    feature = (shown[at] * np.uint32(0x9E3779B1) + shown[at + 1] * np.uint32(0x85EBCA77)
               + shown[at + 2] * np.uint32(0xC2B2AE3D))
    feature = (feature ^ (feature >> np.uint32(15))) * np.uint32(0x27D4EB2F)
    words = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    ends = np.cumsum([len(t or "") + 1 for t in texts])
    per_text = np.diff(np.searchsorted(at[words], ends), prepend=0)
    return (feature >> np.uint32(32 - FEATURE_BITS)).astype(np.int64), words, per_text, at


def _scripts(texts: list[str | None], first_letters: np.ndarray) -> np.ndarray:
    joined = "\n".join(t or "" for t in texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)[first_letters]
    return SCRIPT_IDS[np.searchsorted(SCRIPT_STARTS, points, "right") - 1]


@dataclass
class LanguageModel:
    """``scores[feature, language]`` in nats and ``possible[script, language]``."""

    languages: list[str]
    scores: np.ndarray
    possible: np.ndarray

    def word_scores(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Score per word and language, words per text, letters per word, and each word's first position."""
        feature, words, per_text, at = _features(texts)
        if not len(words):
            return np.zeros((0, len(self.languages)), np.float32), per_text, words, words
        scores = np.add.reduceat(self.scores[feature], words, axis=0)
        possible = self.possible[_scripts(texts, at[words])]
        return np.where(possible, scores, np.float32(-1000.0)), per_text, np.diff(words, append=len(at)), at[words]

    def label_words(self, scores: np.ndarray, per_text: np.ndarray) -> np.ndarray:
        """The best language of every word, by the Viterbi algorithm over all texts side by side."""
        order = np.argsort(-per_text, kind="stable")
        first = (np.cumsum(per_text) - per_text)[order]
        lengths = per_text[order]
        labels = np.zeros(len(scores), np.int16)
        if not len(scores):
            return labels
        active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right")
        best = scores[first[:active[0]]].astype(np.float64)
        came_from = np.zeros(scores.shape, np.int16)
        own = np.arange(scores.shape[1], dtype=np.int16)
        last = np.zeros(len(order), np.int16)
        for step in range(1, lengths[0]):
            n = active[step]
            if n < len(best):
                last[n:len(best)] = best[n:].argmax(axis=1)
                best = best[:n]
            top = best.argmax(axis=1)
            switched = best[np.arange(n), top][:, None] - SWITCH_PENALTY
            stay = best >= switched
            rows = first[:n] + step
            came_from[rows] = np.where(stay, own, top[:, None])
            best = np.where(stay, best, switched) + scores[rows]
        last[:len(best)] = best.argmax(axis=1)
        for step in range(lengths[0] - 1, -1, -1):
            rows = first[:active[step]] + step
            labels[rows] = last[:active[step]]
            last[:active[step]] = came_from[rows, last[:active[step]]]
        return labels


def fit(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE, seed: int = 17) -> LanguageModel:
    """Fit a model on about ``sample_per_language`` documents of every ``lang``.

    The documents are chosen by a hash of their text, and equal ones count once.  Only counts of
    fixed size per language reach the driver.
    """
    rows = labelled.where("lang is not null and text is not null").select(
        F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    place = F.shiftrightunsigned(F.xxhash64("text", F.lit(seed)), 11) / F.lit(float(1 << 53))
    chosen = F.lit(False)
    for lang, n in sizes.items():
        chosen = chosen | ((F.col("lang") == lang) & (place * n < sample_per_language))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, part in frame.groupby("lang"):
                for texts in grouped(part["text"]):
                    feature, words, _, at = _features(texts)
                    found = np.concatenate((feature, _scripts(texts, at[words]) + (1 << FEATURE_BITS)))
                    places, n = np.unique(found, return_counts=True)
                    yield pd.DataFrame({"lang": lang, "place": places, "n": n})

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros((1 << FEATURE_BITS) + len(SCRIPT_NAMES), np.int64)
        total[part["place"]] = part["n"]
        return pd.DataFrame({"lang": part["lang"].iloc[:1], "counts": [total.tobytes()]})

    summed = rows.where(chosen).distinct().mapInPandas(count, "lang string, place int, n bigint").groupBy("lang", "place").agg(
        F.sum("n").alias("n"))
    packed = summed.groupBy("lang").applyInPandas(pack, "lang string, counts binary").collect()
    counts = {r["lang"]: np.frombuffer(bytes(r["counts"]), np.int64) for r in sorted(packed, key=lambda r: r["lang"])}
    if not counts:
        return LanguageModel([], np.zeros((1 << FEATURE_BITS, 0), np.float32), np.zeros((len(SCRIPT_NAMES), 0), bool))
    features, scripts = np.split(np.stack(list(counts.values()), axis=1), [1 << FEATURE_BITS])
    features = features + 0.5
    scores = np.log(features / features.sum(axis=0))
    possible = scripts >= np.maximum(1, 0.01 * scripts.sum(axis=0))
    possible |= ~possible.any(axis=1, keepdims=True)   # a script that no language uses excludes none
    return LanguageModel(list(counts), (scores - scores.mean(axis=1, keepdims=True)).astype(np.float32), possible)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label the languages of every text.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id``, ``lang_pred`` (the
    language with most letters), ``score`` (its share of the letters) and
    ``spans`` (``start``, ``end`` in characters and ``lang`` of each stretch in one
    language).  A null text, or one without a letter, is ``und`` with score 0
    and has no spans; so is every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        names = np.array([*model.languages, "und"], object)
        for frame in frames:
            at = 0
            for texts in grouped(frame["text"], GROUP_SCORES // max(len(model.languages), 4)):
                scores, per_text, letters, starts = model.word_scores(texts)
                if not model.languages:
                    scores, per_text, letters, starts = scores[:0], per_text * 0, letters[:0], starts[:0]
                labels = model.label_words(scores, per_text)
                text = np.repeat(np.arange(len(texts)), per_text)
                shares = np.zeros((len(texts), len(names)))
                np.add.at(shares, (text, labels), letters)
                total = shares.sum(axis=1)
                top = np.where(total > 0, shares.argmax(axis=1), len(names) - 1)
                new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
                final = np.append(new[1:], len(labels)) - 1
                offset = np.cumsum([0] + [len(t or "") + 1 for t in texts])
                spans: list[list[dict]] = [[] for _ in texts]
                for a, b in zip(new, final):
                    t = text[a]
                    spans[t].append({"start": int(starts[a] - offset[t]), "end": int(starts[b] + letters[b] - offset[t]),
                                     "lang": names[labels[a]]})
                yield pd.DataFrame({"doc_id": frame["doc_id"].iloc[at:at + len(texts)].astype("Int64").array,
                                    "lang_pred": names[top], "score": shares.max(axis=1) / np.maximum(total, 1),
                                    "spans": spans})
                at += len(texts)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        label, "doc_id bigint, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>")


def held_out(doc_id: Column) -> Column:
    """Every fifth document by checksum, kept away from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from a model fitted on the documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify(docs, fit(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score",
                        F.size("spans").alias("n_spans"))

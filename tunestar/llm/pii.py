"""Find and mask personal data: e-mail and IP addresses, card and phone numbers.

Exact patterns find the regular forms.  A character tagger, trained on spans
those patterns found and on rewritten copies of them, adds the irregular ones:
phone numbers without a country code, card numbers with unusual separators,
or addresses written with ``(at)``.  Every kind contains a digit or an ``@`` or
``(at)``, so the tagger reads overlapping windows around all of those; their
spans are reconciled over the whole text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import cycle, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tunestar.llm.pii_tagger import KINDS, PADDING, STRIDE, WINDOW, Tagger, symbols, train
from tunestar.session import checkpointed

SAMPLE_ROWS = 20_000       # documents searched for labelled spans
SAMPLE_WINDOWS = 300       # windows of each kind that the tagger is trained on

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
ADDRESS = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|\(at\)) ?[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MOST_LOCAL, MOST_DOMAIN = 64, 253   # characters that mail standards allow on either side of the @
SIGNS = re.compile(r"[0-9@]|\(at\)")

Span = tuple[int, int, int]   # kind, start, end


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Extends each ``@`` to both sides, so a long word without one costs nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            yield 0, start, done
        at = text.find("@", max(done, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """The spans of regular form, by kind and then by start."""
    if not SIGNS.search(text):
        return []
    found = list(_emails(text))
    found += [(1, *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split("."))]
    found += [(2, *m.span()) for m in CARD.finditer(text)
              if 13 <= len(d := digits_of(m.group())) <= 19 and luhn(d)]
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m.group())) <= 15]
    return found


def plausible(kind: int, text: str) -> bool:
    """Whether a tagged stretch can be what the tagger says."""
    digits = digits_of(text)
    if kind == 0:
        return bool(re.fullmatch(r"\S+ ?(@|\(at\)) ?\S+\.\w+", text))
    if kind == 1:
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    if kind == 2:
        return 13 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15 and bool(re.fullmatch(r"\+?[0-9(][0-9 ().\-/]+[0-9]", text)) and not text.isdigit()


def rewritten(kind: int, text: str, rng: np.random.Generator) -> str:
    """The datum in an irregular form; a phone number gets other digits, as those of one corpus are often alike."""
    digits = digits_of(text)
    if kind == 0:
        left, right = rng.choice(["", " "], 2)
        return text.replace("@", f"{left}{rng.choice(['(at)', '@'])}{right}")
    if kind == 1:
        return text.replace(".", str(rng.choice([" . ", "[.]"])))
    if kind == 2:
        return str(rng.choice([".", "/", " - "])).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    local = "".join(map(str, rng.integers(0, 10, 10)))
    first, second = rng.choice(["-", ".", "/", " "], 2)
    area = f"({local[:3]}){rng.choice(['', ' '])}" if rng.random() < 0.4 else local[:3] + first
    return f"{area}{local[3:6]}{second}{local[6:]}"


def _marked_windows(text: str) -> set[int]:
    """Starts of the overlapping windows around every sign of personal data."""
    near = {m.start() // STRIDE for m in SIGNS.finditer(text)}
    return {max(i - back, 0) * STRIDE for i in near for back in (0, 1)}


def _stitched(pieces: list[Span]) -> list[Span]:
    """``pieces``, and the unions of pieces of one kind that overlap, as those of neighbouring windows do."""
    joined: list[Span] = []
    for kind, start, end in sorted(pieces):
        if joined and joined[-1][0] == kind and start < joined[-1][2]:
            joined[-1] = (kind, joined[-1][1], max(end, joined[-1][2]))
        else:
            joined.append((kind, start, end))
    return list({*pieces, *joined})


def _whole(span: Span, text: str) -> Span:
    """The datum that the span cuts or passes by a few characters, as the tagger may; part of an address is an address."""
    kind, start, end = span
    for m in ADDRESS.finditer(text, max(0, start - MOST_LOCAL), end + MOST_DOMAIN):
        if m.end() > start and m.start() < end:
            return 0, *m.span()
    before, after = text[max(0, start - 4):start], text[end:end + 4]   # groups of digits are that long
    return kind, start - len(re.search(r"[+(]?[0-9]*$", before).group()), end + len(re.match("[0-9]*", after).group())


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Plausible spans that the tagger finds in each text.

    Windows overlap by half.  Where the end of a window cuts a span, the next window is read as well and the
    pieces are joined, so spans may have any length.  Of plausible spans that overlap, the longer one stays,
    then the earlier one.
    """
    codes = [np.append(symbols(t), np.full(WINDOW, PADDING)).astype(np.uint8) for t in texts]
    pieces: list[set[Span]] = [set() for _ in texts]
    wanted = {(i, start) for i, text in enumerate(texts) for start in _marked_windows(text)}
    read: set[tuple[int, int]] = set()
    while wanted:
        places = sorted(wanted)
        read |= wanted
        wanted = set()
        for at in range(0, len(places), 2048):
            part = places[at:at + 2048]
            tags = tagger.decode(np.stack([codes[i][start:start + WINDOW] for i, start in part]))
            for row, begin in zip(*(x.tolist() for x in np.nonzero(tags % 2 == 1))):
                after = np.flatnonzero(tags[row, begin + 1:] != tags[row, begin] + 1)
                end = begin + 1 + int(after[0]) if len(after) else WINDOW
                i, start = part[row]
                pieces[i].add((int(tags[row, begin]) // 2, start + begin, start + end))
                if begin == 0 and start:
                    wanted.add((i, start - STRIDE))
                if end == WINDOW and start + STRIDE < len(texts[i]):
                    wanted.add((i, start + STRIDE))
        wanted -= read
    found = [{s for piece in _stitched(list(p)) for s in (piece, _whole(piece, t)) if plausible(s[0], t[s[1]:s[2]])}
             for p, t in zip(pieces, texts)]
    return [_apart(sorted(s, key=lambda x: (x[1] - x[2], x[1]))) for s in found]


def _apart(spans: list[Span], taken: list[Span] = ()) -> list[Span]:
    """Those of ``spans``, in order, that overlap neither each other nor ``taken``."""
    places = sorted((s, e) for _, s, e in taken)
    kept = []
    for span in spans:
        if all(span[2] <= s or span[1] >= e for s, e in places):
            kept.append(span)
            places.append((span[1], span[2]))
    return kept


def _labelled(texts: DataFrame, kinds: list[int], seed: int) -> dict[int, list[Row]]:
    """At most ``SAMPLE_WINDOWS`` spans of each kind with the text around them; kind -1 is other text with digits."""

    def label(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                for kind, start, end in pattern_spans(text):
                    if kind in kinds and end - start < STRIDE:
                        rows.append((kind, text[max(0, start - STRIDE // 2):start], text[start:end], text[end:end + STRIDE]))
                for m in re.finditer(r"\S*[0-9]\S*", text) if -1 in kinds else ():
                    if len(m.group()) < STRIDE and not pattern_spans(text[max(0, m.start() - 20):m.end() + 20]):
                        rows.append((-1, text[max(0, m.start() - STRIDE // 2):m.start()], m.group(), text[m.end():m.end() + STRIDE]))
            yield pd.DataFrame(rows, columns=["kind", "before", "span", "after"])

    spans = checkpointed(texts.where(F.col("text").rlike("[0-9@]")).mapInPandas(
        label, "kind int, before string, span string, after string").distinct(), "labelled")
    order = F.xxhash64("before", "span", "after", F.lit(seed))
    return {k: spans.where(F.col("kind") == k).orderBy(order, "span").limit(SAMPLE_WINDOWS).collect() for k in kinds}


def fit_tagger(docs: DataFrame, seed: int = 17) -> Tagger | None:
    """Train a tagger on spans in ``docs``; None if they have no personal data.

    The spans come from about ``SAMPLE_ROWS`` documents, chosen by a hash of their text, and
    those of a kind that these lack from all documents.  Every kind, and other text with digits,
    gives ``SAMPLE_WINDOWS`` windows, so common kinds do not crowd out rare ones, whose spans are repeated.
    """
    rows = docs.where("text is not null").select(F.col("text").cast("string").alias("text"))
    share = F.shiftrightunsigned(F.xxhash64("text", F.lit(seed)), 11) / F.lit(float(1 << 53))
    total = docs.count()
    kinds = list(range(len(KINDS)))
    spans = _labelled(rows.where(share * max(1, total) < SAMPLE_ROWS), [-1, *kinds], seed)
    missing = [k for k in kinds if not spans[k]]
    if missing and total > SAMPLE_ROWS:
        spans |= _labelled(rows, missing, seed)
    if not any(spans[k] for k in kinds):
        return None
    sample = [r for found in spans.values() for r in islice(cycle(found), SAMPLE_WINDOWS)]
    rng = np.random.default_rng(seed)
    windows, tags = [], []
    for r in sample:
        for span in {r["span"]: 0, rewritten(r["kind"], r["span"], rng) if r["kind"] >= 0 else r["span"]: 0}:
            around = sample[rng.integers(len(sample))]   # the form of a span tells its kind, not the phrase around it
            before, after = around["before"], around["after"]
            text = (before + span + after)[:WINDOW]
            row = np.full(WINDOW, PADDING)
            row[:len(text)] = symbols(text)
            marks = np.zeros(WINDOW, np.int64)
            marked = [(r["kind"], len(before), len(before) + len(span))] if r["kind"] >= 0 else []
            for kind, start, end in [*_apart(pattern_spans(text), marked), *marked]:
                marks[start:end] = 2 + 2 * kind
                marks[start] = 1 + 2 * kind
            windows.append(row)
            tags.append(marks)
    return train(np.stack(windows), np.stack(tags), seed=seed)


def all_spans(texts: list[str], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of regular form, and the further ones that the tagger adds."""
    base = [pattern_spans(t) for t in texts]
    marked = [i for i, t in enumerate(texts) if tagger is not None and SIGNS.search(t)]
    added: list[list[Span]] = [[] for _ in texts]
    if marked:
        for i, spans in zip(marked, tagged_spans(tagger, [texts[i] for i in marked])):
            added[i] = _apart(spans, base[i])
    return list(zip(base, added))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in sorted(spans))


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """List the personal data in every text.

    ``docs`` has ``doc_id`` and ``text`` (null counts as empty).  Returns ``doc_id``, the
    numbers of spans of regular form ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``,
    ``base_sha256`` (a digest of those spans), ``spans`` (all spans as
    ``kind:start:end``, in characters) and ``n_added``, how many of them the tagger added.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = all_spans([t or "" for t in frame["text"]], shared.value)
            columns = {"doc_id": frame["doc_id"].astype("Int64")}
            for kind, name in enumerate(KINDS):
                columns[f"n_{name}"] = [sum(k == kind for k, _, _ in base) for base, _ in found]
            yield pd.DataFrame(columns | {
                "base_sha256": [hashlib.sha256(_written(base).encode()).hexdigest() for base, _ in found],
                "spans": [_written(base + added) for base, added in found],
                "n_added": [len(added) for _, added in found]})

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        find, "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, "
              "spans string, n_added bigint")


def mask_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, as ``<email>``; of overlapping spans the first counts."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf(StringType())
    def mask(texts: pd.Series) -> pd.Series:
        result = []
        for text, (base, added) in zip(texts, all_spans([t or "" for t in texts], shared.value)):
            kept, at = [], 0
            for kind, start, end in sorted(base + added, key=lambda s: (s[1], -s[2])):
                if end > at:
                    kept += [text[at:start], f"<{KINDS[kind]}>"] if start >= at else []
                    at = end
            result.append("".join([*kept, text[at:]]) if text else text)
        return pd.Series(result, dtype=object)

    return docs.withColumn("text", mask(F.col("text").cast("string")))


def find_personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with a tagger trained on a sample of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_personal_data(docs, fit_tagger(docs))

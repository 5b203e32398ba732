"""Exact token counts of documents of any length.

No token of the vocabulary runs from one word into the next, so a text can be
cut before any word.  Huge texts are cut into chunks: the stretch around each
chunk's end is encoded twice, as the end of one chunk and as the start of the
next, and the cut is made where both encodings start a token at the start of a
word.  If the overlap holds no such place, it is widened.  The words of a chunk
repeat a lot, so their counts are remembered.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_CHARS = 20_000
OVERLAP_CHARS = 200
KNOWN_WORDS = 1_000_000   # words remembered by one task
KNOWN_LENGTH = 40       # longer words are not remembered
SPACE = "▁"   # stands for a blank in pieces


def words_are_separate(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether a blank occurs only at the start of the vocabulary's pieces."""
    return not any(SPACE in model.id_to_piece(i).lstrip(SPACE) for i in range(model.get_piece_size()))


def _starts(model: sentencepiece.SentencePieceProcessor, text: str, begin: int, end: int) -> set[int]:
    """Where tokens of ``text[begin:end]`` start."""
    return {begin + at for at, _ in model.encode(text[begin:end], return_type="offset_mapping")["offsets"]}


def chunks(model: sentencepiece.SentencePieceProcessor, text: str, size: int = CHUNK_CHARS,
           overlap: int = OVERLAP_CHARS) -> Iterator[str]:
    """Cut ``text`` into parts of about ``size`` characters whose tokens add up to those of the text.

    The blank at a cut is left out, as the model puts one before every part.
    """
    start = 0
    for end in range(size, len(text) - 1, size):
        width = overlap
        while True:
            low, high = max(start, end - width), min(len(text), end + width)
            common = _starts(model, text, max(start, low - width), end) & _starts(model, text, low, high)
            places = [p for p in common if p > low and text[p] == " " and text[p - 1] not in (" ", SPACE)]
            if places or low == start:
                break
            width *= 2
        if places:
            cut = max(places)
            yield text[start:cut]
            start = cut + 1
    yield text[start:]


class TokenCounter:
    """Counts tokens and remembers the counts of short words."""

    def __init__(self, model_path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.separate = words_are_separate(self.model)
        self.known: dict[str, int] = {}

    def _count_part(self, text: str) -> int:
        words = text.split(" ")
        if not self.separate or "" in words or SPACE in text:   # runs of blanks can be one token
            return len(self.model.encode(text))
        known = self.known
        try:
            return sum(map(known.__getitem__, words))
        except KeyError:
            new = list({w for w in words if w not in known})
        if len(known) > KNOWN_WORDS:
            known.clear()
            new = list(set(words))
        known.update(zip(new, map(len, self.model.encode(new, num_threads=1))))
        total = sum(map(known.__getitem__, words))
        for word in new:
            if len(word) > KNOWN_LENGTH:
                del known[word]
        return total

    def count(self, text: str) -> int:
        """The number of tokens of the whole ``text``."""
        if len(text) <= CHUNK_CHARS or not self.separate:
            return self._count_part(text)
        return sum(map(self._count_part, chunks(self.model, text)))


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Add the token count of every text.

    ``docs`` has ``doc_id`` and ``text``; ``model_path`` names a sentencepiece
    model that every executor can read.  Returns ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` (without begin and end tokens) and ``over_limit`` (more than
    ``limit`` tokens), one row per row.  A null text counts as empty.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(model_path)
        for frame in frames:
            counts = [counter.count(t) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "n_bytes": frame["n_bytes"],
                                "n_tokens": counts, "over_limit": [n > limit for n in counts]})

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"),
                       F.octet_length(text).cast("bigint").alias("n_bytes")).mapInPandas(
        count, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")


def count_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents with the 32k piece model in ``$TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), model)

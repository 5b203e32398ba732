"""Rule-based text quality with verdicts per host.

Each document is measured with built-in functions only.  Hard rules reject a
document on its own.  Soft rules are weak evidence, weighed with the host: the
more often a host's documents fail, the less a document of it may exceed the soft
limits.  So clear junk goes everywhere, and a document just past a limit
only where failures are common.  Host rates are shrunk towards the corpus with a
beta prior fitted to all hosts, so a host with few documents is not judged by
chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.session import checkpointed

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 8
POSITION_BITS = 28   # a text has fewer words than this allows
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
HOST_LIMIT = 0.5   # share of failing documents from which a host gets no slack
MOST_SLACK = 2.0   # times the soft limits that a host without failures may reach


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` or its inner functions mention it."""
    return F.transform(F.array(value), use)[0]


def _covered(windows: Column) -> Column:
    """Words covered by windows whose hash occurs again; ``windows`` are sorted (hash, position) pairs."""
    repeated = F.filter(windows, lambda x, k: (x["h"] == F.get(windows, k - 1)["h"]) | (x["h"] == F.get(windows, k + 1)["h"]))
    return F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["i"])),
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last")),
        lambda acc: acc["n"])


def _repeat_candidates(hashes: Column) -> Column:
    """Positions of all hashes that occur again, and of a few others.

    Each hash gives its low bits to its position, so that sorting plain
    integers brings likely equals together.
    """
    low = (1 << POSITION_BITS) - 1
    packed = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("bigint"))))

    def equals(p: Column) -> Column:
        rest = F.greatest(F.size(p) - 1, F.lit(0))
        return F.zip_with(F.slice(p, 1, rest), F.slice(p, 2, rest), lambda x, y: F.when(
            F.shiftright(x.bitwiseXOR(y), POSITION_BITS) == 0, F.array(x.bitwiseAND(F.lit(low)), y.bitwiseAND(F.lit(low)))))

    pairs = F.filter(_bind(packed, equals), lambda x: x.isNotNull())
    return F.transform(F.array_distinct(F.flatten(pairs)), lambda i: i.cast("int"))


def _joined(hashes: Column, step: int) -> Column:
    """Hash every element with the one ``step`` places later."""

    def join(h: Column) -> Column:
        rest = F.greatest(F.size(h) - step, F.lit(0))
        return F.zip_with(F.slice(h, 1, rest), F.slice(h, step + 1, rest), lambda x, y: F.xxhash64(x, y))

    return _bind(hashes, join)


def _repeated_words(words: Column) -> Column:
    """Words inside 8-word windows that occur twice or more in the text.

    Word hashes are joined in pairs, fours and eights.  Window hashes that seem
    to occur again are sorted with their positions, so equal windows are
    neighbours, and the covered words are counted from the sorted positions.
    """
    windows = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        windows = _joined(windows, step)
    return _bind(windows, lambda w: _bind(F.sort_array(F.transform(_repeat_candidates(w), lambda i: F.struct(
        F.get(w, i).alias("h"), i.alias("i")))), _covered)).cast("bigint")


def measured(docs: DataFrame) -> DataFrame:
    """Add the rule measurements of ``text`` to every row.

    New columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (lines
    with a word), ``n_dup_lines`` (those equal to an earlier line) and
    ``n_repeat_words``.  A null text has no words.  Existing columns with
    these names are replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    rows = docs.drop(*names, "_words", "_lines").withColumns({
        "_words": F.filter(F.split(text, BLANKS), lambda w: w != ""),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    })
    return rows.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint"),
        "n_lines": F.size("_lines").cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "n_repeat_words": _repeated_words(F.col("_words")),
    }).drop("_words", "_lines")


def base_failed() -> Column:
    """Hard rules: too few words, or too many words in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)


def soft_failed(slack: Column | float = 1.0) -> Column:
    """Soft rules: many symbols, many repeated lines, or implausible word lengths; ``slack`` widens every limit."""
    mean_length = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    return ((F.col("n_symbols") * 10 > F.col("n_words") * slack) | (F.col("n_dup_lines") * 10 > F.col("n_lines") * 3 * slack)
            | (mean_length * slack < 2) | (mean_length > slack * 15))


def host_slack() -> Column:
    """How far a document may exceed the soft limits: less for each failure of its host, and nothing from HOST_LIMIT."""
    return F.greatest(F.lit(1.0), MOST_SLACK - F.col("host_rate") * ((MOST_SLACK - 1) / HOST_LIMIT))


def host_rates(rows: DataFrame, host: str) -> DataFrame:
    """``host``, ``host_rate``: each host's share of failing documents, shrunk with a beta prior.

    The prior's mean and weight come from the mean and variance of the rates
    of all hosts (method of moments, weighted by documents).  Counting is
    combined before the shuffle, so a host may hold any share of the rows.
    """
    counts = rows.groupBy(F.col(host).alias("_host")).agg(
        F.count(F.lit(1)).alias("n"), F.sum((base_failed() | soft_failed()).cast("bigint")).alias("bad"))
    counts = checkpointed(counts, "hosts")
    mean = F.sum("bad") / F.sum("n")
    spread = F.sum(F.col("bad") * F.col("bad") / F.col("n")) / F.sum("n") - mean * mean
    prior = counts.agg(mean.alias("m"), spread.alias("v")).select(
        "m", F.greatest(F.lit(1.0), F.coalesce(F.when(F.col("v") > 0, F.col("m") * (1 - F.col("m")) / F.col("v") - 1),
                                               F.lit(1000.0))).alias("weight")).first()
    m, weight = prior["m"] or 0.0, prior["weight"]
    return counts.select("_host", ((F.col("bad") + m * weight) / (F.col("n") + weight)).alias("host_rate"))


def with_verdicts(rows: DataFrame, host: str = "source") -> DataFrame:
    """Add ``base_failed``, ``host_rate`` and ``kept`` to measured rows.

    A document is kept if it breaks no hard rule and exceeds no soft limit by
    more than its host's slack.  Documents without a host are judged together as one
    host.  ``rows`` are read twice, so pass stored ones.
    """
    rates = checkpointed(host_rates(rows, host), "host-rates")
    joined = rows.drop("base_failed", "host_rate", "kept").join(
        rates, F.col(host).eqNullSafe(F.col("_host")), "left").drop("_host")
    return joined.withColumn("base_failed", base_failed()).withColumn(
        "kept", ~F.col("base_failed") & ~soft_failed(host_slack()))


def kept_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the rules reject; columns keep their values, whatever their names."""
    rows = measured(docs.select(F.struct(*docs.columns).alias("_doc"), "text", "source")).drop("text")
    return with_verdicts(checkpointed(rows, "measured")).where("kept").select("_doc.*")


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measurements and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    rows = with_verdicts(checkpointed(measured(docs).drop("text"), "measured"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", "kept", "host_rate")

"""Allow and block rules for pages, carried over to their aliases.

Pages that redirect to each other or name each other as canonical are the same
page under several addresses.  A page that no rule fits takes the decision of
its aliases; an allow rule on any of them outweighs every block rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators.components import connected_components
from tunestar.session import checkpointed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Host with path prefix, and whether it allows.  A longer rule outweighs a shorter one.
DEFAULT_RULES = [
    ("org/", True),
    ("example.org/es/", False),
    ("example.org/en/1", False),
    ("com/fr/", True),
    ("com/de/", False),
]


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """A 64-bit key of host, path and query: the scheme and the fragment do not make another page."""
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)
    return F.when(F.instr(url, "://") > 0, F.xxhash64(host_of(url), path_of(url), query))


def _attribute(tag: Column, name: str) -> Column:
    return F.trim(F.regexp_extract(tag, rf"(?i)\b{name}\s*=\s*[\"']?([^\"'>]*)", 1))


def link_targets(pages: DataFrame) -> DataFrame:
    """``url``, ``target`` for each page's canonical link and meta refresh, with relative targets resolved."""
    tags = pages.where("url is not null").select(
        "url", F.explode(F.regexp_extract_all("html", F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), 0)).alias("tag"))
    canonical = F.when(F.lower(_attribute(F.col("tag"), "rel")) == "canonical", _attribute(F.col("tag"), "href"))
    refresh = F.when(F.lower(_attribute(F.col("tag"), "http-equiv")) == "refresh",
                     F.trim(F.regexp_extract("tag", r"(?i)\burl\s*=\s*[\"']?([^\"'>\s]+)", 1)))
    found = tags.select("url", F.coalesce(canonical, refresh).alias("to")).where("to <> ''")
    site = F.regexp_extract("url", r"^.*?://[^/?#]*", 0)
    folder = F.regexp_replace(path_of(F.col("url")), r"[^/]*$", "")
    return found.select("url", F.when(F.instr("to", "://") > 0, F.col("to"))
                        .when(F.col("to").startswith("//"), F.concat(F.lit("http:"), "to"))
                        .when(F.col("to").startswith("/"), F.concat(site, "to"))
                        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), "to")).alias("target"))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``host``, ``path``, ``rule``, ``allow``: the longest rule that fits each distinct host and path of ``urls``.

    Every host is looked up under its own name and those of its parent
    domains, so the work does not grow with the number of rules.
    """
    named = rules.select(F.col("rule"), F.col("allow"), F.regexp_extract("rule", r"^[^/]*", 0).alias("domain"),
                         F.regexp_extract("rule", r"/.*$", 0).alias("prefix"))
    labels = F.split("host", r"\.")
    parents = urls.select("host", "path").where("host <> ''").distinct().select(
        "host", "path", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
            F.slice(labels, i, F.size(labels)), "."))).alias("domain"))
    fits = parents.join(named, "domain").where(F.col("path").startswith(F.col("prefix")))
    return fits.groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("n"), "allow", "rule")).alias("r")).select(
        "host", "path", "r.rule", "r.allow")


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Judge every page by its own rule or, without one, by its aliases.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``rules`` has ``rule``
    (host and path prefix, as ``example.org/en/``) and ``allow``; of equal rules
    the allowing one counts.  ``redirects`` (``url``, ``target``) adds known
    redirects to the links found in the pages.  Returns ``page_id``, ``host``,
    ``path``, ``rule`` and ``verdict``, one row per row of ``pages``.  A page
    without a usable address has an empty host and is allowed.
    """
    rows = checkpointed(pages.select("page_id", F.col("url").cast("string").alias("url")).select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        address_of(F.col("url")).alias("address")), "addresses")
    links = link_targets(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    links = checkpointed(links, "targets")
    links = checkpointed(links.select(
        address_of(F.col("url")).alias("src"), address_of(F.col("target")).alias("dst"),
        host_of(F.col("target")).alias("host"), path_of(F.col("target")).alias("path")).where("src <> dst"), "links")
    fitting = checkpointed(fitting_rules(rows.select("host", "path").union(links.select("host", "path")), rules), "rules")

    aliases = connected_components(links.select("src", "dst"))
    known = rows.select("address", "host", "path").union(links.select("dst", "host", "path"))
    decided = (known.join(aliases, F.col("address") == F.col("node")).join(fitting, ["host", "path"])
               .groupBy("component").agg(F.max("allow").alias("alias_allow")))
    by_alias = aliases.join(decided, "component").select("node", "alias_allow")
    allowed = F.coalesce("allow", "alias_allow", F.lit(True))
    return (
        rows.join(fitting, ["host", "path"], "left").join(by_alias, F.col("address") == F.col("node"), "left")
        .select("page_id", "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict"))
    )


def judge_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page under the default rules."""
    rules = spark.createDataFrame(DEFAULT_RULES, "rule string, allow boolean")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)

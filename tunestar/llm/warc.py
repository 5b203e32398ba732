"""A content-addressed web archive.

The archive is a folder with two tables.  ``payloads`` holds every distinct
payload once, under its SHA-256 digest.  ``records`` holds the exact WARC header
of every capture and the digest of its payload.  Joining both gives back each
WARC record byte by byte, and the pages it was made from.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.session import checkpointed, scratch_path

HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base32, as WARC headers carry it."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(archive: str, uid: Column) -> Column:
    """An id that no other record has, in this archive or another."""
    h = F.md5(F.concat(F.lit(archive), uid.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[F.substring(h, a, n) for a, n in (
        (1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) under ``path``.

    Of the captures with equal payloads of at least ``min_revisit_bytes`` bytes,
    the one with the smallest ``page_id`` (null counts as largest; one of equal
    rows) is a response and the others are revisits that refer to it.  A null
    html is an empty payload.  Line breaks in a url are percent-encoded in the header.
    """
    archive = uuid4().hex
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    captures = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                            payload.alias("payload"))
    addressed = captures.withColumn("digest", F.sha2("payload", 256))
    addressed.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{path}/payloads")

    rows = checkpointed(addressed.select(
        F.monotonically_increasing_id().alias("uid"), "page_id", "url", "digest",
        F.octet_length("payload").cast("bigint").alias("size"), sha1_base32(F.col("payload")).alias("sha1")), "captures")
    first = rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(
        F.min(F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "uid")).alias("first"))
    judged = rows.join(first, "digest", "left").withColumn("revisit", F.coalesce(F.col("uid") != F.col("first.uid"), F.lit(False)))
    block = F.when(F.col("revisit"), len(HTTP_HEADER)).otherwise(len(HTTP_HEADER) + F.col("size"))
    safe_url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    refers = F.when(F.col("revisit"), F.col("first.page_id"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        _header("WARC-Record-ID", _record_id(archive, F.col("uid"))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", safe_url),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        _header("WARC-Profile", F.when(F.col("revisit"), REVISIT_PROFILE)),
        _header("WARC-Refers-To", F.when(F.col("revisit"), _record_id(archive, F.col("first.uid")))),
        _header("Page-ID", F.col("page_id").cast("string")),
        _header("Refers-To-Page-ID", refers.cast("string")),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", block.cast("string")),
        F.lit("\r\n" + HTTP_HEADER))
    judged.select(header.alias("header"), "url", "digest").write.parquet(f"{path}/records")


def _field(name: str) -> Column:
    return F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)", 1), F.lit(""))


def verified_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The stored payloads; reading one whose bytes do not match its digest fails."""
    stored = spark.read.parquet(f"{path}/payloads")
    broken = F.raise_error(F.concat(F.lit("payload does not match its digest "), "digest")).cast("binary")
    return stored.select("digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(broken)
                         .alias("payload"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """What the archive says of every capture: ids, type, and size and digest of the payload it stands for."""
    payloads = verified_payloads(spark, path).select(
        "digest", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"))
    return spark.read.parquet(f"{path}/records").join(payloads, "digest").select(
        _field("Page-ID").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest",
        _field("WARC-Type").alias("record_type"), _field("Refers-To-Page-ID").cast("bigint").alias("refers_to"), "url")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The archived pages: ``page_id``, ``url``, ``html`` and the whole WARC ``record``."""
    whole = spark.read.parquet(f"{path}/records").join(verified_payloads(spark, path), "digest")
    html = F.decode("payload", "UTF-8")
    body = F.when(_field("WARC-Type") == "response", html).otherwise(F.lit(""))
    return whole.select(_field("Page-ID").cast("bigint").alias("page_id"), "url", html.alias("html"),
                        F.concat("header", body).alias("record"))


def export_warc(spark: SparkSession, path: str, target: str) -> None:
    """Write the archive as ``.warc`` text files of whole records, for other tools."""
    read_pages(spark, path).select("record").write.option("lineSep", "\r\n\r\n").text(target)


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and list its records."""
    path = scratch_path(spark, "archive")
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_records(spark, path).drop("url")

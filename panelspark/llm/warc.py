"""Web archive that stores every payload once, under its digest, apart from the exact headers of the records.

An archive is a folder with two tables: ``payloads`` holds each different payload once, ``records`` the header
texts of every capture.  Reading joins them, so the original records come back whole, revisits included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_HEX = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END_OF_RECORD = "\r\n\r\n"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column as web archives write it: 32 base32 digits."""
    digest = F.sha1(payload)
    eighths = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*eighths), _HEX, _BASE32)


def _line(name: str, value: Column) -> Column:
    """A header line; nothing where the value is null.  Line breaks in a value would end it, so they are percent-encoded."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def write_archive(captures: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                  least_bytes: int = 0, captured: str = "1970-01-01T00:00:00Z", record_uri: str = "urn:page:") -> None:
    """Write one record for every row of ``captures`` into a new archive at ``folder``.

    Of the rows with equal payloads of ``least_bytes`` or more, the one with the smallest key becomes a response and
    the others revisits that refer to it; rows with smaller payloads are all responses.  Payloads are equal if their SHA-256
    digests are; the job fails if two payloads under one digest differ in length or in a second checksum.

    A null payload is an empty one.  A null address leaves its header line out.  Rows without a key get a record
    without a number, a revisit if any row with a key has their payload.  Of repeated rows all are responses if one is.  Other columns
    are not archived.  An empty table gives an empty archive.
    """
    rows = captures.select(F.col(key).cast("long").alias("key"), F.col(url).cast("string").alias("url"),
                           F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("sha256", F.sha2("payload", 256))
    check = F.struct(F.octet_length("payload").alias("bytes"), F.crc32("payload").alias("crc"))
    stored = rows.groupBy("sha256").agg(
        F.first("payload").alias("payload"), F.min("key").alias("first_key"), F.min(check).alias("check"), F.max(check).alias("other"))
    stored = stored.select(
        "sha256", F.when(F.col("check") == F.col("other"), F.col("payload")).otherwise(F.raise_error(F.lit("two payloads share one digest")).cast("binary")).alias("payload"),
        "first_key", F.col("check.bytes").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("sha1"))
    stored.write.parquet(f"{folder}/payloads")

    known = captures.sparkSession.read.parquet(f"{folder}/payloads").drop("payload")
    placed = rows.select("key", "url", "sha256").join(known, "sha256")
    revisit = ~F.col("key").eqNullSafe(F.col("first_key")) & (F.col("payload_bytes") >= least_bytes)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    block_bytes = F.octet_length("http") + F.when(F.col("revisit"), 0).otherwise(F.col("payload_bytes"))

    def uri(number: Column) -> Column:
        return F.concat(F.lit(f"<{record_uri}"), F.coalesce(number.cast("string"), F.lit("unnumbered")), F.lit(">"))

    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(F.col("revisit"), F.lit("revisit")).otherwise(F.lit("response"))),
        _line("WARC-Record-ID", uri(F.col("key"))),
        _line("WARC-Date", F.lit(captured)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _line("WARC-Profile", F.when(F.col("revisit"), F.lit(_SAME_PAYLOAD))),
        _line("WARC-Refers-To", F.when(F.col("revisit"), uri(F.col("first_key")))),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", block_bytes.cast("string")),
        F.lit("\r\n"))
    records = placed.withColumns({"revisit": revisit, "http": http}).select("key", header.alias("header"), F.col("http").alias("http_header"), "sha256")
    records.write.parquet(f"{folder}/records")


def _field(name: str, pattern: str) -> Column:
    """What a header line holds, or null without one."""
    value = F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1)
    return F.when(value != "", value)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: its key, exact headers, type, digest, the key it refers to, and the full payload, also for revisits.

    Stored payloads are digested again; the job fails where one no longer fits its digest.
    """
    payload = F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "sha256")).cast("binary"))
    payloads = spark.read.parquet(f"{folder}/payloads").select("sha256", payload.alias("payload"))
    payloads = payloads.withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    records = spark.read.parquet(f"{folder}/records")
    return records.join(payloads, "sha256").select(
        "key", "header", "http_header", _field("WARC-Type", "(.*?)").alias("record_type"), _field("WARC-Payload-Digest", "sha1:(.*?)").alias("payload_digest"),
        _field("WARC-Refers-To", "<.*?([0-9-]+)>").cast("long").alias("refers_to"), "payload_bytes", "payload")


def write_warc_files(records: DataFrame, folder: str, compression: str = "none") -> None:
    """Write records, as :func:`read_archive` gives them, as standard WARC text files that any archive tool reads."""
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    whole = F.concat(F.col("header").cast("binary"), F.col("http_header").cast("binary"), body)
    records.select(whole.cast("string").alias("value")).write.option("lineSep", END_OF_RECORD).option("compression", compression).text(folder)

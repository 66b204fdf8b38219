"""A content-addressed archive of web records.

An archive folder holds two tables. ``payloads`` has the bytes of every distinct payload once,
under their SHA-256 digest. ``headers`` has the exact header of every record and the digest of
its payload. Reading joins the two: each payload is hashed again where it is read, and one that
no longer fits its digest stops the job.

Headers follow the WARC 1.1 format. Of the records with equal payloads one is a ``response``
with the payload in it; the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RESPONSE = "response"
REVISIT = "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_END = "\r\n\r\n"


def record_uri(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(record_id.cast("string"), F.lit("")), F.lit(">"))


def _header(written_at: dt.datetime) -> Column:
    """The WARC and HTTP header of a record with ``id, url, digest, size`` and ``refers_to``, null for a response."""

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n"))

    revisit = F.col("refers_to").isNotNull()
    url = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")
    length = F.lit(len(HTTP_HEADER)) + F.when(revisit, 0).otherwise(F.col("size"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, REVISIT).otherwise(RESPONSE)),
        line("WARC-Record-ID", record_uri(F.col("id"))),
        line("WARC-Target-URI", url),
        line("WARC-Date", written_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", record_uri(F.col("refers_to"))), line("WARC-Profile", REVISIT_PROFILE))).otherwise(""),
        line("Content-Type", "application/http; msgtype=response"),
        line("Content-Length", length.cast("string")),
        F.lit("\r\n" + HTTP_HEADER),
    )


def header_field(name: str) -> Column:
    """The value of a field of the column ``header``, null if the header lacks it."""
    value = F.regexp_extract("header", rf"^(?s:.*?)\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def write_archive(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    least_bytes: int = 100, written_at: dt.datetime | None = None,
) -> None:
    """Write one record for every page into a new archive folder.

    A null text counts as empty. Of the pages with the same payload of at least ``least_bytes``
    bytes, that with the smallest id becomes the response and the others refer to it; shorter
    payloads are not worth a reference, and each of their records is a response. Rows that
    repeat the smallest id are responses too; a null id comes after all others. Payloads of any length are
    stored once.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "size": F.length("payload")})
    rows.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")

    long = rows.where(F.col("size") >= least_bytes)
    first = long.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    linked = rows.drop("payload").join(first, "digest", "left")
    linked = linked.withColumn("refers_to", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")))
    header = _header(written_at or dt.datetime.now(dt.timezone.utc))
    linked.select("id", header.alias("header"), "digest").write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive, put together again.

    Columns: ``id``; the exact ``header``; ``record_type``; ``refers_to``, the URI of the record that
    a revisit refers to, else null; ``payload``, also for revisits, with its ``payload_bytes`` and
    ``payload_digest``, both taken from the bytes as read; ``record``, the bytes of the whole WARC record. Columns that are not
    used are not moved.
    """
    stored = spark.read.schema("digest string, payload binary").parquet(f"{path}/payloads")
    found = F.sha2("payload", 256)
    broken = F.raise_error(F.concat(F.lit("a stored payload does not fit its digest "), "digest"))
    stored = stored.select(
        "digest", "payload", F.length("payload").cast("long").alias("payload_bytes"),
        F.when(found == F.col("digest"), found).otherwise(broken).alias("payload_digest"),
    )
    headers = spark.read.schema("id long, header string, digest string").parquet(f"{path}/headers")
    kind = header_field("WARC-Type")
    block = F.when(kind == RESPONSE, F.col("payload")).otherwise(F.lit(b""))
    return headers.join(stored, "digest").select(
        "id", "header", kind.alias("record_type"), header_field("WARC-Refers-To").alias("refers_to"), "payload", "payload_bytes",
        "payload_digest", F.concat(F.col("header").cast("binary"), block, F.lit(RECORD_END).cast("binary")).alias("record"),
    )

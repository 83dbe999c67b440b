"""Content-addressed web archive.

Payload bytes are stored once per distinct content under their SHA-256 digest;
the exact header block of every record is stored separately with that digest.
Joining the two gives back the original WARC records. Payloads are hashed again
when they are read, so a damaged archive fails instead of giving wrong bytes.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.storage import fresh_folder
from tessera.sources.tables import read_table

#: Shorter payloads are never replaced by a reference to an equal one.
REVISIT_BYTES = 1000
RECORD_ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(lines: dict[str, F.Column]) -> F.Column:
    """A header block: the version line and one line per field; a field that
    is null is left out."""
    fields = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in lines.items()]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *fields), F.lit("\r\n\r\n"))


def write_archive(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = REVISIT_BYTES,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    date: datetime | None = None,
) -> None:
    """Store one record per page below ``folder``.

    Of pages with equal payloads of at least ``revisit_bytes``, the one with
    the largest key becomes a ``response`` and the others ``revisit`` it; all
    smaller ones are responses. A null payload counts as empty and a null URL
    gives a record without target; line breaks in a URL are percent-encoded.
    Repeated rows are stored each, as records with the same id; other columns
    are ignored. ``date`` is when the pages were archived, by default now.
    """
    date = (date or datetime.now(timezone.utc)).astimezone(timezone.utc)
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    records = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    records = records.withColumn("digest", F.sha2("payload", 256))
    # a payload is any one of its equal copies; partial aggregation keeps one per task
    payloads = records.groupBy("digest").agg(F.first("payload").alias("payload"))
    payloads.write.option("compression", "zstd").parquet(f"{folder}/payloads")

    # headers need no payload bytes: the digests and sizes are computed in the scan
    heads = records.select("id", "url", "digest", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("size"))
    latest = heads.groupBy("digest").agg(F.max("id").alias("original"))
    heads = heads.join(latest, "digest")
    revisits = (F.col("size") >= revisit_bytes) & (F.col("id") < F.col("original"))
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record_id = lambda key: F.concat(F.lit(f"<{RECORD_ID}"), key.cast("string"), F.lit(">"))
    header = _header(
        {
            "WARC-Type": F.when(revisits, "revisit").otherwise("response"),
            "WARC-Record-ID": record_id(F.col("id")),
            "WARC-Date": F.lit(date.strftime("%Y-%m-%dT%H:%M:%SZ")),
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("sha1")),
            "WARC-Refers-To": F.when(revisits, record_id(F.col("original"))),
            "WARC-Profile": F.when(revisits, PROFILE),
            "Content-Length": F.when(revisits, 0).otherwise(F.col("size")),  # a revisit's own block is empty
        }
    )
    heads.select(header.alias("header"), "digest").write.option("compression", "zstd").parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of an archive: ``header`` (the exact block), ``payload``
    (also that of a revisited record), and ``payload_bytes`` and
    ``payload_digest`` (SHA-1), both of the payload as read.

    Fails if a payload doesn't have the digest it is stored under. A selection
    without ``payload`` doesn't carry the bytes through the join.
    """
    payloads = spark.read.parquet(f"{folder}/payloads")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("string")
    verified = payloads.select(
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("digest")).otherwise(damaged).alias("digest"),
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    return spark.read.parquet(f"{folder}/headers").join(verified, "digest").drop("digest")


def header_field(name: str) -> F.Column:
    """The value of a field in the ``header`` column, null if it is absent."""
    value = F.regexp_extract("header", f"\r\n{name}: ([^\r]*)", 1)
    return F.when(value != "", value)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the ``pages`` table, read the archive back and list its records."""
    target = fresh_folder(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), target)
    number = lambda field: F.regexp_extract(header_field(field), r"(-?\d+)>", 1).cast("long")
    return read_archive(spark, target).select(
        number("WARC-Record-ID").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        header_field("WARC-Type").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
    )

"""Content-addressed WARC archives.

An archive is two tables: `payloads` holds the bytes of every different payload
once, under its SHA-256, and `headers` holds every record's exact header with
that address. Records are put together again by a join, after each payload's
bytes have been checked against their address.

Of records with equal payloads of some size, that with the largest id is the
response and the others revisit it; records with smaller payloads are all
responses, yet share their stored bytes too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.components import stored
from starload.sources.storage import scratch_folder

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _urn(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(record_id.cast("string"), F.lit("none")), F.lit(">"))


def _header(captured: str) -> Column:
    """A WARC/1.1 header from type, record_id, uri, sha1, bytes and refers_to.
    Fields without a value are left out; line breaks in a URI are escaped."""
    uri = F.replace(F.replace("uri", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit = F.col("type") == "revisit"
    fields = {
        "WARC-Type": F.col("type"),
        "WARC-Record-ID": _urn(F.col("record_id")),
        "WARC-Date": F.lit(captured),
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("sha1")),
        "WARC-Refers-To": F.when(revisit, _urn(F.col("refers_to"))),
        "WARC-Profile": F.when(revisit, F.lit(PROFILE)),
        "Content-Length": F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"))


def write_archive(records: DataFrame, path: str, min_revisit: int = 1000, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write `records` (record_id, uri, payload binary) to new folders under `path`.

    Null payloads are empty. Records that repeat an id and its payload are all
    written, as responses if the id is the largest; records without an id are
    responses.
    """
    payload = F.coalesce("payload", F.lit(b""))
    address = F.sha2(payload, 256)
    slim = stored(
        records.select("record_id", "uri", address.alias("address"), F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("bytes")),
        "records",
    )
    owners = stored(slim.groupBy("address").agg(F.max("record_id").alias("owner")), "owners")
    repeats = (F.col("bytes") >= min_revisit) & (F.col("record_id") < F.col("owner"))
    typed = slim.join(owners, "address").select(
        *slim.columns, F.when(repeats, "revisit").otherwise("response").alias("type"), F.when(repeats, F.col("owner")).alias("refers_to")
    )
    typed.select("record_id", "address", _header(captured).alias("header")).write.parquet(f"{path}/headers")
    once = records.groupBy(address.alias("address")).agg(F.any_value(payload).alias("payload"))
    once.write.parquet(f"{path}/payloads")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """(address, payload) of an archive. A payload that doesn't match its
    address fails the job."""
    rows = spark.read.parquet(f"{path}/payloads")
    broken = F.raise_error(F.concat(F.lit("damaged payload "), F.col("address"))).cast("binary")
    return rows.select("address", F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(broken).alias("payload"))


def read_records(spark: SparkSession, path: str, payloads: DataFrame | None = None) -> DataFrame:
    """Every record's fields, header and payload. `payloads` may replace the
    payloads by what is needed of them (address and other columns)."""
    payloads = read_payloads(spark, path) if payloads is None else payloads
    header = F.col("header")
    kind = F.regexp_extract(header, "\r\nWARC-Type: ([a-z]+)", 1)
    refers = F.regexp_extract(header, "\r\nWARC-Refers-To: <urn:record:(-?[0-9]+)>", 1)
    rows = spark.read.parquet(f"{path}/headers").join(payloads, "address")
    return rows.withColumn("record_type", kind).withColumn("refers_to", F.when(refers != "", refers.cast("long"))).drop("address")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archive back and return what it says of
    each page's record and full payload."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    path = scratch_folder(spark, "warc")
    write_archive(pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.encode("html", "UTF-8").alias("payload")), path)
    facts = read_payloads(spark, path).select(
        "address", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")
    )
    records = read_records(spark, path, facts)
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")

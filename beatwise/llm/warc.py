"""Deduplicated web archives: repeated payloads become revisit records.

Headers are grouped by payload digest; the page with the smallest id keeps the payload
and the others refer to it.  Archives are compressed text files whose records end with an
empty line, which is just what Spark's text writer puts between rows, so they can go to
any store that Spark writes to.  A file is one gzip stream, to be read from its start.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.llm.staging import staged, table
from beatwise.sources.storage import new_run_folder

#: Payloads below this many bytes are always written out.
LEAST_BYTES = 100
#: Records per archive file by the size of their payload, so that a reader can hold a file.
RECORDS = ((0, 4000), (1 << 16, 64), (1 << 22, 1))
CRLF = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """Add payload, digest and ``refers_to``, the page that holds an equal payload, if any."""
    payload = F.coalesce("html", F.lit(""))
    headed = pages.select(
        "page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest")
    )
    originals = staged(
        headed.where(F.col("payload_bytes") >= LEAST_BYTES)
        .groupBy("payload_digest", "payload_bytes")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n"),
        "originals",
    )
    refers = F.when(F.col("original") != F.col("page_id"), F.col("original"))
    return headed.join(originals, ["payload_digest", "payload_bytes"], "left").withColumn("refers_to", refers).drop("original")


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; one whose value is null is left out."""
    clean = [(name, F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")) for name, value in fields]
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit("")) for name, value in clean])


def _urn(column: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``resolve_revisits`` under newly made headers, dated in UTC."""
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, "").otherwise(F.col("payload"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.col("payload_bytes"), F.lit(CRLF * 2))
    head = _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _urn("page_id")),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        ("WARC-Refers-To", F.when(revisit, _urn("refers_to"))),
        ("WARC-Profile", F.when(revisit, PROFILE)),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length(http) + F.octet_length(body)),
    )
    record = F.concat(F.lit(f"WARC/1.1{CRLF}"), head, F.lit(CRLF), http, body)
    size = F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    longest = pages.agg(F.max("payload_bytes")).first()[0] or 0
    for (least, records), (most, _) in zip(RECORDS, [*RECORDS[1:], (None, None)]):
        if least == 0 or longest >= least:
            part = pages.where((size >= least) & (F.lit(most is None) | (size < (most or 0))))
            writer = part.select(record.alias("value")).write.mode("append" if least else "errorifexists")
            writer.option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", records).text(path)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record of an archive."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        version, *lines = archive[at:end].decode().split(CRLF)
        if not version.startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        head = dict(line.split(": ", 1) for line in lines)
        block = archive[end + 4 : end + 4 + int(head["Content-Length"])]
        at = end + 4 + len(block) + 4
        yield head, block.partition(b"\r\n\r\n")[2]


def _page_of(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            rows = []
            for head, payload in parse_records(gzip.decompress(content.as_py())):
                digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
                if head["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"damaged payload of {head['WARC-Record-ID']}")
                rows.append((_page_of(head["WARC-Record-ID"]), len(payload), digest, head["WARC-Type"], _page_of(head.get("WARC-Refers-To"))))
            names = ["page_id", "stored_bytes", "payload_digest", "record_type", "refers_to"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record; revisits get the size of the payload that they refer to."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    records = staged(files.mapInArrow(_read, "page_id long, stored_bytes long, payload_digest string, record_type string, refers_to long"), "records")
    revisits = records.where("record_type = 'revisit'")
    wanted = revisits.select(F.col("refers_to").alias("page_id")).distinct()
    full = records.where("record_type = 'response'").join(wanted, "page_id", "left_semi").select(
        F.col("page_id").alias("refers_to"), "payload_digest", F.col("stored_bytes").alias("full_bytes")
    ).distinct()
    return records.join(full, ["refers_to", "payload_digest"], "left").select(
        "page_id", F.coalesce("full_bytes", "stored_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to archives in ``path`` and return what the archives hold.

    Null html is an empty payload.  Short payloads are never deduplicated.  Rows that repeat
    the smallest id of a group are all responses.  An empty table gives no records.
    """
    write_archives(resolve_revisits(pages), path)
    return read_archives(pages.sparkSession, path)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of ``folder`` under the session's shared folder."""
    return archive_pages(table(spark, folder, "pages"), new_run_folder(spark, "archives"))

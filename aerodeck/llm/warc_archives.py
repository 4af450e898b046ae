"""WARC archives in which repeated payloads are stored once.

Records are first known by their headers: id, payload digest and length. Those
are shuffled by digest to find the original response of each payload; every
other record of it becomes a revisit. The archives are then written with fresh
headers, and only originals carry a payload.

Archive files are gzip-compressed text output whose line separator is the
blank line that ends a WARC record, so Spark's own writer and storage are used.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodeck.config import run_dir
from aerodeck.llm.staging import read_table

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 20_000


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a payload in base 32, as WARC headers write it."""
    digest = F.sha1(payload)
    # Ten hexadecimal digits make eight of base 32, which Spark writes as 0-9 and A-V.
    digits = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in range(1, 41, 10)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def resolve_revisits(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the record with the same payload and the largest id, null for that record itself.

    Needs page_id, payload_digest and payload_bytes. Payloads under
    ``least_bytes`` are left alone: each is a response.
    """
    originals = headers.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(F.max("page_id").alias("_original"))
    joined = headers.join(originals, "payload_digest", "left")
    repeated = (F.col("payload_bytes") >= least_bytes) & (F.col("_original") != F.col("page_id"))
    return joined.withColumn("refers_to", F.when(repeated, F.col("_original"))).drop("_original")


def warc_record() -> Column:
    """The text of a record, but for the blank line that ends it."""
    revisit = F.col("refers_to").isNotNull()
    one_line = lambda c: F.regexp_replace(c, r"[\x00-\x20\x7F]+", "%20")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("_payload")))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.format_string("<urn:page:%d>", "page_id"),
        "WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": one_line(F.col("url")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Refers-To": F.format_string("<urn:page:%d>", "refers_to"),
        "WARC-Profile": F.when(revisit, PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    given = {"WARC-Refers-To": revisit, "WARC-Target-URI": F.col("url").isNotNull()}
    lines = [F.when(given.get(name, F.lit(True)), F.concat(F.lit(f"{name}: "), value)) for name, value in fields.items()]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to new archive files in the folder ``path``.

    A null html is an empty payload, a null url is left out. Rows without a
    page_id are skipped, as no record could refer to them. A repeated row gives
    a record each time.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.where("page_id IS NOT NULL").select(
        "page_id", "url", payload.alias("_payload"), payload_digest(payload).alias("payload_digest"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
    )
    # A page_id may be repeated; its headers are resolved once for each payload.
    headers = rows.select("page_id", "payload_digest", "payload_bytes").distinct()
    verdicts = resolve_revisits(headers, least_bytes).select("page_id", "payload_digest", "refers_to")
    records = rows.join(verdicts, ["page_id", "payload_digest"]).select(warc_record().alias("value"))
    writer = records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of each record of one compressed archive file."""
    stream, data, more = zlib.decompressobj(31), b"", archive

    def have(size: int) -> bool:
        nonlocal data, more
        parts, held = [data], len(data)
        while held < size and more:
            parts.append(stream.decompress(more, max(size - held, 1 << 20)))
            more, held = stream.unconsumed_tail, held + len(parts[-1])
        data = b"".join(parts)
        return held >= size

    while have(1):
        while (end := data.find(b"\r\n\r\n")) < 0 and have(len(data) + 1):
            pass
        headers = dict(line.split(": ", 1) for line in data[:end].decode().split("\r\n")[1:])
        length = int(headers["Content-Length"])
        if not have(end + 4 + length + 4):
            raise ValueError(f"the archive ends inside {headers['WARC-Record-ID']}")
        yield headers, data[end + 4 : end + 4 + length]
        data = data[end + 8 + length :]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archive files in ``path``, with payload digests checked against the payloads.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to and
    payload, which is null for revisits.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    number = lambda uri: int(uri[len("<urn:page:") : -1])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split(" ")[0] for part in schema.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        rows, held = [], 0
        for batch in batches:
            for archive in batch.column("content"):
                for headers, block in parse_records(archive.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    original = headers.get("WARC-Refers-To")
                    if not original and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"the payload of {headers['WARC-Record-ID']} differs from its digest")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    rows.append((number(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"], original and number(original), None if original else payload))
                    held += len(block)
                    if held > 1 << 23:
                        yield pack(rows)
                        rows, held = [], 0
        if rows:
            yield pack(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, schema)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages of ``root`` to archives and list the records as they read back."""
    path = run_dir(spark, "warc")
    write_archives(read_table(spark, root, "pages"), path)
    return read_archives(spark, path).drop("payload")

"""Web archives (WARC 1.1) that hold each payload once.

Records with the same payload digest are reduced to one response; the others
become revisit records that refer to it. Only headers are shuffled to decide
this. Archives are written and compressed by Spark's text writer, so they can
lie in any store that Spark writes to. They are read back as streams, so a task
holds a few records at a time, however large their archive is.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.frames import prepare, read, stored
from marketspark.session import run_dir

END = "\r\n"
# Each record ends with two line ends.
RECORD_END = END * 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# An archive is read by one task, so its records are limited to spread the work.
RECORDS_PER_FILE = 20_000
SHA1_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_RECORD_SCHEMA = (
    "record_id string, record_type string, uri string, payload_digest string, "
    "refers_to string, payload_bytes long, payload binary"
)


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in base 32 without padding: each 5 hex digits make 4 characters."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", SHA1_BASE32)


def _one_line(value: Column) -> Column:
    """A header value on one line; null becomes empty."""
    return F.regexp_replace(F.coalesce(value, F.lit("")), r"[\r\n]+", " ")


def _header(*fields: tuple[str, Column]) -> Column:
    lines = [F.lit("WARC/1.1" + END)]
    for name, value in fields:
        lines.append(F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit(END))).otherwise(""))
    return F.concat(*lines, F.lit(END))


def deduplicate(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Decide which records are responses and which revisit another.

    ``records`` has ``record_id`` (sortable), ``uri`` and ``payload`` (text or
    null). Of records with equal payloads of at least ``min_bytes`` bytes the
    one with the largest id stays a response. Adds ``payload_digest``,
    ``payload_bytes`` and ``refers_to`` (the id of that response, null for
    responses). Null payloads are empty ones. Rows that repeat an id with the
    same payload are all responses, as none refers to itself.
    """
    payload = F.coalesce(F.col("payload"), F.lit(""))
    known = records.select("record_id", "uri", payload.alias("payload")).withColumns(
        {"payload_digest": sha1_base32(F.col("payload")), "payload_bytes": F.octet_length("payload").cast("long")}
    )
    keepers = (
        known.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.max("record_id").alias("keeper"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    # Read from a table, the keepers don't tie the join to the aggregate's
    # partitions, so the rows of a very frequent payload are split over tasks.
    keepers = stored(keepers, "repeated-payloads")
    refers_to = F.when(
        (F.col("payload_bytes") >= min_bytes) & (F.coalesce(F.col("keeper") != F.col("record_id"), F.col("keeper").isNotNull())),
        F.col("keeper"),
    )
    return known.join(keepers, "payload_digest", "left").withColumn("refers_to", refers_to).drop("keeper")


def write(records: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write the output of ``deduplicate`` as compressed archives with fresh headers, dated now."""
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    revisit = F.col("refers_to").isNotNull()
    content = F.when(revisit, "").otherwise(F.col("payload"))
    header = _header(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<urn:record:"), F.col("record_id").cast("string"), F.lit(">"))),
        ("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", _one_line(F.col("uri"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        ("WARC-Refers-To", F.concat(F.lit("<urn:record:"), F.col("refers_to").cast("string"), F.lit(">"))),
        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        ("Content-Type", F.lit("text/html")),
        ("Content-Length", F.octet_length(content).cast("string")),
    )
    records.select(F.concat(header, content).alias("value")).write.option("lineSep", RECORD_END).option(
        "compression", "gzip"
    ).option("maxRecordsPerFile", records_per_file).text(path)


class _Joined(io.RawIOBase):
    """Parts of bytes, read as one stream."""

    def __init__(self, parts: Iterable[bytes]) -> None:
        self.parts, self.rest = iter(parts), memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self.rest and (part := next(self.parts, None)) is not None:
            self.rest = memoryview(part)
        size = min(len(buffer), len(self.rest))
        buffer[:size], self.rest = self.rest[:size], self.rest[size:]
        return size


def parse(stream: BinaryIO) -> Iterator[dict]:
    """The records of uncompressed archives, in order."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        header = {}
        while (line := stream.readline().rstrip(b"\r\n")) != b"":
            name, _, value = line.decode("utf-8", "replace").partition(":")
            header[name.lower()] = value.strip()
        size = int(header["content-length"])
        payload = stream.read(size)
        if len(payload) != size:
            raise ValueError(f"record {header.get('warc-record-id')} is cut off")
        bare = lambda key: header[key].removeprefix("<urn:record:").removesuffix(">") if key in header else None
        yield {
            "record_id": bare("warc-record-id"),
            "record_type": header["warc-type"],
            "uri": header.get("warc-target-uri"),
            "payload_digest": header.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "refers_to": bare("warc-refers-to"),
            "payload_bytes": size,
            "payload": payload,
        }


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of all archives in a folder.

    Spark decompresses an archive and cuts it wherever a record may end, in order
    and within one task; put together again, the parts are the archive's bytes.
    """
    names = [f.split()[0] for f in _RECORD_SCHEMA.split(", ")]
    types = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]
    schema = pa.schema(list(zip(names, types)))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = RECORD_END.encode()
        parts = (part + end for batch in batches for part in batch.column(0).to_pylist())
        rows, size = [], 0
        for row in parse(io.BufferedReader(_Joined(parts), 1 << 20)):
            rows.append(row if with_payload else row | {"payload": None})
            size += len(rows[-1]["payload"] or b"") + 200
            if size > 4 << 20:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    parts = prepare(spark).read.option("lineSep", RECORD_END).option("pathGlobFilter", "*.gz").text(path)
    return parts.select(F.col("value").cast("binary")).mapInArrow(records, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give each revisit record the payload size of the response it refers to.

    A revisit whose response is missing from the archives has a null size.
    """
    sizes = records.where("record_type = 'response'").select(
        F.col("record_id").alias("original"), F.col("payload_bytes").alias("original_bytes")
    )
    size = F.when(F.col("record_type") == "revisit", F.col("original_bytes")).otherwise(F.col("payload_bytes"))
    return (
        records.join(sizes.distinct(), F.col("refers_to") == F.col("original"), "left")
        .withColumn("payload_bytes", size)
        .drop("original", "original_bytes")
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ``pages`` table without repeated payloads and report what the archives hold."""
    pages = read(spark, data_dir, "pages").select(
        F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload")
    )
    path = run_dir(spark, "archives")
    write(deduplicate(pages), path)
    return resolve_revisits(read_archives(spark, path, with_payload=False)).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "uri",
    )

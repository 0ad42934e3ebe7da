"""Conversion of legacy ARC web archives to WARC, and reading WARC back.

An ARC archive starts with a version block; every record is one header line, whose fields depend
on the version, and as many bytes as its last field declares. Each record becomes a WARC record
with an identifier derived from its place in the archive, an ISO timestamp, a type and a payload
digest. Of records with equal payloads the earliest keeps its payload, the others refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir

# Fields after the URL on a record's header line, by the version the archive declares.
ARC_FIELDS = {
    b"1": ("ip", "date", "mime", "length"),
    b"2": ("ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = "\r\n\r\n"
RECORDS_PER_FILE = 2_000
ARC_RECORD = ("record_id string, url string, ip string, captured string, mime string, type string, head binary, "
              "payload binary, digest string")
WARC_RECORD = ("record_id string, record_type string, url string, captured string, refers_to string, "
               "payload_digest string, head binary, payload binary")


@contextmanager
def one_archive_per_batch(spark: SparkSession):
    """Archives are megabytes each, so Python workers get them one at a time while this is open."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def iso_time(digits: str) -> str:
    """ISO form of an ARC date of 4 to 14 digits; missing parts are the earliest possible."""
    d = (digits + "00000101000000"[len(digits):])[:14]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def arc_records(name: str, content: bytes) -> Iterator[dict]:
    """Records of one ARC archive; the version block comes first, as a ``warcinfo``."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, fields = 0, None
    while at < len(content):
        if content[at:at + 1] == b"\n":  # records are set apart by a line break
            at += 1
            continue
        line_end = content.index(b"\n", at)
        line = content[at:line_end]
        length = int(line.rsplit(b" ", 1)[1])
        body = content[line_end + 1:line_end + 1 + length]
        if len(body) < length:
            raise ValueError(f"{name}: the record at byte {at} is cut off")
        version_block = fields is None
        if version_block:
            fields = ARC_FIELDS[body.split(b" ", 1)[0]]
        url, *values = line.rsplit(b" ", len(fields))  # a URL may hold spaces, the other fields can't
        told = dict(zip(fields, (v.decode("latin-1") for v in values)))
        http = body.startswith(b"HTTP/")
        head, mark, payload = body.partition(b"\r\n\r\n") if http else (b"", b"", body)
        yield {
            "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}",
            "url": url.decode(errors="replace"), "ip": told["ip"], "captured": iso_time(told["date"]), "mime": told["mime"],
            "type": "warcinfo" if version_block else "response" if http else "resource",
            "head": head + mark, "payload": payload, "digest": sha1_base32(payload),
        }
        at = line_end + 1 + length


def _batches(records: Iterator[dict], schema: pa.Schema, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Records in batches of a few megabytes."""
    held, size = [], 0
    for record in records:
        held.append(record)
        size += len(record["payload"] or b"")
        if size > most_bytes:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _mapped(files: DataFrame, parse, schema: str) -> DataFrame:
    """Rows that ``parse`` (name, content) finds in each file."""
    kinds = pa.schema([(c.split()[0], {"string": pa.string(), "binary": pa.binary()}[c.split()[1]]) for c in schema.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if content:
                    yield from _batches(parse(name, content), kinds)

    return files.mapInArrow(run, schema)


def convert_archives(archives: DataFrame, name: str = "name", content: str = "content", least_bytes: int = 1) -> str:
    """Write the ARC ``archives`` (one row each) as gzipped WARC files; return their folder.

    Of responses with equal payloads of ``least_bytes`` or more, the earliest capture keeps the
    payload, ties going by record id; the others become revisits. Null and empty archives have no
    records; an archive that breaks off raises an error. Archive names should be unique, they make the record ids.
    """
    spark = archives.sparkSession
    folder = new_run_dir(spark, "warc")
    with one_archive_per_batch(spark):
        records = _mapped(archives.select(name, content), arc_records, ARC_RECORD)
        first = F.struct("captured", "record_id", "url")
        shared = (records.where(f"type = 'response' AND length(payload) >= {least_bytes}").groupBy("digest")
                  .agg(F.min(first).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
        joined = records.join(shared, "digest", "left").withColumn(
            "again", F.expr(f"type = 'response' AND length(payload) >= {least_bytes} AND first.record_id <> record_id"))
        joined = joined.withColumn("again", F.coalesce("again", F.lit(False)))
        joined.select(_warc_text().alias("value")).write.option("lineSep", RECORD_END).option(
            "maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(folder)
    return folder


def _warc_text():
    """A record's header lines and block; Spark keeps the bytes of a binary cast to string as they are."""
    again = F.col("again")
    line = lambda field, value: F.concat(F.lit(f"{field}: "), value, F.lit("\r\n"))
    block_length = F.length("head") + F.when(again, 0).otherwise(F.length("payload"))
    kind = (F.when(F.col("type") == "response", F.lit("application/http; msgtype=response"))
            .when(F.col("type") == "warcinfo", F.lit("text/plain")).otherwise(F.col("mime")))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.col("type"))),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", F.col("captured")), line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(again, F.concat(
            line("WARC-Profile", F.lit(REVISIT_PROFILE)),
            line("WARC-Refers-To", F.concat(F.lit("<"), "first.record_id", F.lit(">"))),
            line("WARC-Refers-To-Target-URI", F.col("first.url")),
            line("WARC-Refers-To-Date", F.col("first.captured")))).otherwise(F.lit("")),
        line("Content-Type", kind), line("Content-Length", block_length.cast("string")), F.lit("\r\n"),
        F.col("head").cast("string"), F.when(again, F.lit("")).otherwise(F.col("payload").cast("string")))


def warc_records(name: str, content: bytes) -> Iterator[dict]:
    """Records of one gzipped WARC file. The digest of a payload that is there is computed anew."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as file:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{name}: no WARC record where one should start")
            told = {}
            while (line := file.readline()) not in (b"\r\n", b""):
                field, _, value = line.decode(errors="replace").partition(":")
                told[field.lower()] = value.strip()
            block = file.read(int(told["content-length"]))
            file.read(len(RECORD_END))
            http = told["content-type"].startswith("application/http")
            head, mark, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
            revisit = told["warc-type"] == "revisit"
            yield {
                "record_id": told["warc-record-id"].strip("<>"), "record_type": told["warc-type"],
                "url": told["warc-target-uri"], "captured": told["warc-date"],
                "refers_to": told.get("warc-refers-to", "").strip("<>") or None,
                "payload_digest": told["warc-payload-digest"].removeprefix("sha1:") if revisit else sha1_base32(payload),
                "head": head + mark, "payload": None if revisit else payload,
            }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the WARC files in ``folder``. Run actions on it within ``one_archive_per_batch``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return _mapped(files.select("path", "content"), warc_records, WARC_RECORD)

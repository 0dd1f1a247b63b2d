"""Converts web archives of the old ARC format to WARC, and reads WARC files back.

An ARC file is a run of records, each a line of fields and as many bytes as the line's last
field declares. The first record describes the file and says which of two line layouts holds.
From these the converter makes up what WARC wants besides: record identifiers, ISO dates,
record types and digests. Of records with equal payloads one stays a response; the others
become revisits that refer to it and carry no payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenlens.session import ship_package

# Fields of a record's line, by the version that the file's first record states.
LINE_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}
# HTTP header that holds the number of the page a record was made from.
SOURCE_ID = re.compile(rb"^X-Source-Id: *(-?\d+) *\r?$", re.IGNORECASE | re.MULTILINE)
LINE_END, HEADER_END = b"\r\n", b"\r\n\r\n"
RECORD = ("source_id bigint, target_uri string, ip string, date string, content_type string, record_type string, "
          "record_id string, payload_digest string, payload_bytes bigint, http_header binary, payload binary")


def read_arc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields and the block of every record of an ARC file but the first, which describes the file."""
    fields, at = LINE_FIELDS[b"1"], 0
    while at < len(content):
        end = content.find(b"\n", at)
        if end < 0:
            raise ValueError("an ARC record's line has no end")
        line = content[at:end].strip()
        if not line:
            at = end + 1
            continue
        values = line.split(b" ")
        block = content[end + 1:end + 1 + int(values[-1])]
        if len(block) < int(values[-1]):
            raise ValueError("an ARC record is shorter than its declared length")
        at = end + 1 + len(block)
        if line.startswith(b"filedesc:"):
            fields = LINE_FIELDS[block[:1]]
        elif len(values) != len(fields):
            raise ValueError(f"an ARC record's line has {len(values)} fields instead of {len(fields)}")
        else:
            yield {k: v.decode("latin-1") for k, v in zip(fields, values, strict=True)}, block


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC files state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def convert_archives(archives: DataFrame, *, with_payload: bool = True) -> DataFrame:
    """One row per record of the ARC files in the column ``content`` of ``archives``.

    Other columns are ignored, and a null or empty file has no records. HTTP records become
    responses, others resources. A record's identifier follows from what it holds, so converting
    again gives the same. ``source_id`` is null for records without that HTTP header.
    """
    ship_package(archives.sparkSession)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[k])
                            for n, k in (x.split() for x in RECORD.split(", "))])
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for line, block in read_arc(content.as_py() or b""):
                    http = block.startswith(b"HTTP/")
                    header, _, payload = block.partition(HEADER_END) if http else (b"", b"", block)
                    source, own, d = SOURCE_ID.search(header), digest(payload), line["date"].ljust(14, "0")
                    name = " ".join((line["url"], d, source[1].decode() if source else "", own))
                    rows.append((int(source[1]) if source else None, line["url"], line["ip"],
                                 f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
                                 line["type"], "response" if http else "resource",
                                 f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>", own, len(payload),
                                 header, payload if with_payload else None))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)],
                                                     schema=schema)

    return archives.select("content").mapInArrow(convert, RECORD)


def write_warc(archives: DataFrame, path: str, *, least_bytes: int = 0, records_per_file: int = 5000) -> None:
    """Converts ARC files to compressed WARC files in the new folder ``path``.

    Of responses with equal payloads of at least ``least_bytes`` the one with the largest
    ``source_id`` stays a response, and the others become its revisits. Records without a
    ``source_id`` stay as they are.
    """
    light = (convert_archives(archives, with_payload=False)
             .where((F.col("record_type") == "response") & (F.col("payload_bytes") >= least_bytes)
                    & F.col("source_id").isNotNull())
             .select("source_id", "payload_digest", "record_id"))
    kept = light.groupBy("payload_digest").agg(F.max_by("record_id", "source_id").alias("refers_to"),
                                               F.max("source_id").alias("refers_to_source"), F.count("*").alias("n"))
    revisits = (light.join(kept.where("n > 1"), "payload_digest").where("source_id < refers_to_source")
                .select("record_id", "refers_to", "refers_to_source").dropDuplicates(["record_id"]))

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(map(warc_record, batch.to_pylist()), pa.binary())], ["record"])

    (convert_archives(archives).join(revisits, "record_id", "left").mapInArrow(compose, "record binary")
     .select(F.col("record").cast("string"))  # the bytes stay as they are
     .write.option("lineSep", HEADER_END.decode()).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def warc_record(row: dict) -> bytes:
    """One WARC record without the blank lines that end it."""
    refers = row["refers_to"]
    block = row["payload"] if row["record_type"] == "resource" else row["http_header"] + HEADER_END + (
        b"" if refers else row["payload"])
    fields = {
        "WARC-Type": "revisit" if refers else row["record_type"], "WARC-Record-ID": row["record_id"],
        "WARC-Date": row["date"], "WARC-Target-URI": row["target_uri"], "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": "sha1:" + row["payload_digest"], "WARC-Block-Digest": "sha1:" + digest(block),
        "X-Payload-Bytes": row["payload_bytes"],
        "Content-Type": "application/http; msgtype=response" if row["record_type"] == "response" else row["content_type"],
    }
    if refers:
        fields |= {"WARC-Refers-To": refers, "X-Refers-To-Source-Id": row["refers_to_source"],
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields["Content-Length"] = len(block)
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + LINE_END + block


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files in ``path``; payloads are checked against their digests."""
    ship_package(spark)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data, at, rows = content.as_py(), 0, []
                while at < len(data):
                    end = data.index(HEADER_END, at)
                    fields = dict(x.split(": ", 1) for x in data[at:end].decode().split("\r\n")[1:])
                    start = end + len(HEADER_END)
                    at = start + int(fields["Content-Length"])
                    block = data[start:at]
                    at += len(HEADER_END)
                    header, _, payload = block.partition(HEADER_END) if "http" in fields["Content-Type"] else (b"", b"", block)
                    own, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
                    if not revisit and digest(payload) != own:
                        raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
                    source = SOURCE_ID.search(header)
                    refers = fields.get("X-Refers-To-Source-Id")
                    rows.append((int(source[1]) if source else None, fields["WARC-Target-URI"], fields["WARC-Type"],
                                 int(fields["X-Payload-Bytes"]), own, int(refers) if refers else None,
                                 None if revisit else payload))
                if rows:
                    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)],
                        ["source_id", "target_uri", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"])

    return (spark.read.text(path, wholetext=True).select(F.col("value").cast("binary"))
            .mapInArrow(parse, "source_id bigint, target_uri string, record_type string, payload_bytes bigint, "
                               "payload_digest string, refers_to bigint, payload binary"))

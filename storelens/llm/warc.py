"""Converting legacy ARC web archives to WARC, and reading WARC archives.

An ARC file is a run of records, each a header line of space-separated fields, the last of which
declares the length of the block that follows.  The file's first record tells the version, and so
the fields: version 1 has ``URL IP date type length``; version 2 puts a result code, a checksum, a
location, an offset and a file name before the length.  The converter walks the declared lengths and
synthesises what WARC asks for and ARC lacks: record identifiers (made from archive name and offset,
so a repeated task gives the same ones), ISO timestamps, record types and payload digests.  Payloads
that were archived before become revisits of the first response.

Archives are read and written by Spark in any store it knows.  A task holds one archive of the input
at a time; crawlers write archives of bounded size.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.materialize import StepTables

LEAST_REVISIT = 100  # bytes; smaller payloads are stored again rather than referred to
RECORDS_PER_ARCHIVE = 1000
BATCH_BYTES = 8 << 20
FAST_GZIP = {"zlib.compress.level": "BEST_SPEED"}  # half the time for archives about a tenth larger

ARC_FIELDS = {
    "1": ["url", "ip", "date", "type", "length"],
    "2": ["url", "ip", "date", "type", "result", "checksum", "location", "offset", "filename", "length"],
}
ARC_RECORD = "archive string, position bigint, url string, date string, type string, head binary, payload_bytes bigint, payload_digest string"
WARC_RECORD = "record_id string, warc_type string, target_uri string, date string, refers_to_id string, head binary, payload binary, payload_digest string"


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header and payload; a block that is no HTTP response is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, gap, payload = block.partition(b"\r\n\r\n")
    return head + gap, payload


def parse_arc(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """``(offset, header fields, block)`` of each record after the one that describes the file."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at, fields = 0, None
    while at < len(data):
        end = data.find(b"\n", at)
        if end < 0:
            raise ValueError(f"ARC header without an end at byte {at}")
        line = data[at:end].decode("utf-8", "replace").strip()
        if not line:  # the line break between records
            at = end + 1
            continue
        # a URL may hold spaces, the other fields do not
        names = fields or ARC_FIELDS["1"]
        values = line.rsplit(" ", len(names) - 1)
        if len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"not an ARC header at byte {at}: {line[:80]}")
        begin, length = end + 1, int(values[-1])
        block = data[begin:begin + length]
        if len(block) < length:
            raise ValueError(f"ARC record at byte {at} is cut off")
        if fields is None:
            fields = ARC_FIELDS[block.split(b" ", 1)[0].decode("ascii", "replace")]
        else:
            yield at, dict(zip(names, values)), block
        at = begin + length


def _archive_name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def scan_arc(spark: SparkSession, path: str) -> DataFrame:
    """Place, header and payload digest of every record of the ARC files in a folder, plain or gzipped."""
    def parse(batches):
        for batch in batches:
            for name, data in zip(batch.column("path").to_pylist(), batch.column("content")):
                parsed = ((at, f, *_split_http(block)) for at, f, block in parse_arc(data.as_py()))
                yield from _batches(((_archive_name(name), at, f["url"], f["date"], f["type"], head, len(payload),
                                      hashlib.sha256(payload).hexdigest()) for at, f, head, payload in parsed), ARC_RECORD)

    return _files(spark, path).mapInArrow(parse, ARC_RECORD)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def _batches(rows, schema: str) -> Iterator[pa.RecordBatch]:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    fields = pa.schema([(n, kinds[k]) for n, k in (f.split() for f in schema.split(", "))])
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += sum(len(v) for v in row if isinstance(v, (bytes, str)))
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), fields)], schema=fields)
            part, size = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), fields)], schema=fields)


def _record_id(archive: str, position: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{position}')}>"


def _warc_date(date: str) -> str:
    try:
        return datetime.strptime(date[:14].ljust(14, "0"), "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return "1970-01-01T00:00:00Z"


def warc_record(archive: str, position: int, fields: dict[str, str], block: bytes, refers_to: tuple[str, int] | None) -> bytes:
    """The WARC record of one ARC record; ``refers_to`` is the place of the response it revisits."""
    head, payload = _split_http(block)
    named = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": _record_id(archive, position),
        "WARC-Target-URI": fields["url"],
        "WARC-Date": _warc_date(fields["date"]),
        "WARC-IP-Address": fields["ip"],
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response" if head else fields["type"],
    }
    if refers_to:
        block = head
        named |= {"WARC-Refers-To": _record_id(*refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    named["Content-Length"] = str(len(block))
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in named.items()), "\r\n"]).encode() + block + b"\r\n"


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, first_by: str = "") -> None:
    """Writes the records of the ARC files in one folder as gzipped WARC files in another.

    Of the records with equal payloads of at least ``LEAST_REVISIT`` bytes one is a ``response`` and
    the others are ``revisit`` records that refer to it; smaller payloads are all responses.  The
    response is the record with the smallest number in the HTTP header ``first_by``, then the first
    by archive name and offset.  An ARC date that is no date becomes the start of 1970.  File names
    must differ, as they do in a crawl.
    """
    steps = StepTables(spark, "arc")
    order = F.lit(0).cast("bigint")
    if first_by:
        order = F.regexp_extract(F.col("head").cast("string"), rf"(?im)^{re.escape(first_by)}: *(-?\d+)", 1).try_cast("bigint")
    place = F.struct(order.isNull().alias("unknown"), order.alias("order"), "archive", "position")
    large = steps.save("records", scan_arc(spark, arc_path).where(F.col("payload_bytes") >= LEAST_REVISIT)
                       .select("payload_digest", place.alias("place")))
    # one short row for each repeated payload, written so that a payload most pages share can be split
    first = steps.save("first", large.groupBy("payload_digest").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisits = (large.join(first, "payload_digest").where("place != first").groupBy("place.archive")
                .agg(F.collect_list(F.struct("place.position", F.col("first.archive").alias("to_archive"), F.col("first.position").alias("to_position")))
                     .alias("revisits")))

    def convert(batches):
        for batch in batches:
            for name, data, revisits in zip(*(batch.column(c) for c in ("path", "content", "revisits"))):
                archive = _archive_name(name.as_py())
                to = {r["position"]: (r["to_archive"], r["to_position"]) for r in revisits.as_py() or []}
                yield from _batches(((warc_record(archive, at, fields, block, to.get(at)),)
                                     for at, fields, block in parse_arc(data.as_py())), "record binary")

    files = _files(spark, arc_path)
    typed = files.join(revisits.hint("shuffle_hash"), F.substring_index("path", "/", -1) == revisits["archive"], "left")
    # the text writer stores the bytes as they are; with its line end a record ends in two line breaks
    (typed.select("path", "content", "revisits").mapInArrow(convert, "record binary").select(F.col("record").cast("string"))
     .write.options(lineSep="\r\n", compression="gzip", maxRecordsPerFile=RECORDS_PER_ARCHIVE, **FAST_GZIP).text(warc_path))
    steps.drop("records", "first")


def parse_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(named fields in lower case, block)`` of each record."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        if not data.startswith(b"WARC/", at) or end < 0:
            raise ValueError(f"no WARC record at byte {at}")
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        begin, length = end + 4, int(fields["content-length"])
        if len(data) < begin + length:
            raise ValueError(f"WARC record at byte {at} is cut off")
        yield fields, data[begin:begin + length]
        at = begin + length
        while data.startswith(b"\r\n", at):
            at += 2


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files in a folder, plain or gzipped.

    ``payload_digest`` is the bare hexadecimal digest of the record's full payload, which a revisit
    only declares.
    """
    def parse(batches):
        for batch in batches:
            for data in batch.column("content"):
                yield from _batches((
                    (f["warc-record-id"], f["warc-type"], f.get("warc-target-uri"), f.get("warc-date"), f.get("warc-refers-to"),
                     *_split_http(block), f.get("warc-payload-digest", "").removeprefix("sha256:"))
                    for f, block in parse_warc(data.as_py())), WARC_RECORD)

    return _files(spark, path).mapInArrow(parse, WARC_RECORD)

"""Converting legacy ARC archives to WARC, and reading both.

An ARC archive begins with a version block that names the fields of the header lines
in it; each header line ends with the length of the record that follows. A WARC record
needs more than that: an identifier, a type, a full timestamp and a digest, which are
made from what the ARC record has. Records with equal payloads are written once; the
others refer to that one.

Archives are read whole by one task each. They are made to be small for that reason,
usually about 100 MB.
"""

from __future__ import annotations

import gzip
import re
from base64 import b32encode
from collections.abc import Callable, Iterator
from hashlib import sha1
from io import BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.llm.storage import saved

#: Names of the header fields by ARC version, for archives that do not state them.
ARC_FIELDS = {
    "1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    "2": [
        "URL", "IP-address", "Archive-date", "Content-type", "Result-code",
        "Checksum", "Location", "Offset", "Filename", "Archive-length",
    ],
}

_ARC_SCHEMA = (
    "archive string, offset long, version string, url string, ip string, date string, "
    "content_type string, status string, http_header string, payload binary, "
    "payload_bytes long, payload_digest string"
)
_WARC_SCHEMA = "fields map<string, string>, payload binary, payload_bytes long, payload_digest string"
_ROWS = 256
_BYTES = 8 << 20


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _opened(content: bytes) -> BinaryIO:
    raw = BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def _exactly(archive: BinaryIO, size: int) -> bytes:
    data = archive.read(size)
    if len(data) < size:
        raise ValueError(f"the archive ends {size - len(data)} bytes before the end of a record")
    return data


def _http_parts(block: bytes) -> tuple[bytes, bytes]:
    """Header and payload of an HTTP response; without a status line all is payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def arc_records(archive: BinaryIO) -> Iterator[tuple[int, str, dict[str, str], bytes]]:
    """Offset, version, header fields and content of each record, the version block first."""
    at, version, names = 0, "", ARC_FIELDS["1"]
    while line := archive.readline():
        if line.strip():
            values = line.decode("utf-8", "replace").rstrip("\r\n")
            size = int(values.rpartition(" ")[2])
            content = _exactly(archive, size)
            if not version:
                version, _, rest = content.decode("utf-8", "replace").partition(" ")
                stated = rest.split("\n")[1:2]
                names = stated[0].split() if stated and stated[0].strip() else ARC_FIELDS[version]
            # Only the URL may hold spaces, and it comes first.
            fields = dict(zip(names, values.rsplit(" ", len(names) - 1), strict=True))
            yield at, version, fields, content
            at += size
        at += len(line)


def warc_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of each record."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip()] = value.strip()
        yield fields, _exactly(archive, int(fields["Content-Length"]))


Row = tuple[object, ...]


def _reader(
    rows_of: Callable[[str, bytes], Iterator[Row]], schema: pa.Schema
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads archives record by record and passes them on in batches of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                rows: list[Row] = []
                size = 0
                for row in rows_of(path.as_py(), content.as_py()):
                    rows.append(row)
                    size += len(row[schema.get_field_index("payload")] or b"")
                    if len(rows) == _ROWS or size > _BYTES:
                        yield _batch(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, schema)

    return run


def _batch(rows: list[Row], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), schema.types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all ARC archives in ``path``, plain or compressed, version blocks included.

    Without ``payloads`` that column is null, which spares moving them; their size and
    digest are always given. A record that is cut off or lacks its length is an error.
    """

    def rows_of(name: str, content: bytes) -> Iterator[Row]:
        for at, version, fields, block in arc_records(_opened(content)):
            header, payload = _http_parts(block)
            yield (
                name.rpartition("/")[2], at, version, fields["URL"], fields.get("IP-address"),
                fields.get("Archive-date"), fields.get("Content-type"), fields.get("Result-code"),
                header.decode("latin-1"), payload if payloads else None, len(payload), payload_digest(payload),
            )

    text, number = pa.string(), pa.int64()
    types = [text, number, *[text] * 7, pa.binary(), number, text]
    names = [x.split()[0] for x in _ARC_SCHEMA.split(", ")]
    schema = pa.schema(list(zip(names, types, strict=True)))
    return _archives(spark, path).mapInArrow(_reader(rows_of, schema), _ARC_SCHEMA)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all WARC archives in ``path``: their fields and, as in ``read_arc``, payloads."""

    def rows_of(name: str, content: bytes) -> Iterator[Row]:
        for fields, block in warc_records(_opened(content)):
            payload = _http_parts(block)[1]
            yield list(fields.items()), payload if payloads else None, len(payload), payload_digest(payload)

    text = pa.string()
    types = [pa.map_(text, text), pa.binary(), pa.int64(), text]
    schema = pa.schema(list(zip(["fields", "payload", "payload_bytes", "payload_digest"], types, strict=True)))
    return _archives(spark, path).mapInArrow(_reader(rows_of, schema), _WARC_SCHEMA)


def _record_id(archive: str = "archive", offset: str = "offset") -> Column:
    """A UUID that depends on the place of the record alone, so that reruns agree."""
    code = F.sha1(F.concat_ws(":", archive, offset).cast("binary"))
    parts = [F.substring(code, a, n) for a, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    uuid = F.concat_ws("-", parts[0], parts[1], F.concat(F.lit("5"), parts[2]), F.concat(F.lit("8"), parts[3]), parts[4])
    return F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing where there is no value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def arc_to_warc(
    spark: SparkSession, source: str, target: str, capture: Column, compression: str = "gzip"
) -> None:
    """Convert all ARC archives in folder ``source`` to WARC archives in the new folder ``target``.

    ``capture`` is a number for each record, from the columns of ``read_arc``. Of records
    with equal payloads the one with the largest number becomes the response and the
    others revisit it; records without a number are all responses. The numbers, and the
    size of the payload that a revisit stands for, are kept in fields of their own.
    Version blocks become ``warcinfo`` records. A file is one compressed stream; for
    tools that want each record compressed by itself, set ``compression`` to ``none``.
    """
    block = F.col("url").startswith("filedesc:")
    number = F.when(~block, capture.cast("long"))
    small = read_arc(spark, source, payloads=False).where(number.isNotNull())
    small = small.select("archive", "offset", "payload_digest", number.alias("capture"), _record_id().alias("id"))
    small = saved(small, "arc-records")
    first = small.groupBy("payload_digest").agg(F.max(F.struct("capture", "id")).alias("first"))
    again = small.join(first, "payload_digest").where(F.col("capture") < F.col("first.capture"))
    again = again.select("archive", "offset", "first")

    records = read_arc(spark, source).withColumn("capture", number).join(again, ["archive", "offset"], "left")
    revisit = F.col("first").isNotNull()
    kind = F.when(block, "warcinfo").when(revisit, "revisit").otherwise("response")
    http = F.length("http_header") > 0
    mime = F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type"))
    # Binary data passes through the text writer unchanged.
    head = F.encode("http_header", "ISO-8859-1")
    content = F.when(revisit, head).otherwise(F.concat(head, F.col("payload")))
    when = F.regexp_replace(
        F.rpad("date", 14, "0"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z"
    )
    digest = F.concat(F.lit("sha1:"), F.col("payload_digest"))
    profile = F.when(revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")
    header = F.concat(
        F.lit("WARC/1.0\r\n"),
        _field("WARC-Type", kind),
        _field("WARC-Record-ID", _record_id()),
        _field("WARC-Date", when),
        _field("WARC-Target-URI", F.when(~block, F.col("url"))),
        _field("WARC-IP-Address", F.when(~block, F.col("ip"))),
        _field("WARC-Payload-Digest", F.when(~block, digest)),
        _field("WARC-Profile", profile),
        _field("WARC-Refers-To", F.col("first.id")),
        _field("Capture-Number", F.col("capture")),
        _field("Refers-To-Capture-Number", F.col("first.capture")),
        _field("Payload-Length", F.when(~block, F.col("payload_bytes"))),
        _field("Content-Type", mime),
        _field("Content-Length", F.octet_length(content)),
        F.lit("\r\n"),
    )
    written = F.concat(F.encode(header, "UTF-8"), content).cast("string").alias("record")
    records.select(written).write.option("lineSep", "\r\n\r\n").text(target, compression=compression)


def captures(spark: SparkSession, path: str) -> DataFrame:
    """The captures in WARC archives made by ``arc_to_warc``, with what each revisit refers to.

    Size and digest are those of the full payload: of responses they are measured, of
    revisits they are taken from the header.
    """
    field = F.col("fields").getItem
    revisit = field("WARC-Type") == "revisit"
    digest = F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "")
    return (
        read_warc(spark, path, payloads=False)
        .where(field("WARC-Type").isin("response", "revisit"))
        .select(
            field("Capture-Number").cast("long").alias("capture"),
            F.when(revisit, field("Payload-Length").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
            F.when(revisit, digest).otherwise(F.col("payload_digest")).alias("payload_digest"),
            field("WARC-Type").alias("record_type"),
            field("Refers-To-Capture-Number").cast("long").alias("refers_to"),
            field("WARC-Record-ID").alias("record_id"),
            field("WARC-Target-URI").alias("url"),
            field("WARC-Date").alias("date"),
        )
    )

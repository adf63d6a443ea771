"""Conversion of legacy ARC web archives to WARC.

An ARC file starts with a version block that names its format version and the
fields of its record lines; every record is one such line and as many bytes as
its length field declares. The converter reads versions 1 and 2, gives each
record an identifier, a timestamp, a type and a digest as WARC wants them, and
stores payloads that the archives hold more than once only the first time.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.llm.storage import stored
from tripstack.sinks.files import open_filesystem, qualified_uri

LEAST_BYTES = 100
"""Shorter payloads are stored each time; a reference would take as much room."""
SLICE_BYTES = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArcRecord(NamedTuple):
    url: str
    date: str
    mime: str
    head: bytes
    payload: bytes


def parse_arc(content: bytes) -> Iterator[ArcRecord]:
    """The records of one uncompressed ARC file, after its version block.

    Version 1 lines have the fields URL, IP-address, Archive-date, Content-type
    and Archive-length; version 2 lines have five more before the length. Raises
    ValueError where the file does not hold what it declares.
    """
    at = 0
    fields = 0
    while at < len(content):
        end = content.find(b"\n", at)
        if end < 0:
            raise ValueError("the last record line has no end")
        line, at = content[at:end], end + 1
        if not line.strip():
            continue
        parts = line.decode("utf-8", "replace").split(" ")
        if not parts[-1].strip().isdigit():
            raise ValueError(f"no length in the record line {line[:200]!r}")
        size = int(parts[-1])
        if at + size > len(content):
            raise ValueError(f"a record declares {size} bytes, but the file ends before")
        block, at = content[at : at + size], at + size
        if not fields:
            version = block.split(b" ", 1)[0]
            if not line.startswith(b"filedesc:") or version not in (b"1", b"2"):
                raise ValueError("not an ARC file of version 1 or 2")
            fields = {b"1": 5, b"2": 10}[version]
            continue
        if len(parts) != fields:
            raise ValueError(f"{len(parts)} fields in a record line where {fields} are declared")
        cut = re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
        head, payload = (block[: cut.end()], block[cut.end() :]) if cut else (b"", block)
        yield ArcRecord(parts[0], parts[2], parts[3], head, payload)


def header(head: bytes, name: str) -> str | None:
    """The value of a header line; names match in any case."""
    found = re.search(rb"(?im)^" + re.escape(name.encode()) + rb":[ \t]*([^\r\n]*)", head)
    return found.group(1).decode("utf-8", "replace").strip() if found else None


def record_number(head: bytes, id_header: str) -> int | None:
    """The whole number in the header line ``id_header``, or None where there is none."""
    number = header(head, id_header)
    return int(number) if number and re.fullmatch(r"-?[0-9]+", number) else None


RECORDS = "id long, url string, date string, head binary, payload binary, digest string"


def _read_arcs(id_header: str):
    def run(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for r in parse_arc(content.as_buffer().to_pybytes()) if content.is_valid else ():
                    number = record_number(r.head, id_header)
                    rows.append((number, r.url, r.date, r.head, r.payload, hashlib.sha256(r.payload).hexdigest()))
                    held += len(r.payload)
                    if held > SLICE_BYTES:
                        yield _record_batch(rows)
                        rows, held = [], 0
                yield _record_batch(rows)

    return run


_KINDS = (pa.int64(), pa.string(), pa.string(), pa.binary(), pa.binary(), pa.string())


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(_KINDS)
    names = [field.split()[0] for field in RECORDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, _KINDS)], names)


def record_id(digest: str, number: int | None, url: str) -> str:
    """An identifier that depends on the record alone, so that a repeated task writes the same one."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{number} {digest} {url}')}>"


def warc_date(date: str) -> str:
    """``yyyyMMddHHmmss`` as an ISO 8601 time; missing digits count as the earliest time."""
    digits = re.sub(r"\D", "", date)[:14]
    digits += "00010101000000"[len(digits) :]
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:]}Z"


def warc_record(row: dict) -> bytes:
    """One WARC record: a response with its payload, or a revisit that refers to the first response."""
    revisit = row["first_id"] is not None
    block = row["head"] if revisit else row["head"] + row["payload"]
    http = row["head"].startswith(b"HTTP/")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response' if http else 'resource'}",
        f"WARC-Record-ID: {record_id(row['digest'], row['id'], row['url'])}",
        f"WARC-Date: {warc_date(row['date'])}",
        f"WARC-Target-URI: {row['url']}",
        f"WARC-Payload-Digest: sha256:{row['digest']}",
        f"Content-Type: {'application/http; msgtype=response' if http else 'application/octet-stream'}",
    ]
    if revisit:
        lines += [
            f"WARC-Profile: {REVISIT_PROFILE}",
            f"WARC-Refers-To: {record_id(row['digest'], row['first_id'], row['first_url'])}",
            f"WARC-Refers-To-Target-URI: {row['first_url']}",
            f"WARC-Refers-To-Payload-Length: {len(row['payload'])}",
        ]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write_warcs(root: str):
    def run(batches):
        fs, base = open_filesystem(root)
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        fs.create_dir(base, recursive=True)
        name, count = f"{uuid.uuid4().hex}.warc.gz", 0  # a repeated task writes a file of its own
        with fs.open_output_stream(posixpath.join(base, name), compression=None) as out:
            for batch in (b for part in ([first], batches) for b in part):
                for start in range(0, batch.num_rows, 64):
                    for row in batch.slice(start, 64).to_pylist():
                        out.write(gzip.compress(warc_record(row), 1, mtime=0))
                        count += 1
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count])], ["file", "records"])

    return run


def convert_archives(archives: DataFrame, folder: str, id_header: str, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Write the records of ARC files (column content) as compressed WARC files under ``folder``/warc.

    Returns one row per file written: file and records. Of records with equal
    payloads of at least ``least_bytes`` bytes, the one with the smallest number
    in the HTTP header ``id_header`` becomes a response and the others revisits
    of it; records without such a number are stored in full, as are all records
    that share the smallest number. A null content has
    no records; a file that is not a whole ARC file fails the job.
    """
    records = archives.select("content").mapInArrow(_read_arcs(id_header), RECORDS)
    short = records.select("id", "url", "digest", F.length("payload").alias("size"))
    large = stored(short.where("id is not null"), folder, "digests").where(F.col("size") >= least_bytes).drop("size")
    firsts = stored(large.groupBy("digest").agg(F.min(F.struct("id", "url")).alias("first")), folder, "firsts")
    again = large.join(firsts, "digest").where("id != first.id").select(
        F.col("id").alias("copy"), F.col("digest").alias("held"), F.col("first.id").alias("first_id"), F.col("first.url").alias("first_url")
    )
    same = (F.col("id") == F.col("copy")) & (F.col("digest") == F.col("held"))
    planned = records.join(again.dropDuplicates(["copy", "held"]), same, "left").drop("copy", "held")
    files = planned.mapInArrow(_write_warcs(qualified_uri(archives.sparkSession, f"{folder}/warc")), "file string, records long")
    return stored(files, folder, "files")


def read_warc(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of every record of an uncompressed WARC stream."""
    while line := source.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        fields = {}
        while (line := source.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, source.read(int(fields["content-length"]))


def _read_back(root: str, id_header: str):
    def run(batches):
        fs, base = open_filesystem(root)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows = []
                with fs.open_input_file(posixpath.join(base, name)) as raw, gzip.open(io.BufferedReader(raw)) as source:
                    for fields, block in read_warc(source):
                        cut = re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
                        head, payload = (block[: cut.end()], block[cut.end() :]) if cut else (b"", block)
                        revisit = fields["warc-type"] == "revisit"
                        rows.append(
                            {
                                "record_id": fields["warc-record-id"],
                                "id": record_number(head, id_header),
                                "payload_bytes": int(fields["warc-refers-to-payload-length"]) if revisit else len(payload),
                                "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:")
                                if revisit
                                else hashlib.sha256(payload).hexdigest(),
                                "record_type": fields["warc-type"],
                                "refers_to": fields.get("warc-refers-to"),
                            }
                        )
                yield pa.RecordBatch.from_pylist(rows, schema=_READ_BACK)

    return run


_READ_BACK = pa.schema(
    [
        ("record_id", pa.string()),
        ("id", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.string()),
    ]
)


def read_archives(files: DataFrame, folder: str, id_header: str) -> DataFrame:
    """One row per record of the WARC files: record_id, id, payload_bytes, payload_digest, record_type, refers_to.

    Length and digest of a response come from the payload that its file holds,
    those of a revisit from its header. refers_to is the record_id of the
    response that a revisit stands for, else null.
    """
    root = qualified_uri(files.sparkSession, f"{folder}/warc")
    schema = "record_id string, id long, payload_bytes long, payload_digest string, record_type string, refers_to string"
    names = files.select("file").repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return names.mapInArrow(_read_back(root, id_header), schema)


def revisited_numbers(records: DataFrame, folder: str) -> DataFrame:
    """``records`` as read back, with refers_to the number (id) of the response that a revisit stands for."""
    records = stored(records, folder, "records")
    responses = records.where("record_type = 'response'").select(F.col("record_id").alias("named"), F.col("id").alias("first"))
    responses = stored(responses.distinct(), folder, "responses")
    found = records.join(responses, F.col("refers_to") == F.col("named"), "left").drop("named", "refers_to")
    return found.withColumnRenamed("first", "refers_to")

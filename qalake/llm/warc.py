"""Web archives: pages written as WARC records and read back one record at a time.

Every record is a gzip member of its own.  The reader inflates an archive block by block, takes a
record's block by its content length and checks the digests, so its memory follows the largest
record and not the archive.  Archives are named by the task attempt that wrote them, and only those
of successful tasks are listed; a lost executor leaves at most an unlisted file.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake.llm.graph import add_least
from qalake.llm.words import slices
from qalake.session import new_run_dir, ship_package, stored
from qalake.sources.files import FileAccess

READ_BYTES = 1 << 16
_PAGE = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PRINTABLE = "".join(map(chr, range(33, 127)))


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_record(page_id: str, url: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One gzip member: a response, or a revisit of the page `refers_to` without the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_PAGE}{quote(page_id, safe='')}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=_PRINTABLE),
        "WARC-Payload-Digest": "sha1:" + digest(payload),
    }
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": f"<{_PAGE}{quote(refers_to, safe='')}>", "WARC-Profile": _PROFILE}
    fields |= {"WARC-Block-Digest": "sha1:" + digest(block), "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


class _Members:
    """The inflated bytes of a stream of gzip members, a member at a time."""

    def __init__(self, stream):
        self.stream, self.left, self.raw = stream, b"", b""

    def start(self) -> bool:
        """Go to the next member; false at the end of the archive."""
        self.raw = self.raw or self.stream.read(READ_BYTES)
        self.inflater, self.left = zlib.decompressobj(31), b""
        return bool(self.raw)

    def more(self) -> bytes:
        """The next piece of this member, or nothing at its end."""
        while not self.inflater.eof:
            raw = self.raw or self.stream.read(READ_BYTES)
            if not raw:
                raise EOFError("the archive ends inside a record")
            piece = self.inflater.decompress(raw, READ_BYTES * 16)
            self.raw = self.inflater.unused_data if self.inflater.eof else self.inflater.unconsumed_tail
            if piece:
                return piece
        return b""

    def until(self, mark: bytes) -> bytes:
        while mark not in self.left:
            if not (piece := self.more()):
                raise EOFError("a record ends inside its header")
            self.left += piece
        found, _, self.left = self.left.partition(mark)
        return found

    def exactly(self, size: int) -> bytes:
        pieces, have = [self.left], len(self.left)
        while have < size:
            if not (piece := self.more()):
                raise EOFError("a record is shorter than its content length")
            pieces.append(piece)
            have += len(piece)
        data = b"".join(pieces)
        self.left = data[size:]
        return data[:size]


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(stream) -> Iterator[dict]:
    """The records of one archive in order, with `verified`: whether the digests hold."""
    members = _Members(stream)
    while members.start():
        warc = _fields(members.until(b"\r\n\r\n"))
        block = members.exactly(int(warc["content-length"]))
        while members.more():  # the blank lines that end a record
            pass
        head, _, payload = block.partition(b"\r\n\r\n")
        revisit = warc["warc-type"] == "revisit"
        promised = warc["warc-payload-digest"].removeprefix("sha1:")
        yield {
            "page_id": unquote(warc["warc-record-id"].strip("<>").removeprefix(_PAGE)),
            "url": warc.get("warc-target-uri"),
            "record_type": warc["warc-type"],
            "refers_to": unquote(warc["warc-refers-to"].strip("<>").removeprefix(_PAGE)) if revisit else None,
            "payload_bytes": int(_fields(head)["content-length"]),
            "payload_digest": promised,
            "verified": warc["warc-block-digest"] == "sha1:" + digest(block) and (revisit or promised == digest(payload)),
            "payload": None if revisit else payload,
        }


def write_archives(pages: DataFrame, min_revisit_bytes: int = 0, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Write every page as a record and return the archives: `path` and `records`.

    Of pages with the same payload of at least `min_revisit_bytes`, that with the smallest id is a
    response and pages with other ids revisit it.  A null page is an empty payload; rows with a null
    id are responses.  Other columns are left out.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder, files = new_run_dir(spark, "archives"), FileAccess()
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html_column).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).alias("id"), F.coalesce(F.col(url_column).cast("string"), F.lit("")).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    digests = rows.where(F.octet_length("payload") >= min_revisit_bytes).select("id", "digest")
    revisits = add_least(digests, "digest", F.col("id"), F.col("id")).where("id > least").select("id", "digest", F.col("least").alias("refers_to")).distinct()
    planned = rows.join(revisits, ["id", "digest"], "left").select(F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "url", "payload", F.col("refers_to").cast("string"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = files(folder)
        target.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        n = 0
        with target.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in slices(batches, "payload"):
                for row in zip(*(batch.column(c).to_pylist() for c in ("id", "url", "payload", "refers_to"))):
                    out.write(make_record(*row, date))
                    n += 1
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": pa.array([n], pa.int64())})

    return stored(planned.mapInArrow(write, "path string, records long"), "archive-list")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the archives whose `path` is listed, each by one task from its beginning to its end.

    Returns a row per record: `page_id` (text; empty if the page had none), `url`, `record_type`,
    `refers_to`, `payload_bytes`, `payload_digest` (base32 SHA-1), `verified` and, on request, the
    `payload`, null for revisits.
    """
    ship_package(archives.sparkSession)
    files = FileAccess()
    columns = {"page_id": pa.string(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "verified": pa.bool_()}
    columns |= {"payload": pa.binary()} if payloads else {}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                source, name = files(path)
                with source.open_input_stream(name, compression=None) as stream:
                    rows, size = [], 0
                    for record in read_records(stream):
                        rows.append(record)
                        size += len(record["payload"] or b"") * payloads + 500
                        if not payloads:
                            record["payload"] = None
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, pa.schema(columns))
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, pa.schema(columns))

    schema = "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, verified boolean" + ", payload binary" * payloads
    # A given number of partitions, as adaptive execution would join those of a few short paths.
    return archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(read, schema)

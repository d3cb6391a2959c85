"""WARC archives with an index: write records, then fetch chosen ones by byte range.

Every record is a gzip member of its own, so it can be read without its
neighbours. Writing returns an index row per record (archive, offset, length,
URL, payload digest). Reading starts from index rows: they are sorted by
archive and offset, ranges that lie close together are fetched in one request,
and each record is parsed from its own bytes.

Pages with equal payloads are stored once, as a ``response``; the others become
``revisit`` records that refer to it. Archives are written straight to the
storage that ``root`` names (a shared folder, HDFS or an object store). A task
that runs again writes new files, and the index only names those of the attempt
that succeeded.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package

ARCHIVE_BYTES = 1 << 30  # begin a new archive beyond this size
GAP_BYTES = 1 << 16  # fetch two records at once if no more than this lies between them
TASK_BYTES = 1 << 25  # compressed records that one task reads back, about
SALTS = 16  # tasks that share the pages of a frequent payload
FETCH_BYTES = 1 << 23  # most bytes fetched at once, unless one record is longer
INDEX = "archive string, offset long, length long, page_id long, url string, payload_digest string, record_type string"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def storage(path: str) -> tuple[FileSystem, str]:
    """File system and path for a URI or an absolute local path."""
    return FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and path[6] != "/" else path)


def _page_uri(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def _page_of(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:x-page:").removesuffix(">")
    return int(number) if number else None


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, written: str) -> tuple[bytes, str]:
    """One uncompressed WARC record and its payload digest; a revisit holds no payload."""
    digest = b32encode(hashlib.sha1(payload).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _page_uri(page_id),
        "WARC-Date": written,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": _page_uri(refers_to) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", digest


def parse_record(raw: bytes) -> dict:
    """Fields of one uncompressed record; raises ``ValueError`` if a stored payload doesn't match its digest."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "page_id": _page_of(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": _page_of(fields.get("WARC-Refers-To")),
        "payload_bytes": int(http.rpartition(b": ")[2]),
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def mark_revisits(pages: DataFrame, payload: str = "html", min_bytes: int = 0) -> DataFrame:
    """``page_id, url, payload, first``: ``first`` is the page that holds the same payload, null for that page itself.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest id holds it. Repeated rows of that page, and pages without an
    id whose payload no numbered page has, are all stored in full. A null
    payload is empty.
    """
    own = pages.select("page_id", "url", F.coalesce(F.col(payload), F.lit("")).alias("payload"))
    own = own.withColumn("digest", F.sha1("payload"))
    same = own.where(F.octet_length("payload") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
    # The pages of a frequent payload are dealt over many tasks; payloads of a single page need no partner.
    holders = same.where("n > 1").select("digest", "holder", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    joined = own.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int")).join(holders, ["digest", "salt"], "left")
    return joined.select("page_id", "url", "payload", F.when(~F.col("holder").eqNullSafe(F.col("page_id")), F.col("holder")).alias("first"))


def write(pages: DataFrame, root: str, payload: str = "html", min_bytes: int = 0) -> DataFrame:
    """Archive every page under the new folder ``root`` and return the stored index."""
    spark = pages.sparkSession
    ship_package(spark)
    written = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = storage(root)
        files.create_dir(folder, recursive=True)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                rows = []
                for page_id, url, text, first in zip(*(c.to_pylist() for c in batch.columns)):
                    if out is None or at > ARCHIVE_BYTES:
                        if out:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = files.open_output_stream(f"{folder}/{name}", compression=None)
                    record, digest = format_record(page_id, url, text.encode(), first, first is not None, written)
                    member = zlib.compressobj(6, zlib.DEFLATED, 31)
                    data = member.compress(record) + member.flush()
                    out.write(data)
                    rows.append((name, at, len(data), page_id, url, digest, "response" if first is None else "revisit"))
                    at += len(data)
                columns = list(zip(*rows)) or [()] * 7
                kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], [f.split()[0] for f in INDEX.split(", ")])
        finally:
            if out:
                out.close()

    mark_revisits(pages, payload, min_bytes).mapInArrow(run, INDEX).write.parquet(f"{root}/index")
    return spark.read.parquet(f"{root}/index")


def fetches(rows: Iterable[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join sorted ``(archive, offset, length)`` rows into ``(archive, begin, end, ranges)`` to fetch at once."""
    held: tuple[str, int, int, list] | None = None
    for archive, offset, length in rows:
        end = offset + length
        if held and held[0] == archive and offset - held[2] <= GAP_BYTES and end - held[1] <= FETCH_BYTES:
            held[3].append((offset, length))
            held = (archive, held[1], max(end, held[2]), held[3])
        else:
            if held:
                yield held
            held = (archive, offset, end, [(offset, length)])
    if held:
        yield held


def read(index: DataFrame, root: str) -> DataFrame:
    """The records that the rows of ``index`` point to, with payloads; revisits have none."""
    ship_package(index.sparkSession)
    names = [f.split()[0] for f in RECORD.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = storage(root)
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        opened, source = "", None
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        for archive, begin, end, ranges in fetches(rows):
            if archive != opened:
                if source:
                    source.close()
                opened, source = archive, files.open_input_file(f"{folder}/{archive}")
            source.seek(begin)
            data = source.read(end - begin)
            found = [parse_record(zlib.decompress(data[o - begin : o - begin + n], 31)) for o, n in ranges]
            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in found], t) for n, t in zip(names, kinds)], names)
        if source:
            source.close()

    stored = index.agg(F.sum("length")).first()[0] or 0
    tasks = stored // TASK_BYTES + 1
    wanted = index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
    return wanted.sortWithinPartitions("archive", "offset").mapInArrow(run, RECORD)

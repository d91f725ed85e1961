"""Deterministic WARC archives of crawled pages, written in shards and read back.

Pages are sorted by ``page_id`` over all shards. Every record is a gzip member of its own, with headers and digests
made anew from the payload, so equal input gives equal bytes. A page whose payload equals that of a page with a smaller
id becomes a revisit record without a body. A file is closed once its compressed size passes a limit.

Tasks write under temporary names, rename each finished file after its first record, and report it. The manifest, a
table that Spark commits at once, lists the files that count. A task that runs again makes the same file under the same
name, and unlisted files are never read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.batches import slices, small_enough

FILE_BYTES = 1 << 30
DATE = "1970-01-01T00:00:00Z"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str, repeat: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}/{repeat}')}>"


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                revisit: bool, repeat: int = 0, date: str = DATE) -> bytes:
    """One compressed record. A revisit keeps the HTTP headers, and with them the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    headers = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _record_id(page_id, digest, repeat),
        "WARC-Date": date, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}", "Content-Type": "application/http; msgtype=response",
        "Page-ID": "" if page_id is None else page_id,
    }
    if revisit:
        headers |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": _record_id(refers_to, digest, 0),
                    "Refers-To-Page-ID": "" if refers_to is None else refers_to}
    headers["Content-Length"] = len(block)
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v != "") + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)  # 31: a gzip member whose header has no time
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def read_records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(headers, block)`` of each record of an open archive."""
    unpacker, data = zlib.decompressobj(31), b""
    parts: list[bytes] = []
    while True:
        data = data or file.read(1 << 20)
        if not data:
            if parts:
                raise ValueError("the archive ends inside a record")
            return
        parts.append(unpacker.decompress(data))
        data = b""
        if unpacker.eof:
            data = unpacker.unused_data
            head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
            lines = head.decode().split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines[1:])
            yield headers, rest[:int(headers["Content-Length"])]
            unpacker, parts = zlib.decompressobj(31), []


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record for each row of ``pages`` (``page_id, url, html``); returns the manifest of files.

    The payload is ``html`` in UTF-8; null counts as empty. Of equal payloads of at least ``least_bytes`` bytes, the page
    with the smallest id is the response, and the others refer to it; shorter ones are all responses. Of rows that repeat
    the id as well, the first is the response. Rows with a null id come last and are responses. ``folder`` must be new
    and shared.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    payloads = pages.select("page_id", F.unhex(F.sha1(F.encode("html", "UTF-8"))).alias("sha1"),
                            F.octet_length("html").alias("size"))
    firsts = payloads.where(F.col("size") >= least_bytes).groupBy("sha1").agg(
        F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = payloads.join(firsts, "sha1").where("page_id IS NOT NULL").groupBy("page_id", "sha1").agg(
        F.first("first_id").alias("first_id"))
    repeated.write.parquet(f"{folder}/repeats")
    repeated = small_enough(pages.sparkSession.read.schema(repeated.schema).parquet(f"{folder}/repeats"))
    marked = pages.withColumn("sha1", F.unhex(F.sha1(F.encode("html", "UTF-8")))).join(
        repeated.withColumn("known", F.lit(True)), ["page_id", "sha1"], "left")
    ordered = marked.select("page_id", "url", "html", "first_id", "known").repartitionByRange(
        F.col("page_id").asc_nulls_last()).sortWithinPartitions(F.col("page_id").asc_nulls_last(), "html", "url")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/data")
        attempt, sink, name, size, count, last, repeat = uuid.uuid4().hex, None, "", 0, 0, None, 0

        def finished() -> pa.RecordBatch:
            sink.close()
            if store.get_file_info(f"{root}/data/{name}").type == fs.FileType.NotFound:
                store.move(f"{root}/data/{name}.{attempt}", f"{root}/data/{name}")
            return pa.RecordBatch.from_pydict({"file": [f"data/{name}"], "n_records": [count], "n_bytes": [size]})

        for batch in slices(batches, "html", 1 << 22):
            for page_id, url, html, first_id, known in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                payload = html.encode()
                digest = payload_digest(payload)
                repeat = repeat + 1 if last == (page_id, digest) else 0
                last = page_id, digest
                revisit = bool(known) and (first_id != page_id or repeat > 0)
                if sink is None:
                    name, size, count = f"pages-{page_id}-{digest}-{repeat}.warc.gz", 0, 0
                    sink = store.open_output_stream(f"{root}/data/{name}.{attempt}", compression=None)
                record = make_record(page_id, url, payload, digest, first_id, revisit, repeat)
                sink.write(record)
                size, count = size + len(record), count + 1
                if size >= file_bytes:
                    yield finished()
                    sink = None
        if sink is not None:
            yield finished()

    ordered.mapInArrow(run, "file string, n_records long, n_bytes long").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to, url`` of each record in the listed files.

    Size and digest are those of the full payload, also for revisits. A record whose block does not have the digest
    in its header is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])
        for batch in batches:
            for name in batch["file"].to_pylist():
                rows = []
                with store.open_input_stream(f"{root}/{name}", compression=None) as file:
                    for headers, block in read_records(file):
                        if headers["WARC-Block-Digest"] != f"sha1:{payload_digest(block)}":
                            raise ValueError(f"{name}: {headers['WARC-Record-ID']} is damaged")
                        http = dict(x.split(": ", 1) for x in block.partition(b"\r\n\r\n")[0].decode().split("\r\n")[1:])
                        number = lambda key, headers=headers: int(headers[key]) if key in headers else None
                        rows.append({
                            "page_id": number("Page-ID"), "payload_bytes": int(http["Content-Length"]),
                            "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                            "record_type": headers["WARC-Type"], "refers_to": number("Refers-To-Page-ID"),
                            "url": headers.get("WARC-Target-URI")})
                        if len(rows) == 50_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = manifest.select("file").repartition(max(1, manifest.count()))
    return files.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                 "refers_to long, url string")

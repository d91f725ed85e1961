"""Token id files: patched frame-of-reference blocks with an index, written and read in parallel.

A file holds the ids of consecutive documents, in this order:

* blocks of 4,096 ids. A block stores its smallest id, the width in bits that fits a given share of the differences to
  it, the differences packed at that width, and a list of exceptions (place, full difference) for the larger ones;
* the index: the byte at which each block starts, then each document's id and number of tokens;
* a footer with the counts and the magic bytes.

Tasks write under names of their own and report them; the manifest, a table that Spark commits at once, lists the files
that count. A task that is run again writes a new file, and the files of lost tasks are never listed.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.batches import slices
from turnout.llm.token_ids import token_encoder

MAGIC = b"PFORIDS1"
BLOCK = 4096
LANES = BLOCK // 64
FITTING_SHARE = 0.95
FILE_TOKENS = 1 << 28
END_ID = 0
_HEADER = struct.Struct("<IHHI")  # smallest id, width, exceptions, ids in use
_FOOTER = struct.Struct("<QQQ8s")  # blocks, documents, byte at which the index starts


def pack(ids: np.ndarray, share: float = FITTING_SHARE) -> list[bytes]:
    """The blocks of a run of unsigned 32-bit ids; the last one may be short."""
    count = -(-len(ids) // BLOCK)
    if not count:
        return []
    padded = np.concatenate([ids, np.full(count * BLOCK - len(ids), ids[-1], ids.dtype)]).reshape(count, BLOCK)
    low = padded.min(axis=1)
    over = padded - low[:, None]
    place = min(BLOCK - 1, int(share * BLOCK))
    fitting = np.partition(over, place, axis=1)[:, place]
    widths = np.maximum(1, np.ceil(np.log2(fitting.astype(np.float64) + 1)).astype(np.int64))
    out: list[bytes] = [b""] * count
    for width in np.unique(widths).tolist():
        chosen = np.flatnonzero(widths == width)
        values = over[chosen].astype(np.uint64)
        large = values >> np.uint64(width) != 0
        kept = (values & np.uint64((1 << width) - 1)).reshape(len(chosen), 64, LANES)
        words = np.zeros((len(chosen), width, LANES), dtype=np.uint64)
        for i in range(64):
            word, shift = divmod(i * width, 64)
            words[:, word] |= kept[:, i] << np.uint64(shift)
            if shift + width > 64:
                words[:, word + 1] |= kept[:, i] >> np.uint64(64 - shift)
        for k, block in enumerate(chosen.tolist()):
            at = np.flatnonzero(large[k])
            used = min(BLOCK, len(ids) - block * BLOCK)
            out[block] = b"".join([_HEADER.pack(int(low[block]), width, len(at), used), words[k].tobytes(),
                                   at.astype("<u2").tobytes(), values[k][at].astype("<u4").tobytes()])
    return out


def unpack(data: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that begins at byte ``start``."""
    low, width, exceptions, used = _HEADER.unpack_from(data, start)
    start += _HEADER.size
    words = np.frombuffer(data, "<u8", width * LANES, start).reshape(width, LANES)
    start += words.nbytes
    over, mask = np.empty((64, LANES), dtype=np.uint64), np.uint64((1 << width) - 1)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        value = words[word] >> np.uint64(shift)
        if shift + width > 64:
            value = value | words[word + 1] << np.uint64(64 - shift)
        over[i] = value & mask
    ids = over.ravel()
    ids[np.frombuffer(data, "<u2", exceptions, start)] = np.frombuffer(data, "<u4", exceptions, start + 2 * exceptions)
    return (ids[:used] + np.uint64(low)).astype("<u4")


class TokenFileWriter:
    """Writes one file; ids are packed as they come, so only the index stays in memory."""

    def __init__(self, sink):
        self.sink, self.waiting, self.n_waiting = sink, [], 0
        self.starts, self.doc_ids, self.counts, self.at = [], [], [], 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(-1 << 63 if doc_id is None else doc_id)
        self.counts.append(len(ids) // 4)
        self.waiting.append(ids)
        self.n_waiting += len(ids) // 4
        if self.n_waiting >= 64 * BLOCK:
            self._flush(self.n_waiting // BLOCK * BLOCK)

    def _flush(self, count: int) -> None:
        ids = np.frombuffer(b"".join(self.waiting), dtype="<u4")
        for block in pack(ids[:count]):
            self.starts.append(self.at)
            self.at += len(block)
            self.sink.write(block)
        self.waiting, self.n_waiting = [ids[count:].tobytes()], len(ids) - count

    def close(self) -> None:
        self._flush(self.n_waiting)
        for values, kind in ((self.starts, "<u8"), (self.doc_ids, "<i8"), (self.counts, "<u8")):
            self.sink.write(np.array(values, dtype=kind).tobytes())
        self.sink.write(_FOOTER.pack(len(self.starts), len(self.doc_ids), self.at, MAGIC))
        self.sink.close()


def read_documents(file) -> Iterator[tuple[int | None, np.ndarray]]:
    """``(doc_id, ids)`` of each document of an open file, in order. Blocks are read as they are needed."""
    size = file.size()
    file.seek(size - _FOOTER.size)
    blocks, documents, at, magic = _FOOTER.unpack(file.read(_FOOTER.size))
    if magic != MAGIC:
        raise ValueError("not a token id file")
    file.seek(at)
    index = file.read(size - _FOOTER.size - at)
    starts = np.append(np.frombuffer(index, "<u8", blocks), np.uint64(at)).tolist()
    doc_ids = np.frombuffer(index, "<i8", documents, 8 * blocks).tolist()
    counts = np.frombuffer(index, "<u8", documents, 8 * (blocks + documents)).tolist()
    ready, block = np.zeros(0, dtype="<u4"), 0
    for doc_id, count in zip(doc_ids, counts, strict=True):
        parts, have = [ready], len(ready)
        while have < count:
            file.seek(starts[block])
            last = min(block + 16, blocks)
            data = file.read(starts[last] - starts[block])
            parts.extend(unpack(data, start - starts[block]) for start in starts[block:last])
            have += sum(map(len, parts[-(last - block):]))
            block = last
        ids = np.concatenate(parts) if len(parts) > 1 else ready
        yield None if doc_id == -1 << 63 else doc_id, ids[:count]
        ready = ids[count:]


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Write the ids of every whole ``text`` in ascending ``doc_id`` order, each document with id 0 at its end.

    Returns the manifest, read back from ``folder/manifest``: ``file, first_id, n_documents, n_tokens`` and ``start``,
    the number of ids in all files before it. Null and empty texts give the end id alone. Rows that repeat a
    ``doc_id`` follow each other, ordered by text; null ids come first. ``folder`` must be new and shared.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = token_encoder(tokenizer_path).encode, struct.pack("<I", END_ID)
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/data")
        writer, name, done = None, "", 0

        def finished() -> pa.RecordBatch:
            writer.close()
            ids = [None if i == -1 << 63 else i for i in (writer.doc_ids[0],)]
            return pa.RecordBatch.from_pydict({
                "file": [name], "first_id": pa.array(ids, pa.int64()), "part": pa.array([done], pa.int32()),
                "n_documents": [len(writer.counts)], "n_tokens": [sum(writer.counts)]})

        total = 0
        for batch in slices(batches, "text", 1 << 22):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                if writer is None:
                    name, total = f"data/{uuid.uuid4().hex}.ids", 0
                    writer = TokenFileWriter(store.open_output_stream(f"{root}/{name}", compression=None))
                ids = (encode(text) if text else b"") + end
                writer.add(doc_id, ids)
                total += len(ids) // 4
                if total >= file_tokens:
                    yield finished()
                    writer, done = None, done + 1
        if writer is not None:
            yield finished()

    spark = documents.sparkSession
    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text")
    ordered.mapInArrow(run, "file string, first_id long, part int, n_documents long, n_tokens long").write.parquet(
        f"{folder}/manifest")
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "part").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/manifest").withColumn(
        "start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read from the files that the manifest lists.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the checksum of its ids as little-endian
    unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
                with store.open_input_file(f"{root}/{name}") as file:
                    rows = []
                    for doc_id, ids in read_documents(file):
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                        start += len(ids)
                        if len(rows) == 50_000:
                            yield _table(rows)
                            rows = []
                    yield _table(rows)

    files = manifest.select("file", "start").repartition(max(1, manifest.count()))
    return files.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _table(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                      names=["doc_id", "start", "n_tokens", "ids_crc32"])

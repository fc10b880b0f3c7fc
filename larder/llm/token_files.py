"""Token ids of documents in flat files whose document boundaries are Elias-Fano coded.

A file holds the ids of consecutive documents as one array. Behind it stand the
documents' ids and the boundaries: a non-decreasing sequence of n offsets up to
u, kept as ``floor(log2(u / n))`` low bits each and one bit per document and
high step, about ``2 + log2(u / n)`` bits a document instead of 64. Every 256th
set bit's place is kept as well, so the offset of any document is found by
reading a few bytes. All numbers are little-endian.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.tokens import ByteLevelEncoder, read_tokenizer
from larder.sources.staging import staged, staging_path

MAGIC = b"EFTOKENS"
SAMPLED = 256
SLICE = 256  # documents encoded at a time
READ_IDS = 1 << 20  # ids read at a time


class EliasFano:
    """A non-decreasing sequence of integers with constant-time access."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @staticmethod
    def sizes(count: int, top: int, low_bits: int) -> tuple[int, int, int]:
        """Bytes of the low part, of the high part, and of the samples."""
        return -(-count * low_bits // 8), -(-(count + (top >> low_bits) + 1) // 8), 4 * -(-count // SAMPLED)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.int64)
        count, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(1, count)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(count)
        high = np.zeros(8 * cls.sizes(count, top, low_bits)[1], np.uint8)
        high[ones] = 1
        return cls(
            count,
            low_bits,
            np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"),
            np.packbits(high, bitorder="little"),
            ones[::SAMPLED].astype("<u4"),
        )

    def _low(self, first: int, last: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(last - first, np.int64)
        start = first * self.low_bits
        raw = np.unpackbits(self.low[start // 8 : -(-last * self.low_bits // 8)], bitorder="little")
        bits = raw[start % 8 :][: (last - first) * self.low_bits].reshape(-1, self.low_bits).astype(np.int64)
        return bits @ (np.int64(1) << np.arange(self.low_bits))

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.count:
            raise IndexError(i)
        block = i // SAMPLED
        start = int(self.samples[block])
        stop = int(self.samples[block + 1]) if block + 1 < len(self.samples) else 8 * len(self.high)
        bits = np.unpackbits(self.high[start // 8 : -(-stop // 8)], bitorder="little")
        bits[: start % 8] = 0
        one = start // 8 * 8 + int(np.flatnonzero(bits)[i % SAMPLED])
        return ((one - i) << self.low_bits) | int(self._low(i, i + 1)[0])

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.count)
        return (ones << self.low_bits) | self._low(0, self.count)


class TokenFile:
    """One file, opened for reading; ``ends[i]`` is where document i ends in the id array."""

    def __init__(self, uri: str):
        fs, path = FileSystem.from_uri(uri)
        self._file = fs.open_input_file(path)
        size = self._file.size()
        footer = self._file.read_at(56, size - 56)
        if footer[:8] != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        count, nulls, self.n_ids, width, low_bits, _ = np.frombuffer(footer, "<i8", offset=8).tolist()
        self.id_type = f"<u{width}"
        parts = [8 * count, *EliasFano.sizes(count, self.n_ids, low_bits)]
        rest = self._file.read_at(sum(parts), width * self.n_ids)
        doc_ids, low, high, samples = (
            np.frombuffer(rest, kind, n // np.dtype(kind).itemsize, sum(parts[:k]))
            for k, (n, kind) in enumerate(zip(parts, ("<i8", np.uint8, np.uint8, "<u4")))
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(count) < nulls)
        self.ends = EliasFano(count, low_bits, low, high, samples)

    def ids(self, start: int, stop: int) -> np.ndarray:
        width = np.dtype(self.id_type).itemsize
        return np.frombuffer(self._file.read_at(width * (stop - start), width * start), self.id_type)

    def document(self, i: int) -> np.ndarray:
        """The ids of document i, found through the boundaries alone."""
        return self.ids(self.ends[i - 1] if i else 0, self.ends[i])

    def close(self) -> None:
        self._file.close()


def _write_file(folder: str, id_width: int, documents: Iterator[tuple[list, list[np.ndarray]]]) -> dict | None:
    """Write one file from (document ids, id arrays) in order; ids go out as they come, boundaries last."""
    doc_ids: list = []
    lengths: list[int] = []
    uri = f"{folder}/{uuid.uuid4().hex}.tokens"  # a task that runs again writes another file
    out = None
    for names, arrays in documents:
        if not names:
            continue
        if out is None:
            fs, path = FileSystem.from_uri(uri)
            fs.create_dir(os.path.dirname(path), recursive=True)
            out = fs.open_output_stream(path)
        doc_ids += names
        lengths += map(len, arrays)
        out.write(np.concatenate(arrays).astype(f"<u{id_width}").tobytes())
    if out is None:
        return None
    ends = EliasFano.encode(np.cumsum(lengths))
    nulls = doc_ids.count(None)  # nulls sort first
    n_ids = sum(lengths)
    out.write(np.array([d or 0 for d in doc_ids], "<i8").tobytes())
    for part in (ends.low, ends.high, ends.samples):
        out.write(part.tobytes())
    out.write(MAGIC + np.array([len(doc_ids), nulls, n_ids, id_width, ends.low_bits, 0], "<i8").tobytes())
    out.close()
    return {"path": uri, "first_id": next((d for d in doc_ids if d is not None), None), "has_null": nulls > 0, "n_docs": len(doc_ids), "n_ids": n_ids}


def write_token_files(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0, folder: str | None = None
) -> DataFrame:
    """Encode every text, add ``end_id`` behind it, and write the ids in ascending order of ``id_col``.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers
    library. Each range of ids becomes one file under ``folder`` (a new one in
    the cluster's shared folder by default), written as a stream. Null ids come
    first, null texts have no ids but the end id, rows with equal ids stay next
    to each other in no fixed order, and an empty table gives no file. Returns
    one row per file: path, n_docs, n_ids and ``start``, the ids before it.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(read_tokenizer(tokenizer))
    target = folder or staging_path(spark, "token-files")
    if "://" not in target and not target.startswith("file:"):
        target = f"file://{target}"
    schema = "path string, first_id bigint, has_null boolean, n_docs bigint, n_ids bigint"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteLevelEncoder(spec.value)
        end = np.array([end_id], np.int32)

        def encoded():
            for batch in batches:
                for at in range(0, batch.num_rows, SLICE):
                    part = batch.slice(at, SLICE)
                    yield part[0].to_pylist(), [x for ids in encoder.encode(part[1].to_pylist()) for x in (ids, end)]

        def joined():
            for names, arrays in encoded():
                yield names, [np.concatenate(pair) for pair in zip(arrays[::2], arrays[1::2])]

        width = 2 if max(encoder.n_ids - 1, end_id) < 1 << 16 else 4
        row = _write_file(target, width, joined())
        if row:
            yield pa.RecordBatch.from_pylist([row], schema=pa.schema([("path", pa.string()), ("first_id", pa.int64()), ("has_null", pa.bool_()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange(ranges, "id")
        .sortWithinPartitions("id")
    )
    files = staged(ordered.mapInArrow(write, schema), "token-file-list")
    before = Window.orderBy(F.desc("has_null"), "first_id").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "n_docs", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: doc_id, start (ids of all documents before it), n_tokens, and ids.

    ``ids`` holds the document's ids as little-endian unsigned 32-bit integers.
    Files are read a stretch of documents at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["path"])
                ends = file.ends.all()
                starts = np.concatenate([[0], ends[:-1]])
                first = 0
                while first < len(ends):
                    last = max(first + 1, int(np.searchsorted(ends, starts[first] + READ_IDS, "right")))
                    ids = file.ids(int(starts[first]), int(ends[last - 1])).astype("<u4").tobytes()
                    cuts = 4 * (np.append(starts[first:last], ends[last - 1]) - starts[first])
                    yield pa.RecordBatch.from_arrays(
                        [
                            file.doc_ids.slice(first, last - first),
                            pa.array(starts[first:last] + row["start"]),
                            pa.array(ends[first:last] - starts[first:last]),
                            pa.array([ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )
                    first = last
                file.close()

    spread = files.select("path", "start").repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")

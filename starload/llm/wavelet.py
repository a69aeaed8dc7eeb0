"""Token archives as wavelet matrices, one compressed file per shard.

A wavelet matrix stores a sequence as one bit plane per bit of its symbols. At
each plane, from the highest bit down, the symbols are divided stably into those
with a 0 and those with a 1. With the number of ones before every block of a
plane (its rank directory) a token can be read, counted or located without
decoding the rest, in the space of the plain bits.

Documents are sorted by id over all shards; a shard is one row of a Parquet
table that Spark writes and commits, with the file's bytes in a binary column.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.packing import tokenizer
from starload.llm.pieces import text_slices
from starload.sources.storage import scratch_folder

MAGIC, HEADER = b"WMTX", "<4sIQQ"
BLOCK = 4096  # bits between two entries of a rank directory


class WaveletMatrix:
    """Succinct sequence of unsigned integers below 2 ** planes."""

    def __init__(self, n: int, planes: list[np.ndarray]):
        self.n, self.planes = n, planes  # packed bits, highest plane first
        self.ranks = [self._directory(p) for p in planes]
        self.zeros = [n - int(r[-1]) for r in self.ranks]

    @staticmethod
    def _directory(plane: np.ndarray) -> np.ndarray:
        """Ones before each block, and in all."""
        ones = np.add.reduceat(np.bitwise_count(plane), np.arange(0, max(1, len(plane)), BLOCK // 8), dtype=np.int64) if len(plane) else []
        return np.concatenate(([0], np.cumsum(ones))).astype(np.int64)

    @classmethod
    def build(cls, symbols: np.ndarray, planes: int) -> WaveletMatrix:
        if len(symbols) and int(symbols.max()) >> planes:
            raise ValueError(f"symbol {symbols.max()} does not fit {planes} bit planes")
        symbols = symbols.astype(np.uint16 if planes <= 16 else np.uint32)
        out = []
        for plane in range(planes - 1, -1, -1):
            ones = (symbols >> plane & 1).astype(bool)
            out.append(np.packbits(ones))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))
        return cls(len(symbols), out)

    def rank(self, plane: int, at: np.ndarray) -> np.ndarray:
        """Ones of a plane before each position."""
        block = at // BLOCK
        first = block * (BLOCK // 8)
        full = self.ranks[plane][block]
        bits, tail = self.planes[plane], np.empty(len(at), np.int64)
        for i, (lo, hi) in enumerate(zip(first.tolist(), at.tolist(), strict=True)):
            tail[i] = np.bitwise_count(bits[lo : hi >> 3]).sum(dtype=np.int64)
            if hi & 7:
                tail[i] += (int(bits[hi >> 3]) >> (8 - (hi & 7))).bit_count()
        return full + tail

    def access(self, at: np.ndarray) -> np.ndarray:
        """The symbols at some positions."""
        at, out = np.asarray(at, np.int64), np.zeros(len(at), np.int64)
        for plane, bits in enumerate(self.planes):
            one = (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
            before = self.rank(plane, at)
            out = out << 1 | one
            at = np.where(one, self.zeros[plane] + before, at - before)
        return out

    def _range(self, symbol: int, start: int, stop: int) -> tuple[int, int]:
        if symbol >> len(self.planes):
            return 0, 0
        at = np.array([start, stop])
        for plane in range(len(self.planes)):
            before = self.rank(plane, at)
            one = symbol >> (len(self.planes) - 1 - plane) & 1
            at = self.zeros[plane] + before if one else at - before
        return int(at[0]), int(at[1])

    def count(self, symbol: int, start: int = 0, stop: int | None = None) -> int:
        """Occurrences of a symbol between two positions."""
        lo, hi = self._range(symbol, start, self.n if stop is None else stop)
        return hi - lo

    def locate(self, symbol: int) -> np.ndarray:
        """All positions of a symbol, ascending: select, plane by plane."""
        at = np.arange(*self._range(symbol, 0, self.n))
        for plane in range(len(self.planes) - 1, -1, -1):
            one = symbol >> (len(self.planes) - 1 - plane) & 1
            bits = np.unpackbits(self.planes[plane], count=self.n)
            at = np.flatnonzero(bits == one)[at - (self.zeros[plane] if one else 0)]
        return at

    def decode(self) -> np.ndarray:
        """The whole sequence, by undoing the divisions from the last plane up."""
        symbols = np.zeros(self.n, np.uint32 if len(self.planes) > 16 else np.uint16)
        for depth, bits in enumerate(reversed(self.planes)):
            ones = np.unpackbits(bits, count=self.n).view(bool)
            zeros = self.n - int(np.count_nonzero(ones))
            before = np.empty_like(symbols)
            before[~ones] = symbols[:zeros]
            before[ones] = symbols[zeros:] | symbols.dtype.type(1 << depth)
            symbols = before
        return symbols

    def to_bytes(self, lengths: np.ndarray) -> bytes:
        """The file: a header, the documents' lengths and the planes, compressed."""
        body = b"".join([lengths.astype("<u4").tobytes(), *(p.tobytes() for p in self.planes)])
        return struct.pack(HEADER, MAGIC, len(self.planes), self.n, len(lengths)) + zstandard.compress(body, 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[WaveletMatrix, np.ndarray]:
        """(matrix, documents' lengths) of a file."""
        magic, planes, n, docs = struct.unpack_from(HEADER, data)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix file")
        body = np.frombuffer(zstandard.decompress(memoryview(data)[struct.calcsize(HEADER) :]), np.uint8)
        width = -(-n // 8)
        bits = [body[4 * docs + i * width : 4 * docs + (i + 1) * width] for i in range(planes)]
        return cls(n, bits), body[: 4 * docs].view("<u4").astype(np.int64)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode `docs` (doc_id, text) and write the archive to a new folder.

    Null texts are empty and have the end id alone. Null ids come first;
    repeated ids stay next to each other, ordered by text. There are as many
    bit planes as the largest id needs.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, part, before = tokenizer(tokenizer_file), TaskContext.get().partitionId(), 0
        planes = max(bpe.tokenizer.get_vocab_size() - 1, end_id).bit_length()
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column("text")):
                names = batch.column("doc_id").slice(at, len(texts))
                at += len(texts)
                if not len(names):
                    continue
                offsets, ids = bpe.encode(texts, end_id)
                file = WaveletMatrix.build(ids, planes).to_bytes(np.diff(offsets))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], t) for x, t in ((part, pa.int32()), (before, pa.int64()), (len(ids), pa.int64()))]
                    + [pa.array([names.to_pylist()], pa.list_(names.type)), pa.array([file], pa.binary())],
                    ["part", "before", "n_tokens", "doc_ids", "file"],
                )
                before += len(ids)

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    schema = f"part int, before long, n_tokens long, doc_ids array<{kind}>, file binary"
    rows.mapInArrow(shards, schema).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of an archive: `start` counts the ids of all
    documents before this one, `ids` are little-endian 32-bit integers."""
    files = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row for each task that wrote
    starts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                matrix, lengths = WaveletMatrix.from_bytes(batch.column("file")[row].as_py())
                ids, ends = matrix.decode().astype("<u4"), np.cumsum(lengths)
                first = batch.column("first")[row].as_py()
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(lengths), [None, pa.py_buffer(np.append(0, ends) * 4), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[row].values, pa.array(first + ends - lengths), data.cast(pa.binary())],
                    ["doc_id", "start", "ids"],
                )

    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    first = (F.col("start") + F.col("before")).alias("first")
    return files.join(F.broadcast(starts), "part").select("doc_ids", "file", first).mapInArrow(
        decode, f"doc_id {kind}, start long, ids binary"
    )


def token_archive(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids as an archive, read it back and return
    each document's place, length and checksum."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = scratch_folder(spark, "token-archive")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_file, end_id=0)

    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )

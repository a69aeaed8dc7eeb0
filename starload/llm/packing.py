"""Packing documents into training sequences by lexical retrieval.

Documents are tokenised once and stored. Each document fills as many whole
sequences as it can by itself; what remains of it waits in its shard. There a
BM25 inverted index over the waiting pieces returns, for each seed piece, its
best unused neighbours, which fill the seed's sequence greedily; the last one is
cut where the sequence is full and its rest waits on. So related texts share a
context and no sequence is padded. A shard's last tokens form sequences of
power-of-two lengths.

Token document frequencies are counted over all documents. Before packing, all
documents are sorted by the highest-scoring terms of what waits of them, and
shards are slices of that order: related texts of the whole corpus meet in one
shard, and a term that very many share spans several.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starload.llm.components import stored
from starload.llm.pieces import ByteBpe, gather, owners, text_slices

K1, B = 1.2, 0.75
SHARD_DOCS, SHARD_BYTES = 5000, 32 << 20  # a partition has about so many documents or bytes of ids at least
QUERY_TERMS = 16
SLICE_BYTES = 4 << 20  # text that a task tokenises at once
PIECES = "doc_id {0}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@functools.lru_cache(maxsize=1)
def tokenizer(path: str) -> ByteBpe:
    """One tokenizer per Python worker, kept from task to task."""
    return ByteBpe(path)


def tokenise(docs: DataFrame, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids, df): token ids of every document as little-endian 16- or
    32-bit integers with `end_id` appended. Rows with null ids hold, for one
    task each, the number of its documents that have each token (df)."""
    id_type = to_arrow_type(docs.schema[doc_id].dataType)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(tokenizer_file)
        size = max(bpe.tokenizer.get_vocab_size(), end_id + 1)
        df, columns = np.zeros(size, np.int64), ["doc_id", "ids", "df"]
        for batch in batches:
            at = 0
            for part in text_slices(batch.column("text"), SLICE_BYTES):
                names = batch.column("doc_id").slice(at, len(part))
                at += len(part)
                if not len(names):
                    continue
                offsets, ids = bpe.encode(part, end_id)
                seen = np.sort(owners(offsets).astype(np.uint64) * np.uint64(size) + ids)
                seen = seen[np.append(True, seen[1:] != seen[:-1])] % np.uint64(size)
                df += np.bincount(seen.astype(np.int64), minlength=size)
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(part), [None, pa.py_buffer(offsets * 4), pa.py_buffer(ids.astype("<u4"))]
                )
                counts = pa.nulls(len(part), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([names, data.cast(pa.binary()), counts], columns)
        counts = pa.array([df], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.nulls(1, id_type), pa.nulls(1, pa.binary()), counts], columns)

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {kind}, ids binary, df array<long>")


def lexical_keys(offsets: np.ndarray, ids: np.ndarray, df: np.ndarray, idf: np.ndarray, window: int) -> np.ndarray:
    """One number for each text that sorts by the two highest-scoring terms of
    its last, incomplete window. Terms of one document alone relate no texts."""
    rest = np.diff(offsets) % window
    size = np.uint64(len(idf))
    flat = gather(offsets[1:] - rest, rest, ids)
    pairs = np.sort(np.repeat(np.arange(len(rest)), rest).astype(np.uint64) * size + flat)
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
    count = np.diff(np.append(first, len(pairs)))
    text, term = (pairs[first] // size).astype(np.int64), (pairs[first] % size).astype(np.int64)
    score = np.where(df[term] > 1, idf[term] * count * (K1 + 1) / (count + K1), 0)
    ranked = (score * (1 << 20)).astype(np.int64) << 32 | term
    keys, begin = np.zeros(len(rest), np.int64), np.flatnonzero(np.append(True, text[1:] != text[:-1])[: len(text)])
    for _ in range(2 if len(begin) else 0):
        best = np.maximum.reduceat(ranked, begin)
        keys[text[begin]] = keys[text[begin]] << 31 | best & 0x7FFFFFFF
        ranked[ranked == np.repeat(best, np.diff(np.append(begin, len(text))))] = 0
    return keys


class Shard:
    """BM25 over the waiting pieces of one shard."""

    def __init__(self, offsets: np.ndarray, ids: np.ndarray, idf: np.ndarray):
        n, size = len(offsets) - 1, np.uint64(len(idf))
        keys = np.sort(ids.astype(np.uint64) * np.uint64(n) + owners(offsets).astype(np.uint64))
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        count = np.diff(np.append(first, len(keys)))
        term, piece = (keys[first] // np.uint64(n)).astype(np.int64), (keys[first] % np.uint64(n)).astype(np.int64)
        length = np.diff(offsets)
        norm = K1 * (1 - B + B * length / max(1.0, length.mean()))
        scores = idf[term] * count * (K1 + 1) / (count + norm[piece])
        self.pieces, self.scores = piece, scores.astype(np.float64)  # postings, by term
        self.starts = np.searchsorted(term, np.arange(int(size) + 1))
        # A piece's query: its highest-scoring terms.
        order = np.lexsort((-scores, piece))
        begin = np.searchsorted(piece[order], np.arange(n + 1))
        self.queries = [term[order[a : min(b, a + QUERY_TERMS)]] for a, b in zip(begin[:-1], begin[1:], strict=True)]

    def scores_for(self, seed: int, n: int) -> np.ndarray:
        terms = self.queries[seed]
        spans = list(map(slice, self.starts[terms].tolist(), self.starts[terms + 1].tolist()))
        pieces, scores = (np.concatenate([flat[s] for s in spans]) for flat in (self.pieces, self.scores))
        return np.bincount(pieces, scores, n)


def next_length(total: int, window: int) -> int:
    """Tokens of the next sequence when `total` tokens wait."""
    return window if total >= window else 1 << max(0, total.bit_length() - 1)


def best_free(score: np.ndarray, free: np.ndarray, n: int = 64) -> list[int]:
    """The next `n` unused pieces, best first."""
    score = np.where(free, score, -1.0)
    near = np.argpartition(-score, min(n, len(score) - 1))[:n]
    near = near[free[near]]
    return near[np.lexsort((near, -score[near]))].tolist()


def fill_windows(offsets: np.ndarray, ids: np.ndarray, idf: np.ndarray, window: int) -> list[tuple[int, int, int, int]]:
    """Arrange all tokens of the texts ``ids[offsets[i]:offsets[i + 1]]``.

    Returns (text, start, length, sequence), in order within each sequence;
    starts count from the text's beginning.
    """
    out: list[tuple[int, int, int, int]] = []
    sequence = 0
    length = np.diff(offsets)
    for text, tokens in enumerate(length.tolist()):
        for start in range(0, tokens - window + 1, window):
            out.append((text, start, window, sequence))
            sequence += 1
    rest = length % window
    waiting = np.flatnonzero(rest)
    begin = (length - rest)[waiting]
    if len(waiting):
        rest = rest[waiting]
        flat = gather(offsets[waiting] + begin, rest, ids)
        shard = Shard(np.concatenate(([0], np.cumsum(rest))), flat, idf)
        total = int(rest.sum())
        free, room = np.ones(len(waiting), bool), next_length(total, window)
        for seed in np.argsort(-rest, kind="stable").tolist():  # long pieces first
            score = None
            while free[seed]:
                near = [seed]
                while room and near:
                    for piece in near:
                        take = min(room, int(rest[piece]))
                        out.append((int(waiting[piece]), int(begin[piece]), take, sequence))
                        begin[piece] += take
                        rest[piece] -= take
                        free[piece] = rest[piece] > 0
                        room, total = room - take, total - take
                        if not room:
                            break
                    if room:
                        score = shard.scores_for(seed, len(waiting)) if score is None else score
                        near = best_free(score, free)
                if not room:
                    sequence, room = sequence + 1, next_length(total, window)
    return out


def _token_ids(data: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, ids) of a column of little-endian 32-bit ids."""
    offsets = np.concatenate(([0], np.cumsum(pc.binary_length(data).to_numpy(zero_copy_only=False).astype(np.int64)))) // 4
    return offsets, np.frombuffer(b"".join(data.to_pylist()), "<u4")


def pack(tokens: DataFrame, window: int = 2048) -> DataFrame:
    """Pieces of sequences of at most `window` tokens from the stored table
    `tokens` of `tokenise` (see PIECES for the columns).

    Every token of every document is in exactly one piece. A document with a
    null id is packed like any other.
    """
    counts = tokens.filter("df is not null").select(F.posexplode("df").alias("token", "n")).groupBy("token").agg(F.sum("n").alias("n"))
    df = counts.toPandas().set_index("token").n.sort_index().to_numpy()  # one number for each token of the vocabulary
    rows = tokens.filter("ids is not null").select("doc_id", "ids")
    n, size = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("ids").cast("long")), F.lit(0))).first()
    idf = np.log1p((n - df + 0.5) / (df + 0.5)).astype(np.float32)
    schema = PIECES.format(tokens.schema["doc_id"].dataType.simpleString())

    @F.arrow_udf("long")
    def key(ids: pa.Array) -> pa.Array:
        slices = (ids.slice(at, 256) for at in range(0, len(ids), 256))  # bounds what a task holds
        return pa.array(np.concatenate([np.zeros(0, np.int64), *(lexical_keys(*_token_ids(s), df, idf, window) for s in slices)]))

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer.cache_clear()  # a worker that tokenised before has no more use for its words
        sequences = TaskContext.get().partitionId() << 40
        for batch in batches:
            offsets, ids = _token_ids(batch.column("ids"))
            placed = np.array(fill_windows(offsets, ids, idf, window), np.int64).reshape(-1, 4)
            placed = placed[np.argsort(placed[:, 3], kind="stable")]
            text, start, length, sequence = placed.T
            before = np.cumsum(length) - length
            offset = before - before[np.searchsorted(sequence, sequence)]
            flat = gather(offsets[text] + start, length, ids).astype("<u4")
            pieces = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(text), [None, pa.py_buffer(np.append(before, len(flat)) * 4), pa.py_buffer(flat)]
            )
            columns = [start, length, np.diff(offsets)[text], sequence + sequences, offset]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), *map(pa.array, columns), pieces.cast(pa.binary())],
                [c.split(" ")[0] for c in schema.split(", ")],
            )
            sequences += int(sequence[-1]) + 1 if len(sequence) else 0

    parts = int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(parts, max(n // SHARD_DOCS, size // SHARD_BYTES)))
    order = ["key", "salt"]  # the salt divides documents with equal keys
    keyed = rows.withColumn("key", key("ids")).withColumn("salt", F.xxhash64("doc_id", "ids"))
    ordered = keyed.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return ordered.select("doc_id", "ids").mapInArrow(arrange, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, window: int = 2048) -> DataFrame:
    """Tokenise and pack `docs` (doc_id, text). Null texts are empty and have
    the end id alone."""
    return pack(stored(tokenise(docs, tokenizer_file, end_id), "tokens"), window)


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per
    piece. The tokenizer folder defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pack_documents(docs, path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

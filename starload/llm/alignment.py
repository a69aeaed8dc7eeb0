"""Aligning two tokenizers' tokens of the same texts.

Both tokenizers cover a text's bytes without gaps. Token ends that they share
cut a text into groups; between any two neighbouring ends of either one, one
token of each overlaps, which is a link. So links and groups come from merging
two sorted lists of ends. The merge path does that in independent pieces of
equal work: a binary search on every so many-th diagonal finds how far each list
has come there, all pieces are merged side by side, and ends that meet at the
border of two pieces are stitched together afterwards.

How many documents hold an id pair is counted over the whole corpus. Texts are
worked on in slices; each slice asks once for every pair that it holds, and the
answers go back to its documents.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.components import stored
from starload.llm.pieces import ByteBpe, WordMemory, gather, owners, text_slices, values

WORK = 1024  # token ends in each piece of a merge
SLICE_BYTES = 2 << 20  # text whose tokens a task holds at once
REMEMBER = 400_000  # words kept from slice to slice, for each tokenizer
SPACE = "▁"  # a space in the names of pieces
FOUND = "n_a long, n_b long, n_groups long, n_links long, groups string"


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Rows ``data[ends[i]:ends[i + 1]]`` as bytes."""
    ends = (ends * data.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(data)]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, buffers).cast(pa.binary())


class SpacedTokens:
    """Token ids of texts that are led by one space.

    A single space always begins a token, so distinct words are encoded once.
    Texts with runs of spaces are encoded as they are.
    """

    def __init__(self, words: Callable, whole: Callable, tokens: list[bytes]):
        self.memory, self.whole = WordMemory(words, REMEMBER), whole
        self.bytes = pa.array(tokens, pa.large_binary())
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))

    def encode(self, texts: pa.Array, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids) of `texts`, given without the space; `runs` tells
        which ones hold runs of spaces once it is there."""
        lists = pc.split_pattern(pc.if_else(runs, "", texts), " ")
        offsets = lists.offsets.to_numpy().astype(np.int64)
        offsets = offsets - offsets[0]
        encoded = pc.dictionary_encode(lists.flatten())
        codes = encoded.indices.to_numpy().astype(np.int64)
        starts, lengths, known = self.memory.ids(encoded.dictionary)
        own, flat = self.whole(texts.filter(runs).to_pylist())
        codes[offsets[:-1][runs.to_numpy(zero_copy_only=False)]] = len(starts) + np.arange(len(own))
        starts = np.concatenate((starts, len(known) + np.cumsum(own) - own)).astype(np.int64)
        of_word = np.concatenate((lengths, own)).astype(np.int64)[codes]
        ids = gather(starts[codes], of_word, np.concatenate((known, flat)).astype(np.uint32))
        return np.concatenate(([0], np.cumsum(of_word)))[offsets], ids.astype(np.int64)

    def joined(self, offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
        """The bytes of each text's tokens."""
        data = self.bytes.take(pa.array(ids))
        ends = np.append(0, np.cumsum(self.lengths[ids]))[offsets]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), data.buffers()[2]])


@functools.lru_cache(maxsize=1)
def byte_level(path: str) -> SpacedTokens:
    """Tokens of a byte-level tokenizer file; strings of special tokens are plain text."""
    bpe = ByteBpe(path, plain=True)
    # The byte alphabet: printable bytes stand for themselves, the others for 256 and on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    alphabet = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    names = (bpe.tokenizer.id_to_token(i) or "" for i in range(bpe.tokenizer.get_vocab_size()))
    return SpacedTokens(bpe._spaced_words, lambda texts: bpe._each([" " + t for t in texts]), [bytes(alphabet[c] for c in n) for n in names])


@functools.lru_cache(maxsize=1)
def pieces(path: str) -> SpacedTokens:
    """Tokens of a sentence-piece model, which puts the space there by itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    begins = np.array([n.startswith(SPACE) for n in names])
    blank = model.piece_to_id(SPACE)

    def whole(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(ids, np.int64) for ids in model.encode(texts, num_threads=1)] if texts else []
        return np.fromiter(map(len, found), np.int64, len(found)), np.concatenate([*found, np.zeros(0, np.int64)])

    def words(new: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Many words are encoded as one text, but for those that don't begin where a space does.
        alone = pc.or_(pc.equal(new, ""), pc.match_substring(new, SPACE)).to_numpy(zero_copy_only=False)
        plain = values(new.filter(pa.array(~alone)))
        _, flat = whole([" ".join(plain[i : i + 500]) for i in range(0, len(plain), 500)])
        first = np.flatnonzero(begins[flat])
        lengths, (own, more) = np.zeros(len(new), np.int64), whole(odd := new.filter(pa.array(alone)).to_pylist())
        if "" in odd:  # the space that ends a text
            at = odd.index("")
            more, own[at] = np.insert(more, own[:at].sum(), blank), 1
        lengths[~alone], lengths[alone] = np.diff(np.append(first, len(flat))), own
        ids, of_alone = np.zeros(lengths.sum(), np.int64), np.repeat(alone, lengths)
        ids[~of_alone], ids[of_alone] = flat, more
        return lengths, ids

    def as_bytes(i: int) -> bytes:
        return bytes([int(names[i][1:-1], 16)]) if model.is_byte(i) else names[i].replace(SPACE, " ").encode()

    return SpacedTokens(words, whole, [as_bytes(i) for i in range(len(names))])


def merge_path(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """(i, j): the merge of the sorted lists a and b has taken ``a[:i[k]]`` and
    ``b[:j[k]]`` after ``k * work`` steps, the last entry being the end. All
    diagonals are searched at once."""
    total = len(a) + len(b)
    diagonal = np.append(np.arange(0, total, work), total)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        more = a[middle] <= b[diagonal[open_] - middle - 1]
        low[open_[more]], high[open_[~more]] = middle[more] + 1, middle[~more]
    return low, diagonal - low


def overlaps(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two tokenizations with ends a and b (rising, the last one
    equal): (token of a, token of b, whether both end where the link does)."""
    i, j = merge_path(a, b, work)
    cells = np.full(-(-(len(a) + len(b)) // work) * work, np.iinfo(np.int64).max)
    cells[np.arange(len(a)) + np.repeat(j[:-1], np.diff(i))] = a << 1
    cells[np.arange(len(b)) + np.repeat(i[1:], np.diff(j))] = b << 1 | 1
    table = cells.reshape(-1, work)
    table.sort(axis=1)  # each row is one piece
    merged = cells[: len(a) + len(b)]
    # Stitching: an end that both share is one link, also where the two lie in different pieces.
    end, of_b = merged >> 1, merged & 1
    last = np.flatnonzero(np.append(end[1:] != end[:-1], True)[: len(end)])
    both = np.diff(np.append(-1, last)) == 2
    taken_b = np.cumsum(of_b)[last]
    taken_a = last + 1 - taken_b
    return taken_a - (both | (of_b[last] == 0)), taken_b - (both | (of_b[last] == 1)), both


@functools.lru_cache(maxsize=1)
def _written(most: int) -> pa.Array:
    """Every id below `most` after each of the separators."""
    return pa.array([f"{mark}{i}" for mark in (",", ";", "|", "") for i in range(most)], pa.large_string())


def group_texts(a: np.ndarray, b: np.ndarray, last: tuple[np.ndarray, np.ndarray], first_of_text: np.ndarray) -> pa.Array:
    """Ids of both tokenizers in the order of groups, each with the separator
    before it: ``a1,a2|b1;a3|b2,b3``. `last` has the tokens taken of each at
    every group's end, `first_of_text` marks groups that begin a text."""
    ends_a, ends_b = last
    begin_a, begin_b = np.append(0, ends_a[:-1]), np.append(0, ends_b[:-1])
    mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    mark_a[begin_a[: len(ends_a)]] = np.where(first_of_text, 3, 1)
    mark_b[begin_b[: len(ends_b)]] = 2
    most = int(max(a.max(initial=0), b.max(initial=0))) + 1
    most = 1 << most.bit_length()  # few different tables
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + np.repeat(begin_b[: len(ends_b)], np.diff(np.append(0, ends_a)))] = mark_a * most + a
    codes[np.arange(len(b)) + np.repeat(ends_a, np.diff(np.append(0, ends_b)))] = mark_b * most + b
    return _written(most).take(pa.array(codes))


def align_slice(texts: pa.Array, a: SpacedTokens, b: SpacedTokens, digest: bool) -> tuple[list, tuple, tuple]:
    """Aligns texts (no nulls). Returns the columns of FOUND; (offsets, pair,
    times) with each text's distinct links; and (pairs, texts that hold them).

    A pair is ``a * len(b's tokens) + b``. Texts that are empty or that a
    tokenizer doesn't give back byte by byte have no tokens.
    """
    spaced = pc.binary_join_element_wise("", texts.cast(pa.string()), " ").cast(pa.large_string())
    runs = pc.match_substring(spaced, "  ")
    whole, sides = pc.not_equal(texts, ""), []
    for side in (a, b):
        offsets, ids = side.encode(texts, runs)
        whole = pc.and_(whole, pc.equal(side.joined(offsets, ids), spaced.cast(pa.large_binary())))
        sides.append((offsets, ids))
    kept, n = whole.to_numpy(zero_copy_only=False), len(texts)
    texts_of, ids_of, ends = [], [], []
    for side, (offsets, ids) in zip((a, b), sides, strict=True):
        text = owners(offsets)
        text, ids = text[kept[text]], ids[kept[text]]
        texts_of.append(text)
        ids_of.append(ids)
        ends.append(np.cumsum(side.lengths[ids]))
    at_a, at_b, both = overlaps(*ends)
    text = texts_of[0][at_a]
    counts = [np.bincount(t, minlength=n) for t in (*texts_of, text[both], text)]
    first = np.append(True, text[both][1:] != text[both][:-1])[: int(both.sum())]
    written = group_texts(*ids_of, (at_a[both] + 1, at_b[both] + 1), first)
    written_ends = np.append(0, np.cumsum(pc.binary_length(written).to_numpy(zero_copy_only=False)))
    bounds = written_ends[np.append(0, np.cumsum(counts[0] + counts[1]))]
    data = memoryview(written.buffers()[2]) if len(written) else b""
    cut = [data[x:y] for x, y in zip(bounds[:-1], bounds[1:], strict=True)]
    groups = [(hashlib.sha256(g).hexdigest() if digest else str(g, "utf-8")) if len(g) else "" for g in cut]

    pairs, code = np.unique(ids_of[0][at_a] * len(b.lengths) + ids_of[1][at_b], return_inverse=True)
    links, times = np.unique(text * max(1, len(pairs)) + code, return_counts=True)
    owner, code = np.divmod(links, max(1, len(pairs)))
    offsets = np.searchsorted(owner, np.arange(n + 1))
    columns = [pa.array(c) for c in counts] + [pa.array(groups, pa.string())]
    return columns, (offsets, code, times), (pairs, np.bincount(code, minlength=len(pairs)))


def align_texts(docs: DataFrame, a_file: str, b_file: str, digest: bool = False) -> DataFrame:
    """Aligns the tokens of `docs` (doc_id, text) by a byte-level tokenizer file
    and a sentence-piece model. Null texts have no tokens.

    Returns one row for each document (see FOUND; `groups` is the text
    ``a1,a2|b1;a3|b2,b3`` or its SHA-256), with `links`: its id pairs as places in
    the list `pairs` of its `slice`, and how often each occurs. That list, with the
    number of the slice's documents that hold each pair, is in a row of its own.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"slice long, doc_id {kind}, {FOUND}, links binary, times binary, pairs array<long>, held array<long>"
    names = [c.split(" ")[0] for c in schema.split(", ")]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, number = byte_level(a_file), pieces(b_file), TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for part in text_slices(batch.column("text"), SLICE_BYTES):
                ids = batch.column("doc_id").slice(at, len(part))
                at += len(part)
                if not len(part):
                    continue
                columns, (offsets, code, times), (pairs, held) = align_slice(part, a, b, digest)
                n = len(part)
                of_text = [_binary(code.astype("<u4"), offsets), _binary(times.astype("<u4"), offsets)]
                lists = pa.array([None] * n + [pairs], pa.list_(pa.int64())), pa.array([None] * n + [held], pa.list_(pa.int64()))
                one_more = [pa.concat_arrays([c, pa.nulls(1, c.type)]) for c in (ids, *columns, *of_text)]
                yield pa.RecordBatch.from_arrays([pa.array([number] * (n + 1)), *one_more, *lists], names)
                number += 1

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(align, schema)


def pair_documents(aligned: DataFrame) -> DataFrame:
    """(pair, documents): in how many documents of the corpus a pair is linked."""
    held = aligned.filter("pairs is not null").select(F.explode(F.arrays_zip("pairs", "held")).alias("p"))
    return held.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.held").alias("documents"))


def link_support(aligned: DataFrame, b_size: int) -> DataFrame:
    """`aligned` (a stored table of `align_texts`) with, for each document, how
    many links have the highest count of their token of a (n_best), and the sum
    of all links' counts (count_sum). `b_size` is the size of b's vocabulary."""
    counted = stored(pair_documents(aligned), "pairs")
    token = F.floor(F.col("pair") / b_size)
    highest = counted.groupBy(token.alias("token")).agg(F.max("documents").alias("most"))  # one row for each token of a
    judged = counted.withColumn("token", token).join(F.broadcast(highest), "token")
    judged = judged.select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))
    asked = aligned.filter("pairs is not null").select("slice", F.posexplode("pairs").alias("place", "pair"))
    answers = asked.join(judged, "pair").select(F.col("slice").alias("asker"), "place", "documents", "best")
    kept = [f for f in aligned.schema.fields if f.name not in ("slice", "links", "times", "pairs", "held")]
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept), "n_best long, count_sum long"])

    def support(texts: pa.Table, answers: pa.Table) -> pa.Table:
        place = answers.column("place").to_numpy()
        documents, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        documents[place], best[place] = answers.column("documents").to_numpy(), answers.column("best").to_numpy()
        n_best, count_sum = [], []
        for links, times in zip(texts.column("links"), texts.column("times"), strict=True):
            code, times = np.frombuffer(links.as_buffer(), "<u4"), np.frombuffer(times.as_buffer(), "<u4").astype(np.int64)
            n_best.append(int(times @ best[code]))
            count_sum.append(int(times @ documents[code]))
        out = texts.select([f.name for f in kept])
        return out.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))

    rows = aligned.filter("pairs is null").drop("pairs", "held")
    return rows.groupBy("slice").cogroup(answers.groupBy("asker")).applyInArrow(support, schema)


def document_alignments(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Groups and links between two public vocabularies for every document, and
    how common its links are in the corpus."""
    at = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    a_file, b_file = os.path.join(at, "byte_bpe_50k.json"), os.path.join(at, "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    aligned = stored(align_texts(docs, a_file, b_file, digest=True), "alignments")
    found = link_support(aligned, len(pieces(b_file).lengths))
    return found.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )

"""BPE encoding by speculation and verification, and decoding.

Encoding a word by its merge rules means merging symbols one pair at a time.
Here the longest vocabulary entries are taken greedily from the left instead.
That guess is the merge rules' own result exactly when every adjacent pair of
tokens would also stay apart when encoded alone, which is checked for all pairs
of a batch at once. Only words that fail are merged exactly, also all at once.

Distinct words are encoded once per batch and remembered by the worker.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.pieces import WordMemory, gather, text_slices, values, words_of

NEVER = np.iinfo(np.int64).max
END = "\n"  # ends a word in the search text; the byte alphabet has no line feed


class MergeRules:
    """Vocabulary and merges of a tokenizer file with an end-of-word suffix."""

    def __init__(self, model: dict):
        vocabulary, self.suffix = model["vocab"], model["end_of_word_suffix"]
        self.size = max(vocabulary.values()) + 1
        self.finder = ahocorasick.Automaton()
        for token, number in vocabulary.items():
            ends = token.endswith(self.suffix) and token != self.suffix
            self.finder.add_word(token.removesuffix(self.suffix) + END if ends else token, number)
        self.finder.make_automaton()
        self.base = {t: i for t, i in vocabulary.items() if len(t.removesuffix(self.suffix) or t) == 1}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        left = np.array([vocabulary[a] for a, _ in merges], np.int64)
        right = np.array([vocabulary[b] for _, b in merges], np.int64)
        whole = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        # How each token is made: when, and from which halves. Single symbols were there before.
        self.made = np.full(self.size, -1, np.int64)
        self.left, self.right = np.arange(self.size), np.arange(self.size)
        self.made[whole[::-1]] = np.arange(len(merges))[::-1]
        self.left[whole[::-1]], self.right[whole[::-1]] = left[::-1], right[::-1]
        order = np.argsort(left * self.size + right)
        self.pairs, self.when = (left * self.size + right)[order], np.arange(len(merges))[order]
        self.whole = whole

    def merge_time(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The place of the rule that merges a and b, or NEVER."""
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.when[at], NEVER)

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether tokens a and b stay two tokens when encoded as one word.

        The symbols beside the border are followed back in time: whichever was
        made last is split again. Before that moment no rule may have merged the
        two. Of equal rules the left place goes first.
        """
        a, b = a.copy(), b.copy()
        apart, until, open_ = np.ones(len(a), bool), np.full(len(a), NEVER - 1), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            clash = self.merge_time(x, y) < until[open_]
            apart[open_[clash]] = False
            split_left = self.made[x] > self.made[y]
            last = np.maximum(self.made[x], self.made[y])
            a[open_] = np.where(split_left, self.right[x], x)
            b[open_] = np.where(split_left, y, self.left[y])
            until[open_] = last + ~split_left
            open_ = open_[~clash & (last >= 0)]
        return apart

    def propose(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(word, token) of greedy longest matches, and which words they cover."""
        text = END.join([*words, ""])
        found = list(self.finder.iter_long(text))
        ends = np.fromiter((e for e, _ in found), np.int64, len(found))
        tokens = np.fromiter((t for _, t in found), np.int64, len(found))
        bounds = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        word = np.searchsorted(bounds, ends, side="right")
        begins = np.concatenate(([-1], ends))[:-1] + 1  # where a match starts if nothing is left out
        lengths = self.lengths[tokens]
        gap = np.bincount(word, begins != ends - lengths + 1, len(words)) > 0
        last = np.full(len(words), -1)
        last[word] = ends
        return word, tokens, ~gap & (last == bounds - 1)

    @functools.cached_property
    def lengths(self) -> np.ndarray:
        out = np.zeros(self.size, np.int64)
        for text, number in self.finder.items():
            out[number] = len(text)
        return out

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(word, token) by the merge rules, for all words together."""
        split = [[*w[:-1], w[-1] + self.suffix] for w in words]
        lengths = np.fromiter(map(len, split), np.int64, len(split))
        word = np.repeat(np.arange(len(words)), lengths)
        symbols = np.fromiter((self.base.get(s, -1) for w in split for s in w), np.int64, len(word))
        word, symbols = word[symbols >= 0], symbols[symbols >= 0]  # unknown symbols are left out
        done_word, done = [], []
        while len(symbols):
            time = self.merge_time(symbols, np.append(symbols[1:], 0))
            time[np.append(word[1:] != word[:-1], True)] = NEVER
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            each = np.diff(np.append(first, len(word)))
            best = np.repeat(np.minimum.reduceat(time, first), each)
            over = best == NEVER
            done_word.append(word[over])
            done.append(symbols[over])
            hit = (time == best) & ~over
            # In a run of overlapping hits every other one merges, from the left.
            place = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), place, 0))
            hit &= (place - run) % 2 == 0
            symbols = np.where(hit, self.whole[np.where(hit, best, 0)], symbols)
            keep = ~over & ~np.append(False, hit[:-1])
            word, symbols = word[keep], symbols[keep]
        word, tokens = np.concatenate([*done_word, []]).astype(np.int64), np.concatenate([*done, []]).astype(np.int64)
        order = np.argsort(word, kind="stable")
        return word[order], tokens[order]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(lengths, ids) of words written in the byte alphabet."""
        word, tokens, right = self.propose(words)
        inner = np.flatnonzero(word[1:] == word[:-1])
        apart = self.stay_apart(tokens[inner], tokens[inner + 1])
        right[word[inner[~apart]]] = False
        failed = np.flatnonzero(~right)
        again, exact = self.merge([words[i] for i in failed])
        keep = right[word]
        word, tokens = np.concatenate((word[keep], failed[again])), np.concatenate((tokens[keep], exact))
        order = np.argsort(word, kind="stable")
        return np.bincount(word, minlength=len(words)), tokens[order]


# The empty word, and characters that are or may count as white space inside a word.
WIDE_SPACE = r"^$|[\x1c-\x1f\x{85}\x{180e}\x{200b}\x{feff}\p{Z}]"


class WordBpe:
    """Encodes and decodes whole texts by a tokenizer file whose tokens never
    cross white space. `remember` bounds the distinct words kept from one batch
    to the next."""

    def __init__(self, path: str, remember: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            self.rules = MergeRules(json.load(file)["model"])
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        size = self.tokenizer.get_vocab_size()
        self.names = pa.array([self.tokenizer.id_to_token(i) or "" for i in range(size)], pa.string())
        self.memory = WordMemory(self._encode_new, remember)

    def _pieces(self, words: list[str]) -> tuple[list[int], list[str]]:
        """(word, piece): normalised words, cut by the tokenizer's pattern and
        written in its byte alphabet."""
        line = self.tokenizer.normalizer.normalize_str(" ".join(words))
        spaces = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), "<u4") == 32)
        found = self.tokenizer.pre_tokenizer.pre_tokenize_str(line)
        starts = np.fromiter((s for _, (s, _) in found), np.int64, len(found))
        return np.searchsorted(spaces, starts).tolist(), [p for p, _ in found]

    def _encode_new(self, new: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Lengths and ids of words. Empty words and those that hold wide spaces or
        strings of special tokens are not one word to the library, which
        encodes them itself."""
        words = values(new)
        marked = pc.match_substring_regex(new, WIDE_SPACE).to_numpy(zero_copy_only=False)
        for token in self.special:
            marked |= pc.match_substring(new, token).to_numpy(zero_copy_only=False)
        owner, pieces = [], []
        for i in range(0, len(words), 1000):
            chunk = ["." if m else w for w, m in zip(words[i : i + 1000], marked[i : i + 1000], strict=True)]
            at, found = self._pieces(chunk)
            owner += [i + k for k in at]
            pieces += found
        lengths, ids = self.rules.encode(pieces) if pieces else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        word = np.repeat(np.array(owner, np.int64), lengths)
        whole = np.flatnonzero(marked)
        found = self.tokenizer.encode_batch_fast([words[i] for i in whole], add_special_tokens=False)
        keep = ~marked[word]
        word = np.concatenate((word[keep], np.repeat(whole, [len(e.ids) for e in found]))).astype(np.int64)
        ids = np.concatenate((ids[keep], *(e.ids for e in found))).astype(np.int64)
        return np.bincount(word, minlength=len(words)), ids[np.argsort(word, kind="stable")]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids): text i has ``ids[offsets[i]:offsets[i + 1]]``."""
        offsets, codes, words = words_of(texts)
        starts, lengths, flat = self.memory.ids(words)
        ids = gather(starts[codes], lengths[codes], flat).astype(np.int64)
        return np.concatenate(([0], np.cumsum(lengths[codes])))[offsets].astype(np.int64), ids

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
        """Texts of token ids: the tokens' names joined by single spaces."""
        return joined(offsets, self.names.take(pa.array(ids)))


def joined(offsets: np.ndarray, words: pa.Array) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words), " ")


@functools.lru_cache(maxsize=1)
def word_bpe(path: str) -> WordBpe:
    """One encoder per Python worker, kept from task to task."""
    return WordBpe(path)


def bpe_ids(text: Column | str, tokenizer_file: str) -> Column:
    """Token ids of a text column. Null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = word_bpe(tokenizer_file)
        for batch in texts:
            parts = [bpe.encode(part) for part in text_slices(batch)]
            lists = [pa.ListArray.from_arrays(pa.array(o, pa.int32()), pa.array(ids, pa.int32())) for o, ids in parts]
            yield pa.concat_arrays(lists)

    return encode(text)


def bpe_text(ids: Column | str, tokenizer_file: str) -> Column:
    """The decoded text of a column of token ids."""

    @F.arrow_udf("string")
    def decode(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = word_bpe(tokenizer_file)
        for batch in lists:
            offsets = batch.offsets.to_numpy().astype(np.int64)
            yield bpe.decode(offsets - offsets[0], batch.flatten().to_numpy())

    return decode(ids)


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): encodes every text,
    decodes its ids again and returns digests of both in one pass."""

    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in texts])

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = word_bpe(tokenizer_file)
        numbers = pa.array(map(str, range(len(bpe.names))), pa.string())
        for batch in texts:
            parts = []
            for part in text_slices(batch, 8 << 20):
                offsets, ids = bpe.encode(part)
                written, decoded = joined(offsets, numbers.take(pa.array(ids))), bpe.decode(offsets, ids)
                columns = [pa.array(np.diff(offsets)), hashed(written), hashed(decoded)]
                parts.append(pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"]))
            yield pa.concat_arrays(parts).slice(0, len(batch))

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def document_encodings(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, ids and decoded text (as digests) of every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encoding_digests(spark.read.parquet(f"{folder}/documents.parquet"), path)

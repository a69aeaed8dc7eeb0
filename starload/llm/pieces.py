"""Arrow and numpy helpers for text columns inside tasks.

Texts of a batch are cut into words once, in Arrow, and each distinct word is
handled once. Batches are bounded by bytes, so a task's memory follows its
longest text, never its number of rows.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 8 << 20
LETTERS_END = r"([A-Za-zÀ-ÖØ-öø-ÿ])([\x00-\x1f!-@\[-`{-\x7f])"  # a letter, then ASCII that is neither letter nor space


def text_slices(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Slices of a text column holding at most `limit` bytes (one text at
    least; one empty slice for no texts), nulls as empty strings."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts) or not len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop
        if not len(texts):
            break


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space (space, tab to carriage return).

    Returns (offsets, codes, distinct): text i has the words
    ``distinct[codes[offsets[i]:offsets[i + 1]]]``.
    """
    lists = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(lists.flatten())
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    codes = encoded.indices.to_numpy().astype(np.int64)
    empty = pc.index(encoded.dictionary, pa.scalar("", encoded.dictionary.type)).as_py()
    if empty >= 0:  # white space at a text's end leaves an empty piece
        keep = codes != empty
        offsets = np.concatenate(([0], np.cumsum(keep)))[offsets]
        codes = codes[keep]
    return offsets, codes, encoded.dictionary


def owners(offsets: np.ndarray) -> np.ndarray:
    """The row that each element of a list column belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def gather(starts: np.ndarray, lengths: np.ndarray, flat: np.ndarray) -> np.ndarray:
    """Concatenation of ``flat[starts[i]:starts[i] + lengths[i]]``."""
    ends = np.cumsum(lengths)
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]


def values(column: pa.Array) -> list:
    """A column without nulls as a list; `to_pylist` takes several times as long."""
    return column.to_numpy(zero_copy_only=False).tolist()


class WordMemory:
    """Token ids of the words met so far, kept from batch to batch.

    A word is found by its 64-bit digest and then compared itself, so a clash of
    digests is only a word that is encoded again. At most `most` words are kept;
    what is forgotten is encoded anew, so results never depend on it.
    """

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], most: int = 1_000_000):
        self.encode, self.most = encode, most
        self.forget()

    def forget(self) -> None:
        self.digests, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.words = pa.array([], pa.large_string())
        self.lengths, self.flat = np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(starts, lengths, flat): word i has ``flat[starts[i]:starts[i] + lengths[i]]``.
        `words` are distinct."""
        digest = np.fromiter(map(xxhash.xxh3_64_intdigest, values(words.cast(pa.large_binary()))), np.uint64, len(words))
        at = np.searchsorted(self.digests, digest)
        likely = np.flatnonzero(np.append(self.digests, np.uint64(0))[at] == digest)
        likely = likely[at[likely] < len(self.digests)]
        places = self.places[at[likely]]
        same = pc.equal(self.words.take(pa.array(places)), words.take(pa.array(likely))).to_numpy(zero_copy_only=False)
        found = np.full(len(words), -1, np.int64)
        found[likely[same]] = places[same]
        new = np.flatnonzero(found < 0)
        if len(self.words) and len(self.words) + len(new) > self.most:
            self.forget()
            return self.ids(words)
        if len(new):
            missing = words.take(pa.array(new))
            lengths, flat = self.encode(missing)
            found[new] = len(self.words) + np.arange(len(new))
            digests, places = np.append(self.digests, digest[new]), np.append(self.places, found[new].astype(np.int32))
            order = np.argsort(digests, kind="stable")
            self.digests, self.places = digests[order], places[order]
            self.words = pa.concat_arrays([self.words, missing])
            self.lengths = np.append(self.lengths, lengths.astype(np.int32))
            self.flat = np.append(self.flat, flat.astype(np.uint32))
        ends = np.cumsum(self.lengths, dtype=np.int64)
        return (ends - self.lengths)[found], self.lengths[found].astype(np.int64), self.flat


class ByteBpe:
    """Token ids of whole texts by a byte-level tokenizer file.

    The tokenizer's pattern always ends a piece before a single space that
    follows a word, and where letters end. So words are cut after their letters
    ("end" and "end," share a part), distinct parts are encoded once with the
    tokenizers library and their ids are gathered. Texts with runs of spaces or
    strings of special tokens are encoded as they are. With `plain`, strings of
    special tokens are ordinary text. `remember` bounds the distinct parts kept
    from one batch to the next; it never changes a result.
    """

    def __init__(self, path: str, remember: int = 1_000_000, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.special = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        size = self.tokenizer.get_vocab_size()
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        self.spaced = np.array([t.startswith("\u0120") for t in tokens])  # the byte map's space
        self.memory = WordMemory(self._spaced_words, remember)
        self.lead = int(self._each([" a"])[0][0])

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Lengths and ids of texts encoded one by one, a few at a time: the
        library's results are many times larger than the ids."""
        found = []
        for i in range(0, len(texts), 32):
            encoded = self.tokenizer.encode_batch_fast(texts[i : i + 32], add_special_tokens=False)
            found += [np.array(e.ids, np.uint32) for e in encoded]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return lengths, np.concatenate([*found, np.zeros(0, np.uint32)])

    def _spaced_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Lengths and ids of words without spaces, each led by one space.
        Many are encoded as one text: a token led by a space begins a word."""
        words = values(words)
        blank = words.index("") if "" in words else None  # the space that ends a text
        if blank is not None:
            del words[blank]
        lines = [" " + " ".join(words[i : i + 500]) for i in range(0, len(words), 500)]
        _, flat = self._each(lines)
        begins = np.flatnonzero(self.spaced[flat])
        lengths = np.diff(np.append(begins, len(flat)))
        if blank is not None:
            own, ids = self._each([" "])
            flat = np.insert(flat, [int(lengths[:blank].sum())] * len(ids), ids)
            lengths = np.insert(lengths, blank, own)
        return lengths, flat

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Lengths and ids of distinct words without spaces, each led by one space.

        What follows a word's letters is looked up as a word that begins with an
        "a", whose ids are then left out: "end.\\n" is "end" and "a.\\n".
        """
        parts = pc.split_pattern(pc.replace_substring_regex(words, LETTERS_END, r"\1 a\2"), " ")
        offsets = parts.offsets.to_numpy().astype(np.int64)
        encoded = pc.dictionary_encode(parts.flatten())
        starts, lengths, known = self.memory.ids(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        lead = np.full(len(codes), self.lead)
        lead[offsets[:-1]] = 0
        lengths = lengths[codes] - lead
        ends = np.concatenate(([0], np.cumsum(lengths)))[offsets]
        return np.diff(ends), gather(starts[codes] + lead, lengths, known)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids): text i has ``ids[offsets[i]:offsets[i + 1]]``, with
        `end_id` appended if given."""
        whole = pc.match_substring_regex(texts, "|".join(map(re.escape, ["  ", *self.special])))
        n = len(texts)
        lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        offsets = lists.offsets.to_numpy().astype(np.int64)
        offsets = offsets - offsets[0]
        encoded = pc.dictionary_encode(lists.flatten())
        codes, words = encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
        lengths, known = self._word_ids(words)
        starts = np.cumsum(lengths) - lengths
        # After the words follow what each text begins with (or all of it), and the end id.
        first = words.take(pa.array(codes[offsets[:-1]]))
        own, flat = self._each(pc.if_else(whole, texts, first).to_pylist())
        starts = np.concatenate((starts, len(known) + np.cumsum(own) - own, [len(known) + len(flat)]))
        lengths = np.concatenate((lengths, own, [1]))
        codes[offsets[:-1]] = len(words) + np.arange(n)
        if end_id is not None:
            codes = np.insert(codes, offsets[1:], len(words) + n)
            offsets = offsets + np.arange(n + 1)
        of_piece = lengths[codes]
        ids = gather(starts[codes], of_piece, np.concatenate((known, flat, [end_id or 0])).astype(np.uint32))
        return np.concatenate(([0], np.cumsum(of_piece)))[offsets], ids

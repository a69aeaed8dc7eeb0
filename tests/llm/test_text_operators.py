"""Text operators against plain recounts and exact round trips. All texts are
made up for the tests."""

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from starload.llm import bpe, packing, quality, simhash, toxicity, wavelet
from starload.llm.pieces import ByteBpe

ODD = ["", " ", "\n", "a", " a  b ", "x\ty\x0bz", "it's 'll we've", "é ́ İstanbul ΣΑΣ", "<|endoftext|> a<|startoftext|>b",
       "日本語 12345 ½", "a\x1cb \x85 c", "b\n \n c ", "aaaaaaa aaa", "word " * 3000]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts(n, seed=0):
    pick = random.Random(seed)
    return ODD + ["".join(pick.choice("abceinorst' \n") for _ in range(pick.randrange(80))) for _ in range(n)]


def test_repeats_match_brute_force():
    pick = random.Random(1)
    rows = ["", "a", " \n"] + [" ".join(pick.choice("abcd") for _ in range(pick.randrange(30))) for _ in range(40)]
    found = quality.profile_texts(pa.array(rows, pa.large_string()), 6).to_pylist()
    for text, profile in zip(rows, found, strict=True):
        words = re.findall(r"[^ \t-\r]+", text)
        for size, name in ((5, "n_repeat_words"), (6, "repeated_words")):
            windows = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
            covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(size)}
            assert profile[name] == len(covered)


@pytest.mark.parametrize("end_id", [None, 7])
def test_byte_bpe_equals_the_library(end_id):
    own = packing.tokenizer(tokenizer_file("byte_bpe_50k.json"))
    rows = texts(300)
    offsets, ids = own.encode(pa.array(rows, pa.large_string()), end_id)
    for i, text in enumerate(rows):
        expected = own.tokenizer.encode(text, add_special_tokens=False).ids + ([] if end_id is None else [end_id])
        assert ids[offsets[i] : offsets[i + 1]].tolist() == expected


def test_words_are_encoded_once_whatever_follows_their_letters():
    own = ByteBpe(tokenizer_file("byte_bpe_50k.json"))
    words, marks = ["river", "Tür", "año", "stone", "leaf"], [",", ".", "!\n", "'s", "'ll.", "42", "\n\n", "\t(x)", "_", "-é"]
    rows = [" ".join(["so", *(w + m for w in words for m in marks)])]
    pick = random.Random(5)
    rows += ["".join(pick.choice("abZéßσя'`.,\n\t\r[]{}@^~0\x1f\x7f\xa0\u0301 ") for _ in range(60)).replace("  ", " ") for _ in range(3000)]
    for part in (rows[:1], rows[1:]):
        offsets, ids = own.encode(pa.array(part, pa.large_string()))
        for i, text in enumerate(part):
            assert ids[offsets[i] : offsets[i + 1]].tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids
        if part == rows[:1]:
            assert len(own.memory.words) <= len(words) + 2 * len(marks)  # not one for each of the 50 pairs


def test_speculative_bpe_equals_the_library():
    own = bpe.word_bpe(tokenizer_file("word_bpe_49k.json"))
    rows = texts(500, seed=2)
    offsets, ids = own.encode(pa.array(rows, pa.large_string()))
    decoded = own.decode(offsets, ids).to_pylist()
    for i, text in enumerate(rows):
        expected = own.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids[offsets[i] : offsets[i + 1]].tolist() == expected
        assert decoded[i] == own.tokenizer.decode(expected, skip_special_tokens=False)


def test_wide_spaces_do_not_shift_words():
    own = bpe.WordBpe(tokenizer_file("word_bpe_49k.json"), remember=500)
    pick = random.Random(7)
    marks = "\xa0\u2003\u3000\x85\u200b\u2028\u1680\ufeff\x1c"
    rows = ["one \xa0 two three a\xa0b two"]
    rows += ["".join(pick.choice("abé12'. \n" + marks) for _ in range(pick.randrange(40))) for _ in range(5000)]
    for first in range(0, len(rows), 700):
        part = rows[first : first + 700]
        offsets, ids = own.encode(pa.array(part, pa.large_string()))
        for i, text in enumerate(part):
            assert ids[offsets[i] : offsets[i + 1]].tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("n", [0, 1, 8, 5000])
def test_wavelet_matrix_answers_like_an_array(n):
    symbols = np.random.default_rng(n).integers(0, 300, n)
    matrix, lengths = wavelet.WaveletMatrix.from_bytes(wavelet.WaveletMatrix.build(symbols, 9).to_bytes(np.array([n])))
    assert matrix.decode().tolist() == symbols.tolist() and lengths.tolist() == [n]
    assert matrix.access(np.arange(min(n, 50))).tolist() == symbols[:50].tolist()
    for symbol in (0, 5, 700):
        assert matrix.count(symbol) == (symbols == symbol).sum()
        assert matrix.locate(symbol).tolist() == np.flatnonzero(symbols == symbol).tolist()


def test_symbols_must_fit_the_planes():
    with pytest.raises(ValueError, match="70000"):
        wavelet.WaveletMatrix.build(np.array([1, 70_000]), 16)


@pytest.mark.parametrize("lengths", [[], [0], [1], [5, 5, 0, 40], [33, 7, 7, 100, 1, 2, 3]])
def test_every_token_is_packed_once(lengths):
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
    ids = np.arange(offsets[-1]) % 11
    pieces = packing.fill_windows(offsets, ids, np.ones(11, np.float32), 16)
    places = sorted(p for text, start, n, _ in pieces for p in range(offsets[text] + start, offsets[text] + start + n))
    assert places == list(range(offsets[-1]))
    for _, group in itertools.groupby(pieces, key=lambda p: p[3]):
        assert sum(p[2] for p in group) in (1, 2, 4, 8, 16)


def test_related_texts_share_sequences_wherever_they_are_stored(spark):
    import os

    topics = ["volcano lava magma", "violin cello orchestra", "goalkeeper penalty football", "enzyme protein molecule"]
    docs = spark.createDataFrame([(i, f"{topics[i % 4]} " * 10) for i in range(80)], "doc_id long, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")  # small shards
    try:
        pieces = packing.pack_documents(docs, file, window=128).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sum(p.length for p in pieces) == sum({p.doc_id: p.doc_tokens for p in pieces}.values())
    shards = {}
    for p in pieces:
        shards.setdefault(p.sequence_id, set()).add(p.doc_id % 4)
    assert all(len(found) == 1 for found in shards.values())


def test_fingerprint_is_the_majority_of_shingle_hashes():
    rows = ["", "One two", "a b c D e f g h"]
    for text, found in zip(rows, simhash.fingerprints(pa.array(rows, pa.large_string()), 4).tolist(), strict=True):
        words = text.lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        assert found == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_linked_fingerprints_share_a_group(spark, tmp_path):
    pick = random.Random(3)
    prints = [pick.getrandbits(63) for _ in range(40)]
    prints += [p ^ (1 << pick.randrange(60)) ^ (1 << pick.randrange(60)) for p in prints for _ in range(3)] + prints[:5]
    rows = spark.createDataFrame(list(enumerate(prints)), "doc_id long, fp long")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(rows).collect()}
    root = list(range(len(prints)))
    for _ in prints:
        root = [min(root[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    assert found == dict(enumerate(root))


def test_filters_keep_clean_rows_and_odd_columns(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    rows = [(1, clean, "x"), (2, clean, "x"), (3, None, "x"), (4, "again and " * 30, None), (None, clean + " end", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _profile string")
    assert {r.doc_id for r in quality.filter_quality(docs).collect()} == {1, 2, None}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {1, 3, 4} <= {r.doc_id for r in kept.collect()} and kept.count() <= 4
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_toxicity_is_learned_from_text(spark):
    pick = random.Random(4)
    def text(bad):
        return " ".join([f"w{pick.randrange(50)}" for _ in range(30)] + ["awful", "vile"] * bad)
    docs = spark.createDataFrame([(i, text(i % 4 == 0)) for i in range(400)] + [(400, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(200, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    again = toxicity.train(docs.orderBy("text").repartition(3), labels)
    assert again.equals(model)
    left = {r.doc_id for r in toxicity.filter_toxic(docs, model).collect()}
    assert left == {i for i in range(400) if i % 4} | {400, None}
    assert toxicity.filter_toxic(docs, toxicity.train(docs, labels.limit(0))).count() == docs.count()

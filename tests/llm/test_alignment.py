"""Token alignment against a plain recount. All texts are made up."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from starload.llm import alignment

ODD = [None, "", " ", "  ", " a", "a ", "a  b", "\n", "x\n y \n", "<|endoftext|> <s> </s><unk>", "▁", "a▁b c", "  b", "é ́ 日本語 😀", "\x00a", "word" + " word" * 3000]


def spans(tokens):
    at, out = 0, []
    for token in tokens:
        out.append((at, at + len(token)))
        at += len(token)
    return out


def recount(texts):
    """Groups and links of each text by comparing all tokens with each other."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    found = []
    for text in texts:
        ids, parts = ([], []), ([], [])
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            byte_tokens = alignment.byte_level(f"{folder}/byte_bpe_50k.json").bytes
            names = [b.id_to_piece(i) for i in ids[1]]
            parts = [byte_tokens[i].as_py() for i in ids[0]], [
                bytes([int(n[3:5], 16)]) if len(n) == 6 and n.startswith("<0x") else n.replace("▁", " ").encode() for n in names
            ]
            if any(b"".join(p) != (" " + text).encode() for p in parts):
                ids, parts = ([], []), ([], [])
        x, y = map(spans, parts)
        links = [(p, q) for p, (s, e) in zip(ids[0], x) for q, (t, f) in zip(ids[1], y) if s < f and t < e] if len(x) < 400 else None
        shared = sorted({e for _, e in x} & {e for _, e in y})
        groups = []
        for low, high in zip([0, *shared], shared):
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(i_, s_) if low <= s and e <= high) for i_, s_ in zip(ids, (x, y))))
        found.append((len(x), len(y), ";".join(groups), links))
    return found


@pytest.mark.parametrize("work", [1, 2, 7, 1000])
def test_pieces_of_any_size_give_the_same_links(work):
    pick = np.random.default_rng(work)
    for size in (0, 1, 5, 60):
        ends = [np.unique(np.append(pick.integers(1, 50, size), 50))[: size * 99] for _ in range(2)]
        a, b, both = alignment.overlaps(*ends, work)
        begins = [np.append(0, e[:-1]) for e in ends]
        expected = [(i, k) for i in range(len(ends[0])) for k in range(len(ends[1])) if begins[0][i] < ends[1][k] and begins[1][k] < ends[0][i]]
        assert list(zip(a.tolist(), b.tolist())) == expected
        assert both.tolist() == [ends[0][i] == ends[1][k] for i, k in expected]


def test_alignment_equals_a_recount(spark, tmp_path):
    pick = random.Random(1)
    texts = ODD + ["".join(pick.choice("abceinorst' é\n▁12") for _ in range(pick.randrange(60))) for _ in range(150)] + ["copy of it"] * 5
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, slice string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in alignment.document_alignments(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    expected = recount(texts)
    counts = Counter(pair for *_, links in expected for pair in set(links or []))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        r = found[i]
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert (r.n_a, r.n_b, r.n_groups, r.groups_sha256) == (n_a, n_b, groups.count(";") + bool(groups), digest), texts[i]
        assert r.n_links == n_a + n_b - r.n_groups
        if texts[i] and len(texts[i]) < 400 and "word" not in texts[i]:
            assert (r.n_links, r.n_best, r.count_sum) == (
                len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links)), texts[i]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.document_alignments(spark, str(tmp_path)).count() == 0

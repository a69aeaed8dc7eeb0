"""Quality rules over whole texts, with repetition found by suffix arrays.

Each text is a sequence of words. Sorting its suffixes puts equal beginnings
side by side; the longest common prefixes (LCP) of neighbours bound the LCP
intervals, so the larger of a suffix's two LCPs is the longest repeat that
starts there. Repeats that no earlier start covers are the maximal repeated
substrings; the union of their spans gives the repeated share of the text.

All texts of an Arrow batch share one suffix array (a text's number leads every
sort key, so matches never cross texts), built by prefix doubling in numpy over
the suffixes that are still tied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.pieces import owners, text_slices, words_of

SYMBOLS = "[#*$%&|<>]"
BASE_WINDOW = 5

PROFILE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeated_words long, longest_repeat long, repeats array<struct<start:int,end:int>>"
)


def longest_repeats(offsets: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """For each word position, the length of the longest word sequence that
    starts there and occurs again in the same text (0 if none)."""
    n = len(codes)
    if n == 0:
        return np.zeros(0, np.int64)
    text = owners(offsets)
    left = offsets[1:][text] - np.arange(n)  # words from here to the text's end
    key = text * (int(codes.max()) + 1) + codes
    order, slots = np.argsort(key), np.arange(n)
    rank, levels, width = np.empty(n + 1, np.int64), [], 1
    rank[n] = -1
    while True:
        sorted_key = key[order]
        new = np.concatenate(([True], sorted_key[1:] != sorted_key[:-1]))
        first = slots[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        at = order if width == 1 else tied[order]
        rank[at] = first
        levels.append(rank.astype(np.int32))
        unique = new & np.append(new[1:], True)
        if unique.all():
            break
        tied, slots = at[~unique], slots[~unique]
        follows = np.where(left[tied] > width, rank[np.minimum(tied + width, n)] + 1, 0)
        key = rank[tied] * (n + 1) + follows
        order, width = np.argsort(key), 2 * width
    suffixes = np.empty(n, np.int64)
    suffixes[rank[:n]] = np.arange(n)
    # Ranks at a level agree exactly when that many words do, so LCPs add up by powers of two.
    pair = np.flatnonzero(levels[0][suffixes[:-1]] == levels[0][suffixes[1:]])
    a, b, lcp = suffixes[pair], suffixes[pair + 1], np.zeros(len(pair), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        lcp += (levels[k][np.minimum(a + lcp, n)] == levels[k][np.minimum(b + lcp, n)]).astype(np.int64) << k
    longest = np.zeros(n, np.int64)
    longest[a] = lcp
    longest[b] = np.maximum(longest[b], lcp)
    return longest


def _covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeat of at least `least` words."""
    start = np.flatnonzero(longest >= least)
    change = np.zeros(len(longest) + 1, np.int64)
    change[start] += 1
    np.subtract.at(change, start + longest[start], 1)
    return np.cumsum(change[:-1]) > 0


def _duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    row = owners(lines.offsets.to_numpy().astype(np.int64))
    flat = lines.flatten()
    worded = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(flat)), 0)
    codes = pc.dictionary_encode(flat.filter(worded)).indices.to_numpy().astype(np.int64)
    row = row[worded.to_numpy(zero_copy_only=False)]
    different = np.unique(row * (len(flat) + 1) + codes) // (len(flat) + 1)
    return np.bincount(row, minlength=len(texts)) - np.bincount(different, minlength=len(texts))


def profile_texts(texts: pa.Array, min_repeat: int) -> pa.StructArray:
    """The counts named in PROFILE for every text; `repeats` are word spans."""
    n = len(texts)
    offsets, codes, words = words_of(texts)
    text = owners(offsets)

    def total(per_word: np.ndarray) -> np.ndarray:
        return np.bincount(text, per_word, n).astype(np.int64)

    longest = longest_repeats(offsets, codes)
    covered = _covered(longest, min_repeat)
    edge = np.diff(np.concatenate(([0], covered.astype(np.int8), [0])))
    inner = np.zeros(len(codes) + 1, bool)
    inner[offsets[:-1][np.diff(offsets) > 0]] = True  # a span ends with its text
    cut = np.flatnonzero(inner[1:-1] & covered[1:] & covered[:-1]) + 1 if len(codes) else np.zeros(0, np.int64)
    starts = np.sort(np.concatenate((np.flatnonzero(edge == 1), cut)))
    ends = np.sort(np.concatenate((np.flatnonzero(edge == -1), cut)))
    base = offsets[text[starts]]
    spans = pa.StructArray.from_arrays(
        [pa.array(starts - base, pa.int32()), pa.array(ends - base, pa.int32())], ["start", "end"]
    )
    span_offsets = np.searchsorted(starts, offsets)
    most = np.zeros(n, np.int64)
    np.maximum.at(most, text[longest > 0], longest[longest > 0])
    columns = {
        "n_words": np.diff(offsets),
        "word_chars": total(pc.utf8_length(words).to_numpy()[codes]),
        "n_symbols": total(pc.count_substring_regex(words, SYMBOLS).to_numpy()[codes]),
        "n_dup_lines": _duplicate_lines(texts),
        "n_repeat_words": total(_covered(longest, BASE_WINDOW)),
        "repeated_words": total(covered),
        "longest_repeat": np.where(most >= min_repeat, most, 0),
    }
    arrays = [pa.array(v, pa.int64()) for v in columns.values()]
    arrays.append(pa.ListArray.from_arrays(pa.array(span_offsets, pa.int32()), spans))
    return pa.StructArray.from_arrays(arrays, [*columns, "repeats"])


def text_profile(text: Column | str, min_repeat: int = 10) -> Column:
    """Counts of a text column as one struct (see PROFILE).

    Null and empty texts have no words and only zeros. `repeated_words` counts
    words inside repeats of at least `min_repeat` words, `longest_repeat` is the
    longest of them, `repeats` their merged word spans.
    """

    @F.arrow_udf(PROFILE)
    def profile(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [profile_texts(part, min_repeat) for part in text_slices(batch, 8 << 20)]
            yield pa.concat_arrays(parts)

    return profile.asNondeterministic()(text)  # so that filters on it don't run it again


def quality_verdict(
    profile: Column, max_repeated_share: float = 0.2, max_longest_repeat: int = 50
) -> tuple[Column, Column]:
    """(base_failed, kept) from a text profile.

    The base rules reject texts under 10 words and texts with over 20 % of
    their words in repeated 5-word windows. The suffix-array rules then reject
    texts whose long repeats cover more than `max_repeated_share` of the words
    or hold a repeat of over `max_longest_repeat` words.
    """
    n = profile["n_words"]
    base_failed = (n < 10) | (100 * profile["n_repeat_words"] > 20 * n)
    repetitive = (profile["repeated_words"] > max_repeated_share * n) | (
        profile["longest_repeat"] > max_longest_repeat
    )
    return base_failed, ~base_failed & ~repetitive


def filter_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of `docs` whose text passes the quality rules, columns unchanged."""
    name = "_profile" + "_" * max(map(len, docs.columns), default=0)
    profiled = docs.withColumn(name, text_profile(F.col(text)))
    return profiled.filter(quality_verdict(F.col(name))[1]).drop(name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base verdict and final verdict for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    profiled = docs.select("doc_id", text_profile("text").alias("p"))
    base_failed, kept = quality_verdict(F.col("p"))
    return profiled.select(
        "doc_id",
        "p.n_words",
        "p.word_chars",
        "p.n_symbols",
        "p.n_dup_lines",
        "p.n_repeat_words",
        base_failed.alias("base_failed"),
        kept.alias("kept"),
        "p.repeated_words",
        "p.longest_repeat",
    )

"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its words' hashed subwords (two to
four letters, with marks where a word begins and ends); a linear softmax turns
it into one probability for each language. Both are trained together by
stochastic gradient descent in numpy. Since all of it is linear, embedding and
output layer become one table of scores by subword and language before any text
is judged, so a text costs one look-up for each subword of its distinct words.

A part of the training rows is kept aside to calibrate: a temperature brings
the probabilities to the observed accuracy, and answers less sure than a limit
are marked as unreliable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.pieces import owners, text_slices, words_of
from starload.llm.toxicity import held_out
from starload.operators.ranking import top_k_per_group

NO_LETTERS = r"^[^\p{L}]+$|[^\p{L}\p{M}]+"  # whole words without a letter, and all but letters and their marks
STEP, MIX = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)  # odd multipliers of the subword hash
UNKNOWN = "und"
ANSWER = "language string, score double, reliable boolean"


def subwords(words: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(word, subword): the hashed runs of two to four characters of every
    word, put between marks. Words without a letter have none."""
    letters = pc.replace_substring_regex(pc.utf8_lower(words), NO_LETTERS, "")
    marked = pc.replace_substring_regex(letters, "^(.+)$", r"<\1>")
    word = np.repeat(np.arange(len(words)), pc.utf8_length(marked).to_numpy(zero_copy_only=False))
    text = "".join(marked.to_pylist())
    points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    found, rolling = [], points
    for size in (2, 3, 4):
        rolling = rolling[:-1] * STEP + points[size - 1 :]
        inside = word[: len(rolling)] == word[size - 1 :]
        found.append((word[: len(rolling)][inside], (rolling[inside] * MIX) >> np.uint64(64 - bits)))
    return np.concatenate([w for w, _ in found]), np.concatenate([h for _, h in found]).astype(np.int64)


def text_subwords(texts: pa.Array, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct subwords and each one's share of all."""
    offsets, codes, words = words_of(texts)
    word, hashed = subwords(words, bits)
    order = np.argsort(word, kind="stable")
    ends = np.searchsorted(word[order], np.arange(len(words) + 1))
    hashed, out = hashed[order], []
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        used, times = np.unique(codes[a:b], return_counts=True)
        parts = [hashed[ends[w] : ends[w + 1]] for w in used]
        weights = np.repeat(times, [len(p) for p in parts]) if parts else np.zeros(0)
        names, at = np.unique(np.concatenate([*parts, np.zeros(0, np.int64)]), return_inverse=True)
        out.append((names, np.bincount(at, weights, len(names)) / max(1, weights.sum())))
    return out


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_embeddings(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, bits: int, size: int = 16, epochs: int = 5, rate: float = 1.0
) -> np.ndarray:
    """Scores by subword and class: subword embeddings times the output layer.

    One text is one step; the rate falls to zero over all steps. Subwords that
    no row has keep a score of zero.
    """
    pick = np.random.default_rng(0)
    embeddings = np.zeros((1 << bits, size), np.float32)
    seen = np.unique(np.concatenate([*(names for names, _ in rows), np.zeros(0, np.int64)]))
    embeddings[seen] = pick.normal(0, 0.5, (len(seen), size))
    output = np.zeros((size, classes), np.float32)
    steps = epochs * len(rows)
    for step in range(steps):
        if step % len(rows) == 0:
            order = pick.permutation(len(rows))
        i = order[step % len(rows)]
        names, shares = rows[i]
        now = rate * (1 - step / steps)
        hidden = shares.astype(np.float32) @ embeddings[names]
        error = softmax(hidden @ output)
        error[labels[i]] -= 1
        back = output @ error
        output -= now * np.outer(hidden, error)
        # A share is small in a long text; its root keeps all subwords learning.
        embeddings[names] -= now * np.outer(np.sqrt(shares), back).astype(np.float32)
    return embeddings @ output


def calibrate(scores: np.ndarray, labels: np.ndarray, most_errors: float) -> tuple[float, float]:
    """(temperature, limit) from rows that training has not seen: the
    temperature with the least log loss, and the lowest probability from which
    on at most `most_errors` of the answers are wrong."""
    if not len(labels):
        return 1.0, 0.0
    at = np.arange(len(labels))
    tried = np.geomspace(0.05, 20, 121)
    loss = [-np.log(np.maximum(softmax(scores / t)[at, labels], 1e-12)).mean() for t in tried]
    temperature = float(tried[int(np.argmin(loss))])
    sure = softmax(scores / temperature)
    order = np.argsort(-sure.max(axis=1), kind="stable")
    falling = sure.max(axis=1)[order]
    wrong = np.cumsum(sure.argmax(axis=1)[order] != labels[order]) / (at + 1)
    good = np.flatnonzero((wrong <= most_errors) & np.append(falling[1:] < falling[:-1], True))  # equal ones go together
    return temperature, float(falling[good[-1]]) if len(good) else 1.0


@dataclass
class LanguageModel:
    """What `train` learned; its size follows `bits` and the languages."""

    languages: list[str]
    scores: np.ndarray  # by subword and language, divided by the temperature
    limit: float  # answers below this probability are unreliable

    def judge(self, texts: pa.Array) -> pa.Array:
        offsets, codes, words = words_of(texts)
        word, hashed = subwords(words, int(len(self.scores)).bit_length() - 1)
        row, n = owners(offsets), len(offsets) - 1
        count = np.bincount(row, np.bincount(word, minlength=len(words))[codes], n)
        total = np.stack(
            [np.bincount(row, np.bincount(word, scores[hashed], len(words))[codes], n) for scores in self.scores.T], axis=1
        )
        sure = softmax(total / np.maximum(count, 1)[:, None])
        best, score, known = sure.argmax(axis=1), sure.max(axis=1), count > 0
        names = pc.if_else(pa.array(known), pa.array(self.languages).take(pa.array(best)), UNKNOWN)
        columns = [names, pa.array(np.where(known, score, 0.0)), pa.array(known & (score >= self.limit))]
        return pa.StructArray.from_arrays(columns, ["language", "score", "reliable"])

    def column(self, text: Column | str) -> Column:
        """(language, score, reliable) of a text column. Texts that are null or
        have no letter are 'und' with score 0, as is all text if nothing was
        learned."""
        if not self.languages:
            return F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(False).alias("reliable"))

        @F.arrow_udf(ANSWER)
        def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in texts:
                yield pa.concat_arrays([self.judge(part) for part in text_slices(batch, 4 << 20)]).slice(0, len(batch))

        return judge(text)


def training_rows(docs: DataFrame, per_language: int, most_languages: int) -> DataFrame:
    """(key, lang, text): at most `per_language` distinct labelled rows of each
    of the `most_languages` commonest languages, those that hash lowest."""
    known = docs.filter("lang is not null and text is not null").select("lang", "text", F.xxhash64("lang", "text").alias("key"))
    common = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages).select("lang")
    keys = known.select("lang", "key").join(F.broadcast(common), "lang").distinct()
    chosen = top_k_per_group(keys, ["lang"], [F.col("key")], per_language).select("lang", "key")
    return known.join(F.broadcast(chosen), ["lang", "key"]).groupBy("lang", "key").agg(F.min("text").alias("text"))


def train(
    docs: DataFrame, per_language: int = 1000, most_languages: int = 200, bits: int = 16, most_errors: float = 0.01
) -> LanguageModel:
    """Fit on `docs` (lang, text). The sample, its broadcast and the one task
    that fits it are bounded by `per_language` times `most_languages` rows. The
    same rows in any order give the same model. Languages are the values of
    `lang` as they are."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, names = [], []
        for batch in batches:
            names += batch.column("lang").to_pylist()
            for part in text_slices(batch.column("text")):
                rows += text_subwords(part, bits)[: len(part)]
        languages = sorted(set(names))
        labels = np.array([languages.index(n) for n in names], np.int64)
        filled = np.array([len(r[0]) > 0 for r in rows], bool)
        aside = filled & (np.arange(len(rows)) % 5 == 4)
        used = np.flatnonzero(filled & ~aside)
        scores = fit_embeddings([rows[i] for i in used], labels[used], len(languages), bits) if len(used) else np.zeros((0, 0))
        if len(used):
            kept = np.flatnonzero(aside)
            tested = np.array([rows[i][1] @ scores[rows[i][0]] for i in kept]).reshape(-1, len(languages))
            temperature, limit = calibrate(tested, labels[kept], most_errors)
            data = (scores / temperature).astype("<f4").tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([languages], pa.list_(pa.string())), pa.array([data]), pa.array([limit])], ["languages", "scores", "limit"]
            )

    sample = training_rows(docs, per_language, most_languages).repartition(1).sortWithinPartitions("key", "lang")
    found = sample.select("lang", "text").mapInArrow(fit, "languages array<string>, scores binary, limit double").collect()
    if not found:
        return LanguageModel([], np.zeros((0, 0)), 0.0)
    languages = list(found[0].languages)
    return LanguageModel(languages, np.frombuffer(found[0].scores, "<f4").reshape(-1, len(languages)), found[0].limit)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs.filter(~held_out("doc_id")))
    judged = docs.select("doc_id", held_out("doc_id").alias("held_out"), model.column("text").alias("found"))
    return judged.select(
        "doc_id",
        "held_out",
        F.col("found.language").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.col("found.reliable").alias("reliable"),
    )

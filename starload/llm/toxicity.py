"""Toxicity scores by FTRL-proximal logistic regression.

Features are hashed word n-grams and skip-grams, each present or absent in a
text. FTRL-proximal keeps one learning rate per coordinate and soft-thresholds
weights by an L1 penalty, so few weights stay and the model is a small table
that every task can hold.

Training takes a bounded sample (`max_rows` labelled texts); scoring covers
every text in full. Only the text enters a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.pieces import owners, text_slices, words_of

# Odd multipliers that tell a pair of adjacent words from a pair that skips one word.
ADJACENT, SKIPPING = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
HASH_BITS = 32
PUNCTUATION = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of every word, adjacent pair and pair one word apart,
    lower-cased, without
    punctuation around words, and hashed; repeats included."""
    offsets, codes, words = words_of(texts)
    words = pc.utf8_trim(pc.utf8_lower(words), PUNCTUATION)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(map(digest, words.cast(pa.large_binary()).to_pylist()), np.uint64, len(words))[codes]
    row = owners(offsets)
    rows, features = [row], [hashes]
    for gap, factor in ((1, ADJACENT), (2, SKIPPING)):
        same = row[:-gap] == row[gap:]
        rows.append(row[:-gap][same])
        features.append(((hashes[:-gap] * factor) ^ (hashes[gap:] >> np.uint64(7)))[same] * factor)
    return np.concatenate(rows), (np.concatenate(features) >> np.uint64(64 - HASH_BITS)).astype(np.uint32)


def fit_ftrl(
    features: list[np.ndarray],
    labels: np.ndarray,
    alpha: float = 4.0,
    beta: float = 1.0,
    l1: float = 4.0,
    l2: float = 0.0,
    epochs: int = 5,
    min_texts: int = 3,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights of a logistic regression over sets of features, one text at a
    time: (features with a weight, weights, intercept). Features of fewer than
    `min_texts` texts are left out."""
    every = np.sort(np.concatenate([*features, np.zeros(0, np.uint32)]))
    first = np.flatnonzero(np.append(True, every[1:] != every[:-1])[: len(every)])
    names = every[first[np.diff(np.append(first, len(every))) >= min_texts]]
    del every
    each = []
    for present in features:
        at = np.searchsorted(names, present)
        each.append(at[np.append(names, 0)[at] == present])
    z, n = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    penalty = np.full(len(names) + 1, l1)
    penalty[-1] = 0.0  # the intercept is always there

    def weights(at: np.ndarray) -> np.ndarray:
        pull = np.maximum(np.abs(z[at]) - penalty[at], 0.0) * -np.sign(z[at])
        return pull / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for ids, label in zip(each, labels, strict=True):
            at = np.append(ids, len(names))
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            sigma = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - sigma * w
            n[at] += gradient**2
    w = weights(np.arange(len(names) + 1))
    kept = np.flatnonzero(w[:-1])
    return names[kept], w[kept], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> pd.DataFrame:
    """Fit on `docs` (doc_id, text) by `labels` (doc_id, toxic); returns
    (feature, weight) with the intercept under feature -1.

    At most `max_rows` labelled ids are used, those that hash lowest, so the
    sample, its broadcast and the one task that fits it stay bounded. Rows
    without a label are left out; contradicting labels count as toxic. Without
    rows the model is empty and every score is 0.5. The same rows in any order
    give the same model.
    """
    known = labels.filter("doc_id is not null and toxic is not null")
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").select("text", "label")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, labels = [], []
        for batch in batches:
            batch = batch.slice(0, max_rows - len(labels))  # ids may repeat
            labels += batch.column("label").to_pylist()
            for part in text_slices(batch.column("text")):
                row, feature = text_features(part)
                pairs = np.unique(row.astype(np.uint64) << np.uint64(HASH_BITS) | feature)
                bounds = np.searchsorted(pairs >> np.uint64(HASH_BITS), np.arange(1, len(part)))
                features += np.split(pairs.astype(np.uint32), bounds)[: len(part)]
        names, weights, intercept = fit_ftrl(features, np.array(labels))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(names.astype(np.int64), -1)), pa.array(np.append(weights, intercept))],
            ["feature", "weight"],
        )

    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("text"), "text", "label")
    return ordered.mapInArrow(fit, "feature long, weight double").toPandas()


def toxicity_score(text: Column | str, model: pd.DataFrame) -> Column:
    """Probability (0 to 1) that a text is toxic, by the weights of `train`.
    Null and empty texts have the intercept alone."""
    intercept = float(model.loc[model.feature == -1, "weight"].sum())
    named = model[model.feature >= 0].sort_values("feature")
    features, weights = named.feature.to_numpy(np.uint32), named.weight.to_numpy()

    def score_texts(texts: pa.Array, near: np.ndarray) -> np.ndarray:
        row, feature = text_features(texts)
        likely = near[feature & np.uint32(0xFFFFF)]
        row, feature = row[likely], feature[likely]
        at = np.searchsorted(features, feature)
        known = np.append(features, np.uint32(0))[at] == feature
        once = np.unique(row[known] * (len(features) + 1) + at[known])  # present or absent
        total = np.bincount(once // (len(features) + 1), weights[once % (len(features) + 1)], len(texts))
        return 1 / (1 + np.exp(-np.clip(total + intercept, -35, 35)))

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        near = np.zeros(1 << 20, bool)  # rules out most features before the search
        near[features & np.uint32(0xFFFFF)] = True
        for batch in texts:
            yield pa.array(np.concatenate([score_texts(part, near) for part in text_slices(batch)])[: len(batch)])

    return score.asNondeterministic()(text)  # so that filters on it don't run it again


def held_out(doc_id: Column | str) -> Column:
    """Rows kept from training, by id: a third of them. Null ids are kept too."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def filter_toxic(docs: DataFrame, model: pd.DataFrame, threshold: float = 0.7, text: str = "text") -> DataFrame:
    """The rows of `docs` that score below `threshold`, columns unchanged."""
    name = "_score" + "_" * max(map(len, docs.columns), default=0)
    return docs.withColumn(name, toxicity_score(F.col(text), model)).filter(F.col(name) < threshold).drop(name)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict (0.7 and above) for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = train(docs, labels.filter(~held_out("doc_id")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))

"""From raw documents to training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns what it keeps; `run` writes
every result under the shared checkpoint folder and reads it back, so a stage
starts from a finished table. All stages but the last keep the documents'
columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starload.llm import packing, quality, simhash, toxicity
from starload.llm.components import stored


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are too short or repeat themselves."""
    return quality.filter_quality(docs)


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that a model of the labelled documents scores as toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.filter_toxic(docs, toxicity.train(docs, labels))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, path)


STAGES = [
    ("quality rules", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

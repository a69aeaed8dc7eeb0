"""Language identification on made-up languages with their own letters."""

import random

import pyarrow as pa

from starload.llm import language

SOUNDS = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ei"], "cc": ["ção", "lhe", "os"]}
SCHEMA = "doc_id long, text string, lang string, score string"


def made_up(lang, pick):
    return " ".join("".join(pick.choice(SOUNDS[lang]) for _ in range(pick.randrange(1, 5))) for _ in range(pick.randrange(1, 30)))


def corpus(spark, n=300):
    pick = random.Random(1)
    names = list(SOUNDS)
    return spark.createDataFrame([(i, made_up(names[i % 3], pick), names[i % 3], "x") for i in range(n)], SCHEMA)


def test_languages_are_told_apart(spark, tmp_path):
    odd = [(1000, None, "aa", None), (1001, "", "bb", None), (1002, "12 -- ́", None, None), (1003, "KATO, " * 50_000, None, None), (None, "kato mi", None, None)]
    corpus(spark).union(spark.createDataFrame(odd, SCHEMA)).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in language.document_languages(spark, str(tmp_path)).collect()}
    assert len(found) == 305
    assert all(found[i].lang_pred == list(SOUNDS)[i % 3] and 0 < found[i].score <= 1 for i in range(300))
    assert [(found[i].lang_pred, found[i].score, found[i].reliable) for i in (1000, 1001, 1002)] == [("und", 0.0, False)] * 3
    assert found[1003].lang_pred == found[None].lang_pred == "aa"


def test_row_order_does_not_change_the_model(spark):
    docs = corpus(spark)
    a, b = language.train(docs), language.train(docs.orderBy("score", "text").repartition(5).union(docs.limit(9)))
    assert a.languages == b.languages and a.limit == b.limit and (a.scores == b.scores).all()


def test_nothing_to_learn_from(spark):
    model = language.train(corpus(spark).limit(0))
    assert corpus(spark).select(model.column("text").alias("m")).select("m.*").distinct().collect() == [("und", 0.0, False)]


def test_subwords_are_runs_between_marks():
    word, hashed = language.subwords(pa.array(["Ab", "ab,", "1", "", "abc"], pa.large_string()), 30)
    runs = [sorted(hashed[word == i].tolist()) for i in range(5)]
    assert [len(r) for r in runs] == [6, 6, 0, 0, 9] and runs[0] == runs[1]


def test_unsure_answers_are_rejected():
    pick = random.Random(2)
    import numpy as np

    labels = np.array([pick.randrange(2) for _ in range(2000)])
    sure = np.arange(2000) < 1000  # the others are guesses with lower scores
    scores = np.zeros((2000, 2))
    scores[np.arange(2000), np.where(sure, labels, 0)] = np.where(sure, 8.0, 1.0)
    temperature, limit = language.calibrate(scores, labels, 0.01)
    assert language.softmax(np.array([1.0, 0.0]) / temperature).max() < limit <= language.softmax(np.array([8.0, 0.0]) / temperature).max()

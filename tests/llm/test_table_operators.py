"""Operators on pages, conversations and vectors. All rows are made up."""

import random

from pyspark.sql import functions as F

from starload.llm import chat, neighbours, url_filter, warc, wavelet


def test_archive_round_trip(spark, tmp_path):
    big, rows = b"x" * 1000, []
    rows = [(1, "u", big), (2, "u\r\nWARC-Type: none", big), (3, None, b""), (4, "u", None), (None, "u", b"y")]
    warc.write_archive(spark.createDataFrame(rows, "record_id long, uri string, payload binary"), str(tmp_path / "a"))
    found = {r.record_id: (bytes(r.payload), r.record_type, r.refers_to) for r in warc.read_records(spark, str(tmp_path / "a")).collect()}
    assert found == {1: (big, "revisit", 2), 2: (big, "response", None), 3: (b"", "response", None), 4: (b"", "response", None),
                     None: (b"y", "response", None)}
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == 3


def test_url_rules_and_templates(spark):
    urls = [("http://A.net/x",), ("https://b.example.net/en/1?q",), ("http://example.com/de/1#a",), ("no url",), (None,)]
    urls += [(f"http://c.org/{'fr' if i % 2 else 'es'}/{i}",) for i in range(80)]
    found = url_filter.judge_urls(spark.createDataFrame(urls, "url string"), url_filter.RULES).collect()
    verdicts = {r.url: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert len(found) == len(urls)
    assert verdicts["http://A.net/x"] == ("a.net", "/x", "net/", "block")
    assert verdicts["https://b.example.net/en/1?q"] == ("b.example.net", "/en/1", "example.net/en/", "allow")
    assert verdicts[None] == ("", "", None, "allow") == verdicts["no url"]
    assert verdicts["http://c.org/es/2"][2:] == (None, "allow")


def test_templates_go_as_deep_as_the_paths(spark):
    deep = "/".join("abcdefgh")
    urls = [("h", f"/{deep}/{'bad' if i % 2 else 'good'}/{i}", i % 2) for i in range(200)] + [("h", "/a/b", 0), ("i", f"/{deep}", 0)]
    rows = url_filter.with_templates(spark.createDataFrame(urls, "host string, path string, blocked int")).collect()
    found = {r.path: r.template for r in rows}
    assert found[urls[1][1]] == "/*" * 8 + "/bad/*" and found[urls[0][1]] == "/*" * 8 + "/good/*"
    assert sorted(r.template for r in rows if len(r.path) < 20) == ["/*" * 2, "/*" * 8]


def test_best_path_of_a_reply_tree(spark):
    text = r"\### user: </turn> \\"
    rows = [(1, None, 1.0, "user", text), (2, 1, 5.0, "assistant", "left"), (3, 1, 1.0, "assistant", "right"), (4, 3, 9.0, None, None),
            (8, 9, 1.0, "user", "circle"), (9, 8, 1.0, "user", "circle")]
    messages = spark.createDataFrame(rows, "node long, parent long, score double, role string, text string")
    formatted = chat.format_paths(chat.reply_paths(messages), messages).collect()
    assert [r.path for r in formatted] == [4]
    assert [t[:2] for t in chat.read_turns(formatted[0].conversation)] == [("user", text), ("assistant", "right"), ("", "")]


def test_neighbours_of_few_vectors_are_exact(spark):
    pick = random.Random(5)
    vectors = [(i, [pick.gauss(0, 1) for _ in range(8)]) for i in range(60)]
    vectors += [(100 + i, vectors[0][1]) for i in range(15)]
    bad = [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8)]
    rows = spark.createDataFrame(vectors + bad, "vec_id long, vector array<float>")
    found = neighbours.nearest_vectors(rows, F.col("vec_id") % 20 == 0, k=5).collect()
    by_query = {q: [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] for q in (0, 20)}
    assert by_query[0] == [100, 101, 102, 103, 104]
    near = sorted((sum((a - b) ** 2 for a, b in zip(v, vectors[20][1], strict=True)), i) for i, v in vectors if i != 20)
    assert by_query[20] == [i for _, i in near[:5]]


def test_neighbours_do_not_depend_on_the_number_of_partitions(spark):
    pick = random.Random(6)
    vectors = [(i, [pick.gauss(0, 1) for _ in range(8)]) for i in range(60)]
    rows = spark.createDataFrame(vectors, "vec_id long, vector array<float>")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        found = neighbours.nearest_vectors(rows, F.col("vec_id") == 20, k=5).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    near = sorted((sum((a - b) ** 2 for a, b in zip(v, vectors[20][1], strict=True)), i) for i, v in vectors if i != 20)
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == [i for _, i in near[:5]]


def test_search_walks_as_far_as_the_graph_leads(spark):
    nodes = spark.createDataFrame([(i, [float(i)]) for i in range(24)], "node long, vector array<float>")
    graph = spark.createDataFrame([(i, i + 1, 1.0) for i in range(23)], "node long, other long, d float")
    queries = spark.createDataFrame([(1, [23.0], 0)], "query long, vector array<float>, start long")
    found = neighbours.search_graph(queries, nodes, graph, beam=2).collect()
    assert {r.node for r in found} == {22, 23}


def test_token_archive_keeps_document_order(spark, tmp_path):
    import os

    docs = spark.createDataFrame([(3, "c c"), (1, None), (2, "b")], "doc_id long, text string")
    wavelet.write_tokens(docs, str(tmp_path / "t"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)
    rows = sorted(wavelet.read_tokens(spark, str(tmp_path / "t")).collect())
    assert [(r.doc_id, r.start, len(r.ids) // 4) for r in rows] == [(1, 0, 1), (2, 1, 2), (3, 3, 3)]

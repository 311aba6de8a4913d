"""Page verdicts and embedding groups against plain Python on small rows."""

import numpy as np
from pyspark.sql import functions as F

from cropcast.llm import embedding_dedup
from cropcast.llm.components import connected_components
from cropcast.llm.embedding_dedup import near_duplicate_vectors
from cropcast.llm.host_reputation import judge_urls


def test_rules_then_reputation(spark):
    urls = [
        ("http://www.Example.com/en/1?x#y", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("https://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", "block"),
        ("https://example.com/de#a", "example.com", "/de", "com/", "allow"),
        ("x://a.net/fr/?q", "a.net", "/fr/", "net/fr/", "block"),
        ("http://notcom", "notcom", "", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://bad.org/1", "bad.org", "/1", None, "block"),
        ("http://new.org/1", "new.org", "/1", None, "allow"),
        ("http://good.org", "good.org", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(k, x[0], "") for k, x in enumerate(urls)], "page_id long, url string, host string")
    labelled = [("http://bad.org/", True)] * 60 + [("http://good.org/", False)] * 200 + [("http://new.org/", True), (None, True), ("http://bad.org/", None)]
    found = judge_urls(pages, spark.createDataFrame(labelled, "url string, bad boolean")).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [x[1:] for x in urls]
    unlabelled = judge_urls(pages, spark.createDataFrame([], "url string, bad boolean"))
    assert unlabelled.filter("rule is null and verdict <> 'allow'").count() == 0 and unlabelled.count() == len(urls)


def test_hosts_without_labels_follow_their_domain_or_suffix(spark):
    labelled = [(f"http://h{k % 9}.bad.org/", True) for k in range(90)] + [(f"http://d{k % 9}.com/", False) for k in range(90)]
    labelled += [(f"http://d{k % 9}.xyz/", True) for k in range(180)]
    urls = ["http://new.bad.org/", "http://new.com/", "http://new.xyz/", "http://h1.bad.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judge_urls(pages, spark.createDataFrame(labelled, "url string, bad boolean"), rules=()).orderBy("page_id").collect()
    assert [(r.verdict, r.host_labels) for r in found] == [("block", 0), ("allow", 0), ("block", 0), ("block", 10)]


def test_a_crowded_cell_is_compared_in_small_shards(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 8)
    monkeypatch.setattr(embedding_dedup, "SHARD", 200)
    busy = spark.range(400).selectExpr("id", "id as code", "0 as table", "0 as masked", "7L as part")
    sizes = [r["count"] for r in embedding_dedup._dealt(busy).groupBy("shard").count().collect()]
    assert sum(sizes) == 400 * 50 and max(sizes) < 3 * 200


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((150, 32))
    near = np.repeat(centres[:12], 40, axis=0) + rng.standard_normal((480, 32)) * 0.12
    vectors = np.concatenate([centres, near, centres[:5], centres[:5] * 3]).astype(np.float32)
    odd = [[1.0] * 31, [1.0] * 31, None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [0.0] * 31, []]
    rows = [(k, x, 0) for k, x in enumerate([*vectors.tolist(), *odd])]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, id int")).orderBy("vec_id").collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    links = np.array([r["n_links"] for r in found])
    assert (links[: len(linked)] <= linked).all() and links.sum() >= 0.97 * linked.sum() > 0
    assert all(r["n_links"] == 0 and r["kept"] and r["component_id"] == r["vec_id"] for r in found[len(linked) :])
    assert all(r["kept"] == (r["component_id"] == r["vec_id"]) for r in found)
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    sizes = {r["component"]: r["count"] for r in found.groupBy("component").count().collect()}
    assert sizes == {10: 31, 100: 30, 7: 1} and found.select(F.countDistinct("node")).first()[0] == 62

"""Toxicity, quality and URL verdicts on held-out and odd rows."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.llm import queries
from tillroll.llm.quality import judge_quality
from tillroll.llm.toxicity import learn_weights, score
from tillroll.llm.url_filter import Rule, filter_urls


def rank_quality(rows, score_column, label):
    """Chance that a positive document scores above a negative one."""
    rows = sorted((r[score_column], r[label]) for r in rows)
    ranks = [i for i, (_, y) in enumerate(rows) if y]
    return (sum(ranks) - len(ranks) * (len(ranks) - 1) / 2) / (len(ranks) * (len(rows) - len(ranks)))


def test_held_out_toxicity(spark):
    folder = data_dir("sf0.1")
    found = queries.toxic_documents(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    hits = sum(r.predicted and r.toxic for r in found)
    assert rank_quality(found, "score", "toxic") > 0.95
    assert hits > 0.85 * sum(r.toxic for r in found) and hits > 0.85 * sum(r.predicted for r in found)


def test_odd_texts_have_a_toxicity(spark):
    learned = spark.createDataFrame([("you nasty fool", 1), ("a fine day", 0), (None, 0), ("unlabelled", None)] * 50, "text string, toxic int")
    docs = spark.createDataFrame([("nasty", 1), ("fine", 1), ("", 1), (None, None), ("nasty " * 200_000, 1)], "text string, score int")
    nasty, fine, empty, null, long = (r.score for r in score(docs, learn_weights(learned)).collect())
    assert nasty > fine and empty == null and long == nasty and 0 <= fine <= nasty <= 1
    assert score(docs, learn_weights(learned.limit(0))).where("score <> 0.5").count() == 0


def test_held_out_quality(spark):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{x}.parquet") for x in ("documents", "labels"))
    found = judge_quality(docs, labels.where(~queries.held_out()), F.col("source"), F.col("lang"))
    rows = found.join(labels.where(queries.held_out()), "doc_id").collect()
    assert rank_quality(rows, "score", "quality") > 0.95
    assert sum(r.keep for r in rows if r.quality) > 0.97 * sum(r.quality for r in rows)


def test_sparse_sites_follow_the_wider_record(spark):
    rows = [(i, "Some plain text.", "bad", "x") for i in range(200)] + [(200 + i, "Some plain text.", "good", "x") for i in range(200)] + [(999, "Some plain text.", "bad", "new"), (1000, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(i, int(i >= 200)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, quality int")
    found = {r.doc_id: r.site_score for r in judge_quality(docs, labels, F.col("host"), F.col("path")).collect()}
    assert len(found) == 402 and found[0] < found[999] < 0.1 and found[300] > 0.9 and abs(found[1000] - 0.5) < 0.01
    assert {r.score for r in judge_quality(docs, labels.limit(0), F.col("host"), F.col("path")).collect()} == {0.5}
    assert judge_quality(docs.limit(0), labels, F.col("host"), F.col("path")).count() == 0


def test_url_rules_and_models(spark):
    # Made-up addresses.
    urls = ["HTTP://A.Org/x", "http://org?q", "https://sub.example.org/es/1#a", "https://example.org/en/12", "http://notexample.org/en/1", None, "no scheme", "x://"]
    urls += [f"http://garden{i}.org/flowers/{i}" for i in range(200)] + [f"http://casino{i}.example.org/es/win-cash-{i}" for i in range(200)]
    urls += ["http://garden.net/flowers/7", "http://casino.example.net/es/win-cash-7"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1")]
    rows = sorted(filter_urls(pages, rules).collect())
    assert [(r.host, r.path, r.rule) for r in rows[:8]] == [
        ("a.org", "/x", "org/"), ("org", "", None), ("sub.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"),
        ("notexample.org", "/en/1", "org/"), ("", "", None), ("", "", None), ("", "", None),
    ]
    assert [r.verdict for r in rows[-2:]] == ["allow", "block"] and [r.verdict for r in rows[2:5]] == ["block", "block", "allow"]
    assert {r.verdict for r in filter_urls(pages, rules[:1]).where("rule is null").collect()} == {"allow"}
    assert filter_urls(pages.limit(0), rules).count() == 0

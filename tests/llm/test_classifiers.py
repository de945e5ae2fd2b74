"""Classifiers are judged on rows that they weren't fitted on; rules and URL parts on made-up URLs."""

import numpy as np
from pyspark.sql import functions as F

from fourfold.llm import ordinal, quality_classifier, url_filter


def test_grades_of_held_out_documents(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ratings = quality_classifier.grades_of_labels(spark.read.parquet(f"{folder}/labels.parquet"))
    # Copies of a text stay on one side.
    part = docs.select("doc_id", (F.pmod(F.xxhash64(F.substring("text", 20, 60)), F.lit(4)) == 0).alias("held_out"))
    ratings = ratings.join(part, "doc_id")
    model = quality_classifier.fit_grades(docs, ratings.where("NOT held_out"))
    rows = quality_classifier.grade(docs.join(ratings.where("held_out"), "doc_id"), model).select("grade", "quality.*").collect()
    kept = {g: np.mean([r.kept for r in rows if r.grade == g]) for g in range(3)}
    print(kept, len(rows))
    assert kept[0] < 0.1 and kept[1] < 0.1 and kept[2] > 0.95
    expected = {g: np.mean([r.expected_grade for r in rows if r.grade == g]) for g in range(3)}
    assert expected[0] < expected[1] < expected[2]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (2, "good text", 1), (None, "x" * 100_000, 1)], "doc_id long, text string, quality int")
    for ratings in ([], [(1, None)], [(1, 2), (9, 0)], [(1, 0), (2, 2), (2, 2)]):
        model = quality_classifier.fit_grades(docs, spark.createDataFrame(ratings, "doc_id long, grade int"))
        assert quality_classifier.grade(docs, model).count() == 4


def test_two_grades_are_logistic_regression():
    rng = np.random.default_rng(0)
    rows = [np.unique(rng.integers(0, 50, 8)) for _ in range(2000)]
    grades = np.array([int(3 in r or 7 in r) for r in rows])
    model = ordinal.fit(rows[:1500], grades[:1500])
    right = [(model.tails(r)[0] > 0.5) == g for r, g in zip(rows[1500:], grades[1500:])]
    assert np.mean(right) > 0.98


def test_urls(spark):
    labelled = spark.createDataFrame([(f"http://{name}{i}.net/a", name == "news") for i in range(20) for name in ("news", "pills")],
                                     "url string, good boolean")
    model = url_filter.fit_urls(labelled)
    rules = [url_filter.UrlRule("allow", "org/"), url_filter.UrlRule("block", "example.org/es/"), url_filter.UrlRule("block", "org/x")]
    urls = ["HTTP://A.Example.ORG/es/1?q#f", "http://notexample.org/es/", "http://org", "x://pills.net?u=http://org/", None, "no url",
            "a://news.net#x://y", "http://example.org/x/es/", "http://org/"]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules, model)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert got[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[1] == ("notexample.org", "/es/", "org/", "allow")
    assert got[2][:3] == ("org", "", None) and got[8][2:] == ("org/", "allow")
    assert got[3] == ("pills.net", "", None, "block") and got[6] == ("news.net", "", None, "allow")
    assert got[4][:3] == got[5][:3] == ("", "", None) and got[7][2:] == ("org/x", "block")

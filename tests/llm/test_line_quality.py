"""The measures are compared with a plain reading of their definitions."""

import re
from collections import Counter

from fourfold.llm import line_quality


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    hit = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(hit) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(hit), failed)


def check(docs):
    rows = line_quality.clean_lines(docs).collect()
    for r in rows:
        assert tuple(r.quality)[:6] == brute(r.text), r.text and r.text[:80]
    return rows


def test_made_up_texts(spark):
    texts = [None, "", " \n\t ", "a", "a b", "a b a b a b a b", "x y z x y z", "one\none\n two\none\n\n", "\x0b a\x0cb\rc",
             "é日本 x\xa0y # * |", "a b c " * 9000, "same same same same"]
    rows = check(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, quality int"))
    assert len(rows) == len(texts) and not any(r.quality.kept for r in rows)


def test_lines(spark):
    prose = " ".join(f"Word{i} and other{i * 7} things{i}." for i in range(24))
    texts = [prose, prose.rstrip("."), prose + "\nHome\nAbout us\nLicensed under the Apache License, Version 2.0.",
             "Home | News | Sport | About\n" * 3 + " | ".join(f"word{i}" for i in range(90)),
             "\n".join(f"Menu entry {i}" for i in range(60)), prose.upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.quality for r in check(docs)}
    assert [got[i].kept for i in range(6)] == [True, True, True, False, False, False]
    assert got[2].clean_text == prose


def test_all_documents(spark, sf001):
    check(spark.read.parquet(f"{sf001}/documents.parquet"))


def test_no_python_in_the_plan(spark, sf001):
    plan = line_quality.judge_documents(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan

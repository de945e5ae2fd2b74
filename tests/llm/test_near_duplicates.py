"""Classes and links are compared with all pairs of whole shingle sets."""

import random
import re
from collections import defaultdict

from fourfold.llm import near_duplicates

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute(rows):
    sets = {}
    for i, text in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(5, len(w))
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if n else set()
    by, links, root = defaultdict(list), defaultdict(set), {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in sets.items():
        for x in s:
            by[x].append(i)
    for i, s in sets.items():
        for j in {j for x in s for j in by[x] if j < i}:
            if len(s & sets[j]) >= 0.8 * len(s | sets[j]):
                links[i].add(j)
                links[j].add(i)
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return sorted((i, top(i), len(links[i])) for i in sets)


def result(docs):
    return sorted(tuple(r) for r in near_duplicates.group_near_duplicates(docs).collect())


def made_up(seed, n=60, copies=40):
    rng = random.Random(seed)
    texts = [[f"w{rng.randrange(5000)}" for _ in range(120)] for _ in range(n)]
    for _ in range(copies):
        for base in (texts[0], rng.choice(texts)):
            other = list(base)
            for _ in range(rng.randrange(5)):
                other[rng.randrange(len(other))] = "edited"
            texts.append(other)
    shared = "a passage that stands in every text of this table and makes none of them alike " * 2
    return [(i, shared + " ".join(t)) for i, t in enumerate(texts)]


def test_all_pairs(spark, monkeypatch):
    rows = made_up(1) + [(900, None), (901, ""), (902, "two words"), (903, "Two, WORDS!"), (904, "two")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int")
    assert result(docs) == brute(rows)
    # The same with buckets and blocks so small that every one is split.
    monkeypatch.setattr(near_duplicates, "SMALL", 4)
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    assert result(docs) == brute(rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (None, None)], "doc_id long, text string")
    got = near_duplicates.group_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.class_id, r.n_links) for r in got if r.doc_id) == [(1, 1, 1), (2, 1, 1)]
    assert [(r.class_id, r.n_links) for r in got if r.doc_id is None] == [(None, 0)] * 2
    assert near_duplicates.group_near_duplicates(docs.limit(0)).count() == 0


def test_texts_are_cut_once_for_the_exact_comparison(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    groups = spark.createDataFrame([(1, 1, 1), (2, 1, 1)], "node long, copies long, root long")
    plan = near_duplicates._verify(docs, "doc_id", "text", groups)._jdf.queryExecution().executedPlan().toString()
    # One step cuts texts into shingles, the other compares them; each step of a task holds a Python worker of its own.
    assert len(re.findall(r"ArrowEvalPython|MapInArrow", plan)) == 2


def test_all_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert result(docs) == brute([(r.doc_id, r.text) for r in docs.collect()])

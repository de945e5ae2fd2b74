"""Hits are compared with a direct search of every window in every text."""

import re

from fourfold.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1) if n else ():
            windows.setdefault(tuple(w[i:i + n]), set()).add(item)
    sizes = {len(k) for k in windows}
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for i in range(len(w)):
            for n in sizes:
                if i + n <= len(w) and tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        out.append((doc, len(w), len(hit), tuple(sorted(str(x) for x in found if x is not None))))
    return sorted(out)


def same(docs, items):
    got = decontaminate.find_contamination(docs, items).collect()
    want = brute([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert sorted((r.doc_id, r.n_words, r.n_hit, tuple(r.items)) for r in got) == want
    return want


def test_made_up_passages(spark):
    long = "one two three four five six seven eight nine ten eleven twelve"
    docs = [(1, "x " + long + " y"), (2, long.upper().replace(" ", ", ")), (3, None), (4, ""), (5, "ten eleven"), (5, "ten eleven"),
            (6, " ".join(long.split()[:9])), (7, "É é" + " a" * 30), (8, long.replace("five", "5"))]
    items = [(1, long), (2, "Ten, eleven!"), (3, None), (4, "..."), (5, "a a a"), (2, "Ten, eleven!"), (None, "five six"), (6, "É")]
    docs = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, token string")
    items = spark.createDataFrame(items, "item_id long, text string")
    want = same(docs, items)
    assert want[0][2] == 12
    same(docs, items.limit(0))
    assert decontaminate.find_contamination(docs.limit(0), items).count() == 0


def test_all_documents(spark, sf0001, odd):
    for folder in (sf0001, odd):
        same(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))

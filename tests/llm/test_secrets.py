"""Secrets are compared with a direct reading of the rules by Python's regular expressions."""

import hashlib
import random
import re

from fourfold.llm import secrets
from fourfold.llm.automaton import compile_patterns

# All credentials here are made up for the test.
BASE = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""), 6),
    "access": (re.compile(r"(AKIA)([A-Z0-9]+)"), 16),
    "hex": (re.compile(r"()([0-9a-f]+)"), 24),
}


def brute(text):
    found = [(m.start(), i, kind, m.end()) for i, (kind, (rx, least)) in enumerate(BASE.items())
             for m in rx.finditer(text) if len(m[2]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def base(scanner, text):
    return [s for s in scanner.spans(text) if s[0] in BASE]


def test_random_texts_equal_the_regular_expressions():
    rng = random.Random(5)
    bits = ["password", "Token", "api_key", "APIKEY", "secret", "=", ":", " ", "'", '"', "AKIA", "AKIAIOSF", "0" * 9,
            "deadbeef", "é", "\n", "x", "Z9", "==", "passwd", "日本", "ABCDEFGH", "-----", "."]
    scanner = secrets.Scanner(secrets.RULES)
    for _ in range(4000):
        text = "".join(rng.choices(bits, k=rng.randint(0, 14)))
        assert base(scanner, text) == brute(text), text


def test_further_kinds():
    scanner = secrets.Scanner(secrets.RULES)
    text = "é ghp_" + "a1B2" * 9 + " xoxb-123456-abcdef and eyJhbGciOi.eyJzdWIi.c2lnbmF0dXJl"
    assert [s[0] for s in scanner.spans(text)] == ["github", "slack", "web_token"]
    assert scanner.spans(text)[0][1:] == (2, 42)


def test_automaton_equals_regular_expressions():
    rng = random.Random(1)
    for pattern in ("a(b|cd)*e?", "[a-c]{2,}d", "(ab|a)(c|bcd)", "a{3}b+", r"[^ab]\x20c*"):
        machine, rx = compile_patterns([((pattern, False),)]), re.compile(pattern)
        for _ in range(500):
            text = "".join(rng.choices("abcde ", k=8))
            ends = [n for n in range(9) if rx.fullmatch(text[:n])]
            assert machine.longest(text.encode(), 0) == max(ends, default=-1), (pattern, text)


def test_rows_of_all_kinds(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "token = abcdef123", "x"), (3, "token = abcdef123", "x"),
            (4, "a" * 30 + " " + "word " * 40_000 + "password:hunter22", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    got = sorted((r.doc_id, [tuple(s) for s in r.secrets]) for r in secrets.find_secrets(docs).collect())
    assert got == [(1, []), (2, []), (3, [("assign", 0, 17)]), (3, [("assign", 0, 17)]),
                   (4, [("hex", 0, 30), ("assign", 200_031, 200_048)])]
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert clean[1] is None and clean[3] == "[assign]" and clean[4].endswith("word [assign]")
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_all_documents(spark, sf001):
    docs = secrets.find_secrets(spark.read.parquet(f"{sf001}/documents.parquet")).collect()
    assert sum(bool(r.secrets) for r in docs) > 5
    for r in docs:
        assert [tuple(s) for s in r.secrets if s["kind"] in BASE] == brute(r.text)


def test_report(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for r in secrets.scan_documents(spark, sf0001).collect():
        want = brute(texts[r.doc_id])
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[0] == kind for s in want) for kind in BASE)
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in want).encode()).hexdigest()

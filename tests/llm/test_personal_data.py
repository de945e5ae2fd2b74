"""Shapes are compared with Python's regular expressions; revealing words are planted. All data is made up for the test."""

import hashlib
import random
import re

from fourfold.llm import personal_data

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def brute(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    return ([("email", *m.span()) for m in EMAIL.finditer(text)]
            + [("ip", *m.span()) for m in IP.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
            + [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
            + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15])


def test_random_texts():
    rng = random.Random(3)
    bits = ["a", "b.c", "@", "@x.org", ".", "-", "+", "1", "25", "256", "10.0.0.1", "4111111111111111", " ", "(", ")", "+1 (555) 010-0000",
            "é", "_", "%", "4111 1111 1111 1111", "0", "000"]
    for _ in range(20_000):
        text = "".join(rng.choices(bits, k=rng.randint(0, 12)))
        assert personal_data.base_spans(text) == brute(text), text


def test_revealing_words(spark):
    rows = [(i, f"word{i} é thing{i} zorblax jo@example.org said{i} that{i} and of the", "x") for i in range(6)]
    rows += [(10 + i, f"the and of number{i} the", "x") for i in range(300)] + [(400, None, "x"), (401, "", "x"), (0, "a@b.c", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = personal_data.find_personal_data(docs, keep=("doc_id", "text"))
    assert got.count() == len(rows)
    found = {r.text: [tuple(s) for s in r.spans] for r in got.collect()}
    text = rows[0][1]
    at = text.index("zorblax")
    assert found[text][1:] in ([("term", 6, 7), ("term", at, at + 7)], [("term", at, at + 7)]) and found[text][0][0] == "email"
    clean = {r.doc_id: r.text for r in personal_data.generalise(got).collect()}
    assert "zorblax" not in clean[1] and "[email]" in clean[1] and clean[400] is None and clean[10] == rows[6][1]


def test_revealing_words_far_from_the_entity(spark):
    # Made-up people: the title stands far from the address, and twice.
    far = " ".join(["and of the"] * 5)
    rows = [(i, f"a{i} b{i} zorblax c{i} d{i} {far} jo@example.org {far} e{i} f{i} zorblax g{i}") for i in range(6)]
    rows += [(10 + i, f"the and of number{i} the") for i in range(300)] + [(400, "h zorblaxes i")]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows[:6]:
        assert got[i][1:] == [("term", m.start(), m.end()) for m in re.finditer("zorblax", text)]
    assert not any(got[i] for i, _ in rows[6:])


def test_an_entity_of_all_documents_is_given_away_by_no_word(spark):
    rows = [(i, f"a{i} b{i} c{i} word{i % 9} d{i} e{i} f{i} jo@example.org") for i in range(60)]  # made up
    got = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 60 and all([s["kind"] for s in r.spans] == ["email"] for r in got)


def test_all_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    for r in personal_data.find_personal_data(docs, keep=("doc_id", "text")).collect():
        assert [tuple(s) for s in r.spans if s["kind"] != "term"] == brute(r.text)
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_report(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for r in personal_data.inspect_documents(spark, sf0001).collect():
        want = brute(texts[r.doc_id])
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s[0] == kind for s in want) for kind in personal_data.BASE_KINDS)
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in want).encode()).hexdigest()


def test_addresses_with_very_long_numbers():
    text = "0" * 5000 + ".1.1.1 " + "9" * 5000 + ".1.1.1"
    assert [s for s in personal_data.base_spans(text) if s[0] == "ip"] == [("ip", 0, 5006)]

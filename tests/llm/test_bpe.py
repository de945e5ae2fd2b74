"""Encoding is compared with the tokenizers library; decoding must give every text back."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from fourfold.llm import bpe

# Texts made up for the test: odd white space, special tokens, long runs, several scripts.
TEXTS = ["", " ", "Hello world", "it's we'll I'D 've", "a  b\n\n c\t\td  ", "x" * 3000, " " * 500, "=" * 700 + "\n",
         "<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext|", "naïve façade Straße 日本語 नमस्ते",
         "12345 1 234,567.89 ½ ²", "\x1c\x1f\x85\xa0end x", "՘\U00011de1 a", "emoji 👩‍👩‍👧 \U0001f600!!!", "tokens tokenize tokenized",
         "abcabcabcabc" * 200, "\x00\x01", "don't  \r\n stop''s"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_those_of_the_library(path):
    library = Tokenizer.from_file(path)
    encoder = bpe.Encoder(bpe.read_vocabulary(path))
    for text in TEXTS:
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == want, text[:40]


def test_cache_that_starts_anew_changes_nothing(path, monkeypatch):
    vocabulary = bpe.read_vocabulary(path)
    want = bpe.Encoder(vocabulary).encode(TEXTS)
    monkeypatch.setattr(bpe, "CACHE_PAIRS", 3)
    encoder = bpe.Encoder(vocabulary)
    assert [encoder.encode([t])[0] for t in TEXTS] == want


def test_words_that_never_recur_take_no_memory(path):
    encoder = bpe.Encoder(bpe.read_vocabulary(path))
    # Words made up for the test: each text has 2,000 of its own and one that all share.
    letters = str.maketrans("0123456789", "abcdefghij")
    texts = [" ".join([f"{n}{i:04}".translate(letters) for i in range(2000)] + ["common"]) for n in range(10)]
    want = [bpe.Encoder(bpe.read_vocabulary(path)).encode([t])[0] for t in texts[:2]]
    got = [encoder.encode([t])[0] for t in texts]
    assert got[:2] == want and " common" in encoder.known
    assert len(encoder.known) < 2000
    assert [encoder.encode([t])[0] for t in texts] == got


def test_texts_come_back(spark, path):
    vocabulary = bpe.read_vocabulary(path)
    rows = [(i, t, "other") for i, t in enumerate([*TEXTS, None, TEXTS[2]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert got.columns == ["doc_id", "text", "ids", "decoded"]
    assert {r.doc_id: r.decoded for r in got.collect()} == {i: t or "" for i, t, _ in rows}
    assert bpe.encode(docs.limit(0), vocabulary).count() == 0


def test_all_documents_equal_the_library(spark, sf001, path):
    library = Tokenizer.from_file(path)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = {r.doc_id: r for r in bpe.encode(docs, bpe.read_vocabulary(path)).collect()}
    for r in got.values():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(r.text, add_special_tokens=False).ids
    assert len(got) == docs.count()

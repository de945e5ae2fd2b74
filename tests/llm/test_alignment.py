"""Alignments equal a plain comparison of token ranges, byte by byte."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from fourfold.llm import alignment


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tools(files):
    return alignment.Tokenizers(*files)


def plain(files, texts):
    """For each text its groups and links, by comparing every token of a group with every other."""
    a = tokenizers.Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=files[1])
    plain_a = a.get_vocab(with_added_tokens=True)
    visible = [c for c in range(256) if 33 <= c <= 126 or 161 <= c <= 172 or c >= 174]
    byte_of = {chr(c): c for c in visible} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in visible)}
    a_bytes = {i: bytes(byte_of[c] for c in t) for t, i in plain_a.items() if i != 50256}

    def b_bytes(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    out = []
    for text in texts:
        sides = []
        if text:
            for ids, spell in ((a.encode(" " + text, add_special_tokens=False).ids, a_bytes.get), (b.encode(text), b_bytes)):
                end, spans = 0, []
                for i in ids:
                    spans.append((i, end, end := end + len(spell(i))))
                sides.append((spans, b"".join(spell(i) for i in ids)))
        if not text or any(data != (" " + text).encode() for _, data in sides):
            out.append(([], []))
            continue
        (xs, _), (ys, _) = sides
        cuts = sorted({e for *_, e in xs} & {e for *_, e in ys})
        groups = [([i for i, s, e in xs if lo <= s and e <= hi], [i for i, s, e in ys if lo <= s and e <= hi])
                  for lo, hi in zip([0, *cuts], cuts)]
        out.append((groups, [(i, j) for i, s, e in xs for j, t, f in ys if s < f and t < e]))
    return out


# Odd texts made up for the test: control strings, a marker of word starts, rare scripts and broken words.
TEXTS = ["The quick brown fox jumps over the lazy dog.", "the the the", "", None, "a", " leading  and   inner spaces \n\t",
         "<|endoftext|> </s> <0x41> <unk>", "has ▁ inside", "naïve café Ménière 日本語 🙂👩‍👩‍👧", "\x00\x01", "x" * 300,
         "Electroencephalographically unconstitutional", "the quick brown fox"]


def test_documents_match_plain_comparison(spark, files, tools, tmp_path):
    docs = spark.createDataFrame([(i % 11, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_best int")
    folder = str(tmp_path / "aligned")
    alignment.align(docs.repartition(3), tools, keep=("doc_id", "n_best")).write.parquet(folder)
    stored = spark.read.parquet(folder)
    assert stored.columns == ["doc_id", "n_best", "alignment"]
    rows = alignment.count_links(stored).select("doc_id", "alignment.*", "n_best", "count_sum").collect()
    want = plain(files, TEXTS)
    counts = Counter(pair for _, links in want for pair in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)

    def said(groups):
        return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)

    expected = sorted((i % 11, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(links), said(g),
                       sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links))
                      for i, (g, links) in enumerate(want))
    assert sorted(map(tuple, rows)) == expected
    assert sum(not g for g, _ in want) >= 2


def test_gallop_finds_ends_from_any_guess():
    draw = np.random.default_rng(5)
    ends = np.cumsum(draw.integers(1, 9, 500))
    wanted = np.unique(draw.integers(1, ends[-1] + 1, 200))
    for near in (np.zeros(len(wanted), dtype=np.int64), np.full(len(wanted), 499), draw.integers(0, 500, len(wanted))):
        assert (alignment.gallop(wanted, ends, near) == np.searchsorted(ends, wanted)).all()


def test_long_texts_and_long_runs_of_space(tools):
    tools.start()
    texts = ["word " * 60_000, " " * 1_200_000 + "a", "ab" * 30_000]
    for text, found in zip(texts, alignment.align_texts(tools, texts, 0)):
        assert found["n_links"] == found["n_a"] + found["n_b"] - found["n_groups"]
        assert found["n_a"] > 0


def test_empty_table(spark, tools, tmp_path):
    folder = str(tmp_path / "aligned")
    alignment.align(spark.createDataFrame([], "doc_id long, text string"), tools).write.parquet(folder)
    assert alignment.count_links(spark.read.parquet(folder)).count() == 0

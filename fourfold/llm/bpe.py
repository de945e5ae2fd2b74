"""Byte-pair encoding of whole texts, and decoding, by walking a trie of distinct words.

A text is cut into words by the tokenizer's split rule, and each distinct word of a batch is
encoded once. The words are visited in sorted order, which is a depth-first walk of their trie:
the stack holds, for each prefix of the current word, the last token of that prefix's encoding,
and a word that shares a prefix with the one before keeps that part of the stack. The last token
of a longer prefix is the one vocabulary token that ends there and may follow the last token of
what stands before it, so following last tokens backwards gives the whole encoding. Two tokens may
stand side by side exactly when merging their joined bytes gives the same two tokens again.

Encoded texts are binary: the ids as little-endian unsigned 32-bit integers, which is the layout
that training loaders map into memory.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Characters of the encoded words, and checked token pairs, that a task keeps; beyond them it starts anew, with equal results.
CACHE_CHARS = 2_000_000
CACHE_PAIRS = 250_000
#: Marks for words that were met once, by hash; a power of two. A word is kept from its second block on.
MARKS = 1 << 20
#: Characters whose words a task holds at a time.
BLOCK_CHARS = 500_000
#: White space of the split rule, as ranges of a character class.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


@dataclass(frozen=True)
class Vocabulary:
    """``tokens[id]`` are a token's bytes; ``merges`` ranks the token pairs that merge; ``special`` maps texts to ids.

    ``letters`` and ``numbers`` are character classes of the split rule.
    """

    tokens: tuple[bytes, ...]
    merges: dict[tuple[bytes, bytes], int]
    special: dict[str, int]
    letters: str
    numbers: str


def read_vocabulary(path: str) -> Vocabulary:
    """A byte-level vocabulary from a tokenizer's JSON file, read once where the job is planned."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    # The file writes bytes as characters: visible Latin-1 bytes as themselves, the others from U+0100 on.
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in visible}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(visible))}

    def raw(token: str) -> bytes:
        return bytes(byte_of[c] for c in token)

    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    by_id = {i: raw(t) for t, i in spec["model"]["vocab"].items() if t not in special}
    by_id |= {i: t.encode() for t, i in special.items()}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
    return Vocabulary(tuple(by_id[i] for i in range(len(by_id))),
                      {(raw(a), raw(b)): rank for rank, (a, b) in enumerate(pairs)}, special,
                      _class_of("L"), _class_of("N"))


def _class_of(major: str) -> str:
    """The characters of a major Unicode category (``L`` letters, ``N`` numbers) as ranges of a character class."""
    out = []
    for inside, run in groupby(range(0x110000), lambda c: unicodedata.category(chr(c))[0] == major):
        if inside:
            run = list(run)
            out.append(f"\\U{run[0]:08x}-\\U{run[-1]:08x}")
    return "".join(out)


class Encoder:
    """Encodes texts with a vocabulary, keeping the encodings of words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        letter, number = vocabulary.letters, vocabulary.numbers
        self.words = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{SPACE}{letter}{number}]+"
                                rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
        # Cuts only where the split rule cuts whatever stands around, so that most text is split by a cheaper pattern.
        self.chunks = re.compile(rf"[{SPACE}]?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])")
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.special_ids = vocabulary.special
        self.merges = vocabulary.merges
        self.made_of = {a + b: (a, b) for a, b in self.merges}
        self.ids = {t: i for i, t in enumerate(vocabulary.tokens)}
        for text in special:
            del self.ids[text.encode()]
        self.tokens = vocabulary.tokens
        self.lengths = [len(t) for t in vocabulary.tokens]
        self.codes = [i.to_bytes(4, "little") for i in range(len(self.tokens))]
        self.openings = {t[:n] for t in self.ids for n in range(len(t) + 1)}
        # A state is the longest end of what was read that opens some token. Its row leads from a byte to the next row.
        self.rows: dict[bytes, dict] = {b"": {}}
        self.edges: tuple[dict, dict] = ({}, {})
        # For each token, whether it may stand behind another.
        self.behind: dict[int, dict[int, bool]] = {}
        self.n_checked = 0
        self.known: dict[str, bytes] = {}
        self.n_chars = 0
        self.met = bytearray(MARKS)

    def step(self, name: bytes, byte: int) -> tuple[dict, bytes, list[tuple[int, int, dict[int, bool]]]]:
        """The row and name of the state after one more byte, and the tokens that end there, longest first."""
        tail = name + bytes((byte,))
        while tail not in self.openings:
            tail = tail[1:]
        ending = [self.ids[tail[n:]] for n in range(len(tail)) if tail[n:] in self.ids]
        found = self.rows[name][byte] = (self.rows.setdefault(tail, {}), tail,
                                         [(self.lengths[t], t, self.behind.setdefault(t, {})) for t in ending])
        return found

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """What stands at the left (0) or right (1) edge of a token while its bytes merge, and the merge that ends it."""
        found = self.edges[side].get(token)
        if found is None:
            found, piece, end = [], token, float("inf")
            while True:
                found.append((piece, end))
                if piece not in self.made_of:
                    break
                end = self.merges[self.made_of[piece]]
                piece = self.made_of[piece][side]
            found = self.edges[side][token] = found[::-1]
        return found

    def may_follow(self, left: bytes, right: bytes) -> bool:
        """Whether the joined bytes of both tokens merge into these two tokens again.

        They do unless, at some moment, the pieces on both sides of the seam merge before either of
        them is used up inside its own token. Of equal merges the left one comes first.
        """
        inner, outer = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            (a, a_end), (b, b_end) = inner[i], outer[j]
            rank = self.merges.get((a, b))
            if rank is not None and rank < a_end and rank <= b_end:
                return False
            if i + 1 == len(inner) and j + 1 == len(outer):
                return True
            if a_end <= b_end:
                i += 1
            else:
                j += 1

    def walk(self, words: set[str]) -> None:
        """Encode distinct words by a depth-first walk of their trie."""
        known, tokens, lengths, codes = self.known, self.tokens, self.lengths, self.codes
        last: list[int] = []  # the last token of each prefix of the word before
        states = [(self.rows[b""], b"")]
        before = b""
        for name in sorted(words):  # in the order of their bytes too
            word = name.encode()
            end = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                end += 1
            del last[end:], states[end + 1:]
            row, tail = states[-1]
            for byte in word[end:]:
                end += 1
                row, tail, ending = row.get(byte) or self.step(tail, byte)
                states.append((row, tail))
                for length, token, behind in ending:
                    if length == end:
                        break
                    left = last[-length]
                    fits = behind.get(left)
                    if fits is None:
                        fits = behind[left] = self.may_follow(tokens[left], tokens[token])
                        self.n_checked += 1
                    if fits:
                        break
                last.append(token)
            out = []
            while end:
                token = last[end - 1]
                out.append(codes[token])
                end -= lengths[token]
            out.reverse()
            known[name] = b"".join(out)
            before = word

    def learn(self, chunks: set[str]) -> list[str]:
        """Encode the chunks that are not yet known; all that became known by it, each once."""
        new = [c for c in chunks if c not in self.known]
        if self.n_chars > CACHE_CHARS:
            # Those in use now are mostly common ones.
            self.known = {c: self.known[c] for c in chunks if c in self.known}
            self.n_chars = sum(map(len, self.known))
            self.met = bytearray(MARKS)
        if self.n_checked > CACHE_PAIRS:
            for behind in self.behind.values():
                behind.clear()
            self.n_checked = 0
        known = self.known
        # Letters alone, with a space before them or not, are one word.
        cut = {c: self.words.findall(c) for c in new if not (c.isalpha() or c[0] == " " and c[1:].isalpha())}
        plain = {c for c in new if c not in cut} | {w for words in cut.values() for w in words if w not in known}
        self.walk(plain)
        for chunk, words in cut.items():
            known[chunk] = b"".join([known[w] for w in words])
        return list(plain.union(cut))

    def forget_rare(self, learnt: list[str]) -> None:
        """Forget those of the words just learnt that were not met before; most of them never come again."""
        known, met = self.known, self.met
        for word in learnt:
            mark = hash(word) & (MARKS - 1)
            if met[mark]:
                self.n_chars += len(word)
            else:
                met[mark] = 1
                del known[word]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text; texts of special tokens inside a text become those tokens."""
        parts = [self.special.split(t) if self.special and self.special.search(t) else [t] for t in texts]
        chunks = [[self.chunks.findall(p) for p in some[::2]] for some in parts]
        learnt = self.learn({c for some in chunks for part in some for c in part})
        out = []
        for some, cut in zip(parts, chunks):
            ids = []
            for i, part in enumerate(cut):
                ids += map(self.known.__getitem__, part)
                if 2 * i + 1 < len(some):
                    ids.append(np.array([self.special_ids[some[2 * i + 1]]], dtype="<u4").tobytes())
            out.append(b"".join(ids))
        self.forget_rare(learnt)
        return out


def _blocks(batch: pa.Array) -> Iterator[list[str]]:
    """Consecutive texts, so many at a time that they and their words fit in little memory; null counts as empty."""
    block, size = [], 0
    for t in batch:
        block.append(t.as_py() or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _text_of(tokens: Sequence[bytes], ids: bytes | None) -> str:
    """The text of packed token ids."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", dtype="<u4").tolist())).decode("utf-8", "replace")


#: The last vocabulary sent to the tasks of an application.
_SENT: list = []


def _shared(spark: SparkSession, vocabulary: Vocabulary) -> Broadcast:
    """The broadcast vocabulary, the same for every job that uses it.

    Broadcast values stay in a Python worker, so its later tasks find the words that earlier ones have met,
    and it never holds the words of more than one job beside each other.
    """
    context = spark.sparkContext
    if not _SENT or _SENT[0] != context.applicationId or _SENT[1].tokens != vocabulary.tokens or _SENT[1].merges != vocabulary.merges:
        _SENT[:] = context.applicationId, vocabulary, context.broadcast({"vocabulary": vocabulary})
    return _SENT[2]


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", out: str = "ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the packed token ids of the whole text in ``out``.

    A null text counts as empty and gives no ids. With ``decoded``, that column has the text decoded from the ids, made in
    the same pass. Columns of these names are replaced; all others stay. Rows are independent: nothing is shuffled,
    and repeated rows stay repeated.
    """
    shared = _shared(docs.sparkSession, vocabulary)

    def encoder() -> Encoder:
        if "encoder" not in shared.value:
            shared.value["encoder"] = Encoder(shared.value["vocabulary"])
        return shared.value["encoder"]

    @arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in _blocks(batch):
                yield pa.array(encoder().encode(block), pa.binary())

    @arrow_udf("struct<ids:binary,text:string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = shared.value["vocabulary"].tokens
        for batch in batches:
            for block in _blocks(batch):
                ids = encoder().encode(block)
                yield pa.StructArray.from_arrays(
                    [pa.array(ids, pa.binary()), pa.array([_text_of(tokens, x) for x in ids], pa.string())], ["ids", "text"])

    if decoded is None:
        return docs.withColumn(out, encoded(F.col(f"`{text}`")))
    coded = docs.select("*", both(F.col(f"`{text}`")).alias("_coded"))
    return coded.withColumns({out: F.col("_coded.ids"), decoded: F.col("_coded.text")}).drop("_coded")


def decode(docs: DataFrame, vocabulary: Vocabulary, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """``docs`` with the text of the packed token ids in ``out``; null ids count as none and give an empty text.

    Bytes that are no valid UTF-8, as when ids are cut inside a character, become U+FFFD.
    """
    tokens = vocabulary.tokens

    @arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([_text_of(tokens, x) for x in batch.to_pylist()], pa.string())

    return docs.withColumn(out, texts(F.col(f"`{ids}`")))


def encode_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's token count with digests of its ids and of the text decoded from them.

    ``tokenizer`` is the JSON file of a byte-level vocabulary; by default the 50k vocabulary in the
    folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = read_vocabulary(tokenizer or default_vocabulary())
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    coded = encode(docs, vocabulary, decoded="decoded")
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

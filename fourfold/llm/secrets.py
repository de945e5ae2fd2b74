"""Secrets in whole texts, found by one automaton for all rules in one pass over the bytes.

The pass runs from the end of a text to its start, so that the automaton of the reversed rules tells
at once where a match begins. Most texts hold none and are done. In the others each rule takes its
leftmost matches that do not overlap, as long as they go.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import getitem

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fourfold.llm.automaton import Automaton, compile_patterns


@dataclass(frozen=True)
class Rule:
    """A secret is ``head`` and then ``body``, both as long as they go; matches with a body under ``least`` bytes are dropped.

    Letters in ``head`` stand for both cases if ``any_case``.
    """

    kind: str
    head: str
    body: str
    least: int
    any_case: bool = False


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]+", 6, True),
    Rule("access", "AKIA", "[A-Z0-9]+", 16),
    Rule("hex", "", "[0-9a-f]{24,}", 24),
)
#: Published shapes of further credentials: key files, and tokens that carry their issuer's prefix.
RULES = (
    *BASE_RULES,
    Rule("private_key", "-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY-----", r"[A-Za-z0-9+/=\x0A\x0D]+", 40),
    Rule("github", "gh[oprsu]_", "[A-Za-z0-9]+", 36),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]+", 10),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]+", 10),
)


class Scanner:
    """All rules compiled; made once where the job is planned and sent to the tasks."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = tuple(rules)
        self.starts: Automaton = compile_patterns([((r.head, r.any_case), (r.body, False)) for r in rules], backward=True, anywhere=True)
        self.heads = [compile_patterns([((r.head, r.any_case),)]) for r in rules]
        self.bodies = [compile_patterns([((r.body, False),)]) for r in rules]
        self.first: list | None = None

    def link(self) -> None:
        """Turn the transition array into rows that hold the next rows, so that a pass is one look-up a byte.

        A state where some rule's match begins is never left again: it only tells that there is one.
        """
        rows = [[None] * 256 for _ in self.starts.found]
        for state, row in enumerate(rows):
            moves = self.starts.moves[state].tolist()
            row[:] = [row] * 256 if self.starts.found[state] else [rows[t] for t in moves]
        self.first, self.hits = rows[0], {id(r) for r, found in zip(rows, self.starts.found) if found}

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """(kind, start, end) of every secret in code points, by start, then by the order of the rules."""
        if self.first is None:
            self.link()
        data = text.encode()
        backward = data[::-1]
        if id(reduce(getitem, backward, self.first)) not in self.hits:
            return []
        begins: list[list[int]] = [[] for _ in self.rules]
        state, moves, found = 0, self.starts.moves.tolist(), self.starts.found
        for i, byte in enumerate(backward, 1):
            state = moves[state][byte]
            for k in found[state]:
                begins[k].append(len(data) - i)
        out = []
        for k, rule in enumerate(self.rules):
            free = 0
            for start in reversed(begins[k]):
                if start >= free:
                    body = self.heads[k].longest(data, start)
                    end = self.bodies[k].longest(data, body)
                    if end >= 0:
                        free = end
                        if end - body >= rule.least:
                            out.append((start, k, end))
        out.sort()
        if len(data) == len(text):
            return [(self.rules[k].kind, start, end) for start, k, end in out]
        code = {0: 0}
        at = 0
        for edge in sorted({e for start, _, end in out for e in (start, end)}):
            code[edge] = code[at] + len(data[at:edge].decode())
            at = edge
        return [(self.rules[k].kind, code[start], code[end]) for start, k, end in out]


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", out: str = "secrets") -> DataFrame:
    """``docs`` with every secret of the whole text in ``out``, an array of ``kind``, ``start`` and ``end``.

    Positions count code points, ``end`` is exclusive. A null text counts as empty and has none. Spans of
    different kinds may overlap. A column named ``out`` is replaced; nothing is shuffled.
    """
    scanner = Scanner(rules)

    @arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([[dict(zip(("kind", "start", "end"), s)) for s in scanner.spans(t or "")]
                            for t in batch.to_pylist()], SPANS)

    return docs.withColumn(out, found(F.col(f"`{text}`")))


def redact_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with each secret in the text replaced by its kind in brackets; overlapping secrets become one.

    Null texts stay null; texts without a secret stay as they are.
    """
    scanner = Scanner(rules)

    @arrow_udf("string")
    def redacted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for t in batch.to_pylist():
                parts, at = [], 0
                for kind, start, end in scanner.spans(t or ""):
                    if start >= at:
                        parts += [t[at:start], f"[{kind}]"]
                    at = max(at, end)
                out.append("".join(parts) + t[at:] if parts else t)
            yield pa.array(out, pa.string())

    return docs.withColumn(text, redacted(F.col(f"`{text}`")))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of secrets of each base kind and all spans."""
    docs = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    counts = [count_kind(F.col("secrets"), r.kind).alias(f"n_{r.kind}") for r in BASE_RULES]
    return docs.select("doc_id", *counts, F.sha2(span_text(base), 256).alias("base_sha256"),
                       span_text(F.col("secrets")).alias("spans"))

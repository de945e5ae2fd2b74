"""Personal data in whole texts, and the words of the same documents that give it away.

Addresses, card and phone numbers are found by their shape. A word that occurs in the documents of one of
these entities, and nearly only there, still reveals it when the entity itself is masked. How much it reveals
is estimated from all documents: the pointwise mutual information of word and entity as a share of the
entity's own information, 1 when the word occurs in documents with this entity alone. Words above a threshold
are reported as spans too, wherever they stand, so that they can be generalised with the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fourfold.llm.secrets import count_kind, span_text
from fourfold.llm.words import HashFilter, WordHasher, mix
from fourfold.sources.workspace import checkpointed, new_folder

BASE_KINDS = ("email", "ip", "card", "phone")
#: Words on each side of a word that tell one context of it from a copy of another.
BESIDE = 3
#: A word needs so many different contexts in documents with the entity, and to reveal this share of its information.
LEAST_CONTEXTS, DISCLOSURE = 3, 0.8

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A look behind spares trying the same run of digits from each of its digits.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of everything found by its shape, by kind, then start."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        # The part before @ is as long as it goes, back to the address before at most.
        start = at - _LOCAL.match(text[free:at][::-1]).end()
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        # No address reaches back over an @ that it doesn't hold.
        free = domain.end() if domain else at + 1
        if domain:
            out.append(("email", start, free))
        at = text.find("@", free)
    out += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(x) < 4 and int(x or 0) < 256 for x in (part.lstrip("0") for part in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]


def _entities(text: str, spans: list[tuple[str, int, int]], hasher: WordHasher) -> np.ndarray:
    """A hash for each distinct entity, of its letters and digits alone."""
    plain = [re.sub(r"[^0-9A-Za-z]", "", text[start:end]) for _, start, end in spans]
    return np.unique(hasher.words(" ".join(plain).encode())[0])


def _free_words(text: str, spans: list[tuple[str, int, int]], hasher: WordHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end in code points of each word that belongs to no span."""
    data = text.encode()
    hashes, starts, ends = hasher.words(data)
    if len(data) != len(text):  # from bytes to code points
        place = np.cumsum(np.concatenate([[0], (np.frombuffer(data, np.uint8) & 0xC0) != 0x80]))
        starts, ends = place[starts], place[ends]
    free = np.ones(len(starts), bool)
    for _, start, end in spans:
        free[np.searchsorted(ends, start, "right"):np.searchsorted(starts, end)] = False
    return hashes[free], starts[free], ends[free]


def _count_documents(texts: DataFrame, wanted: HashFilter | None = None) -> DataFrame:
    """``token`` and ``times``: in how many of the texts (the only column) each word occurs outside of entities."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            some = [np.zeros(0, np.uint64)]
            for t in batch.column(0).to_pylist():
                found = _free_words(t or "", base_spans(t or ""), hasher)[0]
                some.append(np.unique(found if wanted is None else found[wanted.holds(found)]))
            token, times = np.unique(np.concatenate(some), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(times.astype(np.int64))], ["token", "times"])

    return texts.mapInArrow(counted, "token bigint, times bigint").groupBy("token").agg(F.sum("times").alias("times"))


def _occurrences(stored: DataFrame, entities: HashFilter, tokens: HashFilter) -> DataFrame:
    """``_row``, its ``entities``, and for each of its words that may be among ``tokens`` the ``token``, a hash of
    what stands ``around`` it and all its ``places``."""
    place = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    kind = pa.schema([("_row", pa.int64()), ("entities", pa.list_(pa.int64())), ("token", pa.int64()), ("around", pa.int64()), ("places", place)])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                spans = base_spans(text)
                named = _entities(text, spans, hasher)
                named = named[entities.holds(named)].view(np.int64).tolist()
                hashes, starts, ends = _free_words(text, spans, hasher)
                words: dict[int, list] = {}
                for i in np.flatnonzero(tokens.holds(hashes)).tolist() if named else ():
                    word = words.setdefault(int(hashes[i].view(np.int64)), [0, []])
                    word[0] ^= int(mix(hashes[max(0, i - BESIDE):i + BESIDE + 1]).sum(dtype=np.uint64).view(np.int64))
                    word[1].append({"start": int(starts[i]), "end": int(ends[i])})
                if words:
                    yield pa.RecordBatch.from_pylist([{"_row": row, "entities": named, "token": token, "around": around, "places": places}
                                                      for token, (around, places) in words.items()], kind)

    return stored.select("_row", "_text").mapInArrow(
        found, "_row bigint, entities array<bigint>, token bigint, around bigint, places array<struct<start:int,end:int>>")


def _terms(docs: DataFrame, stored: DataFrame, text: str) -> DataFrame | None:
    """``_row`` and ``terms``, the spans of all words that give an entity of their document away; None without any.

    Word and entity are counted by the documents that hold them, wherever they stand there.
    """
    mentions = stored.select(F.explode("entities").alias("entity")).groupBy("entity").agg(F.count(F.lit(1)).alias("mentions"))
    often = checkpointed(mentions.where(F.col("mentions") >= LEAST_CONTEXTS))
    if often.isEmpty():
        return None
    named, total = HashFilter(often.select("entity")), stored.count()
    holds = stored.join(stored.select("_row", F.explode("entities").alias("entity")).join(often, "entity").select("_row"), "_row", "left_semi")
    shared = _count_documents(holds.select("_text")).where(F.col("times") >= LEAST_CONTEXTS).withColumnRenamed("times", "shared")
    shared = checkpointed(shared)
    # No entity can have a word to itself that occurs too often without any of them.
    times = _count_documents(docs.select(F.col(f"`{text}`")), HashFilter(shared.select("token"))).join(shared, "token")
    times = checkpointed(times.where(F.col("shared") / F.col("times") >= F.pow(F.col("shared") / total, F.lit(1 - DISCLOSURE)) - 1e-9))
    folder = new_folder(docs.sparkSession, "personal-data-words")
    _occurrences(holds, named, HashFilter(times.select("token"))).write.parquet(folder)
    words = docs.sparkSession.read.parquet(folder)
    pairs = (words.select(F.explode("entities").alias("entity"), "token", "around").groupBy("entity", "token", "around")
             .agg(F.count(F.lit(1)).alias("n")).groupBy("entity", "token")
             .agg(F.count(F.lit(1)).alias("contexts"), F.sum("n").alias("together")).where(F.col("contexts") >= LEAST_CONTEXTS))
    # log P(entity | word) / P(entity) over -log P(entity), with documents as the sample.
    information = F.log(F.lit(total) / F.col("mentions"))
    revealed = 1 + F.log(F.col("together") / F.col("times")) / information
    # Whole documents bring words and a frequent entity together by chance; less than one document in all must be due to it.
    telling = (pairs.join(often, "entity").join(times, "token").where(F.col("together") * information >= F.log(F.lit(total)) - 1e-9)
               .where((information > 0) & (revealed >= DISCLOSURE)).select("entity", "token"))
    places = words.select("_row", F.explode("entities").alias("entity"), "token", "places").join(telling, ["entity", "token"])
    term = F.struct(F.lit("term").alias("kind"), "start", "end")
    return places.select("_row", F.inline("places")).groupBy("_row").agg(F.sort_array(F.collect_set(term)).alias("terms"))


def find_personal_data(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns of every document and ``spans``: ``kind``, ``start`` and ``end`` in code points.

    Kinds are those of :data:`BASE_KINDS` and ``term`` for words that give an entity of the same document away;
    spans are ordered by kind, then start. A null text counts as empty. Copies of a passage count as one context
    of a word.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    @arrow_udf("struct<base:array<struct<kind:string,start:int,end:int>>,entities:array<bigint>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for batch in batches:
            out = []
            for t in batch.to_pylist():
                spans = base_spans(t or "")
                out.append({"base": [dict(zip(("kind", "start", "end"), s)) for s in spans],
                            "entities": _entities(t, spans, hasher).view(np.int64).tolist() if spans else []})
            yield pa.array(out, pa.struct([("base", pa.list_(span)), ("entities", pa.list_(pa.int64()))]))

    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "personal-data")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("_keep"), F.monotonically_increasing_id().alias("_row"),
                       F.col(f"`{text}`").alias("_text"), found(F.col(f"`{text}`")).alias("_found"))
    rows.select("_keep", "_row", "_found.*", F.when(F.size("_found.entities") > 0, F.col("_text")).alias("_text")).write.parquet(folder)
    stored = spark.read.parquet(folder)
    terms = _terms(docs, stored, text)
    if terms is None:
        return stored.select(*[F.col("_keep")[c].alias(c) for c in keep], F.col("base").alias("spans"))
    rows = stored.select("_keep", "_row", "base").join(terms, "_row", "left")
    spans = F.when(F.col("terms").isNull(), F.col("base")).otherwise(F.concat("base", "terms"))
    return rows.select(*[F.col("_keep")[c].alias(c) for c in keep], spans.alias("spans"))


def generalise(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """``docs`` with each span of the text replaced by its kind in brackets, and revealing words removed."""
    @arrow_udf("string")
    def general(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            out = []
            for t, some in zip(texts.to_pylist(), found.to_pylist()):
                parts, at = [], 0
                for s in sorted(some or [], key=lambda s: (s["start"], -s["end"])):
                    if t is not None and s["start"] >= at:
                        parts += [t[at:s["start"]], "" if s["kind"] == "term" else f"[{s['kind']}]"]
                        at = s["end"]
                out.append("".join(parts) + t[at:] if parts else t)
            yield pa.array(out, pa.string())

    return docs.withColumn(text, general(F.col(f"`{text}`"), F.col(f"`{spans}`")))


def inspect_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of finds of each base kind and all spans."""
    docs = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"] != "term")
    counts = [count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    return docs.select("doc_id", *counts, F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))

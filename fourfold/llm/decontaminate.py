"""Benchmark passages in documents, found by a prefix-filtered join.

Every benchmark item is cut into windows of ten words (a shorter item is one window), and a document
holds a window only if it holds all of its words. So one word is enough to find the candidates: the
words of a window are ordered by how rare they are in all documents, and the documents are joined on
the rarest alone. The place of that word says where the window would have to start; candidates that
would reach past the text drop out, and the others are compared word by word.

The documents are read twice: for the number of times that benchmark words occur, and for the
candidates. Only candidates are shuffled, each with the few words around it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fourfold.llm.words import HashFilter, WordHasher

WINDOW_WORDS = 10

_WINDOWS = pa.list_(pa.struct([("words", pa.string()), ("tokens", pa.list_(pa.int64()))]))
_CANDIDATES = pa.struct([("n_words", pa.int64()), ("found", pa.list_(pa.struct([
    ("token", pa.int64()), ("at", pa.int64()), ("first", pa.int64()), ("around", pa.string())])))])


def _lower(data: bytes) -> bytes:
    return data.lower()  # of bytes: A-Z only


def benchmark_windows(items: DataFrame, item: str = "item_id", text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """``item`` (as a string), ``words`` (joined by spaces) and ``tokens`` (their hashes) of each window."""
    @arrow_udf("array<struct<words:string,tokens:array<bigint>>>")
    def windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for batch in batches:
            out = []
            for t in batch.to_pylist():
                data = (t or "").encode()
                hashes, starts, ends = hasher.words(data)
                words = [_lower(data[a:b]).decode() for a, b in zip(starts, ends)]
                tokens = hashes.view(np.int64).tolist()
                n = min(size, len(words))
                out.append([{"words": " ".join(words[i:i + n]), "tokens": tokens[i:i + n]}
                            for i in range(len(words) - n + 1)] if n else [])
            yield pa.array(out, _WINDOWS)

    return items.select(F.col(f"`{item}`").cast("string").alias("item"), F.inline(windows(F.col(f"`{text}`")))).distinct()


def count_words(docs: DataFrame, tokens: DataFrame, text: str = "text") -> DataFrame:
    """``token`` and ``times``: how often the words that may be among ``tokens`` occur in all documents."""
    wanted = HashFilter(tokens)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            some = [hasher.words((t or "").encode())[0] for t in batch.column(0).to_pylist()]
            some = np.concatenate([np.zeros(0, np.uint64), *[x[wanted.holds(x)] for x in some]])
            token, times = np.unique(some, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(times.astype(np.int64))], ["token", "times"])

    counts = docs.select(F.col(f"`{text}`")).mapInArrow(counted, "token bigint, times bigint")
    return counts.groupBy("token").agg(F.sum("times").alias("times"))


def find_contamination(docs: DataFrame, items: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text",
                       size: int = WINDOW_WORDS) -> DataFrame:
    """One row for each document: the ``keep`` columns, ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    ``n_hit`` counts the words inside any occurrence of a window, ``items`` are the ids of the items with
    occurring windows as sorted strings. A null text has no words; items without words match nothing; an item
    without an id counts for ``n_hit`` and is left out of ``items``. Repeated documents and items stay right.
    """
    windows = benchmark_windows(items, size=size)
    tokens = windows.select(F.explode("tokens").alias("token")).distinct()
    times = count_words(docs, tokens, text)
    # The rarest word of each window, and its place in it.
    spots = windows.select("item", "words", F.size("tokens").alias("length"), F.posexplode("tokens").alias("offset", "token"))
    rarity = F.struct(F.coalesce("times", F.lit(0)).alias("times"), F.col("token"), F.col("offset"))
    keys = (spots.join(times, "token", "left").groupBy("item", "words", "length").agg(F.min(rarity).alias("key"))
            .select("item", F.col("words").alias("window"), "length", F.col("key.token").alias("token"), "key.offset"))
    wanted = HashFilter(keys.select("token"))

    @arrow_udf("struct<n_words:bigint,found:array<struct<token:bigint,at:bigint,first:bigint,around:string>>>")
    def candidates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for batch in batches:
            out = []
            for t in batch.to_pylist():
                data = (t or "").encode()
                hashes, starts, ends = hasher.words(data)
                found = []
                for i in np.flatnonzero(wanted.holds(hashes)).tolist():
                    a, b = max(0, i - size + 1), min(len(hashes), i + size)
                    around = " ".join([_lower(data[x:y]).decode() for x, y in zip(starts[a:b], ends[a:b])])
                    found.append({"token": int(hashes[i].view(np.int64)), "at": i, "first": a, "around": around})
                out.append({"n_words": len(hashes), "found": found})
            yield pa.array(out, _CANDIDATES)

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("_keep"), F.monotonically_increasing_id().alias("_row"),
                       candidates(F.col(f"`{text}`")).alias("_has"))
    rows = rows.select("_keep", "_row", "_has.n_words", F.explode_outer("_has.found").alias("_c"))
    # Documents without a candidate get keys of their own that match nothing, so that they don't meet in one task.
    rows = rows.select("_keep", "_row", "n_words", F.coalesce("_c.token", F.xxhash64("_row")).alias("token"), "_c.at", "_c.first", "_c.around")
    start = F.col("at") - F.col("offset")
    same = F.array_join(F.slice(F.split("around", " "), (start - F.col("first") + 1).cast("int"), F.col("length")), " ") == F.col("window")
    fits = (start >= F.col("first")) & (start + F.col("length") <= F.col("n_words")) & same
    joined = rows.join(keys, "token", "left").withColumn("_fits", F.coalesce(fits, F.lit(False)))
    hit = F.when(F.col("_fits"), F.struct(start.alias("start"), (start + F.col("length")).alias("end")))
    by = joined.groupBy("_row").agg(F.first("_keep").alias("_keep"), F.first("n_words").alias("n_words"),
                                    F.sort_array(F.collect_set(hit)).alias("_hits"),
                                    F.sort_array(F.collect_set(F.when(F.col("_fits"), F.col("item")))).alias("items"))
    seen = F.aggregate("_hits", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to")), lambda acc, x: F.struct(
        (acc["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], acc["to"]))).alias("n"),
        F.greatest(acc["to"], x["end"]).alias("to")), lambda acc: acc["n"])
    by = by.select(*[F.col("_keep")[c].alias(c) for c in keep], "n_words", seen.alias("n_hit"), "items")
    return by.withColumn("contaminated", F.col("n_hit") > 0)


def check_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words inside benchmark passages, and the items that they come from."""
    found = find_contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")

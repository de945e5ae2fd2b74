"""Documents that share most of their five-word shingles, found by recursive splitting on sampled tokens.

Every text becomes its set of shingles; texts with equal sets are one node from then on. A set is sampled
by its smallest shingles under many hash functions, each a token that two sets share as often as they are
alike. Each of several runs puts the nodes that share one sampled token into a bucket. Nodes that are alone
drop out, small buckets are compared all with all by their samples, and large ones are split again on
another token. A pair at the threshold misses one split in five, so twelve runs leave about one in a hundred
thousand pairs apart even where every bucket must be split three times over.

What is found so far only says where to look. The texts of each group of candidates are then compared by
their whole sets, in blocks, so that neither a task nor the result ever holds all pairs of a large group: a
task returns each node's number of links and one link to the smallest node it reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fourfold.llm.components import components, linked, sorted_groups
from fourfold.llm.words import HashFilter, WordHasher, mix, shingles
from fourfold.sources.workspace import checkpointed, new_folder

SHINGLE_WORDS, THRESHOLD = 5, 0.8
#: Sampled tokens of a set; the first RUNS begin one run each, the others split large buckets.
SAMPLES, RUNS = 64, 12
#: Buckets up to this size are compared all with all; larger ones are split so many times at most.
SMALL, DEPTH = 2048, 4
#: Samples agree less than the sets by chance: four standard deviations below the threshold still count as candidates.
CANDIDATE = THRESHOLD - 4 * (THRESHOLD * (1 - THRESHOLD) / SAMPLES) ** 0.5
#: Texts on each side of an exact comparison.
BLOCK = 256

_FACTORS = np.random.default_rng(11).integers(1, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sample(tokens: np.ndarray) -> np.ndarray:
    low = np.full(SAMPLES, 2**64 - 1, np.uint64)
    for i in range(0, len(tokens), 4096):
        low = np.minimum(low, (tokens[i:i + 4096, None] * _FACTORS).min(axis=0))
    return mix(low)


def _describe(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``id``, ``content`` (equal for equal sets, null without words), ``tokens`` and their last bytes, ``marks``."""
    kind = pa.struct([("content", pa.binary()), ("tokens", pa.list_(pa.int32())), ("marks", pa.binary())])

    @arrow_udf("struct<content:binary,tokens:array<int>,marks:binary>")
    def described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for batch in batches:
            out = []
            for t in batch.to_pylist():
                found = shingles(hasher.words((t or "").encode())[0], SHINGLE_WORDS)
                if not len(found):
                    out.append({"content": None, "tokens": None, "marks": None})
                    continue
                low = _sample(found)
                content = np.array([mix(found).sum(dtype=np.uint64), mix(~found).sum(dtype=np.uint64)])
                out.append({"content": content.tobytes(), "tokens": (low >> np.uint64(32)).astype(np.uint32).view(np.int32),
                            "marks": low.astype(np.uint8).tobytes()})
            yield pa.array(out, kind)

    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), described(F.col(f"`{text}`")).alias("d"))
    return rows.select("id", "d.*")


def _compare_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In each bucket, a link from every node to the first one of those it reaches over pairs of like samples."""
    a, b = [], []

    def links():
        out = pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
        a.clear()
        b.clear()
        return out

    for group in sorted_groups(batches):
        nodes = group.column("node").to_numpy()
        marks = np.frombuffer(b"".join(group.column("marks").to_pylist()), np.uint8).reshape(len(nodes), SAMPLES)
        near = np.stack([(marks == m).sum(axis=1) >= CANDIDATE * SAMPLES for m in marks])
        first = nodes[linked(near)]
        apart = first != nodes
        a += nodes[apart].tolist()
        b += first[apart].tolist()
        if len(a) > 100_000:
            yield links()
    yield links()


def _candidates(nodes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all nodes which may be alike."""
    rows = nodes.select("node", F.posexplode(F.slice("tokens", 1, RUNS)).alias("run", "token"))
    rows = rows.select("node", F.xxhash64("run", "token").alias("key"))
    found = None
    for depth in range(DEPTH + 1):
        sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("low")).where("n > 1")
        rows = checkpointed(rows.join(sizes, "key"))
        small = rows.where(F.col("n") <= SMALL).select("key", "node").join(nodes.select("node", "marks"), "node")
        small = small.select("key", "node", "marks").repartition("key").sortWithinPartitions("key")
        links = small.mapInArrow(_compare_samples, "a bigint, b bigint")
        found = links if found is None else found.unionByName(links)
        large = rows.where(F.col("n") > SMALL)
        if large.isEmpty():
            break
        if depth == DEPTH:
            # Nodes that agree in every sampled token so far are alike enough for the exact comparison.
            found = found.unionByName(large.select(F.col("node").alias("a"), F.col("low").alias("b")))
            break
        # Each bucket draws one further token to split on, and every fourth bucket two.
        spare = SAMPLES - RUNS
        draw = F.pmod(F.xxhash64("key"), F.lit(spare)).cast("int")
        draws = F.when(F.pmod(F.xxhash64("key", F.lit(1)), F.lit(4)) == 0, F.array(draw, F.pmod(draw + 1, F.lit(spare)))).otherwise(F.array(draw))
        split = large.select("key", "node", F.explode(draws).alias("draw")).join(nodes.select("node", "tokens"), "node")
        rows = split.select("node", F.xxhash64("key", "draw", F.get("tokens", F.col("draw") + RUNS)).alias("key"))
    return found


def _compare_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of blocks: every node's number of linked documents there, and the first node it reaches."""
    for group in sorted_groups(batches):
        nodes, side, copies = (group.column(c).to_numpy() for c in ("node", "side", "copies"))
        sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        tokens, column = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        often = np.bincount(column) > 1  # the others are in no intersection
        column, owner = np.cumsum(often)[column[often[column]]] - 1, owner[often[column]]
        common = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        for first in range(0, int(often.sum()), 4096):
            a, b = np.searchsorted(column, (first, first + 4096))
            has = np.zeros((len(sets), 4096), np.float32)
            has[owner[a:b], column[a:b] - first] = 1
            common += has @ has.T
        near = common >= THRESHOLD * (sizes[:, None] + sizes - common) - 1e-3
        np.fill_diagonal(near, False)
        if side.min() != side.max():
            near &= side[:, None] != side  # pairs inside one block have a comparison of their own
        links = near @ copies
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[linked(near)]), pa.array(links.astype(np.int64))],
                                         ["a", "b", "links"])


def _verify(docs: DataFrame, doc_id: str, text: str, groups: DataFrame) -> DataFrame:
    """``a``, ``b``, ``links`` from the exact comparison of all texts in each group (``node``, ``copies``, ``root``)."""
    wanted = HashFilter(groups.select(F.xxhash64("node").alias("hash")))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            nodes, hashes, texts = batch.columns
            held = np.flatnonzero(wanted.holds(hashes.to_numpy().view(np.uint64)))
            sets = [shingles(hasher.words((texts[i].as_py() or "").encode())[0], SHINGLE_WORDS).tobytes() for i in held.tolist()]
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array(held)), pa.array(sets, pa.binary())], ["node", "shingles"])

    key = F.col(f"`{doc_id}`").cast("long")
    # Rows that aren't wanted are left out inside the one Python step: a filter on a function's result would run it twice.
    sets = docs.select(key.alias("node"), F.xxhash64(key), F.col(f"`{text}`")).mapInArrow(packed, "node bigint, shingles binary")
    sizes = groups.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = groups.join(sizes, "root").withColumn("side", F.pmod(F.xxhash64("node", F.lit(3)), F.col("blocks")).cast("int"))
    rows = sets.join(placed, "node").select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    pair = F.xxhash64("root", F.least("side", "other"), F.greatest("side", "other"))
    rows = rows.select(pair.alias("pair"), "node", "side", "copies", "shingles").repartition("pair").sortWithinPartitions("pair")
    return rows.mapInArrow(_compare_sets, "a bigint, b bigint, links bigint")


def group_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every row of ``docs``.

    Two documents are linked when their shingle sets have a Jaccard similarity of 0.8 or more. ``class_id`` is
    the smallest id among all documents that links connect, ``n_links`` the number of documents linked to this
    one, copies included. Texts without words (null, empty) are linked to nothing. Rows that share an id count
    as one document, and rows without an id are linked to nothing and have a null class.
    """
    folder = new_folder(docs.sparkSession, "near-duplicates")
    _describe(docs, doc_id, text).write.parquet(folder)
    described = docs.sparkSession.read.parquet(folder)
    nodes = described.where("content IS NOT NULL AND id IS NOT NULL").groupBy("content").agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("tokens").alias("tokens"), F.first("marks").alias("marks"))
    nodes = checkpointed(nodes)
    groups = components(_candidates(nodes))
    groups = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())
    checked = checkpointed(_verify(docs, doc_id, text, checkpointed(groups.join(nodes.select("node", "copies"), "node"))))
    links = checked.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = nodes.select("content", "node", "copies").join(components(checked), "node", "left").join(links, "node", "left")
    classes = classes.select("content", F.coalesce("root", "node").alias("class_id"),
                             (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    rows = described.select("id", F.when(F.col("id").isNotNull(), F.col("content")).alias("content")).join(classes, "content", "left")
    return rows.select(F.col("id").alias(doc_id), F.coalesce("class_id", "id").alias("class_id"),
                       F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return group_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))

"""A Merkle tree over a dataset's rows, with proofs that each row belongs to it.

A row's digest is a leaf. The leaves of each part of the dataset, in the order of their ids, form a tree
in which every 16 consecutive nodes become one, and the parts' roots form the tree above them. Whoever
knows only the root can check a row by its proof, the siblings on its way up.

Proofs are made for many leaves at once. A partition of leaves works out which nodes of its ways up it
can't derive itself, the fewest that will do; these are looked up once for the whole partition, the nodes
that several ways share are derived once, and each leaf's own proof is cut out of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema

from fourfold.sources.workspace import new_folder

#: Nodes that become one node of the next level.
FAN_OUT = 16
#: Leaves whose proofs are made together, as a power of two.
BATCH_BITS = 12
#: The number of the tree above the parts' roots; the parts' own trees are numbered from 0.
TOP = -1

PROOF = "array<struct<before:string,after:string>>"


def row_digest(columns: Sequence[Column]) -> Column:
    """The leaf of a row: the digest of its values, each as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, level by level, from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


@dataclass(frozen=True)
class Manifest:
    """``leaves`` are the rows with their place in the trees, ``nodes`` the digests by ``tree``, ``level`` and ``at``.

    ``n_parts`` is the number of parts and ``root`` the digest of the whole dataset, null when it has no rows.
    """

    leaves: DataFrame
    nodes: DataFrame
    n_parts: int
    root: str | None


def _stored(rows: DataFrame, name: str) -> DataFrame:
    folder = new_folder(rows.sparkSession, f"manifest-{name}")
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _placed(rows: DataFrame, group: str, order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` in ascending ``order`` with their number ``_row``, and for each group and range of rows its first places.

    The second table has ``_range``, the group, ``_first`` (the group's first ``_row`` there), ``_before`` (its rows in
    earlier ranges) and ``_n``. So no group is counted in one task, however many rows it has. ``rows`` must be stored.
    """
    # Equal rows may fill more than one range, so their number is part of the order.
    order = [F.col(c).asc_nulls_first() for c in (*order, "_salt")]
    rows = (rows.withColumn("_salt", F.monotonically_increasing_id()).repartitionByRange(*order)
            .sortWithinPartitions(*order).drop("_salt").withColumn("_row", F.monotonically_increasing_id()))
    rows = _stored(rows, "order").withColumn("_range", F.shiftright("_row", 33))
    ranges = rows.groupBy("_range", group).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return rows, ranges.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))


def _levels(nodes: DataFrame, size: int) -> list[DataFrame]:
    """All levels above ``nodes`` (``tree``, ``level``, ``at``, ``size``, ``digest``), themselves first.

    ``size`` is that of the largest tree. Each level is stored, as the next one is made of it.
    """
    out = [nodes]
    while size > 1:
        size = -(-size // FAN_OUT)
        children = F.sort_array(F.collect_list(F.struct("at", "digest")))
        parents = (out[-1].where("size > 1").groupBy("tree", F.floor(F.col("at") / FAN_OUT).alias("at"))
                   .agg(F.ceil(F.max("size") / FAN_OUT).alias("size"),
                        F.sha2(F.array_join(F.transform(children, lambda c: c["digest"]), ""), 256).alias("digest")))
        out.append(_stored(parents.select("tree", F.lit(len(out)).alias("level"), "at", "size", "digest"), "level"))
    return out


def build_manifest(rows: DataFrame, part: str = "source", key: str = "doc_id", leaf: str = "leaf") -> Manifest:
    """The trees over ``rows``, whose digests are in ``leaf``.

    Parts come in the order of their names' bytes, rows in that of their keys; nulls come first. Rows with the same key
    come in the order of their leaves, and each counts. All columns are kept; names that start with ``_`` are reserved.
    """
    # An ordinary text for the null part, below all names.
    named = F.coalesce(F.concat(F.lit("="), F.col(f"`{part}`").cast("string")), F.lit(""))
    stored = _stored(rows.select("*", named.alias("_part"), F.col(f"`{key}`").alias("_key"), F.col(f"`{leaf}`").alias("_leaf")), "leaves")
    placed, ranges = _placed(stored, "_part", ["_part", "_key", "_leaf"])
    sizes = _stored(ranges.groupBy("_part").agg(F.sum("_n").alias("_size")).withColumn("_all", F.lit(0)), "parts")
    parts, firsts = _placed(sizes, "_all", ["_part"])
    parts = _stored(parts.join(firsts.select("_range", "_first", "_before"), "_range")
                    .select("_part", "_size", (F.col("_row") - F.col("_first") + F.col("_before")).alias("_tree")), "trees")
    n_parts, largest = parts.agg(F.count(F.lit(1)), F.coalesce(F.max("_size"), F.lit(0))).first()
    places = ranges.join(parts, "_part").drop("_n")
    leaves = (placed.join(places, ["_range", "_part"])
              .withColumns({"_at": F.col("_row") - F.col("_first") + F.col("_before"),
                            "_batch": F.shiftright("_row", BATCH_BITS)})
              .drop("_range", "_part", "_key", "_row", "_first", "_before"))
    below = _levels(leaves.select(F.col("_tree").alias("tree"), F.lit(0).alias("level"), F.col("_at").alias("at"),
                                  F.col("_size").alias("size"), F.col("_leaf").alias("digest")), largest)
    roots = [level.where("size = 1").select(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"),
                                            F.col("tree").alias("at"), F.lit(n_parts).alias("size"), "digest") for level in below]
    above = _levels(_stored(_union(roots), "roots"), n_parts)
    root = above[-1].first()
    return Manifest(leaves, _union([*below, *above]).drop("size"), n_parts, root and root.digest)


def _union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def missing(places: Sequence[int], size: int) -> Iterator[tuple[int, int]]:
    """The nodes (level, place) that the ways up from ``places`` in a tree of ``size`` leaves need but don't lead through."""
    level = 0
    while size > 1:
        known = set(places)
        places = sorted({p // FAN_OUT for p in places})
        for p in places:
            for i in range(p * FAN_OUT, min((p + 1) * FAN_OUT, size)):
                if i not in known:
                    yield level, i
        size = -(-size // FAN_OUT)
        level += 1


def _missing(places: pa.Array, size: pa.Array) -> pa.Array:
    found = [list(missing(p, n)) for p, n in zip(places.to_pylist(), size.to_pylist())]
    return pa.array(found, pa.list_(pa.struct([("level", pa.int32()), ("at", pa.int64())])))


def ways_up(nodes: dict[int, str], size: int, tree: int, fetched: dict[tuple[int, int, int], str]) -> tuple[list[dict], str]:
    """For each level of a tree the siblings before and after each node on the ways up from ``nodes``, and the tree's root."""
    steps = []
    level = 0
    while size > 1:
        above, found = {}, {}
        for p, run in groupby(sorted(nodes), lambda at: at // FAN_OUT):
            lowest = p * FAN_OUT
            digests = [nodes.get(i) or fetched[tree, level, i] for i in range(lowest, min(lowest + FAN_OUT, size))]
            whole = "".join(digests)
            above[p] = sha256(whole.encode()).hexdigest()
            for i in run:
                start = (i - lowest) * 64
                found[i] = (whole[:start], whole[start + 64:])
        steps.append(found)
        nodes = above
        size = -(-size // FAN_OUT)
        level += 1
    return steps, nodes[0]


def prove(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """``leaves`` of the manifest (by default all) with the ``subroot`` of their part, the ``root`` and their ``proof``.

    A proof holds, for each level up to the root, the digests before and after the node on the way, joined to one text
    each; :func:`fold` computes the root from it. Columns of these names are replaced.
    """
    leaves = (manifest.leaves if leaves is None else leaves).drop("subroot", "root", "proof")
    n_parts = manifest.n_parts
    ways = leaves.groupBy("_batch", "_tree").agg(F.collect_set("_at").alias("places"), F.max("_size").alias("size"))
    top = ways.groupBy("_batch").agg(F.lit(TOP).cast("long").alias("_tree"), F.collect_set("_tree").alias("places"),
                                     F.lit(n_parts).cast("long").alias("size"))
    wanted = (ways.unionByName(top)
              .select(F.col("_batch").alias("batch"), F.col("_tree").alias("tree"), F.inline(arrow_udf(_missing, "array<struct<level:int,at:bigint>>")("places", "size"))))
    fetched = wanted.join(manifest.nodes, ["tree", "level", "at"])

    names = [c for c in leaves.columns if c not in ("_batch", "_tree", "_at", "_size", "_leaf")]
    added = [T.StructField("subroot", T.StringType()), T.StructField("root", T.StringType()),
             T.StructField("proof", T._parse_datatype_string(PROOF))]
    schema = T.StructType([*leaves.select(names).schema.fields, *added])
    arrow = to_arrow_schema(schema)

    def expand(rows: pa.Table, nodes: pa.Table) -> pa.Table:
        known = {(n["tree"], n["level"], n["at"]): n["digest"] for n in nodes.to_pylist()}
        places = list(zip(*[rows[c].to_pylist() for c in ("_tree", "_at", "_size", "_leaf")]))
        trees: dict[int, tuple[int, dict]] = {}
        for tree, at, size, leaf in places:
            trees.setdefault(tree, (size, {}))[1][at] = leaf
        below = {tree: ways_up(nodes, size, tree, known) for tree, (size, nodes) in trees.items()}
        above, root = ways_up({tree: subroot for tree, (_, subroot) in below.items()}, n_parts, TOP, known)
        subroots, proofs = [], []
        for tree, at, _, _ in places:
            steps, subroot = below[tree]
            subroots.append(subroot)
            proofs.append([found[at // FAN_OUT ** i] for i, found in enumerate(steps)]
                          + [found[tree // FAN_OUT ** i] for i, found in enumerate(above)])
        new = [pa.array(subroots, pa.string()), pa.array([root] * len(places), pa.string()),
               pa.array(proofs, arrow.field("proof").type)]
        return pa.Table.from_arrays([*rows.select(names).columns, *new], schema=arrow)

    return leaves.groupBy("_batch").cogroup(fetched.groupBy("batch")).applyInArrow(expand, schema)

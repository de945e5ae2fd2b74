"""Manifests equal trees that are built by hand, and proofs tell changed rows apart."""

from __future__ import annotations

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fourfold.llm import manifest


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of ``nodes``, and the siblings of each of them on its way up."""
    ways = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            start = i // 16 * 16
            way += [n for j, n in enumerate(nodes[start:start + 16], start) if j != i]
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], ways


def by_hand(rows: list[tuple]) -> tuple[str, list[tuple]]:
    """The root and, for each row, its leaf, its part's root and a digest of its proof."""
    def value(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"
    parts = {}
    for row in rows:
        parts.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest(*map(value, row))))
    ordered = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    below = {p: climb([leaf for *_, leaf in sorted(parts[p])]) for p in ordered}
    root, above = climb([below[p][0] for p in ordered])
    out = []
    for p, way in zip(ordered, above):
        for (_, _, leaf), inside in zip(sorted(parts[p]), below[p][1]):
            out.append((leaf, below[p][0], digest(*inside, *way)))
    return root, sorted(out)


def proven(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, proof int")
    leaves = table.withColumn("leaf", manifest.row_digest([F.col("doc_id"), F.col("source"), F.col("text")]))
    return manifest.build_manifest(leaves.repartition(5))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, "b": 1}, {None: 3, "": 2, "é": 300, "z": 33, "Z": 1},
                                   {f"s{i}": 1 + i % 2 for i in range(20)}, {"long": 4500, "short": 2}], ids=str)
def test_manifest_equals_tree_by_hand(spark, sizes):
    rows = [(i * 7 % 10_007 - 50, p, f"text {i}") for i, p in enumerate(p for p, n in sizes.items() for _ in range(n))]
    made = proven(spark, [(*r, 0) for r in rows])
    root, want = by_hand(rows)
    assert made.root == root
    got = manifest.prove(made).select("leaf", "subroot", F.sha2(manifest.siblings(F.col("proof")), 256), "root",
                                      manifest.fold(F.col("leaf"), F.col("proof")), "doc_id").collect()
    assert sorted(tuple(r)[:3] for r in got) == want
    assert {r.root for r in got} == {root} == {r[4] for r in got}


def test_odd_rows_and_changed_rows(spark):
    # Made up for the test: null ids and texts, repeated rows and one key for different rows.
    rows = [(None, "a", "x"), (None, "a", None), (1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (2, None, ""), (2, None, None)]
    made = proven(spark, [(*r, 0) for r in rows])
    assert made.root == by_hand(rows)[0]
    found = manifest.prove(made)
    changed = manifest.row_digest([F.col("doc_id"), F.col("source"), F.concat("text", F.lit("!"))])
    same = found.select((manifest.fold(changed, F.col("proof")) == F.col("root")).alias("same"), F.col("text").isNull().alias("null"))
    assert all(r.same == r.null for r in same.collect())


def test_chosen_rows_are_proven_alone(spark):
    rows = [(i, f"part {i % 3}", "text") for i in range(2000)]
    made = proven(spark, [(*r, 0) for r in rows])
    found = manifest.prove(made, made.leaves.where("doc_id % 97 = 5"))
    good = found.where(manifest.fold(F.col("leaf"), F.col("proof")) == F.col("root"))
    assert sorted(r.doc_id for r in good.collect()) == [i for i in range(2000) if i % 97 == 5]


def test_empty_table(spark):
    made = proven(spark, [])
    assert made.root is None and manifest.prove(made).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 5000), st.data())
def test_fetched_nodes_are_enough_and_none_is_derivable(size, data):
    places = sorted(data.draw(st.sets(st.integers(0, size - 1), min_size=1, max_size=40)))
    leaves = [digest(str(i)) for i in range(size)]
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    wanted = list(manifest.missing(places, size))
    on_a_way = {(level, p // 16 ** level) for p in places for level in range(len(levels))}
    assert len(set(wanted)) == len(wanted) and not on_a_way & set(wanted)
    fetched = {(0, level, i): levels[level][i] for level, i in wanted}
    steps, root = manifest.ways_up({p: leaves[p] for p in places}, size, 0, fetched)
    assert root == levels[-1][0] and all(set(found) == {p // 16 ** i for p in places} for i, found in enumerate(steps))

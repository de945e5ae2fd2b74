"""Views over clean installations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fourfold.operators.common import isin_or_all, keep_top_groups, keep_top_groups_small, lookup, top_k, where_all
from fourfold.operators.stats import box_stats

# Service branches in the order they are tested against the component text.
BRANCHES = ("Army", "Navy", "Air Force", "Marine Corps", "Joint")


def filter_bases(b: DataFrame, components=None, statuses=None, states=None, joints=None) -> DataFrame:
    """Rows whose values are in each given list (exact match; absent or empty lists do not filter)."""
    return where_all(b,
                     isin_or_all(F.col("component"), components),
                     isin_or_all(F.col("oper_stat"), statuses),
                     isin_or_all(F.col("state_terr"), states),
                     isin_or_all(F.col("joint_base"), joints))


def classify_branch(b: DataFrame, branches=BRANCHES) -> DataFrame:
    """The first branch that occurs in the component ignoring case, else ``Other``."""
    lower = F.lower(F.col("component"))
    branch = None
    for name in branches:
        cond = lower.contains(name.lower())
        branch = F.when(cond, F.lit(name)) if branch is None else branch.when(cond, F.lit(name))
    branch = branch.otherwise(F.lit("Other"))
    return b.select("objectid_1", "component", F.coalesce(branch, F.lit("Other")).alias("branch"))


def base_points(b: DataFrame) -> DataFrame:
    """Points with a hover label ``<b>site</b><br>component<br>state<br>status``; nulls as empty text."""
    def part(c: str):
        return F.coalesce(F.col(c), F.lit(""))

    label = F.concat(F.lit("<b>"), part("site_name"), F.lit("</b><br>"), part("component"), F.lit("<br>"),
                     part("state_terr"), F.lit("<br>"), part("oper_stat"))
    return b.select("lat", "lon", "component", "site_name", label.alias("label"))


def with_state_code(b: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Add ``state``, the code whose name equals ``state_terr`` exactly; unmapped rows are dropped."""
    names = state_codes.select(F.col("name").alias("state_terr"), F.col("code").alias("state")).dropDuplicates(["state_terr"])
    return b.join(lookup(names), "state_terr", "inner")


def base_density(b: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Installation rows per mapped state code."""
    return with_state_code(b, state_codes).groupBy("state").agg(F.count(F.lit(1)).alias("base_count"))


def branch_status_counts(b: DataFrame) -> DataFrame:
    """Rows per (component, status), non-null components only."""
    return b.where(F.col("component").isNotNull()).groupBy("component", "oper_stat").agg(F.count(F.lit(1)).alias("n"))


def status_share(b: DataFrame) -> DataFrame:
    """Rows and percentage of all rows per status."""
    counts = b.groupBy("oper_stat").agg(F.count(F.lit(1)).alias("n"))
    # One row per status: the unpartitioned window sees a small table.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("oper_stat", "n", (F.lit(100.0) * F.col("n") / total).alias("pct"))


def joint_base_counts(b: DataFrame) -> DataFrame:
    """Rows per (joint-base name, component), non-null components only."""
    return b.where(F.col("component").isNotNull()).groupBy("joint_base", "component").agg(F.count(F.lit(1)).alias("n"))


def branch_state_counts(b: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Rows per (mapped state code, component), non-null components only."""
    return (with_state_code(b, state_codes).where(F.col("component").isNotNull())
            .groupBy("state", "component").agg(F.count(F.lit(1)).alias("n")))


def base_hierarchy(b: DataFrame, k: int = 15) -> DataFrame:
    """State, component and site counts for the ``k`` states with the most rows; no grand total."""
    kept = keep_top_groups(b, "state_terr", k, F.count(F.lit(1)))
    r = (kept.rollup("state_terr", "component", "site_name")
         .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, F.lit("site")).when(F.col("_gid") == 1, F.lit("component"))
             .when(F.col("_gid") == 3, F.lit("state")))
    # Component and site levels exclude null components; the state level counts every row.
    r = r.where((F.col("_gid") == 3) | ((F.col("_gid") < 3) & F.col("component").isNotNull()))
    return r.where(level.isNotNull()).select(
        level.alias("level"), "state_terr",
        F.when(F.col("_gid") < 3, F.col("component")).alias("component"),
        F.when(F.col("_gid") == 0, F.col("site_name")).alias("site_name"),
        F.col("n").cast("long"))


def area_box_stats(b: DataFrame, method: str = "linear") -> DataFrame:
    """Box-plot statistics of positive areas per non-null component."""
    rows = b.where((F.col("area") > 0) & F.col("component").isNotNull()).select("component", "area")
    return box_stats(rows, ["component"], "area", method)


def top_state_branches(b: DataFrame, k: int = 20) -> DataFrame:
    """Rows per (state, component) in the ``k`` states with the most rows of non-null component."""
    rows = b.where(F.col("component").isNotNull())
    counts = rows.groupBy("state_terr", "component").agg(F.count(F.lit(1)).alias("n"))
    return keep_top_groups_small(counts, "state_terr", k, "n")


def branch_panels(b: DataFrame, k: int = 6) -> DataFrame:
    """Points of the first ``k`` distinct components in code-point order."""
    chosen = top_k(b.where(F.col("component").isNotNull()).select("component").distinct(), k,
                   [F.col("component").asc()], rank_col=None)
    # At most k component names: a broadcast semi join.
    return b.join(F.broadcast(chosen), "component", "left_semi").select("component", "lat", "lon", "site_name")


def area_perimeter(b: DataFrame) -> DataFrame:
    """Installations with a positive area and perimeter."""
    return b.where((F.col("area") > 0) & (F.col("perimeter") > 0)).select("site_name", "component", "area", "perimeter")


def installation_boundaries(b: DataFrame) -> DataFrame:
    """One row for each boundary ring of every installation, from its GeoJSON polygon or multi-polygon.

    Copies of an installation count once. Rings keep their points as stored. Null shapes,
    broken text, other geometry types and rings with a point that lacks a number give no rows.
    """
    one = b.select("objectid_1", "site_name", "component", "geo_shape").dropDuplicates(["objectid_1"])

    def member(schema: str) -> F.Column:
        # As the only item of a list, so that text behind the object makes it invalid.
        strict = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
        items = F.from_json(F.concat(F.lit("["), F.col("geo_shape"), F.lit("]")), f"array<struct<{schema}>>", strict)
        return F.when(F.size(items) == 1, F.get(items, F.lit(0))[schema.split(":")[0]])

    kind = member("type:string")
    # A polygon's coordinates are rings of points; a multi-polygon's are a list of those.
    polygon = member("coordinates:array<array<array<double>>>")
    several = member("coordinates:array<array<array<array<double>>>>")
    shapes = one.select("objectid_1", "site_name", "component",
                        F.when(kind == "Polygon", F.array(polygon)).when(kind == "MultiPolygon", several).alias("_shapes"))
    whole = F.forall("_shapes", lambda rings: rings.isNotNull() & F.forall(rings, lambda ring: ring.isNotNull() & F.forall(
        ring, lambda p: (F.size(p) >= 2) & F.get(p, F.lit(0)).isNotNull() & F.get(p, F.lit(1)).isNotNull())))
    rings = (shapes.where(whole).select("objectid_1", "site_name", "component", F.posexplode("_shapes").alias("polygon_no", "_rings"))
             .select("objectid_1", "site_name", "component", "polygon_no", F.posexplode("_rings").alias("ring_no", "_ring")))
    return rings.select("objectid_1", "site_name", "component", "polygon_no", "ring_no",
                        F.transform("_ring", lambda p: p[0]).alias("lons"), F.transform("_ring", lambda p: p[1]).alias("lats"))

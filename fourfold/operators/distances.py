"""Nearest neighbours on the globe, searched in cubes around each place.

Places are points on a unit sphere, so there is neither a date line nor a pole. Space is cut into cubes,
and the neighbours of a place are sought in its own cube and the 26 around it. If they are not all nearer than
the width of a cube, the place is sought again with wider cubes, until a cube holds the whole sphere.
A place meets the others in small lists, of which only its nearest go on, so the pairs are never stored or sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fourfold.sources.workspace import checkpointed

EARTH_KM = 6371.0
#: Places in the fullest cube of the first search.
CUBE_PLACES = 50
#: Cubes are 2 ** -level wide; at the level of -1 one cube and those around it hold the sphere.
FINEST, WIDEST = 20, -1
#: How many levels wider the cubes of the next search are.
WIDER = 2


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """The distance of two points along the surface, exact for near and for opposite points."""
    half_lat, half_lon = F.sin(F.radians(lat_b - lat_a) / 2), F.sin(F.radians(lon_b - lon_a) / 2)
    square = half_lat * half_lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_lon * half_lon
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(square, F.lit(1.0))))


def _cube(level: int | Column) -> list[Column]:
    width = F.pow(F.lit(2.0), -F.lit(level) if isinstance(level, int) else -level)
    return [F.floor(F.col(axis) / width).alias(f"c{axis}") for axis in "xyz"]


def nearest_places(points: DataFrame, k: int = 5) -> DataFrame:
    """For every row of ``points`` (``id``, ``lat``, ``lon``; ids are unique) its ``k`` nearest others by distance, then id.

    Returns ``id``, ``rank``, ``neighbour_id`` and ``distance_km``; fewer rows where there are fewer others.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    points = checkpointed(points.select("id", "lat", "lon", (F.cos(lat) * F.cos(lon)).alias("x"),
                                        (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")))
    # Of many rows at one point, only those with the lowest ids can be among anyone's nearest.
    first = F.row_number().over(Window.partitionBy("x", "y", "z").orderBy("id"))
    known = checkpointed(points.withColumn("_n", first).where(F.col("_n") <= k + 1).drop("_n"))
    levels = known.select(F.explode(F.sequence(F.lit(WIDEST), F.lit(FINEST))).alias("level"), "x", "y", "z")
    full = (levels.groupBy("level", *_cube(F.col("level"))).agg(F.count(F.lit(1)).alias("n")).groupBy("level").agg(F.max("n").alias("n")))
    level = full.agg(F.coalesce(F.min(F.when(F.col("n") <= CUBE_PLACES, F.col("level"))), F.lit(FINEST))).first()[0]

    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    best = Window.partitionBy("id").orderBy("distance_km", "neighbour_id")
    # However wide the cubes of a search are, a list holds the places of one cube of the first search.
    small = [c.alias(f"s{axis}") for c, axis in zip(_cube(level), "xyz")]
    place = F.struct(F.col("id").alias("neighbour_id"), "lat", "lon")

    def pair(other: Column) -> Column:
        distance = great_circle_km(F.col("lat"), F.col("lon"), other["lat"], other["lon"])
        return F.struct(distance.alias("distance_km"), other["neighbour_id"].alias("neighbour_id"))

    others = F.filter("places", lambda p: p["neighbour_id"] != F.col("id"))
    nearest = F.slice(F.array_sort(F.transform(others, pair)), 1, k)
    out = None
    while True:
        here = known.groupBy(*_cube(level), *small).agg(F.collect_list(place).alias("places")).select("cx", "cy", "cz", "places")
        around = points.select("id", "lat", "lon", *_cube(level))
        for axis in ("cx", "cy", "cz"):
            around = around.withColumn("_step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
        found = (around.join(here, ["cx", "cy", "cz"]).select("id", F.explode(nearest).alias("_near"))
                 .select("id", "_near.neighbour_id", "_near.distance_km")
                 .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
        if level <= WIDEST:
            break
        # The surface is longer than the straight line, so what is this near lies within the cubes around.
        within = F.col("distance_km") <= EARTH_KM * 2.0 ** -level
        found = checkpointed(found)
        done = found.where((F.col("rank") == k) & within).select("id")
        out = _added(out, found.join(done, "id", "left_semi"))
        points = checkpointed(points.join(done, "id", "left_anti"))
        if points.isEmpty():
            return out.select("id", "rank", "neighbour_id", "distance_km")
        level = max(level - WIDER, WIDEST)
    return _added(out, found).select("id", "rank", "neighbour_id", "distance_km")


def _added(out: DataFrame | None, found: DataFrame) -> DataFrame:
    return found if out is None else out.unionByName(found)


def nearest_installations(b: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other installations of each, copies counted once; impossible points are left out."""
    one = b.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)).dropDuplicates(["objectid_1"])
    near = nearest_places(one.select(F.col("objectid_1").alias("id"), "lat", "lon"), k)
    site = one.select("objectid_1", "site_name")
    neighbour = one.select(F.col("objectid_1").alias("neighbour_id"), F.col("site_name").alias("neighbour_site"))
    return (near.withColumnRenamed("id", "objectid_1").join(site, "objectid_1").join(neighbour, "neighbour_id")
            .select("objectid_1", "site_name", "rank", "neighbour_id", "neighbour_site", "distance_km"))

"""The nearest other businesses of every business.

Places are points on a sphere of radius 1, which nested grids of cubes divide:
the cubes of each level are half as wide as those of the level before.  A place
looks for neighbours in cubes whose width suits how densely its surroundings are
built up, so a place in a city meets a few streets and a lonely one a country.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlake.sources.workspace import saved

EARTH_RADIUS_KM = 6371.0
#: Cubes of the last level are about 0.4 m wide, those of level 0 hold the sphere.
LAST_LEVEL = 26


def located_businesses(business: DataFrame) -> DataFrame:
    """``(business_id, latitude, longitude)`` of each id's winning row (greatest
    review count, name, latitude, longitude) if its place is known: in range, and
    not 0, 0.  A place that can be written in several ways gets one of them."""
    lat, lon = F.col("w.latitude"), F.col("w.longitude")
    return (
        business.groupBy("business_id")
        .agg(F.max(F.struct("review_count", "name", "latitude", "longitude")).alias("w"))
        .where(lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0)))
        .select(
            "business_id",
            (lat + 0.0).alias("latitude"),
            F.when(F.abs(lat) == 90, 0.0).when(lon == -180, 180.0).otherwise(lon + 0.0).alias("longitude"),
        )
    )


CUBE = ["level", "cube_0", "cube_1", "cube_2"]
PLACE = ["latitude", "longitude"]
POINT = ["x", "y", "z"]
#: Cubes with more places than this are searched in several parts.
PART_PLACES = 100_000


def _cube(at: str | Column, level: str) -> Column:
    """Number of the cube that holds ``at`` on one axis, kept within the grid."""
    cubes = F.pow(F.lit(2.0), level)
    at = F.col(at) if isinstance(at, str) else at
    return F.greatest(F.lit(0), F.least(cubes - 1, F.floor((at + 2) * cubes / 4))).cast("long")


def _cubes(rows: DataFrame) -> DataFrame:
    """``rows`` with the cube of their ``level`` that holds their point."""
    return rows.select("*", *[_cube(at, "level").alias(name) for at, name in zip(POINT, CUBE[1:])])


def _squared_distance(other: Column) -> Column:
    """Square of the straight distance from a row's point to ``other``'s."""
    x, y, z = (F.col(axis) - other[axis] for axis in POINT)
    return x * x + y * y + z * z


def _search_areas(places: DataFrame, in_cubes: DataFrame, wanted: int) -> DataFrame:
    """Each place with the cubes to search and ``reach``, a straight distance
    within which there are ``wanted`` places, itself included.

    It comes from the first places of the smallest cube around it that has so
    many.  Few places share such a cube, since their smaller cubes are emptier,
    and few search any one cube, however many places that holds."""
    first = F.row_number().over(Window.partitionBy(*CUBE).orderBy(*PLACE))
    # Only the first few rows of each cube leave a task.
    few = in_cubes.withColumn("first", first).where(F.col("first") <= wanted)
    some = few.groupBy(*CUBE).agg(F.collect_list(F.struct(*PLACE, *POINT)).alias("some"))
    sparse = (
        some.where((F.size("some") < wanted) & (F.col("level") > 0))
        .select("level", F.explode("some").alias("p"))
        .groupBy("p.latitude", "p.longitude")
        .agg((F.min("level") - 1).alias("level"))
    )
    own = places.select(*PLACE, *POINT).join(sparse, PLACE, "left").withColumn("level", F.coalesce("level", F.lit(LAST_LEVEL)))
    farthest = F.array_max(F.transform("some", _squared_distance))
    areas = _cubes(own).join(some, CUBE).select(
        *PLACE,
        *POINT,
        F.greatest(F.col("level") - 1, F.lit(0)).alias("level"),
        # With fewer places in all, everything is within reach.
        (F.when(F.size("some") < wanted, 2.0).otherwise(F.sqrt(farthest)) + 1e-12).alias("reach"),
    )
    for at, name in zip(POINT, CUBE[1:]):
        ends = [_cube(F.col(at) + side * F.col("reach"), "level") for side in (-1, 1)]
        areas = areas.withColumn(name, F.explode(F.sequence(*ends)))
    return areas


def nearest_businesses(business: DataFrame, work: str, most: int = 5) -> DataFrame:
    """For each located business the ``most`` nearest others: ``(business_id,
    neighbour_id, position, distance_km)``, equal distances in binary order of
    the neighbour's id; all of them if there are fewer.

    Businesses at one place share a search, and only its first ids can be
    anybody's neighbours, so a place that holds a large share of all businesses
    is one row of the search.  ``work`` is a new folder for the businesses and
    places, which several steps read."""
    located = saved(located_businesses(business), f"{work}/located")
    keep = most + 1  # One of them may be the business itself.
    turn = F.row_number().over(Window.partitionBy(*PLACE).orderBy("business_id"))
    places = (
        located.withColumn("turn", turn)
        .where(F.col("turn") <= keep)
        .groupBy(*PLACE)
        .agg(F.sort_array(F.collect_list("business_id")).alias("ids"))
    )
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    places = saved(places.select("*", *[at.alias(axis) for at, axis in zip(point, POINT)]), f"{work}/places")
    in_cubes = _cubes(places.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LAST_LEVEL)))))
    crowded = in_cubes.groupBy(*CUBE).agg(F.ceil(F.count(F.lit(1)) / PART_PLACES).alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    # Few bytes make much work here, so tasks are not merged by their size.
    tasks = int(located.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    there = (
        in_cubes.join(crowded, CUBE, "left")
        .select(*CUBE, F.pmod(F.xxhash64(*PLACE), parts).alias("part"), F.struct(*PLACE, *POINT, "ids").alias("there"))
        .repartition(tasks, *CUBE, "part")
    )
    areas = _search_areas(places, in_cubes, keep).join(crowded, CUBE, "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    met = areas.join(there, [*CUBE, "part"]).where(_squared_distance(F.col("there")) <= F.col("reach") * F.col("reach"))
    north, east = (F.sin(F.radians(F.col(f"there.{c}") - F.col(c)) / 2) for c in PLACE)
    half = F.sqrt(north * north + F.cos(lat) * F.cos(F.radians("there.latitude")) * east * east)
    met = met.select(*PLACE, "there.ids", (2 * EARTH_RADIUS_KM * F.asin(F.least(half, F.lit(1.0)))).alias("distance_km"))
    nearest = F.row_number().over(Window.partitionBy(*PLACE).orderBy("distance_km", F.col("ids")[0]))
    each = F.transform("ids", lambda i: F.struct(F.col("distance_km"), i.alias("neighbour_id")))
    found = (
        met.withColumn("nearest", nearest)
        .where(F.col("nearest") <= keep)
        .groupBy(*PLACE)
        .agg(F.slice(F.sort_array(F.flatten(F.collect_list(each))), 1, keep).alias("found"))
    )
    others = F.slice(F.filter("found", lambda f: f["neighbour_id"] != F.col("business_id")), 1, most)
    return (
        located.join(found, PLACE)
        .select("business_id", F.posexplode(others).alias("position", "other"))
        .select("business_id", "other.neighbour_id", (F.col("position") + 1).cast("long").alias("position"), "other.distance_km")
    )


def nearest_competitors(business: DataFrame, reviews: DataFrame, work: str, most: int = 5) -> DataFrame:
    """:func:`nearest_businesses` with ``neighbour_stars``, the mean stars of the
    neighbour's reviews (null without any)."""
    stars = reviews.groupBy(F.col("business_id").alias("neighbour_id")).agg(F.avg("stars").alias("neighbour_stars"))
    return nearest_businesses(business, work, most).join(stars, "neighbour_id", "left").select(
        "business_id", "neighbour_id", "position", "distance_km", "neighbour_stars"
    )

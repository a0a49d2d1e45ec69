"""Weather borrowed from the nearest location that has some."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Edges of the search cubes on a sphere of radius 1; with the last one, neighbouring cubes hold the whole sphere.
CUBE_EDGES = [1 / 64, 1 / 16, 1 / 4, 2.0]
WEATHER = ["avg_temp_c", "humidity_avg", "wind_speed_avg_ms", "precipitation_mm_sum"]


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _cube(edge: float) -> list[Column]:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.floor(x / edge).cast("int") for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest_donors(wanting: DataFrame, donors: DataFrame) -> DataFrame:
    """For each ``region, month_start`` of ``wanting``, the nearest row of ``donors`` in the same month.

    Both hold ``latitude`` and ``longitude``.  Places meet in a cube of their
    month or one beside it.  A find no farther than a cube's edge is final;
    what is left looks again in larger cubes, so no distance is too far and
    no month is compared pair by pair.
    """
    offered = F.struct("distance_km", "location_id", F.col("donor_region"), *WEATHER)
    found, steps = None, list(product((-1, 0, 1), repeat=3))
    for edge in CUBE_EDGES:
        around = F.explode(F.array(*[F.struct(*[(c + d).alias(n) for c, d, n in zip(_cube(edge), step, "xyz")]) for step in steps]))
        asking = wanting.select("region", "month_start", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), around.alias("cube"))
        giving = donors.select(
            "month_start", F.struct(*[c.alias(n) for c, n in zip(_cube(edge), "xyz")]).alias("cube"), "latitude", "longitude",
            "location_id", F.col("region").alias("donor_region"), *WEATHER)
        near = asking.join(giving, ["month_start", "cube"]).where("region != donor_region").withColumn(
            "distance_km", distance_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")))
        if edge < 2:
            near = near.where(F.col("distance_km") < edge * EARTH_RADIUS_KM)  # an arc is longer than its chord
        best = near.groupBy("region", "month_start").agg(F.min(offered).alias("donor"))
        found = best if found is None else found.unionAll(best)
        wanting = wanting.join(best, ["region", "month_start"], "left_anti")
    return found.select("region", "month_start", "donor.*")


def fact_with_nearest_weather(fact: DataFrame, monthly_weather: DataFrame, locations: DataFrame) -> DataFrame:
    """The mart fact, with months that lack weather of their own filled from the nearest location that has some.

    ``donor_region`` and ``distance_km`` tell where the weather came from,
    and are NULL for rows that kept their own.  Of locations sharing a region
    the smallest id stands for it; of equal distances it wins.
    """
    places = locations.groupBy("region").agg(F.min(F.struct("location_id", "latitude", "longitude")).alias("place")).select("region", "place.*")
    keys = ["region", "month_start"]
    wanting = fact.select(*keys).join(monthly_weather.select(*keys), keys, "left_anti").join(places, "region")
    donors = monthly_weather.where("avg_temp_c IS NOT NULL").join(places, "region")
    borrowed = nearest_donors(wanting, donors).select(*keys, "donor_region", "distance_km", *[F.col(c).alias(f"donor_{c}") for c in WEATHER])
    filled = [F.when(F.col("donor_region").isNull(), F.col(c)).otherwise(F.col(f"donor_{c}")).alias(c) for c in WEATHER]
    return fact.join(borrowed, keys, "left").select("month_start", "region", "tourists_total", *filled, "donor_region", "distance_km")

"""Aftershocks: weaker earthquakes that follow a strong one nearby.

Comparing every earthquake with every other grows with the square of the catalogue.
Here each one lies in a cube of space and a span of time, both as large as the
farthest aftershock may be, so a strong earthquake meets only those of the 27 cubes
and two spans around it. Cubes are cut through the globe itself, not through
longitudes and latitudes, so neither the 180th meridian nor the poles are borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.functions.time import millis_to_ts
from lakeshore.operators.aggregates import latest_per_key
from lakeshore.plans.earthquakes import features
from lakeshore.tables import read_table

FOLDER_JOBS = ("earthquake_aftershocks",)

EARTH_KM = 6371.0
STRONG = 4.0
REACH_KM = 200.0
REACH_DAYS = 30
_REACH_MS = REACH_DAYS * 86_400_000
_CUBE_KM = REACH_KM * 1.01  # a little more than the reach, against rounding


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance of two places in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    across = F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half(longitude, other_longitude)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half(latitude, other_latitude) + across, F.lit(1.0))))


def located_earthquakes(pages: DataFrame) -> DataFrame:
    """The newest copy of every earthquake that has a magnitude, time and place, with its cube and span."""
    copies = features(pages).select(
        F.col("f.id").alias("id"), F.col("f.properties.type").alias("type"), F.col("f.properties.mag").alias("magnitude"),
        F.col("f.properties.time").alias("time"), F.get("f.geometry.coordinates", F.lit(0)).alias("longitude"),
        F.get("f.geometry.coordinates", F.lit(1)).alias("latitude"), F.col("f.properties.updated").alias("updated"), "fetched_at", "page",
    )
    newest = latest_per_key(copies, ["id"], ["updated", "fetched_at", "page"])
    known = newest.where("type = 'earthquake'").dropna(subset=["magnitude", "time", "longitude", "latitude"])
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    place = {"x": F.cos(latitude) * F.cos(longitude), "y": F.cos(latitude) * F.sin(longitude), "z": F.sin(latitude)}
    cube = [F.floor(c * EARTH_KM / _CUBE_KM).cast("int").alias(name) for name, c in place.items()]
    return known.select("id", "magnitude", "time", "longitude", "latitude", *cube, F.floor(F.col("time") / _REACH_MS).cast("int").alias("span"))


def aftershocks(earthquakes: DataFrame) -> DataFrame:
    """Number, greatest magnitude and last time of the aftershocks of every strong earthquake."""
    strong = earthquakes.where(F.col("magnitude") >= STRONG)
    around = strong.select("id", *[F.col(c).alias(f"main_{c}") for c in ("magnitude", "time", "longitude", "latitude")], "x", "y", "z", "span")
    for name, last in (("x", 1), ("y", 1), ("z", 1), ("span", 1)):
        first = F.col(name) if name == "span" else F.col(name) - 1
        around = around.withColumn(name, F.explode(F.sequence(first, F.col(name) + last)))
    later = F.col("time") - F.col("main_time")
    near = distance_km(F.col("main_latitude"), F.col("main_longitude"), F.col("latitude"), F.col("longitude")) <= REACH_KM
    followed = around.join(earthquakes.drop("id"), ["x", "y", "z", "span"]).where(
        (F.col("magnitude") < F.col("main_magnitude")) & (later > 0) & (later <= _REACH_MS) & near)
    counted = followed.groupBy("id").agg(F.count("*").alias("aftershocks"), F.max("magnitude").alias("largest_aftershock"), F.max("time").alias("last"))
    return strong.select("id", "magnitude", "time").join(counted, "id", "left").select(
        "id", "magnitude", millis_to_ts(F.col("time")).alias("ts"), F.coalesce("aftershocks", F.lit(0)).cast("bigint").alias("aftershocks"),
        "largest_aftershock", millis_to_ts(F.col("last")).alias("last_aftershock"))


def earthquake_aftershocks(spark: SparkSession, tables: str) -> DataFrame:
    """Aftershocks of every strong earthquake in the landed pages."""
    session.prepare(spark)
    return aftershocks(session.materialize(located_earthquakes(read_table(spark, tables, "quake_pages"))))


# Reference SQL (DuckDB dialect): every strong earthquake against all others.
EARTHQUAKE_AFTERSHOCKS_SQL = """
WITH feats AS (SELECT fetched_at, page, unnest(features) AS f FROM quake_pages),
ranked AS (
  SELECT f.id AS id, f.properties.type AS type, f.properties.mag AS mag, f.properties.time AS time,
         f.geometry.coordinates[1] AS lon, f.geometry.coordinates[2] AS lat,
         row_number() OVER (PARTITION BY f.id ORDER BY f.properties.updated DESC NULLS LAST, fetched_at DESC, page DESC) AS rn
  FROM feats
), q AS (
  SELECT * FROM ranked
  WHERE rn = 1 AND type = 'earthquake' AND mag IS NOT NULL AND time IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
)
SELECT m.id, m.mag AS magnitude, epoch_ms(m.time) AS ts, count(a.id) AS aftershocks, max(a.mag) AS largest_aftershock,
       epoch_ms(max(a.time)) AS last_aftershock
FROM q m LEFT JOIN q a
  ON a.mag < m.mag AND a.time > m.time AND a.time <= m.time + 2592000000
 AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.lat - m.lat) / 2), 2)
     + cos(radians(m.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - m.lon) / 2), 2)))) <= 200
WHERE m.mag >= 4
GROUP BY m.id, m.mag, m.time
"""

"""Earthquake feed: flattening landed API pages and resolving regions.

Each landed page is one API response: a GeoJSON feature collection for one
requested day. A day can be fetched more than once; only the pages of a
day's latest fetch count as that day's data. Jobs here flatten features to
rows, resolve each event's region through the place lookup, load new days
to the warehouse, and report on the landing itself.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.functions.arrays import element
from lakeshore.functions.text import has_token, normalized_hash, split_token
from lakeshore.functions.time import millis_to_seconds_ts, millis_to_ts
from lakeshore.operators.aggregates import latest_per_key
from lakeshore.operators.incremental import EMPTY_TARGET_DATE, days_after, hashed_lookup, target_max
from lakeshore.operators.joins import lookup_join
from lakeshore.sinks.days import DayTable
from lakeshore.sinks.files import parquet_append, parquet_overwrite
from lakeshore.sources.files import parquet_if_exists
from lakeshore.tables import read_table

# Jobs that take (spark, folder of input tables); see lakeshore.cli.
FOLDER_JOBS = (
    "earthquake_features_flat",
    "earthquakes_daily_flatten",
    "unparsed_place_audit",
    "earthquakes_latest_version",
    "earthquakes_daily_region_summary",
    "quake_landing_inventory",
    "place_regions_hashed",
    "regions_full_refresh",
)

LOOKUP_ROWS_BOUND = 100_000
ENRICHED_COLUMNS = ["id", "ts", "place", "region", "magnitude", "felt", "tsunami", "url",
                    "longitude", "latitude", "depth", "load_date"]


# --------------------------------------------------------------------------
# Pages and features


def latest_fetch_pages(pages: DataFrame) -> DataFrame:
    """Pages of each day's latest fetch only.

    The per-day maximum is a small aggregate joined back on
    ``(dt, fetched_at)``; adaptive execution broadcasts it at runtime.
    """
    latest = pages.groupBy("dt").agg(F.max("fetched_at").alias("fetched_at"))
    return pages.join(latest, ["dt", "fetched_at"], "inner")


def features(pages: DataFrame) -> DataFrame:
    """One row per feature: ``dt``, ``fetched_at``, ``page`` and the feature ``f``.

    Pages with an empty or NULL feature list contribute nothing.
    """
    return pages.select("dt", "fetched_at", "page", F.explode("features").alias("f"))


def _prop(name: str) -> Column:
    return F.col("f.properties").getField(name)


def _coordinate(i: int) -> Column:
    return element(F.col("f.geometry.coordinates"), i)


def flat_events(feats: DataFrame) -> DataFrame:
    """Typed event columns of each feature row.

    ``time`` is cut to whole seconds; ``place`` is the first comma token and
    ``initial_region`` the second, both space-trimmed; ``place_hash`` keys
    the whole normalised place text for the region lookup.
    """
    time = millis_to_seconds_ts(_prop("time"))
    return feats.select(
        F.col("f.id").alias("id"),
        time.alias("time"),
        F.to_date(time).alias("load_date"),
        split_token(_prop("place"), 0).alias("place"),
        split_token(_prop("place"), 1).alias("initial_region"),
        _prop("mag").alias("magnitude"),
        _prop("felt").alias("felt"),
        _prop("tsunami").alias("tsunami"),
        _prop("url").alias("url"),
        _coordinate(0).alias("longitude"),
        _coordinate(1).alias("latitude"),
        _coordinate(2).alias("depth"),
        normalized_hash(_prop("place")).alias("place_hash"),
        has_token(_prop("place"), 1).alias("_has_region"),
    )


def staged_features(pages: DataFrame) -> DataFrame:
    """Flat feature rows of the latest fetch of every day."""
    return flat_events(features(latest_fetch_pages(pages))).drop("_has_region")


def region_lookup(regions: DataFrame) -> DataFrame:
    """The place lookup keyed by normalised-pattern hash; fails on duplicates."""
    return hashed_lookup(regions, "place_pattern").select("place_pattern", F.col("region").alias("lookup_region"), "place_hash")


def enrich(flat: DataFrame, lookup: DataFrame) -> DataFrame:
    """Resolve each event's region: the lookup's answer, else the parsed token."""
    joined = lookup_join(flat, lookup.select("place_hash", "lookup_region"), "place_hash", "left", LOOKUP_ROWS_BOUND)
    return joined.withColumn("region", F.coalesce(F.col("lookup_region"), F.col("initial_region")))


def enriched_events(pages: DataFrame, regions: DataFrame) -> DataFrame:
    """Warehouse rows for every landed day (latest fetches only)."""
    flat = staged_features(pages)
    return enrich(flat, region_lookup(regions)).select(
        "id", F.col("time").alias("ts"), *ENRICHED_COLUMNS[2:]
    )


EVENT_DATES_SCHEMA = "dt date, fetched_at timestamp, last_event date"


def landed_days_after(spark: SparkSession, pages: DataFrame, index_path: str, last: _dt.date) -> list[_dt.date]:
    """Landed days whose latest fetch holds events after ``last``.

    An event's date can differ from the day it was requested for, so the stored
    index notes the last event date of each fetch. Only fetches it doesn't know are
    opened, and of them only the event times; of all others just ``dt`` and
    ``fetched_at`` are read.
    """
    fetched = pages.groupBy("dt").agg(F.max("fetched_at").alias("fetched_at"))
    index = parquet_if_exists(spark, index_path, EVENT_DATES_SCHEMA)
    known = {(r["dt"], r["fetched_at"]): r["last_event"] for r in index.collect()} if index is not None else {}
    current = {r["dt"]: r["fetched_at"] for r in fetched.where("dt is not null").collect()}  # one value for each day
    unknown = [day for day, fetch in current.items() if (day, fetch) not in known]
    if unknown:
        date = F.to_date(millis_to_seconds_ts(_prop("time")))
        dates = features(latest_fetch_pages(pages.where(F.col("dt").isin(unknown)))).groupBy("dt").agg(F.max(date).alias("last_event"))
        found = {r["dt"]: r["last_event"] for r in dates.collect()}
        rows = [(day, current[day], found.get(day)) for day in unknown]
        spark.createDataFrame(rows, EVENT_DATES_SCHEMA).coalesce(1).write.mode("append").parquet(index_path)
        known |= {(day, fetch): event for day, fetch, event in rows}
    return sorted(day for day, fetch in current.items() if (known[day, fetch] or last) > last)


def load_new_days(spark: SparkSession, pages: DataFrame, regions: DataFrame, warehouse_path: str) -> DataFrame:
    """Append to the warehouse the enriched events of days after its last day.

    The warehouse's greatest ``load_date`` is read first; a missing table,
    NULL or 1970-01-01 mean empty, so every day loads. Otherwise an index beside the
    warehouse's files tells which landed days hold newer events, and only those are
    flattened. Returns the rows appended. Errors propagate: a failed load must fail the run.
    """
    warehouse = parquet_if_exists(spark, warehouse_path)
    last = target_max(warehouse, "load_date")
    if last is not None and last != EMPTY_TARGET_DATE:
        pages = pages.where(F.col("dt").isin(landed_days_after(spark, pages, f"{warehouse_path}/_event_dates", last)))
    rows = session.materialize(days_after(enriched_events(pages, regions), "load_date", last))
    parquet_append(rows, warehouse_path)
    return rows


# --------------------------------------------------------------------------
# Jobs over a table folder


def earthquake_features_flat(spark: SparkSession, tables: str) -> DataFrame:
    """Staging rows of every feature of the latest fetch of each day."""
    session.prepare(spark)
    return staged_features(read_table(spark, tables, "quake_pages"))


def earthquakes_daily_flatten(spark: SparkSession, tables: str, day: _dt.date = _dt.date(2026, 2, 10)) -> DataFrame:
    """One day's events with float magnitude and the place text kept whole."""
    session.prepare(spark)
    return flatten_day(read_table(spark, tables, "quake_pages").where(F.col("dt") == F.lit(day)))


# Shape of one landed API page body, as the landing stores it.
PAGE_BODY_SCHEMA = (
    "type string, metadata struct<generated: bigint, url: string, title: string, status: int, api: string, "
    "count: int>, features array<struct<type: string, id: string, properties: struct<mag: double, place: string, "
    "time: bigint, updated: bigint, felt: bigint, tsunami: bigint, url: string, type: string, status: string>, "
    "geometry: struct<type: string, coordinates: array<double>>>>"
)


def pages_from_landing(landed: DataFrame) -> DataFrame:
    """Landed page rows (``dt``, ``page``, ``fetched_at``, ``body``) as typed pages."""
    doc = F.from_json("body", PAGE_BODY_SCHEMA)
    return landed.select("dt", "page", "fetched_at", doc["type"].alias("type"), doc["metadata"].alias("metadata"),
                         doc["features"].alias("features"))


def daily_flatten_from_landing(spark: SparkSession, landing_path: str, day: _dt.date, warehouse_path: str,
                               wait_seconds: float = 0, poll_seconds: float = 30) -> DataFrame:
    """Flatten one landed day into warehouse rows once its landing exists; append them.

    Waits up to ``wait_seconds`` for the day's ``dt=`` folder, then reads
    only that folder (partition pruning), keeps the latest fetch, and
    appends float-magnitude event rows to the warehouse. Returns the rows.
    """
    from lakeshore.plans.landing import read_landed_day

    landed = read_landed_day(spark, landing_path, day, wait_seconds, poll_seconds)
    rows = session.materialize(flatten_day(pages_from_landing(landed)))
    parquet_append(rows, warehouse_path)
    return rows


def flatten_day(pages: DataFrame) -> DataFrame:
    """Event rows of the latest fetch's pages: float magnitude, place kept whole."""
    feats = features(latest_fetch_pages(pages))
    return feats.select(
        F.col("f.id").alias("event_id"),
        _prop("mag").cast("float").alias("magnitude"),
        _prop("place").alias("place"),
        millis_to_seconds_ts(_prop("time")).alias("event_time"),
        _prop("url").alias("url"),
        _coordinate(0).alias("longitude"),
        _coordinate(1).alias("latitude"),
    )


def unparsed_place_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Events whose place has no region token, with the lookup's answer."""
    session.prepare(spark)
    flat = flat_events(features(latest_fetch_pages(read_table(spark, tables, "quake_pages"))))
    unparsed = flat.where(~F.col("_has_region"))
    lookup = hashed_lookup(read_table(spark, tables, "place_regions"), "place_pattern")
    joined = lookup_join(unparsed, lookup, "place_hash", "left", LOOKUP_ROWS_BOUND)
    return joined.select("id", "time", "load_date", "place", "magnitude", "felt", "tsunami", "url",
                         "longitude", "latitude", "depth", "place_pattern", "region")


def earthquakes_latest_version(spark: SparkSession, tables: str) -> DataFrame:
    """One row per event over all fetches: the most recently updated copy.

    Ties on ``updated`` go to the later fetch, then the higher page. A grouped
    ``max_by`` combines on the map side, so heavily refetched events never
    gather in one task.
    """
    session.prepare(spark)
    feats = features(read_table(spark, tables, "quake_pages"))
    row = F.struct(
        _prop("mag").alias("magnitude"),
        _prop("place").alias("place"),
        millis_to_seconds_ts(_prop("time")).alias("ts"),
        millis_to_ts(_prop("updated")).alias("updated"),
    )
    order = F.struct(_prop("updated").alias("u"), F.col("fetched_at").alias("f"), F.col("page").alias("p"))
    agg = feats.groupBy(F.col("f.id").alias("id")).agg(
        F.max_by(row, order).alias("_row"), F.count(F.lit(1)).alias("copies")
    )
    return agg.select("id", "_row.magnitude", "_row.place", "_row.ts", "_row.updated", "copies")


def daily_region_summary(enriched: DataFrame) -> DataFrame:
    """Events, strongest magnitude and tsunami-flagged events per day and region."""
    return enriched.groupBy("load_date", "region").agg(
        F.count(F.lit(1)).alias("events"),
        F.max("magnitude").alias("max_magnitude"),
        F.count(F.when(F.col("tsunami") == 1, True)).alias("tsunami_events"),
    )


def earthquakes_daily_region_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and region summary of every enriched event."""
    session.prepare(spark)
    enriched = enriched_events(read_table(spark, tables, "quake_pages"), read_table(spark, tables, "place_regions"))
    return daily_region_summary(enriched)


def landing_inventory(pages: DataFrame) -> DataFrame:
    """Per day: fetches made, and pages, features and count mismatches of the latest.

    Two grouped aggregates (per fetch, then per day) and no join.
    """
    n_features = F.coalesce(F.size("features"), F.lit(0))
    mismatch = F.col("metadata.count").isNull() | (F.col("metadata.count") != n_features)
    per_fetch = pages.groupBy("dt", "fetched_at").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(n_features).cast("bigint").alias("features"),
        F.count(F.when(mismatch, True)).alias("count_mismatches"),
    )
    per_day = per_fetch.groupBy("dt").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.max_by(F.struct("pages", "features", "count_mismatches", "fetched_at"), F.col("fetched_at")).alias("_l"),
    )
    return per_day.select("dt", "fetches", "_l.pages", "_l.features", "_l.count_mismatches",
                          F.col("_l.fetched_at").alias("latest_fetch"))


def quake_landing_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Day-by-day check of the earthquake landing."""
    session.prepare(spark)
    return landing_inventory(read_table(spark, tables, "quake_pages"))


def place_regions_hashed(spark: SparkSession, tables: str, lake_path: str | None = None) -> DataFrame:
    """The place lookup with its hash key, checked unique, written to the lake."""
    session.prepare(spark)
    hashed = hashed_lookup(read_table(spark, tables, "place_regions"), "place_pattern")
    path = lake_path or session.new_location(spark, "lake-place-regions-hashed")
    parquet_overwrite(hashed, path)
    return spark.read.parquet(path)


def full_refresh(source: DataFrame, lake_path: str) -> DataFrame:
    """Replace the lake copy of a table with a full copy of the source."""
    parquet_overwrite(source, lake_path)
    return source.sparkSession.read.parquet(lake_path)


def regions_full_refresh(spark: SparkSession, tables: str, lake_path: str | None = None) -> DataFrame:
    """Full copy of the place lookup into its lake table."""
    session.prepare(spark)
    path = lake_path or session.new_location(spark, "lake-place-regions")
    return full_refresh(read_table(spark, tables, "place_regions"), path)


# --------------------------------------------------------------------------
# Corrections

EVENT_SCHEMA = (
    "id string, time timestamp, place string, magnitude double, felt bigint, tsunami bigint, url string, "
    "longitude double, latitude double, depth double, updated timestamp"
)


def event_warehouse(spark: SparkSession, path: str) -> DayTable:
    """Events as published, one row each, in partitions of the UTC day they happened on."""
    return DayTable(spark, path, "load_date", EVENT_SCHEMA)


def event_copies(pages: DataFrame) -> DataFrame:
    """Every copy of every event in warehouse columns, with ``fetched_at`` and ``page`` to choose by."""
    time = millis_to_ts(_prop("time"))
    return features(pages).select(
        F.col("f.id").alias("id"), time.alias("time"), _prop("place").alias("place"), _prop("mag").alias("magnitude"),
        _prop("felt").alias("felt"), _prop("tsunami").alias("tsunami"), _prop("url").alias("url"),
        _coordinate(0).alias("longitude"), _coordinate(1).alias("latitude"), _coordinate(2).alias("depth"),
        millis_to_ts(_prop("updated")).alias("updated"), F.to_date(time).alias("load_date"), "fetched_at", "page",
    )


def merge_revisions(warehouse: DayTable, pages: DataFrame) -> DataFrame:
    """Replace warehouse events whose newest copy has another magnitude, place or time.

    The newest copy is the one updated last (then fetched last, then on the higher page).
    An event whose day was corrected moves to that day's partition. Only the days
    that revised events leave or enter are written again, all in one step. Returns
    the revised events with their old and new magnitude.
    """
    columns = [f.name for f in warehouse.read().schema]
    newest = latest_per_key(event_copies(pages), ["id"], ["updated", "fetched_at", "page"]).select(columns)
    held = warehouse.read().select("id", F.struct("magnitude", "place", "time").alias("old"), F.col("load_date").alias("old_date"))
    joined = newest.join(held, "id").where(~F.struct("magnitude", "place", "time").eqNullSafe(F.col("old")))
    revised = session.materialize(joined)
    days = {r[0] for r in revised.select(F.explode(F.array("old_date", "load_date"))).distinct().collect()}
    if days:
        others = warehouse.read(days).join(revised.select("id"), "id", "left_anti")
        warehouse.replace(others.select(columns).unionByName(revised.select(columns)), days)
    return revised.select(
        "id", F.col("old.magnitude").alias("old_magnitude"), "magnitude", "place",
        millis_to_seconds_ts(F.unix_millis("time")).alias("ts"), "updated",
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

_LATEST_FEATURES_SQL = """
WITH latest AS (
  SELECT p.* FROM quake_pages p
  JOIN (SELECT dt, max(fetched_at) AS fetched_at FROM quake_pages GROUP BY dt) m
    ON p.dt = m.dt AND p.fetched_at = m.fetched_at
), feats AS (
  SELECT dt, fetched_at, page, unnest(features) AS f FROM latest
), flat AS (
  SELECT f.id AS id,
         epoch_ms((f.properties.time // 1000) * 1000) AS time,
         f.properties.place AS raw_place,
         trim(string_split(f.properties.place, ',')[1], ' ') AS place,
         trim(string_split(f.properties.place, ',')[2], ' ') AS initial_region,
         f.properties.mag AS magnitude, f.properties.felt AS felt, f.properties.tsunami AS tsunami,
         f.properties.url AS url,
         f.geometry.coordinates[1] AS longitude, f.geometry.coordinates[2] AS latitude,
         f.geometry.coordinates[3] AS depth,
         md5(lower(trim(f.properties.place, ' '))) AS place_hash
  FROM feats
)
"""

EARTHQUAKE_FEATURES_FLAT_SQL = _LATEST_FEATURES_SQL + """
SELECT id, time, CAST(time AS DATE) AS load_date, place, initial_region, magnitude, felt, tsunami, url,
       longitude, latitude, depth, place_hash
FROM flat
"""

EARTHQUAKES_ENRICHED_ALL_DAYS_SQL = _LATEST_FEATURES_SQL + """
, lookup AS (SELECT md5(lower(trim(place_pattern, ' '))) AS place_hash, region FROM place_regions)
SELECT f.id, f.time AS ts, f.place, coalesce(l.region, f.initial_region) AS region,
       f.magnitude, f.felt, f.tsunami, f.url, f.longitude, f.latitude, f.depth, CAST(f.time AS DATE) AS load_date
FROM flat f LEFT JOIN lookup l ON f.place_hash = l.place_hash
"""

EARTHQUAKES_DAILY_REGION_SUMMARY_SQL = """
WITH e AS (""" + EARTHQUAKES_ENRICHED_ALL_DAYS_SQL + """)
SELECT load_date, region, CAST(count(*) AS BIGINT) AS events, max(magnitude) AS max_magnitude,
       CAST(count(*) FILTER (WHERE tsunami = 1) AS BIGINT) AS tsunami_events
FROM e GROUP BY load_date, region
"""

UNPARSED_PLACE_AUDIT_SQL = _LATEST_FEATURES_SQL + """
, lookup AS (SELECT md5(lower(trim(place_pattern, ' '))) AS place_hash, place_pattern, region FROM place_regions)
SELECT f.id, f.time, CAST(f.time AS DATE) AS load_date, f.place, f.magnitude, f.felt, f.tsunami, f.url,
       f.longitude, f.latitude, f.depth, l.place_pattern, l.region
FROM flat f LEFT JOIN lookup l ON f.place_hash = l.place_hash
WHERE f.raw_place IS NULL OR len(string_split(f.raw_place, ',')) < 2
"""

EARTHQUAKES_DAILY_FLATTEN_SQL = """
WITH day AS (SELECT * FROM quake_pages WHERE dt = DATE '2026-02-10'),
latest AS (SELECT * FROM day WHERE fetched_at = (SELECT max(fetched_at) FROM day)),
feats AS (SELECT unnest(features) AS f FROM latest)
SELECT f.id AS event_id, CAST(f.properties.mag AS FLOAT) AS magnitude, f.properties.place AS place,
       epoch_ms((f.properties.time // 1000) * 1000) AS event_time, f.properties.url AS url,
       f.geometry.coordinates[1] AS longitude, f.geometry.coordinates[2] AS latitude
FROM feats
"""

EARTHQUAKES_LATEST_VERSION_SQL = """
WITH feats AS (SELECT fetched_at, page, unnest(features) AS f FROM quake_pages),
ranked AS (
  SELECT f.id AS id, f.properties.mag AS magnitude, f.properties.place AS place,
         epoch_ms((f.properties.time // 1000) * 1000) AS ts, epoch_ms(f.properties.updated) AS updated,
         count(*) OVER (PARTITION BY f.id) AS copies,
         row_number() OVER (PARTITION BY f.id ORDER BY f.properties.updated DESC NULLS LAST,
                            fetched_at DESC, page DESC) AS rn
  FROM feats
)
SELECT id, magnitude, place, ts, updated, CAST(copies AS BIGINT) AS copies FROM ranked WHERE rn = 1
"""

QUAKE_LANDING_INVENTORY_SQL = """
WITH m AS (SELECT dt, max(fetched_at) AS latest_fetch, count(DISTINCT fetched_at) AS fetches
           FROM quake_pages GROUP BY dt)
SELECT m.dt, CAST(m.fetches AS BIGINT) AS fetches, CAST(count(*) AS BIGINT) AS pages,
       CAST(sum(coalesce(len(p.features), 0)) AS BIGINT) AS features,
       CAST(count(*) FILTER (WHERE p.metadata.count IS NULL
                             OR p.metadata.count <> coalesce(len(p.features), 0)) AS BIGINT) AS count_mismatches,
       timezone('UTC', m.latest_fetch) AS latest_fetch
FROM m JOIN quake_pages p ON p.dt = m.dt AND p.fetched_at = m.latest_fetch
GROUP BY m.dt, m.fetches, m.latest_fetch
"""

PLACE_REGIONS_HASHED_SQL = """
SELECT place_pattern, region, md5(lower(trim(place_pattern, ' '))) AS place_hash FROM place_regions
"""

REGIONS_FULL_REFRESH_SQL = """
SELECT place_pattern, region FROM place_regions
"""

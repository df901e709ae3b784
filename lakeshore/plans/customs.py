"""Customs declarations: a typed export by load date and regional trade figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.operators.joins import lookup_join
from lakeshore.sinks.files import csv_write
from lakeshore.sources.files import csv_scan
from lakeshore.tables import read_table

FOLDER_JOBS = ("customs_typed_export", "customs_region_trade")

EXPORT_SCHEMA = (
    "month_start date, country string, code string, value decimal(18,3), netto decimal(18,3), quantity decimal(18,3), "
    "region bigint, region_name string, district string, direction string, measure string, load_dt date"
)


def amount(text: str) -> Column:
    """Plain decimal text, rounded half up to three places; NULL for any other text."""
    plain = F.col(text).rlike(r"^-?[0-9]{1,15}(\.[0-9]+)?\z")
    return F.when(plain, F.col(text).try_cast("decimal(18,3)"))


def typed_declarations(customs: DataFrame, regions: DataFrame) -> DataFrame:
    """One typed row for each declaration, with the name of its region where there is one."""
    typed = customs.select(
        F.try_to_date("month", "MM/yyyy").alias("month_start"), "country", "code",
        *[amount(c).alias(c) for c in ("value", "netto", "quantity")], "region", "district",
        F.col("direction_eng").alias("direction"), F.col("measure_eng").alias("measure"),
        F.try_to_date("load_date", "yyyy-MM-dd").alias("load_dt"),
    )
    names = regions.select(F.col("region_id").alias("region"), F.col("name").alias("region_name"))
    named = lookup_join(typed, names, "region")
    return named.select(*[c.split()[0] for c in EXPORT_SCHEMA.split(", ")])


def customs_typed_export(spark: SparkSession, tables: str, export_path: str | None = None) -> DataFrame:
    """Export the typed declarations as ``;``-separated text by load date, and read them back.

    A rerun replaces the whole export. A reader of one load date opens only
    that date's folder.
    """
    session.prepare(spark)
    path = export_path or session.new_location(spark, "customs-export")
    rows = typed_declarations(read_table(spark, tables, "customs"), read_table(spark, tables, "customs_regions"))
    csv_write(rows, path, cols=["load_dt"], mode="overwrite", sep=";", dynamic=False)
    return csv_scan(spark, path, sep=";", schema=EXPORT_SCHEMA)


def region_trade(rows: DataFrame) -> DataFrame:
    """Trade per region, month and direction with last year's value and the strongest partner.

    Rows are first summed by country, so a region with a large share of all
    declarations reaches the next step as a few rows.
    """
    keys = ["region", "month_start", "direction"]
    by_country = rows.groupBy(*keys, "region_name", "country").agg(
        F.count("*").alias("n"), F.sum("value").alias("value"), F.sum("netto").alias("netto")
    )
    strongest = F.min_by("country", F.when(F.col("value").isNotNull() & F.col("country").isNotNull(), F.struct(-F.col("value"), "country")))
    trade = by_country.groupBy(*keys, "region_name").agg(
        F.sum("n").alias("declarations"), F.sum("value").cast("decimal(28,3)").alias("total_value"),
        F.sum("netto").cast("decimal(28,3)").alias("total_netto"), strongest.alias("top_country"),
    )
    earlier = trade.select(
        F.col("region").alias("r"), F.col("direction").alias("d"), F.add_months("month_start", 12).alias("m"),
        F.col("total_value").alias("previous_year_value"),
    )
    same = F.col("region").eqNullSafe(F.col("r")) & F.col("direction").eqNullSafe(F.col("d")) & (F.col("month_start") == F.col("m"))
    return trade.join(earlier, same, "left").select(
        *keys, "region_name", "declarations", "total_value", "total_netto", "previous_year_value", "top_country"
    )


def customs_region_trade(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly trade of every region and direction."""
    session.prepare(spark)
    return region_trade(typed_declarations(read_table(spark, tables, "customs"), read_table(spark, tables, "customs_regions")))


# --------------------------------------------------------------------------
# Reference SQL

CUSTOMS_TYPED_EXPORT_SQL = """
SELECT strptime(c.month, '%m/%Y')::date AS month_start, c.country, c.code,
       CASE WHEN regexp_full_match(value, '-?[0-9]{1,15}([.][0-9]+)?') THEN try_cast(value AS decimal(18,3)) END AS value,
       CASE WHEN regexp_full_match(netto, '-?[0-9]{1,15}([.][0-9]+)?') THEN try_cast(netto AS decimal(18,3)) END AS netto,
       CASE WHEN regexp_full_match(quantity, '-?[0-9]{1,15}([.][0-9]+)?') THEN try_cast(quantity AS decimal(18,3)) END AS quantity,
       c.region, r.name AS region_name, c.district, c.direction_eng AS direction, c.measure_eng AS measure,
       c.load_date::date AS load_dt
FROM customs c LEFT JOIN customs_regions r ON r.region_id = c.region
"""

CUSTOMS_REGION_TRADE_SQL = f"""
WITH typed AS ({CUSTOMS_TYPED_EXPORT_SQL}),
trade AS (SELECT region, month_start, direction, any_value(region_name) AS region_name, count(*) AS declarations,
                 sum(value)::decimal(28,3) AS total_value, sum(netto)::decimal(28,3) AS total_netto
          FROM typed GROUP BY ALL),
partners AS (SELECT region, month_start, direction, country,
                    row_number() OVER (PARTITION BY region, month_start, direction ORDER BY sum(value) DESC, country) AS place
             FROM typed WHERE value IS NOT NULL AND country IS NOT NULL GROUP BY region, month_start, direction, country)
SELECT t.region, t.month_start, t.direction, t.region_name, t.declarations, t.total_value, t.total_netto,
       e.total_value AS previous_year_value, p.country AS top_country
FROM trade t
LEFT JOIN trade e ON e.region IS NOT DISTINCT FROM t.region AND e.direction IS NOT DISTINCT FROM t.direction
                 AND e.month_start + INTERVAL 12 MONTH = t.month_start
LEFT JOIN partners p ON p.place = 1 AND p.region IS NOT DISTINCT FROM t.region
                    AND p.direction IS NOT DISTINCT FROM t.direction AND p.month_start IS NOT DISTINCT FROM t.month_start
"""

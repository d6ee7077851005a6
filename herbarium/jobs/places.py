"""Jobs that check records by where they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herbarium.functions import canonical_decimal
from herbarium.operators.distances import greatest_distance
from herbarium.session import materialize
from herbarium.sources.tables import read_table


def located_sites(site: DataFrame) -> DataFrame:
    """site_id, latitude and longitude in degrees of the sites whose coordinates are readable and on the globe."""
    degrees = site.select("site_id", *[canonical_decimal(c).cast("double").alias(c) for c in ("latitude", "longitude")])
    return degrees.where("abs(latitude) <= 90 AND abs(longitude) <= 180").distinct()


def collector_day_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart the sites lie that one collector visited on one day; wrong dates, names and coordinates stand out."""
    day = F.struct("gathering_date", "gathering_responsible_id").alias("set")
    visits = read_table(spark, data_dir, "gathering").select(day, "site_id").distinct()
    visits = materialize(visits.join(located_sites(read_table(spark, data_dir, "site")), "site_id"))
    several = visits.select("set", "site_id").distinct().groupBy("set").agg(F.count("*").alias("sites")).where("sites > 1")
    furthest = greatest_distance(visits.join(several, "set", "left_semi"))
    return several.join(furthest, "set").select("set.*", "sites", F.col("km").alias("max_distance_km"))


_DEGREES_SQL = r"""CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)')
  THEN CAST(replace(trim({c}), ',', '.') AS DOUBLE) END"""

COLLECTOR_DAY_DISTANCES_SQL = f"""
WITH degrees AS (SELECT site_id, {_DEGREES_SQL.format(c="latitude")} AS lat, {_DEGREES_SQL.format(c="longitude")} AS lon FROM site),
visits AS (SELECT DISTINCT gathering_date, gathering_responsible_id, site_id, radians(lat) AS p, radians(lon) AS l
           FROM gathering JOIN degrees USING (site_id) WHERE abs(lat) <= 90 AND abs(lon) <= 180)
SELECT a.gathering_date, a.gathering_responsible_id, count(DISTINCT a.site_id) AS sites,
       max(2 * 6371 * asin(least(1, sqrt(sin((b.p - a.p) / 2) ** 2 + cos(a.p) * cos(b.p) * sin((b.l - a.l) / 2) ** 2)))) AS max_distance_km
FROM visits a JOIN visits b ON a.gathering_date IS NOT DISTINCT FROM b.gathering_date
  AND a.gathering_responsible_id IS NOT DISTINCT FROM b.gathering_responsible_id
GROUP BY ALL HAVING count(DISTINCT a.site_id) > 1
"""

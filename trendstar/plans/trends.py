"""Reports that join the whole star schema by table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendstar import tables
from trendstar.plans.ingest import load_categories, load_regions
from trendstar.plans.star import loaded_warehouse
from trendstar.plans.warehouse import register_tables
from trendstar.session import new_run_dir, use_utc

#: Facts are counted by their own columns first, so that few rows meet the
#: channels, however many placements one channel holds.  Each lookup gives one row
#: per key, so none multiplies facts.
TREND_REPORT = """
WITH counted AS (
  SELECT f.region_code, f.category_id, CAST(trunc(d.date_published, 'MM') AS DATE) AS publish_month,
         f.video_id, f.channel_id, count(*) AS placements
  FROM star.fact_video f LEFT JOIN star.dim_video_date d ON f.date_id = d.date_id
  GROUP BY ALL
), placed AS (
  SELECT c.*, CASE WHEN h.country_of_origin = c.region_code THEN placements ELSE 0 END AS at_home
  FROM counted c LEFT JOIN star.dim_channel h ON h.channel_id = c.channel_id AND h.is_current = 1
), levels AS (
  SELECT CAST(3 - grouping(region_code) - grouping(category_id) - grouping(publish_month) AS INT) AS level,
         region_code, category_id, publish_month, sum(placements) AS placements,
         count(DISTINCT nullif(video_id, 'None')) AS videos, count(DISTINCT nullif(channel_id, 'None')) AS channels,
         sum(at_home) AS home_placements
  FROM placed
  GROUP BY GROUPING SETS ((region_code, category_id, publish_month), (region_code, category_id), (region_code), ())
)
SELECT level, region_code, r.name AS region_name, l.category_id, c.category_type, publish_month,
       placements, videos, channels, home_placements
FROM levels l
LEFT JOIN (SELECT code, min(name) AS name FROM star.dim_region GROUP BY code) r ON r.code = l.region_code
LEFT JOIN (SELECT category_id, min(category_type) AS category_type FROM star.dim_category GROUP BY category_id) c
  ON c.category_id = CAST(l.category_id AS STRING)
"""


def warehouse_trend_report(spark: SparkSession, root: str) -> DataFrame:
    """All chart placements by region, category and publish month, with subtotals by level.

    Loads the lookups beside the warehouse and names all nine tables in the
    catalog, where they stay for other queries.
    """
    use_utc(spark)
    warehouse, lookups = loaded_warehouse(spark, root), new_run_dir(spark, "lookups")
    load_regions(spark, tables.region_lookup(spark, root), lookups)
    load_categories(spark, tables.category_lookup(spark, root), lookups)
    register_tables(warehouse, lookups=lookups)
    return spark.sql(TREND_REPORT)

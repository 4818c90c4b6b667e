"""Data-quality reports over landed chart rows and channel snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstar import tables
from trendstar.functions.time import landing_day, parse_instant, run_day, run_time
from trendstar.operators.dedup import (
    CHART_VALUE_COLUMNS,
    SNAPSHOT_VALUE_COLUMNS,
    latest_snapshot_per_day,
)
from trendstar.session import new_run_dir, stored, use_utc


def latest_runs(chart_rows: DataFrame) -> DataFrame:
    rows = chart_rows.withColumn("load_date", landing_day("landed_at"))
    per_run = rows.groupBy("load_date", "region_code", "run_label").agg(
        F.count_distinct(F.struct(*CHART_VALUE_COLUMNS)).alias("_rows")
    )
    return per_run.groupBy("load_date", "region_code").agg(
        F.max(F.struct("run_label", "_rows")).alias("_k"),
        F.count(F.lit(1)).alias("n_runs"),
        F.count(F.when(run_day("run_label") < F.col("load_date"), 1)).alias("late_runs"),
    ).select(
        "load_date", "region_code", F.col("_k.run_label").alias("kept_run_label"), "n_runs",
        F.col("_k._rows").alias("kept_rows"), "late_runs",
    )


def latest_run_per_region_day(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day and region: the run kept for merging and its competitors."""
    use_utc(spark)
    return latest_runs(tables.chart_rows(spark, root))


LATEST_RUN_PER_REGION_DAY_SQL = """
WITH c AS (SELECT *, CAST(timezone('UTC', landed_at) AS DATE) AS load_date FROM chart_rows),
r AS (SELECT load_date, region_code, run_label, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM c) d GROUP BY ALL),
g AS (SELECT load_date, region_code, max(run_label) AS kept_run_label, count(*) AS n_runs,
             count(CASE WHEN CAST(left(run_label, 10) AS DATE) < load_date THEN 1 END) AS late_runs FROM r GROUP BY ALL)
SELECT g.load_date, g.region_code, g.kept_run_label, g.n_runs, r.n AS kept_rows, g.late_runs
FROM g JOIN r ON r.load_date = g.load_date AND r.region_code = g.region_code AND r.run_label = g.kept_run_label
"""


RULES = [
    "bad_counter", "bad_publish", "bad_rank", "no_publish", "null_channel", "null_video",
    "unknown_category", "unknown_region",
]


def quarantine(chart_rows: DataFrame, regions: DataFrame, categories: DataFrame) -> DataFrame:
    """Chart rows with ``reasons``: the sorted names of the rules they break."""
    # Both lookups are fixed-size service lists (a few hundred rows at most).
    region_codes = F.broadcast(regions.select(F.col("code").alias("_code"), F.lit(True).alias("_known_region")).distinct())
    category_ids = F.broadcast(
        categories.select(F.col("id").alias("_cat"), F.lit(True).alias("_known_category")).distinct()
    )
    rows = chart_rows.join(region_codes, F.col("region_code") == F.col("_code"), "left").join(
        category_ids, F.col("category_id") == F.col("_cat"), "left"
    )
    publish = F.col("publish_date")
    blank = publish.isNull() | (publish == "")

    def bad_count(c: str) -> F.Column:
        v = F.col(c).try_cast("bigint")
        return F.col(c).isNull() | v.isNull() | (v < 0) | ~F.col(c).rlike(r"^\s*[+-]?\d+\s*$")

    rank = F.col("rank").try_cast("int")
    checks = {
        "null_video": F.col("video_id").isNull() | (F.col("video_id") == ""),
        "null_channel": F.col("channel_id").isNull() | (F.col("channel_id") == ""),
        "bad_publish": ~blank & parse_instant(publish).isNull(),
        "no_publish": blank,
        "bad_counter": bad_count("view_count") | bad_count("like_count") | bad_count("comment_count"),
        "unknown_region": F.col("_known_region").isNull(),
        "unknown_category": F.col("_known_category").isNull(),
        "bad_rank": rank.isNull() | ~rank.between(1, 50) | ~F.col("rank").rlike(r"^\s*[+-]?\d+\s*$"),
    }
    reasons = F.filter(
        F.array(*[F.when(checks[name], F.lit(name)) for name in RULES]), lambda x: x.isNotNull()
    )
    return rows.withColumn("reasons", reasons).drop("_code", "_known_region", "_cat", "_known_category")


def split_quarantine(chart_rows: DataFrame, regions: DataFrame, categories: DataFrame, out: str) -> DataFrame:
    """Write valid rows below ``<out>/valid`` and the others, with every reason,
    below ``<out>/quarantined``; returns the quarantined rows."""
    checked = stored(quarantine(chart_rows, regions, categories), "checked_chart_rows")
    checked.where(F.size("reasons") == 0).drop("reasons").write.parquet(f"{out}/valid")
    checked.where(F.size("reasons") > 0).write.parquet(f"{out}/quarantined")
    return checked.sparkSession.read.schema(checked.schema).parquet(f"{out}/quarantined")


def quarantine_chart_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed chart rows that break at least one rule, with every reason; valid
    and quarantined rows are written to tables of their own."""
    use_utc(spark)
    rows = tables.chart_rows(spark, root), tables.region_lookup(spark, root), tables.category_lookup(spark, root)
    return split_quarantine(*rows, new_run_dir(spark, "quarantine")).select(
        "run_label", "region_code", "rank", "video_id", "reasons"
    )


QUARANTINE_CHART_ROWS_SQL = """
WITH c AS (
  SELECT c.*, r.code IS NOT NULL AS kr, k.id IS NOT NULL AS kc,
         try_cast(c.rank AS INTEGER) AS rk
  FROM chart_rows c LEFT JOIN region_lookup r ON r.code = c.region_code
  LEFT JOIN category_lookup k ON k.id = c.category_id
), f AS (
  SELECT run_label, region_code, rank, video_id, list_filter([
    CASE WHEN view_count IS NULL OR NOT regexp_full_match(view_count, '\\s*[+-]?\\d+\\s*') OR try_cast(view_count AS BIGINT) IS NULL OR try_cast(view_count AS BIGINT) < 0
           OR like_count IS NULL OR NOT regexp_full_match(like_count, '\\s*[+-]?\\d+\\s*') OR try_cast(like_count AS BIGINT) IS NULL OR try_cast(like_count AS BIGINT) < 0
           OR comment_count IS NULL OR NOT regexp_full_match(comment_count, '\\s*[+-]?\\d+\\s*') OR try_cast(comment_count AS BIGINT) IS NULL OR try_cast(comment_count AS BIGINT) < 0 THEN 'bad_counter' END,
    CASE WHEN publish_date IS NOT NULL AND publish_date <> '' AND try_cast(publish_date AS TIMESTAMP) IS NULL THEN 'bad_publish' END,
    CASE WHEN rk IS NULL OR rk NOT BETWEEN 1 AND 50 THEN 'bad_rank' END,
    CASE WHEN publish_date IS NULL OR publish_date = '' THEN 'no_publish' END,
    CASE WHEN channel_id IS NULL OR channel_id = '' THEN 'null_channel' END,
    CASE WHEN video_id IS NULL OR video_id = '' THEN 'null_video' END,
    CASE WHEN NOT kc THEN 'unknown_category' END,
    CASE WHEN NOT kr THEN 'unknown_region' END], lambda x: x IS NOT NULL) AS reasons
  FROM c
)
SELECT * FROM f WHERE len(reasons) > 0
"""


QUALITY_COLUMNS = ["publish_date", "channel_id", "video_id", "category_id", "view_count"]


def daily_quality(chart_rows: DataFrame) -> DataFrame:
    rows = chart_rows.withColumn("load_date", landing_day("landed_at"))
    stacked = rows.select(
        "load_date",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in QUALITY_COLUMNS])
        ).alias("_v"),
    ).select("load_date", "_v.column_name", "_v.value")
    v = F.col("value")
    is_int = v.rlike(r"^\s*[+-]?\d+\s*$") & v.try_cast("bigint").isNotNull()
    parses = (
        F.when(F.col("column_name") == "publish_date", parse_instant(v).isNotNull())
        .when(F.col("column_name") == "channel_id", v.startswith("UC") & (F.length(v) == 24))
        .when(F.col("column_name") == "video_id", F.length(v) == 11)
        .otherwise(is_int)
    )
    is_id = F.col("column_name").isin("channel_id", "video_id")
    junk = v.isNotNull() & (v != "") & ~parses
    zero = F.when(~is_id, is_int & (v.try_cast("bigint") == 0))
    return stacked.groupBy("load_date", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(v.isNull(), 1)).alias("null_count"),
        F.count(F.when(v == "", 1)).alias("empty_count"),
        F.count(F.when(junk, 1)).alias("junk_count"),
        F.when(F.first(is_id), F.lit(None)).otherwise(F.count(F.when(zero, 1))).cast("bigint").alias("zero_count"),
    )


def data_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day and column: missing, empty, junk and zero values."""
    use_utc(spark)
    return daily_quality(tables.chart_rows(spark, root))


DATA_QUALITY_DAILY_SQL = """
WITH c AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS load_date, * FROM chart_rows),
u AS (
  SELECT load_date, 'publish_date' AS column_name, publish_date AS v FROM c UNION ALL
  SELECT load_date, 'channel_id', channel_id FROM c UNION ALL
  SELECT load_date, 'video_id', video_id FROM c UNION ALL
  SELECT load_date, 'category_id', category_id FROM c UNION ALL
  SELECT load_date, 'view_count', view_count FROM c
), f AS (
  SELECT *, regexp_full_match(v, '\\s*[+-]?\\d+\\s*') AND try_cast(v AS BIGINT) IS NOT NULL AS is_int FROM u
)
SELECT load_date, column_name, count(*) AS rows,
  count(CASE WHEN v IS NULL THEN 1 END) AS null_count,
  count(CASE WHEN v = '' THEN 1 END) AS empty_count,
  count(CASE WHEN column_name = 'publish_date' AND v <> '' AND try_cast(v AS TIMESTAMP) IS NULL THEN 1
             WHEN column_name = 'channel_id' AND v <> '' AND NOT (v LIKE 'UC%' AND length(v) = 24) THEN 1
             WHEN column_name = 'video_id' AND v <> '' AND length(v) <> 11 THEN 1
             WHEN column_name IN ('category_id', 'view_count') AND v <> '' AND NOT is_int THEN 1 END) AS junk_count,
  CASE WHEN column_name IN ('channel_id', 'video_id') THEN NULL
       ELSE count(CASE WHEN is_int AND try_cast(v AS BIGINT) = 0 THEN 1 END) END AS zero_count
FROM f GROUP BY load_date, column_name
"""


def duplicate_landings(chart_rows: DataFrame) -> DataFrame:
    per = chart_rows.groupBy("run_label", "region_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*CHART_VALUE_COLUMNS)).alias("distinct_rows"),
        F.countDistinct("landed_at").alias("landings"),
    )
    return per.where((F.col("rows") != F.col("distinct_rows")) | (F.col("landings") > 1)).withColumn(
        "repeated_rows", F.col("rows") - F.col("distinct_rows")
    )


def duplicate_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """Charts with repeated rows or landed more than once."""
    use_utc(spark)
    return duplicate_landings(tables.chart_rows(spark, root))


DUPLICATE_LANDING_REPORT_SQL = """
WITH g AS (
  SELECT run_label, region_code, count(*) AS rows,
         count(DISTINCT (run_label, publish_date, channel_id, video_id, category_id, view_count, like_count, comment_count, region_code, rank, is_current)) AS distinct_rows,
         count(DISTINCT landed_at) AS landings
  FROM chart_rows GROUP BY ALL
)
SELECT *, rows - distinct_rows AS repeated_rows FROM g WHERE rows <> distinct_rows OR landings > 1
"""


def late_landings(chart_rows: DataFrame) -> DataFrame:
    per = chart_rows.groupBy("run_label", "region_code").agg(F.min("landed_at").alias("_landed"))
    t = run_time("run_label")
    return per.select(
        "run_label", "region_code", run_day("run_label").alias("run_day"),
        landing_day("_landed").alias("landed_day"),
        ((F.unix_micros("_landed") - F.unix_micros(t)) / F.lit(3600e6)).alias("delay_hours"),
    ).where(F.col("landed_day") > F.col("run_day"))


def late_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """Charts whose files landed on a later day than their run."""
    use_utc(spark)
    return late_landings(tables.chart_rows(spark, root))


LATE_LANDING_REPORT_SQL = """
WITH g AS (SELECT run_label, region_code, min(landed_at) AS l FROM chart_rows GROUP BY ALL)
SELECT run_label, region_code, CAST(left(run_label, 10) AS DATE) AS run_day, CAST(timezone('UTC', l) AS DATE) AS landed_day,
       (epoch_us(l) - epoch_us(strptime(run_label, '%Y-%m-%d_%H-%M-%S'))) / 3600e6 AS delay_hours
FROM g WHERE CAST(timezone('UTC', l) AS DATE) > CAST(left(run_label, 10) AS DATE)
"""


def completeness(chart_rows: DataFrame, regions: DataFrame) -> DataFrame:
    n_regions = regions.select("code").distinct().count()
    per_region = chart_rows.select(*CHART_VALUE_COLUMNS).distinct().groupBy("run_label", "region_code").agg(
        F.count(F.lit(1)).alias("_rows"), F.countDistinct("rank").alias("_ranks")
    )
    # Lookup codes named in the run: only those reduce the missing count.
    known = F.broadcast(regions.select(F.col("code").alias("region_code"), F.lit(1).alias("_known")).distinct())
    return per_region.join(known, "region_code", "left").groupBy("run_label").agg(
        F.count(F.lit(1)).alias("regions_present"),
        (F.lit(n_regions) - F.count("_known")).alias("regions_missing"),
        F.count(F.when(F.col("_ranks") < 50, 1)).alias("short_charts"),
        F.sum("_rows").alias("rows"),
    ).select(
        "run_label", "regions_present", F.col("regions_missing").cast("bigint"), "short_charts",
        F.col("rows").cast("bigint"),
    )


def chart_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per run: regions that delivered a chart, regions missing, short charts."""
    use_utc(spark)
    return completeness(tables.chart_rows(spark, root), tables.region_lookup(spark, root))


CHART_COMPLETENESS_SQL = """
WITH d AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM chart_rows),
p AS (SELECT run_label, region_code, count(*) AS n, count(DISTINCT rank) AS ranks FROM d GROUP BY ALL)
SELECT run_label, count(*) AS regions_present,
       (SELECT count(DISTINCT code) FROM region_lookup) - count(r.code) AS regions_missing,
       count(CASE WHEN ranks < 50 THEN 1 END) AS short_charts, CAST(sum(n) AS BIGINT) AS rows
FROM p LEFT JOIN (SELECT DISTINCT code FROM region_lookup) r ON r.code = p.region_code
GROUP BY run_label
"""


def conflicts(snapshots: DataFrame) -> DataFrame:
    key = ["channel_id", "load_date"]
    others = [c for c in SNAPSHOT_VALUE_COLUMNS if c not in key]
    per = snapshots.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_distinct(F.col(c)).alias(f"_n_{c}") for c in others],
        *[F.max(F.col(c).isNull().cast("int")).alias(f"_z_{c}") for c in others],
    )
    distinct_rows = snapshots.select(*key, *others).distinct().groupBy(*key).agg(
        F.count(F.lit(1)).alias("versions")
    )
    differs = F.filter(
        F.array(*[F.when(F.col(f"_n_{c}") + F.col(f"_z_{c}") > 1, F.lit(c)) for c in sorted(others)]),
        lambda x: x.isNotNull(),
    )
    return (
        per.join(distinct_rows, key)
        .where(F.col("versions") >= 2)
        .select(*key, "versions", "rows", differs.alias("differs"))
    )


def snapshot_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Channel-days with more than one distinct snapshot row and what differs."""
    use_utc(spark)
    return conflicts(tables.channel_snapshots(spark, root))


SNAPSHOT_CONFLICTS_SQL = """
WITH d AS (SELECT DISTINCT channel_id, channel_name, date_created, country_of_origin, view_count, subscriber_count, video_count, load_date FROM channel_snapshots),
v AS (SELECT channel_id, load_date, count(*) AS versions FROM d GROUP BY ALL HAVING count(*) >= 2),
r AS (SELECT channel_id, load_date, count(*) AS rows FROM channel_snapshots GROUP BY ALL),
x AS (
  SELECT channel_id, load_date,
    count(DISTINCT channel_name) + max(CASE WHEN channel_name IS NULL THEN 1 ELSE 0 END) > 1 AS a,
    count(DISTINCT country_of_origin) + max(CASE WHEN country_of_origin IS NULL THEN 1 ELSE 0 END) > 1 AS b,
    count(DISTINCT date_created) + max(CASE WHEN date_created IS NULL THEN 1 ELSE 0 END) > 1 AS c,
    count(DISTINCT subscriber_count) + max(CASE WHEN subscriber_count IS NULL THEN 1 ELSE 0 END) > 1 AS e,
    count(DISTINCT video_count) + max(CASE WHEN video_count IS NULL THEN 1 ELSE 0 END) > 1 AS f,
    count(DISTINCT view_count) + max(CASE WHEN view_count IS NULL THEN 1 ELSE 0 END) > 1 AS g
  FROM channel_snapshots GROUP BY ALL
)
SELECT v.channel_id, v.load_date, v.versions, r.rows,
  list_filter([CASE WHEN a THEN 'channel_name' END, CASE WHEN b THEN 'country_of_origin' END, CASE WHEN c THEN 'date_created' END,
               CASE WHEN e THEN 'subscriber_count' END, CASE WHEN f THEN 'video_count' END, CASE WHEN g THEN 'view_count' END], lambda z: z IS NOT NULL) AS differs
FROM v JOIN r USING (channel_id, load_date) JOIN x USING (channel_id, load_date)
"""


def dedup_channel_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """One authoritative row per channel and day: the latest extraction."""
    use_utc(spark)
    return latest_snapshot_per_day(tables.channel_snapshots(spark, root), report_conflicts=True).select(
        "channel_id", "load_date", "channel_name", "date_created", "country_of_origin", "view_count",
        "subscriber_count", "video_count", "extracted_at", "conflict",
    )


DEDUP_CHANNEL_SNAPSHOTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM channel_snapshots),
m AS (SELECT *, max(extracted_at) OVER (PARTITION BY channel_id, load_date) AS mx FROM d),
l AS (SELECT *, count(*) OVER (PARTITION BY channel_id, load_date) AS n FROM m WHERE extracted_at = mx)
SELECT channel_id, load_date,
  CASE WHEN n = 1 THEN channel_name END AS channel_name, CASE WHEN n = 1 THEN date_created END AS date_created,
  CASE WHEN n = 1 THEN country_of_origin END AS country_of_origin, CASE WHEN n = 1 THEN view_count END AS view_count,
  CASE WHEN n = 1 THEN subscriber_count END AS subscriber_count, CASE WHEN n = 1 THEN video_count END AS video_count,
  CASE WHEN n = 1 THEN extracted_at END AS extracted_at, n > 1 AS conflict
FROM (SELECT DISTINCT ON (channel_id, load_date) * FROM l ORDER BY channel_id, load_date) z
"""


def missing_snapshots(chart_rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    charted = (
        chart_rows.where(F.col("channel_id").isNotNull() & (F.col("channel_id") != ""))
        .groupBy(landing_day("landed_at").alias("load_date"), "channel_id")
        .agg(F.count(F.lit(1)).alias("slots"))
    )
    seen = snapshots.select("load_date", "channel_id").distinct()
    return charted.join(seen, ["load_date", "channel_id"], "left_anti")


def missing_channel_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Channels that charted on a day but have no snapshot for that day."""
    use_utc(spark)
    return missing_snapshots(tables.chart_rows(spark, root), tables.channel_snapshots(spark, root))


MISSING_CHANNEL_SNAPSHOTS_SQL = """
WITH c AS (
  SELECT CAST(timezone('UTC', landed_at) AS DATE) AS load_date, channel_id, count(*) AS slots
  FROM chart_rows WHERE channel_id IS NOT NULL AND channel_id <> '' GROUP BY ALL
)
SELECT * FROM c WHERE NOT EXISTS (
  SELECT 1 FROM channel_snapshots s WHERE s.load_date = c.load_date AND s.channel_id = c.channel_id)
"""


def counter_anomalies(snapshots: DataFrame) -> DataFrame:
    snaps = latest_snapshot_per_day(snapshots)
    w = Window.partitionBy("channel_id").orderBy("load_date")
    prev = snaps.select(
        "channel_id", "load_date", "view_count", "subscriber_count",
        F.lag("load_date").over(w).alias("prev_date"),
        F.lag("view_count").over(w).alias("_pv"),
        F.lag("subscriber_count").over(w).alias("_ps"),
    ).where(F.col("prev_date").isNotNull())
    flags = prev.select(
        "channel_id", "load_date", "prev_date",
        F.coalesce(F.col("view_count") < F.col("_pv"), F.lit(False)).alias("views_down"),
        F.coalesce(F.col("subscriber_count") < F.col("_ps"), F.lit(False)).alias("subs_down"),
        F.coalesce(
            (F.col("subscriber_count") > F.col("_ps"))
            & ((F.col("subscriber_count") - F.col("_ps")) >= F.col("_ps") * 0.5),
            F.lit(False),
        ).alias("subs_jump"),
    )
    return flags.where(F.col("views_down") | F.col("subs_down") | F.col("subs_jump"))


def channel_counter_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots whose counters fall, or whose subscribers jump by half or more."""
    use_utc(spark)
    return counter_anomalies(tables.channel_snapshots(spark, root))


CHANNEL_COUNTER_ANOMALIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM channel_snapshots),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY channel_id, load_date ORDER BY extracted_at DESC) AS rn FROM d) x WHERE rn = 1),
p AS (SELECT channel_id, load_date, view_count, subscriber_count,
             lag(load_date) OVER w AS prev_date, lag(view_count) OVER w AS pv, lag(subscriber_count) OVER w AS ps
      FROM l WINDOW w AS (PARTITION BY channel_id ORDER BY load_date)),
f AS (SELECT channel_id, load_date, prev_date, coalesce(view_count < pv, false) AS views_down,
             coalesce(subscriber_count < ps, false) AS subs_down,
             coalesce(subscriber_count > ps AND subscriber_count - ps >= ps * 0.5, false) AS subs_jump
      FROM p WHERE prev_date IS NOT NULL)
SELECT * FROM f WHERE views_down OR subs_down OR subs_jump
"""

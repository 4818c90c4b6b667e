"""Chart analytics over landed chart rows.

Every job reads ``chart_rows`` whole.  Landed copies (equal in all columns but
``landed_at``) count once; most jobs get that for free by grouping on a key
that includes the run label.  Grouping keys are region, video, run or day, so
a hot channel or video only grows partial aggregates, never one task's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstar import tables
from trendstar.functions.time import iso_week_year, parse_instant, run_day, run_time
from trendstar.operators.dedup import distinct_chart_rows, keep_latest_run, with_run_day
from trendstar.session import LOCAL_ZONE, use_utc

SENTINEL_DATE = "9999-12-31"


def _rank() -> F.Column:
    return F.col("rank").try_cast("int")


def _views() -> F.Column:
    return F.col("view_count").try_cast("bigint")


def known_publish_instant(col: str = "publish_date") -> F.Column:
    """The publish instant when it parses and is not the missing-date sentinel."""
    ts = parse_instant(col)
    return F.when(F.to_date(ts) != F.lit(SENTINEL_DATE).cast("date"), ts)


def run_video_ranks(chart_rows: DataFrame) -> DataFrame:
    """(region_code, run_label, video_id, rank): the best rank of each video in
    each region's run.  Landed copies collapse in the grouping."""
    return (
        chart_rows.where(F.col("video_id").isNotNull())
        .groupBy("region_code", "run_label", "video_id")
        .agg(F.min(_rank()).alias("rank"))
    )


# ---------------------------------------------------------------- presence

def chart_presence(chart_rows: DataFrame) -> DataFrame:
    per_run = run_video_ranks(chart_rows)
    return per_run.groupBy("region_code", "video_id").agg(
        F.min("run_label").alias("first_run"),
        F.max("run_label").alias("last_run"),
        F.countDistinct(run_day("run_label")).alias("chart_days"),
        F.count(F.lit(1)).alias("appearances"),
        F.min("rank").alias("best_rank"),
    )


def video_chart_presence(spark: SparkSession, root: str) -> DataFrame:
    """How long and how high each video charted in each region."""
    use_utc(spark)
    return chart_presence(tables.chart_rows(spark, root))


VIDEO_CHART_PRESENCE_SQL = """
SELECT region_code, video_id, min(run_label) AS first_run, max(run_label) AS last_run,
       count(DISTINCT left(run_label, 10)) AS chart_days, count(DISTINCT run_label) AS appearances,
       min(try_cast(rank AS INTEGER)) AS best_rank
FROM chart_rows WHERE video_id IS NOT NULL
GROUP BY region_code, video_id
"""


def chart_episodes(chart_rows: DataFrame, max_gap_hours: float = 24.0) -> DataFrame:
    per_run = run_video_ranks(chart_rows).withColumn("_t", F.unix_micros(run_time("run_label")))
    w = Window.partitionBy("region_code", "video_id").orderBy("run_label")
    gap = F.col("_t") - F.lag("_t").over(w)
    starts = per_run.withColumn(
        "_start", F.when(gap.isNull() | (gap > F.lit(int(max_gap_hours * 3600e6))), 1).otherwise(0)
    ).withColumn("episode_no", F.sum("_start").over(w).cast("int"))
    return starts.groupBy("region_code", "video_id", "episode_no").agg(
        F.min("run_label").alias("start_run"),
        F.max("run_label").alias("end_run"),
        F.count(F.lit(1)).alias("n_runs"),
        F.min("rank").alias("best_rank"),
    )


def trending_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each video's presence in a region's chart split at gaps of more than a day."""
    use_utc(spark)
    return chart_episodes(tables.chart_rows(spark, root))


TRENDING_EPISODES_SQL = """
WITH r AS (
  SELECT region_code, video_id, run_label, min(try_cast(rank AS INTEGER)) AS rank,
         strptime(run_label, '%Y-%m-%d_%H-%M-%S') AS t
  FROM chart_rows WHERE video_id IS NOT NULL GROUP BY region_code, video_id, run_label
), g AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 24 HOUR THEN 1 ELSE 0 END AS s
  FROM r WINDOW w AS (PARTITION BY region_code, video_id ORDER BY run_label)
), e AS (
  SELECT *, CAST(sum(s) OVER (PARTITION BY region_code, video_id ORDER BY run_label) AS INTEGER) AS episode_no FROM g
)
SELECT region_code, video_id, episode_no, min(run_label) AS start_run, max(run_label) AS end_run,
       count(*) AS n_runs, min(rank) AS best_rank
FROM e GROUP BY region_code, video_id, episode_no
"""


def first_trend(chart_rows: DataFrame) -> DataFrame:
    known = known_publish_instant()
    first = F.min(F.struct("run_label", "region_code"))
    publish = F.min(F.when(known.isNotNull(), F.struct(F.col("landed_at"), known.alias("ts"))))
    agg = (
        chart_rows.where(F.col("video_id").isNotNull())
        .groupBy("video_id")
        .agg(first.alias("_first"), publish.alias("_pub"))
    )
    first_run = F.col("_first.run_label")
    publish_utc = F.col("_pub.ts")
    return agg.select(
        "video_id",
        first_run.alias("first_run"),
        F.col("_first.region_code").alias("first_region"),
        publish_utc.alias("publish_utc"),
        ((F.unix_micros(run_time(first_run)) - F.unix_micros(publish_utc)) / F.lit(3600e6)).alias(
            "hours_to_trend"
        ),
    )


def time_to_trend(spark: SparkSession, root: str) -> DataFrame:
    """Hours from each video's publication to its first chart appearance."""
    use_utc(spark)
    return first_trend(tables.chart_rows(spark, root))


TIME_TO_TREND_SQL = """
WITH c AS (
  SELECT *, CASE WHEN CAST(try_cast(publish_date AS TIMESTAMP) AS DATE) <> DATE '9999-12-31'
                 THEN try_cast(publish_date AS TIMESTAMP) END AS ts
  FROM chart_rows WHERE video_id IS NOT NULL
), f AS (
  SELECT video_id, min(run_label) AS first_run FROM c GROUP BY video_id
), fr AS (
  SELECT f.video_id, f.first_run, min(c.region_code) AS first_region
  FROM f JOIN c ON c.video_id = f.video_id AND c.run_label = f.first_run GROUP BY f.video_id, f.first_run
), p AS (
  SELECT video_id, arg_min(ts, (landed_at, ts)) AS publish_utc FROM c WHERE ts IS NOT NULL GROUP BY video_id
)
SELECT fr.video_id, fr.first_run, fr.first_region, p.publish_utc,
       (epoch_us(strptime(fr.first_run, '%Y-%m-%d_%H-%M-%S')) - epoch_us(p.publish_utc)) / 3600e6 AS hours_to_trend
FROM fr LEFT JOIN p ON p.video_id = fr.video_id
"""


# ---------------------------------------------------------------- movement

def region_runs(per_run: DataFrame) -> DataFrame:
    """(region_code, run_label, prev_run, next_run) over each region's runs."""
    w = Window.partitionBy("region_code").orderBy("run_label")
    return (
        per_run.select("region_code", "run_label")
        .distinct()
        .withColumn("prev_run", F.lag("run_label").over(w))
        .withColumn("next_run", F.lead("run_label").over(w))
    )


def rank_moves(chart_rows: DataFrame) -> DataFrame:
    per_run = run_video_ranks(chart_rows)
    runs = region_runs(per_run)
    prev = per_run.select(
        "region_code",
        F.col("run_label").alias("prev_run"),
        "video_id",
        F.col("rank").alias("prev_rank"),
    )
    return (
        per_run.join(runs.select("region_code", "run_label", "prev_run"), ["region_code", "run_label"])
        .join(prev, ["region_code", "prev_run", "video_id"], "left")
        .select(
            "region_code",
            "run_label",
            "video_id",
            "rank",
            "prev_rank",
            (F.col("prev_rank") - F.col("rank")).alias("movement"),
        )
    )


def rank_movement(spark: SparkSession, root: str) -> DataFrame:
    """Rank change of each chart row since the same region's previous run."""
    use_utc(spark)
    return rank_moves(tables.chart_rows(spark, root))


RANK_MOVEMENT_SQL = """
WITH r AS (
  SELECT region_code, run_label, video_id, min(try_cast(rank AS INTEGER)) AS rank
  FROM chart_rows WHERE video_id IS NOT NULL GROUP BY region_code, run_label, video_id
), runs AS (
  SELECT region_code, run_label, lag(run_label) OVER (PARTITION BY region_code ORDER BY run_label) AS prev_run
  FROM (SELECT DISTINCT region_code, run_label FROM r) x
)
SELECT r.region_code, r.run_label, r.video_id, r.rank, p.rank AS prev_rank, p.rank - r.rank AS movement
FROM r JOIN runs USING (region_code, run_label)
LEFT JOIN r AS p ON p.region_code = r.region_code AND p.run_label = runs.prev_run AND p.video_id = r.video_id
"""


def velocity(chart_rows: DataFrame) -> DataFrame:
    per_run = (
        chart_rows.where(F.col("video_id").isNotNull() & F.col("view_count").isNotNull())
        .groupBy("video_id", "run_label")
        .agg(F.max(_views()).alias("views"))
        .where(F.col("views").isNotNull())
    )
    w = Window.partitionBy("video_id").orderBy("run_label")
    hours = (
        F.unix_micros(run_time("run_label")) - F.unix_micros(run_time("prev_run"))
    ) / F.lit(3600e6)
    return (
        per_run.withColumn("prev_run", F.lag("run_label").over(w))
        .withColumn("prev_views", F.lag("views").over(w))
        .where(F.col("prev_run").isNotNull())
        .withColumn("hours", hours)
        .select(
            "video_id",
            "run_label",
            "prev_run",
            "views",
            "prev_views",
            "hours",
            ((F.col("views") - F.col("prev_views")) / F.col("hours")).alias("views_per_hour"),
        )
    )


def view_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Views gained per hour by each video between consecutive runs."""
    use_utc(spark)
    return velocity(tables.chart_rows(spark, root))


VIEW_VELOCITY_SQL = """
WITH r AS (
  SELECT video_id, run_label, max(try_cast(view_count AS BIGINT)) AS views
  FROM chart_rows WHERE video_id IS NOT NULL AND view_count IS NOT NULL GROUP BY video_id, run_label
), l AS (
  SELECT *, lag(run_label) OVER w AS prev_run, lag(views) OVER w AS prev_views
  FROM r WINDOW w AS (PARTITION BY video_id ORDER BY run_label)
)
SELECT video_id, run_label, prev_run, views, prev_views,
       (epoch_us(strptime(run_label, '%Y-%m-%d_%H-%M-%S')) - epoch_us(strptime(prev_run, '%Y-%m-%d_%H-%M-%S'))) / 3600e6 AS hours,
       (views - prev_views) / ((epoch_us(strptime(run_label, '%Y-%m-%d_%H-%M-%S')) - epoch_us(strptime(prev_run, '%Y-%m-%d_%H-%M-%S'))) / 3600e6) AS views_per_hour
FROM l WHERE prev_run IS NOT NULL
"""


# ---------------------------------------------------------------- shares

def channel_shares(chart_rows: DataFrame) -> DataFrame:
    rows = distinct_chart_rows(chart_rows)
    per = rows.groupBy("region_code", "channel_id").agg(
        F.count(F.lit(1)).alias("slots"), F.countDistinct("video_id").alias("videos")
    )
    total = F.sum("slots").over(Window.partitionBy("region_code"))
    return per.select(
        "region_code", "channel_id", "slots", (F.col("slots") / total).alias("share"), "videos"
    )


def channel_chart_share(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's share of a region's chart slots over the whole period."""
    use_utc(spark)
    return channel_shares(tables.chart_rows(spark, root))


CHANNEL_CHART_SHARE_SQL = """
WITH d AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM chart_rows),
g AS (SELECT region_code, channel_id, count(*) AS slots, count(DISTINCT video_id) AS videos FROM d GROUP BY ALL)
SELECT region_code, channel_id, slots, slots / sum(slots) OVER (PARTITION BY region_code) AS share, videos FROM g
"""


def category_mix(chart_rows: DataFrame, categories: DataFrame) -> DataFrame:
    rows = distinct_chart_rows(chart_rows)
    per = rows.groupBy("region_code", F.col("category_id").try_cast("int").alias("category_id")).agg(
        F.count(F.lit(1)).alias("slots")
    )
    # The category lookup is a fixed-size service list (a few dozen rows).
    names = F.broadcast(
        categories.select(F.col("id").alias("_id"), F.col("category_name"))
    )
    total = F.sum("slots").over(Window.partitionBy("region_code"))
    return per.join(names, F.col("category_id").cast("string") == F.col("_id"), "left").select(
        "region_code",
        "category_id",
        "category_name",
        "slots",
        (F.col("slots") / total).alias("share"),
    )


def category_mix_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of chart slots over categories in each region."""
    use_utc(spark)
    return category_mix(tables.chart_rows(spark, root), tables.category_lookup(spark, root))


CATEGORY_MIX_BY_REGION_SQL = """
WITH d AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM chart_rows),
g AS (SELECT region_code, try_cast(category_id AS INTEGER) AS category_id, count(*) AS slots FROM d GROUP BY ALL)
SELECT g.region_code, g.category_id, c.category_name, g.slots,
       g.slots / sum(g.slots) OVER (PARTITION BY g.region_code) AS share
FROM g LEFT JOIN category_lookup c ON c.id = CAST(g.category_id AS VARCHAR)
"""


def publish_hours(chart_rows: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    ts = known_publish_instant()
    return (
        chart_rows.where(F.col("video_id").isNotNull())
        .select("region_code", "video_id", F.hour(F.from_utc_timestamp(ts, zone)).alias("local_hour"))
        .where(F.col("local_hour").isNotNull())
        .groupBy("region_code", "local_hour")
        .agg(F.countDistinct("video_id").alias("videos"))
    )


def publish_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """When charting videos were published, by local hour of day, per region."""
    use_utc(spark)
    return publish_hours(tables.chart_rows(spark, root))


PUBLISH_HOUR_PROFILE_SQL = """
WITH c AS (
  SELECT region_code, video_id, try_cast(publish_date AS TIMESTAMP) AS ts FROM chart_rows WHERE video_id IS NOT NULL
)
SELECT region_code, CAST(hour(ts + INTERVAL 330 MINUTE) AS INTEGER) AS local_hour, count(DISTINCT video_id) AS videos
FROM c WHERE ts IS NOT NULL AND CAST(ts AS DATE) <> DATE '9999-12-31'
GROUP BY ALL
"""


def category_engagement(chart_rows: DataFrame) -> DataFrame:
    rows = chart_rows.where(F.col("video_id").isNotNull() & F.col("view_count").isNotNull()).select(
        "video_id",
        "run_label",
        _views().alias("views"),
        F.col("category_id").try_cast("int").alias("category_id"),
        F.col("like_count").try_cast("bigint").alias("likes"),
        F.col("comment_count").try_cast("bigint").alias("comments"),
    )
    latest = rows.groupBy("video_id").agg(
        F.max(F.struct("run_label", "views", "category_id", "likes", "comments")).alias("_l")
    )
    per = latest.groupBy(F.col("_l.category_id").alias("category_id")).agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("_l.views").alias("views"),
        F.sum("_l.likes").alias("likes"),
        F.sum("_l.comments").alias("comments"),
    )
    def rate(c: str) -> F.Column:
        return F.when(F.col("views") != 0, F.col(c) / F.col("views"))

    return per.select(
        "category_id", "videos", "views", "likes", "comments",
        rate("likes").alias("like_rate"), rate("comments").alias("comment_rate"),
    )


def engagement_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Likes and comments per view for each category from each video's latest counters."""
    use_utc(spark)
    return category_engagement(tables.chart_rows(spark, root))


ENGAGEMENT_BY_CATEGORY_SQL = """
WITH c AS (
  SELECT video_id, run_label, try_cast(view_count AS BIGINT) AS views, try_cast(category_id AS INTEGER) AS category_id,
         try_cast(like_count AS BIGINT) AS likes, try_cast(comment_count AS BIGINT) AS comments
  FROM chart_rows WHERE video_id IS NOT NULL AND view_count IS NOT NULL
), l AS (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY run_label DESC, views DESC, category_id DESC, likes DESC, comments DESC) AS rn FROM c
)
SELECT category_id, count(*) AS videos, CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(comments) AS BIGINT) AS comments,
       CASE WHEN sum(views) <> 0 THEN sum(likes) / sum(views) END AS like_rate,
       CASE WHEN sum(views) <> 0 THEN sum(comments) / sum(views) END AS comment_rate
FROM l WHERE rn = 1 GROUP BY category_id
"""


# ---------------------------------------------------------------- regions

def spread_across_regions(chart_rows: DataFrame) -> DataFrame:
    rows = chart_rows.where(F.col("video_id").isNotNull()).select(
        run_day("run_label").alias("run_day"), "video_id", "region_code", _rank().alias("rank")
    )
    return (
        rows.groupBy("run_day", "video_id")
        .agg(
            F.countDistinct("region_code").alias("n_regions"),
            F.array_sort(F.collect_set("region_code")).alias("regions"),
            F.min("rank").alias("best_rank"),
        )
        .where(F.col("n_regions") >= 2)
    )


def cross_region_spread(spark: SparkSession, root: str) -> DataFrame:
    """Videos trending in several regions on the same day."""
    use_utc(spark)
    return spread_across_regions(tables.chart_rows(spark, root))


CROSS_REGION_SPREAD_SQL = """
SELECT CAST(left(run_label, 10) AS DATE) AS run_day, video_id, count(DISTINCT region_code) AS n_regions,
       list_sort(list(DISTINCT region_code)) AS regions, min(try_cast(rank AS INTEGER)) AS best_rank
FROM chart_rows WHERE video_id IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT region_code) >= 2
"""


def top_viewed(chart_rows: DataFrame, k: int = 50) -> DataFrame:
    per = (
        chart_rows.where(F.col("video_id").isNotNull() & F.col("view_count").isNotNull())
        .groupBy("region_code", "video_id")
        .agg(F.max(_views()).alias("max_views"))
        .where(F.col("max_views").isNotNull())
    )
    w = Window.partitionBy("region_code").orderBy(F.col("max_views").desc(), F.col("video_id"))
    return (
        per.withColumn("view_rank", F.row_number().over(w))
        .where(F.col("view_rank") <= k)
        .select("region_code", F.col("view_rank").cast("int"), "video_id", "max_views")
    )


def top_views_per_region(spark: SparkSession, root: str) -> DataFrame:
    """The fifty most viewed charting videos of each region over the period."""
    use_utc(spark)
    return top_viewed(tables.chart_rows(spark, root))


TOP_VIEWS_PER_REGION_SQL = """
WITH g AS (
  SELECT region_code, video_id, max(try_cast(view_count AS BIGINT)) AS max_views
  FROM chart_rows WHERE video_id IS NOT NULL AND view_count IS NOT NULL GROUP BY ALL
), r AS (SELECT *, row_number() OVER (PARTITION BY region_code ORDER BY max_views DESC, video_id) AS view_rank FROM g)
SELECT region_code, CAST(view_rank AS INTEGER) AS view_rank, video_id, max_views FROM r WHERE view_rank <= 50
"""


def daily_charts(chart_rows: DataFrame) -> DataFrame:
    """(region_code, run_day, video_id): the video set of each region's last run of each day."""
    rows = chart_rows.where(F.col("video_id").isNotNull()).select(
        "region_code", "run_label", "video_id", run_day("run_label").alias("run_day")
    )
    return keep_latest_run(rows, "run_day").select("region_code", "run_day", "video_id").distinct()


def chart_churn(chart_rows: DataFrame) -> DataFrame:
    charts = daily_charts(chart_rows)
    w = Window.partitionBy("region_code").orderBy("run_day")
    days = (
        charts.select("region_code", "run_day").distinct().withColumn("prev_day", F.lag("run_day").over(w))
    )
    previous = (
        charts.withColumnRenamed("run_day", "prev_day")
        .join(days.where(F.col("prev_day").isNotNull()), ["region_code", "prev_day"])
        .select("region_code", "run_day", "video_id", F.lit(True).alias("_in_prev"))
    )
    current = charts.withColumn("_in_cur", F.lit(True))
    both = current.join(previous, ["region_code", "run_day", "video_id"], "full_outer")
    counts = both.groupBy("region_code", "run_day").agg(
        F.count("_in_cur").alias("chart_size"),
        F.count(F.when(F.col("_in_cur") & F.col("_in_prev").isNull(), 1)).alias("entered"),
        F.count(F.when(F.col("_in_prev") & F.col("_in_cur").isNull(), 1)).alias("exited"),
    )
    return counts.join(days, ["region_code", "run_day"]).select(
        "region_code", "run_day", "prev_day", "chart_size", "entered", "exited"
    )


def chart_churn_by_region_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily chart turnover per region against the region's previous chart day."""
    use_utc(spark)
    return chart_churn(tables.chart_rows(spark, root))


CHART_CHURN_BY_REGION_DAY_SQL = """
WITH c AS (
  SELECT region_code, run_label, video_id, CAST(left(run_label, 10) AS DATE) AS run_day FROM chart_rows WHERE video_id IS NOT NULL
), k AS (
  SELECT DISTINCT region_code, run_day, video_id FROM (
    SELECT *, max(run_label) OVER (PARTITION BY region_code, run_day) AS mr FROM c) x WHERE run_label = mr
), d AS (
  SELECT region_code, run_day, lag(run_day) OVER (PARTITION BY region_code ORDER BY run_day) AS prev_day
  FROM (SELECT DISTINCT region_code, run_day FROM k) y
)
SELECT d.region_code, d.run_day, d.prev_day,
  (SELECT count(*) FROM k WHERE k.region_code = d.region_code AND k.run_day = d.run_day) AS chart_size,
  (SELECT count(*) FROM k WHERE k.region_code = d.region_code AND k.run_day = d.run_day
      AND NOT EXISTS (SELECT 1 FROM k p WHERE p.region_code = d.region_code AND p.run_day = d.prev_day AND p.video_id = k.video_id)) AS entered,
  (SELECT count(*) FROM k p WHERE p.region_code = d.region_code AND p.run_day = d.prev_day
      AND NOT EXISTS (SELECT 1 FROM k WHERE k.region_code = d.region_code AND k.run_day = d.run_day AND k.video_id = p.video_id)) AS exited
FROM d
"""


def region_day_sets(chart_rows: DataFrame) -> DataFrame:
    return (
        chart_rows.where(F.col("video_id").isNotNull())
        .select(run_day("run_label").alias("run_day"), "region_code", "video_id")
        .distinct()
    )


def daily_region_overlap(chart_rows: DataFrame) -> DataFrame:
    """Shared videos and Jaccard similarity of two regions' charts per day.

    Intersections come from a self-join on (run_day, video_id): each group
    holds one row per region showing the video that day, so a group is bounded
    by the number of regions, not by data volume.
    """
    sets = region_day_sets(chart_rows)
    sizes = sets.groupBy("run_day", "region_code").agg(F.count(F.lit(1)).alias("_n"))
    a = sets.select("run_day", "video_id", F.col("region_code").alias("region_a"))
    b = sets.select("run_day", "video_id", F.col("region_code").alias("region_b"))
    shared = (
        a.join(b, ["run_day", "video_id"])
        .where(F.col("region_a") < F.col("region_b"))
        .groupBy("run_day", "region_a", "region_b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    sa = sizes.select("run_day", F.col("region_code").alias("region_a"), F.col("_n").alias("_na"))
    sb = sizes.select("run_day", F.col("region_code").alias("region_b"), F.col("_n").alias("_nb"))
    union_size = F.col("_na") + F.col("_nb") - F.col("shared")
    return (
        shared.join(sa, ["run_day", "region_a"])
        .join(sb, ["run_day", "region_b"])
        .select(
            "run_day", "region_a", "region_b", "shared",
            union_size.alias("union_size"), (F.col("shared") / union_size).alias("jaccard"),
        )
    )


def region_overlap_daily(spark: SparkSession, root: str) -> DataFrame:
    """How similar two regions' charts are on each day."""
    use_utc(spark)
    return daily_region_overlap(tables.chart_rows(spark, root))


REGION_OVERLAP_DAILY_SQL = """
WITH s AS (
  SELECT DISTINCT CAST(left(run_label, 10) AS DATE) AS run_day, region_code, video_id FROM chart_rows WHERE video_id IS NOT NULL
), n AS (SELECT run_day, region_code, count(*) AS n FROM s GROUP BY ALL),
p AS (
  SELECT a.run_day, a.region_code AS region_a, b.region_code AS region_b, count(*) AS shared
  FROM s a JOIN s b ON a.run_day = b.run_day AND a.video_id = b.video_id AND a.region_code < b.region_code
  GROUP BY ALL
)
SELECT p.run_day, p.region_a, p.region_b, p.shared, na.n + nb.n - p.shared AS union_size,
       p.shared / (na.n + nb.n - p.shared) AS jaccard
FROM p JOIN n na ON na.run_day = p.run_day AND na.region_code = p.region_a
JOIN n nb ON nb.run_day = p.run_day AND nb.region_code = p.region_b
"""


def weekly_summary(chart_rows: DataFrame) -> DataFrame:
    rows = distinct_chart_rows(chart_rows).withColumn("_day", run_day("run_label"))
    return rows.groupBy(
        "region_code",
        iso_week_year("_day").alias("iso_year"),
        F.weekofyear("_day").alias("iso_week"),
    ).agg(
        F.countDistinct("run_label").alias("runs"),
        F.countDistinct("video_id").alias("videos"),
        F.countDistinct("channel_id").alias("channels"),
        F.count(F.lit(1)).alias("slots"),
    )


def weekly_region_summary(spark: SparkSession, root: str) -> DataFrame:
    """Weekly activity per region by ISO week-year and week."""
    use_utc(spark)
    return weekly_summary(tables.chart_rows(spark, root))


WEEKLY_REGION_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM chart_rows),
e AS (SELECT *, CAST(left(run_label, 10) AS DATE) AS day FROM d)
SELECT region_code, CAST(isoyear(day) AS INTEGER) AS iso_year, CAST(weekofyear(day) AS INTEGER) AS iso_week,
       count(DISTINCT run_label) AS runs, count(DISTINCT video_id) AS videos,
       count(DISTINCT channel_id) AS channels, count(*) AS slots
FROM e GROUP BY ALL
"""


def daily_top_channels(chart_rows: DataFrame, k: int = 10) -> DataFrame:
    rows = chart_rows.where(F.col("channel_id").isNotNull())
    latest = distinct_chart_rows(keep_latest_run(with_run_day(rows), "run_day")).withColumn("run_day", run_day("run_label"))
    per = latest.groupBy("run_day", "channel_id").agg(
        F.count(F.lit(1)).alias("slots"), F.countDistinct("region_code").alias("regions")
    )
    w = Window.partitionBy("run_day").orderBy(F.col("slots").desc(), F.col("channel_id"))
    return (
        per.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("run_day", F.col("position").cast("int"), "channel_id", "slots", "regions")
    )


def top_channels_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ten channels holding the most chart slots across all regions each day."""
    use_utc(spark)
    return daily_top_channels(tables.chart_rows(spark, root))


TOP_CHANNELS_DAILY_SQL = """
WITH d AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM chart_rows WHERE channel_id IS NOT NULL),
e AS (SELECT *, CAST(left(run_label, 10) AS DATE) AS run_day FROM d),
k AS (SELECT * FROM (SELECT *, max(run_label) OVER (PARTITION BY region_code, run_day) AS mr FROM e) x WHERE run_label = mr),
g AS (SELECT run_day, channel_id, count(*) AS slots, count(DISTINCT region_code) AS regions FROM k GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY run_day ORDER BY slots DESC, channel_id) AS position FROM g)
SELECT run_day, CAST(position AS INTEGER) AS position, channel_id, slots, regions FROM r WHERE position <= 10
"""


BANDS = [("top10", 1, 10), ("mid", 11, 30), ("tail", 31, 50)]


def _band(rank: F.Column) -> F.Column:
    out = None
    for name, lo, hi in BANDS:
        cond = rank.between(lo, hi)
        out = F.when(cond, name) if out is None else out.when(cond, name)
    return out


def band_transitions(chart_rows: DataFrame) -> DataFrame:
    per_run = run_video_ranks(chart_rows)
    runs = region_runs(per_run).where(F.col("next_run").isNotNull())
    later = per_run.select(
        "region_code", F.col("run_label").alias("next_run"), "video_id", F.col("rank").alias("_next_rank")
    )
    moves = (
        per_run.join(runs.select("region_code", "run_label", "next_run"), ["region_code", "run_label"])
        .join(later, ["region_code", "next_run", "video_id"], "left")
        .select(
            _band(F.col("rank")).alias("from_band"),
            F.coalesce(_band(F.col("_next_rank")), F.lit("out")).alias("to_band"),
        )
        .groupBy("from_band", "to_band")
        .agg(F.count(F.lit(1)).alias("moves"))
    )
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_band")))


def rank_band_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Transition shares between rank bands from one run of a region to the next."""
    use_utc(spark)
    return band_transitions(tables.chart_rows(spark, root))


RANK_BAND_TRANSITIONS_SQL = """
WITH r AS (
  SELECT region_code, run_label, video_id, min(try_cast(rank AS INTEGER)) AS rank
  FROM chart_rows WHERE video_id IS NOT NULL GROUP BY ALL
), runs AS (
  SELECT region_code, run_label, lead(run_label) OVER (PARTITION BY region_code ORDER BY run_label) AS next_run
  FROM (SELECT DISTINCT region_code, run_label FROM r) x
), m AS (
  SELECT CASE WHEN r.rank BETWEEN 1 AND 10 THEN 'top10' WHEN r.rank BETWEEN 11 AND 30 THEN 'mid' WHEN r.rank BETWEEN 31 AND 50 THEN 'tail' END AS from_band,
         CASE WHEN n.rank BETWEEN 1 AND 10 THEN 'top10' WHEN n.rank BETWEEN 11 AND 30 THEN 'mid' WHEN n.rank BETWEEN 31 AND 50 THEN 'tail' ELSE 'out' END AS to_band
  FROM r JOIN runs USING (region_code, run_label)
  LEFT JOIN r n ON n.region_code = r.region_code AND n.run_label = runs.next_run AND n.video_id = r.video_id
  WHERE runs.next_run IS NOT NULL
), g AS (SELECT from_band, to_band, count(*) AS moves FROM m GROUP BY ALL)
SELECT from_band, to_band, moves, moves / sum(moves) OVER (PARTITION BY from_band) AS share FROM g
"""


def trend_lag(chart_rows: DataFrame) -> DataFrame:
    """Hours from a video's first regional entry to its entry in each later region.

    Entries are each (region, video)'s first run; per video the first entry
    is the least (run, region).  A window per video orders its entries, so a
    video is held with one row per region, never one row per chart row.
    """
    entries = run_video_ranks(chart_rows).groupBy("video_id", "region_code").agg(
        F.min("run_label").alias("entry_run")
    )
    w = Window.partitionBy("video_id")
    first = F.min(F.struct("entry_run", "region_code")).over(w)
    out = entries.withColumn("_first", first).where(
        F.col("region_code") != F.col("_first.region_code")
    )
    hours = (F.unix_micros(run_time("entry_run")) - F.unix_micros(run_time(F.col("_first.entry_run")))) / F.lit(3600e6)
    return out.select(
        "video_id",
        F.col("_first.region_code").alias("first_region"),
        F.col("_first.entry_run").alias("first_run"),
        "region_code",
        "entry_run",
        hours.alias("hours_after_first"),
    )


def region_trend_lag(spark: SparkSession, root: str) -> DataFrame:
    """For videos charting in several regions, hours between the first region's
    entry and each later region's entry."""
    use_utc(spark)
    return trend_lag(tables.chart_rows(spark, root))


REGION_TREND_LAG_SQL = """
WITH e AS (
  SELECT video_id, region_code, min(run_label) AS entry_run FROM chart_rows WHERE video_id IS NOT NULL GROUP BY ALL
), f AS (
  SELECT video_id, arg_min(region_code, (entry_run, region_code)) AS first_region, min(entry_run) AS first_run
  FROM e GROUP BY video_id
)
SELECT e.video_id, f.first_region, f.first_run, e.region_code, e.entry_run,
       (epoch_us(strptime(e.entry_run, '%Y-%m-%d_%H-%M-%S')) - epoch_us(strptime(f.first_run, '%Y-%m-%d_%H-%M-%S'))) / 3600e6 AS hours_after_first
FROM e JOIN f USING (video_id) WHERE e.region_code <> f.first_region
"""


# ---------------------------------------------------------------- worldwide

WORLDWIDE_POSITIONS = 50


def worldwide_chart(chart_rows: DataFrame, positions: int = WORLDWIDE_POSITIONS) -> DataFrame:
    """The day's top videos of all regional charts together.

    Each region's last chart of the day gives a video 51 points less its best
    rank; points add up over regions.
    """
    ranked = keep_latest_run(
        chart_rows.select(run_day("run_label").alias("chart_date"), "run_label", "region_code", "video_id", _rank().alias("rank")),
        "chart_date",
    )
    best = ranked.where(F.col("video_id") != "").groupBy("chart_date", "region_code", "video_id").agg(F.min("rank").alias("rank"))
    points = best.groupBy("chart_date", "video_id").agg(
        F.sum(51 - F.col("rank")).alias("points"), F.count(F.lit(1)).alias("n_regions"), F.min("rank").alias("best_rank")
    )
    order = Window.partitionBy("chart_date").orderBy(F.desc("points"), F.desc("n_regions"), "video_id")
    return points.withColumn("position", F.row_number().over(order)).where(F.col("position") <= positions).select(
        "chart_date", "position", "video_id", "points", "n_regions", "best_rank"
    )


def worldwide_chart_daily(spark: SparkSession, root: str) -> DataFrame:
    """The worldwide top fifty videos of each day."""
    use_utc(spark)
    return worldwide_chart(tables.chart_rows(spark, root))


WORLDWIDE_CHART_DAILY_SQL = """
WITH r AS (SELECT *, CAST(left(run_label, 10) AS DATE) AS chart_date FROM chart_rows),
l AS (SELECT * FROM r QUALIFY run_label = max(run_label) OVER (PARTITION BY chart_date, region_code)),
b AS (
  SELECT chart_date, region_code, video_id, min(CAST(rank AS INTEGER)) AS rank
  FROM l WHERE video_id <> '' GROUP BY ALL
), p AS (
  SELECT chart_date, video_id, CAST(sum(51 - rank) AS BIGINT) AS points, count(*) AS n_regions, min(rank) AS best_rank
  FROM b GROUP BY ALL
), o AS (SELECT *, row_number() OVER (PARTITION BY chart_date ORDER BY points DESC, n_regions DESC, video_id) AS position FROM p)
SELECT chart_date, CAST(position AS INTEGER) AS position, video_id, points, n_regions, best_rank FROM o WHERE position <= 50
"""

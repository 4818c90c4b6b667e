"""Forecast of a video's views in the week after it first charts.

Views grow fast after publication and level off: at age ``a`` a video has the
share ``1 - exp(-a / scale)`` of the views it will ever get.  What to expect
therefore depends on its age when it enters a chart.  The model, a time scale and
a typical age for videos of unknown age, is stored, and later runs can load it
instead of learning again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar import tables
from trendstar.functions.time import parse_instant, run_time
from trendstar.session import new_run_dir, use_utc

DAYS_AHEAD = 7
LEARN_BEFORE = "2024-11-01"
#: Time scales to choose from, in hours.
SCALES = [round(6 * 1.1**k, 2) for k in range(50)]
#: Younger videos count as this old, in hours.
LEAST_AGE = 0.5
MODEL = "scale double, typical_age double"


def sightings(chart_rows: DataFrame) -> DataFrame:
    """(video_id, run_label, seen_at, views, age): each video once per run, its age in hours."""
    hours = (F.unix_timestamp("seen_at") - F.unix_timestamp("_published")) / 3600
    return (
        chart_rows.where(F.col("video_id") != "")
        .select("video_id", "run_label", F.col("view_count").try_cast("bigint").alias("_views"), parse_instant("publish_date").alias("_at"))
        .where(F.col("_views").isNotNull())
        .groupBy("video_id", "run_label")
        .agg(F.max("_views").alias("views"), F.min("_at").alias("_published"))
        .withColumn("seen_at", run_time("run_label"))
        .select("video_id", "run_label", "seen_at", "views", F.when(hours.isNotNull(), F.greatest(hours, F.lit(LEAST_AGE))).alias("age"))
    )


def entries(seen: DataFrame) -> DataFrame:
    """Each video's first sighting in any region."""
    first = F.min(F.struct("run_label", "seen_at", "views", "age"))
    return seen.groupBy("video_id").agg(first.alias("_e")).select(
        "video_id", F.col("_e.run_label").alias("first_run"), F.col("_e.seen_at").alias("entered_at"),
        F.col("_e.views").alias("entry_views"), F.col("_e.age").alias("age"),
    )


def log_growth(age: Column, hours: Column, scale: Column) -> Column:
    """Logarithm of how many times more views a video has ``hours`` after ``age``."""
    reached = lambda at: 1 - F.exp(-at / scale)
    return F.log(reached(age + hours) / reached(age))


def learn_growth(seen: DataFrame) -> DataFrame:
    """One row: the time scale with the least mean error over all later sightings, and the median entry age of the videos seen.

    Without such sightings the scale is null.
    """
    entered = entries(seen)
    hours = (F.unix_timestamp("seen_at") - F.unix_timestamp("entered_at")) / 3600
    pairs = seen.drop("age").join(entered.where(F.col("age").isNotNull() & (F.col("entry_views") > 0)), "video_id").select(
        "age", hours.alias("hours"), F.log(F.col("views") / F.col("entry_views")).alias("growth")
    ).where((F.col("hours") > 0) & (F.col("hours") < 24 * (DAYS_AHEAD + 0.5)) & F.col("growth").isNotNull())
    errors = [F.avg(F.abs(F.col("growth") - log_growth(F.col("age"), F.col("hours"), F.lit(x)))) for x in SCALES]
    tried = F.array(*[F.struct(e.alias("error"), F.lit(x).alias("scale")) for e, x in zip(errors, SCALES)])
    best = F.array_min(F.filter("tried", lambda t: t["error"].isNotNull()))["scale"]
    return pairs.agg(tried.alias("tried"), F.percentile_approx("age", 0.5).alias("typical_age")).select(best.alias("scale"), "typical_age")


def forecast(entered: DataFrame, model: DataFrame) -> DataFrame:
    """Expected views of each entry for each day ahead; a model without a scale expects no growth."""
    known = model.first()
    scale, typical = (F.lit(x).cast("double") for x in ((known.scale, known.typical_age) if known else (None, None)))
    days = entered.withColumn("day_ahead", F.explode(F.sequence(F.lit(1), F.lit(DAYS_AHEAD))))
    growth = log_growth(F.coalesce("age", typical), 24 * F.col("day_ahead"), scale)
    return days.select(
        "video_id", "day_ahead", "first_run", "entry_views",
        (F.col("entry_views") * F.exp(F.coalesce(growth, F.lit(0.0)))).alias("predicted_views"),
    )


def forecast_video_views(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Views expected on each of the seven days after a video first charts, for videos new since ``LEARN_BEFORE``.

    ``model_path`` names a stored model to use; otherwise one is learned from
    the sightings before that day and stored in a new folder.
    """
    use_utc(spark)
    seen = sightings(tables.chart_rows(spark, root))
    if model_path is None:
        model_path = new_run_dir(spark, "view_growth_model")
        learn_growth(seen.where(F.col("run_label") < LEARN_BEFORE)).coalesce(1).write.parquet(model_path)
    new = entries(seen).where(F.col("first_run") >= LEARN_BEFORE)
    return forecast(new, spark.read.schema(MODEL).parquet(model_path))

"""Learned and rule-based views of traffic: robot flags, a conversion model and a forecast.

* :func:`robot_session_detection` scores each session on volume, page mix and timing with
  thresholds derived from the traffic itself (a high quantile of pages per session), so
  reports can exclude automated sessions.  All statistics are map-side combined aggregates.
* :func:`session_conversion_model` learns with a distributed logistic regression (Spark ML)
  how likely each session was to order; :func:`conversion_quality` compares that with what
  the sessions did.
* :func:`session_volume_forecast` forecasts daily sessions per channel with a seasonal
  model: the mean of the same weekday over recent weeks, scaled by the recent trend, and
  back-tests it on the last weeks of history.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.functions.classify import channel
from pathlight.operators.orders import session_orders
from pathlight.plans.workspace import new_run_dir
from pathlight.sources.tables import read_web_tables

SESSION_ID = "website_session_id"
PV_ID = "website_pageview_id"
URL = "pageview_url"

# Pages that only automated clients request.
ROBOT_PAGES = ("/robots.txt", "/sitemap.xml")


# --- robot sessions ------------------------------------------------------------------------

def robot_session_detection(sessions: DataFrame, pageviews: DataFrame,
                            volume_quantile: float = 0.9999, max_hours: float = 24.0,
                            min_volume: int = 50) -> DataFrame:
    """Per session with pageviews: its volume, span and page mix, and which rules flag it.

    * ``volume``: more distinct pageviews than the ``volume_quantile`` of all sessions and
      than ``min_volume``;
    * ``duration``: first to last timed pageview spans more than ``max_hours``;
    * ``robot_pages``: it requested a page only robots request.

    ``is_robot`` is true when any rule fires.  Sessions missing from ``sessions`` are
    included too (with NULL device), since robots often bypass session tracking.
    """
    per = (pageviews.select(PV_ID, SESSION_ID, URL, "created_at").distinct()
           .groupBy(SESSION_ID)
           .agg(F.count(F.lit(1)).alias("pageviews"),
                F.count_distinct(URL).alias("distinct_urls"),
                F.count_if(F.col(URL).isin(*ROBOT_PAGES)).alias("robot_page_views"),
                F.min("created_at").alias("first_seen"),
                F.max("created_at").alias("last_seen")))
    cut = per.agg(F.percentile_approx("pageviews", volume_quantile, 10000).alias("cut"))
    hours = (F.unix_timestamp("last_seen") - F.unix_timestamp("first_seen")) / 3600.0
    # ``cut`` is one row; a constant key attaches it to every session.
    scored = (per.withColumn("_one", F.lit(0))
              .join(F.broadcast(cut.withColumn("_one", F.lit(0))), "_one").drop("_one")
              .withColumn("span_hours", F.round(hours, 3)))
    rules = {
        "volume": (F.col("pageviews") > F.col("cut")) & (F.col("pageviews") > min_volume),
        "duration": F.coalesce(hours > max_hours, F.lit(False)),
        "robot_pages": F.col("robot_page_views") > 0,
    }
    flags = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in rules.items()]))
    out = scored.select(SESSION_ID, "pageviews", "distinct_urls", "robot_page_views",
                        "span_hours", flags.alias("reasons"))
    return (out.withColumn("is_robot", F.size("reasons") > 0)
            .join(sessions.select(SESSION_ID, "device_type"), SESSION_ID, "left"))


def run_robot_session_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return robot_session_detection(t.sessions, t.pageviews)


# --- conversion model ----------------------------------------------------------------------

def _level(c: str) -> F.Column:
    col = F.col(c)
    return F.when(col.isNull(), F.lit("(none)")).when(col == "", F.lit("(empty)")).otherwise(col)


def session_features(sessions: DataFrame, pageviews: DataFrame,
                     orders: DataFrame) -> DataFrame:
    """One row per session with its categorical features, time of day, landing page, the
    url of its second pageview and the label ``converted`` (placed an order).

    The first two pages are found by lowest ids with ``min``/``min_by`` -- aggregates
    combined map-side, so long sessions never land whole in one task.  NULL and empty
    values become the labels ``(none)`` and ``(empty)``.
    """
    pv = pageviews.select(PV_ID, SESSION_ID, URL).distinct()
    first = pv.groupBy(SESSION_ID).agg(F.min(PV_ID).alias("first_id"),
                                       F.min_by(URL, F.col(PV_ID)).alias("landing_page"))
    second = (pv.join(first.select(SESSION_ID, "first_id"), SESSION_ID)
              .where(F.col(PV_ID) > F.col("first_id"))
              .groupBy(SESSION_ID).agg(F.min_by(URL, F.col(PV_ID)).alias("second_page")))
    bought = session_orders(orders).select(SESSION_ID, "orders")
    ts = F.col("created_at")
    base = sessions.select(
        SESSION_ID, "created_at",
        _level("utm_source").alias("source"),
        _level("utm_campaign").alias("campaign"),
        _level("device_type").alias("device"),
        channel().alias("channel"),
        F.hour(ts).cast("string").alias("hour"),
        F.weekday(ts).cast("string").alias("weekday"))
    joined = (base.join(first.select(SESSION_ID, "landing_page"), SESSION_ID, "left")
              .join(second, SESSION_ID, "left").join(bought, SESSION_ID, "left"))
    return joined.select(
        "*",
        _level("landing_page").alias("landing"),
        _level("second_page").alias("second"),
        (F.coalesce("orders", F.lit(0)) > 0).cast("double").alias("converted"),
    ).drop("landing_page", "second_page", "orders")


FEATURES = ("source", "campaign", "device", "channel", "weekday", "hour", "landing", "second")


def fit_conversion_model(features: DataFrame, columns: int = 1 << 16) -> PipelineModel:
    """Logistic regression of ``converted`` on the :data:`FEATURES` of given sessions, of which
    there must be one at least.

    Values are hashed into ``columns`` numbered columns, so neither a list of all urls nor of all
    campaigns is ever gathered, and the model knows what to do with a value it has never seen.
    """
    hasher = FeatureHasher(inputCols=list(FEATURES), outputCol="features", numFeatures=columns)
    regression = LogisticRegression(labelCol="converted", maxIter=50, regParam=0.001)
    return Pipeline(stages=[hasher, regression]).fit(features)


def session_conversion_model(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame,
                             run_dir: str, test_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """``(website_session_id, held_out, converted, probability)``: how likely each session was to
    place an order, and whether it did.

    The model learns from all sessions but those ``held_out``, a ``test_fraction`` chosen by a hash
    of the session id, the same in every run.  Features and model are stored in ``run_dir``, a fresh
    folder, as ``features`` and ``model``; ``PipelineModel.load`` reads the model back to score
    the :func:`session_features` of later sessions.
    """
    chosen = F.pmod(F.xxhash64(SESSION_ID, F.lit(seed)), F.lit(1000)) < int(test_fraction * 1000)
    path = f"{run_dir}/features"
    session_features(sessions, pageviews, orders).withColumn("held_out", chosen).write.parquet(path)
    features = sessions.sparkSession.read.parquet(path)
    model = fit_conversion_model(features.where(~F.col("held_out")))
    model.save(f"{run_dir}/model")
    return model.transform(features).select(
        SESSION_ID, "held_out", F.col("converted").cast("boolean").alias("converted"),
        vector_to_array("probability")[1].alias("probability"))


def conversion_quality(scored: DataFrame) -> DataFrame:
    """How well probabilities fit, for the sessions learned from and those held out: mean
    probability beside the share that ordered, log loss, and the area under the ROC curve (the
    chance that a session with an order has the higher probability)."""
    ordered = F.col("converted").cast("double")
    p = F.least(F.greatest("probability", F.lit(1e-15)), F.lit(1 - 1e-15))
    evaluator = BinaryClassificationEvaluator(labelCol="ordered", rawPredictionCol="probability")
    labelled = scored.withColumn("ordered", ordered)
    held_out, learned = (evaluator.evaluate(labelled.where(F.col("held_out") == part)) for part in (True, False))
    return scored.groupBy("held_out").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(ordered).alias("conversion_rate"),
        F.avg("probability").alias("mean_probability"),
        F.avg(-F.log(F.when(F.col("converted"), p).otherwise(1 - p))).alias("log_loss"),
    ).withColumn("auc", F.when(F.col("held_out"), held_out).otherwise(learned))


def run_session_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return session_conversion_model(t.sessions, t.pageviews, t.orders, new_run_dir(spark, "conversion-model"))


# --- volume forecast -----------------------------------------------------------------------

def daily_channel_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions per channel and calendar day, with zero for days a channel had none (days
    between the channel's first day and the last day of all traffic)."""
    daily = (sessions.groupBy(channel().alias("channel"), F.to_date("created_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("sessions")))
    last = daily.agg(F.max("day").alias("last_day"))
    spans = (daily.groupBy("channel").agg(F.min("day").alias("first_day"))
             .withColumn("_one", F.lit(0))
             .join(F.broadcast(last.withColumn("_one", F.lit(0))), "_one").drop("_one"))
    days = spans.select("channel", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return (days.join(daily, ["channel", "day"], "left")
            .select("channel", "day", F.coalesce("sessions", F.lit(0)).alias("sessions")))


def seasonal_forecast(history: DataFrame, horizon: int, weeks: int) -> DataFrame:
    """Forecast ``horizon`` days after each channel's last day: mean of the last ``weeks``
    same weekdays, times the ratio of the last four weeks to the four weeks before them."""
    last = history.groupBy("channel").agg(F.max("day").alias("last_day"))
    h = history.join(last, "channel").withColumn("age", F.datediff("last_day", "day"))
    recent = h.where(F.col("age") < weeks * 7)
    by_weekday = recent.groupBy("channel", F.weekday("day").alias("weekday")).agg(
        F.avg("sessions").alias("level"), F.stddev("sessions").alias("spread"))
    trend = h.groupBy("channel").agg(
        F.sum(F.when(F.col("age") < 28, F.col("sessions"))).alias("now"),
        F.sum(F.when((F.col("age") >= 28) & (F.col("age") < 56), F.col("sessions")))
        .alias("before"))
    growth = trend.select("channel", F.coalesce(
        F.try_divide(F.col("now").cast("double"), F.nullif("before", F.lit(0))),
        F.lit(1.0)).alias("growth"))
    future = last.select("channel", F.explode(
        F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon))).alias("day"),
        "last_day")
    out = (future.withColumn("weekday", F.weekday("day"))
           .join(by_weekday, ["channel", "weekday"], "left").join(growth, "channel", "left"))
    steps = F.datediff("day", "last_day") / F.lit(28.0)
    level = F.coalesce("level", F.lit(0.0)) * F.pow(F.col("growth"), steps)
    return out.select("channel", "day", "weekday", level.alias("forecast"),
                      F.coalesce("spread", F.lit(0.0)).alias("spread"))


def session_volume_forecast(sessions: DataFrame, horizon: int = 28,
                            weeks: int = 8) -> DataFrame:
    """Daily sessions per channel for the ``horizon`` days after the history ends, with a
    band of one standard deviation of the same weekday, and the model's mean absolute
    percentage error when the last ``horizon`` days of history are forecast from the rest."""
    history = daily_channel_sessions(sessions)
    forecast = seasonal_forecast(history, horizon, weeks)
    cutoff = (history.groupBy("channel").agg(F.max("day").alias("end"))
              .withColumn("cut", F.date_sub("end", horizon)))
    train = history.join(cutoff, "channel").where(F.col("day") <= F.col("cut")).select(
        "channel", "day", "sessions")
    back = seasonal_forecast(train, horizon, weeks).join(history, ["channel", "day"])
    error = back.groupBy("channel").agg(F.avg(
        F.abs(F.col("forecast") - F.col("sessions"))
        / F.greatest(F.col("sessions"), F.lit(1))).alias("backtest_mape"))
    return forecast.join(error, "channel", "left").select(
        "channel", F.col("day").alias("forecast_date"), "weekday",
        F.round("forecast", 1).alias("sessions_forecast"),
        F.round(F.greatest(F.col("forecast") - F.col("spread"), F.lit(0.0)), 1).alias("low"),
        F.round(F.col("forecast") + F.col("spread"), 1).alias("high"),
        F.round("backtest_mape", 4).alias("backtest_mape"))


def run_session_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_volume_forecast(read_web_tables(spark, data_dir).sessions)

"""Predict whether an analyst action is an upgrade or a downgrade from recent price behaviour.

Features are computed per silver trading day with windows partitioned by
symbol (trailing 5- and 20-day returns, 5-day over 20-day mean volume) and
attached to each upgrade or downgrade with the as-of join (last trading day
on or before the action).  A logistic regression from Spark ML is fitted on
actions before a cut-off date and scored on the actions after it, so the
reported accuracy is out of time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerforge.functions.numeric import safe_ratio
from tickerforge.operators.asof import asof_join
from tickerforge.plans.silver import silver_of, silver_prices

FEATURES = ["ret_5d", "ret_20d", "volume_ratio"]
HOLDOUT_FROM = dt.date(2024, 7, 1)


def price_features(prices: DataFrame) -> DataFrame:
    """Per symbol and silver day: trailing returns and a volume surge ratio."""
    w = Window.partitionBy("symbol").orderBy("date")
    close = F.col("close_price")
    vol5 = F.avg("volume").over(w.rowsBetween(-4, 0))
    vol20 = F.avg("volume").over(w.rowsBetween(-19, 0))
    return prices.select(
        "symbol", F.col("date").alias("feature_date"),
        (safe_ratio(close, F.lag(close, 5).over(w)) - 1).alias("ret_5d"),
        (safe_ratio(close, F.lag(close, 20).over(w)) - 1).alias("ret_20d"),
        safe_ratio(vol5, vol20).alias("volume_ratio"))


def labelled_actions(ratings: DataFrame, prices: DataFrame) -> DataFrame:
    """Upgrades and downgrades with label (1 = up) and the features of their last trading day."""
    actions = ratings.where(F.col("action").isin("up", "down")).select(
        "symbol", "firm", "date", "action", (F.col("action") == "up").cast("double").alias("label"))
    j = asof_join(actions, price_features(prices), ["symbol"], "date", "feature_date",
                  ["feature_date", *FEATURES])
    return j.fillna(0.0, subset=FEATURES)


def fit_and_score(data: DataFrame, holdout_from: dt.date = HOLDOUT_FROM) -> DataFrame:
    """Fit on actions before ``holdout_from``; score every action; returns predictions with the split."""
    split = F.when(F.col("date") < F.lit(holdout_from), F.lit("train")).otherwise(F.lit("test"))
    data = data.withColumn("split", split)
    train = data.where(F.col("split") == "train")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(data)
    return scored.select("symbol", "firm", "date", "action", "label", *FEATURES, "split",
                         vector_to_array("probability")[1].alias("p_up"),
                         F.col("prediction").alias("predicted"))


def rating_direction_model(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-time predictions of upgrade versus downgrade for every analyst action."""
    data = labelled_actions(silver_of(spark, base, "upgrades_downgrades"), silver_prices(spark, base))
    return fit_and_score(data)

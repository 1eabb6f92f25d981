"""Upgrade propensity: how likely a free listener is to move to the paid level, from listening behaviour.

Population: listeners with at least one event at the free level.  Label: the listener later has an event
at the paid level after a free one, or submits an upgrade.  Features: activity from the first free event up
to that upgrade (pages that reveal the upgrade itself are left out), aggregated per listener.  The model is Spark ML
logistic regression on standardised features, trained on a deterministic hash split of listeners and
scored on all of them; the held-out area under the ROC curve measures it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.filters import has_user, is_play
from starmart.session import materialize

# Pages counted as behaviour features (upgrade pages themselves are excluded as they reveal the label).
FEATURE_PAGES = ["Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Roll Advert", "Help", "Error",
                 "Settings", "Downgrade", "About", "Home", "Logout", "Upgrade"]
UPGRADE_PAGE = "Submit Upgrade"
TEST_SHARE = 0.3


def _feature_name(page: str) -> str:
    return "n_" + page.lower().replace(" ", "_")


def features(log_events: DataFrame) -> DataFrame:
    """One row per listener ever at the free level: label and behaviour features while free."""
    events = log_events.where(has_user()).withColumnRenamed("userId", "user_id")
    first_free = events.where("level = 'free'").groupBy("user_id").agg(F.min("ts").alias("free_ts"))
    since = events.join(first_free, "user_id").where("ts >= free_ts")
    upgrades = since.where((F.col("page") == UPGRADE_PAGE) | (F.col("level") == "paid")).groupBy("user_id").agg(
        F.min("ts").alias("upgrade_ts"))
    before = F.col("upgrade_ts").isNull() | (F.col("ts") < F.col("upgrade_ts"))
    per_user = since.join(upgrades, "user_id", "left").groupBy("user_id").agg(
        F.max(F.col("upgrade_ts").isNotNull().cast("double")).alias("label"),
        F.count_if(before & is_play()).alias("n_plays"),
        F.count_distinct(F.when(before, F.col("sessionId"))).alias("n_sessions"),
        F.count_distinct(F.when(before, F.floor(F.col("ts") / 86_400_000))).alias("n_days"),
        F.coalesce(F.sum(F.when(before & is_play(), F.col("length"))), F.lit(0.0)).alias("seconds_played"),
        F.count_if(before).alias("n_events"),
        *[F.count_if(before & (F.col("page") == p)).alias(_feature_name(p)) for p in FEATURE_PAGES])
    ratios = {
        "plays_per_session": F.col("n_plays") / F.greatest(F.col("n_sessions"), F.lit(1)),
        "plays_per_day": F.col("n_plays") / F.greatest(F.col("n_days"), F.lit(1)),
        "advert_share": F.col("n_roll_advert") / F.greatest(F.col("n_events"), F.lit(1)),
        "thumbs_balance": (F.col("n_thumbs_up") - F.col("n_thumbs_down")) / F.greatest(F.col("n_plays"), F.lit(1)),
    }
    return per_user.withColumns(ratios)


def feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("user_id", "label", "split")]


def with_split(df: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """A deterministic train/test split by a hash of the listener id."""
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(1000)) / 1000.0
    return df.withColumn("split", F.when(bucket < test_share, F.lit("test")).otherwise(F.lit("train")))


def train(data: DataFrame) -> PipelineModel:
    cols = feature_columns(data)
    stages = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    return stages.fit(data.where(F.col("split") == "train"))


def upgrade_scores(log_events: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """Score every free listener: (user_id, split, label, score); also returns the fitted model."""
    data = materialize(with_split(features(log_events)), "upgrade-features")
    model = train(data)
    scored = model.transform(data).select("user_id", "split", "label",
                                          vector_to_array("probability")[1].alias("score"))
    return scored, model


def held_out_auc(scored: DataFrame) -> float:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(scored.where(F.col("split") == "test"))

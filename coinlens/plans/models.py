"""Learned groupings and predictions over the market tables (Spark ML, distributed).

* coin_clusters: k-means over the four price changes of priced coins. Lloyd iterations
  run as distributed passes until the centres move less than a tolerance.
* direction_model: logistic regression that predicts whether a coin's price is higher
  in the next poll of the whole list, trained on all staged runs but the newest, and scored on the
  newest full-list run.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens.operators.snapshot import run_snapshot
from coinlens.plans.runs import snapshot_of
from coinlens.plans.views import priced
from coinlens.session import new_workspace
from coinlens.sources.tables import read_table

CHANGES = [
    "price_change_percentage_1h_in_currency", "price_change_percentage_24h",
    "price_change_percentage_7d_in_currency", "price_change_percentage_30d_in_currency",
]


def _imputed_features(cols: list[str]):
    filled = [f"_f_{c}" for c in cols]
    return [
        Imputer(inputCols=cols, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
    ], filled


def _fit_until_stable(stages: list, estimator, rows: DataFrame):
    """Fit a pipeline that ends with ``estimator``, with twice the iterations each time the
    allowed ones did not suffice."""
    allowed = 100
    while True:
        model = Pipeline(stages=[*stages, estimator.copy().setMaxIter(allowed)]).fit(rows)
        summary = model.stages[-1].summary
        taken = summary.numIter if isinstance(estimator, KMeans) else summary.totalIterations
        if taken < allowed:
            return model
        allowed *= 2


def coin_clusters_view(market: DataFrame, k: int = 5, seed: int = 42,
                       tol: float = 1e-6) -> DataFrame:
    """Cluster id per priced coin; a missing change is imputed with its median.

    Changes are standardised so that no horizon dominates the distance.
    """
    coins = priced(market).select("id", "symbol", "name", *[F.col(c).cast("double")
                                                             for c in CHANGES])
    stages, filled = _imputed_features(CHANGES)
    kmeans = KMeans(k=k, seed=seed, tol=tol, featuresCol="features",
                    predictionCol="cluster")
    model = _fit_until_stable(stages, kmeans, coins)
    out = model.transform(coins)
    return out.select("id", "symbol", "name", F.col("cluster").cast("bigint"),
                      F.col("price_change_percentage_1h_in_currency").alias("change_1h"),
                      F.col("price_change_percentage_24h").alias("change_24h"),
                      F.col("price_change_percentage_7d_in_currency").alias("change_7d"),
                      F.col("price_change_percentage_30d_in_currency").alias("change_30d"))


def coin_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return coin_clusters_view(read_table(spark, data_dir, "market_current"))


FEATURES = [
    *CHANGES, "log_market_cap", "volume_to_cap", "market_cap_rank",
]


def _next_full_runs(snap: DataFrame) -> DataFrame:
    """(load_id, next_load_id): the next poll of the whole list after each run.

    There is one row per run, so a single ordered window over them stays small.
    """
    runs = snap.groupBy("load_id").agg(F.max("extracted_at").alias("_t"),
                                       (F.max("page") >= 1).alias("_full"))
    later = Window.orderBy("_t", "load_id").rowsBetween(1, Window.unboundedFollowing)
    following = F.first(F.when(F.col("_full"), F.col("load_id")), ignorenulls=True).over(later)
    return runs.select("load_id", following.alias("next_load_id"))


def direction_examples(batches: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    """Priced snapshot rows with features and the label ``up``: whether the coin's price is
    higher in the next poll of the whole list, NULL where that one has no price for it."""
    snap = priced(run_snapshot(batches) if snapshot is None else snapshot).where(
        F.col("current_price") > 0)
    after = snap.select("id", F.col("load_id").alias("next_load_id"),
                        F.col("current_price").alias("next_price"))
    seq = (snap.join(_next_full_runs(snap), "load_id")
           .join(after, ["id", "next_load_id"], "left"))
    return seq.select(
        "id", "load_id", "extracted_at", "page", *CHANGES,
        F.log10(F.when(F.col("market_cap") > 0, F.col("market_cap"))).alias("log_market_cap"),
        F.try_divide(F.col("total_volume"), F.nullif(F.col("market_cap"), F.lit(0.0)))
        .alias("volume_to_cap"),
        F.col("market_cap_rank").cast("double").alias("market_cap_rank"),
        (F.col("next_price") > F.col("current_price")).cast("double").alias("up"))


def direction_model_view(batches: DataFrame, workspace: str | None = None,
                         snapshot: DataFrame | None = None) -> DataFrame:
    """Probability that each coin of the newest full-list run trades higher next run.

    Trains on every earlier run's labelled rows (time-ordered split: the scored run is
    never seen in training) and adds the accuracy on the newest labelled run held out.
    The examples feed several fits and selections, so they are written once to
    ``workspace`` (a shared folder) and read back, which also cuts their lineage.
    """
    ex = direction_examples(batches, snapshot)
    if workspace is not None:
        ex.write.mode("overwrite").parquet(f"{workspace}/examples")
        ex = batches.sparkSession.read.parquet(f"{workspace}/examples")
    full_runs = ex.where(F.col("page") >= 1).groupBy("load_id").agg(
        F.max("extracted_at").alias("_t"))
    newest = full_runs.orderBy(F.col("_t").desc(), F.col("load_id").desc()).limit(1)
    scored = ex.join(F.broadcast(newest.select("load_id")), "load_id", "left_semi")
    labelled = ex.where(F.col("up").isNotNull())
    last_labelled = (labelled.groupBy("load_id").agg(F.max("extracted_at").alias("_t"))
                     .orderBy(F.col("_t").desc(), F.col("load_id").desc()).limit(1))
    held_out = labelled.join(F.broadcast(last_labelled.select("load_id")), "load_id",
                             "left_semi")
    train = labelled.join(F.broadcast(last_labelled.select("load_id")), "load_id",
                          "left_anti")
    stages, _ = _imputed_features(FEATURES)
    lr = LogisticRegression(featuresCol="features", labelCol="up", regParam=0.01)
    model = _fit_until_stable(stages, lr, train)
    hold = model.transform(held_out).agg(
        F.avg((F.col("prediction") == F.col("up")).cast("double")).alias("holdout_accuracy"))
    out = model.transform(scored).select(
        "id", "load_id", "extracted_at",
        vector_to_array("probability")[1].alias("prob_up"),
        (F.col("prediction") == 1.0).alias("predicted_up"))
    return out.crossJoin(F.broadcast(hold))


def direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return direction_model_view(read_table(spark, data_dir, "market_batches"),
                                new_workspace(spark, "direction_model"),
                                snapshot_of(spark, data_dir))

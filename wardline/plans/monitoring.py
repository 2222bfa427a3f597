"""Drift monitoring of the deployed model's inputs and scores.

Each feature's (or score's) training-month deciles are fitted with the exact
distributed quantile operator; every later month is then binned against those
edges and compared with the training distribution by the population stability
index, PSI = sum over bins of (p - q) ln(p / q), with empty bins smoothed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.models import dataset as D
from wardline.operators import prep as P
from wardline.operators.ordered import count_below, exact_quantiles
from wardline.plans import evaluation as EV
from wardline.session import output_path
from wardline.sources import store

# Smallest share given to an empty bin, so the index stays finite.
EPS = 1e-4
DRIFT_FEATURES = ["pulse", "respirations", "spo2", "temp_f", "wbc", "glucose", "creatinine", "age"]


def _psi(long: DataFrame, group: str, bins: int = 10) -> DataFrame:
    """PSI per (group, month) of ``value`` against the training months, bins from training deciles."""
    train = long.filter(F.col("month") < F.lit(D.TRAIN_END[:10]).cast("date"))
    probs = [k / bins for k in range(1, bins)]
    edges = exact_quantiles(train, [group], "value", probs, "_e").select(group, "_e")
    binned = count_below(long.join(F.broadcast(edges), group), "_e", F.col("value"), bins - 1, "bin",
                         inclusive=True)
    counts = binned.groupBy(group, "month", "bin").agg(F.count(F.lit(1)).alias("n"))
    month_tot = counts.groupBy(group, "month").agg(F.sum("n").alias("m_n"))
    share = counts.join(month_tot, [group, "month"]).select(
        group, "month", "bin", (F.col("n") / F.col("m_n")).alias("p"))
    base = binned.filter(F.col("month") < F.lit(D.TRAIN_END[:10]).cast("date"))
    base_n = base.groupBy(group).agg(F.count(F.lit(1)).alias("b_n"))
    expected = base.groupBy(group, "bin").agg(F.count(F.lit(1)).alias("bn")).join(base_n, group) \
        .select(group, "bin", (F.col("bn") / F.col("b_n")).alias("q"))
    grid = month_tot.select(group, "month").join(
        expected.select(group, "bin").unionByName(share.select(group, "bin")).distinct(), group)
    full = grid.join(share, [group, "month", "bin"], "left").join(expected, [group, "bin"], "left")
    p = F.greatest(F.coalesce("p", F.lit(0.0)), F.lit(EPS))
    q = F.greatest(F.coalesce("q", F.lit(0.0)), F.lit(EPS))
    return full.groupBy(group, "month").agg(F.sum((p - q) * F.log(p / q)).alias("psi")) \
        .join(month_tot, [group, "month"]).withColumnRenamed("m_n", "n_rows")


def feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """Monthly population stability of the model's main inputs against the training months."""
    feats = D.feature_rows(spark, base).withColumn("month", F.trunc(F.to_date("snapshot_hour"), "MM"))
    long = P.long_values(feats, DRIFT_FEATURES, keys=["month"]).filter(F.col("value").isNotNull())
    # The value table feeds the edges, the bins and the baseline; writing it once
    # keeps the feature build from running again for each of them.
    long = store.publish(long, output_path(spark, "drift_values", base))
    return _psi(long, "feature").select("feature", "month", "psi", "n_rows")


def score_drift(spark: SparkSession, base: str) -> DataFrame:
    """Monthly population stability of each model's stored scores against its training months."""
    s = EV.valid_scores(spark, base).select(
        "model_name", F.trunc(F.to_date("snapshot_hour"), "MM").alias("month"),
        F.col("score").alias("value"))
    return _psi(s, "model_name").select("model_name", "month", "psi", "n_rows")

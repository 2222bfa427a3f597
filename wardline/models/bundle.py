"""Model bundles: a fitted MLlib pipeline plus the small state scoring needs.

A bundle holds the pipeline (missing-value fill, vector assembly, classifier)
and a JSON record: model name, creation time, feature list, the training score
mean and spread (for z-scores) and the percentile edges of training scores (for
1-100 ranks). Nothing in it grows with the data. Bundles are saved with
MLlib's own writers and plain JSON text, never pickles, so any Spark can load
them.
"""

from __future__ import annotations

import datetime as _dt
import json
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier,
                                       LogisticRegression, RandomForestClassificationModel,
                                       RandomForestClassifier)
from pyspark.ml.feature import Imputer, SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.models import trees as TR
from wardline.operators.ordered import quantiles_of_counts, value_counts

# Stand-in for a missing input, below every real reading. Trees split it off as
# its own branch, so "not measured" can carry risk of its own.
MISSING = -1.0e9
LABEL = "label"
VALIDATION = "_is_validation"


def input_name(feature: str) -> str:
    return f"_x_{feature}"


def fill_stage(features: list[str], missing: float = MISSING) -> SQLTransformer:
    """Cast every feature to double and fill nulls and NaN with ``missing``."""
    cols = ", ".join(
        f"coalesce(nanvl(cast(`{f}` as double), null), {missing!r}) AS `{input_name(f)}`"
        for f in features)
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def assemble_stage(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=[input_name(f) for f in features], outputCol="features",
                           handleInvalid="keep")


def validation_flag(share: float = 0.15, seed: int = 11):
    """True for a stable, hashed share of encounters, held out for early stopping."""
    h = F.xxhash64(F.col("encounter_id"), F.lit(seed))
    return (F.pmod(h, F.lit(10_000)) < int(share * 10_000))


@dataclass
class Bundle:
    model: PipelineModel
    meta: dict

    @property
    def features(self) -> list[str]:
        return list(self.meta["features"])

    @property
    def name(self) -> str:
        return self.meta["model_name"]

    @property
    def classifier(self):
        return self.model.stages[-1]


def train_gbt(train: DataFrame, features: list[str], max_iter: int = 30, max_depth: int = 4,
              step: float = 0.2, subsample: float = 0.8, feature_share: str = "0.8",
              seed: int = 7) -> PipelineModel:
    """Boosted trees with row and column subsampling and early stopping.

    A hashed share of training encounters is the validation part; boosting
    stops when its loss stops improving.
    """
    data = train.withColumn(VALIDATION, validation_flag())
    gbt = GBTClassifier(labelCol=LABEL, featuresCol="features", maxIter=max_iter,
                        maxDepth=max_depth, stepSize=step, subsamplingRate=subsample,
                        featureSubsetStrategy=feature_share, validationIndicatorCol=VALIDATION,
                        validationTol=0.001, seed=seed, cacheNodeIds=False, checkpointInterval=10)
    return Pipeline(stages=[fill_stage(features), assemble_stage(features), gbt]).fit(data)


def train_forest(train: DataFrame, features: list[str], trees: int = 60, max_depth: int = 8,
                 seed: int = 7) -> PipelineModel:
    rf = RandomForestClassifier(labelCol=LABEL, featuresCol="features", numTrees=trees,
                                maxDepth=max_depth, subsamplingRate=0.8,
                                featureSubsetStrategy="sqrt", seed=seed, cacheNodeIds=True)
    return Pipeline(stages=[fill_stage(features), assemble_stage(features), rf]).fit(train)


def train_logistic(train: DataFrame, features: list[str], reg: float = 0.01,
                   elastic: float = 0.0) -> PipelineModel:
    """Median-imputed, standardised inputs and an L2-regularised logistic model."""
    raw = [f"_r_{f}" for f in features]
    cast = SQLTransformer(statement="SELECT *, " + ", ".join(
        f"nanvl(cast(`{f}` as double), null) AS `{r}`" for f, r in zip(features, raw))
        + " FROM __THIS__")
    imp = Imputer(inputCols=raw, outputCols=[input_name(f) for f in features], strategy="median")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True,
                            withStd=True)
    va = VectorAssembler(inputCols=[input_name(f) for f in features], outputCol="raw_features",
                         handleInvalid="keep")
    lr = LogisticRegression(labelCol=LABEL, featuresCol="features", regParam=reg,
                            elasticNetParam=elastic, maxIter=100)
    return Pipeline(stages=[cast, imp, va, scaler, lr]).fit(train)


def probability(df: DataFrame) -> DataFrame:
    """Replace MLlib's vector outputs by ``probability``, the positive-class probability."""
    out = df.withColumn("probability", vector_to_array("probability")[1])
    return out.drop("rawPrediction", "prediction", "features", "raw_features")


def score(bundle: Bundle, df: DataFrame) -> DataFrame:
    """Validate the inputs, then add ``probability`` to every row of ``df``."""
    missing = [f for f in bundle.features if f not in df.columns]
    if missing:
        raise ValueError(f"input lacks model features: {missing}")
    return probability(bundle.model.transform(df))


def describe(bundle_model: PipelineModel, scored_train: DataFrame, features: list[str],
             model_name: str, created: str | None = None) -> dict:
    """The bundle record: names, features, and training score mean, spread and rank edges."""
    stats = scored_train.agg(F.avg("probability").alias("mean"),
                             F.stddev_pop("probability").alias("std"),
                             F.count(F.lit(1)).alias("n")).first()
    counts = value_counts(scored_train, [], "probability").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        edges = quantiles_of_counts(counts, [], [i / 100 for i in range(1, 100)], name="edges").first()
    finally:
        counts.unpersist()
    return {"model_name": model_name, "features": features,
            "created": created or _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S"),
            "score_mean": stats["mean"], "score_std": stats["std"], "n_train": stats["n"],
            "rank_edges": list(edges["edges"]) if edges is not None else []}


def save(bundle: Bundle, path: str) -> None:
    """Write the pipeline and the JSON record under ``path`` (overwriting)."""
    spark = SparkSession.getActiveSession()
    bundle.model.write().overwrite().save(f"{path}/pipeline")
    record = json.dumps(bundle.meta, sort_keys=True)
    spark.createDataFrame([(record,)], "value string").coalesce(1).write.mode("overwrite") \
        .text(f"{path}/meta")


def load(spark: SparkSession, path: str) -> Bundle:
    model = PipelineModel.load(f"{path}/pipeline")
    record = spark.read.text(f"{path}/meta").first()["value"]
    return Bundle(model, json.loads(record))


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/meta/_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _classifier_dir(spark: SparkSession, path: str) -> str:
    """Folder of the saved pipeline's last stage (the classifier)."""
    stage_dirs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/pipeline/stages")
    fs = stage_dirs.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().toString() for st in fs.listStatus(stage_dirs))[-1]


def leaves(spark: SparkSession, path: str, bundle: Bundle) -> list[list[TR.Leaf]]:
    """The classifier's leaves on the log-odds scale, read from the saved pipeline."""
    clf = bundle.classifier
    nodes = TR.read_nodes(spark, _classifier_dir(spark, path))
    if isinstance(clf, GBTClassificationModel):
        # P = 1 / (1 + exp(-2 * sum(weight * tree))): fold the weight and the 2 into leaves.
        return TR.leaves_from_nodes(nodes, list(clf.treeWeights), scale=2.0)
    if isinstance(clf, RandomForestClassificationModel):
        raise ValueError("contributions are given for boosted models only")
    raise ValueError(f"no tree contributions for {type(clf).__name__}")


def forest(spark: SparkSession, path: str, bundle: Bundle) -> list[TR.TreeArrays]:
    """The boosted classifier as flat node arrays on the log-odds scale."""
    clf = bundle.classifier
    if not isinstance(clf, GBTClassificationModel):
        raise ValueError(f"vectorised scoring is for boosted models, not {type(clf).__name__}")
    return TR.arrays_from_nodes(TR.read_nodes(spark, _classifier_dir(spark, path)),
                                list(clf.treeWeights), scale=2.0)


def importances(bundle: Bundle) -> list[float]:
    clf = bundle.classifier
    if hasattr(clf, "featureImportances"):
        return [float(v) for v in clf.featureImportances.toArray()]
    return [abs(float(v)) for v in clf.coefficients.toArray()]

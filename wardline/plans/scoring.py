"""Jobs that train, score and explain the 24-hour death model on current snapshots.

The boosted-tree bundle is trained once by ``boosted_train`` and saved under
the shared folder; the scoring and explanation jobs load it (training it first
only if no bundle exists yet). Features are built once per job, scored by the
JVM model, and explained by exact tree contributions in the same narrow stage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.models import bundle as B
from wardline.models import dataset as D
from wardline.models import trees as TR
from wardline.operators import metrics as MT
from wardline.plans import sqlparts as S
from wardline.plans.snapshots import display_columns
from wardline.session import compiled_rows, output_path
from wardline.sources import store
from wardline.sources.tables import read_table

KEY = D.KEY
MODEL_NAME = "risk24h_gbt"
TOP_N = 5
# Model features shown to a clinician as the raw input they were cleaned from.
DISPLAY_SOURCE = {"temp_f": "temperature", "weight_lb": "weight", "in_icu": "icu_flag",
                  "avpu_code": "avpu", "iv_device_code": "iv_device_wdl"}


def bundle_path(spark: SparkSession, base: str, kind: str = "gbt") -> str:
    return output_path(spark, f"models/{kind}", base)


def split_metrics(scored: DataFrame, score: str = "probability", by: str = "split") -> DataFrame:
    """(``by``, n_rows, n_positive, auc) of a labelled, scored table.

    The table is scored and read once: its counts per distinct score are kept while the
    few result rows are worked out.
    """
    counts = MT.score_counts(scored, [by], score=score).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = counts.groupBy(by).agg(F.sum(F.col("pos") + F.col("neg")).alias("n_rows"),
                                       F.sum("pos").alias("n_positive"))
        a = MT.auc_of_counts(counts, [by]).select(by, "auc")
        return _small_result(scored.sparkSession, sizes.join(a, by, "left").select(by, "n_rows", "n_positive", "auc"))
    finally:
        counts.unpersist()


def _small_result(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise a result of a few rows so it outlives the cached inputs it came from."""
    return spark.createDataFrame(df.collect(), df.schema)


# Bundle kinds: trainer and the feature list it uses.
KINDS = {"gbt": (B.train_gbt, D.FEATURES), "forest": (B.train_forest, D.FEATURES),
         "logistic": (B.train_logistic, D.FEATURES), "request": (B.train_gbt, D.REQUEST_FEATURES)}


@compiled_rows
def train_bundle(spark: SparkSession, base: str, kind: str = "gbt") -> tuple[B.Bundle, DataFrame]:
    """Fit a bundle on the training months, save it, and return it with per-split metrics."""
    lab = D.labelled_features(spark, base).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bundle, scored = _fit_bundle(spark, base, kind, lab)
        metrics = split_metrics(scored)
        scored.unpersist()
    finally:
        lab.unpersist()
    return bundle, metrics


def _fit_bundle(spark: SparkSession, base: str, kind: str, lab: DataFrame) -> tuple[B.Bundle, DataFrame]:
    """Fit a bundle on the training rows of ``lab`` and save it; also returns the persisted scores of ``lab``."""
    fit, feats = KINDS[kind]
    model = fit(D.for_fit(lab.filter(F.col("split") == "train")), feats)
    scored = B.probability(model.transform(lab)).select(
        *KEY, "split", "label", "probability").persist(StorageLevel.MEMORY_AND_DISK)
    meta = B.describe(model, scored.filter(F.col("split") == "train"), feats,
                      MODEL_NAME if kind == "gbt" else f"risk24h_{kind}")
    bundle = B.Bundle(model, meta)
    B.save(bundle, bundle_path(spark, base, kind))
    return bundle, scored


@compiled_rows
def fit_missing(spark: SparkSession, base: str, kinds: tuple[str, ...]) -> None:
    """Fit and save those of the bundles that do not exist yet, all on one labelled feature table."""
    missing = [k for k in kinds if not B.exists(spark, bundle_path(spark, base, k))]
    if not missing:
        return
    lab = D.labelled_features(spark, base).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for kind in missing:
            _fit_bundle(spark, base, kind, lab)[1].unpersist()
    finally:
        lab.unpersist()


def fitted(spark: SparkSession, base: str, kind: str = "gbt") -> B.Bundle:
    """The saved bundle for these tables, trained first if there is none yet."""
    fit_missing(spark, base, (kind,))
    return B.load(spark, bundle_path(spark, base, kind))


def boosted_train(spark: SparkSession, base: str) -> DataFrame:
    """Train boosted trees on months before September 2026; AUC on train and held-out test.

    The fitted pipeline and its feature list are saved as a bundle for the
    scoring jobs.
    """
    return train_bundle(spark, base, "gbt")[1]


def fit_forest(spark: SparkSession, base: str) -> DataFrame:
    """Train a random forest; AUC per split, with feature importances written as a table."""
    bundle, metrics = train_bundle(spark, base, "forest")
    imp = spark.createDataFrame(list(zip(bundle.features, B.importances(bundle))),
                                "feature string, importance double")
    store.write_table(imp, output_path(spark, "forest_importances", base))
    return metrics


def fit_logistic(spark: SparkSession, base: str) -> DataFrame:
    """Train an L2 logistic model on median-imputed, standardised features; AUC per split."""
    return train_bundle(spark, base, "logistic")[1]


def fit_baseline(spark: SparkSession, base: str) -> DataFrame:
    """The training prevalence as a constant score: its AUC and Brier score per split."""
    lab = D.labelled_features(spark, base).select("split", "label")
    prior = lab.filter(F.col("split") == "train").agg(F.avg("label").alias("prior"))
    per = lab.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"),
                                   F.count_if(F.col("label") == 1).alias("_pos"),
                                   F.sum("label").alias("_sum"))
    j = per.crossJoin(F.broadcast(prior))
    n = F.col("n_rows").cast("double")
    # mean (prior - label)^2 with label in {0, 1}: prior^2 - 2 prior mean + mean
    mean = F.col("_sum") / n
    brier = F.col("prior") * F.col("prior") - 2 * F.col("prior") * mean + mean
    both = (F.col("_pos") > 0) & (F.col("_pos") < F.col("n_rows"))
    return j.select("split", "n_rows", "prior", F.when(both, F.lit(0.5)).alias("auc"),
                    brier.alias("brier"))


def scored_features(spark: SparkSession, base: str, bundle: B.Bundle,
                    keep: list[str] | None = None, raw_extra: dict | None = None) -> DataFrame:
    """Every current snapshot's features, filled model inputs and probability."""
    return B.score(bundle, D.feature_rows(spark, base, keep, raw_extra))


def batch_score(spark: SparkSession, base: str) -> DataFrame:
    """Each current snapshot's death probability from the saved bundle."""
    b = fitted(spark, base)
    return scored_features(spark, base, b).select(*KEY, F.lit(b.name).alias("model_name"),
                                                  "probability")


def rank_of(p: Column, edges: list[float]) -> Column:
    """1..100 rank of a probability against the bundle's training percentile edges."""
    e = F.array(*[F.lit(float(x)) for x in edges])
    return (1 + F.size(F.filter(e, lambda x: x < p))).cast("int")


def explained(spark: SparkSession, base: str, bundle: B.Bundle, keep: list[str] | None = None,
              passthrough: list[str] | None = None, kind: str = "gbt") -> DataFrame:
    """Scored snapshots with ``contributions`` (array of feature, value, contribution) and ``bias``.

    Contributions are on the log-odds scale; with the bias they add up to
    logit(probability).
    """
    leaves = B.leaves(spark, bundle_path(spark, base, kind), bundle)
    feats = bundle.features
    inputs = [B.input_name(f) for f in feats]
    scored = scored_features(spark, base, bundle, keep)
    extra = (keep or []) + (passthrough or [])
    contrib = TR.contribution_frame(scored, KEY, inputs, leaves,
                                    passthrough=["probability", *feats, *extra], top_n=TOP_N)
    names = F.array(*[F.lit(f) for f in feats])
    values = F.array(*[F.col(f).cast("double") for f in feats])
    rows = F.arrays_zip(names.alias("feature"), values.alias("value"),
                        F.col("contributions").alias("contribution"))
    out = contrib.select(*KEY, *extra, "probability", "bias", rows.alias("contributions"), "top_idx")
    return out.withColumn("top", pick(F.col("contributions"), F.col("top_idx"))).drop("top_idx")


def pick(arr: Column, idx: Column) -> Column:
    """Elements of ``arr`` at the 0-based positions in ``idx``, in that order."""
    return F.transform(idx, lambda i: F.element_at(arr, i + 1))


def tree_contributions(spark: SparkSession, base: str) -> DataFrame:
    """Per scored snapshot: probability, bias and each feature's additive contribution."""
    b = fitted(spark, base)
    return explained(spark, base, b)


def percent_of_total(contribs: Column) -> Column:
    """100 * |c| / sum |c| per feature to one decimal; null when every contribution is 0."""
    total = F.aggregate(contribs, F.lit(0.0), lambda acc, s: acc + F.abs(s["contribution"]))
    return F.transform(contribs, lambda s: F.struct(
        s["feature"].alias("feature"),
        F.bround(F.try_divide(100 * F.abs(s["contribution"]), F.nullif(total, F.lit(0.0))), 1)
        .alias("percent")))


def contribution_percent(spark: SparkSession, base: str) -> DataFrame:
    """Each snapshot's absolute contributions as percentages of their total, one decimal."""
    e = explained(spark, base, fitted(spark, base))
    return e.select(*KEY, "probability", percent_of_total(F.col("contributions")).alias("percent"))


def top_features(top: Column, n: int = TOP_N) -> Column:
    """The first ``n`` of the precomputed top entries (largest |contribution|, by signed value)."""
    return F.slice(top, 1, n)


def top_contributions(spark: SparkSession, base: str, n: int = TOP_N) -> DataFrame:
    """Each scored snapshot's five largest contributions, one row per (snapshot, place)."""
    e = explained(spark, base, fitted(spark, base))
    return e.select(*KEY, "probability", F.posexplode(top_features(F.col("top"), n))) \
        .select(*KEY, "probability", (F.col("pos") + 1).cast("int").alias("place"),
                "col.feature", "col.value", "col.contribution")


def top_importance(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The model's top ``n`` features by mean |contribution| over all current snapshots.

    Also gives each feature's split-gain importance and how many features have
    zero gain importance.
    """
    b = fitted(spark, base)
    e = explained(spark, base, b)
    per = e.select(F.inline("contributions")).groupBy("feature").agg(
        F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    gain = spark.createDataFrame(list(zip(b.features, B.importances(b))),
                                 "feature string, gain_importance double")
    n_zero = sum(1 for v in B.importances(b) if v == 0.0)
    return (per.join(F.broadcast(gain), "feature")
            .orderBy(F.col("mean_abs_contribution").desc(), "feature").limit(n)
            .withColumn("n_zero_importance", F.lit(n_zero)))


def _context(top: Column) -> Column:
    return F.array_join(F.transform(top, lambda s: F.format_string(
        "%s (%+.3f)", s["feature"], s["contribution"])), ", ")


def standard_output(spark: SparkSession, base: str, prediction_date: str | None = None) -> DataFrame:
    """Prediction, context, rank, prediction date, model name and model date per snapshot.

    ``prediction_date`` fixes the clock (default: the time the job runs).
    """
    b = fitted(spark, base)
    e = explained(spark, base, b)
    when = (F.lit(prediction_date).cast("timestamp") if prediction_date
            else F.current_timestamp())
    return e.select(*KEY, F.bround("probability", 3).alias("prediction"),
                    _context(F.col("top")).alias("context"),
                    rank_of(F.col("probability"), b.meta["rank_edges"]).alias("rank"),
                    when.alias("prediction_date"), F.lit(b.name).alias("model_name"),
                    F.lit(b.meta["created"]).cast("timestamp").alias("model_init_date"))


def score_narrative(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot, a sentence with score, rank, population mean, z-score and top features."""
    b = fitted(spark, base)
    e = explained(spark, base, b)
    mean, std = float(b.meta["score_mean"] or 0.0), float(b.meta["score_std"] or 0.0)
    z = F.try_divide(F.col("probability") - F.lit(mean), F.nullif(F.lit(std), F.lit(0.0)))
    rank = rank_of(F.col("probability"), b.meta["rank_edges"])
    text = F.format_string(
        "Risk score %.3f, rank %d of 100; population mean %.3f, z-score %s. Main factors: %s.",
        F.col("probability"), rank, F.lit(mean),
        F.coalesce(F.format_number(z, 3), F.lit("undefined")),
        _context(F.col("top")))
    return e.select(*KEY, "probability", rank.alias("rank"), z.alias("z_score"),
                    text.alias("narrative"))


def risk_score_batch(spark: SparkSession, base: str, n: int = TOP_N) -> DataFrame:
    """Flagship: score every current snapshot and explain it, written per encounter hour.

    Each row carries the probability and rank, the department, the top
    features with their share of the total contribution and the raw value a
    clinician would see for each. The table is overwritten whole, so a rerun
    after a stop gives the same rows.
    """
    b = fitted(spark, base)
    texts, feats = dict(display_columns()), b.features
    shown = F.array(*[texts.get(f, texts.get(DISPLAY_SOURCE.get(f), F.lit("derived"))) for f in feats])
    scored = scored_features(spark, base, b, keep=["patient_id", "department_id"], raw_extra={"_shown": shown})
    top = TR.top_frame(scored, [B.input_name(f) for f in feats], B.leaves(spark, bundle_path(spark, base), b),
                       [*KEY, "patient_id", "department_id", "probability"], "_shown", n)
    names = F.array(*[F.lit(f) for f in feats])
    share = lambda s: F.bround(F.try_divide(100 * F.abs(s["contribution"]), F.nullif("total", F.lit(0.0))), 1)
    features = F.transform("top", lambda s: F.struct(
        F.element_at(names, s["at"] + 1).alias("feature"), share(s).alias("percent"), s["shown"].alias("display")))
    dept = read_table(spark, base, "departments").select("department_id", "department_name",
                                                         "unit_type")
    out = top.join(dept, "department_id", "left").select(
        *KEY, "patient_id", "department_id", "department_name", "unit_type",
        F.lit(b.name).alias("model_name"), "probability",
        rank_of(F.col("probability"), b.meta["rank_edges"]).alias("rank"),
        features.alias("top_features"))
    return store.publish(out, output_path(spark, "risk_scores", base), sort_by=KEY)


# Reference SQL (DuckDB) for the constant baseline over the raw tables.
FIT_BASELINE_SQL = f"""WITH {S.CURRENT}, {S.CURRENT_OUTCOME},
lab AS (SELECT CASE WHEN c.snapshot_hour < TIMESTAMP '{D.TRAIN_END}' THEN 'train' ELSE 'test' END
               AS split, {S.label_of()} AS label
        FROM cur c LEFT JOIN cur_out o USING (encounter_id)),
p AS (SELECT avg(label) AS prior FROM lab WHERE split = 'train')
SELECT split, count(*) AS n_rows, any_value(prior) AS prior,
       CASE WHEN sum(label) > 0 AND sum(label) < count(*) THEN 0.5 END AS auc,
       avg((prior - label) * (prior - label)) AS brier
FROM lab, p GROUP BY split"""

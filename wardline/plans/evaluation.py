"""Evaluation of the deployed model's stored scores against 24-hour death labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import current as C
from wardline.operators import metrics as MT
from wardline.operators.ordered import exact_quantiles, row_index
from wardline.plans import sqlparts as S
from wardline.session import output_path
from wardline.sources.tables import read_table

MODEL = ["model_name"]
CUTOFF = 0.2
TRAIN_END = "2026-09-01 00:00:00"
# The deployed model version that split, cohort and rank evaluations use.
BASE_MODEL = "risk24h_v3"


def scored(spark: SparkSession, base: str) -> DataFrame:
    """score_log rows with a real score, labelled by the encounter's current outcome."""
    return C.scored_set(read_table(spark, base, "score_log"), read_table(spark, base, "outcomes"))


def with_split(df: DataFrame, ts: str = "snapshot_hour") -> DataFrame:
    """Add ``split``: 'train' before the training end date, else 'test'."""
    train = F.col(ts) < F.lit(TRAIN_END).cast("timestamp_ntz")
    return df.withColumn("split", F.when(train, "train").otherwise("test"))


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row table to every row (a broadcast equi-join on a constant)."""
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one"))


def class_performance(spark: SparkSession, base: str, cutoff: float = CUTOFF) -> DataFrame:
    """The full class metric set of stored scores per model at ``score > cutoff``."""
    return MT.class_performance(scored(spark, base), MODEL, cutoff)


def diagnostic_rates(spark: SparkSession, base: str, cutoff: float = CUTOFF) -> DataFrame:
    """Sensitivity, specificity, predictive values, rates and odds ratio; undefined is 0."""
    cm = MT.confusion(scored(spark, base), MODEL, cutoff)
    tp, fp, tn, fn, n = (F.col(x) for x in ("tp", "fp", "tn", "fn", "n_obs"))

    def r(a, b):
        return MT.ratio(a, b, 0.0)
    return cm.select(*MODEL, r(tp, tp + fn).alias("sensitivity"), r(tn, tn + fp).alias("specificity"),
                     r(tp, tp + fp).alias("ppv"), r(tn, tn + fn).alias("npv"),
                     r(tp + tn, n).alias("accuracy"), r(tp + fp, n).alias("predicted_positive_rate"),
                     r(tp + fn, n).alias("prevalence"),
                     r(tp.cast("double") * tn, fp.cast("double") * fn).alias("dor"))


def cutoff_sweep(spark: SparkSession, base: str) -> DataFrame:
    """acc, f1 and mcc of stored scores at every cutoff of the 0.01-step grid, per model."""
    return MT.cutoff_sweep(scored(spark, base), MODEL)


def metrics_at_cutoff(s: DataFrame, cut: DataFrame, by: list[str]) -> DataFrame:
    """Class metrics of each group at its own cutoff; ``cut`` holds (by..., cutoff)."""
    j = s.join(cut, by) if by else attach_one_row(s, cut)
    cm = MT.confusion(j, by + ["cutoff"], F.col("cutoff"))
    a = MT.auc(j, by).select(*by, "auc")
    mean_labels = F.col("_sum_label") / F.col("n_obs")
    out = cm.join(a, by, "left") if by else attach_one_row(cm, a)
    return out.select(
        "cutoff", *by, "n_obs", (F.col("_sum_score") / F.col("n_obs")).alias("mean_prob"),
        mean_labels.alias("mean_labels"),
        ((F.col("tp") + F.col("fp")) / F.col("n_obs")).alias("mean_pred"),
        (1 - mean_labels).alias("no_info_accuracy"), "auc", "tp", "fp", "tn", "fn",
        *[e.alias(k) for k, e in MT.rates().items()])


def optimum_cutoff(spark: SparkSession, base: str) -> DataFrame:
    """Per model, the first grid cutoff with the highest accuracy and all its class metrics."""
    s = scored(spark, base)
    return metrics_at_cutoff(s, MT.optimum_cutoff(s, MODEL, "acc"), MODEL)


def base_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Labelled stored scores of the base model version (v3), with train/test split."""
    return with_split(scored(spark, base).filter(F.col("model_name") == BASE_MODEL))


def training_cutoff(s: DataFrame, cutoff: float | None = None) -> DataFrame:
    """One-row table: the given cutoff, or the accuracy-optimal grid cutoff on train."""
    if cutoff is not None:
        return s.sparkSession.range(1).select(F.lit(float(cutoff)).alias("cutoff"))
    return MT.optimum_cutoff(s.filter(F.col("split") == "train"), [], "acc")


def split_performance(spark: SparkSession, base: str, cutoff: float | None = None) -> DataFrame:
    """Cutoff chosen on the training months (or given), then metrics per split."""
    s = base_model_scores(spark, base)
    s = attach_one_row(s, training_cutoff(s, cutoff))
    cm = MT.confusion(s, ["split", "cutoff"], F.col("cutoff"))
    a = MT.auc(s, ["split"]).select("split", "auc")
    r = MT.rates()
    return cm.join(a, "split", "left").select(
        "split", "cutoff", "n_obs", "auc", "tp", "fp", "tn", "fn", r["tpr"].alias("tpr"),
        r["tnr"].alias("tnr"), r["ppv"].alias("ppv"), r["acc"].alias("acc"))


def group_performance(spark: SparkSession, base: str, cutoff: float | None = None) -> DataFrame:
    """Prevalence, AUC, sensitivity and PPV per unit-type cohort at the training cutoff.

    Cohorts come from the current snapshot's department. Departments are a fixed
    40-row dimension, so they are broadcast.
    """
    s = base_model_scores(spark, base)
    cut = training_cutoff(s, cutoff)
    cur = C.current_snapshots(read_table(spark, base, "snapshots"), by_encounter=False) \
        .select(*C.SNAPSHOT_KEY, "department_id")
    dept = read_table(spark, base, "departments").select("department_id", F.col("unit_type").alias("cohort"))
    g = s.join(cur, C.SNAPSHOT_KEY).join(F.broadcast(dept), "department_id")
    g = attach_one_row(g, cut)
    cm = MT.confusion(g, ["cohort", "cutoff"], F.col("cutoff"))
    a = MT.auc(g, ["cohort"]).select("cohort", "auc")
    r = MT.rates()
    return cm.join(a, "cohort", "left").select(
        "cohort", "cutoff", "n_obs", (F.col("_sum_label") / F.col("n_obs")).alias("prevalence"),
        "auc", r["tpr"].alias("tpr"), r["ppv"].alias("ppv"))


def entity_performance(spark: SparkSession, base: str, cutoff: float = CUTOFF) -> DataFrame:
    """Encounter-level discrimination: max label and mean score per encounter."""
    per = scored(spark, base).groupBy(*MODEL, "encounter_id").agg(
        F.max("label").alias("label"), F.avg("score").alias("score"))
    cm = MT.confusion(per, MODEL, cutoff)
    a = MT.auc(per, MODEL)
    return cm.join(a, MODEL, "left").select(
        *MODEL, F.col("n_obs").alias("n_entities"), F.col("n_pos").alias("n_positive"), "auc",
        "tp", "fp", "tn", "fn")


def confusion_matrix(spark: SparkSession, base: str, cutoff: float = CUTOFF) -> DataFrame:
    """Counts by actual and predicted class per model and department."""
    cur = C.current_snapshots(read_table(spark, base, "snapshots"), by_encounter=False) \
        .select(*C.SNAPSHOT_KEY, "department_id")
    s = scored(spark, base).join(cur, C.SNAPSHOT_KEY)
    return s.groupBy(*MODEL, "department_id", F.col("label").alias("actual"),
                     (F.col("score") > cutoff).cast("int").alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("n"))


def _class_rows(cm: DataFrame, by: list[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support (each class taken as positive)."""
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))

    def row(name, t, f_pos, f_neg):
        p = MT.ratio(t, t + f_pos, 0.0)
        r = MT.ratio(t, t + f_neg, 0.0)
        f1 = MT.ratio(2 * p * r, p + r, 0.0)
        return F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"),
                        f1.alias("f1"), (t + f_neg).alias("support"))
    return cm.select(*by, F.inline(F.array(row("0", tn, fn, fp), row("1", tp, fp, fn))))


def class_report(spark: SparkSession, base: str, cutoff: float = CUTOFF) -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted averages."""
    per = _class_rows(MT.confusion(scored(spark, base), MODEL, cutoff), MODEL)
    tot = F.sum("support")

    def wavg(c):
        return MT.ratio(F.sum(F.col(c) * F.col("support")), tot, 0.0)
    macro = per.groupBy(*MODEL).agg(F.lit("macro avg").alias("class"), F.avg("precision").alias("precision"),
                                    F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
                                    tot.alias("support"))
    weighted = per.groupBy(*MODEL).agg(F.lit("weighted avg").alias("class"), wavg("precision").alias("precision"),
                                       wavg("recall").alias("recall"), wavg("f1").alias("f1"),
                                       tot.alias("support"))
    return per.unionByName(macro).unionByName(weighted)


def agreement_metrics(spark: SparkSession, base: str, cutoff: float = CUTOFF) -> DataFrame:
    """Accuracy, balanced accuracy, kappa, Jaccard, MCC and error rate per model."""
    cm = MT.confusion(scored(spark, base), MODEL, cutoff)
    tp, fp, tn, fn, n = (F.col(x).cast("double") for x in ("tp", "fp", "tn", "fn", "n_obs"))
    r = MT.rates()
    po = MT.ratio(tp + tn, n)
    pe = MT.ratio((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn), n * n)
    return cm.select(*MODEL, r["acc"].alias("accuracy"),
                     ((r["tpr"] + r["tnr"]) / 2).alias("balanced_accuracy"),
                     MT.ratio(po - pe, 1 - pe).alias("kappa"),
                     MT.ratio(tp, tp + fp + fn).alias("jaccard"), r["mcc"].alias("mcc"),
                     (1 - r["acc"]).alias("error_rate"))


def loss_metrics(spark: SparkSession, base: str, eps: float = 1e-15) -> DataFrame:
    """Log loss (scores clipped to [eps, 1 - eps]) and Brier score per model."""
    s = scored(spark, base)
    p = F.least(F.greatest(F.col("score"), F.lit(eps)), F.lit(1 - eps))
    y = F.col("label").cast("double")
    return s.groupBy(*MODEL).agg(
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
        F.avg(F.pow(F.col("score") - y, 2)).alias("brier"), F.count(F.lit(1)).alias("n"))


def calibration_curve(spark: SparkSession, base: str, n_bins: int = 10) -> DataFrame:
    """Observed death rate against mean score in uniform score bins per model."""
    b = F.least(F.floor(F.col("score") * n_bins), F.lit(n_bins - 1)).cast("int")
    return scored(spark, base).groupBy(*MODEL, b.alias("bin")).agg(
        F.avg("score").alias("mean_score"), F.avg(F.col("label").cast("double")).alias("observed_rate"),
        F.count(F.lit(1)).alias("n"))


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Area under the ROC curve of stored scores per model and month of the scored hour."""
    s = scored(spark, base).withColumn("month", F.trunc(F.to_date("snapshot_hour"), "MM"))
    return MT.auc(s, MODEL + ["month"])


def roc_curve(spark: SparkSession, base: str) -> DataFrame:
    """ROC points of stored scores per model."""
    return MT.roc_points(scored(spark, base), MODEL)


def precision_recall(spark: SparkSession, base: str) -> DataFrame:
    """Precision-recall curve and step-wise average precision per model."""
    return MT.precision_recall(scored(spark, base), MODEL)


def outcomes_per_hundred(spark: SparkSession, base: str, cutoff: float = CUTOFF,
                         scale: int = 100) -> DataFrame:
    """Confusion cells at ``score >= cutoff`` scaled to a population of ``scale``."""
    cm = MT.confusion(scored(spark, base), MODEL, cutoff, strict=False)
    f = F.lit(float(scale)) / F.col("n_obs")
    return cm.select(*MODEL, *[F.bround(F.col(c) * f, 0).cast("long").alias(c)
                               for c in ("tp", "fp", "tn", "fn")])


def valid_scores(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "score_log").filter(F.col("score").isNotNull() & ~F.isnan("score"))


def score_summary(spark: SparkSession, base: str) -> DataFrame:
    """Mean, population deviation, exact median, min, max and count of scores per model."""
    s = valid_scores(spark, base)
    med = exact_quantiles(s, MODEL, "score", [0.5]).select(*MODEL, F.col("quantiles")[0].alias("median"))
    stats = s.groupBy(*MODEL).agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("stddev"),
                                  F.min("score").alias("min"), F.max("score").alias("max"),
                                  F.count(F.lit(1)).alias("count"))
    return stats.join(med, MODEL).select(*MODEL, "mean", "stddev", "median", "min", "max", "count")


def score_density(spark: SparkSession, base: str, bandwidth: float = 0.05,
                  points: int = 101) -> DataFrame:
    """Gaussian kernel density of scores on the grid i/100, with mean score and prevalence.

    Scores are first counted per distinct value, so each grid point sums a
    kernel over distinct scores weighted by their counts.
    """
    s = scored(spark, base)
    per = s.groupBy(*MODEL, "score").agg(F.count(F.lit(1)).alias("w"))
    stats = s.groupBy(*MODEL).agg(F.avg("score").alias("mean_score"),
                                  F.avg(F.col("label").cast("double")).alias("prevalence"),
                                  F.count(F.lit(1)).alias("_n"))
    xs = F.array(*[F.lit(i / (points - 1)) for i in range(points)])
    h = float(bandwidth)
    k = F.exp(-F.pow((F.col("x") - F.col("score")) / h, 2) / 2) / (h * (2 * 3.141592653589793) ** 0.5)
    dens = per.select(*MODEL, "score", "w", F.explode(xs).alias("x")) \
        .groupBy(*MODEL, "x").agg(F.sum(k * F.col("w")).alias("_kw"))
    return dens.join(stats, MODEL).select(*MODEL, "x", (F.col("_kw") / F.col("_n")).alias("density"),
                                         "mean_score", "prevalence")


def binary_report_rows(s: DataFrame, by: list[str], cutoff: float = 0.0) -> DataFrame:
    """Long report rows (by..., section, metric, value): overall, threshold and per class."""
    cm = MT.confusion(s, by, cutoff)
    a = MT.auc(s, by).select(*by, "auc")
    t = cm.join(a, by, "left")
    tp, fp, tn, fn, n = (F.col(x) for x in ("tp", "fp", "tn", "fn", "n_obs"))

    def m(section, name, v):
        return F.struct(F.lit(section).alias("section"), F.lit(name).alias("metric"),
                        v.cast("double").alias("value"))
    rows = [m("overall", "n", n), m("overall", "n_positive", tp + fn),
            m("overall", "prevalence", MT.ratio(tp + fn, n)),
            m("overall", "mean_score", MT.ratio(F.col("_sum_score"), n)), m("overall", "auc", F.col("auc")),
            m("threshold", "sensitivity", MT.ratio(tp, tp + fn)),
            m("threshold", "specificity", MT.ratio(tn, tn + fp)),
            m("threshold", "ppv", MT.ratio(tp, tp + fp))]
    for cls, t_, fpos, fneg in (("class_0", tn, fn, fp), ("class_1", tp, fp, fn)):
        p = MT.ratio(t_, t_ + fpos)
        r = MT.ratio(t_, t_ + fneg)
        rows += [m(cls, "precision", p), m(cls, "recall", r),
                 m(cls, "f1", MT.ratio(2 * p * r, p + r)), m(cls, "support", t_ + fneg)]
    return t.select(*by, F.inline(F.array(*rows)))


def binary_report(spark: SparkSession, base: str, cutoff: float = 0.0) -> DataFrame:
    """The long binary classification report per model, also written as a text file.

    The text file holds one tab-separated line per report row, every section
    included, under the session's shared folder.
    """
    rows = binary_report_rows(scored(spark, base), MODEL, cutoff)
    path = output_path(spark, "binary_report", base)
    line = F.concat_ws("\t", *[F.col(c).cast("string") for c in MODEL],
                       "section", "metric", F.coalesce(F.col("value").cast("string"), F.lit("null")))
    rows.select(line.alias("value")).coalesce(1).write.mode("overwrite").text(path)
    return rows


def quantile_edges_kept(edges):
    """Drop edges within 1e-8 of the previously kept edge (first edge always kept)."""
    return F.aggregate(F.slice(edges, F.lit(2), F.size(edges)), F.array(F.element_at(edges, 1)),
                       lambda acc, e: F.when(e - F.element_at(acc, -1) > 1e-8,
                                             F.concat(acc, F.array(e))).otherwise(acc))


def quantile_rank(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """Frozen 1..n ranks of every stored score against edges fitted on January 2026.

    Edges are exact k/n quantiles of the fit month; a rank counts the interior
    edges at or below the score (with a small tolerance), so ties share a rank.
    """
    s = valid_scores(spark, base).filter(F.col("model_name") == BASE_MODEL)
    fit = s.filter((F.col("snapshot_hour") >= F.lit("2026-01-01").cast("timestamp_ntz"))
                   & (F.col("snapshot_hour") < F.lit("2026-02-01").cast("timestamp_ntz")))
    edges = exact_quantiles(fit, [], "score", [k / n for k in range(n + 1)], "edges") \
        .select(quantile_edges_kept(F.col("edges")).alias("edges"))
    edges = edges.select(F.slice("edges", 2, F.greatest(F.size("edges") - 2, F.lit(0))).alias("inner"),
                         (F.size("edges") - 1).alias("n_bins"))
    j = attach_one_row(s, edges)
    x = F.col("score") + 1e-8 + 1e-5 * F.abs(F.col("score"))
    r = 1 + F.size(F.filter("inner", lambda e: x >= e))
    return j.select("score_id", "score",
                    F.least(F.greatest(r, F.lit(1)), F.greatest(F.col("n_bins"), F.lit(1))).cast("int")
                    .alias("rank"))


def quantile_rank_approx(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """1..n ranks per model against the percentile edges of its whole log.

    Scores have few distinct values, so one shifted edge would move many rows;
    the edges are therefore exact.
    """
    s = valid_scores(spark, base)
    edges = exact_quantiles(s, MODEL, "score", [k / n for k in range(1, n)], "edges").drop("n")
    j = s.join(F.broadcast(edges), MODEL)  # one row a model
    return j.select("score_id", *MODEL,
                    (1 + F.size(F.filter("edges", lambda e: e <= F.col("score")))).cast("int").alias("rank"))


def bootstrap_cap(spark: SparkSession, base: str, cap: int = 10_000, seed: int = 7) -> DataFrame:
    """Resample each model's scored set above ``cap`` rows to ``cap`` draws with replacement.

    Rows get a distributed 0-based index by score_id; draw d picks index
    hash(seed, model, d) mod n, so draws are reproducible and each row is equally
    likely. The draw table has at most models x cap rows and is joined by index.
    Smaller sets pass whole with draw = index.
    """
    s = scored(spark, base).select(*MODEL, "score_id", "score", "label")
    idx = row_index(s, MODEL, ["score_id"], key="score_id", name="idx")
    sizes = s.groupBy(*MODEL).agg(F.count(F.lit(1)).alias("n"))
    big = sizes.filter(F.col("n") > cap).select(
        *MODEL, "n", F.explode(F.sequence(F.lit(0), F.lit(cap - 1))).alias("draw"))
    picks = big.select(*MODEL, "draw", F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in MODEL], "draw"),
                                               F.col("n")).alias("idx"))
    drawn = picks.join(idx, MODEL + ["idx"]).select(*MODEL, F.col("draw").cast("int"), "score_id",
                                                   "score", "label")
    small = idx.join(sizes.filter(F.col("n") <= cap).select(*MODEL), MODEL) \
        .select(*MODEL, F.col("idx").cast("int").alias("draw"), "score_id", "score", "label")
    return drawn.unionByName(small)


# Reference SQL (DuckDB) restating the jobs above over the raw tables.

def _rates_sql(undefined: str = "NULL") -> str:
    r = S.ratio
    return ", ".join([
        f"{r('tp', 'tp + fn', undefined)} AS tpr", f"{r('tn', 'tn + fp', undefined)} AS tnr",
        f"{r('tp', 'tp + fp', undefined)} AS ppv", f"{r('tn', 'tn + fn', undefined)} AS npv",
        f"{r('fn', 'fn + tp', undefined)} AS fnr", f"{r('fp', 'fp + tn', undefined)} AS fpr",
        f"{r('fp', 'fp + tp', undefined)} AS fdr", f"{r('fn', 'fn + tn', undefined)} AS for_rate",
        f"{r('tp + tn', 'n_obs', undefined)} AS acc",
        f"{r('2 * tp', '2 * tp + fp + fn', undefined)} AS f1",
        "CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) = 0 THEN NULL ELSE "
        "(CAST(tp AS DOUBLE) * tn - CAST(fp AS DOUBLE) * fn) / sqrt(CAST(tp + fp AS DOUBLE) * (tp + fn) "
        "* (tn + fp) * (tn + fn)) END AS mcc"])


CLASS_PERFORMANCE_SQL = f"""WITH {S.SCORED},
cm AS ({S.confusion()}), a AS ({S.auc()})
SELECT model_name, n_obs, sum_score / n_obs AS mean_prob, sum_label / n_obs AS mean_labels,
       CAST(tp + fp AS DOUBLE) / n_obs AS mean_pred, 1 - sum_label / n_obs AS no_info_accuracy,
       a.auc, tp, fp, tn, fn, {_rates_sql()}
FROM cm JOIN a USING (model_name)"""

DIAGNOSTIC_RATES_SQL = f"""WITH {S.SCORED}, cm AS ({S.confusion()})
SELECT model_name, {S.ratio('tp', 'tp + fn', '0.0')} AS sensitivity,
       {S.ratio('tn', 'tn + fp', '0.0')} AS specificity, {S.ratio('tp', 'tp + fp', '0.0')} AS ppv,
       {S.ratio('tn', 'tn + fn', '0.0')} AS npv, {S.ratio('tp + tn', 'n_obs', '0.0')} AS accuracy,
       {S.ratio('tp + fp', 'n_obs', '0.0')} AS predicted_positive_rate,
       {S.ratio('tp + fn', 'n_obs', '0.0')} AS prevalence,
       {S.ratio('CAST(tp AS DOUBLE) * tn', 'CAST(fp AS DOUBLE) * fn', '0.0')} AS dor
FROM cm"""

CONFUSION_MATRIX_SQL = f"""WITH {S.CURRENT}, {S.SCORED}
SELECT model_name, c.department_id, CAST(label AS INT) AS actual,
       CAST(score > 0.2 AS INT) AS predicted, count(*) AS n
FROM s JOIN cur c USING (encounter_id, snapshot_hour)
GROUP BY model_name, c.department_id, label, score > 0.2"""

AGREEMENT_SQL = f"""WITH {S.SCORED}, cm AS ({S.confusion()}),
k AS (SELECT *, CAST(tp + tn AS DOUBLE) / n_obs AS po,
             (CAST(tp + fp AS DOUBLE) * (tp + fn) + CAST(fn + tn AS DOUBLE) * (fp + tn))
             / (CAST(n_obs AS DOUBLE) * n_obs) AS pe FROM cm)
SELECT model_name, {S.ratio('tp + tn', 'n_obs')} AS accuracy,
       ({S.ratio('tp', 'tp + fn')} + {S.ratio('tn', 'tn + fp')}) / 2 AS balanced_accuracy,
       CASE WHEN 1 - pe = 0 THEN NULL ELSE (po - pe) / (1 - pe) END AS kappa,
       {S.ratio('tp', 'tp + fp + fn')} AS jaccard,
       CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) = 0 THEN NULL ELSE
         (CAST(tp AS DOUBLE) * tn - CAST(fp AS DOUBLE) * fn)
         / sqrt(CAST(tp + fp AS DOUBLE) * (tp + fn) * (tn + fp) * (tn + fn)) END AS mcc,
       1 - {S.ratio('tp + tn', 'n_obs')} AS error_rate
FROM k"""

LOSS_SQL = f"""WITH {S.SCORED}
SELECT model_name,
       avg(-(label * ln(least(greatest(score, 1e-15), 1 - 1e-15))
             + (1 - label) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)))) AS log_loss,
       avg((score - label) * (score - label)) AS brier, count(*) AS n
FROM s GROUP BY model_name"""

CALIBRATION_SQL = f"""WITH {S.SCORED}
SELECT model_name, CAST(least(floor(score * 10), 9) AS INT) AS bin, avg(score) AS mean_score,
       avg(label) AS observed_rate, count(*) AS n
FROM s GROUP BY model_name, least(floor(score * 10), 9)"""

ROC_AUC_SQL = f"""WITH {S.SCORED},
s2 AS (SELECT *, CAST(date_trunc('month', snapshot_hour) AS DATE) AS month FROM s)
SELECT model_name, month, auc, CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg
FROM ({S.auc('model_name, month').replace('FROM s)', 'FROM s2)')})"""

OUTCOMES_PER_HUNDRED_SQL = f"""WITH {S.SCORED}, cm AS ({S.confusion('score >= 0.2')})
SELECT model_name, """ + ", ".join(
    f"CAST(round_even({c} * 100.0 / n_obs, 0) AS BIGINT) AS {c}" for c in ("tp", "fp", "tn", "fn")) + """
FROM cm"""

SCORE_SUMMARY_SQL = """SELECT model_name, avg(score) AS mean, stddev_pop(score) AS stddev,
       quantile_cont(score, 0.5) AS median, min(score) AS min, max(score) AS max, count(*) AS count
FROM score_log WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY model_name"""

CUTOFF_SWEEP_SQL = f"""WITH {S.SCORED},
b AS (SELECT model_name, min(score) AS lo, max(score) AS hi FROM s GROUP BY model_name),
g AS (SELECT model_name, cutoff FROM b,
        (SELECT CAST(0.01 AS DOUBLE) + CAST(0.01 AS DOUBLE) * i AS cutoff FROM range(0, 100) t(i))
      WHERE cutoff >= greatest(lo, 0.01) AND cutoff < least(hi, 0.99)),
cm AS (SELECT g.model_name, g.cutoff, count(*) AS n_obs,
              count(*) FILTER (WHERE score > cutoff AND label = 1) AS tp,
              count(*) FILTER (WHERE score > cutoff AND label = 0) AS fp,
              count(*) FILTER (WHERE score <= cutoff AND label = 0) AS tn,
              count(*) FILTER (WHERE score <= cutoff AND label = 1) AS fn
       FROM g JOIN s USING (model_name) GROUP BY g.model_name, g.cutoff)
SELECT model_name, cutoff, {S.ratio('tp + tn', 'n_obs')} AS acc,
       {S.ratio('2 * tp', '2 * tp + fp + fn')} AS f1,
       CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) = 0 THEN NULL ELSE
         (CAST(tp AS DOUBLE) * tn - CAST(fp AS DOUBLE) * fn)
         / sqrt(CAST(tp + fp AS DOUBLE) * (tp + fn) * (tn + fp) * (tn + fn)) END AS mcc,
       tp + fp AS n_pred_pos
FROM cm"""

ENTITY_PERFORMANCE_SQL = f"""WITH {S.SCORED},
e AS (SELECT model_name, encounter_id, max(label) AS label, avg(score) AS score
      FROM s GROUP BY model_name, encounter_id),
r AS (SELECT model_name, label, score,
             rank() OVER (PARTITION BY model_name ORDER BY score)
             + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2.0 AS avg_rank FROM e)
SELECT model_name, count(*) AS n_entities, CAST(sum(label) AS BIGINT) AS n_positive,
  CASE WHEN sum(label) > 0 AND sum(1 - label) > 0 THEN
    (sum(CASE WHEN label = 1 THEN avg_rank END) - sum(label) * (sum(label) + 1) / 2.0)
    / (sum(label) * sum(1 - label)) END AS auc,
  count(*) FILTER (WHERE score > 0.2 AND label = 1) AS tp,
  count(*) FILTER (WHERE score > 0.2 AND label = 0) AS fp,
  count(*) FILTER (WHERE score <= 0.2 AND label = 0) AS tn,
  count(*) FILTER (WHERE score <= 0.2 AND label = 1) AS fn
FROM r GROUP BY model_name"""


def _class_rows_sql(name: str, t: str, fpos: str, fneg: str) -> str:
    p = S.ratio(t, f"{t} + {fpos}", "0.0")
    r = S.ratio(t, f"{t} + {fneg}", "0.0")
    return (f"SELECT model_name, '{name}' AS class, {p} AS precision, {r} AS recall, "
            f"CASE WHEN ({p}) + ({r}) = 0 THEN 0.0 ELSE 2 * ({p}) * ({r}) / (({p}) + ({r})) END AS f1, "
            f"{t} + {fneg} AS support FROM cm")


CLASS_REPORT_SQL = f"""WITH {S.SCORED}, cm AS ({S.confusion()}),
per AS ({_class_rows_sql('0', 'tn', 'fn', 'fp')} UNION ALL {_class_rows_sql('1', 'tp', 'fp', 'fn')})
SELECT * FROM per
UNION ALL SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)
          FROM per GROUP BY model_name
UNION ALL SELECT model_name, 'weighted avg',
          CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(precision * support) / sum(support) END,
          CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(recall * support) / sum(support) END,
          CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(f1 * support) / sum(support) END,
          sum(support) FROM per GROUP BY model_name"""

SCORE_DENSITY_SQL = f"""WITH {S.SCORED},
st AS (SELECT model_name, avg(score) AS mean_score, avg(label) AS prevalence FROM s GROUP BY model_name),
g AS (SELECT CAST(i AS DOUBLE) / 100 AS x FROM range(0, 101) t(i))
SELECT s.model_name, x, avg(exp(-((x - score) / 0.05) * ((x - score) / 0.05) / 2) / (0.05 * sqrt(2 * pi())))
       AS density, any_value(mean_score) AS mean_score, any_value(prevalence) AS prevalence
FROM s CROSS JOIN g JOIN st USING (model_name) GROUP BY s.model_name, x"""

# The base model's scored set with its split, and the accuracy-optimal training cutoff.
_TRAIN_CUTOFF = f"""{S.SCORED},
r AS (SELECT *, CASE WHEN snapshot_hour < TIMESTAMP '{TRAIN_END}' THEN 'train' ELSE 'test' END AS split
      FROM s WHERE model_name = '{BASE_MODEL}'),
b AS (SELECT min(score) AS lo, max(score) AS hi FROM r WHERE split = 'train'),
g AS (SELECT cutoff FROM b, (SELECT CAST(0.01 AS DOUBLE) + CAST(0.01 AS DOUBLE) * i AS cutoff
                            FROM range(0, 100) t(i))
      WHERE cutoff >= greatest(lo, 0.01) AND cutoff < least(hi, 0.99)),
acc AS (SELECT cutoff, avg(CASE WHEN (score > cutoff) = (label = 1) THEN 1.0 ELSE 0.0 END) AS acc
        FROM g, r WHERE split = 'train' GROUP BY cutoff),
cut AS (SELECT cutoff FROM acc ORDER BY acc DESC, cutoff LIMIT 1)"""

SPLIT_PERFORMANCE_SQL = f"""WITH {_TRAIN_CUTOFF},
s2 AS (SELECT r.*, cut.cutoff FROM r, cut),
cm AS (SELECT split, any_value(cutoff) AS cutoff, count(*) AS n_obs,
              count(*) FILTER (WHERE score > cutoff AND label = 1) AS tp,
              count(*) FILTER (WHERE score > cutoff AND label = 0) AS fp,
              count(*) FILTER (WHERE score <= cutoff AND label = 0) AS tn,
              count(*) FILTER (WHERE score <= cutoff AND label = 1) AS fn FROM s2 GROUP BY split),
a AS ({S.auc('split').replace('FROM s)', 'FROM r)')})
SELECT split, cutoff, n_obs, a.auc, tp, fp, tn, fn, {S.ratio('tp', 'tp + fn')} AS tpr,
       {S.ratio('tn', 'tn + fp')} AS tnr, {S.ratio('tp', 'tp + fp')} AS ppv,
       {S.ratio('tp + tn', 'n_obs')} AS acc
FROM cm JOIN a USING (split)"""

GROUP_PERFORMANCE_SQL = f"""WITH {S.CURRENT}, {_TRAIN_CUTOFF},
c AS (SELECT r.*, d.unit_type AS cohort, cut.cutoff FROM r
      JOIN cur USING (encounter_id, snapshot_hour) JOIN departments d ON cur.department_id = d.department_id,
      cut),
cm AS (SELECT cohort, any_value(cutoff) AS cutoff, count(*) AS n_obs, avg(label) AS prevalence,
              count(*) FILTER (WHERE score > cutoff AND label = 1) AS tp,
              count(*) FILTER (WHERE score > cutoff AND label = 0) AS fp,
              count(*) FILTER (WHERE score <= cutoff AND label = 1) AS fn FROM c GROUP BY cohort),
a AS ({S.auc('cohort').replace('FROM s)', 'FROM c)')})
SELECT cohort, cutoff, n_obs, prevalence, a.auc, {S.ratio('tp', 'tp + fn')} AS tpr,
       {S.ratio('tp', 'tp + fp')} AS ppv
FROM cm JOIN a USING (cohort)"""

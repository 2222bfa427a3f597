"""Classification metrics of scores against labels, as distributed aggregates.

Every metric here is computed from per-group counts: confusion cells at a
cutoff, or per-(group, distinct score) positive and negative counts that a
distributed running total turns into curves and areas. Partial aggregation
collapses rows before each shuffle, so a hot group costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.ordered import running_totals


def ratio(num: Column, den: Column, undefined=None) -> Column:
    """num / den as a double; ``undefined`` (null by default) when den is 0 or null."""
    r = F.try_divide(num.cast("double"), den.cast("double"))
    return r if undefined is None else F.coalesce(r, F.lit(float(undefined)))


def confusion(scored: DataFrame, by: list[str], cutoff, strict: bool = True,
              score: str = "score", label: str = "label") -> DataFrame:
    """Per group: n_obs, sums of score and label, and tp/fp/tn/fn at ``cutoff``.

    A row is predicted positive when ``score > cutoff`` (``>=`` if not strict).
    ``cutoff`` may be a number or a column of ``scored``.
    """
    c = cutoff if isinstance(cutoff, Column) else F.lit(float(cutoff))
    pred = (F.col(score) > c) if strict else (F.col(score) >= c)
    y = F.col(label) == 1
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.sum(score).alias("_sum_score"),
        F.sum(F.col(label).cast("long")).alias("_sum_label"),
        F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & ~y).alias("tn"), F.count_if(~pred & y).alias("fn"))


def rates(undefined=None) -> dict[str, Column]:
    """Named ratio columns over tp/fp/tn/fn columns."""
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    mcc_den = F.sqrt(((tp + fp).cast("double") * (tp + fn).cast("double"))
                     * ((tn + fp).cast("double") * (tn + fn).cast("double")))
    mcc_num = tp.cast("double") * tn.cast("double") - fp.cast("double") * fn.cast("double")
    return {
        "tpr": ratio(tp, tp + fn, undefined), "tnr": ratio(tn, tn + fp, undefined),
        "ppv": ratio(tp, tp + fp, undefined), "npv": ratio(tn, tn + fn, undefined),
        "fnr": ratio(fn, fn + tp, undefined), "fpr": ratio(fp, fp + tn, undefined),
        "fdr": ratio(fp, fp + tp, undefined), "for_rate": ratio(fn, fn + tn, undefined),
        "acc": ratio(tp + tn, n, undefined), "f1": ratio(2 * tp, 2 * tp + fp + fn, undefined),
        "mcc": F.when(mcc_den != 0, mcc_num / mcc_den) if undefined is None
        else F.coalesce(F.when(mcc_den != 0, mcc_num / mcc_den), F.lit(float(undefined))),
    }


def score_counts(scored: DataFrame, by: list[str], score: str = "score",
                 label: str = "label") -> DataFrame:
    """Positive and negative counts per group and distinct score."""
    return scored.groupBy(*by, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"))


def auc(scored: DataFrame, by: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Area under the ROC curve per group, with ties counted half (Mann-Whitney).

    Returns (by..., auc, n_pos, n_neg); auc is null for a one-class group.
    """
    return auc_of_counts(score_counts(scored, by, score, label), by)


def auc_of_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    """``auc`` of scores given by ``score_counts``, which is read several times."""
    run = running_totals(counts, by, ["score"], {"neg_below": F.col("neg")}, exclusive=True)
    return (run.groupBy(*by).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_u"),
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
        .select(*by, F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                            F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg")))
                .alias("auc"), "n_pos", "n_neg"))


CLASS_PERFORMANCE = ["n_obs", "mean_prob", "mean_labels", "mean_pred", "no_info_accuracy",
                     "auc", "tp", "fp", "tn", "fn", "tpr", "tnr", "ppv", "npv", "fnr", "fpr",
                     "fdr", "for_rate", "acc", "f1", "mcc"]


def class_performance(scored: DataFrame, by: list[str], cutoff=0.2, undefined=None) -> DataFrame:
    """The full class metric set per group at ``score > cutoff``."""
    cm = confusion(scored, by, cutoff)
    a = auc(scored, by).select(*by, "auc")
    mean_labels = F.col("_sum_label") / F.col("n_obs")
    out = cm.join(a, by, "left") if by else cm.crossJoin(a)
    return out.select(*by, "n_obs", (F.col("_sum_score") / F.col("n_obs")).alias("mean_prob"),
                      mean_labels.alias("mean_labels"),
                      ((F.col("tp") + F.col("fp")) / F.col("n_obs")).alias("mean_pred"),
                      (1 - mean_labels).alias("no_info_accuracy"), "auc",
                      "tp", "fp", "tn", "fn",
                      *[e.alias(k) for k, e in rates(undefined).items()])


def grid(low: float = 0.01, high: float = 0.99, step: float = 0.01) -> list[float]:
    """Cutoff grid low + step * i, as the same doubles SQL engines compute."""
    n = int(round((high - low) / step)) + 2
    return [low + step * i for i in range(n)]


def cutoff_sweep(scored: DataFrame, by: list[str], low: float = 0.01, high: float = 0.99,
                 step: float = 0.01) -> DataFrame:
    """acc, f1, mcc and predicted positives at every grid cutoff, per group.

    Cutoffs c kept are max(min score, low) <= c < min(max score, high). Each
    distinct score is placed once in the grid interval it exceeds; suffix sums
    over the (group x grid) table then give every cutoff's confusion cells.
    """
    g = grid(low, high, step)
    edges = F.array(*[F.lit(x) for x in g])
    # Grid position of a score: number of cutoffs strictly below it.
    counts = score_counts(scored, by).withColumn(
        "_gi", F.size(F.filter(edges, lambda c: c < F.col("score"))))
    per_cell = counts.groupBy(*by, "_gi").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    bounds = scored.groupBy(*by).agg(F.min("score").alias("_lo"), F.max("score").alias("_hi"),
                                     F.count_if(F.col("label") == 1).alias("_p"),
                                     F.count(F.lit(1)).alias("_n"))
    cut = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(x).alias("cutoff"))
                    for i, x in enumerate(g)])
    cells = bounds.select(*by, "_p", "_n", F.inline(cut)).filter(
        (F.col("cutoff") >= F.greatest(F.col("_lo"), F.lit(low)))
        & (F.col("cutoff") < F.least(F.col("_hi"), F.lit(high))))
    # Suffix sums over every grid position 0..len(g) of each group: rows with
    # position > i are the predicted positives at cutoff i.
    positions = bounds.select(*by, F.explode(F.sequence(F.lit(0), F.lit(len(g)))).alias("_gi"))
    w = Window.partitionBy(*by).orderBy(F.col("_gi").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    suffix = (positions.join(per_cell, by + ["_gi"], "left")
              .select(*by, (F.col("_gi") - 1).alias("i"),
                      F.sum(F.coalesce("pos", F.lit(0))).over(w).alias("tp"),
                      F.sum(F.coalesce("neg", F.lit(0))).over(w).alias("fp")))
    picked = cells.join(suffix, by + ["i"], "left")
    res = picked.select(*by, "cutoff", "tp", "fp", (F.col("_p") - F.col("tp")).alias("fn"),
                        (F.col("_n") - F.col("_p") - F.col("fp")).alias("tn"))
    r = rates()
    return res.select(*by, "cutoff", r["acc"].alias("acc"), r["f1"].alias("f1"),
                      r["mcc"].alias("mcc"), (F.col("tp") + F.col("fp")).alias("n_pred_pos"))


def optimum_cutoff(scored: DataFrame, by: list[str], metric: str = "acc",
                   maximize: bool = True, **grid_args) -> DataFrame:
    """The first grid cutoff with the best ``metric`` per group; undefined counts as 0
    when maximising and 1 when minimising."""
    sweep = cutoff_sweep(scored, by, **grid_args)
    fill = 0.0 if maximize else 1.0
    m = F.coalesce(F.col(metric), F.lit(fill))
    rank_key = F.struct((m if maximize else -m).alias("m"), (-F.col("cutoff")).alias("c"))
    return sweep.groupBy(*by).agg(F.max_by("cutoff", rank_key).alias("cutoff"))


def roc_points(scored: DataFrame, by: list[str]) -> DataFrame:
    """ROC points per group: thresholds at each distinct score (descending), preceded
    by max + 1 at rates 0; interior points collinear with both neighbours dropped.

    Returns (by..., seq, threshold, fpr, tpr); one-class groups give no rows.
    """
    if not by:
        return roc_points(scored.withColumn("_all", F.lit(0)), ["_all"]).drop("_all")
    counts = score_counts(scored, by)
    counts = counts.withColumn("_neg_score", -F.col("score"))
    run = running_totals(counts, by, ["_neg_score"],
                         {"tp": F.col("pos"), "fp": F.col("neg"), "idx": F.lit(1).cast("long")},
                         key="_neg_score")
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                                     F.max("score").alias("_max"))
    origin = totals.select(*by, (F.col("_max") + 1).alias("score"), F.lit(0).cast("long").alias("tp"),
                           F.lit(0).cast("long").alias("fp"), F.lit(0).cast("long").alias("idx"))
    pts = run.select(*by, "score", "tp", "fp", "idx").unionByName(origin)
    last = totals.select(*by, "P", "N")
    prev = pts.select(*by, (F.col("idx") + 1).alias("idx"), F.col("tp").alias("tp0"),
                      F.col("fp").alias("fp0"))
    nxt = pts.select(*by, (F.col("idx") - 1).alias("idx"), F.col("tp").alias("tp2"),
                     F.col("fp").alias("fp2"))
    j = pts.join(prev, by + ["idx"], "left").join(nxt, by + ["idx"], "left")
    collinear = ((F.col("fp") - F.col("fp0")) * (F.col("tp2") - F.col("tp"))
                 == (F.col("fp2") - F.col("fp")) * (F.col("tp") - F.col("tp0")))
    kept = j.filter(F.col("tp0").isNull() | F.col("tp2").isNull() | ~collinear)
    kept = kept.join(last, by).filter((F.col("P") > 0) & (F.col("N") > 0))
    seq = running_totals(kept, by, ["idx"], {"seq": F.lit(1).cast("long")}, key="idx",
                         exclusive=True)
    return seq.select(*by, F.col("seq").cast("int").alias("seq"),
                      F.col("score").alias("threshold"),
                      (F.col("fp") / F.col("N")).alias("fpr"), (F.col("tp") / F.col("P")).alias("tpr"))


def precision_recall(scored: DataFrame, by: list[str]) -> DataFrame:
    """Precision and recall at each distinct score (``score >= t``) and the step-wise
    average precision per group; groups without positives give no rows."""
    if not by:
        return precision_recall(scored.withColumn("_all", F.lit(0)), ["_all"]).drop("_all")
    counts = score_counts(scored, by).withColumn("_neg_score", -F.col("score"))
    run = running_totals(counts, by, ["_neg_score"], {"tp": F.col("pos"), "fp": F.col("neg")},
                         key="_neg_score")
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("P"))
    pts = run.join(totals, by).filter(F.col("P") > 0).select(
        *by, F.col("score").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("tp") / F.col("P")).alias("recall"), (F.col("pos") / F.col("P")).alias("_step"))
    ap = pts.groupBy(*by).agg(F.sum(F.col("_step") * F.col("precision")).alias("average_precision"))
    return pts.join(ap, by).drop("_step")

"""More feature transforms, encoders, selection, and agreement and quality scores.

Each fitted transform follows one shape: a distributed aggregate fits a small
state (ranges, quantiles, an exponent, a vocabulary), which is attached to
every row by a broadcast of one row or a join, and the transform itself is a
projection of native expressions.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions import measure as M
from wardline.functions import notes as N
from wardline.models import dataset as D
from wardline.operators import prep as P
from wardline.operators.ordered import count_below, exact_quantiles, sorted_index
from wardline.plans import features as FE
from wardline.session import output_path
from wardline.sources import payload, store
from wardline.sources.tables import read_table

KEY = FE.KEY
SCALED = FE.SCALED


def scale_range(spark: SparkSession, base: str) -> DataFrame:
    """Pulse, respirations and SpO2 scaled to [0, 1] by their range, and by their largest |value|.

    A zero range or zero maximum leaves the value unscaled (divides by 1).
    """
    v = FE.numeric(spark, base, SCALED)
    st = v.agg(*[e for c in SCALED for e in (F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"),
                                             F.max(F.abs(c)).alias(f"_ma_{c}"))])
    j = v.crossJoin(F.broadcast(st))

    def nz(x):
        return F.when(x == 0, F.lit(1.0)).otherwise(x)
    return j.select(*KEY, *[((F.col(c) - F.col(f"_lo_{c}")) / nz(F.col(f"_hi_{c}") - F.col(f"_lo_{c}")))
                            .alias(f"{c}_minmax") for c in SCALED],
                    *[(F.col(c) / nz(F.col(f"_ma_{c}"))).alias(f"{c}_maxabs") for c in SCALED])


def normalize_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each complete snapshot's (pulse, respirations, SpO2) scaled to unit L1, L2 and max norm."""
    v = FE.numeric(spark, base, SCALED).dropna(subset=SCALED)
    l1 = sum(F.abs(F.col(c)) for c in SCALED)
    l2 = F.sqrt(sum(F.col(c) * F.col(c) for c in SCALED))
    mx = F.greatest(*[F.abs(F.col(c)) for c in SCALED])

    def unit(norm, tag):
        return [F.when(norm == 0, F.col(c)).otherwise(F.col(c) / norm).alias(f"{c}_{tag}") for c in SCALED]
    return v.select(*KEY, *unit(l2, "l2"), *unit(l1, "l1"), *unit(mx, "max"))


# Clinical alert thresholds for the binarized vital signs (strictly above is 1).
ALERT_THRESHOLDS = {"pulse": 100.0, "respirations": 20.0, "temp_f": 100.4}


def binarize(spark: SparkSession, base: str) -> DataFrame:
    """1 where pulse, respirations or temperature exceed their alert threshold; null stays null."""
    temp_f, _ = M.clean_temperature("temperature")
    v = FE.current(spark, base).select(*KEY, M.clean_numeric("pulse").alias("pulse"),
                                       M.clean_numeric("respirations").alias("respirations"),
                                       temp_f.alias("temp_f"))
    return v.select(*KEY, *[(F.col(c) > t).cast("int").alias(f"{c}_high")
                            for c, t in ALERT_THRESHOLDS.items()])


def polynomial_features(spark: SparkSession, base: str, degree: int = 2) -> DataFrame:
    """Bias, pulse, respirations, SpO2 and all their products up to ``degree``."""
    from itertools import combinations_with_replacement

    v = FE.numeric(spark, base, SCALED)
    cols = [F.lit(1.0).alias("bias")]
    for d in range(1, degree + 1):
        for combo in combinations_with_replacement(SCALED, d):
            expr = F.lit(1.0)
            for c in combo:
                expr = expr * F.col(c)
            cols.append(expr.alias("*".join(combo)))
    return v.select(*KEY, *cols)


def quantile_transform(spark: SparkSession, base: str, n_quantiles: int = 1000) -> DataFrame:
    """Pulse mapped through its interpolated empirical distribution onto [0, 1].

    Values equal to one or more fitted quantiles take the mean position of
    those quantiles; values between two quantiles are interpolated linearly;
    values outside the range are clipped to 0 or 1.
    """
    v = FE.numeric(spark, base, ["pulse"])
    probs = [i / (n_quantiles - 1) for i in range(n_quantiles)]
    q = exact_quantiles(v, [], "pulse", probs, "_q").select("_q")
    j = v.crossJoin(F.broadcast(q))
    x = F.col("pulse")
    j = count_below(j, "_q", x, n_quantiles, "_a")
    j = count_below(j, "_q", x, n_quantiles, "_b", inclusive=True)
    last = float(n_quantiles - 1)
    lo = F.element_at("_q", F.greatest(F.col("_a"), F.lit(1)))
    hi = F.element_at("_q", F.least(F.col("_a") + 1, F.lit(n_quantiles)))
    between = (F.col("_a") - 1 + (x - lo) / F.nullif(hi - lo, F.lit(0.0))) / last
    pos = (F.when(x.isNull(), None)
           .when(F.col("_b") > F.col("_a"), (F.col("_a") + F.col("_b") - 1) / 2.0 / last)
           .when(F.col("_a") == 0, 0.0).when(F.col("_a") >= n_quantiles, 1.0).otherwise(between))
    return j.select(*KEY, "pulse", pos.alias("pulse_quantile"))


def _yeo_johnson(x: Column, lam: float) -> Column:
    pos = (F.pow(x + 1, lam) - 1) / lam if abs(lam) > 1e-12 else F.log1p(x)
    neg = -(F.pow(1 - x, 2 - lam) - 1) / (2 - lam) if abs(lam - 2) > 1e-12 else -F.log1p(-x)
    return F.when(x >= 0, pos).otherwise(neg)


def _best_lambda(df: DataFrame, col: str, grid: list[float]) -> float:
    """The exponent on ``grid`` with the largest Yeo-Johnson profile log-likelihood (one aggregate)."""
    x = F.col(col)
    aggs = [F.count(x).alias("n"), F.sum(F.signum(x) * F.log1p(F.abs(x))).alias("s")]
    aggs += [F.var_pop(_yeo_johnson(x, lam)).alias(f"v{i}") for i, lam in enumerate(grid)]
    r = df.agg(*aggs).first()
    best, best_ll = grid[0], -math.inf
    for i, lam in enumerate(grid):
        var = r[f"v{i}"]
        if not var or var <= 0:
            continue
        ll = -r["n"] / 2 * math.log(var) + (lam - 1) * r["s"]
        if ll > best_ll:
            best, best_ll = lam, ll
    return best


def power_transform(spark: SparkSession, base: str) -> DataFrame:
    """Yeo-Johnson transform of pulse, respirations and SpO2 with fitted exponents, standardised.

    Each exponent maximises the profile log-likelihood, searched on a coarse
    grid and then a fine grid around the best coarse value; every grid pass
    is a single aggregate over the table.
    """
    v = FE.numeric(spark, base, SCALED)
    lams = {}
    for c in SCALED:
        coarse = _best_lambda(v, c, [i / 4 for i in range(-12, 13)])
        lams[c] = _best_lambda(v, c, [coarse + i / 40 for i in range(-10, 11)])
    t = v.select(*KEY, *[_yeo_johnson(F.col(c), lams[c]).alias(c) for c in SCALED])
    out = P.standard_scale(t, SCALED, KEY)
    return out.select(*KEY, *[F.col(c).alias(f"{c}_power") for c in SCALED],
                      *[F.lit(lams[c]).alias(f"{c}_lambda") for c in SCALED])


def encode_labels(spark: SparkSession, base: str) -> DataFrame:
    """The bulleted symptom label set of each note as (note_id, label, label_index) indicator rows.

    Labels are indexed in sorted order over the whole corpus's label
    vocabulary; no vocabulary passes through the driver.
    """
    notes = read_table(spark, base, "notes").select(
        "note_id", F.array_distinct(N.bullets(N.section(F.col("text"), "Symptoms"))).alias("labels"))
    pairs = notes.select("note_id", F.explode("labels").alias("label"))
    idx = sorted_index(pairs, "label", _vocabulary(spark, base, "encode_labels"), "label_index")
    return pairs.join(idx, "label").select("note_id", "label", "label_index")


def _vocabulary(spark: SparkSession, base: str, job: str):
    return lambda df, name: store.publish(df, output_path(spark, f"{job}/{name}", base))


def encode_map(spark: SparkSession, base: str) -> DataFrame:
    """Request metadata maps as features: numbers stay values, text becomes key=value indicators."""
    meta = payload.request_meta(payload.parse_bodies(read_table(spark, base, "requests")))
    kv = meta.select("request_id", F.explode("meta").alias("key", "value"))
    num = F.col("value").try_cast("double")
    feats = kv.select("request_id",
                      F.when(num.isNotNull(), F.col("key"))
                      .otherwise(F.concat_ws("=", "key", "value")).alias("feature"),
                      F.coalesce(num, F.lit(1.0)).alias("value"))
    idx = sorted_index(feats, "feature", _vocabulary(spark, base, "encode_map"), "feature_index")
    return feats.join(idx, "feature").select("request_id", "feature", "feature_index", "value")


def select_univariate(spark: SparkSession, base: str, k: int = 4, percentile: float = 50.0) -> DataFrame:
    """Rank the summary features by ANOVA F and keep the top ``k`` and the top ``percentile`` %."""
    f = FE.feature_scores(spark, base)
    n = len(FE.SUMMARY)
    ranked = f.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("f_score").desc_nulls_last(), "feature")).cast("int"))
    return ranked.select("feature", "f_score", "rank", (F.col("rank") <= k).alias("kept_k"),
                         (F.col("rank") <= math.ceil(n * percentile / 100)).alias("kept_percentile"))


def ranking_metrics(spark: SparkSession, base: str) -> DataFrame:
    """How well stored scores rank an encounter's fatal hours first: mean NDCG and average precision.

    Each encounter with at least one positive hour is one ranking query; the
    window is partitioned by encounter, whose hours are bounded by its stay.
    """
    from wardline.plans.evaluation import scored

    s = scored(spark, base)
    w = Window.partitionBy("model_name", "encounter_id")
    order = w.orderBy(F.col("score").desc(), "snapshot_hour")
    ideal = w.orderBy(F.col("label").desc(), "snapshot_hour")
    r = s.withColumn("_pos", F.row_number().over(order)).withColumn("_ipos", F.row_number().over(ideal)) \
        .withColumn("_hits", F.sum("label").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    disc = F.lit(1.0) / F.log2(F.col("_pos") + 1)
    idisc = F.lit(1.0) / F.log2(F.col("_ipos") + 1)
    per = r.groupBy("model_name", "encounter_id").agg(
        F.sum(F.col("label") * disc).alias("dcg"),
        F.sum(F.col("label") * idisc).alias("idcg"),
        F.sum(F.when(F.col("label") == 1, F.col("_hits") / F.col("_pos"))).alias("_ap"),
        F.sum("label").alias("_npos"))
    per = per.filter(F.col("_npos") > 0)
    return per.groupBy("model_name").agg(
        F.avg(F.col("dcg") / F.col("idcg")).alias("ndcg"),
        F.avg(F.col("_ap") / F.col("_npos")).alias("average_precision"),
        F.count(F.lit(1)).alias("n_encounters"))


def _contingency_scores(t: np.ndarray) -> dict[str, float]:
    """Agreement scores of two labelings from their contingency table (rows x columns)."""
    n = t.sum()

    def comb2(x):
        return x * (x - 1) / 2.0
    a, b = t.sum(axis=1), t.sum(axis=0)
    sum_ij, sum_a, sum_b = comb2(t).sum(), comb2(a).sum(), comb2(b).sum()
    expected = sum_a * sum_b / comb2(n) if n > 1 else 0.0
    maximum = (sum_a + sum_b) / 2
    ari = (sum_ij - expected) / (maximum - expected) if maximum != expected else 1.0
    nz = t > 0
    pij = t[nz] / n
    outer = np.outer(a, b)[nz] / (n * n)
    mi = float(np.sum(pij * np.log(pij / outer)))

    def entropy(c):
        p = c[c > 0] / n
        return float(-np.sum(p * np.log(p)))
    ha, hb = entropy(a), entropy(b)
    h_ab = float(-np.sum(pij * np.log(pij / (b[np.nonzero(nz)[1]] / n))))  # H(A | B)
    h_ba = float(-np.sum(pij * np.log(pij / (a[np.nonzero(nz)[0]] / n))))  # H(B | A)
    hom = 1.0 if ha == 0 else 1 - h_ab / ha
    com = 1.0 if hb == 0 else 1 - h_ba / hb
    v = 0.0 if hom + com == 0 else 2 * hom * com / (hom + com)
    tk = float((t.astype(float) ** 2).sum() - n)
    pk = float((a.astype(float) ** 2).sum() - n)
    qk = float((b.astype(float) ** 2).sum() - n)
    fmi = tk / math.sqrt(pk * qk) if pk and qk else 0.0
    nmi = mi / math.sqrt(ha * hb) if ha and hb else 1.0 if ha == hb else 0.0
    return {"adjusted_rand": ari, "mutual_info": mi, "normalized_mutual_info": nmi,
            "homogeneity": hom, "completeness": com, "v_measure": v, "fowlkes_mallows": fmi}


def cluster_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Agreement between k-means clusters and Gaussian mixture components of the same snapshots.

    The only data reaching the driver is the k x m contingency table.
    """
    from wardline.plans.unsupervised import cluster_mixture

    km = FE.cluster_kmeans(spark, base)
    gm = cluster_mixture(spark, base)
    cont = km.join(gm, KEY).groupBy("cluster", "component").count().collect()
    rows = sorted({r["cluster"] for r in cont})
    cols = sorted({r["component"] for r in cont})
    t = np.zeros((len(rows), len(cols)), dtype=np.int64)
    for r in cont:
        t[rows.index(r["cluster"]), cols.index(r["component"])] = r["count"]
    scores = _contingency_scores(t)
    return spark.createDataFrame([(k, float(v)) for k, v in scores.items()], "metric string, value double")


def cluster_quality(spark: SparkSession, base: str) -> DataFrame:
    """Calinski-Harabasz and Davies-Bouldin scores of the k-means clusters of standardised vitals."""
    cols = D.SF.VITALS
    z = FE.standardized_vitals(spark, base)
    km = FE.cluster_kmeans(spark, base)
    j = z.join(km, KEY)
    cent = j.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"),
                                    *[F.avg(c).alias(f"m_{c}") for c in cols])
    overall = j.agg(*[F.avg(c).alias(f"g_{c}") for c in cols])
    dj = j.join(F.broadcast(cent), "cluster")
    sq = sum((F.col(c) - F.col(f"m_{c}")) ** 2 for c in cols)
    per = dj.groupBy("cluster").agg(F.sum(sq).alias("within"), F.avg(F.sqrt(sq)).alias("spread")).collect()
    c = {r["cluster"]: r for r in cent.collect()}
    g = overall.first()
    k, n = len(c), sum(r["n"] for r in c.values())
    within = sum(r["within"] for r in per)
    between = sum(r["n"] * sum((r[f"m_{x}"] - g[f"g_{x}"]) ** 2 for x in cols) for r in c.values())
    ch = (between / (k - 1)) / (within / (n - k)) if k > 1 and n > k and within > 0 else None
    spread = {r["cluster"]: r["spread"] for r in per}
    ids = sorted(c)

    def dist(a, b):
        return math.sqrt(sum((c[a][f"m_{x}"] - c[b][f"m_{x}"]) ** 2 for x in cols))
    db = (sum(max((spread[a] + spread[b]) / dist(a, b) for b in ids if b != a and dist(a, b) > 0)
              for a in ids) / k) if k > 1 else None
    return spark.createDataFrame([("calinski_harabasz", ch), ("davies_bouldin", db)],
                                 "metric string, value double")


def reduce_random(spark: SparkSession, base: str, components: int = 2, seed: int = 13) -> DataFrame:
    """Gaussian random projection of the standardised vitals onto ``components`` directions.

    The seeded projection matrix (features x components) is fixed by the
    parameters, not the data, and applied as native expressions.
    """
    cols = D.SF.VITALS
    rng = np.random.default_rng(seed)
    m = rng.normal(0.0, 1.0 / math.sqrt(components), size=(len(cols), components))
    z = FE.standardized_vitals(spark, base)
    return z.select(*KEY, *[sum(F.col(c) * float(m[i, j]) for i, c in enumerate(cols)).alias(f"rp{j}")
                            for j in range(components)])

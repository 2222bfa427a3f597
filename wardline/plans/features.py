"""Feature preparation, selection, splits and unsupervised summaries of current snapshots."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions import measure as M
from wardline.models import dataset as D
from wardline.operators import current as C
from wardline.operators import prep as P
from wardline.operators import snapshot_features as SF
from wardline.operators.ordered import row_index
from wardline.plans import sqlparts as S
from wardline.session import output_path
from wardline.sources import store
from wardline.sources.tables import read_table

KEY = C.SNAPSHOT_KEY
SUMMARY = SF.SUMMARY_FEATURES
SCALED = ["pulse", "respirations", "spo2"]


def current(spark: SparkSession, base: str) -> DataFrame:
    return C.current_snapshots(read_table(spark, base, "snapshots"), by_encounter=False)


def numeric(spark: SparkSession, base: str, cols: list[str]) -> DataFrame:
    """Keys plus the numeric cleaner's value of each column."""
    return current(spark, base).select(*KEY, *[M.clean_numeric(c).alias(c) for c in cols])


def sparse_stddev(spark: SparkSession, base: str, p: float = 0.2) -> DataFrame:
    """Spread of non-zero values of each summary feature when zeros are rarer than ``p``."""
    return P.sparse_stddev(numeric(spark, base, SUMMARY), SUMMARY, p)


def impute_simple(spark: SparkSession, base: str) -> DataFrame:
    """Mean, median and most frequent fill values of each summary feature."""
    return P.simple_stats(numeric(spark, base, SUMMARY), SUMMARY)


def missing_indicator(spark: SparkSession, base: str) -> DataFrame:
    """Names of the summary features missing in each current snapshot."""
    miss = P.missing_list(SUMMARY)
    return numeric(spark, base, SUMMARY).select(*KEY, miss.alias("missing"),
                                                F.size(miss).cast("int").alias("n_missing"))


def encode_onehot(spark: SparkSession, base: str) -> DataFrame:
    """One indicator column per allowed responsiveness level."""
    avpu, _ = M.whitelist("avpu", M.AVPU_LEVELS)
    return current(spark, base).select(*KEY, avpu.alias("avpu")).select(
        *KEY, *P.one_hot("avpu", list(M.AVPU_LEVELS)))


def encode_ordinal(spark: SparkSession, base: str) -> DataFrame:
    """Each encounter's trimmed, upper-cased patient class and its code in sorted order."""
    enc = read_table(spark, base, "encounters").select(
        "encounter_id", F.upper(F.trim("patient_class")).alias("patient_class"))
    levels = enc.filter(F.col("patient_class").isNotNull()).select("patient_class").distinct()
    # The level set is a handful of categories, so ranking it in one task is cheap.
    codes = levels.select("patient_class", (F.rank().over(Window.orderBy("patient_class")) - 1)
                          .cast("int").alias("code"))
    return enc.join(codes, "patient_class", "left").select("encounter_id", "patient_class", "code")


def discretize(spark: SparkSession, base: str, n_bins: int = 3) -> DataFrame:
    """Pulse in ``n_bins`` quantile bins fitted on all current snapshots."""
    return P.quantile_bins(numeric(spark, base, ["pulse"]), "pulse", n_bins, KEY)


def scale_standard(spark: SparkSession, base: str) -> DataFrame:
    """Pulse, respirations and SpO2 centred on the mean, divided by the population sd."""
    return P.standard_scale(numeric(spark, base, SCALED), SCALED, KEY)


def scale_robust(spark: SparkSession, base: str) -> DataFrame:
    """Pulse, respirations and SpO2 centred on the median, divided by the interquartile range."""
    return P.robust_scale(numeric(spark, base, SCALED), SCALED, KEY)


def labelled_numeric(spark: SparkSession, base: str) -> DataFrame:
    cur = current(spark, base)
    lab = C.attach_labels(cur, read_table(spark, base, "outcomes"))
    return lab.select(*KEY, "label", *[M.clean_numeric(c).alias(c) for c in SUMMARY])


def class_weights(spark: SparkSession, base: str) -> DataFrame:
    """Balanced weight n / (2 x class count) of each 24-hour label value present."""
    lab = labelled_numeric(spark, base).select("label")
    per = lab.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))
    tot = lab.agg(F.count(F.lit(1)).alias("_n"))
    return per.crossJoin(F.broadcast(tot)).select(
        F.col("label").cast("int"), "n_rows",
        (F.col("_n") / (2.0 * F.col("n_rows"))).alias("weight"))


def feature_scores(spark: SparkSession, base: str) -> DataFrame:
    """ANOVA F of each summary feature against the 24-hour label."""
    return P.anova_f(labelled_numeric(spark, base), SUMMARY)


def select_variance(spark: SparkSession, base: str, threshold: float = 0.0) -> DataFrame:
    """Population variance of each summary feature and whether it passes ``threshold``."""
    return P.variances(numeric(spark, base, SUMMARY), SUMMARY, threshold)


def split_holdout(spark: SparkSession, base: str, test_share: float = 1 / 3,
                  seed: int = 2012) -> DataFrame:
    """'train' or 'test' per current snapshot, whole encounters on one side.

    Encounters are ordered by a seeded hash of their id (ties by id) and the
    first ``test_share`` of that order is test, so the share is exact and the
    result is the same under any partitioning.
    """
    cur = current(spark, base).select(*KEY)
    enc = cur.select("encounter_id").distinct().withColumn(
        "_h", F.xxhash64(F.lit(seed), F.col("encounter_id")))
    idx = row_index(enc, [], ["_h", "encounter_id"], key="_h", name="_i")
    n = enc.agg(F.count(F.lit(1)).alias("_n"))
    sides = idx.crossJoin(F.broadcast(n)).select(
        "encounter_id", F.when(F.col("_i") < F.ceil(F.col("_n") * test_share), "test")
        .otherwise("train").alias("split"))
    return cur.join(sides, "encounter_id").select(*KEY, "split")


def _ordered(spark: SparkSession, base: str) -> DataFrame:
    """Current snapshot keys with a 0-based index along (snapshot_hour, encounter_id), and n."""
    cur = current(spark, base).select(*KEY).withColumn("_k", C.epoch_micros("snapshot_hour"))
    idx = row_index(cur, [], ["snapshot_hour", "encounter_id"], key="_k", name="idx")
    n = cur.agg(F.count(F.lit(1)).alias("n"))
    return idx.drop("_k").crossJoin(F.broadcast(n))


def split_kfold(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Five contiguous folds in key order; the first n mod k folds hold one extra row."""
    o = _ordered(spark, base)
    q = F.floor(F.col("n") / k)
    r = F.col("n") % k
    edge = r * (q + 1)
    fold = F.when(F.col("idx") < edge, F.floor(F.col("idx") / (q + 1))) \
        .otherwise(r + F.floor((F.col("idx") - edge) / q))
    return o.select(*KEY, fold.cast("int").alias("fold"))


def split_time(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Five expanding-window splits: fold f trains on n - (k - f + 1) b rows, tests on the next b."""
    o = _ordered(spark, base)
    folds = spark.range(1, k + 1).select(F.col("id").cast("int").alias("fold"))
    n = o.select("n").limit(1)
    plan = folds.crossJoin(n).select(
        "fold", F.floor(F.col("n") / (k + 1)).alias("b"), "n")
    plan = plan.select("fold", "b", (F.col("n") - (k - F.col("fold") + 1) * F.col("b")).alias("train_rows"))
    ends = plan.select("fold", "b", "train_rows",
                       F.col("train_rows").alias("first_idx"),
                       (F.col("train_rows") + F.col("b") - 1).alias("last_idx"))
    first = o.join(F.broadcast(ends), o["idx"] == ends["first_idx"]).select(
        "fold", F.col("snapshot_hour").alias("test_start"))
    last = o.join(F.broadcast(ends), o["idx"] == ends["last_idx"]).select(
        "fold", F.col("snapshot_hour").alias("test_end"))
    return ends.join(first, "fold", "left").join(last, "fold", "left").select(
        "fold", F.col("train_rows").cast("long"), F.col("b").cast("long").alias("test_rows"),
        "test_start", "test_end").orderBy("fold")


def complete_vitals(spark: SparkSession, base: str) -> DataFrame:
    """Current snapshots with pulse, respirations, SpO2 and temperature (F) all present."""
    temp_f, _ = M.clean_temperature("temperature")
    v = current(spark, base).select(*KEY, *[M.clean_numeric(c).alias(c) for c in SCALED],
                                    temp_f.alias("temp_f"))
    return v.dropna(subset=SF.VITALS)


def covariance(spark: SparkSession, base: str) -> DataFrame:
    """Population covariance of every ordered pair of the four vital signs."""
    v = complete_vitals(spark, base)
    pairs = [(a, b) for a in SF.VITALS for b in SF.VITALS]
    wide = v.agg(*[F.covar_pop(a, b).alias(f"{a}__{b}") for a, b in pairs])
    cells = F.array(*[F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                               F.col(f"{a}__{b}").alias("cov")) for a, b in pairs])
    return wide.select(F.inline(cells))


def standardized_vitals(spark: SparkSession, base: str) -> DataFrame:
    return P.standard_scale(complete_vitals(spark, base), SF.VITALS, KEY)


def reduce_pca(spark: SparkSession, base: str) -> DataFrame:
    """Principal directions of the standardised vitals and their share of variance.

    The 4 x 4 covariance matrix is one distributed aggregate; only it reaches
    the driver for the eigen-decomposition.
    """
    z = standardized_vitals(spark, base)
    cols = SF.VITALS
    row = z.agg(*[F.covar_pop(a, b).alias(f"{i}_{j}") for i, a in enumerate(cols)
                  for j, b in enumerate(cols)]).first()
    cov = np.array([[row[f"{i}_{j}"] or 0.0 for j in range(len(cols))] for i in range(len(cols))])
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    total = float(vals.sum())
    out = []
    for comp, i in enumerate(order):
        v = vecs[:, i]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        out.append((comp, float(vals[i]) / total if total else None, [float(x) for x in v]))
    return spark.createDataFrame(out, "component int, explained_ratio double, loadings array<double>")


def _nearest(cols: list[str], centres: list[list[float]]):
    """Index of the nearest centre (squared Euclidean), ties to the smaller index."""
    d = [sum((F.col(c) - F.lit(float(m[i]))) ** 2 for i, c in enumerate(cols)) for m in centres]
    best = F.lit(0)
    best_d = d[0]
    for k in range(1, len(d)):
        better = d[k] < best_d
        best = F.when(better, F.lit(k)).otherwise(best)
        best_d = F.when(better, d[k]).otherwise(best_d)
    return best


def cluster_kmeans(spark: SparkSession, base: str, k: int = 4, seed: int = 5,
                   max_rounds: int = 500) -> DataFrame:
    """k-means clusters of standardised vitals, iterated to an exact fixed point.

    Equal vital signs are merged into weighted points first, so a round reads no more
    points than the measurements' resolution allows, however many rows there are.
    MLlib's k-means gives starting centres; Lloyd rounds then continue in Spark (assign
    to the nearest centre, move centres to member means) until no point changes its
    cluster; a run that does not get there is an error. Only k centres reach the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    cols = SF.VITALS
    z = store.publish(standardized_vitals(spark, base), output_path(spark, "kmeans_input", base))
    points = store.publish(z.groupBy(*cols).agg(F.count("*").cast("double").alias("weight")), output_path(spark, "kmeans_points", base))
    va = VectorAssembler(inputCols=cols, outputCol="_v")
    model = KMeans(k=k, seed=seed, featuresCol="_v", weightCol="weight", maxIter=max_rounds, tol=1e-9).fit(va.transform(points))
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    before = None
    for _ in range(max_rounds):
        a = points.withColumn("cluster", _nearest(cols, centres))
        changed = F.lit(True) if before is None else _nearest(cols, before) != F.col("cluster")
        members = a.groupBy("cluster").agg(*[(F.sum(F.col(c) * F.col("weight")) / F.sum("weight")).alias(c) for c in cols],
                                           F.max(changed).alias("_changed")).collect()
        if not any(r["_changed"] for r in members):
            break
        means = {r["cluster"]: [r[c] for c in cols] for r in members}
        before, centres = centres, [means.get(i, centres[i]) for i in range(k)]
    else:
        raise RuntimeError(f"k-means still changes after {max_rounds} rounds")
    return z.select(*KEY, _nearest(cols, centres).cast("int").alias("cluster"))


def calibrate_scores(spark: SparkSession, base: str, model: str = "risk24h_v3") -> DataFrame:
    """Isotonic recalibration of one model's stored scores on the training months.

    Scores are pooled per distinct value first (a table no larger than the
    score's precision allows); MLlib's isotonic regression then fits the
    weighted means.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import IsotonicRegression

    s = C.scored_set(read_table(spark, base, "score_log"), read_table(spark, base, "outcomes"))
    s = s.filter((F.col("model_name") == model) & D.is_train())
    pooled = s.groupBy("score").agg(F.avg("label").alias("rate"), F.count(F.lit(1)).alias("n"))
    data = VectorAssembler(inputCols=["score"], outputCol="_x").transform(
        pooled.withColumn("_w", F.col("n").cast("double")))
    iso = IsotonicRegression(featuresCol="_x", labelCol="rate", weightCol="_w",
                             predictionCol="calibrated", isotonic=True).fit(data)
    return iso.transform(data).select("score", "calibrated", "n")


# Reference SQL (DuckDB) restating each job above over the raw tables.

def _numeric_cte(cols: list[str]) -> str:
    return (f"WITH {S.CURRENT},\nnum AS (SELECT encounter_id, snapshot_hour, "
            + ", ".join(f"{S.numeric(c)} AS {c}" for c in cols) + " FROM cur)")


def _labelled_cte(cols: list[str]) -> str:
    items = ["c.encounter_id", "c.snapshot_hour", f"{S.label_of()} AS label"]
    items += [f"{S.numeric('c.' + c)} AS {c}" for c in cols]
    return (f"WITH {S.CURRENT},\n{S.CURRENT_OUTCOME},\nlab AS (SELECT " + ", ".join(items)
            + " FROM cur c LEFT JOIN cur_out o USING (encounter_id))")


SPARSE_STDDEV_SQL = _numeric_cte(SUMMARY) + f""",
lv AS ({S.long_union('num', SUMMARY, lambda c: f'coalesce({c}, 0)')})
SELECT feature, avg(CASE WHEN value = 0 THEN 1.0 ELSE 0.0 END) AS zero_share,
       CASE WHEN avg(CASE WHEN value = 0 THEN 1.0 ELSE 0.0 END) < 0.2
            THEN coalesce(stddev_pop(CASE WHEN value <> 0 THEN value END), 0) ELSE 0 END AS sdev
FROM lv GROUP BY feature"""

SIMPLE_STATS_SQL = _numeric_cte(SUMMARY) + f""",
lv AS ({S.long_union('num', SUMMARY)}),
modes AS (SELECT feature, value AS mode FROM (
    SELECT feature, value, count(*) AS n FROM lv WHERE value IS NOT NULL GROUP BY feature, value)
  QUALIFY row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) = 1)
SELECT feature, avg(value) AS mean, quantile_cont(value, 0.5) AS median, any_value(m.mode) AS mode,
       count(*) - count(value) AS n_missing
FROM lv LEFT JOIN modes m USING (feature) GROUP BY feature"""

MISSING_INDICATOR_SQL = _numeric_cte(SUMMARY) + """
SELECT encounter_id, snapshot_hour, list_filter([""" + ", ".join(
    f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in SUMMARY) + """], lambda x: x IS NOT NULL) AS missing,
  CAST(""" + " + ".join(f"CASE WHEN {c} IS NULL THEN 1 ELSE 0 END" for c in SUMMARY) + """ AS INT)
  AS n_missing
FROM num"""

ONE_HOT_SQL = f"""WITH {S.CURRENT}
SELECT encounter_id, snapshot_hour, """ + ", ".join(
    f"CAST(coalesce(upper(avpu) = '{lv}', false) AS INT) AS avpu_{lv.replace(' ', '_')}"
    for lv in sorted(M.AVPU_LEVELS)) + " FROM cur"

ORDINAL_SQL = """WITH e AS (SELECT encounter_id, upper(trim(patient_class)) AS patient_class FROM encounters),
levels AS (SELECT patient_class, CAST(row_number() OVER (ORDER BY patient_class) - 1 AS INT) AS code
           FROM (SELECT DISTINCT patient_class FROM e WHERE patient_class IS NOT NULL))
SELECT encounter_id, patient_class, code FROM e LEFT JOIN levels USING (patient_class)"""

DISCRETIZE_SQL = _numeric_cte(["pulse"]) + """,
edges AS (SELECT quantile_cont(pulse, 1 / 3) AS e1, quantile_cont(pulse, 2 / 3) AS e2 FROM num)
SELECT encounter_id, snapshot_hour, pulse,
  CAST(CASE WHEN pulse IS NOT NULL THEN (CASE WHEN e1 <= pulse THEN 1 ELSE 0 END)
                                      + (CASE WHEN e2 <= pulse THEN 1 ELSE 0 END) END AS INT) AS bin
FROM num, edges"""

STANDARD_SCALE_SQL = _numeric_cte(SCALED) + """,
st AS (SELECT """ + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in SCALED) + """ FROM num)
SELECT encounter_id, snapshot_hour, """ + ", ".join(
    f"({c} - m_{c}) / CASE WHEN s_{c} = 0 THEN 1 ELSE s_{c} END AS {c}" for c in SCALED) + """
FROM num, st"""

ROBUST_SCALE_SQL = _numeric_cte(SCALED) + """,
st AS (SELECT """ + ", ".join(
    f"quantile_cont({c}, 0.5) AS m_{c}, quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS r_{c}"
    for c in SCALED) + """ FROM num)
SELECT encounter_id, snapshot_hour, """ + ", ".join(
    f"({c} - m_{c}) / CASE WHEN r_{c} = 0 THEN 1 ELSE r_{c} END AS {c}" for c in SCALED) + """
FROM num, st"""

CLASS_WEIGHTS_SQL = _labelled_cte([]) + """
SELECT CAST(label AS INT) AS label, count(*) AS n_rows,
       (SELECT count(*) FROM lab) / (2.0 * count(*)) AS weight
FROM lab GROUP BY label"""

ANOVA_F_SQL = _labelled_cte(SUMMARY) + f""",
lv AS ({S.long_union('lab', SUMMARY, keys='label')}),
g AS (SELECT feature, label, count(*) AS ng, avg(value) AS mg, var_pop(value) AS vg
      FROM lv WHERE value IS NOT NULL GROUP BY feature, label),
t AS (SELECT feature, sum(ng) AS n, sum(ng * mg) / sum(ng) AS m FROM g GROUP BY feature),
s AS (SELECT feature, n, sum(ng * (mg - m) * (mg - m)) AS ssb, sum(ng * vg) AS ssw
      FROM g JOIN t USING (feature) GROUP BY feature, n)
SELECT feature, CASE WHEN ssw > 0 AND n > 2 THEN (ssb / 1) / (ssw / (n - 2)) END AS f_score,
       CAST(n AS BIGINT) AS n FROM s"""

VARIANCE_SQL = _numeric_cte(SUMMARY) + f""",
lv AS ({S.long_union('num', SUMMARY)})
SELECT feature, var_pop(value) AS variance, coalesce(var_pop(value) > 0, false) AS kept
FROM lv GROUP BY feature"""

KFOLD_SQL = f"""WITH {S.CURRENT},
o AS (SELECT encounter_id, snapshot_hour,
             row_number() OVER (ORDER BY snapshot_hour, encounter_id) - 1 AS idx,
             count(*) OVER () AS n FROM cur),
p AS (SELECT *, n // 5 AS q, n % 5 AS r FROM o)
SELECT encounter_id, snapshot_hour,
  CAST(CASE WHEN idx < r * (q + 1) THEN idx // (q + 1) ELSE r + (idx - r * (q + 1)) // q END AS INT)
  AS fold
FROM p"""

TIME_SPLIT_SQL = f"""WITH {S.CURRENT},
o AS (SELECT snapshot_hour, row_number() OVER (ORDER BY snapshot_hour, encounter_id) - 1 AS idx FROM cur),
n AS (SELECT count(*) AS n FROM cur),
f AS (SELECT CAST(fold AS INT) AS fold, n // 6 AS b, n - (5 - fold + 1) * (n // 6) AS train_rows
      FROM range(1, 6) t(fold), n)
SELECT f.fold, CAST(train_rows AS BIGINT) AS train_rows, CAST(b AS BIGINT) AS test_rows,
  (SELECT snapshot_hour FROM o WHERE idx = train_rows) AS test_start,
  (SELECT snapshot_hour FROM o WHERE idx = train_rows + b - 1) AS test_end
FROM f"""

COVARIANCE_SQL = f"""WITH {S.CURRENT},
v AS (SELECT {S.numeric('pulse')} AS pulse, {S.numeric('respirations')} AS respirations,
             {S.numeric('spo2')} AS spo2, {S.temp_f('temperature')} AS temp_f FROM cur),
c AS (SELECT * FROM v WHERE pulse IS NOT NULL AND respirations IS NOT NULL
                          AND spo2 IS NOT NULL AND temp_f IS NOT NULL)
""" + "\nUNION ALL ".join(f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, covar_pop({a}, {b}) AS cov FROM c"
                          for a in SF.VITALS for b in SF.VITALS)

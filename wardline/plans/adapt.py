"""Scans, schema adaptation, feature naming, pipeline composition and extension points.

These jobs connect feeds to the model: reading the snapshot feed as the model's
text inputs, adapting request fields to the training schema, naming features
by origin, and composing fitted stages (column routing, unions, custom
stages, custom converters and scorers) into MLlib pipelines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.feature import (Imputer, OneHotEncoder, SQLTransformer, StandardScaler,
                                StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions import measure as M
from wardline.functions import text as TX
from wardline.models import dataset as D
from wardline.operators import metrics as MT
from wardline.operators import snapshot_features as SF
from wardline.operators.ordered import row_index
from wardline.plans import evaluation as EV
from wardline.plans import features as FE
from wardline.plans import lookups as LK
from wardline.sources import payload
from wardline.sources.tables import MEASUREMENTS, read_snapshot_tsv, read_table

KEY = D.KEY
# Key and input columns of the scoring manifest, in order.
MANIFEST_KEYS = ["patient_id", "encounter_id", "snapshot_hour"]


def snapshot_scan(spark: SparkSession, base: str, tsv: str | None = None) -> DataFrame:
    """The snapshot feed as the model's manifest: keys plus every input column as text.

    Reads the Parquet table by default, or headed tab-separated files at ``tsv``;
    either way only the manifest's columns are read.
    """
    src = read_snapshot_tsv(spark, tsv) if tsv else read_table(spark, base, "snapshots")
    return src.select(*MANIFEST_KEYS, *[F.col(c).cast("string") for c in MEASUREMENTS])


def clean_measurements(spark: SparkSession, base: str) -> DataFrame:
    """A whole current-snapshot table cleaned in one projection.

    Column order: all systolic, all diastolic, the numeric columns, weight in
    pounds, temperature in Fahrenheit.
    """
    cur = FE.current(spark, base)
    sys_dia = [M.clean_pressure(c) for c in SF.PRESSURES]
    temp_f, _ = M.clean_temperature("temperature")
    lb, _ = M.clean_weight("weight")
    return cur.select(*KEY, *[s.alias(f"{c}_sys") for c, (s, _) in zip(SF.PRESSURES, sys_dia)],
                      *[d.alias(f"{c}_dia") for c, (_, d) in zip(SF.PRESSURES, sys_dia)],
                      *[M.clean_numeric(c).alias(c) for c in SF.NUMERIC],
                      lb.alias("weight_lb"), temp_f.alias("temp_f"))


def column_select(spark: SparkSession, base: str,
                  columns: tuple = ("pulse", 9, "spo2", "gcs"), dtype: str = "double",
                  fill: float | None = 0.0) -> DataFrame:
    """Current snapshot columns picked by name or position, cast to ``dtype``, nulls filled.

    Positions count the snapshot table's columns from 0. A fill of 0 is honoured.
    """
    cur = FE.current(spark, base)
    names = [cur.columns[c] if isinstance(c, int) else c for c in columns]
    cols = [F.col(n).try_cast(dtype) for n in names]
    if fill is not None:
        cols = [F.coalesce(c, F.lit(fill).cast(dtype)) for c in cols]
    return cur.select(*KEY, *[c.alias(n) for c, n in zip(cols, names)])


# Request fields renamed to the training schema's names.
REQUEST_RENAMES = {"temperature": "temperature_text", "weight": "weight_text",
                   "blood_pressure": "blood_pressure_text"}
# Derived columns, as SQL over the adapted row: name -> expression.
REQUEST_RULES = {"female": "CASE WHEN trim(sex) = '2' THEN 1.0 WHEN trim(sex) = '1' THEN 0.0 END",
                 "pulse_pressure": "blood_pressure_sys - blood_pressure_dia"}


def scrub(col: str, pattern: str | None = None) -> Column:
    """The value as a number: the whole text if numeric, else ``pattern``'s first group or the
    first signed number; decided per value, not per batch."""
    if pattern is None:
        return M.clean_numeric(col)
    t = F.trim(F.col(col))
    got = F.regexp_extract(t, pattern, 1)
    return F.coalesce(t.try_cast("double"), F.when(got != "", got.try_cast("double")))


def adapter_apply(spark: SparkSession, base: str) -> DataFrame:
    """Unpacked request rows adapted to the training schema.

    Checks that every expected field is present, then in order: scrubs the
    numeric fields to numbers, splits pressure, renames text fields, derives
    rule columns (SQL expressions) and sets constant columns.
    """
    rows = payload.unpack_rows(payload.parse_bodies(read_table(spark, base, "requests")))
    missing = [f for f in payload.MANIFEST if f not in rows.columns]
    if missing:
        raise ValueError(f"request rows lack fields {missing}")
    exempt = {"avpu", "iv_device_wdl", "sex", "blood_pressure", "temperature", "weight"}
    numeric = [f for f in payload.MANIFEST if f not in exempt]
    sys_, dia = M.clean_pressure("blood_pressure")
    out = rows.select("request_id", "pos", "entity_id",
                      *[scrub(f).alias(f) for f in numeric],
                      sys_.alias("blood_pressure_sys"), dia.alias("blood_pressure_dia"),
                      *[F.col(f) for f in exempt])
    out = out.withColumnsRenamed(REQUEST_RENAMES)
    out = out.withColumns({k: F.expr(v) for k, v in REQUEST_RULES.items()})
    return out.withColumn("source", F.lit("request"))


def feature_names(spark: SparkSession, base: str, top_terms: int = 100) -> DataFrame:
    """Names of the model's feature columns by origin, with the input each one reads.

    Snapshot features keep their names; one-hot responsiveness columns are
    named ``column_level``; text features from the notes corpus's most
    frequent terms are named ``text.term``. Unsafe characters are replaced.
    """
    rows = [(f, "snapshot", f) for f in D.FEATURES]
    rows += [(f"avpu_{lv}", "onehot", "avpu") for lv in sorted(M.AVPU_LEVELS)]
    base_df = spark.createDataFrame(rows, "raw_name string, origin string, input string")
    tokens = read_table(spark, base, "notes").select(
        "note_id", TX.drop_words(TX.normalize_tokens("text")).alias("tokens"))
    terms = tokens.select(F.explode("tokens").alias("term")).filter(F.length("term") >= 2) \
        .groupBy("term").count().orderBy(F.col("count").desc(), "term").limit(top_terms)
    text = terms.select(F.concat(F.lit("text."), "term").alias("raw_name"), F.lit("text").alias("origin"),
                        F.lit("text").alias("input"))
    allf = base_df.unionByName(text)
    cleaned = F.regexp_replace(F.regexp_replace(F.regexp_replace(
        "raw_name", ">", "greaterthan"), "<", "lessthan"), r"[^0-9A-Za-z_.]", "_")
    return allf.select(cleaned.alias("feature_name"), "origin", "input", "raw_name")


def score_passthrough(spark: SparkSession, base: str, cols: tuple[str, ...] = ("pulse", "spo2", "avpu")) -> DataFrame:
    """Stored scores with chosen raw inputs of their current snapshot attached, by key."""
    s = EV.valid_scores(spark, base).select("score_id", *KEY, "model_name", "score")
    cur = FE.current(spark, base).select(*KEY, *cols)
    return s.join(cur, KEY, "inner")


class FunctionStage(Transformer):
    """A pipeline stage that applies a plain ``DataFrame -> DataFrame`` function."""

    def __init__(self, func: Callable[[DataFrame], DataFrame]):
        super().__init__()
        self.func = func

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.transform(self.func)


def _log_labs(df: DataFrame) -> DataFrame:
    """log1p of the skewed laboratory values."""
    return df.withColumns({c: F.when(F.col(c).isNotNull(), F.log1p(F.greatest(F.col(c), F.lit(0.0))))
                           for c in ("glucose", "creatinine", "wbc", "alt_sgpt")})


def custom_transformer(spark: SparkSession, base: str) -> DataFrame:
    """A plain function wrapped as a pipeline stage, chained with a fitted imputer."""
    labs = ["glucose", "creatinine", "wbc", "alt_sgpt"]
    data = D.feature_rows(spark, base).select(*KEY, *labs)
    pipe = Pipeline(stages=[FunctionStage(_log_labs),
                            Imputer(inputCols=labs, outputCols=[f"{c}_filled" for c in labs],
                                    strategy="median")])
    return pipe.fit(data).transform(data).select(*KEY, *[f"{c}_filled" for c in labs])


def age_converter(col: Column) -> Column:
    """A converter: text age to years, with an issue when it is unreadable or out of range."""
    v = M.clean_numeric(col)
    issue = (F.when(col.isNull(), F.lit(None))
             .when(v.isNull(), F.struct(F.lit("error").alias("level"), F.lit("unreadable age").alias("message")))
             .when((v < 0) | (v > 120), F.struct(F.lit("warning").alias("level"),
                                                 F.lit("age out of range").alias("message"))))
    return F.struct(F.when(v.between(0, 120), v).alias("value"), issue.alias("issue"))


def custom_converter(spark: SparkSession, base: str,
                     converter: Callable[[Column], Column] = age_converter) -> DataFrame:
    """A user converter over every request row: value plus issue; errors quarantine the row."""
    rows = payload.unpack_rows(payload.parse_bodies(read_table(spark, base, "requests")))
    c = rows.select("request_id", "pos", converter(F.col("age")).alias("_c"))
    return c.select("request_id", "pos", F.col("_c.value").alias("age"),
                    F.col("_c.issue.level").alias("level"), F.col("_c.issue.message").alias("message"),
                    F.coalesce(F.col("_c.issue.level") == "error", F.lit(False)).alias("quarantined"))


# Named scorers: each maps (label, score) columns to an aggregate column.
SCORERS: dict[str, Callable[[Column, Column], Column]] = {
    "brier": lambda y, p: F.avg((p - y) * (p - y)),
    "alert_rate_0.2": lambda y, p: F.avg((p > 0.2).cast("double")),
    "sensitivity_0.2": lambda y, p: F.try_divide(F.count_if((p > 0.2) & (y == 1)).cast("double"),
                                                  F.count_if(y == 1).cast("double")),
}


def custom_scorer(spark: SparkSession, base: str, names: tuple[str, ...] = ("brier", "alert_rate_0.2",
                                                                             "sensitivity_0.2"),
                  extra: dict[str, Callable[[Column, Column], Column]] | None = None) -> DataFrame:
    """Named and user-defined metrics of stored scores per model and unit-type cohort."""
    scorers = {**{n: SCORERS[n] for n in names}, **(extra or {})}
    s = EV.scored(spark, base)
    cur = FE.current(spark, base).select(*KEY, "department_id")
    dept = read_table(spark, base, "departments").select("department_id", "unit_type")
    g = s.join(cur, KEY).join(F.broadcast(dept), "department_id")
    y, p = F.col("label").cast("double"), F.col("score")
    wide = g.groupBy("model_name", "unit_type").agg(*[f(y, p).alias(n) for n, f in scorers.items()])
    cells = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(f"`{n}`").cast("double").alias("value"))
                      for n in scorers])
    return wide.select("model_name", "unit_type", F.inline(cells))


def _routed_stages(numeric: list[str], categorical: list[str]) -> list:
    """Column routing: numeric columns imputed and scaled, categorical ones one-hot encoded,
    both branches concatenated into ``features``."""
    raw = [f"_r_{c}" for c in numeric]
    cast = SQLTransformer(statement="SELECT *, " + ", ".join(
        f"nanvl(cast(`{c}` as double), null) AS `{r}`" for c, r in zip(numeric, raw)) + " FROM __THIS__")
    imp = Imputer(inputCols=raw, outputCols=[f"_i_{c}" for c in numeric], strategy="median")
    va = VectorAssembler(inputCols=[f"_i_{c}" for c in numeric], outputCol="_num_raw")
    sc = StandardScaler(inputCol="_num_raw", outputCol="_num", withMean=True, withStd=True)
    idx = StringIndexer(inputCols=categorical, outputCols=[f"_k_{c}" for c in categorical],
                        handleInvalid="keep", stringOrderType="alphabetAsc")
    ohe = OneHotEncoder(inputCols=[f"_k_{c}" for c in categorical],
                        outputCols=[f"_o_{c}" for c in categorical], dropLast=False)
    union = VectorAssembler(inputCols=["_num"] + [f"_o_{c}" for c in categorical], outputCol="features")
    return [cast, imp, va, sc, idx, ohe, union]


def _routing_input(spark: SparkSession, base: str) -> DataFrame:
    avpu, _ = M.whitelist("avpu", M.AVPU_LEVELS)
    iv, _ = M.whitelist("iv_device_wdl", M.IV_DEVICE_LEVELS)
    feats = D.feature_rows(spark, base, raw_extra={"avpu_level": F.coalesce(avpu, F.lit("UNKNOWN")),
                                                   "iv_level": F.coalesce(iv, F.lit("UNKNOWN"))})
    return feats.withColumn("split", F.when(D.is_train(), "train").otherwise("test"))


ROUTED_NUMERIC = ["pulse", "respirations", "spo2", "temp_f", "age", "glucose"]
ROUTED_CATEGORICAL = ["avpu_level", "iv_level"]


def column_transform(spark: SparkSession, base: str) -> DataFrame:
    """Route numeric columns to imputing and scaling and categories to one-hot encoding.

    Fitted on the training months; returns each snapshot's assembled feature array.
    """
    data = _routing_input(spark, base)
    stages = _routed_stages(ROUTED_NUMERIC, ROUTED_CATEGORICAL)
    model = Pipeline(stages=stages).fit(data.filter(F.col("split") == "train"))
    return model.transform(data).select(*KEY, vector_to_array("features").alias("features"))


def feature_union(spark: SparkSession, base: str, numeric_weight: float = 1.0,
                  categorical_weight: float = 0.5) -> DataFrame:
    """The numeric and categorical branches, each scaled by its weight, concatenated per snapshot."""
    data = _routing_input(spark, base)
    stages = _routed_stages(ROUTED_NUMERIC, ROUTED_CATEGORICAL)
    model = Pipeline(stages=stages[:-1]).fit(data.filter(F.col("split") == "train"))
    out = model.transform(data)
    num = F.transform(vector_to_array("_num"), lambda v: v * numeric_weight)
    cat = F.flatten(F.array(*[F.transform(vector_to_array(f"_o_{c}"), lambda v: v * categorical_weight)
                              for c in ROUTED_CATEGORICAL]))
    return out.select(*KEY, F.concat(num, cat).alias("features"))


def pipeline_fit(spark: SparkSession, base: str) -> DataFrame:
    """Fit routing, scaling and a logistic model as one pipeline; held-out AUC per split."""
    from pyspark.ml.classification import LogisticRegression

    from wardline.operators import current as C

    data = _routing_input(spark, base)
    lab = C.attach_labels(data, read_table(spark, base, "outcomes"))
    stages = _routed_stages(ROUTED_NUMERIC, ROUTED_CATEGORICAL)
    lr = LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01, maxIter=100)
    model = Pipeline(stages=stages + [lr]).fit(lab.filter(F.col("split") == "train"))
    out = model.transform(lab).select("split", "label", vector_to_array("probability")[1].alias("score"))
    counts = out.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"),
                                      F.count_if(F.col("label") == 1).alias("n_positive"))
    return counts.join(MT.auc(out, ["split"]).select("split", "auc"), "split", "left")


def split_group(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Folds that keep each patient whole: patients dealt out by size rank, largest first.

    Patient row counts are ranked by a distributed row index, and rank mod k
    picks the fold, so fold sizes stay close even with a few very large patients.
    """
    cur = FE.current(spark, base).select(*KEY, "patient_id")
    sizes = cur.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"))
    ranked = row_index(sizes.withColumn("_neg", -F.col("n")), [], ["_neg", "patient_id"], key="_neg",
                       name="_r")
    folds = ranked.select("patient_id", (F.col("_r") % k).cast("int").alias("fold"))
    return cur.join(folds, "patient_id").select(*KEY, "patient_id", "fold")


def knn_predict(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Each geocoded patient's likely unit type: a vote over the k nearest departments.

    Ties between unit types go to the one whose nearest department is closer.
    """
    near = LK.knn_join(spark, base, k)
    dept = read_table(spark, base, "departments").select("department_id", "unit_type")
    v = near.join(F.broadcast(dept), "department_id").groupBy("patient_id", "unit_type").agg(
        F.count(F.lit(1)).alias("votes"), F.min("rank").alias("best_rank"))
    w = Window.partitionBy("patient_id").orderBy(F.col("votes").desc(), "best_rank")
    return v.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(
        "patient_id", F.col("unit_type").alias("predicted_unit_type"), "votes")

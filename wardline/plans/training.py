"""The training table as the data stood when each hour was scored.

A table built from today's snapshots knows more than the model did: corrections and late
rows have arrived since. Here an hour's features hold only what had been received within
an hour of it, carried forward from the last hour that had a value.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import measure as M
from wardline.models import bundle as B
from wardline.operators import metrics as MT
from wardline.operators import snapshot_features as SF
from wardline.operators.current import attach_labels, epoch_micros
from wardline.plans import sqlparts as S
from wardline.plans.tracking import ADULT, COVERED, covered_encounters
from wardline.session import output_path
from wardline.sources import store
from wardline.sources.tables import read_table

MEASURES = [f"{p}_{end}" for p in SF.PRESSURES for end in ("sys", "dia")] + ["temp_f", "weight_lb", *SF.NUMERIC]
GRACE = 3_600_000_000  # microseconds after an hour in which its data may still arrive


def known_measures(hours: np.ndarray, received: np.ndarray, ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hours of one encounter known in time, and the last known value of every measure at each."""
    order = np.lexsort((ids, received, hours))
    hours, received, values = hours[order], received[order], values[order]
    times = np.unique(hours[received <= hours + GRACE])
    out = np.full((len(times), values.shape[1]), np.nan)
    for i, time in enumerate(times):
        here = np.flatnonzero(received[:np.searchsorted(hours, time, "right")] <= time + GRACE)
        newest = here[np.append(hours[here][1:] != hours[here][:-1], True)]
        rows = values[newest]
        last = np.where(np.isnan(rows), -1, np.arange(len(rows))[:, None]).max(axis=0)
        out[i] = np.where(last >= 0, rows[last, np.arange(rows.shape[1])], np.nan)
    return times, out


def training_set(spark: SparkSession, base: str) -> DataFrame:
    """One row per covered encounter and hour known in time: last known measures and the 24-hour death label.

    Encounters are worked through one at a time; each holds at most a row per hour of
    stay and its corrections. The table is written, and the new version returned.
    """
    covered = covered_encounters(spark, base).select("encounter_id", F.col("patient_id"), F.col("department_id"))
    temp_f, _ = M.clean_temperature("temperature")
    pounds, _ = M.clean_weight("weight")
    rows = (read_table(spark, base, "snapshots").drop("patient_id", "department_id").join(covered.select("encounter_id"), "encounter_id")
            .select("encounter_id", epoch_micros("snapshot_hour").alias("hour"), epoch_micros("received_ts").alias("received"),
                    "snapshot_id", *SF.pressure_columns(), temp_f.alias("temp_f"), pounds.alias("weight_lb"),
                    *[M.clean_numeric(c).alias(c) for c in SF.NUMERIC]))

    def carry(stay: pa.Table) -> pa.Table:
        values = np.column_stack([stay.column(m).to_numpy().astype(float) for m in MEASURES])
        times, known = known_measures(*(stay.column(c).to_numpy() for c in ("hour", "received", "snapshot_id")), values)
        columns = [pa.array(known[:, i], from_pandas=True) for i in range(len(MEASURES))]
        encounter = pa.array(np.full(len(times), stay.column("encounter_id")[0].as_py()), pa.int64())
        return pa.table([encounter, pa.array(times).cast(pa.timestamp("us")), *columns], names=["encounter_id", "snapshot_hour", *MEASURES])

    schema = "encounter_id long, snapshot_hour timestamp_ntz, " + ", ".join(f"{m} double" for m in MEASURES)
    known = rows.groupBy("encounter_id").applyInArrow(carry, schema)
    labelled = attach_labels(known, read_table(spark, base, "outcomes")).where("hours_to_death IS NULL OR hours_to_death > 0")
    out = labelled.join(covered, "encounter_id").select("encounter_id", "snapshot_hour", "patient_id", "department_id", *MEASURES, "label")
    return store.publish(out, output_path(spark, "training_set", base))


def rolling_retrain(spark: SparkSession, base: str, fit: Callable[..., PipelineModel] = B.train_logistic) -> DataFrame:
    """Would a model retrained each quarter have ranked patients better than the deployed scores did?

    For each quarter, a model is fitted on every hour of the training table whose label
    was settled when the quarter began, and saved. Both it and the stored scores are
    judged on the quarter's scored hours. An AUC is null where a set holds one class only.
    """
    table = training_set(spark, base)
    out = output_path(spark, "rolling_retrain", base)
    scores = read_table(spark, base, "score_log").where(F.col("score").isNotNull() & ~F.isnan("score"))
    quarter = F.date_trunc("quarter", "snapshot_hour").cast("timestamp_ntz")
    scored = store.publish(scores.select(*SF.KEY, "score").join(table, SF.KEY).withColumn("quarter_start", quarter), f"{out}/scored")
    starts = [r.quarter_start for r in scored.select("quarter_start").distinct().orderBy("quarter_start").collect()]

    judged, sizes = scored.select("quarter_start", "label", F.lit(None).cast("double").alias("probability")).limit(0), []
    for start in starts:
        train = table.where(F.col("snapshot_hour") <= F.lit(start - timedelta(hours=24)).cast("timestamp_ntz"))
        n, positive = train.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
        sizes.append((start, n))
        if 0 < positive < n:
            model = fit(train, MEASURES)
            model.write().overwrite().save(f"{out}/models/{start:%Y-%m}")
            seen = B.probability(model.transform(scored.where(F.col("quarter_start") == F.lit(start).cast("timestamp_ntz"))))
            judged = judged.unionByName(seen.select("quarter_start", "label", "probability"))
    judged = store.publish(judged, f"{out}/judged")
    trained = spark.createDataFrame(sizes, "quarter_start timestamp_ntz, n_train long")
    deployed = MT.auc(scored, ["quarter_start"]).select("quarter_start", F.col("auc").alias("deployed_auc"))
    retrained = MT.auc(judged, ["quarter_start"], score="probability").select("quarter_start", F.col("auc").alias("retrained_auc"))
    counts = scored.groupBy("quarter_start").agg(F.count("*").alias("n_obs"), F.sum("label").cast("long").alias("n_positive"))
    return (trained.join(counts, "quarter_start").join(deployed, "quarter_start", "left").join(retrained, "quarter_start", "left")
            .orderBy("quarter_start"))


def _pressure(column: str, n: int) -> str:
    x = S.nth_number(column, n)
    return f"CASE WHEN {x} > 0 AND {x} < 700 THEN {x} END"


_CLEAN = {f"{p}_{end}": _pressure(p, n) for p in SF.PRESSURES for n, end in ((1, "sys"), (2, "dia"))}
_CLEAN |= {"temp_f": S.temp_f("temperature"), "weight_lb": S.weight_lb("weight"), **{c: S.numeric(c) for c in SF.NUMERIC}}
TRAINING_SET_SQL = f"""
WITH {S.CURRENT_OUTCOME},
e AS (SELECT encounter_id, patient_id, department_id, death_ts FROM encounters LEFT JOIN cur_out USING (encounter_id)
      WHERE upper(trim(patient_class)) IN {COVERED} AND {S.first_number('age_at_admission')} >= {ADULT}),
v AS (SELECT encounter_id, snapshot_hour AS s, received_ts, snapshot_id, {', '.join(f'{x} AS {m}' for m, x in _CLEAN.items())}
      FROM (SELECT DISTINCT * FROM snapshots)),
t AS (SELECT DISTINCT encounter_id, s AS snapshot_hour FROM v WHERE received_ts <= s + INTERVAL 1 HOUR),
k AS (SELECT t.snapshot_hour, v.* FROM t JOIN v ON v.encounter_id = t.encounter_id AND v.s <= t.snapshot_hour
                                                AND v.received_ts <= t.snapshot_hour + INTERVAL 1 HOUR
      QUALIFY row_number() OVER (PARTITION BY t.encounter_id, t.snapshot_hour, v.s ORDER BY received_ts DESC, snapshot_id DESC) = 1)
SELECT k.encounter_id, k.snapshot_hour, any_value(patient_id) AS patient_id, any_value(department_id) AS department_id,
       {', '.join(f'arg_max({m}, s) FILTER (WHERE {m} IS NOT NULL) AS {m}' for m in MEASURES)},
       any_value({S.label_of('k.snapshot_hour', 'e.death_ts')}) AS label
FROM k JOIN e USING (encounter_id) WHERE e.death_ts IS NULL OR e.death_ts > k.snapshot_hour
GROUP BY k.encounter_id, k.snapshot_hour"""
